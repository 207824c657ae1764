"""Rows fetched through the filter of fixed size."""

from __future__ import annotations

import pytest

from ledgerloom.llm import asked


@pytest.mark.parametrize("bits", [64, 1 << 26])
def test_rows_of_equal_a_plain_lookup(spark, monkeypatch, bits):
    monkeypatch.setattr(asked, "FILTER_BITS", bits)  # with 64 bits the filter lets every row through
    rows = spark.createDataFrame([(i, str(i)) for i in range(-500, 500)] + [(None, "none"), (7, "again")], "id long, text string")
    wanted = [*range(-500, 500, 7), 7, 7, 10_000, None]
    found = asked.rows_of(rows, spark.createDataFrame([(i,) for i in wanted], "id long"))
    assert sorted(map(tuple, found.select("id", "text").collect())) == sorted(
        (r.id, r.text) for r in rows.collect() if r.id is not None and r.id in wanted)
    assert asked.rows_of(rows, spark.createDataFrame([], "id long")).isEmpty()

"""Fetching the rows of some documents without shuffling those of all."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.operators.changes import FILTER_BITS, bit_is_set, key_filter, placed


def likely_rows(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """All of ``rows`` whose ``id`` is in ``ids``, a table of ids with repeats, and a few others.

    The ids set bits of a filter of fixed size, which each scan task applies to its rows. It stops
    nearly all other rows up to some ten million ids, and fewer with more; a join must follow.
    """
    return placed(rows, "id", FILTER_BITS).join(key_filter(ids, "id", FILTER_BITS), "__word").where(bit_is_set()).select(*rows.columns)


def rows_of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` is in ``ids``; others hardly take part in the shuffle of the join."""
    return likely_rows(rows, ids).join(ids.select("id").distinct(), "id", "left_semi")

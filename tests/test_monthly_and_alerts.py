"""Books kept by month, entries made twice, and overdraft alerts. All books here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from ledgerloom import jobs
from ledgerloom.operators import audits, balances, double_entries
from ledgerloom.operators.double_entries import likely_double_entries
from ledgerloom.operators.ordering import written
from ledgerloom.plans import monthly
from ledgerloom.schema import LEDGER_SCHEMA, RAW_LEDGER_SCHEMA


def files_of(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_monthly_books_answer_any_day(spark, data_dir, scratch):
    led, ros = (f(spark, f"{data_dir}/sf0.001") for f in (jobs.ledger, jobs.roster))
    top = led.agg(F.max("seq")).first()[0]
    late = (F.col("seq") > top // 2) & (F.col("date") >= "2024-03-01") & (F.col("date") < "2024-05-01")
    late = F.coalesce(late, F.lit(False))
    monthly.add_rows(led.where(~late), ros, scratch)
    before = files_of(scratch)
    monthly.add_rows(led.where(late), ros, scratch)
    monthly.add_rows(led.where("false"), ros, scratch)
    after = files_of(scratch)
    assert before.items() <= after.items()
    assert {f.split("month=")[1][:7] for f in after.keys() - before.keys() if "/ledger/" in f} == {"2024-03", "2024-04"}
    assert min(f.split("month=")[1][:7] for f in after.keys() - before.keys() if "/balances/" in f) == "2024-03"
    for day in ("2019-05-05", "2020-01-01", "2024-02-29", "2024-04-17", "2024-12-31", "2031-01-01"):
        assert rows_of(monthly.balances_on(spark, scratch, day)) == rows_of(balances.balances_as_of(led, ros, day))
    plan = monthly.balances_on(spark, scratch, "2024-04-17")._jdf.queryExecution().executedPlan().toString()
    assert "= 2024-04)" in plan.split("PartitionFilters", 1)[1]


def test_monthly_books_finish_a_stopped_run(spark, data_dir, scratch):
    """A run that stored the rows but no balances is finished by the next with the same rows."""
    led, ros = (f(spark, f"{data_dir}/sf0.001") for f in (jobs.ledger, jobs.roster))
    monthly._write_part(led.withColumn("month", monthly.month_of_row(F.col("date"))), f"{scratch}/ledger/version=0")
    monthly.add_rows(led, ros, scratch)
    assert monthly.stored_rows(spark, scratch).count() == led.count()
    last = monthly.month_end_balances(spark, scratch).where(F.col("month") == monthly.UNDATED).select("scout_id", "balance")
    assert rows_of(last) == rows_of(balances.balances_with_bank(led, ros))


@pytest.mark.parametrize("block", [7, 100_000])
def test_double_entries_equal_a_pairwise_check(spark, block):
    rng = random.Random(6)
    rows = []
    for seq in range(400):
        kind = rng.choice(["Fee", "Fee", "Transfer", None])
        ends = [rng.choice([1, 2, None]) for _ in "ab"]
        rows.append((seq, None if rng.random() < 0.05 else dt.datetime(2024, 2, 20, rng.randrange(24)) + dt.timedelta(days=rng.randrange(40)), kind,
                     rng.choice([None, Decimal("5.00"), Decimal("-5.00"), Decimal("5.00")]), rng.choice([[1, 2], [2, 1, 1], [3], [], None]), *ends))
    led = spark.createDataFrame([(s, f"x{s}", d, None, t, a, None, None, ids, x, y, *[None] * 5) for s, d, t, a, ids, x, y in rows], LEDGER_SCHEMA)
    who = lambda r: r[5:] if r[2] == "Transfer" else frozenset(r[4] or [])
    found = {}
    for days in (0, 3):
        expected = set()
        for a in rows:
            like = [b for b in rows if b[0] < a[0] and a[1] and b[1] and a[3] is not None and a[2:4] == b[2:4] and who(a) == who(b)
                    and abs((a[1].date() - b[1].date()).days) <= days]
            if like:
                expected.add((a[0], like[-1][0], abs((a[1].date() - like[-1][1].date()).days)))
        found[days] = {tuple(r) for r in likely_double_entries(led, days, block).collect()}
        assert found[days] == expected and expected
    assert {r[0] for r in found[0]} <= {r[0] for r in found[3]}


def moved_columns(monkeypatch, module, run):
    """The columns that each shuffle moves before ``module`` stores its first rows."""
    plans = []
    monkeypatch.setattr(module, "written", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or written(df, name))
    run()
    return re.findall(r"Exchange (?:range|hash)partitioning\((.*)\)", plans[0])


def test_copies_over_several_ranges_are_found_without_moving_whole_rows(spark, monkeypatch):
    """One large group of copies, beside rows that differ in a null, an empty text or the sign of zero."""
    fields = dict.fromkeys(RAW_LEDGER_SCHEMA.names)
    rows = [fields | {"seq": s, "transaction_id": "T1", "description": "same"} for s in range(500, 0, -1)]
    rows += [fields | {"seq": 600 + i, **other} for i, other in enumerate(
        [{"scout_ids": ""}, {"from_scout_id": ""}, {}, {"amount": 0.0}, {"amount": -0.0}, {"scout_ids": ""}])]
    raw = spark.createDataFrame(rows, RAW_LEDGER_SCHEMA).repartition(5)
    moved = moved_columns(monkeypatch, audits, lambda: audits.repeated_entries(raw))
    assert len(moved) == 1 and "content" in moved[0] and "description" not in moved[0]
    got = {tuple(r) for r in audits.repeated_entries(raw).collect()}
    assert got == {(s, 1, "T1") for s in range(2, 501)} | {(604, 603, None), (605, 600, None)}


def test_like_rows_are_moved_once_whatever_the_days_in_reach(spark, data_dir, monkeypatch):
    led = jobs.ledger(spark, f"{data_dir}/sf0.001")
    moved = moved_columns(monkeypatch, double_entries, lambda: likely_double_entries(led, 300))
    assert len(moved) == 1 and "like" in moved[0] and "seq" in moved[0]

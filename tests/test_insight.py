"""Approximate monitoring figures stay within their error bounds; learned and statistical views
are checked against held-out data and simple laws."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.operators import insight, statements
from ledgerloom.functions.dates import month_of


def test_active_members_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = {r.month: r.active_members for r in jobs.approx_active_members_by_month(spark, base).collect()}
    led, ros = jobs.ledger(spark, base), jobs.roster(spark, base)
    exact = {r.month: r.n for r in statements.roster_postings(led, ros)
             .where(F.col("date").isNotNull())
             .groupBy(month_of(F.col("date")).alias("month"))
             .agg(F.count_distinct("scout_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_amount_quantiles_within_one_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = {r.transaction_type: r for r in jobs.approx_amount_quantiles(spark, base).collect()}
    by_type = collections.defaultdict(list)
    for r in jobs.ledger(spark, base).where(F.col("amount").isNotNull()
                                            & F.col("transaction_type").isNotNull()).collect():
        by_type[r.transaction_type].append(float(r.amount))
    assert set(got) == set(by_type)
    for t, values in by_type.items():
        values.sort()
        assert got[t].rows == len(values)
        for q, est in ((0.5, got[t].p50), (0.9, got[t].p90)):
            need = q * len(values)
            exact = next(v for i, v in enumerate(values, 1) if i >= need)
            assert abs(est - exact) <= 0.01 * abs(exact) + 1e-9, (t, q, est, exact)


def test_type_model_beats_majority_on_held_out_rows(spark, data_dir):
    led = jobs.ledger(spark, f"{data_dir}/sf0.01")
    known = led.where(F.col("transaction_type").isin("EventIncome", "CampoutExpense",
                                                    "EventExpense", "Fee", "Deposit", "Transfer",
                                                    "Other"))
    held = F.xxhash64("seq") % 5 == 0
    model = insight.fit_type_model(known.where(~held))
    test = insight.apply_type_model(model, known.where(held))
    acc = test.select(F.avg((F.col("suggested_type") == F.col("transaction_type")).cast("double"))).first()[0]
    majority = known.where(held).groupBy("transaction_type").count().agg(F.max("count")).first()[0]
    share = majority / known.where(held).count()
    assert acc > share + 0.1, (acc, share)


def test_suggestions_cover_exactly_the_untyped_rows(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    out = jobs.suggest_transaction_type(spark, base)
    led = jobs.ledger(spark, base)
    untyped = led.where(~F.coalesce(F.col("transaction_type").isin(
        "EventIncome", "CampoutExpense", "EventExpense", "Fee", "Deposit", "Transfer", "Other"),
        F.lit(False)))
    assert sorted(r.seq for r in out.collect()) == sorted(r.seq for r in untyped.collect())
    assert out.where(F.col("suggested_type").isNull()).count() == 0


def test_deterministic_flags_match_brute_force(spark, data_dir):
    """Unknown types, self-transfers and unknown members are flagged exactly where a row-by-row
    check in Python finds them."""
    base = f"{data_dir}/odd"
    flagged = {r.seq: set(r.reasons) for r in jobs.flag_unusual_transactions(spark, base).collect()}
    known_types = {"EventIncome", "CampoutExpense", "EventExpense", "Fee", "Deposit", "Transfer",
                   "Other"}
    members = {r.scout_id for r in jobs.roster(spark, base).select("scout_id").collect()}
    for r in jobs.ledger(spark, base).collect():
        reasons = flagged.get(r.seq, set())
        ids = list(r.scout_ids or []) + [i for i in (r.from_scout_id, r.to_scout_id) if i is not None]
        assert ("unknown_type" in reasons) == (r.transaction_type not in known_types), r.seq
        self_transfer = (r.transaction_type == "Transfer" and r.from_scout_id is not None
                         and r.from_scout_id == r.to_scout_id)
        assert ("self_transfer" in reasons) == self_transfer, r.seq
        assert ("unknown_member" in reasons) == any(i not in members for i in ids), r.seq


def test_forecast_runs_weekly_after_history(spark, data_dir):
    out = jobs.forecast_bank_balance(spark, f"{data_dir}/sf0.01", weeks=6).orderBy("week_ahead").collect()
    assert [r.week_ahead for r in out] == [1, 2, 3, 4, 5, 6]
    assert all((b.week_start - a.week_start).days == 7 for a, b in zip(out, out[1:]))
    assert all(r.low <= r.forecast <= r.high for r in out)


def test_forecast_equals_least_squares_on_weekly_closings(spark, data_dir):
    """Brute force: weekly closings and a least-squares line computed locally from daily closings."""
    import datetime as dt

    import numpy as np

    base = f"{data_dir}/sf0.01"
    days = sorted((r.day, float(r.closing)) for r in jobs.daily_bank_balance(spark, base).collect())
    weekly = {}
    for day, closing in days:
        monday = day - dt.timedelta(days=day.weekday())
        weekly[monday] = closing  # days are sorted, so the last one of the week wins
    epoch = dt.date(1970, 1, 5)
    xs = np.array([(w - epoch).days // 7 for w in sorted(weekly)], dtype=float)
    ys = np.array([weekly[w] for w in sorted(weekly)])
    slope, intercept = np.polyfit(xs, ys, 1)
    out = jobs.forecast_bank_balance(spark, base, weeks=4).orderBy("week_ahead").collect()
    last_week = max(weekly)
    for r in out:
        x = xs.max() + r.week_ahead
        assert r.week_start == last_week + dt.timedelta(days=7 * r.week_ahead)
        assert abs(float(r.forecast) - (slope * x + intercept)) < 0.05


def test_unusual_rows_are_not_gathered_by_type(spark, data_dir):
    """However small the tables that Spark may send to all tasks, no join brings all rows of a type together."""
    base = f"{data_dir}/sf0.001"
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = insight.flag_unusual_transactions(jobs.ledger(spark, base), jobs.roster(spark, base))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "SortMergeJoin [transaction_type" not in plan

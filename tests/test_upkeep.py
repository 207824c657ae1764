"""Repairing, closing and merging books, unpaid charges, and reading files in order: laws and odd cases.
All members, addresses and transactions here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import deque
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from ledgerloom import jobs, plans
from ledgerloom.operators import balances, changes, charges, upkeep
from ledgerloom.schema import LEDGER_SCHEMA, ROSTER_SCHEMA


def ledger_of(spark, rows):
    """A typed ledger of (seq, id, date, type, amount, bank, member delta, list, from, to)."""
    return spark.createDataFrame([(s, i, d, None, t, a, b, m, ids, x, y, *[None] * 5) for s, i, d, t, a, b, m, ids, x, y in rows], LEDGER_SCHEMA)


def roster_of(spark, people):
    return spark.createDataFrame([(i, name, 10, "", "Wolf", email, None) for i, name, email in people], ROSTER_SCHEMA)


def test_unpaid_charges_equal_a_queue(spark):
    """Also for a member with most of the rows."""
    rng = random.Random(4)
    rows = []
    for seq in rng.sample(range(3000), 1500):
        day = None if rng.random() < 0.05 else dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randrange(500))
        member = rng.choice([1, 1, 1, 2, 3, 4, 77])
        delta = Decimal(rng.randint(-3000, 2900 if member != 3 else 9000)) / 100
        rows.append((seq, None, day, "Fee", abs(delta), Decimal(0), delta, [member], None, None))
    led, ros = ledger_of(spark, rows), roster_of(spark, [(i, "x", None) for i in (1, 2, 3, 4, 5)])
    end, expected = dt.datetime(2025, 1, 1), []
    for member in (1, 2, 3, 4):
        mine = sorted((r[2], r[0], r[6]) for r in rows if r[7] == [member] and r[2] and r[2] < end)
        money, queue = sum(d for _, _, d in mine if d > 0), deque((s, -d) for _, s, d in mine if d < 0)
        while queue:
            seq, charge = queue.popleft()
            settled = min(money, charge)
            money -= settled
            if settled < charge:
                expected.append((member, seq, charge, charge - settled))
    got = charges.unpaid_charges(led, ros, "2024-12-31")
    assert sorted((r.scout_id, r.seq, r.charge, r.unpaid) for r in got.collect()) == sorted(expected) and expected
    debts = {r.scout_id: -r.balance for r in balances.balances_as_of(led, ros, "2024-12-31").collect() if r.scout_id and r.balance < 0}
    assert {r.scout_id: r.owed for r in got.groupBy("scout_id").agg(F.sum("unpaid").alias("owed")).collect()} == debts


@pytest.mark.parametrize("bits", [64, 1 << 26])
def test_changes_join_as_a_left_join(spark, scratch, monkeypatch, bits):
    """Also where the filter is full and stops nothing; with room, other rows are not shuffled."""
    monkeypatch.setattr(changes, "FILTER_BITS", bits)
    rows = spark.range(5000).select(F.col("id").alias("seq"), F.concat(F.lit("t"), "id").alias("text"))
    spark.range(0, 6000, 50).select(F.col("id").alias("seq"), F.lit("new").alias("new_text")).write.parquet(f"{scratch}/changes")
    some = spark.read.parquet(f"{scratch}/changes")
    got = changes.with_changes(rows, some)
    assert got.columns == ["seq", "text", "new_text"]
    assert sorted(map(tuple, got.collect())) == sorted((i, f"t{i}", None if i % 50 else "new") for i in range(5000))


def test_repairing_again_changes_nothing(spark, data_dir, scratch):
    first = plans.repair_ledger(spark, f"{data_dir}/odd", f"{scratch}/a")
    ids = first.select("transaction_id")
    assert ids.where("transaction_id is null").isEmpty() and ids.distinct().count() == first.count()
    removed, raw = spark.read.parquet(f"{scratch}/a/removed"), jobs.raw_ledger(spark, f"{data_dir}/odd")
    assert removed.count() + first.count() == raw.count() and set(removed.columns) >= set(raw.columns)
    jobs.roster(spark, f"{data_dir}/odd").write.parquet(f"{scratch}/a/roster.parquet")
    again = plans.repair_ledger(spark, f"{scratch}/a", f"{scratch}/b")
    assert again.where("old_id <> transaction_id").isEmpty() and again.count() == first.count()
    assert spark.read.parquet(f"{scratch}/b/removed").isEmpty()


def test_new_ids_go_to_later_holders(spark):
    rows = spark.createDataFrame([(5, "MANUAL"), (3, "MANUAL"), (4, None), (9, " "), (7, "manual"), (6, "MANUAL")], "seq long, transaction_id string")
    assert {r.seq: r.new_id for r in upkeep.own_transaction_ids(rows.repartition(5), 998).collect()} == {
        4: "TXN-998", 5: "TXN-999", 6: "TXN-1000", 9: "TXN-1001"}


def test_closed_books_keep_every_balance(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    before = rows_of(balances.balances_with_bank(jobs.ledger(spark, base), jobs.roster(spark, base)))
    for day in ("2019-12-31", "2023-02-28", "2030-01-01"):
        out = f"{scratch}/{day}"
        plans.close_books(spark, base, day, out)
        closed = jobs.ledger(spark, out)
        assert rows_of(balances.balances_with_bank(closed, jobs.roster(spark, out))) == before
        archive = spark.read.parquet(f"{out}/archive")
        openings = closed.where("description = 'Opening balance'")
        assert archive.columns == jobs.raw_ledger(spark, base).columns
        assert archive.count() + closed.count() - openings.count() == jobs.ledger(spark, base).count()
        assert closed.select("seq").distinct().count() == closed.count()
        assert openings.join(archive, "transaction_id", "left_semi").isEmpty()


def test_merged_members(spark, scratch):
    ros = roster_of(spark, [(1, "Zoé  Lind", "Z@example.org "), (4, " ZOÉ LIND", "z@EXAMPLE.org"), (4, " ZOÉ LIND", "z@EXAMPLE.org"),
                            (9, "Zoé\tLind", "z@example.org"), (2, "Zoé Lind", None), (3, "Zoé Lind", " "), (5, None, "z@example.org"), (6, "Zoe Lind", "z@example.org")])
    led = ledger_of(spark, [(1, "a", None, "Fee", None, None, Decimal(-5), [9, 1, 7, 4, 2], None, None), (2, "b", None, "Transfer", Decimal(8), None, None, [], 4, 9),
                            (3, "c", None, "Transfer", Decimal(3), None, None, None, 9, 2), (4, "d", None, "Other", None, Decimal(1), None, [], None, None)])
    led.write.parquet(f"{scratch}/books/ledger.parquet")
    ros.write.parquet(f"{scratch}/books/roster.parquet")
    merged = {r.scout_id: (r.absorbed, r.balance) for r in plans.merge_duplicate_members(spark, f"{scratch}/books", f"{scratch}/out").collect()}
    assert merged == {1: (2, Decimal(-18)), 2: (0, Decimal(-2)), 3: (0, 0), 5: (0, 0), 6: (0, 0)}
    assert {r.scout_id: r.survivor for r in spark.read.parquet(f"{scratch}/out/absorbed").collect()} == {4: 1, 9: 1}
    rewritten = {r.seq: (r.scout_ids, r.from_scout_id, r.to_scout_id) for r in jobs.ledger(spark, f"{scratch}/out").collect()}
    assert rewritten == {1: ([1, 1, 7, 1, 2], None, None), 2: ([], 1, 1), 3: (None, 1, 2), 4: ([], None, None)}
    again = plans.merge_duplicate_members(spark, f"{scratch}/out", f"{scratch}/again")
    assert {r.scout_id: (r.absorbed, r.balance) for r in again.collect()} == {i: (0, b) for i, (_, b) in merged.items()}


def test_merging_keeps_the_sum_of_balances(spark, data_dir, scratch):
    base = f"{data_dir}/odd"
    merged = plans.merge_duplicate_members(spark, base, scratch + "/m")
    assert merged.agg(F.sum("balance")).first()[0] == jobs.member_balances(spark, base).agg(F.sum("balance")).first()[0]
    assert rows_of(jobs.member_balances(spark, scratch + "/m")) == rows_of(merged.select("scout_id", "balance"))


@pytest.mark.parametrize("by", ["date", "amount", "transaction_type"])
def test_order_of_a_listing_changes_only_positions(spark, data_dir, by):
    listed = [jobs.report_listing(spark, f"{data_dir}/odd", by=by, descending=d).toPandas().sort_values("position") for d in (True, False)]
    assert set(listed[0].seq) == set(listed[1].seq) and listed[0].position.tolist() == [*range(1, len(listed[0]) + 1)]
    for rows, descending in zip(listed, (True, False)):
        values = rows[by].dropna().tolist()
        assert rows[by].head(len(values)).notna().all() and values == sorted(values, reverse=descending)


@pytest.mark.parametrize("kind", ["csv", "parquet"])
def test_old_ledgers_are_numbered_in_file_order(spark, scratch, kind):
    lines = spark.range(4000, numPartitions=3).select(F.col("id").cast("string").alias("description"), F.lit("2024-01-01").alias("date"),
                                                      F.lit("1.0").alias("amount"), F.lit("Dues").alias("category"))
    lines.write.options(header=True).format(kind).save(f"{scratch}/ledger.{kind}")
    got = jobs.ledger(spark, scratch).select("seq", "transaction_id", "description").collect()
    assert {(r.seq, r.transaction_id) for r in got} == {(int(r.description) + 1, f"TXN-{int(r.description) + 1:03d}") for r in got}


def test_dates_must_match_as_a_whole(spark):
    from ledgerloom.functions import parse_ledger_date
    texts = ["2025-01-01", "2025-01-01\n", "2025-01-01 10:00:00\r\n", "2025-01-01 10:00:00 ", "\n2025-01-01", "2025-01-01 10:00:00"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_ledger_date("t").isNotNull()).collect()
    assert [r[0] for r in got] == [True, False, False, False, False, True]


def test_statements_of_members_without_lines(spark, data_dir):
    none = plans.export_statements(spark, f"{data_dir}/sf0.001", ids=[1_000_000_007])
    assert none.collect() == [] and none.columns == ["scout_id", "file_name", "lines"]


@pytest.mark.parametrize("job", [jobs.financial_position, jobs.fund_balance, jobs.balances_as_of])
def test_bank_and_members_come_from_one_scan(spark, data_dir, job):
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("scout_delta#") and sum("parquet" in line and "scout_delta" in line for line in plan.split("\n")) == 1


def test_a_busy_member_is_split_by_name(spark, data_dir, scratch):
    """The join of ids with names can split one member's rows over tasks when nothing is broadcast."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    rows = [(i, None, None, "Fee", None, None, None, [1, i % 50 + 2], None, None) for i in range(30000)]
    ledger_of(spark, rows).repartition(8).write.parquet(f"{scratch}/hot")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        from ledgerloom.operators.views import participant_names
        names = participant_names(spark.read.parquet(f"{scratch}/hot"), roster_of(spark, [(i, f"m{i}", None) for i in range(1, 60)]))
        names.collect()
        assert "skew=true" in names._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)

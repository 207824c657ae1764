"""Accounting laws over generated ledgers (made-up rows, including odd ones: null amounts, blank
and junk member lists, unknown members, undated rows, repeated ids)."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.operators import balances, timeline
from ledgerloom.sources import scan_ledger

TYPES = ["EventIncome", "CampoutExpense", "EventExpense", "Fee", "Deposit", "Transfer", "Other",
         " fee", None, "Refund"]
MEMBERS = [1, 2, 3, 4]

money = st.one_of(st.none(), st.decimals(min_value=-500, max_value=500, places=2,
                                         allow_nan=False, allow_infinity=False).map(float))
member_text = st.sampled_from(["1", "2.0", " 3 ", "4", "99", "0", "", "nan", None, "x"])
list_text = st.lists(st.sampled_from(["1", "2", "3", "4", "99", "2.0", "", "nan"]), max_size=4).map(
    ",".join) | st.sampled_from([None, "1;2", "1,x"])
date_text = st.sampled_from(["2025-01-01", "2025-01-02", "2025-01-02 10:00:00", "2025-02-30",
                             None, "TBD", "2024-12-31"])
row = st.tuples(st.sampled_from(TYPES), money, money, money, list_text, member_text, member_text,
                date_text)

SCHEMA = ("transaction_type string, amount double, bank_delta double, scout_delta double, "
          "scout_ids string, from_scout_id string, to_scout_id string, date string, seq long")


def _books(spark, rows):
    data = [r + (i + 1,) for i, r in enumerate(rows)]
    ledger = scan_ledger(spark.createDataFrame(data, SCHEMA))
    roster = spark.createDataFrame([(m, f"Member {m}") for m in MEMBERS] + [(2, "Member 2")],
                                   "scout_id long, name string")
    return ledger, roster


SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


@SETTINGS
@given(rows=st.lists(row, min_size=1, max_size=25), cut=st.integers(min_value=0, max_value=25))
def test_incremental_update_equals_replay(spark, rows, cut):
    ledger, roster = _books(spark, rows)
    snapshot = balances.balances_with_bank(ledger.where(F.col("seq") <= cut), roster)
    updated = balances.apply_new_rows(snapshot, ledger.where(F.col("seq") > cut), roster)
    full = balances.balances_with_bank(ledger, roster)
    assert sorted(map(tuple, updated.collect()), key=str) == sorted(map(tuple, full.collect()),
                                                                    key=str)


@SETTINGS
@given(rows=st.lists(row, min_size=1, max_size=25))
def test_headline_laws(spark, rows):
    ledger, roster = _books(spark, rows)
    head = balances.financial_position(ledger, roster).first()
    assert head.gross_assets == 2 * head.bank - head.positive_total
    running = timeline.running_bank_balance(ledger).orderBy(F.col("position").desc()).first()
    assert running.running == head.bank
    held = sum(r.balance for r in balances.member_balances(ledger, roster).collect())
    assert head.fund == head.bank - held


@SETTINGS
@given(rows=st.lists(row, min_size=0, max_size=15),
       transfers=st.lists(st.tuples(st.sampled_from(MEMBERS), st.sampled_from(MEMBERS),
                                    st.decimals(min_value=0, max_value=100, places=2)),
                          min_size=1, max_size=5))
def test_transfers_between_members_keep_the_member_total(spark, rows, transfers):
    ledger, roster = _books(spark, rows)
    before = sum(r.balance for r in balances.member_balances(ledger, roster).collect())
    extra = [("Transfer", float(a), 0.0, 0.0, None, str(f), str(t), "2025-01-05")
             for f, t, a in transfers]
    more, _ = _books(spark, rows + extra)
    after = sum(r.balance for r in balances.member_balances(more, roster).collect())
    assert after == before
    assert isinstance(after, Decimal) or after == 0


@SETTINGS
@given(rows=st.lists(row, min_size=1, max_size=25), parts=st.integers(min_value=1, max_value=7))
def test_partitioning_and_row_order_never_change_results(spark, rows, parts):
    from ledgerloom.operators import statements

    ledger, roster = _books(spark, rows)
    shuffled = ledger.repartition(parts).orderBy(F.rand(seed=parts))

    def same(f):
        a = sorted(map(tuple, f(ledger).collect()), key=str)
        b = sorted(map(tuple, f(shuffled).collect()), key=str)
        assert a == b

    same(lambda led: balances.balances_with_bank(led, roster))
    same(lambda led: statements.member_statements(led, roster).select("scout_id", "seq",
                                                                      "position"))
    same(lambda led: timeline.running_bank_balance(led))

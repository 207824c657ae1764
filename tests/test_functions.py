"""Value rules: member ids and lists, transaction numbers, dates, money and report text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import (
    cents,
    money_text,
    parse_ledger_date,
    parse_member_id,
    parse_member_list,
    transaction_number,
)
from ledgerloom.operators.views import initials


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_single_ids(spark):
    values = ["2", "2.0", "2.9", "-2.9", "1e2", " 7 ", "", "nan", "None", "abc", "inf", None, "0"]
    assert _one(spark, parse_member_id, values) == [2, 2, 2, -2, 100, 7, None, None, None, None,
                                                    None, None, 0]


def test_member_lists(spark):
    values = ["1.0", "1, 2", "1,,2", "1,nan,2", "1,1", "1,x", "1;2", "None", "", None, "nan",
              "3,1,3,", " 12.0 "]
    assert _one(spark, parse_member_list, values) == [
        [1], [1, 2], [1, 2], [1, 2], [1, 1], [], [], [], [], [], [], [3, 1, 3], [12]]


def test_transaction_numbers(spark):
    values = ["TXN-0042", "TXN-1-2", "TXN001", "TXN-", "TXN-7x", "MANUAL", None, "X- 12 ", "A-+5"]
    assert _one(spark, transaction_number, values) == [42, 1, None, None, None, None, None, 12, 5]


def test_dates(spark):
    values = ["2025-02-19", "2025-02-19 13:04:05", "2024-02-30", "02/19/2025", "TBD", "", None,
              "2024-1-5", "2025-02-19 25:00:00", "2025-02-19 10:00:60", " 2025-02-19"]
    got = _one(spark, parse_ledger_date, values)
    assert got[:2] == [dt.datetime(2025, 2, 19), dt.datetime(2025, 2, 19, 13, 4, 5)]
    assert got[2:] == [None] * 9


def test_money_rounds_half_up_from_decimal_text(spark):
    values = [1.005, 2.675, -0.125, 12.345, None, float("nan"), 1e20]
    assert _one(spark, cents, values, "double") == [
        Decimal("1.01"), Decimal("2.68"), Decimal("-0.13"), Decimal("12.35"), None, None, None]


def test_money_text(spark):
    values = [Decimal("1234.50"), Decimal("-15"), None, Decimal("0"), Decimal("-1234567.89")]
    assert _one(spark, money_text, values, "decimal(18,2)") == [
        "$1,234.50", "-$15.00", "$0.00", "$0.00", "-$1,234,567.89"]


def test_initials(spark):
    values = ["ann b cole", "solo", "  ", None, "émile zola", "a  b"]
    assert _one(spark, initials, values) == ["AB", "S", "", "", "ÉZ", "AB"]


@pytest.mark.parametrize("pattern,expected", [("e.g", 4), ("TWO", 1), ("", 4), ("ø", 1)])
def test_search_is_case_blind_regex(spark, pattern, expected):
    from ledgerloom.operators.members import member_count
    # Made-up members for the test.
    roster = spark.createDataFrame(
        [(1, "Member One", "Eagle"), (2, "Member Two", "Eagle"), (3, "Øyvind Three", "Eagle"),
         (4, None, "Eagle"), (4, None, "Eagle")], "scout_id long, name string, patrol string")
    assert member_count(roster, pattern).first().members == expected


def test_plain_and_odd_member_lists(spark):
    """Lists that are cast as a whole give what items read one by one do, at any length."""
    lists = {"3,14": [3, 14], "007": [7], ",1": [1], "1,,2": [1, 2], "1,x": [], "1, 2": [1, 2], "1\n": [1], "999999999999999999,3": [999999999999999999, 3],
             "9223372036854775807": [9223372036854775807], "0000000000000000000012": [12], ",".join(["12"] * 100_000): [12] * 100_000}
    rows = spark.createDataFrame([(k,) for k in lists], "t string")
    assert {r.t: r.ids for r in rows.select("t", parse_member_list("t").alias("ids")).collect()} == lists

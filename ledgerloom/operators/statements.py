"""Per-member statements and everything read from them.

A row is on a member's statement when, for a Transfer, the member is an endpoint, and otherwise
when the member is listed; a repeated id lists the row once and zero-delta rows count. All members
are processed in one pass: rows are exploded to (member, row) pairs and semi-joined to the roster.
Per-member numbering and running balances go through ``sequence``, so a member with a large share
of the ledger is spread over many tasks instead of one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom import sql_spec as spec
from ledgerloom.functions.dates import as_day, midnight, month_of
from ledgerloom.functions.money import TOTAL, total
from ledgerloom.operators.balances import member_ids
from ledgerloom.operators.ordering import Order, asc, sequence
from ledgerloom.operators.postings import expand_postings, is_transfer, posting_legs

def newest_first() -> list[Order]:
    """Date descending with undated rows last, ties by ``seq`` ascending."""
    return [Order("date", descending=True), asc("seq")]


def oldest_first() -> list[Order]:
    """Date ascending with undated rows last, ties by ``seq`` ascending."""
    return [Order("date"), asc("seq")]


def statement_members():
    """The members whose statement a row belongs on, each once."""
    endpoints = F.filter(F.array(F.col("from_scout_id"), F.col("to_scout_id")),
                         lambda x: x.isNotNull())
    listed = F.coalesce(F.col("scout_ids"), F.array().cast("array<bigint>"))
    return F.array_distinct(F.when(is_transfer(), endpoints).otherwise(listed))


def statement_rows(ledger: DataFrame, roster: DataFrame, cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per roster member and ledger row on that member's statement."""
    keep = ["seq", "date", *[c for c in cols if c not in ("seq", "date")]]
    pairs = ledger.select(*keep, F.explode(statement_members()).alias("scout_id"))
    return pairs.join(roster.select("scout_id"), "scout_id", "left_semi")


def member_statements(ledger: DataFrame, roster: DataFrame,
                      cols: tuple[str, ...] = ("transaction_id",), slices: int | None = None) -> DataFrame:
    """Every member's statement at once, numbered newest first (null dates last, ties by seq).

    One slice numbers each member's lines in one task, which suits statements that one task must write anyway.
    """
    rows = statement_rows(ledger, roster, cols)
    return sequence(rows, newest_first(), partition_by=["scout_id"], slices=slices)


def roster_postings(ledger: DataFrame, roster: DataFrame,
                    keep: tuple[str, ...] = ("seq", "date")) -> DataFrame:
    """Postings that reach a roster member."""
    return expand_postings(ledger, keep).join(roster.select("scout_id"), "scout_id", "left_semi")


def member_running_balances(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """Each member's balance after every row that posts to it, in date order (null dates last,
    ties by seq). ``delta`` is the row's net posting to the member."""
    per_row = (roster_postings(ledger, roster)
               .groupBy("scout_id", "seq", "date")
               .agg(F.sum("delta").cast("decimal(18,2)").alias("delta")))
    ranked = sequence(per_row, oldest_first(), partition_by=["scout_id"], position=None,
                      running={"running": F.col("delta")})
    return ranked.select("scout_id", "seq", "date", "delta", "running")


def first_overdrawn_date(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """For each member ever below zero, the first row after which the balance was negative.

    The earliest qualifying row is picked by a ``min`` over an ordering struct (undated rows sort
    last), a partial aggregate, so no member's rows are gathered in one place.
    """
    below = member_running_balances(ledger, roster).where(F.col("running") < 0)
    first = below.groupBy("scout_id").agg(F.min(F.struct(
        F.col("date").isNull().alias("undated"), F.col("date"), F.col("seq"),
        F.col("running"))).alias("f"))
    return first.select("scout_id", F.col("f.seq").alias("seq"), F.col("f.date").alias("date"),
                        F.col("f.running").alias("running"))


def member_entries(ledger: DataFrame) -> DataFrame:
    """Each row's effects on members as one stream of entries, from a single expansion: one entry
    per posting (``posting`` set) and one per member whose statement lists the row
    (``on_statement`` true), with the row's ``date`` and stored ``scout_delta``. Per-member
    summaries aggregate these once instead of joining separate statement and posting passes."""
    legs = F.transform(
        F.filter(posting_legs(), lambda leg: leg["scout_id"].isNotNull()),
        lambda leg: F.struct(leg["scout_id"].alias("scout_id"), leg["delta"].alias("posting"),
                             F.lit(False).alias("on_statement")))
    listed = F.transform(
        statement_members(),
        lambda i: F.struct(i.alias("scout_id"), F.lit(None).cast("decimal(18,2)").alias("posting"),
                           F.lit(True).alias("on_statement")))
    return ledger.select("date", "scout_delta", F.inline(F.concat(legs, listed)))


def _per_member(ledger: DataFrame, roster: DataFrame, *aggs) -> DataFrame:
    """Aggregate member entries per member and keep every roster member (missing ones get nulls)."""
    sums = member_entries(ledger).groupBy("scout_id").agg(*aggs)
    return member_ids(roster).join(sums, "scout_id", "left")


def _on_statement():
    return F.col("on_statement")


def _posting():
    return F.col("posting")


def member_activity_summary(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """Per member: statement lines, money in, money out, balance and last dated activity."""
    out = _per_member(
        ledger, roster,
        F.count(F.when(_on_statement(), True)).alias("lines"),
        F.max(F.when(_on_statement(), F.col("date"))).alias("last_date"),
        total(F.when(_posting() > 0, _posting())).alias("credits"),
        total(F.when(_posting() < 0, _posting())).alias("debits"))
    zero = F.lit(0).cast(TOTAL)
    credits = F.coalesce(F.col("credits"), zero)
    debits = F.coalesce(F.col("debits"), zero)
    return out.select("scout_id",
                      F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
                      credits.alias("credits"), debits.alias("debits"),
                      (credits + debits).cast(TOTAL).alias("balance"),
                      F.col("last_date"))


def dormant_members(ledger: DataFrame, roster: DataFrame, as_of: str | dt.date,
                    days: int) -> DataFrame:
    """Members with no statement row dated from midnight ``days`` days before ``as_of`` up to the
    end of ``as_of``; ``last_date`` is their latest dated row up to the end of ``as_of``."""
    end = midnight(as_day(as_of) + dt.timedelta(days=1))
    start = midnight(as_day(as_of) - dt.timedelta(days=days))
    seen = _on_statement() & (F.col("date") < end)
    out = _per_member(
        ledger, roster,
        F.max(F.when(seen, F.col("date"))).alias("last_date"),
        F.count(F.when(seen & (F.col("date") >= start), True)).alias("recent"),
        total(_posting()).alias("balance"))
    return (out.where(F.coalesce(F.col("recent"), F.lit(0)) == 0)
            .select("scout_id", "last_date",
                    F.coalesce(F.col("balance"), F.lit(0).cast(TOTAL)).alias("balance")))


def report_reconciliation(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """Per member: stored ``scout_delta`` summed once per statement row, the true balance, and
    the difference. Transfers add their stored value (usually 0), so the two rarely agree."""
    out = _per_member(
        ledger, roster,
        total(F.when(_on_statement(), F.col("scout_delta"))).alias("statement_total"),
        total(_posting()).alias("balance"))
    zero = F.lit(0).cast(TOTAL)
    st = F.coalesce(F.col("statement_total"), zero)
    bal = F.coalesce(F.col("balance"), zero)
    return out.select("scout_id", st.alias("statement_total"), bal.alias("balance"),
                      (bal - st).cast(TOTAL).alias("difference"))


def member_period_change(ledger: DataFrame, roster: DataFrame, start: str | dt.date,
                         end: str | dt.date) -> DataFrame:
    """Opening balance, money in, money out and closing balance for a day range."""
    lo = midnight(as_day(start))
    hi = midnight(as_day(end) + dt.timedelta(days=1))
    p = roster_postings(ledger, roster).where(F.col("date").isNotNull())
    inside = (F.col("date") >= lo) & (F.col("date") < hi)
    sums = p.groupBy("scout_id").agg(
        total(F.when(F.col("date") < lo, F.col("delta"))).alias("opening"),
        total(F.when(inside & (F.col("delta") > 0), F.col("delta"))).alias("credits"),
        total(F.when(inside & (F.col("delta") < 0), F.col("delta"))).alias("debits"))
    zero = F.lit(0).cast(TOTAL)
    out = member_ids(roster).join(sums, "scout_id", "left")
    o, c, d = (F.coalesce(F.col(n), zero) for n in ("opening", "credits", "debits"))
    return out.select("scout_id", o.alias("opening"), c.alias("credits"), d.alias("debits"),
                      (o + c + d).cast(TOTAL).alias("closing"))


def member_month_end_balances(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """Each roster member's balance at the end of every calendar month in which it had dated
    postings: the sum of its postings dated before the next month began (undated rows never
    count). Per member the series has one row per active month, so the running window over it is
    bounded by the calendar span, whatever the member's share of the ledger."""
    monthly = (roster_postings(ledger, roster).where(F.col("date").isNotNull())
               .groupBy("scout_id", month_of(F.col("date")).alias("month"))
               .agg(F.sum("delta").alias("net")))
    upto = Window.partitionBy("scout_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.select("scout_id", "month", F.sum("net").over(upto).cast(TOTAL).alias("closing"))


# What the jobs above return, stated in SQL (DuckDB) over the stored tables registered as
# views under their own names; the tests compare each job with its statement.

MEMBER_STATEMENTS_SQL = spec.BOOKS + """SELECT scout_id, seq,
  row_number() OVER (PARTITION BY scout_id ORDER BY date DESC NULLS LAST, seq) AS position,
  transaction_id, date FROM stmt"""

MEMBER_RUNNING_BALANCES_SQL = spec.BOOKS + "SELECT scout_id, seq, date, delta, running FROM running"

FIRST_OVERDRAWN_DATE_SQL = spec.BOOKS + """SELECT scout_id, seq, date, running FROM (
  SELECT *, row_number() OVER (PARTITION BY scout_id ORDER BY date ASC NULLS LAST, seq) AS rn
  FROM running WHERE running < 0) WHERE rn = 1"""

MEMBER_ACTIVITY_SUMMARY_SQL = spec.BOOKS + f"""
, lines AS (SELECT scout_id, count(*) AS lines, max(date) AS last_date FROM stmt GROUP BY scout_id),
money AS (SELECT scout_id, {spec.total_sql('delta) FILTER (WHERE delta > 0')} AS credits,
                 {spec.total_sql('delta) FILTER (WHERE delta < 0')} AS debits
          FROM postings WHERE scout_id IN (SELECT scout_id FROM members) GROUP BY scout_id)
SELECT m.scout_id, coalesce(l.lines, 0) AS lines,
  coalesce(y.credits, CAST(0 AS DECIMAL(28,2))) AS credits,
  coalesce(y.debits, CAST(0 AS DECIMAL(28,2))) AS debits,
  CAST(coalesce(y.credits, 0) + coalesce(y.debits, 0) AS DECIMAL(28,2)) AS balance, l.last_date
FROM members m LEFT JOIN lines l USING (scout_id) LEFT JOIN money y USING (scout_id)"""

DORMANT_MEMBERS_SQL = spec.BOOKS + f"""
, seen AS (SELECT scout_id, max(date) AS last_date, count(*) FILTER (WHERE date >= {spec.DORMANT_START}) AS recent
           FROM stmt WHERE date < {spec.DORMANT_END} GROUP BY scout_id)
SELECT b.scout_id, s.last_date, b.balance FROM balances b LEFT JOIN seen s USING (scout_id)
WHERE coalesce(s.recent, 0) = 0"""

REPORT_RECONCILIATION_SQL = spec.BOOKS + f"""
, st AS (SELECT scout_id, {spec.total_sql('scout_delta')} AS statement_total FROM stmt GROUP BY scout_id)
SELECT b.scout_id, coalesce(st.statement_total, CAST(0 AS DECIMAL(28,2))) AS statement_total, b.balance,
  CAST(b.balance - coalesce(st.statement_total, 0) AS DECIMAL(28,2)) AS difference
FROM balances b LEFT JOIN st USING (scout_id)"""

MEMBER_PERIOD_CHANGE_SQL = spec.BOOKS + f"""
, sums AS (SELECT scout_id,
    {spec.total_sql(f'delta) FILTER (WHERE date < {spec.PERIOD_LO}')} AS opening,
    {spec.total_sql(f'delta) FILTER (WHERE date >= {spec.PERIOD_LO} AND date < {spec.PERIOD_HI} AND delta > 0')} AS credits,
    {spec.total_sql(f'delta) FILTER (WHERE date >= {spec.PERIOD_LO} AND date < {spec.PERIOD_HI} AND delta < 0')} AS debits
  FROM postings WHERE date IS NOT NULL AND scout_id IN (SELECT scout_id FROM members) GROUP BY scout_id)
SELECT m.scout_id, coalesce(s.opening, CAST(0 AS DECIMAL(28,2))) AS opening,
  coalesce(s.credits, CAST(0 AS DECIMAL(28,2))) AS credits,
  coalesce(s.debits, CAST(0 AS DECIMAL(28,2))) AS debits,
  CAST(coalesce(s.opening, 0) + coalesce(s.credits, 0) + coalesce(s.debits, 0) AS DECIMAL(28,2)) AS closing
FROM members m LEFT JOIN sums s USING (scout_id)"""

MEMBER_MONTH_END_BALANCES_SQL = spec.BOOKS + """
, monthly AS (SELECT scout_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(delta) AS net
              FROM postings WHERE date IS NOT NULL AND scout_id IN (SELECT scout_id FROM members)
              GROUP BY 1, 2)
SELECT scout_id, month, CAST(sum(net) OVER (PARTITION BY scout_id ORDER BY month) AS DECIMAL(28,2))
  AS closing FROM monthly"""

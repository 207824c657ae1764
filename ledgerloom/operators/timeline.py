"""Time series and breakdowns of the ledger: daily and running bank balance, monthly and per-type
totals, transfer flows, fees per patrol, and approximate monitoring figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom import sql_spec as spec
from ledgerloom.functions.dates import day_of, month_of
from ledgerloom.functions.money import TOTAL, total
from ledgerloom.operators.ordering import sequence
from ledgerloom.operators.postings import is_transfer
from ledgerloom.operators.statements import oldest_first, roster_postings
from ledgerloom.sources.roster import distinct_members


def running_bank_balance(ledger: DataFrame) -> DataFrame:
    """The bank balance after every row in date order (null dates last, ties by seq)."""
    ranked = sequence(ledger.select("seq", "date", "bank_delta"), oldest_first(),
                      running={"running": F.coalesce(F.col("bank_delta"), F.lit(0))})
    return ranked.select("seq", "position", "date", "running")


def daily_net(ledger: DataFrame) -> DataFrame:
    """Per calendar day with dated rows: the net bank movement."""
    return (ledger.where(F.col("date").isNotNull())
            .groupBy(day_of(F.col("date")).alias("day"))
            .agg(total(F.col("bank_delta")).alias("net")))


def with_closing(days: DataFrame) -> DataFrame:
    """Add the closing balance to per-day nets. The input holds one row per calendar day, so its
    size is bounded by the calendar span, not by the ledger; one ordered window over it is cheap."""
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("day", "net", F.sum("net").over(upto).cast(TOTAL).alias("closing"))


def daily_bank_balance(ledger: DataFrame) -> DataFrame:
    """Net movement and closing bank balance for every day with dated rows; back-dated rows count
    in their own day and undated rows nowhere."""
    return with_closing(daily_net(ledger))


def monthly_type_totals(ledger: DataFrame) -> DataFrame:
    """Per calendar month and trimmed type: rows, amounts, bank and member effects (per row)."""
    return (ledger.where(F.col("date").isNotNull() & F.col("transaction_type").isNotNull())
            .groupBy(month_of(F.col("date")).alias("month"), "transaction_type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("transactions"),
                 total(F.col("amount")).alias("amount_total"),
                 total(F.col("bank_delta")).alias("bank_total"),
                 total(F.col("scout_delta")).alias("member_total")))


def type_totals(ledger: DataFrame) -> DataFrame:
    """Per non-null trimmed type: row count and the sum of absolute amounts (null as 0)."""
    return (ledger.where(F.col("transaction_type").isNotNull())
            .groupBy("transaction_type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("transactions"),
                 total(F.abs(F.col("amount"))).alias("total")))


def type_breakdown(ledger: DataFrame) -> DataFrame:
    """Absolute amount per type and its share of all types (null when everything sums to 0).
    The window runs over the per-type totals only: one row per distinct type."""
    t = type_totals(ledger)
    grand = F.sum("total").over(Window.partitionBy())
    share = F.when(grand != 0, F.col("total").cast("double") / grand.cast("double"))
    return t.select("transaction_type", "total", share.alias("share"))


def transfer_flows(ledger: DataFrame) -> DataFrame:
    """Transfers per ordered (from, to) pair with both ends present, even if equal or unknown."""
    return (ledger.where(is_transfer() & F.col("from_scout_id").isNotNull()
                         & F.col("to_scout_id").isNotNull())
            .groupBy("from_scout_id", "to_scout_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("transfers"),
                 total(F.col("amount")).alias("amount_total")))


def patrol_monthly_fees(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """Fee postings to roster members per stored patrol (null its own group) and month."""
    fees = ledger.where((F.col("transaction_type") == "Fee") & F.col("date").isNotNull())
    p = roster_postings(fees, roster)
    patrols = distinct_members(roster).select("scout_id", "patrol")
    return (p.join(patrols, "scout_id")
            .groupBy("patrol", month_of(F.col("date")).alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("postings"),
                 total(F.col("delta")).alias("fee_total")))


# Relative standard deviation asked of the distinct-count sketch (HyperLogLog++).
ACTIVE_MEMBERS_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1 / accuracy of each type's rows.
QUANTILE_ACCURACY = 100_000


def approx_active_members_by_month(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """Estimated distinct roster members posted to per month, from a mergeable sketch, so
    per-task sketches are combined instead of shipping member ids."""
    p = roster_postings(ledger, roster, keep=("date",)).where(F.col("date").isNotNull())
    return (p.groupBy(month_of(F.col("date")).alias("month"))
            .agg(F.approx_count_distinct("scout_id", ACTIVE_MEMBERS_RSD).cast("double")
                 .alias("active_members")))


def approx_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Per type: exact row count and sketched median and 90th percentile of signed amounts."""
    rows = ledger.where(F.col("amount").isNotNull() & F.col("transaction_type").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    agg = rows.groupBy("transaction_type").agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                               q.alias("q"))
    return agg.select("transaction_type", "rows", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"))


# What the jobs above return, stated in SQL (DuckDB) over the stored tables registered as
# views under their own names; the tests compare each job with its statement.

RUNNING_BANK_BALANCE_SQL = spec.BOOKS + """SELECT seq,
  row_number() OVER (ORDER BY date ASC NULLS LAST, seq) AS position, date,
  CAST(sum(coalesce(bank_delta, 0)) OVER (ORDER BY date ASC NULLS LAST, seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running
FROM typed_ledger"""

DAILY_BANK_BALANCE_SQL = spec.BOOKS + spec.DAILY

MONTHLY_TYPE_TOTALS_SQL = spec.BOOKS + f"""SELECT CAST(date_trunc('month', date) AS DATE) AS month,
  transaction_type, count(*) AS transactions, {spec.total_sql('amount')} AS amount_total,
  {spec.total_sql('bank_delta')} AS bank_total, {spec.total_sql('scout_delta')} AS member_total
FROM typed_ledger WHERE date IS NOT NULL AND transaction_type IS NOT NULL GROUP BY 1, 2"""

TYPE_TOTALS_SQL = spec.BOOKS + f"""SELECT transaction_type, count(*) AS transactions,
  {spec.total_sql('abs(amount)')} AS total FROM typed_ledger WHERE transaction_type IS NOT NULL GROUP BY 1"""

TYPE_BREAKDOWN_SQL = spec.BOOKS + f"""SELECT transaction_type, total,
  CASE WHEN sum(total) OVER () <> 0 THEN CAST(total AS DOUBLE) / CAST(sum(total) OVER () AS DOUBLE) END
    AS share
FROM (SELECT transaction_type, {spec.total_sql('abs(amount)')} AS total FROM typed_ledger
      WHERE transaction_type IS NOT NULL GROUP BY 1)"""

TRANSFER_FLOWS_SQL = spec.BOOKS + f"""SELECT from_scout_id, to_scout_id, count(*) AS transfers,
  {spec.total_sql('amount')} AS amount_total FROM typed_ledger
WHERE transaction_type = 'Transfer' AND from_scout_id IS NOT NULL AND to_scout_id IS NOT NULL GROUP BY 1, 2"""

PATROL_MONTHLY_FEES_SQL = spec.BOOKS + f"""SELECT r.patrol, CAST(date_trunc('month', p.date) AS DATE) AS month,
  count(*) AS postings, {spec.total_sql('p.delta')} AS fee_total
FROM postings p JOIN typed_ledger t USING (seq) JOIN roster_one r ON r.scout_id = p.scout_id
WHERE t.transaction_type = 'Fee' AND p.date IS NOT NULL GROUP BY 1, 2"""

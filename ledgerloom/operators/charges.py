"""What members owe, charge by charge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import sql_spec as spec
from ledgerloom.functions.dates import as_day, midnight
from ledgerloom.functions.money import TOTAL
from ledgerloom.operators.ordering import Order, asc, sequence
from ledgerloom.operators.statements import roster_postings


def unpaid_charges(ledger: DataFrame, roster: DataFrame, day: str | dt.date) -> DataFrame:
    """The charges that members have not settled in full at the end of ``day``, with what is unpaid.

    All payments dated up to then settle a member's charges in date order (ties by ``seq``), each in full
    before the next. So payments are put first and the running balance is followed through the charges:
    below zero, it is what all charges so far exceed the payments by. Payments shrink to one row a member
    before anything is ordered, and a busy member's charges are spread over many tasks.
    """
    dated = ledger.where(F.col("date") < midnight(as_day(day) + dt.timedelta(days=1)))
    effects = roster_postings(dated, roster).groupBy("scout_id", "seq", "date").agg(F.sum("delta").alias("delta"))
    charge = F.col("delta") < 0
    rows = effects.groupBy("scout_id", F.when(charge, F.col("seq")).alias("seq"), F.when(charge, F.col("date")).alias("date")).agg(
        F.sum("delta").cast(TOTAL).alias("delta"))
    ran = sequence(rows, [Order("date", nulls_last=False), asc("seq")], partition_by=["scout_id"], position=None,
                   running={"balance": F.col("delta")})
    return ran.where(F.col("seq").isNotNull() & (F.col("balance") < 0)).select(
        "scout_id", "seq", "date", (-F.col("delta")).cast(TOTAL).alias("charge"),
        F.least(-F.col("delta"), -F.col("balance")).cast(TOTAL).alias("unpaid"))


# What the job above returns, stated in SQL (DuckDB) over the stored tables registered as views.

UNPAID_CHARGES_SQL = spec.BOOKS + f"""
, dated AS (SELECT * FROM per_row WHERE date < {spec.AS_OF_END}),
paid AS (SELECT scout_id, sum(delta) AS paid FROM dated WHERE delta > 0 GROUP BY scout_id),
charged AS (SELECT scout_id, seq, date, -delta AS charge,
              sum(-delta) OVER (PARTITION BY scout_id ORDER BY date, seq) AS upto FROM dated WHERE delta < 0)
SELECT c.scout_id, c.seq, c.date, CAST(c.charge AS DECIMAL(28,2)) AS charge,
  CAST(least(c.charge, c.upto - coalesce(p.paid, 0)) AS DECIMAL(28,2)) AS unpaid
FROM charged c LEFT JOIN paid p USING (scout_id) WHERE c.upto > coalesce(p.paid, 0)"""

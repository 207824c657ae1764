"""Books kept by month: the ledger in one folder a month, and every account's balance at each month's end.

New rows, back-dated ones included, are added as further files of their months; nothing that is stored is
written again. Balances change from the first of these months on, so only those months are added up, from
the balances before them, and stored as a new version. Any day's balances then take one month of rows.
A run that stopped half-way is finished by running it again with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import jobs
from ledgerloom import sql_spec as spec
from ledgerloom.functions.dates import as_day
from ledgerloom.functions.money import TOTAL
from ledgerloom.operators.postings import effect_legs
from ledgerloom.operators.upkeep import dated_up_to
from ledgerloom.plans.books import _out
from ledgerloom.schema import LEDGER_SCHEMA
from ledgerloom.sources import path_exists

#: Month of rows without a date; it sorts after all others.
UNDATED = "undated"
_PLACE = [T.StructField("version", T.IntegerType()), T.StructField("month", T.StringType())]
_BALANCES = [T.StructField("scout_id", T.LongType()), T.StructField("balance", T.DecimalType(28, 2))]


def month_of_row(date: Column) -> Column:
    return F.coalesce(F.substring(date.cast("string"), 1, 7), F.lit(UNDATED))


def stored_rows(spark: SparkSession, books: str) -> DataFrame:
    """The typed ledger of ``books`` with ``month`` and the ``version`` that added each row."""
    return spark.read.schema(T.StructType([*LEDGER_SCHEMA, *_PLACE])).parquet(f"{books}/ledger")


def month_end_balances(spark: SparkSession, books: str) -> DataFrame:
    """``month``, ``scout_id`` (null for the bank) and ``balance`` at its end, each month's latest version."""
    if not path_exists(spark, f"{books}/balances"):
        return spark.createDataFrame([], T.StructType([*_BALANCES, _PLACE[1]]))
    every = spark.read.schema(T.StructType([*_BALANCES, *_PLACE])).parquet(f"{books}/balances")
    latest = every.groupBy("month").agg(F.max("version").alias("version"))  # a row for each month
    return every.join(F.broadcast(latest), ["month", "version"]).drop("version")


def _balances_before(spark: SparkSession, books: str, month: str) -> DataFrame:
    """All balances at the end of the last stored month before ``month``; no rows if there is none."""
    ends = month_end_balances(spark, books)
    last = ends.where(F.col("month") < month).agg(F.max("month")).first()[0]
    return ends.where(F.col("month") == last).drop("month")


def _write_part(rows: DataFrame, path: str) -> None:
    """Write rows by month unless a finished write is there."""
    if not path_exists(rows.sparkSession, f"{path}/_SUCCESS"):
        rows.repartition("month", F.pmod(F.hash(rows.columns[0]), F.lit(8))).write.mode("append").partitionBy("month").parquet(path)


def add_rows(new_rows: DataFrame, roster: DataFrame, books: str) -> None:
    """Add typed ledger rows to the books kept by month at ``books``, which are started if need be."""
    spark = new_rows.sparkSession
    if new_rows.isEmpty():
        return
    version = 0
    while path_exists(spark, f"{books}/balances/version={version}/_SUCCESS"):
        version += 1
    _write_part(new_rows.withColumn("month", month_of_row(F.col("date"))), f"{books}/ledger/version={version}")
    rows = stored_rows(spark, books)
    first = rows.where(F.col("version") == version).agg(F.min("month")).first()[0]
    changed = rows.where(F.col("month") >= first)
    months = sorted(r.month for r in changed.select("month").distinct().collect())  # calendar months

    member, known = roster.select("scout_id").distinct(), lambda x: F.lit(x).alias("known")
    accounts = member.unionByName(spark.range(1).select(F.lit(None).cast("bigint").alias("scout_id")))
    moved = (changed.select("month", F.inline(effect_legs())).select("scout_id", "month", "delta", known(False))
             .unionByName(_balances_before(spark, books, first).select(
                 "scout_id", F.lit(first).alias("month"), F.col("balance").alias("delta"), known(False)))
             .unionByName(accounts.select("scout_id", F.explode(F.array(*map(F.lit, months))).alias("month"),
                                          F.lit(0).cast(TOTAL).alias("delta"), known(True)))
             .groupBy("scout_id", "month").agg(F.sum("delta").alias("delta"), F.max("known").alias("known")).where("known"))
    upto = Window.partitionBy("scout_id").orderBy("month")  # a row for each month
    _write_part(moved.select("scout_id", F.sum("delta").over(upto).cast(TOTAL).alias("balance"), "month"),
                f"{books}/balances/version={version}")


def balances_on(spark: SparkSession, books: str, day: str | dt.date) -> DataFrame:
    """Every member's and the bank's balance at the end of ``day``, from the balances stored before its
    month and that month's rows. Members are those on the roster when the last rows were added."""
    month = f"{as_day(day):%Y-%m}"
    rows = stored_rows(spark, books).where((F.col("month") == month) & dated_up_to(F.col("date"), day))
    ends = month_end_balances(spark, books)
    accounts = ends.where(F.col("month") == ends.agg(F.max("month")).first()[0])
    zero = accounts.select("scout_id", F.lit(0).cast(TOTAL).alias("delta"), F.lit(True).alias("known"))
    return (rows.select(F.inline(effect_legs())).unionByName(
                _balances_before(spark, books, month).withColumnRenamed("balance", "delta"))
            .withColumn("known", F.lit(False)).unionByName(zero)
            .groupBy("scout_id").agg(F.sum("delta").cast(TOTAL).alias("balance"), F.max("known").alias("known"))
            .where("known").drop("known"))


def update_monthly_books(spark: SparkSession, base: str, cutoff: int | None = None, out: str | None = None) -> DataFrame:
    """Keep the ledger by month: store the rows up to the ``seq`` ``cutoff`` (three quarters of the highest by
    default), then add the later ones. Returns each month's rows, those added, and its closing balances."""
    books = _out(spark, out, "monthly")
    led, ros = jobs.ledger(spark, base), jobs.roster(spark, base)
    if cutoff is None:
        cutoff = 3 * (led.agg(F.max("seq")).first()[0] or 0) // 4
    add_rows(led.where(F.col("seq") <= cutoff), ros, books)
    add_rows(led.where(F.col("seq") > cutoff), ros, books)
    ends = month_end_balances(spark, books).groupBy("month").agg(*[
        F.coalesce(F.sum(F.when(F.col("scout_id").isNull() == bank, F.col("balance"))), F.lit(0)).cast(TOTAL).alias(name)
        for name, bank in (("bank_closing", True), ("members_closing", False))])
    if not path_exists(spark, f"{books}/ledger"):
        counts = ends.select("month", F.lit(0).cast("bigint").alias("rows"), F.lit(0).cast("bigint").alias("added"))
    else:
        counts = stored_rows(spark, books).groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("seq") > cutoff).alias("added"))
    return counts.join(ends, "month").select(F.try_to_date(F.concat("month", F.lit("-01"))).alias("month"), "rows", "added", "bank_closing", "members_closing")


# What the job returns, stated in SQL (DuckDB) over the stored tables registered as views.

UPDATE_MONTHLY_BOOKS_SQL = spec.BOOKS + """
, by_month AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS rows,
    count(*) FILTER (WHERE seq > (SELECT (3 * max(seq)) // 4 FROM ledger)) AS added, sum(bank_delta) AS bank
  FROM typed_ledger GROUP BY 1),
moved AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(delta) AS held FROM postings
  WHERE scout_id IN (SELECT scout_id FROM members) GROUP BY 1)
SELECT b.month, b.rows, b.added, CAST(coalesce(sum(b.bank) OVER o, 0) AS DECIMAL(28,2)) AS bank_closing,
  CAST(coalesce(sum(m.held) OVER o, 0) AS DECIMAL(28,2)) AS members_closing
FROM by_month b LEFT JOIN moved m ON m.month IS NOT DISTINCT FROM b.month WINDOW o AS (ORDER BY b.month NULLS LAST)"""

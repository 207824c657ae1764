"""Slice-based numbering equals a single global window, whatever the partitioning or skew."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import Order, asc, sequence


def _data(spark, n=3000):
    # One hot member holds a third of the rows and one day holds half of them; some dates are null.
    df = spark.range(1, n + 1).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 17).alias("scout_id"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).when(F.col("id") % 2 == 0, F.lit("2025-01-01"))
         .otherwise(F.date_format(F.date_add(F.lit("2024-01-01"), (F.col("id") % 300).cast("int")),
                                  "yyyy-MM-dd")).cast("timestamp_ntz").alias("date"),
        ((F.col("id") % 97) - 40).cast("decimal(18,2)").alias("delta"))
    return df


def _expected(df, order, pcols):
    w = Window.partitionBy(*pcols).orderBy(*[o.column() for o in order])
    return {(r.scout_id, r.seq) if pcols else r.seq: (r.position, r.running) for r in df.select(
        "seq", "scout_id", F.row_number().over(w).alias("position"),
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running"))
        .collect()}


def _got(out, pcols):
    return {(r.scout_id, r.seq) if pcols else r.seq: (r.position, r.running)
            for r in out.collect()}


def test_global_order_matches_window(spark):
    df = _data(spark)
    order = [Order("date", descending=True), asc("seq")]
    for parts in (1, 7, 64):
        out = sequence(df.repartition(parts), order, running={"running": F.col("delta")}, slices=13)
        assert _got(out, []) == _expected(df, order, [])


def test_per_member_order_matches_window(spark):
    df = _data(spark)
    order = [Order("date"), asc("seq")]
    out = sequence(df.repartition(5), order, partition_by=["scout_id"],
                   running={"running": F.col("delta")}, slices=9)
    assert _got(out, ["scout_id"]) == _expected(df, order, ["scout_id"])


def test_text_keys_descending(spark):
    df = spark.createDataFrame([(i, ["b", "a", None, "c", "É"][i % 5], Decimal(i)) for i in range(200)],
                               "seq long, t string, delta decimal(18,2)")
    order = [Order("t", descending=True), asc("seq")]
    out = sequence(df, order, slices=6).select("seq", "position")
    w = Window.orderBy(*[o.column() for o in order])
    expected = {r.seq: r.p for r in df.select("seq", F.row_number().over(w).alias("p")).collect()}
    assert {r.seq: r.position for r in out.collect()} == expected


def test_empty_input(spark):
    df = spark.createDataFrame([], "seq long, delta decimal(18,2)")
    assert sequence(df, [asc("seq")], running={"r": F.col("delta")}).count() == 0


def test_rows_are_not_joined_to_their_offsets_by_sorting(spark):
    """Groups that span ranges get their offsets without another sort of all rows."""
    rows = spark.range(5000).select((F.col("id") % 3 * F.col("id") % 7).alias("who"), F.col("id").alias("seq"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = sequence(rows, [asc("seq")], partition_by=["who"], running={"sum": F.col("seq").cast("decimal(18,2)")}, slices=9)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        got = {r.seq: (r.position, int(r.sum)) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    seen = {}
    for seq in range(5000):
        n, total = seen.get(seq % 3 * seq % 7, (0, 0))
        seen[seq % 3 * seq % 7] = (n + 1, total + seq)
        assert got[seq] == seen[seq % 3 * seq % 7]

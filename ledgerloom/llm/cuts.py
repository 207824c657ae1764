"""Weighted cuts of many groups at once, found by counting and never by sorting a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import written

#: Bits of the key that one pass over the rows settles: a group has at most this many slices.
PASS_BITS = 16


def weighted_cuts(rows: DataFrame, goals: DataFrame, key_bits: int, settled_bits: int) -> DataFrame:
    """Per ``group`` the key below which the weights come nearest to the group's ``goal``.

    ``rows`` has ``group``, ``key`` (a long below 2**key_bits) and ``weight``; ``goals`` has
    ``group`` and ``goal``. Each pass adds up the weights of up to 2**PASS_BITS slices for each
    group and goes on within the slice that holds the goal, until ``settled_bits`` of the key are
    fixed. Groups may be null. A goal beyond a group's total cuts behind its last key.
    """
    at = goals.select("group", F.col("goal").cast("double").alias("left"), F.lit(0).cast("long").alias("low"),
                      F.lit(False).alias("over"))
    done = 0
    while done < settled_bits:
        shift = key_bits - done - PASS_BITS
        state = at.withColumnRenamed("group", "g")
        inside = rows.join(state, F.col("group").eqNullSafe(F.col("g")))
        if done:
            inside = inside.where(~F.col("over") & (
                F.shiftright("key", shift + PASS_BITS) == F.shiftright("low", shift + PASS_BITS)))
        slices = inside.groupBy("group", F.shiftright("key", shift).alias("slice")).agg(
            F.sum("weight").cast("double").alias("weight"), F.first("left").alias("left"))
        upto = F.sum("weight").over(Window.partitionBy("group").orderBy("slice"))
        here = (slices.withColumn("upto", upto).where("left < upto and left >= upto - weight")
                .select(F.col("group").alias("h"), F.col("slice"), "weight",
                        (F.col("left") - F.col("upto") + F.col("weight")).alias("rest")))
        done += PASS_BITS
        last = done >= settled_bits
        low = F.shiftleft("slice", shift)
        if last:  # take the last slice whole or not at all, whichever is nearer
            low = F.when(F.col("rest") * 2 > F.col("weight"), F.shiftleft(F.col("slice") + 1, shift)).otherwise(low)
        at = written(at.join(here, F.col("group").eqNullSafe(F.col("h")), "left").select(
            "group", F.coalesce("rest", "left").alias("left"),
            F.when(F.col("slice").isNotNull(), low)
            .otherwise(F.lit(1 << key_bits) if done == PASS_BITS else F.col("low")).cast("long").alias("low"),
            (F.col("over") | (F.col("slice").isNull() & F.lit(done == PASS_BITS))).alias("over")), "cuts")
    return at.select("group", F.col("low").alias("cut"))

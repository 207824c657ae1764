"""Shards of nearly equal bytes that hold alike documents: a k-d tree over document metadata.

Each node is split at the median, weighted by bytes, of the dimension in which its documents
spread widest. Medians come from counts, so no node is ever sorted or gathered.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.cuts import weighted_cuts
from ledgerloom.operators.ordering import asc, sequence, written

#: Bits of a dimension's scaled value, and of the digest that tells documents at one value apart.
VALUE_BITS = 24
DIGEST_BITS = 24


def levels_for(total_bytes: int, target_bytes: int) -> int:
    """Levels of halving after which leaves hold at most about ``target_bytes``."""
    return max(0, ceil(log2(max(total_bytes, 1) / target_bytes)))


def kd_shards(docs: DataFrame, dimensions: Mapping[str, Column], weight: Column, group: Column,
              levels: int, keep: tuple[str, ...]) -> DataFrame:
    """The ``keep`` columns with ``weight`` and ``shard``, from 0 to 2**levels - 1.

    Rows with an equal ``group`` must agree in all dimensions and stay together. Null or NaN
    dimensions count as 0. Names in ``keep`` must not clash with weight, shard, digest or values.
    """
    number = lambda c: F.coalesce(F.nanvl(c.cast("double"), F.lit(0.0)), F.lit(0.0))
    rows = written(docs.select(
        *keep, weight.cast("long").alias("weight"),
        F.xxhash64(group).bitwiseAND(F.lit((1 << DIGEST_BITS) - 1)).alias("digest"),
        F.array(*map(number, dimensions.values())).alias("values")), "metadata")
    k = range(len(dimensions))
    ranges = rows.agg(*(f(F.col("values")[i]) for i in k for f in (F.min, F.max))).first()
    low, high = [ranges[2 * i] or 0.0 for i in k], [ranges[2 * i + 1] or 0.0 for i in k]
    top = (1 << VALUE_BITS) - 1
    scaled = F.array(*(F.floor((F.col("values")[i] - low[i]) * (top / ((high[i] - low[i]) or 1.0))).cast("long")
                       for i in k))
    rows = rows.withColumn("values", scaled).withColumn("shard", F.lit(0))
    for _ in range(levels):
        nodes = rows.groupBy("shard").agg(
            F.sum("weight").alias("total"),
            F.array(*(F.max(F.col("values")[i]) - F.min(F.col("values")[i]) for i in k)).alias("spread"))
        widest = F.array_position("spread", F.array_max("spread")).cast("int")
        nodes = written(nodes.select(F.col("shard").alias("node"), widest.alias("dimension"),
                                     (F.col("total") / 2).alias("goal")), "nodes")
        keyed = rows.join(nodes, F.col("shard") == F.col("node")).withColumn(
            "key", F.shiftleft(F.element_at("values", F.col("dimension")), DIGEST_BITS) + F.col("digest"))
        cuts = weighted_cuts(keyed.select(F.col("shard").alias("group"), "key", "weight"),
                             nodes.select(F.col("node").alias("group"), "goal"),
                             VALUE_BITS + DIGEST_BITS, VALUE_BITS + DIGEST_BITS)
        rows = (keyed.join(cuts, F.col("shard") == F.col("group"))
                .withColumn("shard", F.col("shard") * 2 + (F.col("key") >= F.col("cut")).cast("int"))
                .select(*keep, "weight", "digest", "values", "shard"))
    return rows.select(*keep, "weight", "digest", "shard")


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Eight shards of nearly equal bytes; equal texts share one, at a slot of their own each."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text)
    rows = docs.select("doc_id", F.crc32(text).alias("text_crc32"), size.alias("bytes"), F.length(text).alias("chars"),
                       F.xxhash64(text).alias("hash"))
    shards = kd_shards(rows, {"length": F.log2(F.col("bytes") + 1.0), "density": F.try_divide("bytes", "chars")},
                       F.col("bytes") + 1, F.col("hash"), 3, ("doc_id", "text_crc32"))
    return sequence(shards, [asc("digest"), asc("text_crc32"), asc("doc_id")], ["shard"]).select(
        "doc_id", F.col("weight").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("position") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))

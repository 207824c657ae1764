"""Mixing sources to target weights, repeating small sources and thinning out large ones.

Every source is dealt into blocks by a hash of its documents, which is a random permutation. A
target is met by whole passes over the source's blocks plus the first blocks of one more pass, the
last of them cut at a document. How many of a source's drawn blocks each output shard gets is
settled by a splitting tree: shards are halved again and again, and each half's part of the quota
is a hypergeometric draw. Shards then take disjoint runs of the permuted blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.cuts import weighted_cuts
from ledgerloom.operators.ordering import asc, sequence, written

WORD = r"[^\x20\x09-\x0D]+"
#: No document is taken more often, so no target exceeds so many times its source's size.
MOST_REPEATS = 3
SHARDS = 16
BLOCK_BITS = 10
KEY_BITS = 48


def permuted(key: Column, seed: int) -> Column:
    """A document's place in the random order of its source."""
    return F.xxhash64(F.lit(seed), key).bitwiseAND(F.lit((1 << KEY_BITS) - 1))


def targets(sources: DataFrame) -> DataFrame:
    """``sources`` (``source``, ``weight``, ``source_size``) with the ``target`` of each.

    Targets share the sum of all sizes by weight. One that exceeds MOST_REPEATS times its source's
    size stops there and the excess is shared again, until none does. Each round reads one row of
    sums, and a source that has stopped stays so.
    """
    cap = F.col("source_size") * MOST_REPEATS
    level = 0.0
    while True:
        full = cap <= F.col("weight") * level
        capped, weight, total = sources.agg(
            F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight"))), F.sum("source_size")).first()
        if not weight or (total - (capped or 0)) / weight <= level:
            break
        level = (total - (capped or 0)) / weight
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * level))


def _shard_ends(plan: DataFrame, shards: int, seed: int) -> DataFrame:
    """Per source the running number of drawn blocks that end with each shard."""
    blocks = 1 << BLOCK_BITS
    nodes = plan.select("source", F.col("draws").alias("quota"), F.lit(0).alias("node"))
    room = max((MOST_REPEATS + 1) * blocks, shards)
    level = shards
    while level > 1:
        room, level = room // 2, level // 2
        both = F.struct(F.lit(room).alias("here"), F.lit(room).alias("there"))
        chance = lambda i: F.pmod(F.xxhash64(F.lit(seed + level), "source", "node", i), F.lit(1 << 30)) / (1 << 30)
        # each drawn block takes one of the places left in the two halves
        left = F.when(F.col("quota") == 0, 0).otherwise(F.lit(room) - F.aggregate(
            F.sequence(F.lit(1), F.greatest("quota", F.lit(1))), both, lambda s, i: F.when(
                chance(i) * (s["here"] + s["there"]) < s["here"],
                F.struct((s["here"] - 1).alias("here"), s["there"].alias("there")))
            .otherwise(F.struct(s["here"].alias("here"), (s["there"] - 1).alias("there"))))["here"])
        nodes = nodes.withColumn("left", left).select("source", F.explode(F.array(
            F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("quota")),
            F.struct((F.col("node") * 2 + 1).alias("node"), (F.col("quota") - F.col("left")).alias("quota"))))
            .alias("half")).select("source", "half.*")
    quotas = F.sort_array(F.collect_list(F.struct("node", "quota")))["quota"]
    return nodes.groupBy("source").agg(quotas.alias("quotas")).select(
        F.col("source").alias("s"), F.transform("quotas", lambda q, i: F.aggregate(
            F.slice("quotas", F.lit(1), i + 1), F.lit(0), lambda a, x: a + x)).alias("ends"))


def plan_mix(sizes: DataFrame, weights: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """How to draw from each source: one row per source.

    ``sizes`` has ``source``, ``place`` (see ``permuted``) and ``size``; ``weights`` has ``source``
    and ``weight``. A null source is a source like any other. ``shards`` is a power of two.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    w = weights.select(F.col("source").alias("s"), "weight")
    sources = targets(written(totals.join(w, F.col("source").eqNullSafe(F.col("s"))).drop("s"), "sources"))
    sources = written(sources.withColumn("passes", F.coalesce(
        F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")), "targets")
    cuts = weighted_cuts(
        sizes.select(F.col("source").alias("group"), F.col("place").alias("key"), F.col("size").alias("weight")),
        sources.select(F.col("source").alias("group"),
                       (F.col("target") - F.col("passes") * F.col("source_size")).alias("goal")),
        KEY_BITS, 32)
    block = 1 << (KEY_BITS - BLOCK_BITS)
    plan = sources.join(cuts, F.col("source").eqNullSafe(F.col("group"))).drop("group").withColumn(
        "draws", F.col("passes") * (1 << BLOCK_BITS) + F.ceil(F.col("cut") / block).cast("int"))
    plan = written(plan, "plan")
    ends = _shard_ends(plan, shards, seed)
    return written(plan.join(ends, F.col("source").eqNullSafe(F.col("s"))).drop("s"), "plan")


def placed(docs: DataFrame, plan: DataFrame, source: str, place: Column) -> DataFrame:
    """``docs`` with the plan of each row's source (struct ``__mix``) and ``__shards``: the output
    shard of every copy that is taken, none for a row that is left out."""
    block = F.shiftright(F.col("__place"), KEY_BITS - BLOCK_BITS).cast("int")
    copies = F.col("__mix.passes") + (F.col("__place") < F.col("__mix.cut")).cast("int")
    taken = F.when(copies > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(copies - 1, F.lit(0))),
        lambda n: F.size(F.filter("__mix.ends", lambda end: end <= n * (1 << BLOCK_BITS) + block))))
    mix = plan.select(F.struct(*plan.columns).alias("__mix"))
    return (docs.withColumn("__place", place).join(mix, F.col(source).eqNullSafe(F.col("__mix.source")))
            .withColumn("__shards", F.coalesce(taken, F.array().cast("array<int>"))).drop("__place"))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, source: str, weights: tuple[int, ...]) -> DataFrame:
    """A weight for each source: ``weights`` again and again in the order of the names, null last."""
    names = sequence(docs.select(F.col(source).alias("source")).distinct(), [asc("source")])
    turn = F.pmod(F.col("position") - 1, F.lit(len(weights))).cast("int") + 1
    return names.select("source", F.element_at(F.array(*map(F.lit, weights)), turn).alias("weight"))


def mixed(docs: DataFrame, weights: tuple[int, ...], source: str = "source", text: str = "text",
          key: str = "doc_id", shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row for each copy taken, dealt to ``shards`` and
    shuffled within each. Sizes are words; texts without words may be taken or left."""
    place = permuted(F.col(key), seed)
    sizes = written(docs.select(F.col(source).alias("source"), place.alias("place"),
                                word_count(F.col(text)).alias("size")), "sizes")
    plan = plan_mix(sizes, cycled_weights(sizes, "source", weights), shards, seed)
    taken = (placed(docs, plan, source, place).select(*docs.columns, F.posexplode("__shards").alias("__copy", "__shard"))
             .withColumn("__order", F.xxhash64(F.lit(seed + 1), key, "__copy")))
    parts = max(shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (taken.repartition(parts, "__shard", F.pmod("__order", F.lit(-(-parts // shards))))
            .sortWithinPartitions("__shard", "__order").select(*docs.columns))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of all sources with weights 5, 2 and 1 takes."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    sizes = written(docs.select("doc_id", "source", permuted(F.col("doc_id"), 0).alias("place"),
                                word_count(F.col("text")).alias("size")), "sizes")
    plan = plan_mix(sizes, cycled_weights(sizes, "source", (5, 2, 1)))
    return placed(sizes, plan, "source", F.col("place")).select(
        "doc_id", "size", "__mix.source_size", "__mix.target",
        (F.col("size") * F.size("__shards")).alias("taken"), F.col("__shards").alias("shards"))

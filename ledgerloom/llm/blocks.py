"""Comparing the members of large buckets block by block.

A bucket of any size is dealt into blocks of bounded size, and every pair of blocks is one small
group of work. What comes back is at most one row for each member of a block, never one for each link.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = 1024
BLOCK_WEIGHT = 1_000_000


def least_reachable(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a table of links, the smallest id that links lead to."""
    most = np.iinfo(np.int64).max
    while True:
        least_b = np.minimum(b, np.where(linked, a[:, None], most).min(axis=0))
        least_a = np.minimum(a, np.where(linked, least_b[None, :], most).min(axis=1))
        if np.array_equal(least_a, a) and np.array_equal(least_b, b):
            return a, b
        a, b = least_a, least_b


def _dealt(homes: DataFrame, visits: DataFrame) -> DataFrame:
    """Residents and visitors of each bucket, once for every pair of blocks ``h``, ``v`` they are in.

    Where members have a ``weight``, it is bounded for each block as well.
    """
    def blocks(side: DataFrame) -> DataFrame:
        n = F.ceil(F.count(F.lit(1)) / BLOCK)
        if "weight" in side.columns:
            n = F.greatest(n, F.ceil(F.sum("weight") / BLOCK_WEIGHT))
        return side.groupBy("bucket").agg(n.cast("int").alias("n"))

    sizes = (blocks(homes).withColumnRenamed("n", "n_home")
             .join(blocks(visits).withColumnRenamed("n", "n_visit"), "bucket"))
    own = lambda n: F.pmod(F.hash("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    return (homes.join(sizes, "bucket").withColumn("h", own("n_home")).withColumn("v", every("n_visit"))
             .withColumn("home", F.lit(True))
             .unionByName(visits.join(sizes, "bucket").withColumn("v", own("n_visit")).withColumn("h", every("n_home"))
                          .withColumn("home", F.lit(False))))


def partnered(homes: DataFrame, visits: DataFrame, alike: Callable[[pa.Table, pa.Table], np.ndarray]) -> DataFrame:
    """The members of each pair of blocks that are like one of the other block, for buckets of any size.

    Both tables have ``bucket``, ``id``, ``weight`` and whatever columns ``alike`` reads from two blocks
    to tell which of all their pairs are alike. The result has ``bucket``, ``h``, ``v`` (the pair of
    blocks), ``home``, ``id`` and ``to``, the smallest id that likeness leads to within the two blocks:
    never more rows than members were dealt out.
    """
    def compare(group: pa.Table) -> pa.Table:
        home = group.column("home").to_numpy()
        one, other = (np.flatnonzero(x) for x in (~home, home))
        keep = to = np.empty(0, np.int64)
        if len(one) and len(other):
            like = alike(*(group.take(pa.array(x)).combine_chunks() for x in (one, other)))
            rows, columns = np.flatnonzero(like.any(axis=1)), np.flatnonzero(like.any(axis=0))
            if len(rows):
                one, other, ids = one[rows], other[columns], group.column("id").to_numpy()
                keep = np.concatenate([one, other])
                to = np.concatenate(least_reachable(like[np.ix_(rows, columns)], ids[one], ids[other]))
        return group.select(["bucket", "h", "v", "home", "id"]).take(pa.array(keep)).append_column("to", pa.array(to))

    return _dealt(homes, visits).groupBy("bucket", "h", "v").applyInArrow(
        compare, "bucket long, h int, v int, home boolean, id long, to long")


def links_in_buckets(homes: DataFrame, visits: DataFrame,
                     linked: Callable[[pa.Array, pa.Array], np.ndarray]) -> DataFrame:
    """Links between each bucket's visitors and its residents with a larger ``id``.

    Both tables have ``bucket``, ``id`` (long, one for each member), ``copies`` and ``value``.
    ``linked`` tells for the values of two blocks which of all their pairs are linked. The result
    has ``id``, ``to`` (the smallest id that it reaches within its two blocks) and ``links``, the
    sum of the copies of those linked to it there.
    """
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("id", "to", "links")])

    def compare(group: pa.Table) -> pa.Table:
        home = group.column("home").to_numpy()
        sides = [group.filter(pa.array(x)).combine_chunks() for x in (~home, home)]
        (a, n_a), (b, n_b) = ((s.column("id").to_numpy(), s.column("copies").to_numpy()) for s in sides)
        there = np.zeros((len(a), len(b)), bool)
        if there.size:
            value = [s.column("value").chunk(0) for s in sides]
            there = linked(*value) & (a[:, None] < b[None, :])
        rows, columns = np.flatnonzero(there.any(axis=1)), np.flatnonzero(there.any(axis=0))
        there, a, b = there[np.ix_(rows, columns)], a[rows], b[columns]
        to_a, to_b = least_reachable(there, a, b) if there.size else (a, b)
        return pa.table({"id": np.concatenate([a, b]), "to": np.concatenate([to_a, to_b]),
                         "links": np.concatenate([there @ n_b[columns], n_a[rows] @ there]).astype(np.int64)})

    return _dealt(homes, visits).select("bucket", "h", "v", "home", "id", "copies", "value").groupBy("bucket", "h", "v").applyInArrow(compare, schema)

"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import written


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: columns ``id`` and ``component``.

    ``links`` has two columns of ids, each link once or more, in either direction. Every round
    merges each id into its smallest neighbour, so the graph shrinks to its components' smallest
    ids; a star of any size takes one round. Each round's links are written to the shared
    checkpoint folder, which cuts the lineage.
    """
    a, b = links.columns
    links = written(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
                    .where("a < b").distinct(), "links")
    merged = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        into = written(both.groupBy(F.col("a").alias("id"))
                       .agg(F.min("b").alias("to"))
                       .select("id", F.least("id", "to").alias("to")), "merge")
        if merged is None:
            merged = into.withColumnRenamed("to", "component")
        else:
            merged = written(
                merged.join(into.select(F.col("id").alias("component"), "to"), "component", "left")
                .select("id", F.coalesce("to", "component").alias("component")), "components")
        ends = (links.join(into.select(F.col("id").alias("a"), F.col("to").alias("to_a")), "a")
                .join(into.select(F.col("id").alias("b"), F.col("to").alias("to_b")), "b"))
        links = written(ends.where("to_a <> to_b").select(
            F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
            "links")
    if merged is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return merged

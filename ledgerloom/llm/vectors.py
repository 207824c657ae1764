"""Near-duplicate embeddings through an inverted multi-index.

Vectors are cut in halves, and each half has a codebook of its own; pairs of centroids form a grid
of cells. Every vector lives in the cell of its nearest centroids and visits further cells in order
of their distance, until the target share of its near neighbours would have been met. Whatever it
meets is verified by the exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.blocks import links_in_buckets
from ledgerloom.llm.links import components
from ledgerloom.operators.ordering import written

SIMILARITY = 0.95
TARGET_RECALL = 0.999
#: Vectors on which codebooks are fitted; every vector is indexed.
SAMPLE = 20_000
#: Vectors for each cell that the number of centroids aims at, and the most centroids of a half.
CELL_VECTORS = 200
MOST_CENTROIDS = 1024


class Grid(NamedTuple):
    """Codebooks of both halves, and how far beyond its own cell a vector must look."""
    first: np.ndarray
    second: np.ndarray
    reach: float


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; their largest component is scaled first, so none over- or underflows."""
    v = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def _centroids(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centers = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(12):
        near = (points @ centers.T * 2 - (centers ** 2).sum(axis=1)).argmax(axis=1)
        counts = np.bincount(near, minlength=len(centers))
        sums = np.zeros_like(centers)
        np.add.at(sums, near, points)
        centers[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return np.unique(centers, axis=0)


def _margins(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid, and for each one how far a point must move to be nearest to it."""
    away = (centers ** 2).sum(axis=1) - 2 * points @ centers.T
    home = away.argmin(axis=1)
    apart = np.sqrt(((centers[:, None] - centers[None]) ** 2).sum(axis=2))[home]
    margin = (away - away.min(axis=1, keepdims=True)) / np.where(apart > 0, 2 * apart, 1)
    return home, margin


def fit_grid(sample: np.ndarray, total: int, similarity: float, recall: float) -> Grid:
    """Codebooks for ``total`` vectors. The reach is measured on neighbours at the least similarity
    in random directions: it covers the cells of ``recall`` of them."""
    rng = np.random.default_rng(11)
    x, half = unit(sample), sample.shape[1] // 2
    k = int(np.clip(np.sqrt(total / CELL_VECTORS), 1, MOST_CENTROIDS))
    first, second = _centroids(x[:, :half], k, rng), _centroids(x[:, half:], k, rng)
    some = x[rng.choice(len(x), 4000)]
    aside = rng.standard_normal(some.shape)
    aside -= (aside * some).sum(axis=1, keepdims=True) * some
    aside /= np.maximum(np.sqrt((aside ** 2).sum(axis=1, keepdims=True)), 1e-12)
    near = similarity * some + np.sqrt(1 - similarity ** 2) * aside
    needed = 0.0
    for part, centers in ((slice(0, half), first), (slice(half, None), second)):
        _, margin = _margins(some[:, part], centers)
        home, _ = _margins(near[:, part], centers)
        needed = needed + margin[np.arange(len(some)), home] ** 2
    return Grid(first, second, float(np.quantile(needed, recall)) + 1e-9)


def _cells(vectors: DataFrame, grids: dict[int, Grid]) -> DataFrame:
    """One row for each vector and cell that it visits; ``home`` marks the cell it lives in."""
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims in set(batch.column("dims").to_pylist()):
                part = batch.filter(pa.array(batch.column("dims").to_numpy() == dims))
                x = unit(part.column("value").flatten().to_numpy().astype(np.float64).reshape(-1, dims))
                rows, cell, home = np.arange(len(x)), np.zeros(len(x), np.int64), np.ones(len(x), bool)
                if grid := grids.get(dims):
                    half = dims // 2
                    one, m_one = _margins(x[:, :half], grid.first)
                    two, m_two = _margins(x[:, half:], grid.second)
                    order = m_two.argsort(axis=1)
                    m_two = np.take_along_axis(m_two, order, 1) ** 2
                    own, rows, cell = one * len(grid.second) + two, [], []
                    # for each cell of the first half, the second half's cells from near to far
                    for i in range(len(grid.first)):
                        far = (m_one[:, i] ** 2)[:, None] + m_two <= grid.reach
                        r, j = np.nonzero(far)
                        rows.append(r)
                        cell.append(i * len(grid.second) + order[r, j])
                    rows, cell = np.concatenate(rows), np.concatenate(cell)
                    home = cell == own[rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell * 65_536 + dims % 65_536), pa.array(home),
                     *(part.column(c).take(pa.array(rows)) for c in ("id", "copies", "value"))],
                    ["bucket", "home", "id", "copies", "value"])

    return vectors.select("dims", "id", "copies", "value").mapInArrow(
        visit, "bucket long, home boolean, id long, copies long, value array<double>")


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> DataFrame:
    """One row for each vector: ``id``, ``n_links``, ``component_id`` and ``kept``.

    Equal vectors are compared once and count one by one. Vectors that are null, empty, zero or
    hold a null, NaN or infinite component link with nothing; nor do vectors of different length.
    A component is named by its smallest id; vectors without links are their own.
    """
    value = F.col(vector_column).cast("array<double>")
    usable = F.coalesce(
        F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0),
        F.lit(False))
    rows = written(vectors.select(
        F.col(id_column).cast("long").alias("vec"), F.when(usable, F.xxhash64(value)).alias("id"),
        F.when(usable, value).alias("value")), "vectors")
    # a vector's hash serves as its id while links are sought, so repeated ids do no harm
    unique = written(rows.where("id is not null").groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec").alias("vec"), F.first("value").alias("value"))
        .withColumn("dims", F.size("value")), "unique")
    total = unique.count()
    by_length: dict[int, list[list[float]]] = {}
    for r in unique.select("dims", "value").orderBy("id").limit(SAMPLE).toArrow().to_batches():
        for dims, v in zip(r["dims"].to_pylist(), r["value"].to_pylist()):
            by_length.setdefault(dims, []).append(v)
    grids = {dims: fit_grid(np.array(v), total, similarity, recall)
             for dims, v in by_length.items() if dims > 1}

    def alike(a: pa.Array, b: pa.Array) -> np.ndarray:
        x, y = (unit(v.flatten().to_numpy().reshape(len(v), -1)) for v in (a, b))
        return x @ y.T >= similarity

    cells = written(_cells(unique, grids), "cells")
    found = written(links_in_buckets(cells.where("home").drop("home"), cells.drop("home"), alike), "links")
    reach = components(found.select("id", "to"))
    group = written(unique.join(reach, "id", "left").select(
        "id", "vec", "copies", F.coalesce("component", "id").alias("component")), "groups")
    least = group.groupBy("component").agg(F.min("vec").alias("component_id"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = written(group.join(least, "component").join(links, "id", "left").select(
        "id", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "known")
    return (rows.select("vec", "id").join(known, "id", "left").select(
        F.col("vec").alias("id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))


def near_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Each embedding's links at a cosine of 0.95 or more, and its group."""
    return near_vectors(spark.read.parquet(f"{base}/embeddings.parquet")).withColumnRenamed("id", "vec_id")

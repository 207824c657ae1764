"""Ranked lexical search: the best documents for each of many items, by exact integer scores.

The items' vocabulary is compact, so every document shrinks to the few of its terms that an item has.
Tiles of item weights are then multiplied with tiles of document impacts as dense float64 matrices. All
products and sums are whole numbers below 2**53, so the results are exact on any machine.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.words import slices
from ledgerloom.operators.ordering import written

#: Terms and documents of a tile.
TILE_TERMS, TILE_DOCUMENTS = 2048, 1024
#: Weights (items times terms) that are sent to the tasks at once; more items take further passes.
BLOCK_WEIGHTS = 1 << 22
#: Every impact is smaller than this.
IMPACT_LIMIT = 10 ** 6
#: Characters of a text whose terms are counted at a time.
WINDOW_BYTES = 1 << 20

_terms = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_gap = re.compile(rb"[^0-9A-Za-z\x80-\xff]")


def term_counts(text: str | None) -> Counter[bytes]:
    """How often each term occurs in a whole text.

    A term is a run of ASCII letters and digits and of any characters beyond ASCII; A-Z count as a-z.
    """
    data, counts, at = (text or "").encode("utf-8", "surrogatepass").lower(), Counter(), 0
    while at < len(data):
        gap = _gap.search(data, at + WINDOW_BYTES)
        end = gap.start() if gap else len(data)
        counts.update(_terms.findall(data, at, end))
        at = end
    return counts


def item_blocks(items: DataFrame) -> Iterator[dict[object, Counter[bytes]]]:
    """The items in blocks of at most BLOCK_WEIGHTS weights, one item at least, read one by one.

    ``items`` has ``item`` and ``text``. Different texts of one item count as one query, equal ones once.
    """
    block, vocabulary, last = {}, set(), None
    for row in items.distinct().orderBy("item", "text").toLocalIterator():
        counts = term_counts(row.text)
        if block and row.item != last and len(vocabulary | counts.keys()) * (len(block) + 1) > BLOCK_WEIGHTS:
            yield block
            block, vocabulary = {}, set()
        block[row.item] = block.get(row.item, Counter()) + counts
        vocabulary |= counts.keys()
        last = row.item
    if vocabulary:
        yield block


def _document_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Every document's number of terms ``n``, and which of the vocabulary it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in slices(batch):
                n, terms, times, at = [], [], [], [0]
                for text in part.column("text").to_pylist():
                    counts = term_counts(text)
                    found = counts.keys() & known.keys()
                    n.append(counts.total())
                    terms.extend(map(known.__getitem__, found))
                    times.extend(map(counts.__getitem__, found))
                    at.append(len(terms))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(terms, pa.int32())),
                     pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(times, pa.int64()))],
                    ["id", "n", "terms", "times"])

    return docs.mapInArrow(run, "id long, n long, terms array<int>, times array<long>")


def weight_layers(weights: np.ndarray) -> list[np.ndarray]:
    """Split whole weights (terms in rows, items in columns) so that each layer's column sums, times
    any impacts, stay below 2**53. The layers add up to ``weights``; nearly always there is one."""
    most = (2 ** 53 - 1) // IMPACT_LIMIT
    upto = np.cumsum(weights, axis=0)
    layers = max(-(-int(upto[-1].max(initial=0)) // most), 1)
    bounded = [np.clip(upto, i * most, (i + 1) * most) for i in range(layers)]
    return [np.diff(b, axis=0, prepend=i * most).astype(np.float64) for i, b in enumerate(bounded)]


def merged_best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each item, equal ones by ascending document."""
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    first = np.searchsorted(item, item)
    keep = np.arange(len(item)) - first < k
    return item[keep], score[keep], doc[keep]


def _best_of_block(docs: DataFrame, block: dict[object, Counter[bytes]], k: int) -> DataFrame:
    """``number`` (of the item in the block), ``rank``, ``id`` and ``score``."""
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*block.values())))}
    hits = written(_document_terms(docs, vocabulary), "terms")
    total = hits.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for row in hits.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row a term
        holders[row.term] = row["count"]
    value = [math.floor(1000 * math.log((2 * total.documents + 2) / (2 * h + 1))) for h in holders.tolist()]
    entries = [(vocabulary[t], i, times * value[vocabulary[t]])
               for i, counts in enumerate(block.values()) for t, times in counts.items()]
    shared = spark.sparkContext.broadcast((np.array(entries, np.int64).reshape(-1, 3), len(vocabulary), len(block),
                                           total.documents, max(total.terms, 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, n_terms, n_items, documents, all_terms = shared.value
        weights = np.zeros((n_terms, n_items), np.int64)
        weights[entries[:, 0], entries[:, 1]] = entries[:, 2]
        tiles = [(at, weight_layers(weights[at:at + TILE_TERMS])) for at in range(0, n_terms, TILE_TERMS)]
        best = (np.empty(0, np.int64),) * 3
        least = np.ones(n_items, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCUMENTS):
                part = batch.slice(start, TILE_DOCUMENTS)
                lists = part.column("terms")
                owner = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
                term, times = lists.flatten().to_numpy(), part.column("times").flatten().to_numpy()
                length = 75 + 25 * part.column("n").to_numpy() * documents // all_terms
                impact = 10 ** 9 * times // (1000 * times + 12 * length[owner])
                scores = np.zeros((part.num_rows, n_items), np.int64)
                for at, layers in tiles:
                    here = (term >= at) & (term < at + TILE_TERMS)
                    tile = np.zeros((part.num_rows, len(layers[0])))
                    tile[owner[here], term[here] - at] = impact[here]
                    for layer in layers:
                        scores += (tile @ layer).astype(np.int64)
                doc, item = np.nonzero(scores >= least)  # equal to an item's last kept score: the id decides
                ids = part.column("id").fill_null(np.iinfo(np.int64).max).to_numpy()
                best = merged_best(*map(np.concatenate, zip(best, (item, scores[doc, item], ids[doc]))), k)
                full = np.bincount(best[0], minlength=n_items) == k
                last = np.searchsorted(best[0], np.arange(n_items), "right") - 1
                least[full] = best[1][last[full]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["number", "score", "id"])

    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    return (hits.where("size(terms) > 0").mapInArrow(run, "number long, score long, id long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .withColumn("id", F.when(F.col("id") < np.iinfo(np.int64).max, F.col("id"))))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_column: str = "doc_id",
                   item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each item: item, ``rank`` from 1, document id, ``score``.

    A term's weight falls with the share of documents that have it, and its impact grows with its
    occurrences in a document, less so in long ones. Equal scores rank by ascending id (a whole number),
    documents without an id last. Only scores above 0 count, so items without terms, or whose terms occur
    nowhere, have no rows. Null texts are empty. Repeated documents are ranked one by one, each item once.
    """
    spark, found = docs.sparkSession, []
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    kind = items.schema[item_column].dataType
    for block in item_blocks(items.select(F.col(item_column).alias("item"), F.col(text_column).alias("text"))):
        names = spark.createDataFrame([(i, item) for i, item in enumerate(block)], T.StructType(
            [T.StructField("number", T.LongType()), T.StructField(item_column, kind)]))
        found.append(_best_of_block(docs, block, k).join(F.broadcast(names), "number").select(
            item_column, "rank", F.col("id").alias(id_column), "score"))
    if len(found) > 1:
        return reduce(DataFrame.unionByName, [written(f, "ranked") for f in found])
    return found[0] if found else spark.createDataFrame([], T.StructType([
        T.StructField(item_column, kind), T.StructField("rank", T.IntegerType()),
        T.StructField(id_column, T.LongType()), T.StructField("score", T.LongType())]))


def documents_for_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that are lexically nearest to each benchmark item."""
    return best_documents(*(spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "benchmark")))

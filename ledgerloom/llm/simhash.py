"""SimHash fingerprints of whole texts, and all fingerprints within a Hamming radius.

Every different word and every different pair of neighbouring words votes on each bit of the
fingerprint with its weight; repeats don't count, so frequent function words don't outvote the rest.
Cut into more blocks of bits than they differ in bits, near fingerprints agree in some of the blocks,
so one table for each combination of that many blocks finds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.blocks import BLOCK, links_in_buckets
from ledgerloom.llm.links import components
from ledgerloom.llm.words import distinct, mixed, shingle_hashes, slices, word_hashes
from ledgerloom.operators.ordering import written

BITS = 128
#: Weight of a word's and of a word pair's vote.
WORD_WEIGHT, PAIR_WEIGHT = 1, 1
#: Bits in which fingerprints of near copies may differ. Of edited texts that keep about 0.8 of their
#: runs of five words, half differ in up to 11 bits and nine tenths or more in up to 16 to 18; texts that
#: have nothing to do with each other differ in about 40 or more.
RADIUS = 16
#: Votes counted at a time, which bounds memory for texts of any length.
VOTES = 200_000
#: Terms whose votes fit the bytes of a counter, and the counters' bytes that each value of a byte adds to.
RUN = 255
_COUNTERS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()
_SECOND = np.uint64(0xD6E8FEB86659FD93)
_NO_WORDS = mixed(np.array([1, 2], np.uint64))


def _tally(terms: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each text and bit, the terms for it less those against it.

    Eight bits are counted at a time in the bytes of one number, over runs short enough not to overflow.
    """
    total = np.zeros((len(at) - 1, BITS), np.int64)
    for a in range(0, len(terms), VOTES):
        b = min(a + VOTES, len(terms))
        first, last = np.searchsorted(at, a, "right") - 1, np.searchsorted(at, b, "left")
        begin, end = np.maximum(at[first:last], a), np.minimum(at[first + 1:last + 1], b)
        runs = -(-(end - begin) // RUN)
        owner = np.repeat(np.arange(last - first), runs)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
        h = terms[a:b]
        eight = _COUNTERS[np.stack([h, mixed(h ^ _SECOND)], axis=1).view(np.uint8)]
        counted = np.add.reduceat(eight, begin[owner] + place * RUN - a, axis=0).view(np.uint8)
        some = np.flatnonzero(runs)
        total[first + some] += np.add.reduceat(counted, (np.cumsum(runs) - runs)[some], axis=0, dtype=np.int64)
    return 2 * total - np.diff(at)[:, None]


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of BITS / 8 bytes for each text. Texts without words share one fingerprint."""
    words, at = word_hashes(texts)
    votes = (WORD_WEIGHT * _tally(*distinct(words, at))
             + PAIR_WEIGHT * _tally(*distinct(*shingle_hashes(words, at, 2))))
    blank = np.diff(at) == 0
    votes[blank] = np.unpackbits(_NO_WORDS.view(np.uint8))
    return np.packbits(votes > 0, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine that the share of differing bits stands for, 0 at least."""
    return np.maximum(np.cos(np.pi * np.bitwise_count(a ^ b).sum(axis=1) / BITS), 0.0)


def _hex(prints: np.ndarray) -> pa.Array:
    return pa.array([p.tobytes().hex() for p in prints], pa.string())


def _blocks_in_key(n: int, radius: int) -> int:
    """The fewest blocks in a key with which ``n`` fingerprints fill buckets of a few thousand."""
    blocks = 1
    while n >> (blocks * BITS // (radius + blocks)) > 4 * BLOCK:
        blocks += 1
    return blocks


def _tables(unique: DataFrame, radius: int, agreeing: int) -> DataFrame:
    """Each fingerprint once for every choice of ``agreeing`` of ``radius`` + ``agreeing`` blocks of bits.

    Two fingerprints within the radius differ in at most ``radius`` blocks, so they share a bucket.
    """
    edges = np.linspace(0, BITS, radius + agreeing + 1).astype(int)
    masks = np.zeros((len(edges) - 1, BITS), np.uint8)
    for mask, a, b in zip(masks, edges, edges[1:]):
        mask[a:b] = 1
    keys = [np.packbits(masks[list(c)].sum(axis=0, dtype=np.uint8)).view(np.uint64)
            for c in combinations(range(len(masks)), agreeing)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            value = [bytes.fromhex(v) for v in batch.column("fingerprint").to_pylist()]
            bits, value = np.frombuffer(b"".join(value), np.uint64).reshape(-1, 2), pa.array(value, pa.binary())
            for i, key in enumerate(keys):
                part = bits & key
                bucket = mixed(mixed(part[:, 0] + np.uint64(i + 1)) ^ part[:, 1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.view(np.int64)), batch.column("id"), batch.column("copies"), value],
                    ["bucket", "id", "copies", "value"])

    return unique.select("id", "copies", "fingerprint").mapInArrow(deal, "bucket long, id long, copies long, value binary")


def near_fingerprints(prints: DataFrame, id_column: str, radius: int = RADIUS) -> DataFrame:
    """Each ``fingerprint`` with ``group_id``, the smallest id among those reached by steps of at
    most ``radius`` differing bits."""
    unique = written(prints.where("fingerprint is not null").groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("copies"), F.min(id_column).alias("least")).withColumn("id", F.xxhash64("fingerprint")),
        "fingerprints")
    members = _tables(unique, radius, _blocks_in_key(unique.count(), radius))

    def near(a: pa.Array, b: pa.Array) -> np.ndarray:
        x, y = (np.frombuffer(b"".join(v.to_pylist()), np.uint64).reshape(len(v), -1) for v in (a, b))
        return sum(np.bitwise_count(x[:, None, k] ^ y[None, :, k]) for k in range(x.shape[1])) <= radius

    group = components(links_in_buckets(members, members, near).select("id", "to"))
    grouped = written(unique.join(group, "id", "left").select(
        "fingerprint", "least", F.coalesce("component", "id").alias("component")), "groups")
    return grouped.join(grouped.groupBy("component").agg(F.min("least").alias("group_id")), "component").select(
        "fingerprint", "group_id")


def _compared(ids: pa.Array, texts: list[str], following: list[str]) -> list[pa.Array]:
    """What ``compared_with_next`` returns, for texts and those that follow them."""
    cut = [len(t) // 3 for t in texts]
    edited = [t[:len(t) - k] + n[:k] for t, n, k in zip(texts, following, cut)]
    # nearly all texts are also the one that follows another
    if texts[1:] == following[:-1]:
        own = fingerprints(pa.array([*texts, following[-1]], pa.string()))
        own, after = own[:-1], own[1:]
    else:
        own, after = (fingerprints(pa.array(x, pa.string())) for x in (texts, following))
    new = fingerprints(pa.array(edited, pa.string()))
    digest = [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited]
    return [ids, pa.array([len(t) for t in texts], pa.int64()), pa.array(digest, pa.string()), _hex(own), _hex(new),
            pa.array(likeness(own, new)), pa.array(likeness(own, after))]


_RESULT = ("id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")
_NAMES = [c.split()[0] for c in _RESULT.split(", ")]


def compared_with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited one, whose last third the next text's start replaces.

    Texts follow each other by descending id, nulls last, and the first follows the last. Texts are
    shuffled once, into ranges of ids; each range hands its first and last text on, so that neighbours
    in different ranges meet. Null counts as the empty text.
    """
    ordered = (docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
               .repartitionByRange(F.desc_nulls_last("id")).sortWithinPartitions(F.desc_nulls_last("id")))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId(), None
        edge = lambda name, i, text: pa.RecordBatch.from_arrays(
            [pa.array([i], pa.int64()), *(pa.nulls(1, f) for f in kinds[1:7]), pa.array([part], pa.int32()),
             pa.array([name]), pa.array([text], pa.string())], [*_NAMES, "part", "edge", "text"])
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        for batch in batches:
            for piece in slices(batch):
                ids, texts = piece.column("id").to_pylist(), piece.column("text").to_pylist()
                if held is None:
                    yield edge("first", ids[0], texts[0])
                else:
                    ids, texts = [held[0], *ids], [held[1], *texts]
                held = ids[-1], texts[-1]
                if n := len(ids) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [*_compared(pa.array(ids[:-1], pa.int64()), texts[:-1], texts[1:]), pa.nulls(n, pa.int32()),
                         pa.nulls(n, pa.string()), pa.nulls(n, pa.string())], [*_NAMES, "part", "edge", "text"])
        if held is not None:
            yield edge("last", *held)

    walked = written(ordered.mapInArrow(walk, f"{_RESULT}, part int, edge string, text string"), "compared")
    parts = walked.where("edge = 'first'").select("part")
    order = Window.orderBy("part")  # one number for each range
    after = parts.select("part", F.coalesce(F.lead("part").over(order), F.min("part").over(Window.partitionBy())).alias("next"))
    edges = (walked.where("edge = 'last'").select("part", "id", "text").join(after, "part")
             .join(walked.where("edge = 'first'").select(F.col("part").alias("next"), F.col("text").alias("following")), "next")
             .select("id", "text", "following"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(_compared(
                    batch.column("id"), batch.column("text").to_pylist(), batch.column("following").to_pylist()), _NAMES)

    return walked.where("edge is null").select(*_NAMES).union(edges.mapInArrow(meet, _RESULT))


def fingerprints_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document's fingerprint, its likeness to an edited text and to the next document, and the
    group of documents with near fingerprints."""
    compared = written(compared_with_next(spark.read.parquet(f"{base}/documents.parquet")), "prints")
    groups = near_fingerprints(compared, "id")
    return compared.join(groups, "fingerprint").select(F.col("id").alias("doc_id"), *_NAMES[1:], "group_id")

"""Near-duplicate documents by MinHash with tensored banding, every link confirmed on full sets.

Two small collections of half keys are cut from one signature: each half key joins a few minhashes.
A table key is a pair of half keys, one from each collection, so ``halves`` squared tables need
only twice ``halves`` half keys. Documents sharing a table key are candidates; a candidate pair
counts only if the shingle sets of both whole texts reach the similarity.

No group is ever expanded into all its pairs: equal sets stand behind one document, each table
bucket first links its members to its smallest id, and only members that are still in different
components after that are compared with each other. Large buckets do so block by block: signatures
tell which members may have a link, the full sets of those are compared within the task, and each
member leaves it with the smallest id that it reaches, not with a row for every link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.asked import likely_rows, rows_of
from ledgerloom.llm.blocks import least_reachable, partnered
from ledgerloom.llm.links import components
from ledgerloom.llm.words import distinct, mixed, shingle_hashes, slices, word_hashes
from ledgerloom.operators.ordering import written

SHINGLE_WORDS = 5
SIMILARITY = (4, 5)
HALVES = 8
HALF_HASHES = 2
#: Pairs are not read in full if their signatures or sketches agree on fewer places than so many
#: standard deviations below what the similarity leads one to expect.
DEVIATIONS = 5
#: Places of a sketch: the smallest hash of each part of the range of hashes, cut to a byte.
SKETCH = 256
#: Buckets up to this size are joined with themselves, which makes at most so many pairs a member;
#: larger ones are compared in blocks. Both find the same groups.
SMALL_BUCKET = 16

_RNG = np.random.Generator(np.random.PCG64(7))
_SEEDS = _RNG.integers(1, 2**63, 1024, dtype=np.uint64)


def signatures(docs: DataFrame, shingle_words: int, hashes: int) -> DataFrame:
    """Per row: set size, two sums that identify the shingle set, its minhashes and its sketch."""
    seeds = _SEEDS[:hashes]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                h, at = distinct(*shingle_hashes(*word_hashes(part.column("text")), shingle_words))
                sizes = np.diff(at)
                full = np.flatnonzero(sizes)
                lows = np.zeros((len(sizes), hashes), np.int32)
                sketch = np.zeros((len(sizes), SKETCH), np.uint8)
                sums = np.zeros((2, len(sizes)), np.uint64)
                if len(full):
                    starts = at[:-1][full]
                    for i, seed in enumerate(seeds):
                        least = np.minimum.reduceat((h ^ seed) * (seed | np.uint64(1)), starts)
                        lows[full, i] = (mixed(least) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                    owner, place = np.repeat(np.arange(len(sizes)), sizes), (h >> np.uint64(56)).astype(int)
                    first = np.flatnonzero(np.append(True, np.diff(owner * SKETCH + place) > 0))
                    sketch[owner[first], place[first]] = 1 + (h[first] >> np.uint64(40)) % np.uint64(255)
                    sums[0, full] = np.add.reduceat(h, starts)
                    sums[1, full] = np.add.reduceat(mixed(h ^ _SEEDS[-1]), starts)
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(sizes.astype(np.int64)),
                    pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                    pa.ListArray.from_arrays(
                        np.arange(0, lows.size + 1, hashes, dtype=np.int32), lows.ravel()),
                    pa.array([row.tobytes() for row in sketch], pa.binary()),
                ], ["id", "n_shingles", "set_a", "set_b", "signature", "sketch"])

    return docs.mapInArrow(
        sign, "id long, n_shingles long, set_a long, set_b long, signature array<int>, sketch binary")


def table_keys(signed: DataFrame, halves: int, half_hashes: int) -> DataFrame:
    """One row for each document and table: ``key`` and ``id``."""
    pairs = np.array([(i, j) for i in range(halves) for j in range(halves)])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            lows = batch.column("signature").flatten().to_numpy().reshape(n, 2, halves, half_hashes)
            half = np.zeros((n, 2, halves), np.uint64)
            for k in range(half_hashes):
                half = mixed(half ^ lows[..., k].astype(np.uint64))
            first, second = half[:, 0, pairs[:, 0]], half[:, 1, pairs[:, 1]]
            table = _SEEDS[pairs[:, 0] * halves + pairs[:, 1]]
            ids = np.repeat(batch.column("id").to_numpy(), len(pairs))
            key = mixed(mixed(first ^ table) + second)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.ravel().view(np.int64)), pa.array(ids)], ["key", "id"])

    return signed.select("id", "signature").mapInArrow(keys, "key long, id long")


def _like_sketches(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, similarity: tuple[int, int]) -> np.ndarray:
    """Which rows of two tables of sketches may belong to documents of the similarity.

    ``sizes`` are the sums of both set sizes. A sketch is a sample of the union drawn without
    replacement, so for small sets it leaves little doubt.
    """
    share = similarity[0] / similarity[1]
    like = np.zeros(len(a), bool)
    for i in range(0, len(a), 100_000):
        x, y = a[i:i + 100_000], b[i:i + 100_000]
        equal, places = ((x == y) & (x > 0)).sum(axis=1), ((x > 0) | (y > 0)).sum(axis=1)
        unseen = np.clip(1 - places * (1 + share) / sizes[i:i + 100_000], 0, 1)
        like[i:i + 100_000] = equal + 2 >= places * share - DEVIATIONS * np.sqrt(places * share * (1 - share) * unseen)
    return like


def _sketches(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SKETCH)


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("id"))


def _promising(pairs: DataFrame, sets: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Pairs ``a``, ``b`` whose set sizes and sketches allow the similarity."""
    num, den = similarity
    sets = likely_rows(sets, _ends(pairs))
    side = lambda x: sets.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n_{x}"),
                                 F.col("sketch").alias(f"s_{x}"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            like = _like_sketches(*(_sketches(batch.column(c)) for c in ("s_a", "s_b")),
                                  batch.column("n").to_numpy(), similarity)
            yield batch.select(["a", "b"]).filter(pa.array(like))

    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(F.least("n_a", "n_b") * den >= F.greatest("n_a", "n_b") * num)
            .select("a", "b", "s_a", "s_b", (F.col("n_a") + F.col("n_b")).alias("n")).mapInArrow(choose, "a long, b long"))


def _alike(similarity: tuple[int, int]) -> Callable[[pa.Table, pa.Table], np.ndarray]:
    """Which pairs of two blocks of documents are promising and not in one component yet."""
    num, den = similarity
    share = num / den

    def alike(one: pa.Table, other: pa.Table) -> np.ndarray:
        (c, n, s), (d, m, t) = (
            (x.column("component").to_numpy()[:, None], x.column("weight").to_numpy()[:, None],
             x.column("signature").combine_chunks().flatten().to_numpy().reshape(x.num_rows, -1)) for x in (one, other))
        agree = np.zeros((len(s), len(t)), np.int16)
        for k in range(s.shape[1]):
            agree += s[:, k, None] == t[None, :, k]
        like = ((c != d.T) & (np.minimum(n, m.T) * den >= np.maximum(n, m.T) * num)
                & (agree >= s.shape[1] * share - DEVIATIONS * np.sqrt(s.shape[1] * share * (1 - share))))
        i, j = np.nonzero(like)
        like[i, j] = _like_sketches(_sketches(one.column("sketch"))[i], _sketches(other.column("sketch"))[j],
                                    n[i, 0] + m[j, 0], similarity)
        return like

    return alike


def confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int,
              similarity: tuple[int, int]) -> DataFrame:
    """The pairs whose full shingle sets have at least the similarity (as a fraction)."""
    num, den = similarity
    texts = written(rows_of(docs, _ends(pairs)), "texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                (x, x_at), (y, y_at) = (
                    distinct(*shingle_hashes(*word_hashes(part.column(c)), shingle_words))
                    for c in ("text_a", "text_b"))
                keep = np.zeros(part.num_rows, bool)
                for i in range(part.num_rows):
                    p, q = x[x_at[i]:x_at[i + 1]], y[y_at[i]:y_at[i + 1]]
                    common = len(np.intersect1d(p, q, assume_unique=True))
                    keep[i] = common and den * common >= num * (len(p) + len(q) - common)
                yield part.select(["a", "b"]).filter(pa.array(keep))

    side = lambda x: texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"))


def _apart(members: DataFrame, group: DataFrame) -> DataFrame:
    """Members of the table buckets that links do not join yet: ``key``, ``id``, ``component``, the
    number of ``members`` of the bucket and ``main``, its largest component.

    Of buckets with the same members, which like documents have in many tables, one stays.
    """
    label = (members.join(group, "id", "left")
             .select("key", "id", F.coalesce("component", "id").alias("component")))
    parts = label.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("ids"))
    split = written(parts.groupBy("key").agg(
        F.count(F.lit(1)).alias("parts"), F.sum("n").alias("members"), F.bit_xor("ids").alias("ids"),
        F.max(F.struct("n", "component"))["component"].alias("main"))
        .where("parts > 1").groupBy("members", "main", "ids").agg(F.min("key").alias("key"))
        .select("key", "members", "main"), "split")
    return written(label.join(split, "key"), "apart")


def _small_pairs(apart: DataFrame) -> DataFrame:
    """All pairs ``a`` < ``b`` of small buckets that are in different components."""
    few = apart.where(F.col("members") <= SMALL_BUCKET).select("key", "id", "component")
    other = few.select("key", F.col("id").alias("b"), F.col("component").alias("c"))
    return few.join(other, "key").where("id < b and component <> c").select(F.col("id").alias("a"), "b").distinct()


def _shingle_sets(texts: pa.Table, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of all texts, and the size of each text's set."""
    found = [distinct(*shingle_hashes(*word_hashes(part.column("text")), shingle_words))
             for batch in texts.to_batches() for part in slices(batch)]
    return np.concatenate([h for h, _ in found]), np.concatenate([np.diff(at) for _, at in found])


def _crowd_links(apart: DataFrame, sets: DataFrame, docs: DataFrame, shingle_words: int,
                 similarity: tuple[int, int]) -> DataFrame:
    """Links ``a``, ``b`` that join the components of large buckets, confirmed on full sets.

    One side of each missing link lies outside the bucket's largest component, so only those members
    are compared with all. Signatures and sketches tell which may be linked. Those reachable from each
    other by such links form one group, so a text is read for its group and not for each of its buckets.
    """
    num, den = similarity
    known = sets.select("id", F.col("n_shingles").alias("weight"), "signature", "sketch")
    crowded = apart.where(F.col("members") > SMALL_BUCKET)
    many = written(crowded.join(likely_rows(known, crowded), "id")
                   .withColumnRenamed("key", "bucket"), "crowds")
    alike = _alike(similarity)
    maybe = written(partnered(many, many.where("component <> main"), alike).select("id", "to"), "maybe")
    # like documents share many buckets; from here on they are together in one group only
    groups = components(maybe).withColumnRenamed("component", "bucket")
    label = many.select("id", "component").distinct()
    whole = written(groups.join(label, "id").join(likely_rows(known, groups), "id"), "groups")
    doubtful = written(partnered(whole, whole, alike).drop("to"), "doubtful")

    def link(group: pa.Table) -> pa.Table:
        home = group.column("home").to_numpy()
        one, other = (group.filter(pa.array(x)) for x in (~home, home))
        if not one.num_rows or not other.num_rows:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        (x, n), (y, m) = (_shingle_sets(side, shingle_words) for side in (one, other))
        every, place = np.unique(np.concatenate([x, y]), return_inverse=True)
        ends, edges = np.cumsum(n), np.append(0, np.cumsum(m))
        linked = np.zeros((len(n), len(m)), bool)
        for i in range(len(n)):
            has = np.zeros(len(every), np.int32)
            has[place[ends[i] - n[i]:ends[i]]] = 1
            common = np.diff(np.append(0, np.cumsum(has[place[len(x):]]))[edges])
            linked[i] = (common > 0) & (den * common >= num * (n[i] + m - common))
        ids = [side.column("id").to_numpy() for side in (one, other)]
        return pa.table({"a": np.concatenate(least_reachable(linked, *ids)), "b": np.concatenate(ids)})

    return (doubtful.join(rows_of(docs, doubtful), "id").groupBy("bucket", "h", "v").applyInArrow(link, "a long, b long")
            .where("a < b").distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, similarity: tuple[int, int] = SIMILARITY,
                    halves: int = HALVES, half_hashes: int = HALF_HASHES) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_shingles``, ``component_id`` and ``kept``.

    A component holds the documents reachable by links of at least ``similarity`` (numerator,
    denominator) and is named by its smallest id, the only one that is kept. Ids are whole numbers;
    rows that share an id count as one document. Rows without an id, and texts without words, link
    with nothing and are kept; so does an empty table give an empty result. Other columns of
    ``docs`` are not read.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    features = written(signatures(docs, shingle_words, 2 * halves * half_hashes), "signatures")
    sets = written(
        features.where("id is not null and n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min(F.struct("id", "signature", "sketch")).alias("m"), F.count(F.lit(1)).alias("rows"))
        .select("set_a", "set_b", "n_shingles", "m.id", "m.signature", "m.sketch", "rows"), "sets")
    copies = (features.select("id", "set_a", "set_b", "n_shingles")
              .join(sets.where("rows > 1").select("set_a", "set_b", "n_shingles",
                                                  F.col("id").alias("first")),
                    ["set_a", "set_b", "n_shingles"])
              .where("id > first").select("first", "id"))

    keys = table_keys(sets, halves, half_hashes)
    buckets = written(keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                      .where("first < last").select("key", "first"), "buckets")
    members = written(keys.join(buckets, "key"), "members")
    stars = members.where("first < id").select(F.col("first").alias("a"), F.col("id").alias("b"))
    tried = written(_promising(written(stars.distinct(), "stars"), sets, similarity), "pairs")
    links = written(confirmed(tried, docs, shingle_words, similarity), "near")

    apart = _apart(members, components(links))
    untried = written(_small_pairs(apart).join(tried, ["a", "b"], "left_anti"), "untried")
    more = written(_promising(untried, sets, similarity), "pairs")
    links = (links.union(confirmed(more, docs, shingle_words, similarity))
             .union(_crowd_links(apart, sets, docs, shingle_words, similarity)))

    component = components(links.union(copies)).withColumnRenamed("component", "component_id")
    return (features.select("id", "n_shingles").join(component, "id", "left")
            .select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document's group of near copies, on sets of four-word shingles."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return near_duplicates(docs, shingle_words=4).withColumnRenamed("id", "doc_id")

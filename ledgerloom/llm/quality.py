"""Document quality by attention-based multiple-instance learning.

A text is a bag of passages. Every passage is encoded, gated attention that is learned from the labels
of whole documents weighs the passages, and the weighted sum of their codes gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.words import slices, word_bounds, word_hashes

PASSAGE_WORDS = 32
#: A passage also ends after this many characters of its text, so texts of any length fit in memory.
WINDOW_CHARS = 500_000
#: Labelled documents that the model is learned from at most, and passages of each.
LEARNED_DOCUMENTS = 12_000
LEARNED_PASSAGES = 64
#: Sizes of a passage's code and of the attention's inner layer.
CODE, GATE = 24, 12
EPOCHS, BAGS, RATE, DECAY = 40, 64, 0.005, 1e-4

# Kinds of bytes: lower-case, upper-case, digit, beyond ASCII, then every other sign on its own.
_KIND = np.zeros(256, np.int64)
_KIND[ord("A"):ord("Z") + 1] = 1
_KIND[ord("0"):ord("9") + 1] = 2
_KIND[128:] = 3
_SIGNS = [b for b in range(128) if not chr(b).isalnum()]
_KIND[_SIGNS] = np.arange(4, 4 + len(_SIGNS))
KINDS = 4 + len(_SIGNS)
FEATURES = KINDS + 3


class QualityModel(NamedTuple):
    """Mean and spread of the features, then the weights that turn a bag of passages into a score."""
    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]


def _window_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of each text's passages and the offsets of each text's passages; at least one each."""
    data, begin, end, at = word_bounds(texts)
    words = np.diff(at)
    passages = np.maximum(-(-words // PASSAGE_WORDS), 1)
    offsets = np.concatenate([[0], np.cumsum(passages)])
    out = np.zeros((offsets[-1], FEATURES), np.float32)
    if not len(begin):
        return out, offsets
    owner = np.repeat(np.arange(len(words)), words)
    passage = offsets[owner] + (np.arange(len(begin)) - at[owner]) // PASSAGE_WORDS
    size = np.bincount(passage, minlength=len(out))
    # every byte belongs to the passage of the last word that began before it
    length = np.diff(begin, append=len(data))
    kinds = np.bincount(np.repeat(passage, length) * KINDS + _KIND[data[begin[0]:]], minlength=len(out) * KINDS)
    kinds = kinds.reshape(-1, KINDS)
    kinds[:, _KIND[[0x20, *range(0x09, 0x0E)]]] = 0  # between two words may lie the end of a text
    out[:, :KINDS] = np.sqrt(kinds / np.maximum(kinds.sum(axis=1, keepdims=True), 1))
    # word pairs that the text had before
    hashes, _ = word_hashes(texts)
    pairs = hashes * np.uint64(3) + np.roll(hashes, -1) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    known = np.ones(len(pairs))
    known[np.unique(pairs, return_index=True)[1]] = 0
    some = np.maximum(size, 1)
    out[:, KINDS] = np.bincount(passage, known, len(out)) / some
    out[:, KINDS + 1] = np.log1p(np.bincount(passage, end - begin, len(out)) / some)
    out[:, KINDS + 2] = np.log1p(size)
    return out, offsets


def passage_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of the passages of whole texts, and the offsets at which each text's passages begin.

    Null, empty and blank texts have one passage without words.
    """
    windows = [(t or "")[i:i + WINDOW_CHARS] for t in texts for i in range(0, max(len(t or ""), 1), WINDOW_CHARS)]
    count = [max(-(-len(t or "") // WINDOW_CHARS), 1) for t in texts]
    found, ends = [], [0]
    for part in slices(pa.RecordBatch.from_arrays([pa.array(windows, pa.large_string())], ["text"])):
        features, at = _window_features(part.column(0))
        found.append(features)
        ends.extend((at[1:] + ends[-1]).tolist())
    return np.concatenate(found), np.array(ends)[np.cumsum([0, *count])]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(w: dict[str, np.ndarray], x: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
    """Codes, gates and attention of all passages, and the score of each bag of them."""
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    code = np.tanh(x @ w["encode"] + w["encode_bias"])
    what, gate = np.tanh(code @ w["what"]), _sigmoid(code @ w["gate"])
    e = (what * gate) @ w["attend"]
    e = np.exp(e - np.maximum.reduceat(e, at[:-1])[owner])
    attention = e / np.add.reduceat(e, at[:-1])[owner]
    bag = np.add.reduceat(code * attention[:, None], at[:-1], axis=0)
    return {"owner": owner, "code": code, "what": what, "gate": gate, "attention": attention, "bag": bag,
            "score": _sigmoid(bag @ w["score"] + w["score_bias"])}


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, at: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss over the bags."""
    f = _forward(w, x, at)
    owner, code, what, gate, attention = (f[k] for k in ("owner", "code", "what", "gate", "attention"))
    miss = (f["score"] - label) / len(label)
    to_bag = miss[owner, None] * w["score"]
    pull = (to_bag * code).sum(axis=1)
    e = attention * (pull - np.add.reduceat(attention * pull, at[:-1])[owner])
    inner = e[:, None] * w["attend"]
    d_what, d_gate = inner * gate * (1 - what ** 2), inner * what * gate * (1 - gate)
    d_code = attention[:, None] * to_bag + d_what @ w["what"].T + d_gate @ w["gate"].T
    d_code *= 1 - code ** 2
    return {"encode": x.T @ d_code, "encode_bias": d_code.sum(axis=0), "what": code.T @ d_what,
            "gate": code.T @ d_gate, "attend": (what * gate).T @ e, "score": f["bag"].T @ miss,
            "score_bias": miss.sum(keepdims=True)}


def learn(bags: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Train on bags of passage features by Adam. Equal input gives the same model."""
    rng = np.random.default_rng(7)
    size = {"encode": (FEATURES, CODE), "encode_bias": (CODE,), "what": (CODE, GATE), "gate": (CODE, GATE),
            "attend": (GATE,), "score": (CODE,), "score_bias": (1,)}
    w = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) if len(s) == 2 or k == "attend" else np.zeros(s)
         for k, s in size.items()}
    if not bags:
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), w)
    w["score"] = rng.normal(0, 0.1, CODE)
    every = np.concatenate(bags)
    mean, spread = every.mean(axis=0, dtype=np.float64), every.std(axis=0, dtype=np.float64) + 0.01
    first, second, step = {k: np.zeros(s) for k, s in size.items()}, {k: np.zeros(s) for k, s in size.items()}, 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(bags))
        for i in range(0, len(order), BAGS):
            chosen = order[i:i + BAGS]
            x = (np.concatenate([bags[j] for j in chosen]) - mean) / spread
            at = np.cumsum([0, *(len(bags[j]) for j in chosen)])
            step += 1
            for k, g in _gradients(w, x, at, labels[chosen]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                move = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
                w[k] -= RATE * (1 - epoch / EPOCHS) * (move + DECAY * w[k])
    return QualityModel(mean, spread, w)


def fit(docs: DataFrame, labels: DataFrame, label_column: str = "quality", id_column: str = "doc_id",
        text_column: str = "text", most: int = LEARNED_DOCUMENTS) -> QualityModel:
    """Learn from documents whose id has the label 0 or 1.

    At most ``most`` labelled ids are used, those with the smallest hashes, and LEARNED_PASSAGES evenly
    spread passages of each, so what the driver holds is bounded. Other labels and ids without a
    document are left out. With nothing to learn from, every text scores one half.
    """
    chosen = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
              .where("id is not null and label in (0, 1)").distinct()
              .orderBy(F.xxhash64("id"), "id", "label").limit(most))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                features, at = passage_features(part.column("text").to_pylist())
                bags = [features[a + np.unique(np.linspace(0, b - a - 1, min(b - a, LEARNED_PASSAGES)).astype(int))]
                        for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("label"), pa.array([b.tobytes() for b in bags], pa.binary())],
                    ["key", "label", "bag"])

    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .join(F.broadcast(chosen), "id").select(F.xxhash64("id", "text").alias("key"), "label", "text")
            .mapInArrow(encode, "key long, label int, bag binary").toArrow().sort_by([("key", "ascending"), ("label", "ascending")]))
    bags = [np.frombuffer(b.as_py(), np.float32).reshape(-1, FEATURES) for b in rows.column("bag")]
    return learn(bags, rows.column("label").to_numpy().astype(float))


def score(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``score`` of every row, from 0 to 1, from all passages of its text.

    A null text scores as an empty one. Equal texts score alike; repeated rows come out repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, spread, weights = shared.value
        for batch in batches:
            for part in slices(batch):
                features, at = passage_features(part.column("text").to_pylist())
                scores = _forward(weights, (features - mean) / spread, at)["score"]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(run, schema).withColumnRenamed("id", id_column))


def quality_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Quality of each document, learned from four fifths of the labelled ones; 0.3 tells good from bad."""
    docs, labels = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return score(docs, fit(docs, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

"""Language identification: multinomial naive Bayes over hashed character trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.words import slices
from ledgerloom.operators.ordering import written

BUCKETS = 1 << 15
#: The model holds BUCKETS probabilities, 128 KB, for each language, so their number is bounded.
MOST_LANGUAGES = 4096
#: Languages that a task counts at a time.
COUNTED = 64
SMOOTHING = 0.1
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    log_prior: np.ndarray
    #: One row of BUCKETS for each language.
    log_probability: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (c := chr(code)).isalpha():
            low = c.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the trigrams around every letter, and the offsets of each text's trigrams.

    Whatever is no letter counts as one and the same boundary sign.
    """
    padded = "".join(f" {t or ''} " for t in texts)
    letters = _letters()[np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), np.uint32)]
    ends = np.cumsum([0, *(len(t or "") + 2 for t in texts)])
    middle = np.flatnonzero(letters)
    h = (letters[middle - 1] * np.uint32(0x9E3779B1) ^ letters[middle] * np.uint32(0x85EBCA77)
         ^ letters[middle + 1] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    return (h >> np.uint32(17)).astype(np.int64), np.searchsorted(middle, ends)


def fit(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn from every row that has a text and a language.

    Each task adds up its own counts and hands them on whenever it holds COUNTED languages or more, so
    few rows are shuffled where languages are few. More than MOST_LANGUAGES different labels are an error.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for language, total in seen.items():
                there = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(there), pa.string()), pa.array(there.astype(np.int32)),
                     pa.array(total[there])], ["lang", "bucket", "n"])
            seen.clear()

        for batch in batches:
            for part in slices(batch):
                grams, at = trigrams(part.column("text").to_pylist())
                languages = part.column("lang").to_pylist()
                owner = np.repeat(np.arange(part.num_rows), np.diff(at))
                for language in set(languages):
                    mine = np.array([x == language for x in languages])
                    total = seen.setdefault(language, np.zeros(BUCKETS + 1, np.int64))
                    total[:-1] += np.bincount(grams[mine[owner]], minlength=BUCKETS)
                    total[-1] += mine.sum()
                    if len(seen) > COUNTED:
                        yield from counted()
        yield from counted()

    counts = (labelled.select(F.col(text_column).alias("text"),
                              F.col(language_column).cast("string").alias("lang"))
              .where("text is not null and lang is not null")
              .mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    counts = written(counts, "grams")
    languages = sorted(r.lang for r in counts.select("lang").distinct().take(MOST_LANGUAGES + 1))
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} different languages")
    table = counts.toArrow()  # at most BUCKETS + 1 rows for each language
    owner = pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()
    order = np.argsort(owner, kind="stable")
    bucket, n = table["bucket"].to_numpy()[order], table["n"].to_numpy()[order]
    at = np.searchsorted(owner[order], np.arange(len(languages) + 1))
    texts, probability = np.zeros(len(languages)), np.empty((len(languages), BUCKETS), np.float32)
    for k in range(len(languages)):
        total = np.zeros(BUCKETS + 1)
        total[bucket[at[k]:at[k + 1]]] = n[at[k]:at[k + 1]]
        texts[k], grams = total[-1], total[:-1] + SMOOTHING
        probability[k] = np.log(grams / grams.sum())
    return LanguageModel(languages, np.log(texts / max(texts.sum(), 1)), probability)


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text",
             carry: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the posterior probability of that language.

    ``carry`` names the columns to keep, all by default; columns that already have one of the new
    names are replaced. Null texts and texts without a letter get ``und`` and the score 0, as all
    do if nothing was learned. On equal posteriors the first language by name wins.
    """
    carry = [c for c in (docs.columns if carry is None else carry) if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([docs.schema[c] for c in carry]
                          + [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, prior, table = shared.value
        for batch in batches:
            for part in slices(batch, "__text"):
                grams, at = trigrams(part.column("__text").to_pylist())
                known = np.flatnonzero(np.diff(at)) if languages else np.empty(0, int)
                best, score = np.full(part.num_rows, UNKNOWN, object), np.zeros(part.num_rows)
                if len(known):
                    # one language at a time: the highest total so far, and the sum of all relative to it
                    top, share, first = np.full(len(known), -np.inf), np.zeros(len(known)), np.zeros(len(known), int)
                    for k in range(len(languages)):
                        total = np.add.reduceat(table[k][grams], at[:-1][known], dtype=np.float64) + prior[k]
                        first[total > top] = k
                        higher = np.maximum(top, total)
                        share = share * np.exp(top - higher) + np.exp(total - higher)
                        top = higher
                    best[known] = np.array(languages, object)[first]
                    score[known] = 1 / share
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in carry), pa.array(best, pa.string()), pa.array(score)],
                    [*carry, "lang_pred", "score"])

    return docs.select(*carry, F.col(text_column).alias("__text")).mapInArrow(run, schema)


def language_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(docs.where(~held_out))
    return (identify(docs, model, carry=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))

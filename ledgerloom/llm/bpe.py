"""Byte-pair encoding of whole texts with forced boundaries, and decoding.

Two neighbouring symbols that no vocabulary token holds side by side can never be merged, so every
word can be cut there and its fragments encoded independently. Short fragments recur all over a
corpus, which makes the encoded chunks worth keeping within each Python worker.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.words import slices

#: Encoded chunks that a worker keeps, and the longest chunk worth keeping. They bound memory only.
KEPT_CHUNKS = 600_000
KEPT_CHARS = 48


class ChunkEncoder(dict):
    """Token ids of text between white space, as packed 32-bit integers, by chunk.

    ``definition`` is the JSON text of a BPE tokenizer that drops white space. Its own rules
    normalise a chunk and cut it into words.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, models

        super().__init__()
        spec = json.loads(definition)
        model = spec["model"]
        vocabulary, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.library = Tokenizer.from_str(definition)
        self.joined = {pair for name in vocabulary
                       for token in [name.removesuffix(suffix) if suffix else name]
                       for pair in zip(token, token[1:])}
        self.inner = models.BPE(vocab=vocabulary, merges=merges)
        self.last = (models.BPE(vocab=vocabulary, merges=merges, end_of_word_suffix=suffix)
                     if suffix else self.inner)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.names = {i: name for name, i in [*vocabulary.items(), *self.special.items()]}
        self.plain_decoder = spec.get("decoder") is None
        self.find_special = re.compile("|".join(
            f"({re.escape(s)})" for s in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        letters = "".join(map(chr, range(128))).translate({i: None for i in range(128) if not chr(i).isalpha()})
        self.lower_letters = self._words(letters) == [letters.lower()]
        for probe in ("a b", "a\nb"):
            ids = self.library.encode(probe, add_special_tokens=False).ids
            if ids != self.ids(probe).tolist():
                raise ValueError("only tokenizers that drop white space are supported")

    def fragments(self, word: str) -> list[str]:
        """The parts of a word between forced boundaries."""
        cuts = [i for i, pair in enumerate(zip(word, word[1:]), 1) if pair not in self.joined]
        if not cuts:
            return [word]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _word(self, word: str) -> list[int]:
        *inner, last = self.fragments(word)
        if not inner:
            return [t.id for t in self.last.tokenize(last)]
        return [t.id for f in inner for t in self.inner.tokenize(f)] + [
            t.id for t in self.last.tokenize(last)]

    def _words(self, text: str) -> list[str]:
        normal = self.library.normalizer.normalize_str(text) if self.library.normalizer else text
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def __missing__(self, chunk: str) -> bytes:
        if self.lower_letters and chunk.isascii() and chunk.isalpha():
            ids = self._word(chunk.lower())  # most chunks; the tokenizer's own rules say the same
        else:
            ids = []
            for part in filter(None, self.find_special.split(chunk)):
                ids += [self.special[part]] if part in self.special else [
                    i for word in self._words(part) for i in self._word(word)]
        packed = array("i", ids).tobytes()
        if len(chunk) <= KEPT_CHARS:
            if len(self) >= KEPT_CHUNKS:
                self.clear()
            self[chunk] = packed
        return packed

    def ids(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        return np.frombuffer(b"".join(map(self.__getitem__, _chunks(text))), np.int32)

    def text(self, ids: np.ndarray) -> str:
        """The decoded text, special tokens included."""
        if self.plain_decoder:
            return " ".join(map(self.names.__getitem__, ids.tolist()))
        return self.library.decode(ids.tolist(), skip_special_tokens=False)


_chunks = re.compile(r"[^ \t-\r]+").findall


@lru_cache(maxsize=1)
def _encoder(definition: str) -> ChunkEncoder:
    return ChunkEncoder(definition)


def encode(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text",
           decode: bool = True) -> DataFrame:
    """The token ids of every text, and what they decode to: the id column, ``ids``, ``decoded``
    (null without ``decode``).

    ``definition`` is a tokenizer's JSON text; it travels with the job, so executors need no file.
    Null counts as the empty text, which has no ids. Rows are handled one by one: repeated rows
    come out repeated, and other columns are not read.
    """
    schema = T.StructType([
        T.StructField("id", docs.schema[id_column].dataType),
        T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            for part in slices(batch):
                ids = [encoder.ids(t or "") for t in part.column("text").to_pylist()]
                at = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("id"),
                    pa.ListArray.from_arrays(at, np.concatenate(ids or [np.empty(0, np.int32)])),
                    pa.array([encoder.text(i) if decode else None for i in ids], pa.string())], ["id", "ids", "decoded"])

    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(run, schema).withColumnRenamed("id", id_column))


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The JSON text of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encoded_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the decoded text."""
    coded = encode(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_definition(tokenizer_dir))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

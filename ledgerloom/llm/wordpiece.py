"""Number of greedy longest-match word pieces, in time linear in the text and without any piece.

A trie of the vocabulary has a failure link at each node: the node for what is left after the
longest pieces have been taken from the front, together with the number of pieces taken. A numpy
step moves all words of a slice on by one byte.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.words import slices, word_bounds

#: Words beyond this many bytes are matched one by one; the result is the same.
LONG_WORD = 256


class PieceCounter:
    """Counts the pieces of words, which begin with a space as they do in running text.

    ``vocabulary`` must hold every single byte, so each word can be cut into pieces.
    """

    def __init__(self, vocabulary: tuple[bytes, ...]):
        if missing := [i for i in range(256) if bytes([i]) not in set(vocabulary)]:
            raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
        child: dict[tuple[int, int], int] = {}
        parent, is_piece = [(0, 0)], [False]
        for piece in vocabulary:
            node = 0
            for byte in piece:
                if (node, byte) not in child:
                    child[node, byte] = len(parent)
                    parent.append((node, byte))
                    is_piece.append(False)
                node = child[node, byte]
            is_piece[node] = True
        depth = np.zeros(len(parent), int)
        for node in range(1, len(parent)):
            depth[node] = depth[parent[node][0]] + 1
        fail, taken, tail = ([0] * len(parent) for _ in range(3))
        for node in np.argsort(depth, kind="stable").tolist()[1:]:
            above, byte = parent[node]
            if is_piece[node]:
                taken[node] = 1
            else:
                back, taken[node] = fail[above], taken[above]
                while (back, byte) not in child:
                    taken[node] += taken[back]
                    back = fail[back]
                fail[node] = child[back, byte]
            tail[node] = taken[node] + tail[fail[node]]
        inner = sorted({node for node, _ in child})
        row = np.full(len(parent), len(inner))  # leaves share a last row without children
        row[inner] = np.arange(len(inner))
        table = np.full((len(inner) + 1, 256), -1, np.int32)
        for (node, byte), below in child.items():
            table[row[node], byte] = below
        self.row, self.table, self.start = row, table, child[0, 0x20]
        self.fail, self.taken, self.tail = map(np.array, (fail, taken, tail))

    def _one(self, word: np.ndarray) -> int:
        node, count = self.start, 0
        for byte in word.tolist():
            while (below := self.table[self.row[node], byte]) < 0:
                count += self.taken[node]
                node = self.fail[node]
            node = below
        return int(count + self.tail[node])

    def count(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of pieces of each word ``data[begin:end]``."""
        size = end - begin
        order = np.argsort(-size, kind="stable")
        counts = np.zeros(len(begin), np.int64)
        long = int((size > LONG_WORD).sum())
        for i in order[:long]:
            counts[i] = self._one(data[begin[i]:end[i]])
        order = order[long:]
        at, size = begin[order], size[order]
        node, count = np.full(len(order), self.start), np.zeros(len(order), np.int64)
        for i in range(int(size[0]) if len(size) else 0):
            active = np.searchsorted(-size, -i)  # words are sorted from long to short
            byte, here = data[at[:active] + i], node[:active]
            below = self.table[self.row[here], byte]
            stuck = np.flatnonzero(below < 0)
            while len(stuck):
                count[stuck] += self.taken[here[stuck]]
                here[stuck] = self.fail[here[stuck]]
                below[stuck] = self.table[self.row[here[stuck]], byte[stuck]]
                stuck = stuck[below[stuck] < 0]
            here[:] = below
        counts[order] = count + self.tail[node]
        return counts


@lru_cache(maxsize=1)
def _counter(vocabulary: tuple[bytes, ...]) -> PieceCounter:
    return PieceCounter(vocabulary)


def piece_counts(docs: DataFrame, vocabulary: tuple[bytes, ...], id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The id column, ``n_words`` and ``n_pieces`` of every row; both are 0 for null and blank texts.

    A word is a run of bytes other than space and the control characters 0x09 to 0x0D.
    """
    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType),
                           T.StructField("n_words", T.LongType()), T.StructField("n_pieces", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            for part in slices(batch):
                data, begin, end, at = word_bounds(part.column("text"))
                total = np.concatenate([[0], np.cumsum(counter.count(data, begin, end))])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(at)), pa.array(np.diff(total[at]))],
                    ["id", "n_words", "n_pieces"])

    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(run, schema).withColumnRenamed("id", id_column))


def byte_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> tuple[bytes, ...]:
    """The tokens of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return tuple(base64.b64decode(line.split()[0]) for line in f if line.strip())


def token_counts_of_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and greedy word pieces of each document."""
    return piece_counts(spark.read.parquet(f"{base}/documents.parquet"), byte_vocabulary(tokenizer_dir)
                        ).withColumnRenamed("n_pieces", "n_tokens")

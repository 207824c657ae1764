"""How far the sources of a language differ in their words, and which words set a source apart.

``CountVectorizer`` turns every document into an exact sparse vector of its language's common terms. The
vectors are added up for each source, and only terms that a source has are evaluated against the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.words import slices
from ledgerloom.operators.ordering import written

#: Documents of a language that must hold a term.
LEAST_DOCUMENTS = 30
#: Terms that a vocabulary in the driver's memory should hold; more terms take further passes.
VOCABULARY = 2_000_000
#: One document of so many, and one term of so many, are looked at to tell how many passes that takes.
SAMPLED_DOCUMENTS, SAMPLED_TERMS = 16, 256
#: Counts (terms times sources) that are compared in one piece.
TILE = 1 << 22
TOP_TERMS = 50

_letters = re.compile(rb"[A-Za-z\x80-\xff]+").findall


def with_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source`` and the ``terms`` of each text: runs of letters, each with its language.

    A-Z are put in lower case, characters beyond ASCII stay as they are. A space and the language in
    hexadecimal form end each term, so a language has terms of its own in a common vocabulary.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                terms, at = [], [0]
                for text, ending in zip(part.column("text").to_pylist(), part.column("ending").to_pylist()):
                    ending = ending.encode()
                    terms += [t + ending for t in _letters(text.encode("utf-8", "surrogatepass").lower())]
                    at.append(len(terms))
                terms = pa.array(terms, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column("lang"), part.column("source"),
                                                  pa.ListArray.from_arrays(pa.array(at, pa.int32()), terms)], ["lang", "source", "terms"])

    return (docs.select("lang", "source", "text", F.concat(F.lit(" "), F.hex("lang")).alias("ending"))
            .mapInArrow(run, "lang string, source string, terms array<string>"))


def _vectorizer(words: DataFrame, least: int):
    """A fitted ``CountVectorizer`` of ``terms``: each language keeps those that enough of its documents
    have. An entry that is no term keeps the vocabulary from being empty."""
    sign = words.sparkSession.range(least).select(F.array(F.lit(" ")).alias("terms"))
    return CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(least), vocabSize=2 ** 31 - 1).fit(
        words.select("terms").unionByName(sign))


def _part(words: DataFrame, i: int, parts: int) -> DataFrame:
    """The same rows with the ``i``-th part of all terms."""
    if parts == 1:
        return words
    return words.withColumn("terms", F.filter("terms", lambda t: F.pmod(F.xxhash64(t), F.lit(parts)) == i))


def term_sums(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``count`` of every kept term that a source has.

    ``docs`` has ``lang``, ``source`` and ``text``, none null. A look at some documents and terms tells how
    many passes keep each vocabulary small; it changes no result.
    """
    spark = docs.sparkSession
    words = written(with_terms(docs), "words")  # split once, read by every pass
    looked_at = _part(words.sample(1 / SAMPLED_DOCUMENTS, 7), 0, SAMPLED_TERMS)
    common = len(_vectorizer(looked_at, max(least // SAMPLED_DOCUMENTS, 1)).vocabulary)
    parts = -(-common * SAMPLED_TERMS // VOCABULARY)
    found = None
    for i in range(parts):
        model = _vectorizer(_part(words, i, parts), least)
        vector = F.unwrap_udt("vector")
        sums = (model.transform(_part(words, i, parts))
                .select("lang", "source", F.inline(F.arrays_zip(vector["indices"].alias("place"), vector["values"].alias("n"))))
                .groupBy("lang", "source", "place").agg(F.sum(F.col("n").cast("long")).alias("count")))
        names = spark.createDataFrame(pa.table({
            "place": np.arange(len(model.vocabulary), dtype=np.int32),
            "term": pa.array([t.split(" ", 1)[0] for t in model.vocabulary], pa.string())}))
        sums = written(sums.join(names, "place").where("term <> ''").select("lang", "source", "term", "count"), "sums")
        found = sums if found is None else found.unionByName(sums)
    return found


def _shares(sums: DataFrame, groups: DataFrame) -> DataFrame:
    """Every group with its ``n`` (occurrences of kept terms), its language's number of terms ``v`` and their
    occurrences ``n_lang``."""
    terms = sums.groupBy("lang").agg(F.count_distinct("term").alias("v"), F.sum("count").alias("n_lang"))
    own = sums.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    return groups.join(terms, "lang", "left").join(own, ["lang", "source"], "left").fillna(0, ["v", "n_lang", "n"])


def _share(count: str, n: str) -> Column:
    """Smoothed share of a term in thousand millionths, 1 at least; 0 in a language without terms."""
    return F.expr(f"""if(v = 0, 0, 1 + (1000000000 * cast({count} + 5 as decimal(20, 0))) div
                      cast({n} + 5 * v as decimal(20, 0)))""").cast("long")


def _pair_sums(group: pa.Table) -> pa.Table:
    """Differences between all sources of a language over some of its terms.

    Rows without a term hold the share ``p`` of terms that a source lacks. Between two sources all terms
    that both lack differ alike, so only those that one of them has are looked at.
    """
    base = pc.is_null(group.column("term"))
    lacking, having = group.filter(base), group.filter(pc.invert(base))
    sources = lacking.column("source").combine_chunks()
    b = lacking.column("p").to_numpy()
    column = pc.index_in(having.column("source"), sources).to_numpy()
    term = having.column("term").combine_chunks().dictionary_encode()
    terms, row = term.dictionary, term.indices.to_numpy()
    p, there = np.tile(b, (len(terms), 1)), np.zeros((len(terms), len(b)), bool)
    p[row, column], there[row, column] = having.column("p").to_numpy(), True
    one, both = np.zeros((2, len(b), len(b)), np.int64)
    for i in range(len(b)):
        mine = np.flatnonzero(there[:, i])
        more = np.abs(p[mine] - p[mine, i, None]) - np.abs(b - b[i])
        one[i], both[i] = more.sum(axis=0), (more * there[mine]).sum(axis=0)
    total = len(terms) * np.abs(b[:, None] - b) + one + one.T - both
    i, j = np.nonzero(~np.eye(len(b), dtype=bool))
    lang = pa.array([group.column("lang")[0].as_py()] * len(i), pa.string())
    return pa.table({"lang": lang, "source": sources.take(pa.array(i)), "item": sources.take(pa.array(j)),
                     "value": total[i, j]})


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS,
                      tile: int = TILE) -> DataFrame:
    """Two rankings of each source of a language: ``part`` pair, its distance to every other source, and
    part term, the ``top`` terms that it uses more than the language does.

    ``docs`` has ``lang``, ``source`` and ``text``; null counts as empty text in each, and other columns are
    not read. Repeated documents count each time. A source whose documents have no common term is still
    compared. Equal values rank by item. An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    sums = term_sums(docs, least)
    groups = written(_shares(sums, docs.select("lang", "source").distinct()), "groups")
    counted = sums.join(groups, ["lang", "source"])

    whole = sums.groupBy("lang", "term").agg(F.sum("count").alias("in_lang"))
    excess = (_share("count", "n") - _share("in_lang", "n_lang")).alias("value")
    terms = (counted.join(whole, ["lang", "term"])
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess).where("value > 0"))

    pieces = groups.groupBy("lang").agg(F.ceil(F.greatest(F.max("v") * F.count(F.lit(1)) / tile, F.lit(1))).cast("int").alias("pieces"))
    having = counted.join(pieces, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "pieces").cast("int").alias("piece"), "source", "term", _share("count", "n").alias("p"))
    lacking = groups.join(pieces, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"), "source",
        F.lit(None).cast("string").alias("term"), _share("0", "n").alias("p"))
    pairs = (having.unionByName(lacking).groupBy("lang", "piece")
             .applyInArrow(_pair_sums, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(terms).where(F.col("rank") <= top))


def divergence_of_sources(spark: SparkSession, base: str) -> DataFrame:
    """How the sources of each language in ``documents`` differ, and by which terms."""
    return source_divergence(spark.read.parquet(f"{base}/documents.parquet"))

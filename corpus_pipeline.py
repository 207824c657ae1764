"""From raw documents to token ids for training: known languages, no near copies, no live secrets,
sources mixed to weights, encoded.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written as Parquet and
read again as the next stage's ``docs``. ``run`` does so for the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.bpe import encode, tokenizer_definition
from ledgerloom.llm.language import UNKNOWN, fit, identify
from ledgerloom.llm.minhash import near_duplicates
from ledgerloom.llm.mixing import mixed
from ledgerloom.llm.secret_scan import masked
from ledgerloom.operators.ordering import written

#: Below this posterior no language is likelier than all others together.
LEAST_SCORE = 0.5
WEIGHTS = (5, 2, 1)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without letters go."""
    columns = docs.columns
    return (identify(docs, fit(docs))
            .where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(*columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The row with the smallest id of every group of near copies; documents without an id stay.

    Rows are compared by a number of their own, so rows that share an id are judged one by one.
    """
    numbered = written(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    named = numbered.where("doc_id is not null")
    groups = written(near_duplicates(named, "__row").select(F.col("id").alias("__row"), "component_id")
                     .join(named.select("__row", "doc_id"), "__row"), "groups")
    first = (groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "__row")).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("component_id", F.col("first.__row").alias("first")))
    copies = written(groups.join(first, "component_id").where("__row <> first").select("__row"), "copies")
    return numbered.join(copies, "__row", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, live credentials masked in their texts and ``n_chars`` counted anew."""
    clean = masked(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn by source weight, some more than once, in shuffled order."""
    return mixed(docs, WEIGHTS)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and their number."""
    return encode(docs, tokenizer_definition(), decode=False).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
    ("encode", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the documents that the stages keep of ``sf_dir``/documents.parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs

"""Typing and completing the stored member file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import sql_spec as spec
from ledgerloom.functions import cents, parse_member_id
from ledgerloom.schema import ROSTER_SCHEMA

# Defaults for member columns that older member files lack: (value, type).
ROSTER_DEFAULTS = {
    "age": (0, "int"),
    "parent_names": ("", "string"),
    "email": ("", "string"),
    "balance": (0, "decimal(28,2)"),
}


def empty_roster(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ROSTER_SCHEMA)


def scan_roster(raw: DataFrame) -> DataFrame:
    """Bind a stored member file by column name into the canonical seven columns.

    Text is kept exactly as stored; ``balance`` is the stored value rounded half-up to cents (it is
    not the true balance). Missing columns come out null.
    """
    types = dict(raw.dtypes)
    out = []
    for f in ROSTER_SCHEMA.fields:
        if f.name not in types:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif f.name == "balance":
            out.append(cents(F.col("balance")).cast("decimal(28,2)").alias("balance"))
        elif f.name in ("scout_id", "age") and types[f.name] == "string":
            # Text ids and ages may be stored in float form (``12.0``) by the writing tool.
            out.append(parse_member_id(F.col(f.name)).try_cast(f.dataType).alias(f.name))
        else:
            out.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return raw.select(*out)


def backfill_roster(raw: DataFrame) -> DataFrame:
    """Add the member columns an older member file lacks, with their defaults.

    Present columns are never changed and their nulls stay null; rows and their order are kept.
    """
    add = {c: F.lit(v).cast(t) for c, (v, t) in ROSTER_DEFAULTS.items() if c not in raw.columns}
    return raw.withColumns(add) if add else raw


def distinct_members(roster: DataFrame) -> DataFrame:
    """One row per member id. Rows sharing an id are copies, so any one of them stands for all."""
    return roster.dropDuplicates(["scout_id"])


def read_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a member CSV by header as text and type it; an absent file gives an empty roster."""
    from ledgerloom.sources.csv_io import path_exists, read_text_csv

    if not path_exists(spark, path):
        return empty_roster(spark)
    return scan_roster(read_text_csv(spark, path))


# What the jobs above return, stated in SQL (DuckDB) over the stored tables registered as
# views under their own names; the tests compare each job with its statement.

SCAN_ROSTER_SQL = ("SELECT scout_id, name, age, parent_names, patrol, email, "
                   f"CAST({spec.money_sql('balance')} AS DECIMAL(28,2)) AS balance FROM roster")

BACKFILL_ROSTER_SQL = """SELECT scout_id, name, patrol, 0 AS age, '' AS parent_names, '' AS email,
  CAST(0 AS DECIMAL(28,2)) AS balance FROM roster"""

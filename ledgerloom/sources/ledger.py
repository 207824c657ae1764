"""Typing the stored transaction file into the canonical ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import sql_spec as spec
from ledgerloom.functions import (
    cents,
    parse_ledger_date,
    parse_member_id,
    parse_member_list,
    trim_ws,
)
from ledgerloom.schema import LEDGER_SCHEMA, LEGACY_COLUMNS


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)


def scan_ledger(raw: DataFrame) -> DataFrame:
    """Type a stored ledger once, binding columns by name.

    Dates become zone-less timestamps (``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS``, else null); money
    is rounded half-up to cents; the type is trimmed with its case kept; member ids and lists are
    parsed; description and transaction id are unchanged; legacy columns pass through as text.
    Columns missing from ``raw`` come out null, and columns already stored typed (as written by
    ``open_books``) pass through, so reports can run on typed books without parsing again. The
    result is a narrow projection, so Spark prunes every stored column a later step does not use.
    """
    types = dict(raw.dtypes)

    def src(name: str, cast: str = "string"):
        return F.col(name) if name in types else F.lit(None).cast(cast)

    def typed_or(name: str, target: str, parse):
        if types.get(name) == target:
            return F.col(name)
        return parse(src(name))

    seq = F.col("seq").cast("bigint") if "seq" in types else F.monotonically_increasing_id()
    cols = [
        seq.alias("seq"),
        src("transaction_id").cast("string").alias("transaction_id"),
        typed_or("date", "timestamp_ntz", parse_ledger_date).alias("date"),
        src("description").cast("string").alias("description"),
        trim_ws(src("transaction_type")).alias("transaction_type"),
        cents(src("amount")).alias("amount"),
        cents(src("bank_delta")).alias("bank_delta"),
        cents(src("scout_delta")).alias("scout_delta"),
        typed_or("scout_ids", "array<bigint>", parse_member_list).alias("scout_ids"),
        typed_or("from_scout_id", "bigint", parse_member_id).alias("from_scout_id"),
        typed_or("to_scout_id", "bigint", parse_member_id).alias("to_scout_id"),
    ]
    cols += [src(c).cast("string").alias(c) for c in LEGACY_COLUMNS]
    return raw.select(*cols)


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger CSV with a header as text by column name, then type it with ``scan_ledger``.

    Rows without a ``seq`` are numbered in file order. An absent file gives an empty typed ledger.
    """
    from ledgerloom.sources.csv_io import in_file_order, path_exists, read_text_csv

    if not path_exists(spark, path):
        return empty_ledger(spark)
    return scan_ledger(in_file_order(read_text_csv(spark, path)))


# What the jobs above return, stated in SQL (DuckDB) over the stored tables registered as
# views under their own names; the tests compare each job with its statement.

SCAN_LEDGER_SQL = spec.BOOKS + "SELECT * FROM typed_ledger"

NORMALIZE_PARTICIPANTS_SQL = spec.BOOKS + "SELECT seq, scout_ids, from_scout_id, to_scout_id FROM typed_ledger"

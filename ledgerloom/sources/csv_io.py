"""CSV and Parquet input/output of the books.

CSV is the interchange format of the member file and the ledger. Text is read by header as
strings and typed by name afterwards: binding an explicit CSV schema by position would scramble
files whose column order differs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import asc, sequence

# Options that let text with commas, quotes, line breaks and surrounding spaces survive a round
# trip.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: A file whose text may hold line breaks is read by one task, so large tables are written in files of so many rows.
ROWS_PER_FILE = 1_000_000


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as tasks can open it, if it is on a local or mounted file system; else None."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than the cluster has cores over all cores.

    A table stored as one file with one row group is read by a single task, and so would every
    step up to the first shuffle be. A round-robin repartition fixes that at the cost of one
    shuffle; filters and column pruning still reach the scan through it. Tables read as more splits
    are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` unless a completed write is already there, and read it.

    A micro-batch replayed after a failure recomputes the same rows, so finding the earlier
    attempt committed (its ``_SUCCESS`` marker) means the batch is done; an attempt that never
    committed left only a ``_temporary`` folder, which readers ignore, and is written again.
    Nothing is deleted.
    """
    spark = df.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        df.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under folder ``base``, spread over all cores."""
    return spread(spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet"))


def in_file_order(stored: DataFrame) -> DataFrame:
    """Give the rows of a ledger that carries no position a ``seq`` from 1 in file order.

    ``stored`` must be a scan: files count by name and rows by their place in the file, however Spark
    deals them to tasks. A ledger with ``seq`` or ``line_no`` is returned unchanged.
    """
    if {"seq", "line_no"} & set(stored.columns):
        return stored
    placed = stored.select("*", F.col("_metadata.file_path").alias("_file"),
                           F.col("_metadata.file_block_start").alias("_block"),
                           F.monotonically_increasing_id().alias("_row"))
    return sequence(placed, [asc("_file"), asc("_block"), asc("_row")], position="seq").drop("_file", "_block", "_row")


def read_books_table(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """The member file or ledger as stored under ``base``, as Parquet or else as ``<name>.csv`` with a
    header; None when neither is there. Ledger rows without a position get one in file order."""
    base = base.rstrip("/")
    if path_exists(spark, f"{base}/{name}.parquet"):
        stored = spark.read.parquet(f"{base}/{name}.parquet")
    elif path_exists(spark, f"{base}/{name}.csv"):
        stored = read_text_csv(spark, f"{base}/{name}.csv")
    else:
        return None
    return spread(in_file_order(stored) if name == "ledger" else stored)


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header, every column as text."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


def ledger_as_text(ledger: DataFrame) -> DataFrame:
    """The typed ledger in its stored text form: member lists comma-joined without spaces, dates as
    ``YYYY-MM-DD HH:MM:SS``, null endpoints and money as empty fields."""
    out = []
    for name, dtype in ledger.dtypes:
        c = F.col(name)
        if name == "scout_ids":
            c = F.array_join(c.cast("array<string>"), ",")
        elif dtype == "timestamp_ntz":
            c = F.substring(c.cast("string"), 1, 19)  # formatting would go through the session's zone
        else:
            c = c.cast("string")
        out.append(c.alias(name))
    return ledger.select(*out)


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header, in files of at most ``ROWS_PER_FILE`` rows. ``single_file`` makes
    one file, for small reports.
    An existing ``path`` is an error rather than being replaced."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(maxRecordsPerFile=0 if single_file else ROWS_PER_FILE, **CSV_WRITE_OPTIONS).csv(path)

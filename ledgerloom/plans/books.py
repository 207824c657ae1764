"""End-to-end jobs that store their results: books, registrations, edits, migrations, exports.

Each job takes ``(spark, base)`` like the jobs in :mod:`ledgerloom.jobs`, plus ``out``: the folder
to write to (a new folder under the session's shared checkpoint folder when not given). Stored
tables are Parquet folders, appended to by adding files, never rewritten in place; exports are CSV.
Each job returns its result read back from what it wrote, which also cuts the lineage of the
computation behind it.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom import sql_spec as spec
from ledgerloom import defaults, jobs
from ledgerloom.functions import parse_ledger_date
from ledgerloom.operators import balances, intake, migration, reports, statements
from ledgerloom.operators.ordering import asc, sequence, sort_columns
from ledgerloom.schema import LEDGER_SCHEMA, ROSTER_COLUMNS
from ledgerloom.session import run_dir
from ledgerloom.sources.csv_io import CSV_WRITE_OPTIONS
from ledgerloom.sources import (
    ledger_as_text,
    local_path,
    path_exists,
    read_ledger_csv,
    read_text_csv,
    write_csv,
)

STATEMENT_FILE_COLUMNS = ("transaction_id", "date", "description", "transaction_type", "amount",
                          "scout_delta")


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or run_dir(spark, name)


def _store(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and read it back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def _append(df: DataFrame, path: str) -> DataFrame:
    """Add ``df``'s rows to the Parquet table at ``path`` as new files; returns the table.

    When the table exists, the rows are aligned to its columns by name first (missing columns
    null, extra ones dropped), so every file of the table keeps one schema.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        target = spark.read.parquet(path).schema
        have = set(df.columns)
        lists = {c for c, kind in df.dtypes if kind.startswith("array")}
        # a ledger stored as text keeps its member lists comma-joined
        value = lambda f: (F.array_join(F.col(f.name).cast("array<string>"), ",")
                           if f.name in lists and f.dataType.typeName() == "string"
                           else F.col(f.name).cast(f.dataType).alias(f.name))
        df = df.select(*[value(f).alias(f.name) if f.name in have
                         else F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields])
    df.write.mode("append").parquet(path)
    return spark.read.parquet(path)


# Books ------------------------------------------------------------------------------------------

def open_books(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Read the stored member file and ledger by column name, type them once, replay every posting
    and store typed books: the typed ledger (``seq`` and legacy columns kept) and the roster with
    true balances. Returns the stored roster."""
    out = _out(spark, out, "books")
    # Rows sorted by date give files and their row groups narrow date ranges, so report filters on
    # typed books skip those outside the requested days.
    typed = _store(jobs.ledger(spark, base).repartitionByRange("date", "seq").sortWithinPartitions("date", "seq"), f"{out}/ledger")
    roster = jobs.roster(spark, base).drop("balance").dropDuplicates(["scout_id"])
    with_balance = roster.join(balances.member_balances(typed, roster), "scout_id", "left")
    return _store(with_balance.select(*ROSTER_COLUMNS), f"{out}/roster")


def open_csv_books(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Open books kept as CSV files: ``roster.csv`` and ``ledger.csv`` in ``folder``, of the old layout or the
    current one. Only columns that a file lacks are derived, and an absent file counts as an empty table.

    Stores typed books as ``open_books`` does and returns every member with its true balance, then the
    bank's balance in a row without an id.
    """
    roster = open_books(spark, folder, out := _out(spark, out, "books"))
    bank = balances.bank_balance(spark.read.parquet(f"{out}/ledger")).select(F.col("bank").alias("balance"))
    return roster.unionByName(bank, allowMissingColumns=True)


def write_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the typed roster (canonical column order) and ledger as CSV with headers and
    comma-joined member lists, and return the ledger read back with the ledger typing rules."""
    out = _out(spark, out, "tables")
    write_csv(jobs.roster(spark, base).select(*ROSTER_COLUMNS), f"{out}/roster.csv")
    typed = jobs.ledger(spark, base).select(*[f.name for f in LEDGER_SCHEMA.fields])
    write_csv(ledger_as_text(typed), f"{out}/ledger.csv")
    back = read_ledger_csv(spark, f"{out}/ledger.csv")
    return back.select("seq", "transaction_id", "date", "description", "transaction_type",
                       "amount", "bank_delta", "scout_delta", "scout_ids", "from_scout_id",
                       "to_scout_id")


def migrate_legacy_ledger(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Migrate the old-layout transaction file to the current layout and store it, legacy columns
    kept. Running the migration again on the stored result changes nothing."""
    out = _out(spark, out, "migrated")
    return _store(migration.migrate_ledger(jobs.legacy(spark, base)), f"{out}/ledger")


# Balances kept up to date -----------------------------------------------------------------------

def update_balances(spark: SparkSession, base: str, cutoff: int | None = None,
                    out: str | None = None, snapshot_dir: str | None = None) -> DataFrame:
    """Store a balance snapshot over rows with ``seq <= cutoff``, then bring it up to date by
    reading that snapshot and applying only the rows after it. Returns the new snapshot.

    Without a cutoff, three quarters of the highest ``seq`` is used. ``snapshot_dir`` names a snapshot
    stored earlier over the rows up to ``cutoff``; only the rows after it are then read.
    """
    out = _out(spark, out, "balances")
    led = jobs.ledger(spark, base)
    ros = jobs.roster(spark, base)
    if snapshot_dir and cutoff is None:
        raise ValueError("a stored snapshot needs the cutoff that it was made with")
    if cutoff is None:
        top = led.agg(F.max("seq")).first()[0] or 0
        cutoff = (3 * top) // 4
    if snapshot_dir:
        snapshot = spark.read.parquet(snapshot_dir)
    else:
        old = balances.balances_with_bank(led.where(F.col("seq") <= cutoff), ros)
        snapshot = _store(old, f"{out}/snapshot-{cutoff}")
    new_rows = led.where(F.col("seq") > cutoff)
    return _store(balances.apply_new_rows(snapshot, new_rows, ros), f"{out}/snapshot-latest")


# Submissions ------------------------------------------------------------------------------------

def _live_ledger(spark: SparkSession, base: str, ledger_dir: str | None) -> DataFrame:
    """The ledger that rows are added to: the one at ``ledger_dir`` if it exists, else the base's."""
    if ledger_dir and path_exists(spark, ledger_dir):
        return jobs.current_ledger(spark.read.parquet(ledger_dir))
    return jobs.ledger(spark, base)


def append_transactions(spark: SparkSession, base: str, out: str | None = None,
                        ledger_dir: str | None = None) -> DataFrame:
    """Append every submission row (copies included), prepared by the posting rules, to the
    ledger with new ids and positions, without validation. Returns the appended rows.

    ``ledger_dir`` is the Parquet folder of the live ledger to add files to; by default the rows
    go to a new ``ledger`` folder under ``out``, leaving the stored tables untouched.
    """
    out = _out(spark, out, "append")
    ledger_dir = ledger_dir or f"{out}/ledger"
    prepared = intake.apply_posting_rules(
        intake.prepared_fields(jobs.txn_requests(spark, base)), jobs.rules(spark, base))
    rows = intake.append_transactions(_live_ledger(spark, base, ledger_dir), prepared)
    appended = _store(rows, run_dir(spark, "appended"))
    _append(appended, ledger_dir)
    return appended.drop("description")


def register_transactions(spark: SparkSession, base: str, out: str | None = None,
                          ledger_dir: str | None = None,
                          balances_dir: str | None = None) -> DataFrame:
    """Validate submissions, derive deltas, number accepted ones after the ledger, append them,
    quarantine the rest with their reason, and bring stored balances up to date.

    Returns one row per distinct request: ``request_seq, transaction_id, reject_reason,
    bank_delta, scout_delta``. Accepted rows are added to ``ledger_dir`` (the live ledger's
    Parquet folder) when given, else to a new ``ledger`` folder under ``out``. ``balances_dir`` names
    the stored balances to start from; without it they are replayed from the ledger.
    """
    out = _out(spark, out, "register")
    led = _live_ledger(spark, base, ledger_dir)
    ros = jobs.roster(spark, base)
    outcome = _store(intake.register_transactions(jobs.txn_requests(spark, base), ros, led,
                                                  jobs.rules(spark, base)), f"{out}/outcome")
    accepted = outcome.where(F.col("reject_reason").isNull())
    before = (spark.read.parquet(balances_dir) if balances_dir
              else _store(balances.balances_with_bank(led, ros), f"{out}/balances-before"))
    _append(accepted.select("seq", "transaction_id", "request_seq", "date", "description",
                            "transaction_type", "amount", "bank_delta", "scout_delta",
                            "scout_ids", "from_scout_id", "to_scout_id"),
            ledger_dir or f"{out}/ledger")
    outcome.where(F.col("reject_reason").isNotNull()).write.parquet(f"{out}/quarantine")
    _store(balances.apply_new_rows(before, accepted, ros), f"{out}/balances")
    return outcome.select("request_seq", "transaction_id", "reject_reason", "bank_delta",
                          "scout_delta")


def register_members(spark: SparkSession, base: str, out: str | None = None,
                     roster_dir: str | None = None) -> DataFrame:
    """Validate add-member submissions, number accepted ones after the highest roster id, append
    them to the roster with balance 0 and quarantine rejects. Returns every request.

    Accepted members are added to ``roster_dir`` (the live roster's Parquet folder) when given,
    else to a new ``roster`` folder under ``out``.
    """
    out = _out(spark, out, "members")
    reg = _store(intake.register_members(jobs.member_requests(spark, base),
                                         jobs.roster(spark, base)), f"{out}/outcome")
    _append(intake.new_roster_rows(reg), roster_dir or f"{out}/roster")
    reg.where(F.col("reject_reason").isNotNull()).write.parquet(f"{out}/quarantine")
    return reg


def add_members(spark: SparkSession, base: str, out: str | None = None,
                roster_dir: str | None = None) -> DataFrame:
    """Roster rows (balance 0) of accepted add-member submissions, appended to the roster
    (``roster_dir`` when given, else a new ``roster`` folder under ``out``). Returns the rows."""
    out = _out(spark, out, "add-members")
    reg = intake.register_members(jobs.member_requests(spark, base), jobs.roster(spark, base))
    new_rows = _store(intake.new_roster_rows(reg), f"{out}/new-members")
    _append(new_rows, roster_dir or f"{out}/roster")
    return new_rows


def edit_members(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply field edits by id, report edits for ids not on the roster, and store the new roster
    as a new snapshot. Returns the stored roster (balance excluded)."""
    out = _out(spark, out, "edits")
    ros = jobs.roster(spark, base)
    patches = jobs.member_patches(spark, base)
    outcomes = intake.patch_outcomes(patches, ros)
    outcomes.where(F.col("outcome") == "unknown_member").select(
        "request_seq", "scout_id", "field").write.parquet(f"{out}/unknown_members")
    return _store(intake.edit_members(ros, patches), f"{out}/roster")


# Reports and exports ----------------------------------------------------------------------------

def _number_file_lines(df: DataFrame) -> DataFrame:
    """Number rows read from one CSV file in file order (ids taken at the scan increase with it)."""
    return sequence(df.withColumn("_line", F.monotonically_increasing_id()),
                    [asc("_line")]).drop("_line")


def export_report(spark: SparkSession, base: str, start=defaults.REPORT_START,
                  end=defaults.REPORT_END, types: Sequence[str] = defaults.REPORT_TYPES,
                  ids: Sequence[int] = defaults.REPORT_MEMBERS,
                  out: str | None = None) -> DataFrame:
    """Write the filtered ledger as one CSV with a header and every column (legacy ones too),
    newest first, ties by seq; return the key columns of the file read back in file order."""
    out = _out(spark, out, "report")
    rows = reports.filter_report(jobs.ledger(spark, base), start, end, None, types, ids)
    ordered = rows.orderBy(*sort_columns(reports.sort_order("date", True)))
    write_csv(ledger_as_text(ordered), f"{out}/report.csv", single_file=True)
    back = _number_file_lines(read_text_csv(spark, f"{out}/report.csv"))
    return back.select("position", F.col("seq").cast("bigint").alias("seq"), "transaction_id",
                       parse_ledger_date(F.col("date")).alias("date"))


def transaction_report(spark: SparkSession, base: str, start=None, end=None,
                       as_of: str | dt.date | None = defaults.AS_OF, types: Sequence[str] = (),
                       ids: Sequence[int] = (), out: str | None = None) -> DataFrame:
    """Filter the ledger by day range (the 90 days up to ``as_of`` by default), types and members;
    store the summary row and export the rows as CSV, newest first. Returns the numbered rows."""
    out = _out(spark, out, "transactions")
    led = jobs.ledger(spark, base)
    rows = reports.filter_report(led, start, end, as_of, types, ids)
    _store(reports.report_summary(rows), f"{out}/summary")
    numbered = _store(sequence(rows, reports.sort_order("date", True)), f"{out}/rows")
    # parts in order: a report may be too long for one task
    write_csv(ledger_as_text(numbered.orderBy("position").drop("position")), f"{out}/report.csv")
    return numbered.select("position", "seq", "transaction_id", "date", "transaction_type",
                           "amount", "bank_delta", "scout_delta")


def _statement_file_name() -> F.Column:
    return F.concat(F.lit("ledger_"), F.regexp_replace(F.coalesce(F.col("name"), F.lit("")),
                                                       " ", "_"), F.lit(".csv"))


def _statement_lines(spark: SparkSession, base: str, ids: Sequence[int] | None = None) -> DataFrame:
    """Statement lines of every member, or of those with the given ids."""
    led = jobs.ledger(spark, base)
    ros = jobs.roster(spark, base)
    if ids is not None:
        ros = ros.where(F.col("scout_id").isin(*ids))
    lines = statements.member_statements(
        led, ros, cols=("transaction_id", "description", "transaction_type", "amount",
                        "scout_delta"), slices=1)  # a member's file is written by one task
    names = ros.dropDuplicates(["scout_id"]).select("scout_id", "name")
    return lines.join(names, "scout_id").withColumn("file_name", _statement_file_name())


def _write_statements(lines: DataFrame, path: str) -> None:
    """One CSV per member (folder ``scout_id=<id>``), header included, newest line first.

    Spark's writer opens each file through Hadoop, which on a local or mounted file system starts several
    processes for it to set permissions. There the tasks write the files themselves and leave no rows to
    Spark, which still refuses an existing ``path`` and marks a complete one.
    """
    spark = lines.sparkSession
    rows = (lines.repartition("scout_id")
            .sortWithinPartitions("scout_id", "position")
            .select("scout_id", *STATEMENT_FILE_COLUMNS)
            .withColumn("date", F.substring(F.col("date").cast("string"), 1, 19)))
    folder = local_path(spark, path)
    if folder:
        line = F.concat(F.to_csv(F.struct(*STATEMENT_FILE_COLUMNS), CSV_WRITE_OPTIONS), F.lit("\n"))
        rows = (rows.select("scout_id", line.alias("line"))
                .mapInArrow(lambda batches: _write_member_files(batches, folder), "scout_id long, line string"))
    rows.write.partitionBy("scout_id").options(**CSV_WRITE_OPTIONS).csv(path)


def _write_member_files(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write lines sorted by member to ``statement.csv`` in each member's folder; yields nothing.

    A file gets its name when it is whole, so a task that fails or runs twice does no harm.
    """
    member, file = None, None
    attempt = f".statement-{uuid.uuid4().hex}"

    def close() -> None:
        if file:
            file.close()
            os.replace(file.name, f"{os.path.dirname(file.name)}/statement.csv")

    for batch in batches:
        ids, text = batch.column(0).to_numpy(), batch.column(1).cast(pa.large_string())
        if not len(ids):
            continue
        ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
        data = memoryview(text.buffers()[2])
        edges = np.flatnonzero(ids[1:] != ids[:-1]) + 1
        for i, j in zip([0, *edges], [*edges, len(ids)]):
            if ids[i] != member:
                close()
                member = ids[i]
                os.makedirs(f"{folder}/scout_id={member}", exist_ok=True)
                file = open(f"{folder}/scout_id={member}/{attempt}", "wb")
                file.write((",".join(STATEMENT_FILE_COLUMNS) + "\n").encode())
            file.write(data[ends[i]:ends[j]])
    close()
    yield from ()


def _data_lines(spark: SparkSession, path: str) -> DataFrame:
    """``scout_id`` and ``lines``, the number of data lines, of each statement file under ``path``.

    Text may hold line breaks, so a data line ends at a break that no open quote precedes. Parts of a file are
    read apart; each counts for both cases, and the quotes of the parts before it tell which one holds.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            member, start, odd = (c.to_numpy() for c in batch.columns)
            edges = np.flatnonzero((member[1:] != member[:-1]) | (start[1:] != start[:-1])) + 1
            for i, j in zip([0, *edges], [*edges, len(odd)]):
                quoted = np.cumsum(odd[i:j]) % 2
                yield pa.RecordBatch.from_pylist([{"scout_id": member[i], "start": start[i], "number": number, "quoted": quoted[-1],
                                                   "outside": (quoted == 0).sum(), "inside": (quoted == 1).sum()}], schema)
                number += 1

    names = ["scout_id", "start", "number", "quoted", "outside", "inside"]
    schema = pa.schema([(n, pa.int64()) for n in names])
    text = spark.read.option("lineSep", "\n").text(path)
    member = F.regexp_extract("_metadata.file_path", "/scout_id=(-?[0-9]+)/[^/]*$", 1).cast("bigint")
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    parts = text.select(member.alias("scout_id"), F.col("_metadata.file_block_start").alias("start"), (quotes % 2).cast("bigint").alias("odd")).mapInArrow(
        count, ", ".join(f"{n} long" for n in names))
    earlier = Window.partitionBy("scout_id").orderBy("start", "number").rowsBetween(Window.unboundedPreceding, -1)  # a row for each batch
    is_open = F.coalesce(F.sum("quoted").over(earlier), F.lit(0)) % 2 == 1
    return (parts.select("scout_id", F.when(is_open, F.col("inside")).otherwise(F.col("outside")).alias("lines"))
            .groupBy("scout_id").agg((F.sum("lines") - 1).alias("lines")))  # the first is the header


def export_member_statements(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write every member's statement, newest first, one CSV per member, in one job. Members
    without lines get no file. Returns the written lines with their position and file name."""
    out = _out(spark, out, "statements")
    lines = _store(_statement_lines(spark, base), f"{out}/lines")
    _write_statements(lines, f"{out}/files")
    return lines.select("scout_id", "position", "transaction_id", "date", "description",
                        "transaction_type", "amount", "scout_delta", "file_name")


def export_statements(spark: SparkSession, base: str, ids: Sequence[int] = defaults.STATEMENT_IDS,
                      out: str | None = None) -> DataFrame:
    """Write statement CSVs for the chosen members and report, per member with lines, its file
    name and the number of data lines read back from the written file."""
    out = _out(spark, out, "statements")
    chosen = sorted({int(i) for i in ids})
    lines = _statement_lines(spark, base, chosen)
    _write_statements(lines, f"{out}/files")
    counts = _data_lines(spark, f"{out}/files")
    names = lines.select("scout_id", "file_name").distinct()
    return counts.join(names, "scout_id").select("scout_id", "file_name", "lines")


__all__ = ["add_members", "append_transactions", "edit_members", "export_member_statements",
           "export_report", "export_statements", "migrate_legacy_ledger",
           "open_books", "open_csv_books", "register_members", "register_transactions", "transaction_report",
           "update_balances", "write_tables"]


# What the jobs above return, stated in SQL (DuckDB) over the stored tables registered as
# views under their own names; the tests compare each job with its statement.

# Empty text reads back from CSV as null, which the round trip allows.
WRITE_TABLES_SQL = spec.BOOKS + """SELECT seq, nullif(transaction_id, '') AS transaction_id, date,
  nullif(description, '') AS description, nullif(transaction_type, '') AS transaction_type, amount,
  bank_delta, scout_delta, scout_ids, from_scout_id, to_scout_id FROM typed_ledger"""

TRANSACTION_REPORT_SQL = spec.BOOKS + f"""SELECT row_number() OVER (ORDER BY date DESC, seq) AS position, seq,
  transaction_id, date, transaction_type, amount, bank_delta, scout_delta FROM typed_ledger
WHERE date BETWEEN {spec.ts_sql(spec.defaults.AS_OF - dt.timedelta(days=90))} AND {spec.ts_sql(spec.defaults.AS_OF)}"""

EXPORT_REPORT_SQL = spec.BOOKS + f"""SELECT row_number() OVER (ORDER BY date DESC, seq) AS position, seq,
  transaction_id, date FROM typed_ledger WHERE {spec.REPORT_FILTER}"""

OPEN_BOOKS_SQL = spec.BOOKS + """SELECT r.scout_id, r.name, r.age, r.parent_names, r.patrol, r.email, b.balance
FROM roster_one r JOIN balances b USING (scout_id)"""

EXPORT_MEMBER_STATEMENTS_SQL = spec.BOOKS + spec.STATEMENT_FILES + """
SELECT scout_id, position, transaction_id, date, description, transaction_type, amount, scout_delta,
  file_name FROM files"""

EXPORT_STATEMENTS_SQL = spec.BOOKS + spec.STATEMENT_FILES + f"""
SELECT scout_id, file_name, count(*) AS lines FROM files
WHERE scout_id IN {spec.in_ints_sql(spec.defaults.STATEMENT_IDS)} GROUP BY scout_id, file_name"""

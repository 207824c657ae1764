"""Small hand-checked books: a sample book whose stored balances equal a replay, and an
edge-case book covering transfers, repeated ids, unknown members, bad dates and blank deltas.
All names, descriptions and addresses here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerloom.operators import balances, migration, reports, statements, timeline
from ledgerloom.plans import books as book_plans
from ledgerloom.sources import csv_io, read_roster_csv

ROSTER_CSV = """patrol,scout_id,email,name,balance,parent_names,age
Hawk,4,d@example.org,Member D,78.25,,12
Hawk,1,,Member A,33.5,Parent A,11
Eagle,2,,Member B,0,,13
Eagle,3,,Member C,0,,0
"""

SAMPLE_LEDGER_CSV = """transaction_id,date,description,category,amount,scout_id,type,account_type,affects_troop,transaction_type,bank_delta,scout_delta,scout_ids,from_scout_id,to_scout_id
TXN-001,2024-05-03,tent repair,Equipment,-48.5,,debit,troop,False,EventExpense,-48.5,0.0,,,
TXN-002,2024-05-03,first payment,Scout Account Deposit,60.25,4.0,credit,scout,True,Deposit,60.25,60.25,4,,
TXN-003,2024-05-11,bake sale,Other,310.0,,credit,troop,False,EventIncome,310.0,0.0,,,
TXN-004,2024-06-01,lake weekend,Camping,-122.75,2.0,debit,troop,False,CampoutExpense,-122.75,0.0,2,,
TXN-005,2024-06-02,second payment,Scout Account Deposit,18.0,4.0,credit,scout,False,Deposit,0.0,18.0,4,,
TXN-006,2024-09-30,,Scout Account Deposit,33.5,1.0,credit,scout,True,Deposit,33.5,33.5,1,,
"""

EDGE_LEDGER_CSV = """transaction_id,date,description,transaction_type,amount,bank_delta,scout_delta,scout_ids,from_scout_id,to_scout_id
TXN-001,2025-01-01,two members,Deposit,100,100,100,"1,2",,
TXN-002,2025-01-02,two members,Fee,30,0,-30,"1,3",,
TXN-003,2025-01-02,float ids and stray list,Transfer,25,0,0,4,2.0,3.0
TXN-004,2025-01-03,listed with zero delta,EventExpense,40,-40,0,1,,
TXN-005,2025-01-04,repeated id,Fee,10,0,-10,"2,2",,
TXN-006,2025-01-05,unknown member,Deposit,20,20,20,99,,
TXN-007,2025-01-06,bad item empties list,Fee,5,0,-5,"1,x",,
TXN-008,not-a-date,null date,EventIncome,60,60,0,,,
TXN-999,2025-01-07,half transfer,Transfer,7,0,0,,1,99
BAD,2025-01-08 13:00:00,blank deltas,Other,12,,,,,
"""


def _with_seq(ledger):
    """Number rows in file order: the CSV holds no position column."""
    return ledger.withColumn("seq", F.regexp_extract("transaction_id", r"(\d+)$", 1).cast("long"))


@pytest.fixture()
def roster(spark, scratch):
    path = f"{scratch}/roster.csv"
    with open(path, "w") as f:
        f.write(ROSTER_CSV)
    return read_roster_csv(spark, path)


def _ledger(spark, scratch, text, name):
    path = f"{scratch}/{name}.csv"
    with open(path, "w") as f:
        f.write(text)
    lines = text.strip().split("\n")[1:]
    raw = spark.read.options(header="true", escape='"').csv(path)
    ids = [line.split(",")[0] for line in lines]
    seq = F.create_map(*[x for i, t in enumerate(ids) for x in (F.lit(t), F.lit(i + 1))])
    from ledgerloom.sources import scan_ledger
    return scan_ledger(raw.withColumn("seq", seq[F.col("transaction_id")].cast("long")))


@pytest.fixture()
def sample(spark, scratch):
    return _ledger(spark, scratch, SAMPLE_LEDGER_CSV, "sample")


@pytest.fixture()
def edge(spark, scratch):
    return _ledger(spark, scratch, EDGE_LEDGER_CSV, "edge")


def _balances(ledger, roster):
    rows = balances.member_balances(ledger, roster).collect()
    return {r.scout_id: r.balance for r in rows}


def test_sample_balances_equal_stored_balances(sample, roster):
    assert _balances(sample, roster) == {1: Decimal("33.5"), 2: 0, 3: 0, 4: Decimal("78.25")}
    stored = {r.scout_id: r.balance for r in roster.collect()}
    assert stored == _balances(sample, roster)


def test_sample_headline(sample, roster):
    r = balances.financial_position(sample, roster).first()
    assert (r.bank, r.positive_total, r.negative_total, r.fund, r.gross_assets, r.members) == (
        Decimal("232.5"), Decimal("111.75"), 0, Decimal("120.75"), Decimal("353.25"), 4)


def test_edge_balances_and_headline(edge, roster):
    assert _balances(edge, roster) == {1: 63, 2: 55, 3: -5, 4: 0}
    r = balances.financial_position(edge, roster).first()
    assert (r.bank, r.positive_total, r.negative_total, r.fund, r.gross_assets) == (
        140, 118, -5, 27, 162)


def test_running_bank_balance(sample, edge):
    def run(ledger):
        rows = timeline.running_bank_balance(ledger).orderBy("position").collect()
        return [float(r.running) for r in rows]
    assert run(sample) == [-48.5, 11.75, 321.75, 199, 199, 232.5]
    assert run(edge) == [100, 100, 100, 60, 60, 80, 80, 80, 80, 140]


def test_statement_rows_per_member(sample, edge, roster):
    def counts(ledger):
        rows = statements.member_statements(ledger, roster).groupBy("scout_id").count().collect()
        return {r.scout_id: r["count"] for r in rows}
    assert counts(sample) == {1: 1, 2: 1, 4: 2}
    assert counts(edge) == {1: 4, 2: 3, 3: 2}


def test_report_filter_by_member_ignores_type(edge):
    assert reports.filter_members(edge, [4]).count() == 1


def test_report_summaries(sample, edge):
    def summary(ledger, start, end):
        r = reports.report_summary(reports.filter_dates(ledger, start, end)).first()
        return (r.transactions, r.bank_net, r.member_net)
    assert summary(sample, "2025-01-01", "2025-01-08") == (0, 0, 0)
    assert summary(edge, "2025-01-01", "2025-01-08") == (8, 80, 75)
    assert summary(sample, "2024-05-03", "2024-05-11") == (3, Decimal("321.75"), Decimal("60.25"))


def test_type_totals(sample, edge):
    def totals(ledger):
        return {r.transaction_type: r.total for r in timeline.type_breakdown(ledger).collect()}
    assert totals(sample) == {"CampoutExpense": Decimal("122.75"), "Deposit": Decimal("111.75"),
                              "EventExpense": Decimal("48.5"), "EventIncome": 310}
    assert totals(edge) == {"Deposit": 120, "EventExpense": 40, "EventIncome": 60, "Fee": 45,
                            "Other": 12, "Transfer": 32}
    shares = [r.share for r in timeline.type_breakdown(edge).collect()]
    assert abs(sum(shares) - 1) < 1e-12


def test_legacy_layout_migrates_to_current(spark, scratch):
    """Dropping the migrated columns from the sample and migrating restores them."""
    path = f"{scratch}/legacy.csv"
    with open(path, "w") as f:
        f.write(SAMPLE_LEDGER_CSV)
    raw = spark.read.options(header="true").csv(path)
    legacy = raw.select("date", "description", "category", "amount", "scout_id", "type",
                        "account_type", "affects_troop").withColumn(
        "line_no", F.monotonically_increasing_id() + 1)
    migrated = {r.transaction_id: r for r in migration.migrate_ledger(legacy).collect()}
    current = {r.transaction_id: r for r in _ledger(spark, scratch, SAMPLE_LEDGER_CSV, "s2").collect()}
    assert set(migrated) == set(current)
    for tid, m in migrated.items():
        c = current[tid]
        assert (m.transaction_type, m.bank_delta, m.scout_delta, m.scout_ids) == (
            c.transaction_type, c.bank_delta, c.scout_delta, c.scout_ids), tid
    again = migration.migrate_ledger(migration.migrate_ledger(legacy).withColumn(
        "line_no", F.lit(0)))
    assert sorted(map(tuple, again.collect())) == sorted(
        map(tuple, migration.migrate_ledger(legacy).collect()))


def test_balances_as_of_counts_back_dated_rows_in_their_day(edge, roster):
    rows = {r.scout_id: r.balance for r in balances.balances_as_of(edge, roster, dt.date(2025, 1, 2))
            .collect()}
    assert rows[None] == 100
    # Deposit 100 to 1 and 2, fee 30 from 1 and 3, transfer 25 from 2 to 3.
    assert rows[1] == 70 and rows[2] == 75 and rows[3] == -5


def test_empty_books_give_zeros(spark):
    from ledgerloom.sources import empty_ledger, empty_roster
    r = balances.financial_position(empty_ledger(spark), empty_roster(spark)).first()
    assert (r.bank, r.fund, r.gross_assets, r.positive_total, r.negative_total, r.members) == (
        Decimal("0.00"), 0, 0, 0, 0, 0)


def test_typed_books_scan_to_the_same_ledger(spark, data_dir):
    """Typing is idempotent: the typed ledger stored by ``open_books`` scans to itself, so reports
    can run on typed books without parsing again."""
    from helpers import rows_of
    from ledgerloom import jobs, plans
    from ledgerloom.sources import scan_ledger
    base = f"{data_dir}/odd"
    out = f"{spark.sparkContext.getCheckpointDir()}/typed-books-test"
    plans.open_books(spark, base, out=out)
    stored = spark.read.parquet(f"{out}/ledger")
    assert rows_of(scan_ledger(stored)) == rows_of(jobs.ledger(spark, base))


def test_appending_keeps_earlier_rows_and_adds_new_ones(spark, data_dir, scratch):
    """Appending to a live ledger folder adds files and leaves the earlier rows as they were."""
    from helpers import rows_of
    from ledgerloom import jobs, plans
    base = f"{data_dir}/sf0.001"
    live = f"{scratch}/ledger"
    jobs.ledger(spark, base).write.parquet(live)
    before = rows_of(spark.read.parquet(live))
    added = plans.append_transactions(spark, base, out=f"{scratch}/out", ledger_dir=live)
    after = spark.read.parquet(live)
    assert after.count() == sum(before.values()) + added.count()
    last = jobs.ledger(spark, base).agg(F.max("seq")).first()[0]
    assert after.columns == spark.read.parquet(live).columns
    assert rows_of(after.where(F.col("seq") <= last)) == before
    assert added.agg(F.min("seq")).first()[0] == last + 1
    assert after.where(F.col("seq") > last).count() == added.count()


def test_statement_files_are_ordered_with_header(spark, data_dir, scratch):
    """One CSV per chosen member with the statement header, lines newest first."""
    import glob
    from ledgerloom import jobs, plans
    base = f"{data_dir}/sf0.001"
    out = f"{scratch}/exports"
    report = {r.scout_id: r for r in plans.export_statements(spark, base, ids=[1, 2, 999999],
                                                             out=out).collect()}
    assert set(report) <= {1, 2} and report
    for sid, r in report.items():
        files = glob.glob(f"{out}/files/scout_id={sid}/*.csv")
        assert len(files) == 1
        with open(files[0]) as f:
            header = f.readline().strip()
        assert header == "transaction_id,date,description,transaction_type,amount,scout_delta"
        lines = spark.read.options(header="true", multiLine="true", escape='"').csv(files[0])
        assert lines.count() == r.lines
        expected = (jobs.member_statements(spark, base).where(F.col("scout_id") == sid)
                    .orderBy("position").select("transaction_id").collect())
        assert [x.transaction_id for x in lines.collect()] == [x.transaction_id for x in expected]


def test_each_member_has_one_whole_statement_file(spark, scratch, monkeypatch):
    """Tasks write the same files as Spark's writer, without a checksum file for each; texts are made up for the test."""
    import glob
    texts = ["plain", 'a "b"\nc', " spaced ", "", "é, ü", None]
    lines = spark.range(600).select(
        (F.col("id") % 5 - 1).alias("scout_id"), (-F.col("id")).alias("position"), F.col("id").cast("string").alias("transaction_id"),
        F.lit("2024-05-03 10:00:00").cast("timestamp_ntz").alias("date"), F.get(F.array(*map(F.lit, texts)), (F.col("id") % 6).cast("int")).alias("description"),
        F.lit("Fee").alias("transaction_type"), F.lit(None).cast("decimal(18,2)").alias("amount"), F.lit(Decimal("1.50")).alias("scout_delta"))

    def contents(folder):
        files = glob.glob(f"{folder}/scout_id=*/*.csv")
        return {os.path.basename(os.path.dirname(f)): open(f, "rb").read() for f in files}, len(files)

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "7")
        book_plans._write_statements(lines, f"{scratch}/own")
    finally:
        spark.conf.set(setting, before)
    monkeypatch.setattr(book_plans, "local_path", lambda *_: None)
    book_plans._write_statements(lines, f"{scratch}/spark")
    assert contents(f"{scratch}/own") == contents(f"{scratch}/spark")
    assert contents(f"{scratch}/own")[1] == 5 and os.path.exists(f"{scratch}/own/_SUCCESS")
    assert all(os.listdir(f) == ["statement.csv"] for f in glob.glob(f"{scratch}/own/scout_id=*"))
    monkeypatch.undo()
    with pytest.raises(AnalysisException):
        book_plans._write_statements(lines, f"{scratch}/own")


def test_empty_tables_give_typed_empty_books(spark, scratch):
    from ledgerloom import plans
    from ledgerloom.schema import RAW_LEDGER_SCHEMA, ROSTER_SCHEMA
    base = f"{scratch}/empty"
    spark.createDataFrame([], RAW_LEDGER_SCHEMA).write.parquet(f"{base}/ledger.parquet")
    spark.createDataFrame([], ROSTER_SCHEMA).write.parquet(f"{base}/roster.parquet")
    books = plans.open_books(spark, base, out=f"{scratch}/books")
    assert books.count() == 0
    assert books.columns == ["scout_id", "name", "age", "parent_names", "patrol", "email",
                             "balance"]
    assert spark.read.parquet(f"{scratch}/books/ledger").count() == 0


def test_written_roster_reads_back(spark, data_dir, scratch):
    from helpers import rows_of
    from ledgerloom import jobs, plans
    base = f"{data_dir}/odd"
    plans.write_tables(spark, base, out=f"{scratch}/tables")
    back = read_roster_csv(spark, f"{scratch}/tables/roster.csv")
    assert back.columns == ["scout_id", "name", "age", "parent_names", "patrol", "email", "balance"]
    # Empty text reads back from CSV as null.
    blank_as_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                     if t == "string" else F.col(c) for c, t in jobs.roster(spark, base).dtypes]
    assert rows_of(back) == rows_of(jobs.roster(spark, base).select(*blank_as_null))


def test_report_file_holds_every_column(spark, data_dir, scratch):
    import glob
    from ledgerloom import plans
    base = f"{data_dir}/sf0.001"
    out = plans.export_report(spark, base, start=dt.date(2020, 1, 1), end=dt.date(2026, 12, 31),
                              types=("Fee", "Deposit"), ids=(), out=f"{scratch}/report")
    files = glob.glob(f"{scratch}/report/report.csv/*.csv")
    assert len(files) == 1
    text = spark.read.options(header="true", multiLine="true", escape='"').csv(files[0])
    assert text.columns == ["seq", "transaction_id", "date", "description", "transaction_type",
                            "amount", "bank_delta", "scout_delta", "scout_ids", "from_scout_id",
                            "to_scout_id", "category", "scout_id", "type", "account_type",
                            "affects_troop"]
    lists = [r.scout_ids for r in text.where(F.col("scout_ids").contains(",")).limit(5).collect()]
    assert lists and all(" " not in x for x in lists)
    assert text.count() == out.count()


def test_data_lines_of_files_read_in_parts(spark, scratch):
    """Descriptions, made up for the test, hold quotes and line breaks; a part may begin inside of one."""
    texts = ["plain", 'a "b"\nc', "\n\n", '"', ",\r\n\"\"", ""]
    lines = spark.range(900).select(
        (F.col("id") % 7 == 0).cast("bigint").alias("scout_id"), F.col("id").alias("position"), F.lit("T").alias("transaction_id"),
        F.lit(None).cast("timestamp_ntz").alias("date"), F.get(F.array(*map(F.lit, texts)), (F.col("id") % 6).cast("int")).alias("description"),
        F.lit("Fee").alias("transaction_type"), F.lit(1).alias("amount"), F.lit(1).alias("scout_delta"))
    book_plans._write_statements(lines, f"{scratch}/files")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "777")
        counted = {r.scout_id: r.lines for r in book_plans._data_lines(spark, f"{scratch}/files").collect()}
    finally:
        spark.conf.set(setting, before)
    assert counted == {1: 129, 0: 771}


def test_absent_files_give_typed_empty_tables(spark, scratch):
    from ledgerloom.schema import LEDGER_SCHEMA, ROSTER_SCHEMA
    from ledgerloom.sources import read_ledger_csv
    ledger = read_ledger_csv(spark, f"{scratch}/no-such-ledger.csv")
    roster = read_roster_csv(spark, f"{scratch}/no-such-roster.csv")
    assert ledger.count() == 0 and ledger.schema == LEDGER_SCHEMA
    assert roster.count() == 0 and roster.schema == ROSTER_SCHEMA


def test_member_file_with_float_form_ids_and_ages(spark, scratch):
    # A made-up member file as a spreadsheet tool may save it, with integers in float form.
    path = f"{scratch}/floats.csv"
    with open(path, "w") as f:
        f.write("scout_id,name,patrol,balance,email,age,parent_names\n"
                "1.0,Member One,Eagle,75.0,,12.0,\n2,Member Two,Wolf,,,,\n")
    rows = {r.scout_id: r for r in read_roster_csv(spark, path).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].age == 12 and rows[2].age is None and rows[2].balance is None


@pytest.mark.parametrize("n", [1_000, 100_000])
def test_member_lists_of_any_length(spark, n):
    from ledgerloom.functions import parse_member_list
    good = ",".join(map(str, range(n)))
    got = spark.createDataFrame([(good,), (good + ",x",), ("1,1e400",), (" 1 ,, nan,2.0",)], "s string").select(
        parse_member_list("s").alias("ids")).collect()
    assert [len(r.ids) for r in got] == [n, 0, 0, 2]


@pytest.mark.parametrize("typed", [False, True])
def test_repeated_appends_keep_text_lists_and_ids(spark, data_dir, scratch, typed):
    from ledgerloom import jobs, plans
    base, live = f"{data_dir}/sf0.001", f"{scratch}/live"
    start = jobs.ledger(spark, base) if typed else spark.read.parquet(f"{base}/ledger.parquet")
    start.write.parquet(live)
    before = start.count()
    for i in range(2):
        plans.append_transactions(spark, base, out=f"{scratch}/append{i}", ledger_dir=live)
        plans.register_transactions(spark, base, out=f"{scratch}/register{i}", ledger_dir=live)
    added = jobs.current_ledger(spark.read.parquet(live)).where(F.col("seq") > start.agg(F.max("seq")).first()[0])
    r = added.agg(F.count("*").alias("n"), F.countDistinct("transaction_id").alias("ids"), F.countDistinct("seq").alias("seqs"),
                  F.count("description").alias("texts"), F.count_if((F.col("transaction_type") == "Fee") & (F.size("scout_ids") > 0)).alias("fees")).first()
    assert r.n == r.ids == r.seqs == r.texts > 0 and r.fees > 0
    assert spark.read.parquet(live).count() == before + r.n
    ros = jobs.roster(spark, base)
    stored = {x.scout_id: x.balance for x in spark.read.parquet(f"{scratch}/register1/balances").collect()}
    replay = {x.scout_id: x.balance for x in balances.balances_with_bank(
        jobs.current_ledger(spark.read.parquet(live)), ros).collect()}
    assert stored == replay


def test_books_open_from_csv_old_layout_or_nothing(spark, scratch):
    import os
    from ledgerloom import jobs, plans
    old = [line.split(",")[1:9] for line in SAMPLE_LEDGER_CSV.strip().split("\n")]
    for name, text in (("csv", SAMPLE_LEDGER_CSV), ("old", "\n".join(map(",".join, old)) + "\n")):
        os.mkdir(f"{scratch}/{name}")
        for table, content in (("ledger", text), ("roster", ROSTER_CSV)):
            with open(f"{scratch}/{name}/{table}.csv", "w") as f:
                f.write(content)
        got = {r.scout_id: r.balance for r in plans.open_books(spark, f"{scratch}/{name}", out=f"{scratch}/{name}-out").collect()}
        assert got == {1: Decimal("33.5"), 2: 0, 3: 0, 4: Decimal("78.25")}
    assert jobs.ledger(spark, f"{scratch}/none").count() == jobs.roster(spark, f"{scratch}/none").count() == 0


def test_day_bounds_hold_in_any_time_zone(spark, edge, monkeypatch):
    import time
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert reports.filter_dates(edge, "2025-01-01", "2025-01-01").count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        monkeypatch.undo()
        time.tzset()


def test_balances_from_a_stored_snapshot_equal_a_replay(spark, data_dir, scratch):
    from ledgerloom import plans
    base = f"{data_dir}/sf0.001"
    plans.update_balances(spark, base, cutoff=100, out=f"{scratch}/a")
    again = plans.update_balances(spark, base, cutoff=100, out=f"{scratch}/b", snapshot_dir=f"{scratch}/a/snapshot-100")
    whole = plans.update_balances(spark, base, cutoff=0, out=f"{scratch}/c")
    assert sorted(map(str, again.collect())) == sorted(map(str, whole.collect()))


def test_large_tables_are_written_in_files_of_bounded_length(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv_io, "ROWS_PER_FILE", 10)
    csv_io.write_csv(spark.range(95).coalesce(1), f"{scratch}/many")
    csv_io.write_csv(spark.range(95), f"{scratch}/one", single_file=True)
    count = lambda name: len([f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".csv")])
    assert (count("many"), count("one")) == (10, 1)
    assert csv_io.read_text_csv(spark, f"{scratch}/many").count() == 95


def test_files_of_opened_books_follow_each_other_in_time(spark, data_dir, scratch):
    book_plans.open_books(spark, f"{data_dir}/sf0.001", f"{scratch}/books")
    files = (spark.read.parquet(f"{scratch}/books/ledger").where("date is not null")
             .groupBy(F.input_file_name()).agg(F.min("date").alias("low"), F.max("date").alias("high")).orderBy("low", "high").collect())
    assert all(a.high <= b.low for a, b in zip(files, files[1:]))

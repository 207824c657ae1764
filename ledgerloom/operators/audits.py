"""Ledger audits: repeated ids and rows, postings that vanish, rule mismatches, data quality.

Repeated ids are rare, so that audit works in two phases: first only the id is shuffled to find
candidates, then only the candidate rows are compared in full. Groups are found with partial
aggregates (combined map-side) rather than windows. Repeated rows are found by sorting a digest of each
row in ranges, so a very large group of copies (a double import repeats every row) never gathers in one
task, and whole rows are never moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import sql_spec as spec
from ledgerloom.functions import parse_ledger_date, parse_member_list, transaction_number, trim_ws
from ledgerloom.functions.money import MONEY
from ledgerloom.functions.text import is_blank
from ledgerloom.operators.balances import stale_stored_balances
from ledgerloom.operators.ordering import digest, starts_group, written
from ledgerloom.operators.postings import expand_postings
from ledgerloom.operators.rules import with_rules
from ledgerloom.schema import MAX_AGE, MIN_AGE, PATROLS, TRANSACTION_TYPES


def _content(df: DataFrame, exclude: tuple[str, ...] = ("seq",)) -> F.Column:
    return F.struct(*[F.col(c) for c in df.columns if c not in exclude])


def duplicate_transaction_ids(raw: DataFrame) -> DataFrame:
    """Ids (compared exactly as stored, nulls ignored) held by two or more rows, with their count,
    first and last ``seq``, and whether those rows are equal in every column but ``seq``."""
    ids = raw.where(F.col("transaction_id").isNotNull())
    repeated = (ids.groupBy("transaction_id")
                .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                     F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
                .where(F.col("rows") >= 2))
    content = _content(raw)
    alike = (ids.join(repeated.select("transaction_id"), "transaction_id", "left_semi")
             .groupBy("transaction_id")
             .agg(F.min(content).alias("lo"), F.max(content).alias("hi")))
    return (repeated.join(alike, "transaction_id")
            .select("transaction_id", "rows", "first_seq", "last_seq",
                    F.col("lo").eqNullSafe(F.col("hi")).alias("same_content")))


def repeated_entries(raw: DataFrame) -> DataFrame:
    """Every later copy of a row that repeats an earlier one in all stored columns but ``seq``
    (nulls equal, text exact); the original is the copy with the smallest ``seq``.

    Rows are sorted once, by a digest of their content, in ranges that also split a large group of
    copies. Each task names the first row of every group it reads; groups that reach over the edge of a
    range then get the first row of all their ranges.
    """
    def exact(name: str, kind: str) -> F.Column:
        c = F.col(name)
        if kind in ("double", "float"):
            return F.when(c == 0, F.lit(0.0)).otherwise(c).alias(name)  # -0.0 is 0.0
        return c.cast("string").alias(name) if kind.startswith("timestamp") else c

    content = F.to_json(F.struct(*[exact(c, kind) for c, kind in raw.dtypes if c != "seq"]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, original, groups = None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, seq = batch.column("content"), batch.column("seq").to_numpy()
            new = starts_group(keys, last)
            group = np.cumsum(new)
            first = np.append(original, seq[new])[group]
            at_edge = group + groups == 1  # the first group of a range may have begun in an earlier one
            keep = pa.array((seq != first) | at_edge)
            edge = pc.if_else(pa.array(at_edge), keys, pa.scalar(None, keys.type))
            yield pa.RecordBatch.from_arrays([batch.column("seq"), pa.array(first), batch.column("transaction_id"), edge], names).filter(keep)
            last, original, groups = keys[-1], first[-1], groups + group[-1]
        if last is not None:  # the last one may go on in a later range
            yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.array([original]), pa.nulls(1, pa.string()),
                                              pa.array([last.as_py()], pa.binary())], names)

    names = ["seq", "original_seq", "transaction_id", "edge"]
    rows = raw.select(digest(content).alias("content"), F.col("seq").cast("long").alias("seq"), F.col("transaction_id").cast("string"))
    found = written(rows.repartitionByRange("content", "seq").sortWithinPartitions("content", "seq").mapInArrow(
        read, "seq long, original_seq long, transaction_id string, edge binary"), "copies")
    # at most two groups for each range
    edges = found.where("edge is not null").groupBy("edge").agg(F.min("original_seq").alias("first_seq"))
    return (found.where("seq is not null").join(F.broadcast(edges), "edge", "left")
            .select("seq", F.coalesce("first_seq", "original_seq").alias("original_seq"), "transaction_id")
            .where("seq <> original_seq"))


def dropped_postings(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """Postings to ids that are not on the roster: they vanish from member balances while the
    row's bank effect still counts. A repeated unknown id gives two equal rows."""
    p = expand_postings(ledger, keep=("seq", "transaction_id"))
    return (p.join(roster.select("scout_id"), "scout_id", "left_anti")
            .select("seq", "transaction_id", "scout_id", "delta"))


def rule_mismatches(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows of a known type whose stored bank or member effect (null as 0) differs from amount
    (null as 0) times the type's multipliers. ``legacy`` marks rows with a legacy category."""
    checked = with_rules(ledger, rules, how="inner")
    amount = F.coalesce(F.col("amount"), F.lit(0).cast(MONEY))
    exp_bank = (amount * F.col("bank_multiplier")).cast(MONEY)
    exp_member = (amount * F.col("member_multiplier")).cast(MONEY)
    bank = F.coalesce(F.col("bank_delta"), F.lit(0).cast(MONEY))
    member = F.coalesce(F.col("scout_delta"), F.lit(0).cast(MONEY))
    out = checked.select("seq", "transaction_type", "bank_delta",
                         exp_bank.alias("expected_bank"), "scout_delta",
                         exp_member.alias("expected_member"),
                         F.col("category").isNotNull().alias("legacy"),
                         (bank != exp_bank).alias("_b"), (member != exp_member).alias("_m"))
    return out.where(F.col("_b") | F.col("_m")).drop("_b", "_m")


def ledger_quality_report(raw: DataFrame, ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """One row counting the data problems that change or hide results.

    ``raw`` is the stored ledger and ``ledger`` its typed form (same ``seq``). Row-local checks are
    one aggregate over the stored text; unknown members need a join, whose per-row flags are
    stacked with the row-local ones so a single aggregate produces the whole row.
    """
    date_text = F.col("date")
    parsed_date = parse_ledger_date(date_text)
    t = trim_ws(F.col("transaction_type"))
    list_text = trim_ws(F.col("scout_ids"))
    money_null = (F.col("amount").try_cast(MONEY).isNull()
                  | F.col("bank_delta").try_cast(MONEY).isNull()
                  | F.col("scout_delta").try_cast(MONEY).isNull())
    flags = raw.select(
        F.lit(1).alias("row"),
        date_text.isNull().cast("int").alias("null_date"),
        (date_text.isNotNull() & parsed_date.isNull()).cast("int").alias("bad_date"),
        (t.isNull() | ~t.isin(*TRANSACTION_TYPES)).cast("int").alias("unknown_type"),
        money_null.cast("int").alias("null_money"),
        (list_text.isNotNull() & ~list_text.isin("", "nan")
         & (F.size(parse_member_list(F.col("scout_ids"))) == 0)).cast("int").alias("bad_list"),
        F.lit(0).alias("unknown_member"),
        transaction_number(F.col("transaction_id")).isNull().cast("int").alias("bad_id"),
    )
    ids = F.concat(F.coalesce(F.col("scout_ids"), F.array().cast("array<bigint>")),
                   F.filter(F.array(F.col("from_scout_id"), F.col("to_scout_id")),
                            lambda x: x.isNotNull()))
    unknown_rows = (ledger.select("seq", F.explode(ids).alias("scout_id"))
                    .join(roster.select("scout_id"), "scout_id", "left_anti")
                    .select("seq").distinct())
    unknown = unknown_rows.select(
        F.lit(0).alias("row"), F.lit(0).alias("null_date"), F.lit(0).alias("bad_date"),
        F.lit(0).alias("unknown_type"), F.lit(0).alias("null_money"), F.lit(0).alias("bad_list"),
        F.lit(1).alias("unknown_member"), F.lit(0).alias("bad_id"))
    both = flags.unionByName(unknown)
    names = {"row": "rows", "null_date": "null_dates", "bad_date": "bad_dates",
             "unknown_type": "unknown_types", "null_money": "null_money", "bad_list": "bad_lists",
             "unknown_member": "unknown_members", "bad_id": "bad_ids"}
    return both.agg(*[F.coalesce(F.sum(k), F.lit(0)).cast("bigint").alias(v)
                      for k, v in names.items()])


def roster_quality_report(roster: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row counting member-file problems: stored rows, ids stored more than once, blank names,
    patrols outside the six, ages missing or outside 0-25, and stored balances that differ from
    the replay."""
    per_id = roster.groupBy("scout_id").agg(
        F.count(F.lit(1)).alias("_n"), F.first("name").alias("name"),
        F.first("patrol").alias("patrol"), F.first("age").alias("age"))
    flags = per_id.select(
        F.col("_n").alias("rows"),
        (F.col("_n") > 1).cast("int").alias("repeated_ids"),
        is_blank(F.col("name")).cast("int").alias("blank_names"),
        (F.col("patrol").isNull() | ~F.col("patrol").isin(*PATROLS)).cast("int")
        .alias("unknown_patrols"),
        (F.col("age").isNull() | ~F.col("age").between(MIN_AGE, MAX_AGE)).cast("int")
        .alias("bad_ages"),
        F.lit(0).alias("stale_balances"))
    stale = stale_stored_balances(ledger, roster).select(
        F.lit(0).alias("rows"), F.lit(0).alias("repeated_ids"), F.lit(0).alias("blank_names"),
        F.lit(0).alias("unknown_patrols"), F.lit(0).alias("bad_ages"),
        F.lit(1).alias("stale_balances"))
    both = flags.unionByName(stale)
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in flags.columns])


# What the jobs above return, stated in SQL (DuckDB) over the stored tables registered as
# views under their own names; the tests compare each job with its statement.

DROPPED_POSTINGS_SQL = spec.BOOKS + """SELECT seq, transaction_id, scout_id, delta FROM postings
WHERE scout_id NOT IN (SELECT scout_id FROM members)"""

DUPLICATE_TRANSACTION_IDS_SQL = f"""SELECT transaction_id, count(*) AS rows, min(seq) AS first_seq,
  max(seq) AS last_seq, count(DISTINCT ({spec.RAW_CONTENT})) = 1 AS same_content
FROM ledger WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) >= 2"""

REPEATED_ENTRIES_SQL = f"""SELECT seq, original_seq, transaction_id FROM (
  SELECT seq, transaction_id, min(seq) OVER (PARTITION BY {spec.RAW_CONTENT}) AS original_seq FROM ledger)
WHERE seq <> original_seq"""

RULE_MISMATCHES_SQL = spec.BOOKS + """SELECT * EXCLUDE (b, m) FROM (
  SELECT t.seq, t.transaction_type, t.bank_delta,
    CAST(coalesce(t.amount, 0) * r.bank_multiplier AS DECIMAL(18,2)) AS expected_bank, t.scout_delta,
    CAST(coalesce(t.amount, 0) * r.member_multiplier AS DECIMAL(18,2)) AS expected_member,
    t.category IS NOT NULL AS legacy,
    coalesce(t.bank_delta, 0) <> CAST(coalesce(t.amount, 0) * r.bank_multiplier AS DECIMAL(18,2)) AS b,
    coalesce(t.scout_delta, 0) <> CAST(coalesce(t.amount, 0) * r.member_multiplier AS DECIMAL(18,2)) AS m
  FROM typed_ledger t JOIN posting_rules r ON r.transaction_type = t.transaction_type) WHERE b OR m"""

LEDGER_QUALITY_REPORT_SQL = spec.BOOKS + f"""
, unknown_rows AS (SELECT DISTINCT seq FROM (
    SELECT seq, unnest(list_concat(coalesce(scout_ids, CAST([] AS BIGINT[])),
                       list_filter([from_scout_id, to_scout_id], lambda x: x IS NOT NULL))) AS id
    FROM typed_ledger) WHERE id NOT IN (SELECT scout_id FROM members))
SELECT count(*) AS rows,
  count(*) FILTER (WHERE l.date IS NULL) AS null_dates,
  count(*) FILTER (WHERE l.date IS NOT NULL AND t.date IS NULL) AS bad_dates,
  count(*) FILTER (WHERE t.transaction_type IS NULL OR t.transaction_type NOT IN {spec.TYPES}) AS unknown_types,
  count(*) FILTER (WHERE t.amount IS NULL OR t.bank_delta IS NULL OR t.scout_delta IS NULL) AS null_money,
  count(*) FILTER (WHERE {spec.trim_sql('l.scout_ids')} IS NOT NULL AND {spec.trim_sql('l.scout_ids')} NOT IN ('', 'nan')
                   AND len(t.scout_ids) = 0) AS bad_lists,
  count(*) FILTER (WHERE l.seq IN (SELECT seq FROM unknown_rows)) AS unknown_members,
  count(*) FILTER (WHERE {spec.txn_number_sql('l.transaction_id')} IS NULL) AS bad_ids
FROM ledger l JOIN typed_ledger t USING (seq)"""

ROSTER_QUALITY_REPORT_SQL = spec.BOOKS + f"""
, per_id AS (SELECT scout_id, count(*) AS n, first(name) AS name, first(patrol) AS patrol,
                    first(age) AS age FROM roster GROUP BY scout_id),
stale AS (SELECT count(*) AS n FROM roster_one r JOIN balances b USING (scout_id)
          WHERE CAST(coalesce({spec.money_sql('r.balance')}, 0) AS DECIMAL(28,2)) <> b.balance)
SELECT sum(n) AS rows, count(*) FILTER (WHERE n > 1) AS repeated_ids,
  count(*) FILTER (WHERE {spec.trim_sql('name')} IS NULL OR {spec.trim_sql('name')} = '') AS blank_names,
  count(*) FILTER (WHERE patrol IS NULL OR patrol NOT IN {spec.PATROLS}) AS unknown_patrols,
  count(*) FILTER (WHERE age IS NULL OR age < 0 OR age > 25) AS bad_ages,
  (SELECT n FROM stale) AS stale_balances
FROM per_id"""

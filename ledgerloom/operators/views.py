"""Report-ready text: the ledger as shown in reports, member cards, and participant names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import sql_spec as spec
from ledgerloom.functions import money_text, text_or, trim_ws
from ledgerloom.operators.balances import member_balances
from ledgerloom.operators.ordering import written
from ledgerloom.operators.postings import is_transfer
from ledgerloom.operators.reports import sort_ledger
from ledgerloom.operators.rules import small_rules
from ledgerloom.sources.roster import distinct_members

# Shown where a value is unknown or nothing remains.
DASH = "—"
# Marks of the paying and the receiving member of a Transfer.
FROM_MARK, TO_MARK = "↓ ", "↑ "


def ledger_view(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Formatted date (``Feb 09, 2025``), description or ``N/A``, type label (the raw trimmed type
    when unknown), amount as money text (null as ``$0.00``) and non-zero deltas as ``B:``/``S:``."""
    labels = small_rules(rules).select("transaction_type", "label")
    j = ledger.join(labels, "transaction_type", "left")
    bank = F.when(F.coalesce(F.col("bank_delta") != 0, F.lit(False)),
                  F.concat(F.lit("B:"), money_text(F.col("bank_delta"))))
    member = F.when(F.coalesce(F.col("scout_delta") != 0, F.lit(False)),
                    F.concat(F.lit("S:"), money_text(F.col("scout_delta"))))
    deltas = F.concat_ws(" ", bank, member)
    return j.select(
        "seq",
        F.date_format(F.col("date"), "MMM dd, yyyy").alias("date_text"),
        text_or(F.col("description"), "N/A").alias("description_text"),
        F.coalesce(F.col("label"), F.col("transaction_type")).alias("type_label"),
        money_text(F.col("amount")).alias("amount_text"),
        F.when(deltas == "", F.lit(DASH)).otherwise(deltas).alias("deltas_text"),
    )


def initials(name: F.Column) -> F.Column:
    """Upper-cased first characters of the first two white-space separated words."""
    words = F.filter(F.split(trim_ws(name), r"\s+"), lambda w: w != "")
    first_two = F.slice(F.coalesce(words, F.array().cast("array<string>")), 1, 2)
    return F.upper(F.array_join(F.transform(first_two, lambda w: F.substring(w, 1, 1)), ""))


def roster_view(roster: DataFrame, ledger: DataFrame) -> DataFrame:
    """Member card text: initials, the true balance as money text and its sign, and placeholders
    for an unknown age, blank parents and a blank email."""
    members = distinct_members(roster).select("scout_id", "name", "age", "parent_names", "email")
    b = members.join(member_balances(ledger, roster), "scout_id", "left")
    return b.select(
        "scout_id",
        F.coalesce(initials(F.col("name")), F.lit("")).alias("initials"),
        money_text(F.col("balance")).alias("balance_text"),
        (F.col("balance") < 0).alias("negative"),
        F.when(F.col("age").isNull() | (F.col("age") == 0), F.lit(DASH))
         .otherwise(F.col("age").cast("string")).alias("age_text"),
        text_or(F.col("parent_names"), DASH).alias("parents_text"),
        text_or(F.col("email"), "N/A").alias("email_text"),
    )


def participant_names(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """Names of the members each row involves, for reports.

    Transfers read ``↓ from / ↑ to``; other rows list the names of listed ids in list order,
    repeats kept, joined by ``, ``. Ids not on the roster are skipped; ``—`` when none remain.
    Ids are exploded with their positions, names joined by id, and the names regrouped per row. The
    names are written once: Spark splits a busy member only between two sides that it shuffles as they are.
    """
    transfer = is_transfer()
    ids = F.when(transfer, F.array(F.col("from_scout_id"), F.col("to_scout_id"))).otherwise(
        F.coalesce(F.col("scout_ids"), F.array().cast("array<bigint>")))
    exploded = ledger.select("seq", transfer.alias("_transfer"),
                             F.posexplode_outer(ids).alias("_pos", "scout_id"))
    names = written(distinct_members(roster).select("scout_id", F.col("name").alias("_name"),
                                                    F.lit(True).alias("_on_roster")), "names")
    j = exploded.join(names, "scout_id", "left")
    name = F.coalesce(F.col("_name"), F.lit(""))
    label = F.when(~F.col("_transfer"), name).when(F.col("_pos") == 0,
                                                   F.concat(F.lit(FROM_MARK), name)).otherwise(
        F.concat(F.lit(TO_MARK), name))
    part = F.when(F.col("_on_roster"), F.struct(F.col("_pos"), label.alias("text")))
    grouped = j.groupBy("seq", "_transfer").agg(F.collect_list(part).alias("_parts"))
    texts = F.transform(F.array_sort(F.col("_parts")), lambda s: s["text"])
    joined = F.when(F.col("_transfer"), F.array_join(texts, " / ")).otherwise(
        F.array_join(texts, ", "))
    return grouped.select("seq", F.when(F.size("_parts") == 0, F.lit(DASH)).otherwise(joined)
                          .alias("participants"))


def report_listing(rows: DataFrame, roster: DataFrame, by: str = "date", descending: bool = True) -> DataFrame:
    """Filtered ledger rows numbered in the chosen order, nulls last and ties by ``seq``, with the names
    of the members involved. The rows are written once, so they are filtered once."""
    rows = written(rows, "report")
    numbered = sort_ledger(rows, by, descending)
    return numbered.join(participant_names(rows, roster), "seq").select(
        "position", "seq", "transaction_id", "date", "transaction_type", "amount", "participants")


# What the jobs above return, stated in SQL (DuckDB) over the stored tables registered as
# views under their own names; the tests compare each job with its statement.

_PARTICIPANTS = f"""
, ids AS (SELECT seq, {spec.IS_TRANSFER} AS tr,
                 CASE WHEN {spec.IS_TRANSFER} THEN [from_scout_id, to_scout_id]
                      ELSE coalesce(scout_ids, CAST([] AS BIGINT[])) END AS ids FROM typed_ledger),
ex AS (SELECT seq, tr, unnest(ids) AS id, unnest(generate_series(1, len(ids))) AS pos FROM ids),
named AS (SELECT ex.seq, ex.tr, ex.pos,
            CASE WHEN NOT ex.tr THEN coalesce(r.name, '') WHEN ex.pos = 1 THEN '↓ ' || coalesce(r.name, '')
                 ELSE '↑ ' || coalesce(r.name, '') END AS label
          FROM ex JOIN roster_one r ON r.scout_id = ex.id),
joined AS (SELECT seq, CASE WHEN bool_or(tr) THEN string_agg(label, ' / ' ORDER BY pos)
                            ELSE string_agg(label, ', ' ORDER BY pos) END AS participants
           FROM named GROUP BY seq)
"""
PARTICIPANT_NAMES_SQL = spec.BOOKS + _PARTICIPANTS + """SELECT t.seq, coalesce(j.participants, '—') AS participants
FROM typed_ledger t LEFT JOIN joined j USING (seq)"""

REPORT_LISTING_SQL = spec.BOOKS + _PARTICIPANTS + f"""SELECT row_number() OVER (ORDER BY date DESC, seq) AS position, seq,
  transaction_id, date, transaction_type, amount, coalesce(j.participants, '—') AS participants
FROM typed_ledger LEFT JOIN joined j USING (seq) WHERE date BETWEEN {spec.REPORT_DAYS}"""

LEDGER_VIEW_SQL = spec.BOOKS + f"""SELECT t.seq, strftime(t.date, '%b %d, %Y') AS date_text,
  CASE WHEN {spec.trim_sql('t.description')} IS NULL OR {spec.trim_sql('t.description')} = '' THEN 'N/A'
       ELSE {spec.trim_sql('t.description')} END AS description_text,
  coalesce(r.label, t.transaction_type) AS type_label,
  {spec.money_text_sql('t.amount')} AS amount_text,
  coalesce(nullif(concat_ws(' ',
      CASE WHEN t.bank_delta <> 0 THEN 'B:' || {spec.money_text_sql('t.bank_delta')} END,
      CASE WHEN t.scout_delta <> 0 THEN 'S:' || {spec.money_text_sql('t.scout_delta')} END), ''), '—')
    AS deltas_text
FROM typed_ledger t LEFT JOIN posting_rules r ON r.transaction_type = t.transaction_type"""

ROSTER_VIEW_SQL = spec.BOOKS + f"""SELECT r.scout_id,
  coalesce(upper(array_to_string(list_transform(list_slice({spec.WORDS}, 1, 2), lambda w: w[1]), '')), '')
    AS initials,
  {spec.money_text_sql('b.balance')} AS balance_text, b.balance < 0 AS negative,
  CASE WHEN r.age IS NULL OR r.age = 0 THEN '—' ELSE CAST(r.age AS VARCHAR) END AS age_text,
  CASE WHEN {spec.trim_sql('r.parent_names')} IS NULL OR {spec.trim_sql('r.parent_names')} = '' THEN '—'
       ELSE {spec.trim_sql('r.parent_names')} END AS parents_text,
  CASE WHEN {spec.trim_sql('r.email')} IS NULL OR {spec.trim_sql('r.email')} = '' THEN 'N/A'
       ELSE {spec.trim_sql('r.email')} END AS email_text
FROM roster_one r JOIN balances b USING (scout_id)"""

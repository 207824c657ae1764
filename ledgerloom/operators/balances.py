"""Balances derived by replaying the ledger: members, bank, fund and the dashboard headline.

Every balance is a sum of postings, so each job is a partial (map-side) aggregate followed by a
shuffle of at most one row per member and task; a member holding a large share of all postings
is pre-aggregated before it reaches the shuffle. Roster copies are collapsed by id first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom import sql_spec as spec
from ledgerloom.functions.dates import as_day, midnight
from ledgerloom.functions.money import MONEY, TOTAL, total
from ledgerloom.operators.ordering import asc, sequence
from ledgerloom.operators.postings import effect_legs, expand_postings
from ledgerloom.sources.roster import distinct_members


def member_ids(roster: DataFrame) -> DataFrame:
    return roster.select("scout_id").distinct()


def posting_sums(ledger: DataFrame) -> DataFrame:
    """Sum of postings per posted id (roster or not)."""
    return (expand_postings(ledger, keep=())
            .groupBy("scout_id").agg(F.sum("delta").alias("posted")))


def member_balances(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """Every roster member's balance from a full replay; 0 without postings.

    Postings to ids not on the roster are dropped; the stored balance is ignored.
    """
    return (member_ids(roster)
            .join(posting_sums(ledger), "scout_id", "left")
            .select("scout_id", F.coalesce(F.col("posted"), F.lit(0)).cast(TOTAL).alias("balance")))


def bank_balance(ledger: DataFrame) -> DataFrame:
    """One row: the sum of ``bank_delta`` over every row, null as 0."""
    return ledger.agg(total(F.col("bank_delta")).alias("bank"))


def member_totals(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """One row: the sum of positive balances and the sum of negative balances (sign kept)."""
    b = member_balances(ledger, roster)
    return b.agg(
        total(F.when(F.col("balance") > 0, F.col("balance"))).alias("positive_total"),
        total(F.when(F.col("balance") < 0, F.col("balance"))).alias("negative_total"))


def balances_with_bank(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """Member balances plus one bank row whose ``scout_id`` is null, from one pass over the ledger.

    Roster ids join the ledger's effects as zero amounts with a mark, so one aggregate both sums the
    postings and drops those of ids not on the roster; a busy member is combined before the shuffle.
    """
    zero, known = F.lit(0).cast(MONEY).alias("delta"), F.lit(True).alias("known")
    bank = ledger.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("scout_id"), zero, known)
    effects = ledger.select(F.inline(effect_legs())).withColumn("known", F.lit(False))
    return (effects.unionByName(roster.select("scout_id", zero, known)).unionByName(bank)
            .groupBy("scout_id").agg(F.sum("delta").cast(TOTAL).alias("balance"), F.max("known").alias("known"))
            .where("known").select("scout_id", "balance"))


def _bank_and_members(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """The bank's total as ``bank_part`` in one row, every member's ``balance`` in the others."""
    bank = F.col("scout_id").isNull()
    return balances_with_bank(ledger, roster).select(
        F.when(bank, F.col("balance")).alias("bank_part"), F.when(~bank, F.col("balance")).alias("balance"))


def fund_balance(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """One row: the organisation's own money, bank minus all member balances."""
    both = _bank_and_members(ledger, roster)
    return both.agg((total(F.col("bank_part")) - total(F.col("balance"))).cast(TOTAL).alias("fund"))


def financial_position(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """The dashboard headline in one row.

    ``gross_assets`` is bank + fund + negative total, as the dashboard defines it; that equals
    2 x bank - positive total, so the bank is counted twice. It is kept for compatibility.
    """
    both = _bank_and_members(ledger, roster)
    agg = both.agg(
        total(F.col("bank_part")).alias("bank"),
        total(F.col("balance")).alias("held"),
        total(F.when(F.col("balance") > 0, F.col("balance"))).alias("positive_total"),
        total(F.when(F.col("balance") < 0, F.col("balance"))).alias("negative_total"),
        F.count("balance").alias("members"),
    )
    fund = (F.col("bank") - F.col("held")).cast(TOTAL)
    return agg.select(
        "bank",
        fund.alias("fund"),
        (F.col("bank") + fund + F.col("negative_total")).cast(TOTAL).alias("gross_assets"),
        "positive_total",
        "negative_total",
        F.col("members").cast("bigint").alias("members"),
    )


def balances_as_of(ledger: DataFrame, roster: DataFrame, day: str | dt.date) -> DataFrame:
    """Member balances and the bank row as they stood at the end of ``day``.

    Only rows dated before the following midnight count, whatever their position, so back-dated
    rows count in their own day and undated rows never count.
    """
    cut = midnight(as_day(day) + dt.timedelta(days=1))
    return balances_with_bank(ledger.where(F.col("date") < cut), roster)


def patrol_balances(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """Per stored patrol text (null its own group): members, money held, members in debt, debt."""
    b = member_balances(ledger, roster)
    patrols = distinct_members(roster).select("scout_id", "patrol")
    return (b.join(patrols, "scout_id")
            .groupBy("patrol")
            .agg(F.count("scout_id").cast("bigint").alias("members"),
                 total(F.col("balance")).alias("total_balance"),
                 F.count(F.when(F.col("balance") < 0, True)).cast("bigint").alias("in_debt"),
                 total(F.when(F.col("balance") < 0, F.col("balance"))).alias("debt_total")))


def members_in_debt(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """Members with a negative balance, most indebted first, with stored contact details."""
    debtors = member_balances(ledger, roster).where(F.col("balance") < 0)
    details = distinct_members(roster).select("scout_id", "name", "email", "parent_names")
    ranked = sequence(debtors.join(details, "scout_id"),
                      [asc("balance"), asc("scout_id")])
    return ranked.select("position", "scout_id", "name", "email", "parent_names", "balance")


def top_member_balances(ledger: DataFrame, roster: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` members holding the most money, ties by id; position is the rank from 1.

    Spark plans ``orderBy`` + ``limit`` as a per-partition top-k merged once, so only ``k`` rows
    per task ever move; the final numbering runs over those ``k`` rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    names = distinct_members(roster).select("scout_id", "name")
    order = [F.col("balance").desc(), F.col("scout_id").asc()]
    top = member_balances(ledger, roster).join(names, "scout_id").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"),
                      "scout_id", "name", "balance")


def apply_new_rows(snapshot: DataFrame, new_rows: DataFrame, roster: DataFrame) -> DataFrame:
    """Bring a stored balance snapshot up to date with newly appended ledger rows only.

    ``snapshot`` holds ``(scout_id, balance)`` with the bank as the row whose ``scout_id`` is null.
    Members new to the roster start from 0; the old rows are never read again.
    """
    members_before = snapshot.where(F.col("scout_id").isNotNull())
    bank_before = snapshot.where(F.col("scout_id").isNull()).select(
        F.col("balance").alias("bank_part"))
    members = (member_ids(roster)
               .join(members_before, "scout_id", "left")
               .join(posting_sums(new_rows), "scout_id", "left")
               .select("scout_id",
                       (F.coalesce(F.col("balance"), F.lit(0))
                        + F.coalesce(F.col("posted"), F.lit(0))).cast(TOTAL).alias("balance")))
    bank = (bank_before
            .unionByName(new_rows.select(F.col("bank_delta").cast(TOTAL).alias("bank_part")))
            .agg(total(F.col("bank_part")).alias("balance"))
            .select(F.lit(None).cast("bigint").alias("scout_id"), "balance"))
    return members.unionByName(bank)


def stale_stored_balances(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """Members whose stored balance (rounded to cents, null as 0) differs from the replayed one:
    the rows a stored member file gets wrong and a rewrite of it would fix."""
    stored = distinct_members(roster).select(
        "scout_id", F.coalesce(F.col("balance"), F.lit(0)).cast(TOTAL).alias("stored_balance"))
    j = stored.join(member_balances(ledger, roster), "scout_id")
    return (j.where(F.col("stored_balance") != F.col("balance"))
            .select("scout_id", "stored_balance", "balance",
                    (F.col("balance") - F.col("stored_balance")).cast(TOTAL).alias("difference")))


# What the jobs above return, stated in SQL (DuckDB) over the stored tables registered as
# views under their own names; the tests compare each job with its statement.

MEMBER_BALANCES_SQL = spec.BOOKS + "SELECT scout_id, balance FROM balances"

BANK_BALANCE_SQL = spec.BOOKS + "SELECT bank FROM bank"

MEMBER_TOTALS_SQL = spec.BOOKS + f"""SELECT {spec.total_sql('balance) FILTER (WHERE balance > 0')} AS positive_total,
  {spec.total_sql('balance) FILTER (WHERE balance < 0')} AS negative_total FROM balances"""

FUND_BALANCE_SQL = spec.BOOKS + """SELECT CAST((SELECT bank FROM bank) - (SELECT coalesce(sum(balance), 0)
  FROM balances) AS DECIMAL(28,2)) AS fund"""

FINANCIAL_POSITION_SQL = spec.BOOKS + f"""
, figures AS (
  SELECT (SELECT bank FROM bank) AS bank,
         (SELECT coalesce(sum(balance), 0) FROM balances) AS held,
         (SELECT {spec.total_sql('balance) FILTER (WHERE balance > 0')} FROM balances) AS positive_total,
         (SELECT {spec.total_sql('balance) FILTER (WHERE balance < 0')} FROM balances) AS negative_total,
         (SELECT count(*) FROM balances) AS members)
SELECT bank, CAST(bank - held AS DECIMAL(28,2)) AS fund,
       CAST(bank + (bank - held) + negative_total AS DECIMAL(28,2)) AS gross_assets,
       positive_total, negative_total, members FROM figures"""

BALANCES_AS_OF_SQL = spec.BOOKS + f"""
SELECT m.scout_id, CAST(coalesce(sum(p.delta), 0) AS DECIMAL(28,2)) AS balance
FROM members m LEFT JOIN (SELECT * FROM postings WHERE date < {spec.AS_OF_END}) p USING (scout_id)
GROUP BY m.scout_id
UNION ALL
SELECT NULL, {spec.total_sql('bank_delta')} FROM typed_ledger WHERE date < {spec.AS_OF_END}"""

PATROL_BALANCES_SQL = spec.BOOKS + f"""SELECT r.patrol, count(*) AS members, {spec.total_sql('b.balance')} AS total_balance,
  count(*) FILTER (WHERE b.balance < 0) AS in_debt,
  {spec.total_sql('b.balance) FILTER (WHERE b.balance < 0')} AS debt_total
FROM balances b JOIN roster_one r USING (scout_id) GROUP BY r.patrol"""

MEMBERS_IN_DEBT_SQL = spec.BOOKS + """SELECT row_number() OVER (ORDER BY b.balance, b.scout_id) AS position,
  b.scout_id, r.name, r.email, r.parent_names, b.balance
FROM balances b JOIN roster_one r USING (scout_id) WHERE b.balance < 0"""

TOP_MEMBER_BALANCES_SQL = spec.BOOKS + f"""SELECT row_number() OVER (ORDER BY b.balance DESC, b.scout_id) AS position,
  b.scout_id, r.name, b.balance
FROM balances b JOIN roster_one r USING (scout_id)
ORDER BY b.balance DESC, b.scout_id LIMIT {spec.defaults.TOP_K}"""

BALANCES_WITH_BANK_SQL = spec.BOOKS + f"SELECT scout_id, balance FROM balances UNION ALL {spec.BANK_ROW}"

STALE_STORED_BALANCES_SQL = spec.BOOKS + """SELECT * FROM (
  SELECT r.scout_id, CAST(coalesce({money}, 0) AS DECIMAL(28,2)) AS stored_balance, b.balance,
    CAST(b.balance - coalesce({money}, 0) AS DECIMAL(28,2)) AS difference
  FROM roster_one r JOIN balances b USING (scout_id)) WHERE stored_balance <> balance""".format(
    money=spec.money_sql('r.balance'))

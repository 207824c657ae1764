"""Jobs that store books anew: repaired, closed at a day, or with members merged.

Each writes a folder of books, ``ledger.parquet`` and ``roster.parquet`` where it changes them, that every
other job can be pointed at; the books read stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import defaults, jobs
from ledgerloom.functions import parse_ledger_date
from ledgerloom.operators import audits, balances, intake, upkeep
from ledgerloom.operators.changes import with_changes
from ledgerloom.operators.ordering import written
from ledgerloom.plans.books import _out, _store
from ledgerloom.schema import ROSTER_COLUMNS
from ledgerloom.sources import scan_ledger
from ledgerloom.sources.roster import distinct_members


def repair_ledger(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Remove repeated rows from a ledger and give every row a transaction id of its own.

    Writes the removed copies, the repaired ledger with every column as stored, and the balances replayed
    from it. Returns each remaining row's old and new id. A repaired ledger comes out unchanged.
    """
    out = _out(spark, out, "repair")
    raw = jobs.raw_ledger(spark, base)
    copies = _store(audits.repeated_entries(raw).select("seq", "original_seq"), f"{out}/copies")
    marked = with_changes(raw, copies)
    marked.where("original_seq is not null").write.parquet(f"{out}/removed")
    kept = marked.where("original_seq is null")
    first = intake.next_transaction_number(raw).first().next_number
    renamed = _store(upkeep.own_transaction_ids(kept.select("seq", "transaction_id"), first), f"{out}/renamed")
    changes = _store(renamed.withColumn("removed", F.lit(False)).unionByName(
        copies.select("seq", F.lit(True).alias("removed")), allowMissingColumns=True), f"{out}/changes")
    named = with_changes(raw, changes).where("removed is null or not removed")
    new_id = F.coalesce("new_id", "transaction_id")
    repaired = _store(named.withColumn("transaction_id", new_id).select(*raw.columns), f"{out}/ledger.parquet")
    _store(balances.balances_with_bank(scan_ledger(repaired), jobs.roster(spark, base)), f"{out}/balances")
    return named.select("seq", F.col("transaction_id").alias("old_id"), new_id.alias("transaction_id"))


def close_books(spark: SparkSession, base: str, day: str | dt.date = defaults.BALANCES_DAY,
                out: str | None = None) -> DataFrame:
    """Archive all rows dated up to the end of ``day`` and start a ledger whose opening entries keep every
    member's and the bank's balance. Later and undated rows stay.

    Writes the archived rows with every column as stored, the new typed ledger and the roster. Returns the
    new ledger's entries: opening entries without ``seq``, with the member they are for.
    """
    out = _out(spark, out, "closed")
    led, ros = jobs.ledger(spark, base), jobs.roster(spark, base)
    raw = jobs.raw_ledger(spark, base)
    raw.where(upkeep.dated_up_to(parse_ledger_date("date"), day)).write.parquet(f"{out}/archive")
    opening = _store(upkeep.opening_entries(led, ros, day), f"{out}/opening")
    stays = led.where(~upkeep.dated_up_to(F.col("date"), day))
    opening.withColumn("opening", F.lit(True)).unionByName(stays.withColumn("opening", F.lit(False))).write.parquet(f"{out}/ledger.parquet")
    ros.write.parquet(f"{out}/roster.parquet")
    entry, money = F.col("opening"), lambda c: F.coalesce(c, F.lit(0)).cast("decimal(28,2)").alias(c)
    return spark.read.parquet(f"{out}/ledger.parquet").select(
        F.when(~entry, F.col("seq")).alias("seq"), F.when(entry, F.get("scout_ids", 0)).alias("scout_id"),
        money("bank_delta"), money("scout_delta"))


def merge_duplicate_members(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge the accounts of people who are registered more than once, under their lowest id.

    Writes each absorbed member with its survivor, the roster without absorbed members, and the ledger
    with surviving ids. Returns, per remaining member, how many it absorbed and its balance.
    """
    out = _out(spark, out, "merged")
    led, ros = written(jobs.ledger(spark, base), "typed"), jobs.roster(spark, base)  # typed once, read three times
    absorbed = _store(upkeep.absorbed_members(ros), f"{out}/absorbed")
    merged = _store(upkeep.merged_balances(led, ros, absorbed), f"{out}/balances")
    left = distinct_members(ros).drop("balance").join(merged.select("scout_id", "balance"), "scout_id")
    left.select(*ROSTER_COLUMNS).write.parquet(f"{out}/roster.parquet")
    upkeep.with_surviving_ids(led, absorbed).write.parquet(f"{out}/ledger.parquet")
    return merged

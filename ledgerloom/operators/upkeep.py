"""Keeping books in order: ids of their own for all rows, opening entries, and members registered twice."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ledgerloom import sql_spec as spec
from ledgerloom.functions import format_transaction_id, transaction_number
from ledgerloom.functions.dates import as_day, midnight
from ledgerloom.functions.money import MONEY, TOTAL
from ledgerloom.functions.text import is_blank
from ledgerloom.operators.balances import balances_with_bank, member_balances
from ledgerloom.operators.changes import with_changes
from ledgerloom.operators.ordering import asc, sequence, written
from ledgerloom.schema import LEDGER_SCHEMA
from ledgerloom.sources.roster import distinct_members


# Repair -----------------------------------------------------------------------------------------

def own_transaction_ids(rows: DataFrame, first_number: int) -> DataFrame:
    """``seq`` and ``new_id`` of the ledger rows that need another transaction id.

    An id, compared exactly, stays with its first holder by ``seq``. All other holders, and rows whose id
    is null or blank, are numbered in ``seq`` order from ``first_number``. Holders are found by one
    aggregate over the ids and matched by ``seq``, so an id that countless rows share is no hot key.
    """
    holders = (rows.where(~is_blank("transaction_id")).groupBy("transaction_id").agg(F.min("seq").alias("seq")).select("seq"))
    nameless = rows.select("seq").join(holders, "seq", "left_anti")
    return sequence(nameless, [asc("seq")], position="rank").select(
        "seq", format_transaction_id(F.col("rank") - 1 + F.lit(first_number)).alias("new_id"))


# Closing ----------------------------------------------------------------------------------------

def dated_up_to(date: Column, day: str | dt.date) -> Column:
    """True for rows dated up to the end of ``day``; undated rows are not."""
    return F.coalesce(date < midnight(as_day(day) + dt.timedelta(days=1)), F.lit(False))


def opening_entries(ledger: DataFrame, roster: DataFrame, day: str | dt.date) -> DataFrame:
    """Ledger rows that stand for all rows dated up to the end of ``day``: one for each member whose
    balance in them is not 0, and always one for the bank, dated ``day`` and numbered after the ledger."""
    sums = balances_with_bank(ledger.where(dated_up_to(F.col("date"), day)), roster)
    entries = sequence(sums.where(F.col("scout_id").isNull() | (F.col("balance") != 0)), [asc("scout_id")], position="rank")
    last = ledger.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("seq"),
                      F.coalesce(F.max(transaction_number(F.col("transaction_id"))), F.lit(0)).alias("number")).first()
    bank, zero = F.col("scout_id").isNull(), F.lit(0).cast(MONEY)
    values = {
        "seq": F.col("rank") + last.seq, "transaction_id": format_transaction_id(F.col("rank") + last.number),
        "date": midnight(day), "description": F.lit("Opening balance"), "transaction_type": F.lit("Other"), "amount": zero,
        "bank_delta": F.when(bank, F.col("balance")).otherwise(zero), "scout_delta": F.when(bank, zero).otherwise(F.col("balance")),
        "scout_ids": F.array_compact(F.array("scout_id")),
    }
    return entries.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA])


# Members registered more than once ----------------------------------------------------------------

@pandas_udf(StringType())
def identity_text(text: pd.Series) -> pd.Series:
    """Text without differences of case, white space and Unicode form; blank text is null."""
    def same(t: str | None) -> str | None:
        if t is None:
            return None
        folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", t).casefold())
        return " ".join(folded.split()) or None
    return text.map(same, na_action="ignore").astype(object)


def absorbed_members(roster: DataFrame) -> DataFrame:
    """``scout_id`` and ``survivor`` of every member who is registered under a lower id as well.

    Members are the same person when name and email agree, both given. Only a minimum is kept for each
    person, so any number of registrations is fine.
    """
    people = (distinct_members(roster).select("scout_id", identity_text("name").alias("name"), identity_text("email").alias("email"))
              .where("name is not null and email is not null"))
    first = people.groupBy("name", "email").agg(F.min("scout_id").alias("survivor"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return (people.join(first, ["name", "email"]).where("scout_id <> survivor").select("scout_id", "survivor"))


def with_surviving_ids(ledger: DataFrame, absorbed: DataFrame) -> DataFrame:
    """The typed ledger with each absorbed id replaced by its survivor's, in lists (order and repeats
    kept) and endpoints. Only the places that change are regrouped by row, and only the
    rows that hold them are shuffled."""
    places = ledger.select("seq", F.posexplode(F.concat(
        F.array("from_scout_id", "to_scout_id"), F.coalesce("scout_ids", F.array().cast("array<bigint>")))).alias("place", "scout_id"))
    changes = written(places.where("scout_id is not null").join(absorbed, "scout_id").groupBy("seq")
               .agg(F.map_from_entries(F.collect_list(F.struct("place", "survivor"))).alias("changes")), "changes")
    new = lambda place, old: F.coalesce(F.try_element_at("changes", place), old)
    return (with_changes(ledger, changes).withColumns({
        "scout_ids": F.when(F.col("changes").isNull(), F.col("scout_ids")).otherwise(
            F.transform("scout_ids", lambda x, i: new(i + 2, x))),
        "from_scout_id": new(F.lit(0), F.col("from_scout_id")), "to_scout_id": new(F.lit(1), F.col("to_scout_id")),
    }).select(*ledger.columns))


def merged_balances(ledger: DataFrame, roster: DataFrame, absorbed: DataFrame) -> DataFrame:
    """Per surviving member how many others it absorbs, and the balance of all together."""
    survivor = F.coalesce("survivor", "scout_id")
    return (member_balances(ledger, roster).join(absorbed, "scout_id", "left")
            .groupBy(survivor.alias("scout_id"))
            .agg(F.count("survivor").alias("absorbed"), F.sum("balance").cast(TOTAL).alias("balance")))


# What the jobs on these operators return, stated in SQL (DuckDB) over the stored tables registered as
# views under their own names; the tests compare each job with its statement.

REPAIR_LEDGER_SQL = f"""WITH kept AS (
  SELECT seq, transaction_id FROM ledger QUALIFY row_number() OVER (PARTITION BY {spec.RAW_CONTENT} ORDER BY seq) = 1),
named AS (
  SELECT *, coalesce({spec.trim_sql('transaction_id')}, '') <> ''
    AND row_number() OVER (PARTITION BY transaction_id ORDER BY seq) = 1 AS keeps FROM kept)
SELECT seq, transaction_id AS old_id, CASE WHEN keeps THEN transaction_id ELSE printf('TXN-%03d',
  (SELECT coalesce(max({spec.txn_number_sql('transaction_id')}), 0) FROM ledger)
  + row_number() OVER (PARTITION BY keeps ORDER BY seq)) END AS transaction_id FROM named"""

CLOSE_BOOKS_SQL = spec.BOOKS + f"""SELECT CAST(NULL AS BIGINT) AS seq, scout_id, CAST(0 AS DECIMAL(28,2)) AS bank_delta,
  {spec.total_sql('delta')} AS scout_delta
FROM postings WHERE date < {spec.AS_OF_END} AND scout_id IN (SELECT scout_id FROM members) GROUP BY scout_id HAVING sum(delta) <> 0
UNION ALL SELECT NULL, NULL, {spec.total_sql('bank_delta')}, 0 FROM typed_ledger WHERE date < {spec.AS_OF_END}
UNION ALL SELECT seq, NULL, coalesce(bank_delta, 0), coalesce(scout_delta, 0) FROM typed_ledger
WHERE date IS NULL OR date >= {spec.AS_OF_END}"""

_SAME_TEXT = "nullif(regexp_replace({trimmed}, '\\s+', ' ', 'g'), '')"
MERGE_DUPLICATE_MEMBERS_SQL = spec.BOOKS + f"""
, people AS (SELECT scout_id, {_SAME_TEXT.format(trimmed=spec.trim_sql('nfc_normalize(lower(nfc_normalize(name)))'))} AS name,
               {_SAME_TEXT.format(trimmed=spec.trim_sql('nfc_normalize(lower(nfc_normalize(email)))'))} AS email FROM roster_one),
survivors AS (SELECT scout_id, CASE WHEN name IS NULL OR email IS NULL THEN scout_id
                ELSE min(scout_id) OVER (PARTITION BY name, email) END AS survivor FROM people)
SELECT survivor AS scout_id, count(*) - 1 AS absorbed, CAST(sum(balance) AS DECIMAL(28,2)) AS balance
FROM survivors JOIN balances USING (scout_id) GROUP BY survivor"""

"""Bringing transaction files of the old layout to the current one.

Old files carry ``category``, a signed ``amount``, one member ``scout_id`` and the account flags
``type``, ``account_type`` and ``affects_troop``. Each step fills one current column and applies
only when that column is absent, so migrating migrated data changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import sql_spec as spec
from ledgerloom.functions import format_transaction_id, list_member_id, parse_ledger_date
from ledgerloom.functions.money import MONEY, cents
from ledgerloom.operators.ordering import asc, sequence
from ledgerloom.schema import (
    LEGACY_CATEGORY_TYPES,
    LEGACY_DEFAULT_TYPE,
    LEGACY_NO_CATEGORY_TYPE,
)


def _amount_or_zero(df: DataFrame) -> Column:
    if "amount" not in df.columns:
        return F.lit(0).cast(MONEY)
    return F.coalesce(cents(F.col("amount")), F.lit(0).cast(MONEY))


def legacy_type(df: DataFrame) -> Column:
    """The type a legacy line's category maps to, matched exactly (case and spaces count)."""
    if "category" not in df.columns:
        return F.lit(LEGACY_NO_CATEGORY_TYPE)
    mapping = F.create_map(*[F.lit(x) for kv in LEGACY_CATEGORY_TYPES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, F.col("category")), F.lit(LEGACY_DEFAULT_TYPE))


def legacy_bank_delta(df: DataFrame) -> Column:
    """``amount`` when ``account_type`` is exactly ``troop`` or lower-cased ``affects_troop`` is
    exactly ``true`` or ``1``; otherwise 0. A file without ``account_type`` counts as troop."""
    amount = _amount_or_zero(df)
    if "account_type" not in df.columns:
        return amount
    troop = F.coalesce(F.col("account_type") == "troop", F.lit(False))
    if "affects_troop" in df.columns:
        flag = F.coalesce(F.lower(F.col("affects_troop")).isin("true", "1"), F.lit(False))
    else:
        flag = F.lit(False)
    return F.when(troop | flag, amount).otherwise(F.lit(0).cast(MONEY))


def legacy_member_delta(df: DataFrame) -> Column:
    """``amount`` when ``account_type`` is exactly ``scout``; otherwise 0."""
    if "account_type" not in df.columns:
        return F.lit(0).cast(MONEY)
    scout = F.coalesce(F.col("account_type") == "scout", F.lit(False))
    return F.when(scout, _amount_or_zero(df)).otherwise(F.lit(0).cast(MONEY))


def legacy_participants(df: DataFrame) -> Column:
    if "scout_id" not in df.columns:
        return F.array().cast("array<bigint>")
    return list_member_id(F.col("scout_id"))


def classify_legacy(legacy: DataFrame) -> DataFrame:
    return legacy.select("line_no", legacy_type(legacy).alias("transaction_type"))


def derive_bank_delta(legacy: DataFrame) -> DataFrame:
    return legacy.select("line_no", legacy_bank_delta(legacy).alias("bank_delta"))


def derive_member_delta(legacy: DataFrame) -> DataFrame:
    return legacy.select("line_no", legacy_member_delta(legacy).alias("scout_delta"))


def backfill_participants(legacy: DataFrame) -> DataFrame:
    return legacy.select("line_no", legacy_participants(legacy).alias("scout_ids"),
                         F.lit(None).cast("bigint").alias("from_scout_id"),
                         F.lit(None).cast("bigint").alias("to_scout_id"))


def backfill_txn_ids(lines: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Number lines ``TXN-001``, ``TXN-002``, ... in file order without gaps or repeats, whatever
    the partitioning; repeated lines get their own ids."""
    ranked = sequence(lines.select(order_col), [asc(order_col)], position="_rank")
    return ranked.select(order_col, format_transaction_id(F.col("_rank")).alias("transaction_id"))


MIGRATED_COLUMNS = (
    "transaction_id", "date", "description", "category", "amount", "scout_id", "type",
    "account_type", "affects_troop", "transaction_type", "bank_delta", "scout_delta", "scout_ids",
    "from_scout_id", "to_scout_id",
)


def migrate_ledger(legacy: DataFrame, order_col: str = "line_no", keep: tuple[str, ...] = ()) -> DataFrame:
    """Fill every current ledger column a file lacks, keeping the legacy columns.

    Present columns are kept as they are, so a second migration is a no-op. Dates are parsed and
    amounts rounded half-up to cents with their sign. ``keep`` names further columns to return.
    """
    df = legacy
    have = set(df.columns)
    adds: dict[str, Column] = {}
    if "transaction_type" not in have:
        adds["transaction_type"] = legacy_type(df)
    if "bank_delta" not in have:
        adds["bank_delta"] = legacy_bank_delta(df)
    if "scout_delta" not in have:
        adds["scout_delta"] = legacy_member_delta(df)
    if "scout_ids" not in have:
        adds["scout_ids"] = legacy_participants(df)
    for c in ("from_scout_id", "to_scout_id"):
        if c not in have:
            adds[c] = F.lit(None).cast("bigint")
    df = df.withColumns(adds) if adds else df
    if "transaction_id" not in have:
        df = (sequence(df, [asc(order_col)], position="_rank")
              .withColumn("transaction_id", format_transaction_id(F.col("_rank"))).drop("_rank"))
    typed = {
        "date": parse_ledger_date(F.col("date")),
        "amount": cents(F.col("amount")),
        "bank_delta": cents(F.col("bank_delta")),
        "scout_delta": cents(F.col("scout_delta")),
    }
    df = df.withColumns({k: v for k, v in typed.items() if k in df.columns})
    missing = {c: F.lit(None).cast("string") for c in MIGRATED_COLUMNS if c not in df.columns}
    df = df.withColumns(missing) if missing else df
    return df.select(*keep, *MIGRATED_COLUMNS)


# What the jobs above return, stated in SQL (DuckDB) over the stored tables registered as
# views under their own names; the tests compare each job with its statement.

BACKFILL_TXN_IDS_SQL = """SELECT line_no, printf('TXN-%03d', row_number() OVER (ORDER BY line_no))
  AS transaction_id FROM legacy_ledger"""

CLASSIFY_LEGACY_SQL = f"SELECT line_no, {spec.CATEGORY_TYPE} AS transaction_type FROM legacy_ledger"

DERIVE_BANK_DELTA_SQL = f"SELECT line_no, {spec.LEGACY_BANK} AS bank_delta FROM legacy_ledger"

DERIVE_MEMBER_DELTA_SQL = f"SELECT line_no, {spec.LEGACY_MEMBER} AS scout_delta FROM legacy_ledger"

BACKFILL_PARTICIPANTS_SQL = f"""SELECT line_no, {spec.LEGACY_IDS} AS scout_ids,
  CAST(NULL AS BIGINT) AS from_scout_id, CAST(NULL AS BIGINT) AS to_scout_id FROM legacy_ledger"""

MIGRATE_LEGACY_LEDGER_SQL = f"""SELECT printf('TXN-%03d', row_number() OVER (ORDER BY line_no)) AS transaction_id,
  {spec.date_sql('date')} AS date, description, category, {spec.money_sql('amount')} AS amount, scout_id, type,
  account_type, affects_troop, {spec.CATEGORY_TYPE} AS transaction_type, {spec.LEGACY_BANK} AS bank_delta,
  {spec.LEGACY_MEMBER} AS scout_delta, {spec.LEGACY_IDS} AS scout_ids, CAST(NULL AS BIGINT) AS from_scout_id,
  CAST(NULL AS BIGINT) AS to_scout_id FROM legacy_ledger"""

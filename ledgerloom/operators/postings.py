"""Member postings: the effect of every ledger row on individual member accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import sql_spec as spec
from ledgerloom.functions.money import MONEY

_LEG = "array<struct<scout_id:bigint,delta:decimal(18,2)>>"


def is_transfer(c: Column | None = None) -> Column:
    """True for Transfers (type already trimmed, case kept); null types are not Transfers."""
    return F.coalesce((c if c is not None else F.col("transaction_type")) == "Transfer",
                      F.lit(False))


def posting_legs() -> Column:
    """Per-row array of ``(scout_id, delta)`` legs.

    A Transfer moves ``amount`` (null as 0) from ``from_scout_id`` to ``to_scout_id``, ignoring
    ``scout_delta`` and the list. Any other row with a non-zero ``scout_delta`` credits it in full
    to every listed id, so a repeated id is credited twice. Missing endpoints are dropped later.
    """
    amount = F.coalesce(F.col("amount"), F.lit(0).cast(MONEY))
    delta = F.coalesce(F.col("scout_delta"), F.lit(0).cast(MONEY))
    transfer = F.array(
        F.struct(F.col("from_scout_id").alias("scout_id"), (-amount).cast(MONEY).alias("delta")),
        F.struct(F.col("to_scout_id").alias("scout_id"), amount.cast(MONEY).alias("delta")),
    )
    listed = F.transform(
        F.coalesce(F.col("scout_ids"), F.array().cast("array<bigint>")),
        lambda x: F.struct(x.alias("scout_id"), delta.alias("delta")))
    return (F.when(is_transfer(), transfer)
            .when(delta != 0, listed)
            .otherwise(F.array().cast(_LEG)))


def effect_legs() -> Column:
    """Per-row array of every effect of the row: its bank delta under a null id (null as 0), then
    its member postings. One expansion feeds both bank and member totals."""
    bank = F.array(F.struct(F.lit(None).cast("bigint").alias("scout_id"),
                            F.coalesce(F.col("bank_delta"), F.lit(0).cast(MONEY)).alias("delta")))
    members = F.filter(posting_legs(), lambda leg: leg["scout_id"].isNotNull())
    return F.concat(bank.cast(_LEG), members)


def expand_postings(ledger: DataFrame, keep: tuple[str, ...] = ("seq", "date")) -> DataFrame:
    """One row per posting: ``keep`` columns of the ledger row plus ``scout_id`` and ``delta``.

    Ids not on the roster are kept; a repeated listed id gives two equal rows; Transfer legs are
    emitted even for a zero or null amount. This is a narrow map-side expansion (no shuffle).
    """
    return (ledger.select(*keep, F.inline(posting_legs()))
            .where(F.col("scout_id").isNotNull()))


# What the jobs above return, stated in SQL (DuckDB) over the stored tables registered as
# views under their own names; the tests compare each job with its statement.

EXPAND_POSTINGS_SQL = spec.BOOKS + "SELECT seq, date, scout_id, delta FROM postings"

"""Joining changes to the rows of a large table that they concern, without shuffling all of its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter that is broadcast, in words of 64: never more than a million rows.
FILTER_BITS = 1 << 26


def placed(rows: DataFrame, key: str, bits: int) -> DataFrame:
    """``rows`` with the ``__word`` and ``__bit`` of their whole-number ``key`` in a filter of ``bits``."""
    slot = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(bits))
    return rows.withColumn("__word", F.shiftright(slot, 6)).withColumn("__bit", slot.bitwiseAND(63).cast("int"))


def key_filter(keys: DataFrame, key: str, bits: int) -> DataFrame:
    """A filter of ``bits`` in which every ``key`` of ``keys`` sets a bit."""
    return F.broadcast(placed(keys.select(key), key, bits).groupBy("__word").agg(F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__bits")))


def bit_is_set() -> Column:
    return F.coalesce(F.getbit("__bits", "__bit") == 1, F.lit(False))


def with_changes(rows: DataFrame, changes: DataFrame, key: str = "seq") -> DataFrame:
    """``rows`` with the other columns of ``changes``, null where there is no change for the ``key``.

    Equal to a left join, but rows that the filter tells to have no change are passed on where they are
    read. ``changes`` should be stored, since it is read twice.
    """
    marked = placed(rows, key, FILTER_BITS).join(key_filter(changes, key, FILTER_BITS), "__word", "left")
    likely = marked.where(bit_is_set()).select(*rows.columns).join(changes, key, "left")
    others = marked.where(~bit_is_set()).select(*rows.columns)
    return (likely.unionByName(others, allowMissingColumns=True)
            .select(*rows.columns, *[c for c in changes.columns if c != key]))

"""Money as exact decimal cents, and its report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import col_of

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"


def cents(c: Column | str) -> Column:
    """Round a stored amount (double or text) half-up to cents as ``decimal(18,2)``.

    Doubles are converted through their shortest decimal text, so ``1.005`` becomes ``1.01``.
    Unreadable, non-finite or out-of-range values give null.
    """
    return col_of(c).try_cast(MONEY)


def cents_or_zero(c: Column | str) -> Column:
    return F.coalesce(cents(c), F.lit(0).cast(MONEY))


def total(c: Column) -> Column:
    """Sum of money, zero over no rows, as ``decimal(28,2)``."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def money_text(c: Column | str) -> Column:
    """``-`` for negatives, then ``$``, then the absolute value with comma thousands and two
    decimals (``-$1,234.50``); a null value shows as ``$0.00``."""
    v = F.coalesce(col_of(c).cast(TOTAL), F.lit(0).cast(TOTAL))
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.lit("$"), F.format_number(F.abs(v), 2))

"""Text clean-up expressions shared by every job.

All helpers return Spark ``Column`` expressions built from built-in functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by "trimming": the ASCII white space set (space, tab, line feed, vertical tab,
# form feed, carriage return), the same set Python's str.strip removes from ASCII text.
WHITESPACE = " \t\n\x0b\x0c\r"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove surrounding white space; null stays null."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True when the text is null or only white space."""
    t = trim_ws(c)
    return t.isNull() | (t == "")


def text_or(c: Column | str, placeholder: str) -> Column:
    """Trimmed text, or ``placeholder`` when it is null or blank."""
    t = trim_ws(c)
    return F.when(t.isNull() | (t == ""), F.lit(placeholder)).otherwise(t)


def empty_if_null_trimmed(c: Column | str) -> Column:
    """Trimmed text with null turned into empty text (form fields)."""
    return F.coalesce(trim_ws(c), F.lit(""))

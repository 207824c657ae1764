"""Member-id and transaction-id parsing.

Stored member ids are text in several shapes (``7``, ``7.0``, `` 7 ``, ``1e2``, ``nan``) and member
lists are comma-joined text with blanks and junk. These expressions type them once, at ingest, with
built-in higher-order functions instead of per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import col_of, trim_ws

# A whole number with an optional sign.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A finite decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A list of digits and commas only, whose numbers fit in a bigint. "+" keeps long lists off the stack.
PLAIN_LIST = r"\A[0-9]{1,18}+(?:,[0-9]{1,18}+)*+\z"
# List items that are skipped rather than rejected.
SKIPPED_LIST_ITEMS = ("", "nan")


def number_text_to_id(t: Column) -> Column:
    """Trimmed text already known to be a finite number to a member id: whole numbers exactly,
    decimals truncated toward zero; out of the bigint range gives null."""
    return F.coalesce(t.try_cast("bigint"), t.try_cast("double").try_cast("bigint"))


def parse_member_id(c: Column | str) -> Column:
    """A stored single member id (transfer endpoint) to bigint, or null when missing or unreadable."""
    t = trim_ws(col_of(c).cast("string"))
    return F.when(t.rlike(NUMBER_TEXT), number_text_to_id(t))


def parse_member_list(c: Column | str) -> Column:
    """A stored comma-joined member list to ``array<bigint>``.

    Items are trimmed; blank and ``nan`` items are skipped; order and repeats are kept. One item
    that is not a finite number empties the whole list. Null, blank or ``nan`` text gives an empty
    list. Items are checked one by one, so a list may have any length; plain lists such as ``3,14``, which
    most are, are cast as a whole, which is faster.
    """
    s = col_of(c).cast("string")
    items = F.filter(F.transform(F.split(s, ","), lambda x: trim_ws(x)),
                     lambda x: ~x.isin(*SKIPPED_LIST_ITEMS))
    ids = F.transform(items, lambda x: F.when(x.rlike(NUMBER_TEXT), number_text_to_id(x)))
    readable = F.filter(ids, lambda x: x.isNotNull())
    empty = F.array().cast("array<bigint>")
    return (F.when(s.rlike(PLAIN_LIST), F.split(s, ",").cast("array<bigint>"))
            .when(F.size(readable) == F.size(items), readable).otherwise(empty))


def list_member_id(c: Column | str) -> Column:
    """A legacy single member id as a one-item list, or an empty list when missing or unreadable."""
    one = parse_member_id(c)
    return F.when(one.isNull(), F.array().cast("array<bigint>")).otherwise(F.array(one))


def transaction_number(c: Column | str) -> Column:
    """The counted number of a transaction id: its second hyphen-separated piece, trimmed, when that
    piece is an optional sign followed by ASCII digits (``TXN-0042`` gives 42, ``TXN-1-2`` gives 1).
    Anything else gives null."""
    piece = trim_ws(F.get(F.split(col_of(c), "-"), 1))
    return F.when(piece.rlike(INTEGER_TEXT), piece.try_cast("bigint"))


def format_transaction_id(n: Column) -> Column:
    """``TXN-`` plus the number zero-padded to at least three digits, never truncated."""
    return F.format_string("TXN-%03d", n)

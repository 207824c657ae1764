"""Column expressions: parsing, trimming, money and dates, all built from Spark built-ins."""

from ledgerloom.functions.dates import day_of, midnight, month_of, parse_ledger_date
from ledgerloom.functions.ids import (
    format_transaction_id,
    list_member_id,
    parse_member_id,
    parse_member_list,
    transaction_number,
)
from ledgerloom.functions.money import cents, cents_or_zero, money_text, total
from ledgerloom.functions.text import is_blank, text_or, trim_ws

__all__ = [
    "cents", "cents_or_zero", "day_of", "format_transaction_id", "is_blank", "list_member_id",
    "midnight", "money_text", "month_of", "parse_ledger_date", "parse_member_id",
    "parse_member_list", "text_or", "total", "transaction_number", "trim_ws",
]

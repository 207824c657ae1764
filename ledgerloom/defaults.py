"""Default job parameters: fixed days inside the books' span and small parameter sets.

Jobs never read the clock: reports, as-of balances and dormancy checks take explicit days, and
these defaults are what the table-level jobs use when the caller gives none.
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.date(2025, 6, 30)
BALANCES_DAY = dt.date(2024, 12, 31)
REPORT_START, REPORT_END = dt.date(2025, 1, 1), dt.date(2025, 3, 31)
REPORT_TYPES = ("Fee", "Deposit", "Transfer")
REPORT_MEMBERS = (0, 1, 2, 3, 7, 11)
FILTER_TYPES = ("Fee", "Deposit")
FILTER_MEMBERS = (0, 1, 5, 9)
LOOKUP_IDS = (1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 1_000_000_007)
SEARCH_PATTERN = "an"
DORMANT_AS_OF, DORMANT_DAYS = dt.date(2026, 6, 30), 30
TOP_K = 10
DOUBLE_ENTRY_DAYS = 3
STATEMENT_IDS = (1, 2, 3, 4, 5, 1_000_000_007)
FORECAST_WEEKS = 8

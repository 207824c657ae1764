"""Filtered reports over the typed ledger: date, type and member filters, sorting and summaries.

Filters are plain predicates, so Spark fuses them into one scan stage; when the ledger is stored
typed (as written by ``open_books``), the date and type predicates reach the Parquet reader.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import sql_spec as spec
from ledgerloom.functions.dates import as_day, midnight
from ledgerloom.functions.money import total
from ledgerloom.operators.ordering import Order, asc, sequence

# Length of the default report window, in days up to the as-of day.
DEFAULT_REPORT_DAYS = 90


def report_window(start: str | dt.date | None, end: str | dt.date | None,
                  as_of: str | dt.date | None) -> tuple[dt.date, dt.date]:
    """Resolve the report's day range: explicit days, else the 90 days up to ``as_of``."""
    if end is None:
        if as_of is None:
            raise ValueError("an end day or an as-of day is required")
        end = as_day(as_of)
    end = as_day(end)
    start = as_day(start) if start is not None else end - dt.timedelta(days=DEFAULT_REPORT_DAYS)
    return start, end


def in_day_range(start: str | dt.date, end: str | dt.date) -> Column:
    """``start`` midnight <= date <= ``end`` midnight: later times on the end day are out, and
    null dates never qualify."""
    return F.col("date").between(midnight(start), midnight(end))


def type_in(types: Sequence[str]) -> Column:
    """Trimmed type equals a listed type exactly; an empty list keeps every row."""
    return F.col("transaction_type").isin(*types) if types else F.lit(True)


def involves_any(members: Iterable[int]) -> Column:
    """Any chosen id is in the list or equals an endpoint, whatever the type; empty keeps all."""
    chosen = sorted({int(m) for m in members})
    if not chosen:
        return F.lit(True)
    wanted = F.array(*[F.lit(m).cast("bigint") for m in chosen])
    in_list = F.arrays_overlap(F.coalesce(F.col("scout_ids"), F.array().cast("array<bigint>")),
                               wanted)
    return (F.coalesce(in_list, F.lit(False))
            | F.col("from_scout_id").isin(*chosen)
            | F.col("to_scout_id").isin(*chosen))


def filter_dates(ledger: DataFrame, start=None, end=None, as_of=None) -> DataFrame:
    s, e = report_window(start, end, as_of)
    return ledger.where(in_day_range(s, e))


def filter_types(ledger: DataFrame, types: Sequence[str]) -> DataFrame:
    return ledger.where(type_in(types))


def filter_members(ledger: DataFrame, members: Iterable[int]) -> DataFrame:
    return ledger.where(involves_any(members))


def filter_report(ledger: DataFrame, start=None, end=None, as_of=None,
                  types: Sequence[str] = (), members: Iterable[int] = ()) -> DataFrame:
    """All three report filters at once; each qualifying row appears once."""
    s, e = report_window(start, end, as_of)
    return ledger.where(in_day_range(s, e) & type_in(types) & involves_any(members))


def report_summary(filtered: DataFrame) -> DataFrame:
    """One row: qualifying rows, net bank effect, and ``scout_delta`` summed once per row.

    The member figure is per row, not per listed member, so it does not reconcile to balances.
    """
    return filtered.agg(F.count(F.lit(1)).cast("bigint").alias("transactions"),
                        total(F.col("bank_delta")).alias("bank_net"),
                        total(F.col("scout_delta")).alias("member_net"))


SORT_COLUMNS = ("date", "amount", "transaction_type")


def sort_order(by: str = "date", descending: bool = True) -> list[Order]:
    """Sort on ``by`` in either direction, nulls last both ways, ties by ``seq`` ascending.
    Text compares by code point."""
    if by not in SORT_COLUMNS:
        raise ValueError(f"cannot sort by {by!r}; choose one of {SORT_COLUMNS}")
    return [Order(by, descending=descending), asc("seq")]


def sort_ledger(ledger: DataFrame, by: str = "date", descending: bool = True) -> DataFrame:
    """Number the rows in the chosen order (``position`` from 1) without a single-task sort."""
    return sequence(ledger, sort_order(by, descending))


def transaction_report(ledger: DataFrame, start=None, end=None, as_of=None,
                       types: Sequence[str] = (), members: Iterable[int] = ()) -> DataFrame:
    """Qualifying rows numbered newest first (ties by seq), with their own money columns."""
    rows = filter_report(ledger, start, end, as_of, types, members)
    return sequence(rows, sort_order("date", True))


# What the jobs above return, stated in SQL (DuckDB) over the stored tables registered as
# views under their own names; the tests compare each job with its statement.

FILTER_TYPES_SQL = spec.BOOKS + f"""SELECT seq, transaction_type FROM typed_ledger
WHERE transaction_type IN {spec.strs_sql(spec.defaults.FILTER_TYPES)}"""

FILTER_MEMBERS_SQL = spec.BOOKS + f"""SELECT seq FROM typed_ledger
WHERE coalesce(list_has_any(scout_ids, {spec.ints_sql(spec.defaults.FILTER_MEMBERS)}), false)
   OR from_scout_id IN {spec.in_ints_sql(spec.defaults.FILTER_MEMBERS)} OR to_scout_id IN {spec.in_ints_sql(spec.defaults.FILTER_MEMBERS)}"""

FILTER_DATES_SQL = spec.BOOKS + f"""SELECT seq, date FROM typed_ledger
WHERE date BETWEEN {spec.ts_sql(spec.defaults.AS_OF - dt.timedelta(days=90))} AND {spec.ts_sql(spec.defaults.AS_OF)}"""

REPORT_SUMMARY_SQL = spec.BOOKS + f"""SELECT count(*) AS transactions, {spec.total_sql('bank_delta')} AS bank_net,
  {spec.total_sql('scout_delta')} AS member_net FROM typed_ledger WHERE {spec.REPORT_FILTER}"""

SORT_LEDGER_SQL = spec.BOOKS + """SELECT seq, row_number() OVER (ORDER BY date DESC NULLS LAST, seq) AS position
FROM typed_ledger"""

"""Table-level jobs: each reads the stored tables under a base folder and runs one job.

Every function takes ``(spark, base)`` where ``base`` holds ``<table>.parquet`` for the tables
``ledger``, ``roster``, ``posting_rules``, ``legacy_ledger``, ``txn_requests``,
``member_requests`` and ``member_patches``, plus optional job parameters (defaults in
:mod:`ledgerloom.defaults`). These jobs only read and return lazy DataFrames; the jobs that also
store results live in :mod:`ledgerloom.plans` and :mod:`ledgerloom.streaming`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import (
    audits,
    balances,
    charges,
    double_entries,
    insight,
    intake,
    members,
    migration,
    reports,
    statements,
    timeline,
    views,
)
from pyspark.sql import functions as F

from ledgerloom.sources import (
    empty_ledger,
    empty_roster,
    read_books_table,
    read_table,
    scan_ledger,
    scan_roster,
)
from ledgerloom.sources.roster import backfill_roster as _backfill_roster

from ledgerloom.defaults import (
    AS_OF,
    BALANCES_DAY,
    DORMANT_AS_OF,
    DORMANT_DAYS,
    DOUBLE_ENTRY_DAYS,
    FILTER_MEMBERS,
    FILTER_TYPES,
    FORECAST_WEEKS,
    LOOKUP_IDS,
    REPORT_END,
    REPORT_MEMBERS,
    REPORT_START,
    REPORT_TYPES,
    SEARCH_PATTERN,
    TOP_K,
)


def ledger(spark: SparkSession, base: str) -> DataFrame:
    """The stored ledger under ``base``, typed once (dates, money, types, member ids).

    A ledger that lacks columns of the current layout is migrated first; an absent one is empty.
    """
    stored = read_books_table(spark, base, "ledger")
    return empty_ledger(spark) if stored is None else current_ledger(stored)


def current_ledger(stored: DataFrame) -> DataFrame:
    """A stored ledger of either layout, typed."""
    if {"transaction_id", "transaction_type", "bank_delta", "scout_delta", "scout_ids"} <= set(stored.columns):
        return scan_ledger(stored)
    if "seq" not in stored.columns:
        stored = stored.withColumn("seq", F.col("line_no"))
    return scan_ledger(migration.migrate_ledger(stored, "seq", keep=("seq",)))


def raw_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The stored ledger as stored, for audits of the stored text."""
    return read_table(spark, base, "ledger")


def roster(spark: SparkSession, base: str) -> DataFrame:
    """The stored member file bound by column name into the canonical member columns; columns that
    an older file lacks get their defaults, and an absent file is empty."""
    stored = read_books_table(spark, base, "roster")
    return empty_roster(spark) if stored is None else scan_roster(_backfill_roster(stored))


def rules(spark: SparkSession, base: str) -> DataFrame:
    """The posting rules: each type's label, bank and member multipliers."""
    return read_table(spark, base, "posting_rules")


def legacy(spark: SparkSession, base: str) -> DataFrame:
    """Transaction lines in the old layout (category, signed amount, one member id, flags)."""
    return read_table(spark, base, "legacy_ledger")


def txn_requests(spark: SparkSession, base: str) -> DataFrame:
    """Transaction form submissions to validate and post."""
    return read_table(spark, base, "txn_requests")


def member_requests(spark: SparkSession, base: str) -> DataFrame:
    """Add-member form submissions to validate."""
    return read_table(spark, base, "member_requests")


def member_patches(spark: SparkSession, base: str) -> DataFrame:
    """Member field edits, one row per changed field."""
    return read_table(spark, base, "member_patches")


# Reading and typing -----------------------------------------------------------------------------

def scan_ledger_job(spark, base):
    """The typed ledger: every stored row with its values parsed once."""
    return ledger(spark, base)


def scan_roster_job(spark, base):
    """The member file in canonical column order, text kept as stored."""
    return roster(spark, base)


def normalize_participants(spark, base):
    """Each row's member list and transfer endpoints as typed ids."""
    return ledger(spark, base).select("seq", "scout_ids", "from_scout_id", "to_scout_id")


def backfill_roster(spark, base):
    """Completes an old-style member file, built from the roster's id, name and patrol."""
    old = read_table(spark, base, "roster").select("scout_id", "name", "patrol")
    return _backfill_roster(old)


# Migration --------------------------------------------------------------------------------------

def classify_legacy(spark, base):
    """Each legacy line's transaction type, mapped exactly from its category."""
    return migration.classify_legacy(legacy(spark, base))


def derive_bank_delta(spark, base):
    """Each legacy line's effect on the bank, from its account flags."""
    return migration.derive_bank_delta(legacy(spark, base))


def derive_member_delta(spark, base):
    """Each legacy line's effect on its member's account."""
    return migration.derive_member_delta(legacy(spark, base))


def backfill_participants(spark, base):
    """Each legacy line's member id as a one-item list, with empty transfer endpoints."""
    return migration.backfill_participants(legacy(spark, base))


def backfill_txn_ids(spark, base):
    """Ids TXN-001, TXN-002, ... for legacy lines in file order, without gaps."""
    return migration.backfill_txn_ids(legacy(spark, base))


# Balances ---------------------------------------------------------------------------------------

def expand_postings(spark, base):
    """Every ledger row's effects on individual member accounts, one row per posting."""
    from ledgerloom.operators.postings import expand_postings as expand
    return expand(ledger(spark, base))


def member_balances(spark, base):
    """Every member's true balance, replayed from the whole ledger."""
    return balances.member_balances(ledger(spark, base), roster(spark, base))


def bank_balance(spark, base):
    """The bank balance: all bank deltas of the ledger."""
    return balances.bank_balance(ledger(spark, base))


def member_totals(spark, base):
    """What the organisation owes members in credit, and what members in debt owe it."""
    return balances.member_totals(ledger(spark, base), roster(spark, base))


def fund_balance(spark, base):
    """The organisation's own money: the bank minus everything held for members."""
    return balances.fund_balance(ledger(spark, base), roster(spark, base))


def financial_position(spark, base):
    """The dashboard headline: bank, fund, gross assets, member totals, member count."""
    return balances.financial_position(ledger(spark, base), roster(spark, base))


def balances_as_of(spark, base, day=BALANCES_DAY):
    """Every member's balance and the bank balance at the end of ``day``."""
    return balances.balances_as_of(ledger(spark, base), roster(spark, base), day)


def patrol_balances(spark, base):
    """Members, money held and debt per patrol."""
    return balances.patrol_balances(ledger(spark, base), roster(spark, base))


def members_in_debt(spark, base):
    """Members with a negative balance, most indebted first, with contact details."""
    return balances.members_in_debt(ledger(spark, base), roster(spark, base))


def top_member_balances(spark, base, k: int = TOP_K):
    """The ``k`` members holding the most money."""
    return balances.top_member_balances(ledger(spark, base), roster(spark, base), k)


def unpaid_charges(spark, base, day=BALANCES_DAY):
    """What members in debt owe at the end of ``day``, charge by charge."""
    return charges.unpaid_charges(ledger(spark, base), roster(spark, base), day)


# Statements -------------------------------------------------------------------------------------

def member_statements(spark, base):
    """Every member's statement lines at once, newest first."""
    out = statements.member_statements(ledger(spark, base), roster(spark, base))
    return out.select("scout_id", "seq", "position", "transaction_id", "date")


def member_running_balances(spark, base):
    """Each member's balance after every row that touches the account."""
    return statements.member_running_balances(ledger(spark, base), roster(spark, base))


def first_overdrawn_date(spark, base):
    """For each member ever overdrawn, the row after which it first went below zero."""
    return statements.first_overdrawn_date(ledger(spark, base), roster(spark, base))


def member_activity_summary(spark, base):
    """Per member: statement lines, money in and out, balance, last activity."""
    return statements.member_activity_summary(ledger(spark, base), roster(spark, base))


def dormant_members(spark, base, as_of=DORMANT_AS_OF, days: int = DORMANT_DAYS):
    """Members without statement activity in the ``days`` up to ``as_of``."""
    return statements.dormant_members(ledger(spark, base), roster(spark, base), as_of, days)


def report_reconciliation(spark, base):
    """Per member, how far statement totals differ from the true balance."""
    return statements.report_reconciliation(ledger(spark, base), roster(spark, base))


def member_period_change(spark, base, start=REPORT_START, end=REPORT_END):
    """Per member: opening balance, money in, money out, closing balance for a range."""
    return statements.member_period_change(ledger(spark, base), roster(spark, base), start, end)


# Reports ----------------------------------------------------------------------------------------

def filter_types(spark, base, types: Sequence[str] = FILTER_TYPES):
    """Ledger rows whose type is in ``types``."""
    return reports.filter_types(ledger(spark, base), types).select("seq", "transaction_type")


def filter_members(spark, base, ids: Sequence[int] = FILTER_MEMBERS):
    """Ledger rows involving any of ``ids``, listed or as a transfer endpoint."""
    return reports.filter_members(ledger(spark, base), ids).select("seq")


def filter_dates(spark, base, start=None, end=None, as_of=AS_OF):
    """Ledger rows dated within a day range (the 90 days up to ``as_of`` by default)."""
    return reports.filter_dates(ledger(spark, base), start, end, as_of).select("seq", "date")


def report_summary(spark, base, start=REPORT_START, end=REPORT_END,
                   types: Sequence[str] = REPORT_TYPES, ids: Sequence[int] = REPORT_MEMBERS):
    """Count, bank and member effect of the rows a report filter keeps."""
    rows = reports.filter_report(ledger(spark, base), start, end, None, types, ids)
    return reports.report_summary(rows)


def sort_ledger(spark, base, by: str = "date", descending: bool = True):
    """The ledger numbered in the chosen order, ties by ``seq``."""
    keys = ledger(spark, base).select(*dict.fromkeys(("seq", by)))
    return reports.sort_ledger(keys, by, descending).select("seq", "position")


def transaction_report(spark, base, start=REPORT_START, end=REPORT_END,
                       types: Sequence[str] = REPORT_TYPES, ids: Sequence[int] = REPORT_MEMBERS):
    """Rows kept by the report filters, numbered newest first."""
    out = reports.transaction_report(ledger(spark, base), start, end, None, types, ids)
    return out.select("position", "seq", "transaction_id", "date", "transaction_type", "amount",
                      "bank_delta", "scout_delta")


def report_listing(spark, base, start=None, end=None, as_of=AS_OF, types: Sequence[str] = (),
                   ids: Sequence[int] = (), by: str = "date", descending: bool = True):
    """A filtered report in the chosen order (date, amount or transaction_type), with members' names."""
    rows = reports.filter_report(ledger(spark, base), start, end, as_of, types, ids)
    return views.report_listing(rows, roster(spark, base), by, descending)


def member_count(spark, base, pattern: str = SEARCH_PATTERN):
    """How many members match a name-or-patrol search."""
    return members.member_count(roster(spark, base), pattern)


def search_members(spark, base, pattern: str = SEARCH_PATTERN):
    """Members whose name or patrol matches a case-blind regular expression."""
    return members.search_members(roster(spark, base), pattern)


def lookup_members(spark, base, ids: Sequence[int] = LOOKUP_IDS):
    """Member records for a set of ids."""
    return members.lookup_members(roster(spark, base), ids)


# Time series and breakdowns ---------------------------------------------------------------------

def running_bank_balance(spark, base):
    """The bank balance after every row in date order: the timeline's data."""
    return timeline.running_bank_balance(ledger(spark, base))


def daily_bank_balance(spark, base):
    """Each day's net bank movement and closing balance."""
    return timeline.daily_bank_balance(ledger(spark, base))


def monthly_type_totals(spark, base):
    """Row count, amounts and effects per month and type."""
    return timeline.monthly_type_totals(ledger(spark, base))


def type_breakdown(spark, base):
    """Absolute amounts per type and their shares: the type chart's data."""
    return timeline.type_breakdown(ledger(spark, base))


def transfer_flows(spark, base):
    """Money moved between each ordered pair of members by transfers."""
    return timeline.transfer_flows(ledger(spark, base))


def patrol_monthly_fees(spark, base):
    """Fees charged to members per patrol and month."""
    return timeline.patrol_monthly_fees(ledger(spark, base), roster(spark, base))


def approx_active_members_by_month(spark, base):
    """Estimated distinct members posted to per month (HyperLogLog++)."""
    return timeline.approx_active_members_by_month(ledger(spark, base), roster(spark, base))


def approx_amount_quantiles(spark, base):
    """Sketched median and 90th percentile of amounts per type."""
    return timeline.approx_amount_quantiles(ledger(spark, base))


# Audits -----------------------------------------------------------------------------------------

def entries_once(spark, base):
    """The typed ledger without later copies of repeated rows."""
    raw = raw_ledger(spark, base)
    return scan_ledger(raw.join(audits.repeated_entries(raw).select("seq"), "seq", "left_anti"))


def likely_double_entries(spark, base, days: int = DOUBLE_ENTRY_DAYS):
    """Transactions probably entered twice, though id, text or day differ."""
    return double_entries.likely_double_entries(entries_once(spark, base), days)


def dropped_postings(spark, base):
    """Postings to ids not on the roster, which vanish from balances."""
    return audits.dropped_postings(ledger(spark, base), roster(spark, base))


def duplicate_transaction_ids(spark, base):
    """Transaction ids held by more than one row."""
    return audits.duplicate_transaction_ids(raw_ledger(spark, base))


def repeated_entries(spark, base):
    """Rows repeating an earlier row in every stored column but ``seq``."""
    return audits.repeated_entries(raw_ledger(spark, base))


def rule_mismatches(spark, base):
    """Rows whose stored effects differ from what the posting rules give."""
    return audits.rule_mismatches(ledger(spark, base), rules(spark, base))


def ledger_quality_report(spark, base):
    """Counts of the ledger's data problems that change or hide results."""
    return audits.ledger_quality_report(raw_ledger(spark, base), ledger(spark, base),
                                        roster(spark, base))


# Submissions ------------------------------------------------------------------------------------

def validate_transactions(spark, base):
    """Each distinct submission's first reject reason, or null when accepted."""
    out = intake.validate_transactions(txn_requests(spark, base), roster(spark, base))
    return out.select("request_seq", "reject_reason")


def apply_posting_rules(spark, base):
    """Ledger-ready values of each distinct submission, without validation."""
    prepared = intake.prepared_fields(intake.distinct_requests(txn_requests(spark, base)))
    out = intake.apply_posting_rules(prepared, rules(spark, base))
    return out.select("request_seq", "transaction_type", "description", "amount", "bank_delta",
                      "scout_delta", "scout_ids", "from_scout_id", "to_scout_id")


def assign_txn_ids(spark, base):
    """The next free transaction number and id."""
    return intake.next_transaction_number(ledger(spark, base))


def append_transactions(spark, base):
    """Every submission row numbered after the ledger, without validation."""
    prepared = intake.apply_posting_rules(intake.prepared_fields(txn_requests(spark, base)),
                                          rules(spark, base))
    return intake.append_transactions(ledger(spark, base), prepared).drop("description")


def request_reject_summary(spark, base):
    """Submissions and amounts per outcome."""
    v = intake.validate_transactions(txn_requests(spark, base), roster(spark, base))
    return intake.request_reject_summary(v)


def validate_members(spark, base):
    """Each add-member submission cleaned, with its first reject reason."""
    return intake.validate_members(member_requests(spark, base)).select(
        "request_seq", "name", "age", "parent_names", "patrol", "email", "reject_reason")


def add_members(spark, base):
    """Roster rows of accepted add-member submissions, numbered after the roster."""
    reg = intake.register_members(member_requests(spark, base), roster(spark, base))
    return intake.new_roster_rows(reg)


def update_members(spark, base):
    """For every field edit, whether it applies and why not otherwise."""
    out = intake.patch_outcomes(member_patches(spark, base), roster(spark, base))
    return out.select("request_seq", "scout_id", "field", "outcome")


# Views ------------------------------------------------------------------------------------------

def ledger_view(spark, base):
    """Report-ready ledger text for every row."""
    return views.ledger_view(ledger(spark, base), rules(spark, base))


def roster_view(spark, base):
    """Report-ready member card text."""
    return views.roster_view(roster(spark, base), ledger(spark, base))


def participant_names(spark, base):
    """Names of the members each row involves, for reports."""
    return views.participant_names(ledger(spark, base), roster(spark, base))


def stale_stored_balances(spark, base):
    """Members whose stored balance differs from the replayed one."""
    return balances.stale_stored_balances(ledger(spark, base), roster(spark, base))


def roster_quality_report(spark, base):
    """Counts of member-file problems."""
    return audits.roster_quality_report(roster(spark, base), ledger(spark, base))


def member_month_end_balances(spark, base):
    """Each member's balance at the end of every month with postings."""
    return statements.member_month_end_balances(ledger(spark, base), roster(spark, base))


# Learned and statistical views ------------------------------------------------------------------

def suggest_transaction_type(spark, base):
    """A learned type suggestion for rows whose type is unknown or missing."""
    return insight.suggest_transaction_type(ledger(spark, base))


def flag_unusual_transactions(spark, base):
    """Rows a treasurer should review, with the reasons."""
    return insight.flag_unusual_transactions(ledger(spark, base), roster(spark, base))


def forecast_bank_balance(spark, base, weeks: int = FORECAST_WEEKS):
    """The bank's closing balance forecast for the next ``weeks`` weeks."""
    return insight.forecast_bank_balance(ledger(spark, base), weeks)



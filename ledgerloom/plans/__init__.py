"""End-to-end jobs that store books, registrations, edits, migrations and exports."""

from ledgerloom.plans.books import (
    add_members,
    append_transactions,
    edit_members,
    export_member_statements,
    export_report,
    export_statements,
    migrate_legacy_ledger,
    open_books,
    open_csv_books,
    register_members,
    register_transactions,
    transaction_report,
    update_balances,
    write_tables,
)
from ledgerloom.plans.monthly import update_monthly_books
from ledgerloom.plans.upkeep import close_books, merge_duplicate_members, repair_ledger

__all__ = [
    "add_members", "append_transactions", "edit_members", "export_member_statements",
    "export_report", "export_statements", "migrate_legacy_ledger", "open_books", "open_csv_books",
    "close_books", "merge_duplicate_members", "repair_ledger", "register_members", "register_transactions", "transaction_report", "update_balances",
    "update_monthly_books", "write_tables",
]

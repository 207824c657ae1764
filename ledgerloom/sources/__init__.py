"""Readers and writers: Parquet tables, CSV member files and ledgers."""

from ledgerloom.sources.csv_io import (
    ledger_as_text,
    local_path,
    path_exists,
    read_books_table,
    read_table,
    read_text_csv,
    spread,
    write_csv,
    write_once,
)
from ledgerloom.sources.ledger import empty_ledger, read_ledger_csv, scan_ledger
from ledgerloom.sources.roster import (
    backfill_roster,
    distinct_members,
    empty_roster,
    read_roster_csv,
    scan_roster,
)

__all__ = [
    "backfill_roster", "distinct_members", "empty_ledger", "empty_roster", "ledger_as_text", "local_path",
    "path_exists", "read_books_table", "read_ledger_csv", "read_roster_csv", "read_table", "read_text_csv",
    "scan_ledger", "scan_roster", "spread", "write_csv", "write_once",
]

"""Canonical schemas and the fixed business vocabularies of the books."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven transaction types, in their display order.
TRANSACTION_TYPES = (
    "EventIncome", "CampoutExpense", "EventExpense", "Fee", "Deposit", "Transfer", "Other",
)

# The patrols a member may belong to.
PATROLS = ("Eagle", "Wolf", "Bear", "Tiger", "Lion", "Unassigned")

# Posting rules: type -> (display label, bank multiplier, member multiplier, needs members).
DEFAULT_POSTING_RULES = (
    ("EventIncome", "Event Income", 1, 0, False),
    ("CampoutExpense", "Campout Expense", -1, 0, False),
    ("EventExpense", "Event Expense", -1, 0, False),
    ("Fee", "Fee", 0, -1, True),
    ("Deposit", "Deposit", 1, 1, True),
    ("Transfer", "Transfer", 0, 0, False),
    ("Other", "Other", 0, 0, False),
)

# Legacy category -> transaction type. Any other category, null included, is an EventExpense.
LEGACY_CATEGORY_TYPES = {
    "Scout Account Deposit": "Deposit",
    "Dues": "Fee",
    "Camping": "CampoutExpense",
    "Equipment": "EventExpense",
    "Fundraising": "EventIncome",
    "Activities": "EventExpense",
    "Donations": "EventIncome",
    "Other": "EventIncome",
}
LEGACY_DEFAULT_TYPE = "EventExpense"
# Type given to every line of a legacy file that has no category column at all.
LEGACY_NO_CATEGORY_TYPE = "EventIncome"

# Age bounds accepted for a member; 0 means unknown.
MIN_AGE, MAX_AGE = 0, 25

# Member fields an edit may change.
EDITABLE_FIELDS = ("name", "age", "parent_names", "patrol", "email")

ROSTER_COLUMNS = ("scout_id", "name", "age", "parent_names", "patrol", "email", "balance")
ROSTER_SCHEMA = T.StructType([
    T.StructField("scout_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("parent_names", T.StringType()),
    T.StructField("patrol", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("balance", T.DecimalType(28, 2)),
])

LEGACY_COLUMNS = ("category", "scout_id", "type", "account_type", "affects_troop")

LEDGER_CORE_COLUMNS = (
    "seq", "transaction_id", "date", "description", "transaction_type", "amount", "bank_delta",
    "scout_delta", "scout_ids", "from_scout_id", "to_scout_id",
)
LEDGER_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("description", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("bank_delta", T.DecimalType(18, 2)),
    T.StructField("scout_delta", T.DecimalType(18, 2)),
    T.StructField("scout_ids", T.ArrayType(T.LongType())),
    T.StructField("from_scout_id", T.LongType()),
    T.StructField("to_scout_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("scout_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("affects_troop", T.StringType()),
])

# The raw ledger as a lenient CSV loader hands it over: text, with money as numbers.
RAW_LEDGER_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("scout_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("affects_troop", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("bank_delta", T.DoubleType()),
    T.StructField("scout_delta", T.DoubleType()),
    T.StructField("scout_ids", T.StringType()),
    T.StructField("from_scout_id", T.StringType()),
    T.StructField("to_scout_id", T.StringType()),
])

"""Building blocks of the SQL statements (DuckDB dialect) that state what the jobs compute.

Each job module ends with ``*_SQL`` constants: complete queries over the stored tables registered
as views under their own names (``ledger``, ``roster``, ``posting_rules``, ...), written for
clarity rather than speed, which the tests compare with the Spark jobs. The shared pieces they are
composed from live here: the typed ledger, postings, balances, statement rows, submissions, and
helpers that render parameters and value rules in SQL.
"""

from __future__ import annotations

import datetime as dt

from ledgerloom import defaults

# White space removed by trimming: space, tab, line feed, vertical tab, form feed, carriage return.
WS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def trim_sql(x: str) -> str:
    return f"trim({x}, {WS})"


def number_to_id_sql(t: str) -> str:
    """Trimmed text to a member id (whole numbers exactly, decimals truncated toward zero)."""
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) "
            f"WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS BIGINT) END")


def member_id_sql(x: str) -> str:
    t = trim_sql(f"CAST({x} AS VARCHAR)")
    return f"CASE WHEN {t} IS NULL OR {t} IN ('', 'nan', 'None') THEN NULL ELSE {number_to_id_sql(t)} END"


def member_list_sql(x: str) -> str:
    t = trim_sql(f"CAST({x} AS VARCHAR)")
    items = f"list_filter(list_transform(string_split({t}, ','), lambda i: {trim_sql('i')}), lambda i: i NOT IN ('', 'nan'))"
    parsed = f"list_transform({items}, lambda i: {number_to_id_sql('i')})"
    return (f"CASE WHEN {t} IS NULL OR {t} = '' OR {t} = 'nan' THEN CAST([] AS BIGINT[]) "
            f"WHEN len(list_filter({parsed}, lambda v: v IS NULL)) > 0 THEN CAST([] AS BIGINT[]) "
            f"ELSE CAST({parsed} AS BIGINT[]) END")


def date_sql(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({x}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END")


def money_sql(x: str) -> str:
    return f"TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(18,2))"


# The stored ledger typed once: dates, money, trimmed types and member ids parsed.
TYPED_LEDGER = f"""
typed_ledger AS (
  SELECT seq, transaction_id,
         {date_sql('date')} AS date,
         description,
         {trim_sql('transaction_type')} AS transaction_type,
         {money_sql('amount')} AS amount,
         {money_sql('bank_delta')} AS bank_delta,
         {money_sql('scout_delta')} AS scout_delta,
         {member_list_sql('scout_ids')} AS scout_ids,
         {member_id_sql('from_scout_id')} AS from_scout_id,
         {member_id_sql('to_scout_id')} AS to_scout_id,
         category, scout_id, type, account_type, affects_troop
  FROM ledger
)"""

# One row per posting: Transfer legs, or scout_delta once per listed id when non-zero.
POSTINGS = """
postings AS (
  SELECT seq, transaction_id, date, from_scout_id AS scout_id,
         CAST(-coalesce(amount, 0) AS DECIMAL(18,2)) AS delta
  FROM typed_ledger WHERE transaction_type = 'Transfer' AND from_scout_id IS NOT NULL
  UNION ALL
  SELECT seq, transaction_id, date, to_scout_id, CAST(coalesce(amount, 0) AS DECIMAL(18,2))
  FROM typed_ledger WHERE transaction_type = 'Transfer' AND to_scout_id IS NOT NULL
  UNION ALL
  SELECT seq, transaction_id, date, unnest(scout_ids) AS scout_id, scout_delta
  FROM typed_ledger
  WHERE transaction_type IS DISTINCT FROM 'Transfer' AND coalesce(scout_delta, 0) <> 0
)"""

MEMBERS = """
members AS (SELECT DISTINCT scout_id FROM roster)"""

ROSTER_ONE = """
roster_one AS (SELECT * FROM roster QUALIFY row_number() OVER (PARTITION BY scout_id) = 1)"""

BALANCES = """
balances AS (
  SELECT m.scout_id, CAST(coalesce(sum(p.delta), 0) AS DECIMAL(28,2)) AS balance
  FROM members m LEFT JOIN postings p ON p.scout_id = m.scout_id
  GROUP BY m.scout_id
)"""

BANK = """
bank AS (SELECT CAST(coalesce(sum(bank_delta), 0) AS DECIMAL(28,2)) AS bank FROM typed_ledger)"""


def with_(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


LEDGER_BASE = with_(TYPED_LEDGER, POSTINGS, MEMBERS, ROSTER_ONE, BALANCES, BANK)


# Helpers for literal parameters ----------------------------------------------------------------

def ints_sql(values) -> str:
    return "[" + ", ".join(str(int(v)) for v in sorted(set(values))) + "]"


def in_ints_sql(values) -> str:
    return "(" + ", ".join(str(int(v)) for v in sorted(set(values))) + ")"


def strs_sql(values) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


def ts_sql(day) -> str:
    return f"TIMESTAMP '{day.isoformat()} 00:00:00'"


def money_text_sql(x: str) -> str:
    v = f"CAST(coalesce({x}, 0) AS DECIMAL(28,2))"
    return f"(CASE WHEN {v} < 0 THEN '-' ELSE '' END || '$' || format('{{:,.2f}}', abs({v})))"


def txn_number_sql(x: str) -> str:
    piece = trim_sql(f"split_part({x}, '-', 2)")
    return f"(CASE WHEN regexp_full_match({piece}, '[+-]?[0-9]+') THEN TRY_CAST({piece} AS BIGINT) END)"


def total_sql(x: str) -> str:
    return f"CAST(coalesce(sum({x}), 0) AS DECIMAL(28,2))"


TYPES = "('EventIncome', 'CampoutExpense', 'EventExpense', 'Fee', 'Deposit', 'Transfer', 'Other')"
PATROLS = "('Eagle', 'Wolf', 'Bear', 'Tiger', 'Lion', 'Unassigned')"
IS_TRANSFER = "coalesce(transaction_type = 'Transfer', false)"

# Statement rows: one per roster member and ledger row on that member's statement.
STATEMENT_ROWS = f"""
stmt AS (
  SELECT s.* FROM (
    SELECT seq, transaction_id, date, description, transaction_type, amount, scout_delta,
           unnest(list_distinct(CASE WHEN {IS_TRANSFER}
                   THEN list_filter([from_scout_id, to_scout_id], lambda x: x IS NOT NULL)
                   ELSE coalesce(scout_ids, CAST([] AS BIGINT[])) END)) AS scout_id
    FROM typed_ledger) s
  WHERE s.scout_id IN (SELECT scout_id FROM members)
)"""

# Postings to roster members, summed per member and ledger row, with running balances.
RUNNING = """
per_row AS (
  SELECT scout_id, seq, date, CAST(sum(delta) AS DECIMAL(18,2)) AS delta FROM postings
  WHERE scout_id IN (SELECT scout_id FROM members) GROUP BY scout_id, seq, date
),
running AS (
  SELECT scout_id, seq, date, delta,
         CAST(sum(delta) OVER (PARTITION BY scout_id ORDER BY date ASC NULLS LAST, seq
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running
  FROM per_row
)"""

BOOKS = with_(TYPED_LEDGER, POSTINGS, MEMBERS, ROSTER_ONE, BALANCES, BANK, STATEMENT_ROWS, RUNNING)

# Transaction submissions: one per request, type trimmed, amount in cents, unknown members.
REQUESTS = f"""
reqs AS (
  SELECT request_seq, date, description, {trim_sql('transaction_type')} AS transaction_type,
         {money_sql('amount')} AS amount, scout_ids, from_scout_id, to_scout_id
  FROM (SELECT *, row_number() OVER (PARTITION BY request_seq) AS rn FROM txn_requests) WHERE rn = 1
),
unknown_reqs AS (
  SELECT DISTINCT request_seq FROM (
    SELECT request_seq, unnest(CASE WHEN {IS_TRANSFER} THEN [from_scout_id, to_scout_id]
                                    ELSE coalesce(scout_ids, CAST([] AS BIGINT[])) END) AS id
    FROM reqs) x
  WHERE id IS NULL OR id NOT IN (SELECT scout_id FROM members)
),
validated AS (
  SELECT *, CASE
    WHEN {IS_TRANSFER} AND (SELECT count(*) FROM members) < 2 THEN 'transfer_needs_two_members'
    WHEN {IS_TRANSFER} AND from_scout_id IS NOT NULL AND from_scout_id = to_scout_id
      THEN 'same_endpoints'
    WHEN transaction_type IN ('Deposit', 'Fee') AND (scout_ids IS NULL OR len(scout_ids) = 0)
      THEN 'members_required'
    WHEN amount IS NULL OR amount < 0.01 THEN 'bad_amount'
    WHEN transaction_type IS NULL OR transaction_type NOT IN {TYPES} THEN 'unknown_type'
    WHEN date IS NULL THEN 'missing_date'
    WHEN request_seq IN (SELECT request_seq FROM unknown_reqs) THEN 'unknown_member'
  END AS reject_reason
  FROM reqs
),
prepared AS (
  SELECT v.request_seq, v.date, v.transaction_type, v.reject_reason,
         CASE WHEN {trim_sql('v.description')} IS NULL OR {trim_sql('v.description')} = '' THEN 'N/A'
              ELSE {trim_sql('v.description')} END AS description,
         v.amount,
         CAST(v.amount * r.bank_multiplier AS DECIMAL(18,2)) AS bank_delta,
         CAST(v.amount * r.member_multiplier AS DECIMAL(18,2)) AS scout_delta,
         CASE WHEN coalesce(v.transaction_type = 'Transfer', false) THEN CAST([] AS BIGINT[])
              ELSE coalesce(v.scout_ids, CAST([] AS BIGINT[])) END AS scout_ids,
         CASE WHEN coalesce(v.transaction_type = 'Transfer', false) THEN v.from_scout_id END AS from_scout_id,
         CASE WHEN coalesce(v.transaction_type = 'Transfer', false) THEN v.to_scout_id END AS to_scout_id
  FROM validated v LEFT JOIN posting_rules r ON r.transaction_type = v.transaction_type
),
next_number AS (
  SELECT coalesce(max({txn_number_sql('transaction_id')}), 0) + 1 AS n,
         coalesce(max(seq), 0) AS last_seq
  FROM ledger
)"""

INTAKE = with_(TYPED_LEDGER, MEMBERS, ROSTER_ONE, REQUESTS)

MEMBER_REQUESTS = f"""
mreqs AS (
  SELECT request_seq, coalesce({trim_sql('name')}, '') AS name, age,
         coalesce({trim_sql('parent_names')}, '') AS parent_names, patrol,
         coalesce({trim_sql('email')}, '') AS email
  FROM member_requests
),
mvalidated AS (
  SELECT *, CASE WHEN name = '' THEN 'blank_name'
                 WHEN age IS NULL OR age < 0 OR age > 25 THEN 'bad_age'
                 WHEN patrol IS NULL OR patrol NOT IN {PATROLS} THEN 'unknown_patrol' END AS reject_reason
  FROM mreqs
),
registered AS (
  SELECT request_seq,
         CASE WHEN reject_reason IS NULL THEN
           (SELECT coalesce(max(scout_id), 0) FROM roster)
           + row_number() OVER (PARTITION BY reject_reason IS NULL ORDER BY request_seq) END AS scout_id,
         reject_reason, name, age, patrol, parent_names, email
  FROM mvalidated
)"""

PATCHES = f"""
patches AS (SELECT DISTINCT request_seq, scout_id, field, value FROM member_patches),
pre AS (
  SELECT *, CASE
    WHEN scout_id NOT IN (SELECT scout_id FROM members) THEN 'unknown_member'
    WHEN field NOT IN ('name', 'age', 'parent_names', 'patrol', 'email') THEN 'ignored_field'
    WHEN field = 'age' AND value IS NOT NULL AND NOT coalesce(
         regexp_full_match({trim_sql('value')}, '[+-]?[0-9]+')
         AND TRY_CAST({trim_sql('value')} AS INTEGER) IS NOT NULL, false) THEN 'bad_value'
  END AS pre
  FROM patches
),
latest AS (SELECT scout_id, field, max(request_seq) AS latest FROM pre WHERE pre IS NULL
           GROUP BY scout_id, field),
outcomes AS (
  SELECT p.request_seq, p.scout_id, p.field, p.value,
         coalesce(p.pre, CASE WHEN p.request_seq < l.latest THEN 'superseded' ELSE 'applied' END)
           AS outcome
  FROM pre p LEFT JOIN latest l ON l.scout_id = p.scout_id AND l.field = p.field
)"""


# The default report: 90 days up to the as-of day.
REPORT_DAYS = f"{ts_sql(defaults.AS_OF - dt.timedelta(days=90))} AND {ts_sql(defaults.AS_OF)}"

# Per-query statements ---------------------------------------------------------------------------
# Parameters are the table-level jobs' defaults.

REPORT_FILTER = (
    f"date BETWEEN {ts_sql(defaults.REPORT_START)} AND {ts_sql(defaults.REPORT_END)} "
    f"AND transaction_type IN {strs_sql(defaults.REPORT_TYPES)} "
    f"AND (coalesce(list_has_any(scout_ids, {ints_sql(defaults.REPORT_MEMBERS)}), false) "
    f"OR from_scout_id IN {in_ints_sql(defaults.REPORT_MEMBERS)} OR to_scout_id IN {in_ints_sql(defaults.REPORT_MEMBERS)})")

BANK_ROW = "SELECT CAST(NULL AS BIGINT) AS scout_id, bank AS balance FROM bank"


CATEGORY_TYPE = """CASE category WHEN 'Scout Account Deposit' THEN 'Deposit' WHEN 'Dues' THEN 'Fee'
  WHEN 'Camping' THEN 'CampoutExpense' WHEN 'Equipment' THEN 'EventExpense'
  WHEN 'Activities' THEN 'EventExpense' WHEN 'Fundraising' THEN 'EventIncome'
  WHEN 'Donations' THEN 'EventIncome' WHEN 'Other' THEN 'EventIncome' ELSE 'EventExpense' END"""
LEGACY_AMOUNT = f"coalesce({money_sql('amount')}, CAST(0 AS DECIMAL(18,2)))"
LEGACY_BANK = (f"CASE WHEN coalesce(account_type = 'troop', false) OR coalesce(lower(affects_troop) "
                f"IN ('true', '1'), false) THEN {LEGACY_AMOUNT} ELSE CAST(0 AS DECIMAL(18,2)) END")
LEGACY_MEMBER = (f"CASE WHEN coalesce(account_type = 'scout', false) THEN {LEGACY_AMOUNT} "
                  f"ELSE CAST(0 AS DECIMAL(18,2)) END")
LEGACY_IDS = (f"CASE WHEN {member_id_sql('scout_id')} IS NULL THEN CAST([] AS BIGINT[]) "
               f"ELSE [{member_id_sql('scout_id')}] END")


AS_OF_END = ts_sql(defaults.BALANCES_DAY + dt.timedelta(days=1))


DORMANT_END = ts_sql(defaults.DORMANT_AS_OF + dt.timedelta(days=1))
DORMANT_START = ts_sql(defaults.DORMANT_AS_OF - dt.timedelta(days=defaults.DORMANT_DAYS))


PERIOD_LO = ts_sql(defaults.REPORT_START)
PERIOD_HI = ts_sql(defaults.REPORT_END + dt.timedelta(days=1))


RAW_CONTENT = ("transaction_id, date, description, category, amount, scout_id, type, account_type, "
                "affects_troop, transaction_type, bank_delta, scout_delta, scout_ids, from_scout_id, "
                "to_scout_id")


DAILY = f"""
, days AS (SELECT CAST(date AS DATE) AS day, {total_sql('bank_delta')} AS net FROM typed_ledger
           WHERE date IS NOT NULL GROUP BY 1)
SELECT day, net, CAST(sum(net) OVER (ORDER BY day) AS DECIMAL(28,2)) AS closing FROM days"""


WORDS = f"list_filter(regexp_split_to_array({trim_sql('r.name')}, '\\s+'), lambda w: w <> '')"


SEARCH = (f"(coalesce(regexp_matches(name, '{defaults.SEARCH_PATTERN}', 'i'), false) "
           f"OR coalesce(regexp_matches(patrol, '{defaults.SEARCH_PATTERN}', 'i'), false))")


STATEMENT_FILES = """
, files AS (SELECT s.*, row_number() OVER (PARTITION BY s.scout_id ORDER BY s.date DESC NULLS LAST, s.seq)
              AS position, 'ledger_' || replace(coalesce(r.name, ''), ' ', '_') || '.csv' AS file_name
            FROM stmt s JOIN roster_one r USING (scout_id))"""


MEMBER_INTAKE = with_(MEMBERS, MEMBER_REQUESTS)

EDITS = with_(MEMBERS, ROSTER_ONE, PATCHES)


def edited(field: str, cast: str | None = None) -> str:
    value = f"a_{field}.value" if cast is None else f"TRY_CAST({trim_sql(f'a_{field}.value')} AS {cast})"
    return f"CASE WHEN a_{field}.scout_id IS NOT NULL THEN {value} ELSE r.{field} END AS {field}"

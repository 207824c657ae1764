"""Jobs under other parameters than their defaults, against SQL over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import assert_same, duckdb_on
from ledgerloom import jobs, sql_spec


@pytest.fixture(scope="module")
def books(data_dir):
    folder = f"{data_dir}/odd"
    return folder, duckdb_on(folder)


@pytest.mark.parametrize("by,descending", [("amount", False), ("amount", True),
                                           ("transaction_type", True),
                                           ("transaction_type", False), ("date", False)])
def test_sort_orders(spark, books, by, descending):
    folder, con = books
    direction = "DESC" if descending else "ASC"
    sql = sql_spec.BOOKS + f"""SELECT seq, row_number() OVER (ORDER BY {by} {direction} NULLS LAST,
      seq) AS position FROM typed_ledger"""
    assert_same(jobs.sort_ledger(spark, folder, by=by, descending=descending), con, sql)


@pytest.mark.parametrize("start,end,types,ids", [
    (dt.date(2020, 1, 1), dt.date(2026, 12, 31), (), ()),
    (dt.date(2024, 1, 1), dt.date(2024, 1, 31), ("Transfer",), (1,)),
    (dt.date(2023, 6, 1), dt.date(2023, 6, 1), ("Fee", "Deposit"), (99999999, 0)),
    (dt.date(2022, 2, 1), dt.date(2022, 3, 1), (), (1, 2, 3, 4, 5)),
])
def test_report_filters(spark, books, start, end, types, ids):
    folder, con = books
    conds = [f"date BETWEEN {sql_spec.ts_sql(start)} AND {sql_spec.ts_sql(end)}"]
    if types:
        conds.append(f"transaction_type IN {sql_spec.strs_sql(types)}")
    if ids:
        conds.append(f"(coalesce(list_has_any(scout_ids, {sql_spec.ints_sql(ids)}), false) "
                     f"OR from_scout_id IN {sql_spec.in_ints_sql(ids)} "
                     f"OR to_scout_id IN {sql_spec.in_ints_sql(ids)})")
    where = " AND ".join(conds)
    summary = sql_spec.BOOKS + f"""SELECT count(*) AS transactions,
      {sql_spec.total_sql('bank_delta')} AS bank_net, {sql_spec.total_sql('scout_delta')} AS member_net
      FROM typed_ledger WHERE {where}"""
    assert_same(jobs.report_summary(spark, folder, start=start, end=end, types=types, ids=ids),
                con, summary)
    rows = sql_spec.BOOKS + f"""SELECT row_number() OVER (ORDER BY date DESC, seq) AS position, seq,
      transaction_id, date, transaction_type, amount, bank_delta, scout_delta FROM typed_ledger
      WHERE {where}"""
    assert_same(jobs.transaction_report(spark, folder, start=start, end=end, types=types, ids=ids),
                con, rows)


@pytest.mark.parametrize("day", [dt.date(2019, 12, 31), dt.date(2022, 6, 30), dt.date(2030, 1, 1)])
def test_balances_as_of_any_day(spark, books, day):
    folder, con = books
    end = sql_spec.ts_sql(day + dt.timedelta(days=1))
    sql = sql_spec.BOOKS + f"""
    SELECT m.scout_id, CAST(coalesce(sum(p.delta), 0) AS DECIMAL(28,2)) AS balance
    FROM members m LEFT JOIN (SELECT * FROM postings WHERE date < {end}) p USING (scout_id)
    GROUP BY m.scout_id
    UNION ALL
    SELECT NULL, {sql_spec.total_sql('bank_delta')} FROM typed_ledger WHERE date < {end}"""
    assert_same(jobs.balances_as_of(spark, folder, day=day), con, sql)


@pytest.mark.parametrize("pattern", ["", "^w", "E.G", "[0-9]", "ø|é"])
def test_search_patterns(spark, books, pattern):
    folder, con = books
    cond = "true" if pattern == "" else (
        f"(coalesce(regexp_matches(name, '{pattern}', 'i'), false) "
        f"OR coalesce(regexp_matches(patrol, '{pattern}', 'i'), false))")
    sql = f"""SELECT scout_id, name, patrol FROM (
      SELECT *, row_number() OVER (PARTITION BY scout_id) AS rn FROM roster) WHERE rn = 1 AND {cond}"""
    assert_same(jobs.search_members(spark, folder, pattern=pattern), con, sql)


@pytest.mark.parametrize("k", [1, 3, 10_000])
def test_top_k(spark, books, k):
    folder, con = books
    sql = sql_spec.BOOKS + f"""SELECT row_number() OVER (ORDER BY b.balance DESC, b.scout_id) AS position,
      b.scout_id, r.name, b.balance FROM balances b JOIN roster_one r USING (scout_id)
      ORDER BY b.balance DESC, b.scout_id LIMIT {k}"""
    assert_same(jobs.top_member_balances(spark, folder, k=k), con, sql)


@pytest.mark.parametrize("as_of,days", [(dt.date(2020, 1, 20), 5), (dt.date(2021, 3, 1), 30),
                                        (dt.date(2019, 1, 1), 10)])
def test_dormant_members(spark, books, as_of, days):
    folder, con = books
    end = sql_spec.ts_sql(as_of + dt.timedelta(days=1))
    start = sql_spec.ts_sql(as_of - dt.timedelta(days=days))
    sql = sql_spec.BOOKS + f"""
    , seen AS (SELECT scout_id, max(date) AS last_date,
                      count(*) FILTER (WHERE date >= {start}) AS recent
               FROM stmt WHERE date < {end} GROUP BY scout_id)
    SELECT b.scout_id, s.last_date, b.balance FROM balances b LEFT JOIN seen s USING (scout_id)
    WHERE coalesce(s.recent, 0) = 0"""
    got = jobs.dormant_members(spark, folder, as_of=as_of, days=days)
    assert_same(got, con, sql)


@pytest.mark.parametrize("start,end", [(dt.date(2020, 1, 1), dt.date(2020, 12, 31)),
                                       (dt.date(2025, 6, 1), dt.date(2025, 6, 1))])
def test_member_period_change(spark, books, start, end):
    folder, con = books
    lo = sql_spec.ts_sql(start)
    hi = sql_spec.ts_sql(end + dt.timedelta(days=1))
    sql = sql_spec.BOOKS + f"""
    , sums AS (SELECT scout_id,
        {sql_spec.total_sql(f'delta) FILTER (WHERE date < {lo}')} AS opening,
        {sql_spec.total_sql(f'delta) FILTER (WHERE date >= {lo} AND date < {hi} AND delta > 0')} AS credits,
        {sql_spec.total_sql(f'delta) FILTER (WHERE date >= {lo} AND date < {hi} AND delta < 0')} AS debits
      FROM postings WHERE date IS NOT NULL AND scout_id IN (SELECT scout_id FROM members)
      GROUP BY scout_id)
    SELECT m.scout_id, coalesce(s.opening, CAST(0 AS DECIMAL(28,2))) AS opening,
      coalesce(s.credits, CAST(0 AS DECIMAL(28,2))) AS credits,
      coalesce(s.debits, CAST(0 AS DECIMAL(28,2))) AS debits,
      CAST(coalesce(s.opening, 0) + coalesce(s.credits, 0) + coalesce(s.debits, 0) AS DECIMAL(28,2))
        AS closing
    FROM members m LEFT JOIN sums s USING (scout_id)"""
    assert_same(jobs.member_period_change(spark, folder, start=start, end=end), con, sql)


def test_lookup_with_a_table_of_ids(spark, books):
    from ledgerloom.operators import members
    folder, con = books
    roster = jobs.roster(spark, folder)
    wanted = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 999999)], "scout_id long")
    sql = """SELECT scout_id, name, age, parent_names, patrol, email FROM (
      SELECT *, row_number() OVER (PARTITION BY scout_id) AS rn FROM roster) WHERE rn = 1
      AND scout_id IN (1, 2, 3, 999999)"""
    assert_same(members.lookup_members(roster, wanted), con, sql)


@pytest.mark.parametrize("cutoff", [0, 1, 500, 10 ** 12])
def test_update_balances_equals_replay_at_any_cutoff(spark, books, cutoff, scratch):
    from ledgerloom import plans
    folder, con = books
    sql = sql_spec.BOOKS + """SELECT scout_id, balance FROM balances
      UNION ALL SELECT CAST(NULL AS BIGINT), bank FROM bank"""
    got = plans.update_balances(spark, folder, cutoff=cutoff, out=f"{scratch}/balances")
    assert_same(got, con, sql)

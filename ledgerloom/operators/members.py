"""Roster lookups: fetch members by id and search them by name or patrol."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import sql_spec as spec
from ledgerloom.sources.roster import distinct_members

STORED_FIELDS = ("scout_id", "name", "age", "parent_names", "patrol", "email")


def lookup_members(roster: DataFrame, ids: Iterable[int] | DataFrame) -> DataFrame:
    """Stored records (balance excluded) of the requested ids that are on the roster.

    ``ids`` is a small collection of ids, or a DataFrame with a ``scout_id`` column for large sets
    (then a semi-join is used instead of an ``IN`` list).
    """
    if isinstance(ids, DataFrame):
        chosen = distinct_members(roster).join(ids.select("scout_id").distinct(), "scout_id",
                                               "left_semi")
    else:
        wanted = sorted({int(i) for i in ids})
        if not wanted:
            return distinct_members(roster).select(*STORED_FIELDS).limit(0)
        chosen = distinct_members(roster.where(F.col("scout_id").isin(*wanted)))
    return chosen.select(*STORED_FIELDS)


def search_condition(pattern: str) -> F.Column:
    """Regular expression found anywhere in name or patrol, ignoring case for all Unicode letters;
    nulls never match; an empty pattern matches every member."""
    if pattern == "":
        return F.lit(True)
    rx = "(?iu)" + pattern
    return (F.coalesce(F.col("name").rlike(rx), F.lit(False))
            | F.coalesce(F.col("patrol").rlike(rx), F.lit(False)))


def search_members(roster: DataFrame, pattern: str) -> DataFrame:
    return (distinct_members(roster.where(search_condition(pattern)))
            .select("scout_id", "name", "patrol"))


def member_count(roster: DataFrame, pattern: str) -> DataFrame:
    """One row: distinct members matching the search."""
    return (roster.where(search_condition(pattern))
            .agg(F.count_distinct("scout_id").cast("bigint").alias("members")))


# What the jobs above return, stated in SQL (DuckDB) over the stored tables registered as
# views under their own names; the tests compare each job with its statement.

LOOKUP_MEMBERS_SQL = f"""SELECT scout_id, name, age, parent_names, patrol, email FROM (
  SELECT *, row_number() OVER (PARTITION BY scout_id) AS rn FROM roster) WHERE rn = 1
  AND scout_id IN {spec.in_ints_sql(spec.defaults.LOOKUP_IDS)}"""

SEARCH_MEMBERS_SQL = f"""SELECT scout_id, name, patrol FROM (
  SELECT *, row_number() OVER (PARTITION BY scout_id) AS rn FROM roster) WHERE rn = 1 AND {spec.SEARCH}"""

MEMBER_COUNT_SQL = f"SELECT count(DISTINCT scout_id) AS members FROM roster WHERE {spec.SEARCH}"

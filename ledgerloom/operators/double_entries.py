"""Transactions that were probably entered twice."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import digest, starts_group, written
from ledgerloom.operators.postings import is_transfer

#: Rows that a task looks through at a time.
BLOCK = 100_000


def _latest_before(group: np.ndarray, day: np.ndarray, days: int) -> np.ndarray:
    """For each row the place of the last one before it of the same group, at most ``days`` days apart, or -1.
    Rows come in order within their group."""
    place, n = np.arange(len(day)), len(day)
    low = day.min() - days
    slot = group * (day.max() - low + days + 1) + day - low  # no group's days reach into the next one's
    key = slot * n + place
    by_day, latest = np.sort(key), np.full(n, -1)
    for apart in range(-days, days + 1):
        found = by_day[np.searchsorted(by_day, key + apart * n) - 1]  # wraps to the last, which is then no match
        there = (found // n == slot + apart) & (found < key + apart * n)
        latest[there] = np.maximum(latest[there], found[there] % n)
    return latest


def likely_double_entries(ledger: DataFrame, days: int, block: int = BLOCK) -> DataFrame:
    """Rows like an earlier one: equal type, amount and members, dated at most ``days`` days apart.

    ``earlier_seq`` is the latest like row before it and ``days_apart`` the calendar days between them.
    Undated rows and rows without an amount are left out. Transfers need equal endpoints, other types the
    same set of listed members. Like rows are sorted once by ``seq``, in ranges that also split a large
    group of them, and read ``block`` at a time; of what was read only the last row of each day is kept.
    Where a group reaches over the edge of a range, each side hands over at most one row a day.
    """
    who = F.when(is_transfer(), F.array("from_scout_id", "to_scout_id")).otherwise(
        F.array_sort(F.array_distinct(F.coalesce("scout_ids", F.array().cast("array<bigint>")))))
    like = digest(F.to_json(F.struct("transaction_type", "amount", who.alias("who"))))
    rows = ledger.where("date is not null and amount is not null").select(
        like.alias("like"), F.unix_date(F.to_date("date")).cast("long").alias("day"), "seq")
    names = ["seq", "earlier_seq", "apart", "like", "day", "there"]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, groups = None, 0
        held = np.empty((2, 0), np.int64)  # day and seq of the last row of each day of the last group

        def result(seq, earlier, apart, like, day, there) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seq), earlier, apart, like, day, pa.array(np.full(len(seq), there))], names)

        for part in (b.slice(i, block) for b in batches for i in range(0, b.num_rows, block)):
            keys = part.column("like")
            new = np.cumsum(starts_group(keys, last))
            group = np.append(np.zeros(held.shape[1], np.int64), new)
            day, seq = np.hstack([held, [part.column(c).to_numpy() for c in ("day", "seq")]])
            latest = _latest_before(group, day, days)
            fresh = np.arange(len(seq)) >= held.shape[1]
            yes = np.flatnonzero(fresh & (latest >= 0))
            none = lambda kind: pa.nulls(len(yes), kind)
            yield result(seq[yes], pa.array(seq[latest[yes]]), pa.array(np.abs(day[yes] - day[latest[yes]])), none(pa.binary()), none(pa.int64()), False)
            # the first group of a range may have begun in an earlier one
            open_ = np.flatnonzero(fresh & (latest < 0) & (group + groups == 1))
            if len(open_):
                yield result(seq[open_], pa.nulls(len(open_), pa.int64()), pa.nulls(len(open_), pa.int64()),
                             keys.take(pa.array(open_ - held.shape[1])), pa.array(day[open_]), False)
            own = np.flatnonzero(group == group[-1])[::-1]
            own = np.sort(own[np.unique(day[own], return_index=True)[1]])
            held, last, groups = np.stack([day[own], seq[own]]), keys[-1], groups + new[-1]
        if last is not None:
            n = held.shape[1]
            yield result(held[1], pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.array([last.as_py()] * n, pa.binary()), pa.array(held[0]), True)

    found = written(rows.repartitionByRange("like", "seq").sortWithinPartitions("like", "seq").mapInArrow(
        look, "seq long, earlier_seq long, apart long, like binary, day long, there boolean"), "alike")
    # a row is there for others on its own day, and asks on each day in reach
    edges = found.where("like is not null")
    there = edges.where("there").select("like", "day", "seq", F.lit(None).cast("long").alias("apart"))
    asks = (edges.where("not there").select("like", "day", "seq", F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("apart"))
            .select("like", (F.col("day") + F.col("apart")).alias("day"), "seq", F.abs("apart").cast("long").alias("apart")))
    before = Window.partitionBy("like", "day").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    over = (there.union(asks).select("seq", "apart", F.max(F.when(F.col("apart").isNull(), F.col("seq"))).over(before).alias("earlier_seq"))
            .where("apart is not null and earlier_seq is not null")
            .groupBy("seq").agg(F.max(F.struct("earlier_seq", "apart")).alias("found")).select("seq", "found.*"))
    return (found.where("like is null").select("seq", "earlier_seq", "apart").union(over)
            .select("seq", "earlier_seq", F.col("apart").cast("int").alias("days_apart")))

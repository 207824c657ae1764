"""Gap-free positions and running sums over an ordering, without a single-task window.

A window ordered over the whole ledger (or over one busy member's rows) runs in one task. Here
the rows are cut into key ranges ("slices") instead:

1. Spark's range partitioner splits the rows into balanced key ranges (it samples the keys and
   binary-searches the bounds in the JVM), and each row is written once, as Parquet under the
   session's shared checkpoint folder, together with the number of its range. From then on the
   range of every row is plain data: retries and later reads cannot assign it differently, and
   the written table cuts the lineage of the work upstream.
2. Each range is counted and summed (a partial aggregate), the per-range totals are prefix-summed
   into offsets, and a window confined to one range adds its local position and running sum to the
   offset. Only the first partition key of a range can have begun in an earlier one, so at most one
   offset per range is not 0, and these are sent to all tasks.

The ordering must end in a unique tie-breaker (``seq``), so a hot key such as one busy member or
one busy day is split across many ranges and no task holds much more than one range of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import TOTAL
from ledgerloom.session import run_dir

_SLICE = "_slice"


class Order(NamedTuple):
    """One sort key: column name, direction, and where nulls go."""
    name: str
    descending: bool = False
    nulls_last: bool = True

    def column(self) -> Column:
        c = F.col(self.name)
        if self.descending:
            return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()


def asc(name: str) -> Order:
    return Order(name)


def desc(name: str) -> Order:
    return Order(name, descending=True)


def sort_columns(order: Sequence[Order]) -> list[Column]:
    return [o.column() for o in order]


def slice_count(df: DataFrame) -> int:
    """Number of slices: one per shuffle partition of the session."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _one_slice(base: DataFrame, order: Sequence[Order], pcols: list[str], position: str | None,
               running: dict[str, Column], values: dict[str, Column]) -> DataFrame:
    w = Window.partitionBy(*pcols).orderBy(*sort_columns(order))
    adds = {}
    if position:
        adds[position] = F.row_number().over(w).cast("bigint")
    for (name, _), v in zip(running.items(), values):
        adds[name] = F.sum(v).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
                                   ).cast(TOTAL)
    out = base.withColumns(adds) if adds else base
    return out.drop(*values)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder, and read back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def digest(text: Column) -> Column:
    """The first 128 bits of the SHA-256 of ``text``, which stand for it where equal texts are sought."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def starts_group(keys: pa.Array, before: pa.Scalar | None) -> np.ndarray:
    """For sorted ``keys`` whether each differs from the one before it; ``before`` comes before the first."""
    differs = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
    return np.append(before is None or keys[0] != before, differs).astype(bool)


def sequence(
    df: DataFrame,
    order: Sequence[Order],
    partition_by: Sequence[str] = (),
    position: str | None = "position",
    running: dict[str, Column] | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` and running sums in ``order`` within ``partition_by``.

    ``order`` must end in a unique tie-breaker so the order is total. ``running`` maps output
    names to decimal value expressions; each output is the sum of its value over this row and
    every earlier row of the same partition, as ``decimal(28,2)``.
    """
    running = running or {}
    pcols = list(partition_by)
    full = [Order(p, False, False) for p in pcols] + list(order)
    values = {f"_v{i}": expr for i, expr in enumerate(running.values())}
    base = df.withColumns(values) if values else df
    n = slices or slice_count(df)
    if n <= 1:
        return _one_slice(base, order, pcols, position, running, values)
    ranged = (base.repartitionByRange(n, *sort_columns(full))
              .withColumn(_SLICE, F.spark_partition_id()))
    sliced = written(ranged, "ordered")

    stats = sliced.groupBy(_SLICE, *pcols).agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.sum(v).alias(f"_s{v}") for v in values])
    earlier = Window.partitionBy(*pcols).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range at most: bounded by the range count, so broadcasting it is always safe.
    offsets = F.broadcast(stats.select(
        F.col(_SLICE).alias("_o_slice"),
        *[F.col(p).alias(f"_o_{p}") for p in pcols],
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_o_cnt"),
        *[F.coalesce(F.sum(f"_s{v}").over(earlier), F.lit(0)).alias(f"_o{v}") for v in values],
    ).where("_o_cnt > 0"))
    cond = [F.col(_SLICE) == F.col("_o_slice")] + [
        F.col(p).eqNullSafe(F.col(f"_o_{p}")) for p in pcols]
    joined = sliced.join(offsets, cond, "left")
    offset = lambda name: F.coalesce(name, F.lit(0))

    inner = Window.partitionBy(_SLICE, *pcols).orderBy(*sort_columns(order))
    upto = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    adds = {}
    if position:
        adds[position] = (offset("_o_cnt") + F.row_number().over(inner)).cast("bigint")
    for (name, _), v in zip(running.items(), values):
        adds[name] = (offset(f"_o{v}") + F.sum(v).over(upto)).cast(TOTAL)
    out = joined.withColumns(adds)
    drop = [_SLICE, "_o_slice", "_o_cnt", *[f"_o_{p}" for p in pcols],
            *values, *[f"_o{v}" for v in values]]
    return out.drop(*drop)

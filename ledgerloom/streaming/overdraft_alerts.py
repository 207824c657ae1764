"""Alerts whenever a member's account falls below zero, while the ledger is read as a stream.

Each micro-batch carries on from the balances that the batches before it stored, orders its own rows by
``seq`` and follows every balance through them; a busy member's rows are spread over many tasks. A batch
that is replayed after a failure starts from the same balances and finds what it has already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.money import TOTAL
from ledgerloom.operators.ordering import Order, sequence, written
from ledgerloom.operators.statements import roster_postings
from ledgerloom.session import run_dir
from ledgerloom.sources import path_exists, read_table, scan_ledger, scan_roster, write_once
from ledgerloom.streaming.ledger_streams import latest_values, snapshot_when_due, stored_table_stream

_ALERT = "scout_id bigint, seq bigint, transaction_id string, balance decimal(28,2)"


def _followed(ledger: DataFrame, roster: DataFrame, before: DataFrame) -> DataFrame:
    """Each member's ``balance`` after every row that posts to it; ``before`` holds the balances so far."""
    posted = (roster_postings(ledger, roster, ("seq", "transaction_id")).groupBy("scout_id", "seq", "transaction_id")
              .agg(F.sum("delta").cast(TOTAL).alias("delta")))
    posted = written(posted, "posted")
    carried = before.join(posted.select("scout_id"), "scout_id", "left_semi").select(
        "scout_id", F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("transaction_id"),
        F.col("balance").alias("delta"))
    return sequence(posted.unionByName(carried), [Order("seq", nulls_last=False)], partition_by=["scout_id"],
                    position=None, running={"balance": F.col("delta")}).where("seq is not null")


def run_overdraft_alerts(raw_stream: DataFrame, roster: DataFrame, out: str) -> None:
    """Follow a stream of stored ledger rows to its present end. Run again, it goes on with what arrived
    since. Alerts are kept under ``out``/alerts, balances under ``out``/updates."""
    spark = raw_stream.sparkSession

    def follow(batch: DataFrame, batch_id: int) -> None:
        balances = f"{out}/updates/batch_id={batch_id}"
        if path_exists(spark, f"{balances}/_SUCCESS"):
            return
        before = latest_values(spark, out, ["scout_id"], ["balance"], "scout_id bigint, balance decimal(28,2)")
        rows = written(_followed(scan_ledger(batch), roster, before), "followed")
        write_once(rows.where((F.col("balance") < 0) & (F.col("balance") >= F.col("delta")))
                   .select("scout_id", "seq", "transaction_id", "balance"), f"{out}/alerts/batch_id={batch_id}")
        write_once(rows.groupBy("scout_id").agg(F.max_by("balance", "seq").alias("balance")), balances)

    (raw_stream.writeStream.foreachBatch(follow).option("checkpointLocation", f"{out}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    snapshot_when_due(spark, out, ["scout_id"], ["balance"])


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts so far: the member, the row that took its balance below zero, and the balance after it."""
    if not path_exists(spark, f"{out}/alerts"):
        return spark.createDataFrame([], _ALERT)
    return spark.read.schema(_ALERT).parquet(f"{out}/alerts").select("scout_id", "seq", "transaction_id", "balance")


def stream_overdraft_alerts_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One alert for each time that a member's account falls below zero, in the order of ``seq``."""
    out = out or run_dir(spark, "overdrafts")
    run_overdraft_alerts(stored_table_stream(spark, base, "ledger"), scan_roster(read_table(spark, base, "roster")), out)
    return read_alerts(spark, out)

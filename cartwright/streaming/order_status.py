"""A table of every order's current status, kept up to date while feed files arrive.

Each batch replaces the whole table with one made from it and the batch's records. Only the record
received last counts for an order, so neither late nor repeated records, nor a batch that is run again after
a failure, do any harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwright.plans.reports import latest_order_status
from cartwright.sources.files import BROKEN_LINE
from cartwright.streaming.order_feed import order_feed_stream, started
from cartwright.streaming.snapshots import read_snapshot, write_snapshot

STATUS_TABLE = "order_id long, order_status string, received_at timestamp"


def read_order_status(spark: SparkSession, target: str) -> DataFrame:
    """The status table as of the last finished batch: one row for each order. Empty before the first."""
    return read_snapshot(spark, target, STATUS_TABLE)


def start_order_status(spark: SparkSession, source: str, target: str, checkpoint: str, available_now: bool = True,
                       processing_time: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start keeping the status table in the folder ``target`` up to date with the JSON files under ``source``.

    ``checkpoint`` holds the query's progress and belongs to ``target``; reuse both to resume. With
    ``available_now`` the query takes what has arrived and stops; otherwise it looks for files every
    ``processing_time``. Lines that are no JSON records are left out; the feed's ingest can keep them.
    """
    def update(records: DataFrame, batch: int) -> None:
        records = records.where(F.col(BROKEN_LINE).isNull()).select("order_id", "order_status", "received_at")
        earlier = read_snapshot(records.sparkSession, target, STATUS_TABLE, before=batch)
        write_snapshot(latest_order_status(records.unionByName(earlier)), target, batch)

    writer = order_feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(update)
    return started(writer, checkpoint, available_now, processing_time)


def update_order_status(spark: SparkSession, source: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in every feed file that has arrived, then stop; returns the status table."""
    start_order_status(spark, source, target, checkpoint, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return read_order_status(spark, target)

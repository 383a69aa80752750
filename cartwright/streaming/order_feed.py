"""Continuous ingest of the JSON order feed into a Parquet folder.

New JSON files arriving under the source folder are parsed exactly like the batch load and
appended to a Parquet folder. A second query of the same kind can keep what is rejected: rows whose
order date cannot be read, and lines that are no JSON records. The file sink
commits each micro-batch in its ``_spark_metadata`` log together with the checkpointed source
offsets, so a query that is stopped (or loses executors) and restarted from the same checkpoint
resumes after the last committed batch: no row is lost and none is written twice. Readers of the
folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartwright.schemas import ORDER_FEED, PARSED_ORDER_FEED
from cartwright.sources.feed import parse_order_feed
from cartwright.sources.files import BROKEN_LINE, conform, feed_schema


def order_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a streaming DataFrame over JSON files arriving under ``source`` (a folder or
    glob), read with the declared feed schema."""
    reader = (spark.readStream.schema(feed_schema(ORDER_FEED)).option("timeZone", "UTC")
              .option("columnNameOfCorruptRecord", BROKEN_LINE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(source)


def started(writer: DataStreamWriter, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    """Start a query that stops after what has arrived, or else looks for more every ``processing_time``."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_order_feed_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                            available_now: bool = True, processing_time: str | None = None,
                            max_files_per_trigger: int | None = None, rejects: bool = False) -> StreamingQuery:
    """Start appending parsed feed rows, or else the ``rejects``, to the Parquet folder ``target``.

    ``checkpoint`` holds the query's progress; reuse it to resume. With ``available_now`` the
    query processes what has arrived and stops; otherwise it triggers every ``processing_time``.
    """
    parts = parse_order_feed(order_feed_stream(spark, source, max_files_per_trigger))
    writer = parts[rejects].writeStream.format("parquet").outputMode("append").option("path", target)
    return started(writer, checkpoint, available_now, processing_time)


def ingest_order_feed(spark: SparkSession, source: str, target: str, checkpoint: str,
                      quarantine: str | None = None) -> DataFrame:
    """Process every feed file that has arrived, then stop; returns the folder's content.

    With ``quarantine``, rejected rows and lines are appended to that folder.
    """
    queries = [start_order_feed_ingest(spark, source, target, checkpoint)]
    if quarantine:
        queries.append(start_order_feed_ingest(spark, source, quarantine, f"{checkpoint.rstrip('/')}-rejects", rejects=True))
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return conform(spark.read.parquet(target), PARSED_ORDER_FEED)

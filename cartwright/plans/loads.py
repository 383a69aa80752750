"""Validating loads: raw inputs to typed Parquet, with malformed input kept aside unchanged.

Both loads are map-only (no shuffle). Valid rows and rejected input go to separate folders, so a
rerun with ``mode="overwrite"`` replaces both consistently. Each folder is written by its own
pass over the input rather than from a cached copy: the input is read twice, but nothing has to
be held on executors, and a lost executor costs only the re-read of its splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.schemas import CUSTOMERS, ORDER_FEED, PARSED_ORDER_FEED
from cartwright.sinks.files import write_parquet
from cartwright.sources.feed import parse_order_feed
from cartwright.sources.files import conform, read_json_keeping_broken, read_tables
from cartwright.sources.records import parse_customer_lines
from cartwright.session import scratch_path


def load_customer_lines(lines: DataFrame, target: str, quarantine: str, mode: str = "overwrite") -> DataFrame:
    """Parse tab-separated customer export lines (a ``value`` column) into typed customers.

    Valid rows are written as Parquet to ``target``; rejected lines go unchanged (trailing
    carriage returns included) to ``quarantine`` as Parquet, one row per line. Returns the
    written customers read back.
    """
    records, rejects = parse_customer_lines(lines)
    write_parquet(records, target, mode=mode)
    write_parquet(rejects, quarantine, mode=mode)
    return conform(lines.sparkSession.read.parquet(target), CUSTOMERS)


def load_order_feed(feed: DataFrame, target: str, quarantine: str, mode: str = "overwrite") -> DataFrame:
    """Parse order feed rows into typed rows with a real ``order_ts``.

    Rows whose order date cannot be read go unchanged to ``quarantine``. Returns the written
    rows read back.
    """
    parsed, rejects = parse_order_feed(feed)
    write_parquet(parsed, target, mode=mode)
    write_parquet(rejects, quarantine, mode=mode)
    return conform(feed.sparkSession.read.parquet(target), PARSED_ORDER_FEED)


def load_order_details_json(spark: SparkSession, source: str, target: str, quarantine: str,
                            mode: str = "overwrite") -> DataFrame:
    """The order feed from JSON lines, read with the declared feed schema, loaded as above. Lines
    that are no JSON records go to ``quarantine`` too, unchanged, in its column ``broken_line``."""
    return load_order_feed(read_json_keeping_broken(spark, source, ORDER_FEED), target, quarantine, mode)


def run_load_customer_lines(spark: SparkSession, tables: str, target: str | None = None,
                            quarantine: str | None = None) -> DataFrame:
    """Load the ``customer_lines`` table of the retail tables (a folder or ``catalog:<database>``)."""
    lines, = read_tables(spark, tables, "customer_lines")
    return load_customer_lines(lines, target or scratch_path(spark, "customers"),
                               quarantine or scratch_path(spark, "customer-lines-rejected"))

"""The feed ingest survives stops and restarts without losing or doubling rows."""

from __future__ import annotations

from collections import Counter
from datetime import date
from glob import glob

from cartwright.sinks.files import write_json
from cartwright.sources.feed import parse_order_feed
from cartwright.streaming import feed_counts, ingest_order_feed, read_feed_counts, start_order_feed_ingest, update_feed_counts
from tests.rows import order_feed


def test_restarts_neither_lose_nor_double_rows(spark, scratch):
    feed = order_feed(spark)
    first, second = feed.limit(4), feed.subtract(feed.limit(4))
    source, target, progress = f"{scratch}/in", f"{scratch}/out", f"{scratch}/progress"
    write_json(first, f"{source}/batch=0", mode="errorifexists")
    ingest_order_feed(spark, f"{source}/*", target, progress)
    # A second run with nothing new writes nothing.
    ingest_order_feed(spark, f"{source}/*", target, progress)
    write_json(second, f"{source}/batch=1", mode="errorifexists")
    result = ingest_order_feed(spark, f"{source}/*", target, progress)
    expected, _ = parse_order_feed(first.unionAll(second))
    assert Counter(map(tuple, result.collect())) == Counter(map(tuple, expected.collect()))


def test_continuous_query_processes_arrivals(spark, scratch):
    source, target, progress = f"{scratch}/in", f"{scratch}/out", f"{scratch}/progress"
    write_json(order_feed(spark), f"{source}/batch=0", mode="errorifexists")
    query = start_order_feed_ingest(spark, f"{source}/*", target, progress, available_now=False,
                                    processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(target).count() == 6


def test_micro_batches_resume_after_a_stop(spark, scratch):
    feed = order_feed(spark)
    source, target, progress = f"{scratch}/in", f"{scratch}/out", f"{scratch}/progress"
    for i, part in enumerate(feed.randomSplit([1.0, 1.0, 1.0], seed=3)):
        write_json(part.coalesce(1), f"{source}/batch={i}", mode="errorifexists")

    def run_until_idle():
        query = start_order_feed_ingest(spark, f"{source}/*", target, progress, available_now=False,
                                        processing_time="1 second", max_files_per_trigger=1)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return query

    first = run_until_idle()
    assert len([p for p in first.recentProgress if p["numInputRows"] > 0]) >= 2
    write_json(feed, f"{source}/batch=9", mode="errorifexists")
    run_until_idle()
    expected, _ = parse_order_feed(feed.unionAll(feed))
    got = spark.read.parquet(target)
    assert Counter(map(tuple, got.select(*expected.columns).collect())) == Counter(map(tuple, expected.collect()))


def test_counts_do_not_depend_on_files_or_restarts(spark, scratch):
    feed = order_feed(spark)
    source, target, progress = f"{scratch}/in", f"{scratch}/out", f"{scratch}/progress"
    assert read_feed_counts(spark, target).count() == 0
    for at, part in enumerate(feed.randomSplit([1.0] * 5, seed=3)):
        write_json(part.coalesce(1), f"{source}/batch={at}", mode="errorifexists")
        found = update_feed_counts(spark, f"{source}/*", target, progress, max_files_per_trigger=1)
    # Received 48 hours and a second, and exactly 24 hours, after the order.
    assert sorted(map(tuple, found.collect())) == [(date(2014, 2, 28), 1, 0), (date(2014, 3, 1), 4, 1)]
    assert sorted(map(tuple, feed_counts(feed).collect())) == sorted(map(tuple, found.collect()))
    assert len(glob(f"{target}/*/batch=*")) == 2  # earlier tables are replaced

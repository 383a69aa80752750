"""Validating loads write typed rows and keep rejected input unchanged."""

from __future__ import annotations

from cartwright.plans.loads import load_customer_lines, load_order_feed
from tests.rows import order_feed

GOOD = "7\tAndrew\tIvanova\tXXXXXXXXX\tXXXXXXXXX\t9730 Misty Avenue\tCaguas\tPR\t00729"


def test_customer_lines_quarantine_keeps_lines_unchanged(spark, scratch):
    # Made-up export lines: valid, valid with a carriage return, truncated, blank.
    lines = spark.createDataFrame([(GOOD,), (GOOD + "\r",), ("8\tAnn\r",), ("",)], "value string")
    loaded = load_customer_lines(lines, f"{scratch}/ok", f"{scratch}/rejected")
    assert loaded.count() == 2 and loaded.schema.names[0] == "customer_id"
    assert sorted(r.value for r in spark.read.parquet(f"{scratch}/rejected").collect()) == ["", "8\tAnn\r"]


def test_order_feed_quarantine(spark, scratch):
    loaded = load_order_feed(order_feed(spark), f"{scratch}/ok", f"{scratch}/rejected")
    assert loaded.count() == 6
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert rejected.columns == ["order_id", "order_date", "order_customer_id", "order_status", "received_at"]
    assert sorted((r.order_id, r.order_date) for r in rejected.collect()) == [
        (3, ""), (4, None), (5, "0000-00-00 00:00:00")]

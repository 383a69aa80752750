"""The status table and the updated orders don't depend on how, when or how often records arrive."""

from __future__ import annotations

from collections import Counter

from cartwright.plans.reports import latest_order_status, updated_orders
from cartwright.sinks.files import write_json
from cartwright.sources.files import read_tables
from cartwright.streaming import read_order_status, update_order_status


def rows(frame) -> Counter:
    return Counter(map(tuple, frame.collect()))


def test_status_table_follows_arrivals_across_restarts(spark, data_dir, scratch):
    feed, = read_tables(spark, f"{data_dir}/sf0.001", "order_details")
    target, progress = f"{scratch}/status", f"{scratch}/progress"
    assert read_order_status(spark, target).count() == 0
    # The newest records come first, so later files hold older ones.
    newest, oldest = feed.where("received_at >= '2014-01-01'"), feed.where("received_at < '2014-01-01' or received_at is null")
    arrived = None
    for at, part in enumerate((newest, oldest, newest.limit(50))):
        write_json(part.repartition(3), f"{scratch}/in/batch={at}", mode="errorifexists")
        arrived = part if arrived is None else arrived.unionAll(part)
        found = update_order_status(spark, f"{scratch}/in/*", target, progress, max_files_per_trigger=1)
        assert rows(found) == rows(latest_order_status(arrived))
    assert rows(update_order_status(spark, f"{scratch}/in/*", target, progress)) == rows(latest_order_status(feed))


def test_a_broken_line_changes_no_status(spark, data_dir, scratch):
    feed, = read_tables(spark, f"{data_dir}/sf0.001", "order_details")
    write_json(feed.limit(20).coalesce(1), f"{scratch}/in/batch=0")
    spark.createDataFrame([('{"order_id": 1, "order_st',)], "value string").coalesce(1).write.text(f"{scratch}/in/batch=1")  # made up
    found = update_order_status(spark, f"{scratch}/in/*", f"{scratch}/status", f"{scratch}/progress")
    assert rows(found) == rows(latest_order_status(feed.limit(20)))


def test_applying_the_same_feed_again_changes_nothing(spark, data_dir):
    orders, feed = read_tables(spark, f"{data_dir}/sf0.001", "shop_orders", "order_details")
    once = updated_orders(orders, feed)
    assert rows(once) == rows(updated_orders(once, feed.unionAll(feed))) != rows(orders)

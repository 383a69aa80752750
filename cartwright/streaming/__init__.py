"""Continuous ingest of the JSON order feed, and tables of statuses and counts kept up to date from it."""

from cartwright.streaming.feed_counts import feed_counts, read_feed_counts, start_feed_counts, update_feed_counts
from cartwright.streaming.order_feed import ingest_order_feed, order_feed_stream, start_order_feed_ingest
from cartwright.streaming.order_status import read_order_status, start_order_status, update_order_status

__all__ = ["ingest_order_feed", "order_feed_stream", "start_order_feed_ingest", "read_order_status",
           "start_order_status", "update_order_status", "feed_counts", "read_feed_counts", "start_feed_counts", "update_feed_counts"]

"""Readers. Every reader applies a declared schema (see :mod:`cartwright.schemas`)."""

from cartwright.sources.files import (
    AVRO, conform, read_avro, read_delimited, read_json, read_parquet, read_table, read_tables,
    read_text_lines, read_xml,
)
from cartwright.sources.records import parse_delimited_records, parse_customer_lines
from cartwright.sources.feed import parse_order_feed

__all__ = [
    "AVRO", "conform", "read_avro", "read_delimited", "read_json", "read_parquet", "read_table",
    "read_tables", "read_text_lines", "read_xml", "parse_delimited_records",
    "parse_customer_lines", "parse_order_feed",
]

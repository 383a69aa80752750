"""Strict parsing of delimited export lines and of the order feed."""

from __future__ import annotations

from cartwright.functions.calendar import parse_feed_timestamp
from cartwright.sources.feed import parse_order_feed
from cartwright.sources.records import parse_customer_lines
from tests.rows import order_feed

GOOD = "7\tAndrew\tIvanova\tXXXXXXXXX\tXXXXXXXXX\t9730 Misty Avenue\tCaguas\tPR\t00729"

# Made-up export lines, deliberately malformed in the ways real exports are.
LINES = [
    GOOD,
    GOOD,                                                     # repeated line: two rows
    GOOD + "\r",                                              # trailing carriage return
    "8\t Ann \t\tXXXXXXXXX\tXXXXXXXXX\t1 Road\tCaguas \tPR\t00601",  # spaces kept, empty -> null
    "9\tAna\tSmith\tXXXXXXXXX\tXXXXXXXXX\t4742 Silver Avenue\tBayamon",   # truncated (7 fields)
    GOOD + "\textra",                                         # ten fields
    "id10\tAnn\tFlores\tXXXXXXXXX\tXXXXXXXXX\t4552 Golden Trail\tportland\tOR\t97263",
    "11\tAnn\tFlores\tXXXXXXXXX\tXXXXXXXXX\t4552 Golden Trail\tSan\tJuan\tPR\t00901",  # tab in city
    "",                                                       # blank
    "99999999999999999999\tBig\tId\tX\tX\tS\tC\tST\t00000",  # does not fit a bigint
    GOOD + "\r\r",                                            # one CR removed; the other stays in the zip
]


def test_customer_lines(spark):
    lines = spark.createDataFrame([(v,) for v in LINES], "value string")
    records, rejects = parse_customer_lines(lines)
    rows = sorted(tuple(r) for r in records.collect())
    assert [r[0] for r in rows] == [7, 7, 7, 7, 8]
    assert rows[-1] == (8, " Ann ", None, "XXXXXXXXX", "XXXXXXXXX", "1 Road", "Caguas ", "PR", "00601")
    assert sorted(r[8] for r in rows[:4]) == ["00729", "00729", "00729", "00729\r"]
    rejected = [r[0] for r in rejects.collect()]
    assert sorted(rejected) == sorted(LINES[4:-1])


def test_order_feed_split(spark):
    parsed, rejects = parse_order_feed(order_feed(spark))
    assert parsed.count() == 6
    assert sorted(r["order_id"] for r in rejects.collect()) == [3, 4, 5]
    assert parsed.columns == ["order_id", "order_ts", "order_customer_id", "order_status", "received_at"]


def test_trailing_newline_is_not_a_whole_number_or_date(spark):
    lines = spark.createDataFrame([("12\n\tA\tB\tC\tD\tE\tF\tG\tH",)], "value string")
    records, rejects = parse_customer_lines(lines)
    assert records.count() == 0 and rejects.count() == 1
    df = spark.createDataFrame([("2014-03-01 00:00:00\n",), ("1393632000000\n",)], "t string")
    assert [r[0] for r in df.select(parse_feed_timestamp("t")).collect()] == [None, None]

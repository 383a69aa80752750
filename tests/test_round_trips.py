"""Property checks: rows written as delimited lines parse back exactly."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartwright.functions.lines import join_fields, split_fields
from cartwright.schemas import CUSTOMERS
from cartwright.sources.records import parse_customer_lines

# Text without the field separator or line breaks; empty text stands for null in export lines,
# so generated values are either None or non-empty.
TEXT = st.one_of(st.none(), st.text(st.characters(blacklist_characters="\t\n\r", blacklist_categories=("Cs",)),
                                     min_size=1, max_size=12))
CUSTOMER = st.tuples(st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1), *[TEXT] * 8)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(CUSTOMER, min_size=1, max_size=30))
def test_customer_export_lines_round_trip(spark, rows):
    lines = ["\t".join("" if v is None else str(v) for v in row) for row in rows]
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    records, rejects = parse_customer_lines(df)
    assert rejects.count() == 0
    assert sorted(map(tuple, records.collect()), key=repr) == sorted(rows, key=repr)
    assert records.schema == CUSTOMERS


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(TEXT, TEXT, TEXT), min_size=1, max_size=30))
def test_joined_fields_split_back(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string")
    back = df.select(join_fields("|", ["a", "b", "c"]).alias("value")).select(*split_fields("value", "|", 3))
    clean = [r for r in rows if not any(v is not None and "|" in v for v in r)]
    got = sorted((tuple(r) for r, src in zip(back.collect(), df.collect()) if tuple(src) in clean), key=repr)
    assert got == sorted(clean, key=repr)

"""Visits, funnels and event properties on rows made up for the tests; expected values are worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from cartwright.plans import visits
from cartwright.schemas import EVENTS


def events(spark, rows):
    """Rows of (user, time, type), with the place in the list as id; repeated whole rows share it."""
    places = {row: at for at, row in reversed(list(enumerate(rows)))}
    return spark.createDataFrame([(places[row], row[1] and datetime.fromisoformat(row[1]), row[0], row[2], 1.0, None) for row in rows], EVENTS)


def test_visits_end_after_more_than_the_gap(spark):
    day = "2024-03-10 "
    found = visits.event_sessions(events(spark, [
        (1, day + "23:50:00", "view"), (1, "2024-03-11 00:20:00", "view"), (1, "2024-03-11 00:50:00.000001", "view"),
        (1, "2024-03-11 00:20:00", "view"), (2, day + "02:10:00", None), (2, day + "03:10:00", "view"), (2, day + "02:40:00", "x"),
        (None, day + "02:10:00", "view"), (3, None, "view")]))
    time = datetime.fromisoformat
    assert sorted(map(tuple, found.collect())) == [
        (1, time(day + "23:50:00"), time("2024-03-11 00:20:00"), 2), (1, time("2024-03-11 00:50:00.000001"), time("2024-03-11 00:50:00.000001"), 1),
        (2, time(day + "02:10:00"), time(day + "03:10:00"), 3)]


def test_visits_do_not_depend_on_the_session_zone(spark):
    rows = events(spark, [(1, "2024-03-10 01:45:00", "view"), (1, "2024-03-10 03:05:00", "view")])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # its clocks skipped an hour in between
        assert visits.event_sessions(rows).count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_funnel_takes_the_latest_start_and_strictly_later_steps(spark):
    found = visits.event_funnel(events(spark, [
        (1, "2024-01-01 00:00:00", "view"), (1, "2024-01-02 00:00:00", "view"), (1, "2024-01-02 10:00:00", "click"),
        (1, "2024-01-03 00:00:00", "purchase"),                                            # exactly 24 hours after the second view
        (2, "2024-01-01 00:00:00", "view"), (2, "2024-01-01 01:00:00", "click"), (2, "2024-01-02 00:00:01", "purchase"),
        (3, "2024-01-01 00:00:00", "view"), (3, "2024-01-01 00:00:00", "click"),            # not later
        (4, "2024-01-01 00:00:00", "click"), (4, "2024-01-01 01:00:00", "view"), (4, "2024-01-01 02:00:00", "purchase"),
        (5, "2024-01-01 00:00:00", "purchase"), (None, "2024-01-01 00:00:00", "view"), (6, None, "view"), (7, "2024-01-01 00:00:00", None)]))
    assert sorted(map(tuple, found.collect())) == [(1, "view", 4, 1.0), (2, "click", 2, 0.5), (3, "purchase", 1, 0.25)]


def test_funnel_without_events_has_all_steps(spark):
    assert sorted(map(tuple, visits.event_funnel(events(spark, []).limit(0)).collect())) == [
        (1, "view", 0, None), (2, "click", 0, None), (3, "purchase", 0, None)]


BROKEN = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1}]', '{"a":1}}', '{"a":1},{"b":2}', "{'a':1}", '{"a":1,"a":2}', '{"b":{"a":1,"a":2}}',
          "[1]", '"a"', "null", "", "{"]


@pytest.mark.parametrize("keep", [True, False])
def test_properties_are_counted_by_type_and_broken_ones_kept(spark, scratch, keep):
    good = ['{"a": 1, "A": "1", "é ": null}', '{"a": 2.5}', '{"a": [1], "b": {"c": true}, "d": false}', " {} ", '{"\\u0061": 1e3}']
    rows = [(at, None, 1, "view", None, text) for at, text in enumerate([*good, None, *BROKEN])] + [(99, None, None, None, None, None)]
    table = spark.createDataFrame(rows, EVENTS)
    found = visits.event_properties(table, f"{scratch}/broken" if keep else None).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("view", "a", "number", 3), ("view", "A", "string", 1), ("view", "é ", "null", 1), ("view", "a", "array", 1), ("view", "b", "object", 1),
        ("view", "d", "boolean", 1), ("view", None, "missing", 1), ("view", None, "invalid", len(BROKEN)), (None, None, "missing", 1)], key=str)
    if keep:
        kept = spark.read.parquet(f"{scratch}/broken")
        assert kept.columns == table.columns and sorted(row.props for row in kept.collect()) == sorted(BROKEN)

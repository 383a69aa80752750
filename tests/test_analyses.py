"""Analyses on hand-built rows; every expected value is worked out by hand or follows from a stated law."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal as Dec

import pytest

from cartwright.plans import analyses
from cartwright.schemas import CUSTOMERS, LINES, ORDER_FEED, ORDER_ITEMS, ORDERS, PRODUCTS
from cartwright.sources.files import read_tables
from tests.rows import categories, customers, departments, order_items, orders, products, utc
from tests.test_plans import plan


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def feed(spark, *records):
    return spark.createDataFrame([(order, None, 1, status, received and utc(received)) for order, status, received in records], ORDER_FEED)


def sold(spark, *lines):
    """Lines of (order, product, subtotal)."""
    return spark.createDataFrame([(at, order, product, 1, subtotal, 1.0) for at, (order, product, subtotal) in enumerate(lines)], ORDER_ITEMS)


def test_status_after_days_takes_the_last_record_up_to_the_cut_off(spark):
    records = feed(spark, (1, "A", "2014-03-02 00:00:00"), (1, "B", "2014-03-08 00:00:00"), (1, "C", "2014-03-08 00:00:00"), (1, "D", "2014-03-08 00:00:01"),
                   (2, "A", "2014-04-08 00:00:00"), (99, "A", "2014-03-01 00:00:00"))
    some = orders(spark).where("order_id <= 2").select("order_id", "order_date", "order_customer_id", "order_status")
    found = {row.order_id: (row.status_then, row.known_since) for row in analyses.order_status_after_days(some, records).collect()}
    assert found == {1: ("C", datetime(2014, 3, 8)), 2: (None, None)}


def test_a_product_that_crosses_a_limit_keeps_the_better_class(spark):
    lines = sold(spark, (1, 1, 50.0), (1, 2, 15.0), (2, 2, 15.0), (3, 3, 10.0), (3, 4, 5.0), (3, 5, 5.0), (3, 6, None), (3, None, 70.0))
    assert rows(analyses.product_abc_classes(lines)) == rows(spark.createDataFrame([
        (1, Dec("50.00"), 0.5, "A"), (2, Dec("30.00"), 0.8, "A"), (3, Dec("10.00"), 0.9, "B"), (4, Dec("5.00"), 1.0, "B"),
        (5, Dec("5.00"), 1.0, "B"), (6, Dec("0.00"), 1.0, "C")], "id long, revenue decimal(18,2), share double, class string"))


def test_products_without_revenue_are_in_the_last_class(spark):
    assert rows(analyses.product_abc_classes(sold(spark, (1, 1, None), (1, 2, 0.0)))) == [(1, Dec("0.00"), None, "C"), (2, Dec("0.00"), None, "C")]
    assert rows(analyses.product_abc_classes(sold(spark, (1, None, 5.0)))) == []


def test_percentiles_of_days_and_months_are_within_one_percent(spark, data_dir, scratch):
    items, placed = read_tables(spark, f"{data_dir}/sf0.01", "order_items", "shop_orders")
    daily = analyses.store_daily_amounts(items, placed, f"{scratch}/daily")
    amounts = {}
    for row in analyses._amounts(items, placed).collect():
        for period in (("day", row.day), ("month", row.day.replace(day=1))):
            amounts.setdefault(period, []).append(row.amount)
    found = analyses.amount_percentiles(daily).collect()
    assert {(row.period_type, row.period_start): row.orders for row in found} == {period: len(own) for period, own in amounts.items()}
    for row in found:
        own = amounts[row.period_type, row.period_start]
        for name, q in analyses.QUANTILES.items():
            assert sum(one < row[name] for one in own) / len(own) <= q + 0.01 and sum(one <= row[name] for one in own) / len(own) >= q - 0.01


def test_subtotals_differ_from_groups_of_nulls_and_count_an_order_once(spark):
    found = analyses.sales_cube(order_items(spark), orders(spark), customers(spark), products(spark), categories(spark), departments(spark)).collect()
    total = {row.grouped_by: row for row in found}[""]
    assert (total.revenue, total.orders) == (Dec("1160.30"), 7)
    by_department = {row.department_id: (row.revenue, row.orders) for row in found if row.grouped_by == "department_id"}
    assert by_department == {10: (Dec("1150.30"), 7), None: (Dec("10.00"), 1)}  # order 5 is in both
    for subset, revenue in Counter({name: sum(row.revenue or 0 for row in found if row.grouped_by == name) for name in {row.grouped_by for row in found}}).items():
        assert revenue == total.revenue, subset


def test_averages_count_days_without_sales(spark):
    placed = spark.createDataFrame([(1, utc("2014-03-01 23:59:59"), 1, "x"), (2, utc("2014-03-09 00:00:00"), 1, "x")], ORDERS)
    goods = spark.createDataFrame([(1, 7, "a", "", 1.0, ""), (2, 8, "b", "", 1.0, ""), (3, None, "c", "", 1.0, "")], PRODUCTS)
    found = rows(analyses.revenue_trend(sold(spark, (1, 1, 14.0), (2, 2, 7.0), (2, 1, None), (2, 3, 9.0), (5, 1, 9.0)), placed, goods))
    assert [row[:2] for row in found] == [(category, date(2014, 3, day)) for category in (7, 8) for day in range(1, 10)]
    assert [row[3] for row in found if row[0] == 7] == [14.0, 7.0, 14 / 3, 3.5, 2.8, 14 / 6, 2.0, 0.0, 0.0]
    assert [row[2:] for row in found if row[0] == 8][-2:] == [(Dec("0.00"), 0.0), (Dec("7.00"), 1.0)]


def test_backlog_keeps_a_status_until_the_next_record(spark):
    found = rows(analyses.order_backlog_per_day(feed(
        spark, (1, "NEW", "2014-03-01 10:00:00"), (1, "PAID", "2014-03-01 23:59:59"), (1, "PAID", "2014-03-01 23:59:59"), (1, "NEW", "2014-03-03 00:00:00"),
        (2, "NEW", "2014-03-03 01:00:00"), (2, "NEW", "2014-03-04 01:00:00"))))
    assert found == [(date(2014, 3, 1), "PAID", 1), (date(2014, 3, 2), "PAID", 1), (date(2014, 3, 3), "NEW", 2), (date(2014, 3, 4), "NEW", 2)]


def test_scores_compare_a_customer_with_all_and_ties_share_them(spark):
    placed = spark.createDataFrame([(at, utc(f"2014-03-{at:02d} 00:00:00"), at if at < 10 else 1, "x") for at in range(1, 12)], ORDERS)
    found = {row.customer_id: row for row in analyses.customer_rfm_segments(placed, sold(spark, (1, 1, 5.0), (2, 1, 5.0), (11, 1, 1.0))).collect()}
    assert (found[1].orders, found[1].spend, found[2].spend, found[3].spend) == (3, Dec("6.00"), Dec("5.00"), 0)
    assert [found[id].recency_score for id in (2, 3, 4, 9, 1)] == [1, 1, 2, 4, 5]
    assert {id: (row.frequency_score, row.spend_score) for id, row in found.items()} == {1: (5, 5), 2: (1, 4), **dict.fromkeys(range(3, 10), (1, 1))}


def test_export_changes_name_the_differing_columns(spark, scratch):
    """Customers made up for the test."""
    known = spark.createDataFrame([(id, "Ann", "Lee", "x", "x", "1 St", "Town", "", None) for id in (1, 2, 3, 4)], CUSTOMERS)
    line = lambda id, city="Town", state="": (f"{id}\tAnn\tLee\tx\tx\t1 St\t{city}\t{state}\t",)
    lines = [line(1), line(1)[:1] + (), (line(1)[0] + "\r",), line(2, "City", "TX"), line(3), line(3, "City"), line(5), line(6), line(6, "City"), ("4\tAnn",), ("",)]
    found = analyses.customer_export_changes(spark.createDataFrame(lines, LINES), known, f"{scratch}/unreadable")
    assert rows(found) == [(2, "changed", "customer_city,customer_state"), (3, "conflict", None), (4, "missing", None), (5, "new", None), (6, "conflict", None)]
    assert rows(spark.read.parquet(f"{scratch}/unreadable")) == [("",), ("4\tAnn",)]


def test_bucketed_orders_are_joined_without_a_shuffle(spark, data_dir):
    placed, items = read_tables(spark, f"{data_dir}/sf0.001", "shop_orders", "order_items")
    try:
        stored = analyses.store_by_order(placed, items, ("orders_in_buckets", "items_in_buckets"), 4)
        found = analyses.orders_with_items(*stored)
        assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString() and found.count() == placed.count()
    finally:
        for name in ("orders_in_buckets", "items_in_buckets"):
            spark.sql(f"DROP TABLE IF EXISTS {name}")


@pytest.mark.parametrize("count", [1, 3])
def test_recommendations_are_known_products_not_yet_bought(spark, count):
    placed = spark.createDataFrame([(at, utc("2014-03-01 00:00:00"), at, "x") for at in range(1, 6)] + [(9, utc("2014-03-01 00:00:00"), None, "x")], ORDERS)
    goods = spark.createDataFrame([(id, 1, "x", "", 1.0, "") for id in (1, 2, 3, 4)], PRODUCTS)
    lines = sold(spark, (1, 1, 1.0), (1, 2, 1.0), (2, 1, 1.0), (2, 2, 1.0), (3, 1, 1.0), (4, 3, 1.0), (3, 99, 1.0), (1, 99, 1.0))
    found = {}
    for row in analyses.product_recommendations(placed, lines, goods, count).orderBy("customer_id", "rank").collect():
        found.setdefault(row.customer_id, []).append(row.product_id)
    assert found == {customer: wanted[:count] for customer, wanted in {1: [3], 2: [3], 3: [2, 3], 4: [1, 2], 5: [1, 2, 3]}.items()}


def test_recommendations_rank_no_best_sellers_for_each_customer(spark):
    """Best-sellers only fill gaps: sorting them all for each customer takes many times the purchases."""
    found = analyses.product_recommendations(orders(spark), order_items(spark), products(spark))
    assert not any(node in plan(found) for node in ("Window", "LeftAnti"))

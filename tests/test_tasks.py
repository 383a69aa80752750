"""Large tables are dealt to as many tasks as they need, whatever the session's number of partitions."""

from __future__ import annotations

import pytest

from cartwright.operators import tasks
from cartwright.plans import analyses, reports
from tests.rows import categories, customers, departments, order_items, orders, products
from tests.test_plans import plan

QUERIES = {
    "sales_cube": lambda spark: analyses.sales_cube(order_items(spark), orders(spark), customers(spark), products(spark),
                                                    categories(spark), departments(spark)),
    "product_buyers": lambda spark: reports.product_buyers(order_items(spark), orders(spark)),
    "customer_rfm_segments": lambda spark: analyses.customer_rfm_segments(orders(spark), order_items(spark)),
}


def test_a_task_has_a_bounded_share_of_the_rows(spark, monkeypatch):
    monkeypatch.setattr(tasks, "TASK_ROWS", 10)
    rows = spark.range(1000)
    dealt = tasks.spread(rows, 1000, "id")
    assert dealt.rdd.getNumPartitions() == 101 and sorted(row.id for row in dealt.collect()) == list(range(1000))
    assert tasks.spread(rows, 5, "id") is rows


@pytest.mark.parametrize("name", QUERIES)
def test_more_lines_give_more_tasks_and_the_same_rows(spark, monkeypatch, name):
    plans = []
    for module in (analyses, reports):
        monkeypatch.setattr(module, "spread", lambda rows, count, *by: plans.append(plan(dealt := tasks.spread(rows, count, *by))) or dealt)
    few = sorted(map(repr, QUERIES[name](spark).collect()))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(tasks, "TASK_ROWS", 1)
    plans.clear()
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    try:
        assert sorted(map(repr, QUERIES[name](spark).collect())) == few
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert plans and all("REPARTITION_BY_NUM" in text for text in plans)

"""Physical plan shapes that matter at scale: pushed filters, pruned columns, aggregation before
joins, per-group limits before the shuffle, top-k without a full sort, no Python evaluation and
no cartesian products."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from cartwright.plans import exports, reports
from cartwright.sources.files import read_tables


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


ALL_REPORTS = [n[4:] for n in dir(reports) if n.startswith("run_")]


@pytest.mark.parametrize("name", ALL_REPORTS)
def test_no_python_and_no_cartesian_product(spark, tables, name):
    text = plan(getattr(reports, f"run_{name}")(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, (name, node)


def test_filters_and_columns_reach_the_scan(spark, tables):
    orders, = read_tables(spark, tables, "shop_orders")
    text = plan(exports.daily_orders_of_status(orders, "2014-03"))
    assert re.search(r"PushedFilters: \[.*EqualTo\(order_status,PENDING_PAYMENT\)", text)
    assert "GreaterThanOrEqual(order_date,2014-03-01" in text and "LessThan(order_date,2014-04-01" in text
    assert "ReadSchema: struct<order_date:timestamp,order_status:string>" in text


def test_order_lines_are_aggregated_before_any_join(spark, tables):
    text = plan(reports.run_revenue_per_category(spark, tables))
    assert "ReadSchema: struct<order_item_product_id:bigint,order_item_subtotal:double>" in text
    partial = text.index("partial_sum(cast(order_item_subtotal")
    join = re.search(r"\(\d+\) (BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin)", text).start()
    assert partial < join


def test_per_group_limit_runs_before_the_shuffle(spark, tables):
    text = plan(reports.run_top_customers_per_state(spark, tables))
    for mode in ("Partial", "Final"):
        assert re.search(r"\(\d+\) WindowGroupLimit\n(?:.*\n){0,4}Arguments: .*" + mode, text), mode


def test_top_k_is_not_a_full_sort(spark, tables):
    assert "TakeOrderedAndProject" in plan(reports.run_top_products_by_revenue(spark, tables))


def test_reference_tables_are_broadcast_by_measured_size_without_hints(spark, tables):
    df = reports.run_revenue_per_department(spark, tables)
    assert "ResolvedHint" not in df._jdf.queryExecution().analyzed().toString()
    assert "BroadcastHashJoin" in plan(df)

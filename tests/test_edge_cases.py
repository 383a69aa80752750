"""Reports and job transforms on hand-built rows with ties, nulls, period ends, exact thresholds,
dangling references and repeated rows; every expected value is worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as Dec

from cartwright.plans import exports, reports
from tests.rows import categories, customers, departments, order_feed, order_items, orders, products, utc


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_max_price_compares_numbers_and_keeps_null_groups(spark):
    got = rows(exports.max_price_per_category(products(spark)))
    assert got == sorted([(1, Dec("150.00")), (2, None), (None, Dec("20.00")), (99, Dec("5.00"))], key=repr)


def test_price_threshold_is_strict(spark):
    got = [r.product_id for r in exports.products_above_price(products(spark), 100).collect()]
    assert sorted(got) == [1, 2]


def test_month_counts_both_ends_and_not_the_next_midnight(spark):
    unix = rows(exports.daily_orders_of_status(orders(spark), "2014-03"))
    assert unix == [(1393632000, 1), (1396224000, 1)]
    dates = rows(exports.daily_orders_of_status(orders(spark), "2014-03", date_as="date"))
    assert dates == [(date(2014, 3, 1), 1), (date(2014, 3, 31), 1)]


def test_year_excludes_next_new_year(spark):
    assert rows(exports.yearly_customer_orders(orders(spark), customers(spark), 2013)) == [("Rich", "Smith", 2, "IL")]


def test_high_value_readings_differ(spark):
    per_customer = rows(exports.high_value_customers(order_items(spark), orders(spark), customers(spark), 200))
    assert per_customer == sorted([("Rich", "Smith", "Chicago", Dec("410.00")),
                                   ("Richard", "Plaza", "Francisco", Dec("600.00"))], key=repr)
    per_order = rows(exports.high_value_customers(order_items(spark), orders(spark), customers(spark), 200, "order"))
    assert per_order == [("Richard", "Plaza", "Francisco", Dec("600.00"))]


def test_name_search_is_case_sensitive_contains(spark):
    got = rows(exports.customers_named_like(customers(spark), "Rich"))
    # "Aldrich" holds "rich", not "Rich", so a case-sensitive search leaves it out.
    assert got == sorted([("Richard", "Plaza", "Francisco"), ("Rich", "Smith", "Chicago")], key=repr)


def test_prefix_count_does_not_trim(spark):
    assert rows(exports.customers_per_state(customers(spark), "M")) == [("TX", 1)]


def test_top_price_keeps_ties_and_all_null_categories(spark):
    got = rows(exports.priciest_per_category(products(spark)))
    assert got == sorted([(1, "ball", Dec("150.00"), 1), (1, "bat", Dec("150.00"), 1), (2, "mat", None, 1),
                          (None, "glove", Dec("20.00"), 1), (99, "odd|name", Dec("5.00"), 1)], key=repr)
    top2 = rows(exports.top_priced_per_category(products(spark), 2))
    assert [r for r in top2 if r[0] == 1] == sorted([(1, "ball", Dec("150.00")), (1, "bat", Dec("150.00")),
                                                     (1, "cap", Dec("100.00"))], key=repr)


def test_product_revenue_leaves_out_unknown_and_unsold(spark):
    top = reports.top_products_by_revenue(order_items(spark), products(spark), 2).collect()
    assert [tuple(r) for r in top] == [(1, Dec("800.00")), (2, Dec("250.30"))]
    assert rows(reports.product_revenue(order_items(spark), products(spark))) == sorted(
        [(1, Dec("800.00")), (2, Dec("250.30")), (3, Dec("100.00"))], key=repr)


def test_null_customer_order_does_not_empty_the_anti_join(spark):
    got = rows(exports.inactive_customers(orders(spark), customers(spark), "2014-03"))
    assert got == sorted([("Rich:Smith", "Chicago:IL"), ("Al:O", "Caguas:PR"), ("Mary:Jons", "Brownsville:TX"),
                          (" Mary :Ñúñez", "caguas:"), (":Li", ":PR")], key=repr)


def test_large_orders_exclude_pending_and_exact_amounts(spark):
    args = (orders(spark), order_items(spark), customers(spark), 100)
    assert rows(exports.large_orders_per_city(*args)) == [("Chicago", 2)]
    assert rows(exports.large_orders_per_city(*args, count="customers")) == [("Chicago", 1)]


def test_revenue_per_department_follows_the_whole_chain(spark):
    got = rows(reports.revenue_per_department(order_items(spark), products(spark), categories(spark),
                                              departments(spark)))
    assert got == [(10, "Sports ", Dec("1150.30"))]


def test_order_totals_count_repeated_lines_and_ignore_null_amounts(spark):
    got = {r.order_id: (r.item_count, r.total) for r in reports.order_totals_report(order_items(spark), orders(spark)).collect()}
    assert got[4] == (2, Dec("600.00")) and got[5] == (3, Dec("160.00")) and 42 not in got


def test_feed_reports(spark):
    latest = {r.order_id: r.order_status for r in reports.latest_order_status(order_feed(spark)).collect()}
    assert latest == {1: "COMPLETE", 2: "ON_HOLD", 3: "COMPLETE", 4: "PENDING", 5: "COMPLETE", 6: "COMPLETE"}
    repeated = reports.repeated_feed_records(order_feed(spark)).collect()
    assert [(r.order_id, r.copies) for r in repeated] == [(1, 2)]
    late = [tuple(r) for r in reports.late_order_records(order_feed(spark), 24).collect()]
    assert [(r[0], r[3]) for r in late] == [(1, 172801)]


def test_month_keys_in_two_zones(spark):
    gmt = [tuple(r) for r in reports.order_month_keys(order_feed(spark)).collect()]
    assert gmt == [(3, "3|21"), (3, "3|21"), (3, "3|21"), (None, None), (None, None), (None, None),
                   (None, None), (None, None), (2, "2|4")]
    ny = [tuple(r) for r in reports.order_month_keys(order_feed(spark), "America/New_York").collect()]
    assert ny[0] == (2, "2|21") and ny[-1] == (2, "2|4")


def test_reference_checks(spark):
    assert [r.order_item_id for r in reports.orphan_order_items(order_items(spark), orders(spark)).collect()] == [8]
    assert [r.order_item_id for r in reports.items_unknown_product(order_items(spark), products(spark)).collect()] == [10]
    assert sorted(r.order_id for r in reports.orders_without_items(orders(spark), order_items(spark)).collect()) == [1, 2, 3, 8, 11]
    assert [r.order_id for r in reports.orders_unknown_customer(orders(spark), customers(spark)).collect()] == [9]
    assert sorted(r.product_id for r in reports.products_never_sold(products(spark), order_items(spark)).collect()) == [4, 5, 6, 7]
    assert [r.product_id for r in reports.products_unknown_category(products(spark), categories(spark)).collect()] == [7]
    assert sorted(r.customer_id for r in reports.customers_without_orders(customers(spark), orders(spark)).collect()) == [5, 112, 113]
    assert [tuple(r) for r in reports.repeated_order_items(order_items(spark)).collect()] == [(4, 2)]


def test_preview_is_bounded_and_ordered(spark):
    assert [r.order_id for r in reports.preview_orders(orders(spark), 3).collect()] == [1, 2, 3]


def test_orders_as_lines(spark):
    lines = [r.value for r in reports.orders_to_lines(orders(spark)).collect()]
    assert lines[0] == "1|2014-03-01 00:00:00|21|PENDING_PAYMENT"
    assert lines[7] == "8|2014-03-10 00:00:00||COMPLETE"
    assert lines[10] == "11|2014-02-28 23:59:59|6|"
    assert utc("2014-03-01 00:00:00")


def test_sql_and_dataframe_rankings_agree(spark, data_dir):
    import uuid

    from cartwright.sources.files import read_tables

    products_df, = read_tables(spark, f"{data_dir}/odd", "products")
    view = f"products_{uuid.uuid4().hex[:8]}"
    products_df.createOrReplaceTempView(view)
    by_sql = exports.top_priced_per_category_sql(spark.table(view), 3)
    by_frame = exports.top_priced_per_category(products_df, 3, with_rank=True)
    assert sorted(map(tuple, by_sql.collect()), key=repr) == sorted(map(tuple, by_frame.collect()), key=repr)


def test_top_k_is_the_head_of_the_full_revenue_list(spark, data_dir):
    from cartwright.sources.files import read_tables

    items, prods = read_tables(spark, f"{data_dir}/sf0.01", "order_items", "products")
    full = reports.product_revenue(items, prods).collect()
    full.sort(key=lambda r: (r.revenue is None, -(r.revenue or 0), r.product_id))
    top = [tuple(r) for r in reports.top_products_by_revenue(items, prods, 10).collect()]
    assert top == [tuple(r) for r in full[:10]]


def test_reports_read_catalog_tables(spark):
    import uuid

    database = f"shop_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database}")
    for name, make in (("order_items", order_items), ("products", products)):
        make(spark).write.saveAsTable(f"{database}.{name}")
    got = rows(reports.run_product_revenue(spark, f"catalog:{database}"))
    assert got == sorted([(1, Dec("800.00")), (2, Dec("250.30")), (3, Dec("100.00"))], key=repr)


def test_jobs_read_catalog_tables(spark, scratch):
    import uuid

    database = f"shop_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database}")
    products(spark).write.saveAsTable(f"{database}.products")
    out = exports.run_max_price_per_category(spark, f"catalog:{database}", f"{scratch}/out")
    assert rows(out) == sorted([(1, Dec("150.00")), (2, None), (None, Dec("20.00")), (99, Dec("5.00"))], key=repr)

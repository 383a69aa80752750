"""Analytic reports over the retail tables.

Each report is a function from DataFrames to a DataFrame, plus a ``run_<report>(spark, tables)``
entry point that loads the retail tables from a folder holding ``<table>.parquet`` files, or from
the catalog when ``tables`` is ``catalog:<database>``.

Plan shape, chosen for tables far larger than one machine:

* Order lines are reduced to one row per order (or per product) before any join, using partial
  aggregation, so the line table is never joined in full to a dimension and hot keys (a product
  with a tenth of all lines, a walk-in account with a fiftieth of all orders) are combined
  map-side instead of landing on one reducer.
* Joins carry no broadcast hints: Spark broadcasts a side only when its measured size is under
  the broadcast threshold (adaptive execution re-checks at runtime) and otherwise shuffles,
  splitting skewed sort-merge partitions.
* Per-group rankings filter a literal rank bound so Spark limits each group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.functions.calendar import parse_text_timestamp, utc_date, utc_month, utc_text, zone_month
from cartwright.functions.lines import join_fields
from cartwright.functions.money import money_sum
from cartwright.operators.aggregates import copies_of, count_by, order_totals, revenue_by_product
from cartwright.operators.joins import unknown_reference, unmatched
from cartwright.operators.ranking import dense_rank_top, top_k
from cartwright.operators.tasks import spread
from cartwright.schemas import MONEY
from cartwright.schemas import CUSTOMERS
from cartwright.sources.feed import parse_order_feed, with_order_ts
from cartwright.sources.records import parse_customer_lines, reject_reason
from cartwright.sources.files import read_tables

ORDER_COLUMNS = ["order_id", "order_date", "order_customer_id", "order_status"]
ITEM_COLUMNS = ["order_item_id", "order_item_order_id", "order_item_product_id",
                "order_item_quantity", "order_item_subtotal", "order_item_product_price"]
PRODUCT_COLUMNS = ["product_id", "product_category_id", "product_name", "product_description",
                   "product_price", "product_image"]


def _joined_order_totals(items: DataFrame, orders: DataFrame, *order_cols: str) -> DataFrame:
    """Per-order line count and exact total, joined to the order's own columns (inner)."""
    return order_totals(items).join(orders.select("order_id", *order_cols), "order_id")


def customer_spend(items: DataFrame, orders: DataFrame) -> DataFrame:
    """``order_customer_id`` and ``spend``: the exact sum of all lines of the customer's orders."""
    return (_joined_order_totals(items, orders, "order_customer_id")
            .where(F.col("order_customer_id").isNotNull())
            .groupBy("order_customer_id").agg(money_sum("total").alias("spend")))


# --- revenue -----------------------------------------------------------------------------------

def revenue_per_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and number of order lines per product category, over lines of known products."""
    per_product = revenue_by_product(items).join(
        products.select("product_id", "product_category_id"), "product_id")
    return (per_product.groupBy("product_category_id")
            .agg(money_sum("revenue").alias("revenue"),
                 F.sum("item_count").cast("long").alias("item_count")))


def revenue_per_department(items: DataFrame, products: DataFrame, categories: DataFrame,
                           departments: DataFrame) -> DataFrame:
    """Revenue per department, following lines to products, categories and departments (all inner)."""
    per_category = revenue_per_category(items, products).where(F.col("product_category_id").isNotNull())
    # No broadcast hint: Spark broadcasts the small reference tables by their measured size and
    # falls back to a shuffle join should they ever grow past the threshold.
    cats = categories.select(F.col("category_id").alias("product_category_id"),
                             F.col("category_department_id").alias("department_id"))
    deps = departments.select("department_id", "department_name")
    return (per_category.join(cats, "product_category_id").join(deps, "department_id")
            .groupBy("department_id", "department_name")
            .agg(money_sum("revenue").alias("revenue")))


def monthly_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue and number of orders with lines per UTC month of the order date."""
    return (_joined_order_totals(items, orders, "order_date")
            .groupBy(utc_month("order_date").alias("month"))
            .agg(money_sum("total").alias("revenue"), F.count(F.lit(1)).alias("order_count")))


def daily_product_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per UTC order day and product id, ordered by day, then revenue descending."""
    days = orders.select(F.col("order_id").alias("order_item_order_id"), utc_date("order_date").alias("order_date"))
    return (items.select("order_item_order_id", "order_item_product_id", "order_item_subtotal")
            .join(days, "order_item_order_id")
            .groupBy("order_date", F.col("order_item_product_id").alias("product_id"))
            .agg(money_sum("order_item_subtotal").alias("revenue"))
            .orderBy(F.col("order_date").asc(), F.col("revenue").desc_nulls_last()))


def product_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue of every known product with at least one line; unknown and null ids drop out."""
    return (revenue_by_product(items).join(products.select("product_id"), "product_id")
            .select("product_id", "revenue"))


def top_products_by_revenue(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known products with the largest revenue; null revenue last, ties by smaller id."""
    return top_k(product_revenue(items, products),
                 [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()], k)


def top_products_per_category_by_revenue(items: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """Per category, the products at the top ``n`` distinct revenues (dense rank, ties kept)."""
    ranked = revenue_by_product(items).join(products.select("product_id", "product_category_id"), "product_id")
    return (dense_rank_top(ranked, ["product_category_id"], "revenue", n)
            .select("product_category_id", "product_id", "revenue", "rank"))


# --- orders and customers ----------------------------------------------------------------------

def orders_per_status(orders: DataFrame) -> DataFrame:
    """Orders per status value exactly as stored (null its own group)."""
    return count_by(orders, "order_status")


def monthly_orders_per_status(orders: DataFrame) -> DataFrame:
    """Orders per UTC month and status value."""
    return count_by(orders.select(utc_month("order_date").alias("month"), "order_status"),
                    "month", "order_status")


def customers_per_city(customers: DataFrame) -> DataFrame:
    """Customers per city value exactly as stored."""
    return count_by(customers, "customer_city")


def distinct_customers_per_month(orders: DataFrame) -> DataFrame:
    """Distinct ordering customer ids per UTC month (known or not, any status)."""
    return (orders.groupBy(utc_month("order_date").alias("month"))
            .agg(F.count_distinct("order_customer_id").alias("customers")))


def approx_distinct_customers_per_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like :func:`distinct_customers_per_month`, estimated with HyperLogLog++ sketches merged
    across tasks; ``rsd`` is the target relative standard deviation."""
    return (orders.groupBy(utc_month("order_date").alias("month"))
            .agg(F.approx_count_distinct("order_customer_id", rsd).cast("long").alias("customers")))


def monthly_orders_per_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders of known customers per UTC month and customer state; orders are counted per customer and month before customers are attached."""
    per_customer = (orders.where(F.col("order_customer_id").isNotNull())
                    .groupBy(F.col("order_customer_id").alias("customer_id"), utc_month("order_date").alias("month"))
                    .agg(F.count(F.lit(1)).alias("n")))
    return (per_customer.join(customers.select("customer_id", "customer_state"), "customer_id")
            .groupBy("month", "customer_state").agg(F.sum("n").cast("long").alias("count")))


def top_customers_by_spend(items: DataFrame, orders: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known customers with the largest spend; null spend last, ties by smaller id."""
    spend = customer_spend(items, orders).withColumnRenamed("order_customer_id", "customer_id")
    named = spend.join(customers.select("customer_id", "customer_fname", "customer_lname"), "customer_id")
    return top_k(named.select("customer_id", "customer_fname", "customer_lname", "spend"),
                 [F.col("spend").desc_nulls_last(), F.col("customer_id").asc()], k)


def top_customers_per_state(items: DataFrame, orders: DataFrame, customers: DataFrame, n: int = 3) -> DataFrame:
    """Per state, the customers at the top ``n`` distinct spends (dense rank, ties kept)."""
    spend = customer_spend(items, orders).withColumnRenamed("order_customer_id", "customer_id")
    placed = spend.join(customers.select("customer_id", "customer_state"), "customer_id")
    return (dense_rank_top(placed, ["customer_state"], "spend", n)
            .select("customer_state", "customer_id", "spend", "rank"))


def order_totals_report(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order with lines, with its line count and exact total."""
    return (_joined_order_totals(items, orders, "order_date", "order_customer_id", "order_status")
            .select(*ORDER_COLUMNS, "item_count", "total"))


def max_order_per_customer(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each customer id's largest single order total."""
    return (_joined_order_totals(items, orders, "order_customer_id")
            .where(F.col("order_customer_id").isNotNull())
            .groupBy("order_customer_id").agg(F.max("total").cast(MONEY).alias("max_order_total")))


def product_quantity_sold(items: DataFrame) -> DataFrame:
    """Units sold per product id (known or not)."""
    return (items.where(F.col("order_item_product_id").isNotNull())
            .groupBy(F.col("order_item_product_id").alias("product_id"))
            .agg(F.sum("order_item_quantity").cast("long").alias("quantity")))


def product_buyers(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct customers who bought each product id."""
    # Customers are told apart in tasks by product and customer, so that a best-selling product is
    # spread over many of them before its buyers are counted.
    count = items.count()
    lines = items.where(F.col("order_item_product_id").isNotNull()).select(
        F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product_id"))
    bought = (spread(lines, count, "order_id").join(orders.select("order_id", "order_customer_id"), "order_id")
              .select("product_id", "order_customer_id"))
    return (spread(bought, count, "product_id", "order_customer_id").distinct()
            .groupBy("product_id").agg(F.count("order_customer_id").alias("buyers")))


def products_bought_together(items: DataFrame, min_support: float = 0.0001) -> DataFrame:
    """Pairs of products in the same order, for cross-selling: in how many orders, and ``lift``, how
    many times as often as if they were bought independently.

    Pairs in less than ``min_support`` of all orders are left out. So are, before any pairing, the
    products that are in fewer orders themselves: no pair with them could be frequent enough, and the
    rest are at most an average order's products divided by ``min_support``, however large an order is.
    """
    lines = items.select(F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product_id"))
    lines = lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    orders = lines.select(F.count_distinct("order_id")).scalar()
    held = F.count(F.lit(1))
    baskets = lines.distinct()
    frequent = baskets.groupBy("product_id").agg(held.alias("held")).where(F.col("held") / orders >= min_support)
    kept = baskets.join(frequent, "product_id")
    one = kept.select("order_id", F.col("product_id").alias("product_a"), F.col("held").alias("held_a"))
    other = kept.select("order_id", F.col("product_id").alias("product_b"), F.col("held").alias("held_b"))
    pairs = (one.join(other, "order_id").where("product_a < product_b")
             .groupBy("product_a", "held_a", "product_b", "held_b").agg(held.alias("orders")))
    return pairs.where(F.col("orders") / orders >= min_support).select(
        "product_a", "product_b", "orders", (F.col("orders") * orders / (F.col("held_a") * F.col("held_b"))).alias("lift"))


def monthly_category_ranking(items: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Categories ranked by revenue in each UTC month, with their rank in the month before, by SQL.

    Equal revenues share a rank, and null revenue comes last. Order lines are summed by month and
    product before products are attached, so a best-selling product never meets in one task.
    """
    return items.sparkSession.sql("""
        WITH sold AS (
            SELECT month, order_item_product_id AS product_id, sum(CAST(order_item_subtotal AS DECIMAL(18,2))) AS revenue
            FROM {items} JOIN {orders} ON order_item_order_id = order_id GROUP BY ALL
        ), per_category AS (
            SELECT month, category_id, category_name, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
            FROM sold JOIN {products} USING (product_id) JOIN {categories} ON product_category_id = category_id
            GROUP BY ALL
        ), ranked AS (
            SELECT *, dense_rank() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST) AS rank FROM per_category
        )
        SELECT *, CASE WHEN add_months(to_date(lag(month) OVER by_month, 'yyyy-MM'), 1) = to_date(month, 'yyyy-MM')
                       THEN lag(rank) OVER by_month END AS previous_rank
        FROM ranked WINDOW by_month AS (PARTITION BY category_id ORDER BY month)""",
        items=items, orders=orders.select("order_id", utc_month("order_date").alias("month")), products=products,
        categories=categories)


def preview_orders(orders: DataFrame, rows: int = 20) -> DataFrame:
    """A bounded preview: the ``rows`` orders with the smallest ids."""
    return top_k(orders.select(*ORDER_COLUMNS), [F.col("order_id").asc()], rows)


def order_line(sep: str = "|", null_token: str = "") -> Column:
    """An order as one line: id, UTC ``yyyy-MM-dd HH:mm:ss``, customer id and status joined by
    ``sep``, each null as ``null_token``, so every line has exactly four fields."""
    return join_fields(sep, [F.col("order_id"), utc_text("order_date"), F.col("order_customer_id"),
                             F.col("order_status")], null_token)


def orders_to_lines(orders: DataFrame, sep: str = "|", null_token: str = "") -> DataFrame:
    """Every order as one delimited line (see :func:`order_line`)."""
    return orders.select(order_line(sep, null_token).alias("value"))


# --- reference checks ----------------------------------------------------------------------------

def products_never_sold(products: DataFrame, items: DataFrame) -> DataFrame:
    """Products no order line refers to."""
    return unmatched(products, items, "product_id", "order_item_product_id").select(*PRODUCT_COLUMNS)


def customer_retention(orders: DataFrame) -> DataFrame:
    """How many of the customers who first ordered in a month order again in each later one.

    ``months_later`` is 0 for the month of the first order, where ``share`` is 1. Orders are
    reduced to one row per customer and month first, so no customer's orders meet in one task.
    """
    month = F.year(utc_date("order_date")) * 12 + F.month(utc_date("order_date")) - 1
    active = (orders.where(F.col("order_customer_id").isNotNull())
              .select("order_customer_id", month.alias("month")).distinct())
    cohorts = active.withColumn("cohort", F.min("month").over(Window.partitionBy("order_customer_id")))
    counts = cohorts.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("customers"))
    everyone = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_later"), "customers",
        (F.col("customers") / everyone).alias("share"))


def deduplicated_order_feed(feed: DataFrame) -> DataFrame:
    """The order feed with exact re-deliveries removed: rows equal in every column are one row."""
    return feed.distinct()


def order_status_history(feed: DataFrame) -> DataFrame:
    """Which status each order had from when until when (null: until now), by time of delivery.

    Of several statuses delivered at once the greatest holds; neighbouring deliveries of the same
    status are one period. Late records take their place by ``received_at``.
    """
    by_time = Window.partitionBy("order_id").orderBy("received_at")
    held = feed.groupBy("order_id", "received_at").agg(F.max("order_status").alias("order_status"))
    starts = held.where(held["received_at"].isNotNull()).withColumn("before", F.lag("order_status").over(by_time))
    starts = starts.where(~F.col("order_status").eqNullSafe(F.col("before")))
    return starts.select("order_id", "order_status", F.col("received_at").alias("valid_from"),
                         F.lead("received_at").over(by_time).alias("valid_to"))


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers who never placed an order."""
    return (unmatched(customers, orders, "customer_id", "order_customer_id")
            .select("customer_id", "customer_fname", "customer_lname", "customer_city"))


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with no order lines."""
    return unmatched(orders, items, "order_id", "order_item_order_id").select(*ORDER_COLUMNS)


def orphan_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose order does not exist (repeated rows kept)."""
    return unmatched(items, orders, "order_item_order_id", "order_id", unique=True).select(*ITEM_COLUMNS)


def orders_unknown_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer id is set but matches no customer."""
    return unknown_reference(orders, customers, "order_customer_id", "customer_id").select(*ORDER_COLUMNS)


def items_unknown_product(items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose product id is set but matches no product."""
    return unknown_reference(items, products, "order_item_product_id", "product_id").select(*ITEM_COLUMNS)


def products_unknown_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products whose category id is set but matches no category."""
    return unknown_reference(products, categories, "product_category_id", "category_id").select(*PRODUCT_COLUMNS)


def repeated_order_items(items: DataFrame) -> DataFrame:
    """Order line ids occurring more than once, with their number of copies."""
    return copies_of(items, ["order_item_id"])


def repeated_feed_records(feed: DataFrame) -> DataFrame:
    """Feed records delivered more than once (all columns equal), with their number of deliveries."""
    return copies_of(feed, ["order_id", "order_date", "order_customer_id", "order_status", "received_at"])


def customer_line_rejects(lines: DataFrame) -> DataFrame:
    """Customer export lines that are not customer records, unchanged, with the reason."""
    _, rejects = parse_customer_lines(lines)
    return rejects.select("value", reject_reason("value", len(CUSTOMERS.fields)).alias("reason"))


def feed_date_rejects(feed: DataFrame) -> DataFrame:
    """Feed records whose order date cannot be read, unchanged, with the reason: ``missing``
    (null), ``empty`` or ``unreadable``."""
    _, rejects = parse_order_feed(feed)
    reason = (F.when(F.col("order_date").isNull(), F.lit("missing"))
              .when(F.col("order_date") == "", F.lit("empty")).otherwise(F.lit("unreadable")))
    return rejects.select(*rejects.columns, reason.alias("reason"))


# --- the order feed ------------------------------------------------------------------------------

def latest_order_status(feed: DataFrame) -> DataFrame:
    """Per order, the status of its most recently received record. Ties on ``received_at`` go
    to the greatest status; the struct maximum is a partial aggregate, so an order delivered
    many times is combined map-side."""
    latest = F.max(F.struct("received_at", "order_status"))
    return (feed.groupBy("order_id").agg(latest.alias("_latest"))
            .select("order_id", F.col("_latest.order_status").alias("order_status"),
                    F.col("_latest.received_at").alias("received_at")))


def updated_orders(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """The orders brought up to date from the feed: known ones take the status of their latest
    delivery, unknown ones are added with all its values.

    Of several deliveries received at once, that with the greatest status, date and customer counts.
    A date that can't be read is null. Applying the same feed again changes nothing.
    """
    latest = F.max(F.struct("received_at", "order_status", "order_ts", "order_customer_id"))
    delivered = with_order_ts(feed).groupBy("order_id").agg(latest.alias("latest"))
    known = orders.select("order_id", F.struct("order_date", "order_customer_id", "order_status").alias("known"))
    has_known, has_latest = F.col("known").isNotNull(), F.col("latest").isNotNull()
    return known.join(delivered, "order_id", "full").select(
        "order_id", F.when(has_known, F.col("known.order_date")).otherwise(F.col("latest.order_ts")).alias("order_date"),
        F.when(has_known, F.col("known.order_customer_id")).otherwise(F.col("latest.order_customer_id")).alias("order_customer_id"),
        F.when(has_latest, F.col("latest.order_status")).otherwise(F.col("known.order_status")).alias("order_status"))


def late_order_records(feed: DataFrame, hours: int = 24) -> DataFrame:
    """Feed records received more than ``hours`` after their parsed order time."""
    gap = F.unix_micros("received_at") - F.unix_micros("order_ts")
    return (with_order_ts(feed).where(gap > F.lit(hours * 3_600_000_000))
            .select("order_id", "order_ts", "received_at",
                    F.floor(gap / F.lit(1_000_000)).cast("long").alias("delay_seconds")))


def order_month_keys(feed: DataFrame, zone: str = "GMT") -> DataFrame:
    """Month number of each record's order date as wall-clock time in ``zone``, and
    ``month|customer`` keys. Only date-time text is read; other values give nulls."""
    month = zone_month(parse_text_timestamp("order_date"), zone)
    return feed.select(month.alias("month"),
                       F.concat(month.cast("string"), F.lit("|"), F.col("order_customer_id").cast("string")).alias("month_key"))


# --- entry points over a folder of retail tables ---------------------------------------------------

def run_revenue_per_category(spark: SparkSession, tables: str) -> DataFrame:
    return revenue_per_category(*read_tables(spark, tables, "order_items", "products"))


def run_revenue_per_department(spark: SparkSession, tables: str) -> DataFrame:
    return revenue_per_department(*read_tables(spark, tables, "order_items", "products", "categories", "departments"))


def run_monthly_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_revenue(*read_tables(spark, tables, "order_items", "shop_orders"))


def run_daily_product_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return daily_product_revenue(*read_tables(spark, tables, "order_items", "shop_orders"))


def run_top_products_by_revenue(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    return top_products_by_revenue(*read_tables(spark, tables, "order_items", "products"), k=k)


def run_top_products_per_category_by_revenue(spark: SparkSession, tables: str, n: int = 3) -> DataFrame:
    return top_products_per_category_by_revenue(*read_tables(spark, tables, "order_items", "products"), n=n)


def run_orders_per_status(spark: SparkSession, tables: str) -> DataFrame:
    return orders_per_status(*read_tables(spark, tables, "shop_orders"))


def run_monthly_orders_per_status(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_orders_per_status(*read_tables(spark, tables, "shop_orders"))


def run_customers_per_city(spark: SparkSession, tables: str) -> DataFrame:
    return customers_per_city(*read_tables(spark, tables, "customers"))


def run_distinct_customers_per_month(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_customers_per_month(*read_tables(spark, tables, "shop_orders"))


def run_approx_distinct_customers_per_month(spark: SparkSession, tables: str) -> DataFrame:
    return approx_distinct_customers_per_month(*read_tables(spark, tables, "shop_orders"))


def run_monthly_orders_per_state(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_orders_per_state(*read_tables(spark, tables, "shop_orders", "customers"))


def run_top_customers_by_spend(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    return top_customers_by_spend(*read_tables(spark, tables, "order_items", "shop_orders", "customers"), k=k)


def run_top_customers_per_state(spark: SparkSession, tables: str, n: int = 3) -> DataFrame:
    return top_customers_per_state(*read_tables(spark, tables, "order_items", "shop_orders", "customers"), n=n)


def run_order_totals(spark: SparkSession, tables: str) -> DataFrame:
    return order_totals_report(*read_tables(spark, tables, "order_items", "shop_orders"))


def run_max_order_per_customer(spark: SparkSession, tables: str) -> DataFrame:
    return max_order_per_customer(*read_tables(spark, tables, "order_items", "shop_orders"))


def run_product_quantity_sold(spark: SparkSession, tables: str) -> DataFrame:
    return product_quantity_sold(*read_tables(spark, tables, "order_items"))


def run_product_buyers(spark: SparkSession, tables: str) -> DataFrame:
    return product_buyers(*read_tables(spark, tables, "order_items", "shop_orders"))


def run_products_bought_together(spark: SparkSession, tables: str, min_support: float = 0.0001) -> DataFrame:
    return products_bought_together(*read_tables(spark, tables, "order_items"), min_support=min_support)


def run_monthly_category_ranking(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_category_ranking(*read_tables(spark, tables, "order_items", "shop_orders", "products", "categories"))


def run_preview_orders(spark: SparkSession, tables: str, rows: int = 20) -> DataFrame:
    return preview_orders(*read_tables(spark, tables, "shop_orders"), rows=rows)


def run_products_never_sold(spark: SparkSession, tables: str) -> DataFrame:
    return products_never_sold(*read_tables(spark, tables, "products", "order_items"))


def run_customers_without_orders(spark: SparkSession, tables: str) -> DataFrame:
    return customers_without_orders(*read_tables(spark, tables, "customers", "shop_orders"))


def run_orders_without_items(spark: SparkSession, tables: str) -> DataFrame:
    return orders_without_items(*read_tables(spark, tables, "shop_orders", "order_items"))


def run_orphan_order_items(spark: SparkSession, tables: str) -> DataFrame:
    return orphan_order_items(*read_tables(spark, tables, "order_items", "shop_orders"))


def run_orders_unknown_customer(spark: SparkSession, tables: str) -> DataFrame:
    return orders_unknown_customer(*read_tables(spark, tables, "shop_orders", "customers"))


def run_items_unknown_product(spark: SparkSession, tables: str) -> DataFrame:
    return items_unknown_product(*read_tables(spark, tables, "order_items", "products"))


def run_products_unknown_category(spark: SparkSession, tables: str) -> DataFrame:
    return products_unknown_category(*read_tables(spark, tables, "products", "categories"))


def run_repeated_order_items(spark: SparkSession, tables: str) -> DataFrame:
    return repeated_order_items(*read_tables(spark, tables, "order_items"))


def run_repeated_feed_records(spark: SparkSession, tables: str) -> DataFrame:
    return repeated_feed_records(*read_tables(spark, tables, "order_details"))


def run_customer_retention(spark: SparkSession, tables: str) -> DataFrame:
    return customer_retention(*read_tables(spark, tables, "shop_orders"))


def run_deduplicated_order_feed(spark: SparkSession, tables: str) -> DataFrame:
    return deduplicated_order_feed(*read_tables(spark, tables, "order_details"))


def run_order_status_history(spark: SparkSession, tables: str) -> DataFrame:
    return order_status_history(*read_tables(spark, tables, "order_details"))


def run_latest_order_status(spark: SparkSession, tables: str) -> DataFrame:
    return latest_order_status(*read_tables(spark, tables, "order_details"))


def run_late_order_records(spark: SparkSession, tables: str, hours: int = 24) -> DataFrame:
    return late_order_records(*read_tables(spark, tables, "order_details"), hours=hours)


def run_product_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return product_revenue(*read_tables(spark, tables, "order_items", "products"))


def run_customer_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return customer_line_rejects(*read_tables(spark, tables, "customer_lines"))


def run_feed_date_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return feed_date_rejects(*read_tables(spark, tables, "order_details"))

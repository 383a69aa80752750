"""Analyses of orders, revenue and customers that need more than one grouping: over time, over all
products or customers at once, or over several dimensions.

Windows run over keys whose rows are bounded (a category's days, an order's statuses) or over
ranges of the whole table (:mod:`cartwright.operators.running`), never over all rows in one task.
"""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.functions.calendar import utc_date, utc_month
from cartwright.functions.money import money, money_sum
from cartwright.operators.aggregates import order_totals, revenue_by_product
from cartwright.operators.running import in_ranges, running_totals
from cartwright.operators.tasks import spread
from cartwright.plans.reports import products_bought_together
from cartwright.schemas import CUSTOMERS, MONEY
from cartwright.session import scratch_path, written
from cartwright.sinks.files import save_bucketed_table, write_parquet
from cartwright.sources.files import read_tables
from cartwright.sources.records import parse_customer_lines

#: Accuracy of stored quantile summaries: with this size ranks are off by less than half a percent.
SKETCH_SIZE = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def order_status_after_days(orders: DataFrame, feed: DataFrame, days: int = 7) -> DataFrame:
    """Each order with the status that was known ``days`` times 24 hours after its date, and since when.

    It is that of the record received last by then; null if there was none yet.
    """
    received = (feed.where(F.col("received_at").isNotNull()).groupBy("order_id", "received_at")
                .agg(F.max("order_status").alias("order_status")))
    by_then = F.unix_micros("received_at") <= F.unix_micros("order_date") + F.lit(days * 86_400_000_000)
    known = F.max(F.when(by_then, F.struct("received_at", "order_status"))).alias("known")
    return (orders.select("order_id", "order_date").join(received, "order_id", "left").groupBy("order_id", "order_date").agg(known)
            .select("order_id", "order_date", F.col("known.order_status").alias("status_then"), F.col("known.received_at").alias("known_since")))


def product_abc_classes(items: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Products by what they add to revenue: class A up to ``a_share`` of it, B up to ``b_share``, then C.

    A product that crosses a limit still has the better class, and equal revenues share everything, so
    the running total is over the different revenues.
    """
    products = written(revenue_by_product(items).select("product_id", F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue")), "revenues")
    total = products.agg(F.coalesce(F.sum("revenue"), F.lit(0))).scalar()
    order = [F.col("revenue").desc()]
    levels = products.groupBy("revenue").agg(F.sum("revenue").alias("joint"))
    running = running_totals(in_ranges(levels, [], order), [], order, {"reached": F.col("joint")})
    before = F.col("reached") - F.col("joint")
    share = lambda limit: F.lit(Decimal(str(limit))) * total
    name = F.when(total == 0, "C").when(before < share(a_share), "A").when(before < share(b_share), "B").otherwise("C")
    classes = running.select("revenue", F.try_divide(F.col("reached").cast("double"), total.cast("double")).alias("cumulative_share"),
                             name.alias("abc_class"))
    return products.join(classes, "revenue").select("product_id", "revenue", "cumulative_share", "abc_class")


def _amounts(items: DataFrame, orders: DataFrame) -> DataFrame:
    """The day and total of every order that has an amount."""
    return (order_totals(items).where(F.col("total").isNotNull()).join(orders.select("order_id", "order_date"), "order_id")
            .select(utc_date("order_date").alias("day"), F.col("total").cast("double").alias("amount")))


def store_daily_amounts(items: DataFrame, orders: DataFrame, target: str) -> DataFrame:
    """Store one summary of the order amounts for each UTC day, from which any longer period can be built."""
    daily = _amounts(items, orders).groupBy("day").agg(
        F.count("*").alias("orders"), F.kll_sketch_agg_double("amount", SKETCH_SIZE).alias("amounts"))
    write_parquet(daily, target)
    return items.sparkSession.read.parquet(target)


def amount_percentiles(daily: DataFrame) -> DataFrame:
    """Percentiles of order amounts for each day and calendar month, from stored daily summaries alone.

    Ranks are right to within half a percent of the period's orders.
    """
    days = daily.select(F.lit("day").alias("period_type"), F.col("day").alias("period_start"), "orders", "amounts")
    months = (daily.groupBy(F.trunc("day", "month").alias("period_start"))
              .agg(F.sum("orders").alias("orders"), F.kll_merge_agg_double("amounts", SKETCH_SIZE).alias("amounts"))
              .select(F.lit("month").alias("period_type"), "period_start", "orders", "amounts"))
    quantiles = [F.kll_sketch_get_quantile_double("amounts", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return days.union(months).select("period_type", "period_start", "orders", *quantiles)


def sales_cube(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame, categories: DataFrame,
               departments: DataFrame) -> DataFrame:
    """Revenue and orders by month, department and customer state, and by every part of these three.

    ``grouped_by`` names the columns that a row is about, so a subtotal differs from a group of nulls. Lines are
    reduced to one row for each combination first, and all subtotals come from those. An order with several
    departments is marked in one of them, which counts it where departments don't matter.
    """
    of_product = (products.join(categories, F.col("product_category_id") == F.col("category_id"), "left")
                  .join(departments, F.col("category_department_id") == F.col("department_id"), "left")
                  .select(F.col("product_id").alias("order_item_product_id"), "department_id"))
    of_order = (orders.join(customers.select(F.col("customer_id").alias("order_customer_id"), "customer_state"), "order_customer_id", "left")
                .select("order_id", utc_month("order_date").alias("order_month"), "customer_state"))
    lines = (items.select(F.col("order_item_order_id").alias("order_id"), "order_item_product_id", "order_item_subtotal")
             .join(of_product, "order_item_product_id", "left").select("order_id", "department_id", "order_item_subtotal"))
    sold = spread(lines, items.count(), "order_id").groupBy("order_id", "department_id").agg(money_sum("order_item_subtotal").alias("revenue"))
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("department_id")) == 1
    columns = ["order_month", "department_id", "customer_state"]
    finest = (sold.withColumn("first", first).join(of_order, "order_id", "left").groupBy(*columns)
              .agg(F.sum("revenue").alias("revenue"), F.count("order_id").alias("in_department"),
                   F.count_if(F.col("first") & F.col("order_id").isNotNull()).alias("in_all")))
    names = F.concat_ws(",", *[F.when(F.grouping(name) == 0, name) for name in columns])
    counted = F.when(F.grouping("department_id") == 0, F.sum("in_department")).otherwise(F.sum("in_all"))
    return (finest.cube(*columns).agg(names.alias("grouped_by"), F.sum("revenue").cast(MONEY).alias("revenue"), counted.alias("orders"))
            .select("grouped_by", *columns, "revenue", "orders"))


def store_by_order(orders: DataFrame, items: DataFrame, names: tuple[str, str], buckets: int) -> tuple[DataFrame, DataFrame]:
    """Save orders and their lines as catalog tables with these ``names``, both laid out by order id."""
    save_bucketed_table(orders, names[0], "order_id", buckets)
    save_bucketed_table(items, names[1], "order_item_order_id", buckets)
    return orders.sparkSession.table(names[0]), orders.sparkSession.table(names[1])


def orders_with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every order with the list of its lines by id, each once; an order without lines has an empty list.

    On the tables of :func:`store_by_order`, neither side is shuffled.
    """
    line = F.struct("order_item_id", "order_item_product_id", "order_item_quantity", "order_item_subtotal")
    lines = items.groupBy(F.col("order_item_order_id").alias("order_id")).agg(F.array_sort(F.collect_set(line)).alias("items"))
    return (orders.hint("merge").join(lines, "order_id", "left")
            .select("order_id", "order_date", "order_customer_id", "order_status", F.coalesce("items", F.array().cast(lines.schema["items"].dataType)).alias("items")))


def product_recommendations(orders: DataFrame, items: DataFrame, products: DataFrame, count: int = 5, related: int = 20,
                            min_support: float = 0.0001) -> DataFrame:
    """For every ordering customer, ``count`` known products that they haven't bought, likeliest first.

    Each product that a customer has bought speaks for the ``related`` products found most often with it in all orders, with
    the share of its orders that hold them too. Best-sellers fill up what is missing; they score below 0.
    """
    bought = (items.select(F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product_id"))
              .join(products.select("product_id"), "product_id").join(orders.select("order_id", F.col("order_customer_id").alias("customer_id")), "order_id"))
    bought = written(bought.where("customer_id is not null").select("customer_id", "product_id").distinct(), "bought")
    # There are at most so many frequent pairs as an order's products and min_support allow, however large the tables are.
    pairs = written(products_bought_together(items, min_support), "pairs")
    both = pairs.select(F.inline(F.array(F.struct(F.col("product_a").alias("product_id"), F.col("product_b").alias("other"), "orders"),
                                         F.struct(F.col("product_b").alias("product_id"), F.col("product_a").alias("other"), "orders"))))
    held = (items.select(F.col("order_item_product_id").alias("product_id"), "order_item_order_id")
            .join(F.broadcast(both.select("product_id").distinct()), "product_id", "left_semi")
            .groupBy("product_id").agg(F.count_distinct("order_item_order_id").alias("held")))
    closest = F.row_number().over(Window.partitionBy("product_id").orderBy(F.col("orders").desc(), "other"))
    near = (both.withColumn("place", closest).where(F.col("place") <= related).join(held, "product_id")
            .join(products.select(F.col("product_id").alias("other")), "other", "left_semi")
            .select("product_id", F.struct(F.col("other").alias("product_id"), (F.col("orders") / F.col("held")).alias("score"), F.lit(False).alias("had")).alias("offer")))
    popular = [row.product_id for row in bought.groupBy("product_id").count().orderBy(F.col("count").desc(), "product_id").limit(10 * count).collect()]
    sellers = F.array(*map(F.lit, popular)).cast("array<bigint>")
    # Only these products are ever offered. Each says of its buyers that they have it, and what else is likely.
    own = (both.select("product_id").union(bought.sparkSession.range(1).select(F.explode(sellers))).distinct()
           .select("product_id", F.struct("product_id", F.lit(0.0).alias("score"), F.lit(True).alias("had")).alias("offer")))
    says = written(own.union(near).groupBy("product_id").agg(F.collect_list("offer").alias("offers")), "related-products")
    offers = (spread(bought.join(F.broadcast(says.select("product_id")), "product_id", "left_semi"), bought.count(), "customer_id")
              .join(F.broadcast(says), "product_id").select("customer_id", F.inline("offers"))
              .groupBy("customer_id", "product_id").agg(F.sum("score").alias("score"), F.bool_or("had").alias("had")))
    best = F.array_sort(F.collect_list(F.when(~F.col("had"), F.struct((-F.col("score")).alias("below"), "product_id"))))
    known = offers.groupBy("customer_id").agg(F.slice(best, 1, count).alias("likely"), F.collect_set(
        F.when(F.col("had") & F.array_contains(sellers, F.col("product_id")), F.col("product_id"))).alias("had"))
    customers = orders.select(F.col("order_customer_id").alias("customer_id")).where("customer_id is not null").distinct()
    taken = F.concat(F.coalesce("had", F.array().cast("array<bigint>")), F.coalesce("likely.product_id", F.array().cast("array<bigint>")))
    ranked = F.transform(sellers, lambda product, at: F.struct((at + 1.0).cast("double").alias("below"), product.alias("product_id")))
    filling = F.filter(ranked, lambda seller: ~F.array_contains(F.col("taken"), seller["product_id"]))
    offered = F.slice(F.concat(F.coalesce("likely", F.filter(ranked, lambda _: F.lit(False))), filling), 1, count)
    return (customers.join(known, "customer_id", "left").withColumn("taken", taken)
            .select("customer_id", F.posexplode(offered).alias("at", "offer"))
            .select("customer_id", (F.col("at") + 1).alias("rank"), "offer.product_id", (-F.col("offer.below")).alias("score")))


def revenue_trend(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's revenue on every day of the calendar, and the average of the last seven days.

    The calendar runs from the first to the last UTC day with a sale and is the same for all categories.
    """
    days = orders.select(F.col("order_id").alias("order_item_order_id"), utc_date("order_date").alias("day"))
    categories = products.where(F.col("product_category_id").isNotNull()).select(
        F.col("product_id").alias("order_item_product_id"), F.col("product_category_id").alias("category_id"))
    per_product = (items.join(days, "order_item_order_id").groupBy("order_item_product_id", "day")
                   .agg(money_sum("order_item_subtotal").alias("revenue")))
    sold = written(per_product.join(categories, "order_item_product_id").groupBy("category_id", "day")
                   .agg(F.sum("revenue").alias("revenue")), "daily-revenue")
    first, last = sold.agg(F.min("day"), F.max("day")).first()
    calendar = sold.select("category_id").distinct().select(
        "category_id", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"))
    revenue = F.coalesce("revenue", F.lit(0)).cast(MONEY)
    week = Window.partitionBy("category_id").orderBy("day").rowsBetween(-6, Window.currentRow)
    filled = calendar.join(sold, ["category_id", "day"], "left").select("category_id", "day", revenue.alias("revenue"))
    return filled.withColumn("average_7d", F.sum("revenue").over(week).cast("double") / F.count("*").over(week))


def order_backlog_per_day(feed: DataFrame) -> DataFrame:
    """How many orders stood in each status at the end of every UTC day.

    An order counts from its first record on, in the status received last. Each change of a status counts
    one up and one down, and the days add up from there, so orders aren't repeated for every day.
    """
    received = feed.where(F.col("received_at").isNotNull()).withColumn("day", utc_date("received_at"))
    last = received.groupBy("order_id", "day").agg(F.max(F.struct("received_at", "order_status")).alias("last"))
    status, by_day = F.col("last.order_status"), Window.partitionBy("order_id").orderBy("day")
    moves = last.select("day", F.array(F.struct(status.alias("order_status"), F.lit(1).alias("change")),
                                       F.struct(F.lag(status).over(by_day).alias("order_status"), F.lit(-1).alias("change"))).alias("moves"))
    changes = written(moves.select("day", F.inline("moves")).where("order_status is not null").groupBy("order_status", "day")
                      .agg(F.sum("change").alias("change")), "status-changes")
    end = F.lit(received.agg(F.max("day")).first()[0]).cast("date")
    by_status = Window.partitionBy("order_status").orderBy("day")
    levels = changes.select("order_status", "day", F.sum("change").over(by_status).alias("orders"),
                            F.coalesce(F.date_sub(F.lead("day").over(by_status), 1), end).alias("until"))
    return levels.where("orders > 0").select(F.explode(F.sequence("day", "until")).alias("day"), "order_status", "orders")


def _fifths(customers: DataFrame, value: str, score: str, count: int) -> DataFrame:
    """For each different ``value``, a score from 1 to 5 by the share of customers below it."""
    levels, order = customers.groupBy(value).agg(F.count("*").alias("here")), [F.col(value).asc()]
    below = running_totals(in_ranges(levels, [], order), [], order, {"reached": F.col("here")})
    return below.select(value, (F.floor(5 * (F.col("reached") - F.col("here")) / F.lit(count)) + 1).cast("int").alias(score))


def customer_rfm_segments(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every ordering customer with scores from 1 to 5 for how recently, how often and for how much they ordered.

    A score tells in which fifth of all customers the value lies; equal values have equal scores.
    """
    lines = spread(items.select("order_item_order_id", "order_item_subtotal"), items.count(), "order_item_order_id")
    totals = orders.where(F.col("order_customer_id").isNotNull()).join(order_totals(lines), "order_id", "left")
    customers = written(totals.groupBy(F.col("order_customer_id").alias("customer_id")).agg(
        F.max("order_date").alias("last_order"), F.count("*").alias("orders"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(MONEY).alias("spend")), "customers")
    scores, count = {"last_order": "recency_score", "orders": "frequency_score", "spend": "spend_score"}, customers.count()
    scored = customers
    for value, score in scores.items():
        scored = scored.join(_fifths(customers, value, score, count), value)
    return scored.select("customer_id", *scores, *scores.values())


def customer_export_changes(lines: DataFrame, customers: DataFrame, quarantine: str | None = None) -> DataFrame:
    """What a customer export would change: ``new``, ``missing`` and ``changed`` customers, and those whose lines
    contradict each other (``conflict``). Equal customers are left out.

    An empty text counts as null. With ``quarantine``, unreadable lines are written there unchanged.
    """
    exported, rejects = parse_customer_lines(lines)
    if quarantine:
        write_parquet(rejects, quarantine)
    names = [field.name for field in CUSTOMERS.fields[1:]]
    whole = lambda side: F.struct(*[F.nullif(name, F.lit("")).alias(name) for name in names]).alias(side)
    # The smallest and the greatest version of a customer tell whether all are equal, however many lines there are.
    versions = (exported.select("customer_id", whole("line")).groupBy("customer_id")
                .agg(F.min("line").alias("line"), F.max("line").alias("other")))
    both = versions.join(customers.select("customer_id", whole("known")), "customer_id", "full")
    differing: list[Column] = [F.when(~F.col(f"line.{name}").eqNullSafe(F.col(f"known.{name}")), name) for name in names]
    change = (F.when(F.isnull("line"), "missing").when(~F.col("line").eqNullSafe(F.col("other")), "conflict")
              .when(F.isnull("known"), "new").when(~F.col("line").eqNullSafe(F.col("known")), "changed"))
    return (both.select("customer_id", change.alias("change"), F.concat_ws(",", *differing).alias("differing")).where("change is not null")
            .select("customer_id", "change", F.when(F.col("change") == "changed", F.col("differing")).alias("changed_columns")))


def run_order_status_after_days(spark: SparkSession, tables: str, days: int = 7) -> DataFrame:
    return order_status_after_days(*read_tables(spark, tables, "shop_orders", "order_details"), days=days)


def run_product_abc_classes(spark: SparkSession, tables: str, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    return product_abc_classes(*read_tables(spark, tables, "order_items"), a_share=a_share, b_share=b_share)


def run_daily_amount_percentiles(spark: SparkSession, tables: str, summaries: str | None = None) -> DataFrame:
    items, orders = read_tables(spark, tables, "order_items", "shop_orders")
    return amount_percentiles(store_daily_amounts(items, orders, summaries or scratch_path(spark, "daily-amounts")))


def run_sales_cube(spark: SparkSession, tables: str) -> DataFrame:
    return sales_cube(*read_tables(spark, tables, "order_items", "shop_orders", "customers", "products", "categories", "departments"))


def run_orders_with_items_bucketed(spark: SparkSession, tables: str, names: tuple[str, str] | None = None,
                                   buckets: int | None = None) -> DataFrame:
    """``buckets`` is the session's number of shuffle partitions unless given; choose it for files of some 256 MB."""
    run = uuid.uuid4().hex[:12]
    stored = store_by_order(*read_tables(spark, tables, "shop_orders", "order_items"),
                            names or (f"orders_by_order_{run}", f"items_by_order_{run}"),
                            buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return orders_with_items(*stored)


def run_product_recommendations(spark: SparkSession, tables: str, count: int = 5) -> DataFrame:
    return product_recommendations(*read_tables(spark, tables, "shop_orders", "order_items", "products"), count=count)


def run_revenue_trend(spark: SparkSession, tables: str) -> DataFrame:
    return revenue_trend(*read_tables(spark, tables, "order_items", "shop_orders", "products"))


def run_order_backlog_per_day(spark: SparkSession, tables: str) -> DataFrame:
    return order_backlog_per_day(*read_tables(spark, tables, "order_details"))


def run_customer_rfm_segments(spark: SparkSession, tables: str) -> DataFrame:
    return customer_rfm_segments(*read_tables(spark, tables, "shop_orders", "order_items"))


def run_customer_export_changes(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    lines, customers = read_tables(spark, tables, "customer_lines", "customers")
    return customer_export_changes(lines, customers, quarantine or scratch_path(spark, "customer-lines-rejected"))

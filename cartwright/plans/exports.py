"""Conversion jobs: read retail data in one format, compute a result, write it in another.

Each job is a :class:`~cartwright.plans.io.Job`: the tables it reads, a transform from those
tables to a typed result, the result's schema and the output it writes by default (format,
codec, separator, layout, save mode). :func:`run_job` runs any of them with caller-given inputs
and output; the ``run_<job>`` functions run the jobs whose input is the Parquet retail tables
themselves, writing under the cluster's shared scratch folder unless a target is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.functions.calendar import utc_month, utc_unix_day
from cartwright.functions.lines import join_fields
from cartwright.functions.money import money, money_sum, money_text
from cartwright.functions.text import prefix
from cartwright.operators.aggregates import count_by, order_totals
from cartwright.operators.joins import unmatched
from cartwright.operators.periods import in_month, in_year
from cartwright.operators.ranking import dense_rank_top
from cartwright.plans import reports
from cartwright.plans.io import Input, Job, LineLayout, Output, table_inputs
from cartwright.schemas import CUSTOMERS, MONEY, ORDER_ITEMS, ORDERS, PRODUCTS
from cartwright.session import scratch_path

S, L, D, I = T.StringType(), T.LongType(), MONEY, T.IntegerType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


# --- transforms ---------------------------------------------------------------------------------

def order_status(orders: DataFrame) -> DataFrame:
    """Every order's id and status, unchanged."""
    return orders.select("order_id", "order_status")


def orders_of_status_per_customer(orders: DataFrame, customers: DataFrame, status: str = "COMPLETE",
                                  min_orders: int = 1) -> DataFrame:
    """Orders with exactly ``status`` counted per known customer; customers below ``min_orders``
    (and those with none) are left out."""
    counts = (orders.where((F.col("order_status") == status) & F.col("order_customer_id").isNotNull())
              .groupBy(F.col("order_customer_id").alias("customer_id"))
              .agg(F.count(F.lit(1)).alias("count")))
    if min_orders > 1:
        counts = counts.where(F.col("count") >= min_orders)
    return (counts.join(customers.select("customer_id", "customer_fname"), "customer_id")
            .select("customer_id", "customer_fname", "count"))


def max_price_per_category(products: DataFrame) -> DataFrame:
    """Highest price per category (null category its own group), compared as numbers."""
    return (products.groupBy("product_category_id")
            .agg(money(F.max("product_price")).alias("max_price")))


def customers_in_city(customers: DataFrame, city: str = "Caguas") -> DataFrame:
    """Customers whose city equals ``city`` exactly (case and spaces count)."""
    return customers.where(F.col("customer_city") == city)


def leading_fields(customers: DataFrame, n: int = 4) -> DataFrame:
    """The first ``n`` customer columns in table order."""
    return customers.select(*customers.columns[:n])


def customer_short_names(customers: DataFrame, n: int = 3) -> DataFrame:
    """Id, the first ``n`` characters of the first name, and the last name."""
    return customers.select("customer_id", prefix("customer_fname", n).alias("customer_name"), "customer_lname")


def products_above_price(products: DataFrame, price: float = 100) -> DataFrame:
    """Products priced strictly above ``price``; null prices are left out."""
    return products.where(F.col("product_price") > F.lit(price))


def daily_orders_of_status(orders: DataFrame, month: str = "2014-03", status: str = "PENDING_PAYMENT",
                           date_as: str = "unix") -> DataFrame:
    """Orders with exactly ``status`` per UTC day of ``month``; days without any are absent.

    ``date_as`` is ``"unix"`` (the day as Unix seconds of its UTC midnight) or ``"date"``.
    """
    day = utc_unix_day("order_date")
    counted = (in_month(orders.where(F.col("order_status") == status), "order_date", month)
               .groupBy(day.alias("_day")).agg(F.count(F.lit(1)).alias("count")))
    if date_as == "unix":
        order_date = F.col("_day").cast("long") * F.lit(86_400)
    elif date_as == "date":
        order_date = F.date_from_unix_date("_day")
    else:
        raise ValueError("date_as is 'unix' or 'date'")
    return counted.select(order_date.alias("order_date"), "count")


def yearly_customer_orders(orders: DataFrame, customers: DataFrame, year: int = 2013,
                           status: str = "COMPLETE") -> DataFrame:
    """Orders with exactly ``status`` in UTC calendar ``year``, counted per known customer."""
    counts = (in_year(orders.where(F.col("order_status") == status), "order_date", year)
              .where(F.col("order_customer_id").isNotNull())
              .groupBy(F.col("order_customer_id").alias("customer_id"))
              .agg(F.count(F.lit(1)).alias("orders_count")))
    return (counts.join(customers.select("customer_id", "customer_fname", "customer_lname", "customer_state"),
                        "customer_id")
            .select("customer_fname", "customer_lname", "orders_count", "customer_state"))


def high_value_customers(items: DataFrame, orders: DataFrame, customers: DataFrame, amount: float = 200,
                         per: str = "customer") -> DataFrame:
    """Known customers whose exact amount exceeds ``amount`` (strictly).

    ``per="customer"`` sums all lines of all the customer's orders (one row per customer);
    ``per="order"`` takes each order's own total (one row per qualifying order).
    """
    totals = order_totals(items).join(orders.select("order_id", "order_customer_id"), "order_id")
    if per == "customer":
        amounts = (totals.where(F.col("order_customer_id").isNotNull())
                   .groupBy("order_customer_id").agg(money_sum("total").alias("price")))
    elif per == "order":
        amounts = totals.select("order_customer_id", F.col("total").alias("price"))
    else:
        raise ValueError("per is 'customer' or 'order'")
    named = customers.select(F.col("customer_id").alias("order_customer_id"),
                             F.col("customer_fname").alias("fname"), F.col("customer_lname").alias("lname"),
                             F.col("customer_city").alias("city"))
    return amounts.where(F.col("price") > F.lit(amount)).join(named, "order_customer_id").select(
        "fname", "lname", "city", "price")


def customers_named_like(customers: DataFrame, text: str = "Rich") -> DataFrame:
    """Customers whose first name contains ``text`` (case-sensitive), by SQL, ordered by city
    ascending with null cities first."""
    return customers.sparkSession.sql(
        "SELECT customer_fname, customer_lname, customer_city FROM {customers} "
        "WHERE instr(customer_fname, :text) > 0",
        args={"text": text}, customers=customers)


def customers_per_state(customers: DataFrame, prefix: str = "M") -> DataFrame:
    """Customers whose first name starts with ``prefix`` (case-sensitive, untrimmed), per state."""
    return count_by(customers.where(F.col("customer_fname").startswith(prefix)), "customer_state")


def top_priced_per_category(products: DataFrame, n: int = 5, with_rank: bool = False) -> DataFrame:
    """Products at the top ``n`` distinct prices of their category (dense rank, ties kept,
    null prices last)."""
    ranked = dense_rank_top(products, ["product_category_id"], "product_price", n)
    cols = [F.col("product_category_id"), F.col("product_name"), money("product_price").alias("product_price")]
    if with_rank:
        cols.append(F.col("rank"))
    return ranked.select(*cols)


def top_priced_per_category_sql(products: DataFrame, n: int = 5) -> DataFrame:
    """:func:`top_priced_per_category` written in SQL over a catalog table or other source, with
    the rank kept: ``dense_rank() over (partition by category order by price desc)``."""
    return products.sparkSession.sql(
        "SELECT product_category_id, product_name, CAST(product_price AS DECIMAL(18,2)) AS product_price, rank "
        "FROM (SELECT *, dense_rank() OVER (PARTITION BY product_category_id "
        "ORDER BY product_price DESC NULLS LAST) AS rank FROM {products}) WHERE rank <= :n",
        args={"n": n}, products=products)


def priciest_per_category(products: DataFrame) -> DataFrame:
    """Products at the top price of their category, ties kept, with their rank (1)."""
    return top_priced_per_category_sql(products, 1)


def orders_of_status(orders: DataFrame, status: str = "PENDING_PAYMENT") -> DataFrame:
    """Orders whose status is exactly ``status``."""
    return orders.where(F.col("order_status") == status)


def inactive_customers(orders: DataFrame, customers: DataFrame, month: str = "2014-03") -> DataFrame:
    """Customers with no order in the UTC ``month``, as ``fname:lname`` and ``city:state``."""
    active = in_month(orders, "order_date", month)
    return unmatched(customers, active, "customer_id", "order_customer_id").select(
        join_fields(":", ["customer_fname", "customer_lname"]).alias("name"),
        join_fields(":", ["customer_city", "customer_state"]).alias("place"))


def large_orders_per_city(orders: DataFrame, items: DataFrame, customers: DataFrame, amount: float = 100,
                          count: str = "orders", exclude: str = "PENDING") -> DataFrame:
    """Per customer city, large orders whose status is set and does not contain ``exclude``.

    An order is large when its exact total exceeds ``amount``. ``count="orders"`` counts such
    orders; ``count="customers"`` counts distinct customers with at least one.
    """
    kept = orders.where(F.col("order_status").isNotNull() & ~F.col("order_status").contains(exclude))
    large = (order_totals(items).where(F.col("total") > F.lit(amount))
             .join(kept.select("order_id", "order_customer_id"), "order_id")
             .where(F.col("order_customer_id").isNotNull()))
    if count == "orders":
        per_customer = large.groupBy("order_customer_id").agg(F.count(F.lit(1)).alias("n"))
    elif count == "customers":
        per_customer = large.select("order_customer_id").distinct().withColumn("n", F.lit(1))
    else:
        raise ValueError("count is 'orders' or 'customers'")
    cities = customers.select(F.col("customer_id").alias("order_customer_id"), "customer_city")
    return (per_customer.join(cities, "order_customer_id")
            .groupBy("customer_city").agg(F.sum("n").cast("long").alias("count")))


def order_key_values(orders: DataFrame) -> DataFrame:
    """Key ``order_id`` as text; value the four order fields joined by ``|``."""
    return orders.select(F.col("order_id").cast("string").alias("key"), reports.order_line("|").alias("value"))


def customer_name_codes(customers: DataFrame, first: int = 3, last: int = 2) -> DataFrame:
    """``first`` letters of the first name, a colon, ``last`` letters of the last name."""
    return customers.select(join_fields(":", [prefix("customer_fname", first),
                                              prefix("customer_lname", last)]).alias("new_col"))


def sales_facts(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame,
                categories: DataFrame, departments: DataFrame) -> DataFrame:
    """Every order line once, with its order, customer, product, category and department.

    No line is lost: where an id is null or unknown, the columns from there on are null. Products are met first, while lines
    are short. Copies of a line share their order, so they are removed where lines meet orders, without a shuffle of their own.
    """
    placed = orders.join(customers.select(F.col("customer_id").alias("order_customer_id"), "customer_city", "customer_state"),
                         "order_customer_id", "left").withColumn("order_month", utc_month("order_date"))
    named = products.select(F.col("product_id").alias("order_item_product_id"), "product_name", "product_category_id")
    lines = (items.withColumnRenamed("order_item_order_id", "order_id").join(named, "order_item_product_id", "left")
             .repartition("order_id").dropDuplicates(["order_id", "order_item_id"]))
    return (lines.join(placed, "order_id", "left")
            .join(categories, F.col("product_category_id") == F.col("category_id"), "left")
            .join(departments, F.col("category_department_id") == F.col("department_id"), "left")
            .select("order_item_id", "order_id", "order_date", "order_status", F.col("order_customer_id").alias("customer_id"),
                    "customer_city", "customer_state", F.col("order_item_product_id").alias("product_id"), "product_name",
                    "category_name", "department_name", F.col("order_item_quantity").alias("quantity"),
                    F.col("order_item_subtotal").alias("subtotal"), "order_month"))


def unchanged(df: DataFrame) -> DataFrame:
    """The input as it is (format conversion jobs)."""
    return df


# --- line layouts ---------------------------------------------------------------------------------

def _pattern_layout(fields: list[tuple[str, T.DataType]], pattern: str, fmt) -> LineLayout:
    """Lines made by ``fmt``; read back with one regular-expression group per field (an empty
    group is null)."""
    def parse(raw: DataFrame) -> DataFrame:
        cols = []
        for i, (name, dtype) in enumerate(fields, start=1):
            part = F.nullif(F.regexp_extract("value", pattern, i), F.lit(""))
            cols.append((part if isinstance(dtype, T.StringType) else part.try_cast(dtype)).alias(name))
        return raw.select(*cols)
    return LineLayout(format=fmt, parse=parse)


# `category|max_price`, price with two decimals.
MAX_PRICE_LINES = _pattern_layout(
    [("product_category_id", L), ("max_price", D)], r"^([^|]*)\|([^|]*)\z",
    lambda df: df.withColumn("value", join_fields("|", ["product_category_id", money_text("max_price")])))

# `category|name|price|rank`; the name may itself contain `|`.
PRICIEST_LINES = _pattern_layout(
    [("product_category_id", L), ("product_name", S), ("product_price", D), ("rank", I)],
    r"^([^|]*)\|(.*)\|([^|]*)\|([^|]*)\z",
    lambda df: df.withColumn("value", join_fields("|", ["product_category_id", "product_name",
                                                        money_text("product_price"), "rank"])))

# `category|name|price`.
TOP_PRICED_LINES = _pattern_layout(
    [("product_category_id", L), ("product_name", S), ("product_price", D)],
    r"^([^|]*)\|(.*)\|([^|]*)\z",
    lambda df: df.withColumn("value", join_fields("|", ["product_category_id", "product_name",
                                                        money_text("product_price")])))

# `product_id:revenue`.
REVENUE_LINES = _pattern_layout(
    [("product_id", L), ("revenue", D)], r"^([^:]*):(.*)\z",
    lambda df: df.withColumn("value", join_fields(":", ["product_id", money_text("revenue")])))

# `fname<TAB>lname:city`.
NAMED_LIKE_LINES = _pattern_layout(
    [("customer_fname", S), ("customer_lname", S), ("customer_city", S)],
    r"^([^\t]*)\t([^:]*):(.*)\z",
    lambda df: df.withColumn("value", F.concat(F.coalesce("customer_fname", F.lit("")), F.lit("\t"),
                                               join_fields(":", ["customer_lname", "customer_city"]))))

# An order as `id|yyyy-MM-dd HH:mm:ss|customer|status`, the result already being the line.
ORDER_LINES = LineLayout(format=lambda df: df, parse=lambda raw: raw)


# --- the jobs -------------------------------------------------------------------------------------

FIRST_NAMES = _schema(("customer_id", L), ("customer_fname", S), ("count", L))
HIGH_VALUE = _schema(("fname", S), ("lname", S), ("city", S), ("price", D))
CITY_COUNTS = _schema(("customer_city", S), ("count", L))


def _tsv_lines() -> dict[str, Input]:
    return {"customers": Input("", "lines", sep="\t")}


JOBS: dict[str, Job] = {}


def _job(name: str, doc: str, tables, transform, result, output: Output, **kw) -> Job:
    job = Job(name=name, doc=doc, tables=tuple(tables), transform=transform, result=result, output=output, **kw)
    JOBS[name] = job
    return job


ORDER_STATUS_EXPORT = _job(
    "order_status_export", "Order ids and statuses from headerless CSV orders to gzip Parquet; fails if the target exists.",
    ["shop_orders"], order_status, _schema(("order_id", L), ("order_status", S)),
    Output("", "parquet", compression="gzip", mode="errorifexists"),
    inputs={"shop_orders": Input("", "csv")})

ORDERS_PER_CUSTOMER = _job(
    "orders_per_customer", "Orders of one status per known customer, as JSON ordered by count.",
    ["shop_orders", "customers"], orders_of_status_per_customer, FIRST_NAMES, Output("", "json"),
    inputs={"shop_orders": Input("", "csv"), "customers": Input("", "csv")},
    order_by=lambda: [F.col("count").asc()])

REPEAT_CUSTOMERS = _job(
    "repeat_customers", "Customers with at least min_orders orders of one status, as JSON ordered by count.",
    ["shop_orders", "customers"], lambda o, c, status="COMPLETE", min_orders=4:
        orders_of_status_per_customer(o, c, status, min_orders),
    FIRST_NAMES, Output("", "json"),
    inputs={"shop_orders": Input("", "csv"), "customers": Input("", "csv")},
    order_by=lambda: [F.col("count").asc()])

MAX_PRICE_PER_CATEGORY = _job(
    "max_price_per_category", "Highest price per category as one gzip file of `category|price` lines, price descending.",
    ["products"], max_price_per_category, _schema(("product_category_id", L), ("max_price", D)),
    Output("", "text", compression="gzip", single_file=True),
    inputs={"products": Input("", "parquet")}, lines=MAX_PRICE_LINES,
    order_by=lambda: [F.col("max_price").desc_nulls_last()])

CITY_CUSTOMERS_AVRO = _job(
    "city_customers_avro", "Customers of one city from a tab-separated export to deflate Avro.",
    ["customers"], lambda c, city="Caguas": customers_in_city(c, city), CUSTOMERS,
    Output("", "avro", compression="deflate"), inputs=_tsv_lines())

CITY_CUSTOMERS_JSON = _job(
    "city_customers_json", "Customers of one city from a tab-separated export to JSON lines.",
    ["customers"], lambda c, city="Brownsville": customers_in_city(c, city), CUSTOMERS,
    Output("", "json"), inputs=_tsv_lines())

CITY_CUSTOMERS_DEFAULT_FORMAT = _job(
    "city_customers_default_format", "Customers of one city from a tab-separated export to the session's default format.",
    ["customers"], lambda c, city="Brownsville": customers_in_city(c, city), CUSTOMERS,
    Output("", "default"), inputs=_tsv_lines())

LEADING_FIELDS_EXPORT = _job(
    "leading_fields_export", "The first n customer fields of a tab-separated export as `|`-separated lines.",
    ["customers"], leading_fields, lambda n=4, **_: T.StructType(CUSTOMERS.fields[:n]),
    Output("", "text", sep="|"), inputs=_tsv_lines())

CUSTOMER_SHORT_NAMES = _job(
    "customer_short_names", "Id, shortened first name and last name of Avro customers as bzip2 tab-separated lines.",
    ["customers"], customer_short_names, _schema(("customer_id", L), ("customer_name", S), ("customer_lname", S)),
    Output("", "text", sep="\t", compression="bzip2"), inputs={"customers": Input("", "avro")})

PRODUCTS_ABOVE_PRICE = _job(
    "products_above_price", "Products above a price, from a catalog table to uncompressed Parquet.",
    ["products"], products_above_price, PRODUCTS, Output("", "parquet", compression="none"),
    inputs={"products": Input("product_replica", "table")})

DAILY_PENDING_ORDERS = _job(
    "daily_pending_orders", "Pending-payment orders per day of a month, days as Unix seconds, Parquet to JSON.",
    ["shop_orders"], daily_orders_of_status, _schema(("order_date", L), ("count", L)), Output("", "json"),
    inputs={"shop_orders": Input("", "parquet")})

DAILY_PENDING_ORDERS_BY_DATE = _job(
    "daily_pending_orders_by_date", "Pending-payment orders per day of a month, days as dates, Parquet to JSON.",
    ["shop_orders"], lambda o, month="2014-03", status="PENDING_PAYMENT": daily_orders_of_status(o, month, status, "date"),
    _schema(("order_date", T.DateType()), ("count", L)), Output("", "json"),
    inputs={"shop_orders": Input("", "parquet")})

YEARLY_CUSTOMER_ORDERS = _job(
    "yearly_customer_orders", "Complete orders per customer in a year, from Avro to a catalog table partitioned by state.",
    ["shop_orders", "customers"], yearly_customer_orders,
    _schema(("customer_fname", S), ("customer_lname", S), ("orders_count", L), ("customer_state", S)),
    Output("customer_order", "table", mode="errorifexists", partition_by=("customer_state",)),
    inputs={"shop_orders": Input("", "avro"), "customers": Input("", "avro")})

HIGH_VALUE_CUSTOMERS = _job(
    "high_value_customers", "Customers whose summed orders exceed an amount, tab-separated input to CSV with a header.",
    ["order_items", "shop_orders", "customers"], high_value_customers, HIGH_VALUE,
    Output("", "csv", header=True),
    inputs={t: Input("", "csv", sep="\t") for t in ("order_items", "shop_orders", "customers")})

HIGH_VALUE_ORDERS = _job(
    "high_value_orders", "Orders whose total exceeds an amount with their customer, tab-separated input to CSV with a header.",
    ["order_items", "shop_orders", "customers"],
    lambda i, o, c, amount=200: high_value_customers(i, o, c, amount, per="order"), HIGH_VALUE,
    Output("", "csv", header=True),
    inputs={t: Input("", "csv", sep="\t") for t in ("order_items", "shop_orders", "customers")})

CUSTOMERS_NAMED_LIKE = _job(
    "customers_named_like", "Customers whose first name contains a text, by SQL over a catalog table, as `fname<TAB>lname:city` lines by city.",
    ["customers"], customers_named_like,
    _schema(("customer_fname", S), ("customer_lname", S), ("customer_city", S)),
    Output("", "text"), inputs={"customers": Input("customers_hive", "table")}, lines=NAMED_LIKE_LINES,
    order_by=lambda: [F.col("customer_city").asc_nulls_first()])

CUSTOMERS_PER_STATE = _job(
    "customers_per_state", "Customers with a first-name prefix per state, from `|`-separated text to a gzip Parquet catalog table.",
    ["customers"], customers_per_state, _schema(("customer_state", S), ("count", L)),
    Output("customer_m", "table", compression="gzip", mode="errorifexists"),
    inputs={"customers": Input("", "csv", sep="|")})

PRICIEST_PER_CATEGORY = _job(
    "priciest_per_category", "The most expensive products of each category, ties kept, as `category|name|price|rank` lines.",
    ["products"], priciest_per_category,
    _schema(("product_category_id", L), ("product_name", S), ("product_price", D), ("rank", I)),
    Output("", "text"), inputs={"products": Input("product_replica", "table")}, lines=PRICIEST_LINES)

TOP_PRICED_PER_CATEGORY = _job(
    "top_priced_per_category", "Products at the top n distinct prices of each category as `category|name|price` lines.",
    ["products"], top_priced_per_category,
    _schema(("product_category_id", L), ("product_name", S), ("product_price", D)),
    Output("", "text"), inputs={"products": Input("product_replica", "table")}, lines=TOP_PRICED_LINES)

PENDING_ORDERS_EXPORT = _job(
    "pending_orders_export", "Orders of one status, Parquet to gzip JSON lines.",
    ["shop_orders"], orders_of_status, ORDERS, Output("", "json", compression="gzip"),
    inputs={"shop_orders": Input("", "parquet")})

TOP_PRODUCTS_BY_REVENUE = _job(
    "top_products_by_revenue", "The k known products with the highest revenue as `id:revenue` lines, revenue descending.",
    ["order_items", "products"], reports.top_products_by_revenue, _schema(("product_id", L), ("revenue", D)),
    Output("", "text"), inputs={"order_items": Input("", "csv"), "products": Input("", "csv")},
    lines=REVENUE_LINES)

PRODUCT_REVENUE = _job(
    "product_revenue", "Revenue of every known product that sold as `id:revenue` lines.",
    ["order_items", "products"], reports.product_revenue, _schema(("product_id", L), ("revenue", D)),
    Output("", "text"), inputs={"order_items": Input("", "csv"), "products": Input("", "csv")},
    lines=REVENUE_LINES)

INACTIVE_CUSTOMERS = _job(
    "inactive_customers", "Customers with no order in a month as name and place strings, Avro to JSON.",
    ["shop_orders", "customers"], inactive_customers, _schema(("name", S), ("place", S)), Output("", "json"),
    inputs={"shop_orders": Input("", "avro"), "customers": Input("", "avro")})

LARGE_ORDERS_PER_CITY = _job(
    "large_orders_per_city", "Large non-pending orders per customer city, CSV to deflate tab-separated text.",
    ["shop_orders", "order_items", "customers"], large_orders_per_city, CITY_COUNTS,
    Output("", "csv", sep="\t", compression="deflate"),
    inputs={t: Input("", "csv") for t in ("shop_orders", "order_items", "customers")})

LARGE_ORDER_CUSTOMERS_PER_CITY = _job(
    "large_order_customers_per_city", "Distinct customers with a large non-pending order per city, CSV to deflate tab-separated text.",
    ["shop_orders", "order_items", "customers"],
    lambda o, i, c, amount=100, exclude="PENDING": large_orders_per_city(o, i, c, amount, "customers", exclude),
    CITY_COUNTS, Output("", "csv", sep="\t", compression="deflate"),
    inputs={t: Input("", "csv") for t in ("shop_orders", "order_items", "customers")})

ORDERS_SEQUENCEFILE = _job(
    "orders_sequencefile", "Orders as Text key/value records keyed by order id, Parquet to an uncompressed SequenceFile.",
    ["shop_orders"], order_key_values, _schema(("key", S), ("value", S)), Output("", "sequencefile"),
    inputs={"shop_orders": Input("", "parquet")})

CUSTOMER_NAME_CODES = _job(
    "customer_name_codes", "Name codes of XML customers as XML with root persons and row tag person.",
    ["customers"], customer_name_codes, _schema(("new_col", S)),
    Output("", "xml", root_tag="persons", row_tag="person"),
    inputs={"customers": Input("", "xml", row_tag="customer")})

EXPORT_ORDER_ITEMS_JSON = _job(
    "export_order_items_json", "Order items from headerless CSV to JSON lines.",
    ["order_items"], unchanged, ORDER_ITEMS, Output("", "json"), inputs={"order_items": Input("", "csv")})

EXPORT_CUSTOMERS_XML = _job(
    "export_customers_xml", "All customers to XML with root customers and row tag customer.",
    ["customers"], unchanged, CUSTOMERS, Output("", "xml", root_tag="customers", row_tag="customer"),
    inputs={"customers": Input("", "parquet")})

CUSTOMERS_PARTITIONED_BY_STATE = _job(
    "customers_partitioned_by_state", "All customers as Parquet with one folder per state.",
    ["customers"], unchanged, CUSTOMERS, Output("", "parquet", partition_by=("customer_state",)),
    inputs={"customers": Input("", "parquet")})

SALES_FACT_TABLE = _job(
    "sales_fact_table", "All order lines with their order, customer, product, category and department, as Parquet by month.",
    ["order_items", "shop_orders", "customers", "products", "categories", "departments"], sales_facts,
    _schema(("order_item_id", L), ("order_id", L), ("order_date", T.TimestampType()), ("order_status", S), ("customer_id", L),
            ("customer_city", S), ("customer_state", S), ("product_id", L), ("product_name", S), ("category_name", S),
            ("department_name", S), ("quantity", I), ("subtotal", T.DoubleType()), ("order_month", S)),
    Output("", "parquet", partition_by=("order_month",), few_folders=True),
    inputs={"order_items": Input("", "parquet"), "shop_orders": Input("", "parquet"),
            **{t: Input("", "avro") for t in ("customers", "products", "categories", "departments")}})

APPLY_ORDER_FEED = _job(
    "apply_order_feed", "Orders brought up to date from the delivery feed, as Parquet.",
    ["shop_orders", "order_details"], reports.updated_orders, ORDERS, Output("", "parquet"),
    inputs={"shop_orders": Input("", "parquet"), "order_details": Input("", "parquet")})

REGISTER_PRODUCT_REPLICA = _job(
    "register_product_replica", "Products from headerless CSV published as the catalog table product_replica.",
    ["products"], unchanged, PRODUCTS, Output("product_replica", "table"),
    inputs={"products": Input("", "csv")})

ORDERS_TO_LINES = _job(
    "orders_to_lines", "Every order as one delimited line with a null token.",
    ["shop_orders"], reports.orders_to_lines, _schema(("value", S)), Output("", "text"),
    inputs={"shop_orders": Input("", "parquet")}, lines=ORDER_LINES)

ORDER_MONTH_KEYS = _job(
    "order_month_keys", "Month and month|customer keys of JSON feed records, in a chosen zone.",
    ["order_details"], reports.order_month_keys, _schema(("month", I), ("month_key", S)), Output("", "json"),
    inputs={"order_details": Input("", "json")})


def run_job(spark: SparkSession, name: str, inputs: dict[str, Input], output: Output, **params) -> DataFrame:
    """Run the job called ``name`` with the given inputs (one per table it reads) and output."""
    if name not in JOBS:
        raise KeyError(f"unknown job {name!r}; known jobs: {', '.join(sorted(JOBS))}")
    return JOBS[name].run(spark, inputs, output, **params)


def _from_tables(spark: SparkSession, job: Job, tables: str, target: str | None, **params) -> DataFrame:
    inputs = table_inputs(tables, job.tables)
    out = job.output.but(path=target or scratch_path(spark, job.name))
    return job.run(spark, inputs, out, **params)


# --- jobs over the Parquet retail tables ----------------------------------------------------------

def run_max_price_per_category(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    return _from_tables(spark, MAX_PRICE_PER_CATEGORY, tables, target)


def run_daily_pending_orders(spark: SparkSession, tables: str, target: str | None = None,
                             month: str = "2014-03") -> DataFrame:
    return _from_tables(spark, DAILY_PENDING_ORDERS, tables, target, month=month)


def run_daily_pending_orders_by_date(spark: SparkSession, tables: str, target: str | None = None,
                                     month: str = "2014-03") -> DataFrame:
    return _from_tables(spark, DAILY_PENDING_ORDERS_BY_DATE, tables, target, month=month)


def run_pending_orders_export(spark: SparkSession, tables: str, target: str | None = None,
                              status: str = "PENDING_PAYMENT") -> DataFrame:
    return _from_tables(spark, PENDING_ORDERS_EXPORT, tables, target, status=status)


def run_orders_sequencefile(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    return _from_tables(spark, ORDERS_SEQUENCEFILE, tables, target)


def run_export_customers_xml(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    return _from_tables(spark, EXPORT_CUSTOMERS_XML, tables, target)


def run_customers_partitioned_by_state(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    return _from_tables(spark, CUSTOMERS_PARTITIONED_BY_STATE, tables, target)


def run_sales_fact_table(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    return _from_tables(spark, SALES_FACT_TABLE, tables, target)


def run_apply_order_feed(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    return _from_tables(spark, APPLY_ORDER_FEED, tables, target)


def run_orders_to_lines(spark: SparkSession, tables: str, target: str | None = None, sep: str = "|",
                        null_token: str = "") -> DataFrame:
    return _from_tables(spark, ORDERS_TO_LINES, tables, target, sep=sep, null_token=null_token)

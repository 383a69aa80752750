"""Declared schemas of the retail tables.

Every reader in :mod:`cartwright.sources` applies one of these, so no job depends on schema
inference and zip codes, ids and money keep their types whatever the input format.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Money is exact: two-decimal amounts are summed as decimals, never as doubles.
MONEY = T.DecimalType(18, 2)

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("department_name", T.StringType()),
])

CATEGORIES = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("category_department_id", T.LongType()),
    T.StructField("category_name", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_category_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("product_price", T.DoubleType()),
    T.StructField("product_image", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_fname", T.StringType()),
    T.StructField("customer_lname", T.StringType()),
    T.StructField("customer_email", T.StringType()),
    T.StructField("customer_password", T.StringType()),
    T.StructField("customer_street", T.StringType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("customer_state", T.StringType()),
    T.StructField("customer_zipcode", T.StringType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.TimestampType()),
    T.StructField("order_customer_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_item_order_id", T.LongType()),
    T.StructField("order_item_product_id", T.LongType()),
    T.StructField("order_item_quantity", T.IntegerType()),
    T.StructField("order_item_subtotal", T.DoubleType()),
    T.StructField("order_item_product_price", T.DoubleType()),
])

# The order feed as delivered: order_date is raw text in several layouts.
ORDER_FEED = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("order_customer_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

# The order feed after parsing: order_date replaced by a real UTC instant.
PARSED_ORDER_FEED = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_ts", T.TimestampType()),
    T.StructField("order_customer_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

# What visitors do in the shop: timestamps without a zone, and properties as free-form JSON text.
EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

# One raw line of a delimited export.
LINES = T.StructType([T.StructField("value", T.StringType())])

# Table name -> declared schema, for loading a folder of retail tables.
RETAIL_TABLES: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_details": ORDER_FEED,
    "customer_lines": LINES,
    "events": EVENTS,
}


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string, as accepted by ``DataFrameReader.schema``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)

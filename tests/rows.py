"""Small hand-built retail tables with edge cases: ties, nulls, period ends, exact thresholds,
dangling references and repeated rows. All names, cities and amounts are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cartwright.schemas import CATEGORIES, CUSTOMERS, DEPARTMENTS, ORDER_FEED, ORDER_ITEMS, ORDERS, PRODUCTS


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def customers(spark: SparkSession) -> DataFrame:
    rows = [
        (3, "Richard", "Plaza", "XXXXXXXXX", "XXXXXXXXX", "1 Main St", "Francisco", "CA", "94016"),
        (4, "Rich", "Smith", "XXXXXXXXX", "XXXXXXXXX", "2 Main St", "Chicago", "IL", "60601"),
        (5, "Al", "O", "XXXXXXXXX", "XXXXXXXXX", "3 Main St", "Caguas", "PR", "00725"),
        (6, "Aldrich", None, "XXXXXXXXX", "XXXXXXXXX", "4 Main St", "Chicago", "IL", "60601-1234"),
        (21, "Andrew", "Smith", "XXXXXXXXX", "XXXXXXXXX", "5 Main St", "Caguas", "PR", "00725"),
        (111, "Mary", "Jons", "XXXXXXXXX", "XXXXXXXXX", "6 Main St", "Brownsville", "TX", "78520"),
        (112, " Mary ", "Ñúñez", None, None, "7 Main St", "caguas", None, "00601"),
        (113, None, "Li", "XXXXXXXXX", "XXXXXXXXX", "8 Main St", None, "PR", "00601"),
    ]
    return spark.createDataFrame(rows, CUSTOMERS)


def orders(spark: SparkSession) -> DataFrame:
    rows = [
        (1, utc("2014-03-01 00:00:00"), 21, "PENDING_PAYMENT"),
        (2, utc("2014-03-31 23:59:59"), 21, "PENDING_PAYMENT"),
        (3, utc("2014-04-01 00:00:00"), 111, "PENDING_PAYMENT"),
        (4, utc("2014-03-15 00:00:00"), 3, "PENDING"),
        (5, utc("2013-01-01 00:00:00"), 4, "COMPLETE"),
        (6, utc("2013-12-31 00:00:00"), 4, "COMPLETE"),
        (7, utc("2014-01-01 00:00:00"), 4, "COMPLETE"),
        (8, utc("2014-03-10 00:00:00"), None, "COMPLETE"),
        (9, utc("2014-03-11 00:00:00"), 999, "complete"),
        (10, utc("2014-03-12 12:00:00"), 6, "PENDING_PAYMENT "),
        (11, utc("2014-02-28 23:59:59"), 6, None),
    ]
    return spark.createDataFrame(rows, ORDERS)


def order_items(spark: SparkSession) -> DataFrame:
    rows = [
        (1, 5, 1, 1, 150.00, 150.00),
        (2, 6, 2, 1, 150.00, 150.00),
        (3, 7, 3, 1, 100.00, 100.00),
        (4, 4, 1, 2, 300.00, 150.00),
        (4, 4, 1, 2, 300.00, 150.00),
        (5, 9, 2, 1, 100.00, 100.00),
        (6, 10, 2, 1, 0.10, 0.10),
        (7, 10, 2, 1, 0.20, 0.20),
        (8, 42, 1, 1, 50.00, 50.00),
        (9, 5, None, 1, 10.00, 10.00),
        (10, 5, 77, None, None, 5.00),
    ]
    return spark.createDataFrame(rows, ORDER_ITEMS)


def products(spark: SparkSession) -> DataFrame:
    rows = [
        (1, 1, "ball", "", 150.00, "http://img/1.jpg"),
        (2, 1, "bat", None, 150.00, ""),
        (3, 1, "cap", "a, \"quoted\" text", 100.00, ""),
        (4, 1, "net", "", 99.99, ""),
        (5, 2, "mat", "", None, ""),
        (6, None, "glove", "", 20.00, ""),
        (7, 99, "odd|name", "", 5.00, ""),
    ]
    return spark.createDataFrame(rows, PRODUCTS)


def categories(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(1, 10, "Balls"), (2, 10, "Mats"), (3, 77, "Orphans")], CATEGORIES)


def departments(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(10, "Sports "), (11, "Garden")], DEPARTMENTS)


def order_feed(spark: SparkSession) -> DataFrame:
    rows = [
        (1, "2014-03-01 00:00:00.0", 21, "PENDING_PAYMENT", utc("2014-03-01 05:00:00")),
        (1, "2014-03-01 00:00:00.0", 21, "PENDING_PAYMENT", utc("2014-03-01 05:00:00")),
        (1, "2014-03-01T00:00:00Z", 21, "COMPLETE", utc("2014-03-03 00:00:01")),
        (2, "1393632000000", 21, "CLOSED", utc("2014-03-01 00:00:00")),
        (2, "1393632000000", 21, "ON_HOLD", utc("2014-03-01 00:00:00")),
        (3, "", 111, "COMPLETE", utc("2014-03-02 00:00:00")),
        (4, None, None, "PENDING", utc("2014-03-02 00:00:00")),
        (5, "0000-00-00 00:00:00", 3, "COMPLETE", utc("2014-03-02 00:00:00")),
        (6, "2014-02-28 23:00:00", 4, "COMPLETE", utc("2014-03-01 23:00:00")),
    ]
    return spark.createDataFrame(rows, ORDER_FEED)

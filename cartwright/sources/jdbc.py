"""Parallel copy of a relational table into files.

The table is read as ``num_partitions`` ranges of a numeric column. Spark's range reader leaves
the first and last ranges open (``< b1`` and ``>= bn``, nulls in the first), so rows outside the
observed bounds or with a null key are still read exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest value of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    # Databases differ in the case of returned column names, so read the two values by position.
    lo, hi = spark.read.jdbc(url, query, properties=properties).first()[:2]
    return (0, 0) if lo is None else (int(lo), int(hi))


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                     user: str | None = None, password: str | None = None,
                     driver: str | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``column``."""
    props = {"fetchsize": str(fetch_size)}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    lo, hi = key_bounds(spark, url, table, column, props)
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=max(hi, lo + 1),
                           numPartitions=num_partitions, properties=props)


def ingest_jdbc(spark: SparkSession, url: str, table: str, column: str, target: str,
                num_partitions: int = 8, user: str | None = None, password: str | None = None,
                driver: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Copy ``table`` into a Parquet folder at ``target``; returns the written rows read back."""
    df = read_jdbc_ranges(spark, url, table, column, num_partitions, user, password, driver)
    df.write.mode(mode).parquet(target)
    return spark.read.parquet(target)

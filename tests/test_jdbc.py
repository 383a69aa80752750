"""The JDBC copy's range read and write, with a stand-in for the database connection.

No database runs here: the stand-in reader answers the bounds query and serves the customer
rows, recording the arguments Spark's range reader would receive.
"""

from __future__ import annotations

from cartwright.sources.jdbc import ingest_jdbc
from tests.rows import customers


class StandInReader:
    def __init__(self, spark, table_rows):
        self.spark, self.table_rows, self.calls = spark, table_rows, []

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None,
             properties=None):
        self.calls.append(dict(url=url, table=table, column=column, lower=lowerBound, upper=upperBound,
                               partitions=numPartitions, properties=dict(properties or {})))
        if table.startswith("(SELECT MIN("):
            ids = [r.customer_id for r in self.table_rows.collect()]
            return self.spark.createDataFrame([(min(ids), max(ids))], "LO bigint, HI bigint")
        return self.table_rows

    def parquet(self, path):
        return self.spark.read.parquet(path)


class StandInSession:
    def __init__(self, spark, reader):
        self.read, self._spark = reader, spark


def test_copy_reads_id_ranges_and_keeps_every_row(spark, scratch):
    rows = customers(spark)
    reader = StandInReader(spark, rows)
    # Made-up connection details for the stand-in; nothing connects to them.
    out = ingest_jdbc(StandInSession(spark, reader), "jdbc:example://db/shop", "customers", "customer_id",
                      f"{scratch}/copy", num_partitions=4, user="reader", password="not-a-secret")
    bounds, table = reader.calls
    assert bounds["table"].startswith("(SELECT MIN(customer_id) AS lo, MAX(customer_id) AS hi FROM customers)")
    assert (table["column"], table["lower"], table["upper"], table["partitions"]) == ("customer_id", 3, 113, 4)
    assert table["properties"]["user"] == "reader" and "fetchsize" in table["properties"]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)

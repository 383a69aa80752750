"""Tables that a stream replaces with every batch, while others read them.

Two folders take turns, so the table before stays whole while the next is written. A folder counts once it is
finished, and the newest one is read. Writing the same batch again after a failure replaces only its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _found(spark: SparkSession, pattern: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return [found.getPath().toString() for found in path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []]


def write_snapshot(table: DataFrame, target: str, batch: int) -> None:
    """Make the table the newest one in the folder ``target``."""
    (table.withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("batch").parquet(f"{target.rstrip('/')}/turn={batch % 2}"))


def read_snapshot(spark: SparkSession, target: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest finished table, or that ``before`` a batch; empty if there is none."""
    tables = [table for mark in _found(spark, f"{target.rstrip('/')}/turn=*/_SUCCESS")
              for table in _found(spark, f"{mark.removesuffix('/_SUCCESS')}/batch=*")]
    batches = {int(table.rsplit("=", 1)[1]): table for table in tables}
    known = [batch for batch in batches if before is None or batch < before]
    return spark.read.schema(schema).parquet(batches[max(known)]) if known else spark.createDataFrame([], schema)

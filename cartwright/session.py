"""Session settings and scratch locations.

Jobs never assume a machine-local folder: scratch output goes under the shared folder that the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are tuned for. Adaptive execution re-plans joins and partition counts at
# runtime from real sizes, and splits skewed join partitions (a walk-in customer account or a
# hot product can hold a large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Start shuffles with many partitions and let adaptive execution merge them towards this
    # size; set spark.sql.shuffle.partitions to about (largest shuffle bytes / 256 MiB).
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "cartwright", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


SCRATCH_CONF = "cartwright.scratch.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and scratch tables.

    Read from the session setting ``cartwright.scratch.dir`` when a job wants its scratch output
    in a folder of its own, else from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Raises if neither names a folder, rather than falling back to a folder only one
    machine can see.
    """
    base = (spark.conf.get(SCRATCH_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    return base.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared folder, for one run's intermediate output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written(frame: DataFrame, label: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later steps then start from files that survive lost executors, and joins know their size.
    """
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def gathered(frame: DataFrame, *by: str, rows_per_part: int = 2_000_000) -> DataFrame:
    """The same rows, those with equal values in ``by`` together in as few parts as ``rows_per_part`` allows.

    The rows are written to the cluster's shared folder with a folder per value and read folder by folder. Wide rows take
    several times less room in such files than in a shuffle. Each value is a scan of its own, so there should be few.
    """
    # Two parts a value at least: Spark would run a union of single parts as one task.
    path = scratch_path(frame.sparkSession, "gathered")
    frame.write.option("compression", "zstd").partitionBy(*by).parquet(path)
    whole = frame.sparkSession.read.schema(frame.schema).parquet(path).select(*frame.columns)
    parts = [whole.where(reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(values[c])) for c in by]))
             .coalesce(max(2, -(-values["count"] // rows_per_part))) for values in whole.groupBy(*by).count().collect()]
    return reduce(DataFrame.union, parts) if parts else whole

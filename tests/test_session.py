"""Scratch output goes to fresh paths under the shared folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwright.session import SCRATCH_CONF, gathered, scratch_path, shared_dir


def test_scratch_paths_are_fresh_and_under_the_shared_folder(spark, scratch):
    a, b = scratch_path(spark, "out"), scratch_path(spark, "out")
    assert a != b and a.startswith(shared_dir(spark) + "/out-")
    before = spark.conf.get(SCRATCH_CONF, None)
    spark.conf.set(SCRATCH_CONF, f"{scratch}/own")
    try:
        assert scratch_path(spark, "x").startswith(f"{scratch}/own/x-")
    finally:
        if before is None:
            spark.conf.unset(SCRATCH_CONF)
        else:
            spark.conf.set(SCRATCH_CONF, before)


def test_gathered_rows_keep_their_values_and_lie_in_few_parts(spark):
    value = F.when(F.col("id") % 3 > 0, F.concat(F.lit("2014-0"), F.col("id") % 3))
    frame = spark.range(900, numPartitions=9).select(value.alias("month"), "id")
    together = gathered(frame, "month", rows_per_part=100)
    assert together.columns == frame.columns and sorted(together.collect(), key=repr) == sorted(frame.collect(), key=repr)
    parts = together.groupBy(F.spark_partition_id()).agg(F.count_distinct(F.coalesce("month", F.lit(""))).alias("months")).collect()
    assert 3 <= len(parts) <= 9 and all(part.months == 1 for part in parts)
    assert gathered(frame.where("id < 0"), "month").count() == 0

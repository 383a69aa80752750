"""Tasks of bounded size: as many as a table needs, not a fixed number."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that a task sorts or groups at a time.
TASK_ROWS = 500_000


def spread(rows: DataFrame, count: int, *by: str) -> DataFrame:
    """The rows, dealt by these columns to one task for every :data:`TASK_ROWS` of about ``count`` rows.

    A sort, join or grouping by the columns then needs no more memory in a task when the table grows. Where
    the session's own number of partitions is enough, the rows stay as they are and Spark deals them.
    """
    tasks = count // TASK_ROWS + 1
    if tasks <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows
    return rows.repartition(tasks, *by)

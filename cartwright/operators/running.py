"""Running totals over groups of any size, the whole table included.

A plain window keeps each group in one task. Here the rows are first dealt to tasks by ranges of
their order, so a large group, or a table without groups, spreads over many. Every task adds up its own
part, and each group that began in earlier parts then gets what it had there.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.session import written

PART = "_part"


def in_ranges(rows: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The rows, stored in ranges of their groups and order; :data:`PART` numbers the ranges.

    Rows that are equal in ``by`` and ``order`` share a range.
    """
    dealt = rows.repartitionByRange(*[F.col(name).asc() for name in by], *order)
    return written(dealt.withColumn(PART, F.spark_partition_id()), "ranges")


def _running(ranges: DataFrame, by: Sequence[str], order: Sequence[Column], values: Mapping[str, Column],
             fold: Callable[[str], Column], both: Callable[[Column, Column], Column], last: int) -> DataFrame:
    rows = ranges.withColumns({f"_{name}": value for name, value in values.items()})
    own = Window.partitionBy(PART, *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    earlier = Window.partitionBy(*by).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    whole = rows.groupBy(PART, *by).agg(*[fold(f"_{name}").alias(name) for name in values])
    before = whole.select(F.col(PART).alias("_at"), *[F.col(name).alias(f"_by_{name}") for name in by],
                          *[fold(name).over(earlier).alias(f"_before_{name}") for name in values])
    # Only the first group of a range can have begun before it, so there are fewer rows than ranges.
    before = F.broadcast(before.where(F.coalesce(*[F.col(f"_before_{name}") for name in values]).isNotNull()))
    same = F.col(PART) == F.col("_at")
    for name in by:
        same = same & F.col(name).eqNullSafe(F.col(f"_by_{name}"))
    found = rows.withColumns({name: fold(f"_{name}").over(own) for name in values}).join(before, same, "left")
    return found.withColumns({name: both(F.col(name), F.col(f"_before_{name}")) for name in values}).select(*ranges.columns, *values)


def running_totals(ranges: DataFrame, by: Sequence[str], order: Sequence[Column], totals: Mapping[str, Column]) -> DataFrame:
    """The rows of :func:`in_ranges` with a running sum for each of ``totals``, own row included.

    Each sum runs over the rows of a group in ``order``, which must be the order of the ranges; rows that
    are equal in it come in any order. The values to add up are never null.
    """
    return _running(ranges, by, order, totals, F.sum, lambda own, before: own + F.coalesce(before, F.lit(0)), Window.currentRow)


def earlier_maxima(ranges: DataFrame, by: Sequence[str], order: Sequence[Column], values: Mapping[str, Column]) -> DataFrame:
    """The rows of :func:`in_ranges` with, for each of ``values``, the greatest one of the group's earlier rows.

    It is null where no earlier row has a value. The ``order`` must be that of the ranges, and tell all rows of a group apart.
    """
    return _running(ranges, by, order, values, F.max, F.greatest, -1)

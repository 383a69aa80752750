"""Half-open UTC period filters.

Comparing month strings with ``between`` drops the last instant of a month or takes the next
month's first midnight; these filters compare typed instants, ``start <= ts < end``, and the
literal bounds are pushed down to the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions.calendar import month_bounds, year_bounds


def within(df: DataFrame, ts_col: str, start: datetime, end: datetime) -> DataFrame:
    return df.where((F.col(ts_col) >= F.lit(start)) & (F.col(ts_col) < F.lit(end)))


def in_month(df: DataFrame, ts_col: str, month: str) -> DataFrame:
    """Rows whose instant lies in the UTC month ``yyyy-MM``."""
    return within(df, ts_col, *month_bounds(month))


def in_year(df: DataFrame, ts_col: str, year: int) -> DataFrame:
    """Rows whose instant lies in the UTC calendar year."""
    return within(df, ts_col, *year_bounds(year))

"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prefix(col: Column | str, n: int) -> Column:
    """The first ``n`` characters (Unicode code points) of a value as stored.

    Leading spaces count, shorter values are kept whole and null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, n)

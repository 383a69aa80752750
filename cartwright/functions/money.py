"""Exact money arithmetic.

Amounts arrive as doubles holding two decimals. Summing doubles drifts (the sum of 0.1 and 0.2
is not 0.3), so every amount is converted to ``decimal(18,2)`` before it is added up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwright.schemas import MONEY


def money(col: Column | str) -> Column:
    """A two-decimal amount as ``decimal(18,2)``, rounded half up from its shortest double text."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Exact sum of two-decimal amounts; nulls are ignored and an all-null group gives null."""
    return F.sum(money(col)).cast(MONEY)


def money_text(col: Column | str) -> Column:
    """An amount as text with exactly two decimals (``900.00``, never ``900.0`` or ``9E2``)."""
    return money(col).cast("string")

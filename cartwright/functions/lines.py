"""Rows to delimited lines and back.

Lines are written raw: values are neither quoted nor escaped, so a separator inside a value
makes a line ambiguous. Use the CSV sink when values may contain the separator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.functions.calendar import utc_text


def join_fields(sep: str, fields: Sequence[Column | str], null_token: str = "") -> Column:
    """Join any number of fields into one line, each null replaced by ``null_token``.

    ``concat`` would null the whole line and ``concat_ws`` would drop a null field and shift
    the rest, so each field is cast to text and coalesced first: every line keeps one slot per
    field.
    """
    cols = [F.col(f) if isinstance(f, str) else f for f in fields]
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit(null_token)) for c in cols])


def text_columns(df: DataFrame) -> list[Column]:
    """Every column as text, timestamps as UTC wall-clock time whatever the session's zone."""
    return [(utc_text(name) if kind == "timestamp" else F.col(f"`{name}`").cast("string")).alias(name)
            for name, kind in df.dtypes]


def split_fields(line: Column | str, sep: str, n: int) -> list[Column]:
    """Split a line into exactly ``n`` fields; the last field keeps any further separators.

    An empty field reads back as null, the inverse of :func:`join_fields` with an empty token.
    """
    c = F.col(line) if isinstance(line, str) else line
    parts = F.split(c, _regex_literal(sep), n)
    return [F.nullif(parts.getItem(i), F.lit("")) for i in range(n)]


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)

"""Strict parsing of delimited export lines, with a quarantine for malformed lines.

A CSV reader with a fixed schema silently pads short lines and drops extra fields, so exports
whose lines may be truncated or carry an extra field are read as raw lines and validated here:
a line is a record only if it has exactly as many fields as the schema and its key field is a
whole number. Everything stays a column expression, so parsing runs in the scan's stage with no
shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.functions.lines import _regex_literal
from cartwright.schemas import CUSTOMERS

_WHOLE_NUMBER = r"^-?[0-9]+\z"
_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def _field_value(raw: Column, field: T.StructField) -> Column:
    value = F.nullif(raw, F.lit(""))
    if isinstance(field.dataType, T.StringType):
        return value
    return value.try_cast(field.dataType)


def parse_delimited_records(lines: DataFrame, schema: T.StructType, sep: str = "\t",
                            line_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split raw lines into ``(records, rejects)``.

    One trailing carriage return is removed from each line. A line is a record when it has
    exactly ``len(schema)`` fields and every integral field that is present is a whole number
    fitting its type (the first field must always be present). Empty fields are null; text is
    otherwise kept as is. ``rejects`` holds the other lines unchanged, blank lines included.
    """
    n = len(schema.fields)
    line = F.regexp_replace(F.col(line_col), r"\r\z", "")
    fields = F.split(line, _regex_literal(sep), -1)
    parts = [fields.getItem(i) for i in range(n)]
    checks = [F.size(fields) == n]
    for i, field in enumerate(schema.fields):
        if isinstance(field.dataType, _INTEGRAL):
            ok = parts[i].rlike(_WHOLE_NUMBER) & parts[i].try_cast(field.dataType).isNotNull()
            checks.append(ok if i == 0 else (parts[i] == "") | ok)
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & c
    staged = lines.select(F.col(line_col), F.coalesce(valid, F.lit(False)).alias("_valid"), fields.alias("_fields"))
    records = staged.where("_valid").select(
        *[_field_value(F.col("_fields").getItem(i), f).alias(f.name) for i, f in enumerate(schema.fields)]
    )
    rejects = staged.where(~F.col("_valid")).select(F.col(line_col))
    return records, rejects


def reject_reason(line_col: str, n: int, sep: str = "\t") -> Column:
    """Why a line is not a record of ``n`` fields: ``blank``, ``field_count`` or ``bad_id``
    (evaluate on rejected lines only)."""
    line = F.regexp_replace(F.col(line_col), r"\r\z", "")
    fields = F.split(line, _regex_literal(sep), -1)
    return (F.when(line == "", F.lit("blank"))
            .when(F.size(fields) != n, F.lit("field_count"))
            .otherwise(F.lit("bad_id")))


def parse_customer_lines(lines: DataFrame, sep: str = "\t") -> tuple[DataFrame, DataFrame]:
    """Customer export lines (nine fields in table order) to typed customer rows and rejects."""
    return parse_delimited_records(lines, CUSTOMERS, sep)

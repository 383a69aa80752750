"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay
inside whole-stage code generation; none is a Python UDF."""

from cartwright.functions.calendar import (
    month_bounds, parse_feed_timestamp, parse_text_timestamp, utc_date, utc_month, utc_text,
    utc_unix_day, year_bounds, zone_month,
)
from cartwright.functions.lines import join_fields, split_fields
from cartwright.functions.money import money, money_sum, money_text
from cartwright.functions.text import prefix

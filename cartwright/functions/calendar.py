"""Calendar fields of UTC instants, independent of the session time zone.

Order dates are UTC instants. Spark renders timestamps in the session zone, so every field here
is derived from epoch microseconds instead: the results are the same whatever zone the session
uses.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_unix_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the instant's UTC calendar day."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The instant's calendar date in UTC."""
    return F.date_from_unix_date(utc_unix_day(ts))


def utc_month(ts: Column | str) -> Column:
    """The instant's UTC month as ``yyyy-MM``. Formatting a date does not depend on a zone."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_day_seconds(ts: Column | str) -> Column:
    """Unix seconds of the UTC midnight that starts the instant's day."""
    return utc_unix_day(ts).cast("long") * F.lit(86_400)


def utc_text(ts: Column | str) -> Column:
    """The instant as ``yyyy-MM-dd HH:mm:ss`` UTC wall-clock text."""
    micros = F.unix_micros(_col(ts))
    second_of_day = F.floor((micros - utc_unix_day(ts).cast("long") * F.lit(_MICROS_PER_DAY)) / 1_000_000)
    return F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit(" "),
        F.format_string("%02d:%02d:%02d",
                        (second_of_day / 3600).cast("int"),
                        ((second_of_day % 3600) / 60).cast("int"),
                        (second_of_day % 60).cast("int")),
    )


def clock_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 to a timestamp without a zone, as a clock without leaps shows it."""
    t = _col(ts)
    seconds = F.unix_date(F.to_date(t)).cast("long") * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def zone_month(ts: Column | str, zone: str) -> Column:
    """Month number 1-12 of the instant as wall-clock time in ``zone``.

    ``from_utc_timestamp`` shifts the epoch value by the zone's offset at that instant, which
    does not depend on the session zone; the shifted value's UTC date is the zone's date.
    """
    return F.month(utc_date(F.from_utc_timestamp(_col(ts), zone)))


def _utc_instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def month_bounds(month: str) -> tuple[datetime, datetime]:
    """Half-open UTC bounds ``[first instant, next month's first instant)`` of ``yyyy-MM``."""
    year, mon = (int(p) for p in month.split("-"))
    start = _utc_instant(f"{year:04d}-{mon:02d}-01")
    end = _utc_instant(f"{year + mon // 12:04d}-{mon % 12 + 1:02d}-01")
    return start, end


def year_bounds(year: int) -> tuple[datetime, datetime]:
    """Half-open UTC bounds of a calendar year."""
    return _utc_instant(f"{year:04d}-01-01"), _utc_instant(f"{year + 1:04d}-01-01")


# Order-date text layouts of the order feed, read as UTC: `yyyy-MM-dd HH:mm:ss[.f]` and
# `yyyy-MM-ddTHH:mm:ssZ`.
_SPACE_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d{1,6})?\z"
_ISO_LAYOUT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
_EPOCH_MILLIS = r"^\d+\z"
# The last millisecond of year 9999, beyond which instants can't be written as dates.
_LAST_MILLIS = 253_402_300_799_999


def parse_text_timestamp(text: Column | str) -> Column:
    """A UTC instant from ``yyyy-MM-dd HH:mm:ss[.f]`` or ``yyyy-MM-ddTHH:mm:ssZ`` text.

    Anything else (epoch digits, empty text, impossible dates such as ``0000-00-00``, null)
    gives null. The text is first matched against the exact layout, then parsed with an explicit
    UTC offset, so the result does not depend on the session time zone.
    """
    t = _col(text)
    return (F.when(t.rlike(_SPACE_LAYOUT),
                   F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]X")))
            .when(t.rlike(_ISO_LAYOUT), F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))))


def parse_feed_timestamp(text: Column | str) -> Column:
    """Like :func:`parse_text_timestamp`, and a string of digits is epoch milliseconds."""
    t = _col(text)
    return F.coalesce(
        parse_text_timestamp(t),
        F.when(t.rlike(_EPOCH_MILLIS) & (t.try_cast("long") <= _LAST_MILLIS), F.timestamp_millis(t.try_cast("long"))),
    )

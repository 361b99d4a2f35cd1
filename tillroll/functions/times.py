"""Timestamps: ISO-8601 text and UTC calendar parts.

All calendar parts are taken in UTC from the instant itself, so results do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full ISO-8601 date-time: date, 'T' or a space, time with seconds, an
# optional fraction and an optional 'Z' or +hh:mm / -hh:mm offset.
ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_datetime(c: Column | str) -> Column:
    """Parse ISO-8601 text into a timestamp; text without an offset is UTC.

    Returns null for text that is not a full ISO-8601 date-time or names
    no real calendar instant.
    """
    text = _col(c)
    zoned = F.when(text.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})$"), text).otherwise(
        F.concat(text, F.lit("Z")))
    normal = F.regexp_replace(zoned, " ", "T")
    return F.when(text.rlike(ISO_DATETIME), normal.try_cast("timestamp"))


def is_iso_datetime(c: Column | str) -> Column:
    """True when the text is a valid full ISO-8601 date-time."""
    return F.coalesce(parse_iso_datetime(c).isNotNull(), F.lit(False))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    micros = F.unix_micros(_col(ts))
    days = ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column | str) -> Column:
    """The UTC calendar month of an instant as 'YYYY-MM' text."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_month_index(ts: Column | str) -> Column:
    """Months since 1970-01 of the UTC calendar month of an instant."""
    d = utc_date(ts)
    return (F.year(d) - 1970) * 12 + F.month(d) - 1


def month_index_text(idx: Column) -> Column:
    """'YYYY-MM' text for a month index counted from 1970-01."""
    year = F.floor(idx / 12) + 1970
    month = F.pmod(idx, F.lit(12)) + 1
    return F.format_string("%04d-%02d", year.cast("int"), month.cast("int"))

"""Date parsing and calendar expressions.

All arithmetic is on DATE values or on UTC microseconds, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from warden.functions.text import strip

# An ISO date, optionally followed by 'T' or a space and a time of day.
ISO_PREFIX_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]|$)"
SLASH_YMD_REGEX = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"
SLASH_XXY_REGEX = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"

MICROS_PER_DAY = 86_400_000_000


def parse_iso_date(c: Column) -> Column:
    """Date of an ISO `YYYY-MM-DD` text, with any time of day dropped.

    The text is stripped first.  Anything else, including impossible dates
    such as `2024-02-31`, gives null.
    """
    s = strip(c)
    return F.when(s.rlike(ISO_PREFIX_REGEX), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))


# Formats tried in order by parse_mixed_date; the last one depends on the column.
MIXED_FORMATS_MONTH_FIRST = ("YYYY-MM-DD", "YYYY/MM/DD", "MM/DD/YYYY")
MIXED_FORMATS_DAY_FIRST = ("YYYY-MM-DD", "YYYY/MM/DD", "DD/MM/YYYY")


def parse_mixed_date(c: Column, day_first: bool) -> tuple[Column, Column]:
    """(date, format name) of a text written in one of several date formats.

    Formats are tried in order: ISO (time dropped), `YYYY/MM/DD`, then
    `DD/MM/YYYY` when day_first else `MM/DD/YYYY`.  Both parts are null when
    no format gives a calendar date.
    """
    s = strip(c)
    iso = F.when(s.rlike(ISO_PREFIX_REGEX), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))
    ymd = F.when(s.rlike(SLASH_YMD_REGEX), F.try_to_date(s, "yyyy/MM/dd"))
    last_pattern, last_name = ("dd/MM/yyyy", "DD/MM/YYYY") if day_first else ("MM/dd/yyyy", "MM/DD/YYYY")
    xxy = F.when(s.rlike(SLASH_XXY_REGEX), F.try_to_date(s, last_pattern))
    parsed = F.coalesce(iso, ymd, xxy)
    name = (
        F.when(iso.isNotNull(), F.lit("YYYY-MM-DD"))
        .when(ymd.isNotNull(), F.lit("YYYY/MM/DD"))
        .when(xxy.isNotNull(), F.lit(last_name))
    )
    return parsed, name


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """end - start in whole seconds, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("bigint")


def iso_week_start(d: Column) -> Column:
    """Monday of the ISO week containing date d."""
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))

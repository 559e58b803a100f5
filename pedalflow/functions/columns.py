"""Scalar column functions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Each one fixes a rule where a naive Spark expression silently
gives another answer:

* station names carry a trailing TAB that ``trim`` keeps, so keys strip every
  Unicode white-space character instead;
* a timestamp difference must count total hours, never wrapping at 24, and
  ignore seconds, so a trip under one minute has duration 0;
* a location label prints ``39`` rather than ``39.0`` and never uses exponent
  notation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode White_Space: TAB, LF, VT, FF, CR, NEL and the separator categories
# (space, no-break space, the en/em spaces, line and paragraph separators...).
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
# Leading or trailing white space, anchored to the whole string.
OUTER_WHITESPACE = rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"

_MINUTE = T.DayTimeIntervalType(T.DayTimeIntervalType.MINUTE, T.DayTimeIntervalType.MINUTE)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def station_key(name: Column | str) -> Column:
    """Station name without leading or trailing white space of any kind.

    Case and inner spaces are kept, so ``"Main  St"`` and ``"main st"`` stay
    different keys. Null stays null.
    """
    return F.regexp_replace(_col(name), OUTER_WHITESPACE, "")


def is_blank_name(name: Column | str) -> Column:
    """True when a name is null or holds only white space."""
    return F.coalesce(station_key(name) == "", F.lit(True))


def calendar_date(ts: Column | str) -> Column:
    """Wall-clock calendar date of a timestamp without time zone."""
    return F.to_date(_col(ts))


def calendar_year(ts: Column | str) -> Column:
    return F.year(_col(ts)).cast("long")


def calendar_month(ts: Column | str) -> Column:
    return F.month(_col(ts)).cast("long")


def clock_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, of a wall-clock timestamp."""
    return F.hour(_col(ts)).cast("long")


def trip_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from start to end, truncated toward zero.

    Subtracting two timestamps without time zone gives a day-time interval
    independent of the session zone; casting it to a minute interval drops the
    seconds toward zero (-90 s gives -1).
    """
    return (_col(end) - _col(start)).cast(_MINUTE).cast("long")


def trip_duration(start: Column | str, end: Column | str) -> Column:
    """Trip duration in hours: whole hours plus the remaining minutes over 60.

    With m the whole minutes, q and r its quotient and remainder by 60 (both
    truncated toward zero), the value is q + r / 60. Hours are total hours, so
    a 25.5-hour trip gives 25.5, not 1.5. Null when either time is null.
    """
    m = trip_minutes(start, end)
    r = m % 60
    return (m - r) / 60 + r / F.lit(60.0)


def whole_minutes(duration: Column | str) -> Column:
    """Recover a trip's whole minutes from its duration in hours.

    Summing these integers instead of the double durations makes totals exact
    and independent of how rows are partitioned.
    """
    return F.round(_col(duration) * 60).cast("long")


def coordinate_text(value: Column | str) -> Column:
    """Shortest decimal text of a double, without exponent or trailing ``.0``."""
    v = _col(value)
    text = v.cast("string")
    plain = F.regexp_replace(text, r"\.0$", "")
    expanded = F.regexp_replace(
        F.regexp_replace(v.cast(T.DecimalType(38, 18)).cast("string"), "0+$", ""), r"\.$", ""
    )
    return F.when(F.instr(text, "E") > 0, expanded).otherwise(plain)


def location_label(lat: Column | str, lng: Column | str) -> Column:
    """``"lat,lng"`` map label, latitude first; null when either is null."""
    return F.concat(coordinate_text(lat), F.lit(","), coordinate_text(lng))


def rider_type(raw: Column | str) -> Column:
    """Unified rider category: the raw value upper-cased, not trimmed."""
    return F.upper(_col(raw))


def is_member(member_casual: Column | str) -> Column:
    """True only for the exact unified value ``MEMBER``; null counts as false."""
    return F.coalesce(_col(member_casual) == "MEMBER", F.lit(False))


# Mean Earth radius in metres (IUGG), for straight-line distances.
EARTH_RADIUS_M = 6371008.8


def straight_line_metres(
    lat1: Column | str, lng1: Column | str, lat2: Column | str, lng2: Column | str
) -> Column:
    """Great-circle distance between two positions, in whole metres (haversine).

    Rounded to whole metres so that sums over many trips are exact integers,
    independent of partitioning. Null when any coordinate is null.
    """
    a_lat, a_lng, b_lat, b_lng = (_col(c) for c in (lat1, lng1, lat2, lng2))
    s_lat = F.sin(F.radians(b_lat - a_lat) / 2)
    s_lng = F.sin(F.radians(b_lng - a_lng) / 2)
    h = s_lat * s_lat + F.cos(F.radians(a_lat)) * F.cos(F.radians(b_lat)) * s_lng * s_lng
    # Clamp rounding overshoot above 1; a null stays null (least would skip it).
    clamped = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.round(F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(clamped))).cast("long")

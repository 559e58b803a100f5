"""Building blocks for the DuckDB statements that restate each query in SQL.

Each query module keeps, beside its Spark code, a top-level SQL constant that
computes the same result in DuckDB over the raw tables registered as views
(``trips_old``, ``trips_new``, ``stations``, ``landing_files``). The tests run
both and compare. These helpers spell the shared rules once.
"""

from __future__ import annotations

from pedalflow.functions.columns import EARTH_RADIUS_M, OUTER_WHITESPACE


def sql_key(expr: str) -> str:
    """Trimmed station key: strip outer Unicode white space, TAB included."""
    return f"regexp_replace({expr}, '{OUTER_WHITESPACE}', '', 'g')"


def sql_blank(expr: str) -> str:
    """Null or only white space."""
    return f"coalesce({sql_key(expr)} = '', true)"


def sql_coord(expr: str) -> str:
    """Shortest decimal text without a trailing ``.0``."""
    return f"regexp_replace(CAST({expr} AS VARCHAR), '\\.0$', '')"


def sql_label(lat: str, lng: str) -> str:
    """Latitude, comma, longitude; null when either is null."""
    return f"({sql_coord(lat)} || ',' || {sql_coord(lng)})"


def sql_minutes(start: str, end: str) -> str:
    """Whole minutes from start to end, truncated toward zero."""
    return f"((epoch_us({end}) - epoch_us({start})) // 60000000)"


def sql_duration(minutes: str) -> str:
    """Hours as whole hours plus remaining minutes over 60."""
    return f"(CAST({minutes} // 60 AS DOUBLE) + CAST({minutes} % 60 AS DOUBLE) / 60)"


def sql_whole_minutes(duration: str) -> str:
    return f"CAST(round({duration} * 60) AS BIGINT)"


def sql_hours(minutes_sum: str) -> str:
    """Summed whole minutes as hours."""
    return f"(CAST({minutes_sum} AS DOUBLE) / 60.0)"


def sql_metres(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Great-circle distance in whole metres, the same haversine steps as the Spark column."""
    s_lat = f"sin(radians({lat2} - {lat1}) / 2)"
    s_lng = f"sin(radians({lng2} - {lng1}) / 2)"
    h = f"({s_lat} * {s_lat} + cos(radians({lat1})) * cos(radians({lat2})) * {s_lng} * {s_lng})"
    clamped = f"CASE WHEN {h} > 1.0 THEN 1.0 ELSE {h} END"
    return f"CAST(round({2 * EARTH_RADIUS_M!r} * asin(sqrt({clamped}))) AS BIGINT)"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"

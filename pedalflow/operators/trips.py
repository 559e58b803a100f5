"""Staging, cleaning and unifying the two trip layouts.

Old-layout files (before April 2020) name stations but carry no positions, so
their coordinates come from the station seed by trimmed name. New-layout files
report each trip's own positions and never consult the seed. Both are cleaned
into the same 17 columns and bag-unioned after dropping trips whose duration is
not positive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions import (
    calendar_date,
    calendar_month,
    calendar_year,
    clock_hour,
    location_label,
    rider_type,
    station_key,
    trip_duration,
)
from pedalflow.operators.sql_rules import (
    sql_duration,
    sql_key,
    sql_label,
    sql_minutes,
    with_ctes,
)
from pedalflow.schemas import STAGED_NEW_FIELDS, UNIFIED_TRIP_NAMES


def _calendar_prefix(start: str) -> list:
    return [
        calendar_date(start).alias("date"),
        calendar_year(start).alias("year"),
        calendar_month(start).alias("month"),
    ]


def stage_old(raw_old: DataFrame) -> DataFrame:
    """Prefix old-layout rows with the trip's date, year and month; keep every column."""
    return raw_old.select(*_calendar_prefix("start_date"), *[F.col(c) for c in raw_old.columns])


def stage_new(raw_new: DataFrame) -> DataFrame:
    """Prefix new-layout rows with date, year and month and keep ten named columns.

    The station ids are left out: their text drifted between files, so they
    are never read.
    """
    return raw_new.select(*_calendar_prefix("started_at"), *STAGED_NEW_FIELDS)


def _trip_columns(
    start: str,
    end: str,
    start_station: str,
    end_station: str,
    rider: str,
    start_lat: str,
    start_lng: str,
    end_lat: str,
    end_lng: str,
) -> list:
    return [
        *_calendar_prefix(start),
        trip_duration(start, end).alias("duration"),
        F.col(start).alias("start_time"),
        F.col(end).alias("end_time"),
        clock_hour(start).alias("start_hour"),
        clock_hour(end).alias("end_hour"),
        F.col(start_station).alias("start_station"),
        F.col(end_station).alias("end_station"),
        rider_type(rider).alias("member_casual"),
        F.col(start_lng).alias("start_lng"),
        F.col(start_lat).alias("start_lat"),
        F.col(end_lng).alias("end_lng"),
        F.col(end_lat).alias("end_lat"),
        location_label(start_lat, start_lng).alias("start_loc"),
        location_label(end_lat, end_lng).alias("end_loc"),
    ]


def _seed_side(seed: DataFrame, side: str) -> DataFrame:
    return seed.select(
        F.col("station_key").alias(f"_{side}_key"),
        F.col("latitude").alias(f"_{side}_lat"),
        F.col("longitude").alias(f"_{side}_lng"),
    )


def join_seed_coordinates(old: DataFrame, seed: DataFrame) -> DataFrame:
    """Attach seed coordinates to both trip ends by trimmed, case-sensitive name.

    Two independent left joins of the same (broadcast) dimension: a miss keeps
    null coordinates, and the trip's own untrimmed names are kept.
    Adds ``_start_key/_start_lat/_start_lng`` and the ``_end_`` twins.
    """
    return (
        old.withColumn("_start_trip_key", station_key("start_station"))
        .withColumn("_end_trip_key", station_key("end_station"))
        .join(_seed_side(seed, "start"), F.col("_start_trip_key") == F.col("_start_key"), "left")
        .join(_seed_side(seed, "end"), F.col("_end_trip_key") == F.col("_end_key"), "left")
    )


def old_trip_columns(start_lat: str, start_lng: str, end_lat: str, end_lng: str) -> list:
    """The unified columns of an old-layout row whose positions are in the named columns."""
    return _trip_columns(
        "start_date",
        "end_date",
        "start_station",
        "end_station",
        "member_type",
        start_lat,
        start_lng,
        end_lat,
        end_lng,
    )


def clean_old(raw_old: DataFrame, seed: DataFrame) -> DataFrame:
    """Old-layout trips in the unified schema, coordinates from the seed.

    ``seed`` is the keyed dimension of :func:`pedalflow.sources.seed.load_station_seed`.
    The recorded ``duration`` column is ignored: duration comes from the times.
    """
    joined = join_seed_coordinates(raw_old, seed)
    return joined.select(*old_trip_columns("_start_lat", "_start_lng", "_end_lat", "_end_lng"))


def clean_new(raw_new: DataFrame) -> DataFrame:
    """New-layout trips in the unified schema from their own reported positions."""
    return raw_new.select(
        *_trip_columns(
            "started_at",
            "ended_at",
            "start_station_name",
            "end_station_name",
            "member_casual",
            "start_lat",
            "start_lng",
            "end_lat",
            "end_lng",
        )
    )


def valid_trips(trips: DataFrame) -> DataFrame:
    """Keep trips of positive duration; negative, sub-minute and null ones drop."""
    return trips.where(F.col("duration") > 0)


def unified_trips(raw_old: DataFrame, raw_new: DataFrame, seed: DataFrame) -> DataFrame:
    """The one trip table: both cleaned layouts, filtered, bag-unioned by name."""
    return (
        valid_trips(clean_old(raw_old, seed))
        .unionByName(valid_trips(clean_new(raw_new)))
        .select(*UNIFIED_TRIP_NAMES)
    )


def _rejection_reason() -> F.Column:
    d = F.col("duration")
    return (
        F.when(d.isNull(), "no_end")
        .when(d < 0, "negative")
        .when(d == 0, "under_minute")
    )


def rejected_trips(raw_old: DataFrame, raw_new: DataFrame, seed: DataFrame) -> DataFrame:
    """Cleaned trips the unified table drops, each with its layout and reason."""

    def rejects(trips: DataFrame, layout: str) -> DataFrame:
        return trips.where(F.col("duration").isNull() | (F.col("duration") <= 0)).select(
            F.lit(layout).alias("layout"),
            _rejection_reason().alias("reason"),
            "date",
            "start_time",
            "end_time",
            "start_station",
            "end_station",
            "duration",
        )

    return rejects(clean_old(raw_old, seed), "old").unionByName(rejects(clean_new(raw_new), "new"))


def trip_filter_summary(raw_old: DataFrame, raw_new: DataFrame, seed: DataFrame) -> DataFrame:
    """Per layout: cleaned rows, kept rows and the drop reasons, adding up."""
    d = F.col("duration")

    def summary(trips: DataFrame, layout: str) -> DataFrame:
        return trips.agg(
            F.count(F.lit(1)).alias("cleaned"),
            F.count_if(d > 0).alias("kept"),
            F.count_if(d < 0).alias("negative"),
            F.count_if(d == 0).alias("under_minute"),
            F.count_if(d.isNull()).alias("no_end"),
        ).select(F.lit(layout).alias("layout"), "*")

    # The seed join cannot change row counts of a unique-keyed dimension, but it
    # is kept so that the summary counts exactly the rows clean_old returns.
    return summary(clean_old(raw_old, seed), "old").unionByName(summary(clean_new(raw_new), "new"))


# ---------------------------------------------------------------------------
# The same rules in DuckDB SQL, over the raw tables as views.

_TRIP_SELECT = """
    CAST({s} AS DATE) AS date,
    CAST(year({s}) AS BIGINT) AS year,
    CAST(month({s}) AS BIGINT) AS month,
    {duration} AS duration,
    {s} AS start_time,
    {e} AS end_time,
    CAST(hour({s}) AS BIGINT) AS start_hour,
    CAST(hour({e}) AS BIGINT) AS end_hour,
    {ss} AS start_station,
    {es} AS end_station,
    upper({rider}) AS member_casual,
    {slng} AS start_lng,
    {slat} AS start_lat,
    {elng} AS end_lng,
    {elat} AS end_lat,
    {sloc} AS start_loc,
    {eloc} AS end_loc"""

SEED_KEYS_CTE = f"""seed AS (
  SELECT {sql_key('station')} AS station_key, station AS station_raw, latitude, longitude
  FROM stations)"""

CLEAN_OLD_TRIPS_CTE = (
    "clean_old AS (\n  SELECT"
    + _TRIP_SELECT.format(
        s="o.start_date",
        e="o.end_date",
        duration=sql_duration("o.m"),
        ss="o.start_station",
        es="o.end_station",
        rider="o.member_type",
        slng="s.longitude",
        slat="s.latitude",
        elng="e.longitude",
        elat="e.latitude",
        sloc=sql_label("s.latitude", "s.longitude"),
        eloc=sql_label("e.latitude", "e.longitude"),
    )
    + f"""
  FROM (SELECT *, {sql_minutes('start_date', 'end_date')} AS m FROM trips_old) o
  LEFT JOIN seed s ON {sql_key('o.start_station')} = s.station_key
  LEFT JOIN seed e ON {sql_key('o.end_station')} = e.station_key)"""
)

CLEAN_NEW_TRIPS_CTE = (
    "clean_new AS (\n  SELECT"
    + _TRIP_SELECT.format(
        s="n.started_at",
        e="n.ended_at",
        duration=sql_duration("n.m"),
        ss="n.start_station_name",
        es="n.end_station_name",
        rider="n.member_casual",
        slng="n.start_lng",
        slat="n.start_lat",
        elng="n.end_lng",
        elat="n.end_lat",
        sloc=sql_label("n.start_lat", "n.start_lng"),
        eloc=sql_label("n.end_lat", "n.end_lng"),
    )
    + f"""
  FROM (SELECT *, {sql_minutes('started_at', 'ended_at')} AS m FROM trips_new) n)"""
)

UNIFIED_TRIPS_CTE = """unified AS (
  SELECT * FROM clean_old WHERE duration > 0
  UNION ALL
  SELECT * FROM clean_new WHERE duration > 0)"""

# CTE list every trip-level statement starts from.
TRIP_CTES = (SEED_KEYS_CTE, CLEAN_OLD_TRIPS_CTE, CLEAN_NEW_TRIPS_CTE, UNIFIED_TRIPS_CTE)

CLEAN_OLD_TRIPS_SQL = with_ctes(SEED_KEYS_CTE, CLEAN_OLD_TRIPS_CTE) + "SELECT * FROM clean_old"

CLEAN_NEW_TRIPS_SQL = with_ctes(CLEAN_NEW_TRIPS_CTE) + "SELECT * FROM clean_new"

UNIFIED_TRIPS_SQL = with_ctes(*TRIP_CTES) + "SELECT * FROM unified"

STAGE_OLD_TABLE_SQL = """SELECT CAST(start_date AS DATE) AS date,
  CAST(year(start_date) AS BIGINT) AS year, CAST(month(start_date) AS BIGINT) AS month, *
FROM trips_old"""

STAGE_NEW_TABLE_SQL = """SELECT CAST(started_at AS DATE) AS date,
  CAST(year(started_at) AS BIGINT) AS year, CAST(month(started_at) AS BIGINT) AS month,
  rideable_type, started_at, ended_at, start_station_name, end_station_name,
  start_lat, start_lng, end_lat, end_lng, member_casual
FROM trips_new"""

_REJECT_SELECT = """SELECT '{layout}' AS layout,
    CASE WHEN duration IS NULL THEN 'no_end' WHEN duration < 0 THEN 'negative'
         ELSE 'under_minute' END AS reason,
    date, start_time, end_time, start_station, end_station, duration
  FROM {table} WHERE duration IS NULL OR duration <= 0"""

REJECTED_TRIPS_SQL = (
    with_ctes(*TRIP_CTES)
    + _REJECT_SELECT.format(layout="old", table="clean_old")
    + "\nUNION ALL\n"
    + _REJECT_SELECT.format(layout="new", table="clean_new")
)

_SUMMARY_SELECT = """SELECT '{layout}' AS layout, count(*) AS cleaned,
    count(*) FILTER (WHERE duration > 0) AS kept,
    count(*) FILTER (WHERE duration < 0) AS negative,
    count(*) FILTER (WHERE duration = 0) AS under_minute,
    count(*) FILTER (WHERE duration IS NULL) AS no_end
  FROM {table}"""

TRIP_FILTER_SUMMARY_SQL = (
    with_ctes(*TRIP_CTES)
    + _SUMMARY_SELECT.format(layout="old", table="clean_old")
    + "\nUNION ALL\n"
    + _SUMMARY_SELECT.format(layout="new", table="clean_new")
)

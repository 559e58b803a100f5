"""Audits of the raw lake files, before any cleaning.

Each one explains a rule of the cleaning jobs: month-based reloads must keep
trips that start outside their file's month, duplicate rows are kept, station
ids drifted between numeric and decimal text, and rider categories are an open
set of spellings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions import is_blank_name, trip_duration
from pedalflow.operators.sql_rules import sql_blank, sql_duration, sql_minutes


def _file_month_start(source_file: str = "source_file") -> Column:
    """First instant of the month named by the first six digits of the file name."""
    year = F.substring(source_file, 1, 4).try_cast("int")
    month = F.substring(source_file, 5, 2).try_cast("int")
    valid = F.col(source_file).rlike(r"\A[0-9]{6}") & month.between(1, 12)
    return F.make_date(F.when(valid, year), F.when(valid, month), F.lit(1)).cast("timestamp_ntz")


def _layouts(raw_old: DataFrame, raw_new: DataFrame, old_cols: dict, new_cols: dict) -> DataFrame:
    old = raw_old.select(F.lit("old").alias("layout"), "source_file", *[F.col(c).alias(a) for a, c in old_cols.items()])
    new = raw_new.select(F.lit("new").alias("layout"), "source_file", *[F.col(c).alias(a) for a, c in new_cols.items()])
    return old.unionByName(new)


def off_month_trips(raw_old: DataFrame, raw_new: DataFrame) -> DataFrame:
    """Per raw file: rows starting before or after the file's month, and null starts."""
    rows = _layouts(raw_old, raw_new, {"start": "start_date"}, {"start": "started_at"})
    month_start = _file_month_start()
    next_month = F.add_months(month_start, 1).cast("timestamp_ntz")
    start = F.col("start")
    return rows.groupBy("layout", "source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(start < month_start).alias("before_month"),
        F.count_if(start >= next_month).alias("after_month"),
        F.count_if(start.isNull()).alias("null_start"),
    )


def _duplicates(raw: DataFrame, layout: str) -> DataFrame:
    # Grouping by every column treats nulls as equal; partial aggregation
    # collapses copies within each task before the shuffle.
    copies = raw.groupBy(*raw.columns).count()
    return copies.groupBy("source_file").agg(
        F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        F.lit(layout).alias("layout"),
        "source_file",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
    )


def duplicate_trip_rows(raw_old: DataFrame, raw_new: DataFrame) -> DataFrame:
    """Per raw file: rows, distinct rows over all columns and the extra copies."""
    return _duplicates(raw_old, "old").unionByName(_duplicates(raw_new, "new"))


_ID_NUMERIC = r"\A[0-9]+\z"
_ID_DECIMAL = r"\A[0-9]+\.[0-9]+\z"


def station_id_quality(raw_new: DataFrame) -> DataFrame:
    """Per new-layout file, station id texts classed numeric, decimal, blank, null or other."""

    def counts(c: str, cls: str) -> Column:
        v = F.col(c)
        if cls == "numeric":
            return F.count_if(v.rlike(_ID_NUMERIC))
        if cls == "decimal":
            return F.count_if(v.rlike(_ID_DECIMAL))
        if cls == "blank":
            return F.count_if(v == "")
        return F.count_if(v.isNull())

    classes = ["numeric", "decimal", "blank", "nulls"]
    agg = raw_new.groupBy("source_file").agg(
        (F.count(F.lit(1)) * 2).alias("id_values"),
        *[
            (counts("start_station_id", cls) + counts("end_station_id", cls)).alias(cls)
            for cls in classes
        ],
    )
    other = F.col("id_values") - sum((F.col(c) for c in classes), F.lit(0))
    return agg.select("source_file", "id_values", *classes, other.alias("other"))


def lake_month_inventory(raw_old: DataFrame, raw_new: DataFrame) -> DataFrame:
    """Per raw file: rows, first and last start, distinct start dates, missing ends."""
    rows = _layouts(
        raw_old, raw_new, {"start": "start_date", "end": "end_date"}, {"start": "started_at", "end": "ended_at"}
    )
    return rows.groupBy("layout", "source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("start").alias("first_start"),
        F.max("start").alias("last_start"),
        F.countDistinct(F.to_date("start")).alias("distinct_dates"),
        F.count_if(F.col("end").isNull()).alias("null_end"),
    )


def coordinate_quality(raw_new: DataFrame, stations: DataFrame) -> DataFrame:
    """Per new-layout file: missing, coarse (two-decimal) and out-of-area positions.

    The service area is the box spanned by the seed's coordinates; its four
    edges are scalar subqueries over the small seed.
    """
    lat_min = stations.select(F.min("latitude")).scalar()
    lat_max = stations.select(F.max("latitude")).scalar()
    lng_min = stations.select(F.min("longitude")).scalar()
    lng_max = stations.select(F.max("longitude")).scalar()
    slat, slng = F.col("start_lat"), F.col("start_lng")
    start_known = slat.isNotNull() & slng.isNotNull()
    inside = slat.between(lat_min, lat_max) & slng.between(lng_min, lng_max)
    return raw_new.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("end_lat").isNull() | F.col("end_lng").isNull()).alias("null_end"),
        F.count_if(start_known & (slat == F.round(slat, 2)) & (slng == F.round(slng, 2))).alias("coarse_start"),
        F.count_if(start_known & ~inside).alias("outside_area"),
        F.count_if(~start_known).alias("null_start"),
    )


def rider_type_values(raw_old: DataFrame, raw_new: DataFrame) -> DataFrame:
    """Every raw rider spelling per layout with its unified (upper-cased) form."""
    rows = _layouts(raw_old, raw_new, {"raw_value": "member_type"}, {"raw_value": "member_casual"})
    return rows.groupBy("layout", "raw_value").agg(F.count(F.lit(1)).alias("trips")).select(
        "layout", "raw_value", F.upper("raw_value").alias("unified_value"), "trips"
    )


def dockless_share_by_month(raw_new: DataFrame) -> DataFrame:
    """Monthly share of electric trips starting or ending away from any dock."""
    electric = raw_new.where((F.col("rideable_type") == "electric_bike") & F.col("started_at").isNotNull())
    return (
        electric.groupBy(
            F.year("started_at").cast("long").alias("year"),
            F.month("started_at").cast("long").alias("month"),
        )
        .agg(
            F.count(F.lit(1)).alias("electric_trips"),
            F.count_if(is_blank_name("start_station_name")).alias("dockless_start"),
            F.count_if(is_blank_name("end_station_name")).alias("dockless_end"),
        )
        .withColumn("dockless_start_pct", F.lit(100) * F.col("dockless_start") / F.col("electric_trips"))
    )


# ---------------------------------------------------------------------------
# DuckDB restatements over the raw tables.

def _month_start_sql(col: str = "source_file") -> str:
    return (
        f"CAST(CASE WHEN regexp_matches({col}, '^[0-9]{{6}}') AND CAST(substr({col}, 5, 2) AS INTEGER) BETWEEN 1 AND 12 "
        f"THEN make_date(CAST(substr({col}, 1, 4) AS INTEGER), CAST(substr({col}, 5, 2) AS INTEGER), 1) END AS TIMESTAMP)"
    )


_BOTH_STARTS = """rows AS (
  SELECT 'old' AS layout, source_file, start_date AS start, end_date AS "end" FROM trips_old
  UNION ALL SELECT 'new', source_file, started_at, ended_at FROM trips_new)"""

OFF_MONTH_TRIPS_SQL = f"""WITH {_BOTH_STARTS}, m AS (SELECT *, {_month_start_sql()} AS ms FROM rows)
SELECT layout, source_file, count(*) AS rows,
  count(*) FILTER (WHERE start < ms) AS before_month,
  count(*) FILTER (WHERE start >= ms + INTERVAL 1 MONTH) AS after_month,
  count(*) FILTER (WHERE start IS NULL) AS null_start
FROM m GROUP BY layout, source_file"""

DUPLICATE_TRIP_ROWS_SQL = """SELECT 'old' AS layout, source_file, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM trips_old t2 WHERE t2.source_file = t.source_file)) AS distinct_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips_old t2 WHERE t2.source_file = t.source_file)) AS extra_copies
FROM trips_old t GROUP BY source_file
UNION ALL
SELECT 'new', source_file, count(*),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM trips_new t2 WHERE t2.source_file = t.source_file)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips_new t2 WHERE t2.source_file = t.source_file))
FROM trips_new t GROUP BY source_file"""


def _id_class_sql(cls: str) -> str:
    cond = {
        "numeric": "regexp_full_match({c}, '[0-9]+')",
        "decimal": "regexp_full_match({c}, '[0-9]+\\.[0-9]+')",
        "blank": "{c} = ''",
        "nulls": "{c} IS NULL",
    }[cls]
    return (
        f"(count(*) FILTER (WHERE {cond.format(c='start_station_id')}) + "
        f"count(*) FILTER (WHERE {cond.format(c='end_station_id')}))"
    )


STATION_ID_QUALITY_SQL = f"""SELECT source_file, 2 * count(*) AS id_values,
  {_id_class_sql('numeric')} AS numeric, {_id_class_sql('decimal')} AS decimal,
  {_id_class_sql('blank')} AS blank, {_id_class_sql('nulls')} AS nulls,
  2 * count(*) - {_id_class_sql('numeric')} - {_id_class_sql('decimal')} - {_id_class_sql('blank')} - {_id_class_sql('nulls')} AS other
FROM trips_new GROUP BY source_file"""

LAKE_MONTH_INVENTORY_SQL = f"""WITH {_BOTH_STARTS}
SELECT layout, source_file, count(*) AS rows, min(start) AS first_start, max(start) AS last_start,
  count(DISTINCT CAST(start AS DATE)) AS distinct_dates, count(*) FILTER (WHERE "end" IS NULL) AS null_end
FROM rows GROUP BY layout, source_file"""

COORDINATE_QUALITY_SQL = """WITH box AS (SELECT min(latitude) AS a, max(latitude) AS b, min(longitude) AS c, max(longitude) AS d FROM stations)
SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE end_lat IS NULL OR end_lng IS NULL) AS null_end,
  count(*) FILTER (WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL
                   AND start_lat = round(start_lat, 2) AND start_lng = round(start_lng, 2)) AS coarse_start,
  count(*) FILTER (WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL
                   AND NOT (start_lat BETWEEN box.a AND box.b AND start_lng BETWEEN box.c AND box.d)) AS outside_area,
  count(*) FILTER (WHERE start_lat IS NULL OR start_lng IS NULL) AS null_start
FROM trips_new, box GROUP BY source_file"""

RIDER_TYPE_VALUES_SQL = """SELECT layout, raw_value, upper(raw_value) AS unified_value, count(*) AS trips FROM (
  SELECT 'old' AS layout, member_type AS raw_value FROM trips_old
  UNION ALL SELECT 'new', member_casual FROM trips_new) GROUP BY layout, raw_value"""

DOCKLESS_SHARE_BY_MONTH_SQL = f"""SELECT CAST(year(started_at) AS BIGINT) AS year, CAST(month(started_at) AS BIGINT) AS month,
  count(*) AS electric_trips,
  count(*) FILTER (WHERE {sql_blank('start_station_name')}) AS dockless_start,
  count(*) FILTER (WHERE {sql_blank('end_station_name')}) AS dockless_end,
  100 * count(*) FILTER (WHERE {sql_blank('start_station_name')}) / count(*) AS dockless_start_pct
FROM trips_new WHERE rideable_type = 'electric_bike' AND started_at IS NOT NULL GROUP BY 1, 2"""


def rideable_type_mix(raw_new: DataFrame) -> DataFrame:
    """Monthly mix of bike types among new-layout trips of positive duration."""
    valid = raw_new.where(trip_duration("started_at", "ended_at") > 0)
    counts = valid.groupBy(
        F.year("started_at").cast("long").alias("year"),
        F.month("started_at").cast("long").alias("month"),
        "rideable_type",
    ).agg(F.count(F.lit(1)).alias("trips"))
    month_total = F.sum("trips").over(Window.partitionBy("year", "month"))
    return counts.withColumn("share", F.col("trips") / month_total)


RIDEABLE_TYPE_MIX_SQL = f"""WITH counts AS (
  SELECT CAST(year(started_at) AS BIGINT) AS year, CAST(month(started_at) AS BIGINT) AS month, rideable_type, count(*) AS trips
  FROM trips_new WHERE {sql_duration(sql_minutes('started_at', 'ended_at'))} > 0 GROUP BY ALL)
SELECT year, month, rideable_type, trips, trips / sum(trips) OVER (PARTITION BY year, month) AS share FROM counts"""

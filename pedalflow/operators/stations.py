"""Station-level jobs: seed audits, lookup match rates and filling in coordinates.

Old-layout trips get positions only through the seed lookup by trimmed name.
These jobs measure how well that lookup works, list the names it misses, and
derive positions from docked new-layout trips to fill the gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions import station_key
from pedalflow.functions.columns import WHITESPACE_CLASS
from pedalflow.operators.sql_rules import sql_key, sql_label, with_ctes
from pedalflow.operators.trips import (
    SEED_KEYS_CTE,
    TRIP_CTES,
    join_seed_coordinates,
    old_trip_columns,
)


def _seed_keys(seed: DataFrame) -> DataFrame:
    """Distinct non-empty seed keys, for membership tests.

    The seed is marked for broadcast when its counted size allows; joins to these keys follow that.
    """
    return seed.select("station_key").where(F.col("station_key") != "").distinct()


def station_seed_audit(stations: DataFrame) -> DataFrame:
    """Seed rows that would break or blur the lookup, one row per (issue, station).

    ``duplicate_key``: another row trims to the same name; ``shared_location``:
    another row has the same coordinates; ``irregular_padding``: the name is
    not its key plus exactly one TAB, or the key holds two white-space
    characters in a row. The seed is a small dimension, so windows over it are
    cheap.
    """
    keyed = stations.select(
        "station", station_key("station").alias("station_key"), "latitude", "longitude"
    )
    flagged = keyed.select(
        "*",
        F.count(F.lit(1)).over(Window.partitionBy("station_key")).alias("_same_key"),
        F.count(F.lit(1)).over(Window.partitionBy("latitude", "longitude")).alias("_same_loc"),
    )
    irregular = (F.col("station") != F.concat("station_key", F.lit("\t"))) | F.col(
        "station_key"
    ).rlike(f"{WHITESPACE_CLASS}{{2}}")
    cols = ["station", "station_key", "latitude", "longitude"]
    issues = [
        ("duplicate_key", F.col("_same_key") > 1),
        ("shared_location", F.col("_same_loc") > 1),
        ("irregular_padding", irregular),
    ]
    parts = [flagged.where(cond).select(F.lit(name).alias("issue"), *cols) for name, cond in issues]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def station_match_rate(raw_old: DataFrame, seed: DataFrame) -> DataFrame:
    """Per old-layout file, how many trip ends find their station in the seed."""
    keys = _seed_keys(seed)
    start_keys = keys.select(F.col("station_key").alias("_sk"), F.lit(True).alias("_sm"))
    end_keys = keys.select(F.col("station_key").alias("_ek"), F.lit(True).alias("_em"))
    joined = (
        raw_old.select("source_file", station_key("start_station").alias("_s"), station_key("end_station").alias("_e"))
        .join(start_keys, F.col("_s") == F.col("_sk"), "left")
        .join(end_keys, F.col("_e") == F.col("_ek"), "left")
    )
    return joined.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("_sm").isNotNull()).alias("start_matched"),
        F.count_if(F.col("_em").isNotNull()).alias("end_matched"),
    ).select(
        "source_file",
        "trips",
        "start_matched",
        "end_matched",
        (F.lit(100) * F.col("start_matched") / F.col("trips")).alias("start_match_pct"),
        (F.lit(100) * F.col("end_matched") / F.col("trips")).alias("end_match_pct"),
    )


def _name_uses(raw_old: DataFrame) -> DataFrame:
    # Both ends of a trip in one scan.
    names = F.array(station_key("start_station"), station_key("end_station"))
    return raw_old.select(F.explode(names).alias("name"), "start_date").where(
        F.col("name").isNotNull() & (F.col("name") != "")
    )


def unmatched_station_names(raw_old: DataFrame, seed: DataFrame) -> DataFrame:
    """Old-layout names no seed station matches, with use counts and first/last use.

    Uses are aggregated per name first (partial aggregation absorbs a hot
    station), and only the per-name rows are compared with the seed.
    """
    per_name = _name_uses(raw_old).groupBy("name").agg(
        F.count(F.lit(1)).alias("uses"),
        F.min("start_date").alias("first_seen"),
        F.max("start_date").alias("last_seen"),
    )
    keys = _seed_keys(seed)
    lowered = keys.select(F.lower("station_key").alias("_lower")).distinct().withColumn("case_only", F.lit(True))
    unmatched = per_name.join(keys, per_name["name"] == keys["station_key"], "left_anti")
    return unmatched.join(lowered, F.lower("name") == F.col("_lower"), "left").select(
        "name",
        "uses",
        F.coalesce("case_only", F.lit(False)).alias("case_only"),
        "first_seen",
        "last_seen",
    )


def station_lifecycle(trips: DataFrame, seed: DataFrame) -> DataFrame:
    """First and last day each trimmed station name is used, its uses and seed membership."""
    # Both ends of a trip in one scan.
    ends = F.array(
        F.struct(station_key("start_station").alias("station"), F.to_date("start_time").alias("day")),
        F.struct(station_key("end_station").alias("station"), F.to_date("end_time").alias("day")),
    )
    uses = trips.select(F.explode(ends).alias("_use")).select("_use.station", "_use.day")
    per_station = (
        uses.where(F.col("station").isNotNull() & (F.col("station") != "") & F.col("day").isNotNull())
        .groupBy("station")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("uses"))
    )
    return _with_in_seed(per_station, seed)


def _with_in_seed(per_station: DataFrame, seed: DataFrame) -> DataFrame:
    keys = _seed_keys(seed).select(F.col("station_key").alias("_key"), F.lit(True).alias("_in"))
    return (
        per_station.join(keys, F.col("station") == F.col("_key"), "left")
        .withColumn("in_seed", F.coalesce("_in", F.lit(False)))
        .drop("_key", "_in")
    )


DOCKED_TYPES = ("classic_bike", "docked_bike")


def station_coordinates_from_trips(raw_new: DataFrame, seed: DataFrame) -> DataFrame:
    """A position for every station name seen at a dock in new-layout trips.

    The position is the name's most frequent exact (lat, lng) pair, ties to
    the smaller latitude, then longitude. Counting runs per (name, pair) with
    partial aggregation; the choice per name is a ``min`` over a struct, so no
    name's uses are ever gathered in one task.
    """
    docked = raw_new.where(F.col("rideable_type").isin(*DOCKED_TYPES))
    # The start use and the end use of each trip, in one scan.
    ends = F.array(
        F.struct(
            station_key("start_station_name").alias("station"),
            F.col("start_lat").alias("lat"),
            F.col("start_lng").alias("lng"),
        ),
        F.struct(
            station_key("end_station_name").alias("station"),
            F.col("end_lat").alias("lat"),
            F.col("end_lng").alias("lng"),
        ),
    )
    uses = docked.select(F.explode(ends).alias("_use")).select("_use.station", "_use.lat", "_use.lng")
    pairs = (
        uses.where(
            F.col("station").isNotNull()
            & (F.col("station") != "")
            & F.col("lat").isNotNull()
            & F.col("lng").isNotNull()
        )
        .groupBy("station", "lat", "lng")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = pairs.groupBy("station").agg(
        F.sum("n").alias("uses"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), "lat", "lng")).alias("best"),
    )
    per_station = best.select(
        "station",
        F.col("best.lat").alias("latitude"),
        F.col("best.lng").alias("longitude"),
        "uses",
        (-F.col("best.neg_n")).alias("pair_uses"),
    )
    return _with_in_seed(per_station, seed)


def station_register(raw_old: DataFrame, raw_new: DataFrame, seed: DataFrame) -> DataFrame:
    """One row per station over both layouts: its usual name, days of use, and whether the seed has it.

    Stations are told apart by id, trimmed and without a decimal ending, so
    ``31245.0`` in one file is ``31245`` in another. The usual name is the most
    frequent, ties going to the first in code-point order. Uses are counted per
    id and name first, so a busy station is no hot key.
    """

    def uses(trips: DataFrame, start: tuple[str, str, str], end: tuple[str, str, str]) -> DataFrame:
        ends = [
            F.struct(
                F.regexp_replace(station_key(F.col(number).cast("string")), r"\.0+\z", "").alias("station_id"),
                F.nullif(station_key(name), F.lit("")).alias("name"),
                F.to_date(time).alias("day"),
            )
            for number, name, time in (start, end)
        ]
        return trips.select(F.inline(F.array(*ends))).where("station_id != ''")

    old = uses(raw_old, ("start_station_number", "start_station", "start_date"), ("end_station_number", "end_station", "end_date"))
    new = uses(raw_new, ("start_station_id", "start_station_name", "started_at"), ("end_station_id", "end_station_name", "ended_at"))
    named = old.unionByName(new).groupBy("station_id", "name").agg(
        F.count(F.lit(1)).alias("n"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    usual = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("less"), "name")))
    per_station = named.groupBy("station_id").agg(
        usual.alias("usual"),
        F.count("name").alias("names"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("n").alias("uses"),
    )
    keys = _seed_keys(seed)
    return (
        per_station.withColumn("name", F.col("usual.name"))
        .join(keys, F.col("name") == F.col("station_key"), "left")
        .select("station_id", "name", "names", "first_day", "last_day", "uses", F.col("station_key").isNotNull().alias("in_seed"))
    )


def _side_fill(side: str) -> list[Column]:
    seed_hit = F.col(f"_{side}_key").isNotNull()
    trip_hit = F.col(f"_{side}_tkey").isNotNull()
    lat = F.when(seed_hit, F.col(f"_{side}_lat")).otherwise(F.col(f"_{side}_tlat"))
    lng = F.when(seed_hit, F.col(f"_{side}_lng")).otherwise(F.col(f"_{side}_tlng"))
    source = F.when(seed_hit, "seed").when(trip_hit, "trips")
    return [lat, lng, source]


def fill_old_coordinates(raw_old: DataFrame, derived: DataFrame, seed: DataFrame) -> DataFrame:
    """Old-layout trips with seed coordinates, falling back to trip-derived positions.

    Only sides the seed misses take a position from ``derived``, the rows of
    :func:`station_coordinates_from_trips`, matched by trimmed,
    case-sensitive name; their labels are rebuilt from it. ``start_source``
    and ``end_source`` say where each side's position came from. The derived
    table has one row per station name, so the row count is that of the
    cleaned old trips. Pass it as a written table: Spark then knows how small it
    is and broadcasts it instead of shuffling the trips by station.
    """
    joined = join_seed_coordinates(raw_old, seed)
    for side in ("start", "end"):
        d = derived.select(
            F.col("station").alias(f"_{side}_tkey"),
            F.col("latitude").alias(f"_{side}_tlat"),
            F.col("longitude").alias(f"_{side}_tlng"),
        )
        joined = joined.join(d, F.col(f"_{side}_trip_key") == F.col(f"_{side}_tkey"), "left")
    slat, slng, ssrc = _side_fill("start")
    elat, elng, esrc = _side_fill("end")
    filled = joined.select(
        "*",
        slat.alias("_fs_lat"),
        slng.alias("_fs_lng"),
        ssrc.alias("start_source"),
        elat.alias("_fe_lat"),
        elng.alias("_fe_lng"),
        esrc.alias("end_source"),
    )
    return filled.select(
        *old_trip_columns("_fs_lat", "_fs_lng", "_fe_lat", "_fe_lng"), "start_source", "end_source"
    )


# ---------------------------------------------------------------------------
# DuckDB restatements.

LOAD_STATION_SEED_SQL = with_ctes(SEED_KEYS_CTE) + "SELECT station_key, station_raw, latitude, longitude FROM seed"

STATION_SEED_AUDIT_SQL = with_ctes(SEED_KEYS_CTE) + f""", flagged AS (
  SELECT station_raw AS station, station_key, latitude, longitude,
    count(*) OVER (PARTITION BY station_key) AS same_key,
    count(*) OVER (PARTITION BY latitude, longitude) AS same_loc
  FROM seed)
SELECT 'duplicate_key' AS issue, station, station_key, latitude, longitude FROM flagged WHERE same_key > 1
UNION ALL
SELECT 'shared_location', station, station_key, latitude, longitude FROM flagged WHERE same_loc > 1
UNION ALL
SELECT 'irregular_padding', station, station_key, latitude, longitude FROM flagged
WHERE station <> station_key || chr(9) OR regexp_matches(station_key, '{WHITESPACE_CLASS}{{2}}')"""

_SEED_KEYSET = with_ctes(SEED_KEYS_CTE) + """, keys AS (SELECT DISTINCT station_key FROM seed WHERE station_key <> '')
"""

STATION_MATCH_RATE_SQL = _SEED_KEYSET + f"""SELECT source_file, count(*) AS trips,
  count(*) FILTER (WHERE {sql_key('start_station')} IN (SELECT station_key FROM keys)) AS start_matched,
  count(*) FILTER (WHERE {sql_key('end_station')} IN (SELECT station_key FROM keys)) AS end_matched,
  100 * count(*) FILTER (WHERE {sql_key('start_station')} IN (SELECT station_key FROM keys)) / count(*) AS start_match_pct,
  100 * count(*) FILTER (WHERE {sql_key('end_station')} IN (SELECT station_key FROM keys)) / count(*) AS end_match_pct
FROM trips_old GROUP BY source_file"""

UNMATCHED_STATION_NAMES_SQL = _SEED_KEYSET + f""", uses AS (
  SELECT {sql_key('start_station')} AS name, start_date FROM trips_old
  UNION ALL SELECT {sql_key('end_station')}, start_date FROM trips_old)
SELECT name, count(*) AS uses,
  lower(name) IN (SELECT lower(station_key) FROM keys) AS case_only,
  min(start_date) AS first_seen, max(start_date) AS last_seen
FROM uses WHERE name IS NOT NULL AND name <> '' AND name NOT IN (SELECT station_key FROM keys)
GROUP BY name"""

STATION_LIFECYCLE_SQL = with_ctes(*TRIP_CTES) + f""", keys AS (SELECT DISTINCT station_key FROM seed WHERE station_key <> ''),
uses AS (
  SELECT {sql_key('start_station')} AS station, CAST(start_time AS DATE) AS day FROM unified
  UNION ALL SELECT {sql_key('end_station')}, CAST(end_time AS DATE) FROM unified)
SELECT station, min(day) AS first_day, max(day) AS last_day, count(*) AS uses,
  station IN (SELECT station_key FROM keys) AS in_seed
FROM uses WHERE station IS NOT NULL AND station <> '' AND day IS NOT NULL GROUP BY station"""

STATION_COORDINATES_CTE = f"""docked AS (SELECT * FROM trips_new WHERE rideable_type IN ('classic_bike', 'docked_bike')),
uses AS (
  SELECT {sql_key('start_station_name')} AS station, start_lat AS lat, start_lng AS lng FROM docked
  UNION ALL SELECT {sql_key('end_station_name')}, end_lat, end_lng FROM docked),
pairs AS (
  SELECT station, lat, lng, count(*) AS n FROM uses
  WHERE station IS NOT NULL AND station <> '' AND lat IS NOT NULL AND lng IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY station) AS uses,
    row_number() OVER (PARTITION BY station ORDER BY n DESC, lat, lng) AS rn FROM pairs),
derived AS (SELECT station, lat AS latitude, lng AS longitude, uses, n AS pair_uses FROM ranked WHERE rn = 1)"""

STATION_COORDINATES_FROM_TRIPS_SQL = _SEED_KEYSET + f""", {STATION_COORDINATES_CTE}
SELECT station, latitude, longitude, CAST(uses AS BIGINT) AS uses, pair_uses,
  station IN (SELECT station_key FROM keys) AS in_seed
FROM derived"""

FILL_OLD_COORDINATES_SQL = with_ctes(SEED_KEYS_CTE, STATION_COORDINATES_CTE) + f""", o AS (
  SELECT t.*, {sql_key('t.start_station')} AS sk, {sql_key('t.end_station')} AS ek FROM trips_old t),
j AS (
  SELECT o.*,
    CASE WHEN s.station_key IS NOT NULL THEN s.latitude ELSE ds.latitude END AS slat,
    CASE WHEN s.station_key IS NOT NULL THEN s.longitude ELSE ds.longitude END AS slng,
    CASE WHEN s.station_key IS NOT NULL THEN 'seed' WHEN ds.station IS NOT NULL THEN 'trips' END AS start_source,
    CASE WHEN e.station_key IS NOT NULL THEN e.latitude ELSE de.latitude END AS elat,
    CASE WHEN e.station_key IS NOT NULL THEN e.longitude ELSE de.longitude END AS elng,
    CASE WHEN e.station_key IS NOT NULL THEN 'seed' WHEN de.station IS NOT NULL THEN 'trips' END AS end_source
  FROM o
  LEFT JOIN seed s ON o.sk = s.station_key
  LEFT JOIN seed e ON o.ek = e.station_key
  LEFT JOIN derived ds ON o.sk = ds.station
  LEFT JOIN derived de ON o.ek = de.station)
SELECT CAST(start_date AS DATE) AS date, CAST(year(start_date) AS BIGINT) AS year, CAST(month(start_date) AS BIGINT) AS month,
  (CAST(((epoch_us(end_date) - epoch_us(start_date)) // 60000000) // 60 AS DOUBLE)
    + CAST(((epoch_us(end_date) - epoch_us(start_date)) // 60000000) % 60 AS DOUBLE) / 60) AS duration,
  start_date AS start_time, end_date AS end_time,
  CAST(hour(start_date) AS BIGINT) AS start_hour, CAST(hour(end_date) AS BIGINT) AS end_hour,
  start_station, end_station, upper(member_type) AS member_casual,
  slng AS start_lng, slat AS start_lat, elng AS end_lng, elat AS end_lat,
  {sql_label('slat', 'slng')} AS start_loc, {sql_label('elat', 'elng')} AS end_loc,
  start_source, end_source
FROM j"""


def _sql_station_id(column: str) -> str:
    return f"regexp_replace({sql_key(f'CAST({column} AS VARCHAR)')}, '\\.0+$', '')"


STATION_REGISTER_SQL = _SEED_KEYSET + f""", uses AS (
  SELECT {_sql_station_id('start_station_number')} AS station_id, start_station AS name, start_date AS t FROM trips_old
  UNION ALL SELECT {_sql_station_id('end_station_number')}, end_station, end_date FROM trips_old
  UNION ALL SELECT {_sql_station_id('start_station_id')}, start_station_name, started_at FROM trips_new
  UNION ALL SELECT {_sql_station_id('end_station_id')}, end_station_name, ended_at FROM trips_new),
named AS (SELECT station_id, nullif({sql_key('name')}, '') AS name, t FROM uses WHERE station_id <> ''),
ranked AS (
  SELECT station_id, name FROM named WHERE name IS NOT NULL GROUP BY station_id, name
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, name) = 1)
SELECT station_id, any_value(r.name) AS name, count(DISTINCT n.name) AS names, CAST(min(t) AS DATE) AS first_day,
  CAST(max(t) AS DATE) AS last_day, count(*) AS uses, coalesce(any_value(r.name) IN (SELECT station_key FROM keys), false) AS in_seed
FROM named n LEFT JOIN ranked r USING (station_id) GROUP BY station_id"""

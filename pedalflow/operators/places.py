"""Where stations lie to each other: nearest neighbours, full docks, misspelt names and places without docks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.config import written_table
from pedalflow.functions import location_label, station_key
from pedalflow.functions.columns import WHITESPACE_CLASS, is_blank_name
from pedalflow.operators.graphs import components
from pedalflow.operators.sql_rules import sql_blank, sql_key, sql_label, with_ctes
from pedalflow.operators.stations import STATION_COORDINATES_CTE, UNMATCHED_STATION_NAMES_SQL
from pedalflow.operators.trips import TRIP_CTES

#: Radius of the sphere on which distances between stations are taken, in metres.
SPHERE_M = 6_371_000.0
#: Grid cells are 360 degrees over a power of 2 wide. The search begins with cells of about 600 metres.
FINEST, WIDER = 16, 2


def station_positions(seed: DataFrame, derived: DataFrame) -> DataFrame:
    """(station, lat, lng) of the seed's stations and of those whose position comes from trips. The seed's counts."""
    own = seed.select(F.col("station_key").alias("station"), F.col("latitude").alias("lat"), F.col("longitude").alias("lng"))
    own = own.where("station != ''").groupBy("station").agg(F.min(F.struct("lat", "lng")).alias("at")).select("station", "at.*")
    more = derived.select("station", F.col("latitude").alias("lat"), F.col("longitude").alias("lng")).join(own, "station", "left_anti")
    return own.unionByName(more)


def _metres(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    s_lat, s_lng = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lng2 - lng1) / 2)
    h = s_lat * s_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * s_lng * s_lng
    return F.lit(2 * SPHERE_M) * F.asin(F.sqrt(F.when(h > 1, F.lit(1.0)).otherwise(h)))


def nearest_stations(positions: DataFrame) -> DataFrame:
    """(station, neighbour, metres): for each of ``positions`` (station, lat, lng) the nearest one at another position.

    Equally near ones go to the first name in code-point order. Every round joins
    the open stations with those in the nine grid cells around them, and settles
    each whose find is nearer than anything outside these cells can be. The next
    round's cells are wider, up to the whole globe. A station without another
    position anywhere has no row.
    """
    places = written_table(positions.groupBy("lat", "lng").agg(F.min("station").alias("neighbour")), "places")
    left, found = written_table(positions, "positions"), []
    for level in range(FINEST, -1, -WIDER):
        n, size = 1 << level, 360.0 / (1 << level)
        x = F.pmod(F.floor((F.col("lng") + 180) / size), F.lit(n))
        y = F.floor((F.col("lat") + 90) / size)
        around = F.array_distinct(F.transform(F.array(*[F.lit(d) for d in (-1, 0, 1)]), lambda d: F.pmod(x + d, F.lit(n))))
        cells = left.withColumn("x", F.explode(around)).withColumn("y", F.explode(F.sequence(y - 1, y + 1)))
        others = places.select("neighbour", F.col("lat").alias("lat2"), F.col("lng").alias("lng2"), x.alias("x"), y.alias("y"))
        metres = _metres(F.col("lat"), F.col("lng"), F.col("lat2"), F.col("lng2"))
        best = (
            cells.join(others, ["x", "y"])
            .where("lat != lat2 or lng != lng2")
            .groupBy("station", "lat", "lng")
            .agg(F.min(F.struct(metres.alias("metres"), "neighbour")).alias("best"))
        )
        # The nearest point of a meridian that is a cell's width away, which is nearer than the next parallel.
        sure = F.lit(SPHERE_M) * F.asin(F.sin(F.radians(F.lit(min(size, 90.0)))) * F.cos(F.radians("lat"))) if level else F.lit(float("inf"))
        settled = written_table(best.where(F.col("best.metres") < sure).select("station", "best.neighbour", "best.metres"), "nearest")
        found.append(settled)
        left = written_table(left.join(settled, "station", "left_anti"), "positions")
        if not left.limit(1).count():
            break
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def station_neighbour_spill(trips: DataFrame, positions: DataFrame) -> DataFrame:
    """Hours in which a station got more arrivals than usual, with the same figures of its nearest neighbour.

    Usual is the mean of that hour on that weekday between the station's first and
    last day with arrivals. Trips are counted by station and hour once, map-side
    first; all else works on these counts.
    """
    hour = F.date_trunc("hour", "end_time").cast("timestamp_ntz")
    hours = trips.select(station_key("end_station").alias("station"), hour.alias("hour")).where("hour is not null")
    hours = hours.groupBy("station", "hour").agg(F.count(F.lit(1)).alias("arrivals")).join(positions.select("station").distinct(), "station", "left_semi")
    weekday, clock = F.weekday("hour"), F.hour("hour")
    hours = written_table(hours.withColumns({"weekday": weekday, "clock": clock}), "arrivals-by-hour")
    days = hours.groupBy("station").agg(F.to_date(F.min("hour")).alias("first"), F.to_date(F.max("hour")).alias("last"))
    until = F.pmod(F.col("weekday") - F.weekday("first"), F.lit(7))  # days to the first such weekday
    dates = F.floor((F.datediff("last", "first") - until) / 7) + 1
    usual = hours.groupBy("station", "weekday", "clock").agg(F.sum("arrivals").alias("all")).join(days, "station")
    usual = written_table(usual.select("station", "weekday", "clock", (F.col("all") / dates).alias("usual_arrivals")), "usual-arrivals")
    time = ["weekday", "clock"]
    busy = hours.join(usual, ["station", *time]).where("arrivals > usual_arrivals").join(nearest_stations(positions), "station", "left")
    other = hours.select(F.col("station").alias("neighbour"), "hour", F.col("arrivals").alias("neighbour_arrivals"))
    other_usual = usual.select(F.col("station").alias("neighbour"), *time, F.col("usual_arrivals").alias("neighbour_usual"))
    return (
        busy.join(other, ["neighbour", "hour"], "left")
        .join(other_usual, ["neighbour", *time], "left")
        .select(
            "station",
            "hour",
            "arrivals",
            "usual_arrivals",
            "neighbour",
            "metres",
            F.coalesce("neighbour_arrivals", F.lit(0)).alias("neighbour_arrivals"),
            F.coalesce("neighbour_usual", F.lit(0.0)).alias("neighbour_usual"),
        )
    )


#: Edits between a name and the station that it may mean.
MOST_EDITS = 2


def _comparable(name: str) -> Column:
    return F.regexp_replace(F.lower(name), f"{WHITESPACE_CLASS}+", " ")


def station_name_matches(unmatched: DataFrame, seed: DataFrame, edits: int = MOST_EDITS) -> DataFrame:
    """For each of ``unmatched`` (name, uses) the seed stations with the fewest edits to it, ``edits`` at most.

    Case and the width of inner white space don't count, and both must hold the
    same numbers in the same order. A name with ``edits`` edits keeps one of
    ``edits`` + 1 equal stretches of the station's name, moved by no more than
    that many characters. So only pairs that share a stretch are compared.
    """
    numbers = lambda text: F.array_join(F.regexp_extract_all(text, F.lit("[0-9]+"), 0), ",")
    stations = seed.select(F.col("station_key").alias("station")).where("station != ''").distinct()
    stations = stations.select("station", _comparable("station").alias("meant"))
    names = unmatched.select("name", "uses", _comparable("name").alias("used"))
    parts = edits + 1

    def stretch(length: Column, part: int) -> tuple[Column, Column]:
        first = F.floor(length * part / parts).cast("int")
        return first, F.floor(length * (part + 1) / parts).cast("int") - first

    station_keys, name_keys = [], []
    for part in range(parts):
        length = F.char_length("meant")
        first, size = stretch(length, part)
        station_keys.append(F.struct(F.lit(part).alias("part"), length.alias("length"), F.substring("meant", first + 1, size).alias("text")))
        for longer in range(-edits, edits + 1):
            length = F.char_length("used") + longer
            first, size = stretch(length, part)
            for moved in range(-edits, edits + 1):
                key = F.struct(F.lit(part).alias("part"), length.alias("length"), F.substring("used", first + 1 + moved, size).alias("text"))
                name_keys.append(F.when((length >= 0) & (first + moved >= 0), key))
    stations = stations.select("station", "meant", numbers(F.col("meant")).alias("numbers"), F.inline(F.array(*station_keys)))
    names = names.select("name", "uses", "used", numbers(F.col("used")).alias("numbers"), F.explode(F.array_distinct(F.array_compact(F.array(*name_keys)))).alias("key"))
    pairs = names.select("name", "uses", "used", "numbers", "key.*").join(stations, ["numbers", "part", "length", "text"])
    pairs = pairs.select("name", "uses", "station", F.levenshtein("used", "meant", edits).cast("long").alias("distance")).where("distance >= 0").distinct()
    own = Window.partitionBy("name")
    nearest = pairs.withColumn("least", F.min("distance").over(own)).where("distance = least")
    return nearest.select("name", "station", "uses", "distance", F.count(F.lit(1)).over(own).alias("candidates"))


#: Share of the trips that busy cells hold together, at least.
BUSY_SHARE = 0.25


def dockless_hot_spots(raw_new: DataFrame, share: float = BUSY_SHARE) -> DataFrame:
    """Areas where electric trips that end away from any dock concentrate.

    Positions are counted by cells of a hundredth of a degree. The busiest cells
    that hold ``share`` of the trips, and all as busy as the last of them, are
    joined where they touch, corners included.
    """
    ends = raw_new.where((F.col("rideable_type") == "electric_bike") & is_blank_name("end_station_name"))
    cell = [F.round(c, 2).alias(name) for c, name in (("end_lat", "lat"), ("end_lng", "lng"))]
    cells = ends.where("end_lat is not null and end_lng is not null").select(*cell).groupBy("lat", "lng").agg(F.count(F.lit(1)).alias("trips"))
    x, y = F.round(F.col("lng") * 100).cast("long"), F.round(F.col("lat") * 100).cast("long")
    cells = written_table(cells.select("*", F.struct(x.alias("x"), y.alias("y")).alias("cell")), "dockless-cells")
    total = cells.select(F.sum("trips")).scalar()
    levels = cells.groupBy("trips").agg(F.sum("trips").alias("held"))  # one row for each number of trips that a cell has
    busier = F.sum("held").over(Window.orderBy(F.desc("trips")).rowsBetween(Window.unboundedPreceding, -1))
    levels = levels.withColumn("busier", F.coalesce(busier, F.lit(0))).where(F.col("busier") < F.lit(share) * total)
    busy = written_table(cells.join(levels.select("trips"), "trips"), "busy-cells")
    steps = [(0, 0), (1, 0), (1, 1), (0, 1), (-1, 1)]  # itself and half of its neighbours, which have the others
    near = F.array(*[F.struct((F.col("cell.x") + dx).alias("x"), (F.col("cell.y") + dy).alias("y")) for dx, dy in steps])
    links = busy.select(F.col("cell").alias("a"), F.explode(near).alias("cell")).join(busy.select("cell"), "cell").select("a", F.col("cell").alias("b"))
    areas = busy.join(components(links), F.col("cell") == F.col("node")).groupBy("root")
    top = F.min(F.struct((-F.col("trips")).alias("fewer"), "lat", "lng")).alias("top")
    return areas.agg(top, F.count(F.lit(1)).alias("cells"), F.sum("trips").alias("n")).select(
        location_label("top.lat", "top.lng").alias("loc"), "cells", F.col("n").alias("trips"), (F.lit(100) * F.col("n") / total).alias("share_pct")
    )


# ---------------------------------------------------------------------------
# The same jobs in DuckDB SQL over the raw tables, comparing all pairs.

_SQL_METRES = f"""2 * {SPHERE_M} * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
  + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2))))"""

STATION_NEIGHBOUR_SPILL_SQL = with_ctes(*TRIP_CTES, STATION_COORDINATES_CTE) + f""", places AS (
  SELECT station_key AS station, latitude AS lat, longitude AS lng FROM seed WHERE station_key <> ''
  UNION ALL SELECT station, latitude, longitude FROM derived WHERE station NOT IN (SELECT station_key FROM seed)),
near AS (
  SELECT a.station, b.station AS neighbour, {_SQL_METRES} AS metres FROM places a JOIN places b ON a.lat <> b.lat OR a.lng <> b.lng
  QUALIFY row_number() OVER (PARTITION BY a.station ORDER BY round(metres, 6), b.station) = 1),
hours AS (
  SELECT {sql_key('end_station')} AS station, date_trunc('hour', end_time) AS hour, count(*) AS arrivals
  FROM unified WHERE {sql_key('end_station')} IN (SELECT station FROM places) GROUP BY ALL),
dates AS (
  SELECT station, CAST(unnest(generate_series(CAST(min(hour) AS DATE), CAST(max(hour) AS DATE), INTERVAL 1 DAY)) AS DATE) AS date FROM hours GROUP BY station),
weekdays AS (SELECT station, isodow(date) AS weekday, count(*) AS n FROM dates GROUP BY ALL),
usual AS (
  SELECT h.station, isodow(hour) AS weekday, hour(hour) AS clock, sum(arrivals) / any_value(n) AS usual
  FROM hours h JOIN weekdays w ON h.station = w.station AND isodow(h.hour) = w.weekday GROUP BY ALL)
SELECT h.station, CAST(h.hour AS TIMESTAMP) AS hour, h.arrivals, u.usual AS usual_arrivals, n.neighbour, n.metres,
  coalesce(o.arrivals, 0) AS neighbour_arrivals, coalesce(ou.usual, 0) AS neighbour_usual
FROM hours h JOIN usual u ON h.station = u.station AND isodow(h.hour) = u.weekday AND hour(h.hour) = u.clock
LEFT JOIN near n ON h.station = n.station LEFT JOIN hours o ON o.station = n.neighbour AND o.hour = h.hour
LEFT JOIN usual ou ON ou.station = n.neighbour AND isodow(h.hour) = ou.weekday AND hour(h.hour) = ou.clock
WHERE h.arrivals > u.usual"""



def _sql_comparable(name: str) -> str:
    return f"regexp_replace(lower({name}), '{WHITESPACE_CLASS}+', ' ', 'g')"


STATION_NAME_MATCHES_SQL = f"""WITH names AS ({UNMATCHED_STATION_NAMES_SQL}),
stations_named AS (SELECT DISTINCT {sql_key('station')} AS station FROM stations WHERE NOT {sql_blank('station')}),
pairs AS (
  SELECT name, station, uses, {_sql_comparable('name')} AS used, {_sql_comparable('station')} AS meant FROM names CROSS JOIN stations_named),
apart AS (
  SELECT name, station, uses, levenshtein(used, meant) AS distance FROM pairs
  WHERE regexp_extract_all(used, '[0-9]+') = regexp_extract_all(meant, '[0-9]+') AND abs(length(used) - length(meant)) <= 2),
nearest AS (SELECT * FROM apart WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY name))
SELECT name, station, uses, distance, count(*) OVER (PARTITION BY name) AS candidates FROM nearest"""

DOCKLESS_HOT_SPOTS_SQL = f"""WITH RECURSIVE cells AS (
  SELECT round(end_lat, 2) AS lat, round(end_lng, 2) AS lng, count(*) AS n FROM trips_new
  WHERE rideable_type = 'electric_bike' AND {sql_blank('end_station_name')} AND end_lat IS NOT NULL AND end_lng IS NOT NULL GROUP BY ALL),
held AS (SELECT *, sum(n) OVER (ORDER BY n DESC, lat, lng) AS upto, sum(n) OVER () AS total FROM cells),
busy AS (
  SELECT row_number() OVER (ORDER BY lat, lng) AS id, *, round(lat * 100) AS y, round(lng * 100) AS x
  FROM held WHERE n >= (SELECT max(n) FROM held WHERE upto >= total / 4.0)),
reach AS (
  SELECT id, id AS other FROM busy
  UNION SELECT r.id, b.id FROM reach r JOIN busy a ON a.id = r.other JOIN busy b ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1),
areas AS (SELECT id, min(other) AS area FROM reach GROUP BY id)
SELECT arg_min({sql_label('lat', 'lng')}, (-n, lat, lng)) AS loc, count(*) AS cells, CAST(sum(n) AS BIGINT) AS trips,
  100.0 * sum(n) / any_value(total) AS share_pct
FROM busy JOIN areas USING (id) GROUP BY area"""

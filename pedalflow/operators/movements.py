"""Where bikes are between and during trips: moves, idle gaps, commutes and the fleet under way.

Bikes and stations may be very busy, so no job here gathers all trips of one in
a single task. Looking up the nearest earlier or later event runs within
calendar blocks; what crosses a block's edge is carried by one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.functions import is_blank_name, station_key, trip_duration
from pedalflow.operators.sql_rules import sql_blank, sql_key, sql_minutes, with_ctes
from pedalflow.operators.trips import TRIP_CTES

_SECOND = T.DayTimeIntervalType(T.DayTimeIntervalType.SECOND, T.DayTimeIntervalType.SECOND)


def nearest_event(events: DataFrame, key: str, block: Column, event: str, later: bool = False) -> DataFrame:
    """Add ``nearest``: the last ``event`` of the same key at or before each row's ``at``.

    ``event`` is null on rows that only ask, and sorts by time first. With
    ``later`` it is the first event at or after ``at``. ``block`` is a calendar
    period of ``at``: rows are sorted within a key's block, and the nearest event
    of other blocks comes from one row per key and block.
    """
    best, order = (F.min, F.desc) if later else (F.max, F.asc)
    blocks = events.withColumn("_block", block)
    so_far = Window.partitionBy(key, "_block").orderBy(order("at")).rangeBetween(Window.unboundedPreceding, 0)
    passed = Window.partitionBy(key).orderBy(order("_block")).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        blocks.groupBy(key, "_block").agg(best(event).alias("_best")).select(key, "_block", best("_best").over(passed).alias("_carried"))
    )
    return (
        blocks.withColumn("_here", best(event).over(so_far))
        .join(carried, [key, "_block"])
        .withColumn("nearest", F.coalesce("_here", "_carried"))
        .drop("_block", "_here", "_carried")
    )


def bike_chains(raw_old: DataFrame) -> DataFrame:
    """Trips that start away from where their bike last ended: the operator moved it.

    The last stop is the bike's trip with the latest end at or before the start;
    ties go to the later start, then the greater station number. Trips of no
    positive duration and rows without a bike are left out.
    """
    ridden = raw_old.where((trip_duration("start_date", "end_date") > 0) & ~is_blank_name("bike_number"))
    stop = F.struct(F.col("end_date").alias("parked_at"), F.col("start_date").alias("since"), F.col("end_station_number").alias("from_station"))
    found = F.struct(F.col("start_date").alias("found_at"), F.col("start_station_number").alias("to_station"))
    events = ridden.select(
        "bike_number",
        F.inline(
            F.array(
                F.struct(F.col("end_date").alias("at"), stop.alias("stop"), F.lit(None).alias("found")),
                F.struct(F.col("start_date").alias("at"), F.lit(None).alias("stop"), found.alias("found")),
            )
        ),
    )
    return (
        nearest_event(events, "bike_number", F.trunc("at", "month"), "stop")
        .where(F.col("found").isNotNull() & (F.col("nearest.from_station") != F.col("found.to_station")))
        .select(
            "bike_number",
            F.to_date("found.found_at").alias("date"),
            "nearest.from_station",
            "nearest.parked_at",
            "found.to_station",
            "found.found_at",
        )
        .distinct()
    )


def bike_idle_days(raw_old: DataFrame) -> DataFrame:
    """Each bike's stretches of whole days without use, up to the last day that any bike started a trip.

    A trip uses its bike from its first day to its last. Trips of no positive
    duration and rows without a bike are left out. Trips are first reduced to one
    row per bike and starting day, so what is sorted for a bike is bounded by the
    calendar.
    """
    ridden = raw_old.where((trip_duration("start_date", "end_date") > 0) & ~is_blank_name("bike_number"))
    last = F.max(F.struct("end_date", "start_date", "end_station_number")).alias("last")
    days = ridden.groupBy("bike_number", F.to_date("start_date").alias("day")).agg(last)
    order = Window.partitionBy("bike_number").orderBy("day")
    final_day = days.select(F.max("day")).scalar()
    days = days.select(
        "bike_number",
        F.max("last").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("last"),
        F.lead("day").over(order).alias("next_day"),
    )
    first_day = F.date_add(F.to_date("last.end_date"), 1)
    last_day = F.coalesce(F.date_sub("next_day", 1), final_day)
    return days.where(first_day <= last_day).select(
        "bike_number",
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        (F.datediff(last_day, first_day) + 1).cast("long").alias("idle_days"),
        F.col("next_day").isNotNull().alias("returned"),
        F.col("last.end_station_number").alias("last_station"),
    )


def station_dwell_gaps(trips: DataFrame) -> DataFrame:
    """Per station and day, the longest wait from an arrival to the next departure.

    A wait past midnight counts whole at the arrival's date; ties go to the
    earliest arrival. An arrival that no departure follows has no wait.
    """
    events = trips.select(
        F.inline(
            F.array(
                F.struct(station_key("end_station").alias("station"), F.col("end_time").alias("at"), F.lit(None).alias("departed_at")),
                F.struct(station_key("start_station").alias("station"), F.col("start_time").alias("at"), F.col("start_time").alias("departed_at")),
            )
        )
    ).where("station != ''")
    waits = (
        nearest_event(events, "station", F.to_date("at"), "departed_at", later=True)
        .where("departed_at is null and nearest is not null")
        .select("station", F.to_date("at").alias("date"), F.struct((F.col("at") - F.col("nearest")).alias("less"), "at", "nearest").alias("wait"))
    )
    return (
        waits.groupBy("station", "date")
        .agg(F.min("wait").alias("wait"))
        .select(
            "station",
            "date",
            F.col("wait.at").alias("arrived_at"),
            F.col("wait.nearest").alias("departed_at"),
            (F.col("wait.nearest") - F.col("wait.at")).cast(_SECOND).cast("long").alias("gap_seconds"),
        )
    )


MORNING_PEAK = (7, 9)
EVENING_PEAK = (16, 18)


def commute_pairs(trips: DataFrame, morning: tuple[int, int] = MORNING_PEAK, evening: tuple[int, int] = EVENING_PEAK) -> DataFrame:
    """Station pairs ridden mostly one way on weekday mornings and mostly back in the evenings.

    Peaks are inclusive start hours. Both directions of a pair are counted in one
    row, so each pair is judged without a join.
    """
    start, end = station_key("start_station"), station_key("end_station")
    ridden = trips.where(F.weekday("date") < 5).select(start.alias("s"), end.alias("e"), "start_hour")
    ridden = ridden.where("s != '' and e != '' and s != e")
    peaks = {"morning": F.col("start_hour").between(*morning), "evening": F.col("start_hour").between(*evening)}
    counts = (
        ridden.where(peaks["morning"] | peaks["evening"])
        .groupBy(F.least("s", "e").alias("a"), F.greatest("s", "e").alias("b"))
        .agg(
            *[F.count_if(peak & (F.col("s") < F.col("e"))).alias(f"{name}_ab") for name, peak in peaks.items()],
            *[F.count_if(peak & (F.col("s") > F.col("e"))).alias(f"{name}_ba") for name, peak in peaks.items()],
        )
    )

    def homes(home: str, work: str) -> DataFrame:
        out, back = home + work, work + home
        return counts.where(f"morning_{out} > morning_{back} and evening_{back} > evening_{out}").select(
            F.col(home).alias("home_station"),
            F.col(work).alias("work_station"),
            F.col(f"morning_{out}").alias("morning_out"),
            F.col(f"morning_{back}").alias("morning_back"),
            F.col(f"evening_{out}").alias("evening_out"),
            F.col(f"evening_{back}").alias("evening_back"),
        )

    return homes("a", "b").unionByName(homes("b", "a"))


def fleet_in_use_daily(trips: DataFrame) -> DataFrame:
    """Per day, the most trips under way at once, the first moment of that, and the ride hours within the day.

    Starts and ends are summed per moment first. Trips open at midnight are
    carried by one row per date, so each date is followed by itself.
    """
    moments = (
        trips.select(F.explode(F.array(F.struct(F.col("start_time").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("step")))).alias("m"))
        .groupBy("m.at")
        .agg(F.sum("m.step").alias("step"))
        .withColumn("date", F.to_date("at"))
    )
    # One row per date with a start or an end: the calendar bounds these windows.
    by_date = Window.orderBy("date")
    dates = moments.groupBy("date").agg(F.sum("step").alias("net")).select(
        "date",
        F.sum("net").over(by_date).alias("left_open"),
        (F.sum("net").over(by_date) - F.col("net")).alias("open"),
        F.coalesce(F.date_sub(F.lead("date").over(by_date), 1), "date").alias("until"),
    )
    midnights = dates.select(F.explode(F.sequence("date", "until")).alias("day"), "date", "open", "left_open").select(
        F.col("day").alias("date"), F.when(F.col("day") == F.col("date"), F.col("open")).otherwise(F.col("left_open")).alias("step")
    )
    levels = moments.unionByName(midnights.withColumn("at", F.col("date").cast("timestamp_ntz"))).withColumn(
        "level", F.sum("step").over(Window.partitionBy("date").orderBy("at"))
    )
    second = F.hour("at") * 3600 + F.minute("at") * 60 + F.extract(F.lit("SECOND"), "at")
    return (
        levels.groupBy("date")
        .agg(
            F.max("level").alias("peak_trips"),
            F.min(F.struct((-F.col("level")).alias("less"), "at")).alias("peak"),
            F.sum(F.col("step") * (86400 - second)).alias("seconds"),
        )
        .where("peak_trips > 0")
        .select("date", "peak_trips", F.col("peak.at").alias("peak_time"), (F.col("seconds").cast("double") / 3600).alias("hours_in_use"))
    )


# ---------------------------------------------------------------------------
# The same jobs in DuckDB SQL over the raw tables.

BIKE_CHAINS_SQL = f"""WITH ridden AS (
  SELECT * FROM trips_old WHERE {sql_minutes('start_date', 'end_date')} > 0 AND NOT {sql_blank('bike_number')}),
stops AS (
  SELECT bike_number, end_date, end_station_number FROM ridden
  QUALIFY row_number() OVER (PARTITION BY bike_number, end_date ORDER BY start_date DESC, end_station_number DESC NULLS LAST) = 1)
SELECT DISTINCT t.bike_number, CAST(t.start_date AS DATE) AS date, s.end_station_number AS from_station,
  s.end_date AS parked_at, t.start_station_number AS to_station, t.start_date AS found_at
FROM ridden t ASOF JOIN stops s ON t.bike_number = s.bike_number AND t.start_date >= s.end_date
WHERE s.end_station_number <> t.start_station_number"""

BIKE_IDLE_DAYS_SQL = f"""WITH ridden AS (
  SELECT * FROM trips_old WHERE {sql_minutes('start_date', 'end_date')} > 0 AND NOT {sql_blank('bike_number')}),
used AS (
  SELECT DISTINCT bike_number, CAST(unnest(generate_series(CAST(start_date AS DATE), CAST(end_date AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM ridden),
gaps AS (SELECT bike_number, day, lead(day) OVER (PARTITION BY bike_number ORDER BY day) AS next_day FROM used),
idle AS (
  SELECT bike_number, day + 1 AS first_day, next_day IS NOT NULL AS returned,
    coalesce(next_day - 1, (SELECT max(CAST(start_date AS DATE)) FROM ridden)) AS last_day FROM gaps)
SELECT i.bike_number, i.first_day, i.last_day, i.last_day - i.first_day + 1 AS idle_days, i.returned, r.end_station_number AS last_station
FROM idle i JOIN ridden r ON r.bike_number = i.bike_number AND r.start_date < i.first_day WHERE i.first_day <= i.last_day
QUALIFY row_number() OVER (PARTITION BY i.bike_number, i.first_day
  ORDER BY r.end_date DESC, r.start_date DESC, r.end_station_number DESC NULLS LAST) = 1"""

STATION_DWELL_GAPS_SQL = with_ctes(*TRIP_CTES) + f""", arrivals AS (
  SELECT DISTINCT {sql_key('end_station')} AS station, end_time AS arrived_at FROM unified WHERE NOT {sql_blank('end_station')}),
departures AS (
  SELECT DISTINCT {sql_key('start_station')} AS station, start_time AS departed_at FROM unified WHERE NOT {sql_blank('start_station')})
SELECT a.station, CAST(arrived_at AS DATE) AS date, arrived_at, departed_at,
  (epoch_us(departed_at) - epoch_us(arrived_at)) // 1000000 AS gap_seconds
FROM arrivals a ASOF JOIN departures d ON a.station = d.station AND a.arrived_at <= d.departed_at
QUALIFY row_number() OVER (PARTITION BY a.station, CAST(arrived_at AS DATE) ORDER BY departed_at - arrived_at DESC, arrived_at) = 1"""

COMMUTE_PAIRS_SQL = with_ctes(*TRIP_CTES) + f""", ridden AS (
  SELECT {sql_key('start_station')} AS s, {sql_key('end_station')} AS e,
    count(*) FILTER (WHERE start_hour BETWEEN 7 AND 9) AS m, count(*) FILTER (WHERE start_hour BETWEEN 16 AND 18) AS v
  FROM unified WHERE isodow(date) <= 5 AND NOT {sql_blank('start_station')} AND NOT {sql_blank('end_station')} GROUP BY ALL),
pairs AS (
  SELECT coalesce(o.s, b.e) AS home_station, coalesce(o.e, b.s) AS work_station, coalesce(o.m, 0) AS morning_out,
    coalesce(b.m, 0) AS morning_back, coalesce(o.v, 0) AS evening_out, coalesce(b.v, 0) AS evening_back
  FROM ridden o FULL JOIN ridden b ON o.s = b.e AND o.e = b.s)
SELECT * FROM pairs WHERE home_station <> work_station AND morning_out > morning_back AND evening_back > evening_out"""

FLEET_IN_USE_DAILY_SQL = with_ctes(*TRIP_CTES) + """, days AS (
  SELECT CAST(unnest(generate_series(CAST(min(start_time) AS DATE), CAST(max(end_time) AS DATE), INTERVAL 1 DAY)) AS TIMESTAMP) AS day FROM unified),
moments AS (SELECT DISTINCT start_time AS moment FROM unified UNION SELECT day FROM days),
levels AS (SELECT m.moment, count(*) AS n FROM moments m JOIN unified u ON u.start_time <= m.moment AND u.end_time > m.moment GROUP BY m.moment),
peaks AS (
  SELECT CAST(moment AS DATE) AS date, n AS peak_trips, moment AS peak_time FROM levels
  QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) = 1),
hours AS (
  SELECT CAST(day AS DATE) AS date,
    sum(epoch_us(least(end_time, day + INTERVAL 1 DAY)) - epoch_us(greatest(start_time, day))) / 3600000000.0 AS hours_in_use
  FROM days JOIN unified ON start_time < day + INTERVAL 1 DAY AND end_time > day GROUP BY day)
SELECT date, peak_trips, peak_time, hours_in_use FROM peaks JOIN hours USING (date)"""

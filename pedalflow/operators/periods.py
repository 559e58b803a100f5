"""Metrics at several grains of time and place, and changes from one period to the next.

The trips are counted once at the finest grain. Coarser grains are summed from
those counts, so no further grain costs another pass over the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions import is_member, station_key, whole_minutes
from pedalflow.operators.sql_rules import sql_blank, sql_hours, sql_key, sql_whole_minutes, with_ctes
from pedalflow.operators.trips import TRIP_CTES


def metrics_by_time_and_place(trips: DataFrame) -> DataFrame:
    """Trips, member share and ride hours for every time grain, overall and per start station.

    ``time_grain`` is all, year, month, date or hour (of day, over all days);
    ``place`` is all or station. Trips without a station name count only overall.
    """
    day = F.col("date").cast("string")
    finest = trips.groupBy("date", "start_hour", F.nullif(station_key("start_station"), F.lit("")).alias("station")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(is_member("member_casual")).alias("member_trips"),
        F.sum(whole_minutes("duration")).alias("minutes"),
    )
    periods = {
        "all": F.lit("all"),
        "year": F.date_format("date", "yyyy"),
        "month": F.date_format("date", "yyyy-MM"),
        "date": day,
        "hour": F.lpad(F.col("start_hour").cast("string"), 2, "0"),
    }
    times = F.array(*[F.struct(F.lit(grain).alias("time_grain"), period.alias("period")) for grain, period in periods.items()])
    everywhere = F.struct(F.lit("all").alias("place"), F.lit(None).cast("string").alias("station"))
    here = F.struct(F.lit("station").alias("place"), F.col("station"))
    places = F.when(F.col("station").isNull(), F.array(everywhere)).otherwise(F.array(everywhere, here))
    counts = ["trips", "member_trips", "minutes"]
    return (
        finest.select(F.explode(times).alias("t"), places.alias("places"), *counts)
        .select("t.*", F.explode("places").alias("p"), *counts)
        .groupBy("time_grain", "period", "p.place", "p.station")
        .agg(*[F.sum(c).alias(c) for c in counts])
        .select(
            "time_grain",
            "period",
            "place",
            "station",
            "trips",
            "member_trips",
            (F.lit(100) * F.col("member_trips") / F.col("trips")).alias("member_pct"),
            (F.col("minutes") / 60.0).cast("double").alias("total_hours"),
            (F.col("minutes").cast("double") / 60 / F.col("trips")).alias("mean_hours"),
        )
    )


def _location(side: str) -> Column:
    return F.struct(F.lit(side).alias("side"), F.col(f"{side}_loc").alias("loc"))


#: Coarse to fine, so that rows in this order are in order of time at every grain.
SHIFT_GRAINS = ("year", "quarter", "month")


def geo_shift_by_period(trips: DataFrame) -> DataFrame:
    """Each location's share of trip starts and ends per month, quarter and year, and its change.

    A location has a row in each period that it has trips in, and in the next
    one, where its share may fall to 0. Most locations of dockless trips are
    seen once, so their counts are nearly as many as the trips. They are
    therefore grouped only by month. Each location's months are then sorted
    once, and its quarters, years and changes are read off in that order. Only
    the period totals, which the calendar bounds, are joined.
    """
    monthly = (
        trips.where(F.col("date").isNotNull())
        .select(F.trunc("date", "month").alias("month"), F.explode(F.array(_location("start"), _location("end"))).alias("l"))
        .where(F.col("l.loc").isNotNull())
        .groupBy("l.side", "month", "l.loc")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    grains = F.array(*[F.struct(F.lit(g).alias("grain"), F.trunc("month", g).alias("period")) for g in SHIFT_GRAINS])
    calendar = Window.partitionBy("side", "grain").orderBy("period")
    totals = (
        monthly.groupBy("side", "month")
        .agg(F.sum("trips").alias("trips"))
        .select("side", F.explode(grains).alias("g"), "trips")
        .groupBy("side", "g.grain", "g.period")
        .agg(F.sum("trips").alias("total"))
        .select("*", F.lead("period").over(calendar).alias("next"), F.lag(F.struct("period", "total")).over(calendar).alias("previous"))
    )

    # Every window below follows this one sort.
    months = monthly.select("side", "loc", *[F.trunc("month", g).alias(g) for g in SHIFT_GRAINS], F.col("trips").alias("month_trips"))
    in_order = months.repartition("side", "loc").sortWithinPartitions("side", "loc", *SHIFT_GRAINS)
    for i, grain in enumerate(SHIFT_GRAINS[:-1], 1):
        in_order = in_order.withColumn(f"{grain}_trips", F.sum("month_trips").over(Window.partitionBy("side", "loc", *SHIFT_GRAINS[:i])))
    per_grain = F.struct(*[F.struct(F.col(g).alias("period"), F.col(f"{g}_trips").alias("trips")).alias(g) for g in SHIFT_GRAINS])
    of_location = Window.partitionBy("side", "loc").orderBy(*SHIFT_GRAINS)
    around = in_order.select("side", "loc", per_grain.alias("now"), F.lag(per_grain).over(of_location).alias("before"), F.lead(per_grain).over(of_location).alias("after"))
    each_grain = F.array(*[F.struct(F.lit(g).alias("grain"), *[F.col(f"{c}.{g}").alias(c) for c in ("now", "before", "after")]) for g in SHIFT_GRAINS])

    period = F.col("now.period")
    begins, ends = (~F.col(f"{c}.period").eqNullSafe(period) for c in ("before", "after"))
    share = F.col("now.trips") / F.col("total")
    was_there = F.col("before.period").eqNullSafe(F.col("previous.period"))
    share_before = F.when(was_there, F.col("before.trips") / F.col("previous.total")).otherwise(0.0)
    # Nothing comes before the first period, so its shares have no change.
    change = F.when(F.col("previous").isNotNull(), share - share_before)
    present = F.struct(period.alias("period"), F.col("now.trips").alias("trips"), share.alias("share"), change.alias("share_change"))
    absent = F.struct(F.col("next").alias("period"), F.lit(0).cast("long").alias("trips"), F.lit(0.0).alias("share"), (0.0 - share).alias("share_change"))
    leaves = ends & F.col("next").isNotNull() & ~F.col("after.period").eqNullSafe(F.col("next"))
    return (
        around.select("side", "loc", F.explode(each_grain).alias("g"))
        .select("side", "loc", "g.*")
        .where(begins | ends)
        .withColumn("period", period)
        .join(F.broadcast(totals), ["side", "grain", "period"])
        .select("side", "grain", "loc", F.explode(F.array(F.when(begins, present), F.when(leaves, absent))).alias("r"))
        .where(F.col("r").isNotNull())
        .select("side", "grain", "r.period", "loc", "r.trips", "r.share", "r.share_change")
    )


#: A date is compared with the same weekday this many days before and after it.
USUAL_DAYS = (7, 14, 21, 28)


def ridership_against_usual(trips: DataFrame) -> DataFrame:
    """Each day's trips against the median of the same weekday in the four weeks around it.

    Days without trips, between the first and the last with some, count as 0.
    Everything after the count per date is bounded by the calendar.
    """
    in_order = Window.orderBy("date")
    counted = trips.where(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("trips"))
    until = F.coalesce(F.date_sub(F.lead("date").over(in_order), 1), "date")
    daily = counted.withColumn("until", until).select("date", "trips", F.explode(F.sequence("date", "until")).alias("day")).select(
        F.col("day").alias("date"), F.when(F.col("day") == F.col("date"), F.col("trips")).otherwise(0).alias("trips")
    )
    around = [near("trips", days).over(in_order) for days in USUAL_DAYS for near in (F.lag, F.lead)]
    ranked = daily.select("date", "trips", F.array_sort(F.array_compact(F.array(*around))).alias("near"))
    low, high = (F.get("near", F.floor((F.size("near") - k) / 2).cast("int")) for k in (1, 0))
    return ranked.select("date", "trips", F.when(F.size("near") > 0, (low + high) / 2).alias("usual_trips")).withColumn(
        "deviation_pct", F.when(F.col("usual_trips") != 0, F.lit(100) * (F.col("trips") - F.col("usual_trips")) / F.col("usual_trips"))
    )


# ---------------------------------------------------------------------------
# The same metrics in DuckDB SQL over the raw tables.

_HOURS = sql_hours(f"sum({sql_whole_minutes('duration')})")

METRICS_BY_TIME_AND_PLACE_SQL = with_ctes(*TRIP_CTES) + f""", times AS (
  SELECT 'all' AS time_grain, 'all' AS period, * FROM unified
  UNION ALL SELECT 'year', strftime(date, '%Y'), * FROM unified
  UNION ALL SELECT 'month', strftime(date, '%Y-%m'), * FROM unified
  UNION ALL SELECT 'date', strftime(date, '%Y-%m-%d'), * FROM unified
  UNION ALL SELECT 'hour', printf('%02d', start_hour), * FROM unified),
places AS (
  SELECT 'all' AS place, CAST(NULL AS VARCHAR) AS station, * FROM times
  UNION ALL SELECT 'station', {sql_key('start_station')}, * FROM times WHERE NOT {sql_blank('start_station')})
SELECT time_grain, period, place, station, count(*) AS trips, count(*) FILTER (WHERE member_casual = 'MEMBER') AS member_trips,
  100 * count(*) FILTER (WHERE member_casual = 'MEMBER') / count(*) AS member_pct,
  {_HOURS} AS total_hours, {_HOURS} / count(*) AS mean_hours
FROM places GROUP BY time_grain, period, place, station"""

GEO_SHIFT_BY_PERIOD_SQL = with_ctes(*TRIP_CTES) + """, sides AS (
  SELECT 'start' AS side, date, start_loc AS loc FROM unified UNION ALL SELECT 'end', date, end_loc FROM unified),
counted AS (
  SELECT side, grain, CAST(date_trunc(grain, date) AS DATE) AS period, loc, count(*) AS trips
  FROM sides, (VALUES ('month'), ('quarter'), ('year')) g(grain) WHERE date IS NOT NULL AND loc IS NOT NULL GROUP BY ALL),
periods AS (
  SELECT side, grain, period, sum(trips) AS total, lag(period) OVER (PARTITION BY side, grain ORDER BY period) AS previous
  FROM counted GROUP BY side, grain, period),
cells AS (
  SELECT side, grain, period, loc FROM counted
  UNION SELECT p.side, p.grain, p.period, c.loc FROM periods p
  JOIN counted c ON c.side = p.side AND c.grain = p.grain AND c.period = p.previous)
SELECT x.side, x.grain, x.period, x.loc, coalesce(c.trips, 0) AS trips, coalesce(c.trips, 0) / p.total AS share,
  CASE WHEN p.previous IS NOT NULL THEN coalesce(c.trips, 0) / p.total - coalesce(b.trips / q.total, 0) END AS share_change
FROM cells x JOIN periods p USING (side, grain, period)
LEFT JOIN counted c USING (side, grain, period, loc)
LEFT JOIN periods q ON q.side = x.side AND q.grain = x.grain AND q.period = p.previous
LEFT JOIN counted b ON b.side = x.side AND b.grain = x.grain AND b.period = p.previous AND b.loc = x.loc"""

RIDERSHIP_AGAINST_USUAL_SQL = with_ctes(*TRIP_CTES) + """, counted AS (SELECT date, count(*) AS trips FROM unified WHERE date IS NOT NULL GROUP BY date),
daily AS (
  SELECT d.date, coalesce(trips, 0) AS trips
  FROM (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM counted) d
  LEFT JOIN counted USING (date)),
usual AS (
  SELECT a.date, a.trips, median(b.trips) AS usual_trips
  FROM daily a LEFT JOIN daily b ON abs(a.date - b.date) IN (7, 14, 21, 28) GROUP BY a.date, a.trips)
SELECT date, trips, usual_trips, CASE WHEN usual_trips <> 0 THEN 100 * (trips - usual_trips) / usual_trips END AS deviation_pct
FROM usual"""

"""Dashboard metrics over the unified trip table.

There is no rider id, so riders are counted as trips. Ride time is always summed
as whole minutes (a long) and divided once, which makes every total exact and
independent of partitioning; shares are ratios of two such integers.

Every metric starts from partial (map-side) aggregation, so a station or date
holding a large share of all trips costs one combined row per task, not one
hot task. Totals used as denominators are scalar subqueries, computed once.
Per-date and per-month tables are bounded by the calendar, which is what makes
broadcasting them safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions import is_blank_name, is_member, station_key, straight_line_metres, whole_minutes
from pedalflow.operators.sql_rules import sql_blank, sql_hours, sql_key, sql_metres, sql_whole_minutes, with_ctes
from pedalflow.operators.trips import TRIP_CTES


def _minutes() -> Column:
    return whole_minutes("duration")


def _hours(minutes_sum: str = "minutes") -> Column:
    return F.col(minutes_sum).cast("double") / F.lit(60.0)


def _pct(part: str, whole: str) -> Column:
    return F.lit(100) * F.col(part) / F.col(whole)


def _trimmed_station(col: str = "start_station") -> Column:
    return station_key(col)


def _total_of(groups: DataFrame, count: str = "trips") -> Column:
    """The sum of ``count`` over already-grouped rows, as a scalar subquery.

    Every input row lies in exactly one group, so this equals the row count of
    the input. Taken from the groups, the subquery shares the grouping's
    exchange with the main plan, and the trips are scanned once, not twice.
    """
    return groups.select(F.sum(count)).scalar()


def daily_duration(trips: DataFrame) -> DataFrame:
    """Total ride hours per trip start date."""
    return (
        trips.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.sum(_minutes()).alias("minutes"))
        .select("date", _hours().alias("sum_duration"))
    )


def _hourly_minutes(trips: DataFrame, *keys: str) -> DataFrame:
    return (
        trips.where(F.col("date").isNotNull())
        .groupBy("date", "start_hour", *keys)
        .agg(F.sum(_minutes()).alias("minutes"))
    )


def hourly_share(trips: DataFrame) -> DataFrame:
    """Each start hour's share of its date's ride time, unsorted.

    One aggregate to (date, hour) minutes, then a window total per date over
    at most 24 rows per date; the trip table is scanned once.
    """
    per_hour = _hourly_minutes(trips)
    day_total = F.sum("minutes").over(Window.partitionBy("date"))
    return per_hour.select(
        "date", "start_hour", (F.col("minutes").cast("double") / day_total).alias("prop_duration")
    )


def daily_hourly_share(trips: DataFrame) -> DataFrame:
    """The flagship table: hourly shares of daily ride time, sorted by date and hour."""
    return hourly_share(trips).orderBy("date", "start_hour")


def member_hourly_share(trips: DataFrame) -> DataFrame:
    """Hourly shares of daily ride time split by rider type."""
    per_group = _hourly_minutes(trips, "member_casual")
    day_total = F.sum("minutes").over(Window.partitionBy("date"))
    return per_group.select(
        "date",
        "start_hour",
        "member_casual",
        (F.col("minutes").cast("double") / day_total).alias("prop_duration"),
    )


def _daily_minutes(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.sum(_minutes()).alias("day_minutes"))
    )


def trip_share_of_day(trips: DataFrame) -> DataFrame:
    """Every dated trip with its day's total ride hours and its share of them.

    Daily totals are one row per calendar date, so they are broadcast back to
    the trips instead of shuffling the trips by date (a busy date would
    otherwise land in one task).
    """
    totals = F.broadcast(_daily_minutes(trips))
    return (
        trips.where(F.col("date").isNotNull())
        .join(totals, "date")
        .select(
            "date",
            "start_hour",
            "member_casual",
            "duration",
            _hours("day_minutes").alias("sum_duration"),
        )
        .withColumn("prop_duration", F.col("duration") / F.col("sum_duration"))
    )


def dashboard_daily_metrics(trips: DataFrame) -> DataFrame:
    """Per date: trips, member trips, member percentage, total and mean ride hours."""
    return (
        trips.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(is_member("member_casual")).alias("member_trips"),
            F.sum(_minutes()).alias("minutes"),
        )
        .select(
            "date",
            "trips",
            "member_trips",
            _pct("member_trips", "trips").alias("member_pct"),
            _hours().alias("total_hours"),
            (_hours() / F.col("trips")).alias("mean_hours"),
        )
    )


def ridership_by_start_station_month(trips: DataFrame) -> DataFrame:
    """Trips and ride hours per trimmed start station and calendar month."""
    return (
        trips.where(F.col("date").isNotNull() & ~is_blank_name("start_station"))
        .groupBy(_trimmed_station().alias("station"), "year", "month")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(_minutes()).alias("minutes"))
        .select("station", "year", "month", "trips", _hours().alias("total_hours"))
    )


def ridership_by_hour_of_day(trips: DataFrame) -> DataFrame:
    """Trips per start hour over all days, their share of all trips and mean hours."""
    timed = trips.where(F.col("start_hour").isNotNull())
    per_hour = timed.groupBy("start_hour").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(_minutes()).alias("minutes")
    )
    # At most 24 grouped rows, so one window over all of them is bounded.
    total = F.sum("trips").over(Window.partitionBy())
    return per_hour.select(
        "start_hour",
        "trips",
        (F.col("trips") / total).alias("trip_share"),
        (_hours() / F.col("trips")).alias("mean_hours"),
    )


def _monthly(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("year").isNotNull() & F.col("month").isNotNull())


def membership_pct_by_month(trips: DataFrame) -> DataFrame:
    """Member percentage of trips per calendar month."""
    return (
        _monthly(trips)
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(is_member("member_casual")).alias("member_trips"),
        )
        .withColumn("member_pct", _pct("member_trips", "trips"))
    )


def duration_trend_by_month(trips: DataFrame) -> DataFrame:
    """Total and mean ride hours per calendar month and rider type."""
    return (
        _monthly(trips)
        .groupBy("year", "month", "member_casual")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(_minutes()).alias("minutes"))
        .select(
            "year",
            "month",
            "member_casual",
            "trips",
            _hours().alias("total_hours"),
            (_hours() / F.col("trips")).alias("mean_hours"),
        )
    )


def member_duration_by_hour(trips: DataFrame) -> DataFrame:
    """Mean and total ride hours per start hour and rider type."""
    return (
        trips.where(F.col("start_hour").isNotNull())
        .groupBy("start_hour", "member_casual")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(_minutes()).alias("minutes"))
        .select(
            "start_hour",
            "member_casual",
            "trips",
            _hours().alias("total_hours"),
            (_hours() / F.col("trips")).alias("mean_hours"),
        )
    )


def geo_concentration(trips: DataFrame, side: str = "start") -> DataFrame:
    """Trips per start (or end) location label and their share of located trips."""
    loc, lat, lng = f"{side}_loc", f"{side}_lat", f"{side}_lng"
    located = trips.where(F.col(loc).isNotNull())
    per_location = located.groupBy(loc, lat, lng).agg(F.count(F.lit(1)).alias("trips"))
    return per_location.select(
        loc,
        F.col(lat).alias("lat"),
        F.col(lng).alias("lng"),
        "trips",
        (F.col("trips") / _total_of(per_location)).alias("share"),
    )


def _month_start(date_col: str = "date") -> Column:
    return F.trunc(F.col(date_col), "month")


def geo_shift_monthly(trips: DataFrame) -> DataFrame:
    """Each start location's share of located trips per month and its change.

    Every location gets a row for every month that has located trips, with
    zero trips where it was absent, so a location that disappears shows its
    share falling to 0.

    The month totals are bounded by the calendar. They are summed from the
    counts per location and month and enter the plan as one array, a scalar
    subquery. Each location's counts, at most one per month, are grouped into a
    map; its dense row of months and the change from the previous month are
    generated from that map, with no join and no window.
    """
    located = trips.where(F.col("start_loc").isNotNull() & F.col("date").isNotNull())
    per_month = located.groupBy("start_loc", _month_start().alias("month")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    totals = per_month.groupBy("month").agg(F.sum("trips").alias("total"))
    months = totals.select(F.array_sort(F.collect_list(F.struct("month", "total")))).scalar()
    per_location = per_month.groupBy("start_loc").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "trips"))).alias("_counts")
    )
    dense = per_location.select("start_loc", "_counts", months.alias("_months")).select(
        "*", F.posexplode("_months").alias("_i", "_m")
    )

    def trips_in(month: Column) -> Column:
        return F.coalesce(F.element_at("_counts", month["month"]), F.lit(0)).cast("long")

    before = F.get("_months", F.col("_i") - 1)
    share = trips_in(F.col("_m")) / F.col("_m.total")
    return dense.select(
        "start_loc",
        F.col("_m.month").alias("month"),
        trips_in(F.col("_m")).alias("trips"),
        share.alias("share"),
        F.when(F.col("_i") > 0, share - trips_in(before) / before["total"]).alias("share_change"),
    )


def _season(month: Column) -> Column:
    return (
        F.when(month.isin(12, 1, 2), "winter")
        .when(month.isin(3, 4, 5), "spring")
        .when(month.isin(6, 7, 8), "summer")
        .otherwise("autumn")
    )


# Shares are summed as integers scaled by this factor, so the season totals do
# not depend on the order rows are added in.
SHARE_SCALE = 10**15


def seasonal_profile(trips: DataFrame) -> DataFrame:
    """Mean daily share of ride time per start hour, by meteorological season.

    The mean divides by all of the season's dates, so an hour without trips
    on some date counts as 0 there. One aggregation per season gives both
    the number of its dates and, as 24 conditional sums (the clock fixes the
    hours), each hour's summed share; the trip table is scanned once.
    """
    shares = hourly_share(trips).withColumn("season", _season(F.month("date")))
    scaled = F.round(F.col("prop_duration") * SHARE_SCALE).cast("long")
    per_season = shares.groupBy("season").agg(
        F.countDistinct("date").alias("days"),
        *[F.sum(F.when(F.col("start_hour") == h, scaled)).alias(f"_h{h}") for h in range(24)],
    )
    hours = F.array(
        *[F.struct(F.lit(h).cast("long").alias("start_hour"), F.col(f"_h{h}").alias("scaled")) for h in range(24)]
    )
    return (
        per_season.select("season", "days", F.explode(hours).alias("_hour"))
        .where(F.col("_hour.scaled").isNotNull())
        .select(
            "season",
            F.col("_hour.start_hour").alias("start_hour"),
            (F.col("_hour.scaled").cast("double") / SHARE_SCALE / F.col("days")).alias("mean_share"),
        )
    )


def _month_index(year: str = "year", month: str = "month") -> Column:
    return F.col(year) * 12 + F.col(month) - 1


def month_over_month_ridership(trips: DataFrame) -> DataFrame:
    """Trips per month with the previous calendar month's count and the change.

    A month with no trips before it in the calendar compares with 0. The
    monthly rows are bounded by the calendar, so one ordered window over all
    of them finds the previous row; it is the previous calendar month only
    when its index is one less.
    """
    monthly = (
        _monthly(trips)
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("trips"))
        .withColumn("idx", _month_index())
    )
    in_order = Window.orderBy("idx")
    previous = F.when(F.lag("idx").over(in_order) == F.col("idx") - 1, F.lag("trips").over(in_order))
    return (
        monthly.select("year", "month", "trips", F.coalesce(previous, F.lit(0)).alias("prev_trips"))
        .withColumn(
            "change_pct",
            F.when(
                F.col("prev_trips") != 0,
                F.lit(100) * (F.col("trips") - F.col("prev_trips")) / F.col("prev_trips"),
            ),
        )
    )

def yearly_summary(trips: DataFrame) -> DataFrame:
    """Per year: trips, member percentage, ride hours and distinct start stations."""
    station = F.when(~is_blank_name("start_station"), _trimmed_station())
    return (
        trips.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(is_member("member_casual")).alias("member_trips"),
            F.sum(_minutes()).alias("minutes"),
            F.countDistinct(station).alias("start_stations"),
        )
        .select(
            "year",
            "trips",
            _pct("member_trips", "trips").alias("member_pct"),
            _hours().alias("total_hours"),
            "start_stations",
        )
    )


def cross_midnight_trips(trips: DataFrame) -> DataFrame:
    """Per month, trips ending on a later calendar date than they start."""
    crosses = F.to_date("end_time") > F.to_date("start_time")
    return (
        _monthly(trips)
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(crosses).alias("cross_midnight"),
            F.sum(F.when(crosses, _minutes()).otherwise(F.lit(0))).alias("minutes"),
        )
        .select("year", "month", "trips", "cross_midnight", _hours().alias("cross_hours"))
    )


def _station_trips(trips: DataFrame) -> DataFrame:
    return trips.where(~is_blank_name("start_station")).withColumn("station", _trimmed_station())


def station_hourly_profile(trips: DataFrame) -> DataFrame:
    """Per trimmed start station, the share of its departures in each hour."""
    per_hour = (
        _station_trips(trips.where(F.col("start_hour").isNotNull()))
        .groupBy("station", "start_hour")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    station_total = F.sum("trips").over(Window.partitionBy("station"))
    return per_hour.withColumn("share", F.col("trips") / station_total)


def member_pct_by_station(trips: DataFrame) -> DataFrame:
    """Member percentage of trips per trimmed start station."""
    return (
        _station_trips(trips)
        .groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(is_member("member_casual")).alias("member_trips"),
        )
        .withColumn("member_pct", _pct("member_trips", "trips"))
    )


def long_trips(trips: DataFrame, min_hours: float = 24.0) -> DataFrame:
    """Trips lasting a day or more (total hours, never wrapped at 24)."""
    return trips.where(F.col("duration") >= min_hours).select(
        "start_time", "end_time", "start_station", "end_station", "member_casual", "duration"
    )


# Relative accuracy of the quantile sketch: ranks are within n / 1000.
QUANTILE_ACCURACY = 1000


def duration_quantiles_monthly(trips: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of duration per month.

    ``percentile_approx`` keeps a mergeable sketch per month, so the work is
    partial aggregation and no month's durations are ever gathered in one
    place; every reported value is a real duration of that month.
    """
    return (
        _monthly(trips)
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.percentile_approx("duration", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
        )
        .select(
            "year",
            "month",
            "trips",
            F.col("q")[0].alias("p50_hours"),
            F.col("q")[1].alias("p90_hours"),
        )
    )


# Relative standard deviation of the distinct-count sketch.
ROUTE_SKETCH_RSD = 0.01


def _route_trips(trips: DataFrame) -> DataFrame:
    return trips.where(~is_blank_name("start_station") & ~is_blank_name("end_station")).select(
        "*",
        station_key("start_station").alias("route_start"),
        station_key("end_station").alias("route_end"),
    )


def distinct_routes_approx(trips: DataFrame) -> DataFrame:
    """Approximate count of distinct start-to-end station pairs per month (HyperLogLog++)."""
    return (
        _route_trips(_monthly(trips))
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.approx_count_distinct(
                F.struct("route_start", "route_end"), ROUTE_SKETCH_RSD
            ).alias("routes"),
        )
    )


def monthly_station_rank(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest trimmed start stations of each month, ranked.

    Ranking runs over the per-(month, station) counts, so each window
    partition holds one month's stations, never its trips.
    """
    counts = (
        _station_trips(_monthly(trips))
        .groupBy("year", "month", "station")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    by_month = Window.partitionBy("year", "month")
    ranked = counts.select(
        "year",
        "month",
        "station",
        "trips",
        F.row_number().over(by_month.orderBy(F.desc("trips"), "station")).alias("rank"),
        (F.col("trips") / F.sum("trips").over(by_month)).alias("share"),
    )
    return ranked.where(F.col("rank") <= k).select(
        "year", "month", "rank", "station", "trips", "share"
    )


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Monthly share of trips returning to their start station (trimmed names)."""
    start, end = station_key("start_station"), station_key("end_station")
    round_trip = F.coalesce((start == end) & (start != ""), F.lit(False))
    return (
        _monthly(trips)
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(round_trip).alias("round_trips"))
        .withColumn("round_trip_pct", _pct("round_trips", "trips"))
    )


def weekday_hour_ridership(trips: DataFrame) -> DataFrame:
    """Trips per ISO weekday (1 = Monday) and start hour, averaged over that weekday's dates.

    One aggregation per weekday gives the number of its dates and, as
    conditional sums for each of the 24 clock hours, the trips and minutes
    of each hour; the trip table is scanned once.
    """
    dated = trips.where(F.col("date").isNotNull()).withColumn(
        "weekday", (F.weekday("date") + 1).cast("int")
    )
    at = [F.col("start_hour") == h for h in range(24)]
    per_weekday = dated.groupBy("weekday").agg(
        F.countDistinct("date").alias("days"),
        *[F.count_if(at[h]).alias(f"_t{h}") for h in range(24)],
        *[F.sum(F.when(at[h], _minutes())).alias(f"_m{h}") for h in range(24)],
    )
    hours = F.array(
        *[
            F.struct(
                F.lit(h).cast("long").alias("start_hour"),
                F.col(f"_t{h}").alias("trips"),
                F.col(f"_m{h}").alias("minutes"),
            )
            for h in range(24)
        ]
    )
    return (
        per_weekday.select("weekday", "days", F.explode(hours).alias("_hour"))
        .where(F.col("_hour.trips") > 0)
        .select("weekday", "_hour.start_hour", "_hour.trips", "days", "_hour.minutes")
        .select(
            "weekday",
            "start_hour",
            "trips",
            "days",
            (F.col("trips") / F.col("days")).alias("trips_per_day"),
            (_hours() / F.col("trips")).alias("mean_hours"),
        )
    )

def top_routes(trips: DataFrame, k: int = 20) -> DataFrame:
    """The k most ridden (trimmed) start-to-end station pairs.

    ``orderBy(...).limit(k)`` plans as a per-task top-k merged once, so only
    k rows per task ever leave an executor.
    """
    pairs = (
        _route_trips(trips)
        .groupBy(F.col("route_start").alias("start_station"), F.col("route_end").alias("end_station"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(_minutes()).alias("minutes"))
    )
    top = pairs.orderBy(F.desc("trips"), "start_station", "end_station").limit(k)
    order = Window.orderBy(F.desc("trips"), "start_station", "end_station")
    return top.select(
        F.row_number().over(order).alias("rank"),
        "start_station",
        "end_station",
        "trips",
        (_hours() / F.col("trips")).alias("mean_hours"),
    )


def station_balance_daily(trips: DataFrame) -> DataFrame:
    """Per day and trimmed station: departures, arrivals and net flow.

    Each trip gives a departure row and an arrival row in one scan; counting
    is combined map-side per (date, station) before the shuffle.
    """
    moves = F.array(
        F.struct(
            F.when(~is_blank_name("start_station"), F.to_date("start_time")).alias("date"),
            station_key("start_station").alias("station"),
            F.lit(1).alias("dep"),
            F.lit(0).alias("arr"),
        ),
        F.struct(
            F.when(~is_blank_name("end_station"), F.to_date("end_time")).alias("date"),
            station_key("end_station").alias("station"),
            F.lit(0).alias("dep"),
            F.lit(1).alias("arr"),
        ),
    )
    return (
        trips.select(F.explode(moves).alias("_move"))
        .where(F.col("_move.date").isNotNull())
        .groupBy("_move.date", "_move.station")
        .agg(F.sum("_move.dep").cast("long").alias("departures"), F.sum("_move.arr").cast("long").alias("arrivals"))
        .withColumn("net", F.col("arrivals") - F.col("departures"))
    )

def period_ridership(
    trips: DataFrame,
    from_date: dt.date = dt.date(2021, 1, 1),
    to_date: dt.date = dt.date(2021, 12, 31),
) -> DataFrame:
    """Headline figures for an inclusive date range; always exactly one row.

    The range filter is on ``date``, the column staged tables are partitioned
    by, so a stored trip table is pruned to the period's partitions.
    """
    in_range = trips.where(F.col("date").between(F.lit(from_date), F.lit(to_date)))
    return in_range.agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(is_member("member_casual")).alias("member_trips"),
        F.coalesce(F.sum(_minutes()), F.lit(0)).alias("minutes"),
        F.countDistinct("date").alias("days"),
    ).select(
        F.lit(from_date).alias("from_date"),
        F.lit(to_date).alias("to_date"),
        "trips",
        "member_trips",
        _hours().alias("total_hours"),
        "days",
    )


def duration_histogram(trips: DataFrame, bucket_minutes: int = 5, cap_minutes: int = 120) -> DataFrame:
    """Trips per five-minute duration bucket; 120 minutes and more share one bucket."""
    m = _minutes()
    bucket = F.when(m < cap_minutes, F.floor(m / bucket_minutes) * bucket_minutes).otherwise(
        F.lit(cap_minutes)
    )
    per_bucket = trips.groupBy(bucket.cast("long").alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    return per_bucket.withColumn("share", F.col("trips") / _total_of(per_bucket))


def _trip_metres() -> Column:
    return straight_line_metres("start_lat", "start_lng", "end_lat", "end_lng")


def trip_distance_by_month(trips: DataFrame) -> DataFrame:
    """Straight-line distance ridden per calendar month and rider type.

    Only trips with both ends located count. Distances are whole metres, so
    totals are exact; ``round_trip_like`` counts located trips that end within
    a metre of where they started, whose straight line says nothing of the
    ride itself.
    """
    located = trips.where(
        F.col("year").isNotNull()
        & F.col("month").isNotNull()
        & F.col("start_lat").isNotNull()
        & F.col("start_lng").isNotNull()
        & F.col("end_lat").isNotNull()
        & F.col("end_lng").isNotNull()
    )
    return (
        located.groupBy("year", "month", "member_casual")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum(_trip_metres()).alias("metres"),
            F.count_if(_trip_metres() == 0).alias("round_trip_like"),
        )
        .select(
            "year",
            "month",
            "member_casual",
            "trips",
            (F.col("metres").cast("double") / 1000.0).alias("total_km"),
            (F.col("metres").cast("double") / 1000.0 / F.col("trips")).alias("mean_km"),
            "round_trip_like",
        )
    )


def implausible_speed_trips(trips: DataFrame, max_kmh: int = 40) -> DataFrame:
    """Trips whose straight-line speed exceeds ``max_kmh``, a sign of bad positions or times.

    The straight line is the shortest possible path, so a trip faster than a
    bike can go along it has a wrong position or a wrong time. The test is on
    whole metres and whole minutes, in integers: ``metres * 60 > max_kmh *
    1000 * minutes``. A narrow, map-only filter over the trip table.
    """
    metres = _trip_metres()
    minutes = _minutes()
    return (
        trips.where(F.col("duration") > 0)
        .select(
            "start_time",
            "end_time",
            "start_station",
            "end_station",
            "member_casual",
            "duration",
            metres.alias("_metres"),
            minutes.alias("_minutes"),
        )
        .where(F.col("_metres") * 60 > F.lit(max_kmh * 1000) * F.col("_minutes"))
        .select(
            "start_time",
            "end_time",
            "start_station",
            "end_station",
            "member_casual",
            "duration",
            (F.col("_metres").cast("double") / 1000.0).alias("distance_km"),
            (F.col("_metres").cast("double") * 60 / (F.col("_minutes") * 1000.0)).alias("speed_kmh"),
        )
    )


# ---------------------------------------------------------------------------
# The same metrics in DuckDB SQL over the raw tables.

_M = sql_whole_minutes("duration")
_ALL = with_ctes(*TRIP_CTES)

DAILY_DURATION_SQL = _ALL + f"""SELECT date, {sql_hours(f'sum({_M})')} AS sum_duration
FROM unified WHERE date IS NOT NULL GROUP BY date"""

_HOURLY_MINUTES = f"""per_hour AS (
  SELECT date, start_hour, CAST(sum({_M}) AS BIGINT) AS minutes
  FROM unified WHERE date IS NOT NULL GROUP BY date, start_hour),
per_day AS (SELECT date, CAST(sum(minutes) AS BIGINT) AS day_minutes FROM per_hour GROUP BY date)"""

HOURLY_SHARE_CTES = (*TRIP_CTES, _HOURLY_MINUTES, """shares AS (
  SELECT h.date, h.start_hour, CAST(h.minutes AS DOUBLE) / d.day_minutes AS prop_duration
  FROM per_hour h JOIN per_day d USING (date))""")

DAILY_HOURLY_SHARE_SQL = with_ctes(*HOURLY_SHARE_CTES) + """SELECT date, start_hour, prop_duration
FROM shares ORDER BY date, start_hour"""

MEMBER_HOURLY_SHARE_SQL = _ALL + f""", per_group AS (
  SELECT date, start_hour, member_casual, CAST(sum({_M}) AS BIGINT) AS minutes
  FROM unified WHERE date IS NOT NULL GROUP BY ALL)
SELECT date, start_hour, member_casual,
  CAST(minutes AS DOUBLE) / (sum(minutes) OVER (PARTITION BY date)) AS prop_duration
FROM per_group"""

TRIP_SHARE_OF_DAY_SQL = _ALL + f""", per_day AS (
  SELECT date, CAST(sum({_M}) AS BIGINT) AS day_minutes FROM unified WHERE date IS NOT NULL GROUP BY date)
SELECT u.date, u.start_hour, u.member_casual, u.duration,
  {sql_hours('d.day_minutes')} AS sum_duration,
  u.duration / {sql_hours('d.day_minutes')} AS prop_duration
FROM unified u JOIN per_day d ON u.date = d.date"""

DASHBOARD_DAILY_METRICS_SQL = _ALL + f"""SELECT date, count(*) AS trips,
  count(*) FILTER (WHERE member_casual = 'MEMBER') AS member_trips,
  100 * count(*) FILTER (WHERE member_casual = 'MEMBER') / count(*) AS member_pct,
  {sql_hours(f'sum({_M})')} AS total_hours,
  {sql_hours(f'sum({_M})')} / count(*) AS mean_hours
FROM unified WHERE date IS NOT NULL GROUP BY date"""

RIDERSHIP_BY_START_STATION_MONTH_SQL = _ALL + f"""SELECT {sql_key('start_station')} AS station, year, month,
  count(*) AS trips, {sql_hours(f'sum({_M})')} AS total_hours
FROM unified WHERE date IS NOT NULL AND NOT {sql_blank('start_station')}
GROUP BY ALL"""

RIDERSHIP_BY_HOUR_OF_DAY_SQL = _ALL + f"""SELECT start_hour, count(*) AS trips,
  count(*) / (SELECT count(*) FROM unified WHERE start_hour IS NOT NULL) AS trip_share,
  {sql_hours(f'sum({_M})')} / count(*) AS mean_hours
FROM unified WHERE start_hour IS NOT NULL GROUP BY start_hour"""

_MONTHLY = "FROM unified WHERE year IS NOT NULL AND month IS NOT NULL"

MEMBERSHIP_PCT_BY_MONTH_SQL = _ALL + f"""SELECT year, month, count(*) AS trips,
  count(*) FILTER (WHERE member_casual = 'MEMBER') AS member_trips,
  100 * count(*) FILTER (WHERE member_casual = 'MEMBER') / count(*) AS member_pct
{_MONTHLY} GROUP BY year, month"""

DURATION_TREND_BY_MONTH_SQL = _ALL + f"""SELECT year, month, member_casual, count(*) AS trips,
  {sql_hours(f'sum({_M})')} AS total_hours, {sql_hours(f'sum({_M})')} / count(*) AS mean_hours
{_MONTHLY} GROUP BY year, month, member_casual"""

MEMBER_DURATION_BY_HOUR_SQL = _ALL + f"""SELECT start_hour, member_casual, count(*) AS trips,
  {sql_hours(f'sum({_M})')} AS total_hours, {sql_hours(f'sum({_M})')} / count(*) AS mean_hours
FROM unified WHERE start_hour IS NOT NULL GROUP BY start_hour, member_casual"""


def _geo_sql(side: str) -> str:
    return _ALL + f"""SELECT {side}_loc, {side}_lat AS lat, {side}_lng AS lng, count(*) AS trips,
  count(*) / (SELECT count(*) FROM unified WHERE {side}_loc IS NOT NULL) AS share
FROM unified WHERE {side}_loc IS NOT NULL GROUP BY {side}_loc, {side}_lat, {side}_lng"""


GEO_CONCENTRATION_START_SQL = _geo_sql("start")
GEO_CONCENTRATION_END_SQL = _geo_sql("end")

GEO_SHIFT_MONTHLY_SQL = _ALL + """, per_month AS (
  SELECT start_loc, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS trips
  FROM unified WHERE start_loc IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
months AS (SELECT month, CAST(sum(trips) AS BIGINT) AS month_trips FROM per_month GROUP BY month),
locs AS (SELECT DISTINCT start_loc FROM per_month),
dense AS (
  SELECT l.start_loc, m.month, coalesce(p.trips, 0) AS trips, coalesce(p.trips, 0) / m.month_trips AS share
  FROM locs l CROSS JOIN months m
  LEFT JOIN per_month p ON p.start_loc = l.start_loc AND p.month = m.month)
SELECT start_loc, month, trips, share,
  share - lag(share) OVER (PARTITION BY start_loc ORDER BY month) AS share_change
FROM dense"""

SEASONAL_PROFILE_SQL = with_ctes(*HOURLY_SHARE_CTES) + f""", seasons AS (
  SELECT *, CASE WHEN month(date) IN (12, 1, 2) THEN 'winter'
                 WHEN month(date) IN (3, 4, 5) THEN 'spring'
                 WHEN month(date) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
  FROM shares),
days AS (SELECT season, count(DISTINCT date) AS days FROM seasons GROUP BY season)
SELECT s.season, s.start_hour,
  CAST(sum(CAST(round(s.prop_duration * {SHARE_SCALE}) AS BIGINT)) AS DOUBLE) / {SHARE_SCALE} / d.days AS mean_share
FROM seasons s JOIN days d USING (season) GROUP BY s.season, s.start_hour, d.days"""

MONTH_OVER_MONTH_RIDERSHIP_SQL = _ALL + f""", monthly AS (
  SELECT year, month, count(*) AS trips, year * 12 + month - 1 AS idx {_MONTHLY} GROUP BY year, month)
SELECT a.year, a.month, a.trips, coalesce(b.trips, 0) AS prev_trips,
  CASE WHEN coalesce(b.trips, 0) <> 0 THEN 100 * (a.trips - b.trips) / b.trips END AS change_pct
FROM monthly a LEFT JOIN monthly b ON b.idx + 1 = a.idx"""

YEARLY_SUMMARY_SQL = _ALL + f"""SELECT year, count(*) AS trips,
  100 * count(*) FILTER (WHERE member_casual = 'MEMBER') / count(*) AS member_pct,
  {sql_hours(f'sum({_M})')} AS total_hours,
  count(DISTINCT CASE WHEN NOT {sql_blank('start_station')} THEN {sql_key('start_station')} END) AS start_stations
FROM unified WHERE year IS NOT NULL GROUP BY year"""

CROSS_MIDNIGHT_TRIPS_SQL = _ALL + f"""SELECT year, month, count(*) AS trips,
  count(*) FILTER (WHERE CAST(end_time AS DATE) > CAST(start_time AS DATE)) AS cross_midnight,
  {sql_hours(f'sum(CASE WHEN CAST(end_time AS DATE) > CAST(start_time AS DATE) THEN {_M} ELSE 0 END)')} AS cross_hours
{_MONTHLY} GROUP BY year, month"""

STATION_HOURLY_PROFILE_SQL = _ALL + f""", per_hour AS (
  SELECT {sql_key('start_station')} AS station, start_hour, count(*) AS trips
  FROM unified WHERE start_hour IS NOT NULL AND NOT {sql_blank('start_station')} GROUP BY ALL)
SELECT station, start_hour, trips, trips / sum(trips) OVER (PARTITION BY station) AS share FROM per_hour"""

MEMBER_PCT_BY_STATION_SQL = _ALL + f"""SELECT {sql_key('start_station')} AS station, count(*) AS trips,
  count(*) FILTER (WHERE member_casual = 'MEMBER') AS member_trips,
  100 * count(*) FILTER (WHERE member_casual = 'MEMBER') / count(*) AS member_pct
FROM unified WHERE NOT {sql_blank('start_station')} GROUP BY 1"""

LONG_TRIPS_SQL = _ALL + """SELECT start_time, end_time, start_station, end_station, member_casual, duration
FROM unified WHERE duration >= 24"""

MONTHLY_STATION_RANK_SQL = _ALL + f""", counts AS (
  SELECT year, month, {sql_key('start_station')} AS station, count(*) AS trips
  {_MONTHLY} AND NOT {sql_blank('start_station')} GROUP BY ALL),
ranked AS (
  SELECT year, month, CAST(row_number() OVER (PARTITION BY year, month ORDER BY trips DESC, station) AS INTEGER) AS rank,
    station, trips, trips / sum(trips) OVER (PARTITION BY year, month) AS share
  FROM counts)
SELECT * FROM ranked WHERE rank <= 10"""

ROUND_TRIP_SHARE_SQL = _ALL + f"""SELECT year, month, count(*) AS trips,
  count(*) FILTER (WHERE coalesce({sql_key('start_station')} = {sql_key('end_station')} AND {sql_key('start_station')} <> '', false)) AS round_trips,
  100 * count(*) FILTER (WHERE coalesce({sql_key('start_station')} = {sql_key('end_station')} AND {sql_key('start_station')} <> '', false)) / count(*) AS round_trip_pct
{_MONTHLY} GROUP BY year, month"""

WEEKDAY_HOUR_RIDERSHIP_SQL = _ALL + f""", dated AS (SELECT *, CAST(isodow(date) AS INTEGER) AS weekday FROM unified WHERE date IS NOT NULL),
days AS (SELECT weekday, count(DISTINCT date) AS days FROM dated GROUP BY weekday)
SELECT d.weekday, d.start_hour, count(*) AS trips, max(w.days) AS days,
  count(*) / max(w.days) AS trips_per_day, {sql_hours(f'sum({_M})')} / count(*) AS mean_hours
FROM dated d JOIN days w USING (weekday) GROUP BY d.weekday, d.start_hour"""

TOP_ROUTES_SQL = _ALL + f""", pairs AS (
  SELECT {sql_key('start_station')} AS start_station, {sql_key('end_station')} AS end_station,
    count(*) AS trips, {sql_hours(f'sum({_M})')} / count(*) AS mean_hours
  FROM unified WHERE NOT {sql_blank('start_station')} AND NOT {sql_blank('end_station')} GROUP BY 1, 2),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_station, end_station) AS INTEGER) AS rank, * FROM pairs)
SELECT rank, start_station, end_station, trips, mean_hours FROM ranked WHERE rank <= 20"""

STATION_BALANCE_DAILY_SQL = _ALL + f""", moves AS (
  SELECT CAST(start_time AS DATE) AS date, {sql_key('start_station')} AS station, 1 AS dep, 0 AS arr
  FROM unified WHERE NOT {sql_blank('start_station')} AND start_time IS NOT NULL
  UNION ALL
  SELECT CAST(end_time AS DATE), {sql_key('end_station')}, 0, 1
  FROM unified WHERE NOT {sql_blank('end_station')} AND end_time IS NOT NULL)
SELECT date, station, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
  CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM moves GROUP BY date, station"""

PERIOD_RIDERSHIP_SQL = _ALL + f"""SELECT DATE '2021-01-01' AS from_date, DATE '2021-12-31' AS to_date,
  count(*) AS trips, count(*) FILTER (WHERE member_casual = 'MEMBER') AS member_trips,
  {sql_hours(f'coalesce(sum({_M}), 0)')} AS total_hours, count(DISTINCT date) AS days
FROM unified WHERE date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'"""

DURATION_HISTOGRAM_SQL = _ALL + f""", m AS (SELECT {_M} AS m FROM unified)
SELECT CAST(CASE WHEN m < 120 THEN 5 * (m // 5) ELSE 120 END AS BIGINT) AS bucket_start, count(*) AS trips,
  count(*) / (SELECT count(*) FROM unified) AS share
FROM m GROUP BY 1"""

_TRIP_METRES = sql_metres("start_lat", "start_lng", "end_lat", "end_lng")

TRIP_DISTANCE_BY_MONTH_SQL = _ALL + f""", located AS (
  SELECT year, month, member_casual, {_TRIP_METRES} AS metres FROM unified
  WHERE year IS NOT NULL AND month IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL
    AND end_lat IS NOT NULL AND end_lng IS NOT NULL)
SELECT year, month, member_casual, count(*) AS trips, CAST(sum(metres) AS DOUBLE) / 1000.0 AS total_km,
  CAST(sum(metres) AS DOUBLE) / 1000.0 / count(*) AS mean_km,
  count(*) FILTER (WHERE metres = 0) AS round_trip_like
FROM located GROUP BY year, month, member_casual"""

IMPLAUSIBLE_SPEED_TRIPS_SQL = _ALL + f""", measured AS (
  SELECT start_time, end_time, start_station, end_station, member_casual, duration,
    {_TRIP_METRES} AS metres, {_M} AS minutes
  FROM unified WHERE duration > 0)
SELECT start_time, end_time, start_station, end_station, member_casual, duration,
  CAST(metres AS DOUBLE) / 1000.0 AS distance_km, CAST(metres AS DOUBLE) * 60 / (minutes * 1000.0) AS speed_kmh
FROM measured WHERE metres * 60 > 40000 * minutes"""

_HELD = "SELECT '{}' AS view, count(*) AS rows, min(date) AS first_date, max(date) AS last_date FROM {}"

MODEL_VIEWS_SQL = with_ctes(*HOURLY_SHARE_CTES) + " UNION ALL ".join(
    _HELD.format(view, table)
    for view, table in (
        ("clean_bike_data_old_format", "clean_old"),
        ("clean_bike_data_new_format", "clean_new"),
        ("all_bike_data", "unified"),
        ("all_bike_data_daily_prop", "shares"),
    )
)

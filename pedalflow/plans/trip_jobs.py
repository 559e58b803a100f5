"""Batch jobs over the trip tables.

Every job takes ``(spark, tables_dir)``: the folder holding ``trips_old``,
``trips_new`` and ``stations`` as Parquet. Metric jobs build the unified
trips lazily from the raw tables, so each one is a single plan in which
Catalyst reads only the columns that metric needs. Jobs that publish tables
write them below a fresh folder of the session's shared work root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.config import new_run_folder, read_table, written_table
from pedalflow.operators import checks, communities, dedup, forecasts, levels, metrics, movements, periods, places, quality, routes, stations, trips
from pedalflow.schemas import UNIFIED_TRIP_NAMES
from pedalflow.sources.seed import keyed_seed, load_station_seed
from pedalflow.sources.tables import publish_view, rebuild_partitioned_table, register_table


@dataclass
class TripInputs:
    raw_old: DataFrame
    raw_new: DataFrame
    stations: DataFrame
    seed: DataFrame

    def unified(self) -> DataFrame:
        return trips.unified_trips(self.raw_old, self.raw_new, self.seed)


def load_inputs(spark: SparkSession, tables_dir: str) -> TripInputs:
    """Read the raw trip tables and the keyed, validated station seed."""
    stations_df = read_table(spark, tables_dir, "stations")
    return TripInputs(
        raw_old=read_table(spark, tables_dir, "trips_old"),
        raw_new=read_table(spark, tables_dir, "trips_new"),
        stations=stations_df,
        seed=keyed_seed(stations_df),
    )


def _unified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_inputs(spark, tables_dir).unified()


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --- modelling -------------------------------------------------------------

def run_load_station_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_station_seed(read_table(spark, tables_dir, "stations"))


def run_clean_old_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = load_inputs(spark, tables_dir)
    return trips.clean_old(i.raw_old, i.seed)


def run_clean_new_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.clean_new(_raw(spark, tables_dir, "trips_new"))


def run_build_unified_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean both layouts, publish the views and write the unified table once.

    Returns the written table read back. It is partitioned by calendar year
    and month, the grain of the monthly refresh, so jobs reading it prune by
    period.
    """
    i = load_inputs(spark, tables_dir)
    publish_view(trips.clean_old(i.raw_old, i.seed), "clean_old_trips")
    publish_view(trips.clean_new(i.raw_new), "clean_new_trips")
    unified = publish_view(i.unified(), "unified_trips")
    path = f"{new_run_folder(spark, 'unified_trips')}/unified_trips"
    return rebuild_partitioned_table(unified, path, ["year", "month"], "start_time")


def run_publish_model_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the four models under the names that dashboards query, and report what each view holds."""
    i = load_inputs(spark, tables_dir)
    unified = i.unified()
    models = {
        "clean_bike_data_old_format": trips.clean_old(i.raw_old, i.seed),
        "clean_bike_data_new_format": trips.clean_new(i.raw_new),
        "all_bike_data": unified,
        "all_bike_data_daily_prop": metrics.daily_hourly_share(unified),
    }
    held = None
    for name, model in models.items():
        publish_view(model, name)
        one = spark.table(name).agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        one = one.select(F.lit(name).alias("view"), "*")
        held = one if held is None else held.unionByName(one)
    return held


def run_rejected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dropped trips to a quarantine table and return it."""
    i = load_inputs(spark, tables_dir)
    rejected = trips.rejected_trips(i.raw_old, i.raw_new, i.seed)
    path = f"{new_run_folder(spark, 'rejected_trips')}/rejected_trips"
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def run_trip_filter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = load_inputs(spark, tables_dir)
    return trips.trip_filter_summary(i.raw_old, i.raw_new, i.seed)


def run_stage_old_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Register the old lake as a table and rebuild the staged old table by date, replacing the one below ``root``."""
    lake = register_table(spark, "old_lake", f"{tables_dir.rstrip('/')}/trips_old.parquet")
    staged = trips.stage_old(lake)
    path = f"{root or new_run_folder(spark, 'staged_old')}/staged_old"
    return publish_view(rebuild_partitioned_table(staged, path, "date", "start_date"), "staged_old")


_NEW_LAKE_READ_SCHEMA = (
    "rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "start_station_name string, end_station_name string, start_lat double, start_lng double, "
    "end_lat double, end_lng double, member_casual string"
)


def run_stage_new_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Register the new lake without its station ids and rebuild the staged new table, replacing the one below ``root``."""
    lake = register_table(
        spark, "new_lake", f"{tables_dir.rstrip('/')}/trips_new.parquet", _NEW_LAKE_READ_SCHEMA
    )
    staged = trips.stage_new(lake)
    path = f"{root or new_run_folder(spark, 'staged_new')}/staged_new"
    return publish_view(rebuild_partitioned_table(staged, path, "date", "started_at"), "staged_new")


# --- data tests --------------------------------------------------------------

def run_check_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration test over the cleaned trips before the filter."""
    i = load_inputs(spark, tables_dir)
    cleaned = trips.clean_old(i.raw_old, i.seed).unionByName(trips.clean_new(i.raw_new))
    return checks.check_duration(cleaned)


def run_check_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_year(_unified(spark, tables_dir))


def run_hourly_share_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.hourly_share_validation(metrics.hourly_share(_unified(spark, tables_dir)))


# --- metrics -------------------------------------------------------------------

def run_daily_hourly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_hourly_share(_unified(spark, tables_dir))


def run_daily_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_duration(_unified(spark, tables_dir))


def run_trip_share_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.trip_share_of_day(_unified(spark, tables_dir))


def run_member_hourly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.member_hourly_share(_unified(spark, tables_dir))


def run_dashboard_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the daily dashboard table and write it for the dashboard to read."""
    daily = metrics.dashboard_daily_metrics(_unified(spark, tables_dir))
    path = f"{new_run_folder(spark, 'dashboard')}/daily_metrics"
    daily.write.parquet(path)
    return spark.read.parquet(path)


def run_ridership_by_start_station_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.ridership_by_start_station_month(_unified(spark, tables_dir))


def run_ridership_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.ridership_by_hour_of_day(_unified(spark, tables_dir))


def run_membership_pct_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.membership_pct_by_month(_unified(spark, tables_dir))


def run_duration_trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.duration_trend_by_month(_unified(spark, tables_dir))


def run_member_duration_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.member_duration_by_hour(_unified(spark, tables_dir))


def run_geo_concentration_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.geo_concentration(_unified(spark, tables_dir), "start")


def run_geo_concentration_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.geo_concentration(_unified(spark, tables_dir), "end")


def run_geo_shift_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.geo_shift_monthly(_unified(spark, tables_dir))


def run_seasonal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.seasonal_profile(_unified(spark, tables_dir))


def run_month_over_month_ridership(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.month_over_month_ridership(_unified(spark, tables_dir))


def run_yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.yearly_summary(_unified(spark, tables_dir))


def run_cross_midnight_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.cross_midnight_trips(_unified(spark, tables_dir))


def run_station_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.station_hourly_profile(_unified(spark, tables_dir))


def run_member_pct_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.member_pct_by_station(_unified(spark, tables_dir))


def run_long_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.long_trips(_unified(spark, tables_dir))


def run_duration_quantiles_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.duration_quantiles_monthly(_unified(spark, tables_dir))


def run_distinct_routes_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.distinct_routes_approx(_unified(spark, tables_dir))


def run_monthly_station_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.monthly_station_rank(_unified(spark, tables_dir))


def run_round_trip_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.round_trip_share(_unified(spark, tables_dir))


def run_weekday_hour_ridership(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.weekday_hour_ridership(_unified(spark, tables_dir))


def run_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top_routes(_unified(spark, tables_dir))


def run_station_balance_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.station_balance_daily(_unified(spark, tables_dir))


def run_period_ridership(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.period_ridership(_unified(spark, tables_dir))


def run_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.duration_histogram(_unified(spark, tables_dir))


def run_trip_distance_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.trip_distance_by_month(_unified(spark, tables_dir))


def run_implausible_speed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.implausible_speed_trips(_unified(spark, tables_dir))


def run_metrics_by_time_and_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.metrics_by_time_and_place(_unified(spark, tables_dir))


def run_geo_shift_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.geo_shift_by_period(_unified(spark, tables_dir))


def run_ridership_against_usual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.ridership_against_usual(_unified(spark, tables_dir))


# --- movements -----------------------------------------------------------------

def run_bike_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movements.bike_chains(_raw(spark, tables_dir, "trips_old"))


def run_station_dwell_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movements.station_dwell_gaps(_unified(spark, tables_dir))


def run_commute_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movements.commute_pairs(_unified(spark, tables_dir))


def run_fleet_in_use_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movements.fleet_in_use_daily(_unified(spark, tables_dir))


# --- stations ------------------------------------------------------------------

def run_station_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = load_inputs(spark, tables_dir)
    return stations.station_lifecycle(i.unified(), i.seed)


def run_station_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = load_inputs(spark, tables_dir)
    return stations.station_match_rate(i.raw_old, i.seed)


def run_unmatched_station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = load_inputs(spark, tables_dir)
    return stations.unmatched_station_names(i.raw_old, i.seed)


def run_station_seed_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_seed_audit(_raw(spark, tables_dir, "stations"))


def run_station_coordinates_from_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = load_inputs(spark, tables_dir)
    return stations.station_coordinates_from_trips(i.raw_new, i.seed)


def run_fill_old_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = load_inputs(spark, tables_dir)
    path = f"{new_run_folder(spark, 'fill_old_coordinates')}/station_coordinates"
    stations.station_coordinates_from_trips(i.raw_new, i.seed).write.parquet(path)
    return stations.fill_old_coordinates(i.raw_old, spark.read.parquet(path), i.seed)


def run_station_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the station register as a table that other jobs can join, and return it."""
    i = load_inputs(spark, tables_dir)
    path = f"{new_run_folder(spark, 'station_register')}/station_register"
    stations.station_register(i.raw_old, i.raw_new, i.seed).write.parquet(path)
    return spark.read.parquet(path)


def run_station_neighbour_spill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a station's arrivals exceed the usual ones, and what its nearest neighbour then gets."""
    i = load_inputs(spark, tables_dir)
    derived = stations.station_coordinates_from_trips(i.raw_new, i.seed)
    positions = written_table(places.station_positions(i.seed, derived), "station-positions")
    return places.station_neighbour_spill(i.unified(), positions)


def run_station_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seed stations that misspelt old-layout names may mean."""
    i = load_inputs(spark, tables_dir)
    return places.station_name_matches(stations.unmatched_station_names(i.raw_old, i.seed), i.seed)


def run_dockless_hot_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.dockless_hot_spots(_raw(spark, tables_dir, "trips_new"))


def run_bike_idle_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movements.bike_idle_days(_raw(spark, tables_dir, "trips_old"))


def run_routes_in_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary per day, then answer every range of months from the summaries alone."""
    path = f"{new_run_folder(spark, 'route_summaries')}/route_summaries"
    routes.write_route_summaries(_unified(spark, tables_dir), path)
    return routes.routes_in_any_period(routes.read_route_summaries(spark, path))


def run_metric_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levels.metric_level_shifts(_unified(spark, tables_dir))


def run_station_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return communities.station_communities(_unified(spark, tables_dir))


def run_station_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures of the next four weeks by station, and what the same method said of the last four."""
    return forecasts.station_demand_forecast(_unified(spark, tables_dir))


# --- raw-file audits -----------------------------------------------------------

def run_off_month_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.off_month_trips(_raw(spark, tables_dir, "trips_old"), _raw(spark, tables_dir, "trips_new"))


def run_duplicate_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_trip_rows(_raw(spark, tables_dir, "trips_old"), _raw(spark, tables_dir, "trips_new"))


def run_station_id_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.station_id_quality(_raw(spark, tables_dir, "trips_new"))


def run_lake_month_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.lake_month_inventory(_raw(spark, tables_dir, "trips_old"), _raw(spark, tables_dir, "trips_new"))


def run_coordinate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.coordinate_quality(_raw(spark, tables_dir, "trips_new"), _raw(spark, tables_dir, "stations"))


def run_rider_type_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rider_type_values(_raw(spark, tables_dir, "trips_old"), _raw(spark, tables_dir, "trips_new"))


def run_dockless_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dockless_share_by_month(_raw(spark, tables_dir, "trips_new"))


def run_rideable_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rideable_type_mix(_raw(spark, tables_dir, "trips_new"))


# --- upsert --------------------------------------------------------------------

def run_dedup_new_trips(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge the new-layout trips into the ride table below ``root``, by default a new one."""
    target = dedup.VersionedTable(spark, f"{root or new_run_folder(spark, 'rides')}/rides")
    updates = _raw(spark, tables_dir, "trips_new")
    dedup.merge_rides(target, updates)
    return target.read()

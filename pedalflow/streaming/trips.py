"""Running trip aggregates and the streaming append to the unified trip table.

Each job reads new-layout trips as a stream, runs until everything available
is processed and can be started again on the same folders: the checkpoint
holds the files already read and the aggregation state, so a restart neither
skips nor double counts a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions import calendar_date, station_key
from pedalflow.operators import trips
from pedalflow.operators.sql_rules import sql_key
from pedalflow.operators.trips import CLEAN_NEW_TRIPS_SQL
from pedalflow.schemas import UNIFIED_TRIP_COLUMNS, UNIFIED_TRIP_NAMES
from pedalflow.streaming.tables import hour_window, read_latest, run_to_end, write_update_log


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job keeps its output and its checkpoint."""

    root: str

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


HOURLY_RIDERSHIP_COLUMNS = ["window_start", "window_end", "trips", "electric_trips"]


def hourly_ridership_updates(trip_stream: DataFrame) -> DataFrame:
    """Running trips and electric trips per clock hour of the start (stateful)."""
    return (
        trip_stream.where(F.col("started_at").isNotNull())
        .groupBy(hour_window("started_at").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("rideable_type") == "electric_bike").alias("electric_trips"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "trips",
            "electric_trips",
        )
    )


def streaming_hourly_ridership(spark: SparkSession, trip_stream: DataFrame, folders: StreamFolders) -> DataFrame:
    """Run the hourly count over everything available and return the current table."""
    updates = hourly_ridership_updates(trip_stream).select(*HOURLY_RIDERSHIP_COLUMNS)
    run_to_end(
        updates,
        folders.checkpoint,
        lambda batch, batch_id: write_update_log(batch, folders.output, batch_id),
        output_mode="update",
    )
    return read_latest(spark, folders.output, ["window_start"], updates.schema)


STATION_DEPARTURES_COLUMNS = ["date", "station", "departures", "last_start"]


def station_departure_updates(trip_stream: DataFrame) -> DataFrame:
    """Running departures and latest start per (start date, trimmed station name).

    Partial aggregation before the state shuffle keeps a station that takes a
    large share of all trips to one combined row per task and batch.
    """
    station = station_key("start_station_name")
    return (
        trip_stream.where(F.col("started_at").isNotNull())
        .select(calendar_date("started_at").alias("date"), station.alias("station"), "started_at")
        .where(F.col("station").isNotNull() & (F.col("station") != ""))
        .groupBy("date", "station")
        .agg(F.count(F.lit(1)).alias("departures"), F.max("started_at").alias("last_start"))
    )


def streaming_station_departures(spark: SparkSession, trip_stream: DataFrame, folders: StreamFolders) -> DataFrame:
    """Run the station departure counts and return the current station table."""
    updates = station_departure_updates(trip_stream).select(*STATION_DEPARTURES_COLUMNS)
    run_to_end(
        updates,
        folders.checkpoint,
        lambda batch, batch_id: write_update_log(batch, folders.output, batch_id),
        output_mode="update",
    )
    return read_latest(spark, folders.output, ["date", "station"], updates.schema)


def unified_trip_appends(trip_stream: DataFrame) -> DataFrame:
    """New-layout trips cleaned and filtered exactly as the batch unified table."""
    return trips.valid_trips(trips.clean_new(trip_stream)).select(*UNIFIED_TRIP_NAMES)


def streaming_unified_trips(spark: SparkSession, trip_stream: DataFrame, folders: StreamFolders) -> DataFrame:
    """Append cleaned new-layout trips to the unified table and return that table.

    The Parquet file sink records each committed batch in its metadata log,
    and readers of the folder see only committed files, so a replayed batch
    is never appended twice.
    """
    run_to_end(unified_trip_appends(trip_stream), folders.checkpoint, path=folders.output)
    schema = ", ".join(f"{name} {kind}" for name, kind in UNIFIED_TRIP_COLUMNS)
    return spark.read.schema(schema).parquet(folders.output)


# The same results restated in DuckDB SQL over the whole ``trips_new`` table:
# a stream that has read everything must equal these batch answers.
HOURLY_RIDERSHIP_SQL = """SELECT time_bucket(INTERVAL 1 HOUR, started_at) AS window_start,
  time_bucket(INTERVAL 1 HOUR, started_at) + INTERVAL 1 HOUR AS window_end,
  count(*) AS trips, count(*) FILTER (WHERE rideable_type = 'electric_bike') AS electric_trips
FROM trips_new WHERE started_at IS NOT NULL GROUP BY 1, 2"""

STATION_DEPARTURES_SQL = f"""SELECT date, station, count(*) AS departures, max(started_at) AS last_start
FROM (SELECT CAST(started_at AS DATE) AS date, {sql_key('start_station_name')} AS station, started_at
      FROM trips_new WHERE started_at IS NOT NULL)
WHERE station IS NOT NULL AND station <> '' GROUP BY 1, 2"""

UNIFIED_APPENDS_SQL = CLEAN_NEW_TRIPS_SQL.replace("SELECT * FROM clean_new", "SELECT * FROM clean_new WHERE duration > 0")

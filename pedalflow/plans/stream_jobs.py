"""Streaming jobs over the trip tables and the landing listing.

Every job takes ``(spark, tables_dir)``, streams the named table's files
through to the end (``availableNow``) and returns the job's current output
table. Output and checkpoint go below ``root``: a run on the folder of an earlier one
takes only what arrived since. Without it, a run starts on a fresh folder of the
session's shared work root. The library functions in :mod:`pedalflow.streaming`
take the stream itself, so a deployment can point them at a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalflow.config import new_run_folder
from pedalflow.streaming import ingest, stock
from pedalflow.streaming import trips as stream_trips
from pedalflow.streaming.tables import parquet_stream


def _table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _folders(spark: SparkSession, job: str, root: str | None) -> stream_trips.StreamFolders:
    return stream_trips.StreamFolders(root or new_run_folder(spark, job))


def run_streaming_hourly_ridership(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    trips_new = parquet_stream(spark, _table_path(tables_dir, "trips_new"))
    return stream_trips.streaming_hourly_ridership(spark, trips_new, _folders(spark, "hourly_ridership", root))


def run_streaming_station_departures(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    trips_new = parquet_stream(spark, _table_path(tables_dir, "trips_new"))
    return stream_trips.streaming_station_departures(spark, trips_new, _folders(spark, "station_departures", root))


def run_streaming_unified_trips(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    trips_new = parquet_stream(spark, _table_path(tables_dir, "trips_new"))
    return stream_trips.streaming_unified_trips(spark, trips_new, _folders(spark, "streaming_unified", root))


def run_streaming_station_stock(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stations and dates whose dock ran short of bikes, followed over the trip stream."""
    trips_new = parquet_stream(spark, _table_path(tables_dir, "trips_new"))
    return stock.streaming_station_stock(spark, trips_new, _folders(spark, "station_stock", root))


def run_incremental_archive_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the landing listing into the lake and return the manifest per stem."""
    root = root or new_run_folder(spark, "incremental_ingest")
    landing = parquet_stream(spark, _table_path(tables_dir, "landing_files"))
    return ingest.incremental_ingest(spark, landing, f"{root}/lake", f"{root}/checkpoint")

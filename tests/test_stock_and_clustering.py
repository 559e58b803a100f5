"""Station stock over batches and restarts, and files that can be skipped by time and place."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pedalflow.operators.trips import clean_new, valid_trips
from pedalflow.sources import clustering
from pedalflow.streaming.stock import SHARES, station_lows, streaming_station_stock
from pedalflow.streaming.tables import parquet_stream, run_to_end
from pedalflow.streaming.trips import StreamFolders
from table_checks import as_bag, tables_dir


def test_batches_and_restarts_do_not_change_the_stock(spark, tmp_path):
    trips = spark.read.parquet(f"{tables_dir('odd')}/trips_new.parquet")
    table = str(tmp_path / "trips")

    def follow(name, **options):
        return as_bag(streaming_station_stock(spark, parquet_stream(spark, table, **options), StreamFolders(str(tmp_path / name))).collect())

    halves = [trips.where(F.crc32("ride_id") % 2 == i).coalesce(1) for i in (0, 1)]
    halves[0].write.parquet(table)
    halfway = follow("steps")
    halves[1].write.mode("append").parquet(table)
    steps = follow("steps", max_files_per_trigger=1)
    assert steps == follow("once") == follow("steps") != halfway
    assert len(steps) > 50 and valid_trips(clean_new(trips)).count() > 500


def test_stations_share_states_and_each_change_is_told_once(spark, tmp_path):
    # Trips made up for the test: (start station, start, end station, end), times in minutes of one date.
    table, told = str(tmp_path / "trips"), []
    schema = spark.read.parquet(f"{tables_dir('odd')}/trips_new.parquet").schema

    def arrive(*trips):
        at = lambda minutes: dt.datetime(2021, 5, 4) + dt.timedelta(minutes=minutes)
        rows = [{"ride_id": "A", "started_at": at(a), "ended_at": at(b), "start_station_name": x, "end_station_name": y} for x, a, y, b in trips]
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).coalesce(1).write.mode("append").parquet(table)
        batches = []
        lows = station_lows(parquet_stream(spark, table))
        query = run_to_end(lows, str(tmp_path / "checkpoint"), lambda batch, _: batches.extend(batch.collect()), output_mode="update")
        told.append(sorted((r.station, r.bikes_needed, r.lowest_us // 60_000_000) for r in batches))
        return max(p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators)

    many = [(f"Dock {i:03}", 600, None, 610) for i in range(200)]
    assert arrive(*many, ("Dock 000", 620, " ", 630), ("Dock 000", 620, "Dock 001", 630)) <= SHARES  # not one for each station
    assert told[0] == [("Dock 000", 3, 620), *((f"Dock {i:03}", 1, 600) for i in range(1, 200))]
    arrive(("Dock 001", 640, "Dock 002", 650), ("", 500, "Dock 003", 600), ("New dock", 700, "Dock 000", 710), ("Dock 004", 590, None, 595))
    assert told[1] == [("Dock 003", 0, -1), ("Dock 004", 2, 600), ("New dock", 1, 700)]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_most_files_are_skipped_by_month_and_by_square(spark, tmp_path, name):
    source, copy = f"{tables_dir(name)}/trips_new.parquet", str(tmp_path / "copy")
    clustered = clustering.cluster_files(spark, source, copy)
    trips = spark.read.parquet(source)
    assert clustered.exceptAll(trips).count() == trips.exceptAll(clustered).count() == 0
    sizes = [r["count"] for r in clustered.groupBy("_metadata.file_path").count().collect()]
    assert len(sizes) == 64 and max(sizes) <= 0.03 * trips.count()
    report = clustering.skipping_report(clustered).collect()
    assert sum(r.trips for r in report if r.by == "month") == trips.count()
    assert sum(r.trips for r in report if r.by == "square") == trips.where("start_lat is not null and start_lng is not null").count()
    for by in ("month", "square"):
        read = [r.rows_read for r in report if r.by == by]
        assert all(r.rows_read >= r.trips and r.files_read <= 64 for r in report)
        assert sum(read) / len(read) <= 0.4 * trips.count()
    with pytest.raises(ValueError, match="outside"):
        clustering.cluster_files(spark, source, f"{source}/copy")

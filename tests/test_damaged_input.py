"""Damaged, repeated and late input. All files, trips and stations here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from pedalflow.operators import dedup
from pedalflow.plans import ingest_jobs
from pedalflow.sources import conversion, seed

HEADER = (
    "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,"
    "end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual\n"
)


def row(ride, name="Oak"):
    return f"{ride},classic_bike,2021-04-01 08:00:00,2021-04-01 08:30:00,{name},1,Elm,2,38.9,-77.0,38.91,-77.01,member\n"


def packed(name, text):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(name, text)
    return bytearray(out.getvalue())


def listing(spark, files):
    rows = [(f"landing/2021/{name}", dt.datetime(2021, 6, day), len(data), data) for name, day, data in files]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")


def test_refresh_works_with_one_layout_only(spark, tmp_path):
    files = listing(spark, [("202104-z01-tripdata.csv", 2, bytearray((HEADER + row("A1")).encode()))])
    stations = spark.createDataFrame([("Oak\t", 38.9, -77.0)], "station string, latitude double, longitude double")
    shares = ingest_jobs.refresh_from_landing(spark, files, stations, str(tmp_path)).collect()
    assert [(str(r.date), r.start_hour, float(r.prop_duration)) for r in shares] == [("2021-04-01", 8, 1.0)]
    assert spark.table("daily_hourly_share").count() == 1
    assert dict(spark.table("unified_trips").dtypes)["year"] == "bigint"


def test_only_the_seed_job_refuses_duplicate_names(spark):
    rows = [(f"S{i}{end}", 38.9, -77.0) for i in range(25) for end in ("\t", " \t")]
    stations = spark.createDataFrame(rows, "station string, latitude double, longitude double")
    with pytest.raises(seed.DuplicateStationKeyError) as error:
        seed.load_station_seed(stations)
    assert all(f"'S{i}'" in str(error.value) for i in range(25))
    assert seed.keyed_seed(stations).where("station_key = 'S3'").count() == 2


def test_latest_ride_does_not_depend_on_the_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rides = spark.createDataFrame([("R", "2021-03-14 02:30:00", "f"), ("R", "2021-03-14 03:10:00", "f")], "ride_id string, ended_at string, source_file string")
    rides = rides.withColumn("ended_at", F.col("ended_at").cast("timestamp_ntz"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [str(r.ended_at) for r in dedup.latest_per_ride(rides).collect()] == ["2021-03-14 03:10:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_latest_ride_is_found_in_one_shuffle(spark):
    # Made up for the test: (ride_id, ended_at, start_station_name, source_file), the row to keep first.
    late, soon = "2021-05-04 10:00:00", "2021-05-04 09:00:00"
    groups = [
        [("A", None, "x", "b"), ("A", late, "a", "a"), ("A", late, "a", None)],
        [("B", late, "x", None), ("B", soon, "a", None), ("B", None, None, None)],
        [("C", late, None, "a"), ("C", late, "", "a"), ("C", late, "a", "a")],
        [(None, late, "x", "a"), (None, late, "x", "a"), (None, soon, "a", "a")],
        [("", soon, "x", "a")],
        [("a", soon, "x", "a")],
        [("HOT", late, "x", "b"), *[("HOT", soon, "x", "b")] * 500],
    ]
    rows = [row for group in groups for row in reversed(group)]
    rides = spark.createDataFrame(rows, "ride_id string, ended_at string, start_station_name string, source_file string")
    kept = dedup.latest_per_ride(rides.withColumn("ended_at", F.col("ended_at").cast("timestamp_ntz")))
    got = [(r.ride_id, r.ended_at and str(r.ended_at), r.start_station_name, r.source_file) for r in kept.collect()]
    assert sorted(map(repr, got)) == sorted(repr(group[0]) for group in groups)
    plan = kept._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") == 2  # the first before the shuffle: a task sends one row for each ride id
    final = kept._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("Exchange hashpartitioning") == 1


def test_labels_that_end_like_numbers_stay_text(spark):
    rows = [("p", {"label": v, "size": n}) for v, n in (("12F", "1.5"), ("7d", "2"))]
    types = conversion.infer_column_types(spark.createDataFrame(rows, "source string, fields map<string,string>"))
    assert {r.column: r.type for r in types.collect()} == {"label": "string", "size": "double"}

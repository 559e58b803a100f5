"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import math

from pedalflow.functions import (
    location_label,
    station_key,
    straight_line_metres,
    trip_duration,
    whole_minutes,
)
from pedalflow.functions.columns import EARTH_RADIUS_M


def _haversine_metres(lat1, lng1, lat2, lng2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = math.radians(lat2 - lat1), math.radians(lng2 - lng1)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(h, 1.0)))


def test_straight_line_metres_matches_haversine(spark):
    points = [
        (38.9, -77.0, 38.91, -77.01),
        (38.9, -77.0, 38.9, -77.0),  # same point
        (0.0, 0.0, 0.0, 180.0),  # half the equator
        (90.0, 0.0, -90.0, 0.0),  # pole to pole
        (38.9, -77.0, None, -77.01),  # an end without position
    ]
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(straight_line_metres("a", "b", "c", "d")).collect()]
    for (a, b, c, d), metres in zip(points, got):
        if c is None:
            assert metres is None
        else:
            assert abs(metres - _haversine_metres(a, b, c, d)) <= 0.5 + 1e-6
    assert got[1] == 0
    assert abs(got[2] - math.pi * EARTH_RADIUS_M) <= 1


def test_trip_duration_counts_whole_minutes_as_hours(spark):
    t0 = dt.datetime(2021, 4, 1, 8, 0, 0)
    cases = [
        (t0, t0 + dt.timedelta(minutes=30, seconds=59), 0.5),
        (t0, t0 + dt.timedelta(hours=25, minutes=30), 25.5),
        (t0, t0 - dt.timedelta(seconds=90), -1 / 60),
        (t0, t0 + dt.timedelta(seconds=59), 0.0),
        (t0, None, None),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "s timestamp_ntz, e timestamp_ntz")
    rows = df.select(trip_duration("s", "e").alias("h")).select("h", whole_minutes("h")).collect()
    for (_, _, want), (hours, minutes) in zip(cases, rows):
        if want is None:
            assert hours is None and minutes is None
        else:
            assert abs(hours - want) < 1e-12
            assert minutes == round(want * 60)


def test_station_key_trims_tabs_and_unicode_spaces(spark):
    names = [" Main St\t", " Oak Ave ", "Elm", "\t", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(station_key("n")).collect()]
    assert got == ["Main St", "Oak Ave", "Elm", "", None]


def test_location_label_has_no_trailing_zero_or_exponent(spark):
    df = spark.createDataFrame([(38.9, -77.0), (1e-7, 10.5), (None, 1.0)], "lat double, lng double")
    got = [r[0] for r in df.select(location_label("lat", "lng")).collect()]
    assert got == ["38.9,-77", "0.0000001,10.5", None]

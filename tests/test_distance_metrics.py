"""Distance and speed metrics on small trip rows built here, against plain Python.

Stations and positions below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math

from pedalflow.functions.columns import EARTH_RADIUS_M
from pedalflow.operators import metrics

T0 = dt.datetime(2021, 5, 3, 8, 0, 0)
# Along a meridian, one degree of latitude is this many metres.
METRES_PER_DEGREE = math.pi * EARTH_RADIUS_M / 180

SCHEMA = (
    "year bigint, month bigint, duration double, start_time timestamp_ntz, end_time timestamp_ntz, "
    "start_station string, end_station string, member_casual string, "
    "start_lat double, start_lng double, end_lat double, end_lng double"
)


def _trip(minutes, metres_north, member="MEMBER", start=(38.9, -77.0), missing_end=False):
    lat, lng = start
    end_lat = None if missing_end else lat + metres_north / METRES_PER_DEGREE
    return (
        2021,
        5,
        minutes / 60,
        T0,
        T0 + dt.timedelta(minutes=minutes),
        "A St",
        "B St",
        member,
        lat,
        lng,
        end_lat,
        None if missing_end else lng,
    )


ROWS = [
    _trip(10, 6667),  # just over 40 km/h: 6667 m in 10 minutes
    _trip(10, 6666),  # just under
    _trip(1, 5000, member="CASUAL"),  # 300 km/h
    _trip(30, 0),  # returned to the dock it left
    _trip(5, 90000, missing_end=True),  # no end position: no distance, never flagged
    _trip(20, 1500, member=None),
]


def _metres(r):
    p1, p2 = math.radians(r[8]), math.radians(r[10])
    dp, dl = math.radians(r[10] - r[8]), math.radians(r[11] - r[9])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return round(2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(h, 1.0))))


def test_implausible_speed_trips_flags_exactly_the_fast_located_trips(spark):
    trips = spark.createDataFrame(ROWS, SCHEMA)
    got = metrics.implausible_speed_trips(trips).collect()
    want = [
        r for r in ROWS if r[10] is not None and _metres(r) * 60 > 40 * 1000 * round(r[2] * 60)
    ]
    assert sorted((g.duration, g.distance_km) for g in got) == sorted(
        (w[2], _metres(w) / 1000) for w in want
    )
    assert len(got) == 2
    for g in got:
        assert g.speed_kmh > 40


def test_trip_distance_by_month_sums_whole_metres_of_located_trips(spark):
    trips = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.member_casual: r for r in metrics.trip_distance_by_month(trips).collect()}
    located = [r for r in ROWS if r[10] is not None]
    for member in {r[7] for r in located}:
        mine = [r for r in located if r[7] == member]
        total = sum(_metres(r) for r in mine)
        row = got[member]
        assert row.trips == len(mine)
        assert row.total_km == total / 1000
        assert abs(row.mean_km - total / 1000 / len(mine)) < 1e-12
        assert row.round_trip_like == sum(1 for r in mine if _metres(r) == 0)
    assert set(got) == {r[7] for r in located}

"""Stored route summaries, level shifts and repeated merges, on the test tables and on built rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from pedalflow.operators import dedup, routes
from pedalflow.operators.levels import best_levels, metric_level_shifts
from pedalflow.operators.trips import UNIFIED_TRIPS_SQL
from pedalflow.plans import trip_jobs as tj
from table_checks import duck, tables_dir


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_routes_of_every_period_are_close_to_the_exact_count(spark, name):
    folder = tables_dir(name)
    exact = duck(folder).execute(f"""WITH r AS (
        SELECT CAST(date_trunc('month', date) AS DATE) AS month, trim(start_station, chr(9) || ' ') AS s, trim(end_station, chr(9) || ' ') AS e
        FROM ({UNIFIED_TRIPS_SQL}) WHERE s <> '' AND e <> ''), m AS (SELECT DISTINCT month FROM r)
        SELECT a.month, b.month, count(*), count(DISTINCT (s, e)) FROM m a JOIN m b ON a.month <= b.month
        JOIN r ON r.month BETWEEN a.month AND b.month GROUP BY ALL""").fetchall()
    got = {(r.first_month, r.last_month): (r.trips, r.routes) for r in tj.run_routes_in_any_period(spark, folder).collect()}
    assert len(got) == len(exact) > 500
    for first, last, n, distinct in exact:
        assert got[first, last][0] == n and abs(got[first, last][1] / distinct - 1) <= 0.05


def test_new_trips_change_only_the_summaries_of_their_dates(spark, tmp_path):
    path = str(tmp_path / "summaries")
    day = [dt.date(2021, 1, d) for d in (1, 2)]
    trips = lambda rows: spark.createDataFrame(rows, "date date, start_station string, end_station string")
    routes.write_route_summaries(trips([(day[0], "a", "b"), (day[0], "a ", "b"), (day[1], "a", "b"), (None, "a", "b"), (day[0], "", "b")]), path)
    first = {r.date: r for r in routes.read_route_summaries(spark, path).collect()}
    assert {d: r.trips for d, r in first.items()} == {day[0]: 2, day[1]: 1}
    routes.write_route_summaries(trips([(day[1], "a", "b"), (day[1], "b", "a")]), path)
    again = {r.date: r for r in routes.read_route_summaries(spark, path).collect()}
    assert again[day[0]] == first[day[0]] and again[day[1]].trips == 2
    assert [(r.trips, r.routes) for r in routes.routes_in_any_period(routes.read_route_summaries(spark, path)).collect()] == [(4, 2)]


def cheapest(trips, values, least, penalty):
    """Every possible cut, the cheapest first."""

    def misfit(a, b):
        mean = sum(t * v for t, v in zip(trips[a:b], values[a:b], strict=True)) / sum(trips[a:b])
        return sum(t * (v - mean) ** 2 for t, v in zip(trips[a:b], values[a:b], strict=True))

    n = len(trips)
    found = []
    for k in range(n // least + 1):
        for cuts in itertools.combinations(range(1, n), k):
            edges = [0, *cuts, n]
            runs = list(itertools.pairwise(edges))
            if k == 0 or all(b - a >= least for a, b in runs):
                found.append((sum(misfit(a, b) for a, b in runs) + k * penalty * misfit(0, n), k, edges[:-1]))
    return min(found)[2]


def test_levels_are_the_cheapest_of_all_cuts():
    pick = random.Random(8)
    for n in (1, 2, 3, 5, 9, 13):
        for _ in range(20):
            trips = [pick.randrange(1, 50) for _ in range(n)]
            values = [pick.random() + 3 * (i * 3 // n) * pick.random() for i in range(n)]
            assert best_levels(trips, values, 3, 0.1) == cheapest(trips, values, 3, 0.1)
    assert best_levels([5] * 40, [1.0] * 40) == [0]


def test_a_lasting_shift_is_found_and_seasons_are_not(spark):
    rows = []
    for i in range(36):
        month, hours = dt.date(2019 + i // 12, i % 12 + 1, 5), 0.5 + 0.1 * (i % 12 in (5, 6, 7)) + (i >= 20)
        rows += [(month, hours, "MEMBER" if i % 2 else "CASUAL")] * 2
    trips = spark.createDataFrame([*rows, (None, 9.0, None)], "date date, duration double, member_casual string")
    got = [tuple(r) for r in metric_level_shifts(trips).orderBy("measure", "first_month").select("measure", "first_month", "last_month", "months", "trips").collect()]
    assert got == [
        ("mean_hours", dt.date(2019, 1, 1), dt.date(2020, 8, 1), 20, 40),
        ("mean_hours", dt.date(2020, 9, 1), dt.date(2021, 12, 1), 16, 32),
        ("member_pct", dt.date(2019, 1, 1), dt.date(2021, 12, 1), 36, 72),
    ]


def test_merges_replace_known_rides_and_add_new_ones(spark, tmp_path):
    folder = tables_dir("sf0.001")
    rides = lambda: sorted(map(repr, tj.run_dedup_new_trips(spark, folder, str(tmp_path)).collect()))
    first = rides()
    assert rides() == first  # the same input again
    table = dedup.VersionedTable(spark, f"{tmp_path}/rides")
    known = table.read().limit(1).collect()[0]
    update = spark.read.parquet(f"{folder}/trips_new.parquet").where(F.col("ride_id") == known.ride_id).limit(1)
    update = update.withColumn("source_file", F.lit("999912-tripdata.csv"))
    dedup.merge_rides(table, update.unionByName(update.withColumn("ride_id", F.lit("NEW"))))
    after = {r.ride_id: r for r in table.read().collect()}
    assert len(after) == len(first) + 1
    assert after[known.ride_id].source_file == after["NEW"].source_file == "999912-tripdata.csv"

"""Metrics and movements on a few trips whose answers are worked out by hand. All trips are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from pedalflow.operators import checks, metrics, movements, periods, trips
from pedalflow.plans import ingest_jobs, stream_jobs

RAW = (
    "started_at timestamp_ntz, ended_at timestamp_ntz, start_station_name string, end_station_name string, member_casual string, "
    "start_lat double, start_lng double, end_lat double, end_lng double, rideable_type string"
)


def at(text):
    return dt.datetime.fromisoformat(text)


def ridden(spark, *rows):
    """Cleaned trips from (start, minutes, from station, to station, start latitude)."""
    raw = []
    for start, minutes, a, b, lat in rows:
        raw.append((at(start), at(start) + dt.timedelta(minutes=minutes), a, b, "member", lat, -77.0, None, None, "classic_bike"))
    return trips.clean_new(spark.createDataFrame(raw, RAW))


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_a_missing_month_counts_as_none(spark):
    t = ridden(spark, *[(f"2021-{m}-05 08:00", 10, "A", "B", 38.9) for m in ("01", "01", "03", "04", "04", "04")])
    assert rows_of(metrics.month_over_month_ridership(t), "month") == [(2021, 1, 2, 0, None), (2021, 3, 1, 0, None), (2021, 4, 3, 1, 200.0)]


def test_an_absent_location_falls_to_zero(spark):
    t = ridden(spark, *[(f"2021-{m}-05 08:00", 10, "A", "B", lat) for m, lat in (("01", 1.5), ("01", 1.5), ("01", 2.5), ("02", 2.5))])
    third = pytest.approx(1 / 3)
    want = [("1.5,-77", 2, pytest.approx(2 / 3), None), ("1.5,-77", 0, 0.0, pytest.approx(-2 / 3)), ("2.5,-77", 1, third, None), ("2.5,-77", 1, 1.0, pytest.approx(2 / 3))]
    monthly = metrics.geo_shift_monthly(t).drop("month")
    assert [tuple(r) for r in monthly.orderBy("start_loc", "share_change").collect()] == want
    by_period = periods.geo_shift_by_period(t).where("grain = 'month'").select("loc", "trips", "share", "share_change")
    assert [tuple(r) for r in by_period.orderBy("loc", "share_change").collect()] == want
    assert metrics.geo_shift_monthly(t.limit(0)).count() == 0


def test_a_location_leaves_and_comes_back(spark):
    t = ridden(spark, *[(f"{month}-05 08:00", 10, "A", "B", lat) for month, lat in (("2021-01", 1.5), ("2021-02", 2.5), ("2021-03", 1.5), ("2021-07", 2.5), ("2022-08", 1.5), ("2022-08", 2.5))])
    shifts = periods.geo_shift_by_period(t).where("loc = '1.5,-77'").selectExpr("grain", "string(period)", "trips", "share", "share_change")
    two_thirds = pytest.approx(2 / 3)
    assert rows_of(shifts, "grain", "period") == [
        ("month", "2021-01-01", 1, 1.0, None),
        ("month", "2021-02-01", 0, 0.0, -1.0),
        ("month", "2021-03-01", 1, 1.0, 1.0),
        ("month", "2021-07-01", 0, 0.0, -1.0),
        ("month", "2022-08-01", 1, 0.5, 0.5),
        ("quarter", "2021-01-01", 2, two_thirds, None),
        ("quarter", "2021-07-01", 0, 0.0, pytest.approx(-2 / 3)),
        ("quarter", "2022-07-01", 1, 0.5, 0.5),
        ("year", "2021-01-01", 2, 0.5, None),
        ("year", "2022-01-01", 1, 0.5, 0.0),
    ]


def shuffled_rows(plan) -> int:
    """Rows that the shuffles of an executed plan wrote."""
    own = plan.metrics().apply("shuffleRecordsWritten").value() if plan.nodeName() == "Exchange" else 0
    return own + sum(shuffled_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_places_seen_once_are_not_multiplied_before_they_are_grouped(spark):
    """Grouping a row for each grain and for the period after it took many times the memory of the counts per month."""
    places = 20_000
    t = spark.range(places).selectExpr("date_add(date'2021-01-01', int(id % 700)) AS date", "string(id) AS start_loc", "string(null) AS end_loc")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        shifts = periods.geo_shift_by_period(t)
        assert len(shifts.collect()) > 3 * places
        assert places < shuffled_rows(shifts._jdf.queryExecution().executedPlan()) < 3 * places
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_hours_without_trips_lower_the_seasonal_mean(spark):
    t = ridden(spark, ("2021-01-05 08:00", 60, "A", "B", 1.0), ("2021-01-06 08:00", 30, "A", "B", 1.0), ("2021-01-06 09:00", 30, "A", "B", 1.0))
    assert rows_of(metrics.seasonal_profile(t), "start_hour") == [("winter", 8, 0.75), ("winter", 9, 0.25)]


def test_tied_stations_rank_by_name(spark):
    t = ridden(spark, *[("2021-01-05 08:00", 10, s, "X", 1.0) for s in ("B", "B", "C", "A", "A ")])
    assert rows_of(metrics.monthly_station_rank(t, k=2), "rank") == [(2021, 1, 1, "A", 2, 0.4), (2021, 1, 2, "B", 2, 0.4)]


def test_data_tests_find_planted_trips(spark):
    t = ridden(spark, ("2021-01-05 08:00", 0, "A", "B", 1.0), ("2021-01-05 08:00", -5, "A", "B", 1.0), ("2018-12-31 08:00", 9, "A", "B", 1.0))
    assert checks.check_duration(t).count() == 2
    assert checks.check_year(trips.valid_trips(t)).count() == 1
    assert checks.check_duration(trips.valid_trips(t)).count() == 0


def test_fleet_carries_trips_past_midnight(spark):
    t = ridden(
        spark,
        ("2021-01-05 23:00", 60 + 24 * 60 + 30, "A", "B", 1.0),  # to the 7th, half past midnight
        ("2021-01-05 23:30", 30, "A", "B", 1.0),  # ends at midnight: not under way on the 6th
        ("2021-01-09 08:00", 30, "A", "B", 1.0),
        ("2021-01-09 08:30", 30, "A", "B", 1.0),  # starts as the other ends
    )
    assert rows_of(movements.fleet_in_use_daily(t), "date") == [
        (dt.date(2021, 1, 5), 2, at("2021-01-05 23:30"), 1.5),
        (dt.date(2021, 1, 6), 1, at("2021-01-06 00:00"), 24.0),
        (dt.date(2021, 1, 7), 1, at("2021-01-07 00:00"), 0.5),
        (dt.date(2021, 1, 9), 1, at("2021-01-09 08:00"), 1.0),
    ]


def test_waits_run_to_the_next_departure_on_any_day(spark):
    t = ridden(spark, ("2021-01-05 08:00", 30, "A", "B", 1.0), ("2021-01-05 09:00", 30, "A", "B ", 1.0), ("2021-01-07 09:30", 10, "B", "A", 1.0))
    assert rows_of(movements.station_dwell_gaps(t), "station") == [
        ("B", dt.date(2021, 1, 5), at("2021-01-05 08:30"), at("2021-01-07 09:30"), 49 * 3600)
    ]


def test_a_bike_found_elsewhere_was_moved(spark):
    schema = "bike_number string, start_date timestamp_ntz, end_date timestamp_ntz, start_station_number long, end_station_number long"
    ride = lambda start, end, a, b, bike="W1": (bike, at(start), at(end), a, b)
    old = [
        ride("2019-01-30 08:00", "2019-01-30 09:00", 1, 2),
        ride("2019-03-01 08:00", "2019-03-01 09:00", 3, 4),  # two months later, from another dock
        ride("2019-03-01 09:00", "2019-03-01 09:30", 4, 5),  # from where it stood
        ride("2019-03-02 09:00", "2019-03-02 09:30", None, 6),
        ride("2019-03-03 09:00", "2019-03-03 09:30", 1, 6, " "),
    ]
    moved = movements.bike_chains(spark.createDataFrame([*old, old[1]], schema)).collect()
    assert [tuple(r) for r in moved] == [("W1", dt.date(2019, 3, 1), 2, at("2019-01-30 09:00"), 3, at("2019-03-01 08:00"))]


def test_compaction_writes_fewer_files(spark, tmp_path):
    spark.range(100).repartition(8).write.parquet(f"{tmp_path}/many")
    whole = ingest_jobs.compact_table(spark, f"{tmp_path}/many", f"{tmp_path}/few", rows_per_file=50)
    assert (len(list((tmp_path / "many").glob("*.parquet"))), len(list((tmp_path / "few").glob("*.parquet")))) == (8, 2)
    assert sorted(r.id for r in whole.collect()) == list(range(100))


def test_a_stream_resumes_on_its_own_folder(spark, tmp_path):
    table, root = f"{tmp_path}/tables/trips_new.parquet", f"{tmp_path}/job"

    def deliver(*starts):
        rows = [(at(s), at(s), "A", "B", "member", 1.0, 1.0, 1.0, 1.0, "classic_bike") for s in starts]
        spark.createDataFrame(rows, RAW).write.mode("append").parquet(table)

    def departures():
        found = stream_jobs.run_streaming_station_departures(spark, f"{tmp_path}/tables", root)
        return rows_of(found.select("date", "departures"), "date")

    deliver("2021-01-05 08:00", "2021-01-05 09:00", "2021-01-06 09:00")
    first = [(dt.date(2021, 1, 5), 2), (dt.date(2021, 1, 6), 1)]
    assert departures() == first
    assert departures() == first
    deliver("2021-01-06 10:00", "2021-01-07 10:00")
    assert departures() == [first[0], (dt.date(2021, 1, 6), 2), (dt.date(2021, 1, 7), 1)]

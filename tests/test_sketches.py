"""Sketch-based metrics against brute force over the same unified trips."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from table_checks import tables_dir
from pedalflow.operators import metrics
from pedalflow.plans import trip_jobs as tj


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def unified(spark, request):
    return tj.run_build_unified_trips(spark, tables_dir(request.param)).cache()


def test_duration_quantiles_are_real_durations_near_the_exact_rank(unified):
    by_month = defaultdict(list)
    for r in unified.select("year", "month", "duration").collect():
        if r.year is not None and r.month is not None:
            by_month[(r.year, r.month)].append(r.duration)
    out = {(r.year, r.month): r for r in metrics.duration_quantiles_monthly(unified).collect()}
    assert set(out) == set(by_month)
    for key, durations in by_month.items():
        values = sorted(d for d in durations if d is not None)
        row = out[key]
        assert row.trips == len(durations)
        n = len(values)
        for q, got in ((0.5, row.p50_hours), (0.9, row.p90_hours)):
            if n == 0:
                assert got is None
                continue
            target = math.ceil(q * n)
            # Positions (1-based) holding this value.
            lo, hi = bisect_left(values, got) + 1, bisect_right(values, got)
            assert lo <= hi, f"{got} is not a duration of {key}"
            assert lo - 0.01 * n <= target + 0.0 and target - 0.01 * n <= hi


def test_distinct_routes_within_five_percent(unified):
    exact = defaultdict(set)
    trips = defaultdict(int)
    for r in unified.select("year", "month", "start_station", "end_station").collect():
        if r.year is None or r.month is None:
            continue
        start = (r.start_station or "").strip()
        end = (r.end_station or "").strip()
        if start and end:
            exact[(r.year, r.month)].add((start, end))
            trips[(r.year, r.month)] += 1
    out = {(r.year, r.month): r for r in metrics.distinct_routes_approx(unified).collect()}
    assert set(out) == set(exact)
    for key, pairs in exact.items():
        assert out[key].trips == trips[key]
        assert abs(out[key].routes - len(pairs)) <= 0.05 * len(pairs)

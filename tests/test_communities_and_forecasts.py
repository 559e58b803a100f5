"""Communities against greedy merging, and forecasts against plain means."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from pedalflow.operators.communities import station_communities
from pedalflow.operators.forecasts import station_demand_forecast
from pedalflow.operators.trips import UNIFIED_TRIPS_SQL
from pedalflow.plans import trip_jobs as tj
from table_checks import duck, tables_dir

TRIPS = "date date, start_station string, end_station string"


def modularity(links, community):
    total, inside, ends = sum(links.values()), Counter(), Counter()
    for (a, b), n in links.items():
        inside[community[a]] += n * (community[a] == community[b])
        ends[community[a]] += n
        ends[community[b]] += n
    return sum(inside[c] / total - (ends[c] / 2 / total) ** 2 for c in ends)


def greedy_modularity(links):
    """Joins the two communities that raise modularity most, until none do."""
    names = sorted({s for pair in links for s in pair})
    place = {s: i for i, s in enumerate(names)}
    share = np.zeros((len(names), len(names)))
    for (a, b), n in links.items():
        share[place[a], place[b]] += n
        share[place[b], place[a]] += n
    share /= share.sum()
    while True:
        sizes = share.sum(1)
        gain = share - np.outer(sizes, sizes)
        np.fill_diagonal(gain, -1)
        i, j = sorted(np.unravel_index(gain.argmax(), gain.shape))
        if gain[i, j] <= 1e-12:
            return np.trace(share) - (sizes**2).sum()
        share[i] += share[j]
        share[:, i] += share[:, j]
        share = np.delete(np.delete(share, j, 0), j, 1)


def linked(links, community):
    """Whether trips inside each community connect all its stations."""
    near = defaultdict(set)
    for a, b in links:
        if community[a] == community[b]:
            near[a].add(b)
            near[b].add(a)
    for first in set(community.values()):
        seen, open_ = {first}, [first]
        while open_:
            new = near[open_.pop()] - seen
            seen |= new
            open_ += new
        if seen != {s for s, c in community.items() if c == first}:
            return False
    return True


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_communities_are_as_good_as_greedy_merging(spark, name):
    folder = tables_dir(name)
    links = Counter()
    for s, e in duck(folder).execute(f"SELECT start_station, end_station FROM ({UNIFIED_TRIPS_SQL})").fetchall():
        if s and e and s.strip() and e.strip():
            links[tuple(sorted((s.strip(), e.strip())))] += 1
    rows = tj.run_station_communities(spark, folder).collect()
    community = {r.station: r.community for r in rows}
    assert len(rows) == len(community) and set(community) == {s for pair in links for s in pair}
    assert all(min(s for s, c in community.items() if c == own) == own for own in set(community.values()))
    assert linked(links, community)
    value = modularity(links, community)
    assert len({r.modularity for r in rows}) == 1 and rows[0].modularity == pytest.approx(value)
    assert value >= 0.9 * greedy_modularity(links)
    ends, inside, sizes = Counter(), Counter(), Counter(community.values())
    for pair, n in links.items():
        for s in pair:
            ends[s] += n
            inside[s] += n * (community[pair[0]] == community[pair[1]])
    for r in rows:
        assert (r.stations, r.trip_ends) == (sizes[r.community], ends[r.station])
        assert r.inside_pct == pytest.approx(100 * inside[r.station] / ends[r.station])


def test_two_towns_and_a_lone_station(spark):
    pairs = [("a", "b "), ("b", "c"), ("c", "a")] * 5 + [("x", "y"), ("y", "x"), ("a", "x"), ("z", "z"), ("a", None), (" ", "b")]
    got = {r.station: r for r in station_communities(spark.createDataFrame([(None, *p) for p in pairs], TRIPS)).collect()}
    assert {s: r.community for s, r in got.items()} == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x", "z": "z"}
    assert (got["z"].trip_ends, got["z"].inside_pct, got["x"].trip_ends) == (2, 100.0, 3)
    assert station_communities(spark.createDataFrame([], TRIPS)).count() == 0


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_forecasts_are_no_worse_than_the_usual_level(spark, name):
    folder = tables_dir(name)
    real = Counter()
    for date, s in duck(folder).execute(f"SELECT date, start_station FROM ({UNIFIED_TRIPS_SQL})").fetchall():
        if date and s and s.strip():
            real[s.strip(), date] += 1
    last = max(date for _, date in real)
    rows = tj.run_station_demand_forecast(spark, folder).collect()
    errors = [0.0, 0.0]
    for kind, first in (("backtest", last - dt.timedelta(27)), ("outlook", last + dt.timedelta(1))):
        own = {(r.station, r.date): r for r in rows if r.kind == kind}
        known = {s for s, date in real if date < first}
        assert set(own) == {(s, first + dt.timedelta(i)) for s in known for i in range(28)}
        usual = Counter()
        for (s, date), n in real.items():
            if first - dt.timedelta(28) <= date < first:
                usual[s] += n / 28
        for (s, date), r in own.items():
            assert r.usual == pytest.approx(usual[s]) and 0 <= r.forecast < float("inf")
            assert r.trips == (real[s, date] if kind == "backtest" else None)
            if kind == "backtest":
                errors[0] += (r.trips - r.forecast) ** 2
                errors[1] += (r.trips - r.usual) ** 2
    assert len(rows) == len({(r.date, r.station) for r in rows}) and errors[0] <= errors[1]


def test_forecasts_follow_the_week_and_see_no_later_trips(spark):
    start, rows = dt.date(2021, 1, 4), []
    for i in range(280):
        rows += [(start + dt.timedelta(i), "a", "b")] * (40 if i % 7 < 5 else 5)
    forecast = lambda trips: {(r.kind, r.date): r.forecast for r in station_demand_forecast(spark.createDataFrame(trips, TRIPS)).where("station = 'a'").collect()}
    got = forecast(rows)
    for (_, date), value in got.items():
        assert abs(value - (40 if date.weekday() < 5 else 5)) < 4
    changed = forecast(rows + [(start + dt.timedelta(i), "a", "b") for i in range(252, 280)] * 50)
    assert all(changed[key] == pytest.approx(value) for key, value in got.items() if key[0] == "backtest")
    assert station_demand_forecast(spark.createDataFrame([], TRIPS)).count() == 0
    assert station_demand_forecast(spark.createDataFrame([(start, "new", "b")], TRIPS)).count() == 28

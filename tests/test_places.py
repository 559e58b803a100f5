"""Nearest stations, name matches and linked groups against comparisons of all pairs on built rows."""

from __future__ import annotations

import math
import random

from pedalflow.operators import places
from pedalflow.operators.graphs import components


def metres(a, b):
    lat1, lng1, lat2, lng2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * places.SPHERE_M * math.asin(math.sqrt(min(h, 1)))


def test_nearest_stations_anywhere_on_the_globe(spark):
    pick = random.Random(5)
    at = {f"city {i}": (38.9 + pick.gauss(0, 0.05), -77 + pick.gauss(0, 0.05)) for i in range(150)}
    at |= {f"far {i}": (pick.uniform(-90, 90), pick.uniform(-180, 180)) for i in range(30)}
    at |= {"east": (0.0, 179.9999), "west": (0.0, -179.9999), "pole": (89.99, 10.0), "other side": (89.99, -170.0)}
    at |= {"b twin": (10.0, 10.0), "a twin": (10.0, 10.0), "near twins": (10.0, 10.001)}
    found = places.nearest_stations(spark.createDataFrame([(s, *p) for s, p in at.items()], "station string, lat double, lng double"))
    got = {r.station: (r.neighbour, r.metres) for r in found.collect()}
    assert set(got) == set(at)
    for station, position in at.items():
        least, name = min((round(metres(position, p), 6), s) for s, p in at.items() if p != position)
        assert got[station][0] == name and abs(got[station][1] - least) < 1e-3
    alone = spark.createDataFrame([("a", 1.0, 1.0), ("b", 1.0, 1.0)], "station string, lat double, lng double")
    assert places.nearest_stations(alone).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_misspelt_names_find_every_station_within_two_edits(spark):
    pick = random.Random(6)
    stations = {"".join(pick.choices("abc é", k=pick.randrange(1, 12))).strip() + pick.choice(["", " 1", "12"]) for _ in range(150)} - {""}
    names = set()
    for station in stations:
        letters = list(station)
        for _ in range(pick.randrange(4)):
            at = pick.randrange(len(letters) + 1)
            letters[at : at + pick.randrange(2)] = pick.choice(["", "x", "a"])
        names.add("".join(letters).strip())
    names = sorted(names - stations - {""})
    seed = spark.createDataFrame([(s,) for s in stations], "station_key string")
    got = places.station_name_matches(spark.createDataFrame([(n, 1) for n in names], "name string, uses long"), seed)
    got = {(r.name, r.station): (r.distance, r.candidates) for r in got.collect()}
    one_space = lambda text: " ".join(text.lower().split())
    digits = lambda text: "".join(c if c.isdigit() else " " for c in text).split()
    want = {}
    for name in names:
        near = [(edits(one_space(name), one_space(s)), s) for s in stations if digits(s) == digits(name)]
        least = min(near, default=(9, ""))[0]
        if least <= 2:
            chosen = [s for d, s in near if d == least]
            want |= {(name, s): (least, len(chosen)) for s in chosen}
    assert got == want and len(want) > 50


def test_components_join_long_chains(spark):
    chain = list(range(60))
    random.Random(7).shuffle(chain)
    links = [*zip(chain[:-1], chain[1:], strict=True), (100, 101), (102, 101), (200, 200)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == dict.fromkeys(chain, 0) | {100: 100, 101: 100, 102: 100, 200: 200}

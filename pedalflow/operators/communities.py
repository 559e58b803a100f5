"""Station communities: groups of stations that exchange more trips than their traffic alone would bring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.config import written_table
from pedalflow.functions import is_blank_name, station_key
from pedalflow.operators.graphs import components

#: Searches that run side by side, of which the best counts, and the rounds of moves in each: of stations, then twice of
#: whole communities, then of stations again.
SEARCHES, ROUNDS, LAST_ROUNDS = 4, (8, 6, 5), 6


def station_links(trips: DataFrame) -> DataFrame:
    """(a, b, trips): how many trips join two named stations, in either direction. Round trips have a = b."""
    named = trips.where(~is_blank_name("start_station") & ~is_blank_name("end_station"))
    ends = named.select(station_key("start_station").alias("s"), station_key("end_station").alias("e"))
    return ends.groupBy(F.least("s", "e").alias("a"), F.greatest("s", "e").alias("b")).agg(F.count(F.lit(1)).alias("trips"))


def _moved(ends: DataFrame, groups: DataFrame, all_ends: int, salt: int) -> DataFrame:
    """One round of moves: about half of the nodes go to the neighbouring group that raises modularity most.

    ``ends`` (search, a, b, ends) holds the trip ends at a of trips to b, and
    ``groups`` (search, node, node_ends, own) the group of each node. All nodes
    choose by the same state. If all moved at once, two neighbours could swap groups forever.
    """
    there = groups.select("search", F.col("node").alias("b"), F.col("own").alias("to"))
    shared = ends.where("a != b").join(there, ["search", "b"]).groupBy("search", F.col("a").alias("node"), "to").agg(F.sum("ends").alias("shared"))
    stay = groups.select("search", "node", F.col("own").alias("to"), F.lit(0).cast("long").alias("shared"))
    options = shared.unionByName(stay).groupBy("search", "node", "to").agg(F.sum("shared").alias("shared"))
    sizes = groups.groupBy("search", F.col("own").alias("to")).agg(F.sum("node_ends").alias("to_ends"))
    options = options.join(sizes, ["search", "to"]).join(groups, ["search", "node"])
    others = F.col("to_ends") - F.when(F.col("to") == F.col("own"), F.col("node_ends")).otherwise(0)
    gain = F.col("shared") - F.col("node_ends") * (others / all_ends)
    best = F.max(F.struct(gain.alias("gain"), (F.col("to") == F.col("own")).alias("stays"), "to"))
    chosen = options.groupBy("search", "node", "node_ends", "own").agg(best.alias("best"))
    moves = F.xxhash64("search", "node", F.lit(salt)) % 2 == 0
    return chosen.select("search", "node", "node_ends", F.when(moves, F.col("best.to")).otherwise(F.col("own")).alias("own"))


def _settled(ends: DataFrame, groups: DataFrame, all_ends: int, rounds: int) -> DataFrame:
    """The groups (search, node, own) after some rounds of moves. Each round starts from a written table."""
    sizes = ends.groupBy("search", F.col("a").alias("node")).agg(F.sum("ends").alias("node_ends"))
    groups = sizes.join(groups, ["search", "node"])
    for salt in range(rounds):
        groups = written_table(_moved(ends, groups, all_ends, salt), "station-groups")
    return groups.select("search", "node", "own")


def _placed(links: DataFrame, groups: DataFrame) -> DataFrame:
    """``links`` (a, b) in every search, with the group of each side (own_a, own_b)."""
    a, b = (groups.select("search", F.col("node").alias(side), F.col("own").alias(f"own_{side}")) for side in "ab")
    return links.join(a, [c for c in ("search", "a") if c in links.columns]).join(b, ["search", "b"])


def _merged(ends: DataFrame, groups: DataFrame) -> DataFrame:
    """The trip ends between groups instead of nodes."""
    groups = _placed(ends, groups).groupBy("search", F.col("own_a").alias("a"), F.col("own_b").alias("b"))
    return groups.agg(F.sum("ends").alias("ends"))


def _search(links: DataFrame, all_ends: int) -> DataFrame:
    """(search, node, own): the group of each station at the end of each search."""
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = links.select("trips", F.inline(ways)).groupBy("a", "b").agg(F.sum("trips").alias("ends"))
    numbers = F.explode(F.sequence(F.lit(1), F.lit(SEARCHES))).alias("search")
    stations = ends = written_table(both.select(numbers, "a", "b", "ends"), "station-ends")
    groups = stations.select("search", F.col("a").alias("node"), F.col("a").alias("own")).distinct()
    for rounds in ROUNDS:
        alone = ends.select("search", F.col("a").alias("node"), F.col("a").alias("own")).distinct()
        joined = _settled(ends, alone, all_ends, rounds)
        groups = groups.withColumnRenamed("own", "group").join(
            joined.select("search", F.col("node").alias("group"), "own"), ["search", "group"]
        ).drop("group")
        ends = written_table(_merged(ends, joined), "station-ends")
    return _settled(stations, groups, all_ends, LAST_ROUNDS)


def _trip_ends(links: DataFrame, groups: DataFrame) -> DataFrame:
    """(search, station, own, ends, inside): the trip ends of each link at each of its stations, and those on trips inside a group."""
    inside = F.when(F.col("own_a") == F.col("own_b"), F.col("trips")).otherwise(0).alias("inside")
    sides = [F.struct(F.col(side).alias("station"), F.col(f"own_{side}").alias("own")) for side in "ab"]
    return _placed(links, groups).select("search", F.col("trips").alias("ends"), inside, F.inline(F.array(*sides)))


def _modularity(links: DataFrame, groups: DataFrame, all_ends: int) -> list[tuple[float, int]]:
    """(modularity, search) of every search, the best first."""
    sums = _trip_ends(links, groups).groupBy("search", "own").agg(F.sum("ends").alias("ends"), F.sum("inside").alias("inside"))
    part = F.col("inside") / all_ends - (F.col("ends") / all_ends) ** 2
    found = sums.groupBy("search").agg(F.sum(part).alias("modularity")).collect()
    return sorted(((r.modularity, r.search) for r in found), reverse=True)


def _connected(links: DataFrame, groups: DataFrame) -> DataFrame:
    """The groups of one search, split where no trips hold them together, each named after its first station."""
    inside = _placed(links, groups).where("own_a = own_b").select("a", "b")
    alone = groups.select(F.col("node").alias("a"), F.col("node").alias("b"))
    return components(inside.unionByName(alone)).select(F.lit(0).alias("search"), "node", F.col("root").alias("own"))


def station_communities(trips: DataFrame) -> DataFrame:
    """Each station's community, with its trip ends and the percentage of them on trips inside the community.

    Modularity is the share of trips inside communities, less the share that
    chance would put there. Trips are counted by station pair first, and all
    further work is on the pairs. Stations move between groups in parallel rounds,
    then whole groups do. A community that no trips hold together is split, which
    never lowers modularity. Trips without a named station at both ends are left
    out; without any others, there are no rows.
    """
    links = written_table(station_links(trips), "station-links")
    all_ends = 2 * (links.agg(F.sum("trips")).first()[0] or 1)
    groups = written_table(_search(links, all_ends), "station-groups")
    best = next((search for _, search in _modularity(links, groups, all_ends)), 0)
    groups = written_table(_connected(links, groups.where(F.col("search") == best)), "station-groups")
    modularity = next((value for value, _ in _modularity(links, groups, all_ends)), 0.0)
    sizes = groups.groupBy("own").agg(F.count(F.lit(1)).alias("stations"))
    ends = _trip_ends(links, groups).groupBy("station", "own").agg(F.sum("ends").alias("trip_ends"), F.sum("inside").alias("inside"))
    return ends.join(sizes, "own").select(
        "station",
        F.col("own").alias("community"),
        "stations",
        "trip_ends",
        (F.col("inside") * 100 / F.col("trip_ends")).alias("inside_pct"),
        F.lit(modularity).alias("modularity"),
    )

"""Daily departures of each station for the next four weeks."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.config import written_table
from pedalflow.functions import is_blank_name, station_key

#: Days of a block, blocks of a year, and blocks that the weights are learned from.
DAYS, YEAR, LEARNED = 28, 13, 12
#: Trips that every weekday is given beforehand, so that few trips make no strong week.
WEEKDAY_PRIOR = 100

FORECAST_SCHEMA = "kind string, date date, station string, trips bigint, usual double, forecast double"


def daily_departures(trips: DataFrame) -> DataFrame:
    """(station, date, trips) of every named start station."""
    named = trips.where(~is_blank_name("start_station") & F.col("date").isNotNull())
    return named.groupBy(station_key("start_station").alias("station"), "date").agg(F.count(F.lit(1)).alias("trips"))


def _block_mean(blocks: int) -> Column:
    """Mean departures in up to so many blocks before the target, from the station's first one on."""
    number = F.least(F.lit(blocks), F.col("first_block") - F.col("target"))
    before = F.sequence(F.col("target") + 1, F.col("target") + number)
    total = F.aggregate(before, F.lit(0).cast("long"), lambda s, b: s + F.coalesce(F.try_element_at("blocks", b), F.lit(0)))
    return total / number


def _histories(departures: DataFrame, last: dt.date, city: dict[int, int]) -> DataFrame:
    """For each station and target block, what was known before it: ``recent`` and the others that may correct it.

    Block 0 ends with the last date, and blocks count backwards. Block -1 is the
    future. A year has whole blocks, so a block and the one a year before have the
    same weekdays. ``season`` moves the recent level as all stations together moved
    a year before.
    """
    change = {b: city.get(b + YEAR, 0) / city[b + YEAR + 1] if city.get(b + YEAR + 1) else 1.0 for b in range(-1, LEARNED + 1)}
    seasons = F.create_map(*[F.lit(x) for pair in change.items() for x in pair])
    block = F.floor(F.datediff(F.lit(last), "date") / DAYS).cast("int").alias("block")
    sums = departures.groupBy("station", block).agg(F.sum("trips").alias("trips"))
    stations = sums.groupBy("station").agg(
        F.map_from_entries(F.collect_list(F.struct("block", "trips"))).alias("blocks"), F.max("block").alias("first_block")
    )
    targets = stations.withColumn("target", F.explode(F.sequence(F.lit(-1), F.lit(LEARNED)))).where("first_block > target")
    recent = F.coalesce(F.try_element_at("blocks", F.col("target") + 1), F.lit(0)).cast("double")
    return targets.select(
        "station",
        "target",
        F.coalesce(F.try_element_at("blocks", "target"), F.lit(0)).alias("real"),
        recent.alias("recent"),
        (recent * seasons[F.col("target")]).alias("season"),
        _block_mean(3).alias("quarter"),
        _block_mean(YEAR).alias("year"),
    )


CORRECTIONS = ("season", "quarter", "year")


def _weights(histories: DataFrame, target: int) -> list[float]:
    """How far to go from the recent level towards each of the others: least squares over the blocks before the target."""
    steps = [F.col(c) - F.col("recent") for c in CORRECTIONS]
    miss = F.col("real") - F.col("recent")
    products = [F.sum(a * b) for a in steps for b in [*steps, miss]]
    sums = histories.where(F.col("target").between(target + 1, target + LEARNED)).agg(*products).first()
    table = np.array([s or 0.0 for s in sums]).reshape(len(steps), len(steps) + 1)
    # A small ridge keeps the recent level where the others say nothing new.
    ridge = (0.01 * np.trace(table[:, :-1]) + 1e-9) * np.eye(len(steps))
    return np.linalg.solve(table[:, :-1] + ridge, table[:, -1]).tolist()


def station_demand_forecast(trips: DataFrame) -> DataFrame:
    """Expected departures by station and date: a backtest on the last 28 dates, and an outlook on the 28 after them.

    A station's level is its recent one, corrected by its quarter, its year and the
    season. All stations share the weights of these, learned from earlier blocks, and
    the week's pattern. A forecast sees only trips before its first date. A station
    without any such trip has no row. ``usual`` is the plain mean of the 28 dates
    before. Without departures there are no rows.
    """
    departures = written_table(daily_departures(trips), "daily-departures")
    last = departures.agg(F.max("date")).first()[0]
    if last is None:
        return trips.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    # One row per calendar date at most.
    days = [((last - r.date).days, r.trips) for r in departures.groupBy("date").agg(F.sum("trips").alias("trips")).collect()]
    city: dict[int, int] = {}
    for ago, n in days:
        city[ago // DAYS] = city.get(ago // DAYS, 0) + n
    histories = written_table(_histories(departures, last, city), "station-histories")
    kinds = []
    for kind, target in (("backtest", 0), ("outlook", -1)):
        week = np.full(7, float(WEEKDAY_PRIOR))
        for ago, n in days:
            if target < ago // DAYS <= target + YEAR:
                week[-ago % 7] += n
        first = last - dt.timedelta(days=DAYS * (target + 1) - 1)
        shape = F.array(*[F.lit(float(week[((first - last).days + i) % 7] / week.mean())) for i in range(7)])
        level = F.col("recent")
        for name, weight in zip(CORRECTIONS, _weights(histories, target), strict=True):
            level = level + weight * (F.col(name) - F.col("recent"))
        own = histories.where(F.col("target") == target)
        rows = own.select("station", "recent", level.alias("level"), F.explode(F.sequence(F.lit(0), F.lit(DAYS - 1))).alias("day"))
        kinds.append(rows.select(
            F.lit(kind).alias("kind"),
            F.date_add(F.lit(first), F.col("day")).alias("date"),
            "station",
            (F.col("recent") / DAYS).alias("usual"),
            F.greatest(F.col("level") / DAYS * shape[F.col("day") % 7], F.lit(0.0)).alias("forecast"),
        ))
    real = departures.where(F.col("date") > F.lit(last - dt.timedelta(days=DAYS)))
    known = F.when(F.col("kind") == "backtest", F.coalesce("trips", F.lit(0))).alias("trips")
    return kinds[0].unionByName(kinds[1]).join(real, ["station", "date"], "left").select("kind", "date", "station", known, "usual", "forecast")

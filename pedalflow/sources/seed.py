"""The station seed: the lookup dimension for old-layout trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions import station_key
from pedalflow.schemas import STATION_SEED_DDL

# A seed this small is broadcast to every task; a larger one is joined by
# shuffle. The real seed has a few hundred rows.
SEED_BROADCAST_MAX_ROWS = 200_000


class DuplicateStationKeyError(ValueError):
    """Two seed rows trim to the same station name, so a lookup would repeat trips."""


def read_station_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the seed CSV as shipped: quoted names, CRLF lines, padded numbers."""
    return spark.read.csv(path, header=True, schema=STATION_SEED_DDL, ignoreLeadingWhiteSpace=True)


def _keyed(stations: DataFrame) -> DataFrame:
    return stations.select(
        station_key("station").alias("station_key"),
        F.col("station").alias("station_raw"),
        "latitude",
        "longitude",
    )


def load_station_seed(stations: DataFrame) -> DataFrame:
    """Key the seed by trimmed name and refuse ambiguous keys.

    Returns ``station_key, station_raw, latitude, longitude``. Duplicate keys
    raise :class:`DuplicateStationKeyError`, which names them all.
    """
    counts = _keyed(stations).groupBy("station_key").count()
    names = [r["station_key"] for r in counts.where("count > 1").orderBy("station_key").collect()]
    if names:
        raise DuplicateStationKeyError(f"{len(names)} duplicate station keys in the seed: {', '.join(map(repr, names))}")
    return keyed_seed(stations)


def keyed_seed(stations: DataFrame) -> DataFrame:
    """The seed keyed by trimmed name, for joining to trips. A name that occurs twice repeats the trips it matches.

    One small job counts rows and keys. The row count is the proven size bound
    that decides whether the dimension is broadcast.
    """
    keyed = _keyed(stations)
    counts = keyed.groupBy("station_key").count()
    rows, most = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    if most <= 1:
        # The keys are proven unique, so ``first`` is exact. Grouping states the
        # uniqueness in the plan: Catalyst then drops a left join to the seed
        # from any job that reads no coordinate.
        keyed = keyed.groupBy("station_key").agg(*[F.first(c).alias(c) for c in ("station_raw", "latitude", "longitude")])
    return F.broadcast(keyed) if rows <= SEED_BROADCAST_MAX_ROWS else keyed

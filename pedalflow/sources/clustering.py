"""Rewrite a trip table so that a reader can skip most of its files by time and by place."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions import location_label

#: Every dimension is cut into 2^BITS parts with as many trips each.
BITS = 4
DIMENSIONS = ["started_at", "start_lat", "start_lng"]


def curve_position(trips: DataFrame, dimensions: list[str] = DIMENSIONS, bits: int = BITS) -> Column:
    """A row's place on a Z-order curve through the ranks of its ``dimensions``.

    Ranks come from approximate quantiles, so crowded times and places are cut finer.
    A null ranks lowest.
    """
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    edges = trips.agg(*[F.percentile_approx(d, shares, 10_000).alias(d) for d in dimensions])
    found = edges.first()
    ranks = []
    for d in dimensions:
        cuts = sorted(set(found[d] or []))
        ranks.append(reduce(lambda total, cut: total + F.coalesce((F.col(d) >= F.lit(cut)).cast("int"), F.lit(0)), cuts, F.lit(0)))
    bit = lambda rank, i: F.shiftright(rank, i).bitwiseAND(1)
    position = F.lit(0)
    for i in reversed(range(bits)):
        for rank in ranks:
            position = position * 2 + bit(rank, i)
    return position


def cluster_files(spark: SparkSession, source: str, destination: str, files: int = 64) -> DataFrame:
    """Write the rows of the trip table at ``source`` to ``files`` files at ``destination``, a new folder elsewhere.

    Rows near each other in time and place share a file. Values stay as they are,
    and the source is not touched.
    """
    if f"{destination.rstrip('/')}/".startswith(f"{source.rstrip('/')}/"):
        raise ValueError("the clustered copy must lie outside the source table")
    trips = spark.read.parquet(source)
    placed = trips.select("*", curve_position(trips).alias("_position"))
    order = ["_position", "started_at", F.xxhash64("ride_id")]
    placed.repartitionByRange(files, *order).drop("_position").write.parquet(destination)
    return spark.read.schema(trips.schema).parquet(destination)


def skipping_report(trips: DataFrame) -> DataFrame:
    """Per month and per square of a tenth of a degree: its trips, and the files and rows that a reader must read.

    A file is skipped if its smallest to largest values miss the month or square.
    """
    month = F.date_format("started_at", "yyyy-MM")
    lat, lng = (F.floor(c, F.lit(1)).cast("double") for c in ("start_lat", "start_lng"))
    ranges = [f(c).alias(f"{name}_{at}") for name, c in (("month", month), ("lat", lat), ("lng", lng)) for f, at in ((F.min, "from"), (F.max, "to"))]
    files = trips.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"), *ranges)
    months = trips.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("trips")).where("month is not null")
    squares = trips.select(lat.alias("lat"), lng.alias("lng")).where("lat is not null and lng is not null")
    squares = squares.groupBy("lat", "lng").agg(F.count(F.lit(1)).alias("trips"))
    read = [F.count(F.lit(1)).alias("files_read"), F.sum("rows").alias("rows_read")]
    by_month = months.join(F.broadcast(files), F.col("month").between(F.col("month_from"), F.col("month_to")))
    by_month = by_month.groupBy(F.lit("month").alias("by"), F.col("month").alias("value"), "trips").agg(*read)
    held = F.col("lat").between(F.col("lat_from"), F.col("lat_to")) & F.col("lng").between(F.col("lng_from"), F.col("lng_to"))
    by_square = squares.join(F.broadcast(files), held)
    return by_month.unionByName(by_square.groupBy(F.lit("square").alias("by"), location_label("lat", "lng").alias("value"), "trips").agg(*read))

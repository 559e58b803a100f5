"""Distinct routes over any period, from stored summaries of single days.

A day's summary is its number of trips and a HyperLogLog sketch of its routes.
Sketches merge without counting a route twice, so any period is answered from the
summaries of its days, and trips are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.functions import is_blank_name, station_key

#: Sketches of 2^14 registers have a standard error of 0.8 %.
SKETCH_LOG_SIZE = 14
SUMMARY_SCHEMA = "trips long, routes binary, date date"


def write_route_summaries(trips: DataFrame, path: str) -> None:
    """Write one summary per date of ``trips`` to the table at ``path``, replacing those dates and no other.

    ``trips`` must hold all trips of the dates that it touches. Trips without a
    date, or without a station at either end, are left out.
    """
    routes = trips.where(F.col("date").isNotNull() & ~is_blank_name("start_station") & ~is_blank_name("end_station"))
    route = F.xxhash64(station_key("start_station"), station_key("end_station"))
    days = routes.groupBy("date").agg(F.count(F.lit(1)).alias("trips"), F.hll_sketch_agg(route, SKETCH_LOG_SIZE).alias("routes"))
    days.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def read_route_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def routes_in_any_period(summaries: DataFrame) -> DataFrame:
    """Trips and distinct routes from each month with trips to each later one, both included.

    Days are merged into months, and months into periods by running totals from
    each first month. Rows are bounded by the calendar.
    """
    month = F.trunc("date", "month")
    months = summaries.groupBy(month.alias("last_month")).agg(F.sum("trips").alias("trips"), F.hll_union_agg("routes").alias("routes"))
    firsts = months.select(F.collect_set("last_month")).scalar()
    from_each = months.withColumn("first_month", F.explode(firsts)).where("first_month <= last_month")
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    return from_each.select(
        "first_month",
        "last_month",
        F.sum("trips").over(so_far).alias("trips"),
        F.hll_sketch_estimate(F.hll_union_agg("routes").over(so_far)).alias("routes"),
    )

"""One row per ride id: choosing the surviving copy and merging into a table.

Without a transactional table format, a merge writes a new version of the
target and records it in a small version log; readers take the latest
version. Data is written before the log entry, so an interrupted merge leaves
an unreferenced folder and the previous version intact.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.schemas import NEW_LAYOUT_FIELDS

_RIDE_COLUMNS = [*NEW_LAYOUT_FIELDS, "source_file"]


def latest_per_ride(rides: DataFrame) -> DataFrame:
    """Keep one row per ``ride_id``: greatest source_file (null last), then
    latest ended_at (null last), then smallest values column by column (null first).

    Each task first keeps its own best row per ride id, so an id repeated across a
    large share of the input collapses before the shuffle. The rows are shuffled once.
    """
    columns = [c for c in _RIDE_COLUMNS if c in rides.columns]
    order = [*(F.col(c).desc_nulls_last() for c in ("source_file", "ended_at")), *(F.col(c).asc_nulls_first() for c in columns)]
    ranked = rides.select(*columns, F.row_number().over(Window.partitionBy("ride_id").orderBy(*order)).alias("_place"))
    return ranked.where("_place = 1").select(*columns)


class VersionedTable:
    """A Parquet table kept as numbered versions plus an append-only version log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_versions"

    def latest_version(self) -> int:
        try:
            row = self.spark.read.parquet(self.log).agg(F.max("version")).first()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0  # no version committed yet
        return int(row[0] or 0)

    def read(self, schema: str | None = None) -> DataFrame | None:
        v = self.latest_version()
        if v == 0:
            return None
        return self.spark.read.parquet(self._path(v))

    def _path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def commit(self, df: DataFrame) -> int:
        version = self.latest_version() + 1
        df.write.mode("errorifexists").parquet(self._path(version))
        self.spark.createDataFrame([(version, self._path(version))], "version int, path string").coalesce(
            1
        ).write.mode("append").parquet(self.log)
        return version


def merge_rides(target: VersionedTable, updates: DataFrame) -> int:
    """Upsert ``updates`` into ``target`` by ride id and commit a new version.

    A known ride id is replaced by the update's surviving row, a new one is
    inserted, and ids absent from the update are kept. Merging the same input
    twice leaves the rows unchanged.
    """
    winners = latest_per_ride(updates)
    current = target.read()
    if current is None:
        merged = winners
    else:
        kept = current.join(winners.select("ride_id"), "ride_id", "left_anti")
        merged = kept.unionByName(winners)
    return target.commit(merged.select(*[c for c in _RIDE_COLUMNS if c in updates.columns]))


DEDUP_NEW_TRIPS_SQL = f"""SELECT {', '.join(_RIDE_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY source_file DESC NULLS LAST,
    ended_at DESC NULLS LAST, {', '.join(c + ' ASC NULLS FIRST' for c in _RIDE_COLUMNS)}) AS rn
  FROM trips_new) WHERE rn = 1"""

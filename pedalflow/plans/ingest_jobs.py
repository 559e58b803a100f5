"""Jobs over the landing area: routing, archive scans, landing and the monthly refresh.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds the
``landing_files`` listing (path, modification time, length, bytes) and the
``stations`` seed. The same functions accept a listing read straight from a
landing folder with :func:`pedalflow.sources.landing.read_landing_area`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.config import new_run_folder, read_table
from pedalflow.operators import checks, metrics, trips
from pedalflow.schemas import NEW_LAYOUT_FIELDS, OLD_LAYOUT_FIELDS, UNIFIED_TRIP_NAMES
from pedalflow.sources import archives, clustering, conversion, daily_figures, lake
from pedalflow.sources.landing import archive_routing, route_files
from pedalflow.sources.seed import keyed_seed
from pedalflow.sources.tables import publish_view, rebuild_partitioned_table


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


def _decoded(spark: SparkSession, tables_dir: str, with_records: bool) -> DataFrame:
    return archives.decode_landed_files(route_files(_landing(spark, tables_dir)), with_records)


def run_archive_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route every landed file by its name; content is never read."""
    return archive_routing(_landing(spark, tables_dir))


def run_zip_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List trip members of every landed archive with record counts; flag unreadable ones."""
    return archives.zip_scan(_decoded(spark, tables_dir, with_records=False))


def run_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed record of every landed trip CSV, keyed by normalised header.

    Records whose field count differs from their header's go to a quarantine table,
    and another lists the files with places that are not UTF-8.
    """
    root = new_run_folder(spark, "csv_scan")
    decoded = archives.write_decoded(_decoded(spark, tables_dir, with_records=True), f"{root}/decoded")
    archives.malformed_records(decoded).write.parquet(f"{root}/quarantine/malformed_records")
    archives.replaced_bytes(decoded).write.parquet(f"{root}/quarantine/replaced_bytes")
    return archives.csv_records(decoded)


EXPECTED_HEADERS = {"old": OLD_LAYOUT_FIELDS, "new": NEW_LAYOUT_FIELDS}


def landed_header_check(sources: DataFrame, routed: DataFrame) -> DataFrame:
    """Per CSV source: expected columns of its layout that are missing, extra ones, and order."""
    expected = (
        F.when(F.col("layout") == "old", F.array(*[F.lit(c) for c in OLD_LAYOUT_FIELDS]))
        .when(F.col("layout") == "new", F.array(*[F.lit(c) for c in NEW_LAYOUT_FIELDS]))
    )
    names = F.coalesce(F.col("names"), F.array().cast("array<string>"))
    with_layout = sources.join(routed.select("path", "layout"), "path").withColumn("_expected", expected)
    known = F.filter(names, lambda n: F.array_contains(F.col("_expected"), n))
    return with_layout.select(
        "path",
        "member",
        "layout",
        F.array_sort(F.array_distinct(F.array_except("_expected", names))).alias("missing"),
        F.array_sort(F.array_distinct(F.array_except(names, "_expected"))).alias("extra"),
        F.coalesce(known == F.col("_expected"), F.lit(False)).alias("in_order"),
    )


def run_landed_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = _landing(spark, tables_dir)
    sources = archives.csv_sources(archives.decode_landed_files(route_files(files), with_records=False))
    return landed_header_check(sources, archive_routing(files))


def _land(spark: SparkSession, tables_dir: str, layout: str) -> DataFrame:
    root = f"{new_run_folder(spark, f'land_{layout}')}/lake"
    lake.land_files(spark, _landing(spark, tables_dir), root, (layout,))
    return lake.read_lake(spark, root, layout)


def run_land_old_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every old-layout month in a fresh lake and return the lake's rows."""
    return _land(spark, tables_dir, "old")


def run_land_new_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every new-layout month in a fresh lake and return the lake's rows."""
    return _land(spark, tables_dir, "new")


def run_backfill_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the months of 2019 to 2021 in a fresh lake and report what each month brought."""
    return lake.backfill_months(spark, _landing(spark, tables_dir), f"{new_run_folder(spark, 'backfill')}/lake")


def run_resend_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each resent export adds and removes, before it replaces the copy in the lake."""
    return lake.resend_changes(_landing(spark, tables_dir))


def run_daily_figure_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take every landed file in the order of delivery, and list the dates whose figures each one changes."""
    root = f"{new_run_folder(spark, 'daily_figures')}/figures"
    daily_figures.take_files(spark, _landing(spark, tables_dir), root)
    return daily_figures.daily_figure_revisions(spark, root)


def run_csv_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert every landed plain CSV to Parquet, typed from that file alone."""
    files = route_files(_landing(spark, tables_dir)).where(F.col("kind") == "csv")
    root = new_run_folder(spark, "csv_to_parquet")
    decoded = conversion.with_sources(archives.decode_landed_files(files))
    decoded = archives.write_decoded(decoded, f"{root}/decoded", "source")
    return conversion.convert_csv_files(decoded, f"{root}/converted")


def refresh_from_landing(spark: SparkSession, files: DataFrame, stations: DataFrame, root: str) -> DataFrame:
    """The monthly refresh, end to end, below ``root``.

    Lands both layouts in the lake by month, rebuilds both staged tables
    partitioned by date, writes the unified trips, writes the sorted hourly
    share table, and writes the rows of both data tests. Returns the hourly
    share table sorted by date and hour.
    """
    lake_root = f"{root}/lake"
    lake.land_files(spark, files, lake_root)
    old, new = (lake.read_lake(spark, lake_root, layout) for layout in ("old", "new"))
    staged_old = rebuild_partitioned_table(trips.stage_old(old), f"{root}/staged_old", "date", "start_date")
    staged_new = rebuild_partitioned_table(trips.stage_new(new), f"{root}/staged_new", "date", "started_at")
    publish_view(staged_old, "staged_old")
    publish_view(staged_new, "staged_new")
    seed = keyed_seed(stations)
    cleaned_old = trips.clean_old(staged_old, seed)
    cleaned_new = trips.clean_new(staged_new)
    unified = trips.valid_trips(cleaned_old).unionByName(trips.valid_trips(cleaned_new)).select(*UNIFIED_TRIP_NAMES)
    table = rebuild_partitioned_table(unified, f"{root}/unified_trips", ["year", "month"], "start_time")
    unified_table = publish_view(table, "unified_trips")
    checks.check_duration(cleaned_old.unionByName(cleaned_new)).write.mode("overwrite").parquet(
        f"{root}/checks/duration"
    )
    checks.check_year(unified_table).write.mode("overwrite").parquet(f"{root}/checks/year")
    share_path = f"{root}/daily_hourly_share"
    shares = metrics.daily_hourly_share(unified_table)
    shares.write.mode("overwrite").parquet(share_path)
    return publish_view(spark.read.schema(shares.schema).parquet(share_path), "daily_hourly_share").orderBy("date", "start_hour")


def run_landing_to_hourly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_from_landing(
        spark,
        _landing(spark, tables_dir),
        read_table(spark, tables_dir, "stations"),
        new_run_folder(spark, "refresh"),
    )


def compact_table(spark: SparkSession, source: str, destination: str, rows_per_file: int = 4_000_000) -> DataFrame:
    """Rewrite the Parquet table at ``source`` into fewer, larger files at ``destination``.

    Rows are copied unchanged; the copy goes to a new location, so the source
    stays complete and readable until the copy is finished. The file count
    comes from the row count (read from Parquet footers, no data scan).
    """
    if destination.rstrip("/") == source.rstrip("/") or destination.startswith(source.rstrip("/") + "/"):
        raise ValueError("compaction must write outside the source table")
    df = spark.read.parquet(source)
    files = max(1, -(-df.count() // rows_per_file))
    df.repartition(files).write.mode("errorifexists").parquet(destination)
    return spark.read.parquet(destination).select(*df.columns)


# Compaction changes files, never rows: the result is the input table itself.
COMPACT_LAKE_FILES_SQL = "SELECT * FROM trips_old"


def run_compact_lake_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compact_table(
        spark,
        f"{tables_dir.rstrip('/')}/trips_old.parquet",
        f"{new_run_folder(spark, 'compact')}/trips_old",
    )


def run_cluster_lake_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster the new-layout lake by time and place, and report how well its files can be skipped."""
    source = f"{tables_dir.rstrip('/')}/trips_new.parquet"
    return clustering.skipping_report(clustering.cluster_files(spark, source, f"{new_run_folder(spark, 'cluster')}/trips_new"))

"""Incremental landing: each delivered file is taken once, however often the job runs.

The landing listing (``path, modification_time, length, content``) is read as
a stream, either straight from a landing folder (Spark's ``binaryFile``
source, oldest files first) or from a table of such rows. The checkpoint
remembers which files were read, so a run with nothing new lands nothing and
a stopped run resumes where it stopped.

Each micro-batch lands its files with :func:`pedalflow.sources.lake.land_files`,
which takes a file only if it is newer than the one that the lake holds for its
stem. So the lake does not depend on how files fall into batches or in which
order they arrive, and backfills may land in the same lake. A batch that is
replayed after a failure repeats its landing under the same name.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.sources import lake
from pedalflow.streaming.tables import run_to_end


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a landing folder, oldest first, as landing-listing rows."""
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir).select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length",
        "content",
    )


def incremental_ingest(
    spark: SparkSession,
    landing: DataFrame,
    lake_root: str,
    checkpoint: str,
    layouts: tuple[str, ...] = ("old", "new"),
) -> DataFrame:
    """Land every file of the ``landing`` stream not seen before; return the manifest.

    ``lake_root`` receives one Parquet root per layout, partitioned by
    ``source_month`` and ``stem``, its quarantine tables and the manifest log
    (``_manifest``). Running again with the same ``checkpoint`` takes only
    files that arrived since.
    """
    stream = hashlib.sha1(checkpoint.encode()).hexdigest()[:10]  # several streams may feed one lake

    def land(batch: DataFrame, batch_id: int) -> None:
        lake.land_files(batch.sparkSession, batch, lake_root, layouts, landing=f"{stream}-{batch_id}")

    run_to_end(landing, checkpoint, land)
    return lake.read_manifest(spark, lake_root)

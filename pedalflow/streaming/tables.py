"""Stream sources over Parquet tables, and the exactly-once sinks the jobs share.

A running aggregate is kept by Spark's state store; each micro-batch emits
only the keys it changed (output mode ``update``). Those rows are written to
an *update log*: a Parquet table partitioned by ``batch_id``, where a replayed
batch overwrites its own partition. The current table is the newest row per
key in the log. Each run leaves a snapshot of it beside the log, so the next
one reads that and only the batches since. Nothing is dropped as late, so no watermark is set; state is
bounded by the number of keys (hours, or station-days), not by the number of
trips.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType


def stream_path(path: str) -> str:
    """A path that a file stream source accepts for a table file or a table folder.

    The file source treats its path as a glob and refuses a single file as
    the base of that glob; a one-character class on the last character
    matches the same file or folder and turns the path into a glob.
    """
    path = path.rstrip("/")
    last = path[-1]
    return f"{path[:-1]}[{last}]" if last.isalnum() else path


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet table at ``path`` as a stream of its files.

    The schema is taken from the table once (footers only); files added
    later must share it. ``max_files_per_trigger`` bounds each micro-batch.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def write_update_log(updates: DataFrame, log_path: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows as partition ``batch_id`` of the log.

    The partition is replaced, never appended to, so a batch replayed after a
    failure leaves the log as if it had run once.
    """
    (
        updates.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(log_path)
    )


def _read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table partitioned by ``batch_id`` at ``path``; no rows if nothing was written there yet."""
    schema = StructType([*schema, StructField("batch_id", LongType())])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_latest(spark: SparkSession, log_path: str, keys: list[str], schema: StructType) -> DataFrame:
    """The current table: per key, the row of the latest batch that changed it.

    ``schema`` is that of the logged rows. The table is written as the snapshot of
    the log's last batch and read back from there.
    """
    path, columns = f"{log_path}_snapshots", schema.names
    log, before = _read_batches(spark, log_path, schema), _read_batches(spark, path, schema)
    last, through = (t.agg(F.max("batch_id")).first()[0] for t in (log, before))
    if last is not None and last != through:
        if through is not None:
            log = log.where(F.col("batch_id") > through).unionByName(before.where(F.col("batch_id") == through))
        values = [c for c in columns if c not in keys]
        latest = F.max_by(F.struct(*values), "batch_id").alias("_row")
        now = log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
        now.write.mode("overwrite").parquet(f"{path}/batch_id={last}")
        return spark.read.schema(now.schema).parquet(f"{path}/batch_id={last}").select(*columns)
    return (log if through is None else before.where(F.col("batch_id") == through)).select(*columns)


def run_to_end(
    stream: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None] | None = None,
    *,
    output_mode: str = "append",
    path: str | None = None,
) -> StreamingQuery:
    """Process everything available now, then stop; a later call resumes from ``checkpoint``.

    With ``sink`` every micro-batch goes to that function (``foreachBatch``);
    otherwise rows are appended to the Parquet folder ``path`` by the file
    sink, whose commit log makes each batch land exactly once.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format("parquet").option("path", path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def hour_window(ts: Column | str) -> Column:
    """The one-hour window, aligned to whole wall-clock hours, holding ``ts``."""
    return F.window(ts, "1 hour")

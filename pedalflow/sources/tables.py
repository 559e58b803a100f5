"""Named tables over lake folders, and full rebuilds of partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_table(spark: SparkSession, name: str, path: str, schema: str | None = None) -> DataFrame:
    """Expose every Parquet file under ``path`` as the view ``name``.

    A schema that leaves out drifting columns (such as station ids) lets files
    whose types disagree on those columns still be read together.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(path)
    df.createOrReplaceTempView(name)
    return df


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make a model queryable by name from SQL."""
    df.createOrReplaceTempView(name)
    return df


def rebuild_partitioned_table(
    df: DataFrame, path: str, partition_by: str | list[str] = "date", sort_within: str | None = None
) -> DataFrame:
    """Replace the table at ``path`` in full, partitioned by ``partition_by``, and return it.

    It is read back with the columns and types of ``df``. So an empty table can be
    read too, and a partition column keeps its type.

    Rows are range-partitioned on the partition columns (and an optional
    further key) before the write: each task then covers a contiguous run of
    partitions and writes few files, and a partition holding many trips is
    split between tasks instead of landing in one.
    """
    parts = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    keys = parts + ([sort_within] if sort_within else [])
    (
        df.repartitionByRange(*keys)
        .write.mode("overwrite")
        .partitionBy(*parts)
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pedalflow.config import new_run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written to a new shared folder and read from there: its lineage ends here, and lost executors cost nothing."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Where jobs put the tables they write, and how they read named inputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Jobs write their tables, stream checkpoints and lineage cuts below it, so
    every executor and any restarted driver sees the same files. It comes from
    ``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``.

    A session in local mode that names no folder gets a fresh one of its own,
    since its single process is the only one that reads it. A cluster session
    must name a shared folder: a machine-local one would be lost with its
    executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "pedalflow needs a shared folder for its tables: set spark.checkpoint.dir"
            )
        root = tempfile.mkdtemp(prefix="pedalflow-work-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/pedalflow/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh shared folder for tables that one run of ``job`` needs only while it works. It is removed afterwards."""
    path = new_run_folder(spark, job)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def written_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and read back from a new shared folder: later steps start there, also after a lost executor."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

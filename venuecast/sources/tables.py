"""Table access: reading inputs, writing stage outputs, shared scratch space.

Inputs are Parquet, one file or folder per table. Reading goes through
``spark.read.parquet`` so that column pruning and filter pushdown reach the
scan; callers select the columns they need and Catalyst does the rest.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def has_path(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether an optional input table is present, on any file system."""
    return has_path(spark, table_path(data_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table written as part files)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``, else from a checkpoint folder the
    application already set on its SparkContext. Only a local-mode session
    with neither gets a fresh private folder (set as the SparkContext's
    checkpoint folder, so the whole session agrees on it); on a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    if conf:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf)
        return conf
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} must name a shared folder when running on a cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="venuecast-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the shared folder for one run's table."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, path: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (a folder under the shared
    folder) and return a DataFrame reading it back.

    Parquet is read some thousand rows of a file at a time. Where single rows
    take megabytes, ``file_rows`` limits the rows of a file, and so the memory
    of its readers (0: no limit).

    Cuts lineage with one computation of ``df`` (an eager RDD checkpoint
    computes it twice unless it is cached first). The read-back keeps
    Parquet's column pruning and filter pushdown.
    """
    df.write.mode("overwrite").option("maxRecordsPerFile", file_rows).parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` at ``path``, which must not exist yet, and return the stored
    table."""
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)

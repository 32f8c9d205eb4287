"""Parquet tables: where work tables live and how they are written.

Work tables (history, current state, quarantine, stream state) go under the
shared folder the cluster names in ``spark.checkpoint.dir``, never a
machine-local temporary folder, so they survive the loss of any executor.

Tables that are replaced whole are kept as versions: each write makes a new
folder, and readers take the last complete one.

Tables are compressed with Zstandard: the current table of employees takes
about a third less room than with Spark's default.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the context if only configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's work tables, inside the checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/talentlake-{label}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with its declared schema; one never written, or written without rows, is empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def compressed(df: DataFrame, mode: str = "error") -> DataFrameWriter:
    """The writer of every table, work tables included."""
    return df.write.mode(mode).option("compression", "zstd")


def written(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write ``df`` to the folder ``path``, by default a new one, and read it back."""
    compressed(df, mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Let the jobs run inside read tables in tasks of at most 16 MB, not Spark's default of 128 MB.

    For jobs that sort or group nearly all rows before their first shuffle: each
    task then does so in memory instead of spilling to disk, however large the
    tables are.  A size that the session was given holds.
    """
    name, default = "spark.sql.files.maxPartitionBytes", "134217728b"
    if spark.conf.get(name) != default:
        yield
        return
    spark.conf.set(name, "16m")
    try:
        yield
    finally:
        spark.conf.unset(name)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder and all in it.  Callers pass only folders that they made themselves in the same run."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once into a new work table and read it back.

    Later steps read the table instead of repeating the plan, survive the loss
    of any executor, and Spark knows the table's size when it plans a join.
    """
    return written(df, new_work_dir(df.sparkSession, label))


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows; partitions are only ever added to, never rewritten."""
    writer = compressed(df, "append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _versions(spark: SparkSession, folder: str, complete: bool = True) -> list[int]:
    """Version numbers under ``folder`` (folders named ``v=N``), by default only committed ones."""
    if not path_exists(spark, folder):
        return []
    hpath, fs = _hadoop_path(spark, folder)
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and (not complete or path_exists(spark, f"{folder}/{name}/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version (older than ``before`` when given), or None."""
    versions = [v for v in _versions(spark, folder) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{folder}/v={versions[-1]}")


def next_version(spark: SparkSession, folder: str) -> str:
    """The folder for the next version of the table in ``folder``; numbers of failed writes are not used again."""
    return f"{folder}/v={(_versions(spark, folder, complete=False) or [0])[-1] + 1}"


def write_version(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the next version of the table in ``folder`` and read it back.

    ``df`` may read the version before.  That one stays as it is, so a write
    that fails leaves the table unchanged for every reader.  Older versions are
    left for the folder's owner to clear.
    """
    return written(df, next_version(df.sparkSession, folder))

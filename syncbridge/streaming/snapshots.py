"""Epoch-numbered table snapshots: the state that streaming micro-batches carry forward."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_epochs(spark: SparkSession, root: str) -> list[int]:
    """Epochs under ``root`` whose snapshot write completed (a ``_SUCCESS`` marker)."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    jvm = spark.sparkContext._jvm
    epochs = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if name.isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            epochs.append(int(name))
    return sorted(epochs)


def snapshot_path(root: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/{epoch}"


def previous_snapshot(spark: SparkSession, root: str, epoch: int, initial: DataFrame) -> DataFrame:
    """The table as micro-batch ``epoch`` must see it: the latest snapshot before it."""
    earlier = [e for e in committed_epochs(spark, root) if e < epoch]
    if not earlier:
        return initial
    return spark.read.parquet(snapshot_path(root, earlier[-1]))


def latest_snapshot(spark: SparkSession, root: str, initial: DataFrame) -> DataFrame:
    epochs = committed_epochs(spark, root)
    return spark.read.parquet(snapshot_path(root, epochs[-1])) if epochs else initial


def write_epoch(df: DataFrame, root: str, epoch: int) -> None:
    """Write snapshot ``epoch``; a replayed micro-batch overwrites its own output."""
    df.write.mode("overwrite").parquet(snapshot_path(root, epoch))

"""Table access at the edges of every job.

Tables are Parquet datasets named ``<folder>/<table>.parquet``. Snapshots are immutable:
an update writes the next snapshot to a new directory instead of changing
files in place, so readers of the previous snapshot are never disturbed and a
retried write is harmless.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, TimestampType

from syncbridge.operators.ordering import rank
from syncbridge.session import checkpoint_root, prepare
from syncbridge.spec import LINEITEMS_TABLE, BufferSpec


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(spark: SparkSession, folder: str, name: str) -> str:
    """A path the file stream source accepts for a table.

    The stream source watches directories; a table stored as one Parquet file
    is addressed by a glob that matches exactly that file.
    """
    path = table_path(folder, name)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return path
    return path[:-1] + "[" + path[-1] + "]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of an environment folder, in a session made ready for the jobs."""
    return prepare(spark).read.parquet(table_path(folder, name))


def read_buffer(spark: SparkSession, folder: str, spec: BufferSpec) -> DataFrame:
    return read_table(spark, folder, spec.table)


def read_lineitems(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINEITEMS_TABLE)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table snapshot to ``path`` (a new directory per snapshot)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def value_json(value: Column, kind: DataType) -> Column:
    """A value as JSON text without blanks: members in column order, NULL as ``null``, times as UTC
    with an offset, decimals without trailing zeros."""
    if isinstance(kind, StructType):
        parts = [F.concat(F.lit(("," if i else "") + json.dumps(f.name) + ":"), value_json(value[f.name], f.dataType))
                 for i, f in enumerate(kind.fields)]
        text = F.when(value.isNotNull(), F.concat(F.lit("{"), *parts, F.lit("}")))
    elif isinstance(kind, ArrayType):
        items = F.transform(value, lambda item: value_json(item, kind.elementType))
        text = F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))
    else:
        if isinstance(kind, TimestampType):
            value = F.concat(F.translate(value.cast("string"), " ", "T"), F.lit("+00:00"))
        text = F.to_json(value.cast("variant"))
    return F.coalesce(text, F.lit("null"))


def row_json(rows: DataFrame, columns: list[str]) -> Column:
    """The named columns of each row as one JSON object (see :func:`value_json`)."""
    return value_json(F.struct(*columns), rows.select(*columns).schema)


def json_array(batch: DataFrame, order_col: str = "pos") -> DataFrame:
    """A batch as one row holding one JSON array, in ``order_col`` order; ``[]`` if empty.

    One value has to fit into memory. :func:`write_json_batch` delivers batches of any
    size, as it streams them.
    """
    payload = [c for c in batch.columns if c != order_col]
    objects = batch.select(F.col(order_col).alias("_pos"), row_json(batch, payload).alias("_obj"))
    ordered = F.array_sort(F.collect_list(F.struct("_pos", "_obj")))
    return objects.agg(F.concat(F.lit("["), F.array_join(F.transform(ordered, lambda s: s["_obj"]), ","),
                                F.lit("]")).alias("json"))


def lines_in_order(lines: DataFrame) -> DataFrame:
    """The ``value`` of each row in one partition, by ``_pos``, which must be 1..n.

    Many tasks sort the rows. The one that reads the result passes them on one by one and holds none of them.
    """
    checkpoint_root(lines.sparkSession)
    placed = lines.repartitionByRange("_pos").sortWithinPartitions("_pos").checkpoint(eager=True)
    # The ranges are read one after another; a line out of its place ends the job.
    in_place = F.col("_pos") == F.monotonically_increasing_id() + 1
    return placed.coalesce(1).select(
        F.when(in_place, F.col("value")).otherwise(F.raise_error(F.lit("a line is out of place"))).alias("value"))


def write_json_batch(batch: DataFrame, path: str, order_col: str = "pos") -> None:
    """Deliver a claimed batch as one JSON array file, rows in ``order_col`` order.

    ``order_col`` must hold the dense positions 1..n. Each row becomes one JSON
    object (see :func:`row_json`); an empty batch yields ``[]``. The array is never held
    in memory as a whole (see :func:`lines_in_order`).
    """
    payload = [c for c in batch.columns if c != order_col]
    n = batch.count()
    if n == 0:
        batch.sparkSession.createDataFrame([("[]",)], "value string") \
            .coalesce(1).write.mode("errorifexists").text(path)
        return
    pos = F.col(order_col)
    lines = batch.select(
        pos.alias("_pos"),
        F.concat(F.when(pos == 1, F.lit("[")).otherwise(F.lit("")),
                 row_json(batch, payload),
                 F.when(pos == n, F.lit("]")).otherwise(F.lit(","))).alias("value"))
    lines_in_order(lines).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a delivered file (see :func:`write_json_batch`) with their place ``pos``, from 1."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"))
    return rank(lines, [F.col("_block"), F.col("_row")]).select("pos", "line")

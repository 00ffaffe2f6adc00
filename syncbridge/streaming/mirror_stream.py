"""Keep a CRM mirror current from the change feed read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from syncbridge.operators import mirror as mirror_ops
from syncbridge.sources.keyed import KeyedTable
from syncbridge.streaming import snapshots


def _table(spark: SparkSession, state_root: str, initial_mirror: DataFrame) -> KeyedTable:
    return KeyedTable(spark, f"{state_root}/mirror", mirror_ops.KEY, initial_mirror.select(*mirror_ops.MIRROR_COLUMNS).schema)


def start_mirror_stream(spark: SparkSession, feed_path: str, schema, initial_mirror: DataFrame,
                        state_root: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Apply each micro-batch of feed requests (in ``batch_seq`` order) to the mirror.

    ``state_root/mirror`` holds the mirror as a keyed table: a micro-batch reads the buckets
    of the records it names and writes these records only. ``state_root/quarantine/<epoch>``
    holds the refused requests with their reason, ``state_root/checkpoint`` the stream's progress.
    """
    table = _table(spark, state_root, initial_mirror)

    def apply(batch: DataFrame, epoch: int) -> None:
        table.create(initial_mirror)
        table.merge(epoch)
        replay = mirror_ops.FeedReplay(lambda named: table.named(named, epoch), batch, include_deletes=True)
        table.replace(replay.final(), epoch)
        snapshots.write_epoch(replay.refused, f"{state_root}/quarantine", epoch)

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(feed_path).writeStream.foreachBatch(apply) \
        .option("checkpointLocation", f"{state_root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_mirror(spark: SparkSession, state_root: str, initial_mirror: DataFrame) -> DataFrame:
    """The mirror after the last complete micro-batch."""
    table = _table(spark, state_root, initial_mirror)
    return table.read() if table.exists() else initial_mirror

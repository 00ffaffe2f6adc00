"""Keep the buffer tables current from the failure-report and load-request feeds.

The status a row ends in depends only on how many reports named it. So the failure
stream keeps these numbers in a keyed table: a micro-batch adds to the rows it
names, and the buffer tables are joined with them on reading. A load request replaces whole
rows by natural key. There, micro-batch ``N`` reads each table's snapshot from
micro-batch ``N-1`` and writes snapshot ``N``. Either way a replayed micro-batch writes its own
output again from the same input, so a report is never applied twice (a second
application would turn ``retry`` into ``failed``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType

from syncbridge.operators import failures as failure_ops
from syncbridge.operators import loads as load_ops
from syncbridge.sources.keyed import KeyedTable
from syncbridge.spec import BUFFERS, BY_ENTITY, BufferSpec
from syncbridge.streaming import snapshots


def _start(spark: SparkSession, feed_path: str, schema, state_root: str, apply: Callable,
           available_now: bool, max_files_per_trigger: int | None) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(feed_path).writeStream.foreachBatch(apply) \
        .option("checkpointLocation", f"{state_root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


COUNT_KEY = ["entity", "heroku_id"]
COUNTS = StructType().add("entity", StringType()).add("heroku_id", LongType()).add("n_reports", LongType())


def _report_counts(spark: SparkSession, state_root: str) -> KeyedTable:
    return KeyedTable(spark, f"{state_root}/report_counts", COUNT_KEY, COUNTS)


def table_root(state_root: str, spec: BufferSpec) -> str:
    return f"{state_root}/{spec.table}"


def start_failure_stream(spark: SparkSession, feed_path: str, schema, initial: dict[str, DataFrame],
                         state_root: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count the failure reports that name each buffer row, read as a stream.

    ``initial`` maps each buffer entity to its table, which is only read by
    :func:`escalated_tables`. ``state_root/quarantine/<epoch>`` holds the refused reports with their reason.
    """
    counts = _report_counts(spark, state_root)

    def apply(batch: DataFrame, epoch: int) -> None:
        counts.create(spark.createDataFrame([], COUNTS))
        counts.merge(epoch)
        new = failure_ops.reports_per_row(failure_ops.report_ids(batch)).select(*COUNT_KEY, "n_reports").checkpoint()
        known = counts.named(new, epoch)
        total = new.unionByName(known).groupBy(*COUNT_KEY).agg(F.sum("n_reports").alias("n_reports"))
        counts.replace(total, epoch)
        refused = failure_ops.validate(batch).where(~F.col("accepted")).drop("_elements", "accepted")
        snapshots.write_epoch(refused, f"{state_root}/quarantine", epoch)

    return _start(spark, feed_path, schema, state_root, apply, available_now, max_files_per_trigger)


def escalated_tables(spark: SparkSession, state_root: str, initial: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The buffer tables with the statuses that the reports so far lead to."""
    counts = _report_counts(spark, state_root)
    if not counts.exists():
        return initial
    reported = counts.read()
    return {spec.entity: failure_ops.escalate_by_count(initial[spec.entity], reported.where(F.col("entity") == spec.entity))
            for spec in BUFFERS}


def start_load_stream(spark: SparkSession, feed_path: str, schema, initial: dict[str, DataFrame],
                      state_root: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert the buffer tables from load requests read as a stream."""
    def apply(batch: DataFrame, epoch: int) -> None:
        refused = []
        for spec in BUFFERS:
            root = table_root(state_root, spec)
            before = snapshots.previous_snapshot(spark, root, epoch, initial[spec.entity])
            checked = load_ops.validate(batch.where(F.col("entity") == spec.entity), spec, before.schema)
            loads = load_ops.parse_rows(checked, before.schema)
            after = load_ops.upsert(before, loads, spec).drop("_load_seq")
            snapshots.write_epoch(after, root, epoch)
            refused.append(checked.where(~F.col("accepted")).select("batch_seq", "entity", "body", "reason"))
        unknown = batch.where(~F.coalesce(F.col("entity").isin(*BY_ENTITY), F.lit(False))) \
            .select("batch_seq", "entity", "body", F.lit("unknown_entity").alias("reason"))
        out = refused[0]
        for frame in refused[1:] + [unknown]:
            out = out.unionByName(frame)
        snapshots.write_epoch(out, f"{state_root}/quarantine", epoch)

    return _start(spark, feed_path, schema, state_root, apply, available_now, max_files_per_trigger)


def current_tables(spark: SparkSession, state_root: str, initial: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The buffer tables after the last complete micro-batch of load requests."""
    return {spec.entity: snapshots.latest_snapshot(spark, table_root(state_root, spec), initial[spec.entity])
            for spec in BUFFERS}

"""Streaming jobs run to completion over the request tables of a folder.

Each call keeps its state and checkpoint in a fresh folder below the
session's shared checkpoint directory and returns the resulting table.
Calling the ``start_*`` functions in :mod:`syncbridge.streaming` with the same
``state_root`` resumes a stopped stream instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from syncbridge.plans.common import union_all
from syncbridge.session import checkpoint_root
from syncbridge.sources.tables import read_table, stream_path
from syncbridge.spec import (BUFFERS, FAILURE_BATCHES_TABLE, LOAD_BATCHES_TABLE, MIRROR_BATCHES_TABLE,
                             MIRROR_RECORDS_TABLE)
from syncbridge.streaming import buffer_streams, feed_monitor
from syncbridge.streaming import mirror_stream as mirror_streaming


def fresh_state_root(spark: SparkSession, job: str) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/syncbridge-{job}/{uuid.uuid4().hex}"


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def mirror_stream(spark: SparkSession, folder: str, state_root: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The mirror kept current from the feed read as a stream."""
    root = state_root or fresh_state_root(spark, "mirror-stream")
    feed_schema = read_table(spark, folder, MIRROR_BATCHES_TABLE).schema
    initial = read_table(spark, folder, MIRROR_RECORDS_TABLE)
    _await(mirror_streaming.start_mirror_stream(
        spark, stream_path(spark, folder, MIRROR_BATCHES_TABLE), feed_schema, initial, root,
        max_files_per_trigger=max_files_per_trigger))
    return mirror_streaming.current_mirror(spark, root, initial)


def feed_hourly_volume(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """Hourly feed volume maintained by a streaming aggregation."""
    root = state_root or fresh_state_root(spark, "feed-hourly-volume")
    feed_schema = read_table(spark, folder, MIRROR_BATCHES_TABLE).schema
    _await(feed_monitor.start_hourly_volume(spark, stream_path(spark, folder, MIRROR_BATCHES_TABLE), feed_schema,
                                            f"{root}/output", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/output")


def _buffers(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {spec.entity: read_table(spark, folder, spec.table) for spec in BUFFERS}


def failure_report_stream(spark: SparkSession, folder: str, state_root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Buffer statuses kept escalated from the failure-report feed read as a stream."""
    root = state_root or fresh_state_root(spark, "failure-stream")
    initial = _buffers(spark, folder)
    schema = read_table(spark, folder, FAILURE_BATCHES_TABLE).schema
    _await(buffer_streams.start_failure_stream(spark, stream_path(spark, folder, FAILURE_BATCHES_TABLE), schema,
                                               initial, root, max_files_per_trigger=max_files_per_trigger))
    tables = buffer_streams.escalated_tables(spark, root, initial)
    return union_all([tables[s.entity].select(F.lit(s.entity).alias("entity"), "heroku_id", "sync_status")
                      for s in BUFFERS])


def buffer_load_stream(spark: SparkSession, folder: str, state_root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The three buffer tables kept loaded from the load-request feed read as a stream."""
    root = state_root or fresh_state_root(spark, "load-stream")
    initial = _buffers(spark, folder)
    schema = read_table(spark, folder, LOAD_BATCHES_TABLE).schema
    _await(buffer_streams.start_load_stream(spark, stream_path(spark, folder, LOAD_BATCHES_TABLE), schema,
                                            initial, root, max_files_per_trigger=max_files_per_trigger))
    tables = buffer_streams.current_tables(spark, root, initial)
    return union_all([tables[s.entity].select(F.lit(s.entity).alias("entity"), "shop",
                                              F.col(s.key_label).cast("string").alias("key_value"),
                                              "sync_status", "last_modified_date") for s in BUFFERS])

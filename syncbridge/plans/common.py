"""Helpers shared by the jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncbridge.sources.tables import read_buffer
from syncbridge.spec import BUFFERS, BufferSpec


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def per_buffer(spark: SparkSession, folder: str, build, specs: tuple[BufferSpec, ...] = BUFFERS) -> DataFrame:
    """Run ``build(table, spec)`` for each buffer table and stack the results with ``entity``."""
    frames = []
    for spec in specs:
        out = build(read_buffer(spark, folder, spec), spec)
        frames.append(out.select(F.lit(spec.entity).alias("entity"), *out.columns))
    return union_all(frames)


# DuckDB form of the pending predicate at 2024-04-01 00:00:00 UTC with a 0-hour lease.
PENDING_SQL = ("(sync_status IS NULL OR sync_status IN ('not synced', 'retry') "
               "OR (sync_status = 'synced' AND last_modified_date > last_synced_date) "
               "OR (sync_status = 'syncing' AND last_modified_date <= TIMESTAMPTZ '2024-04-01 00:00:00+00'))")

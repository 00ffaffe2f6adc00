"""Backlog and sync-lag reports over the buffer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncbridge.functions.sync import (DEFAULT_AS_OF, instant, is_pending, lease_cutoff,
                                       sync_lag_seconds)
from syncbridge.spec import STATUS_SYNCING


def status_summary(table: DataFrame, as_of=DEFAULT_AS_OF, lease_hours: float = 0) -> DataFrame:
    """Rows, pending rows and rows without a modified time per shop and raw status."""
    return (table.groupBy("shop", "sync_status")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(is_pending(as_of, lease_hours).cast("long")).alias("n_pending"),
                 F.sum(F.col("last_modified_date").isNull().cast("long")).alias("n_null_modified")))


def pending_by_status(table: DataFrame, as_of=DEFAULT_AS_OF, lease_hours: float = 0) -> DataFrame:
    return (table.where(is_pending(as_of, lease_hours))
            .groupBy("sync_status").agg(F.count(F.lit(1)).alias("n")))


def backlog_by_shop(table: DataFrame, as_of=DEFAULT_AS_OF, lease_hours: float = 0) -> DataFrame:
    """Pending rows and the oldest waiting change per shop."""
    return (table.where(is_pending(as_of, lease_hours))
            .groupBy("shop")
            .agg(F.count(F.lit(1)).alias("n_pending"),
                 F.min("last_modified_date").alias("oldest_modified")))


def stale_leases(table: DataFrame, as_of=DEFAULT_AS_OF, lease_hours: float = 24) -> DataFrame:
    """Rows in flight whose lease has run out, with their age in hours."""
    age = (F.unix_micros(instant(as_of)) - F.unix_micros(F.col("last_modified_date"))) / F.lit(3.6e9)
    return (table.where((F.col("sync_status") == STATUS_SYNCING)
                        & (F.col("last_modified_date") <= lease_cutoff(as_of, lease_hours)))
            .select("heroku_id", "shop", "last_modified_date", age.alias("age_hours")))


def lag_by_shop(table: DataFrame) -> DataFrame:
    """Synced rows, rows changed since their sync, and mean lag (seconds) per shop."""
    lag = sync_lag_seconds()
    rows = table.where(lag.isNotNull()).withColumn("_lag", lag)
    return (rows.groupBy("shop")
            .agg(F.count(F.lit(1)).alias("n_synced"),
                 F.sum((F.col("_lag") < 0).cast("long")).alias("n_changed_since"),
                 F.avg(F.when(F.col("_lag") >= 0, F.col("_lag"))).alias("mean_lag_seconds")))


def lag_quantiles(table: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median, p90 and p99 of non-negative sync lag, one pass, bounded memory.

    ``percentile_approx`` returns values present in the data whose rank error is
    at most n / accuracy.
    """
    lag = sync_lag_seconds()
    rows = table.where(lag >= 0).select(lag.alias("_lag"))
    q = F.percentile_approx("_lag", [0.5, 0.9, 0.99], accuracy)
    return (rows.agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .where(F.col("n") > 0)
            .select("n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))

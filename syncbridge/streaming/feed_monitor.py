"""Hourly volume of the change feed, as a batch report or a running stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from syncbridge.operators import mirror as mirror_ops


def hourly_volume(feed: DataFrame) -> DataFrame:
    """Per entity (as sent) and UTC hour of ``received_at``: requests, refusals,
    records of accepted upserts and ids of accepted deletes. Works on batch and
    streaming DataFrames alike: the check of each request is row-local."""
    checked = mirror_ops.validate(feed)
    n_elements = F.coalesce(F.size("_elements"), F.lit(0)).cast("long")
    accepted = F.col("accepted")
    rows = checked.select(
        "entity", F.window("received_at", "1 hour").alias("_w"),
        (~accepted).cast("long").alias("_rejected"),
        F.when(accepted & (F.col("method") == "POST"), n_elements).otherwise(F.lit(0)).alias("_records"),
        F.when(accepted & (F.col("method") == "DELETE"), n_elements).otherwise(F.lit(0)).alias("_deletes"))
    return (rows.groupBy("entity", "_w")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.sum("_rejected").alias("n_rejected"),
                 F.sum("_records").alias("n_records"), F.sum("_deletes").alias("n_deletes"))
            .select("entity", F.col("_w.start").alias("window_start"), "n_requests", "n_rejected",
                    "n_records", "n_deletes"))


def start_hourly_volume(spark: SparkSession, feed_path: str, schema, output_path: str,
                        checkpoint_path: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run :func:`hourly_volume` over the feed read as a stream.

    The running totals are kept in the stream's state and rewritten to
    ``output_path`` after each micro-batch (complete mode: one row per entity
    and hour, a small table).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = hourly_volume(reader.parquet(feed_path))

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = stream.writeStream.outputMode("complete").foreachBatch(publish) \
        .option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

"""Storefront load jobs: check requests, parse them, and upsert the buffer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncbridge.functions.sync import DEFAULT_AS_OF, is_pending
from syncbridge.operators import loads as ops
from syncbridge.plans.common import per_buffer, union_all
from syncbridge.session import checkpoint_root
from syncbridge.sources.tables import read_buffer, read_table, write_snapshot
from syncbridge.spec import BUFFERS, BY_ENTITY, CUSTOMERS, LOAD_BATCHES_TABLE, ORDERS, PRODUCTS, BufferSpec


def _requests(spark, folder) -> DataFrame:
    return read_table(spark, folder, LOAD_BATCHES_TABLE)


def checked_requests(spark: SparkSession, folder: str, spec: BufferSpec) -> DataFrame:
    table = read_buffer(spark, folder, spec)
    reqs = _requests(spark, folder).where(F.col("entity") == spec.entity)
    return ops.validate(reqs, spec, table.schema)


def parsed_loads(spark: SparkSession, folder: str, spec: BufferSpec) -> DataFrame:
    """Accepted loads of one entity as typed rows, checkpointed: the upsert reads them
    several times (last load per key, new keys, rows without a key)."""
    schema = read_buffer(spark, folder, spec).schema
    checkpoint_root(spark)
    return ops.parse_rows(checked_requests(spark, folder, spec), schema).checkpoint(eager=True)


def load_batch_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every load request with ``accepted`` and the reason it would be refused."""
    reqs = _requests(spark, folder)
    frames = [checked_requests(spark, folder, spec).select("batch_seq", "accepted", "reason") for spec in BUFFERS]
    unknown = reqs.where(~F.coalesce(F.col("entity").isin(*BY_ENTITY), F.lit(False))) \
        .select("batch_seq", F.lit(False).alias("accepted"), F.lit("unknown_entity").alias("reason"))
    return union_all(frames + [unknown])


def parse_customer_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted customer loads as rows shaped like buffer_customers."""
    return parsed_loads(spark, folder, CUSTOMERS).drop("pos")


def parse_product_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted product loads as rows shaped like buffer_products."""
    return parsed_loads(spark, folder, PRODUCTS)


def parse_order_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted order loads as rows shaped like buffer_orders."""
    return parsed_loads(spark, folder, ORDERS)


def upserted(spark: SparkSession, folder: str, spec: BufferSpec) -> DataFrame:
    table = read_buffer(spark, folder, spec)
    return ops.upsert(table, parsed_loads(spark, folder, spec), spec)


def upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """buffer_customers after every accepted customer load, keyed by (shop, email)."""
    return upserted(spark, folder, CUSTOMERS).drop("_load_seq")


def upsert_products(spark: SparkSession, folder: str) -> DataFrame:
    """buffer_products after every accepted product load, keyed by (shop, sku)."""
    return upserted(spark, folder, PRODUCTS).drop("_load_seq")


def upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """buffer_orders after every accepted order load, keyed by (shop, shopify_id)."""
    return upserted(spark, folder, ORDERS).drop("_load_seq")


def run_loads(spark: SparkSession, folder: str, out_folder: str) -> None:
    """Write the next snapshot of each buffer table and quarantine refused requests."""
    refused = []
    for spec in BUFFERS:
        write_snapshot(upserted(spark, folder, spec).drop("_load_seq"), f"{out_folder}/{spec.table}")
        refused.append(checked_requests(spark, folder, spec).where(~F.col("accepted"))
                       .select("batch_seq", "entity", "received_at", "body", "reason"))
    unknown = _requests(spark, folder).where(~F.coalesce(F.col("entity").isin(*BY_ENTITY), F.lit(False))) \
        .select("batch_seq", "entity", "received_at", "body", F.lit("unknown_entity").alias("reason"))
    write_snapshot(union_all(refused + [unknown]), f"{out_folder}/quarantine")


def load_upsert_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted load request: rows loaded, inserted and overwritten."""
    frames = []
    for spec in BUFFERS:
        out = ops.outcomes(read_buffer(spark, folder, spec), parsed_loads(spark, folder, spec), spec)
        frames.append(out.select("batch_seq", F.lit(spec.entity).alias("entity"), "n_loaded", "n_inserted",
                                 "n_overwritten"))
    accepted = union_all(frames)
    every = union_all([checked_requests(spark, folder, s).where("accepted")
                       .select("batch_seq", F.lit(s.entity).alias("entity")) for s in BUFFERS])
    return every.join(accepted, ["batch_seq", "entity"], "left").select(
        "batch_seq", "entity", F.coalesce("n_loaded", F.lit(0)).alias("n_loaded"),
        F.coalesce("n_inserted", F.lit(0)).cast("long").alias("n_inserted"),
        F.coalesce("n_overwritten", F.lit(0)).cast("long").alias("n_overwritten"))


def load_repending_rows(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Existing rows a load puts back into the delivery queue by overwriting their state."""
    def build(table, spec):
        before = table.where(~is_pending(as_of)).select("heroku_id", F.col("sync_status").alias("status_before"))
        after = ops.upsert(table, parsed_loads(spark, folder, spec), spec) \
            .where(is_pending(as_of) & F.col("_load_seq").isNotNull()) \
            .select("heroku_id", F.col("sync_status").alias("status_after"), F.col("_load_seq").alias("batch_seq"))
        return before.join(after, "heroku_id", "inner").select("heroku_id", "status_before", "status_after",
                                                               "batch_seq")
    return per_buffer(spark, folder, build)

"""Data-quality checks on buffer tables: key conflicts, orphans and shared ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncbridge.functions.sync import DEFAULT_AS_OF, is_pending


def normalised(col: str):
    """Key text with surrounding white space removed and Unicode lower case."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def key_conflicts(table: DataFrame, key: str, norm_name: str, as_of=DEFAULT_AS_OF,
                  lease_hours: float = 0) -> DataFrame:
    """Natural keys (shop, key) that repeat exactly or up to case and surrounding blanks."""
    rows = table.where(F.col("shop").isNotNull() & F.col(key).isNotNull())
    return (rows.groupBy("shop", normalised(key).alias(norm_name))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.col(key)).alias("n_spellings"),
                 F.sum(is_pending(as_of, lease_hours).cast("long")).alias("n_pending"))
            .where(F.col("n_rows") >= 2))


def order_key_conflicts(orders: DataFrame, as_of=DEFAULT_AS_OF, lease_hours: float = 0) -> DataFrame:
    """(shop, shopify_id) keys held by two or more order rows."""
    rows = orders.where(F.col("shop").isNotNull() & F.col("shopify_id").isNotNull())
    return (rows.groupBy("shop", "shopify_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.col("sync_status")).alias("n_statuses"),
                 F.max(is_pending(as_of, lease_hours)).alias("any_pending"))
            .where(F.col("n_rows") >= 2))


def order_ids_shared_across_shops(orders: DataFrame) -> DataFrame:
    """Order ids used by two or more shops."""
    rows = orders.where(F.col("id").isNotNull() & F.col("shop").isNotNull())
    return (rows.groupBy("id")
            .agg(F.count_distinct("shop").alias("n_shops"), F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_shops") >= 2))


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order rows with no item under the exact (id, shop) match."""
    keys = items.select(F.col("order_id").alias("id"), "shop").distinct()
    return orders.join(keys, ["id", "shop"], "left_anti") \
        .select("heroku_id", "id", "shop", "sync_status")


def orphan_lineitems(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct item ids that match no order, with the first reason that applies.

    ``null_key`` (order_id or shop NULL), ``shop_case`` (an order with that id
    has the shop up to case and surrounding blanks), ``other_shop`` (the id
    exists in another shop), ``no_order``.
    """
    order_keys = orders.where(F.col("id").isNotNull() & F.col("shop").isNotNull()) \
        .select(F.col("id").alias("order_id"), "shop").distinct()
    unmatched = items.join(order_keys, ["order_id", "shop"], "left_anti")
    per_id = unmatched.groupBy("id", "order_id", "shop").agg(F.count(F.lit(1)).alias("n_copies"))
    # Which shops hold each order id: normalised shop text per id, one row each.
    id_shops = order_keys.select("order_id", normalised("shop").alias("_shop_norm")).distinct()
    probe = per_id.where(F.col("order_id").isNotNull() & F.col("shop").isNotNull()) \
        .select("id", "order_id", normalised("shop").alias("_item_norm"))
    hits = probe.join(id_shops, "order_id", "inner") \
        .groupBy("id").agg(F.max(F.col("_shop_norm") == F.col("_item_norm")).alias("_case_hit"))
    out = per_id.join(hits, "id", "left")
    reason = (F.when(F.col("order_id").isNull() | F.col("shop").isNull(), F.lit("null_key"))
              .when(F.col("_case_hit"), F.lit("shop_case"))
              .when(F.col("_case_hit").isNotNull(), F.lit("other_shop"))
              .otherwise(F.lit("no_order")))
    return out.select("id", "order_id", "shop", "n_copies", reason.alias("reason"))

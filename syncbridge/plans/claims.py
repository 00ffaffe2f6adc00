"""Claim jobs: what to deliver next, and the buffer snapshots a claim leaves behind.

A claim call picks pending rows in priority order, marks them in flight and
returns them for delivery. The customer and product claims cap the number of
rows; the order claim caps orders plus line items and nests the items.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncbridge.functions.sync import DEFAULT_AS_OF, is_pending, modified_since, pending_rows, priority_order
from syncbridge.operators import claim as claim_ops
from syncbridge.operators import orders as order_ops
from syncbridge.operators.ordering import rank
from syncbridge.plans.common import PENDING_SQL, per_buffer, union_all
from syncbridge.session import checkpoint_root
from syncbridge.sources.tables import (read_buffer, read_lineitems, read_lines, row_json, write_json_batch,
                                       write_snapshot)
from syncbridge.spec import CUSTOMERS, ORDERS, PRODUCTS, BufferSpec


def _claim_flat(spark, folder, spec, as_of, lease_hours, limit) -> claim_ops.ClaimResult:
    return claim_ops.claim(read_buffer(spark, folder, spec), spec, as_of, lease_hours, limit)


def claim_customers(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, lease_hours: float = 0,
                    limit: int | None = claim_ops.DEFAULT_LIMIT) -> DataFrame:
    """The customer batch: marked rows with their new status and delivery place ``pos``."""
    return _claim_flat(spark, folder, CUSTOMERS, as_of, lease_hours, limit).batch


def claim_products(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, lease_hours: float = 0,
                   limit: int | None = claim_ops.DEFAULT_LIMIT) -> DataFrame:
    """The product batch, keyed by (shop, sku)."""
    return _claim_flat(spark, folder, PRODUCTS, as_of, lease_hours, limit).batch


def claim_customers_next_state(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                               lease_hours: float = 0,
                               limit: int | None = claim_ops.DEFAULT_LIMIT) -> DataFrame:
    """buffer_customers after the claim."""
    return _claim_flat(spark, folder, CUSTOMERS, as_of, lease_hours, limit).next_table


def claim_products_next_state(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                              lease_hours: float = 0,
                              limit: int | None = claim_ops.DEFAULT_LIMIT) -> DataFrame:
    """buffer_products after the claim."""
    return _claim_flat(spark, folder, PRODUCTS, as_of, lease_hours, limit).next_table


def _claim_orders(spark, folder, as_of, lease_hours, budget) -> claim_ops.ClaimResult:
    return order_ops.claim_orders(read_buffer(spark, folder, ORDERS), read_lineitems(spark, folder),
                                  as_of, lease_hours, budget)


def claim_orders(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, lease_hours: float = 0,
                 budget: int | None = order_ops.DEFAULT_BUDGET) -> DataFrame:
    """The order batch: whole order rows (status before marking) with nested items."""
    return _claim_orders(spark, folder, as_of, lease_hours, budget).batch


def claim_orders_next_state(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                            lease_hours: float = 0,
                            budget: int | None = order_ops.DEFAULT_BUDGET) -> DataFrame:
    """buffer_orders after the order claim."""
    return _claim_orders(spark, folder, as_of, lease_hours, budget).next_table


def claim_batch_json(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, lease_hours: float = 0,
                     limit: int | None = claim_ops.DEFAULT_LIMIT) -> DataFrame:
    """The customer batch serialised row by row as delivered: pos, heroku_id, json."""
    batch = claim_customers(spark, folder, as_of, lease_hours, limit)
    payload = [c for c in batch.columns if c != "pos"]
    return batch.select("pos", "heroku_id", row_json(batch, payload).alias("json"))


def run_claim(spark: SparkSession, folder: str, entity: str, snapshot_path: str, batch_path: str,
              as_of=DEFAULT_AS_OF, lease_hours: float = 0, limit: int | None = None) -> int:
    """One claim call end to end: write the next snapshot and the JSON batch.

    ``entity`` is ``customers``, ``products`` or ``orders``; ``limit`` is the row
    limit (customers, products) or the order budget; without one everything pending
    is claimed. The picked keys are
    computed once and reused by both writes. Returns the number of delivered rows.
    """
    if entity == "orders":
        result = _claim_orders(spark, folder, as_of, lease_hours, limit)
    else:
        spec = CUSTOMERS if entity == "customers" else PRODUCTS
        result = _claim_flat(spark, folder, spec, as_of, lease_hours, limit)
    batch = result.batch.persist()
    write_json_batch(batch, batch_path)
    write_snapshot(result.next_table, snapshot_path)
    n = batch.count()
    batch.unpersist()
    return n


def claim_batch_file(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, lease_hours: float = 0) -> DataFrame:
    """Everything pending, delivered as one JSON array file per buffer table: the lines of those files.

    The next snapshot of each buffer table is written beside its file.
    """
    out = f"{checkpoint_root(spark).rstrip('/')}/claims-{uuid.uuid4().hex}"
    files = []
    for entity in ("customers", "products", "orders"):
        run_claim(spark, folder, entity, f"{out}/{entity}-snapshot", f"{out}/{entity}.json", as_of, lease_hours)
        files.append(read_lines(spark, f"{out}/{entity}.json").select(F.lit(entity).alias("entity"), "pos", "line"))
    return union_all(files)


def priority_peek(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, lease_hours: float = 0,
                  depth: int = 100) -> DataFrame:
    """The first ``depth`` pending rows of each buffer table in claim order, unmarked."""
    def build(table: DataFrame, spec: BufferSpec) -> DataFrame:
        order = order_ops.unit_order() if spec is ORDERS else priority_order(spec)
        head = pending_rows(table, as_of, lease_hours).orderBy(*order).limit(depth)
        placed = rank(head, order, "pos", known_max_rows=depth)
        return placed.select(F.col("pos").cast("int").alias("pos"), "heroku_id", "sync_status",
                             "last_modified_date")
    return per_buffer(spark, folder, build)


def claim_null_key_slots(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                         lease_hours: float = 0,
                         limit: int | None = claim_ops.DEFAULT_LIMIT) -> DataFrame:
    """Picked customers and products that use a slot but mark nothing (NULL key part)."""
    return per_buffer(spark, folder,
                      lambda t, s: claim_ops.null_key_slots(t, s, as_of, lease_hours, limit),
                      (CUSTOMERS, PRODUCTS))


def pending_records(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                    lease_hours: float = 0) -> DataFrame:
    """Every pending buffer row with its place in claim priority order (whole queue)."""
    def build(table: DataFrame, spec: BufferSpec) -> DataFrame:
        order = order_ops.unit_order() if spec is ORDERS else priority_order(spec)
        rows = pending_rows(table, as_of, lease_hours) \
            .select("heroku_id", "sync_status", "last_modified_date", *[
                c for c in spec.tie_break if c != "heroku_id"])
        placed = rank(rows, order, "pos")
        return placed.select("heroku_id", "sync_status", "last_modified_date", "pos")
    return per_buffer(spark, folder, build)


def pending_counts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                   lease_hours: float = 0) -> DataFrame:
    """Pending rows per buffer table and status."""
    from syncbridge.operators.monitoring import pending_by_status
    return per_buffer(spark, folder, lambda t, s: pending_by_status(t, as_of, lease_hours))


def modified_since_rows(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, lease_hours: float = 0,
                        fromtime="2024-03-01T00:00:00+00:00") -> DataFrame:
    """Pending rows modified at or after ``fromtime``."""
    return per_buffer(spark, folder, lambda t, s: t.where(
        is_pending(as_of, lease_hours) & modified_since(fromtime)).select("heroku_id", "last_modified_date"))


def order_weights(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                  lease_hours: float = 0) -> DataFrame:
    """Every pending order unit and its weight (1 + unit rows x matching items)."""
    out = order_ops.order_weights(read_buffer(spark, folder, ORDERS), read_lineitems(spark, folder),
                                  as_of, lease_hours)
    return out.select("heroku_id", "shop", "id", "shopify_id", "n_rows", "weight")


def order_running_weight(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                         lease_hours: float = 0) -> DataFrame:
    """Every unit's place in claim order and the running weight up to it."""
    out = order_ops.running_weights(read_buffer(spark, folder, ORDERS), read_lineitems(spark, folder),
                                    as_of, lease_hours)
    return out.select("heroku_id", "pos", "weight", "running_weight")


def order_batch_plan(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, lease_hours: float = 0,
                     budget: int = order_ops.DEFAULT_BUDGET) -> DataFrame:
    """The whole queue split into the successive batches repeated claims would deliver."""
    from syncbridge.operators.segments import greedy_segments
    ranked = order_ops.running_weights(read_buffer(spark, folder, ORDERS), read_lineitems(spark, folder),
                                       as_of, lease_hours)
    return greedy_segments(ranked, budget)


def orders_with_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every order row with its id-ordered items (NULL when it has none)."""
    orders = read_buffer(spark, folder, ORDERS).select("heroku_id", "id", "shop")
    return order_ops.attach_items(orders, read_lineitems(spark, folder))


# DuckDB statements of the same results, over the tables registered as views.
CLAIM_CUSTOMERS_SQL = f"""
WITH picked AS (
  SELECT shop, email FROM buffer_customers WHERE {PENDING_SQL}
  ORDER BY sync_status ASC NULLS LAST, last_modified_date ASC NULLS LAST, heroku_id LIMIT 500),
keys AS (SELECT DISTINCT shop, email FROM picked),
marked AS (
  SELECT c.* REPLACE (CASE WHEN c.sync_status = 'retry' THEN 'retry' ELSE 'syncing' END AS sync_status)
  FROM buffer_customers c JOIN keys k ON c.shop = k.shop AND c.email = k.email)
SELECT *, CAST(row_number() OVER (ORDER BY last_modified_date ASC NULLS LAST, heroku_id) AS INTEGER) AS pos
FROM marked
"""

CLAIM_PRODUCTS_SQL = CLAIM_CUSTOMERS_SQL.replace("buffer_customers", "buffer_products") \
    .replace("email", "sku")

CLAIM_CUSTOMERS_NEXT_STATE_SQL = f"""
WITH picked AS (
  SELECT shop, email FROM buffer_customers WHERE {PENDING_SQL}
  ORDER BY sync_status ASC NULLS LAST, last_modified_date ASC NULLS LAST, heroku_id LIMIT 500),
keys AS (SELECT DISTINCT shop, email FROM picked)
SELECT c.* REPLACE (CASE WHEN k.shop IS NULL THEN c.sync_status
                         WHEN c.sync_status = 'retry' THEN 'retry' ELSE 'syncing' END AS sync_status)
FROM buffer_customers c LEFT JOIN keys k ON c.shop = k.shop AND c.email = k.email
"""

CLAIM_PRODUCTS_NEXT_STATE_SQL = CLAIM_CUSTOMERS_NEXT_STATE_SQL \
    .replace("buffer_customers", "buffer_products").replace("email", "sku")

_ORDER_UNITS_SQL = f"""
units AS (
  SELECT last_modified_date, id, sync_status, last_synced_date, shop, shopify_id,
         min(heroku_id) AS heroku_id, count(*) AS n_rows
  FROM buffer_orders WHERE {PENDING_SQL}
  GROUP BY ALL),
weighted AS (
  SELECT u.heroku_id, u.shop, u.id, u.shopify_id, u.n_rows, u.sync_status, u.last_modified_date,
         1 + count(li.id) AS weight
  FROM units u
  JOIN buffer_orders o ON o.last_modified_date IS NOT DISTINCT FROM u.last_modified_date
     AND o.id IS NOT DISTINCT FROM u.id AND o.sync_status IS NOT DISTINCT FROM u.sync_status
     AND o.last_synced_date IS NOT DISTINCT FROM u.last_synced_date
     AND o.shop IS NOT DISTINCT FROM u.shop AND o.shopify_id IS NOT DISTINCT FROM u.shopify_id
     AND {PENDING_SQL.replace('sync_status', 'o.sync_status').replace('last_modified_date', 'o.last_modified_date').replace('last_synced_date', 'o.last_synced_date')}
  LEFT JOIN buffer_lineitems li ON li.order_id = o.id AND li.shop = o.shop
  GROUP BY ALL),
running AS (
  SELECT *, row_number() OVER w AS pos,
         sum(weight) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_weight
  FROM weighted
  WINDOW w AS (ORDER BY sync_status ASC NULLS LAST, last_modified_date ASC NULLS LAST,
                        shop ASC NULLS LAST, id ASC NULLS LAST, heroku_id))
"""

ORDER_WEIGHTS_SQL = "WITH " + _ORDER_UNITS_SQL + """
SELECT heroku_id, shop, id, shopify_id, n_rows, CAST(weight AS BIGINT) AS weight FROM weighted
"""

ORDER_RUNNING_WEIGHT_SQL = "WITH " + _ORDER_UNITS_SQL + """
SELECT heroku_id, CAST(pos AS BIGINT) AS pos, CAST(weight AS BIGINT) AS weight,
       CAST(running_weight AS BIGINT) AS running_weight FROM running
"""

CLAIM_ORDERS_NEXT_STATE_SQL = "WITH " + _ORDER_UNITS_SQL + """,
kept AS (SELECT DISTINCT u.shop, u.shopify_id FROM running r
         JOIN units u ON u.heroku_id = r.heroku_id WHERE r.running_weight <= 2000)
SELECT o.* REPLACE (CASE WHEN k.shop IS NULL THEN o.sync_status
                         WHEN o.sync_status = 'retry' THEN 'retry' ELSE 'syncing' END AS sync_status)
FROM buffer_orders o LEFT JOIN kept k ON o.shop = k.shop AND o.shopify_id = k.shopify_id
"""

PRIORITY_PEEK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{entity}' AS entity, CAST(pos AS INTEGER) AS pos, heroku_id, sync_status, last_modified_date
FROM (SELECT *, row_number() OVER (ORDER BY sync_status ASC NULLS LAST, last_modified_date ASC NULLS LAST,
             {tie}) AS pos FROM {table} WHERE {PENDING_SQL}) WHERE pos <= 100"""
    for entity, table, tie in (
        ("customer", "buffer_customers", "heroku_id"),
        ("products", "buffer_products", "heroku_id"),
        ("orders", "buffer_orders", "shop ASC NULLS LAST, id ASC NULLS LAST, heroku_id")))

PENDING_RECORDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{entity}' AS entity, heroku_id, sync_status, last_modified_date,
       row_number() OVER (ORDER BY sync_status ASC NULLS LAST, last_modified_date ASC NULLS LAST,
                          {tie}) AS pos
FROM {table} WHERE {PENDING_SQL}"""
    for entity, table, tie in (
        ("customer", "buffer_customers", "heroku_id"),
        ("products", "buffer_products", "heroku_id"),
        ("orders", "buffer_orders", "shop ASC NULLS LAST, id ASC NULLS LAST, heroku_id")))

PENDING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{entity}' AS entity, sync_status, count(*) AS n FROM {table} WHERE {PENDING_SQL} GROUP BY sync_status"
    for entity, table in (("customer", "buffer_customers"), ("products", "buffer_products"),
                          ("orders", "buffer_orders")))

MODIFIED_SINCE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{entity}' AS entity, heroku_id, last_modified_date FROM {table}
WHERE {PENDING_SQL} AND last_modified_date >= TIMESTAMPTZ '2024-03-01 00:00:00+00'"""
    for entity, table in (("customer", "buffer_customers"), ("products", "buffer_products"),
                          ("orders", "buffer_orders")))

CLAIM_NULL_KEY_SLOTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{entity}' AS entity, heroku_id, CAST(pos AS INTEGER) AS pos,
       CASE WHEN shop IS NULL AND {key} IS NULL THEN 'both' WHEN shop IS NULL THEN 'shop' ELSE '{key}' END AS null_part
FROM (SELECT *, row_number() OVER (ORDER BY sync_status ASC NULLS LAST, last_modified_date ASC NULLS LAST,
             heroku_id) AS pos FROM {table} WHERE {PENDING_SQL})
WHERE pos <= 500 AND (shop IS NULL OR {key} IS NULL)"""
    for entity, table, key in (("customer", "buffer_customers", "email"),
                               ("products", "buffer_products", "sku")))


"""Reports that look for dirt in the buffer tables and for sync lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncbridge.functions.sync import DEFAULT_AS_OF
from syncbridge.operators import monitoring, quality
from syncbridge.operators import orders as order_ops
from syncbridge.plans.common import PENDING_SQL, per_buffer
from syncbridge.sources.tables import read_buffer, read_lineitems
from syncbridge.spec import CUSTOMERS, ORDERS, PRODUCTS


def customer_key_conflicts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers whose (shop, email) repeats exactly or up to case and blanks."""
    return quality.key_conflicts(read_buffer(spark, folder, CUSTOMERS), "email", "email_norm", as_of)


def product_key_conflicts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Products whose (shop, sku) repeats exactly or up to case and blanks."""
    return quality.key_conflicts(read_buffer(spark, folder, PRODUCTS), "sku", "sku_norm", as_of)


def order_key_conflicts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders stored more than once under (shop, shopify_id)."""
    return quality.order_key_conflicts(read_buffer(spark, folder, ORDERS), as_of)


def order_ids_shared_across_shops(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids used by several shops."""
    return quality.order_ids_shared_across_shops(read_buffer(spark, folder, ORDERS))


def orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    """Orders delivered with ``items`` NULL."""
    return quality.orders_without_items(read_buffer(spark, folder, ORDERS), read_lineitems(spark, folder))


def orphan_lineitems(spark: SparkSession, folder: str) -> DataFrame:
    """Line items that belong to no order, with the reason."""
    return quality.orphan_lineitems(read_lineitems(spark, folder), read_buffer(spark, folder, ORDERS))


def sync_status_summary(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows per buffer table, shop and raw status value."""
    return per_buffer(spark, folder, lambda t, s: monitoring.status_summary(t, as_of))


def pending_backlog_by_shop(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Waiting rows, the oldest waiting change and the weight to deliver, per tenant."""
    def build(table, spec):
        backlog = monitoring.backlog_by_shop(table, as_of)
        if spec is ORDERS:
            weights = order_ops.order_weights(table, read_lineitems(spark, folder), as_of) \
                .groupBy("shop").agg(F.sum("weight").alias("pending_weight"))
            return backlog.join(weights, backlog["shop"].eqNullSafe(weights["shop"]), "left") \
                .select(backlog["shop"], "n_pending", "oldest_modified", "pending_weight")
        return backlog.withColumn("pending_weight", F.col("n_pending"))
    return per_buffer(spark, folder, build)


def stale_syncing_leases(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                         lease_hours: float = 24) -> DataFrame:
    """Rows in flight longer than the lease."""
    return per_buffer(spark, folder, lambda t, s: monitoring.stale_leases(t, as_of, lease_hours))


def sync_lag_by_shop(spark: SparkSession, folder: str) -> DataFrame:
    """How long synced rows took to reach the CRM, per tenant."""
    return per_buffer(spark, folder, lambda t, s: monitoring.lag_by_shop(t))


def sync_lag_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p90/p99 of sync lag per buffer table."""
    return per_buffer(spark, folder, lambda t, s: monitoring.lag_quantiles(t))


_TABLES = (("customer", "buffer_customers"), ("products", "buffer_products"), ("orders", "buffer_orders"))

SYNC_STATUS_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{e}' AS entity, shop, sync_status, count(*) AS n_rows,
       count(*) FILTER (WHERE {PENDING_SQL}) AS n_pending,
       count(*) FILTER (WHERE last_modified_date IS NULL) AS n_null_modified
FROM {t} GROUP BY shop, sync_status""" for e, t in _TABLES)

STALE_SYNCING_LEASES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{e}' AS entity, heroku_id, shop, last_modified_date,
       (epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(last_modified_date)) / 3.6e9 AS age_hours
FROM {t} WHERE sync_status = 'syncing'
  AND last_modified_date <= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 24 HOUR""" for e, t in _TABLES)

SYNC_LAG_BY_SHOP_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{e}' AS entity, shop, count(*) AS n_synced,
       count(*) FILTER (WHERE lag < 0) AS n_changed_since,
       avg(lag) FILTER (WHERE lag >= 0) AS mean_lag_seconds
FROM (SELECT shop, (epoch_us(last_synced_date) - epoch_us(last_modified_date)) / 1e6 AS lag
      FROM {t} WHERE sync_status = 'synced' AND last_synced_date IS NOT NULL
        AND last_modified_date IS NOT NULL) GROUP BY shop""" for e, t in _TABLES)

CUSTOMER_KEY_CONFLICTS_SQL = f"""
SELECT shop, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_norm, count(*) AS n_rows,
       count(DISTINCT email) AS n_spellings, count(*) FILTER (WHERE {PENDING_SQL}) AS n_pending
FROM buffer_customers WHERE shop IS NOT NULL AND email IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
"""

PRODUCT_KEY_CONFLICTS_SQL = CUSTOMER_KEY_CONFLICTS_SQL.replace("buffer_customers", "buffer_products") \
    .replace("email", "sku")

ORDER_KEY_CONFLICTS_SQL = f"""
SELECT shop, shopify_id, count(*) AS n_rows, count(DISTINCT sync_status) AS n_statuses,
       bool_or(coalesce({PENDING_SQL}, false)) AS any_pending
FROM buffer_orders WHERE shop IS NOT NULL AND shopify_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
"""

ORDER_IDS_SHARED_ACROSS_SHOPS_SQL = """
SELECT id, count(DISTINCT shop) AS n_shops, count(*) AS n_rows
FROM buffer_orders WHERE id IS NOT NULL AND shop IS NOT NULL
GROUP BY id HAVING count(DISTINCT shop) >= 2
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT heroku_id, id, shop, sync_status FROM buffer_orders o
WHERE NOT EXISTS (SELECT 1 FROM buffer_lineitems li WHERE li.order_id = o.id AND li.shop = o.shop)
"""

ORPHAN_LINEITEMS_SQL = """
WITH unmatched AS (
  SELECT * FROM buffer_lineitems li
  WHERE NOT EXISTS (SELECT 1 FROM buffer_orders o WHERE li.order_id = o.id AND li.shop = o.shop)),
per_id AS (SELECT id, order_id, shop, count(*) AS n_copies FROM unmatched GROUP BY ALL)
SELECT id, order_id, shop, n_copies,
  CASE WHEN order_id IS NULL OR shop IS NULL THEN 'null_key'
       WHEN EXISTS (SELECT 1 FROM buffer_orders o WHERE o.id = p.order_id AND o.shop IS NOT NULL
                    AND lower(trim(o.shop)) = lower(trim(p.shop))) THEN 'shop_case'
       WHEN EXISTS (SELECT 1 FROM buffer_orders o WHERE o.id = p.order_id AND o.shop IS NOT NULL)
            THEN 'other_shop'
       ELSE 'no_order' END AS reason
FROM per_id p
"""

PENDING_BACKLOG_BY_SHOP_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{e}' AS entity, shop, count(*) AS n_pending, min(last_modified_date) AS oldest_modified,
       count(*) AS pending_weight FROM {t} WHERE {PENDING_SQL} GROUP BY shop""" for e, t in _TABLES[:2]) + f"""
UNION ALL
SELECT 'orders' AS entity, p.shop, p.n_pending, p.oldest_modified, w.pending_weight
FROM (SELECT shop, count(*) AS n_pending, min(last_modified_date) AS oldest_modified
      FROM buffer_orders WHERE {PENDING_SQL} GROUP BY shop) p
LEFT JOIN (SELECT u.shop, CAST(sum(1 + u.n_rows * coalesce(ic.n, 0)) AS BIGINT) AS pending_weight
           FROM (SELECT shop, id, count(*) AS n_rows FROM buffer_orders WHERE {PENDING_SQL}
                 GROUP BY last_modified_date, id, sync_status, last_synced_date, shop, shopify_id) u
           LEFT JOIN (SELECT order_id, shop, count(*) AS n FROM buffer_lineitems GROUP BY ALL) ic
             ON ic.order_id = u.id AND ic.shop = u.shop
           GROUP BY u.shop) w ON p.shop IS NOT DISTINCT FROM w.shop
"""


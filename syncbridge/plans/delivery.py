"""Jobs over all buffer tables: a whole delivery cycle, a masked copy for trials, and one row per person."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncbridge.functions.sync import DEFAULT_AS_OF, instant, is_pending
from syncbridge.operators import claim as claim_ops
from syncbridge.operators import failures as failure_ops
from syncbridge.operators import orders as order_ops
from syncbridge.operators.masking import mask
from syncbridge.operators.people import overview
from syncbridge.plans.common import union_all
from syncbridge.session import checkpoint_root
from syncbridge.sources.tables import read_buffer, read_lineitems, read_table, table_path, write_json_batch, write_snapshot
from syncbridge.spec import BUFFERS, CUSTOMERS, FAILURE_BATCHES_TABLE, LINEITEMS_TABLE, ORDERS, sandbox_table

# Masks made with it can be recomputed by anyone: name a secret of your own for real data.
TRIAL_SECRET = "trial"


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def run_delivery_cycle(spark: SparkSession, folder: str, out_folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Deliver all that is pending, take in the failure reports on it and record the rest as synced.

    ``out_folder`` gets the delivered records of each table as ``<entity>.json``, the next
    snapshot of each buffer table, and the refused reports with their reason as
    ``quarantine``. Returns how every row came out of the cycle.
    """
    reports = failure_ops.validate(read_table(spark, folder, FAILURE_BATCHES_TABLE))
    write_snapshot(reports.where(~F.col("accepted")).drop("_elements", "accepted"), f"{out_folder}/quarantine")
    answers = failure_ops.reports_per_row(failure_ops.report_ids(read_table(spark, folder, FAILURE_BATCHES_TABLE)))
    outcomes = []
    for spec in BUFFERS:
        table = read_buffer(spark, folder, spec)
        if spec is ORDERS:
            claimed = order_ops.claim_orders(table, read_lineitems(spark, folder), as_of, budget=None)
        else:
            claimed = claim_ops.claim(table, spec, as_of, limit=None)
        batch = claimed.batch.persist()
        write_json_batch(batch, f"{out_folder}/{spec.entity}.json")
        batch.unpersist()
        settled = failure_ops.settle(claimed.marked, answers.where(F.col("entity") == spec.entity), instant(as_of)) \
            .checkpoint(eager=True)
        write_snapshot(settled.drop("_hit"), table_path(out_folder, spec.table))
        outcomes.append(settled.select(F.lit(spec.entity).alias("entity"), "heroku_id", "sync_status", "last_synced_date",
                                       F.col("_hit").alias("delivered"), is_pending(as_of).alias("pending")))
    return union_all(outcomes)


def delivery_cycle(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How every buffer row comes out of one whole delivery cycle."""
    return run_delivery_cycle(spark, folder, _new_folder(spark, "delivery"), as_of)


def run_sandbox_refresh(spark: SparkSession, folder: str, out_folder: str, secret: str) -> None:
    """Write the sandbox's buffer tables: copies of the production tables with personal data masked.

    Addresses that are equal in production get equal masks, so natural keys and links survive.
    """
    for name in (*[spec.table for spec in BUFFERS], LINEITEMS_TABLE):
        write_snapshot(mask(read_table(spark, folder, name), name, secret), table_path(out_folder, sandbox_table(name)))


def sandbox_refresh(spark: SparkSession, folder: str, secret: str = TRIAL_SECRET) -> DataFrame:
    """The customers and orders of freshly written sandbox tables, with their masked address and note."""
    out_folder = _new_folder(spark, "sandbox")
    run_sandbox_refresh(spark, folder, out_folder, secret)
    return union_all([
        read_table(spark, out_folder, sandbox_table(spec.table)).select(
            F.lit(spec.entity).alias("entity"), "heroku_id", "shop", "sync_status", F.col(email).alias("email"), "note")
        for spec, email in ((CUSTOMERS, "email"), (ORDERS, "customer_email"))])


def customer_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row per person across all shops, with their orders, items and order value per currency."""
    return overview(read_buffer(spark, folder, CUSTOMERS), read_buffer(spark, folder, ORDERS), read_lineitems(spark, folder))


# DuckDB statement of the same result.
CUSTOMER_OVERVIEW_SQL = r"""
WITH bought AS (
  SELECT lower(regexp_replace(customer_email, '^\s+|\s+$', '', 'g')) AS email, id, shop, created_at, currency, total_price
  FROM (SELECT * FROM buffer_orders QUALIFY row_number() OVER (
          PARTITION BY shop, shopify_id, CASE WHEN shop IS NULL OR shopify_id IS NULL THEN heroku_id END
          ORDER BY heroku_id DESC) = 1)),
known AS (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, shop FROM buffer_customers),
people AS (
  SELECT email, count(*) FILTER (WHERE kind = 'customer') AS n_customers, count(DISTINCT shop) AS n_shops,
         count(*) FILTER (WHERE kind = 'order') AS n_orders, min(created_at) AS first_order_at, max(created_at) AS last_order_at
  FROM (SELECT email, shop, 'customer' AS kind, NULL AS created_at FROM known
        UNION ALL SELECT email, shop, 'order', created_at FROM bought)
  WHERE email <> '' GROUP BY email),
items AS (SELECT b.email, count(DISTINCT i.id) AS n_items FROM bought b
          JOIN buffer_lineitems i ON i.order_id = b.id AND i.shop = b.shop GROUP BY b.email),
sums AS (SELECT email, currency, CAST(sum(total_price) AS DECIMAL(28, 2)) AS amount FROM bought GROUP BY email, currency),
sold AS (SELECT email, list({'currency': currency, 'amount': amount} ORDER BY currency NULLS LAST) AS order_value
         FROM sums GROUP BY email)
SELECT p.*, coalesce(i.n_items, 0) AS n_items, coalesce(s.order_value, []) AS order_value
FROM people p LEFT JOIN items i USING (email) LEFT JOIN sold s USING (email)
"""

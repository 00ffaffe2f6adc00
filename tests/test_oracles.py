"""Every job that has a DuckDB statement returns the same rows as that statement."""

import pytest

from syncbridge.plans import claims, delivery, failures, mirror, quality
from tests.compare import assert_same, data_dir, duck, duck_rows, spark_rows

CASES = [
    ("claim_customers", claims.claim_customers, claims.CLAIM_CUSTOMERS_SQL),
    ("claim_products", claims.claim_products, claims.CLAIM_PRODUCTS_SQL),
    ("claim_customers_next_state", claims.claim_customers_next_state, claims.CLAIM_CUSTOMERS_NEXT_STATE_SQL),
    ("claim_products_next_state", claims.claim_products_next_state, claims.CLAIM_PRODUCTS_NEXT_STATE_SQL),
    ("claim_orders_next_state", claims.claim_orders_next_state, claims.CLAIM_ORDERS_NEXT_STATE_SQL),
    ("priority_peek", claims.priority_peek, claims.PRIORITY_PEEK_SQL),
    ("claim_null_key_slots", claims.claim_null_key_slots, claims.CLAIM_NULL_KEY_SLOTS_SQL),
    ("pending_records", claims.pending_records, claims.PENDING_RECORDS_SQL),
    ("pending_counts", claims.pending_counts, claims.PENDING_COUNTS_SQL),
    ("modified_since", claims.modified_since_rows, claims.MODIFIED_SINCE_SQL),
    ("order_weights", claims.order_weights, claims.ORDER_WEIGHTS_SQL),
    ("order_running_weight", claims.order_running_weight, claims.ORDER_RUNNING_WEIGHT_SQL),
    ("orders_without_items", quality.orders_without_items, quality.ORDERS_WITHOUT_ITEMS_SQL),
    ("order_ids_shared_across_shops", quality.order_ids_shared_across_shops,
     quality.ORDER_IDS_SHARED_ACROSS_SHOPS_SQL),
    ("order_key_conflicts", quality.order_key_conflicts, quality.ORDER_KEY_CONFLICTS_SQL),
    ("customer_key_conflicts", quality.customer_key_conflicts, quality.CUSTOMER_KEY_CONFLICTS_SQL),
    ("product_key_conflicts", quality.product_key_conflicts, quality.PRODUCT_KEY_CONFLICTS_SQL),
    ("orphan_lineitems", quality.orphan_lineitems, quality.ORPHAN_LINEITEMS_SQL),
    ("sync_status_summary", quality.sync_status_summary, quality.SYNC_STATUS_SUMMARY_SQL),
    ("pending_backlog_by_shop", quality.pending_backlog_by_shop, quality.PENDING_BACKLOG_BY_SHOP_SQL),
    ("stale_syncing_leases", quality.stale_syncing_leases, quality.STALE_SYNCING_LEASES_SQL),
    ("sync_lag_by_shop", quality.sync_lag_by_shop, quality.SYNC_LAG_BY_SHOP_SQL),
    ("failure_report_validation", failures.failure_report_validation, failures.FAILURE_REPORT_VALIDATION_SQL),
    ("failure_report_ids", failures.failure_report_ids, failures.FAILURE_REPORT_IDS_SQL),
    ("report_failures", failures.report_failures, failures.REPORT_FAILURES_SQL),
    ("failure_report_replay", failures.failure_report_replay, failures.FAILURE_REPORT_REPLAY_SQL),
    ("failure_unknown_ids", failures.failure_unknown_ids, failures.FAILURE_UNKNOWN_IDS_SQL),
    ("failure_escalation_history", failures.failure_escalation_history, failures.FAILURE_ESCALATION_HISTORY_SQL),
    ("failure_error_summary", failures.failure_error_summary, failures.FAILURE_ERROR_SUMMARY_SQL),
    ("failure_duplicate_reports", failures.failure_duplicate_reports, failures.FAILURE_DUPLICATE_REPORTS_SQL),
    ("soft_delete_ids", mirror.soft_delete_ids, mirror.SOFT_DELETE_IDS_SQL),
    ("mirror_soft_delete", mirror.mirror_soft_delete, mirror.MIRROR_SOFT_DELETE_SQL),
    ("customer_overview", delivery.customer_overview, delivery.CUSTOMER_OVERVIEW_SQL),
    ("feed_duplicate_deliveries", mirror.feed_duplicate_deliveries, mirror.FEED_DUPLICATE_DELIVERIES_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, con, name, job, sql):
    df = job(spark, folder)
    assert_same(spark_rows(df, df.columns), duck_rows(con, sql, df.columns), name)

"""Per-entity settings: table names, natural keys and priority tie-breaks.

One claim, one failure escalation and one upsert serve every buffer entity;
the differences between entities live here.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class BufferSpec:
    """A storefront buffer table (an outbox)."""

    entity: str                 # name used by failure reports and load requests
    table: str                  # table name in the data folder
    natural_key: tuple[str, ...]
    tie_break: tuple[str, ...]  # priority columns after status and modified time
    key_label: str              # natural-key column besides shop, for reports

    @property
    def id_col(self) -> str:
        return "heroku_id"


CUSTOMERS = BufferSpec("customer", "buffer_customers", ("shop", "email"), ("heroku_id",), "email")
PRODUCTS = BufferSpec("products", "buffer_products", ("shop", "sku"), ("heroku_id",), "sku")
ORDERS = BufferSpec("orders", "buffer_orders", ("shop", "shopify_id"), ("shop", "id", "heroku_id"),
                    "shopify_id")
BUFFERS = (CUSTOMERS, PRODUCTS, ORDERS)
BY_ENTITY = {spec.entity: spec for spec in BUFFERS}

LINEITEMS_TABLE = "buffer_lineitems"


def sandbox_table(name: str) -> str:
    """The sandbox's copy of a table."""
    return "sandbox_" + name.removeprefix("buffer_")


# Order columns that define one claim unit: pending order rows equal in all of
# them (NULL equal to NULL) are weighed and claimed together.
ORDER_UNIT_COLUMNS = ("last_modified_date", "id", "sync_status", "last_synced_date",
                      "shop", "shopify_id")

# CRM mirror tables fed by the change feed.
MIRROR_ENTITIES = ("account", "contact", "opportunity", "task")
MIRROR_RECORDS_TABLE = "mirror_records"
MIRROR_BATCHES_TABLE = "mirror_batches"
FAILURE_BATCHES_TABLE = "failure_batches"
LOAD_BATCHES_TABLE = "load_batches"
CLAIM_REQUESTS_TABLE = "claim_requests"

# Sync states written by the service.
STATUS_NOT_SYNCED = "not synced"
STATUS_RETRY = "retry"
STATUS_SYNCED = "synced"
STATUS_SYNCING = "syncing"
STATUS_FAILED = "failed"

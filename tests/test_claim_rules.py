"""Claim, budget and escalation rules on small literal tables (all rows made up for the test)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from syncbridge.operators import claim as claim_ops
from syncbridge.operators.ordering import rank
from syncbridge.spec import CUSTOMERS

AS_OF = dt.datetime(2024, 4, 1)
T0 = dt.datetime(2024, 3, 1)
CUSTOMER_SCHEMA = ("heroku_id long, sync_status string, last_modified_date timestamp, "
                   "last_synced_date timestamp, shop string, email string")
ORDER_SCHEMA = ("heroku_id long, sync_status string, last_modified_date timestamp, last_synced_date timestamp, "
                "id long, shop string, shopify_id long")
ITEM_SCHEMA = "id long, order_id long, shop string"


def customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_SCHEMA)


def claimed(spark, rows, limit, as_of=AS_OF, lease_hours=0):
    result = claim_ops.claim(customers(spark, rows), CUSTOMERS, as_of, lease_hours, limit)
    batch = sorted((r.pos, r.heroku_id, r.sync_status) for r in result.batch.collect())
    table = {r.heroku_id: r.sync_status for r in result.next_table.collect()}
    return batch, table



def test_priority_and_null_status_last(spark):
    rows = [(1, None, T0, None, "s", "a"), (2, "not synced", T0, None, "s", "b"),
            (3, "retry", T0, None, "s", "c"), (4, "synced", T0, T0 - dt.timedelta(days=1), "s", "d"),
            (5, "syncing", T0, None, "s", "e")]
    batch, _ = claimed(spark, rows, 4)
    assert {h for _p, h, _s in batch} == {2, 3, 4, 5}


def test_ties_break_on_heroku_id(spark):
    rows = [(9, "not synced", T0, None, "s", "a"), (7, "not synced", T0, None, "s", "b")]
    batch, _ = claimed(spark, rows, 1)
    assert batch == [(1, 7, "syncing")]


def test_picked_by_status_delivered_by_time(spark):
    rows = [(1, "not synced", T0 + dt.timedelta(days=5), None, "s", "new"),
            (2, "retry", T0, None, "s", "old")]
    assert claimed(spark, rows, 1)[0] == [(1, 1, "syncing")]
    assert claimed(spark, rows, None)[0] == [(1, 2, "retry"), (2, 1, "syncing")]


def test_lease_and_synced_rules(spark):
    rows = [(1, "syncing", AS_OF, None, "s", "a"), (2, "syncing", AS_OF + dt.timedelta(seconds=1), None, "s", "b"),
            (3, "syncing", None, None, "s", "c"),
            (4, "synced", T0, T0 - dt.timedelta(seconds=1), "s", "d"), (5, "synced", T0, T0, "s", "e"),
            (6, "synced", T0, T0 + dt.timedelta(seconds=1), "s", "f"), (7, "synced", T0, None, "s", "g"),
            (8, "Synced", T0, T0 - dt.timedelta(days=1), "s", "h")]
    batch, _ = claimed(spark, rows, None)
    assert {h for _p, h, _s in batch} == {1, 4}
    leased, _ = claimed(spark, rows, None, lease_hours=24)
    assert {h for _p, h, _s in leased} == {4}


def test_null_key_uses_a_slot_and_marks_nothing(spark):
    rows = [(1, "not synced", T0, None, "s", None), (2, "not synced", T0 + dt.timedelta(days=1), None, "s", "b")]
    batch, table = claimed(spark, rows, 1)
    assert batch == [] and table == {1: "not synced", 2: "not synced"}


def test_shared_key_marks_every_row(spark):
    rows = [(1, "not synced", T0, None, "s", "a"), (2, "failed", T0, None, "s", "a"),
            (3, "not synced", T0, None, "other", "a")]
    batch, table = claimed(spark, rows, 1)
    assert sorted(h for _p, h, _s in batch) == [1, 2]
    assert table == {1: "syncing", 2: "syncing", 3: "not synced"}


def test_limit_zero_claims_nothing(spark):
    rows = [(1, "not synced", T0, None, "s", "a")]
    assert claimed(spark, rows, 0) == ([], {1: "not synced"})


def orders_frame(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def reports(spark, bodies):
    rows = [(seq, "customer", T0 + dt.timedelta(hours=seq), json.dumps(b)) for seq, b in bodies]
    return spark.createDataFrame(rows, "batch_seq long, entity string, received_at timestamp, body string")


def test_ranges_plan_equals_single_window(spark):
    """The plan used above 200,000 rows gives the same places and running sums."""
    rows = [(i, (i * 7919) % 101, (i * 31) % 5 + 1) for i in range(1, 3001)]
    df = spark.createDataFrame(rows, "k long, g long, w long").repartition(7)
    order = [F.col("g").asc(), F.col("k").asc()]
    small = {r.k: (r.pos, r.running) for r in rank(df, order, "pos", "w", "running").collect()}
    large = {r.k: (r.pos, r.running) for r in rank(df, order, "pos", "w", "running", single_task_rows=0).collect()}
    assert small == large and sorted(p for p, _ in small.values()) == list(range(1, 3001))

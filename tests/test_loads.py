"""Load jobs against a request-by-request fold, and the load rules case by case."""

import decimal
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncbridge.operators import loads as ops
from syncbridge.plans import loads, streams
from syncbridge.spec import CUSTOMERS
from tests.compare import assert_same, canon, data_dir
from tests.load_fold import check, fold
from tests.rows import read_rows

ENTITIES = [("customer", "buffer_customers", loads.upsert_customers),
            ("products", "buffer_products", loads.upsert_products),
            ("orders", "buffer_orders", loads.upsert_orders)]


def kind(dtype):
    if isinstance(dtype, T.StringType):
        return ("string",)
    if isinstance(dtype, T.IntegerType):
        return ("int",)
    if isinstance(dtype, T.LongType):
        return ("bigint",)
    if isinstance(dtype, T.DecimalType):
        return ("decimal", dtype.precision)
    if isinstance(dtype, T.TimestampType):
        return ("timestamp",)
    if isinstance(dtype, T.BooleanType):
        return ("boolean",)
    if isinstance(dtype, T.ArrayType):
        return ("array", kind(dtype.elementType))
    return ("struct", [(f.name, kind(f.dataType)) for f in dtype.fields])


def value(v):
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return canon(decimal.Decimal(str(v)))
    return canon(v)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("entity,table,job", ENTITIES, ids=[e[0] for e in ENTITIES])
def test_upsert_validation_and_outcomes_equal_fold(spark, folder, entity, table, job):
    schema = spark.read.parquet(f"{folder}/{table}.parquet").schema
    columns = {f.name: kind(f.dataType) for f in schema.fields}
    base, requests = read_rows(folder, table), read_rows(folder, "load_batches")
    final, outcomes = fold(entity, base, requests, columns)
    old_ids = {r["heroku_id"] for r in base}
    names = [f.name for f in schema.fields if f.name != "heroku_id"]

    def norm(r):
        return (r["heroku_id"] if r["heroku_id"] in old_ids else None, *[value(r[c]) for c in names])

    got = job(spark, folder).collect()
    assert_same([norm(r.asDict()) for r in got], [norm(r) for r in final], entity)
    ids = [r["heroku_id"] for r in got]
    assert len(ids) == len(set(ids))
    reasons = {r.batch_seq: r.reason for r in loads.load_batch_validation(spark, folder).collect()}
    for r in requests:
        if r["entity"] == entity:
            assert reasons[r["batch_seq"]] == check(entity, r["body"], columns)[0], r["body"][:200]
    got_outcomes = {r.batch_seq: (r.n_loaded, r.n_inserted, r.n_overwritten)
                    for r in loads.load_upsert_outcomes(spark, folder).collect() if r.entity == entity}
    assert got_outcomes == outcomes


def test_load_stream_equals_batch_upserts(spark, folder):
    streamed = streams.buffer_load_stream(spark, folder)
    batch = []
    for entity, _table, job in ENTITIES:
        key = {"customer": "email", "products": "sku", "orders": "shopify_id"}[entity]
        batch += [(entity, r.shop, None if r[key] is None else str(r[key]), r.sync_status,
                   canon(r.last_modified_date)) for r in job(spark, folder).collect()]
    got = [(r.entity, r.shop, r.key_value, r.sync_status, canon(r.last_modified_date)) for r in streamed.collect()]
    assert_same(got, batch, "load stream")


# Literal requests, made up for the test.
def test_conversion_rules(spark):
    schema = spark.read.parquet(f"{data_dir('sf0.001')}/buffer_customers.parquet").schema
    bodies = {
        1: {"shop": "s", "email": "e", "orders_count": "12", "total_spent": 10.005, "accepts_marketing": True},
        2: {"shop": "s", "email": "e", "orders_count": 3.5},
        3: {"shop": "s", "email": "e", "accepts_marketing": "true"},
        4: {"shop": "s", "email": "e", "last_modified_date": "2024-03-01T00:00:00"},
        5: {"shop": "s", "email": 12.5, "first_name": True, "unknown_member": [1]},
        6: [{"shop": "s"}],
    }
    rows = [(k, "customer", json.dumps(v)) for k, v in bodies.items()]
    reqs = spark.createDataFrame(rows, "batch_seq bigint, entity string, body string")
    checked = ops.validate(reqs, CUSTOMERS, schema)
    reasons = {r.batch_seq: r.reason for r in checked.collect()}
    assert reasons == {1: None, 2: "bad_value", 3: "bad_value", 4: "bad_value", 5: None, 6: "wrong_shape"}
    parsed = {r.batch_seq: r for r in ops.parse_rows(checked, schema).collect()}
    assert parsed[1].orders_count == 12 and parsed[1].total_spent == decimal.Decimal("10.01")
    assert parsed[5].email == "12.5" and parsed[5].first_name == "true" and parsed[5].sync_status is None


def test_load_without_status_makes_existing_row_pending(spark):
    from syncbridge.functions.sync import is_pending
    schema = spark.read.parquet(f"{data_dir('sf0.001')}/buffer_customers.parquet").schema
    table = spark.createDataFrame([(1, "synced", "s", "e")], "heroku_id bigint, sync_status string, shop string, email string")
    table = table.select(*[table[f.name] if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in schema.fields])
    reqs = spark.createDataFrame([(7, "customer", json.dumps({"shop": "s", "email": "e", "first_name": "x"}))],
                                 "batch_seq bigint, entity string, body string")
    parsed = ops.parse_rows(ops.validate(reqs, CUSTOMERS, schema), schema)
    out = ops.upsert(table, parsed, CUSTOMERS).collect()
    assert len(out) == 1 and out[0].heroku_id == 1 and out[0].sync_status is None and out[0].first_name == "x"
    assert ops.upsert(table, parsed, CUSTOMERS).where(is_pending()).count() == 1

"""Reports on the feed, the mirror and the buffers against plain Python over the same rows."""

import bisect
import collections
import datetime as dt
import json
import math

import pytest

from syncbridge.plans import claims, loads, mirror, quality, streams
from tests.compare import assert_same, canon, data_dir
from tests.feed_fold import check, flag, fold, parse_instant
from tests.rows import read_rows

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number"}


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


@pytest.fixture(scope="module")
def feed(folder):
    return sorted(read_rows(folder, "mirror_batches"), key=lambda b: b["batch_seq"])


@pytest.fixture(scope="module")
def records(feed):
    """(batch_seq, pos, entity, record) of every record of accepted upsert requests."""
    return [(b["batch_seq"], pos, b["entity"], record) for b in feed if b["method"] == "POST"
            for pos, record in enumerate(check(b["entity"], b["method"], b["body"])[1] or [])]


@pytest.fixture(scope="module")
def final(folder, feed):
    return fold(read_rows(folder, "mirror_records"), feed)[0]


def rows(df):
    return [tuple(canon(v) for v in r) for r in df.collect()]


def time_of(record, name="LastModifiedDate"):
    return None if record.get(name) is None else parse_instant(record[name])


def test_elements_of_every_array(spark, folder, feed):
    expected = []
    for b in feed:
        try:
            body = json.loads(b["body"])
        except ValueError:
            continue
        expected += [(b["batch_seq"], pos, canon(e)) for pos, e in enumerate(body if isinstance(body, list) else [])]
    got = [(r.batch_seq, r.pos, canon(json.loads(r.element))) for r in mirror.explode_json_batches(spark, folder).collect()]
    assert_same(got, expected, "elements")


def test_envelopes(spark, folder, records):
    expected = [(seq, pos, entity, r["Id"], canon(time_of(r, "CreatedDate")), canon(time_of(r)),
                 None if r.get("IsDeleted") is None else flag(r["IsDeleted"])) for seq, pos, entity, r in records]
    assert_same(rows(mirror.mirror_envelope(spark, folder)), expected, "envelopes")


def test_property_catalog(spark, folder, records):
    seen = collections.defaultdict(list)
    for seq, _, entity, record in records:
        for name, value in record.items():
            seen[entity, name].append((seq, value))
    expected = [(*key, len(held), sum(v is not None for _, v in held), min(seq for seq, _ in held),
                 tuple(sorted({KINDS[type(v)] for _, v in held if v is not None}))) for key, held in seen.items()]
    assert_same(rows(mirror.mirror_property_catalog(spark, folder)), expected, "catalog")


def test_flat_properties_counts_and_lost_envelopes(spark, folder, final):
    got = [(r.entity, r.id, r.key, canon(json.loads(r.value))) for r in mirror.mirror_properties_flat(spark, folder).collect()]
    assert_same(got, [(*key, n, canon(v)) for key, row in final.items() for n, v in row["properties"].items()], "flat")
    flags = collections.defaultdict(list)
    for (entity, _), row in final.items():
        flags[entity].append(row["is_deleted"])
    expected = [(e, len(f), f.count(True), f.count(False), f.count(None)) for e, f in flags.items()]
    assert_same(rows(mirror.mirror_entity_counts(spark, folder)), expected, "counts")
    lost = [(*key, *(row[column] is None and row["properties"].get(member) is not None
                     for column, member in (("created_date", "CreatedDate"), ("is_deleted", "IsDeleted"))))
            for key, row in final.items()]
    assert_same(rows(mirror.mirror_envelope_nulled(spark, folder)), [r for r in lost if r[2] or r[3]], "lost")


def test_late_stuck_and_hot_records(spark, folder, records):
    stored = {(r["entity"], r["id"]): r["last_modified_date"] for r in read_rows(folder, "mirror_records")}
    latest = {key: t for key, t in stored.items() if t is not None}
    late, ignored, versions, ids = [], collections.defaultdict(list), collections.Counter(), collections.defaultdict(set)
    for seq, pos, entity, record in records:
        key, t = (entity, record["Id"]), time_of(record)
        versions[key] += 1
        ids[entity].add(record["Id"])
        if key in stored and stored[key] is None:
            ignored[key].append(t)
        if t is not None:
            if key in latest and t < latest[key]:
                late.append((seq, pos, *key, canon((latest[key] - t).total_seconds())))
            latest[key] = max(t, latest.get(key, t))
    assert_same(rows(mirror.feed_late_versions(spark, folder)), late, "late")
    expected = [(*key, len(t), canon(max((x for x in t if x), default=None))) for key, t in ignored.items()]
    assert_same(rows(mirror.mirror_stuck_null_time(spark, folder)), expected, "stuck")
    top = sorted(versions, key=lambda key: (-versions[key], *(part.encode() for part in key)))[:20]
    assert sorted(rows(mirror.hot_records_top(spark, folder))) == [(n, *key, versions[key]) for n, key in enumerate(top, 1)]
    estimates = {r.entity: r.approx_ids for r in mirror.feed_distinct_ids_approx(spark, folder).collect()}
    assert set(estimates) == set(ids) and all(abs(estimates[e] - len(ids[e])) <= 0.05 * len(ids[e]) for e in ids)


def test_hourly_volume(spark, folder, feed):
    hours = collections.defaultdict(lambda: [0, 0, 0, 0])
    for b in feed:
        reason, elements = check(b["entity"], b["method"], b["body"])
        n = len(elements or [])
        hour = hours[b["entity"], b["received_at"].replace(minute=0, second=0, microsecond=0)]
        for i, more in enumerate((1, reason is not None, n * (b["method"] == "POST"), n * (b["method"] == "DELETE"))):
            hour[i] += more
    got = [(r.entity, canon(r.window_start), r.n_requests, r.n_rejected, r.n_records, r.n_deletes)
           for r in streams.feed_hourly_volume(spark, folder).collect()]
    assert_same(got, [(e, canon(hour), *n) for (e, hour), n in hours.items()], "hours")


def test_orders_with_their_items(spark, folder):
    items = collections.defaultdict(list)
    for item in read_rows(folder, "buffer_lineitems"):
        items[item["order_id"], item["shop"]].append(item["id"])
    expected = [(o["heroku_id"], tuple(sorted(items[o["id"], o["shop"]])) or None if None not in (o["id"], o["shop"]) else None)
                for o in read_rows(folder, "buffer_orders")]
    got = [(r.heroku_id, r["items"] and tuple(item.id for item in r["items"]))
           for r in claims.orders_with_items(spark, folder).collect()]
    assert_same(got, expected, "items")


def test_lag_quantiles_are_near_their_rank(spark, folder):
    for r in quality.sync_lag_quantiles_approx(spark, folder).collect():
        table = {"customer": "buffer_customers", "products": "buffer_products", "orders": "buffer_orders"}[r.entity]
        lags = sorted((b["last_synced_date"] - b["last_modified_date"]) / dt.timedelta(seconds=1)
                      for b in read_rows(folder, table) if b["sync_status"] == "synced"
                      and b["last_synced_date"] and b["last_modified_date"] and b["last_synced_date"] >= b["last_modified_date"])
        assert r.n == len(lags)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            wanted = math.ceil(q * r.n)
            assert value in lags
            assert bisect.bisect_left(lags, value) + 1 - 0.01 * r.n <= wanted <= bisect.bisect_right(lags, value) + 0.01 * r.n


def test_rows_that_loads_put_back_in_the_queue(spark, folder):
    jobs = {"customer": (loads.upsert_customers, "buffer_customers"), "products": (loads.upsert_products, "buffer_products"),
            "orders": (loads.upsert_orders, "buffer_orders")}
    waiting = {(r.entity, r.heroku_id) for r in claims.pending_records(spark, folder).collect()}
    as_of = dt.datetime(2024, 4, 1)

    def pending(r):
        status, modified, synced = r["sync_status"], canon(r["last_modified_date"]), canon(r["last_synced_date"])
        return (status in (None, "not synced", "retry") or status == "synced" and None not in (modified, synced) and modified > synced
                or status == "syncing" and modified is not None and modified <= canon(as_of))

    expected = []
    for entity, (job, table) in jobs.items():
        before = {r["heroku_id"]: r["sync_status"] for r in read_rows(folder, table)}
        expected += [(entity, r.heroku_id, before[r.heroku_id], r.sync_status) for r in job(spark, folder).collect()
                     if r.heroku_id in before and (entity, r.heroku_id) not in waiting and pending(r)]
    got = rows(loads.load_repending_rows(spark, folder).select("entity", "heroku_id", "status_before", "status_after"))
    assert_same(got, expected, "put back")

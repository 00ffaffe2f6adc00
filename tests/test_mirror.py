"""The mirror jobs against a sequential fold of the feed, and the feed rules case by case."""

import collections
import datetime as dt
import decimal
import json

import pytest
from pyspark.sql import functions as F

from syncbridge.operators import mirror as ops
from syncbridge.operators.history import _changes, history
from syncbridge.plans import mirror
from tests.compare import assert_same, canon, data_dir
from tests.feed_fold import check, fold
from tests.rows import read_rows


def mirror_rows(m):
    return [(e, i, canon(r["created_date"]), canon(r["last_modified_date"]), canon(r["properties"]),
             r["is_deleted"]) for (e, i), r in m.items()]


def spark_mirror(df):
    return [(r.entity, r.id, canon(r.created_date), canon(r.last_modified_date), canon(json.loads(r.properties)),
             r.is_deleted) for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def tables(folder):
    return read_rows(folder, "mirror_records"), read_rows(folder, "mirror_batches")


def test_validation_matches_rules(spark, folder, tables):
    _, feed = tables
    expected = [(b["batch_seq"], check(b["entity"], b["method"], b["body"])[0]) for b in feed]
    got = [(r.batch_seq, r.reason) for r in mirror.mirror_batch_validation(spark, folder).collect()]
    assert_same(got, expected, "validation")


def test_feed_replay_equals_fold(spark, folder, tables):
    stored, feed = tables
    expected, _ = fold(stored, feed)
    assert_same(spark_mirror(mirror.mirror_feed_replay(spark, folder)), mirror_rows(expected), "feed replay")


def test_upsert_replay_equals_fold(spark, folder, tables):
    stored, feed = tables
    expected, _ = fold(stored, feed, include_deletes=False)
    assert_same(spark_mirror(mirror.mirror_replay(spark, folder)), mirror_rows(expected), "replay")


def test_point_in_time_equals_fold(spark, folder, tables):
    stored, feed = tables
    cut = dt.datetime(2024, 3, 15)
    expected, _ = fold(stored, [b for b in feed if b["received_at"] < cut])
    assert_same(spark_mirror(mirror.mirror_point_in_time(spark, folder)), mirror_rows(expected), "point in time")


def test_single_upsert_equals_fold(spark, folder, tables):
    stored, feed = tables
    b = max(r["batch_seq"] for r in feed if r["method"] == "POST"
            and check(r["entity"], r["method"], r["body"])[0] is None)
    expected, _ = fold(stored, [r for r in feed if r["batch_seq"] == b])
    assert_same(spark_mirror(mirror.mirror_upsert(spark, folder)), mirror_rows(expected), "upsert")


def test_changelog_and_acceptance_equal_fold(spark, folder, tables):
    stored, feed = tables
    final, events = fold(stored, feed)
    log = [(bs, pos, e, i, op, canon(t)) for bs, pos, e, i, op, t in events if op != "stale"]
    got = [(r.batch_seq, r.pos, r.entity, r.id, r.op, canon(r.last_modified_date))
           for r in mirror.mirror_changelog(spark, folder).collect()]
    assert_same(got, log, "changelog")
    counts = collections.defaultdict(lambda: [0, 0])
    for _bs, _pos, e, i, op, _t in events:
        if op != "delete":
            counts[(e, i)][0] += 1
            counts[(e, i)][1] += op != "stale"
    expected = [(e, i, a, b, a - b, canon(final[(e, i)]["last_modified_date"])) for (e, i), (a, b) in counts.items()]
    got = [(r.entity, r.id, r.n_received, r.n_accepted, r.n_stale, canon(r.final_last_modified))
           for r in mirror.mirror_version_acceptance(spark, folder).collect()]
    assert_same(got, expected, "acceptance")


def test_quarantine_holds_refused_requests_as_received(spark, folder, tables):
    _, feed = tables
    expected = [(b["batch_seq"], b["body"], reason) for b in feed
                if (reason := check(b["entity"], b["method"], b["body"])[0])]
    got = [(r.batch_seq, r.body, r.reason) for r in mirror.mirror_quarantine(spark, folder).collect()]
    assert_same(got, expected, "quarantine")


def expected_history(stored, feed):
    """The states of every record from applying one request at a time."""
    states = {key: [(None, None, row)] for key, row in fold(stored, [])[0].items()}
    mirror_now = stored
    for b in sorted(feed, key=lambda r: r["batch_seq"]):
        after, events = fold(mirror_now, [b])
        for key in {(e, i) for _, _, e, i, op, _ in events if op != "stale"}:
            states.setdefault(key, []).append((b["batch_seq"], b["received_at"], after[key]))
        if events:
            mirror_now = [{"entity": e, "id": i, **row, "properties": json.dumps(row["properties"])}
                          for (e, i), row in after.items()]
    return [(*key, n, seq, canon(begin), canon(seen[n][1]) if n < len(seen) else None, canon(row["created_date"]),
             canon(row["last_modified_date"]), canon(row["properties"]), row["is_deleted"])
            for key, seen in states.items() for n, (seq, begin, row) in enumerate(seen, 1)]


def history_rows(df):
    return [(r.entity, r.id, r.version, r.batch_seq, canon(r.valid_from), canon(r.valid_to), canon(r.created_date),
             canon(r.last_modified_date), canon(json.loads(r.properties)), r.is_deleted) for r in df.collect()]


def test_history_equals_fold(spark):
    folder = data_dir("sf0.001")
    expected = expected_history(read_rows(folder, "mirror_records"), read_rows(folder, "mirror_batches"))
    assert_same(history_rows(mirror.mirror_history(spark, folder)), expected, "history")


def test_history_ends_in_the_replayed_mirror(spark, folder, tables):
    stored, feed = tables
    expected, _ = fold(stored, feed)
    last = mirror.mirror_history(spark, folder).where("valid_to is null")
    assert_same(spark_mirror(last), mirror_rows(expected), "last states")


def test_field_changes_and_snapshot_diff_equal_fold(spark, folder, tables):
    stored, feed = tables
    state, changes = {(r["entity"], r["id"]): r for r in stored}, {}
    final, events = fold(stored, feed)
    props = {key: json.loads(r["properties"]) for key, r in state.items()}
    bodies = {}
    for seq, pos, entity, rid, op, _ in events:
        if op not in ("insert", "update"):
            continue
        if seq not in bodies:
            bodies = {seq: json.loads(next(b["body"] for b in feed if b["batch_seq"] == seq))}
        old, new = props.setdefault((entity, rid), {}), bodies[seq][pos]
        for name in set(new) - {"Id", "LastModifiedDate", "attributes"} if op == "update" else ():
            if name not in old or canon(old[name]) != canon(new[name]) or isinstance(old[name], str) != isinstance(new[name], str):
                n, last = changes.get((entity, name), (0, 0))
                changes[entity, name] = n + 1, max(last, seq)
        old.update(new)
    got = [(r.entity, r.key, r.n_changes, r.last_batch_seq) for r in mirror.mirror_field_changes(spark, folder).collect()]
    assert_same(got, [(*key, *value) for key, value in changes.items()], "field changes")

    def state_of(row):
        held = row["properties"]
        return tuple(canon(row[c]) for c in ("created_date", "last_modified_date", "is_deleted")) + (
            canon(json.loads(held) if isinstance(held, str) else held),)

    expected = [(*key, "inserted" if key not in state else "unchanged" if state_of(state[key]) == state_of(row) else "updated",
                 row["is_deleted"] is True and (key not in state or state[key]["is_deleted"] is not True))
                for key, row in final.items()]
    got = [tuple(r) for r in mirror.mirror_snapshot_diff(spark, folder).select("entity", "id", "change", "newly_deleted").collect()]
    assert_same(got, expected, "snapshot diff")


def test_links_between_mirror_tables(spark, folder, tables):
    stored, feed = tables
    final, _ = fold(stored, feed)
    live = {key: r["properties"] for key, r in final.items() if r["is_deleted"] is not True}
    broken, contacts, opportunities = [], collections.Counter(), collections.Counter()
    tasks = collections.Counter()
    for (entity, rid), props in live.items():
        kind, member = {"contact": ("account", "AccountId"), "opportunity": ("account", "AccountId"),
                        "task": ("contact", "WhoId")}.get(entity, (None, None))
        target = props.get(member)
        if not isinstance(target, str):
            continue
        if (kind, target) not in live:
            broken.append((entity, rid, target, "deleted" if (kind, target) in final else "missing"))
        contacts[target] += entity == "contact"
        opportunities[target] += entity == "opportunity"
        if entity == "task" and (kind, target) in live:
            tasks[live[kind, target].get("AccountId")] += 1
    got = [tuple(r) for r in mirror.mirror_broken_references(spark, folder).collect()]
    assert_same(got, broken, "broken references")
    expected = [(rid, contacts[rid], opportunities[rid], tasks[rid]) for entity, rid in live if entity == "account"]
    got = [(r.id, r.n_contacts, r.n_opportunities, r.n_tasks) for r in mirror.account_overview(spark, folder).collect()]
    assert_same(got, expected, "accounts")


def test_stream_in_small_micro_batches_with_restart(spark, folder, tables, scratch):
    """Split the feed into ordered files, stop half way, resume, and compare with the fold."""
    stored, feed = tables
    src = spark.read.parquet(f"{folder}/mirror_batches.parquet")
    bounds = sorted(r["batch_seq"] for r in feed)
    cuts = [bounds[len(bounds) * k // 4] for k in range(4)] + [bounds[-1] + 1]
    feed_dir = f"{scratch}/feed"
    for k in range(4):
        part = src.where((F.col("batch_seq") >= cuts[k]) & (F.col("batch_seq") < cuts[k + 1]))
        part.coalesce(1).write.parquet(f"{feed_dir}/p{k:02d}")
    from syncbridge.streaming.mirror_stream import current_mirror, start_mirror_stream
    initial = spark.read.parquet(f"{folder}/mirror_records.parquet")
    first = [f"{feed_dir}/p00", f"{feed_dir}/p01"]
    state = f"{scratch}/state"
    # First run sees only the first half of the files.
    staged = f"{scratch}/staged"
    for p in first:
        spark.read.parquet(p).write.parquet(f"{staged}/{p.rsplit('/', 1)[1]}")
    q = start_mirror_stream(spark, f"{staged}/*", src.schema, initial, state, max_files_per_trigger=1)
    q.awaitTermination()
    for p in (f"{feed_dir}/p02", f"{feed_dir}/p03"):
        spark.read.parquet(p).write.parquet(f"{staged}/{p.rsplit('/', 1)[1]}")
    q = start_mirror_stream(spark, f"{staged}/*", src.schema, initial, state, max_files_per_trigger=1)
    q.awaitTermination()
    expected, _ = fold(stored, feed)
    assert_same(spark_mirror(current_mirror(spark, state, initial)), mirror_rows(expected), "stream")


# Literal cases, made up for the test.
def _feed(spark, batches):
    rows = [(seq, entity, method, dt.datetime(2024, 3, 1) + dt.timedelta(hours=seq), json.dumps(body)
             if not isinstance(body, str) else body) for seq, entity, method, body in batches]
    return spark.createDataFrame(rows, "batch_seq bigint, entity string, method string, received_at timestamp, body string")


def _stored(spark, rows):
    return spark.createDataFrame(
        rows, "id string, entity string, created_date timestamp, last_modified_date timestamp, "
              "properties string, is_deleted boolean")


def rec(rid, t, **fields):
    out = {"Id": rid, "LastModifiedDate": t}
    out.update(fields)
    return out


def final_of(spark, stored, batches, deletes=True):
    out = ops.FeedReplay(_stored(spark, stored), _feed(spark, batches), include_deletes=deletes).final()
    return {(r.entity, r.id): r for r in out.collect()}


def test_unnamed_record_keeps_its_text(spark):
    text = '{"Id": "A",  "v": 1e2}'
    base = [("A", "account", None, dt.datetime(2024, 1, 1), text, False)]
    out = final_of(spark, base, [(1, "account", "POST", [rec("B", "2024-01-01T00:00:00Z")])])
    assert out[("account", "A")].properties == text and len(out) == 2


def test_numbers_compare_by_value(spark):
    texts = ["100", "1e2", "100.0", "1e10", "10000000000", "1e-13", "0", '{"q":1e0}', '{"q":1}', '"1"', "1"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", mirror._value_key(F.parse_json("t")).alias("k"))
    key = {r.t: r.k for r in rows.collect()}
    assert key["100"] == key["1e2"] == key["100.0"] and key["1e10"] == key["10000000000"]
    assert key["1e-13"] != key["0"] and key['{"q":1e0}'] == key['{"q":1}'] and key['"1"'] != key["1"]


def test_only_large_histories_are_cut(spark):
    times = [f"2024-01-0{day}T00:00:00Z" for day in range(1, 7)]
    feed = _feed(spark, [(1000 * n, "account", "POST", [rec("large", time)] + [rec("small", time)] * (n < 2)) for n, time in enumerate(times)])
    changes = _changes(ops.FeedReplay(_stored(spark, []), feed), 4).groupBy("id").agg(F.count_distinct("_chunk").alias("n"))
    assert {row.id: row.n for row in changes.collect()} == {"large": 6, "small": 0}


def test_history_of_named_members_holds_no_others(spark):
    feed = _feed(spark, [(1, "opportunity", "POST", [rec("A", "2024-01-01T00:00:00Z", StageName="Won", Amount=5)]),
                         (2, "opportunity", "POST", [rec("A", "2024-01-02T00:00:00Z", Amount=6)]),
                         (3, "opportunity", "POST", [rec("A", "2024-01-03T00:00:00Z", StageName=None)])])
    states = history(ops.FeedReplay(_stored(spark, []), feed), only=["StageName"]).orderBy("version").collect()
    assert [json.loads(state.properties) for state in states] == [{"StageName": "Won"}, {"StageName": "Won"}, {"StageName": None}]


def test_total_amount_rounds_each_amount(spark, scratch):
    time = "2024-01-01T00:00:00Z"
    deals = [rec(str(n), time, AccountId="A", Amount=amount) for n, amount in enumerate([1.005, "2.5", "none", None, True])]
    _stored(spark, []).write.parquet(f"{scratch}/mirror_records.parquet")
    _feed(spark, [(1, "account", "POST", [rec("A", time, Name="Shop"), rec("B", time, Name=5)]),
                  (2, "opportunity", "POST", deals)]).write.parquet(f"{scratch}/mirror_batches.parquet")
    got = {r.id: (r.name, r.n_opportunities, r.total_amount) for r in mirror.account_overview(spark, scratch).collect()}
    assert got == {"A": ("Shop", 5, decimal.Decimal("3.51")), "B": (None, 0, None)}


def test_history_of_a_record_over_many_chunks(spark):
    batches = [(seq, "account", "DELETE", ["A", "A", "unknown"]) if seq % 5 == 0 else
               (seq, "account", "POST", [rec("A", f"2024-01-01T00:{seq:02d}:00Z", **{f"f{seq % 3}": None if seq % 4 else seq})])
               for seq in range(1, 40)]
    stored = [("A", "account", None, dt.datetime(2024, 1, 1), '{"Id": "A", "kept": 1e2}', None)]
    feed = _feed(spark, batches)
    rows = [{**r.asDict()} for r in feed.collect()]
    held = [dict(zip(("id", "entity", "created_date", "last_modified_date", "properties", "is_deleted"), r)) for r in stored]
    got = history(ops.FeedReplay(_stored(spark, stored), feed), chunk_requests=4)
    assert_same(history_rows(got), expected_history(held, rows), "history")


def test_recency_guard_cases(spark):
    t1 = "2024-01-01T00:00:00Z"
    base = [("A", "account", None, dt.datetime(2024, 1, 1), json.dumps({"Id": "A", "v": 0}), False)]
    older = final_of(spark, base, [(1, "account", "POST", [rec("A", "2023-12-31T00:00:00Z", v=1)])])
    equal = final_of(spark, base, [(1, "account", "POST", [rec("A", t1, v=2)])])
    newer = final_of(spark, base, [(1, "account", "POST", [rec("A", "2024-01-02T00:00:00+02:00", v=3)])])
    null_time = final_of(spark, base, [(1, "account", "POST", [{"Id": "A", "v": 4}])])
    assert json.loads(older[("account", "A")].properties)["v"] == 0
    assert json.loads(equal[("account", "A")].properties)["v"] == 2
    assert json.loads(newer[("account", "A")].properties)["v"] == 3
    assert json.loads(null_time[("account", "A")].properties)["v"] == 0


def test_arrival_order_decides(spark):
    t1, t2 = "2024-01-01T00:00:00Z", "2024-01-02T00:00:00Z"
    late_second = final_of(spark, [], [(1, "contact", "POST", [rec("C", t2, a=1)]),
                                       (2, "contact", "POST", [rec("C", t1, b=2)])])
    props = json.loads(late_second[("contact", "C")].properties)
    assert props.get("a") == 1 and "b" not in props
    in_order = final_of(spark, [], [(1, "contact", "POST", [rec("C", t1, b=2)]),
                                    (2, "contact", "POST", [rec("C", t2, a=1)])])
    props = json.loads(in_order[("contact", "C")].properties)
    assert props["a"] == 1 and props["b"] == 2


def test_shallow_merge_and_null_kept(spark):
    t1, t2 = "2024-01-01T00:00:00Z", "2024-01-02T00:00:00Z"
    out = final_of(spark, [], [(1, "task", "POST", [rec("T", t1, a={"x": 1}, b=1, c=1)]),
                               (2, "task", "POST", [rec("T", t2, a={"y": 2}, b=None)])])
    props = json.loads(out[("task", "T")].properties)
    assert props["a"] == {"y": 2} and props["b"] is None and props["c"] == 1


def test_omitted_envelope_fields_become_null(spark):
    t1, t2 = "2024-01-01T00:00:00Z", "2024-01-02T00:00:00Z"
    out = final_of(spark, [], [(1, "task", "POST", [rec("T", t1, IsDeleted=True, CreatedDate=t1)]),
                               (2, "task", "POST", [rec("T", t2)])])
    row = out[("task", "T")]
    assert row.is_deleted is None and row.created_date is None
    assert json.loads(row.properties)["IsDeleted"] is True


def test_refused_requests(spark):
    t1 = "2024-01-01T00:00:00Z"
    cases = {
        1: ("account", "POST", [rec("A", t1), rec("A", t1)]),
        2: ("account", "POST", [{"LastModifiedDate": t1}]),
        3: ("Account", "POST", [rec("B", t1)]),
        4: ("account", "POST", '{"Id": "C"}'),
        5: ("account", "POST", '[{"Id": "D"'),
        6: ("account", "POST", [rec("E", "03/01/2024 10:00")]),
        7: ("account", "POST", [rec("F", t1, IsDeleted="yes")]),
        8: ("account", "DELETE", ["A", 5]),
        9: ("account", "POST", []),
    }
    feed = _feed(spark, [(k, *v) for k, v in cases.items()])
    reasons = {r.batch_seq: r.reason for r in ops.batch_validation(feed).collect()}
    assert reasons == {1: "duplicate_id", 2: "missing_id", 3: "unknown_entity", 4: "not_array", 5: "not_json",
                       6: "bad_time", 7: "bad_flag", 8: "bad_element", 9: None}


def test_bodies_are_checked_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(body):
        read.add(1)
        return body

    feed = _feed(spark, [(1, "account", "POST", [rec("A", "2024-01-01T00:00:00Z")]), (2, "account", "DELETE", ["A"]),
                         (3, "account", "POST", '{"Id": "C"}')])
    replay = ops.FeedReplay(_stored(spark, []), feed.withColumn("body", counted("body")))
    assert [(r.id, r.is_deleted) for r in replay.final().collect()] == [("A", True)]
    assert [(r.batch_seq, r.body, r.reason) for r in replay.refused.collect()] == [(3, '{"Id": "C"}', "not_array")]
    assert read.value == 3


def test_soft_delete_then_equal_time_upsert_revives(spark):
    t1 = "2024-01-01T00:00:00Z"
    base = [("A", "account", None, dt.datetime(2024, 1, 1), json.dumps({"Id": "A"}), False)]
    out = final_of(spark, base, [(1, "account", "DELETE", ["A", "unknown"]),
                                 (2, "account", "POST", [rec("A", t1, IsDeleted=False)])])
    assert out[("account", "A")].is_deleted is False and ("account", "unknown") not in out
    deleted = final_of(spark, base, [(1, "account", "DELETE", ["A"])])
    assert deleted[("account", "A")].is_deleted is True


def test_hot_record_across_many_chunks(spark):
    """One record in every request, spread over many sequence chunks: the chunked scans stay exact."""
    batches, stored = [], []
    for seq in range(1, 301):
        t = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=seq if seq % 7 else seq - 30)
        batches.append((seq, "account", "POST", [rec("HOT", t.strftime("%Y-%m-%dT%H:%M:%SZ"), **{f"f{seq % 5}": seq})]))
    feed_rows = [dict(batch_seq=s, entity=e, method=m, body=json.dumps(b)) for s, e, m, b in batches]
    expected, _ = fold(stored, feed_rows)
    got = ops.FeedReplay(_stored(spark, stored), _feed(spark, batches), chunks=16).final()
    assert_same(spark_mirror(got), mirror_rows(expected), "hot record")

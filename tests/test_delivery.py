"""Delivery files and snapshots read back without loss; the failure stream survives a restart."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from syncbridge.plans import claims, failures
from syncbridge.sources.tables import json_array, lines_in_order, read_table, row_json, write_json_batch
from tests.compare import assert_same, canon, data_dir


def read_text(path):
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    return "".join(open(p, encoding="utf-8").read() for p in parts).strip()


def test_run_claim_writes_batch_and_snapshot(spark, scratch):
    folder = data_dir("sf0.01")
    n = claims.run_claim(spark, folder, "customers", f"{scratch}/snap", f"{scratch}/batch", limit=100)
    delivered = json.loads(read_text(f"{scratch}/batch"))
    batch = claims.claim_customers(spark, folder, limit=100).orderBy("pos").collect()
    assert n == len(delivered) == len(batch)
    assert [d["heroku_id"] for d in delivered] == [r.heroku_id for r in batch]
    first = delivered[0]
    assert set(first) == set(spark.read.parquet(f"{folder}/buffer_customers.parquet").columns)
    snap = spark.read.parquet(f"{scratch}/snap")
    expected = claims.claim_customers_next_state(spark, folder, limit=100)
    assert_same([tuple(canon(v) for v in r) for r in snap.collect()],
                [tuple(canon(v) for v in r) for r in expected.collect()], "snapshot")


def test_empty_batch_is_an_empty_array(spark, scratch):
    empty = claims.claim_customers(spark, data_dir("sf0.001"), limit=0)
    write_json_batch(empty, f"{scratch}/empty")
    assert read_text(f"{scratch}/empty") == "[]"
    assert json_array(empty).collect()[0].json == "[]"


def test_lines_of_a_file_are_sorted_before_its_task(spark, capsys):
    lines = spark.range(5000).select((5000 - F.col("id")).alias("_pos"), (5000 - F.col("id")).cast("string").alias("value"))
    ordered = lines_in_order(lines.repartition(7))
    assert [r.value for r in ordered.collect()] == [str(n) for n in range(1, 5001)]
    assert ordered.select(F.spark_partition_id()).distinct().count() == 1
    ordered.explain()
    plan = capsys.readouterr().out
    assert "Coalesce" in plan and "Sort" not in plan and "Exchange" not in plan


def test_json_array_keeps_nulls_and_order(spark):
    batch = claims.claim_customers(spark, data_dir("sf0.001"), limit=20)
    text = json_array(batch).collect()[0].json
    items = json.loads(text)
    assert [i["heroku_id"] for i in items] == [r.heroku_id for r in batch.orderBy("pos").collect()]
    assert any(v is None for i in items for v in i.values())


def test_failure_stream_restart_applies_each_report_once(spark, scratch):
    folder = data_dir("sf0.01")
    src = spark.read.parquet(f"{folder}/failure_batches.parquet")
    seqs = sorted(r.batch_seq for r in src.select("batch_seq").collect())
    cut = seqs[len(seqs) // 2]
    staged, state = f"{scratch}/staged", f"{scratch}/state"
    src.where(F.col("batch_seq") < cut).coalesce(1).write.parquet(f"{staged}/p0")
    from syncbridge.streaming.buffer_streams import escalated_tables, start_failure_stream
    from syncbridge.spec import BUFFERS
    initial = {s.entity: spark.read.parquet(f"{folder}/{s.table}.parquet") for s in BUFFERS}
    start_failure_stream(spark, f"{staged}/*", src.schema, initial, state, max_files_per_trigger=1).awaitTermination()
    # Restart with no new input: nothing may be applied again.
    start_failure_stream(spark, f"{staged}/*", src.schema, initial, state, max_files_per_trigger=1).awaitTermination()
    src.where(F.col("batch_seq") >= cut).coalesce(1).write.parquet(f"{staged}/p1")
    start_failure_stream(spark, f"{staged}/*", src.schema, initial, state, max_files_per_trigger=1).awaitTermination()
    tables = escalated_tables(spark, state, initial)
    got = [(s.entity, r.heroku_id, r.sync_status) for s in BUFFERS for r in tables[s.entity].collect()]
    expected = [(r.entity, r.heroku_id, r.sync_status) for r in failures.failure_report_replay(spark, folder).collect()]
    assert_same(got, expected, "failure stream")


@pytest.mark.parametrize("entity, table, everything", [
    ("customers", "buffer_customers", lambda spark, folder: claims.claim_customers(spark, folder, limit=None)),
    ("orders", "buffer_orders", lambda spark, folder: claims.claim_orders(spark, folder, budget=None))])
def test_run_claim_without_a_limit_claims_everything(spark, scratch, entity, table, everything):
    folder = data_dir("sf0.01")
    n = claims.run_claim(spark, folder, entity, f"{scratch}/snap", f"{scratch}/batch")
    assert n == everything(spark, folder).count() > 500
    assert len(json.loads("".join(line.value for line in spark.read.text(f"{scratch}/batch").collect()))) == n
    assert spark.read.parquet(f"{scratch}/snap").count() == read_table(spark, folder, table).count()


def test_claim_files_hold_every_pending_record_line_by_line(spark):
    folder = data_dir("sf0.01")
    lines = {}
    for r in claims.claim_batch_file(spark, folder).orderBy("entity", "pos").collect():
        lines.setdefault(r.entity, []).append(r.line)
    batches = {"customers": claims.claim_customers(spark, folder, limit=None),
               "products": claims.claim_products(spark, folder, limit=None),
               "orders": claims.claim_orders(spark, folder, budget=None)}
    for entity, batch in batches.items():
        rows = batch.orderBy("pos").collect()
        records = json.loads("\n".join(lines[entity]), parse_float=str)
        assert len(lines[entity]) == len(records) == len(rows)
        assert [r["heroku_id"] for r in records] == [r.heroku_id for r in rows]
        assert list(records[0]) == [c for c in batch.columns if c != "pos"]
        assert all(line.endswith(",") for line in lines[entity][:-1]) and lines[entity][-1].endswith("}]")


def test_record_text_is_exact(spark):
    rows = spark.sql("""select 1 pos, timestamp'2024-03-01 08:05:09.120' t, timestamp'2024-03-01 08:05:00' whole,
        12.50bd d, 100.00bd z, 'a "b" \\\\ é/\n' s, cast(null as string) n, array(named_struct('b', 1, 'a', 0.10bd), null) l,
        cast(null as struct<x: int>) o, array() e""")
    text = rows.select(row_json(rows, [c for c in rows.columns if c != "pos"]).alias("j")).first().j
    assert text == ('{"t":"2024-03-01T08:05:09.12+00:00","whole":"2024-03-01T08:05:00+00:00","d":12.5,"z":100,'
                    '"s":"a \\"b\\" \\\\ é/\\n","n":null,"l":[{"b":1,"a":0.1},null],"o":null,"e":[]}')

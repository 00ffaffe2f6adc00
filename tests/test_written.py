"""Jobs that write tables write what the jobs that return them give; deliveries and loads read back as sent."""

import json
import os

import pytest

from syncbridge.plans import claims, failures, loads, mirror
from syncbridge.spec import BUFFERS


@pytest.fixture()
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def rows(frame):
    return sorted(map(str, frame.collect()))


def test_mirror_after_one_request_is_written(spark, folder, scratch):
    for name, run, job in (("upsert", mirror.run_mirror_upsert, mirror.mirror_upsert), ("delete", mirror.run_mirror_soft_delete, mirror.mirror_soft_delete)):
        run(spark, folder, f"{scratch}/{name}")
        expected = job(spark, folder)
        assert rows(spark.read.parquet(f"{scratch}/{name}/mirror_records").select(expected.columns)) == rows(expected)


def test_buffers_after_all_reports_are_written(spark, folder, scratch):
    failures.run_report_failures(spark, folder, scratch)
    written = {(spec.entity, row.heroku_id, row.sync_status) for spec in BUFFERS for row in spark.read.parquet(f"{scratch}/{spec.table}").collect()}
    assert written == {(row.entity, row.heroku_id, row.sync_status) for row in failures.report_failures(spark, folder).collect()}


def test_refused_reports_are_kept_with_their_reason(spark, folder):
    refused = {row.batch_seq: row.reason for row in failures.failure_report_validation(spark, folder).where("not accepted").collect()}
    assert {row.batch_seq: row.reason for row in failures.failure_report_quarantine(spark, folder).collect()} == refused


def test_failed_records_are_listed(spark, folder):
    failed = {(row.entity, row.heroku_id) for row in failures.failure_report_replay(spark, folder).where("sync_status = 'failed'").collect()}
    assert {(row.entity, row.heroku_id) for row in failures.failed_records_worklist(spark, folder).collect()} == failed


def test_claimed_customers_as_json(spark, folder):
    sent = [json.loads(row[-1]) if isinstance(row[-1], str) else json.loads(row[1]) for row in claims.claim_batch_json(spark, folder).collect()]
    assert sorted(record["heroku_id"] for record in sent) == sorted(row.heroku_id for row in claims.claim_customers(spark, folder).collect())


@pytest.mark.parametrize("job, entity", [(loads.parse_customer_loads, "customer"), (loads.parse_product_loads, "products"), (loads.parse_order_loads, "orders")])
def test_parsed_loads_have_a_row_for_each_object(spark, folder, job, entity):
    accepted = {row.batch_seq for row in loads.load_batch_validation(spark, folder).where("accepted").collect()}
    bodies = spark.read.parquet(f"{folder}/load_batches.parquet").where(f"entity = '{entity}'").collect()
    sent = [json.loads(row.body) for row in bodies if row.batch_seq in accepted]
    parsed = job(spark, folder).collect()
    assert len(parsed) == sum(len(body) if isinstance(body, list) else 1 for body in sent) > 0
    assert sorted(str(row.shop) for row in parsed) == sorted(str(item.get("shop")) for body in sent for item in (body if isinstance(body, list) else [body]))

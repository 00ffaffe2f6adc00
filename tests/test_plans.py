"""Plan checks: jobs stay in the JVM, and filters and column pruning reach the scan."""

import pytest

from syncbridge.plans import claims, failures, mirror, quality
from tests.compare import data_dir

JOBS = [claims.claim_customers, claims.claim_orders, claims.pending_records, claims.order_running_weight,
        failures.report_failures, mirror.mirror_feed_replay, quality.sync_status_summary]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, job):
    text = plan_text(job(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_pending_prefilter_and_pruning_reach_the_scan(spark):
    text = plan_text(claims.order_weights(spark, data_dir("sf0.01")))
    assert "PushedFilters: [Or(IsNull(sync_status),In(sync_status" in text
    assert "customer_email" not in text  # the unit plan reads only the key columns


def test_a_hot_key_is_dealt_out_by_chunk(spark):
    from syncbridge.operators.sequences import prior_max
    rows = spark.range(100).selectExpr("id % 2 as key", "id as seq", "id as value").repartition("key")
    assert "hashpartitioning(key" in (text := plan_text(prior_max(rows, ["key"], "seq", "value", "prior", 10)))
    assert ", _chunk" in text.split("REPARTITION_BY_COL")[0]


def test_versions_of_a_hot_record_are_never_joined_by_record_alone(spark):
    versions = mirror.replay(spark, data_dir("sf0.001")).versions
    plan = versions._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line and "LeftSemi" not in line]
    assert joins and all("_chunk" in line for line in joins)

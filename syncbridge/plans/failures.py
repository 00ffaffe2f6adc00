"""Failure-report jobs: escalate buffer rows the CRM could not take, and report on it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncbridge.operators import failures as ops
from syncbridge.plans.common import per_buffer
from syncbridge.session import checkpoint_root
from syncbridge.sources.tables import read_buffer, read_table, write_snapshot
from syncbridge.spec import BUFFERS, FAILURE_BATCHES_TABLE


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FAILURE_BATCHES_TABLE)


def failure_report_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every report with ``accepted`` and the reason it would be refused."""
    return ops.report_validation(_reports(spark, folder))


def failure_report_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ids named by accepted reports, one row per naming element."""
    return ops.report_ids(_reports(spark, folder)).select("batch_seq", "pos", "entity", "heroku_id")


def report_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Every buffer row after treating all accepted reports of a table as one report."""
    ids = ops.report_ids(_reports(spark, folder))
    return per_buffer(spark, folder, lambda t, s: ops.escalate_once(t, s, ids)
                      .select("heroku_id", "sync_status"))


def failure_report_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Every buffer row after applying accepted reports one request at a time."""
    ids = ops.report_ids(_reports(spark, folder))
    return per_buffer(spark, folder, lambda t, s: ops.escalate_in_order(t, s, ids)
                      .select("heroku_id", "sync_status"))


def run_report_failures(spark: SparkSession, folder: str, out_folder: str) -> None:
    """Write the next snapshot of each buffer table, all reports of a table taken as one."""
    ids = ops.report_ids(_reports(spark, folder))
    for spec in BUFFERS:
        write_snapshot(ops.escalate_once(read_buffer(spark, folder, spec), spec, ids), f"{out_folder}/{spec.table}")


def run_failure_replay(spark: SparkSession, folder: str, out_folder: str) -> None:
    """Write the next snapshot of each buffer table and quarantine refused reports.

    ``out_folder/<table>`` holds each snapshot, ``out_folder/quarantine`` the
    refused reports with their reason.
    """
    reports = _reports(spark, folder)
    ids = ops.report_ids(reports)
    for spec in BUFFERS:
        write_snapshot(ops.escalate_in_order(read_buffer(spark, folder, spec), spec, ids),
                       f"{out_folder}/{spec.table}")
    quarantine = ops.validate(reports).where(~F.col("accepted")).drop("_elements", "accepted")
    write_snapshot(quarantine, f"{out_folder}/quarantine")


def failure_report_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Refused failure reports as received, with the reason, written by the run that escalates the buffer tables."""
    out_folder = f"{checkpoint_root(spark).rstrip('/')}/failure-replay-{uuid.uuid4().hex}"
    run_failure_replay(spark, folder, out_folder)
    return spark.read.parquet(f"{out_folder}/quarantine").select("batch_seq", "entity", "received_at", "body", "reason")


def failed_records_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that end as failed, which no claim delivers again, with their key and the last error reported."""
    reports = _reports(spark, folder)
    ids = ops.report_ids(reports)
    named = ops.report_elements(reports).where("heroku_id is not null").groupBy(F.col("entity").alias("_entity"), "heroku_id").agg(
        F.count_distinct("batch_seq").alias("n_reports"),
        F.max_by(F.struct("received_at", "error"), F.struct("batch_seq", "pos")).alias("last"))

    def build(table, spec):
        failed = ops.escalate_in_order(table, spec, ids).where(F.col("sync_status") == "failed").select("heroku_id")
        keys = table.select("heroku_id", "shop", F.col(spec.natural_key[1]).cast("string").alias("key_value"))
        return (keys.join(failed, "heroku_id").join(named.where(F.col("_entity") == spec.entity), "heroku_id", "left")
                .select("heroku_id", "shop", "key_value", F.coalesce("n_reports", F.lit(0)).alias("n_reports"),
                        F.col("last.received_at").alias("last_reported_at"), F.col("last.error").alias("last_error")))
    return per_buffer(spark, folder, build)


def failure_unknown_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Named ids that match no row of the reported table."""
    per_row = ops.reports_per_row(ops.report_ids(_reports(spark, folder)))
    def build(table, spec):
        named = per_row.where(F.col("entity") == spec.entity)
        return named.join(table.select("heroku_id"), "heroku_id", "left_anti") \
            .select("heroku_id", "n_reports", F.col("last_reported_at").alias("last_received_at"))
    return per_buffer(spark, folder, build)


def failure_escalation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per reported existing row: how often, when, and its status before and after."""
    per_row = ops.reports_per_row(ops.report_ids(_reports(spark, folder)))
    def build(table, spec):
        named = per_row.where(F.col("entity") == spec.entity).drop("entity")
        joined = table.select("heroku_id", "sync_status").join(named, "heroku_id", "inner")
        return joined.select("heroku_id", "n_reports", "first_reported_at", "last_reported_at",
                             F.col("sync_status").alias("status_before"),
                             ops.replay_status(F.col("sync_status"), F.col("n_reports")).alias("status_after"))
    return per_buffer(spark, folder, build)


def failure_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """CRM failure reasons per buffer table."""
    ids = ops.report_ids(_reports(spark, folder))
    return (ids.groupBy("entity", "error")
            .agg(F.count(F.lit(1)).alias("n_elements"),
                 F.count_distinct("heroku_id").alias("n_ids"),
                 F.count_distinct("batch_seq").alias("n_reports"),
                 F.max("received_at").alias("last_received_at")))


def failure_duplicate_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports re-sent with identical entity and body; each copy escalates again.

    Bodies are grouped by their SHA-256 digest and byte length rather than by
    the text itself, so the shuffle carries 40 bytes per report, not the body.
    """
    checked = ops.validate(_reports(spark, folder))
    return (checked.groupBy("entity", F.sha2(F.col("body"), 256).alias("_digest"),
                            F.octet_length("body").alias("_len"))
            .agg(F.min("batch_seq").alias("first_batch_seq"), F.max("batch_seq").alias("last_batch_seq"),
                 F.count(F.lit(1)).alias("n_copies"), F.first("accepted").alias("accepted"))
            .where(F.col("n_copies") >= 2)
            .select("first_batch_seq", "last_batch_seq", "n_copies", "entity", "accepted"))


# DuckDB statements of the same results. ``_REPORT_ELEMENTS`` states the
# acceptance rule and id rounding with DuckDB's JSON functions.
_REPORT_ELEMENTS = """
elems AS (
  SELECT f.batch_seq, f.entity, f.received_at, f.body, u.pos - 1 AS pos, u.e,
         json_type(u.e, '$.HerokuId__c') AS id_type,
         CASE WHEN json_type(u.e, '$.HerokuId__c') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(TRY_CAST(json_extract(u.e, '$.HerokuId__c')::VARCHAR AS DOUBLE) AS DECIMAL(38, 0))
              WHEN json_type(u.e, '$.HerokuId__c') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(u.e, '$.HerokuId__c'),
                       '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
                THEN TRY_CAST(TRY_CAST(trim(json_extract_string(u.e, '$.HerokuId__c')) AS DOUBLE) AS DECIMAL(38, 0))
         END AS id_dec
  FROM failure_batches f,
       LATERAL (SELECT unnest(CAST(f.body AS JSON[])) AS e, generate_subscripts(CAST(f.body AS JSON[]), 1) AS pos) u
  WHERE json_valid(f.body) AND json_type(f.body) = 'ARRAY'),
checked AS (
  SELECT f.batch_seq,
    CASE WHEN f.entity IS NULL OR f.entity NOT IN ('customer', 'products', 'orders') THEN 'unknown_entity'
         WHEN NOT json_valid(f.body) THEN 'not_json'
         WHEN json_type(f.body) <> 'ARRAY' THEN 'not_array'
         WHEN EXISTS (SELECT 1 FROM elems x WHERE x.batch_seq = f.batch_seq
                      AND x.id_type IS NOT NULL AND x.id_type <> 'NULL'
                      AND TRY_CAST(x.id_dec AS BIGINT) IS NULL) THEN 'bad_id'
    END AS reason
  FROM failure_batches f),
ids AS (
  SELECT x.batch_seq, CAST(x.pos AS INTEGER) AS pos, x.entity, x.received_at,
         CAST(x.id_dec AS BIGINT) AS heroku_id,
         CASE WHEN json_type(x.e, '$.Error__c') = 'VARCHAR' THEN json_extract_string(x.e, '$.Error__c') END AS error
  FROM elems x JOIN checked c ON c.batch_seq = x.batch_seq
  WHERE c.reason IS NULL AND x.id_dec IS NOT NULL)
"""

FAILURE_REPORT_VALIDATION_SQL = "WITH " + _REPORT_ELEMENTS + """
SELECT batch_seq, reason IS NULL AS accepted, reason FROM checked
"""

FAILURE_REPORT_IDS_SQL = "WITH " + _REPORT_ELEMENTS + """
SELECT batch_seq, pos, entity, heroku_id FROM ids
"""

_BUFFERS = (("customer", "buffer_customers"), ("products", "buffer_products"), ("orders", "buffer_orders"))

REPORT_FAILURES_SQL = "WITH " + _REPORT_ELEMENTS + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{e}' AS entity, t.heroku_id,
       CASE WHEN n.heroku_id IS NULL THEN t.sync_status
            WHEN t.sync_status IN ('retry', 'failed') THEN 'failed' ELSE 'retry' END AS sync_status
FROM {t} t LEFT JOIN (SELECT DISTINCT heroku_id FROM ids WHERE entity = '{e}') n ON n.heroku_id = t.heroku_id"""
    for e, t in _BUFFERS)

FAILURE_REPORT_REPLAY_SQL = "WITH " + _REPORT_ELEMENTS + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{e}' AS entity, t.heroku_id,
       CASE WHEN n.k IS NULL THEN t.sync_status
            WHEN t.sync_status IN ('retry', 'failed') OR n.k >= 2 THEN 'failed' ELSE 'retry' END AS sync_status
FROM {t} t LEFT JOIN (SELECT heroku_id, count(DISTINCT batch_seq) AS k FROM ids WHERE entity = '{e}'
                      GROUP BY heroku_id) n ON n.heroku_id = t.heroku_id"""
    for e, t in _BUFFERS)

FAILURE_UNKNOWN_IDS_SQL = "WITH " + _REPORT_ELEMENTS + "\n" + "\nUNION ALL\n".join(
    f"""SELECT entity, heroku_id, count(DISTINCT batch_seq) AS n_reports, max(received_at) AS last_received_at
FROM ids WHERE entity = '{e}' AND heroku_id NOT IN (SELECT heroku_id FROM {t})
GROUP BY entity, heroku_id""" for e, t in _BUFFERS)

FAILURE_ESCALATION_HISTORY_SQL = "WITH " + _REPORT_ELEMENTS + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{e}' AS entity, t.heroku_id, n.k AS n_reports, n.first_at AS first_reported_at,
       n.last_at AS last_reported_at, t.sync_status AS status_before,
       CASE WHEN t.sync_status IN ('retry', 'failed') OR n.k >= 2 THEN 'failed' ELSE 'retry' END AS status_after
FROM {t} t JOIN (SELECT heroku_id, count(DISTINCT batch_seq) AS k, min(received_at) AS first_at,
                        max(received_at) AS last_at FROM ids WHERE entity = '{e}' GROUP BY heroku_id) n
  ON n.heroku_id = t.heroku_id""" for e, t in _BUFFERS)

FAILURE_ERROR_SUMMARY_SQL = "WITH " + _REPORT_ELEMENTS + """
SELECT entity, error, count(*) AS n_elements, count(DISTINCT heroku_id) AS n_ids,
       count(DISTINCT batch_seq) AS n_reports, max(received_at) AS last_received_at
FROM ids GROUP BY entity, error
"""

FAILURE_DUPLICATE_REPORTS_SQL = "WITH " + _REPORT_ELEMENTS + """
SELECT min(f.batch_seq) AS first_batch_seq, max(f.batch_seq) AS last_batch_seq, count(*) AS n_copies,
       f.entity, bool_and(c.reason IS NULL) AS accepted
FROM failure_batches f JOIN checked c ON c.batch_seq = f.batch_seq
GROUP BY f.entity, f.body HAVING count(*) >= 2
"""

"""Mirror jobs: keep CRM mirror tables current from the change feed, and analyse the feed."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncbridge.functions import jsonx as J
from syncbridge.operators import mirror as ops
from syncbridge.operators.history import HISTORY_COLUMNS, history, member_flow
from syncbridge.operators.sequences import chunk_width, prior_max, prior_value
from syncbridge.operators.typed_tables import column_figures, write_typed_tables
from syncbridge.session import checkpoint_root
from syncbridge.sources.tables import read_table, write_snapshot
from syncbridge.spec import MIRROR_BATCHES_TABLE, MIRROR_RECORDS_TABLE

DEFAULT_POINT_IN_TIME = _dt.datetime(2024, 3, 15, tzinfo=_dt.timezone.utc)

# Members that are envelope or bookkeeping rather than CRM fields.
NON_FIELD_MEMBERS = ("Id", "LastModifiedDate", "attributes")


def _mirror(spark, folder) -> DataFrame:
    return read_table(spark, folder, MIRROR_RECORDS_TABLE)


def _feed(spark, folder) -> DataFrame:
    return read_table(spark, folder, MIRROR_BATCHES_TABLE)


def replay(spark: SparkSession, folder: str, include_deletes: bool = True, before=None) -> ops.FeedReplay:
    return ops.FeedReplay(_mirror(spark, folder), _feed(spark, folder), include_deletes, before)


def mirror_batch_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed request with ``accepted`` and the reason it would be refused."""
    return ops.batch_validation(_feed(spark, folder))


def explode_json_batches(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of every request body that is a JSON array."""
    return ops.explode_elements(_feed(spark, folder))


def mirror_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Typed envelope of every record of accepted upsert requests."""
    recs = ops.post_records(ops.validate(_feed(spark, folder)))
    return recs.select("batch_seq", "pos", "entity", "id", "created_date", "last_modified_date", "is_deleted")


def soft_delete_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids listed by accepted delete requests."""
    return ops.delete_ids(ops.validate(_feed(spark, folder))).select("batch_seq", "pos", "entity", "id")


def mirror_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The mirror after every accepted upsert request, in arrival order (deletes ignored)."""
    return replay(spark, folder, include_deletes=False).final()


def mirror_feed_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The mirror after the whole feed: upserts and soft deletes in arrival order."""
    return replay(spark, folder).final()


def mirror_point_in_time(spark: SparkSession, folder: str, t=DEFAULT_POINT_IN_TIME) -> DataFrame:
    """The mirror as it stood at ``t``: the feed received before ``t`` applied."""
    return replay(spark, folder, before=t).final()


def last_accepted_post(checked: DataFrame) -> int | None:
    row = checked.where(F.col("accepted") & (F.col("method") == "POST")) \
        .agg(F.max("batch_seq").alias("b")).first()
    return None if row is None else row["b"]


def mirror_upsert(spark: SparkSession, folder: str, batch_seq: int | None = None) -> DataFrame:
    """The stored mirror after one upsert request (default: the last accepted one)."""
    feed = _feed(spark, folder)
    if batch_seq is None:
        batch_seq = last_accepted_post(ops.validate(feed))
    one = feed.where(F.col("batch_seq") == F.lit(batch_seq)) if batch_seq is not None else feed.limit(0)
    one = one.where(F.col("method") == "POST")
    return ops.FeedReplay(_mirror(spark, folder), one, include_deletes=False).final()


def mirror_soft_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows with ``is_deleted`` set where an accepted delete request lists them."""
    return ops.soft_delete(_mirror(spark, folder), ops.validate(_feed(spark, folder)))


def run_mirror_upsert(spark: SparkSession, folder: str, out_folder: str, batch_seq: int | None = None) -> None:
    """Write the mirror after one upsert request, partitioned by entity."""
    write_snapshot(mirror_upsert(spark, folder, batch_seq), f"{out_folder}/{MIRROR_RECORDS_TABLE}", partition_by=["entity"])


def run_mirror_soft_delete(spark: SparkSession, folder: str, out_folder: str) -> None:
    """Write the mirror with all deletes of the feed applied, partitioned by entity."""
    write_snapshot(mirror_soft_delete(spark, folder), f"{out_folder}/{MIRROR_RECORDS_TABLE}", partition_by=["entity"])


def run_mirror_replay(spark: SparkSession, folder: str, out_folder: str, include_deletes: bool = True) -> None:
    """Write the replayed mirror and quarantine refused requests with their reason."""
    r = replay(spark, folder, include_deletes)
    write_snapshot(r.final(), f"{out_folder}/{MIRROR_RECORDS_TABLE}", partition_by=["entity"])
    write_snapshot(r.refused, f"{out_folder}/quarantine")


def mirror_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Refused feed requests as received, with the reason, written by the run that replays the feed."""
    out_folder = f"{checkpoint_root(spark).rstrip('/')}/mirror-replay-{uuid.uuid4().hex}"
    run_mirror_replay(spark, folder, out_folder)
    return spark.read.parquet(f"{out_folder}/quarantine").select("batch_seq", "entity", "method", "received_at",
                                                                 "body", "reason")


def run_mirror_history(spark: SparkSession, folder: str, path: str) -> None:
    """Write every state of every mirror record, partitioned by entity."""
    write_snapshot(history(replay(spark, folder)), path, partition_by=["entity"])


def mirror_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state a CRM record has had and when it was valid, read from the written history table."""
    path = f"{checkpoint_root(spark).rstrip('/')}/mirror-history-{uuid.uuid4().hex}"
    run_mirror_history(spark, folder, path)
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


def run_mirror_typed_tables(spark: SparkSession, folder: str, out_folder: str) -> list[str]:
    """Write the final mirror as one table per entity with a typed column per CRM field; returns the entities."""
    return write_typed_tables(replay(spark, folder).final(), out_folder)


def mirror_typed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The columns of freshly written typed mirror tables: type, values and distinct values."""
    out_folder = f"{checkpoint_root(spark).rstrip('/')}/mirror-typed-{uuid.uuid4().hex}"
    return column_figures(spark, out_folder, run_mirror_typed_tables(spark, folder, out_folder))


def opportunity_stage_flow(spark: SparkSession, folder: str) -> DataFrame:
    """How opportunities move between sales stages, after how many days, and how many stand in each now."""
    own = F.col("entity") == "opportunity"
    states = history(ops.FeedReplay(_mirror(spark, folder).where(own), _feed(spark, folder).where(own)), only=["StageName"])
    return member_flow(states, "StageName").withColumnsRenamed({"from_value": "from_stage", "to_value": "to_stage"})


def _references(spark: SparkSession, folder: str) -> DataFrame:
    """The final mirror with the members that link its tables instead of all properties.

    ``target`` is the account of a contact or opportunity and the contact of a task.
    """
    props = J.parse(F.col("properties"))
    parsed = replay(spark, folder).final().select(*ops.KEY, "is_deleted", props.alias("_p"))
    target = F.when(F.col("entity").isin("contact", "opportunity"), J.text(J.field(F.col("_p"), "AccountId"))) \
        .when(F.col("entity") == "task", J.text(J.field(F.col("_p"), "WhoId")))
    narrow = parsed.select(*ops.KEY, F.coalesce("is_deleted", F.lit(False)).alias("is_deleted"), target.alias("target"),
                           J.text(J.field(F.col("_p"), "Name")).alias("name"),
                           J.rounded_decimal(J.field(F.col("_p"), "Amount"), 38, 2).alias("amount"))
    checkpoint_root(spark)
    return narrow.checkpoint(eager=True)


def account_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row per account with its contacts, opportunities, tasks and total opportunity amount."""
    live = _references(spark, folder).where(~F.col("is_deleted"))

    def of(entity: str) -> DataFrame:
        return live.where(F.col("entity") == entity)

    # Counted per target before joining, so an account with very many records is one row in each join.
    per_contact = of("task").groupBy(F.col("target").alias("id")).agg(F.count("*").alias("n"))
    contacts = of("contact").join(per_contact, "id", "left").groupBy(F.col("target").alias("id")).agg(
        F.count("*").alias("n_contacts"), F.sum("n").alias("n_tasks"))
    opportunities = of("opportunity").groupBy(F.col("target").alias("id")).agg(
        F.count("*").alias("n_opportunities"), F.sum("amount").try_cast("decimal(28,2)").alias("total_amount"))
    joined = of("account").select("id", "name").join(contacts, "id", "left").join(opportunities, "id", "left")
    return joined.select("id", "name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                         for c in ("n_contacts", "n_opportunities", "n_tasks")], "total_amount")


def mirror_broken_references(spark: SparkSession, folder: str) -> DataFrame:
    """Records that point to an account or contact which the mirror lacks or has deleted."""
    records = _references(spark, folder)
    known = records.where(F.col("entity").isin("account", "contact")).select(
        F.col("entity").alias("target_entity"), F.col("id").alias("target"), F.col("is_deleted").alias("target_deleted"))
    pointing = records.where(~F.col("is_deleted") & F.col("target").isNotNull()).select(
        *ops.KEY, "target", F.when(F.col("entity") == "task", "contact").otherwise("account").alias("target_entity"))
    problem = F.when(F.col("target_deleted").isNull(), "missing").when(F.col("target_deleted"), "deleted")
    return pointing.join(known, ["target_entity", "target"], "left").select(
        *ops.KEY, F.col("target").alias("target_id"), problem.alias("problem")).where(F.col("problem").isNotNull())


def mirror_version_acceptance(spark: SparkSession, folder: str) -> DataFrame:
    """Per record named by the feed: versions received, applied and dropped as stale."""
    r = replay(spark, folder)
    counts = r.versions.where(~F.col("stored")).groupBy(*ops.KEY).agg(
        F.count(F.lit(1)).alias("n_received"), F.sum(F.col("accepted").cast("long")).alias("n_accepted"))
    final = r.final().select(*ops.KEY, F.col("last_modified_date").alias("final_last_modified"))
    out = counts.join(final, ops.KEY, "left")
    return out.select(*ops.KEY, "n_received", "n_accepted",
                      (F.col("n_received") - F.col("n_accepted")).alias("n_stale"), "final_last_modified")


def mirror_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """One entry per insert, applied update or soft delete, in arrival order."""
    return replay(spark, folder).changelog()


def _value_key(value: Column) -> Column:
    """A text that is the same for equal JSON values."""
    return J.comparable_text(value)


def _canonical(props_text) -> Column:
    return _value_key(J.parse(props_text))


def mirror_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Stored mirror against the mirror after the feed: inserted, updated or unchanged."""
    stored = _mirror(spark, folder).select(
        *ops.KEY, *[F.col(c).alias(f"old_{c}") for c in ("created_date", "last_modified_date", "is_deleted")],
        _canonical(F.col("properties")).alias("old_props"), F.lit(True).alias("_was"))
    final = replay(spark, folder).final().select(
        *ops.KEY, "created_date", "last_modified_date", "is_deleted",
        _canonical(F.col("properties")).alias("props"))
    both = stored.join(final, ops.KEY, "full_outer")
    same = (F.col("old_created_date").eqNullSafe(F.col("created_date"))
            & F.col("old_last_modified_date").eqNullSafe(F.col("last_modified_date"))
            & F.col("old_is_deleted").eqNullSafe(F.col("is_deleted"))
            & F.col("old_props").eqNullSafe(F.col("props")))
    change = F.when(F.col("_was").isNull(), F.lit("inserted")).when(same, F.lit("unchanged")) \
        .otherwise(F.lit("updated"))
    newly = F.coalesce(F.col("is_deleted"), F.lit(False)) & ~F.coalesce(F.col("old_is_deleted"), F.lit(False))
    return both.select(*ops.KEY, change.alias("change"), newly.alias("newly_deleted"))


def mirror_properties_flat(spark: SparkSession, folder: str) -> DataFrame:
    """The final mirror as one row per record and top-level property."""
    final = replay(spark, folder).final()
    return final.select(*ops.KEY, F.explode(ops.members(J.parse(F.col("properties")))).alias("key", "_v")) \
        .select(*ops.KEY, "key", J.json_text(F.col("_v")).alias("value"))


def mirror_property_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Fields the CRM sends per entity: how often, since when, with which JSON types."""
    recs = ops.post_records(ops.validate(_feed(spark, folder)))
    rows = recs.select("entity", "batch_seq", F.explode(ops.members(F.col("record"))).alias("key", "_v")) \
        .withColumn("_kind", J.kind(F.col("_v")))
    return (rows.groupBy("entity", "key")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.sum((F.col("_kind") != "null").cast("long")).alias("n_non_null"),
                 F.min("batch_seq").alias("first_batch_seq"),
                 F.array_sort(F.collect_set(F.when(F.col("_kind") != "null", F.col("_kind")))).alias("types")))


def mirror_entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per mirror table after the feed, split by deletion flag."""
    final = replay(spark, folder).final()
    flag = F.col("is_deleted")
    return final.groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum(F.coalesce(flag, F.lit(False)).cast("long")).alias("n_deleted"),
        F.sum(F.coalesce(~flag, F.lit(False)).cast("long")).alias("n_live"),
        F.sum(flag.isNull().cast("long")).alias("n_flag_null"))


def mirror_stuck_null_time(spark: SparkSession, folder: str) -> DataFrame:
    """Stored records with NULL modified time that the feed keeps sending versions for."""
    stuck = _mirror(spark, folder).where(F.col("last_modified_date").isNull()).select(*ops.KEY)
    recs = ops.post_records(ops.validate(_feed(spark, folder)))
    return recs.join(stuck, ops.KEY, "inner").groupBy(*ops.KEY).agg(
        F.count(F.lit(1)).alias("n_ignored"), F.max("last_modified_date").alias("latest_incoming"))


def mirror_envelope_nulled(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose created date or deletion flag became NULL while properties keep a value."""
    final = replay(spark, folder).final()
    props = J.parse(F.col("properties"))
    created_nulled = F.col("created_date").isNull() & J.present(J.field(props, "CreatedDate"))
    flag_nulled = F.col("is_deleted").isNull() & J.present(J.field(props, "IsDeleted"))
    return final.select(*ops.KEY, created_nulled.alias("created_nulled"), flag_nulled.alias("flag_nulled")) \
        .where(F.col("created_nulled") | F.col("flag_nulled"))


def mirror_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity and field, how often applied updates changed its value."""
    r = replay(spark, folder)
    acc = r.accepted_records()
    rows = acc.select(*ops.KEY, "seq", "is_first", "stored",
                      F.explode(ops.members(F.col("record"))).alias("key", "_v")) \
        .withColumn("_vk", _value_key(F.col("_v"))).drop("_v")
    scanned = prior_value(rows, [*ops.KEY, "key"], "seq", "_vk", "_prev", r.width, "_had")
    updates = scanned.where(~F.col("is_first") & ~F.col("stored") & ~F.col("key").isin(*NON_FIELD_MEMBERS))
    changed = updates.where(~F.col("_had") | (F.col("_prev") != F.col("_vk")))
    return changed.groupBy("entity", "key").agg(F.count(F.lit(1)).alias("n_changes"),
                                                F.max("seq").alias("last_batch_seq"))


def feed_late_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Records older than a version of the same record received earlier, and by how much."""
    stored = _mirror(spark, folder).select(*ops.KEY, F.lit(ops.STORED_SEQ).alias("seq"),
                                           F.lit(None).cast("int").alias("pos"), "last_modified_date")
    feed = _feed(spark, folder)
    recs = ops.post_records(ops.validate(feed)).select(*ops.KEY, F.col("batch_seq").alias("seq"), "pos",
                                                         "last_modified_date")
    scanned = prior_max(stored.unionByName(recs), ops.KEY, "seq", "last_modified_date", "_m",
                        chunk_width(feed, "batch_seq"))
    late = scanned.where((F.col("seq") != F.lit(ops.STORED_SEQ)) & (F.col("last_modified_date") < F.col("_m")))
    lateness = (F.unix_micros(F.col("_m")) - F.unix_micros(F.col("last_modified_date"))) / F.lit(1e6)
    return late.select(F.col("seq").alias("batch_seq"), "pos", *ops.KEY, lateness.alias("lateness_seconds"))


def hot_records_top(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The records with the most versions in the feed (a top-k report)."""
    recs = ops.post_records(ops.validate(_feed(spark, folder)))
    counts = recs.groupBy(*ops.KEY).agg(F.count(F.lit(1)).alias("n_versions"))
    order = [F.col("n_versions").desc(), F.col("entity").asc(), F.col("id").asc()]
    head = counts.orderBy(*order).limit(top)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")) \
        .select("rank", *ops.KEY, "n_versions")


def feed_distinct_ids_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct records touched per entity (HyperLogLog++, 1% standard error)."""
    recs = ops.post_records(ops.validate(_feed(spark, folder)))
    return recs.groupBy("entity").agg(F.approx_count_distinct("id", 0.01).cast("double").alias("approx_ids"))


def feed_duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Requests delivered more than once with identical entity, method and body.

    Grouped by SHA-256 digest and byte length of the body, so the shuffle does
    not carry the bodies.
    """
    feed = _feed(spark, folder)
    return (feed.groupBy("entity", "method", F.sha2(F.col("body"), 256).alias("_digest"),
                         F.octet_length("body").alias("_len"))
            .agg(F.min("batch_seq").alias("first_batch_seq"), F.max("batch_seq").alias("last_batch_seq"),
                 F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") >= 2)
            .select("first_batch_seq", "last_batch_seq", "n_copies", "entity", "method"))


# DuckDB statements of the same results, over the tables registered as views.
_DELETE_REQUESTS = """
deletes AS (
  SELECT batch_seq, entity, body FROM mirror_batches
  WHERE entity IN ('account', 'contact', 'opportunity', 'task') AND method = 'DELETE'
    AND json_valid(body) AND json_type(body) = 'ARRAY'
    AND NOT EXISTS (SELECT 1 FROM unnest(CAST(body AS JSON[])) AS u(e) WHERE json_type(u.e) <> 'VARCHAR')),
ids AS (
  SELECT d.batch_seq, d.entity, CAST(g.pos - 1 AS INTEGER) AS pos, g.id
  FROM deletes d, LATERAL (SELECT unnest(CAST(d.body AS VARCHAR[])) AS id,
                                  generate_subscripts(CAST(d.body AS VARCHAR[]), 1) AS pos) g)
"""

SOFT_DELETE_IDS_SQL = "WITH " + _DELETE_REQUESTS + """
SELECT batch_seq, pos, entity, id FROM ids
"""

MIRROR_SOFT_DELETE_SQL = "WITH " + _DELETE_REQUESTS + """
SELECT m.entity, m.id, m.created_date, m.last_modified_date, m.properties,
       CASE WHEN EXISTS (SELECT 1 FROM ids i WHERE i.entity = m.entity AND i.id = m.id) THEN true
            ELSE m.is_deleted END AS is_deleted
FROM mirror_records m
"""

FEED_DUPLICATE_DELIVERIES_SQL = """
SELECT min(batch_seq) AS first_batch_seq, max(batch_seq) AS last_batch_seq, count(*) AS n_copies, entity, method
FROM mirror_batches GROUP BY entity, method, body HAVING count(*) >= 2
"""

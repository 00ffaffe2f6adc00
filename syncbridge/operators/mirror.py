"""CRM mirror tables maintained from a JSON change feed.

A feed request is a POST (a JSON array of records to upsert) or a DELETE (a
JSON array of record ids to soft-delete) for one mirror entity. Requests are
checked whole; accepted ones apply in ``batch_seq`` (arrival) order:

* a record for an unknown (entity, id) is inserted;
* a record for a stored one is applied only when both its and the stored
  ``LastModifiedDate`` are non-NULL and it is not older; it then replaces the
  envelope columns and merges its top-level members into ``properties`` (the
  incoming member wins, nested objects are replaced whole, JSON null is kept);
* a delete sets ``is_deleted`` of a stored row and changes nothing else.

Replaying many requests at once (:class:`FeedReplay`) relies on two facts.
Accepted times never decrease, so a version is accepted exactly when its time
is at least the greatest time of all earlier versions of its record (and the
record's first version had a time). And the merged properties hold, per
member, the value from the latest accepted version carrying that member.
Both are computed with per-record scans that stay balanced under hot records
(:mod:`syncbridge.operators.sequences`) and with map-side-combined
``max_by`` aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncbridge.functions import jsonx as J
from syncbridge.operators.sequences import chunk_width, prior_max
from syncbridge.spec import MIRROR_ENTITIES

# Sequence number given to the stored mirror row: before every request.
STORED_SEQ = -(2 ** 63)

KEY = ["entity", "id"]

MIRROR_COLUMNS = ["entity", "id", "created_date", "last_modified_date", "properties", "is_deleted"]


def _flag(member: Column) -> Column:
    k = J.kind(member)
    return (F.when(k == "boolean", F.variant_get(member, "$", "boolean"))
            .when((k == "string") & F.variant_get(member, "$", "string").isin("true", "false"),
                  F.variant_get(member, "$", "string") == "true"))


# The members of a record that become columns of the mirror.
_ENVELOPE_MEMBERS = "struct<Id:variant,CreatedDate:variant,LastModifiedDate:variant,IsDeleted:variant>"


def _typed_envelope(given: Column) -> Column:
    """The envelope of one record, and which of its members were given; NULL if ``given`` is."""
    return F.when(given.isNotNull(), F.struct(
        J.text(given["Id"]).alias("id"), J.instant_text(given["CreatedDate"]).alias("created_date"),
        J.instant_text(given["LastModifiedDate"]).alias("last_modified_date"), _flag(given["IsDeleted"]).alias("is_deleted"),
        J.present(given["CreatedDate"]).alias("has_created"), J.present(given["LastModifiedDate"]).alias("has_modified"),
        J.present(given["IsDeleted"]).alias("has_flag")))


def _bad_time(e: Column) -> Column:
    return (e["has_created"] & e["created_date"].isNull()) | (e["has_modified"] & e["last_modified_date"].isNull())


def _record_id(element: Column) -> Column:
    return J.text(J.field(element, "Id"))


def validate(batches: DataFrame) -> DataFrame:
    """Add ``reason`` (first refusal that applies, NULL when accepted), ``accepted``,
    ``_elements`` (the parsed array) and ``_envelopes`` (of the records of a POST, in the same order).

    Reasons: ``unknown_entity`` (entity or method unknown), ``not_json``,
    ``not_array``, ``bad_element``, and for POST ``missing_id``,
    ``duplicate_id``, ``bad_time``, ``bad_flag``.

    The body is parsed once into a column that the checks then share.
    """
    parsed = batches.withColumn("_v", J.parse(F.col("body")))
    parsed = parsed.withColumn("_elements", J.as_array(F.col("_v")))
    arr = F.col("_elements")
    method = F.col("method")
    is_post = method == "POST"
    known = F.coalesce(F.col("entity").isin(*MIRROR_ENTITIES) & method.isin("POST", "DELETE"), F.lit(False))
    # An element that is no object has no envelope.
    given = F.when(is_post, F.try_variant_get(F.col("_v"), "$", f"array<{_ENVELOPE_MEMBERS}>"))
    with_envelopes = parsed.withColumn("_envelopes", F.coalesce(F.transform(given, _typed_envelope), F.array()))
    envelopes = F.col("_envelopes")
    ids = envelopes["id"]
    reason = (F.when(~known, F.lit("unknown_entity"))
              .when(F.col("_v").isNull(), F.lit("not_json"))
              .when(arr.isNull(), F.lit("not_array"))
              .when(~is_post & F.exists(arr, lambda e: J.kind(e) != "string"), F.lit("bad_element"))
              .when(is_post & F.exists(envelopes, lambda e: e.isNull()), F.lit("bad_element"))
              .when(is_post & F.exists(ids, lambda i: i.isNull() | (i == "")), F.lit("missing_id"))
              .when(is_post & (F.size(F.array_distinct(ids)) < F.size(ids)), F.lit("duplicate_id"))
              .when(is_post & F.exists(envelopes, _bad_time), F.lit("bad_time"))
              .when(is_post & F.exists(envelopes, lambda e: e["has_flag"] & e["is_deleted"].isNull()), F.lit("bad_flag")))
    out = with_envelopes.withColumn("reason", reason).drop("_v")
    return out.withColumn("accepted", F.col("reason").isNull())


def batch_validation(batches: DataFrame) -> DataFrame:
    return validate(batches).select("batch_seq", "accepted", "reason")


def explode_elements(batches: DataFrame) -> DataFrame:
    """Every element of every body that is a JSON array, whatever else is wrong with it."""
    arr = J.as_array(J.parse(F.col("body")))
    return batches.select("batch_seq", F.posexplode(arr).alias("pos", "_e")) \
        .select("batch_seq", F.col("pos").cast("int").alias("pos"), J.json_text(F.col("_e")).alias("element"))


def envelope(records_variant: Column) -> list[Column]:
    """Typed envelope columns of one record."""
    return [
        _record_id(records_variant).alias("id"),
        J.instant_text(J.field(records_variant, "CreatedDate")).alias("created_date"),
        J.instant_text(J.field(records_variant, "LastModifiedDate")).alias("last_modified_date"),
        _flag(J.field(records_variant, "IsDeleted")).alias("is_deleted"),
    ]


def post_records(checked: DataFrame) -> DataFrame:
    """One row per record of an accepted POST request, envelope lifted, record kept."""
    exploded = checked.select("batch_seq", "entity", "received_at", F.posexplode(
        F.when(F.col("accepted") & (F.col("method") == "POST"), F.col("_elements"))).alias("pos", "_r"))
    return exploded.select("batch_seq", F.col("pos").cast("int").alias("pos"), "entity", "received_at",
                           *envelope(F.col("_r")), F.col("_r").alias("record"))


def delete_ids(checked: DataFrame) -> DataFrame:
    """One row per id listed by an accepted DELETE request."""
    exploded = checked.select("batch_seq", "entity", "received_at", F.posexplode(
        F.when(F.col("accepted") & (F.col("method") == "DELETE"), F.col("_elements"))).alias("pos", "_d"))
    return exploded.select("batch_seq", F.col("pos").cast("int").alias("pos"), "entity", "received_at",
                           F.variant_get("_d", "$", "string").alias("id"))


def checked_elements(batches: DataFrame) -> DataFrame:
    """Every element of every accepted request, and one row for each other request, from one pass over the feed.

    POST elements carry the envelope and the record; DELETE elements carry the
    id only. A refused request has no ``pos``, and ``refused`` holds it as received, with the reason.
    The replay reads this table several times (versions, deletes, sequence range, refused
    requests), so it is materialised in the session's checkpoint folder
    instead of checking the bodies again for each use.
    """
    from syncbridge.session import checkpoint_root
    exploded = validate(batches).select(
        "batch_seq", "entity", "method", "received_at",
        F.when(~F.col("accepted"), F.struct(*batches.columns, "reason")).alias("refused"),
        F.posexplode_outer(F.when(F.col("accepted"), F.arrays_zip("_elements", "_envelopes"))).alias("pos", "_e"))
    is_post = F.col("method") == "POST"
    element, lifted = F.col("_e._elements"), F.col("_e._envelopes")
    rows = exploded.select(
        "batch_seq", F.col("pos").cast("int").alias("pos"), "entity", "method", "received_at",
        F.when(is_post, lifted["id"]).otherwise(F.variant_get(element, "$", "string")).alias("id"),
        *[lifted[name].alias(name) for name in ("created_date", "last_modified_date", "is_deleted")],
        F.when(is_post, element).alias("record"), "refused")
    checkpoint_root(batches.sparkSession)
    return rows.checkpoint(eager=True)


def members(props: Column) -> Column:
    """A JSON object as ``map<string, variant>`` of its top-level members."""
    return F.try_variant_get(props, "$", "map<string,variant>")


def stored_versions(mirror: DataFrame) -> DataFrame:
    """The stored mirror rows as the first version of each record."""
    return mirror.select("entity", "id", F.lit(STORED_SEQ).alias("seq"), F.lit(None).cast("int").alias("pos"),
                         "created_date", "last_modified_date", "is_deleted",
                         J.parse(F.col("properties")).alias("record"), F.lit(True).alias("stored"),
                         F.lit(None).cast("timestamp").alias("received_at"))


class FeedReplay:
    """The result of applying accepted feed requests to a stored mirror in arrival order.

    ``include_deletes`` chooses whether DELETE requests apply; ``before`` keeps
    only requests received before that instant. All members are lazy
    DataFrames built on the same annotated versions. ``mirror`` may be a function
    that gets the keys the requests name and returns the stored records with them;
    then :meth:`final` holds only these records.
    """

    def __init__(self, mirror: DataFrame | Callable[[DataFrame], DataFrame], batches: DataFrame, include_deletes: bool = True,
                 before=None, chunks: int | None = None):
        if before is not None:
            from syncbridge.functions.sync import instant
            batches = batches.where(F.col("received_at") < instant(before))
        checked = checked_elements(batches)
        # Refused requests as received, with the reason.
        self.refused = checked.where(F.col("refused").isNotNull()).select("refused.*")
        elements = checked.where(F.col("pos").isNotNull()).drop("refused")
        self.records = elements.where(F.col("method") == "POST").drop("method")
        # Most steps don't need the records, which are the bulk of the data.
        accepted = elements.drop("record").checkpoint(eager=True)
        upserts = accepted.where(F.col("method") == "POST")
        incoming = upserts.select(
            "entity", "id", F.col("batch_seq").alias("seq"), "pos", "created_date", "last_modified_date",
            "is_deleted", F.lit(False).alias("stored"), "received_at")
        # Stored records that no request names keep their row as it is, unparsed.
        named = (accepted if include_deletes else upserts).select(*KEY).distinct()
        if callable(mirror):
            mirror = mirror(named)
        self.unnamed = mirror.join(named, KEY, "left_anti").select(*MIRROR_COLUMNS)
        stored = stored_versions(mirror.join(named, KEY, "left_semi"))
        versions = stored.drop("record").unionByName(incoming)
        width = chunk_width(accepted, "batch_seq", chunks) if chunks else chunk_width(accepted, "batch_seq")
        self.width = width
        # Acceptance is decided on narrow rows; the records (the bulk of the
        # data) join back once, for the accepted versions only.
        self._with_records = stored.select(*KEY, "seq", "record").unionByName(
            self.records.select(*KEY, F.col("batch_seq").alias("seq"), "record"))
        events = versions.withColumn("is_delete", F.lit(False))
        self._named_deletes = None
        if include_deletes:
            self._named_deletes = accepted.where(F.col("method") == "DELETE")
            events = events.unionByName(self._named_deletes.select(
                *KEY, F.col("batch_seq").alias("seq"), "pos", "received_at", F.lit(False).alias("stored"),
                F.lit(True).alias("is_delete")), allowMissingColumns=True)
        # One scan by record and chunk tells every event what came before it, so that the
        # versions of a hot record never meet in one task.
        scanned = prior_max(events, KEY, "seq", "last_modified_date", "prior_max_time", width,
                            first_where=~F.col("is_delete")).withColumnRenamed("first_value", "first_time")
        is_first = F.col("seq") == F.col("first_seq")
        applies = (F.col("first_time").isNotNull() & F.col("last_modified_date").isNotNull()
                   & (F.col("last_modified_date") >= F.col("prior_max_time")))
        self.versions = scanned.where(~F.col("is_delete")).withColumn("is_first", is_first) \
            .withColumn("accepted", is_first | F.coalesce(applies, F.lit(False)))
        # Deletes of records that exist by then.
        self.deletes = scanned.where(F.col("is_delete") & (F.col("first_seq") < F.col("seq"))) \
            .withColumnRenamed("seq", "batch_seq") if include_deletes else None

    def accepted(self) -> DataFrame:
        """Accepted versions (narrow: no record)."""
        return self.versions.where("accepted")

    def accepted_records(self) -> DataFrame:
        """Accepted versions with their records."""
        return self._with_records.join(self.accepted(), [*KEY, "seq"], "inner")

    def final(self) -> DataFrame:
        """One row per record after the whole replay."""
        acc = self.accepted()
        last = acc.groupBy(*KEY).agg(
            F.max_by(F.struct("seq", "created_date", "last_modified_date", "is_deleted"), "seq").alias("_last"))
        member_rows = self.accepted_records().select(
            *KEY, "seq", F.explode(members(F.col("record"))).alias("key", "value"))
        latest = member_rows.groupBy(*KEY, "key").agg(F.max_by("value", "seq").alias("value"))
        props = latest.groupBy(*KEY).agg(
            F.to_json(F.map_from_entries(F.collect_list(F.struct("key", "value")))).alias("properties"))
        out = last.join(props, KEY, "left")
        is_deleted = F.col("_last.is_deleted")
        if self._named_deletes is not None:
            last_delete = self._named_deletes.groupBy(*KEY).agg(F.max("batch_seq").alias("_del_seq"))
            out = out.join(last_delete, KEY, "left")
            is_deleted = F.when(F.coalesce(F.col("_del_seq") > F.col("_last.seq"), F.lit(False)), F.lit(True)) \
                .otherwise(F.col("_last.is_deleted"))
        named = out.select("entity", "id", F.col("_last.created_date").alias("created_date"),
                           F.col("_last.last_modified_date").alias("last_modified_date"),
                           F.coalesce(F.col("properties"), F.lit("{}")).alias("properties"),
                           is_deleted.alias("is_deleted"))
        return named.unionByName(self.unnamed)

    def changelog(self) -> DataFrame:
        """One entry per insert, applied update or effective delete."""
        acc = self.accepted().where(~F.col("stored"))
        upserts = acc.select(F.col("seq").alias("batch_seq"), "pos", *KEY,
                             F.when(F.col("is_first"), F.lit("insert")).otherwise(F.lit("update")).alias("op"),
                             "last_modified_date")
        if self.deletes is None:
            return upserts
        # The row's time after a delete is the greatest accepted time before it:
        # the prior maximum over all earlier versions, unless the first had none.
        time_after = F.when(F.col("first_time").isNotNull(), F.col("prior_max_time"))
        deletes = self.deletes.select("batch_seq", "pos", *KEY, F.lit("delete").alias("op"),
                                      time_after.alias("last_modified_date"))
        return upserts.unionByName(deletes)


def soft_delete(mirror: DataFrame, checked: DataFrame) -> DataFrame:
    """Set ``is_deleted`` on stored rows listed by accepted DELETE requests."""
    hits = delete_ids(checked).select(*KEY).distinct().withColumn("_hit", F.lit(True))
    joined = mirror.join(hits, KEY, "left")
    return joined.withColumn("is_deleted", F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("is_deleted"))) \
        .select(*MIRROR_COLUMNS)

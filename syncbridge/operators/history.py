"""Every state a mirror record has had, from one replay of the change feed.

A state holds the whole record, so the members merged so far are carried along
its changes. A record with very many changes has them cut into chunks of
requests, and each chunk starts from what the chunks before it left.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncbridge.functions import jsonx as J
from syncbridge.operators.mirror import KEY, STORED_SEQ, FeedReplay, members
from syncbridge.operators.sequences import chunk_of, prior_value
from syncbridge.session import checkpoint_root

# Most changes of a record that stay together, and most requests that a chunk of a larger record spans.
CHUNK_REQUESTS = 10_000

HISTORY_COLUMNS = ["entity", "id", "version", "batch_seq", "valid_from", "valid_to", "created_date",
                   "last_modified_date", "properties", "is_deleted"]

CHUNK = [*KEY, "_chunk"]


def _merge_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``carried`` and ``members`` by the ``properties`` after each change: a later member replaces an earlier one.

    Changes come by chunk and in order, so only the members of one record are held.
    """
    chunk, held, text, quoted = None, {}, "{}", {}
    for batch in batches:
        texts, given = [], [_entries(batch.column(name)) for name in ("carried", "members")]
        for i, own in enumerate(zip(*(batch.column(name).to_pylist() for name in CHUNK))):
            if own != chunk:
                chunk, held, text = own, {}, "{}"
            for starts, names, values in given:
                if starts[i] < starts[i + 1]:
                    for name, value in zip(names[starts[i]:starts[i + 1]], values[starts[i]:starts[i + 1]]):
                        if name not in quoted:
                            quoted[name] = json.dumps(name) + ":"
                        held[name] = quoted[name] + value
                    text = "{" + ",".join(held.values()) + "}"
            texts.append(text)
        yield batch.drop_columns(["seq", "carried", "members"]).append_column("properties", pa.array(texts, pa.string()))


def _entries(maps: pa.MapArray) -> tuple[list[int], list[str], list[str]]:
    """Where the entries of each map start, and the names and values of all; a null has no entries."""
    return maps.offsets.to_pylist(), *(part.to_numpy(zero_copy_only=False).tolist() for part in (maps.keys, maps.items))


def _given(record: Column, only: list[str] | None) -> Column:
    """The members of a record, or those of ``only`` that it has."""
    if only is None:
        return members(record)
    named = F.array(*[F.struct(F.lit(name).alias("name"), J.field(record, name).alias("value")) for name in only])
    return F.map_from_entries(F.filter(named, lambda member: member["value"].isNotNull()))


def _changes(replay: FeedReplay, most: int, only: list[str] | None = None) -> DataFrame:
    """One row per record and request that changed it; ``members`` and ``times`` are NULL for deletes.

    ``_chunk`` is NULL for records with up to ``most`` changes.
    """
    texts = F.transform_values(_given(F.col("record"), only), lambda _, v: F.coalesce(J.json_text(v), F.lit("null")))
    upserts = replay.accepted_records().select(
        *KEY, "seq", "received_at", "is_deleted", F.struct("created_date", "last_modified_date").alias("times"),
        texts.alias("members"))
    if replay.deletes is not None:
        deletes = replay.deletes.groupBy(*KEY, F.col("batch_seq").alias("seq")).agg(
            F.max("received_at").alias("received_at"), F.lit(True).alias("is_deleted"))
        upserts = upserts.unionByName(deletes, allowMissingColumns=True)
    checkpoint_root(upserts.sparkSession)
    changes = upserts.checkpoint(eager=True)
    # At most one in ``most`` changes has a row here.
    large = changes.groupBy(*KEY).agg(F.count("*").alias("n")).where(F.col("n") > most).select(*KEY, F.lit(True).alias("large"))
    return changes.join(F.broadcast(large.checkpoint(eager=True)), KEY, "left") \
        .withColumn("_chunk", F.when(F.col("large"), chunk_of("seq", min(replay.width, most)))).drop("large")


def _carried_members(changes: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per chunk, the members that the chunks before it left."""
    latest = changes.select(*CHUNK, "seq", F.explode("members").alias("name", "value")) \
        .groupBy(*CHUNK, "name").agg(F.max_by("value", "seq").alias("value"))
    every = chunks.select(*CHUNK).join(latest.select(*KEY, "name").distinct(), KEY)
    before = Window.partitionBy(*KEY, "name").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    left = every.join(latest, [*CHUNK, "name"], "left").withColumn("value", F.last("value", ignorenulls=True).over(before))
    return left.where(F.col("value").isNotNull()).groupBy(*CHUNK).agg(
        F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("carried"))


def _from_feed(value: Column) -> Column:
    return F.when(F.col("seq") != F.lit(STORED_SEQ), value)


def history(replay: FeedReplay, chunk_requests: int = CHUNK_REQUESTS, only: list[str] | None = None) -> DataFrame:
    """One row per state of every record, numbered in order, with the time it was valid.

    The first state of a stored record has no ``batch_seq`` and ``valid_from``; the last state
    of every record has no ``valid_to``. A request that changes no value still begins a state.
    Who needs few members names them in ``only``; the ``properties`` of records in the feed then hold no others.
    """
    changes = _changes(replay, chunk_requests, only)
    cut = changes.where(F.col("_chunk").isNotNull())
    upsert_seq = F.when(F.col("times").isNotNull(), F.col("seq"))
    chunks = cut.groupBy(*CHUNK).agg(F.count("*").alias("n"), F.min_by("received_at", "seq").alias("begins"),
                                     F.max_by("times", upsert_seq).alias("times"))
    by_chunk = Window.partitionBy(*KEY).orderBy("_chunk")
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(*CHUNK, F.sum("n").over(before).alias("n_before"),
                            F.lead("begins").over(by_chunk).alias("next_begins"),
                            F.last("times", ignorenulls=True).over(before).alias("times_before"))
    begun = cut.join(offsets.join(_carried_members(cut, chunks), CHUNK, "left"), CHUNK)
    # Most records are in one chunk and need nothing from others.
    dealt = begun.unionByName(changes.where(F.col("_chunk").isNull()), allowMissingColumns=True).repartition(*CHUNK)
    in_chunk = Window.partitionBy(*CHUNK).orderBy("seq")
    place = F.row_number().over(in_chunk)
    so_far = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    times = F.coalesce(F.last("times", ignorenulls=True).over(so_far), F.col("times_before"))
    placed = dealt.select(
        *CHUNK, "seq", "members", F.when(place == 1, F.col("carried")).alias("carried"),
        (F.coalesce("n_before", F.lit(0)) + place).alias("version"), _from_feed(F.col("seq")).alias("batch_seq"),
        _from_feed(F.col("received_at")).alias("valid_from"),
        F.coalesce(F.lead("received_at").over(in_chunk), F.col("next_begins")).alias("valid_to"),
        times.alias("times"), "is_deleted")
    merged = placed.sortWithinPartitions(*CHUNK, "seq").mapInArrow(
        _merge_members, "entity string, id string, _chunk long, version long, batch_seq long, valid_from timestamp, "
                        "valid_to timestamp, times struct<created_date: timestamp, last_modified_date: timestamp>, "
                        "is_deleted boolean, properties string")
    untouched = replay.unnamed.withColumn("version", F.lit(1).cast("bigint"))
    return merged.select("*", "times.*").drop("_chunk", "times") \
        .unionByName(untouched, allowMissingColumns=True).select(*HISTORY_COLUMNS)


def member_flow(states: DataFrame, member: str, chunk_versions: int = CHUNK_REQUESTS) -> DataFrame:
    """How records move between the values of a text member: ``from_value``, ``to_value``, ``n``, ``mean_days``.

    A stay is a run of successive states with one value; states where the member is no text
    are passed over. ``mean_days`` is the mean time from the start of a stay to that of the next, by modified time;
    moves where one of them is unknown count in ``n`` only. Rows without ``to_value`` count the
    records that have the value now and aren't deleted.
    """
    valued = states.select(*KEY, "version", "last_modified_date", "valid_to", "is_deleted",
                           J.text(J.field(J.parse(F.col("properties")), member)).alias("value")).where("value is not null").checkpoint()
    stays = prior_value(valued, KEY, "version", "value", "_before", chunk_versions, "_known") \
        .where(~F.col("_known") | (F.col("_before") != F.col("value"))) \
        .select(*KEY, "version", F.struct("value", "last_modified_date").alias("stay"))
    moves = prior_value(stays, KEY, "version", "stay", "left", chunk_versions, "moved").where("moved")
    days = (F.unix_micros("stay.last_modified_date") - F.unix_micros("left.last_modified_date")) / F.lit(86_400e6)
    moved = moves.groupBy(F.col("left.value").alias("from_value"), F.col("stay.value").alias("to_value")).agg(
        F.count("*").alias("n"), F.avg(days).alias("mean_days"))
    now = valued.where(F.col("valid_to").isNull() & ~F.coalesce("is_deleted", F.lit(False))).groupBy(F.col("value").alias("from_value")).agg(
        F.count("*").alias("n"))
    return moved.unionByName(now, allowMissingColumns=True)

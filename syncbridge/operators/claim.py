"""Claiming pending buffer rows in priority order under a row limit.

A claim picks the first ``limit`` pending rows in priority order, marks every
row that shares a picked natural key as in flight, and returns the marked rows
with their new status. Keys are matched with plain equality, so a picked row
with a NULL key part uses a slot but marks (and delivers) nothing. Rows that
share a picked key are marked whether pending or not, ``failed`` included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncbridge.functions.sync import (DEFAULT_AS_OF, claim_transition, delivery_order,
                                       pending_rows, priority_order)
from syncbridge.operators.ordering import SINGLE_TASK_ROWS, rank
from syncbridge.session import checkpoint_root
from syncbridge.spec import BufferSpec

# Picked key sets up to this size are broadcast to the table scan; larger ones
# (or an unlimited claim) are joined by shuffling both sides on the key.
BROADCAST_KEY_ROWS = 1_000_000

DEFAULT_LIMIT = 500


@dataclass
class ClaimResult:
    """A claim's two outputs; both are lazy and derive from the same picked keys."""

    batch: DataFrame    # delivered rows with their delivery place ``pos``
    marked: DataFrame   # the whole table after marking; ``_hit`` tells which rows were marked

    @property
    def next_table(self) -> DataFrame:
        """The whole table after marking."""
        return self.marked.drop("_hit")

    @property
    def changed(self) -> DataFrame:
        """``heroku_id`` and new ``sync_status`` of every marked row."""
        return self.marked.where("_hit").select("heroku_id", "sync_status")


def check_limit(limit: int | None) -> None:
    if limit is not None and (not isinstance(limit, int) or limit < 0):
        raise ValueError(f"limit must be None or an integer >= 0, got {limit!r}")


def pending(table: DataFrame, as_of=DEFAULT_AS_OF, lease_hours: float = 0) -> DataFrame:
    return pending_rows(table, as_of, lease_hours)


def pick(table: DataFrame, spec: BufferSpec, as_of=DEFAULT_AS_OF, lease_hours: float = 0,
         limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """The pending rows a claim takes: the first ``limit`` in priority order, or all."""
    check_limit(limit)
    rows = pending(table, as_of, lease_hours)
    if limit is None:
        return rows
    if limit == 0:
        return rows.limit(0)
    if limit <= SINGLE_TASK_ROWS:
        # Top-k: each task keeps its best ``limit`` rows, one task merges them.
        return rows.orderBy(*priority_order(spec)).limit(limit)
    ranked = rank(rows, priority_order(spec), "_pick_pos")
    return ranked.where(F.col("_pick_pos") <= limit).drop("_pick_pos")


def key_match(keys: DataFrame, key_cols: tuple[str, ...], bounded_rows: int | None) -> DataFrame:
    """Distinct non-NULL keys with a ``_hit`` flag, broadcast when their count is bounded."""
    cond = None
    for c in key_cols:
        part = F.col(c).isNotNull()
        cond = part if cond is None else cond & part
    hits = keys.select(*key_cols).where(cond).distinct().withColumn("_hit", F.lit(True))
    if bounded_rows is not None and bounded_rows <= BROADCAST_KEY_ROWS:
        hits = F.broadcast(hits)
    return hits


def mark_by_key(table: DataFrame, keys: DataFrame, key_cols: tuple[str, ...],
                transition: Column, bounded_rows: int | None) -> DataFrame:
    """``UPDATE ... FROM``: apply ``transition`` to ``sync_status`` of rows matching a key.

    Returns the table with the new status and a boolean ``_hit`` column.
    """
    hits = key_match(keys, key_cols, bounded_rows)
    joined = table.join(hits, list(key_cols), "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = joined.withColumn("_hit", hit) \
        .withColumn("sync_status", F.when(hit, transition).otherwise(F.col("sync_status")))
    return out.select(*table.columns, "_hit")


def shared_small(df: DataFrame, bounded_rows: int | None) -> DataFrame:
    """Compute a small, bounded result once for all the plans that use it.

    The batch, the next snapshot and the item lookup all start from the picked
    keys; checkpointing them (at most ``bounded_rows`` rows) keeps the table
    from being scanned and top-k sorted once per use. Unbounded results stay lazy.
    """
    if bounded_rows is None or bounded_rows > BROADCAST_KEY_ROWS:
        return df
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def claim(table: DataFrame, spec: BufferSpec, as_of=DEFAULT_AS_OF, lease_hours: float = 0,
          limit: int | None = DEFAULT_LIMIT) -> ClaimResult:
    """Claim customers or products (any flat buffer table)."""
    picked = shared_small(pick(table, spec, as_of, lease_hours, limit).select(*spec.natural_key), limit)
    marked = mark_by_key(table, picked, spec.natural_key, claim_transition(), limit)
    batch_rows = marked.where("_hit").drop("_hit")
    batch = rank(batch_rows, delivery_order(), "pos")
    batch = batch.withColumn("pos", F.col("pos").cast("int"))
    return ClaimResult(batch=batch, marked=marked)


def null_key_slots(table: DataFrame, spec: BufferSpec, as_of=DEFAULT_AS_OF,
                   lease_hours: float = 0, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Picked rows whose natural key has a NULL part: they use a slot and mark nothing.

    Columns: heroku_id, pos (place among the picked rows), null_part (the NULL
    key column, or ``both``).
    """
    picked = pick(table, spec, as_of, lease_hours, limit)
    placed = rank(picked, priority_order(spec), "pos", known_max_rows=limit)
    shop, other = spec.natural_key
    null_part = (F.when(F.col(shop).isNull() & F.col(other).isNull(), F.lit("both"))
                 .when(F.col(shop).isNull(), F.lit(shop))
                 .when(F.col(other).isNull(), F.lit(other)))
    return placed.select("heroku_id", F.col("pos").cast("int").alias("pos"),
                         null_part.alias("null_part")).where(F.col("null_part").isNotNull())

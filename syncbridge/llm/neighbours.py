"""Nearest vectors by inner product, through a kd-tree over a few random projections.

Projecting a difference of two vectors on m random normal directions gives a
squared length that is their squared distance times a chi-square variable of m
degrees. So a search can visit points in the order of their projected distance and stop
once a nearer neighbour would, with the chosen certainty, have been seen already.
"""

from __future__ import annotations

from functools import cache
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 12
CERTAINTY = 0.99
LEAF = 64
# Vectors and queries that meet in one task.
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 1_024


@cache
def stop_ratio(certainty: float = CERTAINTY, degrees: int = PROJECTIONS) -> float:
    """The chi-square value that stays below it with ``certainty``; for an even number of degrees."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        above = exp(-middle / 2) * sum((middle / 2) ** i / factorial(i) for i in range(degrees // 2))
        low, high = (middle, high) if 1 - above < certainty else (low, middle)
    return high


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Split at the median of the widest direction until at most :data:`LEAF` points are left."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        own = points[rows]
        order = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], len(rows) // 2)
        todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, longest: float, k: int) -> tuple[np.ndarray, ...]:
    """For each query the places of its ``k`` nearest vectors and their scores; ``own`` ids are passed over."""
    # With one more component that brings all vectors to one length, the largest product is the least distance.
    missing = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
    directions = np.random.default_rng(5).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
    points = vectors @ directions[:-1] + missing[:, None] * directions[-1]
    leaves = kd_leaves(points)
    low, high = (np.array([bound(points[rows], axis=0) for rows in leaves]) for bound in (np.min, np.max))
    ratio, out = stop_ratio(), []
    for number, (query, aim) in enumerate(zip(queries, queries @ directions[:-1])):
        near = (np.maximum(np.maximum(low - aim, aim - high), 0) ** 2).sum(axis=1)
        order = np.argsort(near)
        length = (query ** 2).sum() + longest ** 2
        places, scores, at = np.zeros(0, int), np.zeros(0), 0
        while at < len(order):
            if len(scores) == k and near[order[at]] > ratio * max(0.0, length - 2 * scores[-1]):
                break
            rows = np.concatenate([leaves[leaf] for leaf in order[at:at + max(4, at)]])
            at += max(4, at)
            rows = rows[ids[rows] != own[number]]
            found = np.einsum("ij,j->i", vectors[rows], query)
            places, scores = np.append(places, rows), np.append(scores, found)
            best = np.lexsort((ids[places], -scores))[:k]
            places, scores = places[best], scores[best]
        out.append((np.full(len(places), own[number]), ids[places], scores))
    return tuple(map(np.concatenate, zip(*out)))


def nearest(vectors: DataFrame, is_query: Column, *, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` selects its ``k`` nearest others: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ids must be unique integers and vectors of one length. Vectors that are null
    or zero, or hold a null, an infinity or no number, take no part. Ties go to the smaller id.
    Each of the nearest is found with a probability of 0.99 or more.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), vector.alias("vector"), is_query.alias("asks")).where(usable & F.col("id").isNotNull())
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest of anything.
    equal = Window.partitionBy("vector").orderBy("id")
    held = rows.select("id", "vector").withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k + 1).drop("place")
    size = rows.agg(F.count("*"), F.count(F.when(F.col("asks"), 1)),
                    F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))).first()
    blocks, query_blocks = -(-size[0] // BLOCK_VECTORS) or 1, -(-size[1] // BLOCK_QUERIES) or 1
    longest = (size[2] or 0.0) ** 0.5

    def meet(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks, ids = table["asks"].to_numpy(), table["id"].to_numpy()
        flat = table["vector"].combine_chunks()
        flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
        values = flat.flatten().to_numpy().reshape(len(ids), -1)
        if not asks.any() or asks.all():
            return pa.table({"query_id": ids[:0], "id": ids[:0], "score": values[:0, 0]})
        found = search(values[~asks], ids[~asks], values[asks], ids[asks], longest, k)
        return pa.table(dict(zip(("query_id", "id", "score"), found)))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    both = held.select("id", "vector", F.lit(False).alias("asks"), dealt(blocks).alias("block"), every(query_blocks).alias("query_block")).unionByName(
        rows.where("asks").select("id", "vector", "asks", dealt(query_blocks).alias("query_block"), every(blocks).alias("block")))
    found = both.groupBy("block", "query_block").applyInArrow(meet, "query_id bigint, id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))

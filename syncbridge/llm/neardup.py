"""Near-duplicate documents: MinHash bands propose, signatures rule out, full sets decide.

1. Texts with the same set of five-word shingles become one, whatever their number.
2. Sets that agree in one of 32 bands of four MinHash values are candidates. Each
   links to the smallest id of its band only; the components of these links
   are clusters outside of which no link can exist.
3. Within a cluster, pairs not yet connected are compared by batches of
   signature values. A pair is dropped once the probability that its similarity
   reaches the threshold, given the matches so far, is below a chosen miss
   probability. What survives is verified on the full sets.
4. Only links that connect something new are kept, so a cluster of n texts
   yields fewer than n links per task. Large clusters are cut into blocks, and
   each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncbridge.llm import graph
from syncbridge.llm.shingles import HASHES, mixed, shingle_sets, signatures, text_bytes

THRESHOLD = 0.75
ROWS_PER_BAND = 4
MISS_PROBABILITY = 1e-7
BATCH = 32
BLOCK_TEXTS = 512
TEXTS_AT_A_TIME = 256


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: size and digest of its shingle set, and one key per band."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_A_TIME):
            part = batch.slice(start, TEXTS_AT_A_TIME)
            sets = shingle_sets(*text_bytes(part.column(1)))
            full = [s for s in sets if len(s)]
            bands = signatures(full).astype(np.uint64).reshape(len(full), HASHES // ROWS_PER_BAND, ROWS_PER_BAND)
            keys = np.zeros(bands.shape[:2], np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
            for i in range(ROWS_PER_BAND):
                keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i] + np.uint64(1))
            at = iter(keys.view(np.int64).tolist())
            sums = np.array([(s.sum(), mixed(s).sum()) if len(s) else (0, 0) for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
                pa.array([next(at) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                names=["id", "n_shingles", "digest", "digest2", "bands"])


@cache
def least_matches(compared: int, threshold: float, miss: float) -> int:
    """The fewest matching values among ``compared`` with which a pair may still reach the threshold.

    With every similarity equally likely beforehand, the similarity after m
    matches among n follows a beta distribution; its weight above the
    threshold t is the chance of at most m successes in n + 1 trials of chance t.
    """
    chance = 0.0
    for matches in range(compared + 1):
        chance += comb(compared + 1, matches) * threshold ** matches * (1 - threshold) ** (compared + 1 - matches)
        if chance >= miss:
            return matches
    return compared


def linked(sets: list[np.ndarray], blocks: np.ndarray, threshold: float, miss: float) -> list[tuple[int, int]]:
    """Verified links that connect all sets which reach each other; between two blocks if there are two."""
    sizes, values = np.array([len(s) for s in sets]), signatures(sets)
    parent = np.arange(len(sets))
    across = blocks.min() != blocks.max()
    found = []
    for x in range(len(sets) - 1):
        others = np.arange(x + 1, len(sets))
        others = others[parent[others] != parent[x]]
        if across:
            others = others[blocks[others] != blocks[x]]
        others = others[np.minimum(sizes[others], sizes[x]) >= threshold * np.maximum(sizes[others], sizes[x])]
        matches = np.zeros(len(others), int)
        for begin in range(0, HASHES, BATCH):
            matches = matches + (values[others, begin:begin + BATCH] == values[x, begin:begin + BATCH]).sum(axis=1)
            alive = matches >= least_matches(begin + BATCH, threshold, miss)
            others, matches = others[alive], matches[alive]
        for y in others[np.argsort(-matches, kind="stable")]:
            if parent[y] != parent[x]:
                common = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if common >= threshold * (sizes[x] + sizes[y] - common):
                    parent[parent == parent[y]] = parent[x]
                    found.append((x, int(y)))
    return found


def near_duplicates(docs: DataFrame, *, threshold: float = THRESHOLD, miss: float = MISS_PROBABILITY,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (smallest id of its group) and ``kept``, true for that one.

    Two texts are linked if their shingle sets have a Jaccard similarity of
    ``threshold`` or more; a group is all that links reach. A text of one to four words has
    one shingle, a null, empty or blank text none and is linked with nothing.
    Ids must be integers. Rows that repeat an id are one document; a row without an id keeps a null component and stays.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sketches = texts.mapInArrow(_sketches, "id bigint, n_shingles bigint, digest bigint, digest2 bigint, bands array<bigint>").checkpoint()
    alike = ["n_shingles", "digest", "digest2"]
    distinct = (sketches.where("n_shingles > 0 and id is not null").groupBy(*alike)
                .agg(F.min(F.struct("id", "bands")).alias("first")))
    banded = distinct.select(F.col("first.id").alias("id"), F.explode("first.bands").alias("band"))
    centres = banded.groupBy("band").agg(F.min("id").alias("centre"), F.count("*").alias("size")).where("size > 1").drop("size")
    candidates = banded.join(centres, "band").where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b"))
    clusters = graph.components(candidates)

    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    members = (clusters.join(blocks, "component")
               .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select(F.col("node").alias("id"), "component", "block",
                       F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, sets = table["id"].to_numpy(), []
        for batch in table.to_batches(TEXTS_AT_A_TIME):
            sets += shingle_sets(*text_bytes(batch.column("text")))
        links = linked(sets, table["block"].to_numpy(), threshold, miss) if len(sets) > 1 else []
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[ends[:, 0]], "b": ids[ends[:, 1]]})

    links = (texts.join(members, "id").select("id", "text", "component", "block", "low", "high")
             .groupBy("component", "low", "high").applyInArrow(compare, "a bigint, b bigint"))
    groups = graph.components(links)
    firsts = distinct.select(*alike, F.col("first.id").alias("first"))
    named = sketches.select("id", *alike).join(firsts, alike, "left").join(groups, F.col("first") == F.col("node"), "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id"))
    return named.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))

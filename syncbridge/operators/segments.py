"""Greedy budget segmentation of an ordered queue.

Given units in queue order (dense ``pos`` 1..n, ``weight`` >= 1 and the
running weight), batch 1 is the longest prefix with total weight <= budget,
batch k+1 the longest prefix of what remains; a unit heavier than the budget
blocks the queue for itself and everything after it.

Each cut depends on the previous one. Still no task sees more than one chunk
of the queue, whatever the budget:

1. Every unit gets the start of the next batch, if one started at it.
2. A backward pass over each chunk finds where the chain of batches from
   each of its units leaves it, and after how many batches.
3. The chain from the first unit on is followed from chunk to chunk by joins that double the
   number of chunks they pass, so a logarithmic number of them is enough.
4. Every chunk numbers its batches from the place where the chain enters it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncbridge.session import checkpoint_root

# Units per chunk, and running weight per group when batch ends are searched.
CHUNK = 100_000


def _with_next_start(ranked: DataFrame, budget: int, chunk: int) -> DataFrame:
    """Add ``next``: where the batch after one that starts here begins; NULL if the unit alone exceeds the budget.

    That is behind the last unit whose running weight is within the budget from
    here. Units and limits are sorted together in groups of running weight; for a limit
    that no unit of its group precedes, it is the last unit of the groups before.
    """
    ends = ranked.select(F.col("running_weight").alias("value"), F.col("pos").alias("unit"), F.lit(None).cast("long").alias("pos"))
    limits = ranked.where(F.col("weight") <= budget).select(
        (F.col("running_weight") - F.col("weight") + budget).alias("value"), F.lit(None).cast("long").alias("unit"), "pos")
    both = ends.unionByName(limits).withColumn("group", F.expr(f"value div {chunk}"))
    upto = Window.partitionBy("group").orderBy("value", F.col("pos").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    # One row per group, so that one task can order them.
    before = both.groupBy("group").agg(F.max("unit").alias("last")).select(
        "group", F.max("last").over(Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    found = (both.withColumn("last", F.max("unit").over(upto)).where("pos is not null").join(before, "group")
             .select("pos", (F.coalesce("last", "before") + 1).alias("next")))
    return ranked.join(found, "pos", "left")


def _exits(pdf: pd.DataFrame) -> pd.DataFrame:
    """For each unit of a chunk the first batch start behind the chunk, and how many batches lead there."""
    pdf = pdf.sort_values("pos")
    first, after = int(pdf["pos"].iloc[0]), pdf["next"].fillna(0).astype(np.int64).tolist()
    exits, batches = [0] * len(after), [0] * len(after)
    for i in range(len(after) - 1, -1, -1):
        j = after[i] - first
        if after[i] and j >= len(after):
            exits[i], batches[i] = after[i], 1
        elif after[i] and exits[j]:
            exits[i], batches[i] = exits[j], batches[j] + 1
    out = pd.DataFrame({"pos": pdf["pos"].to_numpy(), "to": exits, "batches": batches})
    return out[out["to"] > 0]


def _numbered(pdf: pd.DataFrame) -> pd.DataFrame:
    """Number the batches of a chunk from the unit where the chain enters it; units before it end an earlier batch."""
    pdf = pdf.sort_values("pos")
    first, after = int(pdf["pos"].iloc[0]), pdf["next"].fillna(0).astype(np.int64).tolist()
    entry, before, number = (pdf[name].iloc[0] for name in ("entry", "before", "number"))
    at = len(after) if pd.isna(entry) else int(entry) - first
    batch = np.zeros(len(after), np.int64)
    batch[:at] = 0 if pd.isna(number) else int(number)
    count = 0 if pd.isna(before) else int(before)
    while at < len(after) and after[at]:
        count += 1
        batch[at:after[at] - first] = count
        at = after[at] - first
    return pd.DataFrame({"heroku_id": pdf["heroku_id"].to_numpy(), "pos": pdf["pos"].to_numpy(), "weight": pdf["weight"].to_numpy(),
                         "batch_no": pd.array(np.where(batch > 0, batch, None), dtype="Int64")})


def greedy_segments(ranked: DataFrame, budget: int, chunk: int = CHUNK) -> DataFrame:
    """``batch_no`` for every unit of ``ranked`` (heroku_id, pos, weight, running_weight)."""
    if budget is None or budget < 0:
        raise ValueError("budget must be an integer >= 0")
    checkpoint_root(ranked.sparkSession)
    rows = ranked.select("heroku_id", "pos", "weight", "running_weight")
    n = rows.count()
    if budget == 0 or n == 0:  # every unit weighs at least one, so none fits
        return rows.select("heroku_id", "pos", "weight", F.lit(None).cast("long").alias("batch_no"))
    place = F.expr(f"(pos - 1) div {chunk}")
    units = _with_next_start(rows, budget, chunk).withColumn("chunk", place).drop("running_weight").checkpoint()
    exits = units.select("chunk", "pos", "next").groupBy("chunk").applyInPandas(_exits, "pos long, to long, batches long").checkpoint()
    # Only the first unit and places where some chain leaves a chunk can be on the way.
    start = ranked.sparkSession.createDataFrame([(1, 0)], "pos long, before long")
    jumps = exits.join(exits.select(F.col("to").alias("pos")).union(start.select("pos")).distinct(), "pos", "left_semi").checkpoint()
    chain = start
    chunks = (n - 1) // chunk + 1
    for _ in range(chunks.bit_length()):
        reached = chain.join(jumps, "pos").select(F.col("to").alias("pos"), (F.col("before") + F.col("batches")).alias("before"))
        chain = chain.union(reached).distinct().checkpoint()
        further = jumps.select(F.col("pos").alias("to"), F.col("to").alias("end"), F.col("batches").alias("more"))
        jumps = jumps.join(further, "to").select("pos", F.col("end").alias("to"), (F.col("batches") + F.col("more")).alias("batches")).checkpoint()
    # The end of the queue closes the last batch and lies in no chunk.
    entries = chain.select(F.when(F.col("pos") > n, chunks).otherwise(place).alias("chunk"), F.col("pos").alias("entry"), "before")
    following = Window.orderBy("chunk").rowsBetween(0, Window.unboundedFollowing)
    known = ranked.sparkSession.range(chunks + 1).select(F.col("id").alias("chunk")).join(entries, "chunk", "left").withColumn(
        "number", F.first("before", ignorenulls=True).over(following))
    return units.join(known, "chunk").groupBy("chunk").applyInPandas(_numbered, "heroku_id long, pos long, weight long, batch_no long")

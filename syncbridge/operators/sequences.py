"""Per-key scans over an arrival sequence that stay balanced under hot keys.

Replaying a change feed needs, for every version of a record, facts about the
versions that arrived before it: the greatest earlier time, or the previous
value of a field. A window partitioned by record id would put every version
of a hot record into one task. Here each key's sequence is cut into
contiguous chunks (``chunk`` = ``seq`` div ``width``): a window runs per
(key, chunk), a per-chunk summary is aggregated, and the summaries of earlier
chunks are combined by a window over the small summary table. Results are
exact; the chunking only bounds the size of each window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of sequence chunks a feed is cut into.
DEFAULT_CHUNKS = 1024


def chunk_width(df: DataFrame, seq_col: str, chunks: int = DEFAULT_CHUNKS) -> int:
    """A chunk width that cuts the observed ``seq`` range into about ``chunks`` parts."""
    row = df.agg(F.min(seq_col).alias("lo"), F.max(seq_col).alias("hi")).first()
    if row is None or row["lo"] is None:
        return 1
    return max(1, (int(row["hi"]) - int(row["lo"])) // chunks + 1)


def chunk_of(seq_col: str, width: int) -> Column:
    """The chunk of a sequence number."""
    return F.floor(F.col(seq_col) / F.lit(width)).cast("long")


def chunked(df: DataFrame, keys: list[str], seq_col: str, width: int) -> DataFrame:
    """Deal rows out by key and chunk. Input dealt out by key alone would satisfy the windows
    below as well, and leave a hot key in one task."""
    return df.withColumn("_chunk", chunk_of(seq_col, width)).repartition(*keys, "_chunk")


def prior_max(df: DataFrame, keys: list[str], seq_col: str, value_col: str, out_col: str,
              width: int, first_where: Column | None = None) -> DataFrame:
    """Add ``out_col``: the greatest non-NULL ``value_col`` among rows of the same key
    with a smaller ``seq_col`` (NULL when there is none). ``seq`` must be unique per key,
    but for rows without a value.

    With ``first_where`` every row also gets ``first_seq`` and ``first_value``: ``seq_col`` and
    ``value_col`` of the first row of its key that meets this condition."""
    with_chunk = chunked(df, keys, seq_col, width)
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(seq_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = with_chunk.withColumn("_local_max", F.max(value_col).over(in_chunk))
    summaries = [F.max(value_col).alias("_chunk_max")]
    if first_where is not None:
        met = F.when(first_where, F.col(seq_col))
        summaries += [F.min(met).alias("_chunk_seq"), F.min_by(value_col, met).alias("_chunk_value")]
    summary = with_chunk.groupBy(*keys, "_chunk").agg(*summaries)
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.withColumn("_before", F.max("_chunk_max").over(earlier))
    if first_where is not None:
        every = Window.partitionBy(*keys)
        offsets = offsets.withColumn("first_seq", F.min("_chunk_seq").over(every)) \
            .withColumn("first_value", F.min_by("_chunk_value", "_chunk_seq").over(every))
    offsets = offsets.drop("_chunk_max", "_chunk_seq", "_chunk_value")
    out = local.join(offsets, [*keys, "_chunk"], "left")
    return out.withColumn(out_col, F.greatest(F.col("_before"), F.col("_local_max"))) \
        .drop("_chunk", "_local_max", "_before")


def prior_value(df: DataFrame, keys: list[str], seq_col: str, value_col: str, out_col: str,
                width: int, found_col: str) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the row of the same key with the next smaller
    ``seq_col``, and ``found_col``: whether such a row exists."""
    with_chunk = chunked(df, keys, seq_col, width)
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(seq_col)
    local = with_chunk.withColumn("_prev", F.lag(value_col).over(in_chunk)) \
        .withColumn("_prev_found", F.lag(F.lit(True)).over(in_chunk))
    summary = with_chunk.groupBy(*keys, "_chunk").agg(
        F.max_by(F.col(value_col), F.col(seq_col)).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk")
    offsets = summary.withColumn("_carry", F.lag("_last").over(earlier)) \
        .withColumn("_carry_found", F.lag(F.lit(True)).over(earlier)).drop("_last")
    out = local.join(offsets, [*keys, "_chunk"], "left")
    found = F.coalesce(F.col("_prev_found"), F.col("_carry_found"), F.lit(False))
    value = F.when(F.col("_prev_found"), F.col("_prev")).otherwise(F.col("_carry"))
    return out.withColumn(out_col, value).withColumn(found_col, found) \
        .drop("_chunk", "_prev", "_prev_found", "_carry", "_carry_found")

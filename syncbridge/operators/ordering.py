"""Positions and running totals over one global order.

A window without ``PARTITION BY`` moves its whole input into one task. That is
the right plan for a delivery batch, whose size the caller bounds, and the
wrong one for a whole queue. :func:`rank` picks between two plans:

* at most ``single_task_rows`` rows: ``row_number`` and a running ``sum`` over
  one ordered window;
* more: range-partition and sort the rows, number each range locally with
  ``monotonically_increasing_id``, checkpoint so that the ranges are fixed,
  and add to each range the row count and weight of all earlier ranges. The
  offsets table has one row per range, so broadcasting it is always safe.

The order must be total (end it with a unique column) for results to be
deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncbridge.session import checkpoint_root

# Above this many rows a global order is computed range by range.
SINGLE_TASK_ROWS = 200_000


def rank(df: DataFrame, order: list[Column], pos_col: str = "pos",
         weight_col: str | None = None, running_col: str | None = None,
         known_max_rows: int | None = None,
         single_task_rows: int = SINGLE_TASK_ROWS) -> DataFrame:
    """Add the 1-based place of each row in ``order`` and, optionally, a running sum.

    ``known_max_rows`` is a bound the caller can prove (a claim limit); without
    one the rows are counted first to choose the plan.
    """
    n = known_max_rows if known_max_rows is not None else df.count()
    if n <= single_task_rows:
        window = Window.orderBy(*order)
        out = df.withColumn(pos_col, F.row_number().over(window).cast("long"))
        if weight_col:
            frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            out = out.withColumn(running_col or "running", F.sum(weight_col).over(frame))
        return out
    return _rank_by_ranges(df, order, pos_col, weight_col, running_col or "running")


def _rank_by_ranges(df: DataFrame, order: list[Column], pos_col: str,
                    weight_col: str | None, running_col: str) -> DataFrame:
    checkpoint_root(df.sparkSession)
    local = (df.orderBy(*order)
             .withColumn("_range", F.spark_partition_id())
             .withColumn("_local", F.monotonically_increasing_id()
                         - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    fixed = local.checkpoint(eager=True)
    aggs = [F.count(F.lit(1)).alias("_n")]
    if weight_col:
        aggs.append(F.sum(weight_col).alias("_w"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = fixed.groupBy("_range").agg(*aggs) \
        .withColumn("_n_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if weight_col:
        offsets = offsets.withColumn("_w_before", F.coalesce(F.sum("_w").over(before), F.lit(0)))
    out = fixed.join(F.broadcast(offsets.drop("_n", "_w")), "_range")
    out = out.withColumn(pos_col, F.col("_n_before") + F.col("_local") + 1)
    if weight_col:
        in_range = Window.partitionBy("_range").orderBy("_local") \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = out.withColumn(running_col, F.col("_w_before") + F.sum(weight_col).over(in_range))
    return out.drop("_range", "_local", "_n_before", "_w_before")

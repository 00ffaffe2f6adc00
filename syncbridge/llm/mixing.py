"""Choosing documents so that domains, languages and sources get set shares of a token budget.

The levels form a tree. Its budget flows down from the root: the children of a
node share what the node got by their weights. A child that has fewer tokens
than its share gives the rest to its siblings, and only what no sibling can use
goes to the siblings of its parent. All of it is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS = ("domain", "lang", "source")
# Each leaf's documents are dealt into so many slots in seeded order. Totals by
# slot show in which slot the leaf's share ends; only that slot is put in order.
SLOTS = 4096


def token_count(text: Column) -> Column:
    """Words of a text, the unit in which budgets are stated."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")


def text_domain(text: Column) -> Column:
    """``table`` for texts made of cells between bars, ``prose`` for all others."""
    bars = F.length(text) - F.length(F.replace(text, F.lit(" | "), F.lit("  ")))
    return F.when(bars * 40 > F.length(text), "table").otherwise("prose")


def shares(leaves: DataFrame, budget: Column, weights: dict[tuple[str, ...], float], levels: tuple[str, ...]) -> DataFrame:
    """Add ``granted``, the tokens each leaf may use, to rows of the levels and ``capacity``.

    ``weights`` gives a node's weight by its path from the root; others weigh 1. A node
    of weight 0 and all below it get nothing, and what it could hold passes to its siblings.
    Among siblings ordered by capacity per weight, the first ones fill up and the
    rest share what remains, so one ordered window per level finds every share.
    """
    spark = leaves.sparkSession
    unused = [reduce(lambda a, b: a & b, (F.col(name).eqNullSafe(F.lit(value)) for name, value in zip(levels, names)))
              for names, weight in weights.items() if weight == 0]
    if unused:
        leaves = leaves.withColumn("capacity", F.when(reduce(lambda a, b: a | b, unused), 0).otherwise(F.col("capacity")))
    granted = None
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[:depth - 1])
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
        known = [(*names, float(weight)) for names, weight in weights.items() if len(names) == depth]
        if known:
            table = spark.createDataFrame(known, ", ".join(f"_{name} string" for name in path) + ", weight double")
            match = reduce(lambda a, b: a & b, (F.col(name).eqNullSafe(F.col(f"_{name}")) for name in path))
            nodes = nodes.join(F.broadcast(table), match, "left").select(*path, "capacity", F.coalesce("weight", F.lit(1.0)).alias("weight"))
        else:
            nodes = nodes.withColumn("weight", F.lit(1.0))
        if granted is None:
            nodes = nodes.withColumn("budget", budget.cast("double"))
        else:
            above = granted.select(*[F.col(name).alias(f"_{name}") for name in parent], F.col("granted").alias("budget"))
            match = reduce(lambda a, b: a & b, (F.col(name).eqNullSafe(F.col(f"_{name}")) for name in parent))
            nodes = nodes.join(above, match).select(*path, "capacity", "weight", "budget")
        siblings = Window.partitionBy(*(parent or [F.lit(0)]))
        ordered = siblings.orderBy(F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(float("inf")), *path)
        before, after = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(0, Window.unboundedFollowing)
        left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))
        rate = F.when(F.sum("weight").over(after) > 0, F.greatest(left, F.lit(0.0)) / F.sum("weight").over(after)).otherwise(0.0)
        filled = nodes.withColumn("rate", rate).withColumn("full", F.col("capacity") <= F.col("rate") * F.col("weight"))
        # All siblings that don't fill up have the rate of the first of them.
        common = F.min(F.when(~F.col("full"), F.struct(F.try_divide("capacity", "weight"), "rate"))).over(siblings)["rate"]
        granted = filled.withColumn("granted", F.when(F.col("full"), F.col("capacity")).when(
            F.col("weight") > 0, F.least(F.col("capacity"), common * F.col("weight"))).otherwise(0.0)).select(*path, "capacity", "granted")
    return granted


def mix(docs: DataFrame, *, weights: dict[tuple[str, ...], float] | None = None, share: float = 0.5,
        max_epochs: int = 4, seed: int = 0, levels: tuple[str, ...] = LEVELS, domain: Column | None = None,
        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents to train on, with ``epochs``: how often each is to be read.

    The budget is ``share`` of all tokens. A leaf may be read up to
    ``max_epochs`` times. It is read whole as often as its share allows; of the
    next epoch, in an order drawn by ``seed`` for that epoch, it takes the documents
    that fit before the first that doesn't. Documents without words are left
    out; a null level is a node of its own; repeated rows count as often as they
    occur. ``domain`` is computed from the text unless given.
    """
    text = F.col(text_col)
    named = {"domain": text_domain(text) if domain is None else domain}
    sized = docs.select(F.col(id_col).alias("id"), token_count(text).alias("n_tokens"),
                        *[named.get(level, F.col(level) if level not in named else None).alias(level) for level in levels])
    sized = sized.where("n_tokens > 0").checkpoint()  # narrow rows, read three times below
    totals = sized.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens"))
    everything = Window.partitionBy()
    leaves = totals.select(*levels, "tokens", (F.col("tokens") * max_epochs).alias("capacity"), (F.sum("tokens").over(everything) * share).alias("budget"))
    budget = leaves.agg(F.max("budget")).first()[0] or 0.0
    granted = shares(leaves, F.lit(budget), weights or {}, levels)

    def same(left: str, right: str) -> Column:
        return reduce(lambda a, b: a & b, (F.col(f"{left}.{level}").eqNullSafe(F.col(f"{right}.{level}")) for level in levels))

    plan = (leaves.alias("a").join(granted.alias("b"), same("a", "b"))
            .select("a.*", F.floor(F.col("b.granted") / F.col("a.tokens") + 1e-12).alias("whole"), "b.granted")
            .withColumn("rest", F.col("granted") - F.col("whole") * F.col("tokens")).select(*levels, "whole", "rest"))
    drawn = (sized.alias("d").join(plan.alias("p"), same("d", "p")).select("d.*", "p.whole", "p.rest")
             .withColumn("draw", F.xxhash64("id", F.lit(seed), "whole"))
             .withColumn("slot", F.pmod("draw", F.lit(SLOTS))))
    slots = drawn.groupBy(*levels, "slot").agg(F.sum("n_tokens").alias("in_slot"), F.first("rest").alias("rest"))
    upto = Window.partitionBy(*levels).orderBy("slot")
    cuts = (slots.withColumn("after", F.sum("in_slot").over(upto)).where(F.col("after") > F.col("rest"))
            .groupBy(*levels).agg(F.min(F.struct("slot", (F.col("after") - F.col("in_slot")).alias("before"))).alias("cut")))
    placed = drawn.alias("d").join(cuts.alias("c"), same("d", "c"), "left").select("d.*", "c.cut")
    ordered = Window.partitionBy(*levels).orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, 0)
    at_cut = placed.where(F.col("slot") == F.col("cut.slot")).withColumn(
        "extra", (F.col("cut.before") + F.sum("n_tokens").over(ordered) <= F.col("rest")).cast("int"))
    others = placed.where(F.col("cut").isNull() | (F.col("slot") != F.col("cut.slot"))).withColumn(
        "extra", F.coalesce(F.col("slot") < F.col("cut.slot"), F.lit(True)).cast("int"))
    return (at_cut.unionByName(others).withColumn("epochs", (F.col("whole") + F.col("extra")).cast("int"))
            .where("epochs > 0").select(F.col("id").alias(id_col), *levels, "n_tokens", "epochs"))

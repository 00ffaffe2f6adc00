"""A Merkle manifest of a document table: one digest proves the whole table, a short path proves one row.

The rows of each tree (such as a language) are put in order and hashed in runs of
``fanout`` nodes, level by level, up to one subroot; the subroots are hashed the
same way up to the root. On each level, conditional aggregates spread the
children of a parent into one column per slot. All columns joined give the
parent's digest; all but a child's own column are its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncbridge.operators.ordering import rank

# Levels hashed between two shuffles. With two children a node, a task holds the
# 256 leaves of a block at once.
LEVELS = 8
STEP = "struct<before:string,after:string>"


def field_digest(*values: Column) -> Column:
    """SHA-256 in hexadecimal of values written one after another, each as ``-`` or as its length in bytes, ``:`` and itself."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.when(text.isNull(), "-").otherwise(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)) for text in texts)), 256)


def _risen(nodes: DataFrame, fanout: int) -> DataFrame:
    """Hash nodes ``tree, place, size, digest, item`` up by :data:`LEVELS` levels, or to the top of their tree.

    Gives one row per ``tree, block``: ``size`` nodes are left of the tree, this
    one has ``digest``, and ``members`` holds the items below with their steps up to it.
    """
    size = F.col("size")
    rows = nodes.withColumn("block", F.expr(f"place div {fanout ** LEVELS}")).repartition("tree", "block").select(
        "tree", "block", "place", "size", "digest",
        F.array(F.struct("item", F.expr(f"cast(array() as array<{STEP}>)").alias("path"))).alias("members"))
    for _ in range(LEVELS):
        slots = range(fanout)
        spread = rows.groupBy("tree", "block", F.expr(f"place div {fanout}").alias("place"), "size").agg(*(
            F.any_value(F.when(F.col("place") % fanout == slot, F.col(column)), True).alias(f"{column}{slot}")
            for slot in slots for column in ("digest", "members")))

        def beside(slot: int) -> Column:
            before, after = ([F.lit(""), *(F.coalesce(f"digest{i}", F.lit("")) for i in some)] for some in (range(slot), range(slot + 1, fanout)))
            return F.struct(F.concat(*before).alias("before"), F.concat(*after).alias("after"))

        def moved(slot: int) -> Column:
            step = beside(slot)
            return F.transform(f"members{slot}", lambda m: F.struct(m["item"].alias("item"), F.array_append(m["path"], step).alias("path")))

        rows = spread.select(
            "tree", "block", "place", F.ceil(size / fanout).cast("bigint").alias("size"),
            F.when(size == 1, F.col("digest0")).otherwise(
                F.sha2(F.concat_ws("", *(f"digest{slot}" for slot in slots)), 256)).alias("digest"),
            F.when(size == 1, F.col("members0")).otherwise(F.flatten(F.array_compact(F.array(*map(moved, slots))))).alias("members"))
    return rows.drop("place")


def _rounds(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """The nodes, then what is left of them after every :data:`LEVELS` levels, down to one per tree."""
    rounds = [nodes]
    while (rounds[-1].agg(F.max("size")).first()[0] or 0) > 1:
        rounds.append(_risen(rounds[-1], fanout).select(
            "tree", F.col("block").alias("place"), "size", "digest", F.col("block").alias("item")).checkpoint())
    return rounds


def _descended(rounds: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Hand ``tops`` (``tree``, ``path`` and more columns) down to the items of the first round, each with its own path."""
    more = [column for column in tops.columns if column not in ("tree", "path")]
    above = tops.withColumn("item", F.lit(0).cast("bigint"))
    for nodes in reversed(rounds[:-1]):
        below = _risen(nodes, fanout).select("tree", F.col("block").alias("item"), "members")
        above = (below.join(above, ["tree", "item"]).select("tree", "path", *more, F.explode("members").alias("member"))
                 .select("tree", F.concat("member.path", "path").alias("path"), *more, "member.item"))
    return above


def manifest(docs: DataFrame, *, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), tree_col: str = "lang",
             id_col: str = "doc_id", keep: tuple[str, ...] = (), fanout: int = 2) -> DataFrame:
    """Per row: the id, the columns named in ``keep``, ``leaf``, ``subroot``, ``root`` and ``path``, from the leaf to the root.

    A leaf is the digest of ``columns``. Leaves of a tree go by ascending id, rows
    that repeat an id by their digest; trees go by the bytes of their name. Nulls are
    values of their own and come first. A node alone on its level is the top of its tree.
    Every step of ``path`` holds the digests before and after the own one; see :func:`folded`.
    Other columns of ``docs`` are ignored. An empty table gives no rows.
    """
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit("")).alias("tree"),
        F.struct(F.col(id_col).alias("id"), *(F.col(name).alias(f"kept{i}") for i, name in enumerate(keep))).alias("item"),
        field_digest(*map(F.col, columns)).alias("digest")).checkpoint()
    ranked = rank(leaves, [F.asc("tree"), F.asc("item.id"), F.asc("digest")], single_task_rows=0)
    trees = ranked.groupBy("tree").agg(F.min("pos").alias("first"), F.count("*").alias("size"))
    nodes = ranked.join(trees, "tree").select("tree", (F.col("pos") - F.col("first")).alias("place"), "size", "digest",
                                              F.struct("item.*", F.col("digest").alias("leaf")).alias("item"))
    rounds = _rounds(nodes, fanout)
    subroots = rounds[-1].select("tree", "digest") if len(rounds) > 1 else nodes.select("tree", "digest")
    subroots = rank(subroots, [F.asc("tree")])
    count = subroots.count()
    tops = _rounds(subroots.select(F.lit("").alias("tree"), (F.col("pos") - 1).alias("place"), F.lit(count).cast("bigint").alias("size"),
                                   "digest", F.struct("tree", F.col("digest").alias("subroot")).alias("item")), fanout)
    none = F.expr(f"cast(array() as array<{STEP}>)").alias("path")
    if len(tops) > 1:
        whole = _descended(tops, tops[-1].select("tree", none, F.col("digest").alias("root")), fanout)
    else:
        whole = tops[0].select("item", none, F.col("digest").alias("root"))
    whole = whole.select("item.tree", "item.subroot", "root", "path")
    if len(rounds) > 1:
        proved = _descended(rounds, whole, fanout)
    else:
        proved = nodes.join(whole, "tree")
    return proved.select(F.col("item.id").alias(id_col), *(F.col(f"item.kept{i}").alias(name) for i, name in enumerate(keep)),
                         "item.leaf", "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 in hexadecimal of all siblings on a path."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)

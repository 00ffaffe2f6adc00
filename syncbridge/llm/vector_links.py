"""Near-duplicate vectors by a pigeonhole join over subspaces.

Two unit vectors with a cosine of c lie at a squared distance of 2 - 2c. Turned by
a random rotation and cut into subspaces, they must keep within their share of that
budget in one subspace at least. So each subspace is joined by range under
its share, and every pair found is verified on the original vectors.

A range join deals the vectors of a subspace to cells. A vector is compared in its
own cell, and visits those cells of a higher number that its share of the
budget reaches. Rotated vectors are whole numbers, so sums of squares are exact
and all tasks agree on the first subspace in which a pair meets; only there it counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncbridge.llm import graph

THRESHOLD = 0.9
SUBSPACES = 4
# Vectors that a cell should hold, and the most of each side that meet in one task.
CELL_VECTORS = 16_384
MOST_SPLITS = 14
# Vectors that only choose where cells are divided; results don't depend on them.
SAMPLE_VECTORS = 4_096
# One unit of length in rotated vectors. Sums of squares stay far below 2**53.
SCALE = 65_536
STRIP, STRIP_LENGTH = 256, 2_048
PAIRS_AT_A_TIME = 65_536


def usable(vector: Column) -> Column:
    """Whether a vector of doubles has a direction: finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; each is scaled by its largest component first, so that no square overflows or vanishes."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def rotated(units: np.ndarray) -> np.ndarray:
    """Whole-number vectors at ``SCALE`` times the square root of their width times the distances of unit vectors, nearly."""
    width = 1 << max(2, (units.shape[1] - 1).bit_length())
    turned = np.zeros((len(units), width))
    turned[:, :units.shape[1]] = np.rint(units * SCALE)
    # Random signs, then sums and differences over all pairs of components, twice.
    for seed in (11, 12):
        turned *= np.random.default_rng(seed).choice([-1.0, 1.0], width)
        step = 1
        while step < width:
            halves = turned.reshape(len(units), -1, 2, step)
            turned = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(len(units), width)
            step *= 2
        turned = np.rint(turned / np.sqrt(width)) if seed == 11 else turned
    return turned


def budget(threshold: float, width: int) -> float:
    """The squared distance of rotated vectors in one of :data:`SUBSPACES` that a linked pair can't exceed in all; with room for rounding."""
    distance = SCALE * np.sqrt(2 - 2 * threshold) + 2 * np.sqrt(width)
    return width * distance ** 2 / SUBSPACES


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of one width, the shorter ones filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    values, lengths = column.flatten().to_numpy(zero_copy_only=False).astype(float), column.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def merged(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unite the groups of all pairs; ``root`` names the smallest place of each place's group."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root = root[root]
    return root


def links_between(units: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray, subspace: int,
                  threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the links it has here, counted with copies, and the smallest place of its group.

    ``left`` and ``right`` are places of the two sides, the same array if a side meets itself.
    """
    turned = rotated(units)
    limit = budget(threshold, turned.shape[1])
    parts = turned.reshape(len(units), SUBSPACES, -1)
    # Single precision finds all pairs within a slightly larger budget, in tiles that stay in the processor's cache.
    own = (parts[:, subspace] / np.sqrt(limit)).astype(np.float32)
    squares, ones = np.einsum("ij,ij->i", own, own)[:, None], np.ones((len(own), 1), np.float32)
    near_limit = np.float32(1 + 1e-5 * (1 + squares.max()))
    rows_of, columns_of = np.hstack([-2 * own, squares, ones])[left], np.ascontiguousarray(np.hstack([own, ones, squares])[right].T)
    counts, root = np.zeros(len(units), np.int64), np.arange(len(units))
    itself = left is right
    for start, begin in ((start, begin) for start in range(0, len(left), STRIP)
                         for begin in range(start // STRIP_LENGTH * STRIP_LENGTH if itself else 0, len(right), STRIP_LENGTH)):
        found = np.flatnonzero(rows_of[start:start + STRIP] @ columns_of[:, begin:begin + STRIP_LENGTH] <= near_limit)
        i, j = np.divmod(found, min(STRIP_LENGTH, len(right) - begin))
        i, j = i + start, j + begin
        if itself:
            i, j = i[j > i], j[j > i]
        for at in range(0, len(i), PAIRS_AT_A_TIME):
            a, b = left[i[at:at + PAIRS_AT_A_TIME]], right[j[at:at + PAIRS_AT_A_TIME]]
            near = np.einsum("ij,ij->i", units[a], units[b]) >= threshold
            a, b = a[near], b[near]
            apart = parts[a, :subspace + 1] - parts[b, :subspace + 1]
            within = np.einsum("ijk,ijk->ij", apart, apart) <= limit
            first = within[:, subspace] & ~within[:, :subspace].any(axis=1)
            a, b = a[first], b[first]
            np.add.at(counts, a, copies[b])
            np.add.at(counts, b, copies[a])
            root = merged(root, a, b)
    return counts, root


def _dividers(sample: np.ndarray, splits: int) -> np.ndarray:
    """For each subspace the medians of its first components, at which cells are divided."""
    parts = rotated(unit(sample)).reshape(len(sample), SUBSPACES, -1)
    return np.median(parts[:, :, :splits], axis=0)


def _dealt(batches: Iterator[pa.RecordBatch], width: int, dividers: np.ndarray, threshold: float) -> Iterator[pa.RecordBatch]:
    """Every vector once per subspace and cell: at home in one, a visitor in others."""
    splits = dividers.shape[1]
    cells = np.arange(1 << splits)[:, None] >> np.arange(splits) & 1
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            part = batch.slice(start, 1024)
            turned = rotated(unit(matrix(part["vector"], width)))
            limit = budget(threshold, turned.shape[1])
            gaps = turned.reshape(len(turned), SUBSPACES, -1)[:, :, :splits] - dividers
            home = ((gaps >= 0) << np.arange(splits)).sum(axis=2)
            for subspace in range(SUBSPACES):
                # The squared distance to a cell is that to all dividers in between.
                above, squares = gaps[:, subspace] >= 0, gaps[:, subspace] ** 2
                far = np.where(above, squares, 0) @ (1 - cells.T) + np.where(above, 0, squares) @ cells.T
                row, cell = np.nonzero((far <= limit) & (np.arange(1 << splits) >= home[:, subspace, None]))
                out = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*out.columns, pa.array(np.full(len(row), subspace, np.int32)), pa.array(cell.astype(np.int32)),
                     pa.array(cell == home[row, subspace])], names=[*out.schema.names, "subspace", "cell", "home"])


def _met(distinct: DataFrame, threshold: float) -> DataFrame:
    """Compare vectors cell by cell: for each with a link its links there, and a vector of the same group."""
    count, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, SUBSPACES)
    splits = min(MOST_SPLITS, width // SUBSPACES, max(0, (count - 1) // CELL_VECTORS).bit_length())
    dividers = np.zeros((SUBSPACES, 0))
    if splits:
        sample = distinct.orderBy("mark").limit(SAMPLE_VECTORS).select("vector").toArrow()
        dividers = _dividers(matrix(sample["vector"], width), splits)
    kind = distinct.schema["vector"].dataType.simpleString()
    dealt = distinct.select("mark", "copies", "vector").mapInArrow(
        lambda batches: _dealt(batches, width, dividers, threshold), f"mark bigint, copies bigint, vector {kind}, subspace int, cell int, home boolean")
    # A side of a cell that holds more than a task should is cut into tiles, and every two tiles meet.
    # There is one row per subspace and cell, at most SUBSPACES * 2 ** MOST_SPLITS.
    home = F.col("home")
    homes, visits = (F.ceil(F.count(F.when(side, 1)) / CELL_VECTORS).cast("int") for side in (home, ~home))
    sizes = dealt.groupBy("subspace", "cell").agg(homes.alias("homes"), visits.alias("visits")).where("homes > 0")
    tile = F.pmod(F.xxhash64("mark"), F.when(home, F.col("homes")).otherwise(F.col("visits"))).cast("int")

    def pair(low: Column, high: Column) -> Column:
        return F.struct(low.alias("low"), high.alias("high"))

    # Tiles at home are numbered from 0 up, those of visitors from -1 down.
    every = F.sequence(F.lit(0), F.col("homes") - 1)
    at_home = F.concat(F.transform(every, lambda other: pair(F.least("tile", other), F.greatest("tile", other))),
                       F.transform(F.expr("if(visits > 0, sequence(-visits, -1), cast(array() as array<int>))"), lambda other: pair(other, F.col("tile"))))
    away = F.transform(every, lambda other: pair(-1 - F.col("tile"), other))
    meetings = (dealt.join(F.broadcast(sizes), ["subspace", "cell"]).withColumn("tile", tile)
                .withColumn("pair", F.explode(F.when(home, at_home).otherwise(away)))
                .select("mark", "copies", "vector", "subspace", "cell", "home", "tile", "pair.low", "pair.high"))

    def compare(table: pa.Table) -> pa.Table:
        marks, everyone = table["mark"].to_numpy(), np.arange(len(table))
        low, high, subspace = (table[name][0].as_py() for name in ("low", "high", "subspace"))
        left = right = everyone
        if low != high:
            first = table["home"].to_numpy() & (table["tile"].to_numpy() == high)
            left, right = np.flatnonzero(first), np.flatnonzero(~first)
        counts, root = links_between(unit(matrix(table["vector"], width)), table["copies"].to_numpy(), left, right, subspace, threshold)
        some = np.flatnonzero(counts)
        return pa.table({"mark": marks[some], "n": counts[some], "other": marks[root[some]]})

    return meetings.groupBy("subspace", "cell", "low", "high").applyInArrow(compare, "mark bigint, n bigint, other bigint")


def near_vectors(vectors: DataFrame, *, threshold: float = THRESHOLD, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per row: ``n_links``, the other vectors with a cosine of ``threshold`` or more; ``component_id``, the smallest id that links reach; ``kept``, true for that one.

    Ids are integers. Vectors that are null, empty or zero, or hold a null, an infinity or
    no number, link with nothing. A shorter vector counts as if it ended in zeros. Rows
    that repeat an id are vectors of their own. A row without an id links with nothing, has
    no component and is kept. Other columns are ignored. An empty table gives no rows.

    Equal vectors are compared once. Links are counted where they are found and
    only enough of them are passed on to connect each group, so nothing grows with their number.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.when(
        usable(F.col(vector_col).cast("array<double>")) & F.col(id_col).isNotNull(), F.col(vector_col)).alias("vector"))
    distinct = (rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                .withColumn("mark", F.monotonically_increasing_id()).checkpoint())
    met = _met(distinct, threshold).checkpoint()
    counts = met.groupBy("mark").agg(F.sum("n").alias("n"))
    groups = graph.components(met.select(F.col("mark").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "mark")
    classes = (distinct.join(counts, "mark", "left").join(groups, "mark", "left")
               .withColumn("component", F.coalesce("component", "mark")))
    leaders = classes.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = classes.join(leaders, "component").select(
        "vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "id")
    return rows.join(classes, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))

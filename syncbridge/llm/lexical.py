"""Ranked lexical search: which documents fit each text of a query set best.

A query text and a document are vectors over the terms of the query set. All scores
are one product of two matrices: how often each query has a term, times
the impact of the term on each document. The product is cut into tiles of queries, terms
and documents. Entries are whole numbers and the partial sum of a tile
stays below 2**53, so floating-point multiplication gives exact integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Letters A to Z count as small ones; every other ASCII character that is no letter or digit divides terms.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))
# Bytes of query text that go through the documents at a time. A larger query set takes more passes.
QUERY_BYTES = 4 << 20
TILE_QUERIES, TILE_TERMS, TILE_DOCUMENTS = 1024, 4096, 512
# A term that a query repeats more often takes several columns, each with this many repeats at most.
MOST_REPEATS = 32
COUNTS = "id bigint, n_terms bigint, terms array<int>, times array<int>"


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, ASCII digits and all characters beyond ASCII."""
    return text.translate(_FOLD).split()


def _counted(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Per document the number of its terms, and how often it has those of the vocabulary."""
    for batch in batches:
        for start in range(0, batch.num_rows, TILE_DOCUMENTS):
            part = batch.slice(start, TILE_DOCUMENTS)
            sizes, known, times = [], [], []
            for text in part.column(1):
                found = terms(text.as_buffer().to_pybytes() if text.is_valid else b"")
                places = np.fromiter((vocabulary.get(term, -1) for term in found), np.int32, len(found))
                own, count = np.unique(places[places >= 0], return_counts=True)
                sizes.append(len(found))
                known.append(own)
                times.append(count.astype(np.int32))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(known, pa.list_(pa.int32())),
                                              pa.array(times, pa.list_(pa.int32()))], names=["id", "n_terms", "terms", "times"])


class Queries:
    """Query texts as tiles of a matrix of term counts."""

    def __init__(self, texts: list[bytes]):
        counts = [Counter(terms(text)) for text in texts]
        self.size = len(texts)
        self.vocabulary = {term: place for place, term in enumerate(sorted(set().union(*counts)))}
        entries = np.array([(row, self.vocabulary[term], n) for row, own in enumerate(counts) for term, n in own.items()], np.int64).reshape(-1, 3)
        most = np.zeros(len(self.vocabulary), np.int64)
        np.maximum.at(most, entries[:, 1], entries[:, 2])
        columns = -(-most // MOST_REPEATS)
        self.term_of_column = np.repeat(np.arange(len(most)), columns)
        begins = np.cumsum(columns) - columns
        more = -(-entries[:, 2] // MOST_REPEATS)
        each = np.repeat(np.arange(len(entries)), more)
        step = np.arange(len(each)) - np.repeat(np.cumsum(more) - more, more)
        self.rows = entries[each, 0]
        self.columns = begins[entries[each, 1]] + step
        self.values = np.minimum(entries[each, 2] - step * MOST_REPEATS, MOST_REPEATS)

    def tiles(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """First query, terms of the columns, and counts of each tile."""
        for row in range(0, self.size, TILE_QUERIES):
            for column in range(0, len(self.term_of_column), TILE_TERMS):
                some = (self.rows >= row) & (self.rows < row + TILE_QUERIES) & (self.columns >= column) & (self.columns < column + TILE_TERMS)
                ids = self.term_of_column[column:column + TILE_TERMS]
                tile = np.zeros((min(TILE_QUERIES, self.size - row), len(ids)))
                tile[self.rows[some] - row, self.columns[some] - column] = self.values[some]
                yield row, ids, tile


def weight(documents: int, having: int) -> int:
    """How much a term counts that so many documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * having + 1)))


def best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each query, equal scores by ascending id."""
    order = np.lexsort((ids, -scores, queries))
    own = queries[order]
    return order[np.arange(len(own)) - np.searchsorted(own, own) < k]


def _searched(batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray, documents: int, total: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a partition for each query."""
    tiles = list(queries.tiles()) if queries.size <= TILE_QUERIES and len(queries.term_of_column) <= 4 * TILE_TERMS else None
    held = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, TILE_DOCUMENTS):
            part = batch.slice(start, TILE_DOCUMENTS)
            ids, sizes = part.column(0).to_numpy(), part.column(1).to_pylist()
            # A document's length against the average one; in Python's integers, which don't overflow.
            lengths = np.array([25 + 75 * n * documents // total for n in sizes], np.int64)
            row = np.repeat(np.arange(len(ids)), part.column(2).value_lengths().to_numpy())
            term, times = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy().astype(np.int64)
            impact = np.zeros((len(weights), len(ids)))
            impact[term, row] = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * lengths[row]))
            scores = np.zeros((queries.size, len(ids)), np.int64)
            for first, columns, tile in tiles or queries.tiles():
                scores[first:first + len(tile)] += (tile @ impact[columns]).astype(np.int64)
            # All that reach the k-th highest score stay, so that ties can still be told by id.
            least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.zeros(len(scores), np.int64)
            query, place = np.nonzero((scores >= least[:, None]) & (scores > 0))
            every = [np.concatenate(pair) for pair in zip(held, (query, ids[place], scores[query, place]))]
            top = best(*every, k)
            held = tuple(column[top] for column in every)
    yield pa.RecordBatch.from_arrays([pa.array(column) for column in held], names=["query", "doc_id", "score"])


def _ranked(docs: DataFrame, items: list[tuple], k: int, id_col: str, text_col: str) -> DataFrame:
    """Rank all documents for the query texts of one pass."""
    queries = Queries([bytes(text or b"") for _, text in items])
    vocabulary = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)
    counted = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        lambda batches: _counted(batches, vocabulary.value), COUNTS).checkpoint()
    documents, total = counted.agg(F.count(F.when(F.col("n_terms") > 0, 1)), F.sum("n_terms")).first()
    having = np.zeros(len(queries.vocabulary), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        having[term] = count
    weights = np.array([weight(documents, int(n)) for n in having], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((queries, weights))
    found = counted.where("size(terms) > 0").mapInArrow(
        lambda batches: _searched(batches, *shared.value, documents, total, k), "query bigint, doc_id bigint, score bigint")
    # Each partition has k rows a query at most. With very many partitions they are thinned out in parts first.
    order = [F.desc("score"), F.asc("doc_id")]
    thinned = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    thinned = thinned.withColumn("rank", F.row_number().over(Window.partitionBy("query", "part").orderBy(*order))).where(F.col("rank") <= k)
    top = thinned.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "query bigint, item_id bigint")
    return top.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, *, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """For each item its ``k`` best documents: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term weighs more the fewer documents have it. Its impact grows with its
    occurrences in a document, but ever less, and shrinks with the document's length. A
    document scores the sum over all terms of the item, repeats included; one that
    scores nothing is left out. Equal scores go by ascending id.

    Ids are integers. Null and empty texts have no terms. Equal rows of ``items`` count once;
    items that repeat an id are ranked each for itself. Rows of ``docs`` that repeat an id are
    documents of their own. Other columns are ignored. An empty table gives no rows.
    """
    asked = items.select(F.col(item_col).cast("bigint").alias("item"), F.col(item_text_col).cast("binary").alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // QUERY_BYTES) or 1
    share = F.pmod(F.xxhash64("item", "text"), F.lit(passes))
    found = None
    for number in range(passes):
        some = asked.where(share == number).orderBy("item", "text").collect()
        top = _ranked(docs, some, k, id_col, text_col)
        found = top if found is None else found.unionByName(top)
    return found

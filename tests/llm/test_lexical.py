"""Lexical search against scores summed up term by term."""

import math
import random
import re
from collections import Counter

import pytest

from syncbridge.llm import lexical
from syncbridge.session import prepare

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, items, k):
    split = [(i, TERM.findall((text or "").translate(A_TO_Z))) for i, text in docs]
    documents, total = sum(bool(found) for _, found in split), sum(len(found) for _, found in split)
    having = Counter(term for _, found in split for term in set(found))
    out = []
    for item, text in items:
        scored = []
        for i, found in split:
            times, score = Counter(found), 0
            for term in TERM.findall((text or "").translate(A_TO_Z)):
                if times[term]:
                    length = 100 - 75 + 75 * len(found) * documents // total
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * having[term] + 1)))
                    score += weight * (1_000_000_000 * times[term] // (1000 * times[term] + 8 * length))
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("query_bytes, tiles", [(1 << 20, (1024, 4096, 512)), (1500, (3, 7, 5))])
def test_ranking_equals_plain_sums(spark, monkeypatch, query_bytes, tiles):
    monkeypatch.setattr(lexical, "QUERY_BYTES", query_bytes)
    for name, size in zip(("TILE_QUERIES", "TILE_TERMS", "TILE_DOCUMENTS"), tiles):
        monkeypatch.setattr(lexical, name, size)
    draw = random.Random(4)
    some = [f"{a}{b}" for a in "abÄß日" for b in "xyzq12é"] + ["A", "a", "É"]

    def text(n):
        return "".join(draw.choice(some) + draw.choice([" ", "-", "\n", "_", ". ", "\x00"]) for _ in range(n))

    docs = [(i, text(draw.randint(0, 30))) for i in range(150)] + [(200 + i, "ax ay AX") for i in range(30)]  # ties at the end of the list
    docs += [(300, None), (301, ""), (302, "... "), (303, text(50_000)), (5, docs[5][1]), (-7, "ax ay")]
    items = [(0, "ax ay"), (1, text(40)), (2, None), (3, "nothing matches"), (4, "bx " * 100 + "by"), (5, text(300)), (5, text(20)), (6, "Ax")]
    docs_frame = prepare(spark).createDataFrame([(*row, "x", 3) for row in docs], "doc_id long, text string, terms string, n_terms int")
    items_frame = spark.createDataFrame(items + items[:1], "item_id long, text string")
    assert sorted(map(tuple, lexical.search(docs_frame, items_frame).collect())) == plain_search(docs, items, 10)


def test_empty_tables(spark):
    docs = prepare(spark).createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.search(docs.where("false"), items).collect() == []
    assert lexical.search(docs, items.where("false")).collect() == []

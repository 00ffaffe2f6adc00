"""The Merkle manifest against a plain tree built in Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from syncbridge.llm import manifest
from syncbridge.session import prepare

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, path int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    texts = [None if row[i] is None else str(row[i]) for i in (0, 3, 2, 4, 1)]
    return digest(*("-" if text is None else f"{len(text.encode())}:{text}" for text in texts))


def plain_tree(digests, fanout):
    """The top digest, and for each leaf the list of its siblings by level."""
    level, below, paths = digests, [[i] for i in range(len(digests))], [[] for _ in digests]
    while len(level) > 1:
        runs = [range(i, min(i + fanout, len(level))) for i in range(0, len(level), fanout)]
        for run in runs:
            for own in run:
                for i in below[own]:
                    paths[i] += [level[other] for other in run if other != own]
        below = [[i for own in run for i in below[own]] for run in runs]
        level = [digest(*(level[i] for i in run)) for run in runs]
    return level[0], paths


def plain_manifest(rows, fanout):
    langs = sorted({row[2] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    tops, found = [], []
    for lang in langs:
        own = sorted((row for row in rows if row[2] == lang), key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
        top, paths = plain_tree([leaf(row) for row in own], fanout)
        tops.append(top)
        found += [(row, top, len(tops) - 1, path) for row, path in zip(own, paths)]
    root, above = plain_tree(tops, fanout)
    return sorted((str(row[0]), leaf(row), top, root, digest(*path, *above[tree])) for row, top, tree, path in found)


@pytest.mark.parametrize("fanout, count", [(2, 700), (2, 1), (2, 4), (3, 40)])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, fanout, count):
    monkeypatch.setattr(manifest, "LEVELS", 3)
    langs = ["en", "en", "en", "é", None, "", "z"]
    rows = [(i * 37 % 1000, None if i % 9 == 0 else "ü" * (i % 5), langs[i % 7], "s" if i % 2 else None, i, "x", 1) for i in range(count)]
    # Repeated rows, a repeated id with another text, a row without an id, and a very long text.
    rows += [rows[0], (rows[0][0], "other", rows[0][2], "s", 1, "x", 1), (None, "no id", "en", None, None, "x", 1), (2000, "long " * 400_000, "en", None, 5, "x", 1)] if count > 1 else []
    proved = manifest.manifest(prepare(spark).createDataFrame(rows, SCHEMA), fanout=fanout)
    found = proved.select("doc_id", "leaf", "subroot", "root", manifest.path_digest(F.col("path")).alias("proof"),
                          manifest.folded(F.col("leaf"), F.col("path")).alias("top"), manifest.folded(F.sha2("leaf", 256), F.col("path")).alias("wrong")).collect()
    assert sorted((str(row[0]), *row[1:5]) for row in found) == plain_manifest(rows, fanout)
    assert all(row.top == row.root != row.wrong for row in found)


def test_empty_table_has_no_manifest(spark):
    assert manifest.manifest(prepare(spark).createDataFrame([], SCHEMA)).collect() == []


def test_hash_levels_share_one_shuffle(spark):
    nodes = prepare(spark).range(1000).selectExpr("string(id % 3) tree", "id place", "1000L size", "sha2(string(id), 256) digest", "id item")
    plan = manifest._risen(nodes, 2)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1

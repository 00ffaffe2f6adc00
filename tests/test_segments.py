"""Greedy budget batches against a plain sequential cut."""

import random

import pytest

from syncbridge.operators.segments import greedy_segments
from syncbridge.plans import claims
from tests.compare import data_dir


def sequential(weights, budget):
    out, batch, load, blocked = [], 1, 0, False
    for w in weights:
        if blocked or w > budget:
            blocked = True
            out.append(None)
            continue
        if load + w > budget:
            batch, load = batch + 1, 0
        load += w
        out.append(batch)
    return out


def ranked_frame(spark, weights):
    rows, total = [], 0
    for i, w in enumerate(weights, start=1):
        total += w
        rows.append((1000 + i, i, w, total))
    return spark.createDataFrame(rows, "heroku_id long, pos long, weight long, running_weight long")


@pytest.mark.parametrize("seed,budget,chunk", [(1, 10, 25), (2, 9, 16), (3, 50, 101), (4, 10, 1000), (5, 170, 30), (6, 8, 25)])
def test_matches_sequential_cut_across_chunks(spark, seed, budget, chunk):
    rng = random.Random(seed)
    weights = [rng.choice([1, 1, 2, 3, 5, 9]) for _ in range(400)]
    got = {r.pos: r.batch_no for r in greedy_segments(ranked_frame(spark, weights), budget, chunk).collect()}
    assert [got[i] for i in range(1, len(weights) + 1)] == sequential(weights, budget)


def test_blocking_unit_stops_the_queue(spark):
    weights = [3] * 30 + [11] + [1] * 30
    got = {r.pos: r.batch_no for r in greedy_segments(ranked_frame(spark, weights), 10, 7).collect()}
    assert [got[i] for i in range(1, 62)] == sequential(weights, 10)
    assert got[31] is None and got[61] is None


def test_budget_examples(spark):
    # Weights 3, 5, 1 with budgets 2, 4, 8, 9: 0, 1, 2 and 3 units in the first batch.
    for budget, first in [(2, 0), (4, 1), (8, 2), (9, 3)]:
        got = [r.batch_no for r in greedy_segments(ranked_frame(spark, [3, 5, 1]), budget).orderBy("pos").collect()]
        assert sum(1 for b in got if b == 1) == first


def test_order_batch_plan_on_tables(spark):
    folder = data_dir("sf0.01")
    ranked = claims.order_running_weight(spark, folder).orderBy("pos").collect()
    expected = sequential([r.weight for r in ranked], 2000)
    got = {r.pos: r.batch_no for r in claims.order_batch_plan(spark, folder).collect()}
    assert [got[r.pos] for r in ranked] == expected


def test_nothing_fits_a_budget_of_zero(spark):
    ranked = spark.createDataFrame([(1, 1, 2, 2), (2, 2, 1, 3)], "heroku_id long, pos long, weight long, running_weight long")
    assert [row.batch_no for row in greedy_segments(ranked, 0).collect()] == [None, None]

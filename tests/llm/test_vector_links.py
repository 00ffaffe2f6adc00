"""Near-duplicate vectors against all pairs compared in Python."""

import numpy as np
import pytest

from syncbridge.llm import vector_links
from syncbridge.session import prepare

SCHEMA = "vec_id long, embedding array<float>, mark string, copies string, component string"


def plain(ids, vectors, threshold=0.9):
    """Links and components of usable vectors, by comparing each with all others."""
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = units @ units.T >= threshold
    np.fill_diagonal(near, False)
    component = np.array(ids)
    while True:
        least = np.minimum(component, np.where(near, component, np.iinfo(int).max).min(axis=1))
        if (least == component).all():
            return near.sum(axis=1), component
        component = least


@pytest.mark.parametrize("width, cell, threshold", [(32, 100, 0.9), (32, 100_000, 0.9), (5, 60, 0.95), (3, 50, 0.9), (100, 64, 0.6)])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, width, cell, threshold):
    # Small cells, so that vectors visit other cells and cells are cut into tiles.
    monkeypatch.setattr(vector_links, "CELL_VECTORS", cell)
    monkeypatch.setattr(vector_links, "MOST_SPLITS", 3)
    draw = np.random.default_rng(width)
    vectors = draw.normal(size=(900, width)).astype(np.float32)
    vectors[200:500] = vectors[7] + draw.normal(size=(300, width)) * 0.3 * draw.random((300, 1))
    vectors[500:560] = vectors[3]
    vectors[560:570] = 2 * vectors[3]
    rows = prepare(spark).createDataFrame([(i, v, "x", None, "y") for i, v in enumerate(vectors.tolist())], SCHEMA)
    links, component = plain(range(900), vectors.astype(float), threshold)
    found = sorted(vector_links.near_vectors(rows, threshold=threshold).collect())
    assert [tuple(row) for row in found] == [(i, links[i], component[i], component[i] == i) for i in range(900)]


def test_odd_vectors(spark):
    odd = [(0, None), (1, []), (2, [0.0, 0.0]), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [float("inf"), 1.0]),
           (6, [1.0, 0.0]), (7, [3.0]), (8, [1e-30, 0.0, 0.0]), (8, [0.0, 1.0]), (9, [0.0, 2.0]), (None, [1.0, 0.0])]
    rows = prepare(spark).createDataFrame([(i, v, None, None, None) for i, v in odd], SCHEMA)
    found = sorted(map(tuple, vector_links.near_vectors(rows).collect()), key=str)
    assert found == sorted([*((i, 0, i, True) for i in range(6)), (6, 2, 6, True), (7, 2, 6, False), (8, 2, 6, False),
                            (8, 1, 8, True), (9, 1, 8, False), (None, 0, None, True)], key=str)
    assert vector_links.near_vectors(rows.where("false")).collect() == []


def test_rotation_keeps_distances():
    units = vector_links.unit(np.random.default_rng(1).normal(size=(50, 24)))
    turned = vector_links.rotated(units) / vector_links.SCALE / np.sqrt(32)
    assert np.allclose(turned @ turned.T, units @ units.T, atol=1e-3)

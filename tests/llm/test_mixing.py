"""Budgets and chosen documents against a plain version, on random trees with weights of zero."""

import random
import struct

import pytest
import xxhash

from syncbridge.llm import mixing
from syncbridge.session import prepare

LEVELS = ("domain", "lang", "source")


def plain_shares(leaves, budget, weights, path=()):
    """What each leaf of a tree gets: siblings share by weight, and what one can't hold goes to the others."""
    if len(path) == len(LEVELS):
        return {path: budget}
    def holds(node):
        if any(weights.get(node[:i], 1) == 0 for i in range(1, len(node) + 1)):
            return 0
        return leaves[node] if len(node) == len(LEVELS) else sum(holds(leaf) for leaf in leaves if leaf[:len(node)] == node)

    open_nodes = {leaf[:len(path) + 1] for leaf in leaves if leaf[:len(path)] == path}
    given = {node: 0.0 for node in open_nodes}
    while open_nodes := {node for node in open_nodes if holds(node) - given[node] > 1e-9 and weights.get(node, 1) > 0}:
        if budget < 1e-9:
            break
        rate = min(budget / sum(weights.get(node, 1) for node in open_nodes),
                   *((holds(node) - given[node]) / weights.get(node, 1) for node in open_nodes))
        for node in open_nodes:
            given[node] += rate * weights.get(node, 1)
            budget -= rate * weights.get(node, 1)
    return {leaf: share for node, own in given.items() for leaf, share in plain_shares(leaves, own, weights, node).items()}


def draw_of(number, seed, epoch):
    state = 42
    for data in (struct.pack("<q", number), struct.pack("<i", seed), struct.pack("<q", epoch)):
        state = xxhash.xxh64(data, seed=state).intdigest()
    return state - (1 << 64) if state >= 1 << 63 else state


@pytest.mark.parametrize("seed", range(4))
def test_mix_equals_a_plain_version(spark, seed):
    draw = random.Random(seed)
    docs = [(i, draw.choice("ab"), draw.choice(["en", "de", None]), draw.choice("xyz"), "w " * draw.choice([0, 1, 5, 40])) for i in range(300)]
    weights = {("a",): draw.choice([0.0, 3.0]), ("b", "de"): 0.0, ("b", "en"): 2.0, ("b", "en", "x"): draw.choice([0.0, 0.5]), ("a", None): 4.0}
    tokens = {}
    for _, *leaf, text in docs:
        if text:
            tokens[tuple(leaf)] = tokens.get(tuple(leaf), 0) + len(text.split())
    granted = plain_shares({leaf: 2 * n for leaf, n in tokens.items()}, 0.6 * sum(tokens.values()), weights)
    expected = {}
    for leaf, n in tokens.items():
        whole = int(granted[leaf] / n + 1e-9)
        rest, own = granted[leaf] - whole * n, [(i, len(text.split())) for i, *other, text in docs if tuple(other) == leaf and text]
        for i, size in sorted(own, key=lambda doc: (draw_of(doc[0], 7, whole) % mixing.SLOTS, draw_of(doc[0], 7, whole))):
            rest -= size
            if epochs := whole + (rest >= -1e-6):
                expected[i] = epochs
            rest = rest if rest >= -1e-6 else -1.0
    frame = prepare(spark).createDataFrame(docs, "doc_id long, domain string, lang string, source string, text string")
    found = mixing.mix(frame, weights=weights, share=0.6, max_epochs=2, seed=7, levels=LEVELS, domain=frame["domain"]).collect()
    assert {row.doc_id: row.epochs for row in found} == expected

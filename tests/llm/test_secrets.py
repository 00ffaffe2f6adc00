"""Secrets in very long texts, and the entropy of windows against a plain computation."""

import math
import random
import string
from collections import Counter

from pyspark.sql import functions as F

from syncbridge.llm import secrets
from syncbridge.session import prepare

SIGNS = string.ascii_letters + string.digits + "+/"


def plain_entropy(text, window=secrets.WINDOW):
    size = min(len(text), window)
    return max(sum(-n / size * math.log2(n / size) for n in Counter(text[i:i + size]).values()) for i in range(len(text) - size + 1))


def test_random_windows_are_found_in_strings_of_any_length(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choice(SIGNS[:draw.choice([1, 2, 4, 16, 64])]) for _ in range(n)) for n in (1, 2, 19, 20, 21, 79, 80, 81, 99, 100, 101, 160, 179, 180, 777)]
    texts += ["a" * before + SIGNS[:20] + "a" * 75 for before in (0, 60, 61, 75, 79, 80)]
    rows = [(i, text, plain_entropy(text) + off) for i, text in enumerate(texts) for off in (-1e-6, 1e-6)]
    found = prepare(spark).createDataFrame(rows, "i int, text string, bits double").select(
        "i", "bits", secrets.has_random_window(F.col("text"), F.col("bits")).alias("reached")).collect()
    assert all(row.reached == (row.bits < plain_entropy(texts[row.i])) for row in found)


def test_very_long_texts(spark):
    """A megabyte without a break, a hundred thousand secrets, and words joined without end. All are made up for the test."""
    draw = random.Random(5)
    unbroken = "".join(draw.choices(SIGNS, k=1_000_000))
    many = "é 0123456789abcdef" * 100_000
    joined = "word-" * 200_000 + "end"
    docs = prepare(spark).createDataFrame([(0, unbroken), (1, many), (2, joined), (3, "x " * 500_000)], "doc_id long, text string")
    found = {row.doc_id: row for row in secrets.secret_report(docs).collect()}
    assert [(found[i].n_hex, found[i].n_entropy) for i in range(4)] == [(0, 1), (100_000, 0), (0, 0), (0, 0)]
    assert found[1].spans.endswith(f"hex:{18 * 99_999 + 2}:{18 * 100_000}")
    texts = {row.doc_id: row.text for row in secrets.redacted(docs).collect()}
    assert texts == {0: "[SECRET]", 1: "é [SECRET]" * 100_000, 2: joined, 3: "x " * 500_000}


def test_secrets_that_overlap_become_one_mark(spark):
    # All values are made up for the test.
    texts = ["see 0123456789abcdefapi_key=ABCDEFGHIJKLMNOP, too", "my_long_identifier_of_a_token: 'aB3dE5fG7hJ9kL1mN3pQ' x",
             "token=0123456789abcdef-0123456789abcdef.z9Kd72mQzR4tVw8LpN1sBc6"]
    docs = prepare(spark).createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [row.text for row in secrets.redacted(docs).orderBy("doc_id").collect()] == ["see [SECRET], too", "my_long_identifier_of_a_[SECRET]' x", "[SECRET]"]
    assert [row.n_entropy for row in secrets.secret_report(docs).orderBy("doc_id").collect()] == [0, 0, 0]

"""Repeated strings: against a search of all strings, and buckets too large to hold."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from syncbridge.llm import substrings
from syncbridge.session import prepare

LENGTH = substrings.LENGTH


def expected(texts):
    """(bytes, removed, spans, digest) per text, by looking up every string."""
    data = [(text or "").encode() for text in texts]
    seen = {}
    for one in data:
        for i in range(len(one) - LENGTH + 1):
            seen[one[i:i + LENGTH]] = seen.get(one[i:i + LENGTH], 0) + 1
    out = []
    for one in data:
        gone = [False] * len(one)
        for i in range(len(one) - LENGTH + 1):
            if seen[one[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = [True] * LENGTH
        spans = sum(now and not before for before, now in zip([False, *gone], gone))
        out.append((len(one), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(one, gone) if not g)).hexdigest()))
    return out


def sample():
    draw = random.Random(3)

    def letters(n):
        return "".join(draw.choice("abcdefgh é") for _ in range(n))

    passage = letters(700)
    texts = [None, "", "a" * 900, passage, letters(50) + passage + letters(300), letters(199), letters(3000),
             "ab" * 150 + letters(400) + "ab" * 101, passage, letters(120) + passage[100:290], letters(40) + passage[100:310]]
    return texts + [letters(90) + passage[:260] + letters(draw.randint(0, 300)) for _ in range(60)]


def test_equals_search_of_all_strings(spark):
    prepare(spark)
    texts = sample()
    docs = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id long, text string, first long")
    found = sorted(substrings.repeats_report(docs).collect())
    assert [tuple(row)[1:] for row in found] == expected(texts)


def test_buckets_beyond_memory_give_the_same_ranges(spark, monkeypatch):
    prepare(spark)
    docs = spark.createDataFrame(list(enumerate(sample())), "doc_id long, text string")
    whole = substrings.repeats_report(docs).collect()
    judged = substrings._judged

    def narrow(batches):
        substrings.BUCKET_RUNS = 5
        yield from judged(batches)

    monkeypatch.setattr(substrings, "_judged", narrow)
    assert sorted(substrings.repeats_report(docs).collect()) == sorted(whole)


def test_empty_table(spark):
    prepare(spark)
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert substrings.repeats_report(docs).where(F.lit(True)).collect() == []

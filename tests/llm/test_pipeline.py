"""Every stage of the corpus pipeline on odd rows, and the whole of it."""

import os
import random

import pytest

import corpus_pipeline
from syncbridge.session import prepare

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, note string"


def story(seed, n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 8))) for _ in range(n))


@pytest.fixture()
def docs(spark):
    key = "0123456789abcdef0123"  # made up for the test
    rows = [(i, story(i), ["en", "de", None][i % 3], ["web", "hot", "hot"][i % 3], 1, "n") for i in range(30)]
    rows += [(100, story(1), "en", "web", 1, "n"), (101, f"{story(50)} token={key}", None, None, None, None), (102, story(51, 200_000), "en", "hot", 5, None)]
    rows += [rows[0], rows[31], (200, None, "en", "web", 0, "n"), (201, "", None, None, None, None), (202, "again " * 50, "en", "web", 9, "n"), (None, story(60), "en", "web", 9, "n")]
    return prepare(spark).createDataFrame(rows, SCHEMA)


def ids(frame):
    return sorted((row.doc_id for row in frame.collect()), key=str)


def test_repetitive_and_empty_documents_go(spark, docs):
    left = corpus_pipeline.drop_repetitive(spark, docs, "")
    assert left.columns == docs.columns
    assert ids(left) == sorted([*range(30), 0, 100, 101, 101, 102, None], key=str)


def test_one_of_each_group_of_copies_stays(spark, docs):
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert ids(left) == sorted([*range(30), 101, 102, 200, 201, 202, None], key=str)


def test_secrets_go_and_rows_stay(spark, docs):
    left = corpus_pipeline.redact_secrets(spark, docs, "")
    assert sorted(left.columns) == sorted(docs.columns) and ids(left) == ids(docs)
    rows = left.where("doc_id = 101").collect()
    assert len(rows) == 2 and all(row.text.endswith(" [SECRET]") and row.n_chars == len(row.text) for row in rows)


def test_mixing_keeps_most_documents_once(spark, docs):
    given = docs.where("doc_id < 102").distinct()
    left = corpus_pipeline.mix_sources(spark, given, "")
    assert left.columns == docs.columns
    assert 0.7 * given.count() < len(ids(left)) == len(set(ids(left))) < given.count()


def test_all_stages_accept_an_empty_table(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), "").collect() == []


def test_pipeline_from_documents_to_tokens(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch)
    rows = found.collect()
    assert 0 < len(rows) <= 33 and {row.doc_id for row in rows} <= {*range(30), 101, 102, None}
    assert all(row.n_tokens > 0 and len(row.ids) == 4 * row.n_tokens for row in rows)
    work = os.path.dirname(found.inputFiles()[0].removeprefix("file://"))
    assert os.listdir(os.path.dirname(work)) == [os.path.basename(work)]

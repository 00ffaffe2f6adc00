"""Jobs over a folder of tables: each reads one table whole and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncbridge.llm import (bpe, lexical, licenses, mixing, neardup, neighbours, pages, pii, repetition, secrets,
                            substrings, vector_links)
from syncbridge.session import prepare

RANKS = "byte_bpe_multi_50k.tiktoken"
# Tables count three times their weight, and German twice within prose; all else is even.
MIX_WEIGHTS = {("table",): 3.0, ("prose", "de"): 2.0}


def rank_file() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat themselves too much to learn from."""
    return repetition.repetition_report(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to read, and how often, so that domains, languages and sources get their shares."""
    return mixing.mix(_table(spark, folder, "documents"), weights=MIX_WEIGHTS)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold personal data."""
    return pii.personal_data_report(_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents; token counts and digests prove the round trip."""
    return bpe.digests(bpe.encode_and_decode(_table(spark, folder, "documents"), rank_file()))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group stays."""
    return neardup.near_duplicates(_table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses documents quote."""
    return licenses.license_report(_table(spark, folder, "documents"))


def secret_places(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold passwords, keys and tokens."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document also stands elsewhere, word for word."""
    return substrings.repeats_report(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.main_texts(_table(spark, folder, "pages"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which vectors are near copies of each other, and which one of each group stays."""
    return vector_links.near_vectors(_table(spark, folder, "embeddings"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return lexical.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))

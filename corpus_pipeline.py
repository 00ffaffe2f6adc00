"""From raw documents to tokens: filter, deduplicate, redact, mix, encode.

Each stage works on what the one before kept. Between stages the documents are
written as Parquet and read again.

Null texts count as empty; both have no words, so the first stage drops them. A null source or
language is a group of its own. Equal rows are one document after the second stage. Other
columns are kept until the last stage, and an empty table passes through all stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncbridge.llm import bpe, jobs, mixing, neardup, repetition, secrets
from syncbridge.session import checkpoint_root, prepare

# Nine tenths of the tokens are kept, each document once: the tenth that goes
# comes from the sources that have the most beyond their share.
MIX_SHARE = 0.9


def drop_repetitive(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are too short or repeat themselves go."""
    prepare(spark)
    return repetition.without_repetitive(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id stays, and of equal rows one.

    Rows are already dealt by id when equal ones are dropped, so that texts are shuffled once.
    """
    prepare(spark)
    copies = neardup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).distinct()


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Secrets are replaced in the text; no document goes."""
    prepare(spark)
    return secrets.redacted(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents beyond the share of their domain, language and source go."""
    prepare(spark)
    chosen = mixing.mix(docs, weights=jobs.MIX_WEIGHTS, share=MIX_SHARE, max_epochs=1).select(F.col("doc_id").alias("chosen"))
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["chosen"]), "left_semi")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids per document, with the digest of what they decode to."""
    prepare(spark)
    encoded = bpe.encode_and_decode(docs, jobs.rank_file())
    return encoded.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", drop_repetitive),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    What a stage has written is removed once the next one has read it; the result stays.
    """
    work = f"{checkpoint_root(prepare(spark)).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs, written = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, function in STAGES:
        path = f"{work}/{name.replace(' ', '-')}"
        function(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if written:
            _remove(spark, written)
        written = path
    return docs

"""The corpus pipeline: from raw documents to token ids in five stages.

Each stage is a function of (spark, docs, source_dir). Its result is written as
Parquet and read again as the next stage's documents, so a stop costs one stage.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm import exact_dedup, mixing, quality, sentencepiece_bpe, simhash_dedup
from starweave.llm.queries import second_half
from starweave.session import new_run_dir


def reject_poor_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality model, trained on all labels, rejects."""
    return quality.accepted(docs, spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs, arriving=second_half(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_dedup.drop_near_copies(docs, shingle_words=3)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat documents towards their source's target weight, in random order."""
    return mixing.mix_sources(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """(doc_id, ids, decoded_sha256): every document as token ids, and the digest of the text decoded from them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    coded = docs.select("doc_id", sentencepiece_bpe.token_ids(model, F.col("text")).alias("coded"))
    return coded.select("doc_id", "coded.*")


STAGES = [
    ("quality classifier", reject_poor_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("sentencepiece encoding", encode_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written under the warehouse before the next reads it."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

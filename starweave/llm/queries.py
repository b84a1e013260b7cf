"""Corpus jobs over a folder of Parquet tables; each takes (spark, source_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm import (
    centroids,
    exact_dedup,
    html_text,
    language_id,
    mixing,
    ngram_join,
    quality,
    sentencepiece_bpe,
    simhash_dedup,
    token_files,
)
from starweave.session import new_run_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source of ``documents`` repeated towards the square root of its size, in random order."""
    return mixing.mix_sources(_table(spark, source_dir, "documents"), copy="copy")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash over three-word shingles and the smallest id of its group."""
    return simhash_dedup.near_duplicates(_table(spark, source_dir, "documents"), shingle_words=3)


def second_half(docs: DataFrame) -> Column:
    """True for the half of the documents that arrives after the other is stored."""
    return F.pmod(F.xxhash64(docs["doc_id"]), F.lit(2)) == 1


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document and the one that stays for its text, one half arriving on the stored other half."""
    docs = _table(spark, source_dir, "documents")
    return exact_dedup.exact_duplicates(docs, arriving=second_half(docs))


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's quality score, learnt from the labels of four fifths of the documents."""
    docs = _table(spark, source_dir, "documents")
    labels = _table(spark, source_dir, "labels")
    model = quality.train(docs, labels.where(_fold(5) != 0))
    scored = docs.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), quality.quality_score(model, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPT).cast("int"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's language, learnt from three quarters of them; ``accepted`` is false where it is unsure."""
    docs = _table(spark, source_dir, "documents")
    model = language_id.train(docs.where(_fold(4) != 2))
    found = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), language_id.language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page in ``pages``."""
    return html_text.extract_text(_table(spark, source_dir, "pages"))


def _tokenizer_file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sentencepiece_documents(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded with a 32,000-piece vocabulary and decoded again, as sizes and digests."""
    with open(_tokenizer_file(tokenizers, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    docs = _table(spark, source_dir, "documents")
    coded = docs.select("doc_id", sentencepiece_bpe.round_trip(model, F.col("text")).alias("coded"))
    return coded.select("doc_id", "coded.*")


def tokenized_documents(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents written as compressed token files under the warehouse, and read back from them."""
    with open(_tokenizer_file(tokenizers, "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, source_dir, "documents"), definition, end_id=1, path=path)
    return token_files.read_token_files(spark, path)


def documents_sharing_ngrams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document with the smallest id of those that share 85 % of their four-word shingles, links chained."""
    return ngram_join.similar_documents(_table(spark, source_dir, "documents"), words_each=4, percent=85)


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 64-component vectors of ``embeddings`` in eight clusters, after ten rounds of moving the centroids."""
    return centroids.cluster(_table(spark, source_dir, "embeddings"), "vec_id", "embedding", size=64, k=8, rounds=10, seed=3)

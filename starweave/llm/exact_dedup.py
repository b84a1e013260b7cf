"""Exact duplicates of documents, found batch by batch against an immutable snapshot.

Texts are equal when they are identical without the characters space, tab, line
feed, vertical tab, form feed and carriage return. A stored snapshot keeps one
exact bucket per text (its SHA-256 digest, size and best document) and, over
those digests, static binary-fuse filters of about two bytes a key, cut into
shards of bounded size. An incoming batch is first grouped by digest. Classes
that no filter knows are new and go no further; the rest join the exact buckets,
where the texts themselves are compared byte by byte.

Digests are grouped before anything is joined on them, so a text that a third
of all documents share is one row by then. Nothing is broadcast or collected.

Null texts count as empty, and all empty texts are equal. Of equal texts the
document with the most code points stays, then the one with the smallest id.
Texts that share a digest but differ in their bytes stay apart.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm import fuse_filter
from starweave.llm.rows import keep_ids
from starweave.session import ensure_checkpoint_dir

KEYS_PER_FILTER = 100_000
_FILTER_SCHEMA = "shard long, seed long, segment long, segments long, cells binary"


def without_spaces(text: Column) -> Column:
    """The text without ASCII white space; null becomes empty."""
    return functools.reduce(
        lambda c, space: F.replace(c, F.lit(space), F.lit("")), " \n\r\t\v\f", F.coalesce(text, F.lit(""))
    )


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, as 32 bytes."""
    return F.unhex(F.sha2(without_spaces(text), 256))


def text_classes(marks: DataFrame, *apart: str) -> DataFrame:
    """(digest, best, size): one row per text, with the document that would stay."""
    rank = F.struct("n_chars", (-F.col("doc_id")).alias("minus_id"))
    return marks.groupBy("digest", *apart).agg(F.max(rank).alias("best"), F.count(F.lit(1)).alias("size"))


def _key(digest: Column) -> Column:
    return F.conv(F.hex(F.substring(digest, 1, 7)), 16, 10).cast("long")


def _sharded(classes: DataFrame, shards: int) -> DataFrame:
    key = _key(F.col("digest"))
    return classes.withColumn("key", key).withColumn("shard", F.pmod(key, F.lit(shards)))


def snapshot_filters(classes: DataFrame, shards: int) -> DataFrame:
    """One binary-fuse filter per shard of a snapshot's digests."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        f = fuse_filter.build(group["key"].to_numpy())
        row = (group["shard"].iloc[0], f.seed, f.segment, f.segments, f.cells.tobytes())
        return pd.DataFrame([row], columns=["shard", "seed", "segment", "segments", "cells"])

    return _sharded(classes, shards).select("shard", "key").groupBy("shard").applyInPandas(build, _FILTER_SCHEMA)


def screen(classes: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """(digest, known): false means certainly not in the snapshot."""

    def probe(keys: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        known = np.zeros(len(keys), dtype=bool)
        for f in stored.itertuples():
            cells = np.frombuffer(f.cells, dtype=np.uint16)
            known |= fuse_filter.FuseFilter(f.seed, f.segment, f.segments, cells).may_hold(keys["key"].to_numpy())
        return pd.DataFrame({"digest": keys["digest"], "known": known})

    keys = _sharded(classes, shards).select("shard", "digest", "key")
    return keys.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(probe, "digest binary, known boolean")


def _differing_bytes(docs: DataFrame, marks: DataFrame, buckets: DataFrame, hits: DataFrame) -> DataFrame:
    """(doc_id, digest, other) of incoming documents whose bytes differ from their bucket's text.

    ``other`` tells the differing texts apart. Only texts of buckets that were hit are compared.
    """
    stored = buckets.join(hits.select("digest"), "digest", "left_semi").select(
        (-F.col("best.minus_id")).alias("wanted"), F.col("digest").alias("wanted_digest"), F.lit(True).alias("stored")
    )
    asked = marks.join(hits.select("digest"), "digest", "left_semi").select(
        F.col("doc_id").alias("wanted"), F.col("digest").alias("wanted_digest"), F.lit(False).alias("stored")
    )
    texts = docs.select("doc_id", without_spaces(F.col("text")).alias("bytes"))
    # Dealt out by id, since one digest may stand for a third of all documents.
    wanted = stored.unionByName(asked).repartition("wanted").distinct()
    found = (
        texts.join(wanted.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("wanted")))
        .where(F.unhex(F.sha2("bytes", 256)) == F.col("wanted_digest"))
        .select("doc_id", F.col("wanted_digest").alias("digest"), "stored", "bytes")
    )
    bucket = found.where("stored").select("digest", F.col("bytes").alias("bucket_bytes"))
    compared = found.where(~F.col("stored")).join(bucket, "digest").select(
        "doc_id", "digest", (F.col("bytes") == F.col("bucket_bytes")).alias("same"), F.xxhash64("bytes").alias("other")
    )
    return compared.where(~F.col("same")).select("doc_id", "digest", "other").distinct()


def exact_duplicates(docs: DataFrame, arriving: Column) -> DataFrame:
    """Every document with the one that stays for its text.

    ``arriving`` is true for the rows of the new batch; the others are the stored
    snapshot. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, one row per row of ``docs``, whatever other columns it has.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    n_chars = F.length(F.coalesce(F.col("text"), F.lit(""))).cast("long")
    marks = docs.select(
        "doc_id",
        n_chars.alias("n_chars"),
        text_digest(F.col("text")).alias("digest"),
        F.coalesce(arriving, F.lit(True)).alias("arriving"),
    ).checkpoint(eager=True)
    buckets = text_classes(marks.where(~F.col("arriving"))).checkpoint(eager=True)
    batch = text_classes(marks.where("arriving"))
    shards = 1 + buckets.count() // KEYS_PER_FILTER
    batch = batch.join(screen(batch, snapshot_filters(buckets, shards), shards), "digest").checkpoint(eager=True)

    hits = batch.where("known").join(buckets.select("digest"), "digest", "left_semi")
    differing = _differing_bytes(docs, marks.where("arriving"), buckets, hits).checkpoint(eager=True)
    if not differing.isEmpty():
        # Unequal texts behind one digest: regroup with what tells them apart.
        marks = marks.join(differing, ["doc_id", "digest"], "left").fillna(0, ["other"])
        return _result(marks.join(text_classes(marks, "other"), ["digest", "other"]))

    added = hits.select("digest", F.col("best").alias("new_best"), F.col("size").alias("new_size"))
    size = F.col("size") + F.coalesce("new_size", F.lit(0))
    merged = buckets.join(added, "digest", "left").select(
        "digest", F.greatest("best", "new_best").alias("best"), size.alias("size")
    )
    false_alarms = batch.where("known").join(buckets, "digest", "left_anti")
    fresh = batch.where(~F.col("known")).unionByName(false_alarms).drop("known")
    return _result(marks.join(merged.unionByName(fresh), "digest"))


def _result(joined: DataFrame) -> DataFrame:
    keep = -F.col("best.minus_id")
    return joined.select(
        "doc_id",
        keep.alias("keep_id"),
        F.col("size").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, arriving: Column) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; of rows alike in id and text, one."""
    found = exact_duplicates(docs, arriving)
    ids = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.max("kept").alias("kept"))
    once = keep_ids(docs, ids.where((F.col("rows") == 1) & F.col("kept")).select("doc_id"))
    repeated = ids.where(F.col("rows") > 1).select("doc_id")
    if repeated.isEmpty():
        return once
    stays = found.where("kept").select(F.col("doc_id").alias("_id"), F.unhex("text_sha256").alias("_sha")).distinct()
    again = keep_ids(docs, repeated).withColumn("_digest", text_digest(F.col("text")))
    again = again.dropDuplicates(["doc_id", "_digest"]).join(
        stays, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_sha")), "left_semi"
    )
    return once.unionByName(again.drop("_digest"))

"""Duplicate search and mixing against brute force, on small made-up rows with odd cases."""

import hashlib
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from starweave.llm import exact_dedup, fuse_filter, mixing, simhash_dedup

SCHEMA = "doc_id long, text string, lang string, source string, digest string, fingerprint int"


def made_up_documents(spark):
    """Copies, near copies, white-space variants, nulls, empty texts and a long one; two columns clash by name."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 80))) for _ in range(60)]
    texts += texts[:20] + [t.replace(" ", "\n ") for t in texts[:10]] + [texts[3]] * 30
    texts += [texts[5] + " " + rng.choice(words) for _ in range(10)] + [None, "", " \t", "a", "A b", "long " * 20_000]
    rows = [(i * 3 + 1, t, None, rng.choice(["a", "b", None]), "x", 7) for i, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3)


def halves(docs):
    return F.pmod(F.xxhash64(docs["doc_id"]), F.lit(2)) == 1


def test_exact_duplicates_match_grouping_in_python(spark):
    rows, docs = made_up_documents(spark)
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    want = {
        (i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g
    }
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs, halves(docs)).collect()} == want
    kept = exact_dedup.drop_copies(docs, halves(docs))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {w[0] for w in want if w[3]}
    twice = docs.unionByName(docs)
    assert exact_dedup.drop_copies(twice, halves(twice)).count() == len(groups)


def test_near_duplicates_match_all_pairs(spark):
    rows, docs = made_up_documents(spark)
    prints = {}
    for doc_id, text, *_ in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    label[a], changed = label[b], True
    found = simhash_dedup.near_duplicates(docs, 3).collect()
    assert {tuple(r) for r in found} == {(i, f"{p:016x}", label[i]) for i, p in prints.items()}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(docs, halves(docs)).isEmpty()
    assert simhash_dedup.near_duplicates(docs).isEmpty()
    assert mixing.mix_sources(docs).isEmpty()


def test_filter_holds_every_key_and_few_others():
    rng = np.random.default_rng(0)
    for n in (0, 1, 2, 3, 50, 20_000):
        keys = rng.integers(0, 1 << 62, n)
        built = fuse_filter.build(np.concatenate((keys, keys[:2])))
        assert built.may_hold(keys).all()
        assert built.may_hold(rng.integers(0, 1 << 62, 20_000)).sum() < 10


def test_mixing_meets_target_weights(spark):
    rows = [(i, "x" * 10, "en", "big" if i % 10 else None) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, copy="copy")
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 10_000) < 500 and abs(counts[None] - 10_000) < 800
    assert mixed.select("doc_id", "copy").distinct().count() == mixed.count()
    assert mixed.orderBy("doc_id", "copy").collect() == mixing.mix_sources(docs, weights, copy="copy").orderBy("doc_id", "copy").collect()


def test_copies_at_high_rates_follow_a_poisson_distribution(spark):
    rows = [(i, "x", "en", "tiny") for i in range(400)] + [(400, "y" * 2_000_000, "en", "huge")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    weights = spark.createDataFrame([("tiny", 1.0), ("huge", 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights).where("source = 'tiny'")
    copies = np.array([r["count"] for r in mixed.groupBy("doc_id").count().collect()])
    rate = 2_000_400 / 2 / 400
    assert len(copies) == 400
    assert abs(copies.mean() / rate - 1) < 0.01
    assert 0.7 < copies.var() / rate < 1.4

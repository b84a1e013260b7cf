"""The n-gram join, spelling groups and clustering against brute force, on small made-up rows with odd cases."""

import hashlib
import itertools
import random

import numpy as np
import pytest

from starweave.llm import centroids, ngram_join, spelling_groups


def chained(ids, linked):
    """The smallest id that links lead to, for each id."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def edited_documents():
    """A dense group of near copies, chains of edits, a line that many share, short and odd texts."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(2_000)]
    base = [rng.choice(words) for _ in range(150)]
    texts = []
    for _ in range(60):
        copy = base.copy()
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(150)] = rng.choice(words)
        texts.append(copy)
    for _ in range(40):
        copy = texts[-1].copy()
        copy[rng.randrange(150)] = rng.choice(words)
        texts.append(copy)
    line = [rng.choice(words) for _ in range(40)]
    texts += [line + [rng.choice(words) for _ in range(rng.randrange(60))] for _ in range(40)]
    texts += [[rng.choice("ab") for _ in range(rng.randrange(1, 14))] for _ in range(60)]
    return [" ".join(t) for t in texts] + [None, "", " \n", "One two", "one\ttwo ", "one two three", "x " * 5_000]


def test_ngram_join_matches_all_pairs(spark):
    texts = edited_documents()
    rows = [(3 * i + 1, t, "node", [i]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark string, marks array<long>").repartition(3)
    sets = {}
    for doc_id, text, *_ in rows:
        w = (text or "").lower().split()
        sets[doc_id] = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    label = chained(sets, linked)
    found = {tuple(r) for r in ngram_join.similar_documents(docs, 4, 85).collect()}
    assert found == {(i, len(s), label[i]) for i, s in sets.items()}
    twice = ngram_join.similar_documents(docs.unionByName(docs), 4, 85)
    assert twice.count() == 2 * len(texts) and {tuple(r) for r in twice.collect()} == found


def test_blocks_of_linked_sets_always_meet():
    rng = np.random.default_rng(2)
    for percent in (50, 85, 95):
        classes = ngram_join.SizeClasses(percent)
        for size in (1, 2, 7, 8, 13, 60, 400, 3_000):
            for _ in range(20):
                grams = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
                # As many n-grams are left out or replaced as the similarity allows.
                gone = size * (100 - percent) // 100
                shorter = np.sort(grams)[rng.permutation(size)[gone:]]
                swaps = size * (100 - percent) // (100 + percent)
                swapped = np.concatenate((grams[swaps:], rng.integers(0, 1 << 63, swaps, dtype=np.uint64)))
                for other in (shorter, swapped):
                    if len(other) == size and not swaps:
                        continue
                    assert set(classes.marks(np.unique(grams))) & set(classes.marks(np.unique(other))) or not gone


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling_groups, "PART_WORDS", 7)  # so that blocks are dealt out in parts
    rng = random.Random(5)
    words = {"".join(rng.choice("aeé") for _ in range(rng.randrange(6, 9))): rng.choice([5, 6, 30, 200, 1000]) for _ in range(250)}
    words |= {"b" * 30_000: 5, "b" * 30_001: 30, "straße": 7, "strasse": 40, "÷×÷×÷×": 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    table = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, near string").repartition(3)
    found = {tuple(r) for r in spelling_groups.spelling_groups(table).collect()}
    assert found == {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert any(form[w] and form[form[w]] for w in words)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straße, STRAßE straSSe"] * 3 + [None, "", "中文 żółć", "abcdef1abcdef_ABCDEF ÀÉÎÕÜÿ àéîõüÿ"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {tuple(r) for r in spelling_groups.count_words(docs, 6, 3).collect()} == {("straße", 6), ("strasse", 3), ("abcdef", 3)}


def test_clusters_match_plain_rounds(spark):
    rng = np.random.default_rng(6)
    vectors = [(v / 8).tolist() for v in rng.integers(-3, 4, (300, 5))]  # coarse values make many ties
    odd = [None, [], [1.0] * 4, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5]
    rows = [(i, v, 0) for i, v in enumerate([*vectors, *odd, vectors[0], vectors[0]])]
    table = spark.createDataFrame(rows, "id int, vector array<double>, cluster int").repartition(3)
    kept = [(i, np.floor(np.array(v) * 16).astype(int)) for i, v, _ in rows if v in vectors]
    kept.sort(key=lambda r: hashlib.sha256(f"9:{r[0]}".encode()).hexdigest())
    points = np.array([v for _, v in kept])
    centres = points[:6].copy()
    for turn in range(5):
        squared = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
        nearest = squared.argmin(axis=1)
        if turn < 4:
            for c in set(nearest.tolist()):
                centres[c] = points[nearest == c].sum(axis=0) // (nearest == c).sum()
    distance = squared.min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    want = {
        (i, int(c), int(d), int(distance[nearest == c].sum()), int(distance.sum()), digests[c])
        for (i, _), c, d in zip(kept, nearest, distance, strict=True)
    }
    found = centroids.cluster(table, "id", "vector", size=5, scale=16, k=6, rounds=4, seed=9)
    assert found.columns[0] == "id" and {tuple(r) for r in found.collect()} == want
    few = centroids.cluster(table.where("id < 3"), "id", "vector", size=5, scale=16, k=6, rounds=4, seed=9).collect()
    assert len(few) == 3
    with pytest.raises(Exception, match="smaller scale"):
        centroids.cluster(table, "id", "vector", size=5, scale=1 << 40, k=6, rounds=1).collect()


def test_empty_tables_give_empty_results(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
    assert spelling_groups.spelling_groups(spelling_groups.count_words(spark.createDataFrame([], "text string"))).isEmpty()
    assert centroids.cluster(spark.createDataFrame([], "id long, v array<float>"), "id", "v", size=3).isEmpty()

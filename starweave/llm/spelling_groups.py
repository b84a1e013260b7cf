"""Group the spelling variants of a corpus's words around their most common form.

Words are compared by letter counts. One inserted, deleted or replaced letter changes the
counts by a squared distance of one or two, and numpy gets all squared distances between
two blocks of words from one Gram matrix product. Only pairs at that distance are compared
letter by letter.

Blocks hold words of one length whose letters fall equally into six fixed classes. One edit
moves a word to a neighbouring block at most, so each word visits those of its own length
and of the next one, and no others. Large blocks are dealt out in parts, so no task holds
more than two parts, whatever the vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.session import ensure_checkpoint_dir

WORDS_HELD = 400_000
PART_WORDS = 4_096
PART_LETTERS = 1 << 22
CLASSES = 6
_TILE = 1_024

# Latin-1 code points as bytes: letters stay, A-Z in lower case, and all else becomes a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def only_letters(text: str | None) -> bytes:
    """One byte for each code point: ``[A-Za-z\\u00C0-\\u00FF]`` with A-Z in lower case, else a space."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS)


def count_words(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n): runs of letters in all whole texts with at least so many letters and occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [(w.decode("latin-1"), n) for w, n in held.items() if len(w) >= least_letters]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in words], pa.string()), pa.array([n for _, n in words], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.update(only_letters(text.as_py()).split())
                if len(held) > WORDS_HELD:
                    yield counted()
        yield counted()

    counts = docs.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _class_counts(word: Column) -> list[Column]:
    """How many letters of each class a word has; every sixth letter is of one class."""
    letters = [chr(c) for c in range(256) if _LETTERS[c] == c and c != 32]
    classes = ["".join(letters[i::CLASSES]) for i in range(CLASSES)]
    return [F.length(word) - F.length(F.translate(word, c, "")) for c in classes]


def _visits(counts: list[Column]) -> Column:
    """(block, kind) of all blocks that a word visits: 0 its own, 1 of its length, 2 of words one letter longer.

    Of two neighbouring blocks of one length, the words of one visit the other.
    """

    def block(changes: dict[int, int]) -> Column:
        return F.xxhash64(*[c + changes.get(i, 0) for i, c in enumerate(counts)])

    own = [F.struct(block({}).alias("block"), F.lit(0).alias("kind"))]
    level = [F.struct(block({i: 1, j: -1}).alias("block"), F.lit(1).alias("kind")) for i in range(CLASSES) for j in range(i)]
    longer = [F.struct(block({i: 1}).alias("block"), F.lit(2).alias("kind")) for i in range(CLASSES)]
    return F.array(*own, *level, *longer)


class _Words:
    """A block's words as letter codes and letter counts."""

    def __init__(self, words: list[str]):
        self.words = words
        width = max(map(len, words), default=0)
        flat = b"".join(w.encode("latin-1").ljust(width, b" ") for w in words)
        self.codes = np.frombuffer(flat, dtype=np.uint8).reshape(len(words), width)
        places = np.arange(len(words))[:, None] * 256 + self.codes
        counts = np.bincount(places.ravel(), minlength=len(words) * 256).reshape(-1, 256)[:, 33:]
        self.counts = counts.astype(np.float32 if width < 4_000 else np.float64)  # squares stay exact


def _one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).sum(axis=1) == 1


def _one_inserted(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Rows where leaving out one letter of ``longer`` gives ``shorter``."""
    head = np.cumprod(longer[:, :-1] == shorter, axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)
    tail = np.cumprod((longer[:, 1:] == shorter)[:, ::-1], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)
    return head + tail >= shorter.shape[1]


def near_pairs(left: list[str], right: list[str], kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (in ``left``, in ``right``) of words one edit apart.

    All words of a side have one length. ``kind`` 2 means that those of ``right`` are one letter
    shorter; for kind 0, the same words on both sides, each pair counts once.
    """
    a, b = _Words(left), _Words(right)
    used = np.flatnonzero(a.counts.any(axis=0) | b.counts.any(axis=0))
    counts_a, counts_b = a.counts[:, used], b.counts[:, used]
    norms_a, norms_b = (counts_a**2).sum(axis=1), (counts_b**2).sum(axis=1)
    found = []
    for i in range(0, len(left), _TILE):
        for j in range(0, len(right), _TILE):
            gram = counts_a[i : i + _TILE] @ counts_b[j : j + _TILE].T
            squared = norms_a[i : i + _TILE, None] + norms_b[None, j : j + _TILE] - 2 * gram
            x, y = np.nonzero(squared == (1 if kind == 2 else 2))
            x, y = x + i, y + j
            step = max(1, PART_LETTERS // max(1, a.codes.shape[1]))
            for start in range(0, len(x), step):
                p, q = x[start : start + step], y[start : start + step]
                near = _one_inserted(a.codes[p], b.codes[q]) if kind == 2 else _one_replaced(a.codes[p], b.codes[q])
                found.append(np.stack((p[near], q[near])))
    x, y = np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=np.int64)
    if kind == 0:
        names_a, names_b = np.array(left, dtype=object), np.array(right, dtype=object)
        once = names_a[x] < names_b[y]
        x, y = x[once], y[once]
    return x, y


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every pair of distinct words one edit apart, in both directions."""

    def compare(group: pa.Table) -> pa.Table:
        kinds = group.column("kind").to_numpy()
        names, counts = np.array(group.column("word").to_pylist(), dtype=object), group.column("n").to_numpy()
        here = np.flatnonzero(kinds == -1)
        one, other = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for kind in range(3):
            visitors = np.flatnonzero(kinds == kind)
            if len(here) and len(visitors):
                x, y = near_pairs(names[here].tolist(), names[visitors].tolist(), kind)
                one.append(here[x])
                other.append(visitors[y])
        x, y = np.concatenate(one), np.concatenate(other)
        x, y = np.concatenate((x, y)), np.concatenate((y, x))
        return pa.table({"word": pa.array(names[x], pa.string()), "near": pa.array(names[y], pa.string()), "near_n": pa.array(counts[y], pa.int64())})

    counts = _class_counts(F.col("word"))
    own = words.select("word", "n", F.xxhash64(*counts).alias("block"), F.lit(-1).alias("kind"))
    visiting = words.select("word", "n", F.explode(_visits(counts)).alias("visit")).select("word", "n", "visit.block", "visit.kind")

    def parts(words_in: Column, letters_in: Column) -> Column:
        return F.ceil(F.greatest(words_in / PART_WORDS, letters_in / PART_LETTERS)).cast("int")

    here, letters = F.col("kind") == -1, F.length("word")
    together = own.unionByName(visiting)
    sizes = together.groupBy("block").agg(
        parts(F.count_if(here), F.sum(F.when(here, letters).otherwise(0))).alias("own_parts"),
        parts(F.count_if(~here), F.sum(F.when(here, 0).otherwise(letters))).alias("visiting_parts"),
    ).where("own_parts > 0")
    # Every part of a block's own words meets every part of its visitors in one task.
    dealt = together.join(sizes, "block").select(
        "block",
        "kind",
        "word",
        "n",
        F.when(here, F.pmod(F.xxhash64("word"), "own_parts")).alias("own_part"),
        F.when(~here, F.pmod(F.xxhash64("word"), "visiting_parts")).alias("visiting_part"),
        "own_parts",
        "visiting_parts",
    )

    def every(part: str, count: str) -> Column:
        return F.when(F.col(part).isNotNull(), F.array(part)).otherwise(F.sequence(F.lit(0).cast("long"), F.col(count).cast("long") - 1))

    dealt = dealt.withColumn("own_part", F.explode(every("own_part", "own_parts"))).withColumn(
        "visiting_part", F.explode(every("visiting_part", "visiting_parts"))
    )
    grouped = dealt.select("block", "own_part", "visiting_part", "kind", "word", "n").groupBy("block", "own_part", "visiting_part")
    return grouped.applyInArrow(compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each word's chain of forms, found by doubling the steps."""
    chain = forms.select("word", F.col("form").alias("root")).checkpoint(eager=True)
    while True:
        further = chain.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = chain.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        stepped = stepped.checkpoint(eager=True)
        chain = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return chain


def spelling_groups(words: DataFrame, times: int = 5) -> DataFrame:
    """Each word with its form: the most common word one edit away, if at least ``times`` as common.

    ``words`` has one row for each distinct ``word`` of Latin-1 letters, with its count ``n``; other
    columns are ignored. Returns ``word``, ``form`` (null if none), ``root`` (the end of the chain of
    forms, the word itself if it has none), ``n``, ``n_near`` (words one edit away) and ``form_n``.
    Of equally common words the first in code-point order is the form. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint(eager=True)
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    chosen = F.when(-F.col("best.minus_n") >= times * F.col("n"), F.col("best"))
    known = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), chosen.alias("best"))
    known = known.select("word", "n", "n_near", F.col("best.near").alias("form"), (-F.col("best.minus_n")).alias("form_n")).checkpoint(eager=True)
    roots = _roots(known.where(F.col("form").isNotNull()))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Documents that share most of their word n-grams: a Jaccard join with chained links.

The documents and their distinct n-grams form a sparse incidence matrix; its product with
its own transpose holds the overlap of every two documents. The join computes only the
blocks of that product in which a link can lie:

1. Equal sets become one row first, so copies cost nothing further on.
2. The n-grams are cut into blocks by hash. Two linked documents differ in so few n-grams,
   given their sizes, that they agree on whole blocks. A document shows its largest blocks,
   as many as two linked documents can differ in and one more, so they share at least one.
3. Where documents meet in a block, each is multiplied with one pivot of that block. The
   overlap adds up over ranges of n-grams, and a pair is discarded as soon as its size
   and the ranges left can't reach the bound. Links join the documents into groups.
4. Blocks whose documents are all in one group are finished. Documents of different groups
   that still meet after a few pivots are multiplied too, in dealt blocks of bounded size,
   so no link is lost. Such a product returns only links that join groups, never all pairs.

Dense groups of near copies thus need about one product for each document, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.rows import keep_ids
from starweave.operators.components import component_stars
from starweave.session import ensure_checkpoint_dir

PIVOTS = 2
BLOCK_SETS = 512
BLOCK_NGRAMS = 1 << 21
_COLUMNS = 4_096
# With more documents to compare than this, their texts are picked by a shuffle.
BROADCAST_IDS = 200_000
_RANGES = 4
_ODD, _ODD2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return (x ^ (x >> np.uint64(29))) * _ODD2


def ngrams(text: str | None, words_each: int) -> np.ndarray:
    """The distinct n-grams of a whole text as sorted 64-bit hashes.

    Only A-Z are lower-cased and only ASCII white space separates words. A text of
    fewer words has one n-gram, all of them; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    each = min(words_each, len(words))
    found = np.full(len(words) - each + 1, each, dtype=np.uint64)
    for i in range(each):
        found = _mix(found + hashes[i : i + len(found)])
    return np.unique(found)


class SizeClasses:
    """How sets of each size are cut into blocks, for links at ``percent`` similarity or more.

    Sizes fall into classes so wide that linked sets are in one class or in neighbouring ones.
    """

    def __init__(self, percent: int):
        self.percent = percent
        tops = [1]
        while tops[-1] < 1 << 40:
            tops.append(max(tops[-1] + 1, tops[-1] * 1_000_000 // percent**3))
        self.tops = np.array(tops)

    def differing(self, size: int, other: int) -> int:
        """The most n-grams that only one of two linked sets of these sizes can have."""
        return (size + other) * (100 - self.percent) // (100 + self.percent)

    def marks(self, grams: np.ndarray) -> np.ndarray:
        """Hashes of the blocks that a set shows in its own class, and in the next if linked sets can lie there."""
        size = len(grams)
        own, largest = int(np.searchsorted(self.tops, size)), size * 100 // self.percent
        shown = []
        for kind in (own, own + 1) if largest > self.tops[own] else (own,):
            top = int(self.tops[kind])
            if not self.differing(top, top):
                continue  # only equal sets link
            blocks = 1 + self.differing(top, top) * 4 // 3
            block = ((grams >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            ends = np.searchsorted(block, np.arange(blocks + 1, dtype=np.uint64))
            sizes = np.diff(ends)
            sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(_mix(grams))))
            marks = _mix(sums[ends[1:]] - sums[ends[:-1]] + np.uint64(kind << 40) + np.arange(blocks, dtype=np.uint64))
            # Any common order of blocks works; large ones are the least likely to agree by chance.
            count = self.differing(size, min(top, largest)) + 1
            shown.append(marks[np.lexsort((marks, sizes))[-count:]])
        return np.concatenate(shown) if shown else np.zeros(0, dtype=np.uint64)


def _set_id(grams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def _marked(docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, node, marks): ``node`` names the set, ``marks`` the blocks that it shows."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = SizeClasses(percent)
        for batch in batches:
            sets = [ngrams(t.as_py(), words_each) for t in batch.column(1)]
            columns = [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_id(s) for s in sets], pa.int64()),
                _lists([classes.marks(s) if len(s) else s for s in sets]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", "marks"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(mark, f"doc_id {kind}, n_shingles long, node long, marks array<long>")


def _sets(docs: DataFrame, nodes: DataFrame, words_each: int) -> DataFrame:
    """(node, grams): the whole sets of ``nodes``, which has one document for each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngrams(t.as_py(), words_each) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([_set_id(s) for s in sets], pa.int64()), _lists(sets)], ["node", "grams"])

    texts = docs.select("doc_id", "text")
    if len(nodes.take(BROADCAST_IDS + 1)) <= BROADCAST_IDS:
        wanted = F.broadcast(nodes.select(F.col("first_id").alias("wanted")))
        texts = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    else:
        texts = keep_ids(texts, nodes.select("first_id"))
    return texts.select("text").mapInArrow(read, "node long, grams array<long>")


def overlaps(rows: np.ndarray, ends: np.ndarray, one: np.ndarray, percent: int) -> np.ndarray:
    """Which rows of a block of the incidence matrix link with the set ``one``.

    ``rows`` holds the sorted n-grams of all rows, ``ends`` where each row ends.
    """
    sizes = np.diff(np.concatenate(([0], ends)))
    needed = -(-percent * (sizes + len(one)) // (100 + percent))
    row = np.repeat(np.arange(len(sizes)), sizes)
    span = rows >> np.uint64(62)
    overlap, left = np.zeros(len(sizes), dtype=np.int64), sizes.copy()
    alive = np.minimum(sizes, len(one)) >= needed
    cuts = np.searchsorted(one >> np.uint64(62), np.arange(_RANGES + 1, dtype=np.uint64))
    for i in range(_RANGES):
        here = (span == np.uint64(i)) & alive[row]
        part, of = rows[here], row[here]
        column = one[cuts[i] : cuts[i + 1]]
        if len(column):
            at = np.minimum(np.searchsorted(column, part), len(column) - 1)
            overlap += np.bincount(of[column[at] == part], minlength=len(sizes))
        left -= np.bincount(of, minlength=len(sizes))
        alive &= overlap + np.minimum(left, len(one) - cuts[i + 1]) >= needed
    return alive


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows (a, b) of ``pairs`` whose sets are similar enough."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, rows, ones = (batch.column(i) for i in range(4))
            flat, ends = rows.flatten().to_numpy().view(np.uint64), np.cumsum(rows.value_lengths().to_numpy())
            pivot = b.to_numpy()
            starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(pivot)), dtype=bool), pivot[1:] != pivot[:-1])))
            found = []
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(pivot)], strict=True):
                begin = int(ends[start - 1]) if start else 0
                one = ones[start].values.to_numpy().view(np.uint64)
                found.append(overlaps(flat[begin : int(ends[end - 1])], ends[start:end] - begin, one, percent))
            kept = pa.array(np.concatenate(found) if found else np.zeros(0, dtype=bool))
            yield pa.RecordBatch.from_arrays([a.filter(kept), b.filter(kept)], ["a", "b"])

    size = F.size("grams")
    joined = pairs.join(sets.select(F.col("node").alias("a"), F.col("grams").alias("rows"), size.alias("n_a")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("grams").alias("one"), size.alias("n_b")), "b"
    )
    possible = joined.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    return possible.select("a", "b", "rows", "one").mapInArrow(multiply, "a long, b long")


def block_links(ids: list, groups: np.ndarray, sets: list[np.ndarray], first: np.ndarray, percent: int) -> list[tuple]:
    """Links that join the groups of two blocks of sets, found in the product of their incidence matrices.

    ``first`` is true for the sets of the first block. The product is summed up over ranges of n-grams that
    both blocks hold; it stops when no pair is left that can reach the bound.
    """
    left, right = np.flatnonzero(first), np.flatnonzero(~first)
    if not len(right):
        right = left  # a block with itself
    sizes = np.array([len(s) for s in sets])
    needed = -(-percent * (sizes[left][:, None] + sizes[right]) // (100 + percent))
    alive = (groups[left][:, None] != groups[right]) & (np.minimum(sizes[left][:, None], sizes[right]) >= needed)
    if not alive.any():
        return []
    flat = [np.concatenate([sets[i] for i in side]) for side in (left, right)]
    rows = [np.repeat(np.arange(len(side)), sizes[side]) for side in (left, right)]
    common = np.intersect1d(np.unique(flat[0]), np.unique(flat[1]), assume_unique=True)
    overlap = np.zeros(alive.shape, dtype=np.float32)
    rest = [sizes[side].copy() for side in (left, right)]
    for start in range(0, len(common), _COLUMNS):
        columns = common[start : start + _COLUMNS]
        parts = []
        for side in range(2):
            at = np.minimum(np.searchsorted(columns, flat[side]), len(columns) - 1)
            held = columns[at] == flat[side]
            part = np.zeros((len(rest[side]), len(columns)), dtype=np.float32)
            part[rows[side][held], at[held]] = 1
            rest[side] -= np.bincount(rows[side][held], minlength=len(rest[side]))
            parts.append(part)
        overlap += parts[0] @ parts[1].T
        alive &= overlap + np.minimum(rest[0][:, None], rest[1]) >= needed
        if not alive.any():
            return []
    joined: dict = {}

    def root(group: int) -> int:
        while group in joined:
            group = joined[group]
        return group

    links = []
    for i, j in np.argwhere(alive & (overlap >= needed)).tolist():
        one, other = root(int(groups[left[i]])), root(int(groups[right[j]]))
        if one != other:
            joined[one] = other
            links.append((ids[left[i]], ids[right[j]]))
    return links


def _block_products(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between groups that still meet, from the products of all blocks of documents that meet."""

    def multiply(block: pa.Table) -> pa.Table:
        grams = block.column("grams").combine_chunks()
        grams = grams.combine_chunks() if isinstance(grams, pa.ChunkedArray) else grams
        flat, ends = grams.flatten().to_numpy().view(np.uint64), np.cumsum(grams.value_lengths().to_numpy())
        first = block.column("part").to_numpy() == block.column("low").to_numpy()
        links = block_links(block.column("node").to_pylist(), block.column("group").to_numpy(), np.split(flat, ends[:-1]), first, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    lowest = members.groupBy("mark").agg(F.min("node").alias("b"))
    families = component_stars(members.join(lowest, "mark").select(F.col("node").alias("a"), "b"))
    rows = members.select("node", "group").distinct().join(families, "node", "left").join(sets, "node")
    rows = rows.select("node", "group", F.coalesce("component", "node").alias("family"), "grams")
    count = F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum(F.size("grams")) / BLOCK_NGRAMS)
    parts = rows.groupBy("family").agg(F.ceil(count).cast("int").alias("parts"))
    dealt = rows.join(parts, "family").withColumn("part", F.pmod(F.hash("node"), "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("family", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "group", "grams")
    return dealt.groupBy("family", "low", "high").applyInArrow(multiply, "a long, b long")


def _groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of every linked set but the smallest of its component."""
    stars = None
    members = members.withColumn("group", F.col("node"))
    for turn in range(PIVOTS + 1):
        if turn < PIVOTS:
            pivot = F.min_by(F.struct("node", "group"), F.xxhash64("node", F.lit(turn))).alias("pivot")
            others = members.groupBy("mark").agg(pivot).select("mark", F.col("pivot.node").alias("b"), F.col("pivot.group").alias("other"))
            met = members.join(others, "mark").where(F.col("group") != F.col("other"))
            links = _linked(met.select(F.col("node").alias("a"), "b").distinct(), sets, percent)
        else:
            links = _block_products(members, sets, percent)
        if stars is not None:
            links = links.unionByName(stars.toDF("a", "b"))
        stars = component_stars(links)
        if turn == PIVOTS:
            return stars
        # Blocks whose documents are in one group by now need no further products.
        grouped = members.join(stars, "node", "left").select("mark", "node", F.coalesce("component", "node").alias("group"))
        several = grouped.groupBy("mark").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
        if several.isEmpty():
            return stars
        members = grouped.join(several.select("mark"), "mark", "left_semi").checkpoint(eager=True)


def similar_documents(docs: DataFrame, words_each: int = 4, percent: int = 85) -> DataFrame:
    """Every document with the smallest id that links of similar n-gram sets lead to.

    Two documents link when their sets' intersection is at least ``percent`` hundredths of
    their union. Returns ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``, one
    row for each row of ``docs``, whatever other columns it has. Null and empty texts have no
    n-grams and link with nothing. Repeated rows link with each other. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = _marked(docs, words_each, percent).checkpoint(eager=True)
    nodes = marked.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_id")).checkpoint(eager=True)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    once = marked.where("n_shingles > 0").select("node", "marks").dropDuplicates(["node"])
    # Both uses of ``shown`` read one shuffle.
    shown = once.select("node", F.explode("marks").alias("mark")).repartition(parts, "mark")
    shared = shown.groupBy("mark").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    members = shown.join(shared.select("mark").hint("shuffle_hash"), "mark", "left_semi").checkpoint(eager=True)
    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi").select("first_id").checkpoint(eager=True)
    sets = _sets(docs, wanted, words_each).checkpoint(eager=True)
    stars = _groups(members, sets, percent)
    rooted = nodes.join(stars, "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("smallest_id"))
    labels = rooted.join(smallest, "root").select("node", "smallest_id")
    return marked.select("doc_id", "n_shingles", "node").join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest_id")).otherwise(F.col("doc_id")).alias("component_id")
    )

"""Token ids of a corpus in compact Parquet shards that allow random access.

Documents are ordered by id, tokenized, and written as shards of about two
million ids. A row holds one shard: its documents with their numbers of ids, and
the ids as a Re-Pair grammar (see ``grammar``). Numbers take two bytes each where
the vocabulary leaves room for rules, else four.

Every task holds one shard at a time. Spark's writer commits the files, so a
lost task leaves nothing behind.
"""

from __future__ import annotations

import hashlib
import json
import os
import zlib
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from starweave.llm import grammar

SHARD_IDS = 2_000_000
BYTES_AT_ONCE = 16_000_000
WORDS_REMEMBERED = 600_000
# Below this, letters are Latin and composed.
LATIN_END = "\u0250"
SHARD_SCHEMA = (
    "place long, n_ids long, doc_ids array<long>, doc_sizes array<int>, terminals int, width int, "
    "symbols binary, rules binary, lengths binary"
)


class WordTokenizer:
    """A tokenizer that remembers the ids of words where white space separates and leaves no ids.

    Most words are letters of a Latin script, perhaps with punctuation behind them. When all that
    normalisation and splitting do to the letters is lower-casing, they skip these slow steps and
    go straight to the library's merges.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        whole, *parts, nothing = _encode(self.tokenizer, ["one's two.", "one's", "two", ".", " \n"])
        self.by_word = whole.tolist() == np.concatenate(parts).tolist() and not len(nothing)
        self.letters = _letters_tokenizer(json.loads(definition))
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of whole texts, one text after the other, and each text's number of ids."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            found = _encode(self.tokenizer, texts.to_pylist())
            return np.concatenate([np.zeros(0, "<u4"), *found]), np.array([len(ids) for ids in found], dtype=np.int64)
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        words = stems = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.letters is not None:
            stems = [w.rstrip(punctuation) for w in words]
            stems = [stem if _ends_apart(stem) else w for w, stem in zip(words, stems, strict=True)]
        tails = [w[len(stem) :] for w, stem in zip(words, stems, strict=True)]
        parts = set(stems).union(tails)
        self._learn(parts - self.known.keys())
        known = self.known
        ids = [known[stem] + known[tail] if tail else known[stem] for stem, tail in zip(stems, tails, strict=True)]
        if len(known) > WORDS_REMEMBERED:  # what these texts lack is rare
            self.known = {"": b""} | {part: known[part] for part in parts}
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        begins = np.cumsum(sizes) - sizes
        used = coded.indices.to_numpy(zero_copy_only=False)
        lengths = sizes[used]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        # The place of each id among those of the distinct words: its word's begin, plus its place in the word.
        places = np.repeat(begins[used] - ends[:-1], lengths) + np.arange(ends[-1])
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        return np.frombuffer(b"".join(ids), "<u4")[places], np.diff(ends[bounds])

    def _learn(self, words: set[str]) -> None:
        if self.letters is not None:
            lowered = {w: w.lower() for w in words if w.isalpha()}
            lowered = {w: low for w, low in lowered.items() if low.isascii() or (max(low) < LATIN_END and low.isalpha())}
            plain = sorted(set(lowered.values()))  # neighbours share merges, which then lie in the processor's cache
            ids = dict(zip(plain, _word_ids(self.letters, plain), strict=True))
            self.known.update((w, ids[low]) for w, low in lowered.items())
            words = words - lowered.keys()
        rest = sorted(words)
        self.known.update(zip(rest, _word_ids(self.tokenizer, rest), strict=True))


def _ends_apart(letters: str) -> bool:
    """Whether punctuation behind these characters is always apart from them: not behind letters that normalisation ends in a mark."""
    return letters.isalpha() and (letters.isascii() or (letters[-1] < LATIN_END and letters[-1].lower().isalpha()))


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
    return [np.array(e.ids, dtype="<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _word_ids(tokenizer: Tokenizer, words: list[str]) -> Iterator[bytes]:
    """The ids of each word; the library takes them as one text of separate words, which saves most of the overhead."""
    if not words:
        return iter(())
    (found,) = tokenizer.encode_batch([words], add_special_tokens=False, is_pretokenized=True)
    ids = np.array(found.ids, dtype="<u4").tobytes()
    ends = np.searchsorted(np.array(found.word_ids, dtype=np.int64), np.arange(1, len(words) + 1)) * 4
    return (ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist(), strict=False))


def _letters_tokenizer(definition: dict) -> Tokenizer | None:
    """The tokenizer without the steps that leave lower-case Latin letters as they are; None if others are left."""
    normalizer, splitter = definition.get("normalizer") or {}, definition.get("pre_tokenizer") or {}
    cleaning = [n if n["type"] == "Replace" else n["type"] for n in normalizer.get("normalizers", [])]
    spaces = {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}
    parts = splitter.get("pretokenizers", [])
    if cleaning != ["NFC", spaces, "Lowercase"] or [p["type"] for p in parts] != ["Split", "ByteLevel"]:
        return None
    # An added token of letters and punctuation could reach over the end of the letters.
    stems = [token["content"].rstrip(punctuation) for token in definition.get("added_tokens", [])]
    if any(not stem or stem.isalpha() for stem in stems):
        return None
    if "|[\\p{L}]+|" not in parts[0]["pattern"].get("Regex", "") or parts[1]["add_prefix_space"] or parts[1]["use_regex"]:
        return None
    return Tokenizer.from_str(json.dumps(definition | {"normalizer": None, "pre_tokenizer": parts[1]}))


_TOKENIZERS: dict[bytes, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer of this definition, kept between tasks."""
    key = hashlib.sha256(definition.encode()).digest()
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = WordTokenizer(definition)
    return _TOKENIZERS[key]


def _shard(place: int, doc_ids: list, ids: list[np.ndarray], terminals: int) -> dict:
    small = terminals + 1024 <= 1 << 16
    packed = grammar.compress(np.concatenate(ids), terminals, (1 << 16 if small else 1 << 17 | terminals) - terminals)
    kind = "<u2" if small else "<u4"
    return {
        "place": place,
        "n_ids": sum(map(len, ids)),
        "doc_ids": doc_ids,
        "doc_sizes": [len(i) for i in ids],
        "terminals": terminals,
        "width": 2 if small else 4,
        "symbols": packed.symbols.astype(kind).tobytes(),
        "rules": packed.rules.astype(kind).tobytes(),
        "lengths": packed.lengths.astype("<u4").tobytes(),
    }


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches, taken together up to a number of bytes, so that words which recur are looked up once."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BYTES_AT_ONCE:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def write_token_files(docs: DataFrame, definition: str, end_id: int, path: str) -> None:
    """Tokenize ``docs`` in ascending ``doc_id`` order and write the shards to the new folder ``path``.

    ``definition`` is the tokenizer's JSON. ``end_id`` follows every document; null texts count as empty.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        terminals = max(tokenizer.size, end_id + 1)
        place = TaskContext.get().partitionId() << 32
        end = np.array([end_id], dtype="<u4")
        doc_ids, held, size = [], [], 0
        for part in _portions(batches):
            ids, sizes = tokenizer.encode(part.column(1).combine_chunks())
            ends = np.cumsum(sizes)
            for doc_id, begin, stop in zip(part.column(0).to_pylist(), (ends - sizes).tolist(), ends.tolist(), strict=True):
                doc_ids.append(doc_id)
                held.append(np.concatenate((ids[begin:stop], end)))
                size += stop - begin + 1
                if size >= SHARD_IDS:
                    yield _batch(_shard(place, doc_ids, held, terminals))
                    place, doc_ids, held, size = place + 1, [], [], 0
        if held:
            yield _batch(_shard(place, doc_ids, held, terminals))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


def _batch(row: dict) -> pa.RecordBatch:
    kinds = {"doc_ids": pa.list_(pa.int64()), "doc_sizes": pa.list_(pa.int32()), "terminals": pa.int32(), "width": pa.int32()}
    return pa.RecordBatch.from_arrays([pa.array([v], kinds.get(k)) for k, v in row.items()], list(row))


def unpack(shard) -> np.ndarray:
    """All ids of one shard row."""
    kind = "<u2" if shard.width == 2 else "<u4"
    rules = np.frombuffer(shard.rules, kind).astype(np.int64).reshape(-1, 2)
    lengths = np.frombuffer(shard.lengths, "<u4").astype(np.int64)
    return grammar.Grammar(shard.terminals, np.frombuffer(shard.symbols, kind), rules, lengths).expand()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: (doc_id, start, n_tokens, ids_crc32).

    ``start`` counts the ids of all documents before it, and the checksum covers its
    ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One small row per two million ids: the running total fits one task.
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("place", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("shard_start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.itertuples():
                ids = unpack(shard).astype("<u4")
                ends = np.cumsum(shard.doc_sizes)
                begins = ends - shard.doc_sizes
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                yield pd.DataFrame(
                    {"place": shard.place, "doc_id": shard.doc_ids, "begin": begins, "n_tokens": shard.doc_sizes, "ids_crc32": sums}
                )

    found = shards.mapInPandas(documents, "place long, doc_id long, begin long, n_tokens long, ids_crc32 long")
    return found.join(starts, "place").select(
        "doc_id", (F.col("shard_start") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32"
    )

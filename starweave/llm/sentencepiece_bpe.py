"""Encode and decode texts with a merge-type SentencePiece vocabulary.

Each word keeps an agenda of its adjacent symbol pairs that the vocabulary can
merge. The pair with the best score goes first, the leftmost of equals; merging
it puts new pairs on the agenda, until none is left. Here the agendas of all
words of an Arrow batch advance together as numpy arrays, one merge per word and
step; a very long word has a heap of its own. Characters without a piece become byte pieces.

Words never interact, because no piece holds a space mark after another
character, so every distinct word is encoded once and remembered. Each new word
is also encoded by the sentencepiece library; where the two differ, encoding fails and names the word.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

MARK = "▁"
WORDS_REMEMBERED = 250_000
LONG_WORD = 256
_NEVER = np.iinfo(np.int32).max


class MergeVocabulary:
    """The merges of a vocabulary as sorted arrays, for many words at once."""

    def __init__(self, model: bytes):
        proto = model_format.ModelProto()
        proto.ParseFromString(model)
        kinds = model_format.ModelProto.SentencePiece
        normaliser = proto.normalizer_spec
        if (
            proto.trainer_spec.model_type != model_format.TrainerSpec.BPE
            or normaliser.precompiled_charsmap
            or normaliser.remove_extra_whitespaces
            or not normaliser.add_dummy_prefix
            or not proto.trainer_spec.byte_fallback
        ):
            raise ValueError("the vocabulary must be a merge type with byte pieces and plain normalisation")
        pieces = {p.piece: (i, p.score) for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        if any(MARK in piece.lstrip(MARK) or ("\n" in piece and len(piece) > 1) for piece in pieces):
            raise ValueError("pieces must not reach across words")
        self.size = len(proto.pieces)
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        # Characters that only occur inside longer pieces still take part in merges.
        self.symbols = {piece: i for piece, (i, _) in pieces.items()}
        for char in sorted({c for piece in pieces for c in piece} - self.symbols.keys()):
            self.symbols[char] = self.size + len(self.symbols)
        order = {score: rank for rank, score in enumerate(sorted({s for _, s in pieces.values()}, reverse=True))}
        merges = {}
        for piece, (i, score) in pieces.items():
            for cut in range(1, len(piece)):
                left, right = self.symbols.get(piece[:cut]), self.symbols.get(piece[cut:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = (order[score], i)
        self.merges = merges
        self.pairs = np.array(sorted(merges), dtype=np.int64)
        self.ranks = np.array([merges[k][0] for k in self.pairs.tolist()] + [_NEVER], dtype=np.int32)
        self.merged = np.array([merges[k][1] for k in self.pairs.tolist()] + [0], dtype=np.int64)

    def _agenda(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where each pair stands in the merge arrays; the last place means that it can't merge."""
        keys = left << 32 | right
        at = np.searchsorted(self.pairs, keys)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == keys, at, len(self.pairs))

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word, whose spaces are already marks."""
        together = iter(self._encode_together([w for w in words if len(w) <= LONG_WORD]))
        return [next(together) if len(w) <= LONG_WORD else self._encode_long(w) for w in words]

    def _encode_long(self, word: str) -> np.ndarray:
        """The ids of one word of any length, in time that grows little faster than the word."""
        symbols = [self.symbols.get(c, -1 - i) for i, c in enumerate(word)]
        before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        agenda: list[tuple[int, int, int, int]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < len(word) and symbols[left] >= 0 and symbols[right] >= 0:
                found = self.merges.get(symbols[left] << 32 | symbols[right])
                if found:
                    heapq.heappush(agenda, (found[0], left, symbols[left], symbols[right]))

        for i in range(len(word) - 1):
            propose(i, i + 1)
        while agenda:
            _, left, one, other = heapq.heappop(agenda)
            right = after[left]
            if symbols[left] != one or right >= len(word) or symbols[right] != other:
                continue  # one of the two has merged with another neighbour since
            symbols[left], symbols[right] = self.merges[one << 32 | other][1], None
            after[left] = after[right]
            if after[left] < len(word):
                before[after[left]] = left
            propose(before[left], left)
            propose(left, after[left])
        named = {i: c for c, i in self.symbols.items() if i >= self.size}
        return np.array([x for s in symbols if s is not None for x in self._spelled(s, word, named)])

    def _encode_together(self, words: list[str]) -> list[np.ndarray]:
        chars = "".join(words)
        foreign = -1 - np.arange(len(chars))  # no piece: stays alone and remembers its place
        get = self.symbols.get
        symbol = np.fromiter((get(c, -1) for c in chars), np.int64, len(chars))
        symbol = np.where(symbol < 0, foreign, symbol)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_symbols, done_words = [], []
        # A foreign symbol is negative; as a pair key it matches nothing.
        while len(symbol) > 1:
            at = self._agenda(symbol[:-1], symbol[1:])
            at[word[:-1] != word[1:]] = len(self.pairs)
            rank = self.ranks[at]
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            best = np.minimum.reduceat(np.append(rank, _NEVER), starts)
            lengths = np.diff(np.append(starts, len(word)))
            active = np.repeat(best != _NEVER, lengths)
            done_symbols.append(symbol[~active])
            done_words.append(word[~active])
            if not active.any():
                break
            hit = np.flatnonzero(rank == np.repeat(best, lengths)[:-1])
            hit = hit[rank[hit] != _NEVER]
            hit = hit[np.concatenate(([True], word[hit][1:] != word[hit][:-1]))]  # the leftmost of each word
            symbol[hit] = self.merged[at[hit]]
            active[hit + 1] = False
            symbol, word = symbol[active], word[active]
        else:
            done_symbols.append(symbol)
            done_words.append(word)
        symbol, word = np.concatenate(done_symbols or [symbol]), np.concatenate(done_words or [word])
        order = np.argsort(word, kind="stable")
        symbol, word = symbol[order], word[order]
        ends = np.searchsorted(word, np.arange(1, len(words) + 1))
        out, start = [], 0
        plain = (symbol >= 0) & (symbol < self.size)
        whole = np.concatenate(([0], np.cumsum(~plain)))
        named = {i: c for c, i in self.symbols.items() if i >= self.size}
        for end in ends.tolist():
            ids = symbol[start:end]
            if whole[end] != whole[start]:
                ids = np.array([x for s in ids.tolist() for x in self._spelled(s, chars, named)])
            out.append(ids)
            start = end
        return out

    def _spelled(self, symbol: int, chars: str, named: dict[int, str]) -> list[int]:
        if 0 <= symbol < self.size:
            return [symbol]
        char = named[symbol] if symbol >= 0 else chars[-1 - symbol]
        return [self.bytes[b] for b in char.encode()]


class Codec:
    """Encodes texts word by word, remembers words, and checks each against the library."""

    WORD = re.compile(f"{MARK}+[^{MARK}\n]*|\n|[^{MARK}\n]+")

    def __init__(self, model: bytes):
        self.vocabulary = MergeVocabulary(model)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.known: dict[str, bytes] = {}

    def _library_ids(self, words: list[str]) -> list[list[int]]:
        # The library puts a space mark in front of every text; after a line feed nothing merges with it.
        asked = [w[1:] if w[0] == MARK and len(w) > 1 else "\n" + w for w in words]
        found = self.library.encode(asked, num_threads=1)
        return [ids[2:] if a[0] == "\n" and a[1:] == w else ids for ids, a, w in zip(found, asked, words, strict=True)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of whole texts, without begin or end ids."""
        split = [self.WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        if len(self.known) > WORDS_REMEMBERED:
            self.known.clear()
        new = list({w for words in split for w in words} - self.known.keys())
        if new:
            for word, own, checked in zip(new, self.vocabulary.encode_words(new), self._library_ids(new), strict=True):
                if own.tolist() != checked:
                    raise ValueError(f"the merges and the sentencepiece library encode {word!r} differently")
                self.known[word] = own.astype("<i4").tobytes()
        known = self.known.__getitem__
        return [np.frombuffer(b"".join(map(known, words)), "<i4") for words in split]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.library.decode([i.tolist() for i in ids], num_threads=1)


def _portions(texts: list[str], chars: int = 1 << 18) -> Iterator[list[str]]:
    """Consecutive texts of about ``chars`` characters together, so that arrays stay small."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def _codecs(model: bytes) -> Codec:
    """The worker's codec of this vocabulary, kept between tasks."""
    key = hashlib.sha256(model).digest()
    if key not in _CODECS:
        _CODECS[key] = Codec(model)
    return _CODECS[key]


_CODECS: dict[bytes, Codec] = {}


def round_trip(model: bytes, text: Column) -> Column:
    """(n_tokens, ids_sha256, decoded_sha256) of a text column encoded and decoded again.

    The first digest covers the decimal ids joined by commas. Null texts count as empty.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codecs(model)
        for texts in batches:
            for part in _portions([t or "" for t in texts]):
                ids, rows = codec.encode(part), []
                for one, decoded in zip(ids, codec.decode(ids), strict=True):
                    listed = ",".join(map(str, one.tolist())).encode()
                    rows.append((len(one), hashlib.sha256(listed).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
                yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return convert(text)


def token_ids(model: bytes, text: Column) -> Column:
    """(ids, decoded_sha256) of a text column: its ids, and the digest of the text decoded from them.

    Null texts count as empty.
    """

    @F.pandas_udf("ids array<int>, decoded_sha256 string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codecs(model)
        for texts in batches:
            for part in _portions([t or "" for t in texts]):
                ids = codec.encode(part)
                rows = [(one, hashlib.sha256(t.encode()).hexdigest()) for one, t in zip(ids, codec.decode(ids), strict=True)]
                yield pd.DataFrame(rows, columns=["ids", "decoded_sha256"])
        codec.known.clear()  # the worker lives on, and a pipeline's other stages need the memory

    return encode(text)

"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its byte n-grams, hashed into a fixed
number of buckets; a linear softmax layer on top gives the languages. Both are
trained together by stochastic gradient descent in numpy on a bounded sample of
labelled documents. A temperature fitted on a held-back part of the sample
calibrates the probabilities, and the threshold for rejection is the probability
that all but a small share of the right answers there reach.

Scoring is one pass over the whole texts without a shuffle: the two layers fold
into one table of language scores per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.rows import sample_per_class

UNKNOWN = "und"
BUCKETS = 1 << 13
_AT_ONCE = 1 << 20


def subword_counts(text: str) -> np.ndarray:
    """How often each bucket's n-grams of two to four bytes occur; spaces mark word ends."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), dtype=np.uint8)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(data), _AT_ONCE):
        part = data[start : start + _AT_ONCE + 3].astype(np.uint32)
        gram = part
        for length in (2, 3, 4):
            gram = gram[:-1] * np.uint32(257) + part[length - 1 :]
            here = gram[: min(_AT_ONCE, len(gram))]
            mixed = (here ^ np.uint32(length * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
            counts += np.bincount(mixed >> np.uint32(19), minlength=BUCKETS)
            if len(gram) < 2:
                break
    return counts


def average(counts: np.ndarray) -> np.ndarray:
    return counts / max(1, counts.sum())


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Language scores per bucket and per language, already divided by the temperature."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    reject_below: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; a text without a letter is unknown."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        p = _softmax(average(subword_counts(text)) @ self.table + self.bias)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def fit(vectors: np.ndarray, names: list[str], width: int = 16, epochs: int = 30, rate: float = 0.5) -> LanguageModel:
    """Train on averaged n-gram vectors; every tenth one is held back for calibration."""
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 0.0)
    wanted = np.searchsorted(languages, names)
    rng = np.random.default_rng(0)
    order = rng.permutation(len(wanted))
    held, used = order[: len(order) // 10], order[len(order) // 10 :]
    embed = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    linear = np.zeros((width, len(languages)), dtype=np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    # Averages are tiny numbers; a common scale keeps both layers' gradients alike.
    x_all = vectors.astype(np.float32) * 30
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for start in range(0, len(used), 32):
            rows = rng.permutation(used)[:32] if start == 0 else used[start : start + 32]
            x = x_all[rows]
            hidden = x @ embed
            error = _softmax(hidden @ linear + bias)
            error[np.arange(len(rows)), wanted[rows]] -= 1
            error /= len(rows)
            embed_step = x.T @ (error @ linear.T)
            linear -= step * (hidden.T @ error)
            bias -= step * error.sum(axis=0)
            embed -= step * embed_step
    table, bias = (30 * embed @ linear).astype(float), bias.astype(float)
    if not len(held):
        return LanguageModel(languages, table, bias, 0.0)
    scores, truth = vectors[held] @ table + bias, wanted[held]
    here = np.arange(len(held))
    loss = {t: -np.log(_softmax(scores / t)[here, truth] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
    temperature = min(loss, key=loss.get)
    p = _softmax(scores / temperature)
    right = p[here, truth][p.argmax(axis=1) == truth]
    reject_below = float(np.quantile(right, 0.01)) if len(right) else 0.0
    return LanguageModel(languages, table / temperature, bias / temperature, reject_below)


def train(docs: DataFrame, per_language: int = 500) -> LanguageModel:
    """Fit on about ``per_language`` documents of each value of ``lang``, whole texts.

    Rows without a text or language are left out.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample, _ = sample_per_class(known.select("doc_id", "text", F.col("lang").alias("label")), per_language)

    @F.pandas_udf("binary")
    def counts(texts: pd.Series) -> pd.Series:
        return pd.Series([subword_counts(t).astype("<u4").tobytes() for t in texts])

    # Bounded by the parameter: one vector of fixed length for each sampled document.
    found = sample.select("label", counts("text").alias("counts")).toPandas()
    vectors = np.array([average(np.frombuffer(c, "<u4")) for c in found["counts"]]).reshape(-1, BUCKETS)
    return fit(vectors, found["label"].tolist())


def language(model: LanguageModel, text: Column) -> Column:
    """(lang, score, accepted) of a text column; not accepted means that the model is too unsure."""

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])
            found["accepted"] = (found["lang"] != UNKNOWN) & (found["score"] >= model.reject_below)
            yield found

    return predict(text)

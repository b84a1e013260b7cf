"""Quality scores of documents from a Bradley-Terry model of preference pairs.

All labelled documents are compared in pairs of a good and a bad text. The
model learns one weight per text feature such that the logistic of the feature
difference predicts which text of a pair is the good one. A document's worth is
the weighted sum of its features, and the threshold is the quantile of all labelled
documents' worths that matches the share of bad ones.

Features come from the whole text alone. The model is a few numbers that travel
with the scoring function, so scoring is one pass without a shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.session import ensure_checkpoint_dir

ACCEPT = 0.3

# Classes of UTF-8 bytes whose shares describe a text.
_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _SYMBOL, _OTHER = range(7)


def _byte_classes() -> np.ndarray:
    table = np.full(256, _OTHER, dtype=np.uint8)
    for members, kind in (
        (b"abcdefghijklmnopqrstuvwxyz", _LOWER),
        (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", _UPPER),
        (b"0123456789", _DIGIT),
        (b" \t\n\r\v\f", _SPACE),
        (b".,;:'\"?-()", _STOP),
        (b"!#$%&*+/<=>@[\\]^_`{|}~", _SYMBOL),
    ):
        table[np.frombuffer(members, dtype=np.uint8)] = kind
    return table


_CLASSES = _byte_classes()


def text_features(text: str | None) -> np.ndarray:
    """What the model sees of a text: shares of characters and words, and how much repeats."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    counts = np.bincount(_CLASSES[data], minlength=7).astype(float)
    words = text.split()
    n = max(1, len(words))
    letters = max(1.0, counts[_LOWER] + counts[_UPPER] + counts[_OTHER])
    distinct = len(set(words))
    twice = sum(map(operator.eq, words, words[1:]))
    shares = np.array(
        [
            counts[_SYMBOL] / n,
            counts[_UPPER] / letters,
            counts[_DIGIT] / n,
            counts[_STOP] / n,
            twice / n,
            1.0 - np.log1p(distinct) / np.log1p(n),
        ]
    )
    # Junk differs from prose by orders of magnitude, so small shares get their own scale.
    return np.concatenate(
        [np.minimum(shares, 2.0), np.log1p(50 * shares), [np.log1p(n), len(text) / n / 10 if len(text) < 40 * n else 4.0]]
    )


@dataclass(frozen=True)
class QualityModel:
    """Feature scaling, one weight per feature, and the worth that separates good from bad."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Between 0 and 1; a document at the threshold gets ``ACCEPT``."""
        worth = ((features - self.mean) / self.scale).clip(-8, 8) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(worth + np.log(ACCEPT / (1 - ACCEPT)), -500, 500)))


# Up to this many documents of a label share a task when pairs are formed.
_GROUP = 256
_WIDTH = len(text_features(None))


def _pair_sums(groups: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the logistic loss, summed over all pairs of a good and a bad document of each group."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_WIDTH + _WIDTH**2)
        for batch in batches:
            for good, bad in zip(batch["good"], batch["bad"], strict=True):
                better, worse = np.stack(good), np.stack(bad)
                p = 1 / (1 + np.exp(-np.clip((better @ weights)[:, None] - (worse @ weights), -50, 50)))
                # Sums over pairs of (better - worse), written as products of whole matrices.
                total[:_WIDTH] += (p - 1).sum(axis=1) @ better - (p - 1).sum(axis=0) @ worse
                q = p * (1 - p)
                cross = better.T @ q @ worse
                own = (better.T * q.sum(axis=1)) @ better + (worse.T * q.sum(axis=0)) @ worse
                total[_WIDTH:] += (own - cross - cross.T).ravel()
        yield pd.DataFrame({"at": range(len(total)), "value": total})

    # A few hundred numbers, however many documents there are.
    added = groups.mapInPandas(sums, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(_WIDTH + _WIDTH**2)
    for r in added:
        total[r["at"]] = r["value"]
    return total[:_WIDTH], total[_WIDTH:].reshape(_WIDTH, _WIDTH)


def _quantile(worths: DataFrame, count: int) -> float:
    """A value that ``count`` of the column ``worth`` don't exceed, from counts alone.

    Each pass counts the values in a thousand parts of the range that is left.
    """
    low, high = worths.agg(F.min("worth"), F.max("worth")).first()
    below = 0
    while high - low > 1e-9 * max(1.0, abs(low), abs(high)):
        step = (high - low) / 1000
        part = F.least(F.floor((F.col("worth") - low) / step), F.lit(999)).alias("part")
        inside = worths.where((F.col("worth") >= low) & (F.col("worth") <= high))
        for r in sorted(inside.groupBy(part).agg(F.count(F.lit(1)).alias("n")).collect()):
            if below + r["n"] >= count:
                low, high = low + r["part"] * step, low + (r["part"] + 1) * step
                break
            below += r["n"]
        else:
            break
    return float(low + high) / 2


def fit_bradley_terry(labelled: DataFrame) -> QualityModel:
    """Learn from every row of ``labelled`` (doc_id, label 1 or 0, features x); with one label only, all is accepted.

    Documents are dealt into groups by a hash of their id, and each good document of a group is
    compared with each bad one. The threshold is the quantile of all worths at the share of bad documents.
    """
    array = [F.col("x")[i] for i in range(_WIDTH)]
    moments = [f(c) for c in array for f in (F.avg, F.stddev_pop)]
    n, n_good, *found = labelled.agg(F.count(F.lit(1)), F.sum("label"), *moments).first()
    if not n or n_good in (0, n):
        return QualityModel(np.zeros(_WIDTH), np.ones(_WIDTH), np.zeros(_WIDTH), 0.0)
    mean, scale = np.array(found[::2]), np.array(found[1::2]) + 1e-6
    scaled = F.array(*[F.greatest(F.lit(-8.0), F.least(F.lit(8.0), (c - float(m)) / float(s))) for c, m, s in zip(array, mean, scale, strict=True)])
    rows = labelled.select("doc_id", "label", scaled.alias("x"))
    # The rarer label sets the number of groups, so that every group has documents of both.
    rarer = min(n_good, n - n_good)
    groups = max(1, rarer // 32, n // (32 * _GROUP))
    dealt = F.pmod(F.xxhash64("doc_id", F.lit("pairs")), F.lit(groups)).alias("dealt")
    sides = [F.collect_list(F.when(F.col("label") == label, F.col("x"))).alias(name) for label, name in ((1, "good"), (0, "bad"))]
    paired = rows.groupBy(dealt).agg(*sides).where((F.size("good") > 0) & (F.size("bad") > 0)).checkpoint()
    pairs = paired.agg(F.sum(F.size("good").cast("long") * F.size("bad"))).first()[0] or 1
    weights = np.zeros(_WIDTH)
    for _ in range(30):  # Newton steps on the penalised logistic loss
        gradient, curvature = _pair_sums(paired, weights)
        step = np.linalg.solve(curvature / pairs + 1e-3 * np.eye(_WIDTH), gradient / pairs + 1e-3 * weights)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    worth = sum((F.col("x")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))
    return QualityModel(mean, scale, weights, _quantile(rows.select(worth.alias("worth")), n - n_good))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all labelled documents.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; other values are left out.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
    to_features = F.pandas_udf(lambda texts: pd.Series([text_features(t).tolist() for t in texts]), "array<double>")
    # Texts become a few numbers before anything is shuffled.
    ensure_checkpoint_dir(docs.sparkSession)
    return fit_bradley_terry(docs.select("doc_id", to_features("text").alias("x")).join(known, "doc_id").checkpoint())


def quality_score(model: QualityModel, text: Column) -> Column:
    """The model's score of a text column; null texts count as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(np.array([text_features(t) for t in texts]).reshape(len(texts), -1)))

    return score(text)


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model trained on ``labels`` accepts, with all their columns."""
    return docs.where(quality_score(train(docs, labels), docs["text"]) >= ACCEPT)

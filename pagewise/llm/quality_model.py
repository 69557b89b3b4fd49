"""A learned quality score: linear support vectors over scaled n-gram indicators.

Each text is the set of its byte n-grams, hashed to a fixed number of features.
An indicator weighs as much as the log of how much more often good texts have
it than bad ones, and a linear hinge-loss model is fitted to these by dual
coordinate descent.  A logistic curve, fitted to training texts the model has
not seen, turns margins into scores from 0 to 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_BITS = 18
NGRAM = 3


def features(text: bytes | None) -> np.ndarray:
    """The sorted distinct feature numbers of one UTF-8 text; empty for one shorter than an n-gram."""
    raw = np.frombuffer(text or b"", np.uint8)
    if len(raw) < NGRAM:
        return np.zeros(0, np.uint32)
    seen = np.zeros(1 << FEATURE_BITS, bool)
    for i in range(0, len(raw), 1 << 20):
        part = raw[i : i + (1 << 20) + NGRAM - 1]
        code = np.zeros(max(0, len(part) - NGRAM + 1), np.uint32)
        for k in range(NGRAM):
            code = (code << np.uint32(8)) | part[k : len(part) - NGRAM + 1 + k]
        seen[(code * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)] = True
    return np.flatnonzero(seen).astype(np.uint32)


@dataclass
class QualityModel:
    weights: np.ndarray  # of each indicator, times its log-count ratio
    bias: float
    slope: float
    shift: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum()) / max(1.0, len(found)) ** 0.5 + self.bias

    def score(self, text: bytes | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.shift, -40, 40))))


def _descend(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, cost: float, passes: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the hinge loss; a constant feature holds the bias."""
    weights, bias, dual = np.zeros(len(scale)), 0.0, np.zeros(len(rows))
    values = [scale[r] / max(1.0, len(r)) ** 0.5 for r in rows]
    norms = np.array([v @ v + 1.0 for v in values])
    limits = np.where(signs > 0, cost * (signs < 0).mean(), cost * (signs > 0).mean()) * 2
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - gradient / norms[i], 0.0), limits[i])
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
    return weights * scale, bias


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, passes: int = 12) -> QualityModel:
    """Fit to feature sets and their labels; every fifth row serves the score curve only.

    With labels of one class only, or none, the score is the share of good rows (0.5 for none).
    """
    good = np.asarray(good, bool)
    if good.all() or not good.any():
        share = float(np.clip(good.mean() if len(good) else 0.5, 0.01, 0.99))
        return QualityModel(np.zeros(1 << FEATURE_BITS), 0.0, 1.0, float(np.log(share / (1 - share))))
    held = np.arange(len(rows)) % 5 == 4
    if len({*good[~held]}) < 2 or len({*good[held]}) < 2:
        held[:] = False
    learn = np.flatnonzero(~held)
    counts = np.ones((2, 1 << FEATURE_BITS))
    for i in learn:
        counts[int(good[i]), rows[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, bias = _descend([rows[i] for i in learn], np.where(good[learn], 1.0, -1.0), ratio, cost, passes)
    model = QualityModel(weights, bias, 1.0, 0.0)
    seen = np.flatnonzero(held) if held.any() else learn
    margins, target = np.array([model.margin(rows[i]) for i in seen]), good[seen].astype(float)
    # Smoothed targets keep the curve finite when the classes are apart.
    target = np.where(target > 0, 1 - 1 / (target.sum() + 2), 1 / ((1 - target).sum() + 2))
    x = np.stack([margins, np.ones_like(margins)], 1)
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -40, 40)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-4 * np.eye(2), x.T @ (target - p) - 1e-4 * line)
        line = line + step * min(1.0, 2.0 / max(1e-9, np.abs(step).max()))
    model.slope, model.shift = max(float(line[0]), 1e-3), float(line[1])
    return model


def learn(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str, most: int = 20_000) -> QualityModel:
    """Fit on at most ``most`` rows of ``labels``, drawn by a hash of their id, and their texts.

    ``labels`` has ``id_column`` and ``label_column`` (1 good, 0 bad); null ids and labels do not count.
    The drawn labels have a fixed size bound, so they are sent to the texts.
    """
    drawn = (
        labels.select(labels[id_column].alias("id"), labels[label_column].alias("good"))
        .dropna()
        .orderBy(F.xxhash64("id"), "id", "good")
        .limit(most)
    )

    @F.pandas_udf("binary")
    def of(texts):
        import pandas as pd

        return pd.Series([features(t).tobytes() for t in texts])

    texts = docs.select(docs[id_column].alias("id"), docs[text_column].cast("binary").alias("text"))
    rows = texts.join(F.broadcast(drawn), "id").select("id", "good", of("text").alias("found")).toPandas()
    rows = rows.drop_duplicates(["id", "found"]).sort_values(["id", "found"])
    return fit([np.frombuffer(x, np.uint32) for x in rows["found"]], rows["good"].to_numpy() == 1)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score a text column; null and empty texts get the score of a text without n-grams."""

    @F.pandas_udf("double")
    def of(texts):
        import pandas as pd

        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return of(text.cast("binary"))

"""Bounded training samples, gradient-boosted trees and isotonic calibration in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LONGEST = 20_000  # characters of a text that may serve for training
_HASHES = 1 << 20


def sample_by_class(docs: DataFrame, labels: DataFrame, label: str, per_class: int, key: str = "doc_id",
                    measured: Column | None = None) -> tuple[list, dict]:
    """About ``per_class`` rows ``(text, label)`` of every class, and how many rows each stands for.

    ``labels`` has the key and the label of the rows to choose from. Null labels
    and null texts are left out. With ``measured``, a column of bounded size
    worked out from ``text``, that is returned in place of the text; without
    it, texts of more than 20,000 characters are left out. The choice depends
    on the key alone, so it is the same in every run.
    """
    labels = labels.select(key, label).where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in labels.groupBy(label).count().collect()}
    if not counts:
        return [], {}
    share = F.coalesce(*[F.when(F.col(label) == c, F.lit(min(1.0, per_class / n))) for c, n in counts.items()])
    chosen = labels.where(F.pmod(F.xxhash64(key), F.lit(_HASHES)) < share * _HASHES).withColumnRenamed(label, "chosen_label")
    # At most per_class short rows of each class, so the documents stay where they are.
    usable = F.col("text").isNotNull() if measured is not None else F.length("text") <= _LONGEST
    texts = docs.select(key, "text").where(usable).join(F.broadcast(chosen), key)
    return [tuple(r) for r in texts.select(F.col("text") if measured is None else measured, "chosen_label").collect()], {c: max(1.0, n / per_class) for c, n in counts.items()}


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of equal depth as node arrays: row ``t`` holds tree ``t``, the children of ``i`` are 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for the rows of ``x``, all rows and trees at once."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), dtype=np.int64)
        for _ in range(int(np.log2(self.leaf.shape[1]))):
            right = np.take_along_axis(x, self.feature[trees, node], axis=1) > self.threshold[trees, node]
            node = 2 * node + 1 + right
        return self.start + self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)


def boost(x: np.ndarray, y: np.ndarray, monotonic: dict[int, int], weight: np.ndarray | None = None, trees: int = 60,
          depth: int = 3, rate: float = 0.2, bins: int = 32, least: float = 5.0, ridge: float = 1.0) -> BoostedTrees:
    """Fit trees to labels 0 and 1 by Newton steps on the logistic loss.

    ``monotonic`` maps a feature to 1 if the score may only rise with it, or to
    -1 if it may only fall. ``least`` is the smallest weight of rows on a side of a split.
    """
    n, width = x.shape
    weight = np.ones(n) if weight is None else weight
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T  # a row per feature
    binned = np.stack([np.searchsorted(edges[f], x[:, f]) for f in range(width)], axis=1)
    sign = np.array([monotonic.get(f, 0) for f in range(width)])[None, :, None]
    mean = np.clip(np.average(y, weights=weight), 1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    score, inner = np.full(n, start), 2 ** depth - 1
    features, thresholds, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = weight * (y - p), weight * p * (1 - p)
        node, low, high = np.zeros(n, np.int64), np.array([-np.inf]), np.array([np.inf])
        for level in range(depth):
            nodes = 2 ** level
            cell = ((node[:, None] * width + np.arange(width)) * bins + binned).ravel()
            sums = [np.bincount(cell, np.repeat(v, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(axis=2)
                    for v in (slope, curve, weight)]
            (g, h, w), (ga, ha, wa) = sums, [s[:, :, -1:] for s in sums]
            bound = (low[:, None, None], high[:, None, None])
            left, right = np.clip(g / (h + ridge), *bound), np.clip((ga - g) / (ha - h + ridge), *bound)
            gain = g * left - (h + ridge) * left ** 2 / 2 + (ga - g) * right - (ha - h + ridge) * right ** 2 / 2
            gain = np.where((w >= least) & (wa - w >= least) & (sign * (right - left) >= 0), gain, -np.inf)[:, :, :-1]
            best = gain.reshape(nodes, -1).argmax(axis=1)
            f, b = np.divmod(best, bins - 1)
            each = np.arange(nodes)
            split = np.isfinite(gain[each, f, b])
            features[t, nodes - 1:2 * nodes - 1] = f
            thresholds[t, nodes - 1:2 * nodes - 1] = np.where(split, edges[f, b], np.inf)
            middle, kind = (left[each, f, b] + right[each, f, b]) / 2, np.where(split, sign[0, f, 0], 0)
            low = np.stack([np.where(kind < 0, middle, low), np.where(kind > 0, middle, low)], axis=1).ravel()
            high = np.stack([np.where(kind > 0, middle, high), np.where(kind < 0, middle, high)], axis=1).ravel()
            node = 2 * node + (split[node] & (binned[np.arange(n), f[node]] > b[node]))
        g, h = np.bincount(node, slope, inner + 1), np.bincount(node, curve, inner + 1)
        leaves[t] = rate * np.clip(g / (h + ridge), low, high)
        score += leaves[t][node]
    return BoostedTrees(features, thresholds, leaves, start)


@dataclass(frozen=True)
class Isotonic:
    """A rising step function from scores to probabilities, linear between the steps."""

    scores: np.ndarray
    values: np.ndarray

    def __call__(self, score: np.ndarray) -> np.ndarray:
        return np.interp(score, self.scores, self.values)


def isotonic(score: np.ndarray, y: np.ndarray, weight: np.ndarray) -> Isotonic:
    """The rising function of ``score`` nearest to the labels: neighbouring blocks out of order are pooled."""
    order = np.argsort(score, kind="stable")
    blocks: list[list[float]] = []  # label sum, weight, weighted score sum
    for s, label, w in zip(score[order].tolist(), y[order].tolist(), weight[order].tolist()):
        blocks.append([label * w, w, s * w])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    found = np.array(blocks).reshape(-1, 3)
    return Isotonic(found[:, 2] / found[:, 1], found[:, 0] / found[:, 1])

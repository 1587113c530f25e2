"""Quality classifier: a generalised additive model with pairwise interactions.

A text is described by a few character and word statistics.  Cyclic boosting
visits the features in turn and adds a shallow tree of that one feature at a
time, so each feature ends up with a lookup table over its bins; the pairs
whose joint bins explain most of what is left get a small two-way table each.
A document's score is the logistic of the sum of its table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At most this many labelled documents are used for fitting, picked by a hash of their id.
MAX_TRAINING_ROWS = 20_000

FEATURES = ("log_words", "word_length", "upper", "digits", "non_ascii", "space", "comma_stop", "marks",
            "bars", "brackets", "distinct_words", "repeated_words", "words_per_line", "top_byte")


def text_features(text: str | None) -> np.ndarray:
    """Statistics of one whole text, in the order of :data:`FEATURES`; a null text counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(1, len(data))
    share = lambda chars: count[list(chars)].sum() / size
    words = data.split()
    n = max(1, len(words))
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    letters = count[65:91].sum() + count[97:123].sum() + count[128:].sum()
    return np.array([
        np.log1p(len(words)), letters / n, count[65:91].sum() / max(1, letters), share(range(48, 58)),
        count[128:].sum() / size, share(b" \t\n\r"), share(b",."), share(b"!?#$%&*@~^"), share(b"|"),
        share(b"<>{}[]()=/\\_;:"), len(set(words)) / n, repeated / n, n / (1 + count[10]),
        np.delete(count, [10, 32]).max() / size,
    ])


@dataclass(frozen=True)
class AdditiveModel:
    """Lookup tables over feature bins; ``score`` adds one entry per feature and pair."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_edges: list[np.ndarray]
    pair_tables: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good label for each row of ``x`` (rows by features)."""
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], x[:, j], side="right")]
        if self.pairs:
            coarse = _bins(x, self.pair_edges)
            for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
                total += table[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _quantile_edges(x: np.ndarray, bins: int) -> list[np.ndarray]:
    return [np.unique(np.quantile(col, np.linspace(0, 1, bins + 1)[1:-1])) for col in x.T]


def _bins(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, col, side="right") for e, col in zip(edges, x.T, strict=True)])


def _cut(g: np.ndarray, h: np.ndarray, smooth: float) -> tuple[float, int]:
    """The best single split of binned gradients: its gain and the first bin on the right."""
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if not len(gl):
        return 0.0, 0
    gain = gl ** 2 / (hl + smooth) + (g.sum() - gl) ** 2 / (h.sum() - hl + smooth) - g.sum() ** 2 / (h.sum() + smooth)
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def _shallow_tree(g: np.ndarray, h: np.ndarray, smooth: float) -> np.ndarray:
    """Leaf values per bin of a tree of one feature with up to four leaves."""
    cuts = {0, len(g)}
    for _ in range(2):
        bounds = sorted(cuts)
        for lo, hi in zip(bounds, bounds[1:], strict=False):
            gain, at = _cut(g[lo:hi], h[lo:hi], smooth)
            if gain > 1e-9:
                cuts.add(lo + at)
    out, bounds = np.empty(len(g)), sorted(cuts)
    for lo, hi in zip(bounds, bounds[1:], strict=False):
        out[lo:hi] = g[lo:hi].sum() / (h[lo:hi].sum() + smooth)
    return out


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 120, rate: float = 0.15, bins: int = 48,
                 n_pairs: int = 6, pair_bins: int = 8, smooth: float = 5.0) -> AdditiveModel:
    """Fit the tables to features ``x`` and labels ``y`` (0 or 1).

    Without labels every score is near 1, as nothing speaks against a
    document; with labels of one kind only, the scores are that kind's share.
    """
    if not len(y) or y.min() == y.max():
        share = (y.sum() + 1 - 1e-6) / (len(y) + 1)
        return AdditiveModel([], float(np.log(share / (1 - share))), [], [], [], [])
    base = float(np.log(y.mean() / (1 - y.mean())))
    edges, coarse_edges = _quantile_edges(x, bins), _quantile_edges(x, pair_bins)
    fine, coarse = _bins(x, edges), _bins(x, coarse_edges)
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(y), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(tables):
            g, h = slopes()
            step = rate * _shallow_tree(np.bincount(fine[:, j], g, len(table)),
                                        np.bincount(fine[:, j], h, len(table)), smooth)
            table += step
            total += step[fine[:, j]]

    sizes = [len(e) + 1 for e in coarse_edges]
    cell = lambda a, b: coarse[:, a] * sizes[b] + coarse[:, b]
    g, h = slopes()
    gains = {}
    for a, b in combinations(range(len(edges)), 2):
        n = sizes[a] * sizes[b]
        gains[a, b] = (np.bincount(cell(a, b), g, n) ** 2 / (np.bincount(cell(a, b), h, n) + smooth)).sum()
    pairs = sorted(gains, key=lambda k: (-gains[k], k))[:n_pairs]
    pair_tables = [np.zeros((sizes[a], sizes[b])) for a, b in pairs]
    for _ in range(rounds // 4):
        for (a, b), table in zip(pairs, pair_tables, strict=True):
            g, h = slopes()
            gc, hc = (np.bincount(cell(a, b), v, table.size).reshape(table.shape) for v in (g, h))
            step = np.zeros_like(table)
            _, row = _cut(gc.sum(1), hc.sum(1), smooth)
            for part in (slice(0, row), slice(row, None)):
                if gc[part].size:
                    step[part] = rate * _shallow_tree(gc[part].sum(0), hc[part].sum(0), smooth)
            table += step
            total += step[coarse[:, a], coarse[:, b]]
    return AdditiveModel(edges, base, tables, pairs, coarse_edges, pair_tables)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Learn from at most ``max_rows`` labelled documents, picked by a hash of their id.

    ``labels`` holds ids and 0/1 labels; rows with a null in either are left
    out, and an id labelled both ways counts once each way.  Only the text
    enters the features.
    """
    known = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("good"))
    picked = (known.where(F.col(id_col).isNotNull() & F.col("good").isin(0, 1)).distinct()
              .orderBy(F.xxhash64(id_col), id_col, "good").limit(max_rows))
    features = F.pandas_udf(_feature_rows, "array<double>")
    # The picked ids are bounded by max_rows, so sending them to every task is safe.
    rows = (docs.select(id_col, text_col).join(F.broadcast(picked), id_col)
            .select(features(text_col).alias("x"), "good").toPandas())
    if not len(rows):
        return fit_additive(np.empty((0, len(FEATURES))), np.empty(0))
    order = np.lexsort(np.vstack([np.stack(rows["x"]).T, rows["good"].to_numpy()]))
    return fit_additive(np.stack(rows["x"])[order], rows["good"].to_numpy(float)[order])


def _feature_rows(texts: pd.Series) -> pd.Series:
    return pd.Series([text_features(t) for t in texts], index=texts.index, dtype=object)


def quality_score(model: AdditiveModel, text_col: str | Column = "text") -> Column:
    """Score between 0 and 1 of each whole text; null and empty texts score alike."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([text_features(t) for t in texts]).reshape(len(texts), len(FEATURES))
            yield pd.Series(model.score(x))

    return score(text_col)

"""Text quality scores from naive Bayes support vectors.

A text is the set of byte n-grams (one to three bytes) it contains, as 0/1
indicators in a fixed number of slots, with one more indicator for the share
of word pairs that repeat the same word.  Each indicator is scaled by the log
ratio of its share in good and in bad texts, the vector is brought to unit
length, and a linear model with squared hinge loss is fitted by dual
coordinate descent.  A logistic curve turns its margin into a probability at
the class shares of all labelled rows.

Fitting uses at most ``most_rows`` labelled texts of each class; scores cover
whole texts.  Null and empty texts have no indicators and so get the score of
the fitted intercept.  If only one class is labelled, that class is certain
(score 1 or 0); without labels every score is 0.5.  Equal texts get equal
scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.samples import per_class_sample
from fleetscope.llm.words import slices, text_bytes, word_hashes

SLOT_BITS = 16
#: Bounds of the share of word pairs that repeat a word; each range between them has a slot behind the n-grams'.
REPEATED = np.array([1e-9, 0.02, 0.1, 0.3])
SLOTS = (1 << SLOT_BITS) + len(REPEATED) + 1


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(slots of the n-grams in each text, ascending and without repeats; first of every text plus the total)."""
    raw, offsets = text_bytes(texts)
    run, slots = np.zeros(len(raw), np.uint32), []
    for n in range(1, 4):
        run = run[:max(0, len(raw) - n + 1)] * np.uint32(0x01000193) + raw[n - 1:] + np.uint32(n)
        slots.append((run * np.uint32(0x9E3779B1) >> np.uint32(32 - SLOT_BITS)).astype(np.uint16))
    words, rows = word_hashes(texts)
    again = np.concatenate([[0], np.cumsum(words[1:] == words[:-1]), [0]])[:len(words) + 1]
    pairs = np.maximum(np.diff(rows) - 1, 0)
    repeats = np.where(pairs > 0, again[np.maximum(rows[1:] - 1, 0)] - again[np.minimum(rows[:-1], len(again) - 1)], 0)
    ranges = np.searchsorted(REPEATED, repeats / np.maximum(pairs, 1), "right")
    out, ends = [], [0]
    for a, b, share in zip(offsets[:-1], offsets[1:], ranges):
        seen = np.zeros(SLOTS, bool)
        seen[(1 << SLOT_BITS) + share] = b > a
        for n, values in enumerate(slots):
            seen[values[a:max(a, b - n)]] = True
        out.append(np.flatnonzero(seen))
        ends.append(ends[-1] + len(out[-1]))
    return np.concatenate(out) if out else np.zeros(0, np.int64), np.array(ends)


class QualityModel:
    """Weights by indicator slot, and the curve from margin to probability."""

    def __init__(self, weights: np.ndarray, intercept: float, slope: float, shift: float):
        self.weights, self.intercept, self.slope, self.shift = weights, intercept, slope, shift

    @classmethod
    def constant(cls, probability: float) -> QualityModel:
        odds = {0.0: -np.inf, 1.0: np.inf}.get(probability, 0.0)
        return cls(np.zeros(SLOTS), 0.0, 0.0, odds)

    @classmethod
    def fit(cls, sets: list[np.ndarray], labels: np.ndarray, good_share: float, cost: float = 1.0,
            rounds: int = 30) -> QualityModel:
        """Fit on indicator sets and their 0/1 labels; ``good_share`` is the share of label 1 in all labelled rows."""
        good = labels == 1
        if not len(labels):
            return cls.constant(0.5)
        if good.all() or not good.any():
            return cls.constant(float(good[0]))
        size = SLOTS
        counts = [np.bincount(np.concatenate([s for s, g in zip(sets, good) if g == side]), minlength=size) + 1.0
                  for side in (True, False)]
        ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
        rows = [(s, ratio[s] / max(np.sqrt((ratio[s] ** 2).sum()), 1e-9)) for s in sets]
        sign = np.where(good, 1.0, -1.0)
        price = cost * np.where(good, len(good) / (2 * good.sum()), len(good) / (2 * (~good).sum()))
        curvature = np.array([(v ** 2).sum() + 1 for _, v in rows]) + 0.5 / price
        weights, intercept, alpha = np.zeros(size), 0.0, np.zeros(len(rows))
        rng = np.random.default_rng(0)
        for _ in range(rounds):
            largest = 0.0
            for i in rng.permutation(len(rows)):
                slots, values = rows[i]
                slope = sign[i] * (weights[slots] @ values + intercept) - 1 + alpha[i] * 0.5 / price[i]
                new = max(alpha[i] - slope / curvature[i], 0.0)
                change = (new - alpha[i]) * sign[i]
                if change:
                    weights[slots] += change * values
                    intercept += change
                    alpha[i] = new
                    largest = max(largest, abs(change))
            if largest < 1e-3:
                break
        margins = np.array([weights[s] @ v + intercept for s, v in rows])
        slope, shift = cls._curve(margins, good, good_share)
        return cls(np.stack([weights * ratio, ratio ** 2], 1), intercept, slope, shift)

    @staticmethod
    def _curve(margins: np.ndarray, good: np.ndarray, good_share: float) -> tuple[float, float]:
        """Slope and shift of the logistic curve, rows weighted to the class shares (a few Newton steps)."""
        weight = np.where(good, good_share / good.sum(), (1 - good_share) / (~good).sum())
        x = np.stack([margins, np.ones_like(margins)], 1)
        aim = np.where(good, 0.995, 0.005)
        beta = np.array([2.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            slope = x.T @ (weight * (aim - p)) - 1e-4 * beta
            bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
            beta = beta + np.clip(np.linalg.solve(bend, slope), -2, 2)
        return float(beta[0]), float(beta[1])

    def score(self, texts: pa.Array) -> np.ndarray:
        slots, ends = indicators(texts)
        sums = np.zeros((len(ends) - 1, 2))
        some = np.flatnonzero(np.diff(ends))
        if len(some) and self.weights.ndim == 2:
            sums[some] = np.add.reduceat(self.weights[slots], ends[some])
        margin = sums[:, 0] / np.maximum(np.sqrt(sums[:, 1]), 1e-9) + self.intercept
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-(self.slope * margin + self.shift)))


def fit_quality_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                      label: str = "quality", most_rows: int = 2500) -> QualityModel:
    """The model learned from ``docs`` whose ``key`` has a 0/1 label in ``labels``."""
    usable = labels.where(F.col(label).isin(0, 1)).select(F.col(key), F.col(label).alias("__label"))
    shares = {r["__label"]: r["count"] for r in usable.groupBy("__label").count().collect()}
    chosen = per_class_sample(usable, "__label", F.col(key), most_rows)  # small enough to send everywhere

    def gather(batches):
        for whole in batches:
            for batch in slices(whole, "__text"):
                slots, ends = indicators(batch.column("__text"))
                seen = np.zeros((batch.num_rows, SLOTS), bool)  # a bit for each slot bounds what a text sends
                seen[np.repeat(np.arange(batch.num_rows), np.diff(ends)), slots] = True
                yield pa.RecordBatch.from_arrays(
                    [batch.column("__label").cast(pa.int32()),
                     pa.array([bits.tobytes() for bits in np.packbits(seen, axis=1)], pa.binary())], ["label", "slots"])

    rows = (docs.select(key, F.col(text).alias("__text")).join(F.broadcast(chosen), key)
            .select("__label", "__text").mapInArrow(gather, "label int, slots binary").collect())
    sets = [(r.label, np.flatnonzero(np.unpackbits(np.frombuffer(r.slots, np.uint8), count=SLOTS))) for r in rows]
    sets.sort(key=lambda r: (r[0], r[1].astype(np.int32).tobytes()))
    return QualityModel.fit([s for _, s in sets], np.array([label for label, _ in sets]), shares.get(1, 0) / max(1, sum(shares.values())))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is good; a column named ``score`` is replaced."""
    kept = [f for f in docs.schema.fields if f.name != score]
    rows = docs.select(*[docs[f.name] for f in kept], docs[text].alias("__text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def convert(batches):
        for whole in batches:
            for batch in slices(whole, "__text"):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i) for i in range(len(kept))] + [pa.array(shared.value.score(batch.column("__text")))],
                    [f.name for f in kept] + [score])

    return rows.mapInArrow(convert, T.StructType(kept + [T.StructField(score, T.DoubleType())]))

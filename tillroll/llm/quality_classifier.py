"""Document quality learnt from trusted good documents and unlabelled text.

Bad documents need no labels: the risk of a classifier on the bad class follows
from unlabelled text, the good documents in it subtracted in the share that the
class prior gives. An estimate below zero is raised to zero (the non-negative
risk), which keeps the model from fitting the sample.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import labelled, statistics
from tillroll.llm import textbytes as tb

GOOD = 0.7


class Model(NamedTuple):
    """A logistic model over the scaled form of a document."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.centre) / self.scale, -8, 8)
        return np.column_stack([scaled, scaled**2 / 8, np.ones(len(rows))])

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(rows) @ self.weights, -30, 30)))


def _descend(start: np.ndarray, gradient, steps: int, rate: float = 0.05) -> np.ndarray:
    """Adam with full gradients."""
    weights, mean, square = start.copy(), 0.0, 0.0
    for step in range(1, steps + 1):
        slope = gradient(weights)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def _levels(good: np.ndarray) -> np.ndarray:
    """Scores that ever fewer good documents reach."""
    return np.quantile(good, np.linspace(0, 0.95, 96))


def estimate_prior(good: np.ndarray, above: np.ndarray, total: int) -> float:
    """The share of good documents among ``total`` unlabelled ones.

    ``above`` counts those that reach each of the good scores' levels. Above any score,
    unlabelled text holds at least the prior's share of what the good documents hold. The
    least ratio over all scores bounds the prior; a margin for chance keeps scores that few
    documents reach from setting it.
    """
    held = 1 - np.searchsorted(np.sort(good), _levels(good)) / len(good)
    margin = np.sqrt(1 / len(good)) + np.sqrt(1 / max(total, 1))
    return float(np.clip(np.min((above / max(total, 1) + margin) / held) - margin, 0.05, 0.99))


def _chance(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))


def tell_apart(good: np.ndarray, unlabelled: np.ndarray, steps: int = 300) -> Model:
    """A model that tells the good documents from unlabelled ones, good or not."""
    both = np.concatenate([good, unlabelled])
    model = Model(both.mean(0), both.std(0) + 1e-3, np.zeros(2 * both.shape[1] + 1))
    x, u = model.inputs(good), model.inputs(unlabelled)

    def gradient(w):
        return 1e-3 * w - x.T @ (1 - _chance(x, w)) / len(x) + u.T @ _chance(u, w) / len(u)

    return model._replace(weights=_descend(model.weights, gradient, steps))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600) -> Model:
    """Minimises the non-negative risk, given the share of good documents."""
    both = np.concatenate([good, unlabelled])
    model = Model(both.mean(0), both.std(0) + 1e-3, np.zeros(2 * both.shape[1] + 1))
    x, u = model.inputs(good), model.inputs(unlabelled)

    def gradient(w):
        p, q = _chance(x, w), _chance(u, w)
        taken_good = -prior * (x.T @ (1 - p)) / len(x)
        taken_bad = u.T @ q / len(u) - prior * (x.T @ p) / len(x)
        bad_risk = np.mean(np.logaddexp(0, u @ w)) - prior * np.mean(np.logaddexp(0, x @ w))
        return 1e-3 * w + (taken_good + taken_bad if bad_risk >= 0 else -taken_bad)

    return model._replace(weights=_descend(model.weights, gradient, steps))


def _reached(texts: tb.Texts, model: Model, levels: np.ndarray) -> pa.RecordBatch:
    scores = model.predict(statistics.shares(statistics.count(texts)))
    counts = np.bincount(np.searchsorted(levels, scores, "right"), minlength=len(levels) + 1)
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["level", "n"])


def count_above(documents: DataFrame, model: Model, levels: np.ndarray) -> tuple[np.ndarray, int]:
    """How many documents score each level or more, and how many there are."""
    counts = tb.map_texts(documents.select("text"), partial(_reached, model=model, levels=levels), "level bigint, n bigint")
    held = np.zeros(len(levels) + 1, np.int64)
    for level, n in counts.groupBy("level").agg(F.sum("n")).collect():
        held[level] = n
    return held[::-1].cumsum()[::-1][1:], int(held.sum())


def train(documents: DataFrame, labels: DataFrame, limit: int = 20_000) -> Model | None:
    """Fits on at most ``limit`` good documents and as many of any kind; None without good ones.

    ``labels`` has doc_id and label; only rows with label 1 are used. The share of good
    documents is estimated from the scores of all documents.
    """
    good, _ = labelled.sample(documents, labels.where("label = 1"), limit)
    if not len(good):
        return None
    unlabelled, _ = labelled.sample(documents, None, limit)
    probe = tell_apart(good, unlabelled)
    scores = probe.predict(good)
    return fit(good, unlabelled, estimate_prior(scores, *count_above(documents, probe, _levels(scores))))


def _score(texts: tb.Texts, model: Model | None, keep: tuple[str, ...], name: str) -> pa.RecordBatch:
    rows = statistics.shares(statistics.count(texts))
    scores = np.ones(len(texts)) if model is None else model.predict(rows)
    return pa.RecordBatch.from_arrays(
        [*(texts.column(name) for name in keep), pa.array(scores)], [*keep, name]
    )


def score(documents: DataFrame, model: Model | None, keep: tuple[str, ...], name: str = "score") -> DataFrame:
    """The columns ``keep`` and, as ``name``, a score from 0 (bad) to 1 (good) for every row.

    A null text is scored as an empty one. Without a model every score is 1.
    """
    kept = documents.select(*dict.fromkeys((*keep, "text")))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in kept.select(*keep).dtypes)
    return tb.map_texts(kept, partial(_score, model=model, keep=keep, name=name), f"{schema}, `{name}` double")


def train_held_out(documents: DataFrame, labels: DataFrame) -> Model | None:
    """Trains on three quarters of the documents, so that the last can measure the model."""
    return train(documents.where(~held_out()), labels.where(~held_out()))


def held_out() -> Column:
    return F.coalesce(labelled.fold("doc_id", 4) == 2, F.lit(False))

"""Document quality from pairwise preferences: a Bradley-Terry model over text features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from salesmart.llm.text import by_bytes, text_bytes, words_of

#: Every printable ASCII sign that is no letter or digit counts on its own; the rest in classes.
_SIGNS = [c for c in range(33, 127) if not chr(c).isalnum()]
_CLASS = np.zeros(256, np.int64)
for _i, _c in enumerate(_SIGNS):
    _CLASS[_c] = _i + 6
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123], _CLASS[128:] = 1, 2, 3, 4
_CLASS[[9, 10, 11, 12, 13, 32]] = 5
_CLASSES = len(_SIGNS) + 6


def text_features(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of numbers per text: how its bytes divide into classes, how long its words
    are, how often words repeat, and how many words begin or end with signs."""
    data, offsets = text_bytes(texts)
    words = words_of(texts)
    rows, counts = len(offsets) - 1, words.counts
    owner = np.repeat(np.arange(rows), np.diff(offsets))
    share = np.bincount(owner * _CLASSES + _CLASS[data], minlength=rows * _CLASSES).reshape(rows, _CLASSES)
    share = share / np.maximum(np.diff(offsets), 1)[:, None]
    doc = np.repeat(np.arange(rows), counts)
    many = np.maximum(counts, 1)
    per_word = lambda x: np.bincount(doc, x, minlength=rows) / many
    order = np.lexsort((words.prints, doc))
    first = np.ones(len(order), bool)
    first[1:] = (words.prints[order][1:] != words.prints[order][:-1]) | (doc[order][1:] != doc[order][:-1])
    again = np.zeros(len(doc), bool)
    again[1:] = (words.prints[1:] == words.prints[:-1]) & (doc[1:] == doc[:-1])
    length = words.ends - words.starts
    letter = lambda at: np.isin(_CLASS[words.data[at]], (1, 2, 3, 4))
    shape = np.column_stack([
        np.log1p(counts), np.log1p(per_word(length)), per_word(length > 30),
        np.bincount(doc[order][first], minlength=rows) / many, np.sqrt(np.bincount(doc[order][first], minlength=rows)) / many,
        per_word(again), per_word(~letter(words.starts)), per_word(~letter(words.ends - 1)), counts == 0])
    return np.column_stack([np.log1p(200 * share), share[:, :6], shape])


@dataclass
class QualityModel:
    """``score`` is 0 to 1. The cut of the preference scores that rejects as large a share of the
    training rows as were labelled bad is put at ``threshold``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float
    cut: float
    threshold: float

    def score(self, features: np.ndarray) -> np.ndarray:
        raw = np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights
        odds = np.log(self.threshold / (1 - self.threshold))
        return 1 / (1 + np.exp(-np.clip(self.slope * (raw - self.cut) + odds, -500, 500)))


def fit_preferences(features: np.ndarray, good: np.ndarray, threshold: float = 0.3, pairs: int = 200_000,
                    ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Learn weights under which good rows beat bad ones, by logistic loss on the difference of
    the features of ``pairs`` random (good, bad) pairs, with Newton steps.

    With one class only there is nothing to prefer: every score is then that class, 0 or 1."""
    if not good.any() or good.all():
        width = features.shape[1] if features.ndim == 2 else 0
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 1.0,
                            -500.0 if good.all() else 500.0, threshold)
    mean, scale = features.mean(0), features.std(0)
    scale = np.where(scale > 1e-9, scale, np.inf)
    x = np.clip((features - mean) / scale, -8, 8)
    rng = np.random.default_rng(seed)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    diff = x[rng.choice(better, pairs)] - x[rng.choice(worse, pairs)]
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(np.clip(diff @ w, -50, 50)))  # how far each pair is from being told apart
        slope = diff.T @ p / pairs - ridge * w
        curve = (diff * (p * (1 - p))[:, None]).T @ diff / pairs + ridge * np.eye(len(w))
        w += np.linalg.solve(curve, slope)
    raw = x @ w
    # The quantile cut, between the two neighbouring scores.
    ordered, bad = np.sort(raw), int((~good).sum())
    cut = float((ordered[bad - 1] + ordered[min(bad, len(ordered) - 1)]) / 2)
    return QualityModel(mean, scale, w, 1.0, cut, threshold)


def train_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_rows: int = 20_000) -> QualityModel:
    """Fit on ``labels(doc_id, quality)``: a fixed pseudo-random choice of at most ``max_rows``
    labelled documents, whose features the driver then holds. Null labels are left out."""
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in by_bytes(batch)):
            features = text_features(part["text"])
            yield pa.RecordBatch.from_arrays(
                [part["quality"].cast(pa.int32()), pa.array(list(features), pa.list_(pa.float64()))], ["quality", "features"])

    found = rows.mapInArrow(measure, "quality int, features array<double>").toArrow()
    features = found["features"].combine_chunks()
    width = text_features(pa.array([""])).shape[1]
    table = features.flatten().to_numpy().reshape(-1, width) if len(features) else np.zeros((0, width))
    good = found["quality"].to_numpy() == 1
    order = np.lexsort(np.column_stack([table, good]).T)  # the same model whatever order the rows came in
    return fit_preferences(table[order], good[order], threshold)


def score_quality(docs: DataFrame, model: QualityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs(text, ...)`` and ``quality_score``, from the whole text alone.

    Null texts score as empty ones, repeated rows each get their score, and an empty table gives
    an empty result. The model is a few hundred numbers, so no text is shuffled."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in by_bytes(batch)):
            yield pa.RecordBatch.from_arrays(
                [*(part[f"keep_{i}"] for i in range(len(keep))), pa.array(model.score(text_features(part["text"])), pa.float64())],
                [*keep, "quality_score"])

    kept = docs.select(*keep)
    return docs.select("text", *(F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep))).mapInArrow(
        score, StructType([*kept.schema.fields, StructField("quality_score", DoubleType())]))

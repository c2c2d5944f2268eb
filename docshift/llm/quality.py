"""Text quality by a small convolutional network over bytes, written in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from docshift.llm.recurrent import Adam
from docshift.llm.texts import labelled_sample, logistic, map_texts

_WIDTH, _FILTERS, _CHUNK = 5, 16, 512


@dataclass
class QualityModel:
    """Filters as a table of (offset, byte, filter), and the weights of the pooled responses."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    intercept: float

    def pooled(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each chunk's strongest responses and their places; chunks overlap so that no position is left out."""
        data = np.frombuffer(text.ljust(_WIDTH, b"\0"), dtype=np.uint8)
        peaks, places = [], []
        for start in range(0, len(data) - _WIDTH + 1, _CHUNK):
            chunk = data[start : start + _CHUNK + _WIDTH - 1]
            n = len(chunk) - _WIDTH + 1
            response = self.filters[0][chunk[:n]]
            for offset in range(1, _WIDTH):
                response += self.filters[offset][chunk[offset : offset + n]]
            top = response.argmax(axis=0)
            peaks.append(response[top, np.arange(_FILTERS)])
            places.append(top + start)
        peaks = np.maximum(np.array(peaks) + self.bias, 0)
        return data, peaks, np.array(places), np.r_[peaks.max(axis=0), peaks.mean(axis=0)]

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Between 0 and 1 per text, higher for good ones."""
        return logistic(np.array([self.pooled(t)[3] @ self.weights + self.intercept for t in texts], dtype=np.float64))


def fit_quality(texts: list[bytes], labels: np.ndarray, epochs: int = 6, rate: float = 0.01, seed: int = 0) -> QualityModel:
    """Learn filters and weights by gradient descent (Adam) on whole texts, both classes weighing the same."""
    random = np.random.default_rng(seed)
    model = QualityModel(
        random.normal(0, 0.2, (_WIDTH, 256, _FILTERS)).astype(np.float32), np.zeros(_FILTERS, np.float32),
        random.normal(0, 0.1, 2 * _FILTERS).astype(np.float32), 0.0,
    )
    if not len(texts):
        return model
    share = np.bincount(labels, minlength=2) / len(labels)
    values = [model.filters, model.bias, model.weights, np.zeros(1, np.float32)]
    adam = Adam(values, rate)
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for start in range(0, len(order), 16):
            slopes = [np.zeros_like(v) for v in values]
            for i in order[start : start + 16]:
                data, peaks, places, features = model.pooled(texts[i])
                error = (logistic(features @ model.weights + model.intercept) - labels[i]) * 0.5 / share[labels[i]] / 16
                slopes[2] += error * features
                slopes[3] += error
                back = np.full(peaks.shape, error / len(peaks)) * model.weights[_FILTERS:]
                back[peaks.argmax(axis=0), np.arange(_FILTERS)] += error * model.weights[:_FILTERS]
                back = back * (peaks > 0)
                slopes[1] += back.sum(axis=0)
                for offset in range(_WIDTH):
                    np.add.at(slopes[0][offset], (data[places + offset], np.arange(_FILTERS)), back)
            adam.update(slopes)
            model.intercept = float(values[3][0])
    return model


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1000, folds: int = 5) -> QualityModel:
    """Learn from `labels.quality` (doc_id, quality 0 or 1), on at most `per_class` documents of each class.

    Documents in the held-out fold, without a label or without a row in `docs` teach nothing.
    """
    return fit_quality(*labelled_sample(docs, labels, "quality", per_class, folds))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per row of `docs` (doc_id, text): `score`, 0 to 1, higher when the text is more likely good.

    Whole texts are read, whatever their length. Null texts count as empty ones; repeated rows are all returned
    with equal scores; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda texts: {"score": shared.value.score(texts)}, "score double")

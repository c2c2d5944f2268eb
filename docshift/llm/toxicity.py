"""Toxicity by compression distance: which of two zstandard dictionaries shortens a text's windows more?

A window is one word with the spaces around it, or a run of several words, as ordinary words in sequence can be an
insult or a threat. Zstandard can't tell such short strings apart as they are: it
matches four bytes at least and counts whole bytes. So every byte is first widened to a fixed four-byte code,
which makes one letter a match and a whole word in a dictionary worth several bytes.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.texts import fit_logistic, labelled_sample, letter_words, logistic, map_texts

_CODES = [bytes(code) for code in np.random.default_rng(5).integers(0, 256, (256, 4), dtype=np.uint8)]
_LONGEST = 64  # longer words are cut into windows of so many bytes
_RUN = 4  # words in a window of several


def _widen(text: bytes) -> bytes:
    return b"".join([_CODES[b] for b in text])


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_dict_id=0, write_checksum=0,
        window_log=18, chain_log=14, hash_log=14, search_log=5, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_BTOPT,
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)


def _windows(text: bytes) -> list[bytes]:
    words = letter_words(text)
    if any(len(w) > _LONGEST for w in words):
        words = [w[i : i + _LONGEST] for w in words for i in range(0, len(w), _LONGEST)]
    return words


def _pairs(words: list[bytes]) -> list[bytes]:
    return [a + b" " + b for a, b in zip(words, words[1:])]


@dataclass
class ToxicityModel:
    """Two dictionaries, the tail thresholds of ordinary windows, and the weights that join them per document.

    `pairs` are the neighbouring words in the toxic dictionary's passages. A run without any of them is shortened by
    its single words alone, which have windows of their own, so only runs with such a pair are compressed.
    """

    ordinary: bytes
    toxic: bytes
    pairs: frozenset[bytes] = frozenset()
    surprise: np.ndarray | None = None
    weights: np.ndarray | None = None
    memory: int = 400_000

    def __post_init__(self) -> None:
        self._reset()

    def _reset(self) -> None:
        self._coders, self._seen = None, {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._reset()

    def lengths(self, window: bytes) -> tuple[int, int]:
        """Compressed bytes of a window with the ordinary dictionary, and how many the toxic one saves."""
        found = self._seen.get(window)
        if found is None:
            if self._coders is None:
                self._coders = _compressor(self.ordinary), _compressor(self.toxic)
            if len(self._seen) >= self.memory:
                self._seen.clear()
            wide = _widen(b" " + window + b" ")
            plain, toxic = (len(c.compress(wide)) for c in self._coders)
            found = self._seen[window] = min(plain, 99), min(max(plain - toxic, 0), 49)
        return found

    def runs(self, words: list[bytes]) -> list[bytes]:
        """Overlapping windows of several words that hold a pair of the toxic passages."""
        found = [i for i, pair in enumerate(_pairs(words)) if pair in self.pairs]
        starts = {start for i in found for start in range(max(i + 2 - _RUN, 0), i + 1)}
        return [b" ".join(words[start : start + _RUN]) for start in sorted(starts)]

    def features(self, text: bytes) -> list[float]:
        """How rare the three most suspicious words and runs would be in ordinary text, and the number of words."""
        words, top = _windows(text), []
        for surprise, windows in zip(self.surprise, (words, self.runs(words))):
            most = sorted((surprise[self.lengths(w)] for w in windows), reverse=True)[:3]
            top += most + [0.0] * (3 - len(most))
        return [*top, math.log1p(len(words))]

    def score(self, texts: list[bytes]) -> np.ndarray:
        features = np.array([self.features(t) for t in texts]).reshape(-1, 7)
        return logistic(features @ self.weights[:-1] + self.weights[-1])


def _marked(texts: list[list[bytes]], labels: np.ndarray, least_odds: float) -> tuple[list[bytes], list[bytes]]:
    """What toxic texts use at least exp(`least_odds`) times as often, and what ordinary ones use; most frequent first."""
    counts = [Counter(w for t, label in zip(texts, labels) if label == y for w in sorted(set(t))) for y in (0, 1)]
    sizes = [int((labels == y).sum()) for y in (0, 1)]

    def odds(w: bytes) -> float:
        return math.log((counts[1][w] + 0.5) / (sizes[1] + 1)) - math.log((counts[0][w] + 0.5) / (sizes[0] + 1))

    marked = [w for w, n in counts[1].items() if n >= 3 and odds(w) > least_odds]
    return sorted(marked, key=lambda w: (-counts[1][w], w)), [w for w, _ in counts[0].most_common(14_000)]


def _dictionaries(texts: list[list[bytes]], labels: np.ndarray, base_words: int, least_odds: float) -> ToxicityModel:
    """A model of texts, given as words, without thresholds and weights.

    A toxic document is ordinary prose for the most part. Both dictionaries therefore hold the most frequent
    ordinary words; the toxic one adds the words and passages that mark toxic documents, the ordinary one as many
    further ordinary words and passages.
    """
    marked, usual = _marked(texts, labels, least_odds)
    marked_pairs, usual_pairs = _marked([_pairs(t) for t in texts], labels, least_odds)
    pairs, passages = frozenset(marked_pairs[:6000]), Counter()
    for words, label in zip(texts, labels):
        passage = []
        for i, pair in enumerate(_pairs(words) + [b""] if label == 1 else []):
            if pair in pairs:
                passage = [*(passage or [words[i]]), words[i + 1]]
            elif passage:
                passages[b" ".join(passage)] += 1
                passage = []
    runs = b" ".join(p for p, _ in passages.most_common(6000)[::-1])
    base, toxic = b" ".join(usual[:base_words][::-1]), b" ".join(marked[:6000][::-1])
    further, usual_runs = b" ".join(usual[base_words:])[: len(toxic)], b" ".join(usual_pairs)[: len(runs)]
    return ToxicityModel(*(_widen(b" " + b" ".join(parts) + b" ") for parts in ((usual_runs, base, further), (runs, base, toxic))), pairs)


def _calibrate(model: ToxicityModel, ordinary: list[list[bytes]]) -> None:
    """Learn from unseen ordinary texts how rare it is that a window of a length is saved at least so much."""
    seen, model.surprise = np.zeros((2, 100, 50)), np.zeros((2, 100, 50))
    for words in ordinary:
        for kind, windows in enumerate((words, model.runs(words))):
            for w in windows:
                seen[(kind, *model.lengths(w))] += 1
        seen[1, 0, 0] += max(len(words) - 1, 0)  # runs without a pair of the toxic passages save nothing
    for own, surprise in zip(seen, model.surprise):
        tail = np.cumsum(own[:, ::-1], axis=1)[:, ::-1]
        usual = (tail.sum(axis=0) + 0.5) / (own.sum() + 1)  # stands in for lengths with few ordinary windows
        surprise[:] = -np.log((tail + usual) / (own.sum(axis=1, keepdims=True) + 1))
        surprise[:, 0] = 0.0


def fit_toxicity(texts: list[bytes], labels: np.ndarray, base_words: int = 1500, least_odds: float = 2.5) -> ToxicityModel:
    """Train both dictionaries, and weigh features of texts that the dictionaries had not seen.

    Half of the ordinary texts fill dictionaries, the other half sets thresholds. Toxic texts are few: all of them
    fill the final dictionary, but for the weights each half is judged by a dictionary made from the other half.
    """
    words, order = [_windows(t) for t in texts], np.arange(len(texts))
    toxic, ordinary = order[labels == 1], order[labels == 0]
    unseen = [words[i] for i in ordinary[1::2]]

    def trained(own: np.ndarray) -> ToxicityModel:
        chosen = np.sort(np.r_[own, ordinary[::2]])
        model = _dictionaries([words[i] for i in chosen], labels[chosen], base_words, least_odds)
        _calibrate(model, unseen)
        return model

    features, truth = [], []
    for first in (0, 1):
        model = trained(toxic[first::2])
        for i in (*toxic[1 - first :: 2], *ordinary[1 + 2 * first :: 4]):
            features.append(model.features(texts[i]))
            truth.append(labels[i])
    model = trained(toxic)
    model.weights = fit_logistic(np.array(features).reshape(-1, 7), np.array(truth))
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 3000, folds: int = 5) -> ToxicityModel:
    """Learn from `labels.toxic` (doc_id, toxic 0 or 1), on at most `per_class` documents of each class.

    Documents in the held-out fold, without a label or without a row in `docs` teach nothing. With no labelled
    document at all, every text scores one half.
    """
    return fit_toxicity(*labelled_sample(docs, labels, "toxic", per_class, folds))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row of `docs` (doc_id, text): `score`, 0 to 1, higher when the text is more likely toxic.

    Whole texts are read, whatever their length. Null texts count as empty ones; repeated rows are all returned
    with equal scores; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda texts: {"score": shared.value.score(texts)}, "score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of `docs`, all columns kept, whose text scores below `threshold`."""
    shared, columns = docs.sparkSession.sparkContext.broadcast(model), docs.columns

    def keep(batches):
        for batch in batches:
            texts = [(t or "").encode("utf-8", "replace") for t in batch["text"]]
            yield batch[shared.value.score(texts) < threshold] if texts else batch

    return docs.mapInPandas(keep, docs.schema).select(*columns)

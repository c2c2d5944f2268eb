"""Language identification by a bidirectional gated recurrent network over bytes, written in numpy.

The network reads a word with the spaces around it from both ends and labels every byte; a document's language is
the one with the largest sum of log probabilities. Words repeat, so each task labels every different word once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docshift.llm.recurrent import Adam, backward, forward
from docshift.llm.texts import is_held_out, letter_words, map_texts

_LONGEST = 24  # bytes of a word read at once; longer words are read in pieces


def _pieces(text: bytes) -> Counter:
    words = Counter(letter_words(text))
    for word in [w for w in words if len(w) > _LONGEST]:
        times = words.pop(word)
        for start in range(0, len(word), _LONGEST):
            words[word[start : start + _LONGEST]] += times
    return words


def _padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    width = max(map(len, words)) + 2
    data = np.frombuffer(b"".join((b" " + w + b" ").ljust(width, b"\0") for w in words), dtype=np.uint8).reshape(-1, width)
    return data, data > 0


@dataclass
class LanguageModel:
    """Per direction the input table and recurrent weights, then the output layer, for `languages`."""

    languages: list[str]
    values: list[np.ndarray]
    memory: int = 300_000
    _seen: dict = field(default_factory=dict, repr=False)

    def label(self, data: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Log probability of each language at every position (steps, rows, languages)."""
        ahead, back = forward(self.values[0], self.values[1], data, mask), forward(self.values[2], self.values[3], data[:, ::-1], mask[:, ::-1])
        states = np.concatenate([ahead[0], back[0][::-1]], axis=2)
        out = states @ self.values[4] + self.values[5]
        out -= out.max(axis=2, keepdims=True)
        return out - np.log(np.exp(out).sum(axis=2, keepdims=True)), (states, ahead[1], back[1])

    def _learn_words(self, words: list[bytes]) -> None:
        words = sorted((w for w in words if w not in self._seen), key=len)
        for start in range(0, len(words), 1024):
            some = words[start : start + 1024]
            data, mask = _padded(some)
            found = (self.label(data, mask)[0] * mask.T[:, :, None]).sum(axis=0)
            self._seen.update(zip(some, found))

    def predict(self, texts: list[bytes]) -> dict[str, list]:
        """The most likely language per text and its probability; `und` and 0 for texts without letters."""
        names, scores = [], []
        for text in texts:
            words = _pieces(text) if any(c.isalpha() for c in text.decode("utf-8", "replace")) else {}
            if not words or not self.languages:
                names.append("und")
                scores.append(0.0)
                continue
            if len(self._seen) > self.memory:
                self._seen.clear()
            self._learn_words(list(words))
            total = np.array([self._seen[w] for w in words]).T.astype(np.float64) @ np.array(list(words.values()), dtype=np.float64)
            names.append(self.languages[int(total.argmax())])
            scores.append(float(1 / np.exp(total - total.max()).sum()))
        return {"lang_pred": names, "score": scores}


def fit_language(texts: list[bytes], langs: list[str], units: int = 12, steps: int = 500, rate: float = 0.01, seed: int = 0) -> LanguageModel:
    """Learn from whole texts by backpropagation through time (Adam), every language in equal parts."""
    random, languages = np.random.default_rng(seed), sorted(set(langs))
    shapes = [(256, 3 * units), (units, 3 * units)] * 2 + [(2 * units, len(languages)), (len(languages),)]
    values = [random.normal(0, 0.2, shape).astype(np.float32) for shape in shapes]
    model = LanguageModel(languages, values)
    words = {lang: [w for text, own in zip(texts, langs) if own == lang for w in _pieces(text).elements()] for lang in languages}
    languages = [lang for lang in languages if words[lang]]
    adam = Adam(values, rate)
    for _ in range(steps if languages else 0):
        batch = [(words[lang][i], model.languages.index(lang)) for lang in languages for i in random.integers(0, len(words[lang]), 256 // len(languages) + 1)]
        data, mask = _padded([w for w, _ in batch])
        logs, (states, ahead, back) = model.label(data, mask)
        error = np.exp(logs)
        error[:, np.arange(len(batch)), [y for _, y in batch]] -= 1
        error *= mask.T[:, :, None] / mask.sum()
        slopes = error @ values[4].T
        own_units = len(values[1])
        grads = [*backward(256, values[1], data, mask, ahead, slopes[:, :, :own_units]), *backward(256, values[3], data[:, ::-1], mask[:, ::-1], back, slopes[::-1, :, own_units:])]
        grads += [np.einsum("tnu,tnk->uk", states, error), error.sum(axis=(0, 1))]
        adam.update(grads)
    return model


def train_language(docs: DataFrame, per_language: int = 200, folds: int = 5) -> LanguageModel:
    """Learn from `docs` (doc_id, text, lang) outside the held-out fold, on at most `per_language` texts of each."""
    known = docs.where(~is_held_out(F.col("doc_id"), folds) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("lang", "doc_id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    rows = known.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id").select("lang", "text").toPandas()
    texts, langs = [t.encode("utf-8", "replace") for t in rows["text"]], rows["lang"].tolist()
    order = sorted(range(len(texts)), key=lambda i: (langs[i], texts[i]))
    return fit_language([texts[i] for i in order], [langs[i] for i in order])


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of `docs` (doc_id, text): `lang_pred` and `score`, its probability.

    Whole texts are read. Null texts and those without a letter are `und` with score 0; repeated rows are all
    returned; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda texts: shared.value.predict(texts), "lang_pred string, score double")

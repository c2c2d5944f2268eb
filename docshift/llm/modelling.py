"""Log-likelihood of whole documents under a gated recurrent language model, written in numpy.

The output is factored: first a class of words, then a word in its class. The most frequent words, which make up a
fixed share of all tokens, have classes and weights of their own, so that their number grows with the vocabulary. All
other words form one last class, inside which their smoothed counts over the whole corpus decide; so every word of the
corpus has a probability, and all probabilities sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.llm.recurrent import backward, forward
from docshift.llm.texts import map_texts, settled, spaced_words

_UNITS, _WINDOW = 24, 128
_END = b""
_PIECE = 1 << 13  # weights sent in one row


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


@dataclass
class LanguageModel:
    """Ids of the modelled words, by falling frequency; the first id of each class, and their number; all weights.

    `values` are the input table, its spread over the gates, the recurrent weights, and weights and biases of classes
    and words; `sums` has the squared gradients so far for each of their rows.
    """

    ids: dict[bytes, int]
    bounds: np.ndarray
    values: list[np.ndarray]
    sums: list[np.ndarray]

    def encode(self, words: list[bytes]) -> np.ndarray:
        """Ids of a text's words; others get one id in ASCII and one beyond."""
        found = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        others = np.flatnonzero(found < 0)
        found[others] = [len(self.ids) + (not words[i].isascii()) for i in others]
        return found

    def _step(self, i: int, rows: np.ndarray | slice, slope: np.ndarray, rate: float) -> None:
        """Move some rows of a weight table down their slope, the less the more they have moved (Adagrad)."""
        flat = slope.reshape(len(slope), -1)
        self.sums[i][rows] += np.einsum("ij,ij->i", flat, flat) / flat.shape[1]
        size = rate / np.sqrt(self.sums[i][rows])
        self.values[i][rows] -= slope * (size if slope.ndim == 1 else size[:, None])

    def outputs(self, states: np.ndarray, after: np.ndarray, rate: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each following id; with a `rate` the outputs learn, and the states' slopes follow."""
        to_class, class_bias, to_word, word_bias = self.values[3:]
        kind = np.searchsorted(self.bounds, after, side="right") - 1
        rows = np.arange(len(after))
        logs = _log_softmax(states @ to_class + class_bias)
        found, back = logs[rows, kind].astype(np.float64), np.zeros_like(states)
        if rate:
            error = np.exp(logs)
            error[rows, kind] -= 1
            back = error @ to_class.T
            self._step(3, slice(None), states.T @ error, rate)
            self._step(4, slice(None), error.sum(axis=0), rate)
        order = np.argsort(kind, kind="stable")
        starts = np.searchsorted(kind[order], np.arange(len(self.bounds)))
        for c in np.flatnonzero(np.diff(starts)):
            own, words = order[starts[c] : starts[c + 1]], slice(self.bounds[c], self.bounds[c + 1])
            near, at = states[own], (np.arange(len(own)), after[own] - self.bounds[c])
            inner = _log_softmax(near @ to_word[words].T + word_bias[words])
            found[own] += inner[at]
            if rate:
                error = np.exp(inner)
                error[at] -= 1
                back[own] += error @ to_word[words]
                self._step(5, words, error.T @ near, rate)
                self._step(6, words, error.sum(axis=0), rate)
        return found, back

    def learn(self, texts: list[np.ndarray], lanes: int, rate: float) -> None:
        """Learn to predict every id of `texts` by truncated backpropagation, the texts side by side in `lanes`."""
        stream = np.concatenate(texts)
        length = -(-len(stream) // lanes)
        after, before, mask = (np.zeros(lanes * length, kind) for kind in (np.int64, np.int64, bool))
        after[: len(stream)], mask[: len(stream)] = stream, True
        before[0], before[1:] = self.ids.get(_END, len(self.ids)), after[:-1]
        after, before, mask = (x.reshape(lanes, length) for x in (after, before, mask))
        state = None
        for at in range(0, length, _WINDOW // 2):
            now = slice(at, at + _WINDOW // 2)
            seen, places = np.unique(before[:, now], return_inverse=True)
            places, own, table = places.reshape(lanes, -1), mask[:, now], self.values[0][seen]
            states, trace = forward(table @ self.values[1], self.values[2], places, own, state)
            back = np.zeros_like(states)
            _, back[own.T] = self.outputs(states[own.T], after[:, now].T[own.T], rate)
            given, turned = backward(len(seen), self.values[2], places, own, trace, back)
            self._step(0, seen, given @ self.values[1].T, rate)
            self._step(1, slice(None), table.T @ given, rate)
            self._step(2, slice(None), turned, rate)
            state = states[-1]

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each text's ids, the state carried from window to window to its end."""
        totals, order = np.zeros(len(texts)), np.argsort([len(t) for t in texts], kind="stable")
        for start in range(0, len(order), 256):
            lanes = order[start : start + 256]
            state = np.zeros((len(lanes), _UNITS), np.float32)
            for begin in range(0, len(texts[lanes[-1]]), _WINDOW):
                running = np.array([len(texts[i]) > begin for i in lanes])
                lanes, state = lanes[running], state[running]
                width = min(_WINDOW, len(texts[lanes[-1]]) - begin)
                after, mask = np.zeros((len(lanes), width), np.int64), np.zeros((len(lanes), width), bool)
                before = np.full((len(lanes), width), self.ids.get(_END, len(self.ids)))
                for row, i in enumerate(lanes):
                    part = texts[i][begin : begin + width]
                    after[row, : len(part)], mask[row, : len(part)] = part, True
                    before[row, 1:] = after[row, :-1]
                    if begin:
                        before[row, 0] = texts[i][begin - 1]
                seen, places = np.unique(before, return_inverse=True)
                states, _ = forward(self.values[0][seen] @ self.values[1], self.values[2], places.reshape(before.shape), mask, state)
                state = states[-1]
                logs, _ = self.outputs(states[mask.T], after.T[mask.T])
                totals[lanes] += np.bincount(np.nonzero(mask.T)[1], weights=logs, minlength=len(lanes))
        return totals / np.log(10)


def new_model(words: list[bytes], counts: np.ndarray, others: int, seed: int = 0) -> LanguageModel:
    """A model of `words`, by falling count, that starts from how often they and all `others` occur.

    Classes grow with the square root of the rank, so that frequent words share theirs with few.
    """
    random, size = np.random.default_rng(seed), len(words)
    classes = int(np.ceil(np.sqrt(size) / 2))
    bounds = np.unique((size * (np.arange(classes + 1) / max(classes, 1)) ** 2).astype(np.int64))
    shapes = [(size + 2, _UNITS), (_UNITS, 3 * _UNITS), (_UNITS, 3 * _UNITS), (_UNITS, len(bounds)), (len(bounds),), (size, _UNITS), (size,)]
    values = [random.normal(0, 0.1, s).astype(np.float32) for s in shapes]
    values[1] *= 2
    inside = np.add.reduceat(counts, bounds[:-1]) if size else np.zeros(0)
    values[4] = np.log(np.r_[inside, others] + 0.1).astype(np.float32)
    values[6] = np.log(counts + 0.1).astype(np.float32)
    return LanguageModel({w: i for i, w in enumerate(words)}, bounds, values, [np.full(s[0], 0.1, np.float32) for s in shapes])


def train_model(
    texts: DataFrame, model: LanguageModel, total: int, rounds: int = 3, rate: float = 0.1, portion: int = 2_000_000
) -> LanguageModel:
    """Learn from every row of `texts` (text: binary), `total` tokens, in parallel.

    The rows are dealt out to learners with about `portion` tokens each, so that neither the files nor the number of
    machines change what a learner sees. Each round takes another part of the learners. All start from the same weights; the
    next round starts from their mean, weighted by tokens.
    """
    learners = rounds * max(1, -(-total // (rounds * portion)))
    slot = F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(learners))
    texts = texts.select("text", slot.alias("slot"))
    for i in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def learn(group: pd.DataFrame) -> pd.DataFrame:
            start = shared.value
            own = replace(start, values=[v.copy() for v in start.values], sums=[v.copy() for v in start.sums])
            ids = [own.encode([*spaced_words(text or b""), _END]) for text in group["text"]]
            tokens = sum(map(len, ids))
            own.learn(ids, min(int(np.clip(tokens // 10_000, 8, 256)), tokens), rate)
            flat = np.concatenate([v.ravel() for v in (*own.values, *own.sums)])
            places = range(0, len(flat), _PIECE)
            return pd.DataFrame({"place": places, "tokens": tokens, "piece": [flat[p : p + _PIECE].tobytes() for p in places]})

        def average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = {}
            for batch in batches:
                for place, tokens, piece in zip(batch["place"], batch["tokens"], batch["piece"]):
                    weight, held = sums.get(place, (0, 0.0))
                    sums[place] = weight + tokens, held + tokens * np.frombuffer(piece, np.float32).astype(np.float64)
            if sums:
                yield pd.DataFrame({"place": list(sums), "piece": [(held / n).astype(np.float32).tobytes() for n, held in sums.values()]})

        learned = texts.where(F.col("slot") % rounds == i).groupBy("slot").applyInPandas(learn, "place bigint, tokens bigint, piece binary")
        pieces = learned.repartition("place").mapInPandas(average, "place bigint, piece binary").toPandas().sort_values("place")
        if len(pieces):
            flat, arrays = np.frombuffer(b"".join(map(bytes, pieces["piece"])), np.float32), [*model.values, *model.sums]
            parts = np.split(flat, np.cumsum([a.size for a in arrays])[:-1])
            arrays = [part.reshape(a.shape) for part, a in zip(parts, arrays)]
            model = replace(model, values=arrays[: len(model.values)], sums=arrays[len(model.values) :])
        shared.unpersist()
    return model


def most_frequent(counts: DataFrame, size: int) -> pd.DataFrame:
    """The `size` most frequent words of `counts` (word, n), ties by word. Only those that occur often enough leave
    their tasks, so what reaches the driver does not grow with the number of tasks."""
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    enough = sizes["n"][sizes["words"].cumsum() >= size]
    return counts.where(F.col("n") >= int(enough.max() if len(enough) else 0)).orderBy(F.desc("n"), "word").limit(size).toPandas()


def modelled_words(counts: DataFrame, total: int, share: float) -> int:
    """How many of the most frequent words of `counts` (word, n) make up `share` of all tokens."""
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    n, words = sizes["n"].to_numpy(dtype=np.int64), sizes["words"].to_numpy(dtype=np.int64)
    before = np.cumsum(n * words) - n * words
    return int(np.clip(np.ceil((share * total - before) / n), 0, words).sum())


def score_texts(docs: DataFrame, learn: Column, share: float = 0.8, direct: int = 50_000) -> DataFrame:
    """Per row of `docs` (doc_id, text): token counts and log10 probabilities, learned from the rows with `learn`.

    Tokens are words between white space, A-Z in lower case, and one end per text. `train_tokens` is the number of
    tokens learned from, `n_known` those of a text seen there; `base_score` adds up the smoothed logarithms of their
    counts, `score` is the recurrent model's. Counts and network learn from the whole corpus; the network tells the
    most frequent words apart that make up `share` of all tokens. The counts of those, and of the `direct` most
    frequent words at least, go to all tasks, all others are joined. Null and empty texts are an end alone; repeated
    rows are all returned; other columns are ignored.
    """
    spark = docs.sparkSession
    chosen = docs.where(learn)

    def count(batches):
        for batch in batches:
            words = pd.Series([w for t in batch["text"] for w in (*spaced_words(t or b""), _END)], dtype=object)
            found = words.value_counts()
            yield pd.DataFrame({"word": found.index, "n": found.to_numpy()})

    texts = chosen.select(F.col("text").cast("binary").alias("text"))
    counts = settled(texts.mapInPandas(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    modelled = modelled_words(counts, total, share)
    top = most_frequent(counts, max(direct, modelled))
    known = {bytes(word): i for i, word in enumerate(top["word"])}
    often = top["n"].to_numpy(dtype=np.int64)[:modelled]
    model = train_model(texts, new_model(list(known)[:modelled], often, total - int(often.sum())), total)
    bottom = np.log10(total + 0.1 * (distinct + 1))
    rest = 1 - (often + 0.1).sum() / 10**bottom
    logs = np.append(np.log10(top["n"].to_numpy(dtype=np.float64) + 0.1) - bottom, 0.0)  # the last for all other words
    shared = spark.sparkContext.broadcast((model, known, logs))

    def label(batch: list[bytes]) -> dict:
        model, known, logs = shared.value
        rows = [[*spaced_words(t), _END] for t in batch]
        words, ends = list(chain.from_iterable(rows)), np.cumsum(list(map(len, rows)))
        rank = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
        ids, others, missing = rank.copy(), np.flatnonzero((rank < 0) | (rank >= modelled)), np.flatnonzero(rank < 0)
        ids[others] = [modelled + (not words[i].isascii()) for i in others]
        base, starts = logs[rank], ends - list(map(len, rows))
        apart = np.zeros(len(words))
        apart[others] = base[others] - np.log10(max(rest, 1e-12))
        bounds = np.searchsorted(missing, np.append(starts, len(words)))
        return {
            "n_tokens": ends - starts, "n_known": ends - starts - np.diff(bounds), "base_score": np.add.reduceat(base, starts),
            "score": model.score(np.split(ids, ends[:-1])) + np.add.reduceat(apart, starts),
            "rare": [[words[i] for i in missing[a:b]] for a, b in zip(bounds, bounds[1:])],
        }

    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    schema = "n_tokens bigint, n_known bigint, base_score double, score double, rare array<binary>"
    scored = settled(map_texts(numbered, label, schema, ("doc_id", "row")))
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    found = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more"),
        F.sum(F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + 0.1) - F.lit(float(bottom)))).alias("part"),
    )
    part = F.coalesce("part", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + part).alias("base_score"), (F.col("score") + part).alias("score"),
    )

"""Aligning the tokens of two tokenizers on the same text, and weighing their links by how common they are.

Both tokenizers cut the same bytes, so two ascending lists of ends describe them. The shorter list drives a galloping
search into the longer one. Ends found in both cut the tokens into groups; the differences between the places found say
which tokens of one list overlap each token of the other.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docshift.llm.encoding import encoder
from docshift.llm.texts import map_texts
from docshift.session import scratch_path


def gallop(values: np.ndarray, into: np.ndarray) -> np.ndarray:
    """For each of the ascending `values`, the first place in the ascending `into` that is not smaller.

    All searches run side by side. Each starts where its value would lie if both lists were spread evenly, doubles its
    steps until the value is passed, and halves the last step."""
    guess = np.arange(len(values)) * len(into) // max(len(values), 1)
    padded = np.concatenate([[np.iinfo(np.int64).min], into, [np.iinfo(np.int64).max]])  # place i of `into` is i + 1 here
    low, high, step = guess, guess + 1, 1
    while (early := padded[low] >= values).any():
        high, low = np.where(early, low, high), np.where(early, np.maximum(low - step, 0), low)
        step *= 2
    step = 1
    while (late := padded[high] < values).any():
        low, high = np.where(late, high, low), np.where(late, np.minimum(high + step, len(into) + 1), high)
        step *= 2
    while (apart := high - low > 1).any():
        middle = (low + high) // 2
        below = padded[middle] < values
        low, high = np.where(apart & below, middle, low), np.where(apart & ~below, middle, high)
    return high - 1


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """From the ends of both token lists: the places in `a` and in `b` of the ends they share, and all pairs of places
    whose tokens overlap."""
    if len(a) > len(b):
        shared_b, shared_a, pairs_b, pairs_a = overlaps(b, a)
        return shared_a, shared_b, pairs_a, pairs_b
    place = gallop(a, b)
    shared = b[place] == a
    first = np.concatenate([[0], (place + shared)[:-1]])
    count = place - first + 1
    pairs_a = np.repeat(np.arange(len(a)), count)
    pairs_b = np.arange(len(pairs_a)) + np.repeat(first - np.cumsum(count) + count, count)
    return np.flatnonzero(shared), place[shared], pairs_a, pairs_b


def _bytes_of_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: printable ones stand for themselves, the other bytes
    for the letters from U+0100 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level(path: str) -> dict[bytes, int]:
    """The tokens of a byte-level vocabulary file with their ids, which number its merges in order."""
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    letters, special = _bytes_of_letters(), {t["content"] for t in found["added_tokens"]}
    return {bytes(map(letters.__getitem__, token)): i for token, i in found["model"]["vocab"].items() if token not in special}


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What every piece of a model stands for in a text."""
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


class Tokenizers:
    """A byte-level vocabulary (A) and a model of word pieces (B) over one text."""

    def __init__(self, path_a: str, path_b: str):
        ranks = byte_level(path_a)
        self._a, self._b = encoder(ranks), sentencepiece.SentencePieceProcessor(model_file=path_b)
        self._pieces = piece_bytes(self._b)
        self.sizes_a = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.sizes_a[list(ranks.values())] = list(map(len, ranks))
        self.sizes_b = np.array(list(map(len, self._pieces)))

    def encode(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """For each text the ids of both, A's behind one space, which B adds itself; None if a side does not give back its
        bytes. A always does where the text is UTF-8."""
        plain = [t.decode("utf-8", "replace") for t in texts]
        for text, string, b in zip(texts, plain, self._b.encode(plain, num_threads=1)):
            exact = text and string.encode() == text and b"".join(map(self._pieces.__getitem__, b)) == b" " + text
            yield (np.array(self._a.encode_ordinary(" " + string)), np.array(b)) if exact else None


@lru_cache(maxsize=2)
def read_tokenizers(path_a: str, path_b: str) -> Tokenizers:
    """Both vocabularies, loaded once in each Python process."""
    return Tokenizers(path_a, path_b)


@lru_cache(maxsize=1)
def _numbers(count: int) -> np.ndarray:
    """All ids in decimal with each of the three marks behind them, filled up with zero bytes."""
    return np.array([f"{i}{mark}" for mark in ",|;" for i in range(count)], dtype=bytes)


def written_groups(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, count: int) -> str:
    """The ids of both sides by group, like `a1,a2|b1;a3|b2,b3`; `ends` are the places of the last tokens of groups."""
    marks_a, marks_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
    marks_a[ends_a], marks_b[ends_b] = count, 2 * count
    in_a, in_b = np.diff(ends_a, prepend=-1), np.diff(ends_b, prepend=-1)
    order = np.empty(len(a) + len(b), dtype=np.int64)
    order[np.arange(len(a)) + np.repeat(ends_b + 1 - in_b, in_a)] = a + marks_a
    order[np.arange(len(b)) + np.repeat(ends_a + 1, in_b)] = b + marks_b
    return _numbers(count)[order].tobytes().translate(None, b"\0")[:-1].decode()


def tokenizer_paths() -> tuple[str, str]:
    """The two vocabularies used by default, in the folder that TOKENIZER_DIR names on every machine."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def align(docs: DataFrame, paths: tuple[str, str] | None = None, key: str = "doc_id") -> DataFrame:
    """The tokens of both tokenizers of every text, aligned.

    `paths` names a byte-level vocabulary (A), which gets the text behind one space, and a model of word pieces (B), which adds
    this space itself; special tokens' strings are ordinary text. Returns `key`, n_a, n_b, n_groups, n_links, `groups` (the ids by
    group, see `written_groups`), `pairs` (the distinct linked ids, A's in the upper 32 bits and B's in the lower), `links` (how often each is
    linked) and `block`, which numbers texts that were worked on together. Null and empty texts, and texts that either side does
    not give back byte by byte, have no tokens. Repeated rows and null keys are kept; an empty table gives an empty one.
    """
    path_a, path_b = paths or tokenizer_paths()

    def align_all(texts: list[bytes]) -> pd.DataFrame:
        both, rows = read_tokenizers(path_a, path_b), []
        count = max(len(both.sizes_a), len(both.sizes_b))
        for ids in both.encode(texts):
            if ids is None:
                rows.append((0, 0, 0, 0, "", [], []))
                continue
            a, b = ids
            ends_a, ends_b, of_a, of_b = overlaps(np.cumsum(both.sizes_a[a]), np.cumsum(both.sizes_b[b]))
            pairs, links = np.unique((a[of_a] << 32) + b[of_b], return_counts=True)
            groups = written_groups(a, b, ends_a, ends_b, count)
            rows.append((len(a), len(b), len(ends_a), len(of_a), groups, pairs, links))
        found = pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "links"])
        return found.assign(block=uuid.uuid4().int >> 65)

    texts = docs.select(F.col(key).alias("key"), "text")
    schema = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, links array<int>, block bigint"
    return map_texts(texts, align_all, schema, ("key",)).withColumnRenamed("key", key)


def weigh_links(aligned: DataFrame) -> DataFrame:
    """`aligned` rows with `n_best` and `count_sum` in place of pairs, links and block.

    A pair's count is the number of rows that link it. `n_best` counts the links whose pair has the highest count of its A
    token, ties included; `count_sum` adds up the counts of all links.

    Counting goes by block first: common pairs are in most texts, but only once in each block. A block then gets
    back the counts of its own pairs alone, so no task holds those of the whole corpus.
    """
    path = scratch_path(aligned.sparkSession, "aligned")
    aligned.write.option("compression", "zstd").parquet(path)
    aligned = aligned.sparkSession.read.parquet(path)
    held = aligned.select(F.col("block").alias("of"), F.explode("pairs").alias("pair")).groupBy("of", "pair").agg(F.count(F.lit(1)).alias("n"))
    counts = held.groupBy("pair").agg(F.sum("n").alias("count"))
    of_a = Window.partitionBy(F.shiftright("pair", 32))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(of_a))
    known = held.select("of", "pair").join(counts, "pair")
    names = [c for c in aligned.columns if c not in ("pairs", "links", "block")]

    def weigh(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("pair")
        size = rows["pairs"].map(len).to_numpy()
        row = np.repeat(np.arange(len(rows)), size)
        place = np.searchsorted(known["pair"], np.concatenate(rows["pairs"].to_list() or [[]]))
        links = np.fromiter(chain.from_iterable(rows["links"]), dtype=np.int64, count=int(size.sum()))
        sums = np.zeros((2, len(rows)), dtype=np.int64)
        np.add.at(sums[0], row, links * known["best"].to_numpy(dtype=np.int64)[place])
        np.add.at(sums[1], row, links * known["count"].to_numpy()[place])
        return rows[names].assign(n_best=sums[0], count_sum=sums[1])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(*names).schema.fields)
    return aligned.groupBy("block").cogroup(known.groupBy("of")).applyInPandas(weigh, f"{schema}, n_best bigint, count_sum bigint")

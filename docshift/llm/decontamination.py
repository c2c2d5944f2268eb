"""Benchmark passages in training text, found by searching suffix arrays of the training words.

Every task builds a suffix array over the documents of one batch, its shard, and binary-searches each position of
every benchmark item in it. Neighbouring matches grow together into the longest verbatim passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.llm.texts import alphanumeric_words

_MATCHES = "array<struct<item:string,start:int,end:int>>"


@dataclass
class Passages:
    """Benchmark windows as rows of word ids (0 fills up short ones), with their length and item."""

    ids: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


def benchmark_windows(items: list[str], texts: list[bytes], window: int) -> Passages:
    """All windows of `window` words; an item with fewer words, but not none, is one window."""
    ids, rows, lengths, owners = {}, [], [], []
    for item, text in zip(items, texts):
        words = [ids.setdefault(w, len(ids) + 1) for w in alphanumeric_words(text)]
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            row = words[start : start + window]
            rows.append(row + [0] * (window - len(row)))
            lengths.append(len(row))
            owners.append(item)
    return Passages(ids, np.array(rows, dtype=np.int64).reshape(-1, window), np.array(lengths, dtype=np.int64), np.array(owners, dtype=object))


def _packed(words: np.ndarray, bits: int) -> list[np.ndarray]:
    """Rows of word ids as few integers, which sort as the rows do."""
    per = 62 // bits
    keys = []
    for start in range(0, words.shape[1], per):
        key = np.zeros(len(words), dtype=np.int64)
        for column in range(start, min(start + per, words.shape[1])):
            key = (key << bits) | words[:, column]
        keys.append(key)
    return keys


def _search(keys: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
    """For each wanted key the first place in the sorted suffixes that isn't below it (`after`: that is above it)."""
    low, high = np.zeros(len(wanted[0]), dtype=np.int64), np.full(len(wanted[0]), len(keys[0]), dtype=np.int64)
    while (open_ := low < high).any():
        middle = np.where(open_, (low + high) // 2, 0)
        below, equal = np.zeros(len(low), dtype=bool), np.ones(len(low), dtype=bool)
        for key, want in zip(keys, wanted):
            below |= equal & (key[middle] < want)
            equal &= key[middle] == want
        below |= equal & after
        low, high = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, high)
    return low


def find_passages(texts: list[bytes], sought: Passages) -> tuple[list[int], list[list[tuple[str, int, int]]]]:
    """Per text its number of words, and (item, first word, end) for each longest match of at least one window."""
    known, width = sought.ids, sought.windows.shape[1]
    words = [np.fromiter((known.get(w, 0) for w in alphanumeric_words(t)), dtype=np.int64) for t in texts]
    counts, matches = [len(w) for w in words], [[] for _ in texts]
    if not len(sought.lengths) or not sum(counts):
        return counts, matches
    gap = np.zeros(width, dtype=np.int64)  # keeps matches from running into the next text
    shard = np.concatenate([part for w in words for part in (w, gap)])
    begins = np.cumsum([0] + [n + width for n in counts[:-1]])
    bits = int(len(known) + 1).bit_length()
    shortest = int(sought.lengths.min())
    whole = np.cumsum(np.r_[0, shard == 0])
    starts = np.flatnonzero(whole[shortest:] == whole[:-shortest])  # other suffixes start with no window's words
    if not len(starts):
        return counts, matches
    keys = _packed(shard[np.minimum(starts[:, None] + np.arange(width), len(shard) - 1)], bits)
    order = np.lexsort(keys[::-1])
    suffixes, keys = starts[order], [key[order] for key in keys]

    top = np.where(np.arange(width) < sought.lengths[:, None], sought.windows, (1 << bits) - 1)
    low, high = _search(keys, _packed(sought.windows, bits), False), _search(keys, _packed(top, bits), True)
    found = high - low
    window = np.repeat(np.arange(len(found)), found)
    places = suffixes[np.repeat(low - np.cumsum(found) + found, found) + np.arange(len(window))]
    names, owner = np.unique(sought.items[window].astype(str), return_inverse=True) if len(window) else ([], window)
    order = np.lexsort((places, owner))
    places, ends, owner = places[order], (places + sought.lengths[window])[order], owner[order]
    text = np.searchsorted(begins, places, side="right") - 1
    if len(places):
        furthest = np.maximum.accumulate(ends + owner * (len(shard) + width)) - owner * (len(shard) + width)
        fresh = np.r_[True, (owner[1:] != owner[:-1]) | (text[1:] != text[:-1]) | (places[1:] > furthest[:-1])]
        first = np.flatnonzero(fresh)
        last = np.r_[first[1:], len(places)] - 1
        for i, j in zip(first, last):
            begin = begins[text[i]]
            matches[text[i]].append((str(names[owner[i]]), int(places[i] - begin), int(furthest[j] - begin)))
    return counts, matches


def _slices(benchmark: DataFrame, most_bytes: int) -> Iterator[pd.DataFrame]:
    """The benchmark in parts of about `most_bytes`, so that what tasks receive stays bounded."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")).dropna()
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = total // most_bytes + 1
    for part in range(parts):
        yield rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toPandas()


def _searcher(sought: Broadcast) -> Callable[[Column], Column]:
    @F.pandas_udf(f"n_words int, matches {_MATCHES}")
    def search(texts: pd.Series) -> pd.DataFrame:
        counts, matches = find_passages([t or b"" for t in texts], sought.value)
        found = [[{"item": m[0], "start": m[1], "end": m[2]} for m in row] for row in matches]
        return pd.DataFrame({"n_words": counts, "matches": found})

    return search


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, most_bytes: int = 32_000_000) -> DataFrame:
    """`docs` with all columns, `n_words`, `n_hit` (words inside matches), `items` and `matches`.

    `matches` lists (item, first word, end) of every longest verbatim passage of `window` words or more of a
    `benchmark` row (item_id, text); a shorter item has to appear whole. Words are runs of letters and digits, A-Z
    in lower case. Null and empty texts have no words; rows with a null item_id or text are not searched; repeated
    rows are all returned. Documents are read where they lie, once for each `most_bytes` of benchmark text.
    """
    columns = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.lit(0).alias("n_words"), F.array().cast(_MATCHES).alias("matches"))
    for part in _slices(benchmark, most_bytes):
        sought = benchmark_windows(part["item"].tolist(), part["text"].tolist(), window)
        search = _searcher(docs.sparkSession.sparkContext.broadcast(sought))
        rows = rows.withColumn("found", search(F.col("row.text").cast("binary"))).select(
            "row", "found.n_words", F.concat("matches", "found.matches").alias("matches")
        )
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    zero = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end"))
    hit = F.aggregate(spans, zero, lambda a, m: F.struct(
        (a["hit"] + F.greatest(F.lit(0), m["end"] - F.greatest(m["start"], a["end"]))).alias("hit"),
        F.greatest(a["end"], m["end"]).alias("end"),
    ))
    return rows.select(
        *[F.col("row").getField(c).alias(c) for c in columns if c not in ("n_words", "n_hit", "items", "matches")],
        F.col("n_words").cast("bigint").alias("n_words"), hit["hit"].cast("bigint").alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"]))).alias("items"), "matches",
    )


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of `docs`, all columns kept, that hold no passage of `benchmark`."""
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("kept"), "text")
    clean = benchmark_matches(held, benchmark, window).where("n_hit = 0")
    return clean.select("kept.*")

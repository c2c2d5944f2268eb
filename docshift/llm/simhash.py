"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits, joined into groups.

Candidates come from the generalised pigeonhole principle. The 64 bits are split into parts, correlated bits
together, and each part i gets its own threshold t_i with sum(t_i + 1) = distance + 1. Two fingerprints within the
distance then differ in at most t_i bits of some part i, so that no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.components import connected_components
from docshift.llm.texts import map_texts, settled, spaced_words

_SEED = 42
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = spaced_words(text)
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), _SEED) for run in runs), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(_BITS[counts * 2 > len(hashes)].sum(dtype=np.uint64).astype(np.int64))


def _grouped_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Split the 64 bits into equal parts; each takes the free bits that correlate most with those it has."""
    bits = ((sample[:, None] & _BITS) != 0).astype(np.float64)
    bits -= bits.mean(axis=0)
    spread = np.sqrt((bits**2).sum(axis=0)) + 1e-9
    related = np.abs(bits.T @ bits) / np.outer(spread, spread)
    free, groups = list(range(64)), []
    for left in range(parts, 0, -1):
        group = [free.pop(0)]
        for _ in range(round((len(free) + 1) / left) - 1):
            group.append(free.pop(int(np.argmax(related[np.ix_(free, group)].sum(axis=1)))))
        groups.append(group)
    return groups


def allocate_thresholds(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds t_i >= -1 with sum(t_i + 1) = distance + 1 and the least total cost, by dynamic programming.

    `costs[i][t + 1]` is the cost of part i at threshold t; -1 leaves the part out.
    """
    best = {0: (0.0, [])}
    for row in costs:
        reached = {}
        for used, (total, chosen) in best.items():
            for step in range(min(len(row), distance + 2 - used)):
                found = total + row[step], chosen + [step - 1]
                if used + step not in reached or found < reached[used + step]:
                    reached[used + step] = found
        best = reached
    return best[distance + 1]


def plan_probes(sample: np.ndarray, rows: int, distance: int) -> list[tuple[int, int, int]]:
    """(part, mask, flip) for each key that a fingerprint is filed under, at the least estimated cost.

    The cost counts keys written and pairs compared. Pairs are estimated from those in `sample`, a bounded sample;
    it decides how fast the search is, never what it finds.
    """
    pairs = sample[: len(sample) // 2, None] ^ sample[None, len(sample) // 2 :]
    plans, rows = [], max(rows, 1)  # without rows all plans would cost the same, even those with thousands of keys
    for parts in range(1, distance + 2):
        groups, costs = _grouped_bits(sample, parts), []
        for group in groups:
            mask = _BITS[group].sum(dtype=np.uint64)
            apart, row = np.bitwise_count(pairs & mask), [0.0]
            for t in range(distance + 1):
                keys = sum(comb(len(group), r) for r in range(t + 1))
                chance = max(float((apart <= 2 * t).mean()) if apart.size else 0.0, keys**2 / 2.0 ** len(group))
                row.append(rows * keys + 0.05 * rows * rows * chance)
            costs.append(row)
        plans.append((*allocate_thresholds(costs, distance), groups))
    _, thresholds, groups = min(plans, key=lambda plan: plan[0])
    return [
        (part, int(_BITS[group].sum(dtype=np.uint64).astype(np.int64)), int(_BITS[list(flip)].sum(dtype=np.uint64).astype(np.int64)))
        for part, (t, group) in enumerate(zip(thresholds, groups))
        for r in range(t + 1)
        for flip in combinations(group, r)
    ]


def _spanning_links(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join what belongs together in one bucket: one less than members, not all pairs."""
    while len(prints) > 1:
        reached, prints = [prints[:1]], prints[1:]
        while reached and len(prints):
            batch = reached.pop()
            for one in batch:
                near = np.bitwise_count(prints ^ one) <= distance
                if near.any():
                    found, prints = prints[near], prints[~near]
                    reached.append(found)
                    yield np.full(len(found), one), found


def _link_buckets(distance: int):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (rest["part"] == rest["part"].iat[-1]) & (rest["key"] == rest["key"].iat[-1])
            yield from found(rest[~last])
            rest = rest[last]
        if rest is not None:
            yield from found(rest)

    def found(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if len(rows) < 2:
            return
        part, key = rows["part"].to_numpy(), rows["key"].to_numpy()
        prints = rows["print"].to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (key[1:] != key[:-1])])
        sizes = np.diff(np.r_[starts, len(rows)])
        twos = starts[sizes == 2]
        links = [(prints[twos], prints[twos + 1])]
        links[0] = tuple(side[np.bitwise_count(links[0][0] ^ links[0][1]) <= distance] for side in links[0])
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            links.extend(_spanning_links(prints[start : start + size], distance))
        a, b = (np.concatenate(side).view(np.int64) for side in zip(*links))
        if len(a):
            yield pd.DataFrame({"a": a, "b": b})

    return link


def _groups(docs: DataFrame, keep: tuple[str, ...], shingle: int, distance: int, sample: int) -> DataFrame:
    """The `keep` columns of every row of `docs`, its `print`, its group's `root`, one of the group's fingerprints, and
    `component_id`, the group's smallest doc_id."""
    marked = settled(map_texts(docs, lambda texts: {"print": [fingerprint(t, shingle) for t in texts]}, "print bigint", keep))
    nodes = settled(marked.groupBy("print").agg(F.min("doc_id").alias("first")))
    rows = nodes.count()
    seen = nodes.select("print").orderBy(F.xxhash64("print"), "print").limit(sample).toPandas()["print"]
    probes = plan_probes(seen.to_numpy(dtype=np.int64).view(np.uint64), rows, distance)
    keys = F.array(*[F.struct(F.lit(p).alias("part"), F.lit(m).cast("bigint").alias("mask"), F.lit(f).cast("bigint").alias("flip")) for p, m, f in probes])
    filed = nodes.select("print", F.explode(keys).alias("k")).select(
        "k.part", F.col("print").bitwiseAND(F.col("k.mask")).bitwiseXOR(F.col("k.flip")).alias("key"), "print"
    )
    filed = filed.repartition("part", "key").sortWithinPartitions("part", "key")
    roots = connected_components(filed.mapInPandas(_link_buckets(distance), "a bigint, b bigint"))
    placed = settled(nodes.join(roots, nodes["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    ))
    firsts = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    placed = settled(placed.join(firsts, "root").select("print", "root", "component_id"))
    return marked.join(placed, "print")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, sample: int = 4000) -> DataFrame:
    """Per row of `docs` (doc_id, text): `fingerprint` (16 hex digits) and `component_id`.

    Fingerprints link at `distance` or fewer differing bits; the component id is the smallest doc_id that links
    reach. Equal fingerprints are one node, so that thousands of copies cost no more than two. Null and empty texts
    have fingerprint zero and link like any other; a component without any doc_id has a null id; repeated rows are
    all returned; an empty table gives an empty one. Other columns are ignored.
    """
    return _groups(docs, ("doc_id",), shingle, distance, sample).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, sample: int = 4000) -> DataFrame:
    """One row of `docs` for each group of near duplicates, the one with the smallest doc_id, all columns kept.

    Rows without a doc_id take part under a key made from their text, above all real ids. Different texts under one
    doc_id are told apart by a hash of the text, so each of their groups keeps a row. An empty table stays empty.
    """
    key = F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62))
    keyed = docs.select(key.alias("doc_id"), F.xxhash64("text").alias("copy"), "text")
    first = _groups(keyed, ("doc_id", "copy"), shingle, distance, sample).where("doc_id = component_id")
    kept = first.groupBy("root", F.col("doc_id").alias("__kept")).agg(F.min("copy").alias("__kept_copy"))
    rows = docs.withColumns({"__key": key, "__copy": F.xxhash64("text")})
    chosen = (F.col("__key") == F.col("__kept")) & (F.col("__copy") == F.col("__kept_copy"))
    return rows.join(kept, chosen, "left_semi").dropDuplicates(["__key", "__copy"]).select(*docs.columns)

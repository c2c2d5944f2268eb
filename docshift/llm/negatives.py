"""Hard negatives for contrastive learning: rows of another label that score just below an anchor's best rows of its own.

Every vector is filed under the nearest of some reference directions, by its angle to it. For an anchor at angle p to this
direction and a vector at angle q, the triangle inequality puts the angle between both into |p - q| to p + q. With the norms
this bounds their inner product. So the scores that matter to an anchor lie in a window of angles: whole blocks of vectors
outside are never sent to it, and inside a block, sorted by angle, only the rows of the window are scored, with integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshift.llm.texts import settled

_SLACK = 1e-6  # radians; more than rounding can add to the few angles in a comparison
_LEAST, _MOST = -(2**63), 2**63 - 1
_FILED = "block bigint, angle double, norm double, vec_id bigint, label bigint, parts array<double>"


def references(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Up to `count` unit vectors in the middle of groups of the sample, by k-means on directions."""
    units = sample / np.linalg.norm(sample, axis=1)[:, None]
    found = units[:: max(len(units) // count, 1)][:count]
    for _ in range(rounds):
        near = np.argmax(units @ found.T, axis=1)
        sums = np.stack([units[near == i].sum(axis=0) for i in range(len(found))])
        size = np.linalg.norm(sums, axis=1)
        found = np.where(size[:, None] > 1e-9, sums / np.maximum(size, 1e-9)[:, None], found)
    return found


def angles(vectors: np.ndarray, norms: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angles between each vector and each unit vector; 0 for a vector without length."""
    cosines = (vectors @ directions.T) / np.where(norms > 0, norms, 1)[:, None]
    return np.where(norms[:, None] > 0, np.arccos(np.clip(cosines, -1, 1)), 0)


def angle_range(low: float, high: float, norm: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The angles at which a vector of length `norm` can score from `low` to `high` with one of length `least` to `most`."""
    with np.errstate(divide="ignore", invalid="ignore"):
        widest = np.arccos(np.clip(low / (norm * np.where(low > 0, most, least)), -1, 1))
        closest = np.arccos(np.clip(high / (norm * np.where(high > 0, least, most)), -1, 1))
    nothing = norm * least == 0  # some pair scores 0 at any angle
    return np.where(nothing, 0, closest - _SLACK), np.where(nothing, np.pi, widest + _SLACK)


def integer_scores(rows: np.ndarray, anchor: np.ndarray, bound: float) -> np.ndarray:
    """Exact inner products of whole numbers whose absolute value, and that of all sums on the way, is at most `bound`."""
    if bound < 2**53:
        return (rows @ anchor).astype(np.int64)
    exact = rows.astype(int).astype(object) @ anchor.astype(int).astype(object) if bound < 2**63 else np.array(
        [sum(int(x) * int(y) for x, y in zip(row, anchor)) for row in rows], dtype=object)
    return np.clip(exact, _LEAST, _MOST).astype(np.int64)


class Block:
    """Rows that lie together, sorted by their angle to one direction."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("angle")
        self.ids, self.labels, self.at = (rows[c].to_numpy() for c in ("vec_id", "label", "angle"))
        self.values, self.least, self.most = np.stack(rows["parts"].to_numpy()), rows["norm"].min(), rows["norm"].max()

    def best(self, anchors: pd.DataFrame, same: bool, k: int) -> pd.DataFrame:
        """The `k` best rows, of the anchor's label or of others, in each range of scores of each anchor."""
        found = [(np.empty(0, dtype=np.int64),) * 4]
        for a in anchors.itertuples():
            closest, widest = angle_range(float(min(a.lows)), float(max(a.highs)), a.norm, self.least, self.most)
            start = np.searchsorted(self.at, max(a.angle - widest, closest - a.angle) - _SLACK)
            stop = np.searchsorted(self.at, a.angle + widest + _SLACK, side="right")
            if a.norm * self.least == 0:
                start, stop = 0, len(self.at)
            other = self.ids[start:stop] != a.vec_id
            fits = start + np.flatnonzero(((self.labels[start:stop] == a.label) == same) & other)
            scores = integer_scores(self.values[fits], np.asarray(a.parts), a.norm * self.most * (1 + 1e-9))
            for window, (low, high) in enumerate(zip(a.lows, a.highs)):
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                inside = inside[np.lexsort((self.ids[fits[inside]], -scores[inside]))[:k]]
                found.append((np.full(len(inside), a.vec_id), np.full(len(inside), window), self.ids[fits[inside]], scores[inside]))
        return pd.DataFrame(dict(zip(("anchor_id", "window", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100),
    scale: int = 256, directions: int = 32, rings: int = 16, block: int = 16_384, sample: int = 4_096,
) -> DataFrame:
    """For each anchor among `vectors` (vec_id, embedding, label) and each of its `positives` best rows of its label: the
    `negatives` best rows of other labels that score `percent` of the positive's score.

    Components become floor(scale * x); a score is their inner product with the anchor's. Higher scores come first, ties by
    smaller vec_id. Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score. Scores beyond 64 bits
    become the nearest 64-bit number.

    Rows with a null vec_id or label, or a vector that is null, empty or holds null or non-finite parts take no part, nor do
    vectors of another size than the longest in the sample. Rows that repeat an id count as one, with the smallest label and vector. An empty table
    gives an empty result. `directions` are fitted to up to `sample` vectors; the result does not depend on them. A block holds about
    `block` rows; a task reads it once and then takes anchors as they come, so memory does not grow with their number.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & ~bad)
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).cast("array<double>")
    chosen = F.broadcast(rows.select("vec_id").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample))
    some = rows.join(chosen, "vec_id").select(whole.alias("parts")).toPandas()["parts"].tolist()
    rows = rows.select("vec_id", F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("parts"), is_anchor.alias("asks")).alias("row"))
    rows = rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")

    size = max(map(len, some), default=0)
    some = [v for v in some if len(v) == size and np.any(v)]
    towards = references(np.array(some), directions) if some else np.eye(1, max(size, 1))

    def file_away(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.stack(batch["parts"].to_numpy())
            norms = np.linalg.norm(values, axis=1)
            found = angles(values, norms, towards)
            near = np.argmin(found, axis=1)
            angle = found[np.arange(len(near)), near]
            ring = np.where(norms > 0, near * rings + np.minimum(angle / np.pi * rings, rings - 1).astype(int), -1)
            yield batch.assign(block=ring, angle=angle, norm=norms)

    filed = settled(rows.where(F.size("parts") == size).mapInPandas(file_away, f"{_FILED}, asks boolean"))
    held = filed.groupBy("block").agg(*[f("angle") for f in (F.min, F.max)], *[f("norm") for f in (F.min, F.max)], F.count("*")).toPandas()
    ring, nearest, farthest, least, most, count = held.to_numpy(dtype=float).T.reshape(6, -1)
    split = np.ceil(count / block).astype(int)  # a crowded ring is dealt out by hash over several blocks

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each anchor once for every block with rows in its window, with its angle to the block's direction."""
        for batch in batches:
            norms = batch["norm"].to_numpy()
            found = angles(np.stack(batch["parts"].to_numpy()), norms, towards)
            for i, (norm, lows, highs) in enumerate(zip(norms, batch["lows"], batch["highs"])):
                closest, widest = angle_range(float(min(lows)), float(max(highs)), norm, least, most)
                own = found[i][np.maximum(ring, 0).astype(int) // rings]
                met = (np.maximum(own - farthest, nearest - own) <= widest + _SLACK) & (own + farthest >= closest - _SLACK)
                met = np.flatnonzero(met | (norm * least == 0))
                to = np.repeat(met, split[met])
                part = np.arange(len(to)) - np.repeat(np.cumsum(split[met]) - split[met], split[met])
                yield batch.iloc[np.full(len(to), i)].assign(block=(ring[to].astype(int) << 32) + part, angle=own[to])

    blocks = F.create_map(*[F.lit(int(x)) for pair in zip(ring, split) for x in pair])[F.col("block")] if len(held) else F.lit(1)
    place = F.shiftleft("block", 32) + F.pmod(F.xxhash64("vec_id"), blocks)
    dealt = filed.withColumn("block", place)
    nothing = F.lit(None).cast("array<bigint>")

    def search(anchors: DataFrame, same: bool, k: int) -> DataFrame:
        """The `k` best rows in each window of each anchor, over all blocks."""
        def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            of, rows, block = None, [], None
            for batch in batches:
                for key, group in batch.groupby("block", sort=False):
                    if key != of:
                        of, rows, block = key, [], None
                    asks = group["lows"].notna()
                    if not asks.all():
                        rows.append(group[~asks])
                    if asks.any():
                        block = block or Block(pd.concat(rows))
                        yield block.best(group[asks], same, k)

        both = dealt.drop("asks").withColumns({"lows": nothing, "highs": nothing}).unionByName(anchors)
        both = both.repartition("block").sortWithinPartitions("block", F.col("lows").isNotNull())
        found = both.mapInPandas(visit, "anchor_id bigint, window int, vec_id bigint, score bigint")
        order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    asking = filed.where("asks").drop("asks")
    anchor_schema = f"{_FILED}, lows array<bigint>, highs array<bigint>"

    def within(lows: Column, highs: Column, anchors: DataFrame = asking) -> DataFrame:
        return anchors.withColumns({"lows": lows.cast("array<bigint>"), "highs": highs.cast("array<bigint>")})

    # The best rows of an anchor's own block say how good its positives are at least.
    own = within(F.array(F.lit(_LEAST)), F.array(F.lit(_MOST))).withColumn("block", place)
    enough = search(own, True, positives).where(F.col("rank") == positives).select(F.col("anchor_id").alias("vec_id"), F.col("score").alias("least"))
    bounded = asking.join(enough, "vec_id", "left")
    bounded = within(F.array(F.coalesce("least", F.lit(_LEAST))), F.array(F.lit(_MOST)), bounded).drop("least")
    best = settled(search(bounded.select(*filed.drop("asks").columns, "lows", "highs").mapInPandas(send, anchor_schema), True, positives))

    scores = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("scores"))

    def shares(of: int, rounded: Callable[[Column], Column]) -> Column:
        return F.transform("scores", lambda r: rounded(F.lit(of) * r["score"].cast("decimal(20,0)") / 100))

    windows = within(shares(percent[0], F.ceil), shares(percent[1], F.floor), asking.join(scores, "vec_id"))
    found = search(windows.select(*filed.drop("asks").columns, "lows", "highs").mapInPandas(send, anchor_schema), False, negatives)
    pairs = best.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

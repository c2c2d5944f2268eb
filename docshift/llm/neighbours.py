"""Nearest neighbours by inner product, with randomly rotated one-bit codes and exact reranking.

A vector's code is the sign of each of its rotated components, packed into bytes. The code's inner product with a
query, divided by a stored scalar, estimates the true one without bias, and the estimate's error has a known bound.
Only vectors whose upper bound reaches the k-th best lower bound are compared with the query exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshift.llm.texts import settled


def rotation(size: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix, the same on every machine."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, the scalar that corrects a code's inner products, and the error per unit of query length."""
    turned = vectors @ turn
    length = np.linalg.norm(vectors, axis=1)
    size = vectors.shape[1]
    agree = np.abs(turned).sum(axis=1) / (length * np.sqrt(size))  # cosine of a vector and its code
    error = length * np.sqrt(np.maximum(1 / agree**2 - 1, 0) / max(size - 1, 1))
    return np.packbits(turned > 0, axis=1), length / (agree * np.sqrt(size)), error


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, width: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query ids, ids, scores) of each query's `k` best in a block of vectors, its own id left out."""
    turn = rotation(vectors.shape[1])
    codes, scale, error = encode(vectors, turn)
    signs = np.unpackbits(codes, axis=1, count=vectors.shape[1]).astype(np.float32) * 2 - 1
    for start in range(0, len(queries), 256):
        some, own = queries[start : start + 256], query_ids[start : start + 256]
        estimate = ((some @ turn).astype(np.float32) @ signs.T) * scale.astype(np.float32)
        bound = width * np.linalg.norm(some, axis=1)[:, None].astype(np.float32) * error.astype(np.float32)
        least = np.where(own[:, None] == ids, -np.inf, estimate - bound)
        kth = np.partition(least, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(some), -np.inf)
        for query, one, mine, reach in zip(some, own, kth, estimate + bound):
            near = np.flatnonzero((reach >= mine) & (ids != one))
            scores = (vectors[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -scores))[:k]
            yield np.full(len(best), one), ids[near[best]], scores[best]


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, width: float = 3.0, block: int = 16_384, query_block: int = 4_096
) -> DataFrame:
    """For each row of `vectors` (vec_id, embedding) with `is_query`: its `k` nearest others by inner product.

    Returns query_id, rank, vec_id and score, the exact inner product in double precision; ties go to the smaller
    vec_id. `width` is the error bound in standard deviations: at 3, about one true neighbour in a thousand is lost.
    Null ids, and vectors that are null, empty, zero or hold null or non-finite parts take no part. Rows that repeat
    an id count as one, with the smallest vector. Vectors of different sizes never meet. Blocks of queries meet blocks
    of vectors, one pair of blocks per group, so that memory stays bounded at any size.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & ~bad & some).withColumn("is_query", is_query)
    rows = rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("is_query").alias("is_query"))
    rows = settled(rows.withColumn("size", F.size("embedding")))
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    across, down = total // block + 1, asked // query_block + 1

    def filed(part: DataFrame, own: str, parts: int, other: str, others: int, asks: bool) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        return part.select("size", mine.alias(own), every.alias(other), F.lit(asks).alias("asks"), "vec_id", "embedding")

    pairs = filed(rows, "b", across, "q", down, False).unionByName(filed(rows.where("is_query"), "q", down, "b", across, True))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asks, ids = group["asks"].to_numpy(), group["vec_id"].to_numpy()
        values = np.stack(group["embedding"].to_numpy()).astype(np.float64)
        found = list(search_block(ids[~asks], values[~asks], ids[asks], values[asks], k, width)) if asks.any() and not asks.all() else []
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    best = pairs.groupBy("size", "b", "q").applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

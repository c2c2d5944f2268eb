"""Joins that stay balanced when a few keys hold a large share of the rows.

A key is *hot* when it holds at least ``share`` of the large side's rows (the threshold), so
there are at most ``1 / share`` hot keys: that bound is what makes the hot-key list safe to
broadcast. A hot key with ``n`` rows gets ``ceil(n / threshold)`` sub-keys, so each sub-key
carries about one threshold's worth of rows however large the key is, and its dimension row is
copied once per sub-key: at most ``1 / share`` copies in all. Rows are assigned to sub-keys by a
hash of their content (deterministic, so a recomputed task sends every row where the first
attempt did). Every other row joins on its plain key with sub-key 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "__salt"
HOT = "__hot"


def spread_rows(df: DataFrame, *keys: str) -> DataFrame:
    """The rows of ``df`` dealt out by ``keys`` over ``spark.sql.shuffle.partitions`` tasks.

    Before a grouping that hardly reduces its input, this bounds what one task holds in memory: without it
    the first pass groups a whole file split, however well the file is compressed. The number of tasks is
    named, so adaptive execution does not merge them again."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def hot_keys(big: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of the rows of ``big`` (at most ``1 / share`` rows), each
    with the number of sub-keys its rows are spread over."""
    total = big.count()
    threshold = max(1, math.ceil(share * total))
    return (big.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
            .where((F.col("__n") >= threshold) & F.col(key).isNotNull())
            .select(key, F.ceil(F.col("__n") / F.lit(threshold)).cast("int").alias(HOT)))


def salted_join(big: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                share: float = 0.01, counted: DataFrame | None = None,
                spread_by: Sequence[str] | None = None) -> DataFrame:
    """``big.join(dim, key, how)`` for ``how`` in inner or left, with the rows of each hot key
    spread over as many tasks as its size needs. ``dim`` should have at most one row per key;
    the result has the columns of a plain join on ``key``.

    When ``big`` is itself the result of a join, ``counted`` names a plain table with about the same rows per key, so
    that finding hot keys does not run the join twice. Rows of a hot key are spread by ``spread_by``, by default by all
    their columns."""
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = F.broadcast(hot_keys((big if counted is None else counted).select(key), key, share))
    spread = F.pmod(F.xxhash64(*(spread_by or big.columns)), F.col(HOT))
    big_salted = (big.join(hot, key, "left")
                  .withColumn(SALT, F.when(F.col(HOT).isNotNull(), spread).otherwise(F.lit(0)).cast("int"))
                  .drop(HOT))
    copies = F.when(F.col(HOT).isNotNull(), F.sequence(F.lit(0), F.col(HOT) - 1)).otherwise(F.array(F.lit(0)))
    dim_salted = (dim.join(hot, key, "left")
                  .withColumn(SALT, F.explode(copies))
                  .drop(HOT))
    joined = big_salted.join(dim_salted, [key, SALT], how)
    return joined.select(key, *[c for c in big.columns if c != key], *[c for c in dim.columns if c != key])

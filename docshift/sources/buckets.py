"""Bucketed collections: versions partitioned by a hash bucket of a key, so that an update
rewrites only the buckets it touches.

A version folder holds one ``bucket=<n>`` folder per bucket it carries, with one file per
bucket. A *full* version (its name ends in ``-full``) carries every non-empty bucket; an
*incremental* version carries only the buckets an update touched, each complete. Readers
resolve every bucket to the newest committed version that carries it, looking no further back
than the newest full version. A full version may also hold its rows unsorted, each with its bucket's
number: large rebuilds then need no shuffle by bucket. Versions commit through Spark's ``_SUCCESS`` marker like every
collection, so a stopped update is invisible and a replayed one simply wins again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from docshift.sources import storage
from docshift.sources.collections import committed_versions, new_version_name

BUCKET = "bucket"


def bucket_of(key: str | Column, buckets: int) -> Column:
    """The bucket of a key value: a 64-bit hash modulo the bucket count."""
    col = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def write_whole(df: DataFrame, path: str, key: str, buckets: int) -> str:
    """Replace the whole collection by ``df``, written where its rows lie instead of by bucket."""
    path = path.rstrip("/")
    target = f"{path}/{new_version_name(df.sparkSession, path)}-full"
    df.withColumn(BUCKET, bucket_of(key, buckets)).write.mode("errorifexists").parquet(target)
    return target


def write_buckets(df: DataFrame, path: str, key: str, buckets: int, full: bool) -> str:
    """Write ``df`` as a new committed version partitioned by bucket of ``key``. With ``full``
    the version replaces the whole collection; otherwise it replaces only the buckets its rows
    fall in, and ``df`` must hold every document of those buckets.

    Rows are rebalanced by bucket: adaptive execution gives each bucket one task and one file,
    but splits a bucket that a hot key has made large across several tasks and files."""
    path = path.rstrip("/")
    target = f"{path}/{new_version_name(df.sparkSession, path)}" + ("-full" if full else "")
    (df.withColumn(BUCKET, bucket_of(key, buckets))
     .hint("rebalance", BUCKET)
     .write.mode("errorifexists").partitionBy(BUCKET).parquet(target))
    return target


def bucket_paths(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder holding the current copy of each bucket written since the newest full version."""
    chosen: dict[int, str] = {}
    for version in reversed(committed_versions(spark, path)):
        if version.endswith("-full"):
            break
        for name in storage.list_names(spark, f"{path}/{version}"):
            if name.startswith(f"{BUCKET}="):
                chosen.setdefault(int(name.split("=", 1)[1]), f"{path}/{version}/{name}")
    return chosen


def read_buckets(spark: SparkSession, path: str, schema: StructType,
                 only: Iterable[int] | None = None) -> DataFrame:
    """The current documents of the collection, or of the listed buckets only; the bucket
    column is not returned."""
    wanted = None if only is None else set(only)
    newer = bucket_paths(spark, path)
    paths = sorted(p for b, p in newer.items() if wanted is None or b in wanted)
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    full = [v for v in committed_versions(spark, path) if v.endswith("-full")]
    if not full:
        return rows
    base = spark.read.schema(StructType([*schema.fields, StructField(BUCKET, IntegerType())])).parquet(f"{path}/{full[-1]}")
    base = base.where(~F.col(BUCKET).isin(list(newer)))
    if wanted is not None:
        base = base.where(F.col(BUCKET).isin(list(wanted)))
    base = base.drop(BUCKET)
    return base.unionByName(rows) if paths else base


def touched_buckets(keys: DataFrame, key: str, buckets: int) -> list[int]:
    """The distinct buckets of a set of keys; at most ``buckets`` small integers reach the
    driver, which uses them to prune the folders it reads."""
    return sorted(r[0] for r in keys.select(bucket_of(key, buckets).alias(BUCKET)).distinct().collect())


def incremental_versions(spark: SparkSession, path: str) -> int:
    """Committed incremental versions since the newest full one."""
    count = 0
    for version in reversed(committed_versions(spark, path)):
        if version.endswith("-full"):
            break
        count += 1
    return count

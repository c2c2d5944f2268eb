"""State for streaming jobs that keep a table current from several input streams.

The input streams are unioned into one stream of tagged rows, so a single query owns one
checkpoint and every micro-batch sees the rows of all tables that arrived together.

Rows received so far are kept in tables to which every micro-batch adds a version of its own,
``v-<number>-<id>-<batch>``, with only its rows. A batch replayed after a failure adds a newer version,
which readers take in place of the earlier one. Every ``compact_every`` updates a table is rewritten
whole, sorted into buckets, which bounds how many versions readers must look through.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from docshift.sources.buckets import BUCKET, bucket_of, incremental_versions, read_buckets, touched_buckets, write_buckets
from docshift.sources.collections import committed_versions, new_version_name

TAG = "__table"
BATCH = "__batch"


def tagged_stream(spark: SparkSession, input_dirs: Mapping[str, str],
                  schemas: Mapping[str, StructType], max_files_per_trigger: int | None = None) -> DataFrame:
    """One streaming DataFrame over the Parquet files arriving in each input folder, with the
    columns of all tables and ``__table`` naming the table a row belongs to."""
    streams = []
    for name, path in input_dirs.items():
        reader = spark.readStream.schema(schemas[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        streams.append(reader.parquet(path).withColumn(TAG, F.lit(name)))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def rows_of(batch: DataFrame, name: str, schema: StructType) -> DataFrame:
    return batch.where(F.col(TAG) == name).select(*schema.fieldNames())


def with_batch(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField(BATCH, LongType(), False)])


def replace_in_buckets(spark: SparkSession, path: str, rows: DataFrame, key: str, buckets: int,
                       schema: StructType, keep: DataFrame | None = None,
                       compact_every: int = 32) -> None:
    """Publish a new version of the bucketed table at ``path`` in which the buckets of
    ``keep``'s keys (default: ``rows``' keys) hold their current rows minus the rows whose key
    is in ``keep``, plus ``rows``. Rows with a null key are added and replace nothing. Other buckets stay as they are, unless the table is due for
    compaction, in which case every bucket is rewritten."""
    keys = (keep if keep is not None else rows).select(key).where(F.col(key).isNotNull()).distinct()
    full = incremental_versions(spark, path) >= compact_every
    scope = None if full else touched_buckets(keys.unionAll(rows.select(key)), key, buckets)
    if scope == []:
        return
    current = read_buckets(spark, path, schema, scope)
    merged = current.join(keys, key, "left_anti").unionByName(rows.select(*schema.fieldNames()))
    write_buckets(merged, path, key, buckets, full=full)


def append_batch(spark: SparkSession, path: str, rows: DataFrame, key: str, buckets: int,
                 schema: StructType, batch_id: int, compact_every: int = 32) -> None:
    """Add one micro-batch's rows to the table of rows received so far, replacing any rows an
    earlier attempt of the same batch left there. Only the new rows are written, unless the table
    is due for compaction."""
    tagged = with_batch(schema)
    new = rows.select(*schema.fieldNames(), F.lit(batch_id).cast("bigint").alias(BATCH))
    version = f"{path}/{new_version_name(spark, path)}-{batch_id}"
    if incremental_versions(spark, path) < compact_every:
        new.write.mode("errorifexists").parquet(version)
        return
    everything = _all_received(spark, path, tagged).where(F.col(BATCH) != batch_id).unionByName(new)
    (everything.withColumn(BUCKET, bucket_of(key, buckets)).hint("rebalance", BUCKET)
     .write.mode("errorifexists").partitionBy(BUCKET).parquet(f"{version}-full"))


def _all_received(spark: SparkSession, path: str, tagged: StructType, only: list[int] | None = None) -> DataFrame:
    """Rows of all batches, each from its newest version. Buckets not in ``only`` may be left out."""
    newest: dict[int, str] = {}
    full = None
    for version in reversed(committed_versions(spark, path)):
        if version.endswith("-full"):
            full = f"{path}/{version}"
            break
        newest.setdefault(int(version.rsplit("-", 1)[1]), f"{path}/{version}")
    rows = spark.read.schema(tagged).parquet(*newest.values()) if newest else spark.createDataFrame([], tagged)
    if full is None:
        return rows
    old = spark.read.schema(StructType([*tagged.fields, StructField(BUCKET, IntegerType())])).parquet(full).where(~F.col(BATCH).isin(list(newest)))
    return rows.unionByName((old if only is None else old.where(F.col(BUCKET).isin(only))).drop(BUCKET))


def received(spark: SparkSession, path: str, schema: StructType, key: str, buckets: int,
             keys: DataFrame | None = None, since: int | None = None) -> DataFrame:
    """Rows received so far; only those whose ``key`` is among ``keys``, or only those of batches
    after ``since``."""
    tagged = with_batch(schema)
    if keys is None:
        rows = _all_received(spark, path, tagged)
        return (rows if since is None else rows.where(F.col(BATCH) > since)).select(*schema.fieldNames())
    wanted = keys_of(keys, key)
    rows = _all_received(spark, path, tagged, touched_buckets(wanted, key, buckets))
    return rows.join(wanted, key, "left_semi").select(*schema.fieldNames())


def last_batch(spark: SparkSession, path: str) -> int:
    """The newest batch whose rows a table has received; -1 if none."""
    return max((int(v.removesuffix("-full").rsplit("-", 1)[1]) for v in committed_versions(spark, path)), default=-1)


def keys_of(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    return df.select(F.col(column).alias(alias or column)).where(F.col(alias or column).isNotNull()).distinct()

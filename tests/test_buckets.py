"""Bucketed tables: incremental versions replace only their buckets, full versions hide older
ones, and a replayed batch replaces its own rows."""

from pyspark.sql import functions as F

from docshift.session import scratch_path
from docshift.sources.buckets import bucket_paths, read_buckets, write_buckets
from docshift.sources.collections import read_collection, write_collection
from docshift.streaming.staging import append_batch, received, replace_in_buckets

SCHEMA = "k long, v string"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_versions_replace_only_their_buckets(spark):
    path = scratch_path(spark, "bucket-test")
    base = spark.createDataFrame([(i, "a") for i in range(40)], SCHEMA)
    write_buckets(base, path, "k", 8, full=True)
    changed = spark.createDataFrame([(3, "b"), (100, "new")], SCHEMA)
    replace_in_buckets(spark, path, changed, "k", 8, base.schema)
    want = sorted([(i, "a") for i in range(40) if i != 3] + [(3, "b"), (100, "new")])
    assert _rows(read_buckets(spark, path, base.schema)) == want
    assert len(bucket_paths(spark, path)) <= 8


def test_full_version_hides_older_buckets(spark):
    path = scratch_path(spark, "bucket-test")
    write_buckets(spark.createDataFrame([(i, "a") for i in range(40)], SCHEMA), path, "k", 8, full=True)
    write_buckets(spark.createDataFrame([(1, "only")], SCHEMA), path, "k", 8, full=True)
    assert _rows(read_buckets(spark, path, spark.createDataFrame([], SCHEMA).schema)) == [(1, "only")]


def test_compaction_keeps_contents(spark):
    path = scratch_path(spark, "bucket-test")
    schema = spark.createDataFrame([], SCHEMA).schema
    write_buckets(spark.createDataFrame([(0, "a")], SCHEMA), path, "k", 4, full=True)
    for i in range(1, 6):
        replace_in_buckets(spark, path, spark.createDataFrame([(i, "x")], SCHEMA), "k", 4, schema,
                           compact_every=2)
    assert _rows(read_buckets(spark, path, schema)) == [(0, "a")] + [(i, "x") for i in range(1, 6)]


def test_replayed_batch_replaces_its_rows(spark):
    path = scratch_path(spark, "bucket-test")
    schema = spark.createDataFrame([], SCHEMA).schema
    first = spark.createDataFrame([(1, "p"), (1, "p"), (2, "q")], SCHEMA)
    append_batch(spark, path, first, "k", 4, schema, batch_id=0)
    second = spark.createDataFrame([(3, "r")], SCHEMA)
    append_batch(spark, path, second, "k", 4, schema, batch_id=1)
    append_batch(spark, path, second, "k", 4, schema, batch_id=1)
    assert _rows(received(spark, path, schema, "k", 4)) == [(1, "p"), (1, "p"), (2, "q"), (3, "r")]
    only = received(spark, path, schema, "k", 4, spark.createDataFrame([(1,)], "k long"))
    assert _rows(only) == [(1, "p"), (1, "p")]
    assert _rows(received(spark, path, schema, "k", 4).where(F.col("k") == 9)) == []


def test_rows_with_a_null_key_leave_their_bucket_whole(spark):
    path = scratch_path(spark, "bucket-test")
    base = spark.createDataFrame([(i, "a") for i in range(40)], SCHEMA)
    write_buckets(base, path, "k", 8, full=True)
    replace_in_buckets(spark, path, spark.createDataFrame([(3, "b"), (None, "n")], SCHEMA), "k", 8, base.schema)
    rows = read_buckets(spark, path, base.schema).collect()
    assert len(rows) == 41 and (None, "n") in rows


def test_later_versions_win_whatever_the_clock(spark, monkeypatch):
    path = scratch_path(spark, "collection-test")
    write_collection(spark.range(1), path)
    monkeypatch.setattr("time.time", lambda: 0.0)
    write_collection(spark.range(2), path)
    assert read_collection(spark, path).count() == 2

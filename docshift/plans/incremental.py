"""Keyed merge of fresh documents into an existing collection.

A key present in the fresh documents takes the fresh document, inserting it if new and replacing
the stored one if any field differs; a key only in the stored collection keeps its document. To
tell what changed, the merge is one full outer join on the key (each side shuffled once), and
differences are found by exact, null-safe comparison of whole documents, lists included, never by
a hash that could collide. Without that question stored and fresh documents need not meet: keys
alone tell which stored documents stay. The result is written as a new committed version, so readers switch from the
old collection to the merged one at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.plans.migration import orders_collection
from docshift.sources.collections import read_collection, write_collection
from docshift.sources.tables import SalesTables


MOST_SENT = 1_000_000  # keys of kept documents that are still sent to every task


def _kept(current: DataFrame, key: str, fresh_keys: DataFrame) -> DataFrame:
    """The documents of ``current`` whose ``key`` is null or not among ``fresh_keys``. Only keys are shuffled,
    unless very many documents are kept."""
    keys = current.select(key).distinct().join(fresh_keys.select(key), key, "left_anti").select(F.col(key).alias("__key"))
    if keys.count() <= MOST_SENT:
        keys = F.broadcast(keys)
    return current.join(keys, F.col(key).eqNullSafe(F.col("__key")), "left_semi")


def merge_by_key(current: DataFrame, fresh: DataFrame, key: str,
                 fresh_keys: DataFrame | None = None) -> DataFrame:
    """Upsert ``fresh`` into ``current`` by ``key``, with a ``__change`` column that is
    'inserted', 'replaced', 'unchanged' or 'kept' (only in ``current``).

    Given ``fresh_keys``, a table with the keys of ``fresh`` that is cheap to read, the result has no
    ``__change`` column and no document is shuffled to be compared."""
    cols = current.columns
    if fresh_keys is not None:
        return fresh.select(*cols).unionAll(_kept(current, key, fresh_keys))
    old = current.select(F.col(key).alias("__key"), F.struct(*cols).alias("__old"))
    new = fresh.select(F.col(key).alias("__key"), F.struct(*cols).alias("__new"))
    joined = old.join(new, "__key", "full_outer")
    change = (F.when(F.col("__old").isNull(), F.lit("inserted"))
              .when(F.col("__new").isNull(), F.lit("kept"))
              .when(F.col("__old").eqNullSafe(F.col("__new")), F.lit("unchanged"))
              .otherwise(F.lit("replaced")))
    doc = F.coalesce(F.col("__new"), F.col("__old"))
    return joined.select(doc.alias("__doc"), change.alias("__change")).select("__doc.*", "__change")


def merge_orders_collection(spark: SparkSession, tables: SalesTables, collection_path: str) -> DataFrame:
    """Merge the orders documents of the current tables into the orders collection at
    ``collection_path`` and return the merged collection as written."""
    fresh = orders_collection(tables.order_headers, tables.order_details, tables.payments)
    merged = merge_by_key(read_collection(spark, collection_path), fresh, "orderNumber", tables.order_headers)
    write_collection(merged, collection_path)
    return read_collection(spark, collection_path)

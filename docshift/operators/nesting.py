"""Operators between flat tables and nested documents.

Every operator is a composition of built-in DataFrame operations. Lists are built by grouping
the child side on its key first and joining one row per key afterwards, so each child row is
shuffled once and a parent never rescans its children. Lists are sorted so that documents are
deterministic and a rerun writes the same bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def _empty_like(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    assert isinstance(dtype, ArrayType)
    return F.array().cast(dtype)


def collect_items(child: DataFrame, key: str, name: str,
                  item_columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key value of ``child`` with the list of its rows (key removed) as ``name``.

    Repeated child rows stay repeated in the list; rows with a null key are dropped."""
    items = list(item_columns) if item_columns is not None else [c for c in child.columns if c != key]
    return (child.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct(*items))).alias(name)))


def embed_many(parent: DataFrame, child: DataFrame, key: str, name: str,
               parent_key: str | None = None,
               item_columns: Sequence[str] | None = None) -> DataFrame:
    """Attach to every parent row the list of child rows whose ``key`` equals the parent's
    ``parent_key`` (default: the same name). A parent without children gets ``[]``, never null.

    Several parents may share a key; each then receives the whole list (the shape of payments
    embedded in every order of their customer)."""
    pkey = parent_key or key
    lists = collect_items(child, key, name, item_columns)
    alias = f"__{name}_key"
    lists = lists.withColumnRenamed(key, alias)
    joined = parent.join(lists, parent[pkey] == lists[alias], "left")
    return joined.select(*[parent[c] for c in parent.columns],
                         F.coalesce(lists[name], _empty_like(lists, name)).alias(name))


def embed_one(parent: DataFrame, dim: DataFrame, key: str, name: str,
              parent_key: str | None = None) -> DataFrame:
    """Attach to every parent row the record of the ``dim`` row whose ``key`` matches, or null.

    If several ``dim`` rows share a key, the smallest record (by its columns in order) is taken,
    so the result is deterministic and a parent never multiplies."""
    pkey = parent_key or key
    alias = f"__{name}_key"
    records = (dim.where(F.col(key).isNotNull())
               .groupBy(F.col(key).alias(alias))
               .agg(F.min(F.struct(*dim.columns)).alias(name)))
    joined = parent.join(records, parent[pkey] == records[alias], "left")
    return joined.select(*[parent[c] for c in parent.columns], records[name])


def lookup(df: DataFrame, foreign: DataFrame, local_field: str, foreign_field: str,
           name: str) -> DataFrame:
    """Attach to each row the list of all ``foreign`` rows whose ``foreign_field`` equals the
    row's ``local_field`` (whole foreign rows, key included); ``[]`` when none match."""
    return embed_many(df, foreign, foreign_field, name, parent_key=local_field,
                      item_columns=foreign.columns)


def lookup_by_keys(df: DataFrame, row_key: str, keys: str, foreign: DataFrame,
                   foreign_field: str, name: str,
                   item_columns: Sequence[str] | None = None) -> DataFrame:
    """Attach to each row the foreign rows whose ``foreign_field`` is any element of the list
    column ``keys``; each foreign row appears once even if its key is listed twice.

    The list is exploded into (row, key) pairs, equi-joined to the foreign side and regrouped by
    the row's own unique ``row_key``; a join on ``array_contains`` would be a nested loop."""
    items = list(item_columns) if item_columns is not None else foreign.columns
    pairs = (df.select(F.col(row_key).alias("__row"),
                       F.explode(F.array_distinct(F.col(keys))).alias("__key")))
    matched = (pairs.join(foreign, pairs["__key"] == foreign[foreign_field], "inner")
               .groupBy("__row")
               .agg(F.sort_array(F.collect_list(F.struct(*[foreign[c] for c in items]))).alias(name)))
    joined = df.join(matched, df[row_key] == matched["__row"], "left")
    return joined.select(*[df[c] for c in df.columns],
                         F.coalesce(matched[name], _empty_like(matched, name)).alias(name))


def lookup_flat(df: DataFrame, foreign: DataFrame, local_field: str, foreign_field: str,
                name: str, keep_unmatched: bool = False) -> DataFrame:
    """A lookup immediately unwound: one output row per matching foreign row, carried as the
    record column ``name``. Without ``keep_unmatched`` rows with no match are dropped; with it
    they are kept once with a null record. No intermediate list is built."""
    alias = f"__{name}_key"
    records = foreign.select(F.col(foreign_field).alias(alias), F.struct(*foreign.columns).alias(name))
    how = "left" if keep_unmatched else "inner"
    joined = df.join(records, df[local_field] == records[alias], how)
    return joined.select(*[df[c] for c in df.columns], records[name])


def unwind(df: DataFrame, path: str, keep_empty: bool = False) -> DataFrame:
    """One row per element of the list column ``path``, which is replaced by the element.

    Without ``keep_empty`` rows whose list is empty or null disappear; with it they are kept
    once with a null element. Unwinding two sibling lists in turn gives their cross product."""
    explode = F.explode_outer if keep_empty else F.explode
    return df.select(*[explode(F.col(c)).alias(c) if c == path else F.col(c) for c in df.columns])


def unwind_items(df: DataFrame, path: str, keep: Sequence[str],
                 keep_empty: bool = False) -> DataFrame:
    """Flatten a list of records: the ``keep`` columns of the document plus the fields of each
    item as top-level columns."""
    exploded = unwind(df.select(*keep, path), path, keep_empty)
    fields = exploded.schema[path].dataType.fieldNames()
    return exploded.select(*keep, *[F.col(path)[f].alias(f) for f in fields])


def natural_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on every column name the two sides share, each shared column kept once and
    first, then the other columns of the left and of the right side. Nulls match nothing."""
    common = [c for c in left.columns if c in right.columns]
    if not common:
        raise ValueError("natural join needs at least one shared column")
    return left.join(right, on=common, how="inner")

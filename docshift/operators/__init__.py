"""Relational and nested-data operators built from DataFrame operations."""

from docshift.operators.nesting import (
    collect_items,
    embed_many,
    embed_one,
    lookup,
    lookup_by_keys,
    lookup_flat,
    natural_join,
    unwind,
    unwind_items,
)

__all__ = [
    "collect_items",
    "embed_many",
    "embed_one",
    "lookup",
    "lookup_by_keys",
    "lookup_flat",
    "natural_join",
    "unwind",
    "unwind_items",
]

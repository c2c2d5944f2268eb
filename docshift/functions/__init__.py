"""Column expressions shared by the reports: money arithmetic and list folds.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from docshift.model import TOTAL


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_value(quantity: str | Column = "quantityOrdered",
               price: str | Column = "priceEach") -> Column:
    """Value of an order line: quantity times unit price, exact in decimal."""
    return col_(quantity) * col_(price)


def total(c: str | Column) -> Column:
    """Exact money total widened to decimal(38,2); null stays null."""
    return col_(c).cast(TOTAL)


def sum_or_zero(c: str | Column) -> Column:
    """Aggregate sum that is 0, not null, when there is nothing to add."""
    return F.coalesce(F.sum(col_(c)), F.lit(0)).cast(TOTAL)


def zero_if_null(c: str | Column, zero: Column | None = None) -> Column:
    return F.coalesce(col_(c), zero if zero is not None else F.lit(0))


def at_least_one(c: str | Column) -> Column:
    """max(1, c): the number of rows an outer join or preserving unwind keeps for c matches."""
    return F.greatest(F.lit(1).cast("bigint"), col_(c).cast("bigint"))


def array_size(arr: str | Column, field: str | None = None) -> Column:
    """Length of a list as bigint; 0 for an empty list and for a missing one.

    For a list of records, naming one ``field`` measures the list of that field alone, so the
    scan reads one nested column instead of every field of the records."""
    target = F.col(f"{arr}.{field}") if field and isinstance(arr, str) else col_(arr)
    return F.when(target.isNull(), F.lit(0)).otherwise(F.size(target)).cast("bigint")


def _sum_items(values: Column) -> Column:
    zero = F.lit(0).cast(TOTAL)
    return F.coalesce(
        F.aggregate(values, zero, lambda acc, x: (acc + F.coalesce(x, zero)).cast(TOTAL)), zero)


def array_sum(arr: str | Column, item: Callable[[Column], Column]) -> Column:
    """Sum of ``item(x)`` over the elements of a list, exact in decimal(38,2); 0 for [] or null.

    The accumulator and every step are pinned to decimal(38,2), because a decimal fold would
    otherwise widen its type at each step and fail analysis."""
    return _sum_items(F.transform(col_(arr), item))


def array_field_sum(arr: str, field: str) -> Column:
    """Sum of one field over the items of a list of records; only that field is read."""
    return _sum_items(F.col(f"{arr}.{field}"))


def array_line_value(arr: str = "orderDetails") -> Column:
    """Total value (quantity × unit price) of a list of order-line records, reading only those
    two fields."""
    values = F.zip_with(F.col(f"{arr}.quantityOrdered"), F.col(f"{arr}.priceEach"), lambda q, p: q * p)
    return _sum_items(values)


def array_fields(arr: str, *fields: str) -> Column:
    """The list of records narrowed to the named fields, for exploding without reading the
    other fields."""
    return F.arrays_zip(*[F.col(f"{arr}.{f}") for f in fields])


def array_count(arr: str | Column, predicate: Callable[[Column], Column]) -> Column:
    """Number of items of a list for which ``predicate`` holds; 0 for [] or null. The
    predicate may read other columns of the same row."""
    kept = F.filter(col_(arr), predicate)
    return F.when(kept.isNull(), F.lit(0)).otherwise(F.size(kept)).cast("bigint")


def differs(a: str | Column, b: str | Column) -> Column:
    """Two-valued inequality, as a document store evaluates it: null differs from a value
    and equals null."""
    return ~col_(a).eqNullSafe(col_(b))

"""Profiles of tables before they are migrated: gaps, distinct values, range and most frequent value of every column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from docshift.model import TOTAL


def _cell(table: str, df: DataFrame, name: str) -> Column:
    """A column's value as text, and as a number to order it by unless it is text itself."""
    kind, value = df.schema[name].dataType, F.col(f"`{name}`")
    place = F.lit(None) if isinstance(kind, StringType) else F.unix_date(value) if isinstance(kind, DateType) else value
    return F.struct(F.lit(table).alias("tableName"), F.lit(name).alias("columnName"), F.lit(isinstance(kind, StringType)).alias("isText"),
                    place.cast(TOTAL).alias("place"), value.cast("string").alias("shown"))


def column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table, for columns of text, dates, whole numbers and money.

    Values are compared exactly; text is ordered by character code, the rest by value. Of several most frequent values
    the smallest is shown. A column without values has null in `smallest`, `largest` and `mostFrequent`, also when its
    table is empty.

    Equal values are counted per task before the one shuffle that all columns share, so frequent values cost no more
    than rare ones. What remains is one row per distinct value, and each task reduces those to one row per column.
    """
    cells = None
    for table, df in tables.items():
        own = df.select(F.inline(F.array(*[_cell(table, df, name) for name in df.columns])))
        cells = own if cells is None else cells.unionByName(own)
    counts = cells.groupBy("tableName", "columnName", "isText", "place", "shown").agg(F.count(F.lit(1)).alias("n"))
    given, value = F.col("shown").isNotNull(), F.struct("place", "shown")
    found = counts.groupBy("tableName", "columnName").agg(
        F.sum("n").alias("rowCount"),
        F.sum(F.when(~given, F.col("n"))).alias("nulls"),
        F.sum(F.when(F.col("isText") & (F.trim("shown") == ""), F.col("n"))).alias("blanks"),
        F.count_if(given).alias("distinctValues"),
        F.min(F.when(given, value)).alias("least"),
        F.max(F.when(given, value)).alias("most"),
        F.min(F.when(given, F.struct((-F.col("n")).alias("n"), "place", "shown"))).alias("often"))
    names = [F.struct(F.lit(t).alias("tableName"), F.lit(c).alias("columnName")) for t, df in tables.items() for c in df.columns]
    every = cells.sparkSession.range(1).select(F.inline(F.array(*names)))

    def number(column: str | Column) -> Column:
        return F.coalesce(column, F.lit(0)).cast("bigint")

    return every.join(found, ["tableName", "columnName"], "left").select(
        "tableName", "columnName", *[number(F.col(c)).alias(c) for c in ("rowCount", "nulls", "blanks", "distinctValues")],
        F.col("least.shown").alias("smallest"), F.col("most.shown").alias("largest"),
        F.col("often.shown").alias("mostFrequent"), number(-F.col("often.n")).alias("mostFrequentRows"))

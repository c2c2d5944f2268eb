"""Reading the relational sales tables.

Tables are read whole with their declared types: every declared column must be present and is
cast to its declared type, and any further column the source carries passes through unchanged.
Parquet is the landing format; a JDBC reader covers extraction from an operational database.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docshift.model import SOURCE_SCHEMAS


def conform(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Cast the declared columns of ``df`` to their declared types, keeping column order and
    passing undeclared columns through. A missing declared column is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing declared columns {missing}")
    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for name in df.columns:
        if name in declared and df.schema[name].dataType != declared[name]:
            cols.append(F.col(name).cast(declared[name]).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one sales table from ``<source_dir>/<name>.parquet`` with its declared schema."""
    return conform(spark.read.parquet(table_path(source_dir, name)), SOURCE_SCHEMAS[name], name)


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str,
                    properties: dict[str, str] | None = None, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """Read one sales table from a database over JDBC, split into ranges of a numeric key so
    that executors read in parallel, and conform it to its declared schema."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return conform(reader.load(), SOURCE_SCHEMAS[name], name)


@dataclass(frozen=True)
class SalesTables:
    """The seven relational tables the migration and the reports read."""

    offices: DataFrame
    employees: DataFrame
    customers: DataFrame
    products: DataFrame
    order_headers: DataFrame
    order_details: DataFrame
    payments: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SOURCE_SCHEMAS}


def read_sales_tables(spark: SparkSession, source_dir: str) -> SalesTables:
    return SalesTables(**{name: read_table(spark, source_dir, name) for name in SOURCE_SCHEMAS})


def read_query(spark: SparkSession, tables: SalesTables | Mapping[str, DataFrame], sql: str,
               args: Mapping[str, Any] | None = None) -> DataFrame:
    """Answer a SQL query over ``tables``, each visible in it under its own name.

    Names are bound inside the query alone: nothing is registered in the session, so two callers
    may use one name for different tables, and views and tables of the session with these names
    stay as they are but are hidden. The text must be one query (a final semicolon is allowed);
    statements that create, change or drop something are rejected. Values that come from outside
    belong into ``args``, which fills named markers such as ``:country`` without pasting text."""
    by_name = tables.as_dict() if isinstance(tables, SalesTables) else tables
    frames = {f"table{i}": df for i, df in enumerate(by_name.values())}
    named = ", ".join(f"`{name}` AS (SELECT * FROM {{{marker}}})" for name, marker in zip(by_name, frames))
    query = sql.rstrip("; \n\t").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {named} (\n{query}\n)", args=dict(args or {}), **frames)

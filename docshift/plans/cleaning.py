"""One spelling for every country and product line, and cleaned copies of the source tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from docshift.functions import col_
from docshift.model import ORDER_DETAILS, SOURCE_SCHEMAS
from docshift.sources.collections import read_collection, write_collection
from docshift.sources.tables import SalesTables

# Countries that the tables also name in their own language: that name, then the one to use.
COUNTRY_NAMES = {"DEUTSCHLAND": "GERMANY", "ESPAÑA": "SPAIN"}


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def clean_country(c: str | Column) -> Column:
    """The one name of a country: without full stops and outer white space, in upper case, and in
    English for the names above. A clean name stays as it is, and so does null."""
    name = F.upper(_trimmed(F.replace(col_(c), F.lit("."), F.lit(""))))
    for other, used in COUNTRY_NAMES.items():
        name = F.when(name == other, used).otherwise(name)
    return name


def clean_country_sql(expr: str) -> str:
    """The same name as a SQL expression."""
    name = f"upper(regexp_replace(replace({expr}, '.', ''), '^\\s+|\\s+$', '', 'g'))"
    cases = " ".join(f"WHEN '{other}' THEN '{used}'" for other, used in COUNTRY_NAMES.items())
    return f"CASE {name} {cases} ELSE {name} END"


def country_spellings(customers: DataFrame, offices: DataFrame) -> DataFrame:
    """Every spelling of a country in either table, the name it stands for, and how many rows of
    each table have exactly that spelling. Both tables are counted in one pass each, per task first."""
    def spelled(df: DataFrame, in_customers: int) -> DataFrame:
        return df.select(F.col("country").alias("spelling"), F.lit(in_customers).alias("c"), F.lit(1 - in_customers).alias("o"))

    both = spelled(customers, 1).unionAll(spelled(offices, 0)).where("spelling is not null")
    return both.groupBy("spelling").agg(F.sum("c").alias("customerRows"), F.sum("o").alias("officeRows")).select(
        "spelling", clean_country("spelling").alias("country"), "customerRows", "officeRows")


COUNTRY_SPELLINGS_SQL = f"""
SELECT spelling, {clean_country_sql('spelling')} AS country,
       CAST(sum(c) AS BIGINT) AS customerRows, CAST(sum(1 - c) AS BIGINT) AS officeRows
FROM (SELECT country AS spelling, 1 AS c FROM customers UNION ALL SELECT country, 0 FROM offices)
WHERE spelling IS NOT NULL GROUP BY spelling
"""


def clean_product_line(c: str | Column) -> Column:
    """A product line without outer white space, each word with a capital and small letters."""
    return F.initcap(_trimmed(col_(c)))


SENT_TWICE = ("order_details", "payments")
RENAMED = {"customers": ("country", clean_country), "offices": ("country", clean_country),
           "products": ("productLine", clean_product_line)}


def clean_table(name: str, df: DataFrame, order_headers: DataFrame) -> DataFrame:
    """One source table cleaned, with ``copies`` (rows that became this one), ``changed`` (whether a
    value did) and ``aside`` (whether the row is a line without an order)."""
    columns: list[str | Column] = list(df.columns)
    copies, changed, aside = F.lit(1).alias("copies"), F.lit(False), F.lit(False)
    if name in SENT_TWICE:
        df, copies = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")), F.col("copies")
    if name == "order_details":
        known = order_headers.select(F.col("orderNumber").alias("known")).distinct()
        df, aside = df.join(known, df["orderNumber"] == known["known"], "left"), F.col("known").isNull()
    if name in RENAMED:
        column, clean = RENAMED[name]
        changed = ~clean(column).eqNullSafe(F.col(column))
        columns = [clean(c).alias(c) if c == column else c for c in columns]
    return df.select(*columns, copies, changed.alias("changed"), aside.alias("aside"))


def clean_sales_tables(spark: SparkSession, tables: SalesTables, target: str) -> DataFrame:
    """Write a cleaned copy of every source table under ``target`` and report what each rule did.

    Of identical order lines and payments one stays; lines whose order does not exist are set aside;
    countries and product lines get one spelling. ``read_cleaned`` and ``read_set_aside`` read the
    result. Each table is read once: its rows are counted by the tasks that write them, after the
    last shuffle, where Spark counts a repeated task once."""
    def write(name: str) -> tuple:
        seen = Observation()
        rows = clean_table(name, getattr(tables, name), tables.order_headers).observe(
            seen, F.sum("copies").alias("read"), F.sum(F.col("copies") - 1).alias("repeats"),
            F.count_if("aside").alias("aside"), F.count_if(~F.col("aside")).alias("written"), F.count_if("changed").alias("changed"))
        if name == "order_details":
            write_collection(rows.drop("copies", "changed"), f"{target}/{name}", partition_by=("aside",))
        else:
            write_collection(rows.drop("copies", "changed", "aside"), f"{target}/{name}")
        return name, *[seen.get.get(n) or 0 for n in ("read", "repeats", "aside", "written", "changed")]

    with ThreadPoolExecutor(max_workers=len(SOURCE_SCHEMAS)) as pool:
        counts = list(pool.map(write, SOURCE_SCHEMAS))
    return spark.createDataFrame(counts, "tableName string, rowsRead bigint, repeatsRemoved bigint, rowsSetAside bigint,"
                                         " rowsWritten bigint, valuesChanged bigint")


def _lines(spark: SparkSession, target: str) -> DataFrame:
    return read_collection(spark, f"{target}/order_details", StructType([*ORDER_DETAILS.fields, StructField("aside", BooleanType())]))


def read_cleaned(spark: SparkSession, target: str) -> SalesTables:
    """The seven tables as ``clean_sales_tables`` wrote them."""
    found = {name: read_collection(spark, f"{target}/{name}") for name in SOURCE_SCHEMAS if name != "order_details"}
    return SalesTables(order_details=_lines(spark, target).where("not aside").drop("aside"), **found)


def read_set_aside(spark: SparkSession, target: str) -> DataFrame:
    """The order lines whose order does not exist."""
    return _lines(spark, target).where("aside").drop("aside")

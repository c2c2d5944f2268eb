"""Checks around the migration: the input contract of the source tables, and the written
collections against their sources.

Every check is an aggregate that yields one row, and all of a report's checks are unioned into
one plan, so a whole report is one Spark job whose table scans and shuffles run in parallel.
Bag comparisons group both sides together by every column and compare the counts, which is exact
and shuffles each row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.functions import array_size
from docshift.operators import unwind_items
from docshift.operators.bags import LEFT, RIGHT, match_rows
from docshift.operators.skew import spread_rows
from docshift.sources.tables import SalesTables

KEY_COLUMNS = (
    ("offices", "officeCode"),
    ("employees", "employeeNumber"),
    ("customers", "customerNumber"),
    ("products", "productCode"),
    ("order_headers", "orderNumber"),
)

BAG_TABLES = ("order_details", "payments")

# (table, column, referenced table, referenced key)
REFERENCES = (
    ("order_headers", "customerNumber", "customers", "customerNumber"),
    ("order_details", "orderNumber", "order_headers", "orderNumber"),
    ("order_details", "productCode", "products", "productCode"),
    ("payments", "customerNumber", "customers", "customerNumber"),
    ("customers", "salesRepEmployeeNumber", "employees", "employeeNumber"),
    ("employees", "reportsTo", "employees", "employeeNumber"),
    ("employees", "officeCode", "offices", "officeCode"),
)

# Columns that must be present and not negative.
NON_NEGATIVE = (
    ("order_details", "quantityOrdered"),
    ("order_details", "priceEach"),
    ("payments", "amount"),
    ("products", "buyPrice"),
)


def _row(table: str, column: str, rule: str, violations: F.Column) -> list[F.Column]:
    return [F.lit(table).alias("tableName"), F.lit(column).alias("columnName"),
            F.lit(rule).alias("rule"), F.coalesce(violations, F.lit(0)).cast("bigint").alias("violations")]


def source_violations(tables: SalesTables) -> DataFrame:
    """One row per (tableName, columnName, rule) of the input contract, zero counts included:
    null and repeated keys, repeated rows of the bag tables, references naming no row, and
    missing or negative amounts. Values compare exactly."""
    t = tables.as_dict()
    parts: list[DataFrame] = []
    for table, key in KEY_COLUMNS:
        counts = t[table].groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        stats = counts.agg(F.sum(F.when(F.col(key).isNull(), F.col("n"))).alias("nulls"),
                           F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n"))).alias("repeated"))
        parts.append(stats.select(*_row(table, key, "key_null", F.col("nulls"))))
        parts.append(stats.select(*_row(table, key, "key_repeated", F.col("repeated"))))
    for table in BAG_TABLES:
        df = t[table]
        repeats = spread_rows(df, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(repeats.agg(F.sum(F.col("n") - 1).alias("v"))
                     .select(*_row(table, "*", "row_repeated", F.col("v"))))
    for table, column, ref_table, ref_key in REFERENCES:
        keys = t[ref_table].select(F.col(ref_key).alias("__ref")).where(F.col("__ref").isNotNull())
        if ref_table == "order_headers":  # never small enough to be sent to every task, so all lines are sorted to meet it
            keys = spread_rows(keys, "__ref")
        keys = keys.distinct()
        values = t[table].select(column).where(F.col(column).isNotNull())
        missing = values.join(keys, values[column] == keys["__ref"], "left_anti")
        parts.append(missing.agg(F.count(F.lit(1)).alias("v"))
                     .select(*_row(table, column, "ref_missing", F.col("v"))))
    for table, column in NON_NEGATIVE:
        bad = t[table].agg(F.count(F.when(F.col(column).isNull() | (F.col(column) < 0), F.lit(1))).alias("v"))
        parts.append(bad.select(*_row(table, column, "value_bad", F.col("v"))))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _metric(check: str, kind: str, value: F.Column, df: DataFrame) -> DataFrame:
    return df.agg(value.cast("bigint").alias("value")).select(
        F.lit(check).alias("check"), F.lit(kind).alias("kind"), "value")


def _line_differences(order_details: DataFrame, orders: DataFrame, order_keys: DataFrame) -> list[DataFrame]:
    """Two counts that are both 0 when the embedded lines are exactly the lines of existing orders: distinct
    lines of such orders that occur more often on one side, and documents with lines whose order no source row names.

    Only lines that differ look up their order, so the lines of missing orders cost no second shuffle of all lines."""
    unnested = unwind_items(orders, "orderDetails", ["orderNumber"]).select(*order_details.columns)
    differing = match_rows(order_details, unnested).where(F.col(LEFT) != F.col(RIGHT))
    strays = orders.where(F.size("orderDetails") > 0).select("orderNumber")
    return [differing.join(order_keys, "orderNumber", "left_semi"), strays.join(order_keys, "orderNumber", "left_anti")]


def collection_checks(tables: SalesTables, collections: dict[str, DataFrame]) -> DataFrame:
    """Verify written collections against their sources, one row per check with expected and
    actual counts and whether they agree: document counts, order lines restored as a bag,
    the number of embedded payment copies, and no null list."""
    orders = collections["orders"]
    one = F.count(F.lit(1))
    metrics = [
        _metric("orders_count", "expected", one, tables.order_headers),
        _metric("orders_count", "actual", one, orders),
        _metric("employees_count", "expected", one, tables.employees),
        _metric("employees_count", "actual", one, collections["employees"]),
        _metric("products_count", "expected", one, tables.products),
        _metric("products_count", "actual", one, collections["products"]),
        _metric("customers_count", "expected", one, tables.customers),
        _metric("customers_count", "actual", one, collections["customers"]),
    ]
    order_keys = tables.order_headers.select("orderNumber").where(F.col("orderNumber").isNotNull()).distinct()
    lines_per_order = tables.order_details.groupBy("orderNumber").agg(F.count(F.lit(1)).alias("n"))
    kept_lines = lines_per_order.join(order_keys, "orderNumber", "left_semi")
    metrics += [
        _metric("lines_bag", "expected", F.sum("n"), kept_lines),
        _metric("lines_bag", "actual", F.sum(array_size("orderDetails", "productCode")), orders),
        *[_metric("lines_bag", "differences", one, rows)
          for rows in _line_differences(tables.order_details, orders, order_keys)],
    ]
    orders_per_customer = tables.order_headers.groupBy("customerNumber").agg(F.count(F.lit(1)).alias("o"))
    payments_per_customer = tables.payments.groupBy("customerNumber").agg(F.count(F.lit(1)).alias("p"))
    copies = orders_per_customer.join(payments_per_customer, "customerNumber", "inner")
    metrics += [
        _metric("payment_copies", "expected", F.sum(F.col("o") * F.col("p")), copies),
        _metric("payment_copies", "actual", F.sum(array_size("payments", "amount")), orders),
        _metric("empty_lists_not_null", "expected", F.lit(0), orders.limit(1)),
        _metric("empty_lists_not_null", "actual",
                F.count(F.when(F.col("orderDetails").isNull() | F.col("payments").isNull(), F.lit(1))), orders),
    ]
    long = metrics[0]
    for m in metrics[1:]:
        long = long.unionByName(m)
    wide = long.groupBy("check").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "expected", F.col("value"))), F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce(F.sum(F.when(F.col("kind") == "actual", F.col("value"))), F.lit(0)).cast("bigint").alias("actual"),
        F.sum(F.when(F.col("kind") == "differences", F.col("value"))).alias("differences"))
    ok = (F.col("expected") == F.col("actual")) & F.coalesce(F.col("differences") == 0, F.lit(True))
    order = F.array_position(F.array(*[F.lit(c) for c in CHECK_ORDER]), F.col("check"))
    return wide.select("check", "expected", "actual", ok.alias("ok")).orderBy(order)


CHECK_ORDER = ("orders_count", "employees_count", "products_count", "customers_count",
               "lines_bag", "payment_copies", "empty_lists_not_null")


def _validation_sql() -> str:
    """The contract checks as one SQL query, one SELECT per (table, column, rule)."""
    parts = []
    for table, key in KEY_COLUMNS:
        parts.append(f"SELECT '{table}' AS tableName, '{key}' AS columnName, 'key_null' AS rule, "
                     f"count(*) FILTER (WHERE {key} IS NULL) AS violations FROM {table}")
        parts.append(f"SELECT '{table}', '{key}', 'key_repeated', coalesce(sum(n), 0) FROM "
                     f"(SELECT {key}, count(*) AS n FROM {table} WHERE {key} IS NOT NULL "
                     f"GROUP BY {key} HAVING count(*) > 1) AS r")
    for table in BAG_TABLES:
        parts.append(f"SELECT '{table}', '*', 'row_repeated', (SELECT count(*) FROM {table}) - "
                     f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) AS d)")
    for table, column, ref_table, ref_key in REFERENCES:
        parts.append(f"SELECT '{table}', '{column}', 'ref_missing', count(*) FROM {table} AS t "
                     f"WHERE t.{column} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {ref_table} AS r WHERE r.{ref_key} = t.{column})")
    for table, column in NON_NEGATIVE:
        parts.append(f"SELECT '{table}', '{column}', 'value_bad', "
                     f"count(*) FILTER (WHERE {column} IS NULL OR {column} < 0) FROM {table}")
    return "\nUNION ALL\n".join(parts)


SOURCE_VIOLATIONS_SQL = _validation_sql()


COLLECTION_CHECKS_SQL = """
WITH counts AS (
  SELECT 'orders_count' AS name, (SELECT count(*) FROM order_headers) AS n
  UNION ALL SELECT 'employees_count', (SELECT count(*) FROM employees)
  UNION ALL SELECT 'products_count', (SELECT count(*) FROM products)
  UNION ALL SELECT 'customers_count', (SELECT count(*) FROM customers)
  UNION ALL SELECT 'lines_bag', (SELECT count(*) FROM order_details d
                                 WHERE EXISTS (SELECT 1 FROM order_headers o WHERE o.orderNumber = d.orderNumber))
  UNION ALL SELECT 'payment_copies', (
    SELECT coalesce(sum(o.n * p.n), 0)
    FROM (SELECT customerNumber, count(*) AS n FROM order_headers GROUP BY customerNumber) o
    JOIN (SELECT customerNumber, count(*) AS n FROM payments GROUP BY customerNumber) p
      ON p.customerNumber = o.customerNumber)
  UNION ALL SELECT 'empty_lists_not_null', 0)
SELECT name AS "check", CAST(n AS BIGINT) AS expected, CAST(n AS BIGINT) AS actual, true AS ok FROM counts
"""

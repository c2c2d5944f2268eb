"""The relational-to-document migration.

Seven tables become four collections: ``products`` and ``customers`` unchanged, ``orders`` with
its lines and its customer's payments embedded as lists, and ``employees`` with its office
embedded as a record.

Plan at scale: lines are grouped by orderNumber once (one shuffle of order_details) and joined
to the headers; the result is then shuffled by customerNumber once and joined to the payments
already grouped per customer. Payments go last because every order of a customer receives a
copy of that customer's list, so the widest rows are produced by the final join and written
straight out without another shuffle. A very active customer would put all its documents into one
task, and adaptive execution does not split a join with a grouped side; so customers with over a
thousandth of all orders have theirs spread over several tasks, each with its own copy of the payments.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.model import COLLECTION_NAMES, EMPLOYEES_COLLECTION, ORDERS_COLLECTION, SOURCE_SCHEMAS
from docshift.operators import collect_items, embed_many, embed_one
from docshift.operators.skew import salted_join
from docshift.session import shared_dir
from docshift.sources import storage
from docshift.sources.collections import current_version, read_collection, write_collection
from docshift.sources.tables import SalesTables, read_sales_tables


def orders_collection(order_headers: DataFrame, order_details: DataFrame,
                      payments: DataFrame, spread: bool = True) -> DataFrame:
    """One document per order_headers row with ``orderDetails`` (its lines, order number
    removed, repeats kept) and ``payments`` (every payment of its customer, customer number
    removed). Both lists are ``[]`` when empty. Lines of missing orders and payments of
    customers without orders appear nowhere. Without ``spread`` no pass looks for very active
    customers, which suits small updates."""
    with_lines = embed_many(order_headers, order_details, "orderNumber", "orderDetails")
    if not spread:
        return embed_many(with_lines, payments, "customerNumber", "payments")
    lists = collect_items(payments, "customerNumber", "payments")
    documents = salted_join(with_lines, lists, "customerNumber", "left", share=0.001,
                            counted=order_headers, spread_by=["orderNumber"])
    none = F.array().cast(lists.schema["payments"].dataType)
    return documents.select(*with_lines.columns, F.coalesce("payments", none).alias("payments"))


def employees_collection(employees: DataFrame, offices: DataFrame) -> DataFrame:
    """One document per employee with ``office``, the record of its office or null."""
    return embed_one(employees, offices, "officeCode", "office")


def build_collections(tables: SalesTables) -> dict[str, DataFrame]:
    """The four collections as lazy DataFrames."""
    return {
        "products": tables.products,
        "customers": tables.customers,
        "orders": orders_collection(tables.order_headers, tables.order_details, tables.payments),
        "employees": employees_collection(tables.employees, tables.offices),
    }


COLLECTION_SCHEMAS = {
    "products": SOURCE_SCHEMAS["products"],
    "customers": SOURCE_SCHEMAS["customers"],
    "orders": ORDERS_COLLECTION,
    "employees": EMPLOYEES_COLLECTION,
}


def write_collections(spark: SparkSession, tables: SalesTables, target_dir: str,
                      fmt: str = "parquet") -> DataFrame:
    """Write the four collections under ``target_dir`` (one committed version each) and return
    one row per collection with the number of documents written.

    Each collection is a new committed version, so a rerun replaces rather than appends, and a
    stopped run leaves no partial collection visible to readers. The four writes are
    independent Spark jobs submitted together, so the small copies run beside the orders job."""
    collections = build_collections(tables)

    def write(name: str) -> tuple[str, int]:
        write_collection(collections[name], f"{target_dir}/{name}", fmt)
        schema = COLLECTION_SCHEMAS[name] if fmt == "json" else None
        return name, read_collection(spark, f"{target_dir}/{name}", schema, fmt).count()

    with ThreadPoolExecutor(max_workers=len(collections)) as pool:
        counts = list(pool.map(write, collections))
    return spark.createDataFrame(counts, "collection string, documents bigint")


def read_collections(spark: SparkSession, target_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read the newest committed version of each of the four collections; JSON Lines are read
    with the declared schemas, never inferred ones."""
    schemas = COLLECTION_SCHEMAS if fmt == "json" else {}
    return {name: read_collection(spark, f"{target_dir}/{name}", schemas.get(name), fmt)
            for name in COLLECTION_NAMES}


def collections_dir(spark: SparkSession, source_dir: str) -> str:
    """Where the collections migrated from ``source_dir`` live under the shared folder; the
    name changes whenever any source file changes."""
    digest = hashlib.sha1(storage.fingerprint(spark, source_dir).encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/collections/{digest}"


def ensure_collections(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Collections migrated from the tables in ``source_dir``: reuse the committed ones for the
    same source files, migrating first if any collection is missing."""
    target = collections_dir(spark, source_dir)
    if any(current_version(spark, f"{target}/{name}") is None for name in COLLECTION_NAMES):
        write_collections(spark, read_sales_tables(spark, source_dir), target)
    return read_collections(spark, target)


# The collections as SQL over the tables, lists in the order ``sort_array`` gives them.
ORDERS_COLLECTION_SQL = """
WITH l AS (
  SELECT orderNumber,
         list({'productCode': productCode, 'quantityOrdered': quantityOrdered,
               'priceEach': priceEach, 'orderLineNumber': orderLineNumber}
              ORDER BY productCode NULLS FIRST, quantityOrdered NULLS FIRST,
                       priceEach NULLS FIRST, orderLineNumber NULLS FIRST) AS orderDetails
  FROM order_details WHERE orderNumber IS NOT NULL GROUP BY orderNumber),
p AS (
  SELECT customerNumber,
         list({'checkNumber': checkNumber, 'paymentDate': paymentDate, 'amount': amount}
              ORDER BY checkNumber NULLS FIRST, paymentDate NULLS FIRST, amount NULLS FIRST) AS payments
  FROM payments WHERE customerNumber IS NOT NULL GROUP BY customerNumber)
SELECT o.orderNumber, o.orderDate, o.requiredDate, o.shippedDate, o.status, o.comments,
       o.customerNumber, coalesce(l.orderDetails, []) AS orderDetails,
       coalesce(p.payments, []) AS payments
FROM order_headers o
LEFT JOIN l ON l.orderNumber = o.orderNumber
LEFT JOIN p ON p.customerNumber = o.customerNumber
"""

EMPLOYEES_COLLECTION_SQL = """
WITH f AS (
  SELECT officeCode, min({'officeCode': officeCode, 'city': city, 'phone': phone, 'state': state,
                          'country': country, 'territory': territory}) AS office
  FROM offices WHERE officeCode IS NOT NULL GROUP BY officeCode)
SELECT e.employeeNumber, e.lastName, e.firstName, e.extension, e.email, e.officeCode, e.reportsTo,
       e.jobTitle, f.office
FROM employees e LEFT JOIN f ON f.officeCode = e.officeCode
"""

DOCUMENTS_WRITTEN_SQL = """
SELECT 'products' AS collection, count(*) AS documents FROM products
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'orders', count(*) FROM order_headers
UNION ALL SELECT 'employees', count(*) FROM employees
"""

"""Runnable jobs: each takes a session and the folder holding the seven sales tables as
``<name>.parquet`` and returns the job's result as a DataFrame, never collected.

Relational reports read the tables. Document reports read the collections migrated from those
tables, migrating them into the shared folder first when no committed copy exists for the same
source files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from docshift.model import ORDERS_COLLECTION, SOURCE_SCHEMAS
from docshift.plans import acceptance, assortment, balances, cleaning, restoration
from docshift.plans import approximate as approx
from docshift.plans import corrected as cor
from docshift.plans import documents as doc
from docshift.plans import extras
from docshift.plans import hierarchy as hier
from docshift.plans import lookups as lk
from docshift.plans import quality as qa
from docshift.plans import relational as rel
from docshift.plans.demand import demand_forecast
from docshift.plans.figures import customer_aggregates
from docshift.plans.incremental import merge_orders_collection
from docshift.plans.migration import (
    collections_dir,
    employees_collection,
    ensure_collections,
    orders_collection,
    write_collections,
)
from docshift.plans.profiles import column_profiles
from docshift.plans.trends import customer_retention, monthly_sales
from docshift.session import scratch_path
from docshift.sources.collections import read_collection, read_json_documents, write_collection
from docshift.sources.tables import read_query, read_sales_tables, read_table


_log = logging.getLogger(__name__)


def _written(spark: SparkSession, df: DataFrame, purpose: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a committed table in a new folder under the shared folder and return it
    read back, so the result is durable and its lineage starts at the written files."""
    path = scratch_path(spark, purpose)
    write_collection(df, path, fmt)
    return read_collection(spark, path, fmt=fmt)


# Relational reports --------------------------------------------------------------------------

def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return rel.customers_without_orders(t.customers, t.order_headers)


def employee_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return rel.employee_sales(t.employees, t.customers, t.order_headers, t.payments)


def office_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return rel.office_sales(t.offices, t.employees, t.customers, t.order_headers, t.payments)


def product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return rel.product_sales(t.products, t.order_details, t.order_headers)


def country_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return rel.country_sales(t.customers, t.order_headers, t.order_details, t.payments)


def line_country_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return rel.line_country_orders(t.products, t.order_details, t.order_headers, t.customers)


def line_country_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return rel.line_country_payments(t.products, t.order_details, t.order_headers, t.customers,
                                     t.payments)


def top_margin_products(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return rel.top_margin_products(t.products, t.order_details)


def loss_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return rel.loss_sales(t.products, t.order_details, t.order_headers, t.customers)


def fanout_overpayers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return rel.fanout_overpayers(t.customers, t.payments, t.order_headers, t.order_details)


def customer_figures(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return customer_aggregates(t.customers, t.order_headers, t.order_details, t.payments)


# Document reports ----------------------------------------------------------------------------

def customers_without_orders_doc(spark: SparkSession, source_dir: str) -> DataFrame:
    c = ensure_collections(spark, source_dir)
    return doc.customers_without_orders_doc(c["customers"], c["orders"])


def employee_sales_doc(spark: SparkSession, source_dir: str) -> DataFrame:
    c = ensure_collections(spark, source_dir)
    return doc.employee_sales_doc(c["employees"], c["customers"], c["orders"])


def office_sales_doc(spark: SparkSession, source_dir: str) -> DataFrame:
    c = ensure_collections(spark, source_dir)
    return doc.office_sales_doc(c["employees"], c["customers"], c["orders"])


def product_sales_doc(spark: SparkSession, source_dir: str) -> DataFrame:
    c = ensure_collections(spark, source_dir)
    return doc.product_sales_doc(c["orders"], c["products"])


def country_sales_doc(spark: SparkSession, source_dir: str) -> DataFrame:
    c = ensure_collections(spark, source_dir)
    return doc.country_sales_doc(c["customers"], c["orders"])


def car_line_orders_doc(spark: SparkSession, source_dir: str) -> DataFrame:
    c = ensure_collections(spark, source_dir)
    return doc.car_line_orders_doc(c["orders"], c["customers"], c["products"])


def line_country_payments_doc(spark: SparkSession, source_dir: str) -> DataFrame:
    c = ensure_collections(spark, source_dir)
    return doc.line_country_payments_doc(c["orders"], c["customers"], c["products"])


def top_margin_products_doc(spark: SparkSession, source_dir: str) -> DataFrame:
    c = ensure_collections(spark, source_dir)
    return doc.top_margin_products_doc(c["orders"], c["products"])


def loss_sales_doc(spark: SparkSession, source_dir: str) -> DataFrame:
    c = ensure_collections(spark, source_dir)
    return doc.loss_sales_doc(c["orders"], c["customers"], c["products"])


def unwound_overpayers_doc(spark: SparkSession, source_dir: str) -> DataFrame:
    c = ensure_collections(spark, source_dir)
    return doc.unwound_overpayers_doc(c["customers"], c["orders"])


def order_document_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    c = ensure_collections(spark, source_dir)
    return doc.order_document_figures(c["orders"])


# Reports without fan-out ---------------------------------------------------------------------

def employee_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return cor.employee_order_value(t.employees, t.customers, t.order_headers, t.order_details)


def office_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return cor.office_order_value(t.offices, t.employees, t.customers, t.order_headers, t.order_details)


def country_true_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return cor.country_true_totals(t.customers, t.order_headers, t.order_details, t.payments)


def real_overpayers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return cor.real_overpayers(t.customers, t.payments, t.order_headers, t.order_details)


def allocated_line_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return cor.allocated_line_payments(t.products, t.order_details, t.order_headers, t.customers,
                                       t.payments)


# Approximate counts --------------------------------------------------------------------------

def product_sales_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return approx.product_sales_approx(t.products, t.order_details, t.order_headers)


def line_country_orders_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return approx.line_country_orders_approx(t.products, t.order_details, t.order_headers, t.customers)


# Lookups, staging joins and the rows the migration loses ---------------------------------------

def customers_with_order_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return lk.customers_with_order_numbers(t.customers, t.order_headers)


def employee_order_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return lk.employee_order_lookup(t.employees, t.customers, t.order_headers)


def payments_with_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return lk.payments_with_orders(t.payments, t.order_headers)


def offices_with_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return lk.offices_with_employees(t.offices, t.employees)


def lines_with_order_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return lk.lines_with_order_columns(t.order_details, t.order_headers)


def payments_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return lk.payments_without_orders(t.payments, t.order_headers)


def offices_without_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return lk.offices_without_employees(t.offices, t.employees)


def unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return lk.unsold_products(t.products, t.order_details)


def employees_without_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return lk.employees_without_customers(t.employees, t.customers)


def enriched_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return lk.enriched_lines(t.order_details, t.order_headers, t.customers, t.products)


def quarantine_orphan_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the lines whose order does not exist to a quarantine table and return it."""
    t = read_sales_tables(spark, source_dir)
    return _written(spark, lk.orphan_lines(t.order_details, t.order_headers), "quarantine/order_details")


# Collections ---------------------------------------------------------------------------------

def migrate_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrate the seven tables into the four collections and return the documents written per
    collection. A rerun writes new committed versions, replacing the previous ones."""
    return write_collections(spark, read_sales_tables(spark, source_dir), collections_dir(spark, source_dir))


def orders_collection_path(spark: SparkSession, source_dir: str) -> str:
    """The stable place of the orders collection built from ``source_dir``."""
    return f"{collections_dir(spark, source_dir)}/orders-only"


def build_orders_collection(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build and write the orders collection at ``target`` (default: a stable place for the
    source folder) and return it read back. Safe to rerun after a stop: only committed
    versions are ever read, so a stopped attempt leaves nothing visible and the rerun
    publishes one complete copy."""
    t = read_sales_tables(spark, source_dir)
    path = target or orders_collection_path(spark, source_dir)
    write_collection(orders_collection(t.order_headers, t.order_details, t.payments), path)
    return read_collection(spark, path)


def merge_into_orders_collection(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Merge the orders documents of the tables in ``source_dir`` into the collection at
    ``target`` by orderNumber and return the merged collection."""
    return merge_orders_collection(spark, read_sales_tables(spark, source_dir), target)


def build_employees_collection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the employees collection; returns it read back."""
    t = read_sales_tables(spark, source_dir)
    return _written(spark, employees_collection(t.employees, t.offices), "employees")


def orders_collection_json(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the orders collection as compressed JSON Lines, whose repeated field names would otherwise
    make up most of the files, and read it back with its declared schema; returns the documents and the
    rejected lines."""
    t = read_sales_tables(spark, source_dir)
    path = scratch_path(spark, "orders-json")
    version = write_collection(orders_collection(t.order_headers, t.order_details, t.payments), path, "json",
                               {"compression": "gzip"})
    return read_json_documents(spark, version, ORDERS_COLLECTION, f"{path}-parsed")


def read_orders_collection_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that parse; the number of those that do not is logged."""
    documents, rejected = orders_collection_json(spark, source_dir)
    _log.info("%d order documents do not parse", rejected.count())
    return documents


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return lk.orders_without_lines(ensure_collections(spark, source_dir)["orders"])


def order_lines_from_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return lk.order_lines_from_documents(ensure_collections(spark, source_dir)["orders"])


def order_fanout_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return lk.order_fanout_rows(ensure_collections(spark, source_dir)["orders"])


def employee_office_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return lk.employee_office_fields(ensure_collections(spark, source_dir)["employees"])


def migration_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.collection_checks(read_sales_tables(spark, source_dir), ensure_collections(spark, source_dir))


# Landing and validation ----------------------------------------------------------------------

def land_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read each of the seven tables whole with its declared schema, write it as Parquet under
    the shared folder, and return the rows read and written per table."""
    target = scratch_path(spark, "landing")
    counts = []
    for name in SOURCE_SCHEMAS:
        df = read_table(spark, source_dir, name)
        write_collection(df, f"{target}/{name}")
        counts.append((name, df.count(), read_collection(spark, f"{target}/{name}").count()))
    return spark.createDataFrame(counts, "tableName string, rowsRead bigint, rowsWritten bigint")


LANDED_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS tableName, count(*) AS rowsRead, count(*) AS rowsWritten FROM {name}"
    for name in SOURCE_SCHEMAS)


def validate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count input-contract violations per table, column and rule, written as a table."""
    return _written(spark, qa.source_violations(read_sales_tables(spark, source_dir)), "validation")


# Hierarchy -----------------------------------------------------------------------------------

def reporting_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    return hier.reporting_chain(read_table(spark, source_dir, "employees"))


def manager_subtree_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return hier.manager_subtree_totals(t.employees, t.customers, t.order_headers, t.order_details)


# Further reports -----------------------------------------------------------------------------

def clean_country_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return extras.clean_country_totals(t.customers, t.order_headers, t.order_details, t.payments)


def late_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return extras.late_shipments(t.customers, t.order_headers)


def line_country_orders_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return extras.line_country_orders_wide(t.products, t.order_details, t.order_headers, t.customers)


def monthly_line_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return monthly_sales(t.products, t.order_headers, t.order_details)


def product_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return demand_forecast(t.products, t.order_headers, t.order_details)


def returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return customer_retention(t.order_headers, t.order_details)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return assortment.products_bought_together(t.order_headers, t.order_details)


def product_line_sheets(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return assortment.product_line_sheets(t.products, t.customers, t.order_headers, t.order_details)


def employee_customers_abroad(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return lk.employee_customers_abroad(t.employees, t.offices, t.customers)


# Balances ------------------------------------------------------------------------------------

def order_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return balances.order_settlement(t.order_headers, t.order_details, t.payments)


def answer_sql(spark: SparkSession, source_dir: str, sql: str) -> DataFrame:
    """Answer a SQL query that names the seven source tables."""
    return read_query(spark, read_sales_tables(spark, source_dir), sql)


def customers_over_credit_limit(spark: SparkSession, source_dir: str) -> DataFrame:
    return answer_sql(spark, source_dir, balances.CUSTOMERS_OVER_CREDIT_LIMIT_SQL)


# Cleaning the sources, and the way back ------------------------------------------------------

def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps, distinct values, range and most frequent value of every column of the source tables."""
    return column_profiles(read_sales_tables(spark, source_dir).as_dict())


def country_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sales_tables(spark, source_dir)
    return cleaning.country_spellings(t.customers, t.offices)


def clean_sales_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write cleaned copies of the source tables under the shared folder; returns what changed."""
    return cleaning.clean_sales_tables(spark, read_sales_tables(spark, source_dir), scratch_path(spark, "cleaned"))


def tables_from_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the seven tables from the collections, write them under the shared folder, and
    return how much of each source table came back."""
    rebuilt = restoration.tables_from_collections(ensure_collections(spark, source_dir))
    written = {name: _written(spark, df, f"restored/{name}") for name, df in rebuilt.items()}
    return restoration.rows_restored(read_sales_tables(spark, source_dir).as_dict(), written)


def compare_report_forms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the ten reports over the tables with those over the collections; rows that only one
    form has are written under the shared folder."""
    pairs = acceptance.report_pairs(read_sales_tables(spark, source_dir), ensure_collections(spark, source_dir))
    return acceptance.compare_forms(pairs, scratch_path(spark, "report-differences"))

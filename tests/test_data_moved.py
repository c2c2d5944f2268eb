"""What the larger reports move between tasks, read from their plans, and what the checks still notice."""

import re
from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from docshift import jobs
from docshift.model import SOURCE_SCHEMAS
from docshift.plans.documents import product_sales_doc
from docshift.plans.incremental import merge_by_key
from docshift.plans.lookups import enriched_lines
from docshift.plans.migration import build_collections
from docshift.plans.quality import collection_checks, source_violations
from docshift.plans.trends import monthly_sales
from docshift.sources.tables import SalesTables


@pytest.fixture
def tables(spark):
    rows = {
        "customers": [{"customerNumber": 1, "customerName": "Alpha", "country": "France"}],
        "products": [{"productCode": "P1", "productLine": "Planes", "buyPrice": D("5")}],
        "order_headers": [{"orderNumber": n, "customerNumber": 1, "orderDate": date(2024, n, 1)} for n in (1, 2)],
        "order_details": [{"orderNumber": n, "productCode": "P1", "quantityOrdered": 2, "priceEach": D("7")} for n in (1, 1, 2, 9)],
    }
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield SalesTables(**{name: spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows.get(name, [])], schema)
                         for name, schema in SOURCE_SCHEMAS.items()})
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def _exchanges(df):
    """Columns sent and the partitioning of every shuffle in the plan of ``df``."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]\nArguments: (\w+\(.*?\)),", plan)


def test_lines_meet_products_before_they_carry_customers(tables):
    by_product = [sent for sent, how in _exchanges(enriched_lines(tables.order_details, tables.order_headers, tables.customers, tables.products))
                  if "productCode" in how]
    assert by_product and not any("customerName" in sent for sent in by_product)


def test_months_sum_orders_where_they_were_joined(tables):
    report = monthly_sales(tables.products, tables.order_headers, tables.order_details)
    assert [(r["month"].month, r["numberOfOrders"], r["orderValue"]) for r in report.orderBy("month").collect()] == [(1, 1, D(28)), (2, 1, D(14))]
    assert not any("orderNumber" in how and "productLine" in how for _, how in _exchanges(report))


def test_documents_are_written_as_compressed_json(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "scratch_path", lambda *_: str(tmp_path / "orders"))
    documents, _ = jobs.orders_collection_json(spark, sf0001)
    files = list((tmp_path / "orders").glob("v-*/part-*"))
    assert files and all(f.name.endswith(".json.gz") for f in files)
    assert documents.count() == spark.read.parquet(f"{sf0001}/order_headers.parquet").count()


def test_checks_shuffle_lines_once_and_notice_changes(spark, tables):
    collections = build_collections(tables)
    orders = spark.createDataFrame(collections["orders"].collect(), collections["orders"].schema)

    def lines_ok(changed):
        checks = collection_checks(tables, {**collections, "orders": changed})
        return {r["check"]: r["ok"] for r in checks.collect()}["lines_bag"]

    sent = [s for s, _ in _exchanges(collection_checks(tables, {**collections, "orders": orders})) if "quantityOrdered" in s]
    assert len(sent) == 1
    assert lines_ok(orders)
    one = F.col("orderNumber") == 1
    dearer = F.transform("orderDetails", lambda line: line.withField("priceEach", F.lit(D("8.00")).cast("decimal(12,2)")))
    assert not lines_ok(orders.withColumn("orderDetails", F.when(one, dearer).otherwise(F.col("orderDetails"))))
    # The line of order 9 belongs to no order, so a document that holds it is wrong although the source has the same line.
    assert not lines_ok(orders.withColumn("orderNumber", F.when(one, F.lit(1)).otherwise(F.lit(9)).cast("bigint")))


def test_merging_without_a_list_of_changes_shuffles_keys_only(spark):
    current = spark.createDataFrame([(1, "old"), (2, "kept"), (None, "no key")], "k int, text string")
    fresh = spark.createDataFrame([(1, "new"), (3, "first")], "k int, text string")
    merged = merge_by_key(current, fresh, "k", fresh)
    assert sorted(r["text"] for r in merged.collect()) == ["first", "kept", "new", "no key"]
    assert sorted(r["text"] for r in merge_by_key(current, fresh, "k").collect()) == ["first", "kept", "new", "no key"]
    assert not any("text" in sent for sent, _ in _exchanges(merged))


def test_products_of_documents_are_counted_over_rows_dealt_out(tables):
    orders = build_collections(tables)["orders"]
    again = orders.where("orderNumber = 1").withColumn("customerNumber", F.lit(2).cast("bigint"))
    report = product_sales_doc(orders.unionAll(again), tables.products)
    assert [tuple(r)[2:] for r in report.collect()] == [(2, 10, 2)]
    assert not any("gid" in sent for sent, _ in _exchanges(report))


def test_repeated_lines_are_grouped_after_they_were_dealt_out(tables):
    report = source_violations(tables)
    found = {tuple(r)[:3]: r["violations"] for r in report.collect()}
    assert found["order_details", "*", "row_repeated"] == found["order_details", "orderNumber", "ref_missing"] == 1
    whole = [sent for sent, _ in _exchanges(report) if "orderLineNumber" in sent]
    assert whole and not any("count" in sent for sent in whole)

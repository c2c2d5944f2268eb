"""All twenty reports on a small made-up sales fixture that holds the edge cases the larger
tables may miss: an empty office, employees without customers or office, fan-out, orders
without payments, payments without orders, an order without lines, a null country, an unsold
product and a sale at exactly the buy price. Expected rows were derived by hand."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from docshift.model import SOURCE_SCHEMAS
from docshift.plans import documents as doc
from docshift.plans import relational as rel
from docshift.plans.migration import build_collections, orders_collection
from docshift.sources.tables import SalesTables
from tests.compare import assert_same_rows

N = None


def _table(spark, name, given_cols, rows):
    schema = SOURCE_SCHEMAS[name]
    full = [tuple(dict(zip(given_cols, r)).get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def fixture(spark):
    t = SalesTables(
        offices=_table(spark, "offices", ["officeCode", "city", "country"],
                       [("1", "Paris", "France"), ("2", "Boston", "USA"), ("3", "Tokyo", "Japan")]),
        employees=_table(spark, "employees", ["employeeNumber", "firstName", "lastName", "officeCode"],
                         [(10, "Ada", "Arden", "1"), (11, "Bo", "Brand", "2"), (12, "Cy", "Cole", "2"),
                          (13, "Di", "Dane", N)]),
        customers=_table(spark, "customers", ["customerNumber", "customerName", "country", "salesRepEmployeeNumber"],
                         [(100, "Alpha", "France", 10), (101, "Beta", "Spain", 10), (102, "Gamma", "USA", 11),
                          (103, "Delta", "USA", N), (104, "Epsilon", "Norway", 13), (105, "Zeta", N, 11)]),
        products=_table(spark, "products", ["productCode", "productName", "productLine", "buyPrice"],
                        [("P1", "Coupe", "Classic Cars", D("10")), ("P2", "Tourer", "Vintage Cars", D("20")),
                         ("P3", "Glider", "Planes", D("5")), ("P4", "Sedan", "Classic Cars", D("8"))]),
        order_headers=_table(spark, "order_headers", ["orderNumber", "customerNumber"],
                             [(1, 100), (2, 100), (3, 101), (4, 103)]),
        order_details=_table(spark, "order_details", ["orderNumber", "productCode", "quantityOrdered", "priceEach"],
                             [(1, "P1", 2, D("15")), (1, "P2", 1, D("18")), (2, "P1", 4, D("9")),
                              (3, "P3", 10, D("5")), (3, "P1", 1, D("9"))]),
        payments=_table(spark, "payments", ["customerNumber", "amount"],
                        [(100, D("40")), (100, D("30")), (102, D("25")), (103, D("7"))]),
    )
    return t, build_collections(t)


def _sql_reports(t):
    return {
        "q01": rel.customers_without_orders(t.customers, t.order_headers),
        "q02": rel.employee_sales(t.employees, t.customers, t.order_headers, t.payments),
        "q03": rel.office_sales(t.offices, t.employees, t.customers, t.order_headers, t.payments),
        "q04": rel.product_sales(t.products, t.order_details, t.order_headers),
        "q05": rel.country_sales(t.customers, t.order_headers, t.order_details, t.payments),
        "q06": rel.line_country_orders(t.products, t.order_details, t.order_headers, t.customers),
        "q07": rel.line_country_payments(t.products, t.order_details, t.order_headers, t.customers, t.payments),
        "q08": rel.top_margin_products(t.products, t.order_details),
        "q09": rel.loss_sales(t.products, t.order_details, t.order_headers, t.customers),
        "q10": rel.fanout_overpayers(t.customers, t.payments, t.order_headers, t.order_details),
    }


def _doc_reports(c):
    return {
        "q01": doc.customers_without_orders_doc(c["customers"], c["orders"]),
        "q02": doc.employee_sales_doc(c["employees"], c["customers"], c["orders"]),
        "q03": doc.office_sales_doc(c["employees"], c["customers"], c["orders"]),
        "q04": doc.product_sales_doc(c["orders"], c["products"]),
        "q05": doc.country_sales_doc(c["customers"], c["orders"]),
        "q06": doc.car_line_orders_doc(c["orders"], c["customers"], c["products"]),
        "q07": doc.line_country_payments_doc(c["orders"], c["customers"], c["products"]),
        "q08": doc.top_margin_products_doc(c["orders"], c["products"]),
        "q09": doc.loss_sales_doc(c["orders"], c["customers"], c["products"]),
        "q10": doc.unwound_overpayers_doc(c["customers"], c["orders"]),
    }


SQL_EXPECTED = {
    "q01": [(102, "Gamma"), (104, "Epsilon"), (105, "Zeta")],
    "q02": [(10, "Ada", "Arden", 2, 3, 140), (11, "Bo", "Brand", 2, 0, N), (12, "Cy", "Cole", 0, 0, N),
            (13, "Di", "Dane", 1, 0, N)],
    "q03": [("1", "Paris", "France", 2, 3, 140, 1), ("2", "Boston", "USA", 2, 0, N, 0),
            ("3", "Tokyo", "Japan", 0, 0, N, 0)],
    "q04": [("P1", "Coupe", 3, 7, 2), ("P2", "Tourer", 1, 1, 1), ("P3", "Glider", 1, 10, 1), ("P4", "Sedan", 0, N, 0)],
    "q05": [(N, 0, 0, 0), ("France", 2, 168, 210), ("Norway", 0, 0, 0), ("Spain", 1, 59, 0), ("USA", 1, 0, 32)],
    "q06": [("Classic Cars", N, 0), ("Classic Cars", "France", 2), ("Classic Cars", "Spain", 1),
            ("Planes", "Spain", 1), ("Vintage Cars", "France", 1)],
    "q07": [("Classic Cars", N, 0), ("Classic Cars", "France", 140), ("Classic Cars", "Spain", 0),
            ("Planes", "Spain", 0), ("Vintage Cars", "France", 70)],
    "q08": [("P1", "Coupe", 1), ("P3", "Glider", 0), ("P2", "Tourer", -2)],
    "q09": [("P1", "Coupe", "Alpha", 100, 9, 10), ("P1", "Coupe", "Beta", 101, 9, 10),
            ("P2", "Tourer", "Alpha", 100, 18, 20)],
    "q10": [(100, "Alpha", 210, 168)],
}

DOC_EXPECTED = {
    "q01": SQL_EXPECTED["q01"],
    "q02": [(10, "Ada", "Arden", 2, 3, 140), (11, "Bo", "Brand", 2, 0, 0), (12, "Cy", "Cole", 0, 0, 0),
            (13, "Di", "Dane", 1, 0, 0)],
    "q03": [(N, N, N, 1, 0, 0, 1), ("1", "Paris", "France", 2, 3, 140, 1), ("2", "Boston", "USA", 2, 0, 0, 1)],
    "q04": [("P1", "Coupe", 3, 7, 2), ("P2", "Tourer", 1, 1, 1), ("P3", "Glider", 1, 10, 1)],
    "q05": [(N, 0, 0, 0), ("France", 2, 168, 210), ("Norway", 0, 0, 0), ("Spain", 1, 59, 0), ("USA", 1, 0, 7)],
    "q06": [("Classic Cars", "France", 2), ("Classic Cars", "None", 0), ("Classic Cars", "Spain", 1),
            ("Vintage Cars", "France", 1), ("Vintage Cars", "None", 0)],
    "q07": [("Classic Cars", "France", 140), ("Classic Cars", "None", 0), ("Classic Cars", "Spain", 0),
            ("Planes", "None", 0), ("Planes", "Spain", 0), ("Vintage Cars", "France", 70), ("Vintage Cars", "None", 0)],
    "q08": SQL_EXPECTED["q08"],
    "q09": SQL_EXPECTED["q09"],
    "q10": [(100, "Alpha", 210, 168), (103, "Delta", 7, 0)],
}

ORDERED = {"q05", "q06", "q07", "q08", "q10"}


@pytest.mark.parametrize("q", sorted(SQL_EXPECTED))
def test_relational_report_on_edge_fixture(fixture, q):
    df = _sql_reports(fixture[0])[q]
    assert_same_rows(df, df.columns, SQL_EXPECTED[q], ordered=q in ORDERED)


@pytest.mark.parametrize("q", sorted(DOC_EXPECTED))
def test_document_report_on_edge_fixture(fixture, q):
    df = _doc_reports(fixture[1])[q]
    assert_same_rows(df, df.columns, DOC_EXPECTED[q], ordered=q in ORDERED or q in {"q01", "q02", "q03", "q04"})


def test_forms_agree_where_they_must(fixture):
    sql, docs = _sql_reports(fixture[0]), _doc_reports(fixture[1])
    for q in ("q01", "q08", "q09"):
        assert sorted(sql[q].collect()) == sorted(r for r in docs[q].collect())


def test_close_margins_keep_their_order(spark):
    """One cent over 301 lines is less than one cent over 300, though both are 0.000033."""
    products = _table(spark, "products", ["productCode", "productName", "buyPrice"], [("A", "a", D("1")), ("B", "b", D("1"))])
    lines = [(code, D("1.01") if i == 0 else D("1")) for code, n in (("A", 301), ("B", 300)) for i in range(n)]
    found = rel.top_margin_products(products, _table(spark, "order_details", ["productCode", "priceEach"], lines)).collect()
    assert [r["productCode"] for r in found] == ["B", "A"]
    assert [r["marge_moy"] for r in found] == [pytest.approx(0.01 / 300, rel=1e-12), pytest.approx(0.01 / 301, rel=1e-12)]


def test_orders_of_a_dominant_customer_are_spread_over_tasks(spark):
    headers = _table(spark, "order_headers", ["orderNumber", "customerNumber"], [(i, 1 if i % 3 else i) for i in range(900)] + [(900, N)])
    lines = _table(spark, "order_details", ["orderNumber", "productCode"], [(i, "P") for i in range(0, 900, 2)])
    payments = _table(spark, "payments", ["customerNumber", "amount"], [(1, D("5")), (1, D("6")), (3, D("7"))])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        rows = orders_collection(headers, lines, payments).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(rows) == 901 and all(len(r["orderDetails"]) == (r["orderNumber"] % 2 == 0 and r["orderNumber"] < 900) for r in rows)
    assert all(len(r["payments"]) == {1: 2, 3: 1}.get(r["customerNumber"], 0) for r in rows)
    assert len({r["task"] for r in rows if r["customerNumber"] == 1}) >= 6

"""The way back from the collections, cleaned sources, and the comparison of both report forms."""

import pytest
from pyspark.sql import functions as F

from docshift import jobs
from docshift.model import SOURCE_SCHEMAS
from docshift.plans.acceptance import compare_forms, report_pairs
from docshift.plans.cleaning import clean_sales_tables, read_cleaned, read_set_aside
from docshift.plans.migration import ensure_collections
from docshift.session import scratch_path
from docshift.sources.tables import SalesTables, read_sales_tables
from tests.conftest import data_dir
from tests.sales_model import SalesModel, clean_country

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


@SCALES
def test_report_forms_differ_where_loops_do(spark, scale):
    source, model = data_dir(scale), SalesModel.read(data_dir(scale))
    pairs = report_pairs(read_sales_tables(spark, source), ensure_collections(spark, source))
    target = scratch_path(spark, "differences")
    rows = {r["report"]: r for r in compare_forms(pairs, target).collect()}
    written = {(r["report"], r["form"]): r["n"] for r in spark.read.parquet(target).groupBy("report", "form").agg(F.sum("copies").alias("n")).collect()}
    names = ["customers_without_orders", "employee_sales", "office_sales", "product_sales", "country_sales",
             ("line_country_orders", "car_line_orders_doc"), "line_country_payments", "top_margin_products", "loss_sales",
             ("fanout_overpayers", "unwound_overpayers_doc")]
    for number, name in enumerate(names, 1):
        forms = name if isinstance(name, tuple) else (name, f"{name}_doc")
        tables, documents = [[tuple(str(float(v)) if isinstance(v, (int, float)) else str(v) for v in r) for r in getattr(model, f)()[1]] for f in forms]
        common = 0
        for row in documents:
            if row in tables:
                tables.remove(row)
                common += 1
        r = rows[number]
        assert (r["onlySql"], r["docRows"], r["commonRows"]) == (len(tables), len(documents), common), name
        assert r["same"] == (not r["onlySql"] and not r["onlyDoc"])
        assert (written.get((number, "sql"), 0), written.get((number, "doc"), 0)) == (r["onlySql"], r["onlyDoc"])


@SCALES
def test_cleaned_tables_and_their_counts(spark, scale):
    source = data_dir(scale)
    tables = read_sales_tables(spark, source)
    target, again = scratch_path(spark, "cleaned"), scratch_path(spark, "cleaned")
    counts = {r["tableName"]: r for r in clean_sales_tables(spark, tables, target).collect()}
    cleaned = read_cleaned(spark, target)
    orders = {r[0] for r in tables.order_headers.select("orderNumber").collect()}
    distinct = set(map(tuple, tables.order_details.collect()))
    assert sorted(map(tuple, cleaned.order_details.collect())) == sorted(r for r in distinct if r[0] in orders)
    assert sorted(map(tuple, read_set_aside(spark, target).collect())) == sorted(r for r in distinct if r[0] not in orders)
    changed = 0
    for r in tables.customers.collect():
        changed += r["country"] is not None and clean_country(r["country"]) != r["country"]
    assert counts["customers"]["valuesChanged"] == changed
    for name, df in cleaned.as_dict().items():
        r = counts[name]
        assert r["rowsRead"] == getattr(tables, name).count() == r["repeatsRemoved"] + r["rowsSetAside"] + r["rowsWritten"]
        assert df.count() == r["rowsWritten"] and df.schema.simpleString() == getattr(tables, name).schema.simpleString()
    for r in clean_sales_tables(spark, cleaned, again).collect():
        assert (r["repeatsRemoved"], r["rowsSetAside"], r["valuesChanged"]) == (0, 0, 0)


def test_cleaning_empty_tables(spark):
    empty = SalesTables(**{name: spark.createDataFrame([], schema) for name, schema in SOURCE_SCHEMAS.items()})
    target = scratch_path(spark, "cleaned")
    assert all(sum(r[1:]) == 0 for r in clean_sales_tables(spark, empty, target).collect())
    assert all(df.count() == 0 for df in read_cleaned(spark, target).as_dict().values())


def test_product_lines_get_capitals(spark):
    from docshift.plans.cleaning import clean_product_line
    df = spark.createDataFrame([("VINTAGE CARS",), ("Vintage Cars ",), (" classic cars",), (None,)], "line string")
    assert [r[0] for r in df.select(clean_product_line("line")).collect()] == ["Vintage Cars", "Vintage Cars", "Classic Cars", None]


@SCALES
def test_customers_abroad_add_up_per_office(spark, scale):
    source = data_dir(scale)
    office = read_sales_tables(spark, source).employees.select("employeeNumber", "officeCode")
    known = [r["officeCode"] for r in jobs.office_sales_doc(spark, source).collect()]
    listed = jobs.employee_customers_abroad(spark, source).join(office, "employeeNumber")
    listed = listed.withColumn("officeCode", F.when(F.col("officeCode").isin([c for c in known if c]), F.col("officeCode")))
    sums = {r["officeCode"]: r["n"] for r in listed.groupBy("officeCode").agg(F.sum(F.size("customersAbroad")).alias("n")).collect()}
    assert sums == {r["officeCode"]: r["customersFromDifferentCountry"] for r in jobs.office_sales_doc(spark, source).collect()}

"""Reports without fan-out, lookups, staging joins and checks, against plain SQL on DuckDB."""

import pytest

from docshift import jobs
from docshift.plans import documents as doc
from docshift.plans import quality as qa
from tests.compare import assert_matches_sql, duckdb_rows
from tests.conftest import data_dir
from tests.sales_model import SalesModel


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_counts_within_five_percent(spark, scale):
    source = data_dir(scale)
    model = SalesModel.read(source)
    for job, (cols, rows), key, counts in [
        (jobs.product_sales_approx, model.product_sales(), ("productCode",), ("NbOrder", "NbDistinctCustomers")),
        (jobs.line_country_orders_approx, model.line_country_orders(), ("productLine", "country"), ("NbOrders",)),
    ]:
        exact = {tuple(r[cols.index(k)] for k in key): r for r in rows}
        got = job(spark, source).collect()
        assert len(got) == len(exact)
        for r in got:
            want = exact[tuple(r[k] for k in key)]
            for c in cols:
                if c in counts:
                    e, a = want[cols.index(c)], r[c]
                    assert (a == 0) if e == 0 else abs(a - e) <= 0.05 * e, (c, a, e)
                else:
                    assert r[c] == want[cols.index(c)], (c, r[c], want[cols.index(c)])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_migration_checks_all_pass(spark, scale):
    rows = jobs.migration_checks(spark, data_dir(scale)).collect()
    assert [r["check"] for r in rows] == list(qa.CHECK_ORDER)
    assert all(r["ok"] for r in rows), rows


def test_migrate_collections_counts_and_rerun(spark, sf001):
    cols, rows = duckdb_rows(sf001, "SELECT (SELECT count(*) FROM products), (SELECT count(*) FROM customers),"
                                    " (SELECT count(*) FROM order_headers), (SELECT count(*) FROM employees)")
    expected = dict(zip(["products", "customers", "orders", "employees"], rows[0]))
    for _ in range(2):
        got = {r["collection"]: r["documents"] for r in jobs.migrate_collections(spark, sf001).collect()}
        assert got == expected


def test_landing_keeps_every_row(spark, sf001):
    for r in jobs.land_source_tables(spark, sf001).collect():
        cols, rows = duckdb_rows(sf001, f"SELECT count(*) FROM {r['tableName']}")
        assert r["rowsRead"] == r["rowsWritten"] == rows[0][0]


def test_order_document_totals_match_sql(spark, sf001):
    assert_matches_sql(jobs.order_document_totals(spark, sf001), sf001, doc.ORDER_DOCUMENT_TOTALS_SQL)


def test_country_spellings_fold_together(spark):
    from docshift.plans.cleaning import clean_country
    # Made-up spellings of the same countries.
    df = spark.createDataFrame([("USA",), ("usa",), (" USA",), ("U.S.A.",), ("\tU. S.A ",), ("España",),
                                ("spain ",), ("Deutschland",), ("",), (None,)], "c string")
    names = ["USA", "USA", "USA", "USA", "U SA", "SPAIN", "SPAIN", "GERMANY", "", None]
    assert [r[0] for r in df.select(clean_country("c")).collect()] == names
    assert [r[0] for r in df.select(clean_country(clean_country("c"))).collect()] == names


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_wide_contingency_table_matches_long_form(spark, scale):
    from docshift.plans.cleaning import clean_country
    from docshift.plans.extras import UNKNOWN_COUNTRY
    source = data_dir(scale)
    long = jobs.line_country_orders(spark, source).select(
        "productLine", clean_country("country").alias("country"), "NbOrders").collect()
    expected = {}
    for r in long:
        key = (r["productLine"], r["country"] if r["country"] is not None else UNKNOWN_COUNTRY)
        expected[key] = expected.get(key, 0) + r["NbOrders"]
    wide = jobs.line_country_orders_wide(spark, source)
    countries = [c for c in wide.columns if c != "productLine"]
    assert set(countries) == {k[1] for k in expected}
    rows = wide.collect()
    assert [r["productLine"] for r in rows] == sorted({k[0] for k in expected})
    for r in rows:
        for c in countries:
            assert r[c] == expected.get((r["productLine"], c), 0), (r["productLine"], c)

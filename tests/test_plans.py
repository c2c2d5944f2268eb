"""Physical plans stay on the JVM and never pair rows blindly: no Cartesian product, no
nested-loop join and no Python evaluation in any batch job, and scans read only the columns
a job needs."""

import contextlib
import io

import pytest

from docshift import jobs
from docshift.plans.approximate import product_sales_approx

BATCH_JOBS = [
    jobs.customers_without_orders, jobs.employee_sales, jobs.office_sales, jobs.product_sales,
    jobs.country_sales, jobs.line_country_orders, jobs.line_country_payments, jobs.top_margin_products,
    jobs.loss_sales, jobs.fanout_overpayers, jobs.customer_figures,
    jobs.customers_without_orders_doc, jobs.employee_sales_doc, jobs.office_sales_doc,
    jobs.product_sales_doc, jobs.country_sales_doc, jobs.car_line_orders_doc,
    jobs.line_country_payments_doc, jobs.top_margin_products_doc, jobs.loss_sales_doc,
    jobs.unwound_overpayers_doc, jobs.order_document_totals, jobs.employee_order_value,
    jobs.office_order_value, jobs.country_true_totals, jobs.real_overpayers,
    jobs.allocated_line_payments, jobs.product_sales_approx, jobs.line_country_orders_approx,
    jobs.customers_with_order_numbers, jobs.employee_order_lookup, jobs.payments_with_orders,
    jobs.offices_with_employees, jobs.lines_with_order_columns, jobs.payments_without_orders,
    jobs.offices_without_employees, jobs.unsold_products, jobs.employees_without_customers,
    jobs.enriched_lines, jobs.order_lines_from_documents, jobs.order_fanout_rows,
    jobs.orders_without_lines, jobs.employee_office_fields, jobs.migration_checks,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_plan_has_no_pairing_or_python(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for word in FORBIDDEN:
        assert word not in text, word


def test_scans_are_pruned(spark, sf001):
    text = plan_text(jobs.top_margin_products(spark, sf001))
    assert "ReadSchema: struct<productCode:string,priceEach:decimal(12,2)>" in text
    assert "productDescription" not in text


def test_document_reports_read_only_needed_list_fields(spark, sf001):
    text = plan_text(jobs.loss_sales_doc(spark, sf001))
    assert "payments" not in text.split("ReadSchema")[1].split("\n")[0]


def test_document_folds_read_only_the_fields_they_sum(spark, sf001):
    text = plan_text(jobs.country_sales_doc(spark, sf001))
    orders_scan = [line for line in text.splitlines() if "ReadSchema" in line and "orderDetails" in line][0]
    assert "quantityOrdered" in orders_scan and "priceEach" in orders_scan and "amount" in orders_scan
    for unused in ("productCode", "orderLineNumber", "checkNumber", "paymentDate"):
        assert unused not in orders_scan, unused


def test_estimates_per_product_keep_no_full_size_sketch_for_each(spark):
    """Fixed-size sketches keep their registers as columns of every group, over 10 KB for a product with one order."""
    products = spark.createDataFrame([("a", "A"), ("b", "B")], "productCode string, productName string")
    lines = spark.createDataFrame([(1, "a", 2), (2, "a", 3), (9, "a", 1)], "orderNumber long, productCode string, quantityOrdered long")
    orders = spark.createDataFrame([(1, 7), (2, 7)], "orderNumber long, customerNumber long")
    report = product_sales_approx(products, lines, orders)
    assert "MS[0]" not in plan_text(report)
    assert sorted(map(tuple, report.collect())) == [("a", "A", 2, 6, 1), ("b", "B", 0, None, 0)]

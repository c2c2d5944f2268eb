"""The sales reports against plain Python loops over the same files, on the regular and the dirty copy of the
tables, and the per-customer figures against SQL."""

from functools import lru_cache

import pytest

from docshift import jobs
from docshift.plans.figures import CUSTOMER_AGGREGATES_SQL
from tests.compare import assert_matches_sql, assert_same_rows
from tests.conftest import data_dir
from tests.sales_model import SalesModel

UNORDERED = (
    "customers_without_orders", "employee_sales", "office_sales", "product_sales", "loss_sales", "loss_sales_doc",
    "employee_order_value", "office_order_value", "order_settlement", "customers_over_credit_limit", "products_bought_together",
    "product_line_sheets", "employee_customers_abroad", "country_spellings",
)
ORDERED = (
    "country_sales", "line_country_orders", "line_country_payments", "top_margin_products", "fanout_overpayers",
    "customers_without_orders_doc", "employee_sales_doc", "office_sales_doc", "product_sales_doc", "country_sales_doc",
    "car_line_orders_doc", "line_country_payments_doc", "top_margin_products_doc", "unwound_overpayers_doc",
)

model = lru_cache(SalesModel.read)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", UNORDERED + ORDERED)
def test_report_matches_loops(spark, scale, name):
    source = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, source), *getattr(model(source), name)(), ordered=name in ORDERED)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_figures_match_sql(spark, scale):
    source = data_dir(scale)
    assert_matches_sql(jobs.customer_figures(spark, source), source, CUSTOMER_AGGREGATES_SQL)

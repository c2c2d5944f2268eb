"""The demand forecast: what was sold against plain loops, its accuracy, and that it never looks ahead."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from docshift import jobs
from docshift.plans.demand import demand_forecast
from docshift.sources.tables import read_sales_tables
from tests.conftest import data_dir
from tests.sales_model import SalesModel


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_backtest_is_better_than_the_period_before(spark, scale):
    tables = SalesModel.read(data_dir(scale)).tables
    day = {o["orderNumber"]: o["orderDate"] for o in tables["order_headers"]}
    last, sold, before = max(day.values()), Counter(), Counter()
    for line in tables["order_details"]:
        if line["orderNumber"] in day:
            ago = last - day[line["orderNumber"]]
            if ago < timedelta(days=180):
                (sold if ago < timedelta(days=90) else before)[line["productCode"]] += line["quantityOrdered"]
    rows = jobs.product_demand(spark, data_dir(scale)).collect()
    assert {r["productCode"]: r["sold"] for r in rows} == {p["productCode"]: sold[p["productCode"]] for p in tables["products"]}
    assert all(r["forecast"] >= 0 and r["shortfall"] == max(r["forecast"] - r["quantityInStock"], 0) for r in rows)
    assert sum(abs(r["backtest"] - r["sold"]) for r in rows) < sum(abs(before[r["productCode"]] - r["sold"]) for r in rows)


def test_later_orders_do_not_change_the_backtest(spark, sf0001):
    t = read_sales_tables(spark, sf0001)
    last = t.order_headers.agg(F.max("orderDate")).first()[0]
    late = t.order_headers.where(F.datediff(F.lit(last), "orderDate") < 90).select("orderNumber")
    fewer = t.order_details.join(late, "orderNumber", "left_anti").select(*t.order_details.columns)
    full, cut = (sorted(demand_forecast(t.products, t.order_headers, lines).select("productCode", "backtest").collect())
                 for lines in (t.order_details, fewer))
    assert full == cut and any(r["backtest"] for r in cut)


def test_odd_and_empty_tables(spark):
    assert jobs.product_demand(spark, data_dir("odd")).where("forecast < 0 OR forecast IS NULL OR backtest IS NULL").count() == 0
    t = read_sales_tables(spark, data_dir("sf0.001"))
    none = demand_forecast(t.products, t.order_headers.limit(0), t.order_details)
    assert none.count() == t.products.count() and none.where("sold + backtest + forecast + shortfall > 0").count() == 0

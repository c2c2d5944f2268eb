"""Sales over time and column profiles against plain loops, on the regular and the dirty copy of the tables."""

import logging
from collections import Counter, defaultdict
from datetime import date

import pytest

from docshift import jobs
from docshift.model import ORDER_DETAILS, ORDER_HEADERS, PRODUCTS
from docshift.plans.profiles import column_profiles
from docshift.plans.trends import customer_retention, monthly_sales
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.sales_model import SalesModel

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def line_values(tables):
    """Value of each order's lines by product."""
    found = defaultdict(list)
    for line in tables["order_details"]:
        if None not in (line["quantityOrdered"], line["priceEach"]):
            found[line["orderNumber"]].append((line["productCode"], line["quantityOrdered"] * line["priceEach"]))
    return found


@SCALES
def test_monthly_sales(spark, scale):
    tables = SalesModel.read(data_dir(scale)).tables
    values, lines_of = line_values(tables), defaultdict(list)
    for p in tables["products"]:
        lines_of[p["productCode"]].append(p["productLine"])
    dated = [o for o in tables["order_headers"] if o["orderDate"] and o["orderNumber"] is not None]
    orders, sums = defaultdict(set), Counter()
    for o in dated:
        for code, value in values[o["orderNumber"]]:
            for line in lines_of[code] if code is not None else []:
                key = line, o["orderDate"].year * 12 + o["orderDate"].month - 1
                orders[key].add(o["orderNumber"])
                sums[key] += value
    months = [o["orderDate"].year * 12 + o["orderDate"].month - 1 for o in tables["order_headers"] if o["orderDate"]]
    rows = []
    for line in {p["productLine"] for p in tables["products"]} - {None}:
        for m in range(min(months), max(months) + 1):
            before = sums[line, m - 12] if m - 12 >= min(months) else None
            rows.append((line, date(m // 12, m % 12 + 1, 1), len(orders[line, m]), sums[line, m],
                         sum(sums[line, n] for n in range(m - m % 12, m + 1)), before, float(sums[line, m]) / float(before) if before else None))
    found = jobs.monthly_line_sales(spark, data_dir(scale)).where("productLine IS NOT NULL")
    assert_same_rows(found, ["productLine", "month", "numberOfOrders", "orderValue", "yearToDate", "yearBefore", "ratio"], rows)


@SCALES
def test_customer_retention(spark, scale):
    tables = SalesModel.read(data_dir(scale)).tables
    values, active, first, last = line_values(tables), defaultdict(Counter), {}, 0
    for o in tables["order_headers"]:
        if o["orderDate"]:
            quarter, customer = o["orderDate"].year * 4 + (o["orderDate"].month - 1) // 3, o["customerNumber"]
            last = max(last, quarter)
            if customer is not None:
                own = values[o["orderNumber"]] if o["orderNumber"] is not None else []
                active[quarter][customer] += sum(v for _, v in own)
                first[customer] = min(first.get(customer, quarter), quarter)
    rows = []
    for cohort in set(first.values()):
        members = {c for c, q in first.items() if q == cohort}
        for q in range(cohort, last + 1):
            here = members & set(active[q])
            rows.append((date(cohort // 4, cohort % 4 * 3 + 1, 1), q - cohort, len(members), len(here), len(here) / len(members),
                         sum(active[q][c] for c in here)))
    found = jobs.returning_customers(spark, data_dir(scale))
    assert_same_rows(found, ["cohort", "quartersSince", "cohortCustomers", "activeCustomers", "share", "orderValue"], rows)


@SCALES
def test_source_profile(spark, scale):
    rows = []
    for name, table in SalesModel.read(data_dir(scale)).tables.items():
        for column in table[0]:
            given = [r[column] for r in table if r[column] is not None]
            counts = Counter(given)
            often = min(counts, key=lambda v: (-counts[v], v), default=None)
            shown = [None if v is None else str(v) for v in (min(given, default=None), max(given, default=None), often)]
            rows.append((name, column, len(table), len(table) - len(given), sum(isinstance(v, str) and not v.strip(" ") for v in given),
                         len(counts), *shown, counts[often] if given else 0))
    found = jobs.profile_sources(spark, data_dir(scale))
    assert_same_rows(found, ["tableName", "columnName", "rowCount", "nulls", "blanks", "distinctValues", "smallest", "largest",
                             "mostFrequent", "mostFrequentRows"], rows)


def test_empty_tables(spark):
    products, headers, lines = (spark.createDataFrame([], schema) for schema in (PRODUCTS, ORDER_HEADERS, ORDER_DETAILS))
    assert monthly_sales(products, headers, lines).count() == 0 and customer_retention(headers, lines).count() == 0
    rows = column_profiles({"order_details": lines}).collect()
    assert [tuple(r)[2:] for r in rows] == [(0, 0, 0, 0, None, None, None, 0)] * len(lines.columns)


def test_unparsable_documents_are_counted(spark, sf0001, caplog):
    with caplog.at_level(logging.INFO, "docshift.jobs"):
        jobs.read_orders_collection_json(spark, sf0001)
    assert "0 order documents do not parse" in caplog.text

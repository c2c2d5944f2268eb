"""Reporting chains and subtree roll-ups, on the tables and on a made-up hierarchy with cycles."""

from decimal import Decimal

import pytest

from docshift import jobs
from docshift.model import CUSTOMERS, EMPLOYEES, ORDER_DETAILS, ORDER_HEADERS
from docshift.plans import hierarchy as hier
from tests.compare import assert_matches_sql
from tests.conftest import data_dir


def _employees(spark, links):
    rows = [(n, f"L{n}", f"F{n}", "x", f"{n}@example.com", "1", parent, "Sales Rep") for n, parent in links]
    return spark.createDataFrame(rows, EMPLOYEES)


# Made-up hierarchy: 1 is the top; 2, 3 report to 1; 4 to 2; 5 to 4.
# 6 -> 7 -> 8 -> 6 is a cycle; 9 leads into it; 10 reports to 9; 11 reports to itself;
# 12 names an employee that does not exist, so it is a top.
LINKS = [(1, None), (2, 1), (3, 1), (4, 2), (5, 4), (6, 7), (7, 8), (8, 6), (9, 6), (10, 9),
         (11, 11), (12, 999)]


def test_chain_roots_with_cycles(spark):
    got = {r["employeeNumber"]: (r["topEmployeeNumber"], r["depth"])
           for r in hier.reporting_chain(_employees(spark, LINKS)).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 1), 4: (1, 2), 5: (1, 3), 6: (None, None),
                   7: (None, None), 8: (None, None), 9: (None, None), 10: (None, None),
                   11: (None, None), 12: (12, 0)}


def test_long_chain_needs_few_rounds(spark):
    links = [(1, None)] + [(i, i - 1) for i in range(2, 301)]
    got = {r["employeeNumber"]: (r["topEmployeeNumber"], r["depth"])
           for r in hier.reporting_chain(_employees(spark, links)).collect()}
    assert got == {i: (1, i - 1) for i in range(1, 301)}


def test_subtree_totals_with_cycles(spark):
    employees = _employees(spark, LINKS)
    # Made-up sales: customer 100 of employee 5 with one order of two lines, customer 101 of
    # employee 10 with one order, customer 102 of employee 7 (on the cycle).
    customers = spark.createDataFrame(
        [(100, "A", "a", "c", "X", 5, None), (101, "B", "b", "c", "X", 10, None),
         (102, "C", "c", "c", "X", 7, None)], CUSTOMERS)
    orders = spark.createDataFrame(
        [(1000, None, None, None, "Shipped", None, 100), (1001, None, None, None, "Shipped", None, 101)],
        ORDER_HEADERS)
    lines = spark.createDataFrame(
        [(1000, "P1", 2, Decimal("5.00"), 1), (1000, "P2", 1, Decimal("3.50"), 2),
         (1001, "P1", 4, Decimal("1.25"), 1)], ORDER_DETAILS)
    got = {r["employeeNumber"]: (r["subtreeEmployees"], r["subtreeCustomers"], r["subtreeOrders"],
                                 r["subtreeOrderValue"])
           for r in hier.manager_subtree_totals(employees, customers, orders, lines).collect()}
    none = (None, None, None, None)
    assert got == {
        1: (5, 1, 1, Decimal("13.50")), 2: (3, 1, 1, Decimal("13.50")), 3: (1, 0, 0, Decimal("0.00")),
        4: (2, 1, 1, Decimal("13.50")), 5: (1, 1, 1, Decimal("13.50")),
        6: none, 7: none, 8: none, 11: none,
        9: (2, 1, 1, Decimal("5.00")), 10: (1, 1, 1, Decimal("5.00")), 12: (1, 0, 0, Decimal("0.00")),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_subtree_totals_match_sql(spark, scale):
    source = data_dir(scale)
    assert_matches_sql(jobs.manager_subtree_totals(spark, source), source, hier.MANAGER_SUBTREE_TOTALS_SQL)

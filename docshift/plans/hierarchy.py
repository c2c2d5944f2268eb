"""Reports over the reportsTo hierarchy of employees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.model import TOTAL
from docshift.operators.hierarchy import chain_roots, subtree_totals
from docshift.plans.figures import customer_order_figures


def reporting_chain(employees: DataFrame) -> DataFrame:
    """Each employee's top manager (reached by following reportsTo until it is null or names no
    employee) and its depth below that manager; both null when the chain enters a cycle."""
    roots = chain_roots(employees.select("employeeNumber", "reportsTo"), "employeeNumber", "reportsTo")
    return roots.select("employeeNumber", F.col("root").alias("topEmployeeNumber"),
                        F.col("depth").cast("bigint").alias("depth"))


def manager_subtree_totals(employees: DataFrame, customers: DataFrame, order_headers: DataFrame,
                           order_details: DataFrame) -> DataFrame:
    """For every employee, staff, customers, orders and order value over the employee and
    everyone reporting to it directly or indirectly; null for employees on a reportsTo cycle."""
    orders = customer_order_figures(order_headers, order_details).select("customerNumber", "orders", "orderValue")
    own = (customers.where(F.col("salesRepEmployeeNumber").isNotNull())
           .select("customerNumber", "salesRepEmployeeNumber")
           .join(orders, "customerNumber", "left")
           .groupBy("salesRepEmployeeNumber")
           .agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
                F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
                F.coalesce(F.sum("orderValue"), F.lit(0)).cast(TOTAL).alias("value")))
    nodes = (employees.select("employeeNumber", "reportsTo")
             .join(own, employees["employeeNumber"] == own["salesRepEmployeeNumber"], "left")
             .select("employeeNumber", "reportsTo",
                     F.coalesce("customers", F.lit(0).cast("bigint")).alias("customers"),
                     F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
                     F.coalesce("value", F.lit(0).cast(TOTAL)).alias("value")))
    totals = subtree_totals(nodes, "employeeNumber", "reportsTo", ["customers", "orders", "value"])
    return totals.select("employeeNumber",
                         F.col("subtreeNodes").cast("bigint").alias("subtreeEmployees"),
                         F.col("subtree_customers").cast("bigint").alias("subtreeCustomers"),
                         F.col("subtree_orders").cast("bigint").alias("subtreeOrders"),
                         F.col("subtree_value").cast(TOTAL).alias("subtreeOrderValue"))


REPORTING_CHAIN_SQL = """
WITH RECURSIVE walk(employeeNumber, current, depth) AS (
  SELECT employeeNumber, employeeNumber, 0 FROM employees
  UNION ALL
  SELECT w.employeeNumber, e.reportsTo, w.depth + 1
  FROM walk w JOIN employees e ON e.employeeNumber = w.current
  JOIN employees p ON p.employeeNumber = e.reportsTo
  WHERE w.depth <= (SELECT count(*) FROM employees)),
ends AS (
  SELECT w.employeeNumber, w.current, w.depth FROM walk w
  JOIN employees e ON e.employeeNumber = w.current
  WHERE NOT EXISTS (SELECT 1 FROM employees p WHERE p.employeeNumber = e.reportsTo))
SELECT e.employeeNumber, ends.current AS topEmployeeNumber, CAST(ends.depth AS BIGINT) AS depth
FROM employees e LEFT JOIN ends ON ends.employeeNumber = e.employeeNumber
"""


MANAGER_SUBTREE_TOTALS_SQL = """
WITH RECURSIVE up(employeeNumber, ancestor, steps) AS (
  SELECT employeeNumber, employeeNumber, 0 FROM employees
  UNION ALL
  SELECT u.employeeNumber, e.reportsTo, u.steps + 1
  FROM up u JOIN employees e ON e.employeeNumber = u.ancestor
  JOIN employees p ON p.employeeNumber = e.reportsTo
  WHERE u.steps < (SELECT count(*) FROM employees)),
pairs AS (SELECT DISTINCT employeeNumber, ancestor FROM up),
on_cycle AS (SELECT DISTINCT employeeNumber FROM up WHERE steps > 0 AND ancestor = employeeNumber),
lines AS (SELECT orderNumber, sum(quantityOrdered * priceEach) AS v FROM order_details GROUP BY orderNumber),
own AS (
  SELECT e.employeeNumber, count(DISTINCT c.customerNumber) AS customers,
         count(DISTINCT o.orderNumber) AS orders, coalesce(sum(l.v), 0) AS v
  FROM employees e
  LEFT JOIN customers c ON c.salesRepEmployeeNumber = e.employeeNumber
  LEFT JOIN order_headers o ON o.customerNumber = c.customerNumber
  LEFT JOIN lines l ON l.orderNumber = o.orderNumber
  GROUP BY e.employeeNumber)
SELECT p.ancestor AS employeeNumber,
       CASE WHEN max(k.employeeNumber) IS NULL THEN count(*) END AS subtreeEmployees,
       CASE WHEN max(k.employeeNumber) IS NULL THEN sum(own.customers) END AS subtreeCustomers,
       CASE WHEN max(k.employeeNumber) IS NULL THEN sum(own.orders) END AS subtreeOrders,
       CASE WHEN max(k.employeeNumber) IS NULL THEN CAST(sum(own.v) AS DECIMAL(38,2)) END AS subtreeOrderValue
FROM pairs p
JOIN own ON own.employeeNumber = p.employeeNumber
LEFT JOIN on_cycle k ON k.employeeNumber = p.ancestor
GROUP BY p.ancestor
"""

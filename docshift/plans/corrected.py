"""Sales reports with the figures their headings ask for: every order line and every payment
counted exactly once, with no join fan-out. They share the per-customer figures of
``docshift.plans.figures`` with the reports that reproduce the fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.functions import line_value, total
from docshift.model import TOTAL
from docshift.plans.figures import customer_aggregates, customer_order_figures


def _zero() -> F.Column:
    return F.lit(0).cast(TOTAL)


def _customers_with_orders(customers: DataFrame, order_headers: DataFrame,
                           order_details: DataFrame, *extra: str) -> DataFrame:
    figures = customer_order_figures(order_headers, order_details).select("customerNumber", "orders", "orderValue")
    return customers.select("customerNumber", *extra).join(figures, "customerNumber", "left")


def employee_order_value(employees: DataFrame, customers: DataFrame, order_headers: DataFrame,
                         order_details: DataFrame) -> DataFrame:
    """Per employee: its customers, their orders, and the value of those orders' lines."""
    per_rep = (_customers_with_orders(customers, order_headers, order_details, "salesRepEmployeeNumber")
               .where(F.col("salesRepEmployeeNumber").isNotNull())
               .groupBy("salesRepEmployeeNumber")
               .agg(F.count("customerNumber").alias("NbCustomers"),
                    F.sum("orders").alias("NbOrders"),
                    total(F.sum("orderValue")).alias("orderValue")))
    joined = employees.join(per_rep, employees["employeeNumber"] == per_rep["salesRepEmployeeNumber"], "left")
    return joined.select("employeeNumber", "firstName", "lastName",
                         F.coalesce("NbCustomers", F.lit(0)).cast("bigint").alias("NbCustomers"),
                         F.coalesce("NbOrders", F.lit(0)).cast("bigint").alias("NbOrders"),
                         F.coalesce("orderValue", _zero()).alias("orderValue"))


def office_order_value(offices: DataFrame, employees: DataFrame, customers: DataFrame,
                       order_headers: DataFrame, order_details: DataFrame) -> DataFrame:
    """Per office, empty ones included: customers of its employees, their orders, the value of
    their lines, and customers whose known country differs exactly from the office's."""
    cust = _customers_with_orders(customers, order_headers, order_details,
                                  "salesRepEmployeeNumber", "country")
    staff = employees.where(F.col("officeCode").isNotNull()).select("employeeNumber", "officeCode")
    office_country = offices.select("officeCode", F.col("country").alias("officeCountry"))
    placed = (cust.join(staff, cust["salesRepEmployeeNumber"] == staff["employeeNumber"], "inner")
              .join(office_country, "officeCode", "inner"))
    per_office = (placed.groupBy("officeCode")
                  .agg(F.count("customerNumber").alias("NbCustomers"),
                       F.sum("orders").alias("NbOrders"),
                       total(F.sum("orderValue")).alias("orderValue"),
                       F.count(F.when(F.col("country") != F.col("officeCountry"), F.lit(1)))
                       .alias("customersFromDifferentCountry")))
    return (offices.select("officeCode", "city", "country")
            .join(per_office, "officeCode", "left")
            .select("officeCode", "city", "country",
                    F.coalesce("NbCustomers", F.lit(0)).cast("bigint").alias("NbCustomers"),
                    F.coalesce("NbOrders", F.lit(0)).cast("bigint").alias("NbOrders"),
                    F.coalesce("orderValue", _zero()).alias("orderValue"),
                    F.coalesce("customersFromDifferentCountry", F.lit(0)).cast("bigint")
                    .alias("customersFromDifferentCountry")))


def country_true_totals(customers: DataFrame, order_headers: DataFrame, order_details: DataFrame,
                        payments: DataFrame) -> DataFrame:
    """Per customer country: orders, value of their lines and amount paid, each line and each
    payment counted once; customers without orders or payments still make their country
    appear."""
    agg = customer_aggregates(customers, order_headers, order_details, payments, ("country",))
    return (agg.groupBy("country")
            .agg(F.sum("orders").cast("bigint").alias("NbOrders"),
                 F.coalesce(total(F.sum("orderValue")), _zero()).alias("orderValue"),
                 F.coalesce(total(F.sum("paid")), _zero()).alias("paidAmount"))
            .orderBy(F.col("country").asc_nulls_first()))


COUNTRY_TRUE_TOTALS_SQL = """
WITH ordered AS (
  SELECT c.country, count(DISTINCT o.orderNumber) AS n,
         coalesce(sum(od.quantityOrdered * od.priceEach), 0) AS v
  FROM customers c
  LEFT JOIN order_headers o ON o.customerNumber = c.customerNumber
  LEFT JOIN order_details od ON od.orderNumber = o.orderNumber
  GROUP BY c.country),
paid AS (
  SELECT c.country, coalesce(sum(p.amount), 0) AS p
  FROM customers c LEFT JOIN payments p ON p.customerNumber = c.customerNumber
  GROUP BY c.country)
SELECT ordered.country, ordered.n AS NbOrders, CAST(ordered.v AS DECIMAL(38,2)) AS orderValue,
       CAST(paid.p AS DECIMAL(38,2)) AS paidAmount
FROM ordered JOIN paid ON ordered.country IS NOT DISTINCT FROM paid.country
ORDER BY ordered.country NULLS FIRST
"""


def real_overpayers(customers: DataFrame, payments: DataFrame, order_headers: DataFrame,
                    order_details: DataFrame) -> DataFrame:
    """Customers whose payments exceed the value of what they ordered, each row counted once;
    customers who paid without ordering included."""
    agg = customer_aggregates(customers, order_headers, order_details, payments, ("customerName",))
    return (agg.select("customerNumber", "customerName", F.col("paid").alias("totalPaid"),
                       F.col("orderValue").alias("totalPurchased"))
            .where(F.col("totalPaid") > F.col("totalPurchased"))
            .orderBy("customerNumber"))


REAL_OVERPAYERS_SQL = """
WITH paid AS (SELECT customerNumber, sum(amount) AS p FROM payments GROUP BY customerNumber),
bought AS (
  SELECT o.customerNumber, sum(od.quantityOrdered * od.priceEach) AS v
  FROM order_headers o JOIN order_details od ON od.orderNumber = o.orderNumber
  GROUP BY o.customerNumber)
SELECT c.customerNumber, c.customerName,
       CAST(coalesce(paid.p, 0) AS DECIMAL(38,2)) AS totalPaid,
       CAST(coalesce(bought.v, 0) AS DECIMAL(38,2)) AS totalPurchased
FROM customers c
LEFT JOIN paid ON paid.customerNumber = c.customerNumber
LEFT JOIN bought ON bought.customerNumber = c.customerNumber
WHERE coalesce(paid.p, 0) > coalesce(bought.v, 0)
ORDER BY c.customerNumber
"""


def allocated_line_payments(products: DataFrame, order_details: DataFrame,
                            order_headers: DataFrame, customers: DataFrame,
                            payments: DataFrame) -> DataFrame:
    """Paid amount per (product line, customer country), each customer's payment total split
    over product lines in proportion to the value it ordered in each.

    Lines are joined to their orders and reduced per (customer, product) before products are
    joined, so a hot product reaches the product join as one row per buying customer."""
    per_product = (order_details.select("orderNumber", "productCode", line_value().alias("value"))
                   .join(order_headers.select("orderNumber", "customerNumber"), "orderNumber", "inner")
                   .groupBy("customerNumber", "productCode")
                   .agg(F.sum("value").alias("value")))
    per_line = (per_product.join(products.select("productCode", "productLine"), "productCode", "inner")
                .groupBy("customerNumber", "productLine")
                .agg(total(F.sum("value")).alias("lineValue")))
    per_customer = per_line.groupBy("customerNumber").agg(total(F.sum("lineValue")).alias("customerValue"))
    paid = payments.groupBy("customerNumber").agg(total(F.sum("amount")).alias("paid"))
    shares = (per_line.join(per_customer, "customerNumber", "inner")
              .join(customers.select("customerNumber", "country"), "customerNumber", "inner")
              .join(paid, "customerNumber", "left")
              .where((F.col("customerValue") > 0) & (F.col("lineValue") > 0)))
    share = (F.coalesce(F.col("paid"), _zero()).cast("double")
             * (F.col("lineValue").cast("double") / F.col("customerValue").cast("double")))
    return (shares.groupBy("productLine", "country")
            .agg(F.sum(share).alias("allocatedPaid"))
            .orderBy("productLine", F.col("country").asc_nulls_first()))


ALLOCATED_LINE_PAYMENTS_SQL = """
WITH paid AS (SELECT customerNumber, sum(amount) AS p FROM payments GROUP BY customerNumber),
per_line AS (
  SELECT o.customerNumber, p.productLine, sum(od.quantityOrdered * od.priceEach) AS vl
  FROM order_details od
  JOIN order_headers o ON o.orderNumber = od.orderNumber
  JOIN products p ON p.productCode = od.productCode
  GROUP BY o.customerNumber, p.productLine),
per_customer AS (SELECT customerNumber, sum(vl) AS v FROM per_line GROUP BY customerNumber)
SELECT l.productLine, c.country,
       sum(CAST(coalesce(paid.p, 0) AS DOUBLE) * (CAST(l.vl AS DOUBLE) / CAST(pc.v AS DOUBLE)))
         AS allocatedPaid
FROM per_line l
JOIN per_customer pc ON pc.customerNumber = l.customerNumber
JOIN customers c ON c.customerNumber = l.customerNumber
LEFT JOIN paid ON paid.customerNumber = l.customerNumber
WHERE pc.v > 0 AND l.vl > 0
GROUP BY l.productLine, c.country
ORDER BY l.productLine, c.country NULLS FIRST
"""

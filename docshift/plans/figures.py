"""Per-order and per-customer figures that every sales report builds on.

The reports' totals multiply through one-to-many joins (lines × payments per customer). Rather
than materialising those products, the joins' row counts are computed from these figures, which
keeps every report linear in the input: order_details is aggregated per order (partial
aggregation on the map side), joined once to the headers, and reduced per customer.

For one customer: ``orders`` (its order rows), ``lines`` (lines of those orders), ``orderValue``
(sum of quantity × price over those lines), ``linesOrOne`` (sum over its orders of
max(1, lines)), ``paymentRows`` and ``paid`` (its payments).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.functions import at_least_one, line_value, total
from docshift.model import TOTAL


def order_line_figures(order_details: DataFrame) -> DataFrame:
    """Per orderNumber present in order_details: ``lines`` and ``orderValue``."""
    return (order_details.groupBy("orderNumber")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(line_value()).alias("orderValue")))


def order_figures(order_headers: DataFrame, order_details: DataFrame) -> DataFrame:
    """Per order_headers row: orderNumber, customerNumber, lines, orderValue and linesOrOne.
    Orders without lines have 0 lines, value 0 and linesOrOne 1."""
    per_order = order_line_figures(order_details)
    return (order_headers.select("orderNumber", "customerNumber")
            .join(per_order, "orderNumber", "left")
            .select("orderNumber", "customerNumber",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce(total("orderValue"), F.lit(0).cast(TOTAL)).alias("orderValue"),
                    at_least_one(F.coalesce("lines", F.lit(0))).alias("linesOrOne")))


def customer_order_figures(order_headers: DataFrame, order_details: DataFrame) -> DataFrame:
    """Per customerNumber that has orders: orders, lines, orderValue, linesOrOne."""
    return (order_figures(order_headers, order_details)
            .groupBy("customerNumber")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("lines").alias("lines"),
                 total(F.sum("orderValue")).alias("orderValue"),
                 F.sum("linesOrOne").alias("linesOrOne")))


def customer_payment_figures(payments: DataFrame) -> DataFrame:
    """Per customerNumber that has payments: paymentRows and paid."""
    return (payments.groupBy("customerNumber")
            .agg(F.count(F.lit(1)).alias("paymentRows"), total(F.sum("amount")).alias("paid")))


def customer_aggregates(customers: DataFrame, order_headers: DataFrame,
                        order_details: DataFrame, payments: DataFrame,
                        extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per customers row with its order and payment figures, zeros when it has none.
    Lines whose order is missing belong to no customer."""
    orders = customer_order_figures(order_headers, order_details)
    paid = customer_payment_figures(payments)
    zero = F.lit(0).cast("bigint")
    zero_money = F.lit(0).cast(TOTAL)
    return (customers.select("customerNumber", *extra_columns)
            .join(orders, "customerNumber", "left")
            .join(paid, "customerNumber", "left")
            .select("customerNumber",
                    *extra_columns,
                    F.coalesce("orders", zero).alias("orders"),
                    F.coalesce("lines", zero).alias("lines"),
                    F.coalesce("paymentRows", zero).alias("paymentRows"),
                    F.coalesce("paid", zero_money).alias("paid"),
                    F.coalesce("orderValue", zero_money).alias("orderValue"),
                    F.coalesce("linesOrOne", zero).alias("linesOrOne")))


CUSTOMER_AGGREGATES_SQL = """
WITH per_order AS (
  SELECT o.orderNumber, o.customerNumber, count(d.orderNumber) AS nl,
         coalesce(sum(d.quantityOrdered * d.priceEach), 0) AS v
  FROM order_headers o LEFT JOIN order_details d ON d.orderNumber = o.orderNumber
  GROUP BY o.orderNumber, o.customerNumber),
per_customer AS (
  SELECT customerNumber, count(*) AS orders, sum(nl) AS lines, sum(v) AS v,
         sum(greatest(1, nl)) AS r
  FROM per_order GROUP BY customerNumber),
paid AS (
  SELECT customerNumber, count(*) AS n, sum(amount) AS p FROM payments GROUP BY customerNumber)
SELECT c.customerNumber,
       CAST(coalesce(pc.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(pc.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(pd.n, 0) AS BIGINT) AS paymentRows,
       CAST(coalesce(pd.p, 0) AS DECIMAL(38,2)) AS paid,
       CAST(coalesce(pc.v, 0) AS DECIMAL(38,2)) AS orderValue,
       CAST(coalesce(pc.r, 0) AS BIGINT) AS linesOrOne
FROM customers c
LEFT JOIN per_customer pc ON pc.customerNumber = c.customerNumber
LEFT JOIN paid pd ON pd.customerNumber = c.customerNumber
"""

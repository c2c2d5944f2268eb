"""What customers owe: payments set against orders, oldest first, and balances over the credit limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshift.functions import total
from docshift.model import TOTAL
from docshift.plans.figures import order_line_figures

_BEFORE = (Window.unboundedPreceding, -1)


def _or_zero(amount: Column) -> Column:
    return F.coalesce(total(amount), F.lit(0).cast(TOTAL))


def order_settlement(order_headers: DataFrame, order_details: DataFrame, payments: DataFrame) -> DataFrame:
    """What is paid and open on every order, and since when it is settled.

    A customer's payments cover its orders one after another, by orderDate, then orderNumber. An
    order is settled on the first day by whose end the customer has paid as much as all its orders
    up to this one are worth. Orders without value or not fully paid have no such day. Payments may be
    negative (refunds); order values must not be. An order without a customer or a date stays open.

    Running totals are made in two steps, so that no task holds all orders of a customer. Orders and payments
    are first summed per customer and day, which leaves at most one row per day of the calendar for
    each customer however much it buys; totals run over those rows. Then each day's orders are added
    up by themselves, next to the few payment days that can settle them.
    """
    orders = (order_headers.select("orderNumber", "customerNumber", "orderDate")
              .join(order_line_figures(order_details), "orderNumber", "left")
              .select("orderNumber", "customerNumber", "orderDate", _or_zero(F.col("orderValue")).alias("orderValue")))

    by_day = Window.partitionBy("customerNumber").orderBy("orderDate")
    order_days = (orders.groupBy("customerNumber", "orderDate").agg(total(F.sum("orderValue")).alias("dayValue"))
                  .withColumn("daysBefore", _or_zero(F.sum("dayValue").over(by_day.rowsBetween(*_BEFORE)))))

    # `reach` is the most that had been paid by the end of any day so far; a refund does not take it back.
    by_date = Window.partitionBy("customerNumber").orderBy("paymentDate")
    payment_days = (payments.groupBy("customerNumber", "paymentDate").agg(total(F.sum("amount")).alias("paid"))
                    .withColumn("upTo", total(F.sum("paid").over(by_date.rowsBetween(Window.unboundedPreceding, 0))))
                    .withColumn("reach", F.max("upTo").over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
                    .withColumn("before", _or_zero(F.max("upTo").over(by_date.rowsBetween(*_BEFORE)))))
    paid = payment_days.groupBy("customerNumber").agg(
        total(F.sum("paid")).alias("paid"), F.sort_array(F.collect_list(F.struct("paymentDate", "before", "reach"))).alias("steps"))
    day_end = F.col("daysBefore") + F.col("dayValue")
    days = (order_days.join(paid, "customerNumber", "left")
            .select("customerNumber", "orderDate", "daysBefore", _or_zero(F.col("paid")).alias("paid"),
                    F.filter("steps", lambda s: (s["reach"] > F.col("daysBefore")) & (s["before"] < day_end)).alias("steps")))

    in_day = Window.partitionBy("customerNumber", "orderDate").orderBy("orderNumber").rowsBetween(*_BEFORE)
    earlier = _or_zero(F.sum("orderValue").over(in_day))
    placed = orders.join(days, ["customerNumber", "orderDate"], "left").withColumn("earlier", total(F.coalesce("daysBefore", F.lit(0)) + earlier))
    covered = F.least("orderValue", F.greatest(_or_zero(F.col("paid")) - F.col("earlier"), F.lit(0).cast(TOTAL)))
    settling = F.filter("steps", lambda s: s["reach"] >= F.col("earlier") + F.col("orderValue"))
    settled = (F.col("orderValue") > 0) & (F.col("paidAmount") == F.col("orderValue"))
    return (placed.withColumn("paidAmount", total(covered))
            .select("orderNumber", "customerNumber", "orderDate", "orderValue", "paidAmount",
                    total(F.col("orderValue") - F.col("paidAmount")).alias("openAmount"),
                    F.when(settled, F.get(settling, F.lit(0))["paymentDate"]).alias("settledOn")))


# Customers whose ordered value less their payments is above their limit. A customer without a limit
# never appears. Lines and payments are summed per key before they meet another table.
CUSTOMERS_OVER_CREDIT_LIMIT_SQL = """
WITH line_values AS (
  SELECT orderNumber, sum(quantityOrdered * priceEach) AS orderValue FROM order_details GROUP BY orderNumber),
ordered AS (
  SELECT customerNumber, sum(orderValue) AS orderedValue
  FROM order_headers JOIN line_values USING (orderNumber) GROUP BY customerNumber),
paid AS (
  SELECT customerNumber, sum(amount) AS paidAmount FROM payments GROUP BY customerNumber),
balances AS (
  SELECT customerNumber, customerName, creditLimit,
         CAST(coalesce(orderedValue, 0) - coalesce(paidAmount, 0) AS DECIMAL(38,2)) AS balance
  FROM customers LEFT JOIN ordered USING (customerNumber) LEFT JOIN paid USING (customerNumber))
SELECT customerNumber, customerName, creditLimit, balance FROM balances WHERE balance > creditLimit
"""

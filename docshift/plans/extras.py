"""Further sales reports: late shipments, country totals over one spelling per country, and
the contingency table of orders in wide form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.functions import total
from docshift.model import TOTAL
from docshift.plans.cleaning import clean_country, clean_country_sql
from docshift.plans.figures import customer_aggregates
from docshift.plans.relational import line_country_orders


def clean_country_totals(customers: DataFrame, order_headers: DataFrame,
                         order_details: DataFrame, payments: DataFrame) -> DataFrame:
    """Per cleaned customer country: customers, orders, value of their lines and amount paid,
    each line and payment counted once."""
    agg = customer_aggregates(customers, order_headers, order_details, payments, ("country",))
    return (agg.groupBy(clean_country("country").alias("country"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
                 F.sum("orders").cast("bigint").alias("orders"),
                 F.coalesce(total(F.sum("orderValue")), F.lit(0).cast(TOTAL)).alias("orderValue"),
                 F.coalesce(total(F.sum("paid")), F.lit(0).cast(TOTAL)).alias("paidAmount"))
            .orderBy(F.col("country").asc_nulls_first()))


CLEAN_COUNTRY_TOTALS_SQL = f"""
WITH lines AS (SELECT orderNumber, sum(quantityOrdered * priceEach) AS v FROM order_details GROUP BY orderNumber),
ordered AS (
  SELECT o.customerNumber, count(*) AS n, coalesce(sum(l.v), 0) AS v
  FROM order_headers o LEFT JOIN lines l ON l.orderNumber = o.orderNumber GROUP BY o.customerNumber),
paid AS (SELECT customerNumber, sum(amount) AS p FROM payments GROUP BY customerNumber)
SELECT {clean_country_sql('c.country')} AS country,
       count(*) AS customers,
       CAST(coalesce(sum(ordered.n), 0) AS BIGINT) AS orders,
       CAST(coalesce(sum(ordered.v), 0) AS DECIMAL(38,2)) AS orderValue,
       CAST(coalesce(sum(paid.p), 0) AS DECIMAL(38,2)) AS paidAmount
FROM customers c
LEFT JOIN ordered ON ordered.customerNumber = c.customerNumber
LEFT JOIN paid ON paid.customerNumber = c.customerNumber
GROUP BY 1
ORDER BY 1 NULLS FIRST
"""


def late_shipments(customers: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Per customer country (cleaned) and order year: shipped orders, orders shipped after
    their required date, and the mean and largest number of days late over those."""
    days_late = F.datediff("shippedDate", "requiredDate")
    shipped = (order_headers.where(F.col("shippedDate").isNotNull())
               .select("customerNumber", F.year("orderDate").alias("orderYear"), days_late.alias("daysLate"))
               .join(customers.select("customerNumber", "country"), "customerNumber", "left"))
    late = F.col("daysLate") > 0
    return (shipped.groupBy(clean_country("country").alias("country"), "orderYear")
            .agg(F.count(F.lit(1)).cast("bigint").alias("shippedOrders"),
                 F.count(F.when(late, F.lit(1))).cast("bigint").alias("lateOrders"),
                 F.avg(F.when(late, F.col("daysLate"))).alias("meanDaysLate"),
                 F.max(F.when(late, F.col("daysLate"))).cast("bigint").alias("maxDaysLate"))
            .orderBy(F.col("country").asc_nulls_first(), "orderYear"))


LATE_SHIPMENTS_SQL = f"""
SELECT {clean_country_sql('c.country')} AS country, year(o.orderDate) AS orderYear,
       count(*) AS shippedOrders,
       count(*) FILTER (WHERE o.shippedDate > o.requiredDate) AS lateOrders,
       avg(CASE WHEN o.shippedDate > o.requiredDate THEN date_diff('day', o.requiredDate, o.shippedDate) END)
         AS meanDaysLate,
       CAST(max(CASE WHEN o.shippedDate > o.requiredDate THEN date_diff('day', o.requiredDate, o.shippedDate) END)
         AS BIGINT) AS maxDaysLate
FROM order_headers o LEFT JOIN customers c ON c.customerNumber = o.customerNumber
WHERE o.shippedDate IS NOT NULL
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2
"""


UNKNOWN_COUNTRY = "UNKNOWN"


def line_country_orders_wide(products: DataFrame, order_details: DataFrame,
                             order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """The contingency table of distinct orders as a wide table: one row per product line, one
    column per cleaned customer country ('UNKNOWN' for a missing country), 0 where no order.

    Cells of the long table are added up per cleaned country, which is exact because every
    order has exactly one customer country. The columns are read first, so Spark's limit on the
    values it looks up for a pivot does not apply."""
    long = line_country_orders(products, order_details, order_headers, customers)
    cleaned = long.select("productLine",
                          F.coalesce(clean_country("country"), F.lit(UNKNOWN_COUNTRY)).alias("country"),
                          "NbOrders")
    countries = [r["country"] for r in cleaned.select("country").distinct().orderBy("country").collect()]
    wide = cleaned.groupBy("productLine").pivot("country", countries).agg(F.sum("NbOrders"))
    return wide.select("productLine", *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint").alias(c) for c in countries]) \
        .orderBy("productLine")

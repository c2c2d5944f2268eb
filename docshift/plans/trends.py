"""Sales over time: months of each product line, and how many customers come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshift.functions import line_value, total, zero_if_null
from docshift.operators.skew import salted_join
from docshift.plans.figures import order_line_figures


def monthly_sales(products: DataFrame, order_headers: DataFrame, order_details: DataFrame) -> DataFrame:
    """Per product line and calendar month: orders, value, the value since January and that of the same month a year before.

    Months run from the first order to the last, those without sales included. Only lines whose order and product
    exist count; an order or product that is stored twice repeats its lines. Without orders there are no months, so the result is empty.

    Lines are summed per order and product line before orders are counted, so that an order counts once however many of
    its products belong to the line. They meet their products first and their orders last: the last join leaves the
    lines of an order in one task, where they are summed without another shuffle. Products that fill a large share of
    the lines are spread over several tasks.
    """
    month = F.trunc("orderDate", "month")
    first, last = order_headers.agg(F.min(month), F.max(month)).first()
    lines = salted_join(order_details.select("orderNumber", "productCode", line_value().alias("value")),
                        products.select("productCode", "productLine"), "productCode").drop("productCode")
    lines = lines.join(order_headers.select("orderNumber", month.alias("month")), "orderNumber")
    sold = (lines.groupBy("productLine", "month", "orderNumber").agg(F.sum("value").alias("value"))
            .groupBy("productLine", "month").agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("value")))
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    every = products.select("productLine").distinct().select("productLine", F.explode(months).alias("month"))
    rows = every.join(sold, ["productLine", "month"], "left").select(
        "productLine", "month", zero_if_null("orders").cast("bigint").alias("numberOfOrders"),
        total(zero_if_null("value")).alias("orderValue"))
    line = Window.partitionBy("productLine").orderBy("month")
    year = Window.partitionBy("productLine", F.year("month")).orderBy("month")
    before = F.col("yearBefore").cast("double")
    return rows.select(
        "*", total(F.sum("orderValue").over(year)).alias("yearToDate"), F.lag("orderValue", 12).over(line).alias("yearBefore")
    ).withColumn("ratio", F.when(before != 0, F.col("orderValue").cast("double") / before))


def customer_retention(order_headers: DataFrame, order_details: DataFrame) -> DataFrame:
    """Customers by the quarter of their first order: how many order again in each later quarter, and for how much.

    One row per such quarter and number of quarters since, up to the last order. Orders without a date or customer are
    left out. Orders are summed per customer and quarter first, so a customer with very many orders is a few rows when
    its first quarter is looked up.
    """
    quarter = F.trunc("orderDate", "quarter")
    last = order_headers.agg(F.max(quarter)).first()[0]
    dated = order_headers.where("orderDate IS NOT NULL AND customerNumber IS NOT NULL")
    active = (dated.select("orderNumber", "customerNumber", quarter.alias("quarter"))
              .join(order_line_figures(order_details), "orderNumber", "left")
              .groupBy("customerNumber", "quarter").agg(F.sum("orderValue").alias("value")))

    def since(end: Column) -> Column:
        return F.round(F.months_between(end, "cohort") / 3).cast("bigint")

    placed = active.withColumn("cohort", F.min("quarter").over(Window.partitionBy("customerNumber")))
    found = (placed.groupBy("cohort", since(F.col("quarter")).alias("quartersSince"))
             .agg(F.count(F.lit(1)).alias("active"), F.sum("value").alias("value")))
    # Every customer orders in its own first quarter, so the active ones there are all of the cohort.
    every = found.where("quartersSince = 0").select(
        "cohort", F.col("active").alias("cohortCustomers"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), since(F.lit(last).cast("date")))).alias("quartersSince"))
    customers = F.coalesce("active", F.lit(0).cast("bigint"))
    return every.join(found, ["cohort", "quartersSince"], "left").select(
        "cohort", "quartersSince", "cohortCustomers", customers.alias("activeCustomers"),
        (customers / F.col("cohortCustomers")).alias("share"), total(zero_if_null("value")).alias("orderValue"))

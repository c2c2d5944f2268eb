"""Reports on the product range: products bought together, and one sheet per product line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docshift.functions import line_value, total
from docshift.operators.skew import salted_join


def products_bought_together(order_headers: DataFrame, order_details: DataFrame, most: int = 5) -> DataFrame:
    """For every product, the ``most`` other products that share the most existing orders with it.

    ``ordersTogether`` counts the orders with at least one line of each, ``share`` divides it by all
    orders of the product. Ties go to the smaller code.

    Pairs are made inside each order, from its set of products, so their number follows the size
    of orders and not how often a product sells. Each pair is counted once, in one direction, and
    summed per task before the shuffle; only the counts are then turned both ways.
    """
    baskets = (order_details.groupBy("orderNumber").agg(F.sort_array(F.collect_set("productCode")).alias("codes"))
               .join(order_headers.select("orderNumber"), "orderNumber", "left_semi"))
    pairs = (baskets.where(F.size("codes") > 1).select("codes", F.posexplode("codes").alias("at", "productCode"))
             .select("productCode", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("otherProductCode"))
             .groupBy("productCode", "otherProductCode").agg(F.count(F.lit(1)).alias("ordersTogether")))
    both_ways = pairs.select("*", F.explode(F.array(
        F.struct(F.col("productCode").alias("a"), F.col("otherProductCode").alias("b")),
        F.struct(F.col("otherProductCode").alias("a"), F.col("productCode").alias("b")))).alias("way"))
    both_ways = both_ways.select(F.col("way.a").alias("productCode"), F.col("way.b").alias("otherProductCode"), "ordersTogether")
    best = Window.partitionBy("productCode").orderBy(F.desc("ordersTogether"), "otherProductCode")
    ranked = both_ways.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= most)
    sold = baskets.select(F.explode("codes").alias("productCode")).groupBy("productCode").agg(F.count(F.lit(1)).alias("orders"))
    return ranked.join(sold, "productCode").select(
        "productCode", "rank", "otherProductCode", "ordersTogether", (F.col("ordersTogether") / F.col("orders")).alias("share"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (
  SELECT DISTINCT orderNumber, productCode FROM order_details SEMI JOIN order_headers USING (orderNumber)),
sold AS (SELECT productCode, count(*) AS orders FROM bought GROUP BY productCode),
pairs AS (
  SELECT a.productCode, b.productCode AS otherProductCode, count(*) AS ordersTogether
  FROM bought a JOIN bought b ON a.orderNumber = b.orderNumber AND a.productCode <> b.productCode
  GROUP BY a.productCode, b.productCode),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY productCode ORDER BY ordersTogether DESC, otherProductCode) AS rank FROM pairs)
SELECT productCode, rank, otherProductCode, ordersTogether, ordersTogether / orders AS share
FROM ranked JOIN sold USING (productCode) WHERE rank <= 5
"""

ALL_COUNTRIES = "All"


def product_line_sheets(products: DataFrame, customers: DataFrame, order_headers: DataFrame,
                        order_details: DataFrame) -> DataFrame:
    """One document per product line: a list with the figures of the whole line first ('All'), then
    those of each customer country, null first.

    Counts lines whose order, customer and product exist. Lines are summed per order and product,
    then per order and product line, after which every row is one order; both levels of totals come from one
    pass over these rows.
    """
    value = F.sum(line_value())
    sold = order_details.groupBy("orderNumber", "productCode").agg(value.alias("orderValue"))
    lines = salted_join(sold, products.select("productCode", "productLine"), "productCode", counted=order_details)
    per_order = lines.groupBy("orderNumber", "productLine").agg(F.sum("orderValue").alias("orderValue"))
    countries = (order_headers.select("orderNumber", "customerNumber")
                 .join(customers.select("customerNumber", "country"), "customerNumber").select("orderNumber", "country"))
    figures = (per_order.join(countries, "orderNumber")
               .groupingSets([["productLine", "country"], ["productLine"]], "productLine", "country")
               .agg(F.grouping("country").alias("isTotal"), F.count(F.lit(1)).alias("numberOfOrders"),
                    total(F.sum("orderValue")).alias("orderValue")))

    def record(country: F.Column) -> F.Column:
        return F.struct(country.alias("country"), "numberOfOrders", "orderValue")

    return (figures.groupBy("productLine")
            .agg(F.collect_list(F.when(F.col("isTotal") == 1, record(F.lit(ALL_COUNTRIES)))).alias("head"),
                 F.sort_array(F.collect_list(F.when(F.col("isTotal") == 0, record(F.col("country"))))).alias("rest"))
            .select("productLine", F.concat("head", "rest").alias("countries")))


PRODUCT_LINE_SHEETS_SQL = """
WITH counted AS (
  SELECT p.productLine, c.country, o.orderNumber, sum(d.quantityOrdered * d.priceEach) AS v
  FROM order_details d JOIN products p USING (productCode) JOIN order_headers o USING (orderNumber)
  JOIN customers c USING (customerNumber) GROUP BY ALL),
cells AS (
  SELECT productLine, 1 AS part, country, count(*) AS n, sum(v) AS v FROM counted GROUP BY ALL
  UNION ALL SELECT productLine, 0, 'All', count(DISTINCT orderNumber), sum(v) FROM counted GROUP BY ALL)
SELECT productLine, list({'country': country, 'numberOfOrders': n, 'orderValue': CAST(v AS DECIMAL(38,2))}
                         ORDER BY part, country NULLS FIRST) AS countries
FROM cells GROUP BY productLine
"""

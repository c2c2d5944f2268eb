"""Approximate-count versions of the product and contingency reports, for order histories too
large for exact distinct counts.

Distinct counts use HyperLogLog sketches: each task builds a sketch per group and only sketches
are shuffled and merged, so a hot product or country costs no more than any other and no
per-value deduplication shuffle is needed. The relative standard error is at most 1%, so estimates
land well within 5% of the exact count; an empty group estimates 0. Sums stay exact.

Countries and product lines are few and take fixed-size sketches (``approx_count_distinct``).
Products are many and most of them sell little, so theirs (``hll_sketch_agg``) start as a short list
of hashes and reach full size only for products with thousands of orders or customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.plans.relational import lines_with_orders

RELATIVE_ERROR = 0.01
SKETCH_BITS = 14  # 2^14 registers: a relative standard error of 0.8%


def _estimated_distinct(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS))


def product_sales_approx(products: DataFrame, order_details: DataFrame,
                         order_headers: DataFrame) -> DataFrame:
    """Per product, unsold ones included: estimated distinct orders and customers, exact total
    quantity (null when the product has no lines)."""
    lines = lines_with_orders(order_details.select("orderNumber", "productCode", "quantityOrdered"),
                              order_headers)
    per_product = (lines.groupBy("productCode")
                   .agg(_estimated_distinct("matchedOrder").alias("NbOrder"),
                        F.sum("quantityOrdered").alias("TtQuantity"),
                        _estimated_distinct("customerNumber").alias("NbDistinctCustomers")))
    return (products.select("productCode", "productName")
            .join(per_product, "productCode", "left")
            .select("productCode", "productName",
                    F.coalesce("NbOrder", F.lit(0)).cast("bigint").alias("NbOrder"),
                    F.col("TtQuantity").cast("bigint").alias("TtQuantity"),
                    F.coalesce("NbDistinctCustomers", F.lit(0)).cast("bigint").alias("NbDistinctCustomers")))


def line_country_orders_approx(products: DataFrame, order_details: DataFrame,
                               order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Contingency table of estimated distinct orders per (product line, customer country),
    with the same cells as the exact report."""
    orders = (order_headers.select("orderNumber", F.col("orderNumber").alias("matchedOrder"), "customerNumber")
              .join(customers.select("customerNumber", "country"), "customerNumber", "left")
              .drop("customerNumber"))
    lines = order_details.select("orderNumber", "productCode").join(orders, "orderNumber", "left")
    product_lines = products.select("productCode", "productLine")
    sold = lines.join(product_lines, "productCode", "inner").select("productLine", "country", "matchedOrder")
    sold_codes = order_details.select("productCode").distinct()
    unsold = (product_lines.join(sold_codes, "productCode", "left_anti")
              .select("productLine", F.lit(None).cast("string").alias("country"),
                      F.lit(None).cast("bigint").alias("matchedOrder")))
    return (sold.unionByName(unsold)
            .groupBy("productLine", "country")
            .agg(F.approx_count_distinct("matchedOrder", RELATIVE_ERROR).cast("bigint").alias("NbOrders"))
            .orderBy("productLine", F.col("country").asc_nulls_first()))

"""The ten sales reports over the relational tables.

Each report returns exactly what its defining SQL join query returns, including the money
totals that its chains of one-to-many joins inflate (payments repeated once per order, lines
once per payment). Those inflated figures are computed from per-customer counts and sums
(``docshift.plans.figures``) instead of materialising the joined rows, so every report stays
linear in its input.

Skew: aggregations use partial (map-side) aggregation, so a hot customer or product collapses
before the shuffle. Lines are only ever joined to products after they have been reduced per
product, or through joins whose skewed side adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.functions import at_least_one, total
from docshift.model import TOTAL
from docshift.operators.skew import salted_join
from docshift.plans.figures import customer_aggregates, customer_payment_figures


def _orders_per_customer(order_headers: DataFrame) -> DataFrame:
    return order_headers.groupBy("customerNumber").agg(F.count(F.lit(1)).alias("orders"))


# 1 ------------------------------------------------------------------------------------------

def customers_without_orders(customers: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Customers that appear in no order, names unchanged."""
    ordering = order_headers.select("customerNumber").where(F.col("customerNumber").isNotNull()).distinct()
    return (customers.join(ordering, "customerNumber", "left_anti")
            .select("customerNumber", "customerName"))


# 2 ------------------------------------------------------------------------------------------

def customer_order_payments(customers: DataFrame, order_headers: DataFrame,
                            payments: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Per customer: ``orders`` and the payment figures, for reports that need no lines."""
    zero = F.lit(0).cast("bigint")
    return (customers.select("customerNumber", *extra_columns)
            .join(_orders_per_customer(order_headers), "customerNumber", "left")
            .join(customer_payment_figures(payments), "customerNumber", "left")
            .select("customerNumber", *extra_columns,
                    F.coalesce("orders", zero).alias("orders"),
                    F.coalesce("paymentRows", zero).alias("paymentRows"),
                    F.coalesce("paid", F.lit(0).cast(TOTAL)).alias("paid")))


def _fanout_amount() -> F.Column:
    """Sum of payments as a customers ⋈ orders ⋈ payments join adds them: each payment once per
    order of its customer; null when no customer has both."""
    return total(F.sum(F.when((F.col("orders") > 0) & (F.col("paymentRows") > 0),
                              F.col("orders") * F.col("paid"))))


def employee_sales(employees: DataFrame, customers: DataFrame, order_headers: DataFrame,
                   payments: DataFrame) -> DataFrame:
    """Per employee: customers it represents, their orders, and the payment-based amount with
    the join fan-out (orders × payments of each customer); null when nothing joins."""
    cust = customer_order_payments(customers, order_headers, payments, ("salesRepEmployeeNumber",))
    per_rep = (cust.where(F.col("salesRepEmployeeNumber").isNotNull())
               .groupBy("salesRepEmployeeNumber")
               .agg(F.count("customerNumber").alias("NbCustomers"),
                    F.sum("orders").alias("NbOrders"),
                    _fanout_amount().alias("TtAmount")))
    joined = employees.join(per_rep, employees["employeeNumber"] == per_rep["salesRepEmployeeNumber"], "left")
    return joined.select("employeeNumber", "firstName", "lastName",
                         F.coalesce("NbCustomers", F.lit(0)).cast("bigint").alias("NbCustomers"),
                         F.coalesce("NbOrders", F.lit(0)).cast("bigint").alias("NbOrders"),
                         F.col("TtAmount").cast(TOTAL).alias("TtAmount"))


# 3 ------------------------------------------------------------------------------------------

def office_sales(offices: DataFrame, employees: DataFrame, customers: DataFrame,
                 order_headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Per office, empty ones included: customers of its employees, their orders, the fan-out
    amount, and customers whose country is known and differs exactly from the office's."""
    cust = customer_order_payments(customers, order_headers, payments,
                                   ("salesRepEmployeeNumber", "country"))
    staff = employees.where(F.col("officeCode").isNotNull()).select("employeeNumber", "officeCode")
    office_country = offices.select("officeCode", F.col("country").alias("officeCountry"))
    placed = (cust.join(staff, cust["salesRepEmployeeNumber"] == staff["employeeNumber"], "inner")
              .join(office_country, "officeCode", "inner"))
    per_office = (placed.groupBy("officeCode")
                  .agg(F.count("customerNumber").alias("NbCustomers"),
                       F.sum("orders").alias("NbOrder"),
                       _fanout_amount().alias("TtAmount"),
                       F.count(F.when(F.col("country") != F.col("officeCountry"), F.lit(1)))
                       .alias("customersFromDifferentCountry")))
    return (offices.select("officeCode", "city", "country")
            .join(per_office, "officeCode", "left")
            .select("officeCode", "city", "country",
                    F.coalesce("NbCustomers", F.lit(0)).cast("bigint").alias("NbCustomers"),
                    F.coalesce("NbOrder", F.lit(0)).cast("bigint").alias("NbOrder"),
                    F.col("TtAmount").cast(TOTAL).alias("TtAmount"),
                    F.coalesce("customersFromDifferentCountry", F.lit(0)).cast("bigint")
                    .alias("customersFromDifferentCountry")))


# 4 ------------------------------------------------------------------------------------------

def lines_with_orders(order_details: DataFrame, order_headers: DataFrame,
                      order_columns: tuple[str, ...] = ("customerNumber",)) -> DataFrame:
    """Every line with ``matchedOrder`` (its orderNumber when the order exists, else null) and
    the requested order columns (null for a missing order). Shuffled by orderNumber."""
    orders = order_headers.select("orderNumber", F.col("orderNumber").alias("matchedOrder"),
                                  *order_columns)
    return order_details.join(orders, "orderNumber", "left")


def product_sales(products: DataFrame, order_details: DataFrame,
                  order_headers: DataFrame) -> DataFrame:
    """Per product, unsold ones included: distinct existing orders, total quantity over all its
    lines (null when none), distinct customers of those orders.

    Lines are joined to their orders (one shuffle by orderNumber) and reduced per
    (order, product) in place, since that grouping is already co-partitioned; only then is
    anything grouped by product, where partial aggregation absorbs a hot product."""
    lines = order_details.select("orderNumber", "productCode", "quantityOrdered")
    per_pair = (lines_with_orders(lines, order_headers)
                .groupBy("orderNumber", "productCode")
                .agg(F.sum("quantityOrdered").alias("quantity"),
                     F.max("matchedOrder").alias("matchedOrder"),
                     F.max("customerNumber").alias("customerNumber")))
    per_product = (per_pair.groupBy("productCode")
                   .agg(F.count("matchedOrder").alias("NbOrder"),
                        F.sum("quantity").alias("TtQuantity"),
                        F.count_distinct("customerNumber").alias("NbDistinctCustomers")))
    return (products.select("productCode", "productName")
            .join(per_product, "productCode", "left")
            .select("productCode", "productName",
                    F.coalesce("NbOrder", F.lit(0)).cast("bigint").alias("NbOrder"),
                    F.col("TtQuantity").cast("bigint").alias("TtQuantity"),
                    F.coalesce("NbDistinctCustomers", F.lit(0)).cast("bigint")
                    .alias("NbDistinctCustomers")))


# 5 ------------------------------------------------------------------------------------------

def country_sales(customers: DataFrame, order_headers: DataFrame, order_details: DataFrame,
                  payments: DataFrame) -> DataFrame:
    """Per customer country (null one group, exact values): distinct orders; ordered amount
    Σ V × max(1, np) and paid amount Σ P × max(1, R), the totals a customers ⋈ orders ⋈ lines ⋈
    payments join adds up; customers without orders are kept."""
    agg = customer_aggregates(customers, order_headers, order_details, payments, ("country",))
    return (agg.groupBy("country")
            .agg(F.sum("orders").cast("bigint").alias("NbOrders"),
                 F.coalesce(total(F.sum(F.col("orderValue") * at_least_one("paymentRows"))),
                            F.lit(0).cast(TOTAL)).alias("TotalOrderAmount"),
                 F.coalesce(total(F.sum(F.col("paid") * at_least_one("linesOrOne"))),
                            F.lit(0).cast(TOTAL)).alias("TotalPaidAmount"))
            .orderBy(F.col("country").asc_nulls_first()))


# 6 and 7 ------------------------------------------------------------------------------------

def _order_countries(order_headers: DataFrame, customers: DataFrame,
                     payments: DataFrame | None = None) -> DataFrame:
    """Per order: its customer's country and, when asked, the customer's payment total ``P``;
    both null when the customer does not exist."""
    cust = customers.select("customerNumber", "country")
    if payments is not None:
        cust = cust.join(customer_payment_figures(payments).select("customerNumber", "paid"),
                         "customerNumber", "left")
    return order_headers.select("orderNumber", "customerNumber").join(cust, "customerNumber", "left")


def line_country_orders(products: DataFrame, order_details: DataFrame,
                        order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Long-form contingency table: distinct existing orders per (productLine, customer
    country). Products without lines and lines of missing orders give null-country cells."""
    per_order = _order_countries(order_headers, customers).select(
        "orderNumber", F.col("orderNumber").alias("matchedOrder"), "country")
    pairs = (order_details.select("orderNumber", "productCode")
             .join(per_order, "orderNumber", "left")
             .select("orderNumber", "productCode", "matchedOrder", "country")
             .distinct())
    lines = products.select("productCode", "productLine")
    sold = pairs.join(lines, "productCode", "inner").select("productLine", "country", "matchedOrder")
    sold_codes = pairs.select("productCode").distinct()
    unsold = (lines.join(sold_codes, "productCode", "left_anti")
              .select("productLine", F.lit(None).cast("string").alias("country"),
                      F.lit(None).cast("bigint").alias("matchedOrder")))
    return (sold.unionByName(unsold)
            .groupBy("productLine", "country")
            .agg(F.count_distinct("matchedOrder").cast("bigint").alias("NbOrders"))
            .orderBy("productLine", F.col("country").asc_nulls_first()))


def line_country_payments(products: DataFrame, order_details: DataFrame,
                          order_headers: DataFrame, customers: DataFrame,
                          payments: DataFrame) -> DataFrame:
    """Long-form table of paid amount per (productLine, customer country) as the join of
    products, lines, orders, customers and payments sums it: each of a customer's lines on the
    line's products adds the customer's whole payment total. 0 when nothing is paid."""
    per_order = _order_countries(order_headers, customers, payments).select("orderNumber", "country", "paid")
    per_product = (order_details.select("orderNumber", "productCode")
                   .join(per_order, "orderNumber", "left")
                   .groupBy("productCode", "country")
                   .agg(F.sum("paid").alias("amount")))
    lines = products.select("productCode", "productLine")
    sold = per_product.join(lines, "productCode", "inner").select("productLine", "country", "amount")
    sold_codes = per_product.select("productCode").distinct()
    unsold = (lines.join(sold_codes, "productCode", "left_anti")
              .select("productLine", F.lit(None).cast("string").alias("country"),
                      F.lit(None).cast(TOTAL).alias("amount")))
    return (sold.unionByName(unsold)
            .groupBy("productLine", "country")
            .agg(F.coalesce(total(F.sum("amount")), F.lit(0).cast(TOTAL)).alias("TotalAmount"))
            .orderBy("productLine", F.col("country").asc_nulls_first()))


# 8 ------------------------------------------------------------------------------------------

def mean_margin(per_product: DataFrame, products: DataFrame, name: str) -> DataFrame:
    """Unweighted mean of priceEach − buyPrice from per-product price sums and line counts:
    (Σ price − n × buyPrice) / n, with whole cents divided as doubles: a decimal quotient would keep
    six places and turn close means into ties."""
    joined = per_product.join(products.select("productCode", "productName", "buyPrice"),
                              "productCode", "inner")
    cents = (100 * (F.col("priceSum") - F.col("lineCount") * F.col("buyPrice"))).cast("double")
    return joined.select("productCode", "productName", (cents / (100 * F.col("lineCount"))).alias(name))


def price_sums(lines: DataFrame) -> DataFrame:
    return lines.groupBy("productCode").agg(F.sum("priceEach").alias("priceSum"),
                                            F.count(F.lit(1)).alias("lineCount"))


def top_margin_products(products: DataFrame, order_details: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest mean unit margin over their lines, ties broken by
    productCode. Lines are reduced per product before the join, so a hot product costs one
    partial aggregate, and the top k is taken per partition before a single merge."""
    margins = mean_margin(price_sums(order_details), products, "marge_moy")
    return margins.orderBy(F.col("marge_moy").desc(), F.col("productCode").asc()).limit(k)


# 9 ------------------------------------------------------------------------------------------

def loss_sales(products: DataFrame, order_details: DataFrame, order_headers: DataFrame,
               customers: DataFrame) -> DataFrame:
    """Every line priced strictly below its product's buy price, repeats kept, with the
    customer of its order (null when the order or the customer is missing). Every line must
    meet its product, so the product join spreads the lines of hot products over salts."""
    losses = (salted_join(order_details.select("orderNumber", "productCode", "priceEach"),
                          products.select("productCode", "productName", "buyPrice"), "productCode")
              .where(F.col("priceEach") < F.col("buyPrice")))
    buyers = (order_headers.select("orderNumber", "customerNumber")
              .join(customers.select("customerNumber", "customerName"), "customerNumber", "inner"))
    return (losses.join(buyers, "orderNumber", "left")
            .select("productCode", "productName", "customerName", "customerNumber",
                    "priceEach", "buyPrice"))


# 10 -----------------------------------------------------------------------------------------

def fanout_overpayers(customers: DataFrame, payments: DataFrame, order_headers: DataFrame,
                      order_details: DataFrame) -> DataFrame:
    """Customers whose paid total exceeds their purchases as the inner join of customers,
    payments, orders and lines sums them: paid P × nl against purchased V × np, so in effect
    the mean payment against the mean line value."""
    agg = customer_aggregates(customers, order_headers, order_details, payments, ("customerName",))
    paid = (F.col("paid") * F.col("lines")).cast(TOTAL)
    bought = (F.col("orderValue") * F.col("paymentRows")).cast(TOTAL)
    return (agg.where((F.col("paymentRows") > 0) & (F.col("lines") > 0))
            .select("customerNumber", "customerName", paid.alias("mt_tot_paye"),
                    bought.alias("mt_tot_achats"))
            .where(F.col("mt_tot_paye") > F.col("mt_tot_achats"))
            .orderBy("customerNumber"))

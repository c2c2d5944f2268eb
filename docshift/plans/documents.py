"""The ten sales reports over the document collections.

These read only the ``customers``, ``products``, ``orders`` and ``employees`` collections, and
compute what the document form of each report computes, which differs from the relational form
where documents lost or duplicated data (payments copied into every order, lines of missing
orders dropped, placeholder rows, sums of nothing being 0).

Per-order figures come straight from each document with list folds (``size``, ``aggregate``),
so nothing is exploded unless a report groups by a line field, and lists are exploded inside
the partition that holds the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.functions import (
    array_field_sum,
    array_fields,
    array_line_value,
    array_size,
    at_least_one,
    differs,
    total,
)
from docshift.model import TOTAL
from docshift.operators.skew import salted_join, spread_rows
from docshift.plans.relational import mean_margin, price_sums

CAR_LINES = ("Classic Cars", "Vintage Cars")
PLACEHOLDER_COUNTRY = "None"


def _zero_money() -> Column:
    return F.lit(0).cast(TOTAL)


def order_document_figures(orders: DataFrame) -> DataFrame:
    """Per order document: lineItems, orderValue, paymentItems and embeddedPaid, from the
    embedded lists alone; 0 for empty lists."""
    return orders.select(
        "orderNumber", "customerNumber",
        array_size("orderDetails", "quantityOrdered").alias("lineItems"),
        array_line_value("orderDetails").alias("orderValue"),
        array_size("payments", "amount").alias("paymentItems"),
        array_field_sum("payments", "amount").alias("embeddedPaid"),
    )


ORDER_DOCUMENT_TOTALS_SQL = """
WITH l AS (SELECT orderNumber, count(*) AS n, sum(quantityOrdered * priceEach) AS v
           FROM order_details GROUP BY orderNumber),
p AS (SELECT customerNumber, count(*) AS n, sum(amount) AS v FROM payments GROUP BY customerNumber)
SELECT o.orderNumber, o.customerNumber,
       CAST(coalesce(l.n, 0) AS BIGINT) AS lineItems,
       CAST(coalesce(l.v, 0) AS DECIMAL(38,2)) AS orderValue,
       CAST(coalesce(p.n, 0) AS BIGINT) AS paymentItems,
       CAST(coalesce(p.v, 0) AS DECIMAL(38,2)) AS embeddedPaid
FROM order_headers o
LEFT JOIN l ON l.orderNumber = o.orderNumber
LEFT JOIN p ON p.customerNumber = o.customerNumber
"""


def _customer_document_figures(orders: DataFrame) -> DataFrame:
    """Per customerNumber over its order documents: orders, embedded payment total summed over
    orders (``orderPaid``), and the two totals the fully unwound documents add up:
    ``unwoundValue`` = Σ value × max(1, payments) and ``unwoundPaid`` = Σ paid × max(1, lines)."""
    per_order = order_document_figures(orders)
    return (per_order.groupBy("customerNumber")
            .agg(F.count(F.lit(1)).alias("orders"),
                 total(F.sum("embeddedPaid")).alias("orderPaid"),
                 total(F.sum(F.col("orderValue") * at_least_one("paymentItems"))).alias("unwoundValue"),
                 total(F.sum(F.col("embeddedPaid") * at_least_one("lineItems"))).alias("unwoundPaid")))


def _line_items(orders: DataFrame, *fields: str, keep: tuple[str, ...] = ("orderNumber", "customerNumber")) -> DataFrame:
    """One row per embedded line item with the chosen item fields; only those fields of the
    list are read from storage."""
    item = F.explode(array_fields("orderDetails", *fields)).alias("item")
    return orders.select(*keep, item).select(*keep, *[F.col("item")[f].alias(f) for f in fields])


# 1 ------------------------------------------------------------------------------------------

def customers_without_orders_doc(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer documents that no order document names, one row per customer number."""
    ordering = orders.select("customerNumber").where(F.col("customerNumber").isNotNull()).distinct()
    return (customers.join(ordering, "customerNumber", "left_anti")
            .groupBy("customerNumber").agg(F.min("customerName").alias("customerName"))
            .orderBy("customerNumber"))


# 2 and 3 ------------------------------------------------------------------------------------

def _represented(customers: DataFrame, orders: DataFrame, *extra: str) -> DataFrame:
    figures = _customer_document_figures(orders).select("customerNumber", "orders", "orderPaid")
    return (customers.where(F.col("salesRepEmployeeNumber").isNotNull())
            .select("customerNumber", "salesRepEmployeeNumber", *extra)
            .join(figures, "customerNumber", "left"))


def employee_sales_doc(employees: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per employee document: its customers, their order documents, and the sum of the payments
    embedded in those orders (each customer's payments once per order); 0 when none."""
    per_rep = (_represented(customers, orders)
               .groupBy("salesRepEmployeeNumber")
               .agg(F.count("customerNumber").alias("numberOfCustomers"),
                    F.sum("orders").alias("numberOfOrders"),
                    total(F.sum("orderPaid")).alias("totalOrderAmount")))
    joined = employees.join(per_rep, employees["employeeNumber"] == per_rep["salesRepEmployeeNumber"], "left")
    return (joined.select("employeeNumber", "firstName", "lastName",
                          F.coalesce("numberOfCustomers", F.lit(0)).cast("bigint").alias("numberOfCustomers"),
                          F.coalesce("numberOfOrders", F.lit(0)).cast("bigint").alias("numberOfOrders"),
                          F.coalesce("totalOrderAmount", _zero_money()).alias("totalOrderAmount"))
            .orderBy("employeeNumber"))


def office_sales_doc(employees: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per embedded office of the employee documents (employees without an office form one
    null group; offices without employees are absent): customers, orders and embedded payment
    amount as in the employee report, and customers whose country is null or differs from the
    office's; in the null group every customer differs.

    Customers are reduced per employee (partial aggregation absorbs an employee with a large
    share of customers) before they meet the employee documents."""
    staff = employees.select("employeeNumber",
                             F.col("office.officeCode").alias("officeCode"),
                             F.col("office.city").alias("city"),
                             F.col("office.country").alias("officeCountry"))
    offices_of_staff = staff.select(F.col("employeeNumber").alias("salesRepEmployeeNumber"),
                                    F.col("officeCode").alias("repOffice"),
                                    F.col("officeCountry").alias("repCountry"))
    cust = _represented(customers, orders, "country").join(offices_of_staff, "salesRepEmployeeNumber", "inner")
    different = F.col("repOffice").isNull() | differs("country", "repCountry")
    per_rep = (cust.groupBy("salesRepEmployeeNumber")
               .agg(F.count("customerNumber").alias("customers"),
                    F.sum("orders").alias("orders"),
                    F.sum("orderPaid").alias("paid"),
                    F.count(F.when(different, F.lit(1))).alias("different")))
    placed = staff.join(per_rep, staff["employeeNumber"] == per_rep["salesRepEmployeeNumber"], "left")
    return (placed.groupBy("officeCode")
            .agg(F.min("city").alias("city"),
                 F.min("officeCountry").alias("officeCountry"),
                 F.coalesce(F.sum("customers"), F.lit(0)).cast("bigint").alias("numberOfCustomers"),
                 F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("numberOfOrders"),
                 F.coalesce(total(F.sum("paid")), _zero_money()).alias("totalOrderAmount"),
                 F.coalesce(F.sum("different"), F.lit(0)).cast("bigint").alias("customersFromDifferentCountry"))
            .orderBy(F.col("officeCode").asc_nulls_first()))


# 4 ------------------------------------------------------------------------------------------

def product_sales_doc(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per sold product: distinct orders, total quantity and distinct customers over the line
    items embedded in order documents. Items are reduced per product before the product
    documents are joined, so a hot product never meets a skewed join.

    Orders and customers are counted apart, each over rows dealt out by what it counts: nearly every item is
    a pair of its own, which one task could not hold for a whole file of documents."""
    items = _line_items(orders, "productCode", "quantityOrdered")
    per_order = (spread_rows(items.drop("customerNumber"), "orderNumber").groupBy("orderNumber", "productCode")
                 .agg(F.sum("quantityOrdered").alias("quantity")))
    buyers = spread_rows(items.select("customerNumber", "productCode"), "customerNumber", "productCode").distinct()
    per_product = (per_order.groupBy("productCode")
                   .agg(F.count("orderNumber").alias("numberOfOrders"),
                        F.sum("quantity").alias("totalQuantityOrdered"))
                   .join(buyers.groupBy("productCode").agg(F.count("customerNumber").alias("numberOfDistinctCustomers")),
                         "productCode"))
    return (per_product.join(products.select("productCode", "productName"), "productCode", "inner")
            .select("productCode", "productName",
                    F.col("numberOfOrders").cast("bigint"),
                    F.col("totalQuantityOrdered").cast("bigint"),
                    F.col("numberOfDistinctCustomers").cast("bigint"))
            .orderBy("productCode"))


# 5 ------------------------------------------------------------------------------------------

def country_sales_doc(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer country: order documents, Σ value × max(1, payments) and Σ embedded paid ×
    max(1, lines) over them, the totals of unwinding orders, lines and payments together.
    Payments of customers without orders were never embedded and count 0."""
    figures = _customer_document_figures(orders)
    return (customers.select("customerNumber", "country")
            .join(figures, "customerNumber", "left")
            .groupBy("country")
            .agg(F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("numberOfOrders"),
                 F.coalesce(total(F.sum("unwoundValue")), _zero_money()).alias("totalOrderAmount"),
                 F.coalesce(total(F.sum("unwoundPaid")), _zero_money()).alias("totalPaidAmount"))
            .orderBy(F.col("country").asc_nulls_first()))


# 6 and 7 ------------------------------------------------------------------------------------

def _with_placeholders(cells: DataFrame, value: str, zero: Column) -> DataFrame:
    """Add, for every product line present, a row with country 'None' and a zero value."""
    extra = cells.select("productLine").distinct().select(
        "productLine", F.lit(PLACEHOLDER_COUNTRY).alias("country"), zero.alias(value))
    return cells.unionByName(extra).orderBy("productLine", F.col("country").asc_nulls_first())


def car_line_orders_doc(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct order documents per (product line, customer country) for the two car lines,
    plus a 'None' row with count 0 per line present. Product codes are deduplicated inside each
    document before anything is exploded or joined."""
    codes = orders.select("orderNumber", "customerNumber",
                          F.array_distinct(F.col("orderDetails.productCode")).alias("codes"))
    with_country = codes.join(customers.select("customerNumber", "country"), "customerNumber", "inner")
    pairs = with_country.select("orderNumber", "country", F.explode("codes").alias("productCode"))
    car_products = (products.where(F.col("productLine").isin(*CAR_LINES))
                    .select("productCode", "productLine"))
    cells = (pairs.join(car_products, "productCode", "inner")
             .groupBy("productLine", "country")
             .agg(F.count_distinct("orderNumber").cast("bigint").alias("numberOfOrders")))
    return _with_placeholders(cells, "numberOfOrders", F.lit(0).cast("bigint"))


def line_country_payments_doc(orders: DataFrame, customers: DataFrame,
                              products: DataFrame) -> DataFrame:
    """Per (product line, customer country): for every embedded line item, the payment total
    embedded in its order, summed; plus a 'None' row with 0 per line present. Items are reduced
    per (product, country) before the product documents are joined."""
    per_order = orders.select("orderNumber", "customerNumber",
                              array_field_sum("payments", "amount").alias("embeddedPaid"),
                              F.col("orderDetails.productCode").alias("codes"))
    with_country = per_order.join(customers.select("customerNumber", "country"), "customerNumber", "inner")
    per_product = (with_country.select("country", "embeddedPaid", F.explode("codes").alias("productCode"))
                   .groupBy("productCode", "country")
                   .agg(F.sum("embeddedPaid").alias("paid")))
    cells = (per_product.join(products.select("productCode", "productLine"), "productCode", "inner")
             .groupBy("productLine", "country")
             .agg(F.coalesce(total(F.sum("paid")), _zero_money()).alias("totalPaidAmount")))
    return _with_placeholders(cells, "totalPaidAmount", _zero_money())


# 8 ------------------------------------------------------------------------------------------

def top_margin_products_doc(orders: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest mean unit margin over embedded line items, ties by
    productCode."""
    items = _line_items(orders, "productCode", "priceEach", keep=())
    margins = mean_margin(price_sums(items), products, "averageMargin")
    return margins.orderBy(F.col("averageMargin").desc(), F.col("productCode").asc()).limit(k)


# 9 ------------------------------------------------------------------------------------------

def loss_sales_doc(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every embedded line item priced strictly below its product's buy price, repeats kept,
    with its order's customer; items whose product or customer document is missing are
    dropped. The price filter runs before the customer join."""
    items = _line_items(orders, "productCode", "priceEach", keep=("customerNumber",))
    losses = (salted_join(items, products.select("productCode", "productName", "buyPrice"), "productCode")
              .where(F.col("priceEach") < F.col("buyPrice")))
    return (losses.join(customers.select("customerNumber", "customerName"), "customerNumber", "inner")
            .select("productCode", "productName", "customerName", "customerNumber",
                    "priceEach", "buyPrice"))


# 10 -----------------------------------------------------------------------------------------

def unwound_overpayers_doc(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers whose paid total exceeds their purchases as unwinding orders, lines and
    payments adds them up: Σ paid × max(1, lines) against Σ value × max(1, payments). Orders
    without lines count, customers without orders have 0 and 0."""
    figures = _customer_document_figures(orders)
    joined = customers.select("customerNumber", "customerName").join(figures, "customerNumber", "left")
    return (joined.select("customerNumber", "customerName",
                          F.coalesce("unwoundPaid", _zero_money()).alias("totalPaid"),
                          F.coalesce("unwoundValue", _zero_money()).alias("totalPurchased"))
            .where(F.col("totalPaid") > F.col("totalPurchased"))
            .orderBy("customerNumber"))

"""Lookups, unnesting and staging joins around the migration.

These are the building blocks the migration and the document reports use, exposed as jobs of
their own: lists attached by key, lists matched through a list of keys, the natural joins the
migration stages its data with, and the rows the migration loses.

Anti-joins project and deduplicate the key side first; the deduplication is a partial
aggregate, so each task ships each key once and a hot key costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.functions import array_size, differs, line_value, total
from docshift.operators import embed_one, lookup, lookup_by_keys, natural_join, unwind, unwind_items
from docshift.operators.skew import salted_join


def _keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def _value_list(parent: DataFrame, parent_key: str, child: DataFrame, child_key: str,
                value: str, name: str) -> DataFrame:
    """Attach to each parent row the ascending list of ``value`` over child rows whose
    ``child_key`` equals the parent's key; ``[]`` when none."""
    lists = (child.where(F.col(child_key).isNotNull())
             .groupBy(F.col(child_key).alias("__key"))
             .agg(F.sort_array(F.collect_list(value)).alias(name)))
    joined = parent.join(lists, parent[parent_key] == lists["__key"], "left")
    empty = F.array().cast(lists.schema[name].dataType)
    return joined.select(*[parent[c] for c in parent.columns], F.coalesce(lists[name], empty).alias(name))


def customers_with_order_numbers(customers: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Every customer with the ascending list of its order numbers and its length."""
    with_list = _value_list(customers.select("customerNumber", "customerName"), "customerNumber",
                            order_headers, "customerNumber", "orderNumber", "orderNumbers")
    return with_list.withColumn("numberOfOrders", F.size("orderNumbers").cast("bigint"))


CUSTOMERS_WITH_ORDER_NUMBERS_SQL = """
SELECT c.customerNumber, c.customerName,
       coalesce(list_sort(list(o.orderNumber) FILTER (WHERE o.orderNumber IS NOT NULL)), []) AS orderNumbers,
       count(o.orderNumber) AS numberOfOrders
FROM customers c LEFT JOIN order_headers o ON o.customerNumber = c.customerNumber
GROUP BY c.customerNumber, c.customerName
"""


def employee_order_lookup(employees: DataFrame, customers: DataFrame,
                          order_headers: DataFrame) -> DataFrame:
    """Every employee with the numbers of the customers it represents and, matched through that
    list of keys, the numbers of their orders, each order once."""
    with_customers = _value_list(employees.select("employeeNumber"), "employeeNumber", customers,
                                 "salesRepEmployeeNumber", "customerNumber", "customerNumbers")
    with_orders = lookup_by_keys(with_customers, "employeeNumber", "customerNumbers", order_headers,
                                 "customerNumber", "orders", item_columns=["orderNumber"])
    return with_orders.select("employeeNumber", "customerNumbers",
                              F.sort_array(F.transform("orders", lambda o: o["orderNumber"])).alias("orderNumbers"))


EMPLOYEE_ORDER_LOOKUP_SQL = """
WITH cust AS (
  SELECT e.employeeNumber,
         coalesce(list_sort(list(c.customerNumber) FILTER (WHERE c.customerNumber IS NOT NULL)), []) AS customerNumbers
  FROM employees e LEFT JOIN customers c ON c.salesRepEmployeeNumber = e.employeeNumber
  GROUP BY e.employeeNumber),
ord AS (
  SELECT e.employeeNumber,
         coalesce(list_sort(list(DISTINCT o.orderNumber) FILTER (WHERE o.orderNumber IS NOT NULL)), []) AS orderNumbers
  FROM employees e
  LEFT JOIN customers c ON c.salesRepEmployeeNumber = e.employeeNumber
  LEFT JOIN order_headers o ON o.customerNumber = c.customerNumber
  GROUP BY e.employeeNumber)
SELECT cust.employeeNumber, cust.customerNumbers, ord.orderNumbers
FROM cust JOIN ord ON ord.employeeNumber = cust.employeeNumber
"""


# Staging joins -------------------------------------------------------------------------------

def payments_with_orders(payments: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Every (payment, order) pair of the same customer: the natural join on customerNumber."""
    return natural_join(payments, order_headers)


PAYMENTS_WITH_ORDERS_SQL = "SELECT * FROM payments NATURAL JOIN order_headers"


def offices_with_employees(offices: DataFrame, employees: DataFrame) -> DataFrame:
    """Every employee that has an existing office, with the office's columns: the natural join
    on officeCode."""
    return natural_join(offices, employees)


OFFICES_WITH_EMPLOYEES_SQL = "SELECT * FROM offices NATURAL JOIN employees"


def lines_with_order_columns(order_details: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Every line whose order exists, with the order's columns: the natural join on
    orderNumber."""
    return natural_join(order_details, order_headers)


LINES_WITH_ORDER_COLUMNS_SQL = "SELECT * FROM order_details NATURAL JOIN order_headers"


# Rows the migration loses --------------------------------------------------------------------

def payments_without_orders(payments: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Payments of customers that have no order, repeats kept: no order document carries them."""
    return payments.join(_keys(order_headers, "customerNumber"), "customerNumber", "left_anti")


PAYMENTS_WITHOUT_ORDERS_SQL = """
SELECT p.* FROM payments p
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.customerNumber = p.customerNumber)
"""


def offices_without_employees(offices: DataFrame, employees: DataFrame) -> DataFrame:
    """Offices whose code no employee carries: no employee document embeds them."""
    return offices.join(_keys(employees, "officeCode"), "officeCode", "left_anti")


OFFICES_WITHOUT_EMPLOYEES_SQL = """
SELECT f.* FROM offices f
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.officeCode = f.officeCode)
"""


def orphan_lines(order_details: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Lines whose order does not exist, repeats kept; the migration cannot embed them."""
    return order_details.join(_keys(order_headers, "orderNumber"), "orderNumber", "left_anti")


ORPHAN_LINES_SQL = """
SELECT d.* FROM order_details d
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.orderNumber = d.orderNumber)
"""


def unsold_products(products: DataFrame, order_details: DataFrame) -> DataFrame:
    """Products on no order line at all, whether or not the line's order exists."""
    return (products.join(_keys(order_details, "productCode"), "productCode", "left_anti")
            .select("productCode", "productName", "productLine"))


UNSOLD_PRODUCTS_SQL = """
SELECT p.productCode, p.productName, p.productLine FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.productCode = p.productCode)
"""


def employees_without_customers(employees: DataFrame, customers: DataFrame) -> DataFrame:
    """Employees that no customer names as sales representative."""
    reps = _keys(customers, "salesRepEmployeeNumber")
    return (employees.join(reps, employees["employeeNumber"] == reps["salesRepEmployeeNumber"], "left_anti")
            .select("employeeNumber", "jobTitle", "officeCode"))


EMPLOYEES_WITHOUT_CUSTOMERS_SQL = """
SELECT e.employeeNumber, e.jobTitle, e.officeCode FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.salesRepEmployeeNumber = e.employeeNumber)
"""


# Flat views of the data ----------------------------------------------------------------------

def enriched_lines(order_details: DataFrame, order_headers: DataFrame, customers: DataFrame,
                   products: DataFrame) -> DataFrame:
    """The sales fact table: each line of an existing order with order, customer and product
    fields, its value and its unit margin (null without product).

    Lines meet their products while they are narrow, with the lines of hot products spread over
    salts. Orders take up their customers on their own (order-sized join), so the names and
    countries reach the lines in the last join and are never shuffled with them."""
    orders = (order_headers.select("orderNumber", "orderDate", "status", "customerNumber")
              .join(customers.select("customerNumber", "customerName", "country"), "customerNumber", "left"))
    lines = salted_join(order_details, products.select("productCode", "productLine", "buyPrice"), "productCode", "left")
    return lines.join(orders, "orderNumber", "inner").select(
        "orderNumber", "orderLineNumber", "orderDate", "status", "customerNumber", "customerName",
        "country", "productCode", "productLine", "quantityOrdered", "priceEach", "buyPrice",
        total(line_value()).alias("lineValue"),
        (F.col("priceEach") - F.col("buyPrice")).alias("margin"))


ENRICHED_LINES_SQL = """
SELECT d.orderNumber, d.orderLineNumber, o.orderDate, o.status, o.customerNumber, c.customerName,
       c.country, d.productCode, p.productLine, d.quantityOrdered, d.priceEach, p.buyPrice,
       CAST(d.quantityOrdered * d.priceEach AS DECIMAL(38,2)) AS lineValue,
       d.priceEach - p.buyPrice AS margin
FROM order_details d
JOIN order_headers o ON o.orderNumber = d.orderNumber
LEFT JOIN customers c ON c.customerNumber = o.customerNumber
LEFT JOIN products p ON p.productCode = d.productCode
"""


def order_lines_from_documents(orders: DataFrame) -> DataFrame:
    """The orders collection turned back into flat lines, one row per embedded item."""
    return unwind_items(orders, "orderDetails", keep=("orderNumber",))


LINES_OF_EXISTING_ORDERS_SQL = """
SELECT d.* FROM order_details d
WHERE EXISTS (SELECT 1 FROM order_headers o WHERE o.orderNumber = d.orderNumber)
"""


def order_fanout_rows(orders: DataFrame) -> DataFrame:
    """Both embedded lists of every order unwound together, empty lists kept as one null item:
    max(1, lines) × max(1, payments) rows per document, the rows the document reports sum."""
    both = unwind(unwind(orders.select("orderNumber", "customerNumber", "orderDetails", "payments"),
                         "orderDetails", keep_empty=True), "payments", keep_empty=True)
    return both.select("orderNumber", "customerNumber",
                       F.col("orderDetails.productCode").alias("productCode"),
                       F.col("orderDetails.quantityOrdered").alias("quantityOrdered"),
                       F.col("orderDetails.priceEach").alias("priceEach"),
                       F.col("payments.checkNumber").alias("checkNumber"),
                       F.col("payments.amount").alias("amount"))


ORDER_FANOUT_ROWS_SQL = """
SELECT o.orderNumber, o.customerNumber, d.productCode, d.quantityOrdered, d.priceEach,
       p.checkNumber, p.amount
FROM order_headers o
LEFT JOIN order_details d ON d.orderNumber = o.orderNumber
LEFT JOIN payments p ON p.customerNumber = o.customerNumber
"""


def orders_without_lines(orders: DataFrame) -> DataFrame:
    """Order documents whose embedded line list is empty."""
    return (orders.where(F.size(F.col("orderDetails.productCode")) == 0)
            .select("orderNumber", "customerNumber", "status"))


ORDERS_WITHOUT_LINES_SQL = """
SELECT o.orderNumber, o.customerNumber, o.status FROM order_headers o
WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.orderNumber = o.orderNumber)
"""


def employee_office_fields(employees: DataFrame) -> DataFrame:
    """The embedded office's city and country lifted to top-level columns."""
    return employees.select("employeeNumber",
                            F.col("office.city").alias("officeCity"),
                            F.col("office.country").alias("officeCountry"))


EMPLOYEE_OFFICE_FIELDS_SQL = """
SELECT e.employeeNumber, f.city AS officeCity, f.country AS officeCountry
FROM employees e LEFT JOIN offices f ON f.officeCode = e.officeCode
"""


def employee_customers_abroad(employees: DataFrame, offices: DataFrame, customers: DataFrame) -> DataFrame:
    """Every employee with the country of its office, the number of its customers, and the list of
    those outside that country, by customerNumber.

    Countries compare exactly and a missing one differs from every office's; an employee without an
    office has all its customers listed. The list of all customers is looked up first and then
    filtered in place by the country beside it."""
    staff = embed_one(employees.select("employeeNumber", "officeCode"), offices, "officeCode", "office")
    clients = lookup(staff.select("employeeNumber", F.col("office.country").alias("officeCountry")), customers.select("salesRepEmployeeNumber", "customerNumber", "customerName", "country"),
                     "employeeNumber", "salesRepEmployeeNumber", "customers")
    abroad = F.filter("customers", lambda c: F.col("officeCountry").isNull() | differs(c["country"], "officeCountry"))
    listed = F.transform(abroad, lambda c: F.struct(*[c[n].alias(n) for n in ("customerNumber", "customerName", "country")]))
    return clients.select("employeeNumber", "officeCountry", array_size("customers").alias("numberOfCustomers"),
                          listed.alias("customersAbroad"))

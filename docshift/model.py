"""Schemas of the seven sales tables and of the document collections built from them.

Money is decimal(12,2) in the sources; every total is widened to decimal(38,2) so that sums
never depend on how rows were partitioned. Keys are bigint, except the string codes of offices
and products.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(12, 2)
TOTAL = DecimalType(38, 2)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


OFFICES = _schema(
    ("officeCode", StringType()),
    ("city", StringType()),
    ("phone", StringType()),
    ("state", StringType()),
    ("country", StringType()),
    ("territory", StringType()),
)

EMPLOYEES = _schema(
    ("employeeNumber", LongType()),
    ("lastName", StringType()),
    ("firstName", StringType()),
    ("extension", StringType()),
    ("email", StringType()),
    ("officeCode", StringType()),
    ("reportsTo", LongType()),
    ("jobTitle", StringType()),
)

CUSTOMERS = _schema(
    ("customerNumber", LongType()),
    ("customerName", StringType()),
    ("contactLastName", StringType()),
    ("city", StringType()),
    ("country", StringType()),
    ("salesRepEmployeeNumber", LongType()),
    ("creditLimit", MONEY),
)

PRODUCTS = _schema(
    ("productCode", StringType()),
    ("productName", StringType()),
    ("productLine", StringType()),
    ("productScale", StringType()),
    ("productVendor", StringType()),
    ("productDescription", StringType()),
    ("quantityInStock", IntegerType()),
    ("buyPrice", MONEY),
    ("MSRP", MONEY),
)

ORDER_HEADERS = _schema(
    ("orderNumber", LongType()),
    ("orderDate", DateType()),
    ("requiredDate", DateType()),
    ("shippedDate", DateType()),
    ("status", StringType()),
    ("comments", StringType()),
    ("customerNumber", LongType()),
)

ORDER_DETAILS = _schema(
    ("orderNumber", LongType()),
    ("productCode", StringType()),
    ("quantityOrdered", LongType()),
    ("priceEach", MONEY),
    ("orderLineNumber", IntegerType()),
)

PAYMENTS = _schema(
    ("customerNumber", LongType()),
    ("checkNumber", StringType()),
    ("paymentDate", DateType()),
    ("amount", MONEY),
)

# The seven source tables, in the order the migration reads them.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "offices": OFFICES,
    "employees": EMPLOYEES,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "order_headers": ORDER_HEADERS,
    "order_details": ORDER_DETAILS,
    "payments": PAYMENTS,
}

# Keys that the input contract declares unique and non-null.
TABLE_KEYS: dict[str, str] = {
    "offices": "officeCode",
    "employees": "employeeNumber",
    "customers": "customerNumber",
    "products": "productCode",
    "order_headers": "orderNumber",
}


def _without(schema: StructType, name: str) -> StructType:
    return StructType([f for f in schema.fields if f.name != name])


LINE_ITEM = _without(ORDER_DETAILS, "orderNumber")
PAYMENT_ITEM = _without(PAYMENTS, "customerNumber")

ORDERS_COLLECTION = StructType(
    ORDER_HEADERS.fields
    + [
        StructField("orderDetails", ArrayType(LINE_ITEM, True), True),
        StructField("payments", ArrayType(PAYMENT_ITEM, True), True),
    ]
)

EMPLOYEES_COLLECTION = StructType(EMPLOYEES.fields + [StructField("office", OFFICES, True)])

COLLECTION_NAMES = ("products", "customers", "orders", "employees")

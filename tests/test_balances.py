"""Settling orders and asking for balances, on made-up customers with the awkward cases."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from docshift.model import ORDER_DETAILS, ORDER_HEADERS, PAYMENTS
from docshift.plans.balances import order_settlement
from docshift.sources.tables import read_query, read_sales_tables


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def settle(spark, orders, payments):
    """``orders`` as (number, customer, day, value), ``payments`` as (customer, day, amount)."""
    headers = spark.createDataFrame([(n, day(d), day(d + 7), None, "Shipped", None, c) for n, c, d, _ in orders], ORDER_HEADERS)
    lines = spark.createDataFrame([(n, "S10_1", 1, D(v), 1) for n, _, _, v in orders if v], ORDER_DETAILS)
    paid = spark.createDataFrame([(c, "A1", day(d), D(a)) for c, d, a in payments], PAYMENTS)
    return order_settlement(headers, lines, paid)


def found(df):
    return {r["orderNumber"]: (int(r["paidAmount"]), int(r["openAmount"]), r["settledOn"]) for r in df.collect()}


def test_payments_cover_orders_oldest_first(spark):
    # Order 3 is older than order 2; 4 has no lines; 5 is covered in part; 6 not at all.
    orders = [(1, 7, 0, 10), (2, 7, 5, 20), (3, 7, 2, 30), (4, 7, 5, 0), (5, 7, 6, 40), (6, 7, 6, 5), (7, 8, 1, 9)]
    # Two payments of one day count together, and one precedes every order.
    payments = [(7, -3, 10), (7, 4, 15), (7, 4, 15), (7, 9, 20), (7, 12, 7), (9, 1, 99)]
    assert found(settle(spark, orders, payments)) == {
        1: (10, 0, day(-3)), 3: (30, 0, day(4)), 2: (20, 0, day(9)), 4: (0, 0, None), 5: (7, 33, None), 6: (0, 5, None),
        7: (0, 9, None)}


def test_orders_of_one_day_follow_their_numbers(spark):
    assert found(settle(spark, [(2, 1, 0, 10), (1, 1, 0, 10)], [(1, 1, 10), (1, 3, 10)])) == {
        1: (10, 0, day(1)), 2: (10, 0, day(3))}


def test_a_refund_does_not_move_the_day_of_settlement(spark):
    orders, payments = [(1, 1, 0, 10), (2, 1, 1, 10)], [(1, 2, 20), (1, 3, -15), (1, 4, 7)]
    assert found(settle(spark, orders, payments)) == {1: (10, 0, day(2)), 2: (2, 8, None)}


def test_no_orders_and_no_payments(spark):
    assert settle(spark, [], [(1, 0, 5)]).count() == 0
    assert found(settle(spark, [(1, 1, 0, 10)], [])) == {1: (0, 10, None)}


def test_orders_of_one_customer_are_spread_over_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = settle(spark, [(i, 1, i % 200, 1) for i in range(2000)], [(1, 300, 1500)])
        per_task = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
        assert max(per_task) < 1000 and rows.where("openAmount = 0").count() == 1500
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_sql_sees_the_tables_of_its_caller_alone(spark, sf0001):
    tables = read_sales_tables(spark, sf0001)
    before = spark.catalog.listTables()
    asked = read_query(spark, tables, "SELECT * FROM Products ORDER BY productCode; ")
    assert asked.collect() == tables.products.orderBy("productCode").collect()
    # Two callers use one name for different rows, and both results are read afterwards.
    one, two = [read_query(spark, {"t": spark.range(n)}, "WITH t2 AS (SELECT id FROM t) SELECT count(*) FROM t2 -- all") for n in (3, 5)]
    assert (one.first()[0], two.first()[0]) == (3, 5)
    assert spark.catalog.listTables() == before


def test_sql_takes_values_apart_and_only_asks(spark):
    words = {"words": spark.createDataFrame([("a{1}",), ("aa",)], "w string")}
    assert read_query(spark, words, "SELECT w FROM words WHERE w = :w", {"w": "a{1}"}).first()[0] == "a{1}"
    assert read_query(spark, words, "SELECT w FROM words WHERE w RLIKE '^a{2}$'").first()[0] == "aa"
    with pytest.raises(Exception, match="(?i)syntax"):
        read_query(spark, words, "DROP TABLE words")

"""The stream jobs keep their outputs equal to the batch results, for large and for small updates."""

from datetime import date
from decimal import Decimal as D

import pytest

from docshift.model import ORDER_DETAILS, ORDER_HEADERS, PAYMENTS
from docshift.plans.relational import product_sales
from docshift.session import scratch_path
from docshift.sources.collections import committed_versions
from docshift.streaming.staging import append_batch, received

SCHEMAS = {"order_headers": ORDER_HEADERS, "order_details": ORDER_DETAILS, "payments": PAYMENTS}


def _frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def _header(n):
    return {"orderNumber": n, "customerNumber": n % 7, "orderDate": date(2024, 1, 1), "status": "Shipped"}


def _line(n, product):
    return {"orderNumber": n, "productCode": product, "quantityOrdered": 2, "priceEach": D("7"), "orderLineNumber": 1}


def _payment(n):
    return {"customerNumber": n, "checkNumber": f"C{n}", "paymentDate": date(2024, 2, 1), "amount": D("9")}


# Made up: a large first arrival, then small ones with late lines, a late order and a payment.
ARRIVALS = [
    {"order_headers": [_header(n) for n in range(40)], "order_details": [_line(n % 45, f"P{n % 5}") for n in range(90)],
     "payments": [_payment(n % 6) for n in range(12)]},
    {"order_headers": [_header(44)], "order_details": [_line(3, "P1"), _line(3, "P1"), _line(50, "P6")], "payments": []},
    {"order_headers": [], "order_details": [], "payments": [_payment(6)]},
]


def _run(spark, update, tables, check):
    """Let the arrivals come one after another, each followed by an update and by ``check`` of all rows so far."""
    base, seen = scratch_path(spark, "stream-test"), {name: [] for name in tables}
    dirs = {name: f"{base}/in/{name}/*" for name in tables}
    for i, arrival in enumerate(ARRIVALS):
        for name in tables:
            seen[name] += arrival[name]
            _frame(spark, SCHEMAS[name], arrival[name]).coalesce(1).write.parquet(f"{base}/in/{name}/{i}")
        update(dirs, f"{base}/out", f"{base}/checkpoint")
        check(f"{base}/out", *[_frame(spark, SCHEMAS[name], rows) for name, rows in seen.items()])
    return base


def _same(found, wanted):
    assert sorted(map(str, found.select(wanted.columns).collect())) == sorted(map(str, wanted.collect()))


@pytest.mark.parametrize("compact_every", [1, 32])
def test_received_rows_are_written_once(spark, compact_every):
    path = scratch_path(spark, "stream-test")
    frames = [spark.createDataFrame([(i, "x")] * 3, "k long, v string") for i in (1, 1, 2)]
    schema = frames[0].schema
    for batch, rows in enumerate([*frames, frames[2]]):
        append_batch(spark, path, rows, "k", 4, schema, min(batch, 2), compact_every)
    assert sorted(r.k for r in received(spark, path, schema, "k", 4).collect()) == [1] * 6 + [2] * 3
    assert [r.k for r in received(spark, path, schema, "k", 4, frames[2]).collect()] == [2] * 3
    if compact_every > 1:
        newest = spark.read.parquet(f"{path}/{committed_versions(spark, path)[1]}")
        assert newest.count() == 3  # not the rows of the batch before, though in the same bucket

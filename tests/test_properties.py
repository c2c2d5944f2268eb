"""Property tests: on random small tables (made up, with repeats, orphans and nulls where the
input contract allows them) and random input partitioning, the reports computed from
per-customer figures equal loops over every combination of rows, or SQL run by DuckDB."""

from decimal import Decimal

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from docshift.model import SOURCE_SCHEMAS
from docshift.plans import corrected as cor
from docshift.plans import documents as doc
from docshift.plans import relational as rel
from docshift.plans.migration import build_collections
from docshift.sources.tables import SalesTables
from tests.compare import assert_same_rows
from tests.sales_model import SalesModel

money = st.integers(min_value=0, max_value=5000).map(lambda c: Decimal(c).scaleb(-2))


@st.composite
def sales(draw):
    n_emp = draw(st.integers(1, 4))
    n_cust = draw(st.integers(1, 6))
    n_prod = draw(st.integers(1, 4))
    offices = [(str(i), f"C{i}", draw(st.sampled_from(["France", "USA", "usa"]))) for i in range(1, 4)]
    employees = [(10 + i, f"F{i}", f"L{i}", draw(st.sampled_from(["1", "2", None]))) for i in range(n_emp)]
    customers = [(100 + i, f"N{i}", draw(st.sampled_from(["France", "USA", "usa", None])),
                  draw(st.sampled_from([None] + [10 + j for j in range(n_emp)])))
                 for i in range(n_cust)]
    products = [(f"P{i}", f"n{i}", draw(st.sampled_from(["Classic Cars", "Vintage Cars", "Planes"])), draw(money))
                for i in range(n_prod)]
    n_ord = draw(st.integers(0, 8))
    orders = [(1000 + i, draw(st.sampled_from([100 + j for j in range(n_cust)] + [999]))) for i in range(n_ord)]
    order_keys = [o[0] for o in orders] + [5555]
    lines = draw(st.lists(st.tuples(st.sampled_from(order_keys), st.sampled_from([p[0] for p in products] + ["PX"]),
                                    st.integers(1, 5), money), max_size=14))
    lines = lines + lines[: draw(st.integers(0, 2))]
    payments = draw(st.lists(st.tuples(st.sampled_from([100 + j for j in range(n_cust)] + [777]), money), max_size=8))
    payments = payments + payments[: draw(st.integers(0, 2))]
    return {
        "offices": (["officeCode", "city", "country"], offices),
        "employees": (["employeeNumber", "firstName", "lastName", "officeCode"], employees),
        "customers": (["customerNumber", "customerName", "country", "salesRepEmployeeNumber"], customers),
        "products": (["productCode", "productName", "productLine", "buyPrice"], products),
        "order_headers": (["orderNumber", "customerNumber"], orders),
        "order_details": (["orderNumber", "productCode", "quantityOrdered", "priceEach"], lines),
        "payments": (["customerNumber", "amount"], payments),
    }


def _frames(spark, data, partitions):
    out, rows_by_table = {}, {}
    for name, (cols, rows) in data.items():
        schema = SOURCE_SCHEMAS[name]
        full = [tuple(dict(zip(cols, r)).get(f.name) for f in schema.fields) for r in rows]
        rows_by_table[name] = full
        out[name] = spark.createDataFrame(full, schema).repartition(partitions)
    return SalesTables(**out), rows_by_table


def _duck(rows_by_table, sql):
    con = duckdb.connect()
    for name, rows in rows_by_table.items():
        schema = SOURCE_SCHEMAS[name]
        types = {"string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "date": "DATE",
                 "decimal(12,2)": "DECIMAL(12,2)"}
        cols = ", ".join(f'"{f.name}" {types[f.dataType.simpleString()]}' for f in schema.fields)
        con.execute(f"CREATE TABLE {name} ({cols})")
        if rows:
            con.executemany(f"INSERT INTO {name} VALUES ({', '.join('?' for _ in schema.fields)})", rows)
    cur = con.execute(sql)
    result = [d[0] for d in cur.description], cur.fetchall()
    con.close()
    return result


def _model(rows_by_table):
    return SalesModel({name: [dict(zip(SOURCE_SCHEMAS[name].fieldNames(), row)) for row in rows]
                       for name, rows in rows_by_table.items()})


REPORTS = [
    ("employee_sales", lambda t, c: rel.employee_sales(t.employees, t.customers, t.order_headers, t.payments), SalesModel.employee_sales),
    ("office_sales", lambda t, c: rel.office_sales(t.offices, t.employees, t.customers, t.order_headers, t.payments), SalesModel.office_sales),
    ("product_sales", lambda t, c: rel.product_sales(t.products, t.order_details, t.order_headers), SalesModel.product_sales),
    ("country_sales", lambda t, c: rel.country_sales(t.customers, t.order_headers, t.order_details, t.payments), SalesModel.country_sales),
    ("line_country_orders", lambda t, c: rel.line_country_orders(t.products, t.order_details, t.order_headers,
                                                                t.customers), SalesModel.line_country_orders),
    ("line_country_payments", lambda t, c: rel.line_country_payments(t.products, t.order_details, t.order_headers,
                                                                    t.customers, t.payments), SalesModel.line_country_payments),
    ("loss_sales", lambda t, c: rel.loss_sales(t.products, t.order_details, t.order_headers, t.customers), SalesModel.loss_sales),
    ("fanout_overpayers", lambda t, c: rel.fanout_overpayers(t.customers, t.payments, t.order_headers,
                                                            t.order_details), SalesModel.fanout_overpayers),
    ("employee_sales_doc", lambda t, c: doc.employee_sales_doc(c["employees"], c["customers"], c["orders"]), SalesModel.employee_sales_doc),
    ("office_sales_doc", lambda t, c: doc.office_sales_doc(c["employees"], c["customers"], c["orders"]), SalesModel.office_sales_doc),
    ("country_sales_doc", lambda t, c: doc.country_sales_doc(c["customers"], c["orders"]), SalesModel.country_sales_doc),
    ("line_country_payments_doc", lambda t, c: doc.line_country_payments_doc(c["orders"], c["customers"],
                                                                            c["products"]), SalesModel.line_country_payments_doc),
    ("unwound_overpayers_doc", lambda t, c: doc.unwound_overpayers_doc(c["customers"], c["orders"]), SalesModel.unwound_overpayers_doc),
    ("allocated_line_payments", lambda t, c: cor.allocated_line_payments(t.products, t.order_details,
                                                                        t.order_headers, t.customers, t.payments),
     cor.ALLOCATED_LINE_PAYMENTS_SQL),
]


@pytest.mark.parametrize("name,report,expected", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_equals_every_combination(spark, name, report, expected):
    @settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(data=sales(), partitions=st.integers(1, 5))
    def check(data, partitions):
        tables, rows = _frames(spark, data, partitions)
        cols, want = _duck(rows, expected) if isinstance(expected, str) else expected(_model(rows))
        df = report(tables, build_collections(tables) if name.endswith("_doc") else None)
        assert_same_rows(df, cols, want)

    check()

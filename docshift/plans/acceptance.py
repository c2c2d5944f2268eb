"""Acceptance test of the migration: do the ten reports say the same in both forms?"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from docshift.operators.bags import LEFT, RIGHT, match_close_rows, match_rows
from docshift.plans import documents as doc
from docshift.plans import relational as rel
from docshift.sources.tables import SalesTables

MEAN_TOLERANCE = 1e-9


def report_pairs(t: SalesTables, c: Mapping[str, DataFrame]) -> dict[int, tuple[DataFrame, DataFrame]]:
    """The ten reports by number, from the tables and from the collections."""
    return {
        1: (rel.customers_without_orders(t.customers, t.order_headers),
            doc.customers_without_orders_doc(c["customers"], c["orders"])),
        2: (rel.employee_sales(t.employees, t.customers, t.order_headers, t.payments),
            doc.employee_sales_doc(c["employees"], c["customers"], c["orders"])),
        3: (rel.office_sales(t.offices, t.employees, t.customers, t.order_headers, t.payments),
            doc.office_sales_doc(c["employees"], c["customers"], c["orders"])),
        4: (rel.product_sales(t.products, t.order_details, t.order_headers),
            doc.product_sales_doc(c["orders"], c["products"])),
        5: (rel.country_sales(t.customers, t.order_headers, t.order_details, t.payments),
            doc.country_sales_doc(c["customers"], c["orders"])),
        6: (rel.line_country_orders(t.products, t.order_details, t.order_headers, t.customers),
            doc.car_line_orders_doc(c["orders"], c["customers"], c["products"])),
        7: (rel.line_country_payments(t.products, t.order_details, t.order_headers, t.customers, t.payments),
            doc.line_country_payments_doc(c["orders"], c["customers"], c["products"])),
        8: (rel.top_margin_products(t.products, t.order_details),
            doc.top_margin_products_doc(c["orders"], c["products"])),
        9: (rel.loss_sales(t.products, t.order_details, t.order_headers, t.customers),
            doc.loss_sales_doc(c["orders"], c["customers"], c["products"])),
        10: (rel.fanout_overpayers(t.customers, t.payments, t.order_headers, t.order_details),
             doc.unwound_overpayers_doc(c["customers"], c["orders"])),
    }


def compare_forms(pairs: Mapping[int, tuple[DataFrame, DataFrame]], differences: str) -> DataFrame:
    """Per report, the rows of each form and how many of them pair up as equal.

    Rows found in one form only are written to a new table at ``differences``, one report after another, which keeps each plan
    small: report, form ('sql' or
    'doc'), copies, and the row as JSON. The counts are observed by the tasks that write this table,
    after the last shuffle, so every report runs once and a task that is repeated counts once."""
    summary = []
    for report, (tables, documents) in pairs.items():
        means = [f.name for f in tables.schema.fields if f.dataType.typeName() == "double"]
        rows = match_close_rows(tables, documents, means[0], MEAN_TOLERANCE) if means else match_rows(tables, documents)
        seen, left, right = Observation(), F.col(LEFT), F.col(RIGHT)
        rows = rows.observe(seen, F.sum(left).alias("sqlRows"), F.sum(right).alias("docRows"),
                            F.sum(F.least(left, right)).alias("commonRows"))
        record = F.to_json(F.struct(*tables.columns), {"ignoreNullFields": "false"})
        rows.where(left != right).select(
            F.lit(report).cast("bigint").alias("report"), F.when(left > right, "sql").otherwise("doc").alias("form"),
            F.abs(left - right).alias("copies"), record.alias("row")).write.mode("append").parquet(differences)
        sql_rows, doc_rows, common = (seen.get.get(n) or 0 for n in ("sqlRows", "docRows", "commonRows"))
        summary.append((report, sql_rows, doc_rows, common, sql_rows - common, doc_rows - common, sql_rows == common == doc_rows))
    return tables.sparkSession.createDataFrame(
        summary, "report bigint, sqlRows bigint, docRows bigint, commonRows bigint, onlySql bigint, onlyDoc bigint, same boolean")

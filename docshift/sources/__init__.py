"""Sources and sinks: relational tables in, document collections out."""

from docshift.sources.collections import (
    CollectionWriter,
    committed_versions,
    current_version,
    read_collection,
    read_json_documents,
    write_collection,
)
from docshift.sources.tables import (
    SalesTables,
    conform,
    read_jdbc_table,
    read_query,
    read_sales_tables,
    read_table,
)

__all__ = [
    "CollectionWriter",
    "SalesTables",
    "committed_versions",
    "conform",
    "current_version",
    "read_collection",
    "read_jdbc_table",
    "read_json_documents",
    "read_query",
    "read_sales_tables",
    "read_table",
    "write_collection",
]

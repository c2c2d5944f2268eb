"""docshift: migrate relational sales tables into nested document collections and answer the
same sales questions over either shape, on Spark."""

__version__ = "0.1.0"

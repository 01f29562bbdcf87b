"""E-commerce clickstream analytics on Spark: ingestion, a star schema, reports and data quality."""

__version__ = "0.1.0"

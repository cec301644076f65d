"""A retail banking data warehouse on Spark: loads, reports, data quality checks, streaming tables and models."""

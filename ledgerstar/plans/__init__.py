"""Batch jobs: loads, reports, data quality checks and models."""

"""Declarative schema tests, data quality checks and audits for every warehouse layer."""

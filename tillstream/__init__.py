"""Retail event streams on Spark: ingest, running totals, stream joins, keyed tables and reports."""

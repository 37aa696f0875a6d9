"""Parquet tables with atomic, idempotent writes."""

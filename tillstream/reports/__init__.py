"""Batch reports and audits over decoded messages and stored tables."""

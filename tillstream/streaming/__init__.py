"""Streaming query execution: sinks, event time, restarts and monitoring."""

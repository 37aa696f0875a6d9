"""End-to-end queries over an archive folder.

Each query is a function of ``(spark, folder)`` that connects jobs or reports to the archive's tables, runs
them to completion and returns the result as a DataFrame. Streaming queries also accept ``Run``
settings. Where a result is expressible in SQL, ``sql/<name>.sql`` is an independent DuckDB implementation.
"""

"""The ``purchases`` and ``total_sales`` aggregates shared by most jobs and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sales_aggregates() -> list[Column]:
    """Return the purchase count and total sales aggregates for individual purchase rows."""
    return [
        F.expr("count(*) AS purchases"),
        F.expr("sum(totalsaleamount) AS total_sales"),
    ]


def sales_rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up pre-aggregated purchase counts and sales totals."""
    return [
        F.expr("sum(purchases) AS purchases"),
        F.expr("sum(total_sales) AS total_sales"),
    ]

"""Time windows, sessions and alerts over the archived hubs."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import alerts, windows
from tillstream.messages import (
    ITEMVIEW,
    SALE_FIELDS,
    TRANSACTION,
    decode_purchases,
    decode_views,
)
from tillstream.plans.run import Run
from tillstream.streaming.event_time import with_watermark


def hourly_sales_by_state(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Append sales per state to a table as each hourly window closes."""
    with Run(spark, folder, **settings) as run:
        purchases = decode_purchases(
            with_watermark(run.replay(TRANSACTION, last=True)), SALE_FIELDS
        )
        return run.drain_to_files(windows.aggregate_hourly_sales(purchases), "hours")


def trending_items_sliding(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Report the five most viewed items over a one-hour window that slides every 15 minutes."""
    with Run(spark, folder, **settings) as run:
        hub = with_watermark(run.replay(ITEMVIEW, last=True))
        rankings = run.table("rankings")
        run.drain(windows.rank_trending_items(decode_views(hub, ["itemid"]), rankings))
    return rankings.read()


def customer_sessions(spark: SparkSession, folder: str, **settings: Any) -> DataFrame:
    """Sessionize each customer's views and purchases with a 30-minute inactivity gap."""
    with Run(spark, folder, **settings) as run:
        purchases, views = run.purchases_and_views("customerid", "totalsaleamount")
        return run.drain_to_files(
            windows.sessionize_events(purchases, views), "sessions"
        )


def purchase_burst_alerts(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Raise an alert when a customer makes five or more distinct transactions within five minutes."""
    with Run(spark, folder, **settings) as run:
        hub = with_watermark(run.replay(TRANSACTION, last=True))
        alerts_table = run.table("alerts")
        run.drain(
            alerts.alert_on_bursts(
                decode_purchases(hub, ["customerid", "transactionid"]), alerts_table
            )
        )
    return alerts_table.read()


def lapsed_customer_alerts(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Raise an alert when a customer's purchase, stored or streamed, is not followed by another within 72 hours."""
    with Run(spark, folder, **settings) as run:
        purchases = decode_purchases(run.replay(TRANSACTION), ["customerid"])
        last_transactions = run.archive.stream("stored_last_transactions")
        return run.drain_to_files(
            alerts.detect_lapsed_customers(purchases, last_transactions), "alerts"
        )

"""Event-time window aggregations over watermarked streams, emitted once when each window closes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import HOUR, format_duration
from tillstream.functions.sales import sales_aggregates
from tillstream.messages import filter_decoded
from tillstream.operators.ranking import top_per_group
from tillstream.streaming.runner import Job
from tillstream.streaming.sinks import append_to
from tillstream.tables.table import Table

SESSION_GAP = timedelta(minutes=30)


def aggregate_hourly_sales(purchases: DataFrame) -> DataFrame:
    """Return purchase counts and sales totals per UTC hour and state."""
    hourly_sales = purchases.groupBy(
        F.window("enqueuedtime", format_duration(HOUR)), "state"
    ).agg(*sales_aggregates())
    return hourly_sales.selectExpr(
        "window.start AS window_start", "state", "purchases", "total_sales"
    )


def rank_trending_items(
    views: DataFrame,
    rankings: Table,
    window_duration: timedelta = HOUR,
    slide_duration: timedelta = timedelta(minutes=15),
    top: int = 5,
) -> Job:
    """Append the ``top`` most viewed items in each sliding window.

    All counts for a window are emitted in the same batch, so they can be ranked within that batch.
    """

    def rank_items(window_counts: DataFrame) -> DataFrame:
        top_items = top_per_group(
            window_counts, ["window_start"], "views DESC, itemid", top, "item_rank"
        )
        return top_items.select("window_start", "item_rank", "itemid", "views")

    window = F.window(
        "enqueuedtime",
        format_duration(window_duration),
        format_duration(slide_duration),
    )
    counts = (
        filter_decoded(views, "itemid")
        .groupBy(window, "itemid")
        .agg(F.count("*").alias("views"))
    )
    return append_to(
        counts.selectExpr("window.start AS window_start", "itemid", "views"),
        rankings,
        rank_items,
    )


def sessionize_events(
    purchases: DataFrame, views: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Group each customer's purchases and views into sessions, split by inactivity longer than ``gap``."""
    purchase_events = purchases.selectExpr(
        "customerid", "enqueuedtime", "false AS is_view", "totalsaleamount"
    )
    view_events = views.selectExpr("customerid", "enqueuedtime", "true AS is_view")
    events = filter_decoded(
        purchase_events.unionByName(view_events, allowMissingColumns=True), "customerid"
    )
    sessions = events.groupBy(
        "customerid", F.session_window("enqueuedtime", format_duration(gap))
    ).agg(
        F.min("enqueuedtime").alias("session_start"),
        F.max("enqueuedtime").alias("session_end"),
        F.count_if("is_view").alias("views"),
        F.count_if(~F.col("is_view")).alias("purchases"),
        F.sum("totalsaleamount").alias("total_sales"),
    )
    return sessions.drop("session_window")

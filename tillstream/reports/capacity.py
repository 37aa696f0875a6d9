"""State size estimates for the purchase-to-view join, used to choose partition and shard counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import MINUTE, slot_start, utc_hour
from tillstream.messages import filter_decoded


def peak_match_load(
    purchases: DataFrame, views: DataFrame, slot_width: timedelta = MINUTE
) -> DataFrame:
    """Return each UTC hour's busiest time slot, with its purchase and view counts and top customer by volume.

    The join keeps a message in state for at most its window plus the allowed lateness, one minute by default.
    The peak therefore indicates the state size, and the top customer's share how many shards that key needs.
    Ties are broken by earliest slot and lowest customer ID.
    """
    purchase_events = purchases.selectExpr(
        "customerid", "enqueuedtime", "false AS is_view"
    )
    events = filter_decoded(
        purchase_events.union(views.selectExpr("customerid", "enqueuedtime", "true")),
        "customerid",
    )
    customer_counts = events.groupBy(
        slot_start("enqueuedtime", slot_width).alias("slot"), "customerid"
    ).agg(F.expr("count(*) AS messages"), F.expr("count_if(is_view) AS views"))
    slot_stats = customer_counts.groupBy(
        F.expr("timestamp_micros(slot) AS peak_start")
    ).agg(
        F.expr("sum(messages - views) AS purchases"),
        F.expr("sum(views) AS views"),
        F.expr("min_by(customerid, struct(-messages, customerid)) AS top_customerid"),
        F.expr("max(messages) / sum(messages) AS top_share"),
    )
    peak_slot = F.min_by(
        F.struct(*slot_stats.columns),
        F.expr("struct(-(purchases + views), peak_start)"),
    )
    by_hour = slot_stats.groupBy(utc_hour("peak_start").alias("hour_start"))
    return by_hour.agg(peak_slot.alias("peak")).select("hour_start", "peak.*")

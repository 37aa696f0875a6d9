"""Customer conversion, attribution and retention reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import MINUTE, local_date, to_micros, slot_start
from tillstream.functions.sales import sales_rollup_aggregates, sales_aggregates
from tillstream.jobs.follow_ups import count_following_views
from tillstream.messages import (
    ID_FIELDS,
    MESSAGE_KEY,
    deduplicate_messages,
    filter_decoded,
)
from tillstream.operators.intervals import slot_width
from tillstream.operators.running import running_totals
from tillstream.operators.shards import NO_HOT_KEYS, HotKeys
from tillstream.workspace import materialize

SWEEP_SECONDS = (5, 15, 30, 60, 300, 1800)
SWEEP_SLOT = slot_width(timedelta(seconds=max(SWEEP_SECONDS)))
ATTRIBUTION_WINDOW = timedelta(hours=24)


def new_and_returning(purchases: DataFrame, last_transactions: DataFrame) -> DataFrame:
    """Aggregate buyers and sales by store-local date, split into new and returning customers.

    A customer is new on their first purchase date, unless already present in ``last_transactions``.
    """
    messages = deduplicate_messages(
        filter_decoded(purchases, "customerid"),
        "customerid",
        "enqueuedtime",
        "totalsaleamount",
    )
    daily_sales = messages.groupBy(
        "customerid", local_date("enqueuedtime").alias("sale_date")
    ).agg(*sales_aggregates())
    daily_sales = daily_sales.join(
        last_transactions.selectExpr("customerid", "true AS stored"),
        "customerid",
        "left",
    )
    first_date = F.min("sale_date").over(Window.partitionBy("customerid"))
    kind = F.when(
        F.col("stored").isNull() & (F.col("sale_date") == first_date), "new"
    ).otherwise("returning")
    grouped = daily_sales.withColumn("customer_kind", kind).groupBy(
        "sale_date", "customer_kind"
    )
    return grouped.agg(F.count("*").alias("customers"), *sales_rollup_aggregates())


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by the store-local week of first purchase."""
    day = local_date("transactiontime")
    customer_weeks = filter_decoded(transactions, "customerid").select(
        "customerid", F.date_sub(day, F.weekday(day)).alias("week")
    )
    active_weeks = customer_weeks.groupBy("customerid").agg(
        F.collect_set("week").alias("weeks")
    )
    activity = active_weeks.select(
        F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
    )
    cohort_counts = activity.groupBy(
        "cohort_week", F.expr("int(date_diff(week, cohort_week) DIV 7) AS weeks_since")
    ).count()
    # Every customer is active in their first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("count").over(Window.partitionBy("cohort_week"))
    return cohort_counts.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_week",
        "weeks_since",
        "cohort_size",
        "count AS active_customers",
        "count / cohort_size AS retention",
    )


def window_sweep(
    purchases: DataFrame,
    views: DataFrame,
    window_seconds: Sequence[int] = SWEEP_SECONDS,
    hot_customers: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Count purchases with follow-up views, and total purchase-view pairs, for each window length."""
    windows = {
        f"within_{length}": timedelta(seconds=length) for length in window_seconds
    }
    view_counts = count_following_views(
        purchases, views, windows, hot_customers=hot_customers
    )
    metrics_sql = ", ".join(
        f"""struct({length} AS window_seconds, count(*) AS purchases,
                   count_if({name} > 0) AS followed_purchases, coalesce(sum({name}), 0) AS pairs)"""
        for length, name in zip(window_seconds, windows, strict=True)
    )
    return view_counts.selectExpr(f"array({metrics_sql}) AS figures").select(
        F.inline("figures")
    )


def item_conversion(purchases: DataFrame, views: DataFrame) -> DataFrame:
    """Compute each item's conversion rate: the share of viewers who bought it at or after their first view."""
    purchase_events = purchases.select(
        *ID_FIELDS, F.col("enqueuedtime").alias("bought")
    )
    view_events = views.select(*ID_FIELDS, F.col("enqueuedtime").alias("viewed"))
    events = filter_decoded(
        purchase_events.unionByName(view_events, allowMissingColumns=True), *ID_FIELDS
    )
    customer_items = events.groupBy(*ID_FIELDS).agg(
        F.min("viewed").alias("viewed"), F.max("bought").alias("bought")
    )
    item_counts = customer_items.groupBy("itemid").agg(
        F.count("viewed").alias("viewers"),
        F.count("bought").alias("buyers"),
        F.count_if(F.col("bought") >= F.col("viewed")).alias("converted"),
    )
    return item_counts.withColumn(
        "conversion_rate", F.try_divide("converted", "viewers")
    )


def attribute_purchases(
    purchases: DataFrame,
    views: DataFrame,
    hot_customers: HotKeys,
    lookback: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Attribute each purchase to the customer's latest view of that item within the ``lookback`` window.

    To avoid joining purchases to views, each purchase samples the running view count at the start and
    end of its window. The end sample also carries the latest view. Counts for ``hot_customers`` are
    computed in one-minute slots to limit skew.
    """
    window_bounds = filter_decoded(purchases, *ID_FIELDS).selectExpr(
        *MESSAGE_KEY,
        *ID_FIELDS,
        # On equal timestamps, views sort between the start (-1) and end (1) rows, so both bounds are inclusive.
        f"stack(2, -1, unix_micros(enqueuedtime) - {to_micros(lookback)}L, 1, unix_micros(enqueuedtime)) AS (turn, instant)",
    )
    view_events = filter_decoded(views, *ID_FIELDS).selectExpr(
        *MESSAGE_KEY,
        *ID_FIELDS,
        "0 AS turn",
        "unix_micros(enqueuedtime) AS instant",
        "publisher",
    )
    events = materialize(
        window_bounds.unionByName(view_events, allowMissingColumns=True).distinct(),
        "attribution-events",
    )
    is_view = F.col("turn") == 0
    is_hot = F.col("customerid").isin(hot_customers.on_either_side())
    view_struct = F.struct("instant", *MESSAGE_KEY, "publisher")
    cumulative = running_totals(
        events.withColumns(
            {"views": is_view.cast("long"), "latest": F.when(is_view, view_struct)}
        ).drop("publisher"),
        keys=ID_FIELDS,
        slot=F.when(is_hot, slot_start("timestamp_micros(instant)", MINUTE)),
        order=["instant", "turn"],
        aggregates={"views": F.sum, "latest": F.max},
    )
    attributed = (
        cumulative.filter(~is_view)
        .groupBy(*MESSAGE_KEY, *ID_FIELDS)
        .agg(
            F.timestamp_micros(F.max("instant")).alias("trans_time"),
            F.sum(F.col("turn") * F.col("views")).alias("prior_views"),
            F.max("latest").alias("latest"),
        )
    )
    return attributed.selectExpr(
        "* EXCEPT (latest)",
        "IF(prior_views > 0, timestamp_micros(latest.instant), NULL) AS view_time",
        "IF(prior_views > 0, latest.publisher, NULL) AS view_publisher",
    )

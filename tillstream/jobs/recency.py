"""Enrich views with the customer's last purchase time, using an as-of join of two streams and a stored table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import MINUTE, SECOND, slot_start
from tillstream.messages import ID_FIELDS, MESSAGE_KEY, filter_decoded
from tillstream.operators.running import running_totals
from tillstream.operators.shards import NO_HOT_KEYS, HotKeys
from tillstream.streaming.event_time import emit_closed_slots
from tillstream.streaming.runner import Job
from tillstream.streaming.sinks import append_batch, commit_each_batch
from tillstream.tables.keyed import KeyedTable
from tillstream.tables.rules import Aggregate
from tillstream.tables.table import Batch, Table
from tillstream.workspace import cached


def purchase_times_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of each customer's bootstrapped and latest streamed purchase times.

    The two are stored separately because the bootstrapped time may be in the future.
    """
    return KeyedTable(
        spark,
        folder,
        ["customerid", "streamed"],
        Aggregate({"instant": "max"}),
        searched=True,
    )


def start_from(last_transactions: DataFrame, times: KeyedTable) -> None:
    """Bootstrap a new purchase times table from the stored customer table."""
    valid_transactions = filter_decoded(last_transactions, "customerid")
    times.create(
        valid_transactions.selectExpr(
            "customerid",
            "false AS streamed",
            "unix_micros(last_transaction) AS instant",
        )
    )


def label_views(
    purchases: DataFrame,
    views: DataFrame,
    times: KeyedTable,
    output_table: Table,
    hot_customers: HotKeys = NO_HOT_KEYS,
) -> Job:
    """Append each view with ``last_purchase``: the customer's latest purchase time at or before the view, or null.

    Events are buffered until both watermarks pass their one-minute slot, so no earlier purchase can
    still arrive. Events for ``hot_customers`` and views with no customer ID are sorted in one-second slots.
    """
    is_hot = F.col("customerid").isNull() | F.col("customerid").isin(
        hot_customers.on_either_side()
    )
    slot = F.when(is_hot, slot_start("timestamp_micros(instant)", SECOND))
    label_exprs = [
        "timestamp_micros(instant) AS view_time",
        "timestamp_micros(bought) AS last_purchase",
    ]

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with (
            cached(batch_df.drop("slot")) as events,
            cached(events.filter("is_view").select("customerid").distinct()) as viewers,
        ):
            stored_times = times.lookup(viewers).drop("streamed")
            all_events = events.unionByName(
                stored_times.withColumn("is_view", F.lit(False)),
                allowMissingColumns=True,
            )
            all_events = all_events.withColumn(
                "bought", F.expr("IF(is_view, NULL, instant)")
            )
            labelled_events = running_totals(
                all_events,
                ["customerid"],
                slot,
                ["instant", "is_view"],
                {"bought": F.max},
            )
            labelled_views = labelled_events.filter("is_view").selectExpr(
                *MESSAGE_KEY, *ID_FIELDS, *label_exprs
            )
            # Write the labelled views first: they depend on purchase times that the merge will overwrite.
            append_batch(output_table, labelled_views, batch)
            latest_purchases = (
                events.filter("NOT is_view")
                .groupBy("customerid")
                .agg(F.max("instant").alias("instant"))
            )
            times.merge(latest_purchases.withColumn("streamed", F.lit(True)), batch)

    purchase_events = filter_decoded(purchases, "customerid").selectExpr(
        "enqueuedtime", "customerid", "false AS is_view"
    )
    view_events = views.selectExpr(
        "enqueuedtime", *MESSAGE_KEY, *ID_FIELDS, "true AS is_view"
    )
    closed_slots = emit_closed_slots(
        view_events.unionByName(purchase_events, allowMissingColumns=True),
        MINUTE,
        overlap=timedelta(0),
    )
    return commit_each_batch(closed_slots, times, process_batch, "append")

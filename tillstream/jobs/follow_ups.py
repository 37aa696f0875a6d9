"""Jobs that identify post-purchase views and views that do not convert to a purchase.

A view *follows* a purchase if the same customer views a different item 0 to 30 seconds later.
Input streams must be watermarked. All jobs partition each customer's rows by time slot, and
``hot_customers`` further shards skewed keys such as shared accounts. Its leading side refers to
purchases and its following side to views.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import slot_start, utc_date
from tillstream.messages import (
    ID_FIELDS,
    MESSAGE_KEY,
    deduplicate_messages,
    filter_decoded,
)
from tillstream.operators.intervals import (
    interval_join,
    resolve_unmatched,
    slot_width,
    slots_in_lookback,
    sum_lookahead,
)
from tillstream.operators.lookup import join_lookup
from tillstream.operators.multisets import repeat_rows, diff_rows
from tillstream.operators.shards import NO_HOT_KEYS, HotKeys, with_shards
from tillstream.sources.territories import distinct_named_territories
from tillstream.streaming.event_time import emit_closed_slots, with_watermark
from tillstream.streaming.runner import Job
from tillstream.streaming.sinks import (
    append_batch,
    append_to,
    commit_each_batch,
    merge_into,
)
from tillstream.tables.keyed import KeyedTable
from tillstream.tables.rules import Aggregate
from tillstream.tables.table import Batch, Table
from tillstream.workspace import cached

FOLLOW_UP_WINDOW = timedelta(seconds=30)
REMINDER_DELAY = timedelta(minutes=30)
# Time span of a customer's rows that a single task holds with the defaults above.
FOLLOW_UP_SLOT_WIDTH = slot_width(FOLLOW_UP_WINDOW)
REMINDER_SLOT_WIDTH = REMINDER_DELAY

_MATCH_COLUMNS = (
    "territory",
    "customerid",
    "transaction_item",
    "view_item",
    "view_time",
    "trans_time",
)


def match_views(
    purchases: DataFrame,
    views: DataFrame,
    how: str = "inner",
    extra_columns: Sequence[str] = (),
    window: timedelta = FOLLOW_UP_WINDOW,
    hot_customers: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Return one row per purchase and following view, including the purchase's ``extra_columns``.

    With ``how="left"``, an unmatched purchase yields one row with null view columns. In streaming
    queries, that row is emitted only after both streams have passed the purchase's window. If
    ``hot_customers`` is set, these rows must still be passed through ``resolve_unmatched``.
    """
    purchase_events = purchases.selectExpr(
        "customerid",
        "itemid AS transaction_item",
        "enqueuedtime AS trans_time",
        *extra_columns,
    )
    view_events = filter_decoded(views, *ID_FIELDS).selectExpr(
        "customerid", "itemid AS view_item", "enqueuedtime AS view_time"
    )
    return interval_join(
        purchase_events,
        view_events,
        "customerid",
        ("trans_time", "view_time"),
        window,
        how=how,
        hot_keys=hot_customers,
        differing=("transaction_item", "view_item"),
    )


def record_matches(
    purchases: DataFrame,
    views: DataFrame,
    territories: DataFrame,
    matches: Table,
    how: str = "inner",
    window: timedelta = FOLLOW_UP_WINDOW,
    hot_customers: HotKeys = NO_HOT_KEYS,
) -> Job:
    """Append each match once per ``territories`` row for the purchase's state. Unmapped states are dropped."""
    territory_matches = _match_in_territories(
        purchases, views, territories, how, window, hot_customers
    )
    job = _append_finalized_matches(territory_matches, matches, _MATCH_COLUMNS)
    return job.without_idle_batches() if how == "inner" else job


def backfill_late_matches(
    purchases: DataFrame,
    views: DataFrame,
    territories: DataFrame,
    matches: Table,
    window: timedelta = FOLLOW_UP_WINDOW,
    hot_customers: HotKeys = NO_HOT_KEYS,
) -> None:
    """Idempotently backfill inner-join matches from archived messages that the stream dropped as late.

    Stop the stream while this runs, and pass only messages it has already consumed.
    """
    all_matches = _match_in_territories(
        purchases, views, territories, "inner", window, hot_customers
    ).select(*_MATCH_COLUMNS)
    matches.append(repeat_rows(diff_rows(matches.read(), all_matches), "change"))


def append_match_results(
    purchases: DataFrame,
    views: DataFrame,
    results_table: Table,
    hot_customers: HotKeys = NO_HOT_KEYS,
) -> Job:
    """Append the left outer join results with each purchase's message key. Expects unwatermarked streams.

    Only messages with both IDs advance the watermarks, so a view hub that sends only heartbeats is
    treated as stalled. The minimum watermark applies, so purchases stay pending rather than being
    reported as unmatched.
    """
    purchase_events, view_events = (
        with_watermark(filter_decoded(df, *ID_FIELDS)) for df in (purchases, views)
    )
    matched = match_views(
        purchase_events, view_events, "left", MESSAGE_KEY, hot_customers=hot_customers
    )
    return _append_finalized_matches(matched, results_table, ["*"])


def get_purchase_match_status(
    purchases: DataFrame, match_results: DataFrame
) -> DataFrame:
    """Return each purchase's current outer join status: ``matched``, ``unmatched`` or ``pending``."""
    statuses = match_results.groupBy(*MESSAGE_KEY).agg(
        F.expr("IF(count(view_time) > 0, 'matched', 'unmatched') AS status")
    )
    unique_purchases = deduplicate_messages(
        filter_decoded(purchases, *ID_FIELDS), "customerid", "enqueuedtime"
    )
    return unique_purchases.join(statuses, list(MESSAGE_KEY), "left").selectExpr(
        *MESSAGE_KEY,
        "customerid",
        "enqueuedtime AS trans_time",
        "coalesce(status, 'pending') AS status",
    )


def count_following_views(
    purchases: DataFrame,
    views: DataFrame,
    windows: Mapping[str, timedelta],
    extra_columns: Sequence[str] = (),
    hot_customers: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Count the views following each purchase message that has both IDs, with one column per window."""
    max_window = max(windows.values())
    events = _union_events(
        filter_decoded(purchases, *ID_FIELDS),
        filter_decoded(views, *ID_FIELDS),
        [*MESSAGE_KEY, *extra_columns],
        MESSAGE_KEY,
    )
    event_slot = F.array(slot_start("enqueuedtime", slot_width(max_window)))
    slots = F.when(
        F.col("is_view"), slots_in_lookback("enqueuedtime", max_window)
    ).otherwise(event_slot)
    slotted_events = events.distinct().withColumns(
        {"instant": F.unix_micros("enqueuedtime"), "slot": F.explode(slots)}
    )
    return _with_view_counts(slotted_events, windows, hot_customers).drop("instant")


def follow_up_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        folder,
        ["territory", "sale_date"],
        Aggregate({"purchases": "sum", "followed": "sum"}),
    )


def track_follow_ups(
    purchases: DataFrame,
    views: DataFrame,
    territories: DataFrame,
    metrics_table: KeyedTable,
    window: timedelta = FOLLOW_UP_WINDOW,
    hot_customers: HotKeys = NO_HOT_KEYS,
) -> Job:
    """Count total purchases and purchases followed by a view, per territory and UTC day.

    Each purchase message, matched or not, is evaluated once, after its slot closes on both streams.
    """
    territory_lookup = distinct_named_territories(territories)
    counts = [
        F.expr("count(*) AS purchases"),
        F.expr("count_if(itemid IS NOT NULL AND views > 0) AS followed"),
    ]

    def aggregate_daily_metrics(slotted_events: DataFrame) -> DataFrame:
        enriched_purchases = join_lookup(
            _with_view_counts(
                slotted_events.distinct(), {"views": window}, hot_customers
            ),
            territory_lookup,
            "state",
        )
        return enriched_purchases.groupBy(
            "territory", utc_date("timestamp_micros(instant)").alias("sale_date")
        ).agg(*counts)

    events = _union_events(
        filter_decoded(purchases, "state"),
        filter_decoded(views, *ID_FIELDS),
        of_purchases=[*MESSAGE_KEY, "state"],
    )
    return merge_into(
        emit_closed_slots(events, slot_width(window), window, shared="is_view"),
        metrics_table,
        aggregate_daily_metrics,
    )


def compute_follow_up_rates(metrics: DataFrame) -> DataFrame:
    return metrics.selectExpr("*", "followed / purchases AS follow_rate")


def emit_reminders(
    purchases: DataFrame,
    views: DataFrame,
    reminders_table: Table,
    delay: timedelta = REMINDER_DELAY,
    hot_customers: HotKeys = NO_HOT_KEYS,
) -> Job:
    """Append every view whose customer did not buy that item within ``delay``.

    A view is evaluated once its slot closes on both streams, at most twice ``delay`` after the view.
    This avoids an outer join, which would pair every view of a hot item with every matching purchase.
    """
    purchase_count = sum_lookahead(
        "int(NOT is_view)", [*ID_FIELDS, "slot", "shard"], delay
    )

    def get_unconverted_views(slotted_events: DataFrame) -> DataFrame:
        sharded = with_shards(
            slotted_events, "customerid", hot_customers.following, copied="NOT is_view"
        )
        unconverted = sharded.withColumn("bought", purchase_count).filter(
            "is_view AND bought = 0"
        )
        return unconverted.selectExpr(
            *MESSAGE_KEY, *ID_FIELDS, "timestamp_micros(instant) AS view_time"
        )

    events = _union_events(
        filter_decoded(purchases, *ID_FIELDS),
        filter_decoded(views, *ID_FIELDS),
        of_views=MESSAGE_KEY,
    )
    return append_to(
        emit_closed_slots(events, delay, delay, shared="NOT is_view"),
        reminders_table,
        get_unconverted_views,
    )


def _match_in_territories(
    purchases: DataFrame,
    views: DataFrame,
    territories: DataFrame,
    how: str,
    window: timedelta,
    hot_customers: HotKeys,
) -> DataFrame:
    """Return matches enriched with their ``territory``.

    Purchases from unmapped states advance the watermark but are filtered out before the join.
    """
    mapped_purchases = join_lookup(
        purchases, territories.select("state"), "state", "semi"
    )
    matched = match_views(
        mapped_purchases, views, how, ["state"], window, hot_customers
    )
    return join_lookup(matched, territories.select("state", "territory"), "state")


def _append_finalized_matches(
    matched: DataFrame, table: Table, columns: Sequence[str]
) -> Job:
    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df) if "shard" in batch_df.columns else nullcontext():
            append_batch(
                table, resolve_unmatched(batch_df, "view_time").select(*columns), batch
            )

    return commit_each_batch(matched, table, process_batch, "append")


def _union_events(
    purchases: DataFrame,
    views: DataFrame,
    of_purchases: Sequence[str] = (),
    of_views: Sequence[str] = (),
) -> DataFrame:
    """Union purchases and views, keeping the event time, IDs and extra columns requested for each side."""
    purchase_events = purchases.selectExpr(
        "enqueuedtime", *ID_FIELDS, "false AS is_view", *of_purchases
    )
    view_events = views.selectExpr(
        "enqueuedtime", *ID_FIELDS, "true AS is_view", *of_views
    )
    return purchase_events.unionByName(view_events, allowMissingColumns=True)


def _with_view_counts(
    slotted_events: DataFrame, windows: Mapping[str, timedelta], hot_customers: HotKeys
) -> DataFrame:
    """Return the purchases in ``slotted_events`` with the number of following views in each window.

    Each count is the customer's total views minus views of the purchased item. Both terms are
    differences of running totals computed in one shuffle, so no purchase-view pairs are materialized.
    """
    partition_keys = ["customerid", "slot", "shard"]
    view_indicator = "int(is_view)"
    count_columns = {
        name: sum_lookahead(view_indicator, partition_keys, window)
        - sum_lookahead(view_indicator, [*partition_keys, "itemid"], window)
        for name, window in windows.items()
    }
    sharded = with_shards(
        slotted_events, "customerid", hot_customers.following, copied="NOT is_view"
    )
    purchase_columns = slotted_events.drop("is_view", "slot").columns
    view_counts = (
        sharded.withColumns(count_columns)
        .filter("NOT is_view")
        .select(*purchase_columns, *windows)
    )
    if not hot_customers.following:
        return view_counts
    return view_counts.groupBy(purchase_columns).agg(
        *[F.sum(name).alias(name) for name in windows]
    )

"""Alerts for suspicious purchase bursts and lapsed customers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import format_duration, to_micros
from tillstream.messages import filter_decoded
from tillstream.streaming.event_time import emit_closed_slots, with_watermark
from tillstream.streaming.runner import Job
from tillstream.streaming.sinks import append_to
from tillstream.tables.table import Table

BURST_WINDOW = timedelta(minutes=5)
BURST_THRESHOLD = 5
LAPSE_TIMEOUT = timedelta(hours=72)

# The smallest watermark delay that still admits a purchase exactly at the end of the session gap.
_ONE_MILLISECOND = timedelta(milliseconds=1)


def alert_on_bursts(
    purchases: DataFrame,
    alerts_table: Table,
    window: timedelta = BURST_WINDOW,
    threshold: int = BURST_THRESHOLD,
) -> Job:
    """Append an alert for each purchase time whose trailing ``window`` has at least ``threshold`` distinct transactions.

    The watermarked stream is evaluated as each slot closes, so an alert is delayed by at most one window.
    """

    def detect_bursts(slots: DataFrame) -> DataFrame:
        counts_df = _with_window_distinct_count(
            _count_window_deltas(slots.distinct(), window), window
        )
        # The first half of each slot only provides lookback context.
        bursts = counts_df.filter(
            f"instant >= slot + {to_micros(window)} AND transactions >= {threshold}"
        )
        return bursts.selectExpr(
            "customerid",
            "timestamp_micros(instant) AS alert_time",
            "transactions",
            "timestamp_micros(earliest) AS first_time",
        )

    valid_df = filter_decoded(purchases, "customerid", "transactionid").select(
        "customerid", "transactionid", "enqueuedtime"
    )
    return append_to(
        emit_closed_slots(valid_df, window, window), alerts_table, detect_bursts
    )


def _count_window_deltas(slots: DataFrame, window: timedelta) -> DataFrame:
    """Count, per customer and timestamp, the IDs that enter the sliding window and those that expire with that timestamp.

    A transaction ID resent within the window does not exit or re-enter between occurrences. The output
    has one row per timestamp, which bounds the next step's input even for a hot customer.
    """
    over_transaction = (
        "OVER (PARTITION BY customerid, slot, transactionid ORDER BY instant)"
    )
    flagged_df = slots.selectExpr(
        "*",
        f"coalesce(instant - lag(instant) {over_transaction} > {to_micros(window)}, true) AS enters",
        f"coalesce(lead(instant) {over_transaction} - instant > {to_micros(window)}, true) AS leaves",
    )
    by_timestamp = flagged_df.groupBy("customerid", "slot", "instant")
    return by_timestamp.agg(
        F.expr("count_if(enters) AS entries"), F.expr("count_if(leaves) AS exits")
    )


def _with_window_distinct_count(deltas_df: DataFrame, window: timedelta) -> DataFrame:
    """Add the distinct ``transactions`` count and ``earliest`` timestamp of each row's trailing window."""
    cumulative_spec = "PARTITION BY customerid, slot ORDER BY instant"
    expired_spec = f"{cumulative_spec} RANGE BETWEEN UNBOUNDED PRECEDING AND {to_micros(window) + 1} PRECEDING"
    return deltas_df.selectExpr(
        "*", f"lead(instant) OVER ({cumulative_spec}) AS successor"
    ).selectExpr(
        "*",
        f"sum(entries) OVER ({cumulative_spec}) - coalesce(sum(exits) OVER ({expired_spec}), 0) AS transactions",
        f"coalesce(max(successor) OVER ({expired_spec}), min(instant) OVER ({cumulative_spec})) AS earliest",
    )


def detect_lapsed_customers(
    purchases: DataFrame,
    last_transactions: DataFrame,
    timeout: timedelta = LAPSE_TIMEOUT,
    lateness: timedelta = _ONE_MILLISECOND,
) -> DataFrame:
    """Emit a row each time a customer goes longer than ``timeout`` without another purchase.

    A lapse is the end of a session window, so it is emitted as other customers' purchases advance
    the watermark. ``purchases`` must not already be watermarked. ``last_transactions`` is a stream that
    delivers the stored purchase times in its first micro-batch. It is deliberately not watermarked,
    so that an erroneous far-future timestamp cannot advance the watermark.
    """
    watermarked_df = with_watermark(
        filter_decoded(purchases, "customerid").select("customerid", "enqueuedtime"),
        lateness,
    )
    seed_df = filter_decoded(last_transactions, "customerid").selectExpr(
        "customerid", "last_transaction AS enqueuedtime"
    )
    sessions = watermarked_df.unionByName(seed_df).groupBy(
        "customerid", F.session_window("enqueuedtime", format_duration(timeout))
    )
    lapses = sessions.agg(F.max("enqueuedtime").alias("last_purchase"))
    return lapses.selectExpr(
        "customerid", "last_purchase", "session_window.end AS lapsed_at"
    )

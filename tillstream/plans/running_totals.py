"""Running sales totals and approximate aggregates over archived event hub messages."""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs import corrections, sketches, totals
from tillstream.messages import (
    DELIVERY_ORDER,
    ITEMVIEW,
    SALE_FIELDS,
    TRANSACTION,
    decode_purchases,
    decode_views,
)
from tillstream.plans.run import PEAK_TRAFFIC_TIME, Run
from tillstream.session import run_concurrently
from tillstream.streaming.event_time import with_watermark
from tillstream.streaming.sinks import overwrite_to


def sales_by_state(spark: SparkSession, folder: str, **settings: Any) -> DataFrame:
    """Maintain running sales totals per state and return the latest published result."""
    with Run(spark, folder, **settings) as run:
        return _publish_and_read_totals(
            run, totals.aggregate_sales_by_state(_stream_sales(run))
        )


def sales_by_territory(spark: SparkSession, folder: str, **settings: Any) -> DataFrame:
    """Maintain running sales totals per territory, dropping sales from states missing from the lookup."""
    with Run(spark, folder, **settings) as run:
        return _publish_and_read_totals(
            run, totals.by_territory(*_load_sales_and_territories(run, "territories"))
        )


def sales_by_territory_with_default(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Maintain territory totals using an incomplete lookup, assigning unmatched sales to 'No Territory'."""
    with Run(spark, folder, **settings) as run:
        return _publish_and_read_totals(
            run,
            totals.by_territory_with_default(
                *_load_sales_and_territories(run, "territories_with_gaps")
            ),
        )


def sales_by_state_restart(
    spark: SparkSession,
    folder: str,
    stop_at: datetime = PEAK_TRAFFIC_TIME,
    **settings: Any,
) -> DataFrame:
    """Simulate a query restart and return the state totals at ``stop_at`` alongside the final totals."""
    with Run(spark, folder, **settings) as run:
        hub = run.empty_hubs([TRANSACTION])
        messages = run.messages(TRANSACTION)
        running_totals = totals.aggregate_sales_by_state(
            decode_purchases(hub.source(TRANSACTION).open(spark), SALE_FIELDS)
        )
        is_before_stop = F.col("deliveredtime") < F.lit(stop_at)
        hub.deliver(messages.filter(is_before_stop))
        totals_at_stop = _publish_and_read_totals(run, running_totals).toDF(
            "state_at_stop", "sales_at_stop"
        )
        hub.deliver(messages.filter(~is_before_stop))
        final_totals = _publish_and_read_totals(run, running_totals)
    joined = final_totals.join(
        totals_at_stop, F.expr("state <=> state_at_stop"), "left"
    )
    return joined.select("state", "sales_at_stop", "total_sales")


def sales_by_state_snapshots(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Return a full snapshot of the running state totals after each daily batch."""
    with Run(spark, folder, work_dir) as run:
        hub = run.timed_hubs([TRANSACTION])
        snapshots_table = run.table("snapshots")
        purchases = decode_purchases(hub.source(TRANSACTION).open(spark), SALE_FIELDS)
        run.drain_by_span(totals.snapshot_state_totals(purchases, snapshots_table), hub)
    return totals.get_dated_snapshots(snapshots_table.read())


def sales_by_territory_refreshed_list(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Maintain territory totals as the lookup is refreshed, using the version in effect at the time of each sale."""
    with Run(spark, folder, **settings) as run:
        sales_table = totals.territory_sales_table(spark, run.folder("credited"))
        purchases = decode_purchases(run.stream(TRANSACTION), SALE_FIELDS)
        run.drain(
            totals.maintain_territory_sales_as_of(
                purchases, lambda: run.archive.table("territory_files"), sales_table
            )
        )
    return sales_table.read()


def live_item_sales_by_day(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Maintain daily sales per item, writing only the changed items after each batch."""
    with Run(spark, folder, **settings) as run:
        messages = with_watermark(run.replay(TRANSACTION))
        daily_sales_table = totals.daily_item_sales_table(spark, run.folder("days"))
        run.drain(
            totals.maintain_daily_item_sales(
                decode_purchases(messages, ["itemid", "totalsaleamount"]),
                daily_sales_table,
            )
        )
    return daily_sales_table.read()


def corrected_sales_by_state(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Maintain state totals that count each transaction once, retracting amounts superseded by corrections."""
    with Run(spark, folder, **settings) as run:
        transactions_table = corrections.current_transactions_table(
            spark, run.folder("current")
        )
        ledger_table = corrections.state_ledger_table(spark, run.folder("ledger"))
        purchases = decode_purchases(run.replay(TRANSACTION, DELIVERY_ORDER))
        run.drain(
            corrections.maintain_corrected_totals(
                purchases, transactions_table, ledger_table
            )
        )
    return corrections.get_corrected_totals(ledger_table.read())


def approx_customers_by_territory(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Estimate distinct buyers per territory, daily and overall, without storing every customer ID."""
    with Run(spark, folder, **settings) as run:
        purchases = decode_purchases(run.stream(TRANSACTION), ["customerid", "state"])
        estimates_table = run.table("buyers")
        run.drain(
            sketches.estimate_distinct_buyers(
                purchases, run.archive.table("territories"), estimates_table
            )
        )
    return estimates_table.read()


def approx_hot_keys(spark: SparkSession, folder: str, **settings: Any) -> DataFrame:
    """Find the customers and items that account for at least 1% of the view stream."""
    with Run(spark, folder, **settings) as run:
        summary_table = run.table("summary")
        run.drain(
            sketches.summarise_hot_keys(
                decode_views(run.stream(ITEMVIEW)), summary_table
            )
        )
    return sketches.hot_keys(summary_table.read())


def _stream_sales(run: Run) -> DataFrame:
    return decode_purchases(
        run.stream(TRANSACTION), SALE_FIELDS, run.sample_schema(TRANSACTION)
    )


def _load_sales_and_territories(run: Run, territories: str) -> list[DataFrame]:
    return run_concurrently(
        run.spark, lambda: _stream_sales(run), lambda: run.territory_file(territories)
    )


def _publish_and_read_totals(run: Run, running_totals: DataFrame) -> DataFrame:
    dashboard_table = run.table("dashboard")
    run.drain(overwrite_to(running_totals, dashboard_table))
    return dashboard_table.read().withColumnRenamed(totals.TOTAL_SALES, "total_sales")

"""Join the purchase stream with the view stream."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs import follow_ups
from tillstream.messages import (
    ENQUEUE_ORDER,
    ID_FIELDS,
    ITEMVIEW,
    TRANSACTION,
    decode_purchases,
    decode_views,
)
from tillstream.operators.lookup import join_lookup
from tillstream.operators.shards import HotKeys
from tillstream.plans.run import BOTH_HUBS, PEAK_TRAFFIC_TIME, Run
from tillstream.session import create_literal_df, run_concurrently
from tillstream.streaming.event_time import with_watermark
from tillstream.streaming.runner import Job, await_queries
from tillstream.workspace import write_and_reload, write_and_collect_metrics

logger = logging.getLogger(__name__)

_JOIN_TYPE_BY_KIND = {"inner": "inner", "outer": "left"}


def views_after_purchase(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Join each purchase to its territory and the customer's views of other items in the next 30 seconds."""
    with Run(spark, folder, **settings) as run:
        (job,) = _build_match_jobs(run, run.replay_together, ["inner"])
        run.drain(job)
    return run.table("inner").read()


def views_after_purchase_outer(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Left join purchases to their follow-up views, emitting each unmatched purchase once."""
    with Run(spark, folder, **settings) as run:
        (job,) = _build_match_jobs(
            run, partial(run.replay_together, last=True), ["outer"]
        )
        run.drain(job)
    return run.table("outer").read()


def both_joins_fan_out(spark: SparkSession, folder: str, **settings: Any) -> DataFrame:
    """Run the inner and outer joins concurrently on the same two sources and count each join's output rows."""
    join_kinds = list(_JOIN_TYPE_BY_KIND)
    with Run(spark, folder, **settings) as run:
        jobs = _build_match_jobs(
            run, partial(run.replay_together, last=True), join_kinds
        )
        await_queries(
            job.start(run.checkpoint(kind), until_drained=True)
            for kind, job in zip(join_kinds, jobs)
        )
    output_rows = reduce(
        DataFrame.union,
        (
            run.table(kind).read().withColumn("join_kind", F.lit(kind))
            for kind in join_kinds
        ),
    )
    return output_rows.groupBy("join_kind", "territory").agg(
        F.count("view_time").alias("matched_rows"),
        F.count_if(F.isnull("view_time")).alias("unmatched_rows"),
    )


def views_after_purchase_late_drop(
    spark: SparkSession,
    folder: str,
    batch_hours: float = 24,
    work_dir: str | None = None,
) -> DataFrame:
    """Join the streams in delivery order, dropping late messages.

    Each batch covers ``batch_hours`` of deliveries. A row is late if it is at or behind its batch's watermark.
    Each late row is written once to the run's ``late`` folder, and the total is logged.
    """
    with Run(spark, folder, work_dir) as run:
        late_rows = _match_in_delivery_order(run, timedelta(hours=batch_hours))
    _, (dropped_count,) = write_and_collect_metrics(
        late_rows, run.folder("late"), "count(*)"
    )
    logger.warning("The purchase-to-view match dropped %s rows as late", dropped_count)
    return run.table("inner").read()


def views_after_purchase_late_repair(
    spark: SparkSession,
    folder: str,
    batch_hours: float = 24,
    work_dir: str | None = None,
) -> DataFrame:
    """Join the streams in delivery order, then use the archive to backfill matches missed due to late data."""
    with Run(spark, folder, work_dir) as run:
        hot_customers = run.hot_customers(follow_ups.FOLLOW_UP_SLOT_WIDTH)
        _match_in_delivery_order(run, timedelta(hours=batch_hours), hot_customers)
    archive, matches = run.archive, run.table("inner")
    inputs = (
        archive.purchases(*ID_FIELDS, "state"),
        archive.views(),
        archive.table("territories"),
    )
    follow_ups.backfill_late_matches(*inputs, matches, hot_customers=hot_customers)
    return matches.read()


def views_after_purchase_restart(
    spark: SparkSession,
    folder: str,
    stop_at: datetime = PEAK_TRAFFIC_TIME,
    **settings: Any,
) -> DataFrame:
    """Simulate a restart of the outer join while purchases are still buffered in the join state."""
    with Run(spark, folder, **settings) as run:
        hubs = run.empty_hubs(BOTH_HUBS)
        messages = run.messages(*BOTH_HUBS)
        before_stop = F.col("enqueuedtime") < F.lit(stop_at)

        def seed_and_open_hubs() -> list[DataFrame]:
            hubs.deliver(messages.filter(before_stop), ENQUEUE_ORDER)
            return [hubs.source(entity).open(spark) for entity in BOTH_HUBS]

        (job,) = _build_match_jobs(run, seed_and_open_hubs, ["outer"])
        run.drain(job.without_idle_batches())
        hubs.deliver(messages.filter(~before_stop), ENQUEUE_ORDER, last=True)
        run.drain(job)
    return run.table("outer").read()


def follow_up_rate_by_territory(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Compute the share of purchases followed by a view of another item, per territory and UTC day."""
    with Run(spark, folder, **settings) as run:
        streams, hot_customers = _prepare_streams_and_hot_customers(
            run, [*ID_FIELDS, "state"], follow_ups.FOLLOW_UP_SLOT_WIDTH
        )
        territories = run.archive.table("territories")
        metrics = follow_ups.follow_up_table(spark, run.folder("rates"))
        run.drain(
            follow_ups.track_follow_ups(
                *streams, territories, metrics, hot_customers=hot_customers
            )
        )
    return follow_ups.compute_follow_up_rates(metrics.read())


def views_without_purchase(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Build a reminder feed of views not followed by a purchase of the item within 30 minutes."""
    with Run(spark, folder, **settings) as run:
        streams, hot_customers = _prepare_streams_and_hot_customers(
            run, ID_FIELDS, follow_ups.REMINDER_SLOT_WIDTH
        )
        reminders = run.table("reminders")
        run.drain(
            follow_ups.emit_reminders(*streams, reminders, hot_customers=hot_customers)
        )
    return reminders.read()


def _prepare_streams_and_hot_customers(
    run: Run, fields: Sequence[str], slot: timedelta
) -> list[Any]:
    return run_concurrently(
        run.spark,
        partial(run.purchases_and_views, *fields),
        partial(run.hot_customers, slot),
    )


def _match_in_delivery_order(
    run: Run, batch_span: timedelta, hot_customers: HotKeys | None = None
) -> DataFrame:
    """Run the inner join with one batch per ``batch_span`` of deliveries, and return the late rows."""
    hubs = run.timed_hubs(BOTH_HUBS, batch_span)
    sources = [hubs.source(entity) for entity in BOTH_HUBS]
    (job,) = _build_match_jobs(
        run,
        lambda: [source.open(run.spark) for source in sources],
        ["inner"],
        hot_customers,
    )
    watermarks = run.drain_by_span(job.with_idle_batches(), hubs)
    watermarks = create_literal_df(
        run.spark, list(watermarks.items()), "span BIGINT, watermark TIMESTAMP"
    )
    messages = run.messages(*BOTH_HUBS).drop("body").withColumn("span", hubs.span_start)
    messages_with_watermarks = join_lookup(
        messages, write_and_reload(watermarks, run.folder("watermarks")), "span"
    )
    return messages_with_watermarks.filter("enqueuedtime <= watermark").drop("span")


def _build_match_jobs(
    run: Run,
    open_hubs: Callable[[], Sequence[DataFrame]],
    join_kinds: Sequence[str],
    precomputed_hot_keys: HotKeys | None = None,
) -> list[Job]:
    """Build one job per join kind (``inner`` or ``outer``), each writing to the run's table of that name."""
    (purchase_hub, view_hub), territories, hot_customers, schemas = run_concurrently(
        run.spark,
        open_hubs,
        partial(run.territory_file, "territories"),
        lambda: precomputed_hot_keys
        or run.hot_customers(follow_ups.FOLLOW_UP_SLOT_WIDTH),
        lambda: run.archive.payload_schemas,
    )
    purchases = decode_purchases(
        with_watermark(purchase_hub), [*ID_FIELDS, "state"], schemas[TRANSACTION]
    )
    views = decode_views(with_watermark(view_hub), ID_FIELDS, schemas[ITEMVIEW])
    build_job = partial(
        follow_ups.record_matches,
        purchases,
        views,
        territories,
        hot_customers=hot_customers,
    )
    return [build_job(run.table(kind), _JOIN_TYPE_BY_KIND[kind]) for kind in join_kinds]

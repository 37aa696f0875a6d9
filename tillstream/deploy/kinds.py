"""Factories for the job kinds available in a settings file.

Each factory takes the job's ``Inputs`` plus the kind-specific options from its settings section.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstream.files import Files
from tillstream.functions.clock import STORE_ZONE
from tillstream.functions.payload import decode
from tillstream.jobs import (
    alerts,
    cleansing,
    corrections,
    follow_ups,
    ingest,
    recency,
    sketches,
    totals,
    upserts,
    windows,
)
from tillstream.messages import ID_FIELDS, ITEMVIEW, SALE_FIELDS, TRANSACTION
from tillstream.models import follow_up
from tillstream.models.outliers import UsualAmounts
from tillstream.operators.shards import HotKeys
from tillstream.session import create_literal_df
from tillstream.sources.archive import TABLE_SCHEMAS
from tillstream.sources.hub import HubSource, to_stream_glob
from tillstream.sources.territories import read_territory_file, read_uploads
from tillstream.streaming.event_time import with_watermark
from tillstream.streaming.runner import Job
from tillstream.streaming.sinks import overwrite_to, to_files
from tillstream.tables.table import Table

# Shard count per customer ID. The IDs are strings because TOML keys are always strings.
ShardCounts = Mapping[str, int]

JOB_FACTORIES: dict[str, Callable[..., Job]] = {}


def kind(build: Callable[..., Job]) -> Callable[..., Job]:
    JOB_FACTORIES[build.__name__] = build
    return build


@dataclass(frozen=True)
class Inputs:
    """The input streams for a single job. Each job tracks its own offsets in its checkpoint."""

    spark: SparkSession
    streams: Mapping[str, HubSource]
    checkpoint: str
    lateness: timedelta

    def hub(self, entity: str) -> DataFrame:
        if entity not in self.streams:
            raise ValueError(f"The settings name no stream '{entity}'")
        return self.streams[entity].open(self.spark, self.checkpoint)

    def decoded(
        self, entity: str, *fields: str, watermarked: bool = False
    ) -> DataFrame:
        hub_df = (
            with_watermark(self.hub(entity), self.lateness)
            if watermarked
            else self.hub(entity)
        )
        return decode(
            hub_df, entity, self.streams[entity].payload_schema(self.spark), fields
        )

    def both_watermarked(self) -> tuple[DataFrame, DataFrame]:
        return self.decoded(TRANSACTION, watermarked=True), self.decoded(
            ITEMVIEW, watermarked=True
        )

    def table(self, folder: str) -> Table:
        return Table(self.spark, folder)


@kind
def raw_ingest(
    inputs: Inputs,
    table: str,
    stream: str = TRANSACTION,
    zone: str = STORE_ZONE,
    format: str | None = None,
) -> Job:
    """Ingest a hub stream into a raw table, or into a sink of the given ``format`` if one is set."""
    hub_df = inputs.hub(stream)
    schema = inputs.streams[stream].payload_schema(inputs.spark)
    if format:
        return ingest.ingest_to_folder(hub_df, table, schema, zone, format)
    return ingest.ingest(hub_df, ingest.raw_table(inputs.spark, table), schema, zone)


@kind
def quarantine(inputs: Inputs, accepted: str, set_aside: str) -> Job:
    """Append valid purchases to ``accepted`` and quarantine the rest with a rejection reason."""
    return cleansing.quarantine(
        inputs.hub(TRANSACTION), inputs.table(accepted), inputs.table(set_aside)
    )


@kind
def drop_retries(inputs: Inputs, table: str) -> Job:
    """Append purchases after deduplicating redeliveries and retries."""
    return to_files(
        cleansing.deduplicate_retries(inputs.decoded(TRANSACTION, watermarked=True)),
        table,
    )


@kind
def state_totals(inputs: Inputs, table: str) -> Job:
    """Publish running sales totals per state."""
    return overwrite_to(
        totals.aggregate_sales_by_state(inputs.decoded(TRANSACTION, *SALE_FIELDS)),
        inputs.table(table),
    )


@kind
def territory_totals(
    inputs: Inputs, table: str, territories: str, keep_unlisted: bool = False
) -> Job:
    """Publish running sales totals per territory, optionally including states with no territory mapping."""
    aggregate_fn = (
        totals.by_territory_with_default if keep_unlisted else totals.by_territory
    )
    territories_df = read_territory_file(inputs.spark, territories)
    return overwrite_to(
        aggregate_fn(inputs.decoded(TRANSACTION, *SALE_FIELDS), territories_df),
        inputs.table(table),
    )


@kind
def item_days(inputs: Inputs, table: str) -> Job:
    """Maintain daily sales totals per item."""
    purchases = inputs.decoded(
        TRANSACTION, "itemid", "totalsaleamount", watermarked=True
    )
    return totals.maintain_daily_item_sales(
        purchases, totals.daily_item_sales_table(inputs.spark, table)
    )


@kind
def credited_totals(inputs: Inputs, table: str, uploads: str) -> Job:
    """Attribute each sale to a territory using the latest mapping in ``uploads`` as of the sale time."""
    sales = inputs.decoded(TRANSACTION, *SALE_FIELDS)
    territory_sales = totals.territory_sales_table(inputs.spark, table)
    return totals.maintain_territory_sales_as_of(
        sales, lambda: read_uploads(inputs.spark, uploads), territory_sales
    )


@kind
def corrected_totals(inputs: Inputs, current: str, ledger: str) -> Job:
    """Maintain per-state totals that count each transaction once."""
    return corrections.maintain_corrected_totals(
        inputs.decoded(TRANSACTION),
        corrections.current_transactions_table(inputs.spark, current),
        corrections.state_ledger_table(inputs.spark, ledger),
    )


@kind
def match_views(
    inputs: Inputs,
    table: str,
    territories: str,
    keep_unmatched: bool = False,
    window_seconds: float = follow_ups.FOLLOW_UP_WINDOW.total_seconds(),
    hot_buyers: ShardCounts | None = None,
    hot_viewers: ShardCounts | None = None,
) -> Job:
    """Join purchases to the views that follow them."""
    # These settings determine the join's state keys, so restarting with different values would miss matches.
    layout = json.dumps(
        [float(window_seconds), hot_buyers or {}, hot_viewers or {}], sort_keys=True
    )
    if (
        Files(inputs.spark, inputs.checkpoint).remember(
            f"{inputs.checkpoint}/join-layout", lambda: layout
        )
        != layout
    ):
        raise ValueError(
            "Changing window_seconds, hot_buyers or hot_viewers needs a new checkpoint"
        )
    return follow_ups.record_matches(
        *inputs.both_watermarked(),
        read_territory_file(inputs.spark, territories),
        inputs.table(table),
        how="left" if keep_unmatched else "inner",
        window=timedelta(seconds=window_seconds),
        hot_customers=_parse_hot_customers(hot_buyers, hot_viewers),
    )


@kind
def follow_up_rates(
    inputs: Inputs, table: str, territories: str, hot_viewers: ShardCounts | None = None
) -> Job:
    """Count total purchases and purchases followed by a view, per territory and day."""
    return follow_ups.track_follow_ups(
        *inputs.both_watermarked(),
        read_territory_file(inputs.spark, territories),
        follow_ups.follow_up_table(inputs.spark, table),
        hot_customers=_parse_hot_customers(None, hot_viewers),
    )


@kind
def reminders(
    inputs: Inputs, table: str, hot_viewers: ShardCounts | None = None
) -> Job:
    """Append views that were not followed by a purchase of the item."""
    hot_customers = _parse_hot_customers(None, hot_viewers)
    return follow_ups.emit_reminders(
        *inputs.both_watermarked(), inputs.table(table), hot_customers=hot_customers
    )


@kind
def upsert(
    inputs: Inputs,
    customers: str,
    transactions: str,
    database: str | None = None,
    stored_customers: str | None = None,
    stored_transactions: str | None = None,
    take_over: bool = False,
) -> Job:
    """Upsert purchases into the customer and transaction tables.

    New tables start empty, are seeded from the ``stored_*`` Parquet paths or, if ``take_over`` is set,
    are bootstrapped from the existing tables in ``database``.
    """
    if take_over and not database:
        raise ValueError("take_over needs the database that holds the tables")
    spark = inputs.spark

    def load_seed_data(path: str | None, schema_name: str) -> DataFrame:
        return (
            spark.read.schema(TABLE_SCHEMAS[schema_name]).parquet(path)
            if path
            else create_literal_df(spark, [], TABLE_SCHEMAS[schema_name])
        )

    customer_table = upserts.customer_table(spark, customers)
    transaction_table = upserts.transaction_table(spark, transactions)
    if take_over:
        upserts.bootstrap_from_database(customer_table, transaction_table, database)
    else:
        customer_table.create(
            load_seed_data(stored_customers, "stored_last_transactions")
        )
        transaction_table.create(
            load_seed_data(stored_transactions, "stored_transactions")
        )
        if database:
            upserts.publish(customer_table, transaction_table, database)
    return upserts.upsert(
        inputs.decoded(TRANSACTION, "transactionid", *ID_FIELDS),
        customer_table,
        transaction_table,
    )


@kind
def customer_totals(inputs: Inputs, table: str) -> Job:
    """Accumulate each micro-batch into a keyed table of per-customer totals."""
    purchases = inputs.decoded(TRANSACTION, "customerid", "totalsaleamount")
    return upserts.accumulate_customer_totals(
        purchases, upserts.customer_totals_table(inputs.spark, table)
    )


@kind
def transaction_history(inputs: Inputs, journal: str, table: str) -> Job:
    """Maintain the full version history of each transaction."""
    tables = corrections.journal_table(
        inputs.spark, journal
    ), corrections.history_table(inputs.spark, table)
    return corrections.maintain_transaction_history(
        inputs.decoded(TRANSACTION), *tables
    )


@kind
def label_views(
    inputs: Inputs,
    table: str,
    purchase_times: str,
    stored_customers: str,
    hot_viewers: ShardCounts | None = None,
) -> Job:
    """Append views enriched with the customer's last purchase time, seeding those times from a Parquet export."""
    purchase_times_table = recency.purchase_times_table(inputs.spark, purchase_times)
    recency.start_from(
        inputs.spark.read.schema(TABLE_SCHEMAS["stored_last_transactions"]).parquet(
            stored_customers
        ),
        purchase_times_table,
    )
    hot_customers = _parse_hot_customers(None, hot_viewers)
    return recency.label_views(
        *inputs.both_watermarked(),
        purchase_times_table,
        inputs.table(table),
        hot_customers,
    )


@kind
def hourly_sales(inputs: Inputs, table: str) -> Job:
    """Append per-state sales for each closed hourly window."""
    return to_files(
        windows.aggregate_hourly_sales(
            inputs.decoded(TRANSACTION, *SALE_FIELDS, watermarked=True)
        ),
        table,
    )


@kind
def trending_items(inputs: Inputs, table: str, top: int = 5) -> Job:
    """Append the most viewed items over a one-hour window that slides every 15 minutes."""
    views = inputs.decoded(ITEMVIEW, "itemid", watermarked=True)
    return windows.rank_trending_items(views, inputs.table(table), top=top)


@kind
def sessions(inputs: Inputs, table: str) -> Job:
    """Append each closed shopping session."""
    return to_files(windows.sessionize_events(*inputs.both_watermarked()), table)


@kind
def burst_alerts(
    inputs: Inputs, table: str, threshold: int = alerts.BURST_THRESHOLD
) -> Job:
    """Alert on customers with at least ``threshold`` distinct transactions within five minutes."""
    purchases = inputs.decoded(
        TRANSACTION, "customerid", "transactionid", watermarked=True
    )
    return alerts.alert_on_bursts(purchases, inputs.table(table), threshold=threshold)


@kind
def lapse_alerts(inputs: Inputs, table: str, stored_customers: str) -> Job:
    """Alert on customers with no purchase for 72 hours, seeding last purchase times from a Parquet export."""
    seed_stream = inputs.spark.readStream.schema(
        TABLE_SCHEMAS["stored_last_transactions"]
    )
    seed_stream = seed_stream.parquet(to_stream_glob(inputs.spark, stored_customers))
    lapses = alerts.detect_lapsed_customers(
        inputs.decoded(TRANSACTION, "customerid"), seed_stream, lateness=inputs.lateness
    )
    return to_files(lapses, table)


@kind
def distinct_buyers(inputs: Inputs, table: str, territories: str) -> Job:
    """Publish approximate distinct buyer counts per territory."""
    purchases = inputs.decoded(TRANSACTION, "customerid", "state")
    return sketches.estimate_distinct_buyers(
        purchases, read_territory_file(inputs.spark, territories), inputs.table(table)
    )


@kind
def hot_keys(inputs: Inputs, table: str) -> Job:
    """Maintain a summary of the most frequent customers and items in the view stream."""
    return sketches.summarise_hot_keys(inputs.decoded(ITEMVIEW), inputs.table(table))


@kind
def score_follow_ups(inputs: Inputs, table: str, model: str) -> Job:
    """Append each purchase's probability of a follow-up view, as scored by a saved model."""
    return to_files(
        follow_up.score(inputs.decoded(TRANSACTION, *ID_FIELDS), model), table
    )


@kind
def flag_outliers(inputs: Inputs, table: str, model: str) -> Job:
    """Append each purchase with its item's baseline amount from a saved model, flagging high outliers."""
    purchases = inputs.decoded(TRANSACTION, "itemid", "totalsaleamount")
    return to_files(UsualAmounts.load(inputs.spark, model).score(purchases), table)


def _parse_hot_customers(
    buyers: ShardCounts | None, viewers: ShardCounts | None
) -> HotKeys:
    return HotKeys(
        *(
            {
                int(customer_id): count
                for customer_id, count in (shard_counts or {}).items()
            }
            for shard_counts in (buyers, viewers)
        )
    )

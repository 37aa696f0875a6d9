"""Ingest hub messages into tables and maintain the bronze (raw) table."""

from __future__ import annotations

import math
from collections import Counter
from datetime import UTC, datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tillstream.jobs import cleansing, corrections, ingest
from tillstream.messages import (
    MESSAGE_KEY,
    PAYLOAD_SCHEMAS,
    TRANSACTION,
    TRANSACTION_VALUE_FIELDS,
    decode_purchases,
)
from tillstream.plans.run import BOTH_HUBS, PEAK_TRAFFIC_TIME, Run
from tillstream.reports import sales
from tillstream.sources.archive import Archive
from tillstream.sources.hub import DEFAULT_EVENTS_PER_TRIGGER, LATEST
from tillstream.streaming.event_time import with_watermark
from tillstream.streaming.faults import CrashInjector
from tillstream.streaming.runner import await_queries
from tillstream.streaming.sinks import append_with_batch_number
from tillstream.tables.compaction import compact
from tillstream.tables.table import Snapshot

# Fields that producers added after the sample document was captured.
ADDED_FIELDS = {
    "quantity": LongType(),
    "coupon": StringType(),
    "giftnote": StringType(),
}
MAINTENANCE_DAY = datetime(2024, 11, 4, tzinfo=UTC)


def bronze_ingest(spark: SparkSession, folder: str, **settings: Any) -> DataFrame:
    """Ingest every purchase message, raw and decoded, into an append-only table partitioned by date."""
    with Run(spark, folder, **settings) as run:
        bronze = _ingest_to_bronze(
            run, run.stream(TRANSACTION), run.sample_schema(TRANSACTION)
        )
    envelope_cols = [
        "sequencenumber",
        "partitionid",
        "huboffset",
        "publisher",
        "partitionkey",
    ]
    payload_cols = _payload_field_paths("transactionid", *TRANSACTION_VALUE_FIELDS)
    return bronze.select(
        *envelope_cols, "json", "enqueuedtime", "datecolumn", *payload_cols
    )


def bronze_ingest_two_tables(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Ingest one hub into two bronze tables concurrently, and summarise each by date."""
    with Run(spark, folder, **settings) as run:
        hub = run.stream(TRANSACTION)
        schema = run.sample_schema(TRANSACTION)
        table_names = ("transactions_basic", "transactions_basic2")
        jobs = {
            name: ingest.ingest_to_folder(hub, run.folder(name), schema)
            for name in table_names
        }
        await_queries(
            job.start(run.checkpoint(name), until_drained=True)
            for name, job in jobs.items()
        )
    reader = spark.read.schema(ingest.to_raw_rows(hub, schema).schema)
    bronze_dfs = [
        reader.parquet(run.folder(name)).withColumn("table_name", F.lit(name))
        for name in table_names
    ]
    by_date = reduce(DataFrame.union, bronze_dfs).groupBy("table_name", "datecolumn")
    return by_date.agg(
        F.count("*").alias("row_count"),
        F.count("data.transaction.transactionid").alias("decoded_rows"),
        F.min("enqueuedtime").alias("first_local_time"),
        F.max("enqueuedtime").alias("last_local_time"),
    )


def bronze_ingest_restart(
    spark: SparkSession,
    folder: str,
    stop_at: datetime = PEAK_TRAFFIC_TIME,
    **settings: Any,
) -> DataFrame:
    """Simulate a restart and then a crash of the bronze ingest. Every row must be written exactly once."""
    with Run(spark, folder, **settings) as run:
        hub = run.empty_hubs([TRANSACTION])
        messages = run.archive.hubs(TRANSACTION)
        table = ingest.raw_table(spark, run.folder("raw"))
        stream = hub.source(TRANSACTION).open(spark)
        before_stop = F.col("deliveredtime") < F.lit(stop_at)

        hub.deliver(messages.filter(before_stop))
        run.drain(ingest.ingest(stream.withColumn("run_no", F.lit(1)), table))

        hub.deliver(messages.filter(~before_stop))
        injector = CrashInjector()
        injector.crash_after(table)
        injector.drain(
            ingest.ingest(stream.withColumn("run_no", F.lit(2)), table),
            run.checkpoint(),
        )
    return table.read().select(
        *MESSAGE_KEY, "datecolumn", *_payload_field_paths("transactionid"), "run_no"
    )


def ingest_from_stream_end(
    spark: SparkSession,
    folder: str,
    first_start: datetime = PEAK_TRAFFIC_TIME,
    stop_at: datetime = MAINTENANCE_DAY,
    **settings: Any,
) -> DataFrame:
    """Ingest from the hub's latest offset, skipping the backlog, then simulate a stop and restart.

    The restart uses the same settings, but resumes from the checkpoint rather than the new latest offset.
    """
    with Run(spark, folder, **settings) as run:
        hub = run.empty_hubs([TRANSACTION])
        messages = run.archive.hubs(TRANSACTION)
        source = hub.source(TRANSACTION, start=LATEST)
        after_start, after_stop = (
            F.col("enqueuedtime") >= F.lit(cutoff) for cutoff in (first_start, stop_at)
        )
        for phase_filter in (~after_start, after_start & ~after_stop, after_stop):
            hub.deliver(messages.filter(phase_filter))
            bronze = _ingest_to_bronze(run, source.open(spark, run.checkpoint("raw")))
    return bronze.select(
        *MESSAGE_KEY,
        "datecolumn",
        *_payload_field_paths("transactionid", "totalsaleamount"),
    )


def rate_capped_catch_up(
    spark: SparkSession,
    folder: str,
    max_events_per_trigger: int | None = None,
    **settings: Any,
) -> DataFrame:
    """Process the hub's backlog under a rate limit and return the first batch number for each message.

    The limit defaults to the larger of ``DEFAULT_EVENTS_PER_TRIGGER`` and one eighth of the backlog.
    """
    backlog_based_limit = math.ceil(Archive(spark, folder).hub(TRANSACTION).count() / 8)
    rate_limit = max_events_per_trigger or max(
        DEFAULT_EVENTS_PER_TRIGGER, backlog_based_limit
    )
    with Run(spark, folder, max_events_per_trigger=rate_limit, **settings) as run:
        output_table = run.table("landed")
        purchases = decode_purchases(
            run.replay(TRANSACTION, MESSAGE_KEY), ["transactionid"]
        )
        run.drain(
            append_with_batch_number(
                purchases.select(*MESSAGE_KEY, "transactionid"), output_table
            )
        )
    return (
        output_table.read()
        .groupBy(*MESSAGE_KEY, "transactionid")
        .agg(F.min("batch_no").alias("batch_no"))
    )


def bronze_reparse_wider_schema(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Reparse the bronze table's raw JSON to backfill fields missing from its original schema."""
    with Run(spark, folder, **settings) as run:
        table = ingest.raw_table(spark, run.folder("raw"))
        schema = run.sample_schema(TRANSACTION)
        run.drain(ingest.ingest(run.stream(TRANSACTION), table, schema))
    ingest.reparse(table, ingest.widen_schema(schema, TRANSACTION, ADDED_FIELDS))
    return table.read().select(
        *MESSAGE_KEY,
        "datecolumn",
        *_payload_field_paths("transactionid", "totalsaleamount", *ADDED_FIELDS),
    )


def bronze_compaction(spark: SparkSession, folder: str, **settings: Any) -> DataFrame:
    """Ingest the hub in batches, compact each date partition's small files, and report row and file counts."""
    with Run(spark, folder, **settings) as run:
        table = ingest.raw_table(spark, run.folder("raw"))
        # Replay one hub partition at a time, like a catch-up read, so every batch writes files to every date.
        run.drain(
            ingest.ingest(
                run.replay(
                    TRANSACTION, MESSAGE_KEY, messages=run.archive.hubs(TRANSACTION)
                ),
                table,
            )
        )
    initial_snapshot = table.snapshot()
    compact(table)
    by_date = table.read().groupBy("datecolumn")
    return by_date.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(*MESSAGE_KEY).alias("messages"),
        F.coalesce(F.sum(F.length("body")), F.lit(0)).alias("body_bytes"),
    ).withColumns(
        {
            "files_before": _file_count_by_date(initial_snapshot),
            "files_after": _file_count_by_date(table.snapshot()),
        }
    )


def local_hour_sales_from_bronze(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Ingest the hub into the bronze table, then report sales by store-local day and hour."""
    with Run(spark, folder, **settings) as run:
        return sales.local_hour_sales(_ingest_to_bronze(run, run.stream(TRANSACTION)))


def daily_territory_sales_layers(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Process purchases through three layers: bronze, current transactions and daily territory sales."""
    with Run(spark, folder, **settings) as run:
        bronze = _ingest_to_bronze(run, run.stream(TRANSACTION))
        daily_sales = run.table("daily")
        reader = spark.readStream.schema(bronze.schema).option(
            "maxBytesPerTrigger", run.bytes_per_trigger
        )
        bronze_stream = reader.parquet(run.folder("raw"))
        current_transactions = corrections.current_transactions_table(
            spark, run.folder("current")
        )
        run.drain(
            corrections.upsert_latest_transactions(
                ingest.raw_to_purchases(bronze_stream), current_transactions
            ),
            "current",
        )
        # Ensure the table exists: an empty bronze table has no files, so no batch runs to create it.
        current_transactions.create(ingest.raw_to_purchases(bronze.limit(0)))
        daily_sales.replace(
            sales.daily_territory_sales(
                current_transactions.read(), run.archive.table("territories_with_gaps")
            )
        )
    return daily_sales.read()


def decode_streams_with_processing_time(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Extract customer and item IDs from both hubs' messages and add a processing timestamp to each row."""
    with Run(spark, folder, **settings) as run:
        purchases, views = (
            ingest.to_timestamped_events(
                run.stream(name), name, run.sample_schema(name)
            )
            for name in BOTH_HUBS
        )
        return run.drain_to_files(purchases.unionByName(views), "decoded")


def transaction_quarantine(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Accept complete purchases, quarantine the rest, and return every row with its outcome."""
    with Run(spark, folder, **settings) as run:
        accepted_table = run.table("accepted")
        quarantine_table = run.table("quarantine")
        run.drain(
            cleansing.quarantine(
                run.stream(TRANSACTION), accepted_table, quarantine_table
            )
        )
    columns = [*MESSAGE_KEY, "transactionid"]
    accepted_rows = accepted_table.read().select(
        *columns, F.lit(cleansing.ACCEPTED).alias("outcome")
    )
    return accepted_rows.union(quarantine_table.read().select(*columns, "outcome"))


def drop_producer_retries(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Deduplicate redeliveries and producer retries in the purchase stream, preserving corrections."""
    with Run(spark, folder, **settings) as run:
        purchases = decode_purchases(with_watermark(run.replay(TRANSACTION, last=True)))
        return run.drain_to_files(cleansing.deduplicate_retries(purchases), "kept")


def _ingest_to_bronze(
    run: Run, hub: DataFrame, schema: StructType = PAYLOAD_SCHEMAS[TRANSACTION]
) -> DataFrame:
    """Ingest all available hub messages into the run's ``raw`` folder and read them back."""
    run.drain(ingest.ingest_to_folder(hub, run.folder("raw"), schema), "raw")
    return run.spark.read.schema(ingest.to_raw_rows(hub, schema).schema).parquet(
        run.folder("raw")
    )


def _payload_field_paths(*names: str) -> list[str]:
    return [f"data.transaction.{name}" for name in names]


def _file_count_by_date(snapshot: Snapshot) -> Column:
    file_counts = Counter()
    for part in snapshot.parts:
        file_counts[part.partition] += part.files
    counts_by_date = F.create_map(
        *[F.lit(entry) for pair in file_counts.items() for entry in pair]
    ).cast("map<string, bigint>")
    return counts_by_date[F.col("datecolumn").cast("string")]

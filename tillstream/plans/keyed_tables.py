"""Upsert archived purchases into keyed tables and query those tables with SQL."""

from __future__ import annotations

import itertools
from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs import corrections, recency, upserts
from tillstream.jobs.upserts import (
    LAST_TRANSACTIONS_TABLE_NAME,
    TRANSACTIONS_TABLE_NAME,
)
from tillstream.messages import (
    DELIVERY_ORDER,
    ENQUEUE_ORDER,
    ID_FIELDS,
    TRANSACTION,
    decode_purchases,
    filter_decoded,
)
from tillstream.operators.multisets import diff_rows
from tillstream.plans.run import PEAK_TRAFFIC_TIME, Run
from tillstream.reports.customers import cohort_retention
from tillstream.reports.transactions import build_last_purchase_corrections
from tillstream.session import run_concurrently
from tillstream.streaming.faults import CrashInjector
from tillstream.streaming.runner import stopping
from tillstream.tables.keyed import KeyedTable
from tillstream.tables.table import Snapshot

DATABASE = "test"

_MERGED_FIELDS = ("transactionid", *ID_FIELDS)
_LAST_PURCHASE_SQL = """
    SELECT customers.customerid, last_transaction, transactionid, itemid
    FROM {customers} AS customers
    LEFT JOIN {transactions} AS transactions
      ON transactions.customerid = customers.customerid AND transactiontime = last_transaction
"""
# The row count and checksum together identify a table's state.
_FINGERPRINT_AGGREGATES = (
    "count(*) AS row_count",
    "coalesce(sum(hash(*) & 65535), 0) AS checksum",
)


def customer_last_transaction_upsert(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Upsert each customer's last purchase time from the stream."""
    with Run(spark, folder, **settings) as run:
        purchases, customers = _prepare_inputs(
            run, _stream_purchases, _init_customer_table
        )
        run.drain(upserts.upsert(purchases, customers=customers))
    return filter_decoded(customers.read(), "customerid")


def customer_last_transaction_forward_only(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Upsert each customer's last purchase time in delivery order; late batches never overwrite a newer time."""
    with Run(spark, folder, **settings) as run:
        hub, customers = _prepare_inputs(
            run,
            lambda run: run.replay(TRANSACTION, DELIVERY_ORDER),
            partial(_init_customer_table, forward_only=True),
        )
        run.drain(
            upserts.upsert(decode_purchases(hub, ["customerid"]), customers=customers)
        )
    return filter_decoded(customers.read(), "customerid")


def transaction_upsert(spark: SparkSession, folder: str, **settings: Any) -> DataFrame:
    """Upsert streamed transactions by ID, so a resent transaction overwrites its earlier values."""
    with Run(spark, folder, **settings) as run:
        purchases, transactions = _prepare_inputs(
            run, _stream_purchases, _init_transaction_table
        )
        run.drain(upserts.upsert(purchases, transactions=transactions))
    return transactions.read()


def transaction_change_feed(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Upsert the stream into the transaction table and return a change feed for downstream replicas.

    ``change`` is the net change in a row's count, and is negative for the old values of an updated row.
    """
    with Run(spark, folder, **settings) as run:
        purchases, transactions = _prepare_inputs(
            run, _stream_purchases, _init_transaction_table
        )
        initial_snapshot = transactions.snapshot()
        run.drain(upserts.upsert(purchases, transactions=transactions))
    return diff_rows(transactions.read(initial_snapshot), transactions.read())


def two_table_upsert(
    spark: SparkSession, folder: str, database: str = DATABASE, **settings: Any
) -> DataFrame:
    """Upsert each batch into both keyed tables, then read them back through the catalog."""
    with Run(spark, folder, **settings) as run:
        purchases, (customers, transactions) = _prepare_inputs(
            run, _stream_purchases, partial(_publish_tables, database=database)
        )
        run.drain(upserts.upsert(purchases, customers, transactions))
    transaction_rows, customer_rows = (
        spark.table(f"{database}.{name}").select(F.lit(name).alias("table_name"), "*")
        for name in (TRANSACTIONS_TABLE_NAME, LAST_TRANSACTIONS_TABLE_NAME)
    )
    customer_rows = filter_decoded(customer_rows, "customerid").withColumnRenamed(
        "last_transaction", "transactiontime"
    )
    return transaction_rows.unionByName(customer_rows, allowMissingColumns=True)


def two_table_upsert_crash_recovery(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Simulate crashes between a batch's two merges and after both, then compare the tables by customer."""
    with Run(spark, folder, **settings) as run:
        hub, customers, transactions = _prepare_inputs(
            run, _replay_purchase_hub, _init_customer_table, _init_transaction_table
        )
        injector = CrashInjector()
        injector.crash_after(customers)
        injector.crash_after(transactions)
        injector.drain(
            upserts.upsert(
                decode_purchases(hub, _MERGED_FIELDS), customers, transactions
            ),
            run.checkpoint(),
        )
    combined = transactions.read().unionByName(
        filter_decoded(customers.read(), "customerid"), allowMissingColumns=True
    )
    return combined.groupBy("customerid").agg(
        F.max("last_transaction").alias("last_transaction"),
        F.count("transactiontime").alias("transaction_rows"),
        F.max("transactiontime").alias("latest_transactiontime"),
    )


def transaction_upsert_lost_checkpoint(
    spark: SparkSession,
    folder: str,
    lost_at: datetime = PEAK_TRAFFIC_TIME,
    **settings: Any,
) -> DataFrame:
    """Simulate losing the checkpoint mid-stream, then replay the whole hub into the same transaction table.

    Rows without a transaction ID cannot be matched and are duplicated on replay, so the result excludes them.
    """
    with Run(spark, folder, **settings) as run:
        hub, transactions = _prepare_inputs(
            run, lambda run: run.empty_hubs([TRANSACTION]), _init_transaction_table
        )
        purchases = decode_purchases(
            hub.source(TRANSACTION).open(spark), _MERGED_FIELDS
        )
        job = upserts.upsert(purchases, transactions=transactions)
        messages = run.messages(TRANSACTION)
        before_loss = F.col("enqueuedtime") < F.lit(lost_at)
        hub.deliver(messages.filter(before_loss), ENQUEUE_ORDER)
        run.drain(job, "lost")
        hub.deliver(messages.filter(~before_loss), ENQUEUE_ORDER)
        run.drain(job, "new")
    return filter_decoded(transactions.read(), "transactionid")


def last_transaction_batch_log(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Log each daily batch's changes to the customer table, showing where late messages overwrite a newer time."""
    with Run(spark, folder, work_dir) as run:
        hub = run.timed_hubs([TRANSACTION])
        change_log = run.table("log")
        purchases = decode_purchases(
            hub.source(TRANSACTION).open(spark), ["customerid"]
        )
        run.drain_by_span(
            upserts.upsert_with_change_log(
                purchases, _init_customer_table(run), change_log
            ),
            hub,
        )
    return change_log.read()


def customer_totals_upsert(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Update customer totals incrementally, injecting one crash. Replaying the batch must be idempotent."""
    with Run(spark, folder, **settings) as run:
        totals = upserts.customer_totals_table(spark, run.folder("totals"))
        purchases = decode_purchases(
            run.replay(TRANSACTION, DELIVERY_ORDER), ["customerid", "totalsaleamount"]
        )
        injector = CrashInjector()
        injector.crash_after(totals)
        injector.drain(
            upserts.accumulate_customer_totals(purchases, totals), run.checkpoint()
        )
    return totals.read()


def transaction_history_upsert(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Maintain the SCD Type 2 history of each transaction, processing messages in delivery order."""
    with Run(spark, folder, **settings) as run:
        history = corrections.history_table(spark, run.folder("history"))
        purchases = decode_purchases(run.replay(TRANSACTION, DELIVERY_ORDER))
        run.drain(
            corrections.maintain_transaction_history(
                purchases,
                corrections.journal_table(spark, run.folder("journal")),
                history,
            )
        )
    return history.read()


def keyed_tables_repair(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Reconcile the customer table's last purchase times with the transaction table.

    Customers with no stored transactions are left unchanged.
    """
    with Run(spark, folder, work_dir) as run:
        customers = _init_customer_table(run)
        customers.merge(
            build_last_purchase_corrections(
                run.archive.table("stored_transactions"), customers.read()
            )
        )
    return filter_decoded(customers.read(), "customerid")


def keyed_tables_sql_read(
    spark: SparkSession,
    folder: str,
    database: str = DATABASE,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish both stored tables to a database and query each customer's last purchase with SQL."""
    with Run(spark, folder, work_dir) as run:
        _publish_tables(run, database)
    table_names = {
        "customers": f"{database}.{LAST_TRANSACTIONS_TABLE_NAME}",
        "transactions": f"{database}.{TRANSACTIONS_TABLE_NAME}",
    }
    return spark.sql(_LAST_PURCHASE_SQL.format(**table_names))


def keyed_tables_live_read(
    spark: SparkSession,
    folder: str,
    database: str = DATABASE,
    pause_seconds: float = 0.5,
    **settings: Any,
) -> DataFrame:
    """Poll both keyed tables with SQL during streaming upserts to check read consistency.

    Each read yields the table's row count and checksum. ``version`` is the earliest commit with that
    fingerprint. ``whole_merge`` is true if such a commit exists, meaning the read saw no partial merge.
    Polling uses exponential backoff, so the number of reads is logarithmic in the run's duration.
    """
    with Run(spark, folder, **settings) as run:
        hub, published_tables = _prepare_inputs(
            run, _replay_purchase_hub, partial(_publish_tables, database=database)
        )
        tables = dict(
            zip(
                (LAST_TRANSACTIONS_TABLE_NAME, TRANSACTIONS_TABLE_NAME),
                published_tables,
            )
        )
        read_log = run.table("reads")
        snapshots = {name: _track_snapshots(table) for name, table in tables.items()}
        commit_log = run.table("commits")
        job = upserts.upsert(decode_purchases(hub, _MERGED_FIELDS), *published_tables)
        with stopping([job.start(run.checkpoint(), until_drained=True)]) as (query,):
            for read_no in itertools.count():
                is_merging = not query.awaitTermination(pause_seconds * 2**read_no)
                for name, table in tables.items():
                    observed, candidates = _read_fingerprints(
                        table, database, name, snapshots[name]
                    )
                    read_log.append(
                        observed.selectExpr(
                            f"{read_no} AS read_no",
                            f"{is_merging} AS while_merging",
                            "*",
                        )
                    )
                    commit_log.append(candidates)
                if not is_merging:
                    break

    fingerprint_cols = ["table_name", "row_count", "checksum"]
    versions = (
        commit_log.read()
        .groupBy(*fingerprint_cols)
        .agg(F.min("version").alias("version"))
    )
    observed = read_log.read().join(versions, fingerprint_cols, "left")
    return observed.selectExpr(
        "read_no",
        "while_merging",
        *fingerprint_cols,
        "version",
        "version IS NOT NULL AS whole_merge",
    )


def customer_cohort_retention(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Upsert the stream into the transaction table and report retention by weekly cohort of new buyers."""
    return cohort_retention(transaction_upsert(spark, folder, **settings))


def views_with_last_purchase(
    spark: SparkSession, folder: str, **settings: Any
) -> DataFrame:
    """Enrich each streamed view with the customer's last purchase time as of that view."""
    with Run(spark, folder, **settings) as run:
        purchase_times = recency.purchase_times_table(spark, run.folder("times"))
        labelled_views = run.table("labelled")
        streams, hot_customers, _ = run_concurrently(
            spark,
            partial(run.purchases_and_views, "customerid"),
            partial(run.hot_customers, None),
            partial(
                recency.start_from,
                run.archive.table("stored_last_transactions"),
                purchase_times,
            ),
        )
        run.drain(
            recency.label_views(*streams, purchase_times, labelled_views, hot_customers)
        )
    return labelled_views.read()


def _track_snapshots(table: KeyedTable) -> list[Snapshot]:
    """Return a list holding the current snapshot; a post-commit hook appends each new one once it is published."""
    snapshots = [table.snapshot()]
    table.after_commit(lambda _: snapshots.append(table.snapshot()))
    return snapshots


def _read_fingerprints(
    table: KeyedTable, database: str, name: str, snapshots: list[Snapshot]
) -> tuple[DataFrame, DataFrame]:
    """Return the table's fingerprint as read through SQL, and those of the commits that read could have seen."""
    start_index = len(snapshots) - 1
    fingerprint_exprs = [f"'{name}' AS table_name", *_FINGERPRINT_AGGREGATES]
    observed = table.spark.sql(
        f"SELECT {', '.join(fingerprint_exprs)} FROM {database}.{name}"
    )
    snapshots_by_version = {
        snapshot.number: snapshot
        for snapshot in (table.snapshot(), *snapshots[start_index:])
    }
    candidates = (
        table.read(snapshots_by_version[version]).selectExpr(
            f"{version} AS version", *fingerprint_exprs
        )
        for version in snapshots_by_version
    )
    return observed, reduce(DataFrame.union, candidates)


def _prepare_inputs(run: Run, *factories: Callable[[Run], Any]) -> list[Any]:
    return run_concurrently(
        run.spark, *(partial(factory, run) for factory in factories)
    )


def _replay_purchase_hub(run: Run) -> DataFrame:
    return run.replay(TRANSACTION)


def _stream_purchases(run: Run) -> DataFrame:
    hub, schema = run_concurrently(
        run.spark,
        partial(_replay_purchase_hub, run),
        partial(run.sample_schema, TRANSACTION),
    )
    return decode_purchases(hub, _MERGED_FIELDS, schema)


def _init_customer_table(run: Run, forward_only: bool = False) -> KeyedTable:
    table = upserts.customer_table(
        run.spark, run.folder(LAST_TRANSACTIONS_TABLE_NAME), forward_only
    )
    table.create(run.archive.table("stored_last_transactions"))
    return table


def _init_transaction_table(run: Run) -> KeyedTable:
    table = upserts.transaction_table(run.spark, run.folder(TRANSACTIONS_TABLE_NAME))
    table.create(run.archive.table("stored_transactions"))
    return table


def _publish_tables(run: Run, database: str) -> list[KeyedTable]:
    tables = _prepare_inputs(run, _init_customer_table, _init_transaction_table)
    upserts.publish(*tables, database, run.folder("database"))
    return tables

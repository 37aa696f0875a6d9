"""Jobs that upsert the purchase stream into keyed tables."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import utc_date
from tillstream.functions.sales import sales_aggregates
from tillstream.messages import ENQUEUE_ORDER, ID_FIELDS, filter_decoded
from tillstream.operators.ranking import latest_per_key
from tillstream.streaming.runner import Job
from tillstream.streaming.sinks import append_batch, for_each_batch, merge_into
from tillstream.tables.keyed import KeyedTable
from tillstream.tables.names import convert_to_keyed_table, register
from tillstream.tables.rules import Aggregate, Overwrite, Upsert
from tillstream.tables.table import Batch, Table
from tillstream.workspace import cached

# Catalog names of the published tables.
TRANSACTIONS_TABLE_NAME = "transaction_batch"
LAST_TRANSACTIONS_TABLE_NAME = "customer_last_transaction"

_CHANGE_TYPE_SQL = """
    CASE WHEN previous_time IS NULL THEN 'insert'
         WHEN last_transaction > previous_time THEN 'forward'
         WHEN last_transaction = previous_time THEN 'same'
         ELSE 'backward' END AS movement
"""


def transaction_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, ["transactionid"], Upsert())


def customer_table(
    spark: SparkSession, folder: str, forward_only: bool = False
) -> KeyedTable:
    """Return the table of each customer's last purchase time.

    Unless ``forward_only`` is set, a late batch can overwrite a timestamp with an earlier one.
    """
    merge_rule = Aggregate({"last_transaction": "max"}) if forward_only else Overwrite()
    return KeyedTable(spark, folder, ["customerid"], merge_rule)


def customer_totals_table(spark: SparkSession, folder: str) -> KeyedTable:
    merge_rule = Aggregate(
        {
            "purchases": "sum",
            "total_sales": "sum",
            "first_transaction": "min",
            "last_transaction": "max",
        }
    )
    return KeyedTable(spark, folder, ["customerid"], merge_rule)


def publish(
    customers: KeyedTable,
    transactions: KeyedTable,
    database: str,
    location: str | None = None,
) -> None:
    """Register both tables for SQL access in ``database``, creating it at ``location`` if needed."""
    register(customers, f"{database}.{LAST_TRANSACTIONS_TABLE_NAME}", location)
    register(transactions, f"{database}.{TRANSACTIONS_TABLE_NAME}", location)


def bootstrap_from_database(
    customers: KeyedTable, transactions: KeyedTable, database: str
) -> None:
    """Bootstrap both keyed tables from regular SQL tables, whose catalog names then reflect later updates."""
    convert_to_keyed_table(customers, f"{database}.{LAST_TRANSACTIONS_TABLE_NAME}")
    convert_to_keyed_table(transactions, f"{database}.{TRANSACTIONS_TABLE_NAME}")


def get_last_purchase_times(purchases: DataFrame) -> DataFrame:
    """Return the latest purchase time for each non-null customer ID."""
    return (
        filter_decoded(purchases, "customerid")
        .groupBy("customerid")
        .agg(F.expr("max(enqueuedtime) AS last_transaction"))
    )


def get_transaction_changes(purchases: DataFrame) -> DataFrame:
    """Return the latest message per transaction ID, plus all rows with a null transaction ID."""
    latest_messages = latest_per_key(
        filter_decoded(purchases, "transactionid"), ["transactionid"], ENQUEUE_ORDER
    )
    changes = latest_messages.unionByName(purchases.filter("transactionid IS NULL"))
    return changes.selectExpr(
        "transactionid", *ID_FIELDS, "enqueuedtime AS transactiontime"
    )


def upsert(
    purchases: DataFrame,
    customers: KeyedTable | None = None,
    transactions: KeyedTable | None = None,
) -> Job:
    """Merge each batch into the customer table, then the transaction table. Either table may be omitted.

    The two merges are not a single atomic commit: after a crash between them, the batch is replayed
    and the table that already committed it skips it. Once the stream is drained, each table is
    consolidated so that reads are plain scans.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df) if transactions else nullcontext():
            if customers:
                customers.merge(get_last_purchase_times(batch_df), batch)
            if transactions:
                transactions.merge(get_transaction_changes(batch_df), batch)

    required_columns = (
        ["transactionid", *ID_FIELDS, *ENQUEUE_ORDER]
        if transactions
        else ["customerid", "enqueuedtime"]
    )
    job = for_each_batch(purchases.select(required_columns), process_batch)
    return job.ending_with(
        *(table.consolidate for table in (customers, transactions) if table)
    )


def upsert_with_change_log(
    purchases: DataFrame, customers: KeyedTable, change_log: Table
) -> Job:
    """Merge each batch into the customer table and log how each customer's last purchase time changed."""
    aggregates = [
        F.max("enqueuedtime").alias("last_transaction"),
        F.max(utc_date("deliveredtime")).alias("batch_date"),
    ]

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df.groupBy("customerid").agg(*aggregates)) as changes:
            previous_times = customers.lookup(changes.select("customerid")).toDF(
                "customerid", "previous_time"
            )
            changes_with_previous = changes.join(previous_times, "customerid", "left")
            # Write the change log first: it depends on timestamps that the merge will overwrite.
            log_entries = changes_with_previous.selectExpr(
                "batch_date",
                "customerid",
                "previous_time",
                "last_transaction",
                _CHANGE_TYPE_SQL,
            )
            append_batch(change_log, log_entries, batch)
            customers.merge(changes, batch)

    valid_purchases = filter_decoded(purchases, "customerid")
    return for_each_batch(
        valid_purchases.select("customerid", "enqueuedtime", "deliveredtime"),
        process_batch,
    )


def accumulate_customer_totals(purchases: DataFrame, totals: KeyedTable) -> Job:
    """Add every batch's purchases to each customer's stored totals."""
    aggregates = [
        *sales_aggregates(),
        F.min("enqueuedtime").alias("first_transaction"),
        F.max("enqueuedtime").alias("last_transaction"),
    ]
    valid_purchases = filter_decoded(purchases, "customerid").select(
        "customerid", "enqueuedtime", "totalsaleamount"
    )
    return merge_into(
        valid_purchases,
        totals,
        lambda batch_df: batch_df.groupBy("customerid").agg(*aggregates),
    )

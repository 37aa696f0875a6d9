"""Audits of transactions and of the keyed tables that store them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.messages import (
    ENQUEUE_ORDER,
    TRANSACTION_VALUE_FIELDS,
    deduplicate_messages,
    filter_decoded,
)


def resent_transactions(purchases: DataFrame) -> DataFrame:
    """Find transaction IDs sent more than once. A single version indicates retries; several indicate corrections."""
    valid_purchases = filter_decoded(purchases, "transactionid")
    messages = deduplicate_messages(
        valid_purchases, "transactionid", "enqueuedtime", *TRANSACTION_VALUE_FIELDS
    )
    # Use decimals so the last amount subtracts exactly from the sum. Any residual from the cast is tracked separately.
    decimal_amount = F.coalesce(
        F.col("totalsaleamount").try_cast("decimal(24, 6)"), F.lit(0)
    )
    amounts = messages.withColumn("exact", decimal_amount).withColumn(
        "other", F.expr("coalesce(totalsaleamount - exact, 0)")
    )
    transaction_stats = amounts.groupBy("transactionid").agg(
        F.count("*").alias("messages"),
        F.count_distinct(F.struct(*TRANSACTION_VALUE_FIELDS)).alias("versions"),
        F.min("enqueuedtime").alias("first_time"),
        F.max(F.struct(*ENQUEUE_ORDER, "totalsaleamount", "exact", "other")).alias(
            "last"
        ),
        F.sum("exact").alias("exact"),
        F.sum("other").alias("other"),
    )
    return transaction_stats.filter("messages > 1").selectExpr(
        "transactionid",
        "messages",
        "versions",
        "first_time",
        "last.enqueuedtime AS last_time",
        "last.totalsaleamount AS final_amount",
        "(exact - last.exact) + (other - last.other) AS superseded_amount",
    )


def find_last_purchase_mismatches(
    transactions: DataFrame, last_transactions: DataFrame
) -> DataFrame:
    """Find customers whose recorded last purchase time does not match their latest stored transaction."""
    expected = filter_decoded(transactions, "customerid").groupBy("customerid")
    expected = expected.agg(F.max("transactiontime").alias("expected_time"))
    recorded = filter_decoded(last_transactions, "customerid").selectExpr(
        "customerid", "last_transaction AS recorded_time"
    )
    mismatches = expected.join(recorded, "customerid", "full").filter(
        "expected_time IS DISTINCT FROM recorded_time"
    )
    return mismatches.selectExpr(
        "*",
        """CASE WHEN recorded_time IS NULL THEN 'missing' WHEN expected_time IS NULL THEN 'orphan'
                WHEN recorded_time < expected_time THEN 'behind' ELSE 'ahead' END AS finding""",
    )


def build_last_purchase_corrections(
    transactions: DataFrame, last_transactions: DataFrame
) -> DataFrame:
    """Build the rows to upsert into the customer table to reconcile it with the stored transactions."""
    mismatches = filter_decoded(
        find_last_purchase_mismatches(transactions, last_transactions), "expected_time"
    )
    return mismatches.selectExpr("customerid", "expected_time AS last_transaction")


def validation_outcomes_by_publisher(validated: DataFrame) -> DataFrame:
    """Report the message count, share, and first and last occurrence of each validation ``outcome`` per publisher."""
    messages = deduplicate_messages(validated, "publisher", "outcome", "enqueuedtime")
    outcome_stats = messages.groupBy("publisher", "outcome").agg(
        F.count("*").alias("messages"),
        F.min("enqueuedtime").alias("first_seen"),
        F.max("enqueuedtime").alias("last_seen"),
    )
    return outcome_stats.selectExpr(
        "*", "messages / sum(messages) OVER (PARTITION BY publisher) AS share"
    )

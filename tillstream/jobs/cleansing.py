"""Validate and deduplicate purchases before they reach downstream jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import format_duration
from tillstream.functions.payload import is_json_object, with_parsed_json
from tillstream.messages import ENQUEUE_ORDER, MESSAGE_KEY, PAYLOAD_SCHEMAS, TRANSACTION
from tillstream.streaming.runner import Job
from tillstream.streaming.sinks import append_batch, for_each_batch
from tillstream.tables.table import Batch, Table
from tillstream.workspace import cached

ACCEPTED = "accepted"
RETRY_GAP = timedelta(minutes=10)

# Required purchase fields and their rejection reasons, in validation order.
_REJECT_REASON_BY_FIELD = {
    "transactionid": "bad_transactionid",
    "customerid": "bad_customerid",
    "itemid": "bad_itemid",
    "state": "bad_state",
    "totalsaleamount": "bad_amount",
}


def validate(hub_df: DataFrame) -> DataFrame:
    """Add the decoded fields and an ``outcome`` column holding the first validation failure, or ``accepted``."""
    missing_payload_reason = F.when(is_json_object("body"), "no_transaction").otherwise(
        "malformed_json"
    )
    outcome = F.when(F.expr("body IS NULL OR length(body) = 0"), "empty_body")
    outcome = outcome.when(F.isnull("data.transaction"), missing_payload_reason)
    for field, reason in _REJECT_REASON_BY_FIELD.items():
        outcome = outcome.when(F.isnull(f"data.transaction.{field}"), reason)
    parsed_df = with_parsed_json(hub_df, "body", PAYLOAD_SCHEMAS[TRANSACTION])
    return parsed_df.select(
        *hub_df.columns,
        "data.transaction.*",
        outcome.otherwise(ACCEPTED).alias("outcome"),
    )


def quarantine(
    hub_df: DataFrame, accepted_table: Table, quarantine_table: Table
) -> Job:
    """Append valid, decoded purchases to ``accepted_table`` and invalid rows, with their body, to ``quarantine_table``."""
    is_accepted = F.col("outcome") == ACCEPTED

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            append_batch(
                accepted_table,
                batch_df.filter(is_accepted).drop("body", "outcome"),
                batch,
            )
            append_batch(quarantine_table, batch_df.filter(~is_accepted), batch)

    validated_df = validate(hub_df.select(*ENQUEUE_ORDER, "publisher", "body"))
    return for_each_batch(
        validated_df.withColumn("body", F.when(~is_accepted, F.col("body"))),
        process_batch,
    )


def deduplicate_retries(
    purchases: DataFrame, retry_gap: timedelta = RETRY_GAP
) -> DataFrame:
    """Drop redeliveries and any message whose body was already seen within the preceding ``retry_gap``.

    Identical bodies are grouped into session windows, and the first message of each is kept. It is
    emitted, and its state evicted, when the input stream's watermark closes the session. Sessions
    merge before the shuffle, so a sender stuck in a retry loop does not overload one task. A body with
    no transaction ID cannot be identified as a retry, so it is deduplicated by message key instead.
    """
    dedup_key = F.when(
        F.col("transactionid").isNotNull(), F.unhex(F.sha2("body", 256))
    ).otherwise(F.concat_ws("/", *MESSAGE_KEY).cast("binary"))
    sessions = purchases.withColumn("identity", dedup_key).groupBy(
        "identity", F.session_window("enqueuedtime", format_duration(retry_gap))
    )
    first_message = F.min(
        F.struct(*ENQUEUE_ORDER, "transactionid", "customerid", "totalsaleamount")
    )
    deduplicated_df = sessions.agg(first_message.alias("first")).select("first.*")
    return deduplicated_df.select(
        *MESSAGE_KEY, "enqueuedtime", "transactionid", "customerid", "totalsaleamount"
    )

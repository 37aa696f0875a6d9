"""Handle corrections: transactions that are resent with updated values.

These jobs use the hub's enqueue order, so results do not depend on arrival order.
Tables used for lookups are sorted by transaction ID, so a micro-batch reads only the ranges containing its IDs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.messages import (
    ENQUEUE_ORDER,
    MESSAGE_KEY,
    TRANSACTION_VALUE_FIELDS,
    filter_decoded,
)
from tillstream.operators.lookup import aggregate_per_key
from tillstream.operators.ranking import latest_per_key
from tillstream.operators.versions import to_versions
from tillstream.streaming.runner import Job
from tillstream.streaming.sinks import for_each_batch, merge_into
from tillstream.tables.keyed import KeyedTable
from tillstream.tables.rules import Aggregate, KeepLatest
from tillstream.tables.table import Batch
from tillstream.workspace import cached

# The contribution of one signed entry (1 or -1) to each column of its state's ledger row.
_LEDGER_DELTA_EXPRS = {
    "transactions": "sign",
    "amounts": "IF(amount IS NULL, 0, sign)",
    # Decimals make reversals cancel exactly. Any remainder they cannot represent goes in other_sales.
    "exact_sales": "sign * coalesce(exact, 0)",
    "other_sales": "sign * coalesce(amount - coalesce(exact, 0), 0)",
}


def current_transactions_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, folder, ["transactionid"], KeepLatest(ENQUEUE_ORDER), searched=True
    )


def state_ledger_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, folder, ["state"], Aggregate(dict.fromkeys(_LEDGER_DELTA_EXPRS, "sum"))
    )


def journal_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, ["transactionid", *MESSAGE_KEY], searched=True)


def history_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, ["transactionid", "version_no"])


def upsert_latest_transactions(purchases: DataFrame, current_table: KeyedTable) -> Job:
    """Upsert the latest message for each transaction."""
    return merge_into(
        _select_keyed_transactions(purchases), current_table, _get_latest_messages
    )


def maintain_corrected_totals(
    purchases: DataFrame, current_table: KeyedTable, ledger: KeyedTable
) -> Job:
    """Maintain per-state totals that count each transaction once, using its latest message.

    Updates are incremental: each micro-batch adds its new versions and reverses the ones they supersede.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(_get_latest_messages(batch_df)) as incoming_df:
            existing_df = (
                current_table.lookup(incoming_df.select("transactionid"))
                if current_table.exists()
                else incoming_df.limit(0)
            )
            # Merge the ledger first: it needs the versions that the second merge overwrites.
            ledger.merge(_compute_ledger_deltas(incoming_df, existing_df), batch)
            current_table.merge(incoming_df, batch)

    return for_each_batch(
        _select_keyed_transactions(purchases), process_batch
    ).ending_with(ledger.consolidate)


def get_corrected_totals(ledger_df: DataFrame) -> DataFrame:
    """Return totals from the ledger for states with at least one transaction."""
    return ledger_df.filter("transactions > 0").selectExpr(
        "state",
        "transactions",
        "IF(amounts > 0, exact_sales + other_sales, NULL) AS total_sales",
    )


def maintain_transaction_history(
    purchases: DataFrame, journal: KeyedTable, history: KeyedTable
) -> Job:
    """Maintain every version of each transaction with its validity period (SCD Type 2).

    A late message can split a version at a boundary recorded only by a retry, so ``journal`` retains
    all messages and each micro-batch recomputes the versions of its transaction IDs. A new message never
    reduces an ID's version count, so upserting by version number leaves no stale rows.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df.distinct()) as incoming_df:
            journal.merge(incoming_df, batch)
            ids_df = aggregate_per_key(
                incoming_df, ["transactionid"], "count(*) AS arrivals"
            )
            with cached(journal.lookup(ids_df.select("transactionid"))) as affected_df:
                history.merge(
                    to_versions(
                        affected_df,
                        "transactionid",
                        ENQUEUE_ORDER,
                        TRANSACTION_VALUE_FIELDS,
                    ),
                    batch,
                )

    return for_each_batch(
        _select_keyed_transactions(purchases), process_batch
    ).ending_with(history.consolidate)


def _select_keyed_transactions(purchases: DataFrame) -> DataFrame:
    return filter_decoded(purchases, "transactionid").select(
        "transactionid", *TRANSACTION_VALUE_FIELDS, *ENQUEUE_ORDER
    )


def _get_latest_messages(purchases: DataFrame) -> DataFrame:
    return latest_per_key(purchases, ["transactionid"], ENQUEUE_ORDER)


def _compute_ledger_deltas(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute the net change to each state's ledger row from the incoming messages."""
    version_sql = f"struct({', '.join(ENQUEUE_ORDER)}, state, totalsaleamount)"
    new_df = incoming_df.selectExpr("transactionid", f"{version_sql} AS new")
    old_df = existing_df.selectExpr("transactionid", f"{version_sql} AS old")
    changes_df = new_df.join(old_df, "transactionid", "left").filter(
        "old IS NULL OR new > old"
    )
    entries = changes_df.selectExpr(
        "stack(2, 1, new, -1, old) AS (sign, version)"
    ).filter("version IS NOT NULL")
    entries = entries.selectExpr(
        "sign",
        "version.state",
        "version.totalsaleamount AS amount",
        "try_cast(version.totalsaleamount AS DECIMAL(24, 6)) AS exact",
    )
    return entries.groupBy("state").agg(
        *[
            F.expr(f"sum({delta_sql}) AS {name}")
            for name, delta_sql in _LEDGER_DELTA_EXPRS.items()
        ]
    )

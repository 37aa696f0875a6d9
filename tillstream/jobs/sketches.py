"""Approximate streaming aggregations whose memory use is independent of customer and item cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import utc_date
from tillstream.messages import filter_decoded
from tillstream.operators.frequent import find_frequent_keys, update_summary
from tillstream.operators.lookup import join_lookup
from tillstream.sources.territories import distinct_named_territories
from tillstream.streaming.runner import Job
from tillstream.streaming.sinks import for_each_batch, overwrite_to
from tillstream.tables.table import Batch, Table

# 2^14 registers give a standard error of 0.8% in at most 16 KB per group.
_REGISTER_BITS = 14
# Bounds the error in each key's view count to 0.25% of total views.
_HOT_KEY_COUNTERS = 400


def estimate_distinct_buyers(
    purchases: DataFrame, territories: DataFrame, estimates_table: Table
) -> Job:
    """Publish approximate distinct buyer counts per territory and UTC day, plus territory totals with a null date.

    The state is one HyperLogLog sketch per territory and day. Totals come from the union of the daily sketches.
    """

    def estimate_with_totals(daily_sketches: DataFrame) -> DataFrame:
        grouped = daily_sketches.groupingSets(
            [["territory", "sale_date"], ["territory"]], "territory", "sale_date"
        )
        return grouped.agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers")
        )

    buyers = filter_decoded(purchases, "customerid").select(
        "state", "customerid", "enqueuedtime"
    )
    territory_buyers = join_lookup(
        buyers, distinct_named_territories(territories), "state"
    )
    daily_groups = territory_buyers.groupBy(
        "territory", utc_date("enqueuedtime").alias("sale_date")
    )
    sketches = daily_groups.agg(
        F.hll_sketch_agg("customerid", _REGISTER_BITS).alias("sketch")
    )
    return overwrite_to(sketches, estimates_table, estimate_with_totals)


def summarise_hot_keys(views: DataFrame, summary: Table) -> Job:
    """Maintain a fixed number of counters for the most frequent customers and items in the view stream."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        summary.replace(
            update_summary(
                summary.read() if summary.exists() else None,
                batch_df,
                _HOT_KEY_COUNTERS,
            ),
            batch,
        )

    keys = views.selectExpr(
        "stack(2, 'customer', customerid, 'item', itemid) AS (key_kind, key_value)"
    )
    return for_each_batch(filter_decoded(keys, "key_value"), process_batch)


def hot_keys(summary: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return customers and items that may account for at least ``min_percent`` of views, with no false negatives."""
    return find_frequent_keys(summary, min_percent).withColumnsRenamed(
        {"estimate": "views", "total": "total_views"}
    )

"""Sales reports by location, time and item."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import hour_of_day, local_date, utc_date
from tillstream.functions.sales import sales_rollup_aggregates, sales_aggregates
from tillstream.messages import deduplicate_messages, filter_decoded
from tillstream.operators.lookup import join_lookup
from tillstream.operators.ranking import top_per_group
from tillstream.session import create_literal_df
from tillstream.sources.territories import (
    distinct_named_territories,
    territory_or_default,
)

# Limits a quantile's rank error to 0.1% of the group's rows.
_QUANTILE_ACCURACY = 1000


def territory_rollup(purchases: DataFrame, territories: DataFrame) -> DataFrame:
    """Roll up sales by territory and state, with subtotals and a grand total. ``grain`` identifies the level."""
    state_sales = purchases.groupBy("state").agg(*sales_aggregates())
    enriched = join_lookup(state_sales, territories, "state", "left").withColumn(
        "territory", territory_or_default()
    )
    grain = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'state' WHEN 1 THEN 'territory' ELSE 'all' END"
    )
    # Spark's rollup omits the grand total on empty input, so add a zero-purchase row to guarantee one.
    placeholder = create_literal_df(purchases.sparkSession, [(0,)], "purchases BIGINT")
    grouped = enriched.unionByName(placeholder, allowMissingColumns=True).rollup(
        "territory", "state"
    )
    rolled_up = grouped.agg(grain.alias("grain"), *sales_rollup_aggregates()).filter(
        "purchases > 0 OR grain = 'all'"
    )
    return rolled_up.select("grain", "territory", "state", "purchases", "total_sales")


def territory_coverage(
    purchases: DataFrame, territory_lists: Mapping[str, DataFrame]
) -> DataFrame:
    """Check each territory list for missing, duplicate or null mappings of the states that have sales."""
    entries = reduce(
        DataFrame.unionByName,
        (
            df.withColumn("list_name", F.lit(name))
            for name, df in territory_lists.items()
        ),
    )
    entry_counts = entries.groupBy("list_name", "state").agg(
        F.count("*").alias("rows"), F.count("territory").alias("names")
    )
    state_sales = purchases.groupBy("state").agg(*sales_aggregates())
    sales_per_list = state_sales.withColumn(
        "list_name", F.explode(F.lit(list(territory_lists)))
    )
    return sales_per_list.join(entry_counts, ["list_name", "state"], "left").selectExpr(
        "list_name",
        "state",
        "coalesce(rows, 0) AS list_rows",
        """CASE WHEN rows IS NULL THEN 'unlisted' WHEN rows > 1 THEN 'multiplied'
                WHEN names = 0 THEN 'unnamed' ELSE 'ok' END AS finding""",
        "purchases",
        "total_sales",
    )


def top_items(
    purchases: DataFrame, territories: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most purchased items in each territory."""
    messages = deduplicate_messages(
        filter_decoded(purchases, "itemid"),
        "state",
        "itemid",
        "customerid",
        "totalsaleamount",
    )
    enriched = join_lookup(messages, distinct_named_territories(territories), "state")
    buyer_count = F.count_distinct("customerid").alias("buyers")
    item_sales = enriched.groupBy("territory", "itemid").agg(
        *sales_aggregates(), buyer_count
    )
    ranked_items = top_per_group(
        item_sales, ["territory"], "purchases DESC, itemid", top_n, "item_rank"
    )
    return ranked_items.select(
        "territory", "item_rank", "itemid", "purchases", "buyers", "total_sales"
    )


def daily_territory_sales(transactions: DataFrame, territories: DataFrame) -> DataFrame:
    """Aggregate sales by store-local date and territory. A state with several territories uses the first by name."""
    deduplicated_territories = territories.groupBy("state").agg(
        F.min("territory").alias("territory")
    )
    enriched = join_lookup(transactions, deduplicated_territories, "state", "left")
    return enriched.groupBy(
        local_date("enqueuedtime").alias("sale_date"),
        territory_or_default().alias("territory"),
    ).agg(
        F.count("*").alias("transactions"),
        F.count_distinct("customerid").alias("customers"),
        F.sum("totalsaleamount").alias("total_sales"),
    )


def local_hour_sales(raw: DataFrame) -> DataFrame:
    """Aggregate raw table sales by store-local date and hour, with a running total for each day.

    Dates come from the stored local timestamp. The table is partitioned by UTC date, so using the
    partition column would shift evening sales to the next day.
    """
    purchases = raw.select("enqueuedtime", "data.transaction.totalsaleamount")
    hourly_sales = purchases.groupBy(
        utc_date("enqueuedtime").alias("local_date"),
        hour_of_day("enqueuedtime").alias("local_hour"),
    ).agg(*sales_aggregates())
    cumulative_window = Window.partitionBy("local_date").orderBy("local_hour")
    return hourly_sales.withColumn(
        "day_sales_so_far", F.sum("total_sales").over(cumulative_window)
    )


def amount_quantiles(purchases: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and approximate p50, p90 and p99 of sale amounts per state."""
    state_stats = (
        filter_decoded(purchases, "totalsaleamount")
        .groupBy("state")
        .agg(
            F.count("*").alias("amounts"),
            F.min("totalsaleamount").alias("min_amount"),
            F.max("totalsaleamount").alias("max_amount"),
            F.percentile_approx(
                "totalsaleamount", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
            ).alias("found"),
        )
    )
    return state_stats.selectExpr(
        "* EXCEPT (found)", "found[0] AS p50", "found[1] AS p90", "found[2] AS p99"
    )

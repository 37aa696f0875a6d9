"""Item affinity reports based on co-purchases and post-purchase views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import utc_date
from tillstream.jobs.follow_ups import FOLLOW_UP_SLOT_WIDTH, FOLLOW_UP_WINDOW
from tillstream.messages import ID_FIELDS, deduplicate_messages, filter_decoded
from tillstream.operators.graph import connected_components, page_rank
from tillstream.operators.intervals import count_interval_matches
from tillstream.operators.itemsets import frequent_itemsets
from tillstream.operators.lookup import aggregate_per_key
from tillstream.operators.ranking import top_per_group
from tillstream.session import run_concurrently
from tillstream.sources.archive import hot_customers
from tillstream.workspace import materialize


def cross_sell_pairs(
    purchases: DataFrame, views: DataFrame, top_n: int = 5
) -> DataFrame:
    """For each item, return the ``top_n`` other items viewed by the most customers shortly after purchasing it."""
    pair_counts = _count_follow_ups(*_materialize_messages(purchases, views)).groupBy(
        "transaction_item", "view_item"
    )
    pair_counts = pair_counts.agg(
        F.count_distinct("customerid").alias("customers"), F.sum("pairs").alias("pairs")
    )
    pair_counts = materialize(pair_counts, "cross-sell-links")
    totals = pair_counts.groupBy("transaction_item").agg(
        F.sum("pairs").alias("all_pairs")
    )
    top_pairs = top_per_group(
        pair_counts,
        ["transaction_item"],
        "customers DESC, pairs DESC, view_item",
        top_n,
        "pair_rank",
    )
    return top_pairs.join(totals, "transaction_item").selectExpr(
        "transaction_item",
        "pair_rank",
        "view_item",
        "customers",
        "pairs",
        "pairs / all_pairs AS pair_share",
    )


def rank_items(
    purchases: DataFrame, views: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank over edges from purchased items to items viewed afterwards, weighted by distinct customers."""
    matches = _count_follow_ups(*_materialize_messages(purchases, views))
    grouped = matches.groupBy(
        F.col("transaction_item").alias("source"), F.col("view_item").alias("target")
    )
    edges = grouped.agg(F.count_distinct("customerid").alias("weight"))
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "itemid")


def group_items(
    purchases: DataFrame, views: DataFrame, min_customers: int = 2
) -> DataFrame:
    """Group items into connected components, using purchase-to-view edges with at least ``min_customers`` customers."""
    purchases, views = _materialize_messages(purchases, views)
    item_cols = ["transaction_item", "view_item"]
    edges = _count_follow_ups(purchases, views).groupBy(
        F.least(*item_cols).alias("source"), F.greatest(*item_cols).alias("target")
    )
    edges = edges.agg(F.count_distinct("customerid").alias("customers"))
    components = connected_components(edges.filter(F.col("customers") >= min_customers))
    component_stats = aggregate_per_key(
        components, ["component"], "min(node) AS least", "count(*) AS size"
    )
    item_components = components.join(component_stats, "component").withColumnRenamed(
        "node", "itemid"
    )
    items = purchases.select("itemid").union(views.select("itemid")).distinct()
    return items.join(item_components, "itemid", "left").selectExpr(
        "itemid",
        "coalesce(least, itemid) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def bought_together(purchases: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Find frequent itemsets of two or three items. A basket is one customer's purchases on one UTC date."""
    basket_key = F.struct("customerid", utc_date("enqueuedtime").alias("day"))
    basket_items = filter_decoded(purchases, *ID_FIELDS).select(
        basket_key.alias("basket"), F.col("itemid").alias("item")
    )
    basket_items = materialize(basket_items.distinct(), "baskets")
    total_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    return frequent_itemsets(basket_items, min_baskets).select(
        *[
            F.get("items", index).alias(f"item_{suffix}")
            for index, suffix in enumerate("abc")
        ],
        "baskets",
        (F.col("baskets") / total_baskets).alias("support"),
    )


def _materialize_messages(purchases: DataFrame, views: DataFrame) -> list[DataFrame]:
    """Materialize each hub's deduplicated messages that have both IDs, so later passes do not decode them again."""

    def deduplicate_and_materialize(df: DataFrame) -> DataFrame:
        messages = deduplicate_messages(
            filter_decoded(df, *ID_FIELDS), *ID_FIELDS, "enqueuedtime"
        )
        return materialize(messages.select(*ID_FIELDS, "enqueuedtime"), "messages")

    return run_concurrently(
        purchases.sparkSession,
        lambda: deduplicate_and_materialize(purchases),
        lambda: deduplicate_and_materialize(views),
    )


def _count_follow_ups(purchases: DataFrame, views: DataFrame) -> DataFrame:
    """Count how often a customer's purchase of one item is followed by a view of another, as the ``pairs`` column."""
    match_counts = count_interval_matches(
        purchases.toDF("customerid", "transaction_item", "trans_time"),
        views.toDF("customerid", "view_item", "view_time"),
        "customerid",
        ("trans_time", "view_time"),
        FOLLOW_UP_WINDOW,
        hot_customers(purchases, views, FOLLOW_UP_SLOT_WIDTH),
    )
    return match_counts.filter("transaction_item <> view_item")

"""Next-item recommendations for each customer, based on an item-item nearest-neighbour model."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import SECOND, slot_start
from tillstream.messages import ID_FIELDS, filter_decoded
from tillstream.operators.lookup import join_lookup
from tillstream.operators.multisets import explode_numbered_copies
from tillstream.operators.ranking import top_per_group
from tillstream.operators.running import running_totals
from tillstream.session import shuffle_partitions, run_concurrently
from tillstream.sources.archive import hot_customers
from tillstream.workspace import (
    materialize,
    generate_unique_path,
    write_and_collect_metrics,
)

NEIGHBOURS = 10
# Weights for a customer's own views and for overall popularity, relative to a neighbour weight of 1.
_OWN_WEIGHT = 0.2
_POPULAR_WEIGHT = 0.5
# Number of hash buckets used to rank items that have the same buyer count.
_RANKING_SPLITS = 256
_SESSION_GAP = timedelta(minutes=10)
_ROWS_PER_TASK = 1_000_000


def recommend(
    purchases: DataFrame, views: DataFrame, top: int = 10, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Return each customer's ``top`` unpurchased items, or fewer only if no more are available.

    An item's score combines its similarity to the customer's items, the customer's own views of it,
    and its popularity. Every customer gets enough popular candidates to fill the list from those alone.
    """
    events = purchases.selectExpr(
        "customerid", "itemid", "enqueuedtime", "true AS bought"
    ).union(views.selectExpr("customerid", "itemid", "enqueuedtime", "false"))
    spark, events = events.sparkSession, filter_decoded(events, *ID_FIELDS).distinct()
    events, (event_count,) = write_and_collect_metrics(
        events, generate_unique_path(spark, "interactions"), "count(*)"
    )
    hot_customer_ids = hot_customers(
        events.filter("bought"), events.filter("NOT bought")
    ).on_either_side()
    (interactions, (interaction_count,)), similar_items = run_concurrently(
        spark,
        lambda: write_and_collect_metrics(
            _aggregate_interactions(events, event_count, hot_customer_ids),
            generate_unique_path(spark, "interests"),
            "count(*)",
        ),
        lambda: materialize(
            _find_similar_items(events, event_count, hot_customer_ids, neighbours),
            "similar-items",
        ),
    )

    related_items = interactions.join(similar_items, "itemid")
    related_items = related_items.selectExpr(
        "customerid", "neighbour AS itemid", "events * share AS related"
    )
    own_items = interactions.select(
        "customerid", "itemid", (F.col("events") * _OWN_WEIGHT).alias("own"), "bought"
    )
    candidates = own_items.unionByName(related_items, allowMissingColumns=True)
    candidates = candidates.unionByName(
        _get_popular_candidates(interactions, top), allowMissingColumns=True
    )
    # A regular customer's candidates go to one task, which emits only the top ones. Hot customers are split by item.
    candidates = candidates.withColumn(
        "split", F.when(F.col("customerid").isin(hot_customer_ids), F.col("itemid"))
    )
    candidates = _repartition_by_row_count(
        candidates, interaction_count * (neighbours + 2), "customerid", "split"
    ).groupBy(*ID_FIELDS, "split")
    score_sql = " + ".join(
        f"coalesce(sum({component}), 0)" for component in ("own", "related", "popular")
    )
    scored = candidates.agg(
        F.expr(score_sql).alias("score"), F.max("bought").alias("bought")
    )
    top_items = top_per_group(
        scored.filter("bought IS NOT TRUE"),
        ["customerid"],
        "score DESC, itemid",
        top,
        "item_rank",
    )
    return top_items.select("customerid", "item_rank", "itemid", "score")


def _repartition_by_row_count(
    rows: DataFrame, estimated_rows: int, *keys: str
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``estimated_rows``.

    Spark sizes tasks by compressed bytes, which is a poor estimate of the memory needed to group or sort.
    """
    return rows.repartition(
        max(
            shuffle_partitions(rows.sparkSession),
            math.ceil(estimated_rows / _ROWS_PER_TASK),
        ),
        *keys,
    )


def _hot_slot(hot: Sequence[int]) -> Column:
    """Return the event's one-second time slot for hot customers, and null for all others."""
    return F.when(
        F.col("customerid").isin(hot), slot_start("enqueuedtime", SECOND)
    ).alias("slot")


def _aggregate_interactions(
    events: DataFrame, event_count: int, hot: Sequence[int]
) -> DataFrame:
    """Count the events per customer and item, and flag whether the customer bought the item."""
    repartitioned = _repartition_by_row_count(
        events.select(*ID_FIELDS, "bought", _hot_slot(hot)),
        event_count,
        "customerid",
        "slot",
    )
    return repartitioned.groupBy(*ID_FIELDS).agg(
        F.count("*").alias("events"), F.max("bought").alias("bought")
    )


def _find_similar_items(
    events: DataFrame, event_count: int, hot: Sequence[int], neighbours: int
) -> DataFrame:
    """Find each item's nearest neighbours: the items most often viewed or bought directly before or after it.

    Only a customer's consecutive events are paired, so the cost is linear in the number of events.
    """
    transitions = _build_item_transitions(events, event_count, hot).filter(
        "itemid <> next"
    )
    pairs = transitions.selectExpr(
        "stack(2, itemid, next, next, itemid) AS (itemid, neighbour)"
    )
    pair_counts = pairs.groupBy("itemid", "neighbour").count()
    nearest = top_per_group(
        pair_counts, ["itemid"], "count DESC, neighbour", neighbours, "place"
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy("itemid"))
    return nearest.select("itemid", "neighbour", share.alias("share"))


def _build_item_transitions(
    events: DataFrame, event_count: int, hot: Sequence[int]
) -> DataFrame:
    """Pair each event's ``itemid`` with the customer's ``next`` item in the same session.

    A hot customer's events are sorted within one-second slots. Only the first and last event of each
    slot are shuffled to a single task.
    """
    slotted = events.select(
        "customerid", _hot_slot(hot), F.struct("enqueuedtime", "itemid").alias("event")
    )
    repartitioned = _repartition_by_row_count(
        slotted, event_count, "customerid", "slot"
    )
    within_slots = repartitioned.select(
        "event",
        F.lead("event").over(Window.partitionBy("customerid", "slot").orderBy("event")),
    )
    slot_bounds = slotted.dropna().groupBy("customerid", "slot")
    slot_bounds = slot_bounds.agg(
        F.min("event").alias("first"), F.max("event").alias("last")
    )
    across_slots = slot_bounds.select(
        "last", F.lead("first").over(Window.partitionBy("customerid").orderBy("slot"))
    )
    transitions = within_slots.union(across_slots).toDF("event", "next")
    same_session = transitions.filter(
        F.col("next.enqueuedtime") <= F.col("event.enqueuedtime") + F.lit(_SESSION_GAP)
    )
    return same_session.selectExpr("event.itemid", "next.itemid AS next")


def _get_popular_candidates(interactions: DataFrame, top: int) -> DataFrame:
    """Return the N most popular items for each customer, where N is ``top`` plus the number of items they bought."""
    customers = interactions.groupBy("customerid").agg(
        F.sum("events").alias("events"), (F.count_if("bought") + top).alias("depth")
    )
    items = interactions.groupBy("itemid").agg(
        F.count_if("bought").alias("buyers"), F.lit(1).alias("place")
    )
    ranked = running_totals(
        items,
        keys=[],
        slot=F.pmod(F.xxhash64("itemid"), F.lit(_RANKING_SPLITS))
        - F.col("buyers") * _RANKING_SPLITS,
        order=["itemid"],
        aggregates={"place": F.sum},
    )
    total_buyers = interactions.agg(F.greatest(F.count_if("bought"), F.lit(1))).scalar()
    top_ranked = ranked.filter(F.col("place") <= customers.agg(F.max("depth")).scalar())
    popular_items = materialize(
        top_ranked.select(
            "place", "itemid", (F.col("buyers") / total_buyers).alias("share")
        ),
        "popular",
    )
    candidate_ranks = explode_numbered_copies(customers, "depth", "place")
    score = F.col("events") * F.col("share") * _POPULAR_WEIGHT
    return join_lookup(candidate_ranks, popular_items, "place").select(
        "customerid", "itemid", score.alias("popular")
    )

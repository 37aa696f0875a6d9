"""Frequent itemset mining with exact support counts for item pairs and triples."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstream.operators.lookup import aggregate_per_key
from tillstream.operators.ranking import top_per_group
from tillstream.workspace import materialize

LARGE_BASKET_SIZE = 32
_ITEMS_PER_TASK = 512


def frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    large_basket_size: int = LARGE_BASKET_SIZE,
) -> DataFrame:
    """Return frequent pairs and triples as sorted ``items``, with the number of ``baskets`` that contain them.

    ``basket_items`` must contain distinct (``basket``, ``item``) rows. Only frequent items are paired and
    only frequent pairs are extended, each from its less frequent item, which yields fewer candidates.
    """
    frequent_items = _filter_by_support(
        basket_items, ["item"], min_support
    ).withColumnRenamed("baskets", "frequency")
    basket_sizes = aggregate_per_key(
        basket_items, ["basket"], "count(*) AS size"
    ).filter("size > 1")
    basket_items = materialize(
        basket_items.join(basket_sizes, "basket").join(frequent_items, "item"),
        "basket-members",
    )

    occurrences = materialize(
        _find_candidate_pair_occurrences(basket_items, min_support, large_basket_size),
        "basket-pairs",
    )
    pairs = _filter_by_support(occurrences, ["rarer", "other"], min_support)
    occurrences = occurrences.join(pairs, ["rarer", "other"], "semi")
    candidate_triples = occurrences.join(
        occurrences.withColumnRenamed("other", "third"), ["basket", "rarer"]
    )
    triples = _filter_by_support(
        candidate_triples.filter("other < third"),
        ["rarer", "other", "third"],
        min_support,
    )
    itemsets = pairs.unionByName(triples, allowMissingColumns=True)
    return itemsets.selectExpr(
        "sort_array(array_compact(array(rarer, other, third))) AS items", "baskets"
    )


def _find_candidate_pair_occurrences(
    basket_items: DataFrame, min_support: int, large_basket_size: int
) -> DataFrame:
    """Find all occurrences of each potentially frequent pair, without a full self-join of large baskets.

    A frequent pair still co-occurs in at least one basket when each item is held out of its ``min_support - 1``
    largest baskets. Candidates are generated from the remaining rows, then looked up in the held-out baskets.
    """
    small_baskets = basket_items.filter(f"size <= {large_basket_size}")
    large_baskets = basket_items.filter(f"size > {large_basket_size}")
    held_out = top_per_group(
        large_baskets, ["item"], "size DESC, basket", min_support - 1, "place"
    ).select("item", "basket")
    occurrences = _pairs_within_baskets(
        small_baskets.unionByName(
            large_baskets.join(held_out, ["item", "basket"], "anti")
        )
    )

    candidates = occurrences.select("rarer", "other").distinct()
    directed_pairs = candidates.selectExpr(
        "*", "stack(2, rarer, other, other, rarer) AS (item, partner)"
    )
    held_out_candidates = directed_pairs.join(held_out, "item")
    held_out_matches = held_out_candidates.join(
        basket_items.selectExpr("basket", "item AS partner"),
        ["basket", "partner"],
        "semi",
    )
    return occurrences.unionByName(
        held_out_matches.select(occurrences.columns).distinct()
    )


def _pairs_within_baskets(basket_items: DataFrame) -> DataFrame:
    """Pair each item with the more frequent items in its basket, splitting large baskets across tasks."""
    num_blocks_sql = f"ceil(size / {_ITEMS_PER_TASK})"
    sort_key_sql = "struct(frequency, item)"
    left = basket_items.selectExpr(
        "basket",
        f"pmod(xxhash64(item), {num_blocks_sql}) AS block",
        f"{sort_key_sql} AS rarer",
    )
    right = basket_items.selectExpr(
        "basket",
        f"explode(sequence(0, {num_blocks_sql} - 1)) AS block",
        f"{sort_key_sql} AS other",
    )
    ordered_pairs = left.join(right, ["basket", "block"]).filter("rarer < other")
    return ordered_pairs.selectExpr(
        "basket", "rarer.item AS rarer", "other.item AS other"
    )


def _filter_by_support(
    occurrences: DataFrame, item_cols: list[str], min_support: int
) -> DataFrame:
    return aggregate_per_key(occurrences, item_cols, "count(*) AS baskets").filter(
        f"baskets >= {min_support}"
    )

"""Compare each operator with a brute-force reference on random rows with key skew, ties, duplicates and nulls."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparing import to_multiset, rows_of
from tests.feeding import timestamp_at
from tillstream.operators.frequent import find_frequent_keys, update_summary
from tillstream.operators.gaps import find_gaps
from tillstream.operators.graph import connected_components, page_rank
from tillstream.operators.intervals import (
    count_interval_matches,
    interval_join,
    resolve_unmatched,
)
from tillstream.operators.itemsets import frequent_itemsets
from tillstream.operators.lookup import join_lookup
from tillstream.operators.multisets import repeat_rows, diff_rows
from tillstream.operators.running import running_totals
from tillstream.operators.shards import NO_HOT_KEYS, HotKeys, plan_shards
from tillstream.operators.versions import to_versions
from tillstream.session import create_literal_df
from tillstream.workspace import materialize


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "hot_keys",
    [NO_HOT_KEYS, HotKeys(leading={0: 3}), HotKeys({0: 2, 1: 2}, {0: 3, 2: 2})],
)
def test_interval_join_returns_exactly_the_pairs_within_interval(
    spark, chance, how, hot_keys
):
    def generate_events():
        rows = [
            (
                chance.choice([0, 0, 1, 2, None]),
                timestamp_at(chance.randrange(-80, 80) * 10),
            )
            for _ in range(120)
        ]
        return rows + rows[:15]

    left_rows = generate_events()
    right_rows = generate_events()
    interval = timedelta(seconds=30)
    expected = Counter()
    for key, start in left_rows:
        match_times = [
            end
            for right_key, end in right_rows
            if key is not None and right_key == key and start <= end <= start + interval
        ]
        expected.update(
            (key, start, end)
            for end in match_times or ([None] if how == "left" else [])
        )

    left_df = create_literal_df(spark, left_rows, "k BIGINT, t TIMESTAMP")
    right_df = create_literal_df(spark, right_rows, "k BIGINT, u TIMESTAMP")
    joined_df = interval_join(
        left_df, right_df, "k", ("t", "u"), interval, how=how, hot_keys=hot_keys
    )
    assert rows_of(resolve_unmatched(joined_df, "u")) == expected
    if how == "inner":
        counts_df = (
            count_interval_matches(
                left_df, right_df, "k", ("t", "u"), interval, hot_keys
            )
            .groupBy("k")
            .sum("pairs")
        )
        assert dict(counts_df.collect()) == Counter(
            key for key, _, _ in expected.elements()
        )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("broadcast_bytes", "way"), [(1 << 20, "broadcast"), (400, "salt"), (1, None)]
)
def test_lookup_join_returns_same_rows_for_every_join_strategy(
    spark, chance, how, broadcast_bytes, way
):
    df = create_literal_df(
        spark,
        [(chance.choice([0, 0, 1, 2, None]), n % 9) for n in range(200)],
        "k BIGINT, n BIGINT",
    )
    lookup_rows = [(0, "a"), (0, "a"), (1, None), (None, "z")]
    lookup_df = materialize(
        create_literal_df(spark, lookup_rows, "k BIGINT, v STRING"), "test"
    )
    joined_df = join_lookup(df, lookup_df, "k", how, broadcast_bytes)
    assert rows_of(joined_df) == rows_of(df.join(lookup_df, "k", how))
    plan = joined_df._jdf.queryExecution().analyzed().toString()
    assert [strategy for strategy in ("broadcast", "salt") if strategy in plan] == (
        [way] if way else []
    )


def test_running_totals_accumulate_across_buckets(spark, chance):
    rows = [
        (chance.choice([0, 0, 1, None]), position, chance.choice([None, -3, 1, 8]))
        for position in range(300)
    ]
    expected = []
    for key, position, _ in rows:
        window_values = [
            value
            for other_key, _, value in rows[: position + 1]
            if other_key == key and value is not None
        ]
        expected.append(
            (
                key,
                position,
                sum(window_values) if window_values else None,
                max(window_values, default=None),
            )
        )
    df = create_literal_df(
        spark, rows, "k BIGINT, place BIGINT, total BIGINT"
    ).withColumn("most", F.col("total"))
    bucket = F.expr("IF(k <=> 1, NULL, place DIV 7)")
    totals_df = running_totals(
        df, ["k"], bucket, ["place"], {"total": F.sum, "most": F.max}
    )
    assert rows_of(totals_df) == to_multiset(*expected)


@pytest.mark.parametrize("block_bits", [0, 3, 14])
def test_gaps_are_found_within_and_between_blocks(spark, chance, block_bits):
    rows = [(chance.randrange(3), chance.randrange(-60, 200)) for _ in range(250)] + [
        (7, 5)
    ]
    expected = [
        (key, lower, upper)
        for key in (0, 1, 2)
        for lower, upper in itertools.pairwise(
            sorted({seq_num for other_key, seq_num in rows if other_key == key})
        )
        if upper - lower > 1
    ]
    df = create_literal_df(spark, rows, "k BIGINT, n BIGINT").withColumn(
        "tag", F.col("n")
    )
    gaps_df = find_gaps(df, ["k"], "n", "tag", block_bits)
    assert rows_of(
        gaps_df.selectExpr("k", "below.number", "above.label")
    ) == to_multiset(*expected)


def test_versions_are_merged_across_time_buckets(spark, chance):
    messages = [
        (
            chance.choice([0, 0, 1, 2]),
            timestamp_at(chance.randrange(60) * 20),
            seq_num,
            chance.choice(["a", "a", "a", "b", None]),
        )
        for seq_num in range(300)
    ]
    expected = []
    for key, key_messages in itertools.groupby(
        sorted(messages), lambda message: message[0]
    ):
        version_starts = [
            (value, next(run)[1])
            for value, run in itertools.groupby(
                key_messages, lambda message: message[3]
            )
        ]
        end_times = [time for _, time in version_starts[1:]] + [None]
        expected += [
            (key, index + 1, *version_starts[index], valid_to)
            for index, valid_to in enumerate(end_times)
        ]
    df = create_literal_df(
        spark, messages + messages[:40], "k BIGINT, t TIMESTAMP, n BIGINT, v STRING"
    )
    assert rows_of(to_versions(df, "k", ["t", "n"], ["v"])) == to_multiset(*expected)


@pytest.mark.parametrize("large_basket", [1, 4, 100])
def test_frequent_itemsets_are_exact_for_any_large_basket_threshold(
    spark, chance, large_basket
):
    baskets = [set(range(14)), set(range(2, 18))]
    baskets += [
        {
            chance.choice([0, chance.randrange(14)])
            for _ in range(chance.randrange(1, 9))
        }
        for _ in range(70)
    ]
    support_counts = Counter(
        items
        for basket in baskets
        for n in (2, 3)
        for items in itertools.combinations(sorted(basket), n)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = frequent_itemsets(
        create_literal_df(spark, basket_items, "basket BIGINT, item BIGINT"),
        3,
        large_basket,
    )
    assert sorted((tuple(items), n) for items, n in itemsets_df.collect()) == sorted(
        e for e in support_counts.items() if e[1] >= 3
    )


def test_connected_components_handles_long_paths_and_large_star_graphs(spark, chance):
    path_nodes = chance.sample(range(1000, 2000), 150)
    edges = [
        *itertools.pairwise(path_nodes),
        *[(0, leaf) for leaf in range(1, 90)],
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    labels = connected_components(
        create_literal_df(spark, edges, "source BIGINT, target BIGINT")
    ).collect()
    components = {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }
    assert components == {
        frozenset(path_nodes),
        frozenset(range(90)),
        frozenset({500, 501}),
        frozenset({600}),
    }
    assert len(labels) == sum(map(len, components))


def test_graph_operators_handle_empty_input(spark):
    edges_df = create_literal_df(
        spark, [], "source BIGINT, target BIGINT, weight BIGINT"
    )
    assert (
        connected_components(edges_df).isEmpty()
        and page_rank(edges_df, 2, 0.85).isEmpty()
    )


def test_frequency_summary_stays_within_size_and_error_bounds(spark, chance):
    num_counters, summary_df, exact_counts = 9, None, Counter()
    for hot_key in (1, 2, 1):
        keys = [
            hot_key if chance.random() < 0.3 else chance.randrange(60)
            for _ in range(400)
        ]
        exact_counts.update(keys)
        batch_df = create_literal_df(
            spark, [("item", key) for key in keys], "key_kind STRING, key_value BIGINT"
        )
        summary_df = materialize(
            update_summary(summary_df, batch_df, num_counters), "test"
        )
        assert summary_df.count() <= num_counters + 1
    frequent_keys = {
        row.key_value: row for row in find_frequent_keys(summary_df, 15).collect()
    }
    assert 1 in frequent_keys
    for key, row in frequent_keys.items():
        assert row.total == exact_counts.total() and 0 <= row.estimate - exact_counts[
            key
        ] <= exact_counts.total() / (num_counters + 1)


def test_plan_shards_splits_hot_keys_on_the_skewed_side(spark):
    key_counts = {
        -1: (1, 899),
        -2: (500, 0),
        -3: (450, 450),
        -4: (40, 40),
        None: (0, 600),
    }
    key_counts |= dict.fromkeys(range(310), (1, 1))
    rows = [
        row
        for key, (left_count, right_count) in key_counts.items()
        for row in [(key, True)] * left_count + [(key, False)] * right_count
    ]
    events_df = create_literal_df(spark, rows, "k BIGINT, leads BOOLEAN")
    single_bucket_df = events_df.withColumn("slot", F.lit(0))
    assert plan_shards(single_bucket_df, "k", partitions=30) == HotKeys(
        {-2: 20, -3: 6}, {-1: 36, -3: 6}
    )

    multi_bucket_df = events_df.coalesce(1).withColumn(
        "slot", F.monotonically_increasing_id() % 10
    )
    assert plan_shards(multi_bucket_df, "k", partitions=30) == NO_HOT_KEYS
    assert plan_shards(
        multi_bucket_df, "k", partitions=30, batch_rows=300
    ).on_either_side() == [-3, -2, -1]


def test_plan_shards_splits_transient_hot_key(spark):
    events_df = spark.range(30_000).selectExpr(
        "IF(id < 300, -1, id) AS k", "id DIV 1000 AS slot", "false AS leads"
    )
    assert plan_shards(
        events_df, "k", partitions=10, batch_rows=1000
    ).on_either_side() == [-1]


def test_diff_rows_counts_duplicates_and_treats_nulls_as_equal(spark):
    before_df = create_literal_df(spark, [(1,), (1,), (None,), (2,)], "n BIGINT")
    after_df = create_literal_df(
        spark, [(1,), (None,), (None,), (None,), (2,), (3,)], "n BIGINT"
    )
    assert rows_of(diff_rows(before_df, after_df)) == to_multiset(
        (1, -1), (None, 2), (3, 1)
    )
    assert rows_of(
        repeat_rows(diff_rows(before_df, after_df), "change")
    ) == to_multiset((None,), (None,), (3,))


def test_repeat_rows_handles_large_counts(spark):
    counts = [0, 1, 1 << 16, 200_001]
    df = create_literal_df(spark, [(n, n) for n in counts], "n BIGINT, copies BIGINT")
    assert rows_of(repeat_rows(df, "copies").groupBy("n").count()) == to_multiset(
        *[(n, n) for n in counts if n]
    )

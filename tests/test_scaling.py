"""Tests for the query plan properties that determine scalability on large and skewed data."""

from __future__ import annotations

import math
import re
from types import SimpleNamespace

import pytest

from tests.comparing import get_physical_plan, count_scanned_rows
from tillstream.jobs import corrections
from tillstream.operators.lookup import aggregate_per_key
from tillstream.plans import analytics, keyed_tables, matching, sql
from tillstream.reports import items
from tillstream.session import default_settings, create_literal_df
from tillstream.sources.archive import Archive
from tillstream.tables.keyed import KeyedTable
from tillstream.workspace import materialize, get_checkpoint_root


def test_body_is_parsed_once_with_pruned_schema(spark, archives):
    plan = get_physical_plan(
        analytics.approx_sale_quantiles(spark, archives["typical"])
    )
    assert (
        sum("from_json" in line for line in plan.splitlines()) == 1
        and "itemid" not in plan
    )
    assert "ReadSchema: struct<body:binary>" in plan


def test_rank_limit_is_applied_before_shuffle(spark, archives):
    plan = get_physical_plan(
        analytics.top_items_by_territory(spark, archives["typical"])
    )
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_join_to_per_key_aggregate_splits_skewed_partition(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "IF(id % 10 = 0, id, 1) AS k", "xxhash64(id) AS v"
    )
    with default_settings(spark, skew_join_conf):
        joined_df = skewed_df.join(
            aggregate_per_key(skewed_df, ["k"], "count(*) AS n"), "k"
        )
        assert len(joined_df.collect()) == 40_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_keyed_tables_are_read_without_shuffle_after_drain(spark, archives):
    plan = get_physical_plan(
        keyed_tables.two_table_upsert(spark, archives["awkward"], database="drained")
    )
    assert "Exchange" not in plan and plan.count("FileScan") == 2


@pytest.mark.parametrize(
    "searched_table",
    [corrections.current_transactions_table, corrections.journal_table],
)
def test_small_lookup_skips_most_stored_rows(spark, tmp_path, searched_table):
    table = searched_table(spark, str(tmp_path))
    num_rows = 600_000
    order_columns = [
        "timestamp_seconds(id) AS enqueuedtime",
        "0L AS partitionid",
        "id AS sequencenumber",
    ]
    table.merge(
        spark.range(num_rows).selectExpr(
            f"id * 7919 % {num_rows} AS transactionid", *order_columns
        )
    )
    matched_df = table.lookup(
        spark.range(5, num_rows, num_rows // 3).toDF("transactionid")
    )
    assert matched_df.count() == 3 and count_scanned_rows(matched_df) <= num_rows / 8


def test_lookup_of_mostly_new_keys_skips_most_stored_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], searched=True)
    num_rows = 600_000
    table.merge(spark.range(num_rows).selectExpr("id", "-id AS value"))
    matched_df = table.lookup(
        spark.range(5, num_rows, num_rows // 3).union(
            spark.range(num_rows, 2 * num_rows, 7)
        )
    )
    assert matched_df.count() == 3 and count_scanned_rows(matched_df) <= num_rows / 8


@pytest.mark.parametrize(
    "wanted",
    [
        [],
        [None],
        [4],
        [-(2**63), 2**63 - 1, None, 7, 7],
        [i**2 % 5003 - 9 for i in range(700)],
    ],
)
def test_lookup_range_filters_keep_all_matching_rows(spark, tmp_path, wanted):
    table = KeyedTable(spark, str(tmp_path), ["id"], searched=True)
    stored_ids = [-(2**63), *range(4000), 2**63 - 1]
    table.merge(create_literal_df(spark, list(zip(stored_ids)), "id long"))
    matched_df = table.lookup(create_literal_df(spark, list(zip(wanted)), "id long"))
    assert sorted(row.id for row in matched_df.collect()) == sorted(
        set(stored_ids) & set(wanted)
    )


def test_cross_sell_counts_hot_customer_without_materializing_pairs(spark):
    """The hot customer has ten billion pairs, too many to materialize in a reasonable test run time."""
    events_df = spark.range(300_000).selectExpr(
        "0L AS partitionid",
        "id AS sequencenumber",
        "IF(id % 3 = 0, -1, id) AS customerid",
        "id % 5 AS itemid",
    )
    purchases_df = events_df.selectExpr(
        "*", "timestamp_micros(sequencenumber) AS enqueuedtime"
    )
    views_df = events_df.selectExpr(
        "*", "timestamp_micros(sequencenumber + 1000000) AS enqueuedtime"
    )
    pairs = (
        items.cross_sell_pairs(purchases_df, views_df)
        .select("customers", "pairs")
        .collect()
    )
    assert pairs == [(1, 20_000**2)] * 20


def test_bought_together_avoids_pair_explosion_on_large_baskets(spark):
    """Each basket has 20,000 items, or 200 million pairs. Only six items appear in five or more baskets."""
    purchases_df = spark.range(500_000).selectExpr(
        "1L AS customerid", "id DIV 10 AS itemid", "id % 10 AS day"
    )
    purchases_df = purchases_df.filter("itemid < 6 OR (itemid + day) % 10 < 4")
    itemsets_df = items.bought_together(
        purchases_df.selectExpr("*", "timestamp_seconds(day * 86400) AS enqueuedtime")
    )
    assert itemsets_df.select("baskets").collect() == [(10,)] * (
        math.comb(6, 2) + math.comb(6, 3)
    )


def test_archive_detects_hot_customer(spark, archives):
    assert Archive(spark, archives["awkward"]).hot_customers().on_either_side() == [0]


def test_shard_planning_uses_all_rows_without_decoding_bodies(
    spark, archives, monkeypatch
):
    archive = Archive(spark, archives["awkward"])
    monkeypatch.setattr("tillstream.sources.archive.plan_shards", lambda df, *_: df)
    planner_input_df = archive.hot_customers()
    assert planner_input_df.count() == archive.hubs().count()
    plan = get_physical_plan(planner_input_df.filter("customerid IS NOT NULL"))
    assert "from_json" not in plan and plan.count("get_json_object") == 2


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1).coalesce(1), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))

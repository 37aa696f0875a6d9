"""Tests for models on synthetic purchases, both with known patterns and with no signal to learn."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan, rows_of
from tests.feeding import timestamp_at
from tillstream.models import demand, follow_up, recommendations, segments
from tillstream.models.outliers import UsualAmounts
from tillstream.session import create_literal_df

HOUR = 3600


def messages(spark, num_rows: int, *column_exprs: str):
    return spark.range(num_rows).selectExpr(
        "0L AS partitionid", "id AS sequencenumber", *column_exprs
    )


def test_shared_account_does_not_bias_probabilities_for_other_customers(
    spark, tmp_path
):
    purchases_df = messages(
        spark,
        9000,
        "IF(id % 3 = 0, -1, id) AS customerid",
        "id % 7 AS itemid",
        "IF(id % 2 = 0, 'app-01', NULL) AS publisher",
        "id % 3 = 0 OR pmod(hash(id), 10) < IF(id % 2 = 0, 5, 1) AS followed",
    )
    follow_up.train(purchases_df.filter("sequencenumber < 6000"), str(tmp_path))
    holdout_df = purchases_df.filter("sequencenumber >= 6000")
    scored_df = holdout_df.join(
        follow_up.score(holdout_df, str(tmp_path)), "sequencenumber"
    )
    grouped = scored_df.groupBy(F.expr("customerid = -1"), "publisher")
    errors_df = grouped.agg(F.expr("avg(probability - int(followed)) AS error"))
    assert [row.error for row in errors_df.collect()] == pytest.approx(
        [0] * 4, abs=0.06
    )


@pytest.mark.parametrize("followed", ["true", "false"])
def test_follow_up_model_handles_single_class_training_data(spark, tmp_path, followed):
    constant_features = ["1L AS customerid", "1L AS itemid", "'web' AS publisher"]
    purchases_df = messages(
        spark, 50_000, *constant_features, f"{followed} AS followed"
    )
    follow_up.train(purchases_df, str(tmp_path))
    probability = follow_up.score(purchases_df, str(tmp_path)).first().probability
    assert probability == pytest.approx(int(followed == "true"), abs=0.01)


def test_training_outliers_do_not_mask_new_outliers(spark, tmp_path):
    amount_expr = "IF(id % 2 = 0, 5D, 400D) * IF(id % 5 = 0, 100, 1) AS totalsaleamount"
    UsualAmounts.train(
        messages(spark, 100, "id % 2 AS itemid", amount_expr), str(tmp_path)
    )
    new_purchases = [
        (0, 0, 0, 500.0),
        (0, 1, 1, 500.0),
        (0, 2, 77, 6.0),
        (0, 3, 0, -500.0),
        (0, 4, None, 500.0),
    ]
    new_purchases = create_literal_df(
        spark,
        new_purchases,
        "partitionid LONG, sequencenumber LONG, itemid LONG, totalsaleamount DOUBLE",
    )
    scored_df = UsualAmounts.load(spark, str(tmp_path)).score(new_purchases)
    assert dict(scored_df.select("sequencenumber", "flagged").collect()) == {
        0: True,
        1: False,
        2: False,
    }


def test_recommends_items_others_bought_next_and_excludes_already_purchased(spark):
    schema = "customerid LONG, itemid LONG, enqueuedtime TIMESTAMP"
    purchases = [(customer, 2, timestamp_at(1)) for customer in range(5)] + [
        (customer, 3, timestamp_at(1)) for customer in range(10, 18)
    ]
    purchases += [(99, item, timestamp_at(item * HOUR)) for item in (1, 2, 3)] + [
        (None, 4, timestamp_at(0)),
        (98, None, timestamp_at(0)),
    ]
    views = [(customer, 1, timestamp_at(0)) for customer in (*range(5), 50)]
    recommendations_df = recommendations.recommend(
        create_literal_df(spark, purchases, schema),
        create_literal_df(spark, views, schema),
    )
    top_items = dict(
        recommendations_df.filter("item_rank = 1")
        .select("customerid", "itemid")
        .collect()
    )
    assert top_items[50] == 2 and 99 not in top_items and 98 not in top_items


def test_recommendation_task_count_scales_with_input_without_changing_scores(
    spark, monkeypatch
):
    """Use skewed synthetic events, a third of which belong to one customer."""

    def get_task_count_and_scores(num_events: int) -> tuple[int, list[float]]:
        column_exprs = (
            "IF(id % 3 = 0, -1, id DIV 20) AS customerid",
            "pmod(xxhash64(id), 90) AS itemid",
        )
        events_df = messages(
            spark, num_events, *column_exprs, "timestamp_seconds(id) AS enqueuedtime"
        )
        recommendations_df = recommendations.recommend(
            events_df.filter("sequencenumber % 11 = 0"), events_df
        )
        task_count = max(
            map(
                int,
                re.findall(
                    r"hashpartitioning\(customerid#[^)]*, (\d+)\)",
                    get_physical_plan(recommendations_df),
                ),
            )
        )
        return task_count, [row.score for row in sorted(recommendations_df.collect())]

    _, baseline_scores = get_task_count_and_scores(1200)
    monkeypatch.setattr(recommendations, "_ROWS_PER_TASK", 1000)
    (small_task_count, _), (large_task_count, repartitioned_scores) = (
        get_task_count_and_scores(400),
        get_task_count_and_scores(1200),
    )
    assert (
        large_task_count >= 2 * small_task_count
        and repartitioned_scores == pytest.approx(baseline_scores)
    )


@pytest.mark.parametrize("kinds", [1, 2])
def test_customers_with_identical_features_share_a_segment(spark, kinds):
    activity_df = spark.range(40).selectExpr(
        f"id % {kinds} AS purchases", "3L AS views", "0D AS spend"
    )
    assignments = (
        segments.segment_customers(activity_df)
        .select("purchases", "segment")
        .distinct()
        .collect()
    )
    assert len(assignments) == len({row.segment for row in assignments}) == kinds


def test_forecast_ignores_single_spike_and_data_after_cutoff(spark):
    def get_baseline_demand(hour: int) -> int:
        return 1 + hour % 24

    hourly_rows = [
        (
            "West",
            timestamp_at(hour * HOUR),
            5000 if hour == 30 or hour >= 72 else get_baseline_demand(hour),
        )
        for hour in range(96)
    ]
    history_df = create_literal_df(
        spark, hourly_rows, "territory STRING, hour_start TIMESTAMP, actual LONG"
    )
    forecast_df = demand.forecast_demand(history_df, timestamp_at(72 * HOUR), 24)
    assert set(rows_of(forecast_df)) == {
        ("West", timestamp_at(hour * HOUR), get_baseline_demand(hour))
        for hour in range(72, 96)
    }

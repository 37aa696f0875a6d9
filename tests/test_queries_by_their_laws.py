"""Tests for queries with no exact SQL equivalent, using error bounds, holdout accuracy and brute-force references."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.comparing import select
from tests.running import SMALL_BATCH_LIMIT, run_queries
from tillstream.plans import sql
from tillstream.plans.predictions import TRAINING_END

KEY = ["partitionid", "sequencenumber"]
TRAINING_FILTER = f"enqueuedtime < TIMESTAMPTZ '{TRAINING_END.isoformat()}'"
HAS_IDS = "customerid IS NOT NULL AND itemid IS NOT NULL"
STARTED_AT = datetime.now(UTC)

parametrize_archives = pytest.mark.parametrize("archive", ["awkward", "typical"])


def get_query_name(test_item: pytest.Item) -> str:
    return test_item.originalname.removeprefix("test_")


@pytest.fixture(scope="module")
def outcomes(request, spark, archives):
    selected = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    return run_queries(
        spark,
        archives,
        [(get_query_name(item), item.callspec.params["archive"]) for item in selected],
    )


@pytest.fixture
def rows(request, outcomes, archive) -> list[dict]:
    """Return the result rows of the query that the test is named after."""
    return outcomes[get_query_name(request.node), archive].result().to_pylist()


@pytest.fixture
def truth(archives, archive):
    return lambda statement: select(archives[archive], statement)


def index_by_key(rows: list[dict], *key_columns: str) -> dict[tuple, dict]:
    rows_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def to_row_multiset(rows: list[dict], *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns or row) for row in rows)


@parametrize_archives
def test_rate_capped_catch_up(rows, truth, archive):
    assert to_row_multiset(rows, *KEY, "transactionid") == to_row_multiset(
        truth("FROM purchase_messages"), *KEY, "transactionid"
    )
    batch_limit = (
        SMALL_BATCH_LIMIT
        if archive == "awkward"
        else math.ceil(len(truth("FROM purchase_rows")) / 8)
    )
    batch_sizes = Counter(row["batch_no"] for row in rows)
    assert (
        sorted(batch_sizes) == list(range(len(batch_sizes)))
        and max(batch_sizes.values()) <= batch_limit
    )
    assert (
        pd.DataFrame(rows)
        .sort_values(KEY)
        .groupby("partitionid")
        .batch_no.is_monotonic_increasing.all()
    )


@parametrize_archives
def test_bronze_compaction(rows, truth):
    expected = truth(
        """SELECT utc_date, count(*), count(DISTINCT (partitionid, sequencenumber)), sum(octet_length(body))
           FROM purchase_rows GROUP BY ALL"""
    )
    assert to_row_multiset(
        rows, "datecolumn", "row_count", "messages", "body_bytes"
    ) == to_row_multiset(expected)
    assert {row["files_after"] for row in rows} == {1}
    assert min(row["files_before"] for row in rows) > 1


@parametrize_archives
def test_decode_streams_with_processing_time(rows, truth):
    columns = ("entity", *KEY, "enqueuedtime", "customerid", "itemid")
    assert to_row_multiset(rows, *columns) == to_row_multiset(
        truth("FROM hub_rows"), *columns
    )
    assert all(STARTED_AT <= row["processed_at"] <= datetime.now(UTC) for row in rows)
    assert len({row["processed_at"] for row in rows}) < 10


@parametrize_archives
def test_keyed_tables_live_read(rows, truth):
    assert all(row["whole_merge"] for row in rows) and any(
        row["while_merging"] for row in rows
    )
    assert (
        pd.DataFrame(rows)
        .sort_values("read_no")
        .groupby("table_name")
        .version.is_monotonic_increasing.all()
    )
    assert {
        row["table_name"]: row["row_count"] for row in rows if not row["while_merging"]
    } == {
        "transaction_batch": len(truth("FROM merged_transactions")),
        "customer_last_transaction": len(
            truth(
                "FROM merged_customers UNION ALL FROM stored_last_transactions WHERE customerid IS NULL"
            )
        ),
    }


@parametrize_archives
def test_stream_progress_report(rows, truth):
    row_counts = Counter(row["entity"] for row in truth("SELECT entity FROM envelopes"))
    jobs = pd.DataFrame(rows).sort_values("batch_no").groupby(["job", "entity"])
    assert len(jobs) == 3
    for (_, entity), batches in jobs:
        assert (
            batches.input_rows.sum() == row_counts[entity]
            and (batches.duration_ms > 0).all()
        )
        assert (
            batches.backlog_rows.iloc[0] > 0 and batches.status.iloc[-1] == "caught_up"
        )


@parametrize_archives
def test_approx_customers_by_territory(rows, truth):
    exact = truth(
        """SELECT territory, utc_date AS sale_date, count(DISTINCT customerid) AS customers
           FROM purchase_rows JOIN named_territories USING (state) WHERE customerid IS NOT NULL
           GROUP BY GROUPING SETS ((territory, utc_date), (territory))"""
    )
    estimates = index_by_key(rows, "territory", "sale_date")
    exact = index_by_key(exact, "territory", "sale_date")
    assert estimates.keys() == exact.keys()
    for group, row in exact.items():
        assert estimates[group]["customers"] == pytest.approx(
            row["customers"], rel=0.05, abs=2
        )


@parametrize_archives
def test_approx_hot_keys(rows, truth):
    views = truth("SELECT customerid AS customer, itemid AS item FROM view_rows")
    for kind in ("customer", "item"):
        exact = Counter(view[kind] for view in views if view[kind] is not None)
        total, hot_keys = exact.total(), {
            row["key_value"]: row for row in rows if row["key_kind"] == kind
        }
        assert {
            key for key, count in exact.items() if count >= total / 100
        } <= hot_keys.keys()
        for key, row in hot_keys.items():
            assert row["total_views"] == total and exact[key] >= total / 200
            assert abs(row["views"] - exact[key]) <= total / 200


@parametrize_archives
def test_approx_sale_quantiles(rows, truth):
    amounts = defaultdict(list)
    for sale in truth(
        "FROM purchase_rows WHERE totalsaleamount IS NOT NULL ORDER BY totalsaleamount"
    ):
        amounts[sale["state"]].append(sale["totalsaleamount"])
    assert to_row_multiset(
        rows, "state", "amounts", "min_amount", "max_amount"
    ) == Counter(
        (state, len(values), min(values), max(values))
        for state, values in amounts.items()
    )
    for row in rows:
        values = sorted(amounts[row["state"]])
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            errors = [
                abs(rank - quantile * len(values))
                for rank, value in enumerate(values, 1)
                if value == row[name]
            ]
            assert min(errors) <= 0.005 * len(values) + 1


@parametrize_archives
def test_item_rank(rows, truth):
    edges = truth(
        """SELECT transaction_item, view_item, count(DISTINCT customerid) AS weight
           FROM follow_ups WHERE view_item IS NOT NULL GROUP BY ALL"""
    )
    items = sorted(
        {
            edge[endpoint]
            for edge in edges
            for endpoint in ("transaction_item", "view_item")
        }
    )
    weights = np.zeros((len(items), len(items)))
    for edge in edges:
        weights[
            items.index(edge["transaction_item"]), items.index(edge["view_item"])
        ] = edge["weight"]
    transition_matrix = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.full(len(items), 1 / len(items))
    for _ in range(20):
        scores = 0.15 / len(items) + 0.85 * scores @ transition_matrix

    ranked = pd.DataFrame(rows).sort_values("itemid")
    assert (
        list(ranked.columns) == ["itemid", "score", "in_links", "out_links"]
        and list(ranked.itemid) == items
    )
    np.testing.assert_allclose(ranked.score, scores, rtol=1e-10)
    assert list(ranked.in_links) == list((weights > 0).sum(axis=0))
    assert list(ranked.out_links) == list((weights > 0).sum(axis=1))


@parametrize_archives
def test_follow_up_view_model(rows, truth, archive):
    labels = truth(
        f"""SELECT partitionid, sequencenumber, count(view_item) > 0 FROM follow_ups
            WHERE customerid IS NOT NULL AND transaction_item IS NOT NULL
              AND trans_time >= TIMESTAMPTZ '{TRAINING_END.isoformat()}' GROUP BY ALL"""
    )
    assert to_row_multiset(rows, *KEY, "followed") == to_row_multiset(labels)
    scored = pd.DataFrame(rows)
    assert scored.probability.between(0, 1).all()
    if archive == "typical":
        ranks = scored.probability.rank()
        positives = scored.followed.sum()
        auc = (ranks[scored.followed].sum() - positives * (positives + 1) / 2) / (
            positives * (len(scored) - positives)
        )
        assert auc >= 0.6
        assert scored.probability.mean() == pytest.approx(
            scored.followed.mean(), abs=0.06
        )


@parametrize_archives
def test_sale_amount_outliers(rows, truth):
    sales_sql = (
        "FROM purchase_messages WHERE itemid IS NOT NULL AND totalsaleamount > 0"
    )
    columns = (*KEY, "itemid", "totalsaleamount")
    assert to_row_multiset(rows, *columns) == to_row_multiset(
        truth(f"{sales_sql} AND NOT {TRAINING_FILTER}"), *columns
    )
    assert all(
        0 < row["usual_amount"] < math.inf and row["flagged"] is not None
        for row in rows
    )
    medians = truth(
        f"SELECT itemid, median(totalsaleamount) AS usual {sales_sql} AND {TRAINING_FILTER} GROUP BY 1 HAVING count(*) >= 10"
    )
    with_medians = pd.DataFrame(rows).merge(pd.DataFrame(medians))
    ratio = with_medians.totalsaleamount / with_medians.usual
    outlier_flags = with_medians.flagged[ratio > 30]
    inlier_flags = with_medians.flagged[ratio <= 3]
    assert len(outlier_flags) > 0 and (~outlier_flags).sum() <= math.ceil(
        len(outlier_flags) / 10
    )
    assert inlier_flags.sum() <= math.ceil(len(inlier_flags) / 50)


@parametrize_archives
def test_item_recommendations(rows, truth, archive):
    training = truth(
        f"SELECT DISTINCT entity, customerid, itemid FROM hub_rows WHERE {HAS_IDS} AND {TRAINING_FILTER}"
    )
    purchased = {
        (row["customerid"], row["itemid"])
        for row in training
        if row["entity"] == "transaction"
    }
    buyer_counts = Counter(item for _, item in purchased)
    by_popularity = sorted(
        {row["itemid"] for row in training},
        key=lambda item: (-buyer_counts[item], item),
    )
    recs_by_customer = defaultdict(list)
    baseline = set()
    for row in sorted(rows, key=lambda row: row["item_rank"]):
        recs_by_customer[row["customerid"]].append(row)
    for customer in {row["customerid"] for row in training}:
        eligible = [item for item in by_popularity if (customer, item) not in purchased]
        baseline |= {(customer, item) for item in eligible[:10]}
        recs = recs_by_customer.pop(customer, [])
        assert [row["item_rank"] for row in recs] == list(
            range(1, len(eligible[:10]) + 1)
        )
        assert len({row["itemid"] for row in recs} & set(eligible)) == len(recs)
        assert [row["score"] for row in recs] == sorted(
            (row["score"] for row in recs), reverse=True
        )
    assert not recs_by_customer and all(math.isfinite(row["score"]) for row in rows)
    if archive == "typical":
        holdout = set(
            to_row_multiset(
                truth(f"FROM purchase_rows WHERE NOT {TRAINING_FILTER}"),
                "customerid",
                "itemid",
            )
        )
        assert len(holdout & set(to_row_multiset(rows, "customerid", "itemid"))) > len(
            holdout & baseline
        )


@parametrize_archives
def test_customer_segments(rows, truth, archive):
    activity = truth(
        """SELECT customerid, count(*) FILTER (entity = 'transaction') AS purchases,
                  count(*) FILTER (entity = 'itemview') AS views,
                  coalesce(sum(totalsaleamount) FILTER (totalsaleamount > 0 AND entity = 'transaction'), 0) AS spend
           FROM hub_messages WHERE customerid IS NOT NULL GROUP BY 1"""
    )
    actual, expected = (
        pd.DataFrame(records).set_index("customerid").sort_index()
        for records in (rows, activity)
    )
    pd.testing.assert_frame_equal(actual.drop(columns="segment"), expected)
    assert set(actual.segment) == set(range(5))
    if archive == "typical":
        log_features = np.log1p(expected)
        standardized = (log_features - log_features.mean()) / log_features.std(ddof=0)
        inertia = (
            (
                (standardized - standardized.groupby(actual.segment).transform("mean"))
                ** 2
            )
            .sum()
            .sum()
        )
        assert inertia <= 0.3 * (standardized**2).sum().sum()


@parametrize_archives
def test_territory_demand_forecast(rows, truth, archive):
    sales_sql = "FROM purchase_messages JOIN named_territories USING (state)"
    training_counts = Counter(
        row["territory"] for row in truth(f"{sales_sql} WHERE {TRAINING_FILTER}")
    )
    actual = to_row_multiset(truth(sales_sql), "territory", "utc_hour")
    hours = [TRAINING_END + timedelta(hours=hour) for hour in range(48)]
    assert to_row_multiset(rows, "territory", "hour_start", "actual") == Counter(
        (territory, hour, actual[territory, hour])
        for territory in training_counts
        for hour in hours
    )
    assert all(0 <= row["forecast"] < math.inf for row in rows)
    if archive == "typical":
        (earliest,) = truth("SELECT min(enqueuedtime) AS start FROM purchase_rows")
        training_hours = (TRAINING_END - earliest["start"]) / timedelta(hours=1)
        baseline_error = sum(
            abs(row["actual"] - training_counts[row["territory"]] / training_hours)
            for row in rows
        )
        assert (
            sum(abs(row["actual"] - row["forecast"]) for row in rows)
            <= 0.9 * baseline_error
        )

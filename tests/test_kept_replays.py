"""Tests for cached replays: sorted copies of hub data shared across queries."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from tests.archives import write_edge_case_archive
from tests.comparing import to_multiset, rows_of
from tests.feeding import purchase, write_parquet
from tillstream.messages import ENVELOPE_SCHEMA, TRANSACTION, decode_purchases
from tillstream.plans.matching import views_after_purchase_outer
from tillstream.plans.run import Run
from tillstream.sources.replay import Replay


@pytest.fixture
def deliveries():
    with patch.object(
        Replay, "deliver", autospec=True, side_effect=Replay.deliver
    ) as deliver_spy:
        yield deliver_spy


def test_second_query_reuses_cached_replay_and_returns_same_rows(
    spark, tmp_path, deliveries
):
    write_edge_case_archive(tmp_path)
    first, second = (
        rows_of(views_after_purchase_outer(spark, str(tmp_path), keep_replays=True))
        for _ in range(2)
    )
    assert deliveries.call_count == 1
    assert first and first == second == rows_of(
        views_after_purchase_outer(spark, str(tmp_path))
    )


def test_replay_cache_misses_when_hub_data_or_trigger_limit_changes(
    spark, tmp_path, deliveries
):
    def run_replay(**settings):
        with Run(spark, str(tmp_path), keep_replays=True, **settings) as ctx:
            return rows_of(
                ctx.drain_to_files(
                    decode_purchases(ctx.replay(TRANSACTION)).select("customerid"),
                    "read",
                )
            )

    for customer in (1, 2):
        write_parquet(
            tmp_path / "transaction_hub.parquet",
            [purchase(0, customer)],
            ENVELOPE_SCHEMA,
        )
        assert run_replay() == to_multiset((customer,))
    assert run_replay(max_events_per_trigger=10) == run_replay() == to_multiset((2,))
    assert deliveries.call_count == 3

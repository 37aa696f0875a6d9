"""Tests that buffered rows share state store entries and are emitted unchanged. All messages are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import pytest

from tests.comparing import rows_of
from tests.feeding import timestamp_at, make_message, purchase, view
from tillstream.functions.clock import MINUTE
from tillstream.jobs import follow_ups
from tillstream.messages import decode_purchases, decode_views
from tillstream.streaming.event_time import emit_closed_slots, with_watermark
from tillstream.streaming.sinks import append_to
from tillstream.tables.table import Table


def max_state_rows(query) -> int:
    return max(
        operator.numRowsTotal
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_stream_join_packs_events_into_few_state_rows(
    spark, purchase_hub, view_hub, tmp_path, checkpoint, how
):
    """Use consecutive IDs that would collide if cast to double, and 90,000 pairs at a single timestamp."""
    rng = random.Random(0)
    ids = [None, *range(2**62, 2**62 + 40)]
    purchases, views = [], []
    for hub, make_event, sent, item in (
        (purchase_hub, purchase, purchases, 1),
        (view_hub, view, views, 2),
    ):
        for start in (100, 140, 180):
            rows = [
                (start + rng.randrange(60), rng.choice(ids), rng.choice(ids[:4]))
                for _ in range(300)
            ]
            rows += [(170, 7, item)] * 100
            hub.send(*[make_event(*row) for row in rows])
            sent += rows
        hub.send(make_message(900, b"heartbeat"))
    streams = decode_purchases(with_watermark(purchase_hub.open())), decode_views(
        with_watermark(view_hub.open())
    )
    table = Table(spark, str(tmp_path / "table"))
    query = append_to(follow_ups.match_views(*streams, how), table).drain(checkpoint)

    expected = Counter()
    for time, customer, item in purchases:
        matches = [
            (view_item, timestamp_at(view_time))
            for view_time, viewer, view_item in views
            if viewer == customer
            and view_item != item
            and 0 <= view_time - time <= 30
            and None not in (customer, item, view_item)
        ]
        unmatched = [(None, None)] if how == "left" else []
        expected.update(
            (customer, item, timestamp_at(time), *view_fields)
            for view_fields in matches or unmatched
        )
    assert rows_of(table.read()) == expected
    assert max_state_rows(query) <= (len(purchases) + len(views)) / 10


def test_open_slots_pack_events_into_few_state_rows(
    spark, view_hub, tmp_path, checkpoint
):
    sent = [(i % 120, i % 97 or None) for i in range(1000)] + [(5, 1)] * 3
    for _ in range(2):
        view_hub.send(*[view(*row) for row in sent])
    view_hub.send(view(9000))
    views_df = decode_views(with_watermark(view_hub.open(), 5 * MINUTE)).select(
        "enqueuedtime", "customerid"
    )
    table = Table(spark, str(tmp_path / "table"))
    query = append_to(emit_closed_slots(views_df, MINUTE, timedelta(0)), table).drain(
        checkpoint
    )
    assert max_state_rows(query) <= len(sent) / 10
    emitted_df = table.read().selectExpr(
        "timestamp_micros(slot)", "timestamp_micros(instant)", "customerid"
    )
    assert rows_of(emitted_df) == Counter(
        (timestamp_at(time - time % 60), timestamp_at(time), customer)
        for time, customer in sent * 2
    )

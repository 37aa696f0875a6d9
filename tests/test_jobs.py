"""Tests for streaming jobs across micro-batches: output timing, state eviction and failure recovery."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import LongType

from tests.comparing import to_multiset, rows_of
from tests.feeding import timestamp_at, make_message, purchase, view, write_parquet
from tillstream.files import Files
from tillstream.jobs import (
    alerts,
    cleansing,
    corrections,
    follow_ups,
    ingest,
    recency,
    totals,
    upserts,
    windows,
)
from tillstream.jobs.erasure import erase_customers
from tillstream.messages import (
    PAYLOAD_SCHEMAS,
    TRANSACTION,
    decode_purchases,
    decode_views,
)
from tillstream.operators.shards import NO_HOT_KEYS, HotKeys
from tillstream.session import forced_settings, create_literal_df
from tillstream.sources.archive import TABLE_SCHEMAS, Archive
from tillstream.streaming.event_time import with_watermark
from tillstream.streaming.faults import CrashInjector
from tillstream.streaming.progress import (
    BATCH_RECORD_SCHEMA,
    ProgressLog,
    latest_status,
    get_offset_lag,
    progress_report,
)
from tillstream.streaming.runner import CLUSTER_SETTINGS, await_queries, stopping
from tillstream.streaming.sinks import append_to, for_each_batch, preview, overwrite_to
from tillstream.tables.table import Table

HOUR = 3600


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def territories(spark):
    return create_literal_df(
        spark, [("CA", "West"), ("NY", "East")], TABLE_SCHEMAS["territories"]
    )


@pytest.fixture
def purchases(purchase_hub):
    return decode_purchases(with_watermark(purchase_hub.open()))


@pytest.fixture
def views(view_hub):
    return decode_views(with_watermark(view_hub.open()))


def count_state_rows(query) -> int:
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


@pytest.mark.parametrize(
    ("hot_customers", "settings"),
    [(NO_HOT_KEYS, {}), (HotKeys({1: 2, 3: 2}, {1: 3, 2: 2}), CLUSTER_SETTINGS)],
)
def test_outer_join_waits_for_both_watermarks_then_evicts_state(
    purchase_hub,
    view_hub,
    purchases,
    views,
    territories,
    table,
    checkpoint,
    hot_customers,
    settings,
):
    job = follow_ups.record_matches(
        purchases, views, territories, table, "left", hot_customers=hot_customers
    )
    with stopping([replace(job, settings=settings).start(checkpoint)]) as (query,):

        def process_and_read_output():
            query.processAllAvailable()
            return rows_of(table.read().select("customerid", "view_item"))

        base_purchases = [purchase(100, customer) for customer in (1, 2, 2, 3, None)]
        purchase_hub.send(
            *base_purchases, purchase(100, 4, item=None), purchase(100, 5, state="ZZ")
        )
        view_hub.send(
            view(100, 1, 7),
            view(101, 2, item=1),
            view(99, 3),
            view(101, 4),
            view(101, 5),
            view(101, None),
        )
        assert process_and_read_output() == to_multiset((1, 7))

        purchase_hub.send(purchase(900, 8))
        view_hub.send(view(130, 1, 8), view(130.001, 3))
        assert process_and_read_output() == to_multiset((1, 7), (1, 8))

        view_hub.send(make_message(900, b"heartbeat"))
        assert process_and_read_output() == to_multiset(
            (1, 7), (1, 8), (2, None), (2, None), (3, None), (None, None), (4, None)
        )
        assert count_state_rows(query) == 1


def test_purchase_without_territory_advances_watermark_but_is_not_buffered(
    purchase_hub, view_hub, purchases, views, territories, table, checkpoint
):
    job = follow_ups.record_matches(purchases, views, territories, table, "left")
    purchase_hub.send(
        purchase(100, 1), purchase(900, 2, state="ZZ"), purchase(900, 3, state=None)
    )
    view_hub.send(make_message(900, b"heartbeat"))
    with stopping([job.start(checkpoint)]) as (query,):
        query.processAllAvailable()
        assert count_state_rows(query) == 0
    assert rows_of(table.read().select("customerid", "view_item")) == to_multiset(
        (1, None)
    )


def test_unmatched_rows_wait_for_new_data_on_both_streams_after_restart(
    purchase_hub, view_hub, purchases, views, territories, table, checkpoint
):
    job = follow_ups.record_matches(purchases, views, territories, table, "left")
    purchase_hub.send(purchase(100), purchase(900))
    job.drain(checkpoint)
    view_hub.send(view(899))
    job.drain(checkpoint)
    assert table.read().isEmpty()
    purchase_hub.send(make_message(901, b"heartbeat"))
    view_hub.send(make_message(901, b"heartbeat"))
    job.drain(checkpoint)
    assert rows_of(table.read().select("trans_time", "view_item")) == to_multiset(
        (timestamp_at(100), None)
    )


def test_late_messages_are_counted_and_their_matches_backfilled(
    spark,
    purchase_hub,
    view_hub,
    purchases,
    views,
    territories,
    table,
    checkpoint,
    tmp_path,
):
    for customer, seconds in enumerate((0, 300, 310, 16)):
        purchase_hub.send(purchase(seconds + 40, customer))
        view_hub.send(view(seconds + 41, customer))
    progress_log = ProgressLog(spark, str(tmp_path / "progress"))
    progress_log.record(
        follow_ups.record_matches(purchases, views, territories, table).drain(
            checkpoint, progress_log
        )
    )
    assert rows_of(table.read().select("customerid")) == to_multiset((0,), (1,), (2,))
    assert sum(row.late_rows for row in progress_log.read().collect()) == 2

    for _ in range(2):
        archived_dfs = decode_purchases(purchase_hub.archived()), decode_views(
            view_hub.archived()
        )
        follow_ups.backfill_late_matches(*archived_dfs, territories, table)
        assert rows_of(table.read().select("customerid")) == to_multiset(
            (0,), (1,), (2,), (3,)
        )


def test_reminder_is_emitted_only_after_purchase_window_closes(
    purchase_hub, view_hub, purchases, views, table, checkpoint
):
    with stopping(
        [follow_ups.emit_reminders(purchases, views, table).start(checkpoint)]
    ) as (query,):
        view_hub.send(view(0, item=1), view(0, item=2), view(9 * HOUR))
        purchase_hub.send(purchase(1, item=5))
        query.processAllAvailable()
        assert table.read().isEmpty()
        purchase_hub.send(
            purchase(1800, item=1), purchase(1800.001, item=2), purchase(9 * HOUR)
        )
        query.processAllAvailable()
    assert rows_of(table.read().select("itemid", "view_time")) == to_multiset(
        (2, timestamp_at(0))
    )


def test_totals_are_overwritten_each_batch_and_recover_from_crash(
    purchase_hub, table, checkpoint
):
    purchase_hub.send(
        purchase(0, state="CA", amount=2), make_message(1, b"broken on purpose")
    )
    purchase_hub.send(purchase(2, state="NY", amount=5))
    purchase_hub.send(purchase(3, state="CA", amount=-0.5))
    injector, snapshots = CrashInjector(), []
    table.after_commit(lambda _: snapshots.append(table.read()))
    injector.crash_after(table, commits=2)
    injector.drain(
        overwrite_to(
            totals.aggregate_sales_by_state(decode_purchases(purchase_hub.open())),
            table,
        ),
        checkpoint,
    )
    assert injector.crashes == 1 and table.read().columns == ["state", "total sales"]
    assert list(map(rows_of, snapshots)) == [
        to_multiset(("CA", 2), (None, None)),
        to_multiset(("CA", 2), (None, None), ("NY", 5)),
        to_multiset(("CA", 1.5), (None, None), ("NY", 5)),
    ]


def test_daily_item_sales_upserts_only_changed_rows(
    spark, purchase_hub, purchases, tmp_path, checkpoint
):
    sales_table = totals.daily_item_sales_table(spark, str(tmp_path / "days"))
    purchase_hub.send(purchase(1, item=1), purchase(2, item=2))
    purchase_hub.send(purchase(3, item=2))
    await_queries(
        [
            totals.maintain_daily_item_sales(purchases, sales_table).start(
                checkpoint, until_drained=True
            )
        ]
    )
    assert rows_of(sales_table.read().select("itemid", "purchases")) == to_multiset(
        (1, 1), (2, 2)
    )
    assert (
        sales_table.scan(
            sales_table.snapshot(), sales_table.snapshot().parts[1:]
        ).count()
        == 1
    )


def test_preview_can_be_queried_by_name(spark, purchase_hub, territories, checkpoint):
    purchase_hub.send(purchase(0, state="CA"), purchase(0, state="ZZ"))
    totals_df = totals.by_territory_with_default(
        decode_purchases(purchase_hub.open()), territories
    )
    preview(totals_df, "territory_preview", "complete").drain(checkpoint)
    assert rows_of(spark.table("territory_preview")) == to_multiset(
        ("West", 1), ("No Territory", 1)
    )


def test_new_territory_mapping_applies_from_upload_time_without_reassigning_sales(
    spark, purchase_hub, tmp_path, checkpoint
):
    uploads = [("old", timestamp_at(10), "state|territory\nCA|West")]
    sales_table = totals.territory_sales_table(spark, str(tmp_path / "credited"))
    sales_table.after_commit(
        lambda _: uploads.append(
            (f"new{len(uploads)}", timestamp_at(15), "state|territory\nCA|Coast")
        )
    )
    purchase_hub.send(purchase(5), purchase(20))
    purchase_hub.send(purchase(12), purchase(15))
    totals.maintain_territory_sales_as_of(
        decode_purchases(purchase_hub.open()),
        lambda: create_literal_df(spark, uploads, TABLE_SCHEMAS["territory_files"]),
        sales_table,
    ).drain(checkpoint)
    assert rows_of(sales_table.read()) == to_multiset(
        (None, "No Territory", 1, 1), ("old", "West", 2, 2), ("new1", "Coast", 1, 1)
    )


@pytest.mark.parametrize(("forward_only", "last_time"), [(False, 20), (True, 50)])
def test_upsert_applies_each_batch_exactly_once_to_both_tables_despite_crashes(
    spark, purchase_hub, tmp_path, checkpoint, forward_only, last_time
):
    customers = upserts.customer_table(spark, str(tmp_path / "customers"), forward_only)
    transactions = upserts.transaction_table(spark, str(tmp_path / "transactions"))
    purchase_hub.send(
        purchase(50, id=1, item=1), purchase(50, id=1, item=2), purchase(9, id=None)
    )
    purchase_hub.send(purchase(20, id=2, item=None), purchase(9, id=None))
    injector = CrashInjector()
    injector.crash_after(customers, commits=1)
    injector.crash_after(transactions, commits=2)
    injector.drain(
        upserts.upsert(decode_purchases(purchase_hub.open()), customers, transactions),
        checkpoint,
    )
    assert injector.crashes == 2
    assert rows_of(customers.read()) == to_multiset((1, timestamp_at(last_time)))
    assert rows_of(transactions.read()) == to_multiset(
        (1, 1, 2, timestamp_at(50)),
        (2, 1, None, timestamp_at(20)),
        *[(None, 1, 1, timestamp_at(9))] * 2,
    )


def test_correction_is_applied_exactly_once_despite_crash_between_table_commits(
    spark, purchase_hub, tmp_path, checkpoint
):
    current_table = corrections.current_transactions_table(
        spark, str(tmp_path / "current")
    )
    ledger_table = corrections.state_ledger_table(spark, str(tmp_path / "ledger"))
    purchase_hub.send(
        purchase(10, id=1, amount=1e15),
        purchase(10, id=2, amount=0.1),
        purchase(10, id=3, state="TX"),
    )
    purchase_hub.send(
        purchase(20, id=1, state="NY", amount=None),
        purchase(5, id=2),
        purchase(20, id=3, state=None),
    )
    injector = CrashInjector()
    injector.crash_after(ledger_table, commits=2)
    injector.drain(
        corrections.maintain_corrected_totals(
            decode_purchases(purchase_hub.open()), current_table, ledger_table
        ),
        checkpoint,
    )
    assert rows_of(
        corrections.get_corrected_totals(ledger_table.read())
    ) == to_multiset(("CA", 1, 0.1), ("NY", 1, None), (None, 1, 1))


def test_late_message_splits_existing_scd2_version(
    spark, purchase_hub, tmp_path, checkpoint
):
    history_table = corrections.history_table(spark, str(tmp_path / "history"))
    journal_table = corrections.journal_table(spark, str(tmp_path / "journal"))
    job = corrections.maintain_transaction_history(
        decode_purchases(purchase_hub.open()), journal_table, history_table
    )

    def read_versions():
        return rows_of(
            history_table.read().select(
                "version_no", "itemid", "valid_from", "valid_to"
            )
        )

    purchase_hub.send(purchase(100, item=1), purchase(300, item=1))
    job.drain(checkpoint)
    assert read_versions() == to_multiset((1, 1, timestamp_at(100), None))
    purchase_hub.send(purchase(200, item=2))
    injector = CrashInjector()
    injector.crash_after(journal_table)
    injector.drain(job, checkpoint)
    assert read_versions() == to_multiset(
        (1, 1, timestamp_at(100), timestamp_at(200)),
        (2, 2, timestamp_at(200), timestamp_at(300)),
        (3, 1, timestamp_at(300), None),
    )


def test_chained_retries_are_deduplicated_across_batches(
    purchase_hub, purchases, table, checkpoint
):
    for seconds in (0, 600, 1200, 1800.001):
        purchase_hub.send(purchase(seconds))
    purchase_hub.send(purchase(9 * HOUR, id=2))
    query = append_to(cleansing.deduplicate_retries(purchases), table).drain(checkpoint)
    assert rows_of(table.read().select("enqueuedtime")) == to_multiset(
        (timestamp_at(0),), (timestamp_at(1800.001),)
    )
    assert count_state_rows(query) == 1


def test_hourly_window_is_appended_after_watermark_delay(
    purchase_hub, purchases, table, checkpoint
):
    job = append_to(windows.aggregate_hourly_sales(purchases), table)
    purchase_hub.send(purchase(0), purchase(HOUR + 29))
    job.drain(checkpoint)
    assert table.read().isEmpty()
    purchase_hub.send(purchase(HOUR - 0.5), purchase(HOUR + 31))
    assert count_state_rows(job.drain(checkpoint)) == 1
    assert rows_of(table.read()) == to_multiset((timestamp_at(0), "CA", 2, 2))


def test_burst_is_detected_across_batches_and_time_buckets(
    purchase_hub, purchases, table, checkpoint
):
    purchase_hub.send(purchase(200, id=1), purchase(290, id=2), purchase(295, id=2))
    purchase_hub.send(purchase(310, id=3), purchase(400, id=4))
    purchase_hub.send(purchase(500, id=5), purchase(501, id=5), purchase(9 * HOUR))
    query = alerts.alert_on_bursts(purchases, table).drain(checkpoint)
    assert rows_of(table.read()) == to_multiset(
        (1, timestamp_at(500), 5, timestamp_at(200))
    )
    assert count_state_rows(query) == 2


def test_inactive_customer_lapses_when_other_customers_advance_watermark(
    spark, purchase_hub, table, tmp_path, checkpoint
):
    seed_rows = [
        {"customerid": 7, "last_transaction": timestamp_at(-HOUR)},
        {"customerid": 8, "last_transaction": timestamp_at(9000 * HOUR)},
    ]
    write_parquet(
        tmp_path / "stored_last_transactions.parquet",
        seed_rows,
        TABLE_SCHEMAS["stored_last_transactions"],
    )
    last_transactions_df = Archive(spark, str(tmp_path)).stream(
        "stored_last_transactions"
    )
    job = append_to(
        alerts.detect_lapsed_customers(
            decode_purchases(purchase_hub.open()), last_transactions_df
        ),
        table,
    )
    purchase_hub.send(purchase(0, customer=1))
    purchase_hub.send(purchase(72 * HOUR, customer=2))
    job.drain(checkpoint)
    assert rows_of(table.read()) == to_multiset(
        (7, timestamp_at(-HOUR), timestamp_at(71 * HOUR))
    )
    purchase_hub.send(purchase(72 * HOUR + 0.001, customer=2))
    job.drain(checkpoint)
    assert rows_of(table.read().select("customerid")) == to_multiset((7,), (1,))


def test_raw_table_can_be_backfilled_and_reparsed(
    spark, purchase_hub, tmp_path, checkpoint
):
    raw_table = ingest.raw_table(spark, str(tmp_path / "raw"))
    purchase_hub.send(
        make_message(2 * HOUR, b'{"transaction":{"itemid":4,"quantity":6}}')
    )
    ingest.ingest(purchase_hub.open(), raw_table).drain(checkpoint)
    purchase_hub.send(*[make_message(2 * HOUR, None) | {"sequencenumber": 50}] * 2)
    ingest.backfill(purchase_hub.archived(), raw_table)
    ingest.backfill(purchase_hub.archived(), raw_table)
    ingest.reparse(
        raw_table,
        ingest.widen_schema(
            PAYLOAD_SCHEMAS[TRANSACTION], TRANSACTION, {"quantity": LongType()}
        ),
    )
    expected_time_and_date = (datetime(2023, 12, 31, 21, tzinfo=UTC), date(2024, 1, 1))
    assert rows_of(
        raw_table.read().select(
            "enqueuedtime", "datecolumn", "data.transaction.quantity"
        )
    ) == to_multiset(
        (*expected_time_and_date, 6),
        (*expected_time_and_date, None),
        (*expected_time_and_date, None),
    )


@pytest.mark.parametrize("hot_customers", [NO_HOT_KEYS, HotKeys({}, {1: 2})])
def test_view_is_labeled_with_last_purchase_as_of_view_time_despite_crash(
    spark,
    purchase_hub,
    view_hub,
    purchases,
    views,
    table,
    tmp_path,
    checkpoint,
    hot_customers,
):
    purchase_times = recency.purchase_times_table(spark, str(tmp_path / "times"))
    seed_rows = [
        (1, timestamp_at(-50)),
        (2, timestamp_at(1000)),
        (None, timestamp_at(0)),
    ]
    recency.start_from(
        create_literal_df(spark, seed_rows, TABLE_SCHEMAS["stored_last_transactions"]),
        purchase_times,
    )
    purchase_hub.send(purchase(5, customer=2), purchase(5, customer=None))
    view_hub.send(view(9), view(10), view(10, customer=None))
    purchase_hub.send(purchase(10), purchase(11), purchase(500, customer=3))
    view_hub.send(view(500, customer=4))
    purchase_hub.send(purchase(HOUR))
    view_hub.send(view(999), view(999, customer=2), view(1000, customer=2), view(HOUR))
    injector = CrashInjector()
    injector.crash_after(table, commits=3)
    injector.drain(
        recency.label_views(purchases, views, purchase_times, table, hot_customers),
        checkpoint,
    )
    purchase_hub.send(purchase(HOUR))
    view_hub.send(view(HOUR))
    recency.label_views(purchases, views, purchase_times, table, hot_customers).drain(
        checkpoint
    )
    expected = [
        (1, 9, -50),
        (1, 10, 10),
        (None, 10, None),
        (4, 500, None),
        (1, 999, 11),
        (2, 999, 5),
        (2, 1000, 1000),
    ]
    assert rows_of(
        table.read().select("customerid", "view_time", "last_purchase")
    ) == to_multiset(
        *[
            (
                customer,
                timestamp_at(viewed_at),
                purchased_at and timestamp_at(purchased_at),
            )
            for customer, viewed_at, purchased_at in expected
        ]
    )


def test_erasure_is_atomic_and_rewrites_only_affected_parts(
    spark, purchase_hub, tmp_path, monkeypatch
):
    malformed_messages = [
        make_message(1, b"broken on purpose") | {"partitionkey": key}
        for key in ("7", "07", None)
    ]
    purchase_hub.send(
        purchase(0, customer=7),
        purchase(0, customer=8),
        *malformed_messages,
        purchase(48 * HOUR, customer=8),
    )
    raw_table = ingest.raw_table(spark, str(tmp_path / "raw"))
    raw_table.create(ingest.to_raw_rows(purchase_hub.archived()))
    affected_part, unaffected_part = raw_table.snapshot().parts
    requests_df = create_literal_df(spark, [(7,), (7,), (None,)], "customerid LONG")

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Files, "publish", lambda *_: 1 / 0)
        erase_customers(raw_table, requests_df)
    assert raw_table.read().count() == 6
    superseded_paths = erase_customers(raw_table, requests_df)
    assert rows_of(raw_table.read().select("sequencenumber")) == to_multiset(
        (1,), (3,), (4,), (5,)
    )
    assert (
        raw_table.path(affected_part) in superseded_paths
        and unaffected_part in raw_table.snapshot().parts
    )
    snapshot_after_erasure = raw_table.snapshot()
    assert (
        erase_customers(raw_table, requests_df) == superseded_paths
        and raw_table.snapshot() == snapshot_after_erasure
    )


def test_erasing_upserted_row_does_not_restore_previous_version(spark, tmp_path):
    transactions = upserts.transaction_table(spark, str(tmp_path))
    schema = TABLE_SCHEMAS["stored_transactions"]
    transactions.create(
        create_literal_df(
            spark,
            [
                (1, 8, 0, timestamp_at(0)),
                (2, 7, 0, timestamp_at(0)),
                (3, None, 0, timestamp_at(0)),
            ],
            schema,
        )
    )
    transactions.merge(
        create_literal_df(
            spark, [(1, 7, 0, timestamp_at(1)), (2, 8, 0, timestamp_at(1))], schema
        )
    )
    erase_customers(transactions, create_literal_df(spark, [(7,)], "customerid LONG"))
    assert rows_of(
        transactions.scan(transactions.snapshot()).select(schema.names[:2])
    ) == to_multiset((2, 8), (3, None))


def test_progress_log_records_every_batch_beyond_recent_progress_limit(
    spark, purchase_hub, table, tmp_path, checkpoint
):
    for seconds in range(7):
        purchase_hub.send(purchase(seconds))
    with forced_settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "3"}):
        progress_log = ProgressLog(spark, str(tmp_path / "progress"))
        append_to(purchase_hub.open(), table).drain(checkpoint, progress_log)
    assert rows_of(progress_log.read().select("batch_no", "input_rows")) == to_multiset(
        *[(batch_id, 1) for batch_id in range(7)]
    )


def test_non_injected_failure_propagates_and_stops_other_queries(
    spark, purchase_hub, tmp_path
):
    def fail(*_):
        raise OSError("made-up outage")

    purchase_hub.send(purchase(0))
    failing_job, healthy_job = (
        for_each_batch(purchase_hub.open(), batch_fn)
        for batch_fn in (fail, lambda *_: None)
    )
    with pytest.raises(StreamingQueryException, match="outage"):
        CrashInjector().drain(failing_job, str(tmp_path / "failing"))
    with pytest.raises(StreamingQueryException, match="outage"):
        await_queries(
            [
                healthy_job.start(str(tmp_path / "healthy")),
                failing_job.start(str(tmp_path / "failing")),
            ]
        )
    assert spark.streams.active == []
    assert (
        spark.conf.get("spark.sql.streaming.checkpointFileManagerClass", None) is None
    )


def test_latest_status_distinguishes_stalled_lagging_and_idle_jobs(spark):
    now = datetime.now(UTC)
    jobs = [
        ("caught_up", timestamp_at(0), 0),
        ("stalled", timestamp_at(0), 5),
        ("behind", now, 10**6),
        ("running", now, 5),
    ]
    batches = [
        (status, 1, started_at, 1000, 100, 0, 0, 0, backlog)
        for status, started_at, backlog in jobs
    ]
    batches.append(("caught_up", 0, timestamp_at(-2), 1000, 100, 0, 0, 0, 100))
    status_df = latest_status(
        progress_report(create_literal_df(spark, batches, BATCH_RECORD_SCHEMA))
    )
    assert rows_of(status_df.select("job", "status", "rows_per_second")) == to_multiset(
        *[(job[0], job[0], 100) for job in jobs]
    )


def test_offset_lag_is_computed_from_broker_offsets():
    broker_source = {
        "latestOffset": {"topic": {"0": 50, "1": 9}},
        "endOffset": {"topic": {"0": 20, "1": 9}},
    }
    file_source = {"latestOffset": None, "endOffset": {"logOffset": 3}}
    assert (
        get_offset_lag([broker_source, broker_source]),
        get_offset_lag([broker_source, file_source]),
    ) == (60, None)

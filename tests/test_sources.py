"""Tests for hub sources, archive replay, schema inference from samples, and territory list parsing."""

from __future__ import annotations

import itertools
import json
import os
from contextlib import closing

import pytest
from pyspark.sql import functions as F

from tests.comparing import to_multiset, rows_of
from tests.feeding import timestamp_at, purchase
from tillstream.messages import ENVELOPE_SCHEMA, PAYLOAD_SCHEMAS, TRANSACTION
from tillstream.session import create_literal_df
from tillstream.sources.hub import LATEST, HubSource, eventhubs_envelope, kafka_envelope
from tillstream.sources.replay import Replay
from tillstream.sources.samples import sample_fields, infer_sample_schemas
from tillstream.sources.territories import (
    parse_uploads,
    read_territory_file,
    read_uploads,
)
from tillstream.streaming.sinks import for_each_batch


def collect_batches(stream, checkpoint) -> list[list]:
    batches = []
    for_each_batch(
        stream, lambda batch_df, _: batches.append(batch_df.collect())
    ).drain(checkpoint)
    return batches


@pytest.mark.parametrize(
    ("settings", "sizes"),
    [
        ({"events_per_file": 3}, [6, 6, 3]),
        ({}, [3] * 5),
        ({"max_bytes_per_trigger": 1 << 20}, [15]),
    ],
)
def test_file_source_respects_rate_limit(
    spark, purchase_hub, checkpoint, settings, sizes
):
    for _ in range(5):
        purchase_hub.send(*[purchase(0)] * 3)
    stream = HubSource(
        TRANSACTION, str(purchase_hub.folder), max_events_per_trigger=7, **settings
    ).open(spark)
    assert [len(batch) for batch in collect_batches(stream, checkpoint)] == sizes


def test_start_latest_skips_backlog_and_resumes_from_checkpoint(
    spark, purchase_hub, checkpoint
):
    def read_sequence_numbers() -> list[int]:
        stream = HubSource(TRANSACTION, str(purchase_hub.folder), start=LATEST).open(
            spark, checkpoint
        )
        return sorted(
            row.sequencenumber
            for batch in collect_batches(stream, checkpoint)
            for row in batch
        )

    purchase_hub.send(purchase(50), purchase(60))
    # Deliberately corrupt, so any attempt to read the backlog fails.
    (purchase_hub.folder / "backlog.parquet").write_text("no Parquet")
    assert read_sequence_numbers() == []
    purchase_hub.send(purchase(10))
    purchase_hub.send(purchase(70))
    assert read_sequence_numbers() == [2, 3]
    os.utime(purchase_hub.send(purchase(80)), (1, 1))
    assert read_sequence_numbers() == [4]


def test_broker_settings_map_to_connector_options(monkeypatch):
    # A dummy value, not a real credential.
    monkeypatch.setenv("HUB_CONNECTION", "placeholder")
    secrets = {"eventhubs.connectionString": "HUB_CONNECTION"}
    hub = HubSource(TRANSACTION, format="eventhubs", start=LATEST, secrets=secrets)
    options = hub.connector_options()
    assert options[
        "eventhubs.connectionString"
    ] == "placeholder" and "placeholder" not in repr(hub)
    assert options["maxEventsPerTrigger"] == "100"
    assert json.loads(options["eventhubs.startingPosition"])["offset"] == "@latest"

    options = HubSource(
        TRANSACTION, format="kafka", max_events_per_trigger=5
    ).connector_options()
    expected = {
        "subscribe": TRANSACTION,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }
    assert options.items() >= expected.items()


@pytest.mark.parametrize(
    "settings",
    [{}, {"path": "p", "start": "now"}, {"path": "p", "max_events_per_trigger": 0}],
)
def test_invalid_stream_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        HubSource(TRANSACTION, **settings)


def test_kafka_and_eventhubs_produce_same_envelope(spark):
    kafka_df = spark.sql(
        """SELECT binary('k') AS key, binary('{}') AS value, 2 AS partition, 7L AS offset, 't' AS topic,
                  timestamp_seconds(5) AS timestamp, 1 AS timestampType,
                  array(named_struct('key', 'publisher', 'value', binary('web-01'))) AS headers"""
    )
    eventhubs_df = spark.sql(
        """SELECT 'k' AS partitionKey, binary('{}') AS body, '2' AS partition, '7' AS offset, 7L AS sequenceNumber,
                  timestamp_seconds(5) AS enqueuedTime, 'web-01' AS publisher, map('publisher', 'web-01') AS properties,
                  map('topic', 't', 'timestampType', '1') AS systemProperties"""
    )
    from_kafka = kafka_envelope(kafka_df)
    from_eventhubs = eventhubs_envelope(eventhubs_df)
    assert (
        from_kafka.schema.simpleString()
        == from_eventhubs.schema.simpleString()
        == ENVELOPE_SCHEMA.simpleString()
    )
    assert (
        from_kafka.drop("deliveredtime").collect()
        == from_eventhubs.drop("deliveredtime").collect()
    )


def test_replayed_hubs_stay_ordered_rate_limited_and_in_sync(spark, checkpoint):
    # One hub peaks early and the other late, so reading both at the same rate would misalign their event times.
    messages_df = spark.range(1200).selectExpr(
        "IF((id % 6 = 0) = (id < 600), 'late', 'early') AS entity",
        "id AS sequencenumber",
    )
    with closing(
        Replay(spark, ["early", "late"], 1200, max_events_per_trigger=300)
    ) as replay:
        replay.deliver(
            messages_df.orderBy(F.xxhash64("sequencenumber")), ["sequencenumber"]
        )
        early, late = (replay.source(entity).open(spark) for entity in replay.entities)
        batches = [
            sorted(row.sequencenumber for row in batch)
            for batch in collect_batches(early.union(late), checkpoint)
        ]
    assert list(itertools.chain(*batches)) == list(range(1200))
    assert max(map(len, batches)) <= 300


@pytest.mark.parametrize("order", [(), ("sequencenumber",)])
def test_replay_respects_rate_limit_with_heavily_duplicated_message(
    spark, checkpoint, order
):
    messages_df = spark.range(0, 90, 1, 2).selectExpr(
        "'hub' AS entity", "IF(id % 3 = 0, id, 40) AS sequencenumber"
    )
    with closing(Replay(spark, ["hub"], 90, max_events_per_trigger=20)) as replay:
        replay.deliver(messages_df, order)
        stream = replay.source("hub").open(spark)
        batches = [
            sorted(row.sequencenumber for row in batch)
            for batch in collect_batches(stream, checkpoint)
        ]
    sequence_numbers = list(itertools.chain(*batches))
    assert len(sequence_numbers) == 90 and max(map(len, batches)) <= 20
    assert sequence_numbers == sorted(sequence_numbers) or not order


def test_schemas_are_inferred_from_multiline_samples(spark, tmp_path):
    nested = '{\n "a": {"Whole": 1, "long": 12345678901234567890, "real": 1.0, "power": 1e3,\n "b": {"yes": true}},'
    samples = [
        ("nested", nested + ' "list": [1], "nothing": null}'),
        ("cut", '{"a": '),
        ("list", "[{}]"),
    ]
    samples_df = create_literal_df(spark, samples, "entity STRING, sampletext STRING")
    assert {
        entity: schema.simpleString()
        for entity, schema in infer_sample_schemas(samples_df).items()
    } == {
        "nested": "struct<a:struct<Whole:bigint,b:struct<yes:boolean>,long:decimal(20,0),power:double,real:double>,"
        "list:array<bigint>,nothing:string>"
    }
    assert dict(sample_fields(samples_df).drop("entity").collect()) == {
        "a.Whole": "bigint",
        "a.long": "bigint",
        "a.real": "double",
        "a.power": "double",
        "a.b.yes": "boolean",
        "list": "array",
        "nothing": "string",
    }

    sample_path = tmp_path / "sample.json"
    sample_path.write_text(json.dumps(json.loads(purchase(0)["body"]), indent=2))
    inferred = HubSource(TRANSACTION, "unused", sample=str(sample_path)).payload_schema(
        spark
    )
    assert set(inferred[TRANSACTION].dataType) == set(
        PAYLOAD_SCHEMAS[TRANSACTION][TRANSACTION].dataType
    )


def test_parsed_territory_upload_matches_direct_file_read(spark, tmp_path):
    text = 'territory|state\r\n"A|B"|01\r\n\r\n Süd, Ost |02|surplus\r\n|03\r\nalone'
    (tmp_path / "list.txt").write_bytes(text.encode())
    expected = to_multiset(
        ("01", "A|B"), ("02", " Süd, Ost "), ("03", None), (None, "alone")
    )
    assert (
        rows_of(read_territory_file(spark, str(tmp_path)).select("state", "territory"))
        == expected
    )
    uploads_df = read_uploads(spark, str(tmp_path))
    assert rows_of(parse_uploads(uploads_df).drop("filename")) == expected
    assert (
        uploads_df.filter(F.col("uploadedtime") > F.lit(timestamp_at(0)))
        .first()
        .filename
        == "list.txt"
    )
    assert (
        dict(read_territory_file(spark, str(tmp_path), infer_types=True).dtypes)[
            "state"
        ]
        == "int"
    )

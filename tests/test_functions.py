"""Tests for payload decoding and date/time functions."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.comparing import to_multiset, rows_of
from tillstream.functions.clock import hour_of_day, local_date, utc_date, utc_hour
from tillstream.functions.payload import body_text, decode
from tillstream.jobs.cleansing import validate
from tillstream.jobs.ingest import to_raw_rows
from tillstream.messages import decode_purchases
from tillstream.reports.drift import schema_drift
from tillstream.session import create_literal_df

NULL_FIELDS = (None, None, None, None, None)
VALID_JSON_FIELDS = (
    b'"transactionid":1,"customerid":2,"itemid":3,"state":"CA","totalsaleamount":4.5'
)

# Synthetic message bodies, most deliberately corrupted, with the expected fields and validation outcome.
BODY_CASES = [
    (b'{"transaction":{%b}}' % VALID_JSON_FIELDS, (1, 2, 3, "CA", 4.5), "accepted"),
    (
        b' {\n "x": [1], "transaction" : {"note":"\\"itemid\\":9", %b}\r\n}\n'
        % VALID_JSON_FIELDS,
        (1, 2, 3, "CA", 4.5),
        "accepted",
    ),
    (
        b'{"transaction":{%b,"itemid":8,"totalsaleamount":-2}}' % VALID_JSON_FIELDS,
        (1, 2, 8, "CA", -2.0),
        "accepted",
    ),
    (
        b'{"transaction":{%b,"state":null}}' % VALID_JSON_FIELDS,
        (1, 2, 3, None, 4.5),
        "bad_state",
    ),
    (
        b'{"transaction":{%b,"itemid":"3"}}' % VALID_JSON_FIELDS,
        (1, 2, None, "CA", 4.5),
        "bad_itemid",
    ),
    (
        b'{"transaction":{%b,"totalsaleamount":"4.5"}}' % VALID_JSON_FIELDS,
        (1, 2, 3, "CA", None),
        "bad_amount",
    ),
    (
        b'{"transaction":{"transactionid":"1","customerid":2.0,"itemid":1e2}}',
        NULL_FIELDS,
        "bad_transactionid",
    ),
    (
        b'{"transaction":{"transactionid":9007199254740993}}',
        (2**53 + 1, None, None, None, None),
        "bad_customerid",
    ),
    (
        b'{"transaction":{"transactionid":9223372036854775808,"itemid":true}}',
        NULL_FIELDS,
        "bad_transactionid",
    ),
    (
        b'{"transaction":{"customerid":{"itemid":7},"totalsaleamount":true}}',
        NULL_FIELDS,
        "bad_transactionid",
    ),
    (
        b'{"transaction":{"state":12,"totalsaleamount":"NaN"}}',
        (None, None, None, "12", None),
        "bad_transactionid",
    ),
    (
        b'{"transaction":{"state":["a"],"totalsaleamount":1e3}}',
        (None, None, None, '["a"]', 1e3),
        "bad_transactionid",
    ),
    (
        b'{"transaction":{"state":"C\xffA"}}',
        (None, None, None, "C�A", None),
        "bad_transactionid",
    ),
    (b'{"transaction":{"ItemId":3}}', NULL_FIELDS, "bad_transactionid"),
    (b'{"Transaction":{%b}}' % VALID_JSON_FIELDS, NULL_FIELDS, "no_transaction"),
    (b'{"transaction":[{%b}]}' % VALID_JSON_FIELDS, NULL_FIELDS, "no_transaction"),
    (b'{"transaction":null}', NULL_FIELDS, "no_transaction"),
    (
        b'{"transaction":{%b},"transaction":5}' % VALID_JSON_FIELDS,
        NULL_FIELDS,
        "no_transaction",
    ),
    (
        b'{"transaction":{%b},"transaction":"{}"}' % VALID_JSON_FIELDS,
        NULL_FIELDS,
        "no_transaction",
    ),
    (
        b'{"transaction":5,"transaction":{%b}}' % VALID_JSON_FIELDS,
        (1, 2, 3, "CA", 4.5),
        "accepted",
    ),
    (
        b'{"transaction":{%b,"itemid":[{"a":1,"a":2}]}}' % VALID_JSON_FIELDS,
        (1, 2, None, "CA", 4.5),
        "bad_itemid",
    ),
    (
        b'{"transaction":{"itemid":"","state":{"a":"\\""}}}',
        (*NULL_FIELDS[:3], '{"a":"\\""}', None),
        "bad_transactionid",
    ),
    (b'{"transaction":{%b}},"x":1' % VALID_JSON_FIELDS, NULL_FIELDS, "malformed_json"),
    (
        b'{"transaction":{%b}},"complete":true} junk' % VALID_JSON_FIELDS,
        NULL_FIELDS,
        "malformed_json",
    ),
    (b'{"transaction":{%b}},{}' % VALID_JSON_FIELDS, NULL_FIELDS, "malformed_json"),
    (
        b'{"transaction":{%b}},{}]} junk' % VALID_JSON_FIELDS,
        NULL_FIELDS,
        "malformed_json",
    ),
    (
        b'{"transaction":{%b}},{}],"x":[1' % VALID_JSON_FIELDS,
        NULL_FIELDS,
        "malformed_json",
    ),
    (
        b'{"transaction":{%b,"state":"a\\qb"}}' % VALID_JSON_FIELDS,
        NULL_FIELDS,
        "malformed_json",
    ),
    (
        b'{"transaction":{%b,"itemid":03}}' % VALID_JSON_FIELDS,
        NULL_FIELDS,
        "malformed_json",
    ),
    (b'"text"', NULL_FIELDS, "malformed_json"),
    (b'{"transaction":{%b}' % VALID_JSON_FIELDS, NULL_FIELDS, "malformed_json"),
    (b'{"transaction":{%b}}}' % VALID_JSON_FIELDS, NULL_FIELDS, "malformed_json"),
    (
        b'{"transaction":{%b}} trailing' % VALID_JSON_FIELDS,
        NULL_FIELDS,
        "malformed_json",
    ),
    (b'[{"transaction":{%b}}]' % VALID_JSON_FIELDS, NULL_FIELDS, "malformed_json"),
    (b"{'transaction':{'itemid':3}}", NULL_FIELDS, "malformed_json"),
    (b"null", NULL_FIELDS, "malformed_json"),
    (b" ", NULL_FIELDS, "malformed_json"),
    (b"", NULL_FIELDS, "empty_body"),
    (None, NULL_FIELDS, "empty_body"),
]


@pytest.fixture(scope="module")
def bodies(spark):
    return create_literal_df(
        spark, [(body,) for body, _, _ in BODY_CASES], "body BINARY"
    )


def test_decode_nulls_invalid_fields_and_preserves_all_rows(bodies):
    assert rows_of(decode_purchases(bodies)) == to_multiset(
        *[(body, *fields) for body, fields, _ in BODY_CASES]
    )


def test_decoding_selected_fields_matches_full_decode(bodies):
    fields = ["state", "itemid"]
    assert rows_of(decode_purchases(bodies, fields)) == rows_of(
        decode_purchases(bodies).select("body", *fields)
    )


def test_validate_reports_first_failed_check(bodies):
    outcomes_df = validate(bodies).select("body", "outcome")
    assert rows_of(outcomes_df) == to_multiset(
        *[(body, outcome) for body, _, outcome in BODY_CASES]
    )


def test_schema_drift_handles_duplicate_keys_in_nested_object(spark):
    body = b'{"transaction":{"itemid":"x","itemid":3,"meta":{"a":1,"a":2},"note":"{","gone":null,"on":false}}'
    envelope_exprs = [
        "0 AS partitionid",
        "0 AS sequencenumber",
        "now() AS enqueuedtime",
    ]
    hub_df = create_literal_df(spark, [(body,)], "body BINARY").selectExpr(
        "body", *envelope_exprs
    )
    samples_df = create_literal_df(
        spark,
        [("transaction", '{"transaction":{"itemid":1}}')],
        "entity STRING, sampletext STRING",
    )
    assert rows_of(
        schema_drift({"transaction": hub_df}, samples_df).select(
            "field_name", "json_type", "in_sample"
        )
    ) == to_multiset(
        ("itemid", "number", True),
        ("meta", "object", False),
        ("note", "string", False),
        ("gone", "null", False),
        ("on", "boolean", False),
    )


def test_to_raw_rows_decodes_expected_fields(bodies):
    raw_df = to_raw_rows(bodies.withColumn("enqueuedtime", F.current_timestamp()))
    assert rows_of(raw_df.select("body", "data.transaction.*")) == to_multiset(
        *[(body, *fields) for body, fields, _ in BODY_CASES]
    )


def test_decode_preserves_arrays_and_booleans_when_another_field_has_wrong_type(spark):
    schema = StructType.fromDDL(
        "sale STRUCT<id BIGINT, tags ARRAY<STRING>, gift BOOLEAN>"
    )
    rows = [
        (b'{"sale":{"id":"1","tags":["a"],"gift":true}}',),
        (b'{"sale":{"id":2,"tags":"a","gift":"true"}}',),
    ]
    decoded_df = decode(
        create_literal_df(spark, rows, "body BINARY"), "sale", schema
    ).drop("body")
    assert list(map(tuple, decoded_df.orderBy("id").collect())) == [
        (None, ["a"], True),
        (2, None, None),
    ]


def test_long_strings_are_decoded_without_truncation(spark):
    state = "é🎁" * 100_000
    body = ('{"transaction":{"state":"%s","itemid":3}}' % state).encode()
    df = create_literal_df(spark, [(body,), (b"\xff!",)], "body BINARY")
    assert rows_of(
        decode_purchases(df).select("state", "itemid", body_text())
    ) == to_multiset((state, 3, body.decode()), (None, None, "�!"))


@pytest.mark.parametrize(
    ("time", "store_date"),
    [
        (datetime(2024, 11, 3, 3, 59, 59, 999_999, UTC), date(2024, 11, 2)),
        (datetime(2024, 11, 3, 4, 0, tzinfo=UTC), date(2024, 11, 3)),
        (datetime(2024, 11, 4, 4, 59, tzinfo=UTC), date(2024, 11, 3)),
        (datetime(1969, 12, 31, 23, 30, tzinfo=UTC), date(1969, 12, 31)),
    ],
)
def test_date_and_hour_functions_ignore_session_time_zone(spark, time, store_date):
    df = create_literal_df(spark, [(time,)], "t TIMESTAMP")
    assert rows_of(
        df.select(utc_date("t"), utc_hour("t"), hour_of_day("t"), local_date("t"))
    ) == to_multiset(
        (
            time.date(),
            time.replace(minute=0, second=0, microsecond=0),
            time.hour,
            store_date,
        )
    )

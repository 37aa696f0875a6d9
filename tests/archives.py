"""Generator for a small synthetic archive with a high rate of edge cases.

Timestamps are coarse-grained, so ties and gaps of exactly one window are frequent. Keys are skewed: one customer,
one item and one transaction id each cover about a third of the rows. The malformed bodies are intentional.
"""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.feeding import write_parquet
from tillstream.sources.archive import TABLE_SCHEMAS

# Traffic bursts 72 and 24 hours apart, spanning the drills' stop times, the DST change and the training cutoff.
_PERIOD_STARTS = [
    datetime(2024, 10, 29, 23, 55, tzinfo=UTC),
    datetime(2024, 11, 1, 23, 55, tzinfo=UTC),
    datetime(2024, 11, 2, 0, 30, tzinfo=UTC),
    datetime(2024, 11, 3, 5, 55, tzinfo=UTC),
    datetime(2024, 11, 3, 23, 55, tzinfo=UTC),
    datetime(2024, 11, 4, 23, 55, tzinfo=UTC),
    datetime(2024, 11, 6, 12, 0, tzinfo=UTC),
]
_MALFORMED_BODIES = [
    None,
    b"",
    b"  ",
    b"ping",
    b"[1]",
    b"7",
    b'{"transaction":{"itemid":1',
    b'{"transaction":null}',
    b"{}",
]
_STATES = ["CA", "CA", "CA", "NY", "NY", "MO", "NV", "ca", "CA ", "", "ZZ", 'Ñ|"', None]
_TERRITORIES = [
    ("CA", "West"),
    ("CA", "West"),
    ("NY", "East, upper"),
    ("MO", "East, upper"),
    ("MO", "Plains"),
    ("NV", None),
    (None, "Offshore"),
    (None, None),
    ("", "Blank"),
    ('Ñ|"', "Señal"),
]
_TERRITORIES_WITH_NULLS = [
    ("CA", "West"),
    ("CA", None),
    ("ny", "East"),
    ("MO", "No Territory"),
    ("NV", None),
    (None, "X"),
]
_UPLOADS = [
    (
        "a.txt",
        _PERIOD_STARTS[0] + timedelta(minutes=5),
        'state|territory\nCA|West\n\n   \nNY|"East|North"|x\nNV|\nMO',
    ),
    ("b.txt", _PERIOD_STARTS[3], "state|territory\r\nCA|Lost to the tie\r\n"),
    (
        "c.txt",
        _PERIOD_STARTS[3],
        'state|territory\r\nCA| Coast \r\nCA|Señal, Sur\r\n|Offshore\r\n#MO|""\r\n',
    ),
    ("d.txt", _PERIOD_STARTS[6], "state|territory"),
]
_SAMPLE_PAYLOADS = {
    "transaction": {
        "transactionid": 1,
        "customerid": 2,
        "itemid": 3,
        "state": "CA",
        "totalsaleamount": 4.5,
    },
    "itemview": {"customerid": 2, "itemid": 3},
}


def write_edge_case_archive(
    archive_dir: Path, seed: int = 0, purchases: int = 500, views: int = 700
) -> None:
    rng = random.Random(seed)
    stored_times = [
        _PERIOD_STARTS[0] - timedelta(hours=hours) for hours in (0, 1, 72, 500, -9000)
    ]
    stored_transactions = [
        (
            _random_id(rng, 300),
            _random_id(rng, 40),
            _random_id(rng, 12),
            rng.choice(stored_times),
        )
        for _ in range(purchases // 4)
    ]
    customers = [None, *range(0, 60, 2)] if purchases else []
    tables = {
        "stored_transactions": stored_transactions + stored_transactions[:5],
        "stored_last_transactions": [
            (customer, rng.choice(stored_times)) for customer in customers
        ],
        "territories": _TERRITORIES,
        "territories_with_gaps": _TERRITORIES_WITH_NULLS,
        "territory_files": _UPLOADS,
        "message_samples": [
            (entity, json.dumps({entity: fields}, indent=2))
            for entity, fields in _SAMPLE_PAYLOADS.items()
        ],
    }
    records = {
        name: [dict(zip(TABLE_SCHEMAS[name].names, row)) for row in rows]
        for name, rows in tables.items()
    }
    records["transaction_hub"] = _generate_hub_rows(rng, "transaction", purchases)
    records["itemview_hub"] = _generate_hub_rows(rng, "itemview", views)
    for name, rows in records.items():
        write_parquet(archive_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])


def _random_id(rng: random.Random, cardinality: int) -> int | None:
    return rng.choices([0, rng.randrange(cardinality), 1 << 40, None], [33, 60, 3, 4])[
        0
    ]


def _random_body(rng: random.Random, entity: str) -> bytes | None:
    if rng.random() < 0.06:
        return rng.choice(_MALFORMED_BODIES)
    fields = {"customerid": _random_id(rng, 40), "itemid": _random_id(rng, 12)}
    if entity == "transaction":
        amount = rng.choice([12.5, 12.5, 3, 0, -4.25, 1250.0, None])
        fields |= {
            "transactionid": _random_id(rng, 300),
            "state": rng.choice(_STATES),
            "totalsaleamount": amount,
        }
    if rng.random() < 0.08:
        fields[rng.choice(list(fields))] = rng.choice(["7", 7.5, True])
    if rng.random() < 0.08:
        fields |= {
            "quantity": rng.choice([2, "2"]),
            "giftnote": '"itemid": 5 \\ \n 🎁',
            "tags": [{"a": 1}],
        }
    return json.dumps({entity: fields}, indent=rng.choice([None, None, 1])).encode()


def _generate_hub_rows(
    rng: random.Random, entity: str, num_messages: int
) -> list[dict]:
    messages = []
    for _ in range(num_messages):
        if messages and rng.random() < 0.15:
            enqueued_time, body = rng.choice(messages)
            messages.append(
                (
                    enqueued_time
                    + timedelta(seconds=rng.choice([0, 30, 300, 600, 600.001, 1800])),
                    body,
                )
            )
        else:
            seconds = rng.randrange(60) * 10 + rng.choice([0, 0, 0, 0, 0.001])
            messages.append(
                (
                    rng.choice(_PERIOD_STARTS) + timedelta(seconds=seconds),
                    _random_body(rng, entity),
                )
            )
    rows, sequence_numbers = [], Counter()
    for enqueued_time, body in sorted(messages, key=lambda message: message[0]):
        partition = rng.randrange(3)
        sequence_numbers[partition] += rng.choices([1, 3, 40_000], [90, 8, 2])[0]
        row = {
            "sequencenumber": sequence_numbers[partition],
            "partitionid": partition,
            "huboffset": str(sequence_numbers[partition] * 100),
            "enqueuedtime": enqueued_time,
            "deliveredtime": enqueued_time
            + timedelta(
                seconds=rng.choices([0, 10, -1, 40, 200_000], [50, 30, 5, 8, 7])[0]
            ),
            "publisher": rng.choice(["web-01", "app-01", "till-01", None]),
            "body": body,
        }
        rows += [row] * rng.choices([1, 2, 9], [93, 6, 1])[0]
    rng.shuffle(rows)
    return rows

"""Synthetic message builders and a file-backed fake event hub for tests."""

from __future__ import annotations

import itertools
import json
import os
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.messages import ENVELOPE_SCHEMA
from tillstream.sources.hub import HubSource

START = datetime(2024, 1, 1, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def purchase(seconds: float, customer=1, item=1, state="CA", amount=1.0, id=1) -> dict:
    fields = {
        "transactionid": id,
        "customerid": customer,
        "itemid": item,
        "state": state,
        "totalsaleamount": amount,
    }
    return make_message(seconds, json.dumps({"transaction": fields}).encode())


def view(seconds: float, customer=1, item=9) -> dict:
    return make_message(
        seconds,
        json.dumps({"itemview": {"customerid": customer, "itemid": item}}).encode(),
    )


def make_message(seconds: float, body: bytes | None) -> dict:
    return {
        "enqueuedtime": timestamp_at(seconds),
        "deliveredtime": timestamp_at(seconds),
        "body": body,
    }


def write_parquet(path: Path, rows: list[dict], schema: StructType) -> None:
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


class FakeEventHub:
    """A file-backed event hub where each ``send`` call produces one micro-batch."""

    def __init__(self, spark: SparkSession, entity: str, folder: Path):
        self.folder = folder
        self._spark, self._entity = spark, entity
        self._numbers = itertools.count()
        self._clock = itertools.count(int(time.time()))
        folder.mkdir()

    def send(self, *messages: dict) -> Path:
        rows = [
            {
                "partitionid": 0,
                "sequencenumber": next(self._numbers),
                "huboffset": "0",
                **m,
            }
            for m in messages
        ]
        mtime = next(self._clock)
        temp_path = self.folder / "_draft"
        write_parquet(temp_path, rows, ENVELOPE_SCHEMA)
        os.utime(temp_path, (mtime, mtime))
        return temp_path.rename(self.folder / f"{mtime}.parquet")

    def open(self) -> DataFrame:
        return HubSource(
            self._entity, str(self.folder), max_events_per_trigger=1, events_per_file=1
        ).open(self._spark)

    def archived(self) -> DataFrame:
        return self._spark.read.schema(ENVELOPE_SCHEMA).parquet(str(self.folder))

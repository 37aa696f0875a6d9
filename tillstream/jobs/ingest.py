"""Ingestion into the raw table, which stores each original message and its decoded payload, partitioned by date."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillstream.functions.clock import STORE_ZONE, utc_date
from tillstream.functions.payload import body_text, decode, with_parsed_json
from tillstream.messages import (
    ID_FIELDS,
    MESSAGE_KEY,
    PAYLOAD_SCHEMAS,
    TRANSACTION,
    record,
)
from tillstream.streaming.runner import Job
from tillstream.streaming.sinks import append_to, to_files
from tillstream.tables.table import Snapshot, Table
from tillstream.workspace import materialize

# Skip dictionary encoding for high-cardinality columns: Parquet would build each dictionary only to discard it.
_HIGH_CARDINALITY_COLUMNS = (
    "sequencenumber",
    "huboffset",
    "deliveredtime",
    "enqueuedtime",
    "enqueuedtime_utc",
    "body",
    "json",
)
_WRITE_OPTIONS = {
    f"parquet.enable.dictionary#{column}": "false"
    for column in _HIGH_CARDINALITY_COLUMNS
}


def raw_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, folder, partition_by="datecolumn", write_options=_WRITE_OPTIONS)


def to_raw_rows(
    messages: DataFrame,
    schema: StructType = PAYLOAD_SCHEMAS[TRANSACTION],
    time_zone: str = STORE_ZONE,
) -> DataFrame:
    """Convert message envelopes to raw table rows, with the body text in ``json`` and its parsed form in ``data``.

    ``datecolumn`` is the UTC date, while ``enqueuedtime`` is converted to local time in ``time_zone``,
    so their dates differ every evening. Local time repeats an hour when daylight saving time ends,
    so use ``enqueuedtime_utc`` to order messages.
    """
    raw_df = messages.select(
        *[name for name in messages.columns if name != "enqueuedtime"],
        F.col("enqueuedtime").alias("enqueuedtime_utc"),
        body_text().alias("json"),
        F.from_utc_timestamp("enqueuedtime", time_zone).alias("enqueuedtime"),
        utc_date("enqueuedtime").alias("datecolumn"),
    )
    return with_parsed_json(raw_df, "json", schema)


def ingest_to_folder(
    messages: DataFrame,
    folder: str,
    schema: StructType = PAYLOAD_SCHEMAS[TRANSACTION],
    time_zone: str = STORE_ZONE,
    format: str = "parquet",
) -> Job:
    """Append all hub messages, including malformed and duplicate ones, to a folder that any Spark job can read."""
    return to_files(
        to_raw_rows(messages, schema, time_zone),
        folder,
        ["datecolumn"],
        format,
        **_WRITE_OPTIONS,
    )


def ingest(
    messages: DataFrame,
    table: Table,
    schema: StructType = PAYLOAD_SCHEMAS[TRANSACTION],
    time_zone: str = STORE_ZONE,
) -> Job:
    """Like ``ingest_to_folder``, but write to a table that supports compaction, backfill, reparsing and erasure."""
    return append_to(to_raw_rows(messages, schema, time_zone), table)


def raw_to_purchases(raw_df: DataFrame) -> DataFrame:
    """Project raw rows to the purchase schema, so that purchase jobs can use the raw table as a source."""
    return raw_df.select(
        *MESSAGE_KEY,
        F.col("enqueuedtime_utc").alias("enqueuedtime"),
        "data.transaction.*",
    )


def backfill(messages: DataFrame, table: Table, time_zone: str = STORE_ZONE) -> None:
    """Idempotently append hub messages that are missing from the raw table.

    Stop ingestion while this runs, and pass only rows it has already moved past. Missing messages
    are identified by key alone; bodies are read only to copy the missing rows.
    """
    existing_rows = table.read()
    source_keys, existing_keys = (
        df.select(*MESSAGE_KEY).distinct() for df in (messages, existing_rows)
    )
    missing_keys = materialize(
        source_keys.join(existing_keys, list(MESSAGE_KEY), "anti"), "missing-messages"
    )
    if not missing_keys.isEmpty():
        missing_rows = messages.join(missing_keys, list(MESSAGE_KEY), "semi").select(
            messages.columns
        )
        table.append(
            to_raw_rows(missing_rows, existing_rows.schema["data"].dataType, time_zone)
        )


def compare_row_counts(table: Table, baseline: Snapshot) -> DataFrame:
    """Compare a raw table's current row counts with an earlier snapshot, per date and hub partition."""
    baseline_df = table.read(baseline).withColumn("now", F.lit(False))
    current_df = table.read().withColumn("now", F.lit(True))
    count_before = F.count_if(~F.col("now"))
    count_after = F.count_if("now")
    keys = ["datecolumn", "partitionid"]
    grouped = (
        baseline_df.select(*keys, "now")
        .union(current_df.select(*keys, "now"))
        .groupBy(*keys)
    )
    return grouped.agg(
        count_before.alias("rows_before"),
        (count_after - count_before).alias("rows_added"),
        count_after.alias("rows_after"),
    )


def widen_schema(
    schema: StructType, entity: str, new_fields: Mapping[str, DataType]
) -> StructType:
    """Return the payload schema with ``new_fields`` added to the entity's struct."""
    existing_fields = {field.name: field.dataType for field in schema[entity].dataType}
    return record(
        **{field.name: field.dataType for field in schema}
        | {entity: record(**existing_fields | dict(new_fields))}
    )


def reparse(table: Table, schema: StructType) -> None:
    """Reparse the raw table's stored JSON with a wider schema. Only ``data`` changes.

    Stop ingestion while this runs, then restart it with the wider schema.
    """
    snapshot = table.snapshot()
    table.commit(
        snapshot,
        with_parsed_json(table.read(snapshot).drop("data"), "json", schema),
        snapshot.parts,
    )


def to_timestamped_events(
    messages: DataFrame, entity: str, schema: StructType
) -> DataFrame:
    """Decode customer-item events into a schema common to both hubs, adding the batch's processing time."""
    return decode(messages, entity, schema, ID_FIELDS).select(
        F.lit(entity).alias("entity"),
        *MESSAGE_KEY,
        "enqueuedtime",
        *ID_FIELDS,
        F.current_timestamp().alias("processed_at"),
    )

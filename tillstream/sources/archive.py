"""Read a Parquet archive of both hubs' messages and their supporting tables."""

from __future__ import annotations

import math
from datetime import timedelta
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from tillstream.files import Files, get_input_paths
from tillstream.functions.clock import slot_start
from tillstream.functions.payload import decode, extract_integer_field
from tillstream.messages import (
    ENVELOPE_SCHEMA,
    ITEMVIEW,
    PAYLOAD_SCHEMAS,
    TRANSACTION,
    record,
)
from tillstream.operators.shards import HotKeys, plan_shards
from tillstream.session import shuffle_partitions
from tillstream.sources.hub import to_stream_glob
from tillstream.sources.samples import infer_sample_schemas

_TERRITORY_SCHEMA = record(state=StringType(), territory=StringType())

TABLE_SCHEMAS = {
    "transaction_hub": ENVELOPE_SCHEMA,
    "itemview_hub": ENVELOPE_SCHEMA,
    "stored_transactions": record(
        transactionid=LongType(),
        customerid=LongType(),
        itemid=LongType(),
        transactiontime=TimestampType(),
    ),
    "stored_last_transactions": record(
        customerid=LongType(), last_transaction=TimestampType()
    ),
    "territories": _TERRITORY_SCHEMA,
    "territories_with_gaps": _TERRITORY_SCHEMA,
    "territory_files": record(
        filename=StringType(), uploadedtime=TimestampType(), filetext=StringType()
    ),
    "message_samples": record(entity=StringType(), sampletext=StringType()),
}


class Archive:
    """Reads ``<folder>/<table>.parquet``, which may be a single file or a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def edition(self, name: str) -> tuple:
        """Return a fingerprint that changes when the table is replaced or a file is added or removed."""
        path = self.path(name)
        fs = Files(self.spark, path)
        return get_input_paths(self.table(name)), fs.usage(path), fs.modified(path)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream whose first micro-batch contains all rows."""
        return self.spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
            to_stream_glob(self.spark, self.path(name))
        )

    def hub(self, entity: str) -> DataFrame:
        return self.table(f"{entity}_hub")

    def hubs(self, *entities: str) -> DataFrame:
        """Union the envelopes of the given hubs (both by default), tagged with an ``entity`` column."""
        hub_dfs = (
            self.hub(name).withColumn("entity", F.lit(name))
            for name in entities or (TRANSACTION, ITEMVIEW)
        )
        return reduce(DataFrame.union, hub_dfs)

    def purchases(self, *fields: str) -> DataFrame:
        """Read the purchase hub and decode the given payload fields (all by default)."""
        return decode(
            self.hub(TRANSACTION), TRANSACTION, PAYLOAD_SCHEMAS[TRANSACTION], fields
        )

    def views(self, *fields: str) -> DataFrame:
        """Read the view hub and decode the given payload fields (all by default)."""
        return decode(self.hub(ITEMVIEW), ITEMVIEW, PAYLOAD_SCHEMAS[ITEMVIEW], fields)

    def hot_customers(
        self, slot_width: timedelta | None = None, batch_rows: float = math.inf
    ) -> HotKeys:
        """Find skewed customer keys that would overload one task, even when split into slots of ``slot_width``."""
        purchases, views = (
            self.hub(entity).select(
                "enqueuedtime", extract_integer_field(entity, "customerid")
            )
            for entity in (TRANSACTION, ITEMVIEW)
        )
        return hot_customers(purchases, views, slot_width, batch_rows)

    @cached_property
    def payload_schemas(self) -> dict[str, StructType]:
        """Each hub's payload schema, inferred from its sample document."""
        return infer_sample_schemas(self.table("message_samples"))


def hot_customers(
    purchases: DataFrame,
    views: DataFrame,
    slot_width: timedelta | None = None,
    batch_rows: float = math.inf,
) -> HotKeys:
    """Count rows per customer, and per time slot if ``slot_width`` is set, then plan shards for the skewed keys."""
    events = purchases.selectExpr("customerid", "enqueuedtime", "true AS leads")
    events = events.union(
        views.selectExpr("customerid", "enqueuedtime", "false AS leads")
    )
    slotted_df = events.withColumn(
        "slot", slot_start("enqueuedtime", slot_width) if slot_width else F.lit(0)
    )
    return plan_shards(
        slotted_df, "customerid", shuffle_partitions(purchases.sparkSession), batch_rows
    )

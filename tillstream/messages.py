"""Message schemas and decoding for the retailer's purchase and item view hubs, which share one envelope."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillstream.functions.payload import decode


def record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TRANSACTION = "transaction"
ITEMVIEW = "itemview"

ENVELOPE_SCHEMA = record(
    sequencenumber=LongType(),
    partitionid=LongType(),
    huboffset=StringType(),
    enqueuedtime=TimestampType(),
    deliveredtime=TimestampType(),
    publisher=StringType(),
    partitionkey=StringType(),
    userproperties=ArrayType(record(propkey=StringType(), propvalue=StringType())),
    systemproperties=MapType(StringType(), StringType()),
    body=BinaryType(),
)

# Deduplication key: these columns identify a message within one hub.
MESSAGE_KEY = ("partitionid", "sequencenumber")
# Sort keys for the order in which messages were enqueued by the hub and delivered from it.
ENQUEUE_ORDER = ("enqueuedtime", *MESSAGE_KEY)
DELIVERY_ORDER = ("deliveredtime", *MESSAGE_KEY)

# Payload field groups: customer and item ids, sale location and amount, and all fields a correction can update.
ID_FIELDS = ("customerid", "itemid")
SALE_FIELDS = ("state", "totalsaleamount")
TRANSACTION_VALUE_FIELDS = (*ID_FIELDS, *SALE_FIELDS)

# Default payload schemas, used when a job is not given a sample document.
PAYLOAD_SCHEMAS = {
    TRANSACTION: record(
        transaction=record(
            transactionid=LongType(),
            customerid=LongType(),
            itemid=LongType(),
            state=StringType(),
            totalsaleamount=DoubleType(),
        )
    ),
    ITEMVIEW: record(itemview=record(customerid=LongType(), itemid=LongType())),
}


def decode_purchases(
    messages: DataFrame,
    fields: Sequence[str] = (),
    schema: StructType = PAYLOAD_SCHEMAS[TRANSACTION],
) -> DataFrame:
    """Decode purchase messages, extracting the given payload ``fields`` (all by default) as columns."""
    return decode(messages, TRANSACTION, schema, fields)


def decode_views(
    messages: DataFrame,
    fields: Sequence[str] = (),
    schema: StructType = PAYLOAD_SCHEMAS[ITEMVIEW],
) -> DataFrame:
    """Decode item view messages, extracting the given payload ``fields`` (all by default) as columns."""
    return decode(messages, ITEMVIEW, schema, fields)


def filter_decoded(rows: DataFrame, *fields: str) -> DataFrame:
    """Keep rows in which all of ``fields`` were decoded to non-null values."""
    return rows.filter(" AND ".join(f"`{field}` IS NOT NULL" for field in fields))


def deduplicate_messages(rows: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate redelivered messages. Only the message key and ``columns`` are kept and shuffled."""
    return rows.select(*MESSAGE_KEY, *columns).distinct()

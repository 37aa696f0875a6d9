"""Apply watermarks and buffer rows until their event-time window closes."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import MINUTE, format_duration, slot_start

ALLOWED_LATENESS = timedelta(seconds=30)

# A bounded stream ends with a marker row enqueued at this time. It is not a real message: it only
# advances the watermark past every open window, which would otherwise never close.
END_OF_STREAM = datetime(9000, 1, 1, tzinfo=UTC)

_LISTS_PER_MINUTE = 8


def with_watermark(
    messages: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Set a watermark on ``enqueuedtime``, then filter out the end-of-stream marker.

    Apply this to envelopes before decoding, so that every message advances the watermark, including
    those that the job later filters out.
    """
    watermarked_df = messages.withWatermark("enqueuedtime", format_duration(lateness))
    return watermarked_df.filter(
        f"enqueuedtime < TIMESTAMP_LTZ '{END_OF_STREAM.isoformat()}'"
    )


def emit_closed_slots(
    events: DataFrame, width: timedelta, overlap: timedelta, shared: str = "true"
) -> DataFrame:
    """Buffer events in state until their time slot closes, then emit the whole slot in one batch.

    A slot starts every ``width`` and extends ``overlap`` into the next. An event in the overlap belongs
    to both slots if it matches the SQL predicate ``shared``, otherwise only to the later one. The emitted
    batch therefore has every row that a window function needs to look ahead or back by ``overlap``.

    State store overhead is per entry, so events are buffered in arrays, bucketed by batch, input partition,
    minute and a hash salt. This stops a hot customer key from inflating one array, and later batches from
    rewriting it. Duplicate rows are preserved. ``enqueuedtime`` is replaced by ``instant`` and the slot's
    start is added as ``slot``, both in epoch microseconds.
    """
    columns = [name for name in events.columns if name != "enqueuedtime"]
    windowed_df = events.withColumn(
        "span",
        F.window(
            "enqueuedtime", format_duration(width + overlap), format_duration(width)
        ),
    )
    windowed_df = windowed_df.filter(
        f"({shared}) OR enqueuedtime < span.start + INTERVAL {format_duration(width)}"
    )
    event = F.struct(F.expr("unix_micros(enqueuedtime) AS instant"), *columns)
    # In a streaming query, current_timestamp() is the batch timestamp, even when the batch is replayed.
    bucket_keys = (
        F.current_timestamp(),
        F.spark_partition_id(),
        slot_start("enqueuedtime", MINUTE),
    )
    bucket_id = F.xxhash64(
        *bucket_keys, F.pmod(F.hash(event), F.lit(_LISTS_PER_MINUTE))
    )
    grouped = windowed_df.select(
        "span", bucket_id.alias("lot"), event.alias("event")
    ).groupBy("span", "lot")
    aggregated_df = grouped.agg(F.collect_list("event").alias("events"))
    return aggregated_df.selectExpr("unix_micros(span.start) AS slot", "inline(events)")

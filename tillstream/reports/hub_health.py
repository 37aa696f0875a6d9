"""Hub health reports on missing, duplicate and late messages. Message bodies are never parsed here.

Each report accepts envelopes from any number of hubs, identified by the ``entity`` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import SECOND, to_micros, slot_start, utc_date, utc_hour
from tillstream.messages import MESSAGE_KEY, deduplicate_messages
from tillstream.operators.gaps import find_gaps
from tillstream.operators.running import running_totals
from tillstream.streaming.event_time import ALLOWED_LATENESS
from tillstream.workspace import materialize

SWEEP_SECONDS = (0, 5, 30, 300, 3600, 14400)

_DELIVERY_SLOT = timedelta(seconds=15)
_PROPERTIES_SCHEMA = "ARRAY<STRUCT<origin STRING, propkey STRING, propvalue STRING>>"


def sequence_gaps(hubs: DataFrame) -> DataFrame:
    """Find ranges of missing sequence numbers within each hub partition."""
    return find_gaps(
        hubs, ["entity", "partitionid"], "sequencenumber", "enqueuedtime"
    ).selectExpr(
        "entity",
        "partitionid",
        "below.number + 1 AS first_missing",
        "above.number - 1 AS last_missing",
        "above.number - below.number - 1 AS missing_count",
        "below.label AS time_before",
        "above.label AS time_after",
    )


def partition_lag(hubs: DataFrame) -> DataFrame:
    """Report volume, redeliveries and delivery lag per hub partition and UTC hour."""
    messages = hubs.groupBy(
        "entity",
        *MESSAGE_KEY,
        utc_hour("enqueuedtime").alias("hour_start"),
        F.coalesce(F.length("body"), F.lit(0)).alias("bytes"),
        (F.unix_micros("deliveredtime") - F.unix_micros("enqueuedtime")).alias(
            "lag_micros"
        ),
    ).agg(F.count("*").alias("copies"))
    return messages.groupBy("entity", "partitionid", "hour_start").agg(
        F.count("*").alias("messages"),
        F.sum(F.col("copies") - 1).alias("redelivered"),
        F.sum("bytes").alias("body_bytes"),
        (F.avg("lag_micros") / 1000).alias("mean_lag_ms"),
        (F.max("lag_micros") / 1000).alias("max_lag_ms"),
    )


def late_messages(
    hubs: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Count out-of-order messages and those exceeding ``allowed_lateness``, per partition and UTC date."""
    grouped = _with_lateness(hubs).groupBy(
        "entity", "partitionid", utc_date("enqueuedtime").alias("enqueued_date")
    )
    return grouped.agg(
        F.expr("count(*) AS messages"),
        F.expr("count_if(lateness > 0) AS out_of_order"),
        F.expr(f"count_if(lateness > {to_micros(allowed_lateness)}) AS late"),
        F.expr("max(lateness) DIV 1000 AS max_lateness_ms"),
    )


def watermark_delay_sweep(
    hubs: DataFrame, delay_seconds: Sequence[int] = SWEEP_SECONDS
) -> DataFrame:
    """Count the messages per hub that could be dropped as late under each watermark delay."""
    late_counts_sql = ", ".join(
        f"{delay}, count_if(lateness > {to_micros(delay * SECOND)})"
        for delay in delay_seconds
    )
    totals = (
        _with_lateness(hubs)
        .groupBy("entity")
        .agg(F.expr("count(*) AS messages"), F.expr(f"map({late_counts_sql}) AS late"))
    )
    counts_by_delay = totals.selectExpr(
        "entity", "explode(late) AS (allowance_seconds, late)", "messages"
    )
    return counts_by_delay.selectExpr("*", "late / messages AS late_share")


def property_shares(raw: DataFrame) -> DataFrame:
    """Compute the daily count and share of raw table messages with each user or system property, such as a release."""
    user_props_sql = "transform(array_compact(userproperties), pair -> struct('user' AS origin, pair.propkey, pair.propvalue))"
    system_props_sql = "transform(map_entries(systemproperties), pair -> struct('system', pair.key, pair.value))"
    # Add a sentinel entry with a null origin to each message, so the same pass also counts all messages.
    arrays_sql = ", ".join(
        f"CAST({expr} AS {_PROPERTIES_SCHEMA})"
        for expr in (user_props_sql, system_props_sql, "array(NULL)")
    )
    with_properties = raw.selectExpr(
        "*",
        f"array_distinct(flatten(array_compact(array({arrays_sql})))) AS properties",
    )
    exploded = deduplicate_messages(
        with_properties, "entity", "datecolumn", "properties"
    ).select("*", F.inline("properties"))
    grouped = exploded.groupBy("entity", "datecolumn", "origin", "propkey", "propvalue")
    property_counts = materialize(
        grouped.agg(F.count("*").alias("messages")), "property-counts"
    )
    daily_totals = property_counts.filter("origin IS NULL").selectExpr(
        "entity", "datecolumn", "messages AS all_messages"
    )
    joined = property_counts.filter("origin IS NOT NULL").join(
        daily_totals, ["entity", "datecolumn"]
    )
    return joined.selectExpr(
        "* EXCEPT (all_messages)", "messages / all_messages AS share"
    )


def _with_lateness(hubs: DataFrame) -> DataFrame:
    """Deduplicate messages and add ``lateness``: microseconds behind the hub's latest enqueue time at delivery."""
    messages = deduplicate_messages(hubs, "entity", "enqueuedtime", "deliveredtime")
    # Break delivery time ties by enqueue time, so messages delivered together cannot make each other late.
    with_running_max = running_totals(
        messages.withColumn("frontier", F.unix_micros("enqueuedtime")),
        keys=["entity"],
        slot=slot_start("deliveredtime", _DELIVERY_SLOT),
        order=["deliveredtime", "enqueuedtime"],
        aggregates={"frontier": F.max},
    )
    return with_running_max.selectExpr(
        "*", "frontier - unix_micros(enqueuedtime) AS lateness"
    )

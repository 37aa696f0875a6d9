"""Detect schema drift: fields and JSON types in live messages that are missing from the sample documents."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from tillstream.functions.payload import (
    json_type,
    deduplicate_members,
    tag_json_strings,
    with_parsed_json,
)
from tillstream.messages import deduplicate_messages, record


def schema_drift(hubs: Mapping[str, DataFrame], samples: DataFrame) -> DataFrame:
    """Report message count, first and last seen times, and presence in the sample per entity, field and JSON type."""
    return reduce(
        DataFrame.unionByName,
        (
            _detect_entity_drift(entity, raw_messages, samples)
            for entity, raw_messages in hubs.items()
        ),
    )


def _detect_entity_drift(
    entity: str, raw_messages: DataFrame, samples: DataFrame
) -> DataFrame:
    messages = deduplicate_messages(
        _with_field_types(raw_messages, "body", entity), "enqueuedtime", "shape"
    )
    # Messages have few distinct schemas, so aggregate by schema before exploding the fields.
    schema_stats = messages.groupBy("shape").agg(
        F.count("*").alias("messages"),
        F.min("enqueuedtime").alias("first"),
        F.max("enqueuedtime").alias("last"),
    )
    field_stats = (
        _explode_fields(schema_stats)
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )
    sample = _with_field_types(
        samples.filter(F.col("entity") == entity), "sampletext", entity
    )
    sample_fields = _explode_fields(sample).selectExpr(
        "field_name", "json_type", "true AS in_sample"
    )
    comparison = field_stats.join(
        sample_fields, ["field_name", "json_type"], "left"
    ).fillna({"in_sample": False})
    return comparison.select(F.lit(entity).alias("entity"), "*")


def _with_field_types(rows: DataFrame, json_col: str, entity: str) -> DataFrame:
    """Add a ``shape`` column listing the entity's field names and JSON types in document order."""
    parsed = with_parsed_json(
        rows,
        tag_json_strings(json_col),
        record(**{f"s{entity}": MapType(StringType(), StringType())}),
    )
    field_type_expr = (
        f"named_struct('key', entry.key, 'value', {json_type('entry.value')})"
    )
    return parsed.selectExpr(
        "*",
        f"transform(map_entries(data.`s{entity}`), entry -> {field_type_expr}) AS shape",
    )


def _explode_fields(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", f"inline({deduplicate_members('shape')}) AS (field_name, json_type)"
    )

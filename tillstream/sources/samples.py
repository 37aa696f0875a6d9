"""Infer payload schemas from one sample document per stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.payload import (
    is_json_object,
    json_type,
    tag_json_strings,
    parse_tagged_members,
)


def infer_sample_file_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the schema of the JSON document in a file. The document may span several lines."""
    return spark.read.json(path, multiLine=True, mode="FAILFAST").schema


def infer_sample_schemas(samples: DataFrame) -> dict[str, StructType]:
    """Infer the schema of each ``sampletext``, keyed by ``entity``. Samples that are not JSON objects are skipped.

    Samples are collected to the driver: there is only one per stream, and query planning needs the schema.
    """
    texts = dict(
        samples.filter(is_json_object("sampletext"))
        .select("entity", "sampletext")
        .collect()
    )
    parsed_df = samples.select(
        [F.from_json("sampletext", F.schema_of_json(text)) for text in texts.values()]
    )
    return {entity: field.dataType for entity, field in zip(texts, parsed_df.schema)}


def sample_fields(samples: DataFrame) -> DataFrame:
    """Flatten each ``entity``'s sample into the dotted ``field_path`` and ``data_type`` of every non-object value.

    Strings and nulls are typed as ``string``. A sample that is not a JSON object produces no rows.
    """
    documents = samples.filter(is_json_object("sampletext")).selectExpr(
        "entity", f"{tag_json_strings('sampletext')} AS value"
    )
    nodes = samples.sparkSession.sql(
        f"""
        WITH RECURSIVE nested(entity, path, value) AS (
            SELECT entity, '', value FROM {{documents}}
            UNION ALL
            SELECT entity, concat(path, '.', member.name), member.value
            FROM nested LATERAL VIEW inline({parse_tagged_members("nested.value")}) member
        )
        SELECT * FROM nested
        """,
        documents=documents,
    )
    leaves = nodes.withColumn("kind", F.expr(json_type("value"))).filter(
        "kind <> 'object'"
    )
    numeric_type = "IF(value RLIKE '^-?[0-9]+$', 'bigint', 'double')"
    data_type = f"CASE kind WHEN 'number' THEN {numeric_type} WHEN 'null' THEN 'string' ELSE kind END"
    return leaves.selectExpr(
        "entity", "substr(path, 2) AS field_path", f"{data_type} AS data_type"
    )

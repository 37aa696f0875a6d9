"""Decode JSON message bodies.

A body is expected to be a single JSON document with its fields nested under the hub's entity name.
A missing or mistyped field becomes null without affecting the others, and a malformed body makes
every field null. Rows are never dropped. For duplicate keys, the last value is used.
A non-string value in a string field is returned as normalized JSON.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'flawed')"
# The name is random so that a sender cannot craft a body that closes its JSON wrapper.
_SENTINEL_FIELD = f"frame_{secrets.token_hex(8)}"
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.?)*+"?)'


def body_text() -> Column:
    """Return the body as a string, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.expr("make_valid_utf8(string(body))")


def with_parsed_json(rows: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Parse ``json_col`` into a new ``data`` struct column, which is null unless the input is a single JSON object."""
    # The parser skips mistyped values, which would leave an earlier value of a duplicate key in place.
    # The few documents with a mistyped value use a slower fallback that reparses each level as strings.
    fallback_struct = _cast_members(f"again.{_SENTINEL_FIELD}[0]", schema)
    fallback_sql = _let(
        "again",
        _parse_with_sentinel(
            tag_json_strings(json_col), _to_tagged_string_schema(schema)
        ),
        f"IF({_is_well_formed('again')}, {fallback_struct}, NULL)",
    )
    fast_path_sql = f"struct({', '.join(f'once.{_SENTINEL_FIELD}[0].{name} AS {name}' for name in map(_quote_identifier, schema.names))})"
    document_sql = f"CASE WHEN {_is_well_formed('once')} THEN {fast_path_sql} WHEN once.flawed IS NOT NULL THEN {fallback_sql} END"
    # Use a generator (explode) so the document is parsed once. A plain column would be reparsed
    # by every filter that the optimizer pushes down.
    return rows.selectExpr(
        "*",
        f"explode(transform(array({_parse_with_sentinel(json_col, schema)}), once -> {document_sql})) AS data",
    )


def decode(
    messages: DataFrame, entity: str, schema: StructType, fields: Sequence[str] = ()
) -> DataFrame:
    """Add the fields of the body's ``entity`` object as columns of a batch or streaming DataFrame.

    Spark does not prune the nested fields of parsed JSON, so pass only the required ``fields``
    to reduce parsing time.
    """
    entity_schema = schema[entity].dataType
    pruned_schema = (
        StructType([entity_schema[name] for name in fields])
        if fields
        else entity_schema
    )
    parsed_df = with_parsed_json(
        messages, "body", StructType([StructField(entity, pruned_schema)])
    )
    return parsed_df.selectExpr("* EXCEPT (data)", f"data.`{entity}`.*")


def extract_integer_field(entity: str, field: str) -> Column:
    """Extract an integer field from the body's ``entity`` object at a fraction of the cost of ``decode``.

    This accepts some bodies that ``decode`` rejects, so use it only for planning, never for job output.
    """
    value_sql = (
        f"try_cast(get_json_object(string(body), '$.{entity}.{field}') AS BIGINT)"
    )
    # Use a generator, as in ``with_parsed_json``, so that pushed-down filters do not reparse the body.
    return F.expr(f"explode(array({value_sql})) AS `{field}`")


def is_json_object(json_col: str) -> Column:
    """Return whether ``json_col`` contains exactly one well-formed JSON object."""
    return F.expr(
        _let(
            "parsed",
            _parse_with_sentinel(json_col, StructType()),
            f"({_is_well_formed('parsed')}) IS TRUE",
        )
    )


def tag_json_strings(json_expr: str) -> str:
    """Build SQL that prefixes every key and string value in a JSON document with ``s``.

    Spark can read any JSON value as a string, but strips the quotes from string values. Tagging
    keeps the original JSON type identifiable from the first character.
    """
    return f"""regexp_replace(string({json_expr}), r'(?s)"{_STRING_TAIL_PATTERN}', '"s$1')"""


def parse_tagged_members(value: str) -> str:
    """Build SQL that parses a tagged object into ``name`` and tagged ``value`` pairs, keeping the last per name."""
    return deduplicate_members(
        f"map_entries(from_json({value}, 'MAP<STRING, STRING>'))"
    )


def deduplicate_members(entries: str) -> str:
    """Build SQL that keeps a tagged object's last map entry per key, as an untagged ``name`` and its ``value``."""
    is_last = "size(entries) - array_position(reverse(entries.key), entry.key) = place"
    member_sql = "named_struct('name', substr(entry.key, 2), 'value', entry.value)"
    return _let(
        "entries",
        entries,
        f"transform(filter(entries, (entry, place) -> {is_last}), entry -> {member_sql})",
    )


def json_type(value: str) -> str:
    """Build SQL that returns the JSON type of a tagged value."""
    return f"""CASE coalesce(left({value}, 1), 'n')
        WHEN 's' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""


def _parse_with_sentinel(json_expr: str, schema: StructType) -> str:
    """Build SQL that parses JSON as ``[document, sentinel]``, since ``from_json`` otherwise ignores trailing content."""
    element_schema = StructType(list(schema)).add(_SENTINEL_FIELD, "boolean")
    wrapper_schema = (
        StructType()
        .add(_SENTINEL_FIELD, ArrayType(element_schema))
        .add("flawed", "string")
    )
    return _from_json(
        f"""concat('{{"{_SENTINEL_FIELD}":[', string({json_expr}), ',{{"{_SENTINEL_FIELD}":true}}]}}')""",
        wrapper_schema,
        _STRICT_JSON_OPTIONS,
    )


def _is_well_formed(parsed: str) -> str:
    elements = f"{parsed}.{_SENTINEL_FIELD}"
    return f"{parsed}.flawed IS NULL AND size({elements}) = 2 AND get({elements}, 0) IS NOT NULL AND get({elements}, 1).{_SENTINEL_FIELD}"


def _to_tagged_string_schema(schema: StructType) -> StructType:
    return StructType([StructField(f"s{field.name}", StringType()) for field in schema])


def _cast_members(tagged_struct: str, schema: StructType) -> str:
    values = (
        _cast_tagged_value(
            f"{tagged_struct}.{_quote_identifier('s' + field.name)}", field.dataType
        )
        for field in schema
    )
    return f"struct({', '.join(f'{value} AS {_quote_identifier(name)}' for value, name in zip(values, schema.names))})"


def _cast_tagged_value(value: str, data_type: DataType) -> str:
    """Build SQL that casts a tagged value to ``data_type``, returning null on a type mismatch."""
    if isinstance(data_type, StructType):
        struct_sql = _let(
            "texts",
            _from_json(value, _to_tagged_string_schema(data_type)),
            _cast_members("texts", data_type),
        )
        return f"IF(startswith({value}, '{{'), {struct_sql}, NULL)"
    if isinstance(data_type, NumericType):
        return f"try_cast({value} AS {data_type.simpleString()})"
    untagged = f"""regexp_replace({value}, r'(?s)"s{_STRING_TAIL_PATTERN}', '"$1')"""
    if isinstance(data_type, StringType):
        return f"IF(startswith({value}, 's'), substr({value}, 2), {untagged})"
    json_array = f"concat('[', {untagged}, ']')"
    return f"get({_from_json(json_array, ArrayType(data_type))}, 0)"


def _from_json(json_expr: str, data_type: DataType, *options: str) -> str:
    schema_literal = data_type.json().replace("\\", "\\\\").replace("'", "\\'")
    arguments = ", ".join([json_expr, f"'{schema_literal}'", *options])
    return f"from_json({arguments})"


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"

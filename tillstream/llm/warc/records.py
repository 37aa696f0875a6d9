"""Column expressions for building and parsing binary WARC records.

A record consists of a version line, header fields, a blank line, a content block and two CRLFs. The
block of a response record is an HTTP message, which has the same structure.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.arrays import let

RECORD_END = "\r\n\r\n"
# The base-32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_4648_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_HEADER_FIELD_PATTERN = r"\n([^:\s]+)[ \t]*:[ \t]*([^\r\n]*)"


def build_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Build a record from ``block`` and the non-null ``fields``, adding the block's digest and length.

    Line breaks in values are replaced with spaces to prevent header injection.
    """
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "))
        for name, value in fields.items()
    )
    header = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"))
    return F.concat(header.cast("binary"), block, F.lit(RECORD_END.encode()))


def digest(content: Column) -> Column:
    """Return the WARC digest of binary content: its Base32-encoded SHA-1, prefixed with ``sha1:``."""

    def hex_to_base32(hex_digest: Column) -> Column:
        return F.concat(
            *(
                F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
                for start in (1, 11, 21, 31)
            )
        )

    return F.concat(
        F.lit("sha1:"),
        F.translate(
            let(F.sha1(content), hex_to_base32), _SPARK_DIGITS, _RFC_4648_DIGITS
        ),
    )


def record_id(*name_parts: Column) -> Column:
    """Return a deterministic, name-based id (UUID version 8), so a retried task writes the same record."""
    hex_digest = F.sha2(F.concat_ws(" ", *name_parts), 256)
    return F.regexp_replace(
        hex_digest,
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def split_message(message: Column, charset: str) -> Column:
    """Split a record or HTTP message into ``first_line``, ordered ``fields`` (``name``, ``value``) and ``rest``.

    Folded header lines are unfolded. A message without a blank line is treated as header-only.
    """

    def split_at_header_end(header_length: Column) -> Column:
        header = F.substring(message, 1, header_length)
        header_text = (
            F.make_valid_utf8(header.cast("string"))
            if charset == "UTF-8"
            else F.decode(header, charset)
        )
        rest = F.substring(message, header_length + 1, F.length(message))
        return let(
            F.regexp_replace(header_text, r"\r?\n[ \t]+", " "),
            lambda unfolded: _build_message_struct(unfolded, rest),
        )

    # Decode as Latin-1 so that character offsets equal byte offsets.
    header = F.regexp_extract(
        F.decode(message, "ISO-8859-1"), r"(?s)\A.*?(?:\n\r?\n|\z)", 0
    )
    return let(F.length(header), split_at_header_end)


def field(fields: Column, name: str) -> Column:
    """Return the first value of the named header field (case-insensitive), or null if it is missing."""
    return F.get(
        F.filter(fields, lambda entry: F.lower(entry["name"]) == name.lower()), 0
    )["value"]


def _build_message_struct(header: Column, rest: Column) -> Column:
    names, values = (
        F.regexp_extract_all(header, F.lit(_HEADER_FIELD_PATTERN), group)
        for group in (1, 2)
    )
    fields = F.zip_with(
        names,
        values,
        lambda name, value: F.struct(name.alias("name"), F.rtrim(value).alias("value")),
    )
    first_line = F.regexp_extract(header, r"\A[^\r\n]*", 0)
    return F.struct(
        first_line.alias("first_line"), fields.alias("fields"), rest.alias("rest")
    )

"""Derive metadata (WAT) and plain-text (WET) records from crawled responses without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import chunk_udf
from tillstream.llm.warc.pages import PAGE_SCHEMA, read_pages
from tillstream.llm.warc.records import (
    RECORD_END,
    build_record,
    digest,
    field,
    record_id,
    split_message,
)

METADATA, CONVERSION = "metadata", "conversion"
_STATUS_LINE_PATTERN = r"^(HTTP/\S+) +([0-9]{3})\b *(.*)"


def derive_records(records: DataFrame) -> DataFrame:
    """Replace each response in the binary ``record`` column with its derived records.

    Every response produces a ``metadata`` record: JSON with all WARC and HTTP headers in order, the
    digests, and the page's title and links. A readable HTML or plain-text body, even an empty one, also
    produces a ``conversion`` record with the full text, whose id is included in the JSON. Both keep the
    response's target URI and date and set ``WARC-Refers-To`` to its id, or a name-based id if it has none.

    ``record_type``, ``record_id``, ``refers_to`` and ``target_uri`` are added or replaced, and other columns
    pass through. Nulls, other record types and non-WARC bytes are dropped. Truncated blocks are parsed
    as far as possible, and duplicate input rows produce duplicate records.
    """
    responses = _parse_responses(records)
    ids = {
        kind: record_id(F.lit(kind), F.col("refers_to"), F.col("block_digest"))
        for kind in (METADATA, CONVERSION)
    }
    metadata = _build_metadata_json(
        F.when(F.col("page.text").isNotNull(), ids[CONVERSION])
    )
    stacked = F.stack(
        F.lit(2),
        *(F.lit(METADATA), ids[METADATA], F.lit("application/json"), metadata),
        *(
            F.lit(CONVERSION),
            ids[CONVERSION],
            F.lit("text/plain; charset=utf-8"),
            F.col("page.text"),
        ),
    )
    derived = responses.select(
        "row",
        "refers_to",
        "target_uri",
        "date",
        stacked.alias("record_type", "record_id", "content_type", "content"),
    )
    fields = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("target_uri"),
        "WARC-Refers-To": F.col("refers_to"),
        "Content-Type": F.col("content_type"),
    }
    row = F.col("row").withField(
        "record", build_record(fields, F.col("content").cast("binary"))
    )
    for name in ("record_type", "record_id", "refers_to", "target_uri"):
        row = row.withField(name, F.col(name))
    return (
        derived.filter("content IS NOT NULL").select(row.alias("row")).select("row.*")
    )


def _parse_responses(records: DataFrame) -> DataFrame:
    """Filter to response records and parse their WARC headers, HTTP message and page content."""
    # Using a generator expression prevents the filter below from parsing each record a second time.
    parsed = F.inline(F.array(split_message(F.col("record"), "UTF-8"))).alias(
        "version", "fields", "rest"
    )
    messages = records.select(F.struct("*").alias("row"), "record").select(
        "row", parsed
    )
    fields, block = F.col("fields"), F.col("block")
    is_response = F.col("version").startswith("WARC/") & (
        F.lower(field(fields, "WARC-Type")) == "response"
    )
    block_length = F.coalesce(
        field(fields, "Content-Length").try_cast("int"),
        F.length("rest") - len(RECORD_END),
    )
    responses = messages.filter(is_response).select(
        F.col("row").withField("record", F.lit(None).cast("binary")).alias("row"),
        "fields",
        F.substring("rest", 1, block_length).alias("block"),
    )
    responses = responses.withColumns(
        {
            "http": F.when(
                F.substring(block, 1, 5) == F.lit(b"HTTP/"),
                split_message(block, "ISO-8859-1"),
            ),
            "block_length": F.length(block),
            "block_digest": digest(block),
            "target_uri": field(fields, "WARC-Target-URI"),
            "date": field(fields, "WARC-Date"),
            "refers_to": F.coalesce(
                field(fields, "WARC-Record-ID"),
                record_id(F.to_json(fields), F.sha1(block)),
            ),
        }
    )
    headers = F.col("http.fields")
    codings = F.concat_ws(
        ",", field(headers, "Transfer-Encoding"), field(headers, "Content-Encoding")
    )
    page = chunk_udf(records.sparkSession, read_pages, PAGE_SCHEMA)(
        "http.rest", field(headers, "Content-Type"), codings
    )
    return responses.withColumn("page", page)


def _build_metadata_json(conversion_id: Column) -> Column:
    """Build the JSON content of a metadata record, omitting null and inapplicable fields."""
    version, status, reason = (
        F.regexp_extract("http.first_line", _STATUS_LINE_PATTERN, group)
        for group in (1, 2, 3)
    )
    header_digest = field(F.col("fields"), "WARC-Block-Digest")
    digest_matches = F.when(
        header_digest.rlike("(?i)^sha1:[a-z2-7]{32}$"),
        F.lower(header_digest) == F.lower("block_digest"),
    )
    warc_metadata = F.struct(
        F.col("fields").alias("headers"),
        "block_length",
        "block_digest",
        digest_matches.alias("block_digest_matches"),
    )
    http_metadata = F.struct(
        version.alias("version"),
        status.try_cast("int").alias("status"),
        reason.alias("reason"),
        F.col("http.fields").alias("headers"),
        F.length("http.rest").alias("payload_length"),
        F.coalesce(
            field(F.col("fields"), "WARC-Payload-Digest"), digest(F.col("http.rest"))
        ).alias("payload_digest"),
    )
    return F.to_json(
        F.struct(
            warc_metadata.alias("warc"),
            F.when(F.col("http").isNotNull(), http_metadata).alias("http"),
            F.col("page.title").alias("title"),
            F.col("page.links").alias("links"),
            conversion_id.alias("conversion_record_id"),
        )
    )

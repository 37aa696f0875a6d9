"""Read and write WARC files on any storage that Spark supports."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from itertools import takewhile
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.files import Files
from tillstream.llm.batches import CHUNK_BYTES, chunk_udf, distribute_library
from tillstream.llm.warc.records import RECORD_END

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length[ \t]*:[ \t]*([0-9]+)", re.IGNORECASE | re.MULTILINE
)
# Maps each compression to its file extension and the terminator of every stored record.
_FORMATS = {"gzip": (".warc.gz", "\0"), "none": (".warc", RECORD_END)}
_GZIP_LEVEL = 6


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` from the plain or gzipped files under ``path``, with its source file as ``archive``.

    A task loads one file at a time, which Spark limits to 2 GB, and decompresses it incrementally.
    Bytes between records are skipped; a corrupt gzip stream raises an error.
    """
    distribute_library(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read_files, "archive string, record binary")


def write_warc(
    records: DataFrame,
    folder: str,
    compression: str = "gzip",
    records_per_file: int = 50_000,
) -> None:
    """Write the ``record`` column to a new folder as ``.warc.gz`` or uncompressed ``.warc`` files.

    Each record is a separate gzip member, so archive tools can index it and read it by offset.
    Nulls are dropped and duplicates are preserved.
    """
    if compression not in _FORMATS:
        raise ValueError(f"The compression is 'gzip' or 'none', not {compression!r}")
    spark, (suffix, terminator) = records.sparkSession, _FORMATS[compression]
    output = records.select("record").dropna()
    if compression == "gzip":
        output = output.withColumn(
            "record", chunk_udf(spark, _to_gzip_members, "binary")("record")
        )
    # The text writer always appends a line separator, so strip the record terminator and pass it as lineSep.
    stripped = output.select(
        F.substring("record", 1, F.length("record") - len(terminator)).cast("string")
    )
    stripped.write.option("maxRecordsPerFile", records_per_file).text(
        folder, compression="none", lineSep=terminator
    )
    fs = Files(spark, folder)
    for name in fs.names(folder):
        fs.publish(f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}{suffix}")


def _to_gzip_members(records: pa.Array) -> pa.Array:
    """Gzip each record, ensuring that it ends in a zero byte.

    A gzip member ends with the high byte of its uncompressed size, which is nonzero for records of
    16 MB or more. Those records are padded with an empty member.
    """
    members = (
        gzip.compress(record.as_buffer(), _GZIP_LEVEL, mtime=0) for record in records
    )
    empty_member = gzip.compress(b"", mtime=0)
    return pa.array(
        [member + empty_member if member[-1] else member for member in members],
        pa.binary(),
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            for records in _iter_record_chunks(
                gzip.open(stream) if stream.peek(2).startswith(b"\x1f\x8b") else stream
            ):
                yield pa.record_batch(
                    {"archive": pa.repeat(path, len(records)), "record": records}
                )


def _iter_record_chunks(stream: BinaryIO) -> Iterator[list[bytes]]:
    records, buffered_bytes = [], 0
    for line in stream:
        if line.startswith(b"WARC/"):
            header = line + b"".join(takewhile(bytes.strip, stream))
            length_match = _CONTENT_LENGTH_PATTERN.search(header)
            records.append(
                header
                + b"\r\n"
                + stream.read(int(length_match[1]) if length_match else 0)
                + RECORD_END.encode()
            )
            buffered_bytes += len(records[-1])
        if buffered_bytes >= CHUNK_BYTES:
            yield records
            records, buffered_bytes = [], 0
    if records:
        yield records

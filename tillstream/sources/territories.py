"""Manually maintained lookup files that map states to sales territories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.messages import filter_decoded

NO_TERRITORY = "No Territory"

_CSV_OPTIONS = {
    "sep": "|",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_territory_file(
    spark: SparkSession, path: str, infer_types: bool = False
) -> DataFrame:
    """Read a pipe-delimited territory file with a header row.

    Values are strings unless ``infer_types`` is set, because inference turns a code like 01 into 1.
    An empty field is read as null, and a quoted empty field as an empty string.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, header="true", multiLine="true", nullValue="\x00"
    )
    return reader.csv(path, inferSchema=infer_types)


def write_territory_file(territories: DataFrame, path: str) -> None:
    territories.write.options(**_CSV_OPTIONS, header="true").csv(path)


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a landing directory as one row of ``filename``, ``uploadedtime`` and ``filetext``."""
    return spark.read.load(folder, "binaryFile").selectExpr(
        "_metadata.file_name AS filename",
        "modificationTime AS uploadedtime",
        "string(content) AS filetext",
    )


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each upload's ``filetext`` into rows of filename, state and territory.

    Each file's header determines the order of its two columns. Blank lines are skipped, empty or
    missing fields are null, extra fields are ignored, and whitespace is preserved.
    """
    files = uploads.select("filename", F.split("filetext", r"\r?\n").alias("lines"))
    lines = files.selectExpr(
        "filename", "lines[0] AS header", "posexplode(lines) AS (line_no, line)"
    )
    records = lines.filter("line_no > 0 AND trim(line) <> ''").withColumns(
        {
            column: F.from_csv(column, "one STRING, two STRING", _CSV_OPTIONS)
            for column in ("header", "line")
        }
    )
    return records.selectExpr(
        "filename",
        "IF(header.two = 'state', line.two, line.one) AS state",
        "IF(header.one = 'territory', line.one, line.two) AS territory",
    )


def distinct_named_territories(territories: DataFrame) -> DataFrame:
    """Return the distinct state and territory pairs in which neither value is null."""
    return (
        filter_decoded(territories, "state", "territory")
        .select("state", "territory")
        .distinct()
    )


def territory_or_default() -> Column:
    """Return the ``territory`` column with nulls replaced by the default label."""
    return F.coalesce("territory", F.lit(NO_TERRITORY))

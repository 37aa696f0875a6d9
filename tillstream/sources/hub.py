"""Read a message hub as a stream from Kafka, Event Hubs or files."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.files import Files
from tillstream.messages import ENVELOPE_SCHEMA, PAYLOAD_SCHEMAS
from tillstream.sources.samples import infer_sample_file_schema

EARLIEST = "earliest"
LATEST = "latest"
DEFAULT_EVENTS_PER_TRIGGER = 100

_FILE_ID = "xxhash64(_metadata.file_path)"
_UNLIMITED_DURATION = "100000d"
# The earliest and latest starting positions in the Event Hubs connector's format.
_HUB_POSITIONS = {
    EARLIEST: '{"offset": "-1", "seqNo": -1, "enqueuedTime": null, "isInclusive": true}',
    LATEST: '{"offset": "@latest", "seqNo": -1, "enqueuedTime": null, "isInclusive": false}',
}


@dataclass(frozen=True)
class HubSource:
    """Configuration for one named streaming source.

    ``format`` is ``kafka`` or ``eventhubs`` (the connector must be on the classpath), or the format
    of the envelope files at ``path``. ``secrets`` maps connector options to the environment
    variables that hold their values, which keeps credentials out of the configuration.
    ``sample`` is a file with one representative message body, used to infer the payload schema.

    ``start`` only applies to a new checkpoint; a restart resumes where it stopped. Files are read in
    modification time order, with no age limit. Each trigger reads as many whole files as fit within
    ``max_events_per_trigger`` based on ``events_per_file``, or one file if that is unset.
    ``max_bytes_per_trigger`` limits the files by total size instead.
    """

    entity: str
    path: str | None = None
    format: str = "parquet"
    sample: str | None = None
    start: str = EARLIEST
    max_events_per_trigger: int | None = DEFAULT_EVENTS_PER_TRIGGER
    events_per_file: int | None = None
    max_bytes_per_trigger: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    secrets: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.start not in (EARLIEST, LATEST):
            raise ValueError(
                f"start must be '{EARLIEST}' or '{LATEST}', not {self.start!r}"
            )
        if self.max_events_per_trigger is not None and self.max_events_per_trigger < 1:
            raise ValueError("max_events_per_trigger must be at least 1")
        if self.format not in _ENVELOPE_BUILDERS and not self.path:
            raise ValueError(
                f"Stream '{self.entity}' reads {self.format} files and needs a path"
            )

    def open(self, spark: SparkSession, checkpoint: str | None = None) -> DataFrame:
        """Return a streaming DataFrame of envelopes. A file source starting at ``latest`` requires ``checkpoint``."""
        if self.format in _ENVELOPE_BUILDERS:
            records = (
                spark.readStream.format(self.format)
                .options(**self.connector_options())
                .load()
            )
            return _ENVELOPE_BUILDERS[self.format](records)
        reader = (
            spark.readStream.format(self.format)
            .schema(ENVELOPE_SCHEMA)
            .options(**self._file_options())
        )
        envelopes = reader.load(to_stream_glob(spark, self.path))
        if self.start == EARLIEST:
            return envelopes
        if checkpoint is None:
            raise ValueError(
                "Starting at the end of a folder needs a checkpoint to remember it in"
            )
        backlog_path = f"{checkpoint}/backlog-of-{self.entity}"
        backlog_ids = Files(spark, checkpoint).remember(
            backlog_path, lambda: self._present_files(spark)
        )
        # File metadata filters are pushed down to the listing, so backlog files are never opened.
        return (
            envelopes.filter(f"{_FILE_ID} NOT IN ({backlog_ids})")
            if backlog_ids
            else envelopes
        )

    def payload_schema(self, spark: SparkSession) -> StructType:
        return (
            infer_sample_file_schema(spark, self.sample)
            if self.sample
            else PAYLOAD_SCHEMAS[self.entity]
        )

    def connector_options(self) -> dict[str, str]:
        """Build the Kafka or Event Hubs connector options, resolving secrets from the environment."""
        if self.format == "kafka":
            options = {
                "subscribe": self.entity,
                "startingOffsets": self.start,
                "includeHeaders": "true",
            }
            rate_limit_key = "maxOffsetsPerTrigger"
        else:
            options = {"eventhubs.startingPosition": _HUB_POSITIONS[self.start]}
            rate_limit_key = "maxEventsPerTrigger"
        if self.max_events_per_trigger:
            options[rate_limit_key] = str(self.max_events_per_trigger)
        secrets = {
            option: os.environ[env_var] for option, env_var in self.secrets.items()
        }
        return {**options, **self.options, **secrets}

    def _file_options(self) -> dict[str, object]:
        options = {"recursiveFileLookup": "true", "maxFileAge": _UNLIMITED_DURATION}
        if self.max_bytes_per_trigger:
            options["maxBytesPerTrigger"] = self.max_bytes_per_trigger
        elif max_events := self.max_events_per_trigger:
            options["maxFilesPerTrigger"] = max(
                1, max_events // (self.events_per_file or max_events)
            )
        return {**options, **self.options}

    def _present_files(self, spark: SparkSession) -> str:
        """Return the path hashes of the existing files as comma-separated SQL literals.

        This collects one value per file to the driver, where Spark's file source also holds the listing.
        """
        files_df = spark.read.load(self.path, "binaryFile", recursiveFileLookup="true")
        return ",".join(
            f"{file_id}L" for (file_id,) in files_df.selectExpr(_FILE_ID).collect()
        )


def to_stream_glob(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams only accept directories or globs."""
    fs = Files(spark, path)
    if not fs.is_file(path):
        return path
    folder, name = fs.absolute(path).rsplit("/", 1)
    return f"{folder}/{{{name}}}"


def _to_properties(entries: Column) -> Column:
    return F.transform(
        entries,
        lambda entry: F.struct(
            entry["key"].alias("propkey"),
            entry["value"].cast("string").alias("propvalue"),
        ),
    )


def _select_envelope(records: DataFrame, **columns: Column) -> DataFrame:
    columns["deliveredtime"] = F.current_timestamp()
    return records.select(
        [columns[f.name].cast(f.dataType).alias(f.name) for f in ENVELOPE_SCHEMA]
    )


def kafka_envelope(records: DataFrame) -> DataFrame:
    """Map Kafka records to the envelope schema. Kafka has no publisher field, so the ``publisher`` header is used."""
    headers = _to_properties(records["headers"])
    return _select_envelope(
        records,
        sequencenumber=records["offset"],
        partitionid=records["partition"],
        huboffset=records["offset"],
        enqueuedtime=records["timestamp"],
        publisher=F.get(
            F.filter(headers, lambda header: header["propkey"] == "publisher"), 0
        )["propvalue"],
        partitionkey=records["key"],
        userproperties=headers,
        systemproperties=F.expr(
            "map('topic', topic, 'timestampType', string(timestampType))"
        ),
        body=records["value"],
    )


def eventhubs_envelope(records: DataFrame) -> DataFrame:
    return _select_envelope(
        records,
        sequencenumber=records["sequenceNumber"],
        partitionid=records["partition"],
        huboffset=records["offset"],
        enqueuedtime=records["enqueuedTime"],
        publisher=records["publisher"],
        partitionkey=records["partitionKey"],
        userproperties=_to_properties(F.map_entries("properties")),
        systemproperties=records["systemProperties"],
        body=records["body"],
    )


_ENVELOPE_BUILDERS = {"kafka": kafka_envelope, "eventhubs": eventhubs_envelope}

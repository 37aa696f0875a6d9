"""A Parquet table with atomic, exactly-once batch commits.

Spark writes each change as a new *part*. A single rename then publishes a small *snapshot* listing the
table's parts and the last batch committed by each stream. Parts live in a hidden directory, so reading
the table as plain Parquet fails instead of returning stale rows. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import time
import uuid
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.files import Files
from tillstream.session import create_literal_df

# Column identifying the part a row is stored in. Part names sort in commit order.
PART_NAME = "part_name"
_MAX_RETAINED_SNAPSHOTS = 5


class CommitConflict(RuntimeError):
    """Raised when another writer has modified the table. Nothing from the failed commit is published."""


@dataclass(frozen=True)
class Batch:
    """A micro-batch identifier. Includes the query ID because batch numbers are only unique per query."""

    stream: str
    number: int


@dataclass(frozen=True)
class Part:
    """The files written by one commit, for a single partition if the table is partitioned."""

    name: str
    partition: str | None
    files: int
    size: int


@dataclass(frozen=True)
class Snapshot:
    """The state of the table as of a commit."""

    number: int = -1
    schema: StructType | None = None
    parts: Sequence[Part] = ()
    batches: Mapping[str, int] = field(default_factory=dict)
    layout: Mapping[str, Any] = field(default_factory=dict)

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.stream, -1) >= batch.number


class Table:
    """A table stored at ``path``. Writes that specify a ``batch`` are idempotent.

    Once replaced, parts written by this instance are retained for ``keep_replaced`` so that running
    queries can finish, then deleted. Parts from other runs are not deleted, only listed by ``unused_paths``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        keep_replaced: timedelta = timedelta(hours=1),
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.partition_by = partition_by
        self._files = Files(spark, path)
        self.folder = self._files.absolute(path)
        self._keep_replaced = keep_replaced
        self._write_options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            **(write_options or {}),
        }
        self._newest = Snapshot()
        self._listeners: list[Callable[[Batch | None], None]] = []
        self._own_snapshots: deque[int] = deque()
        self._own_parts: set[str] = set()
        self._replaced: deque[tuple[float, str]] = deque()

    def layout(self) -> dict[str, Any]:
        """Return the metadata readers need besides the schema. It is stored in every snapshot and never changes."""
        return {"partition_by": self.partition_by}

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot."""
        snapshots_dir = f"{self.folder}/_snapshots"
        snapshot = self._newest
        file_names = (
            self._files.names(snapshots_dir)
            if self._files.exists(snapshots_dir)
            else []
        )
        latest_version = max(map(int, filter(str.isdigit, file_names)), default=-1)
        if latest_version != snapshot.number:
            metadata = json.loads(
                self._files.recall(f"{snapshots_dir}/{latest_version}")
            )
            metadata["schema"] = StructType.fromJson(metadata["schema"])
            metadata["parts"] = [Part(**part) for part in metadata["parts"]]
            self._newest = snapshot = Snapshot(**metadata)
        return snapshot

    def exists(self) -> bool:
        return self.snapshot().number >= 0

    def holds(self, batch: Batch | None) -> bool:
        return self.snapshot().holds(batch)

    def path(self, part: Part) -> str:
        return self._part_folder(part.name, part.partition)

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read the latest snapshot, or a given recent ``snapshot``. Later commits do not affect the result."""
        return self.scan(snapshot or self.snapshot()).drop(PART_NAME)

    def scan(
        self, snapshot: Snapshot, parts: Sequence[Part] | None = None
    ) -> DataFrame:
        """Return the raw rows of a snapshot, or a subset of its parts, including the ``part_name`` column."""
        if snapshot.schema is None:
            raise FileNotFoundError(f"Nothing has been committed to {self.folder}")
        self._checked_layout(snapshot)
        schema = StructType(list(snapshot.schema)).add(PART_NAME, "string")
        paths = [
            self.path(part) for part in (snapshot.parts if parts is None else parts)
        ]
        if not paths:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/_parts"
        )
        return reader.parquet(*paths).select(schema.names)

    def unused_paths(self) -> list[str]:
        """List replaced or uncommitted part directories.

        They are safe to delete once no query is reading them and no job is writing to the table.
        """
        stored_paths = self._files.matching(
            self._part_folder("*", "*" if self.partition_by else None)
        )
        return sorted(
            set(stored_paths) - {self.path(part) for part in self.snapshot().parts}
        )

    def create(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` if it does not exist."""
        if not self.exists():
            self.commit(Snapshot(), rows)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        self.commit(self.snapshot(), rows, batch=batch)

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        snapshot = self.snapshot()
        self.commit(snapshot, rows, snapshot.parts, batch)

    def commit(
        self,
        last: Snapshot,
        rows: DataFrame,
        parts_to_replace: Sequence[Part] = (),
        batch: Batch | None = None,
    ) -> None:
        """Commit ``rows`` on top of the ``last`` snapshot, in place of ``parts_to_replace``.

        The schema can change only when all parts are replaced.
        """
        layout = self._checked_layout(last)
        replaced_parts = set(parts_to_replace)
        if last.holds(batch):
            return
        retained_parts = [part for part in last.parts if part not in replaced_parts]
        if retained_parts and dict(rows.dtypes) != {
            f.name: f.dataType.simpleString() for f in last.schema
        }:
            raise ValueError(
                f"Rows of {rows.schema.simpleString()} do not fit a table of {last.schema.simpleString()}"
            )
        part_name = f"{last.number + 1:012}-{uuid.uuid4().hex[:8]}"
        try:
            parts = retained_parts + self._write(rows, part_name)
        except Exception:
            self._files.remove(self._part_folder(part_name))
            raise
        batches = (
            {**last.batches, batch.stream: batch.number} if batch else last.batches
        )
        self._publish(
            Snapshot(
                last.number + 1,
                last.schema if retained_parts else rows.schema,
                parts,
                batches,
                layout,
            )
        )
        for listener in self._listeners:
            listener(batch)
        self._tidy({*self._own_parts, part_name}, {part.name for part in parts})

    def after_commit(self, listener: Callable[[Batch | None], None]) -> None:
        self._listeners.append(listener)

    def _checked_layout(self, snapshot: Snapshot) -> dict[str, Any]:
        layout = json.loads(json.dumps(self.layout()))
        if snapshot.layout and snapshot.layout != layout:
            raise ValueError(
                f"{self.folder} is laid out as {snapshot.layout}, not as {layout}"
            )
        return layout

    def _write(self, rows: DataFrame, part_name: str) -> list[Part]:
        part_dir = self._part_folder(part_name)
        rows.write.options(**self._write_options).parquet(
            part_dir, partitionBy=self.partition_by
        )
        partitions = (
            [entry.split("=")[1] for entry in self._files.names(part_dir)]
            if self.partition_by
            else [None]
        )
        return [
            Part(
                part_name,
                value,
                *self._files.usage(self._part_folder(part_name, value)),
            )
            for value in partitions
        ]

    def _publish(self, snapshot: Snapshot) -> None:
        text = json.dumps({**asdict(snapshot), "schema": snapshot.schema.jsonValue()})
        is_stale = self.snapshot().number >= snapshot.number
        if (
            is_stale
            or self._files.remember(
                f"{self.folder}/_snapshots/{snapshot.number}", lambda: text
            )
            != text
        ):
            raise CommitConflict(f"{self.folder} was changed by another writer")
        self._newest = snapshot
        self._own_snapshots.append(snapshot.number)

    def _tidy(self, written_parts: set[str], active_parts: set[str]) -> None:
        now = time.monotonic()
        self._own_parts = written_parts & active_parts
        self._replaced.extend(
            (now, part_name) for part_name in written_parts - active_parts
        )
        while (
            self._replaced
            and now - self._replaced[0][0] >= self._keep_replaced.total_seconds()
        ):
            self._files.remove(self._part_folder(self._replaced.popleft()[1]))
        while len(self._own_snapshots) > _MAX_RETAINED_SNAPSHOTS:
            self._files.remove(
                f"{self.folder}/_snapshots/{self._own_snapshots.popleft()}"
            )

    def _part_folder(self, part_name: str, partition: str | None = None) -> str:
        part_dir = f"{self.folder}/_parts/{PART_NAME}={part_name}"
        return (
            part_dir
            if partition is None
            else f"{part_dir}/{self.partition_by}={partition}"
        )

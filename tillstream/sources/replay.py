"""Replay archived messages as streams in a specified order.

Archive files are unordered, but jobs with a watermark or a last-write-wins merge need ordered input.
A replay sorts the messages into directories of files that Spark's file source reads in
micro-batches, oldest first.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import re
import time
from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.files import Files
from tillstream.functions.clock import slot_start
from tillstream.session import is_local_mode, total_cores
from tillstream.sources.hub import EARLIEST, HubSource
from tillstream.streaming.event_time import END_OF_STREAM
from tillstream.workspace import (
    FAST_PARQUET_WRITE_OPTIONS,
    generate_unique_path,
    get_checkpoint_root,
)

# Approximate maximum messages per core per trigger when no rate limit is set. This bounds the state
# that a batch adds to a partition, which is stored on the heap in local mode and on disk on a cluster.
_EVENTS_PER_LOCAL_CORE = 400_000
_EVENTS_PER_CLUSTER_CORE = 5_000_000
# Split even a small archive, so that jobs carry state across batches as they do on a live hub.
MIN_BATCHES = 2

_MIN_ROWS_PER_FILE = 10_000
# Range partition boundaries are sampled, so leave headroom below the rate limit.
_FILL_FACTOR = 0.85
_UNLIMITED = 0
# A time window may be written to a single file, which needs small row groups to be split across tasks.
_SPLITTABLE_PARQUET_OPTIONS = {"parquet.block.size": str(4 << 20)}


def events_per_core(spark: SparkSession) -> int:
    return _EVENTS_PER_LOCAL_CORE if is_local_mode(spark) else _EVENTS_PER_CLUSTER_CORE


class _TemporaryHubs:
    """File-backed hubs in a temporary directory that is deleted on close."""

    def __init__(self, spark: SparkSession, entities: Sequence[str]):
        self.entities = tuple(entities)
        self._folder = generate_unique_path(spark, "replay")
        self._files = Files(spark, self._folder)

    def close(self) -> None:
        self._files.remove(self._folder)


class Replay(_TemporaryHubs):
    """File-backed hubs sized to replay about ``expected_rows`` messages in total.

    Each trigger reads at most ``max_events_per_trigger`` from a hub. Without that limit the batch size
    scales with the cluster, so only omit it for jobs whose results do not depend on batch boundaries.

    All hubs are split into files at the same sort key boundaries, so that none runs ahead of the
    others and inflates the join state.
    """

    def __init__(
        self,
        spark: SparkSession,
        entities: Sequence[str],
        expected_rows: int,
        max_events_per_trigger: int | None = None,
        min_batches: int = MIN_BATCHES,
    ):
        super().__init__(spark, entities)
        self._inboxes = self._folder
        self._kept = f"{get_checkpoint_root(spark)}/kept-replays"
        for entity in entities:
            self._files.make_folder(self._inbox(entity))
        cores = total_cores(spark)
        rows_per_core = events_per_core(spark)
        self._cap = max_events_per_trigger
        max_batch_rows = (
            self._cap * _FILL_FACTOR if self._cap else cores * rows_per_core
        )
        self._batch_rows = max(
            1, math.ceil(min(max_batch_rows, expected_rows / min_batches))
        )
        target_files = round(self._batch_rows / len(entities) / _MIN_ROWS_PER_FILE)
        self._files_per_trigger = max(
            min(cores, target_files), math.ceil(self._batch_rows / rows_per_core)
        )
        self._deliveries = 0
        self._clock_seconds = itertools.count(int(time.time()))

    def source(self, entity: str, start: str = EARLIEST) -> HubSource:
        if self._cap:
            limit = {
                "max_events_per_trigger": self._cap,
                "events_per_file": self._cap // self._files_per_trigger,
            }
        else:
            limit = {
                "max_events_per_trigger": None,
                "options": {"maxFilesPerTrigger": str(self._files_per_trigger)},
            }
        return HubSource(entity, self._inbox(entity), start=start, **limit)

    def deliver(
        self,
        messages: DataFrame,
        order_by: Sequence[str] = (),
        *,
        last: bool = False,
        rows: int | None = None,
    ) -> None:
        """Append each message to the hub for its ``entity``.

        Without ``order_by``, messages are only split into files, which avoids a shuffle. Set ``last`` on
        the final ordered delivery to append the end-of-stream marker, which closes every open window.
        ``rows`` is the message count, if known.
        """
        if last and not order_by:
            raise ValueError("Only an ordered delivery can end the stream")
        if order_by:
            rows = messages.count() if rows is None else rows
            num_files = (
                max(1, math.ceil(rows / self._batch_rows)) * self._files_per_trigger
            )
            messages = _range_partition_and_sort(
                self._with_end_marks(messages) if last else messages,
                order_by,
                num_files,
            )
            # Splitting an oversized partition delays its hub by one file, so only do it to enforce a rate limit.
            rows_per_file = (
                self._cap // self._files_per_trigger if self._cap else _UNLIMITED
            )
        else:
            rows_per_file = math.ceil(self._batch_rows / self._files_per_trigger)
        staging_path = f"{self._folder}/_draft-{self._deliveries}"
        messages.write.options(
            maxRecordsPerFile=rows_per_file, **FAST_PARQUET_WRITE_OPTIONS
        ).parquet(staging_path, partitionBy="entity")
        for entity in self.entities:
            partition_path = f"{staging_path}/entity={entity}"
            if not self._files.exists(partition_path):
                messages.drop("entity").limit(0).write.parquet(partition_path)
            self._date_in_writing_order(partition_path)
            self._files.publish(
                partition_path, f"{self._inbox(entity)}/delivery-{self._deliveries}"
            )
        self._deliveries += 1

    def reuse(self, content_key: object, populate: Callable[[], None]) -> None:
        """Use the cached hubs for this ``content_key`` and batch size, or ``populate`` and cache them on a miss.

        ``content_key`` must identify everything that ``populate`` delivers. Cached hubs are not deleted
        on close and must not receive further deliveries.
        """
        cache_key = repr(
            (
                content_key,
                self.entities,
                self._cap,
                self._batch_rows,
                self._files_per_trigger,
            )
        )
        cache_path = f"{self._kept}/{hashlib.sha256(cache_key.encode()).hexdigest()}"
        if not self._files.exists(cache_path):
            populate()
            self._files.make_folder(self._kept)
            self._files.publish(self._folder, cache_path)
        self._inboxes = cache_path

    def _inbox(self, entity: str) -> str:
        return f"{self._inboxes}/{entity}"

    def _with_end_marks(self, messages: DataFrame) -> DataFrame:
        end = F.lit(END_OF_STREAM)
        markers = messages.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(list(self.entities))), end, end
        )
        return messages.unionByName(
            markers.toDF("entity", "enqueuedtime", "deliveredtime"),
            allowMissingColumns=True,
        )

    def _date_in_writing_order(self, folder: str) -> None:
        """Set increasing modification times in part file order.

        The file source reads by modification time, but tasks can finish writing in any order.
        """
        names = sorted(self._files.names(folder), key=_part_file_sort_key)
        self._files.set_modified(
            {f"{folder}/{name}": next(self._clock_seconds) * 1000 for name in names}
        )


class TimedReplay(_TemporaryHubs):
    """File-backed hubs that receive one window of ``deliveredtime`` per delivery, regardless of message count."""

    def __init__(
        self, spark: SparkSession, entities: Sequence[str], window_duration: timedelta
    ):
        super().__init__(spark, entities)
        self.span_start = slot_start("deliveredtime", window_duration)

    def source(self, entity: str) -> HubSource:
        return HubSource(
            entity,
            f"{self._folder}/delivery-*/entity={entity}",
            max_events_per_trigger=None,
        )

    def deliveries(self, messages: DataFrame) -> Iterator[int]:
        """Publish one window per iteration and yield its ``span_start``. Empty input produces one empty delivery."""
        staging_path = f"{self._folder}/_waiting"
        windowed_df = messages.withColumn("span", self.span_start)
        windowed_df.write.options(
            **FAST_PARQUET_WRITE_OPTIONS, **_SPLITTABLE_PARQUET_OPTIONS
        ).parquet(staging_path, partitionBy=["span", "entity"])
        window_starts = sorted(
            int(name.removeprefix("span=")) for name in self._files.names(staging_path)
        )
        for start in window_starts:
            self._files.publish(
                f"{staging_path}/span={start}", f"{self._folder}/delivery-{start}"
            )
            yield start
        if not window_starts:
            for entity in self.entities:
                messages.drop("entity").write.parquet(f"{staging_path}/entity={entity}")
            self._files.publish(staging_path, f"{self._folder}/delivery-0")
            yield 0


def _range_partition_and_sort(
    messages: DataFrame, order_by: Sequence[str], num_partitions: int
) -> DataFrame:
    """Range-partition messages and sort within each partition.

    Salting with the input partition ID lets a heavily duplicated message span several partitions.
    """
    salted_df = messages.withColumn("origin", F.spark_partition_id())
    return (
        salted_df.repartitionByRange(num_partitions, *order_by, "origin")
        .drop("origin")
        .sortWithinPartitions("entity", *order_by)
    )


def _part_file_sort_key(file_name: str) -> tuple[int, int]:
    """Parse the task number and per-task file counter from a Spark part file name."""
    task, counter = re.fullmatch(r"part-(\d+)-.*[-.]c(\d+)\..*", file_name).groups()
    return int(task), int(counter)

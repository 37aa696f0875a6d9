"""Start, await and stop streaming jobs."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.files import Files
from tillstream.session import (
    default_settings,
    forced_settings,
    is_local_mode,
    shuffle_partitions,
    run_concurrently,
)
from tillstream.streaming.progress import ProgressLog

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# RocksDB lets state exceed the executor heap, and changelog checkpointing uploads only the changes.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_PROGRESS_INTERVAL_SECONDS = 5
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"
_start_lock = threading.Lock()


@dataclass(frozen=True)
class Job:
    """The definition of a streaming query and its sink. It can be restarted after it stops."""

    spark: SparkSession
    writer: DataStreamWriter
    settings: Mapping[str, str] = field(default_factory=dict)
    closing_steps: Sequence[Callable[[], None]] = ()

    def without_idle_batches(self) -> Job:
        """Disable no-data micro-batches, deferring state eviction to the next batch with data.

        Use this for jobs that emit nothing when only the watermark advances.
        """
        return replace(self, settings={**self.settings, _NO_DATA_BATCHES_KEY: "false"})

    def with_idle_batches(self) -> Job:
        """Enable no-data micro-batches, so the latest watermark applies to the next batch after a pause in input."""
        return replace(self, settings={**self.settings, _NO_DATA_BATCHES_KEY: "true"})

    def ending_with(self, *steps: Callable[[], None]) -> Job:
        """Add steps that run concurrently once the job has drained its sources."""
        return replace(self, closing_steps=(*self.closing_steps, *steps))

    def close(self) -> None:
        if self.closing_steps:
            run_concurrently(self.spark, *self.closing_steps)

    def start(
        self,
        checkpoint: str,
        *,
        name: str | None = None,
        until_drained: bool = False,
        every: str = "0 seconds",
    ) -> StreamingQuery:
        """Start or resume from ``checkpoint``, which must not be shared with another job.

        The job runs until stopped, using ``every`` as its trigger interval. With ``until_drained`` it
        processes the currently available data, respecting source rate limits, and then terminates.
        """
        trigger = {"availableNow": True} if until_drained else {"processingTime": every}
        writer = self.writer.option("checkpointLocation", checkpoint).trigger(**trigger)
        if name:
            writer = writer.queryName(name)
        # A query copies the session's settings on start, so the caller's settings can be restored afterwards.
        with (
            _start_lock,
            default_settings(self.spark, _stream_settings(self.spark, checkpoint)),
            forced_settings(self.spark, self.settings),
        ):
            return writer.start()

    def drain(
        self, checkpoint: str, progress_log: ProgressLog | None = None
    ) -> StreamingQuery:
        """Process all currently available data and return the terminated query."""
        query = self.start(checkpoint, until_drained=True)
        await_queries([query], progress_log)
        self.close()
        return query


@contextmanager
def stopping(queries: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Stop all started queries on exit, including when a later query fails to start."""
    started = []
    try:
        for query in queries:
            started.append(query)
        yield started
    finally:
        for query in started:
            query.stop()


def await_queries(
    queries: Iterable[StreamingQuery], progress_log: ProgressLog | None = None
) -> None:
    """Wait for concurrent queries to terminate, updating ``progress_log`` periodically and at the end.

    If one fails, stop the others and raise its error.
    """
    with stopping(queries) as started:
        running = started
        while running:
            next_log_time = time.monotonic() + _PROGRESS_INTERVAL_SECONDS
            try:
                while running and time.monotonic() < next_log_time:
                    running = [
                        query
                        for query in running
                        if not query.awaitTermination(1 / len(running))
                    ]
            finally:
                if progress_log:
                    for query in started:
                        progress_log.record(query)


def _stream_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    settings = {
        # The partition count cannot be changed once the checkpoint is created.
        "spark.sql.shuffle.partitions": str(shuffle_partitions(spark)),
        # Let AQE coalesce a small batch that is cached for two tables, so that it writes fewer files.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # Pre-aggregate a hot key's rows into a few sessions before the shuffle.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    if not is_local_mode(spark):
        settings |= CLUSTER_SETTINGS
    if Files(spark, checkpoint).absolute(checkpoint).startswith("file:"):
        # On a mounted file system, the default checkpoint file manager spawns several processes per rename.
        settings["spark.sql.streaming.checkpointFileManagerClass"] = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        # Hadoop already writes a checksum file alongside each local file.
        settings["spark.sql.streaming.checkpoint.fileChecksum.enabled"] = "false"
    return settings

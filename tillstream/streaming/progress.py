"""Streaming job monitoring: per-batch metrics, backlog and job status."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.files import Files
from tillstream.operators.ranking import latest_per_key

BATCH_RECORD_SCHEMA = (
    "job STRING, batch_no BIGINT, started_at TIMESTAMP, duration_ms BIGINT, input_rows BIGINT, "
    "state_rows BIGINT, state_bytes BIGINT, late_rows BIGINT, backlog_rows BIGINT"
)
_PROGRESS_RETENTION_KEY = "spark.sql.streaming.numRecentProgressUpdates"
# Far more batches than can finish in the few seconds between polls, since each writes two checkpoint files.
_MIN_RETAINED_REPORTS = 2000


class ProgressLog:
    """Writes one metrics record per batch to ``folder`` for the queries passed to ``record``.

    Increases the session's progress update retention so that no batch is missed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        spark.conf.set(
            _PROGRESS_RETENTION_KEY,
            max(int(spark.conf.get(_PROGRESS_RETENTION_KEY)), _MIN_RETAINED_REPORTS),
        )
        self._spark = spark
        self._folder = folder
        self._files = Files(spark, folder)
        self._files.make_folder(folder)
        self._last_recorded: dict[str, int] = {}

    def record(self, query: StreamingQuery) -> None:
        """Write metrics for the batches that the query has completed since the last call."""
        last_batch_id = self._last_recorded.get(query.runId, -1)
        # Parse lazily from the JVM query, since PySpark's recentProgress would convert thousands of retained reports.
        latest_first = (
            json.loads(progress.json())
            for progress in reversed(query._jsq.recentProgress())
        )
        unrecorded = takewhile(
            lambda report: report["batchId"] > last_batch_id, latest_first
        )
        # Skip idle triggers, which report progress without running a batch.
        new_reports = [
            report for report in unrecorded if "addBatch" in report["durationMs"]
        ][::-1]
        if new_reports:
            lines = (json.dumps(_to_batch_record(report)) for report in new_reports)
            self._files.write_text(
                f"{self._folder}/{query.runId}-{new_reports[0]['batchId']}.json",
                "\n".join(lines),
            )
            self._last_recorded[query.runId] = new_reports[-1]["batchId"]

    def read(self) -> DataFrame:
        return read_progress(self._spark, self._folder)


def _to_batch_record(report: Mapping[str, Any]) -> dict[str, Any]:
    state_operators = report["stateOperators"]
    return {
        "job": report["name"] or report["id"],
        "batch_no": report["batchId"],
        "started_at": report["timestamp"],
        "duration_ms": report["durationMs"]["triggerExecution"],
        "input_rows": report["numInputRows"],
        "state_rows": sum(operator["numRowsTotal"] for operator in state_operators),
        "state_bytes": sum(operator["memoryUsedBytes"] for operator in state_operators),
        "late_rows": sum(
            operator["numRowsDroppedByWatermark"] for operator in state_operators
        ),
        "backlog_rows": get_offset_lag(report["sources"]),
    }


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Read the batch metrics written by a ``ProgressLog``."""
    return spark.read.schema(BATCH_RECORD_SCHEMA).json(folder).filter("job IS NOT NULL")


def get_offset_lag(sources: Sequence[Mapping[str, Any]]) -> int | None:
    """Return the total offset lag after a batch, or None if any source lacks offsets by topic and partition."""
    latest, consumed = (
        [_sum_offsets(source.get(key)) for source in sources]
        for key in ("latestOffset", "endOffset")
    )
    return None if None in latest + consumed else sum(latest) - sum(consumed)


def _sum_offsets(offsets: object) -> int | None:
    if isinstance(offsets, dict) and all(
        isinstance(topic, dict) for topic in offsets.values()
    ):
        return sum(sum(topic.values()) for topic in offsets.values())
    return None


def progress_report(
    batches: DataFrame,
    message_counts: DataFrame | None = None,
    stalled_after: timedelta = timedelta(minutes=5),
    behind_after: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Return each recorded batch with its throughput, remaining backlog and job ``status``.

    File sources do not report a backlog. For them, pass ``message_counts`` with the total ``messages``
    available to each ``job``; only those jobs are then reported.

    A job with zero backlog is ``caught_up``. Otherwise it is ``stalled`` if no further batch finished
    within ``stalled_after``, ``behind`` if clearing the backlog at this throughput would take longer
    than ``behind_after``, or else ``running``.
    """
    job_window = Window.partitionBy("job").orderBy("batch_no")
    if message_counts is not None:
        backlog_rows = F.greatest(
            F.col("messages") - F.sum("input_rows").over(job_window), F.lit(0)
        )
        batches = (
            batches.join(message_counts, "job")
            .withColumn("backlog_rows", backlog_rows)
            .drop("messages")
        )
    finished_ms = F.unix_millis("started_at") + F.col("duration_ms")
    next_finish_ms = F.coalesce(
        F.lead(finished_ms).over(job_window), F.unix_millis(F.current_timestamp())
    )
    throughput = F.expr("input_rows * 1000 / greatest(duration_ms, 1)")
    status = (
        F.when(F.col("backlog_rows") == 0, "caught_up")
        .when(
            (next_finish_ms - finished_ms) / 1000 > stalled_after.total_seconds(),
            "stalled",
        )
        .when(
            F.col("backlog_rows") > throughput * behind_after.total_seconds(), "behind"
        )
        .otherwise("running")
    )
    return batches.withColumns({"rows_per_second": throughput, "status": status})


def latest_status(report: DataFrame) -> DataFrame:
    """Return the progress report row for each job's latest batch."""
    return latest_per_key(report, ["job"], ["started_at", "batch_no"]).orderBy("job")

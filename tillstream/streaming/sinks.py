"""Streaming sinks. All sinks except ``preview`` write each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillstream.streaming.runner import Job
from tillstream.tables.compaction import compact
from tillstream.tables.keyed import KeyedTable
from tillstream.tables.table import Batch, Table

Transform = Callable[[DataFrame], DataFrame]

COMPACTION_INTERVAL_BATCHES = 100


def to_files(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    format: str = "parquet",
    **options: str,
) -> Job:
    """Append to ``path`` using Spark's built-in file sink, or the sink for another ``format``.

    Use this for append-only streams that need no per-batch processing.
    """
    writer = (
        rows.writeStream.format(format)
        .outputMode("append")
        .options(path=path, **options)
    )
    return Job(
        rows.sparkSession, writer.partitionBy(*partition_by) if partition_by else writer
    )


def for_each_batch(
    rows: DataFrame,
    batch_fn: Callable[[DataFrame, Batch], object],
    mode: str = "append",
) -> Job:
    """Call ``batch_fn`` with each micro-batch and the identifier that tables use to detect replays."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stable across restarts from the same checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "The batch's query is unknown; PYSPARK_PIN_THREAD must stay enabled"
            )
        batch_fn(batch_df, Batch(query_id, batch_id))

    return Job(
        rows.sparkSession, rows.writeStream.outputMode(mode).foreachBatch(on_batch)
    )


def append_batch(
    table: Table,
    rows: DataFrame,
    batch: Batch,
    compact_every: int = COMPACTION_INTERVAL_BATCHES,
) -> None:
    """Append one micro-batch, compacting small files every ``compact_every`` batches."""
    table.append(rows, batch)
    if (batch.number + 1) % compact_every == 0:
        compact(table)


def append_to(
    rows: DataFrame, table: Table, transform: Transform = lambda df: df
) -> Job:
    """Append each micro-batch to a table, first applying ``transform`` for operations unsupported on streams."""
    return commit_each_batch(
        rows,
        table,
        lambda df, batch: append_batch(table, transform(df), batch),
        "append",
    )


def overwrite_to(
    aggregates_df: DataFrame, table: Table, transform: Transform = lambda df: df
) -> Job:
    """Overwrite a table with the complete aggregation result after each micro-batch."""
    return commit_each_batch(
        aggregates_df,
        table,
        lambda df, batch: table.replace(transform(df), batch),
        "complete",
    )


def upsert_aggregates(aggregates_df: DataFrame, table: KeyedTable) -> Job:
    """Upsert only the aggregates updated by each micro-batch, for results too large to rewrite in full."""
    return commit_each_batch(aggregates_df, table, table.merge, "update").ending_with(
        table.consolidate
    )


def merge_into(rows: DataFrame, table: KeyedTable, compute_changes: Transform) -> Job:
    """Apply ``compute_changes`` to each micro-batch and merge the result into a keyed table."""
    job = commit_each_batch(
        rows, table, lambda df, batch: table.merge(compute_changes(df), batch), "append"
    )
    return job.ending_with(table.consolidate)


def append_with_batch_number(
    rows: DataFrame, table: Table, mode: str = "append"
) -> Job:
    """Append each micro-batch with a ``batch_no`` column. ``complete`` mode appends the full result each time."""

    def append(batch_df: DataFrame, batch: Batch) -> None:
        append_batch(
            table, batch_df.selectExpr("*", f"{batch.number}L AS batch_no"), batch
        )

    return commit_each_batch(rows, table, append, mode)


def preview(rows: DataFrame, view_name: str, mode: str = "append") -> Job:
    """Expose a small result as a temporary view for exploration. The result is held in memory."""
    return Job(
        rows.sparkSession,
        rows.writeStream.format("memory").queryName(view_name).outputMode(mode),
    )


def commit_each_batch(
    rows: DataFrame,
    table: Table,
    commit_fn: Callable[[DataFrame, Batch], None],
    mode: str,
) -> Job:
    """Call ``commit_fn`` for each micro-batch not yet committed to ``table``.

    If ``commit_fn`` writes to several tables, ``table`` must be the last one written.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if table.holds(batch):
            # The batch is already committed, but must still be evaluated to advance the streaming state.
            batch_df.write.format("noop").mode("append").save()
        else:
            commit_fn(batch_df, batch)

    return for_each_batch(rows, process_batch, mode)

"""Small-file compaction for tables written by streaming jobs."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from tillstream.tables.keyed import KeyedTable
from tillstream.tables.table import PART_NAME, Table

TARGET_FILE_BYTES = 128 << 20


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each partition's small files into as few files as ``target_file_bytes`` allows.

    Parts whose files average at least half the target size are skipped, so large partitions are not
    rewritten on every run. Compaction is a single atomic commit: an interrupted run changes nothing.
    Each output file is written by its own task, regardless of partition skew.
    """
    if isinstance(table, KeyedTable):
        table.consolidate()
        return
    snapshot = table.snapshot()
    small_parts_by_partition = defaultdict(list)
    for part in snapshot.parts:
        if part.size < part.files * target_file_bytes / 2:
            small_parts_by_partition[part.partition].append(part)

    parts_to_compact, task_map, num_tasks = [], [], 0
    for partition, parts in small_parts_by_partition.items():
        num_files = max(
            1, math.ceil(sum(part.size for part in parts) / target_file_bytes)
        )
        if num_files < sum(part.files for part in parts):
            parts_to_compact += parts
            task_map += [
                F.lit(partition or ""),
                F.expr(
                    f"named_struct('first_task', {num_tasks}, 'files', {num_files})"
                ),
            ]
            num_tasks += num_files
    if not parts_to_compact:
        return

    partition = (
        F.col(table.partition_by).cast("string") if table.partition_by else F.lit("")
    )
    task_range = F.create_map(*task_map)[partition]
    task_id = task_range["first_task"] + F.pmod(
        F.hash("_metadata.file_name", "_metadata.row_index"), task_range["files"]
    )
    df = table.scan(snapshot, parts_to_compact).withColumn("task", task_id)
    table.commit(
        snapshot,
        df.repartitionById(num_tasks, "task").drop("task", PART_NAME),
        parts_to_compact,
    )

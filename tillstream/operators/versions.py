"""Build SCD Type 2 version history from each key's ordered messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import MINUTE, slot_start


def to_versions(
    messages: DataFrame, key: str, order_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one version per run of consecutive messages with equal ``value_cols`` (null-safe).

    The first of ``order_cols`` must be the message timestamp. ``version_no`` starts at 1, and each version
    is valid from ``valid_from`` to ``valid_to``, which is null for the current version.

    To avoid skew, runs are detected per key and one-minute slot, then merged using one summary row per
    slot, so a hot key is never processed by a single task. ``messages`` may be scanned twice.
    """
    time_col = order_cols[0]
    slotted = messages.withColumns(
        {"content": F.struct(*value_cols), "slot": slot_start(time_col, MINUTE)}
    )
    # Force a shuffle: input partitioned by key alone would satisfy the windows, leaving a hot key in one task.
    slotted = slotted.select(key, "slot", *order_cols, "content").repartition(
        key, "slot"
    )
    slot_window = f"OVER (PARTITION BY {key}, slot ORDER BY {', '.join(order_cols)})"
    changes = slotted.selectExpr(
        "*", f"content IS DISTINCT FROM lag(content) {slot_window} AS changed"
    )
    runs = changes.filter("changed").selectExpr(
        key,
        "slot",
        "content",
        f"row_number() {slot_window} AS run_no",
        f"{time_col} AS valid_from",
        f"lead({time_col}) {slot_window} AS valid_to",
    )
    merged_runs = runs.join(_resolve_slot_boundaries(runs, key), [key, "slot"]).filter(
        "run_no > 1 OR NOT continues"
    )
    return merged_runs.selectExpr(
        key,
        "int(numbered_before + run_no) AS version_no",
        "content.*",
        "valid_from",
        "coalesce(valid_to, next_opening) AS valid_to",
    )


def _resolve_slot_boundaries(runs: DataFrame, key: str) -> DataFrame:
    """Compute the per-slot metadata needed to merge a key's runs across slot boundaries.

    ``continues`` is true if the slot's first run extends the previous version. ``numbered_before`` is the
    offset from run number to version number. ``next_opening`` is the earliest version start in any later slot.
    """
    slot_summaries = runs.groupBy(key, "slot").agg(
        F.expr("count(*) AS runs"),
        F.expr("min_by(struct(content, valid_from, valid_to), run_no) AS first_run"),
        F.expr("max_by(content, run_no) AS last_content"),
    )
    key_window = f"OVER (PARTITION BY {key} ORDER BY slot)"
    later_slots_window = f"OVER (PARTITION BY {key} ORDER BY slot DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    boundaries = slot_summaries.selectExpr(
        "*", f"first_run.content <=> lag(last_content) {key_window} AS continues"
    )
    return boundaries.selectExpr(
        key,
        "slot",
        "continues",
        f"sum(runs - int(continues)) {key_window} - runs AS numbered_before",
        f"min(IF(continues, first_run.valid_to, first_run.valid_from)) {later_slots_window} AS next_opening",
    )

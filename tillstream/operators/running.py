"""Running aggregates over groups too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    slot: Column,
    order: Sequence[Column | str],
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running sum, minimum or maximum per key.

    Rows are ordered by ``slot`` and then by ``order``. Each slot of a key is sorted separately and seeded
    with one row that aggregates all earlier slots; only the per-slot summaries are windowed over the whole key.
    A key that fits in one task may use a null slot for all its rows, in which case it needs no summary.
    ``rows`` is read twice, so it should be cheap to read.
    """
    slotted = rows.withColumn("slot", slot)
    slot_groups = slotted.filter("slot IS NOT NULL").groupBy(*keys, "slot")
    summaries = slot_groups.agg(
        *[agg_fn(name).alias(name) for name, agg_fn in aggregates.items()]
    )
    prior_slots_window = (
        Window.partitionBy(*keys)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = summaries.withColumns(
        {
            name: agg_fn(name).over(prior_slots_window)
            for name, agg_fn in aggregates.items()
        }
    )
    seed_rows = seed_rows.filter(
        " OR ".join(f"{name} IS NOT NULL" for name in aggregates)
    )

    seeded = slotted.withColumn("own", F.lit(True)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy(*keys, "slot")
        .orderBy("own", *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = seeded.withColumns(
        {name: agg_fn(name).over(running_window) for name, agg_fn in aggregates.items()}
    )
    return totals.filter("own").drop("slot", "own")

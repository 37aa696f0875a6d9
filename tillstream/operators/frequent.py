"""Heavy-hitter detection over a stream, using a fixed number of counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.ranking import top_per_group

_KEY_KIND_WINDOW = "OVER (PARTITION BY key_kind)"


def update_summary(
    summary: DataFrame | None, keys: DataFrame, num_counters: int
) -> DataFrame:
    """Merge rows of ``key_kind`` and non-null ``key_value`` into a Misra-Gries summary.

    For each kind, the summary keeps at most ``num_counters`` keys, plus a null-key row with the exact
    total. A key's true count is between ``counter`` and ``counter + undercount``, and
    ``undercount`` never exceeds ``total / (num_counters + 1)``, regardless of how the input is batched
    (Agarwal et al., "Mergeable Summaries", 2012).
    """
    counts = keys.selectExpr(
        "key_kind",
        "explode(array(key_value, NULL)) AS key_value",
        "1L AS counter",
        "0L AS undercount",
    )
    if summary is not None:
        counts = counts.unionByName(summary)
    merged = counts.groupBy("key_kind", "key_value").agg(
        F.expr("sum(counter) AS counter"), F.expr("max(undercount) AS undercount")
    )
    # The total row ranks first, followed by the retained keys.
    first_evicted_rank = num_counters + 2
    top_keys = top_per_group(
        merged, ["key_kind"], "counter DESC, key_value", first_evicted_rank, "place"
    )
    decremented = top_keys.selectExpr(
        "*",
        f"max(IF(place = {first_evicted_rank}, counter, 0)) {_KEY_KIND_WINDOW} AS cut",
    ).selectExpr(
        "key_kind",
        "key_value",
        "IF(key_value IS NULL, counter, counter - cut) AS counter",
        f"max(undercount) {_KEY_KIND_WINDOW} + cut AS undercount",
    )
    return decremented.filter("counter > 0")


def find_frequent_keys(summary: DataFrame, min_percent: float) -> DataFrame:
    """Return every key that may reach ``min_percent`` of its kind's ``total``, with an upper-bound ``estimate``."""
    estimates = summary.selectExpr(
        "key_kind",
        "key_value",
        "counter + undercount AS estimate",
        f"max(IF(key_value IS NULL, counter, NULL)) {_KEY_KIND_WINDOW} AS total",
    )
    return estimates.filter(
        f"key_value IS NOT NULL AND estimate * 100 >= total * {min_percent}"
    )

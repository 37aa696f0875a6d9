"""A stream-stream interval join that stores its state in hash buckets of many rows.

State store cost depends on the number of entries written, read or removed, and very little on their size.
Spark still shuffles the rows, drops late data, and triggers a bucket's timeout when one of its rows expires.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillstream.functions.clock import to_micros

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIRS_PER_CHUNK = 1 << 16
# pandas loses precision in integer columns that contain nulls, and converts timestamps to a time zone. These
# types are therefore passed as a number plus a not-null flag, using the (encode, decode) SQL functions below.
_NUMERIC_CONVERSIONS = {
    "bigint": ("bigint", "bigint"),
    "timestamp": ("unix_micros", "timestamp_micros"),
}


def join_in_buckets(
    leading: DataFrame,
    following: DataFrame,
    join_keys: Sequence[str],
    time_cols: tuple[str, str],
    within: timedelta,
    differing: tuple[str, str] | None,
    how: str,
    num_buckets: int,
) -> DataFrame:
    """Join two watermarked streams on ``join_keys`` where the following row is 0 to ``within`` after the leading row.

    A pair is emitted as soon as both rows have arrived, provided that their ``differing`` columns differ.
    A ``left`` join emits an unmatched leading row once the watermark has passed its window.
    """
    sides = []
    for df, time_col, compare_col, is_leading in zip(
        (leading, following), time_cols, differing or time_cols, (True, False)
    ):
        joinable_sql = " AND ".join(
            f"`{name}` IS NOT NULL" for name in (*join_keys, compare_col)
        )
        tagged = df.selectExpr(
            "*",
            f"{time_col} AS _clock",
            f"unix_micros({time_col}) AS _instant",
            f"unix_micros({time_col}) + {to_micros(within) if is_leading else 0} AS _deadline",
            f"{is_leading} AS _leads",
            f"{joinable_sql} AS _pairable",
            f"pmod(xxhash64({', '.join(join_keys)}), {num_buckets}) AS _bundle",
        )
        sides.append(
            tagged if is_leading and how == "left" else tagged.where("_pairable")
        )
    events = (
        sides[0]
        .unionByName(sides[1], allowMissingColumns=True)
        .where("_clock IS NOT NULL")
    )

    left_dtypes = leading.dtypes
    right_dtypes = following.drop(*join_keys).dtypes
    packed_exprs = [
        f"{expr} AS `{name}`"
        for name, expr in _packed(left_dtypes + right_dtypes).items()
    ]
    packed_keys = _packed(
        [(name, dtype) for name, dtype in left_dtypes if name in join_keys]
    )
    join = _BucketedJoin(
        list(packed_keys),
        list(_packed(left_dtypes)),
        list(_packed(right_dtypes)),
        differing,
        how == "left",
    )
    events, schema = (
        events.selectExpr(
            *packed_exprs,
            "_clock",
            "_instant",
            "_deadline",
            "_leads",
            "_pairable",
            "_bundle",
        ),
        events.selectExpr(*packed_exprs).schema,
    )
    joined = events.groupBy("_bundle").applyInPandasWithState(
        join.advance,
        schema,
        "waiting BINARY",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return joined.selectExpr(
        *[_unpack_expr(name, dtype) for name, dtype in left_dtypes + right_dtypes]
    )


def _packed(dtypes: Sequence[tuple[str, str]]) -> dict[str, str]:
    """Return the SQL expressions that encode the given columns for pandas, keyed by output column name."""
    exprs = {}
    for name, dtype in dtypes:
        if dtype in _NUMERIC_CONVERSIONS:
            exprs[name] = f"coalesce({_NUMERIC_CONVERSIONS[dtype][0]}(`{name}`), 0)"
            exprs[f"_has_{name}"] = f"`{name}` IS NOT NULL"
        else:
            exprs[name] = f"`{name}`"
    return exprs


def _unpack_expr(name: str, dtype: str) -> str:
    expr = (
        f"IF(`_has_{name}`, {_NUMERIC_CONVERSIONS[dtype][1]}(`{name}`), NULL)"
        if dtype in _NUMERIC_CONVERSIONS
        else f"`{name}`"
    )
    return f"{expr} AS `{name}`"


@dataclass(frozen=True)
class _BucketedJoin:
    keys: list[str]
    leading: list[str]
    following: list[str]
    differing: tuple[str, str] | None
    outer: bool

    def advance(
        self, _: tuple, input_chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Emit a bucket's new join results for one micro-batch, and keep its unexpired rows in state."""
        buffered = (
            [pa.ipc.deserialize_pandas(state.get[0], use_threads=False)]
            if state.exists
            else []
        )
        incoming = [
            chunk.drop(columns=["_clock", "_bundle"]).assign(_matched=False)
            for chunk in input_chunks
            if len(chunk)
        ]
        rows = pd.concat(buffered + incoming, ignore_index=True)
        is_matched = rows["_matched"].to_numpy(copy=True)
        if incoming:
            for left_idx, right_idx in self._new_pairs(
                rows, np.arange(len(rows)) >= sum(map(len, buffered))
            ):
                is_matched[left_idx] = True
                yield self._joined(rows, left_idx, right_idx)

        expiry_ms = -(-rows["_deadline"].to_numpy() // 1000)
        is_retained = expiry_ms >= state.getCurrentWatermarkMs()
        if self.outer and len(
            unmatched_idx := np.flatnonzero(
                rows["_leads"].to_numpy() & ~is_matched & ~is_retained
            )
        ):
            # A leading row already has nulls in the following side's columns, so it can supply both sides.
            yield self._joined(rows, unmatched_idx, unmatched_idx)
        if is_retained.any():
            serialized = pa.ipc.serialize_pandas(
                rows.assign(_matched=is_matched)[is_retained],
                nthreads=1,
                preserve_index=False,
            )
            state.update((serialized.to_pybytes(),))
            state.setTimeoutTimestamp(max(int(expiry_ms[is_retained].min()), 1))
        else:
            state.remove()

    def _new_pairs(
        self, rows: pd.DataFrame, is_new: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of matching pairs that include at least one new row, in bounded chunks."""
        group_ids = (
            rows.groupby(self.keys, sort=False, dropna=False).ngroup().to_numpy()
        )
        unique_times, time_ranks = np.unique(
            np.concatenate([rows["_instant"], rows["_deadline"]]), return_inverse=True
        )
        # Encode (join key, time) as a single integer sort key.
        sort_keys, upper_bounds = group_ids * len(unique_times) + time_ranks.reshape(
            2, -1
        )
        is_joinable = rows["_pairable"].to_numpy()
        is_leading = is_joinable & rows["_leads"].to_numpy()
        is_following = is_joinable & ~is_leading
        for left_mask, right_mask in (
            (is_leading & is_new, is_following),
            (is_leading & ~is_new, is_following & is_new),
        ):
            for left_idx, right_idx in _iter_pairs_in_range(
                np.flatnonzero(left_mask),
                np.flatnonzero(right_mask),
                sort_keys,
                upper_bounds,
            ):
                if self.differing:
                    left_values, right_values = (
                        rows[name].to_numpy() for name in self.differing
                    )
                    is_different = left_values[left_idx] != right_values[right_idx]
                    left_idx = left_idx[is_different]
                    right_idx = right_idx[is_different]
                if len(left_idx):
                    yield left_idx, right_idx

    def _joined(
        self, rows: pd.DataFrame, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> pd.DataFrame:
        sides = ((self.leading, left_idx), (self.following, right_idx))
        return pd.DataFrame(
            {
                name: rows[name].values[indices]
                for names, indices in sides
                for name in names
            }
        )


def _iter_pairs_in_range(
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    sort_keys: np.ndarray,
    upper_bounds: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of index pairs where left sort key <= right sort key <= left upper bound."""
    right_idx = right_idx[np.argsort(sort_keys[right_idx])]
    range_ends = np.searchsorted(sort_keys[right_idx], upper_bounds[left_idx], "right")
    match_counts = range_ends - np.searchsorted(
        sort_keys[right_idx], sort_keys[left_idx], "left"
    )
    cumulative_counts = np.cumsum(match_counts)
    total_pairs = int(match_counts.sum())
    for offset in range(0, total_pairs, _PAIRS_PER_CHUNK):
        pair_ids = np.arange(offset, min(offset + _PAIRS_PER_CHUNK, total_pairs))
        left_pos = np.searchsorted(cumulative_counts, pair_ids, "right")
        yield left_idx[left_pos], right_idx[
            range_ends[left_pos] - (cumulative_counts[left_pos] - pair_ids)
        ]

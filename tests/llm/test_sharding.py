from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.comparing import rows_of
from tests.llm.corpora import uses_python_udf, with_conflicting_columns
from tillstream.llm.sharding import assign_shards, write_shards
from tillstream.session import create_literal_df

SOURCE_SIZES = {"hot": 1500, "middling": 403, None: 90, "rare": 9}
ROWS = list(enumerate(Counter(SOURCE_SIZES).elements()))


def table(spark, rows=ROWS, partitions=3):
    return create_literal_df(spark, rows, "doc_id long, source string").repartition(
        partitions
    )


def collect_shards(sharded_df) -> list[list]:
    shards = {}
    for row in sharded_df.orderBy("shard", "slot").collect():
        assert row.slot == len(shards.setdefault(row.shard, []))
        shards[row.shard].append(row)
    return list(shards.values())


def test_rows_are_ordered_by_fractional_rank(spark):
    hashed_df = table(spark).selectExpr(
        "*", "xxhash64(4, doc_id) AS draw", "xxhash64(4, source) AS stratum"
    )
    ranks, fractional_ranks = Counter(), {}
    for row in hashed_df.orderBy("draw").collect():
        fractional_ranks[row.doc_id] = (
            ranks[row.source] + row.stratum % 2**20 / 2**20
        ) / SOURCE_SIZES[row.source]
        ranks[row.source] += 1
    sharded_df = assign_shards(table(spark), 8, seed=4)
    assert [
        row.doc_id for shard in collect_shards(sharded_df) for row in shard
    ] == sorted(fractional_ranks, key=fractional_ranks.get)
    assert not uses_python_udf(sharded_df)


@pytest.mark.parametrize("count", [1, 7, 8])
def test_shards_are_balanced_and_stratified_by_source(spark, count):
    shards = collect_shards(assign_shards(table(spark), count))
    assert len(shards) == count and max(map(len, shards)) - min(map(len, shards)) <= 1
    for shard in shards:
        source_counts = Counter(row.source for row in shard)
        assert all(
            abs(source_counts[source] - size / count) < 3
            for source, size in SOURCE_SIZES.items()
        )


def test_single_row_sources_are_evenly_distributed(spark):
    rows = [
        (doc_id, "large" if doc_id % 2 else f"site-{doc_id}") for doc_id in range(1600)
    ]
    for shard in collect_shards(assign_shards(table(spark, rows), 4)):
        assert 170 < sum(row.source == "large" for row in shard) < 230


def test_assignment_depends_on_seed_but_not_partitioning(spark):
    baseline = rows_of(assign_shards(table(spark, partitions=1), 8))
    assert baseline == rows_of(assign_shards(table(spark, ROWS[::-1], 6), 8))
    assert baseline != rows_of(assign_shards(table(spark), 8, seed=1))


def test_preserves_nulls_duplicates_and_extra_columns(spark):
    rows = [(None, None), (None, None), (1, "a"), (1, "a"), (1, "b")]
    input_df = with_conflicting_columns(
        table(spark, rows), "shard", "SLOT", "size", "rank", "own", "salt"
    )
    shards = collect_shards(assign_shards(input_df, 8))
    assert Counter((row.doc_id, row.source) for (row,) in shards) == Counter(rows)
    assert {(row["size"], row["odd.name"], row.tags["a"]) for (row,) in shards} == {
        ("mine", "mine", 1)
    }
    assert assign_shards(table(spark, []), 8).collect() == []


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(table(spark), 2), str(tmp_path / "shards"))
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(1001))

"""Tests for atomic commits, idempotent batch writes, keyed merges and compaction."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tests.comparing import to_multiset, rows_of
from tillstream.files import Files
from tillstream.session import create_literal_df
from tillstream.streaming.sinks import append_batch
from tillstream.tables.compaction import compact
from tillstream.tables.keyed import KeyedTable
from tillstream.tables.names import convert_to_keyed_table, open_table, register
from tillstream.tables.rules import Aggregate, KeepLatest, Overwrite, Upsert
from tillstream.tables.table import Batch, CommitConflict, Table


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "a table")


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(spark, rows, "k BIGINT, v BIGINT").coalesce(
        1
    )


def count_files(table: Table) -> int:
    return sum(part.files for part in table.snapshot().parts)


def test_batch_append_is_idempotent_per_stream(spark, folder, pairs):
    Table(spark, folder).append(pairs((1, 1)), Batch("first", 0))
    reopened = Table(spark, folder)
    reopened.append(pairs((1, 1)), Batch("first", 0))
    reopened.append(pairs((2, 2)), Batch("second", 0))
    assert rows_of(reopened.read()) == to_multiset((1, 1), (2, 2))


def test_failed_write_is_rolled_back(spark, folder, pairs):
    table = Table(spark, folder)
    table.create(pairs((1, 1)))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).selectExpr(
                "id AS k", "IF(id = 7, raise_error('no'), id) AS v"
            ),
            Batch("s", 0),
        )
    assert rows_of(table.read()) == to_multiset((1, 1)) and not table.holds(
        Batch("s", 0)
    )
    assert table.unused_paths() == []


def test_task_retry_does_not_duplicate_rows(spark, folder):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    table = Table(spark, folder)
    df = spark.range(0, 50_000, 1, 2)
    table.append(df.mapInArrow(fail_on_first_attempt, df.schema))
    assert rows_of(table.read()) == rows_of(df)


def test_reads_are_snapshot_isolated(spark, folder, pairs):
    table = Table(spark, folder)
    table.create(pairs((1, 1)))
    table.create(pairs((9, 9)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("v", F.col("v") + 1))
    assert (rows_of(snapshot_df), rows_of(table.read())) == (
        to_multiset((1, 1)),
        to_multiset((1, 2)),
    )


@pytest.mark.parametrize("changes", [1, 8])
def test_commit_from_stale_snapshot_raises_conflict(spark, folder, pairs, changes):
    table = Table(spark, folder)
    other_writer = Table(spark, folder)
    table.create(pairs((1, 1)))
    stale_snapshot = table.snapshot()
    for _ in range(changes):
        other_writer.replace(pairs((2, 2)))
    with pytest.raises(CommitConflict):
        table.commit(stale_snapshot, pairs((3, 3)), stale_snapshot.parts)
    assert rows_of(table.read()) == to_multiset((2, 2))


def test_schema_change_requires_full_replace(spark, folder, pairs):
    table = Table(spark, folder)
    new_schema_df = pairs((2, 2)).withColumn("v", F.lit("text"))
    table.append(pairs((1, 1)))
    with pytest.raises(ValueError, match="do not fit"):
        table.append(new_schema_df)
    table.replace(new_schema_df)
    assert rows_of(table.read()) == to_multiset((2, "text"))


def test_repeated_replace_cleans_up_only_files_from_own_run(
    spark, folder, pairs, tmp_path
):
    Table(spark, folder).replace(pairs((0, 0)))
    table = Table(spark, folder, keep_replaced=timedelta(0))
    path_counts = []
    (previous_run_part,) = table.snapshot().parts
    for batch_id in range(10):
        table.replace(pairs((batch_id, batch_id)), Batch("s", batch_id))
        path_counts.append(len(list(tmp_path.rglob("*"))))
    assert len(set(path_counts[5:])) == 1 and table.unused_paths() == [
        table.path(previous_run_part)
    ]
    assert rows_of(open_table(spark, folder).read()) == to_multiset((9, 9))


@pytest.mark.parametrize("max_parts", [1, 3, 100])
def test_upserts_match_sql_merge_regardless_of_compaction(
    spark, folder, pairs, max_parts
):
    rng = random.Random(max_parts)
    expected = [(rng.choice([None, 0, 0, rng.randrange(300)]), n) for n in range(400)]
    table = KeyedTable(spark, folder, ["k"], Upsert(), max_parts)
    table.create(pairs(*expected))
    for batch_id in range(6):
        changes = {
            key: rng.choice([None, -batch_id]) for key in rng.sample(range(20), 8)
        }
        table.merge(
            pairs(*changes.items(), (None, batch_id), (None, batch_id)),
            Batch("s", batch_id),
        )
        inserted = [
            (key, value) for key, value in changes.items() if key not in dict(expected)
        ]
        expected = (
            [(key, changes.get(key, value)) for key, value in expected]
            + inserted
            + [(None, batch_id)] * 2
        )
    assert rows_of(table.read()) == to_multiset(*expected)
    assert len(table.snapshot().parts) <= max_parts + 2

    compact(table)
    (part,) = table.snapshot().parts
    assert rows_of(spark.read.parquet(table.path(part))) == to_multiset(*expected)


@pytest.mark.parametrize(
    ("rule", "merged"),
    [(Overwrite(), 3), (KeepLatest(["v"]), 7), (Aggregate({"v": "sum"}), 15)],
)
def test_reopened_keyed_table_preserves_merge_rule(spark, folder, pairs, rule, merged):
    table = KeyedTable(spark, folder, ["k"], rule)
    for changes_df in (pairs((1, 5), (2, 1)), pairs((1, 7)), pairs(), pairs((1, 3))):
        table.merge(changes_df)
    assert rows_of(open_table(spark, folder).read()) == to_multiset((1, merged), (2, 1))
    assert rows_of(table.lookup(pairs((1, 0), (9, 0)).select("k"))) == to_multiset(
        (1, merged)
    )
    with pytest.raises(ValueError, match="laid out"):
        Table(spark, folder).read()


def test_small_batches_do_not_rewrite_a_large_table(spark, folder, pairs):
    table = KeyedTable(spark, folder, ["k"], max_parts=2)
    table.create(spark.range(50_000).selectExpr("id AS k", "xxhash64(id) AS v"))
    (base_part,) = table.snapshot().parts
    for n in range(5):
        table.merge(pairs((n, 0)))
    assert (
        table.snapshot().parts[0] == base_part
        and table.read().filter("v = 0").count() == 5
    )


def test_registered_table_reflects_merges(spark, folder, pairs, tmp_path):
    table = KeyedTable(spark, folder, ["k"], Upsert(), max_parts=3)
    table.create(pairs((1, 1), (1, 2)))
    register(table, "registry.pairs", str(tmp_path / "database"))
    register(table, "registry.pairs")
    for n in range(4):
        table.merge(pairs((n, 9), (None, n)))
        assert rows_of(spark.sql("SELECT * FROM registry.pairs")) == rows_of(
            table.read()
        )


def test_compaction_by_path_updates_catalog_unless_name_was_reassigned(
    spark, pairs, tmp_path
):
    old_table, table = (
        KeyedTable(spark, str(tmp_path / name), ["k"]) for name in ("former", "table")
    )
    for target, value in ((old_table, 1), (table, 2)):
        target.create(pairs((1, 0)))
        register(target, "maintained.pairs", str(tmp_path / "database"))
        target.merge(pairs((1, value)))
    for target in (table, old_table):
        compact(open_table(spark, target.folder))
    df = spark.newSession().sql("SELECT * FROM maintained.pairs")
    assert rows_of(df) == to_multiset((1, 2)) and sorted(df.inputFiles()) == sorted(
        table.read().inputFiles()
    )


def test_conversion_to_keyed_table_keeps_original_as_backup(
    spark, folder, pairs, tmp_path
):
    spark.sql(f"CREATE DATABASE adopted LOCATION '{tmp_path}/database'")
    pairs((1, 1), (2, 2)).write.saveAsTable("adopted.pairs")
    reader_session = spark.newSession()
    table = KeyedTable(spark, folder, ["k"])
    assert rows_of(reader_session.table("adopted.pairs")) == to_multiset((1, 1), (2, 2))
    for value in (5, 6):
        convert_to_keyed_table(table, "adopted.pairs")
        table.merge(pairs((2, value)))
        assert rows_of(reader_session.table("adopted.pairs")) == to_multiset(
            (1, 1), (2, value)
        )
    (backup,) = spark.catalog.listTables("adopted", "pairs_until_*")
    assert rows_of(spark.table(f"adopted.{backup.name}")) == to_multiset((1, 1), (2, 2))


@pytest.fixture
def crowded(spark, folder):
    table = Table(spark, folder, partition_by="day")
    for _ in range(3):
        table.append(
            spark.range(0, 3000, 1, 2).selectExpr(
                "sha2(string(id), 256) AS text", "int(id % 100 = 0) AS day"
            )
        )
    return table


def test_compaction_preserves_rows_and_sizes_files_per_partition(crowded):
    before = rows_of(crowded.read())
    compact(crowded, target_file_bytes=256 << 10)
    assert rows_of(crowded.read()) == before
    assert {part.partition: part.files for part in crowded.snapshot().parts} == {
        "0": 3,
        "1": 1,
    }
    compacted_version = crowded.snapshot().number
    compact(crowded, target_file_bytes=256 << 10)
    assert crowded.snapshot().number == compacted_version


def test_failed_compaction_leaves_table_unchanged(crowded, monkeypatch):
    def fail_publish(*_):
        raise OSError("made-up outage")

    before = rows_of(crowded.read()), count_files(crowded)
    monkeypatch.setattr(Files, "publish", fail_publish)
    with pytest.raises(OSError, match="outage"):
        compact(crowded)
    assert (rows_of(crowded.read()), count_files(crowded)) == before


def test_direct_read_of_compacted_table_fails_instead_of_returning_duplicates(
    spark, crowded
):
    compact(crowded)
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(crowded.folder)


def test_append_batch_compacts_and_removes_replaced_files(spark, folder, pairs):
    table = Table(spark, folder, keep_replaced=timedelta(0))
    for batch_id in range(4):
        append_batch(table, pairs((batch_id, 0)), Batch("s", batch_id), compact_every=3)
    assert count_files(table) == 2 and table.unused_paths() == []
    assert rows_of(table.read()) == to_multiset(*[(n, 0) for n in range(4)])

"""Shared storage for intermediate data that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstream.files import Files
from tillstream.session import is_local_mode

# Intermediate files are read only once or twice, so dictionary encoding is not worth the cost.
FAST_PARQUET_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
    return sc.getCheckpointDir()


def generate_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path for intermediate tables. It is deleted on exit, so do not read them afterwards."""
    path = generate_unique_path(spark, purpose)
    try:
        yield path
    finally:
        Files(spark, path).remove(path)


def write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back."""
    rows.write.options(**FAST_PARQUET_WRITE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_and_collect_metrics(
    rows: DataFrame, path: str, *metric_exprs: str
) -> tuple[DataFrame, list]:
    """Write ``rows`` and compute SQL aggregates in the same pass. Return the reloaded DataFrame and the metrics."""
    observation = Observation()
    metric_cols = [F.expr(f"{expr} AS m{i}") for i, expr in enumerate(metric_exprs)]
    stored_df = write_and_reload(rows.observe(observation, *metric_cols), path)
    return stored_df, [observation.get[f"m{i}"] for i in range(len(metric_exprs))]


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` to Parquet to truncate their lineage.

    The files survive executor loss, and their size on disk helps Spark choose a join strategy.
    """
    return write_and_reload(rows, generate_unique_path(rows.sparkSession, purpose))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions in the block. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

"""Utilities for processing Arrow text batches with NumPy inside Spark tasks, using bounded memory."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import tillstream
from tillstream.files import Files
from tillstream.session import default_settings
from tillstream.workspace import generate_unique_path

# Keep chunks small: intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 4 << 20
_CONTEXTS_WITH_LIBRARY: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers, whether or not it is installed there."""
    package_dir = Path(tillstream.__file__).parent
    if spark.sparkContext in _CONTEXTS_WITH_LIBRARY or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    path = f"{generate_unique_path(spark, 'tillstream')}.zip"
    Files(spark, path).write_bytes(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python to ``CHUNK_BYTES``.

    Spark allocates the buffers for these batches off-heap.
    """
    return default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES)}
    )


def chunk_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on chunks of a few megabytes, measured on the first column.

    Values are never split across chunks.
    """
    distribute_library(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in iter_chunks(columns[0])
            ]
        )

    return F.arrow_udf(apply, return_type)


def iter_chunks(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes`` over a string or binary array. Empty input yields one empty slice."""
    lengths = pc.binary_length(values).fill_null(0).to_numpy()
    boundaries = (
        np.flatnonzero(np.diff(lengths_to_offsets(lengths)[:-1] // chunk_bytes)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
    )


def iter_chunks_by_key(
    batches: Iterator[pa.RecordBatch],
    key: str,
    payload_column: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    """Group each batch by ``key`` and yield (key value, chunk) pairs, sized by the bytes in ``payload_column``.

    The ``key`` column must have low cardinality and contain no nulls.
    """
    for batch in batches:
        for key_value in pc.unique(batch[key]):
            group = batch.filter(pc.equal(batch[key], key_value))
            yield from (
                (key_value, group[row_slice])
                for row_slice in iter_chunks(group[payload_column], chunk_bytes)
            )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack numeric array segments into binary values, which Spark transfers whole rather than element by element."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary or string values into a flat ``dtype`` array and per-value offsets, treating nulls as empty."""
    packed = packed.cast(pa.large_binary()).fill_null(b"")
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    if not len(packed):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data_buffer = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, packed.offset * 8)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def struct(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

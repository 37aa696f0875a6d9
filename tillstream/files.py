"""File utilities for any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_MAX_THREADS = 16
_PATHS_PER_THREAD = 500


def get_input_paths(rows: DataFrame) -> list[str]:
    """Return a DataFrame's input files as sorted, URL-decoded paths."""
    return sorted(map(unquote, rows.inputFiles()))


class Files:
    """File operations that jobs need beyond reading and writing DataFrames.

    Uses the Hadoop FileSystem API, so ``hdfs://`` and ``abfss://`` paths work like local ones.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, excluding the hidden ones that Spark's readers skip."""
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[str]:
        """Return the absolute paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern))
        ]

    def usage(self, path: str) -> tuple[int, int]:
        """Return the file count and total size in bytes under a path."""
        summary = self._system.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def modified(self, path: str) -> int:
        """Return a path's modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path(path)).getModificationTime()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def set_modified(self, epoch_millis: Mapping[str, int]) -> None:
        """Set each path's modification time. Raise ``OSError`` if the update is ignored, as on object stores."""
        with ThreadPoolExecutor(
            min(_MAX_THREADS, 1 + len(epoch_millis) // _PATHS_PER_THREAD)
        ) as pool:
            list(
                pool.map(
                    lambda path: self._system.setTimes(
                        self._path(path), epoch_millis[path], -1
                    ),
                    epoch_millis,
                )
            )
        path = min(epoch_millis)
        if self.modified(path) != epoch_millis[path]:
            raise OSError(f"The file system does not keep modification times: {path}")

    def publish(self, staging_path: str, target_path: str) -> bool:
        """Atomically rename a staging folder to its final path. Return False if the target already exists."""
        if self.exists(target_path):
            return False
        if not self._system.rename(self._path(staging_path), self._path(target_path)):
            raise OSError(f"Could not rename {staging_path} to {target_path}")
        # If a concurrent writer created the target first, the rename moved the staging folder inside it.
        nested_path = f"{target_path}/{staging_path.rsplit('/', 1)[-1]}"
        if self.exists(nested_path):
            self._system.rename(self._path(nested_path), self._path(staging_path))
            return False
        return True

    def remember(self, folder: str, value_factory: Callable[[], str]) -> str:
        """Return the write-once value stored in ``folder``, computing and persisting it on first use."""
        if not self.exists(folder):
            staging_path = f"{folder}.draft-{uuid.uuid4().hex}"
            self.write_text(f"{staging_path}/value", value_factory())
            self.publish(staging_path, folder)
        return self.recall(folder)

    def recall(self, folder: str) -> str:
        return self.read_text(f"{folder}/value")

    def remove(self, path: str) -> None:
        """Recursively delete a file or folder. Use only on paths that the caller created."""
        self._system.delete(self._path(path), True)

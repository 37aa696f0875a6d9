"""Fault injection for verifying a job's crash recovery on real data."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException

from tillstream.streaming.runner import Job
from tillstream.tables.table import Batch, Table


class InjectedCrash(RuntimeError):
    """Raised by ``CrashInjector`` to simulate a crash."""


class CrashInjector:
    """Crashes a job after a batch is committed to a table but before the checkpoint records it."""

    def __init__(self) -> None:
        self.crashes = 0

    def crash_after(self, table: Table, commits: int = 1) -> None:
        """Inject one crash right after ``table`` has committed ``commits`` more batches."""

        def on_commit(batch: Batch | None) -> None:
            nonlocal commits
            if batch is None:
                return
            commits -= 1
            if commits == 0:
                self.crashes += 1
                raise InjectedCrash(
                    f"Rehearsed crash after {batch} reached {table.folder}"
                )

        table.after_commit(on_commit)

    def drain(self, job: Job, checkpoint: str) -> None:
        """Run the job to completion, restarting it after each injected crash. Other errors propagate."""
        while True:
            crashes_before = self.crashes
            try:
                job.drain(checkpoint)
                return
            except StreamingQueryException:
                if self.crashes == crashes_before:
                    raise

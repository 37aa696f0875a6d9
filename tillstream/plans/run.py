"""Execution context for running streaming jobs against an archive."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack, closing
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.functions.clock import DAY
from tillstream.messages import (
    ENQUEUE_ORDER,
    ITEMVIEW,
    TRANSACTION,
    decode_purchases,
    decode_views,
)
from tillstream.operators.shards import HotKeys
from tillstream.session import total_cores
from tillstream.sources.archive import Archive
from tillstream.sources.hub import HubSource
from tillstream.sources.replay import Replay, TimedReplay, events_per_core
from tillstream.sources.territories import read_territory_file, write_territory_file
from tillstream.streaming.event_time import with_watermark
from tillstream.streaming.runner import Job, stopping
from tillstream.streaming.sinks import to_files
from tillstream.tables.table import Table
from tillstream.workspace import generate_unique_path

BOTH_HUBS = (TRANSACTION, ITEMVIEW)
# Default time at which restart drills interrupt a job: the November sales peak.
PEAK_TRAFFIC_TIME = datetime(2024, 11, 2, tzinfo=UTC)

_BYTES_PER_CORE = 128 << 20


class Run:
    """Provides jobs with input streams, and with table and checkpoint directories under ``work_dir``.

    ``work_dir`` must be new and defaults to a directory under ``spark.checkpoint.dir``. If
    ``max_events_per_trigger`` is unset, the micro-batch size scales with the cluster. Replay copies of
    the hubs are deleted when the ``with`` block exits; job output is retained. With ``keep_replays``,
    sorted copies of full hubs are also retained, and later runs with that setting reuse them to skip the sort.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        work_dir: str | None = None,
        max_events_per_trigger: int | None = None,
        keep_replays: bool = False,
    ):
        self.spark = spark
        self.archive = Archive(spark, folder)
        self.bytes_per_trigger = total_cores(spark) * _BYTES_PER_CORE
        self._work_dir = work_dir or generate_unique_path(spark, "run")
        self._cap = max_events_per_trigger
        self._keep_replays = keep_replays
        self._replays = ExitStack()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._replays.close()

    def folder(self, name: str) -> str:
        return f"{self._work_dir}/{name}"

    def checkpoint(self, job_name: str = "job") -> str:
        return self.folder(f"checkpoints/{job_name}")

    def table(self, name: str) -> Table:
        return Table(self.spark, self.folder(name))

    def sample_schema(self, entity: str) -> StructType:
        return self.archive.payload_schemas[entity]

    def territory_file(self, name: str) -> DataFrame:
        """Round-trip an archived territory list through the pipe-delimited file format that jobs consume."""
        write_territory_file(self.archive.table(name), self.folder(name))
        return read_territory_file(self.spark, self.folder(name))

    def messages(self, *entities: str) -> DataFrame:
        """Return archived hub messages, excluding the envelope columns that only the raw table stores."""
        return self.archive.hubs(*entities).selectExpr(
            "entity", *ENQUEUE_ORDER, "deliveredtime", "body"
        )

    def stream(self, entity: str) -> DataFrame:
        """Stream a hub in arbitrary order, reading it in place unless an event limit requires smaller files."""
        if self._cap:
            return self.replay(entity, order=(), messages=self.archive.hubs(entity))
        source = HubSource(
            entity,
            self.archive.path(f"{entity}_hub"),
            max_bytes_per_trigger=self.bytes_per_trigger,
        )
        return source.open(self.spark)

    def replay(
        self, entity: str, order: Sequence[str] = ENQUEUE_ORDER, **options: Any
    ) -> DataFrame:
        """Replay a single hub in the given order; see ``replay_together``."""
        return self.replay_together([entity], order, **options)[0]

    def replay_together(
        self,
        entities: Sequence[str] = BOTH_HUBS,
        order: Sequence[str] = ENQUEUE_ORDER,
        *,
        last: bool = False,
        messages: DataFrame | None = None,
    ) -> list[DataFrame]:
        """Replay hubs, or only ``messages``, in sync and in order. ``last`` closes all windows at the end."""
        is_full_replay = messages is None
        if is_full_replay:
            messages = self.messages(*entities)
        row_count = messages.count()
        hubs = self._replays.enter_context(
            closing(Replay(self.spark, entities, row_count, self._cap))
        )
        deliver = partial(hubs.deliver, messages, order, last=last, rows=row_count)
        if is_full_replay and self._keep_replays:
            hubs.reuse(
                (
                    [self.archive.edition(f"{entity}_hub") for entity in entities],
                    list(order),
                    last,
                ),
                deliver,
            )
        else:
            deliver()
        return [hubs.source(entity).open(self.spark) for entity in entities]

    def purchases_and_views(self, *purchase_fields: str) -> tuple[DataFrame, DataFrame]:
        """Replay both hubs to completion in enqueue order and return the watermarked, decoded streams."""
        purchase_hub, view_hub = map(with_watermark, self.replay_together(last=True))
        return decode_purchases(purchase_hub, purchase_fields), decode_views(view_hub)

    def empty_hubs(self, entities: Sequence[str]) -> Replay:
        """Create empty hubs for the caller to populate in stages. Each stage produces at least one micro-batch."""
        hubs = Replay(
            self.spark,
            entities,
            self.archive.hubs(*entities).count(),
            self._cap,
            min_batches=1,
        )
        return self._replays.enter_context(closing(hubs))

    def timed_hubs(
        self, entities: Sequence[str], interval: timedelta = DAY
    ) -> TimedReplay:
        return self._replays.enter_context(
            closing(TimedReplay(self.spark, entities, interval))
        )

    def hot_customers(self, slot_width: timedelta | None) -> HotKeys:
        """Return customers whose events in one time slot would overload a task in a replayed micro-batch."""
        return self.archive.hot_customers(
            slot_width,
            self._cap or total_cores(self.spark) * events_per_core(self.spark),
        )

    def drain(self, job: Job, name: str = "job") -> None:
        job.drain(self.checkpoint(name))

    def drain_by_span(self, job: Job, hubs: TimedReplay) -> dict[int, datetime]:
        """Run a job over ``hubs``, one micro-batch per interval. Return the watermark at each interval's arrival."""
        watermarks, watermark = {}, None
        with stopping([job.start(self.checkpoint())]) as (query,):
            for interval_start in hubs.deliveries(self.messages(*hubs.entities)):
                if watermark:
                    watermarks[interval_start] = datetime.fromisoformat(watermark)
                query.processAllAvailable()
                watermark = query.lastProgress.eventTime.get("watermark")
        job.close()
        return watermarks

    def drain_to_files(self, rows: DataFrame, name: str) -> DataFrame:
        """Append a stream to a Parquet directory until it is exhausted, then read the output back."""
        self.drain(to_files(rows, self.folder(name)), name)
        return self.spark.read.schema(rows.schema.toDDL()).parquet(self.folder(name))

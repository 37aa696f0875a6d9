"""Load stream and job definitions from a TOML settings file and run the configured jobs."""

from __future__ import annotations

import inspect
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.deploy.kinds import JOB_FACTORIES, Inputs
from tillstream.sources.hub import HubSource
from tillstream.streaming.event_time import ALLOWED_LATENESS
from tillstream.streaming.progress import ProgressLog
from tillstream.streaming.runner import Job, await_queries

_COMMON_JOB_KEYS = ("kind", "checkpoint", "every", "lateness_seconds")


class SettingsError(ValueError):
    """Raised when user-supplied settings are invalid."""


@dataclass(frozen=True)
class JobSettings:
    """Settings common to all jobs, plus kind-specific ``options``."""

    kind: str
    checkpoint: str
    every: str = "0 seconds"
    lateness_seconds: float = ALLOWED_LATENESS.total_seconds()
    options: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def from_section(cls, section: Mapping[str, Any]) -> JobSettings:
        options = dict(section)
        common_settings = {
            key: options.pop(key) for key in _COMMON_JOB_KEYS if key in options
        }
        job = cls(**common_settings, options=options)
        if job.kind not in JOB_FACTORIES:
            raise ValueError(
                f"unknown kind '{job.kind}'; choose from {', '.join(JOB_FACTORIES)}"
            )
        inspect.signature(JOB_FACTORIES[job.kind]).bind(None, **options)
        return job


@dataclass(frozen=True)
class Deployment:
    """Streams keyed by entity, jobs keyed by name, Spark configuration and an optional progress log folder."""

    streams: Mapping[str, HubSource]
    jobs: Mapping[str, JobSettings]
    spark: Mapping[str, Any] = field(default_factory=dict)
    progress: str | None = None

    @classmethod
    def from_toml(cls, text: str) -> Deployment:
        """Parse and validate settings so that errors surface before any job starts."""
        section_name, streams, jobs = "settings", {}, {}
        try:
            sections = tomllib.loads(text)
            for entity, section in sections.pop("streams", {}).items():
                section_name = f"streams.{entity}"
                streams[entity] = HubSource(entity, **section)
            for name, section in sections.pop("jobs", {}).items():
                section_name = f"jobs.{name}"
                jobs[name] = JobSettings.from_section(section)
            section_name = "settings"
            if len({job.checkpoint.rstrip("/") for job in jobs.values()}) < len(jobs):
                raise ValueError("every job needs a checkpoint of its own")
            return cls(streams, jobs, **sections)
        except (TypeError, ValueError) as error:
            raise SettingsError(f"[{section_name}] {error}") from error

    def job(self, spark: SparkSession, name: str) -> Job:
        settings = self.jobs[name]
        inputs = Inputs(
            spark,
            self.streams,
            settings.checkpoint,
            timedelta(seconds=settings.lateness_seconds),
        )
        return JOB_FACTORIES[settings.kind](inputs, **settings.options)

    def run(
        self,
        spark: SparkSession,
        job_names: Sequence[str] = (),
        until_drained: bool = False,
    ) -> None:
        """Run the named jobs (all by default) concurrently. If one fails, stop the others and raise its error."""
        if unknown_jobs := set(job_names) - set(self.jobs):
            raise SettingsError(f"No such job: {', '.join(sorted(unknown_jobs))}")
        progress_log = ProgressLog(spark, self.progress) if self.progress else None
        jobs = {name: self.job(spark, name) for name in job_names or self.jobs}

        def start_query(name: str) -> StreamingQuery:
            settings = self.jobs[name]
            return jobs[name].start(
                settings.checkpoint,
                name=name,
                until_drained=until_drained,
                every=settings.every,
            )

        await_queries(map(start_query, jobs), progress_log)
        for job in jobs.values():
            job.close()

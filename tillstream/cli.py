"""The command line: run live jobs, query an archive, and look after tables."""

from __future__ import annotations

import argparse
import inspect
import tomllib
from collections.abc import Sequence
from pathlib import Path

from tillstream.deploy.kinds import JOB_FACTORIES
from tillstream.deploy.settings import Deployment, SettingsError
from tillstream.functions.clock import STORE_ZONE
from tillstream.jobs import erasure, ingest
from tillstream.messages import ENVELOPE_SCHEMA
from tillstream.plans.catalog import QUERIES, get_query_settings
from tillstream.session import build_session
from tillstream.sources.samples import infer_sample_file_schema
from tillstream.streaming.progress import latest_status, progress_report, read_progress
from tillstream.tables.compaction import compact
from tillstream.tables.names import open_table, read_output


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        options.command(options)
    except (SettingsError, FileNotFoundError) as error:
        parser.error(str(error))


def _list(options: argparse.Namespace) -> None:
    """List the kinds of live job and the queries over an archive."""
    for heading, functions in (("Kinds of job", JOB_FACTORIES), ("Queries", QUERIES)):
        print(f"{heading}:")
        for name, function in functions.items():
            print(f"  {name}: {inspect.getdoc(function).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run the jobs of a settings file."""
    deployment = Deployment.from_toml(Path(options.settings).read_text("utf-8"))
    deployment.run(
        build_session(settings=deployment.spark), options.jobs, options.until_drained
    )


def _query(options: argparse.Namespace) -> None:
    """Run one query over an archive folder, and show or store its result."""
    query = QUERIES[options.name]
    settings = dict(options.settings)
    if unknown := set(settings) - set(known := get_query_settings(query)):
        raise SettingsError(
            f"{options.name} has no setting {', '.join(unknown)}; it has: {', '.join(known) or 'none'}"
        )
    result = query(build_session(), options.archive, **settings)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)


def _show(options: argparse.Namespace) -> None:
    """Show the first rows of a table that a job keeps."""
    read_output(build_session(), options.table).show(options.rows, truncate=60)


def _compact(options: argparse.Namespace) -> None:
    """Combine a table's small files, and list the folders that it no longer uses."""
    table = open_table(build_session(), options.table)
    compact(table)
    print(*table.unused_paths(), sep="\n")


def _backfill(options: argparse.Namespace) -> None:
    """Append to a raw table the archived messages that it lacks."""
    spark = build_session()
    archived = spark.read.schema(ENVELOPE_SCHEMA).parquet(options.messages)
    ingest.backfill(archived, ingest.raw_table(spark, options.table), options.zone)


def _reparse(options: argparse.Namespace) -> None:
    """Decode a raw table's stored text again by a sample document with more fields."""
    spark = build_session()
    ingest.reparse(
        ingest.raw_table(spark, options.table),
        infer_sample_file_schema(spark, options.sample),
    )


def _erase(options: argparse.Namespace) -> None:
    """Erase listed customers from raw and keyed tables, and list the replaced folders that may still hold them."""
    spark = build_session()
    for folder in options.tables:
        print(
            *erasure.erase_customers(
                open_table(spark, folder), spark.read.parquet(options.requests)
            ),
            sep="\n",
        )


def _status(options: argparse.Namespace) -> None:
    """Show each job's last batch from a progress folder."""
    latest_status(
        progress_report(read_progress(build_session(), options.progress))
    ).show(1000, truncate=False)


def _setting(text: str) -> tuple[str, object]:
    """A name and its value, which is read as in TOML, or else taken as text."""
    name, value = text.split("=", 1)
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstream", description="Retail event streams on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def add(command) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        return sub

    add(_list)

    run = add(_run)
    run.add_argument("settings", help="a TOML file of streams and jobs")
    run.add_argument("jobs", nargs="*", help="the jobs to run; all by default")
    run.add_argument(
        "--until-drained",
        action="store_true",
        help="stop once the present backlog is used up",
    )

    query = add(_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument("archive", help="the folder of Parquet tables")
    query.add_argument("--output", help="a new folder for the result as Parquet")
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    query.add_argument(
        "--set",
        dest="settings",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as work_dir=/new/folder, max_events_per_trigger=500 or training_end=2025-01-31T00:00:00Z",
    )

    show = add(_show)
    show.add_argument("table", help="the table's folder")
    show.add_argument("--rows", type=int, default=20, help="how many rows to show")

    backfill = add(_backfill)
    backfill.add_argument("table", help="the raw table's folder")
    backfill.add_argument(
        "messages",
        help="Parquet files of envelopes that the table's ingest is already past",
    )
    backfill.add_argument(
        "--zone", default=STORE_ZONE, help="the time zone of the table's wall clock"
    )

    reparse = add(_reparse)
    reparse.add_argument("table", help="the raw table's folder")
    reparse.add_argument("sample", help="a JSON file with one message body")

    erase = add(_erase)
    erase.add_argument("requests", help="Parquet files with the column customerid")
    erase.add_argument("tables", nargs="+", help="the tables' folders")

    add(_compact).add_argument("table", help="the table's folder")
    add(_status).add_argument(
        "progress", help="the folder named by 'progress' in the settings"
    )
    return parser

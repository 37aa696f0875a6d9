"""Tests for settings files and the CLI commands that use them."""

from __future__ import annotations

import inspect
from collections import Counter
from pathlib import Path

import pytest

from tests.comparing import to_multiset, rows_of
from tests.feeding import timestamp_at, purchase, view, write_parquet
from tillstream.cli import main
from tillstream.deploy.kinds import JOB_FACTORIES
from tillstream.deploy.settings import Deployment, SettingsError
from tillstream.jobs import upserts
from tillstream.session import create_literal_df
from tillstream.sources.archive import TABLE_SCHEMAS
from tillstream.tables.names import open_table, read_output, register

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "examples" / "store.toml"
SECONDS_PER_DAY = 86_400


def make_job_section(name: str, kind: str, base_dir: Path, **settings: object) -> str:
    lines = [
        f"{key} = '{value}'"
        for key, value in {
            "checkpoint": base_dir / name / "checkpoint",
            **settings,
        }.items()
    ]
    return "\n".join([f"[jobs.{name}]", f"kind = '{kind}'", *lines, ""])


def test_every_job_kind_runs_from_settings_file(
    spark, archives, purchase_hub, view_hub, tmp_path, capsys
):
    purchase_hub.send(
        *[purchase(n, id=n) for n in range(5)],
        purchase(9, item=None),
        purchase(9 * SECONDS_PER_DAY, customer=2),
    )
    view_hub.send(view(10), view(9 * SECONDS_PER_DAY))
    input_paths = {
        name: tmp_path / name for name in ("uploads", "territories", "stored_customers")
    }
    for name in ("uploads", "territories"):
        input_paths[name].mkdir()
        (input_paths[name] / "list.txt").write_text("state|territory\nCA|West\n")
    existing_customers = [{"customerid": 7, "last_transaction": timestamp_at(0)}]
    write_parquet(
        input_paths["stored_customers"],
        existing_customers,
        TABLE_SCHEMAS["stored_last_transactions"],
    )

    sections, output_paths = [f"progress = '{tmp_path}/progress'"], []
    sections.append(
        f"[streams]\ntransaction.path = '{purchase_hub.folder}'\nitemview.path = '{view_hub.folder}'"
    )
    training_queries = {
        "score_follow_ups": "follow_up_view_model",
        "flag_outliers": "sale_amount_outliers",
    }
    for kind, factory in JOB_FACTORIES.items():
        _, *parameters = inspect.signature(factory).parameters.values()
        settings = {
            p.name: input_paths.get(p.name, tmp_path / kind / p.name)
            for p in parameters
            if p.default is p.empty
        }
        output_paths += [
            path
            for name, path in settings.items()
            if name not in (*input_paths, "model")
        ]
        sections.append(make_job_section(kind, kind, tmp_path, **settings))
        if kind in training_queries:
            main(
                [
                    "query",
                    training_queries[kind],
                    archives["awkward"],
                    "--set",
                    f"work_dir={tmp_path / kind}",
                ]
            )
    (tmp_path / "store.toml").write_text("\n".join(sections))

    main(["run", str(tmp_path / "store.toml"), "--until-drained"])
    assert [
        path for path in output_paths if read_output(spark, str(path)).isEmpty()
    ] == []

    def read_output_rows(name: str, *columns: str) -> Counter:
        return rows_of(read_output(spark, str(tmp_path / name)).select(*columns or "*"))

    transaction_ids = [0, 1, 2, 3, 4, 1, 1]
    assert read_output_rows(
        "raw_ingest/table", "sequencenumber", "data.transaction.transactionid"
    ) == to_multiset(*enumerate(transaction_ids))
    assert read_output_rows("state_totals/table") == to_multiset(("CA", 7))
    assert read_output_rows("territory_totals/table") == to_multiset(("West", 7))
    assert read_output_rows("match_views/table") == to_multiset(
        *[("West", 1, 1, 9, timestamp_at(10), timestamp_at(n)) for n in range(5)]
    )
    assert read_output_rows("upsert/customers") == to_multiset(
        (1, timestamp_at(9)), (2, timestamp_at(9 * SECONDS_PER_DAY))
    )
    assert read_output_rows("upsert/transactions") == to_multiset(
        (1, 2, 1, timestamp_at(9 * SECONDS_PER_DAY)),
        *[(n, 1, 1, timestamp_at(n)) for n in (0, 2, 3, 4)],
    )
    capsys.readouterr()
    main(["status", str(tmp_path / "progress")])
    status_output = capsys.readouterr().out
    assert all(f"|{kind}" in status_output for kind in JOB_FACTORIES)


def test_ingest_starts_from_latest_offset_resumes_and_compacts(
    spark, purchase_hub, tmp_path, capsys
):
    settings_path = tmp_path / "store.toml"
    raw_path = str(tmp_path / "raw")
    parquet_path = str(tmp_path / "plain")
    settings_path.write_text(
        f"[streams.transaction]\npath = '{purchase_hub.folder}'\nstart = 'latest'\n"
        + make_job_section("one", "raw_ingest", tmp_path, table=raw_path)
        + make_job_section(
            "other", "raw_ingest", tmp_path, table=parquet_path, format="parquet"
        )
    )
    for transaction_id in range(3):
        purchase_hub.send(purchase(transaction_id, id=transaction_id))
        main(["run", str(settings_path), "--until-drained"])
    main(["compact", raw_path])
    assert capsys.readouterr().out.count("datecolumn=2024-01-01") == 2
    for ingested_df in (
        open_table(spark, raw_path).read(),
        spark.read.parquet(parquet_path),
    ):
        assert rows_of(
            ingested_df.select("data.transaction.transactionid")
        ) == to_multiset((1,), (2,))
    main(["show", raw_path])
    assert "2024-01-01" in capsys.readouterr().out


def test_raw_table_supports_backfill_and_schema_evolution(
    spark, purchase_hub, tmp_path
):
    settings_path = tmp_path / "store.toml"
    raw_path = str(tmp_path / "raw")
    sample_path = tmp_path / "sample.json"
    stream_section = f"[streams.transaction]\npath = '{purchase_hub.folder}'\nsample = '{sample_path}'\n"
    settings_path.write_text(
        stream_section
        + make_job_section("raw", "raw_ingest", tmp_path / "jobs", table=raw_path)
    )
    sample_path.write_text('{"transaction": {"transactionid": 1}}')
    purchase_hub.send(purchase(0, id=1, item=5))
    main(["run", str(settings_path), "--until-drained"])

    purchase_hub.send(purchase(1, id=2, item=6))
    main(["backfill", raw_path, str(purchase_hub.folder)])
    assert rows_of(
        open_table(spark, raw_path).read().select("data.transaction.*")
    ) == to_multiset((1,), (2,))
    sample_path.write_text('{"transaction": {"itemid": 1, "transactionid": 1}}')
    main(["reparse", raw_path, str(sample_path)])
    assert rows_of(
        open_table(spark, raw_path).read().select("data.transaction.*")
    ) == to_multiset((5, 1), (6, 2))


def test_erase_deletes_customers_from_registered_table(spark, tmp_path, capsys):
    schema = TABLE_SCHEMAS["stored_last_transactions"]
    customers = upserts.customer_table(spark, str(tmp_path / "customers"))
    customers.create(
        create_literal_df(spark, [(1, timestamp_at(0)), (2, timestamp_at(0))], schema)
    )
    (superseded_part,) = customers.snapshot().parts
    register(customers, "erased.customers", str(tmp_path / "database"))
    write_parquet(tmp_path / "requests", [{"customerid": 2}], schema)
    main(["erase", str(tmp_path / "requests"), customers.folder])
    assert rows_of(spark.table("erased.customers")) == to_multiset((1, timestamp_at(0)))
    assert capsys.readouterr().out.split() == [customers.path(superseded_part)]


def test_example_settings_are_valid():
    deployment = Deployment.from_toml(EXAMPLE_CONFIG_PATH.read_text("utf-8"))
    assert set(deployment.streams) == {"transaction", "itemview"} and deployment.jobs


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[jobs.a]\nkind = 'nonsense'\ncheckpoint = 'c'", "unknown kind"),
        ("[jobs.a]\nkind = 'sessions'\ntable = 't'", "checkpoint"),
        ("[jobs.a]\nkind = 'sessions'\ncheckpoint = 'c'", "table"),
        (
            "[jobs.a]\nkind = 'sessions'\ncheckpoint = 'c'\ntable = 't'\ntabel = 't'",
            "tabel",
        ),
        (
            "".join(
                f"[jobs.{n}]\nkind = 'sessions'\ncheckpoint = 'c'\ntable = '{n}'\n"
                for n in "ab"
            ),
            "of its own",
        ),
        ("[streams.transaction]\npath = 'p'\nstart = 'soon'", "streams.transaction"),
        ("[jobs", "settings"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(text, complaint):
    with pytest.raises(SettingsError, match=complaint):
        Deployment.from_toml(text)


def test_match_views_rejects_changed_shard_count_on_existing_checkpoint(
    spark, purchase_hub, view_hub, tmp_path
):
    (tmp_path / "list.txt").write_text("state|territory\n")
    settings_toml = f"[streams]\ntransaction.path = '{purchase_hub.folder}'\nitemview.path = '{view_hub.folder}'\n"
    settings_toml += make_job_section(
        "match",
        "match_views",
        tmp_path,
        table=tmp_path / "t",
        territories=tmp_path / "list.txt",
    )
    Deployment.from_toml(settings_toml + "hot_viewers = {1 = 4}").run(
        spark, until_drained=True
    )
    with pytest.raises(ValueError, match="new checkpoint"):
        Deployment.from_toml(settings_toml + "hot_viewers = {1 = 8}").run(
            spark, until_drained=True
        )

"""Check that every query expressible in SQL matches the result of its reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from tests.archives import write_edge_case_archive
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.running import run_queries, run_query
from tillstream.plans import sql
from tillstream.plans.catalog import QUERIES


@pytest.fixture(scope="module")
def results(request, spark, archives):
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    return run_queries(
        spark, archives, [(case["name"], case["archive"]) for case in selected_cases]
    )


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.parametrize("archive", ["awkward", "typical"])
def test_query_matches_reference_sql(results, archives, name, archive):
    expected = run_duckdb_query(archives[archive], sql.load_statement(name))
    assert expected.num_rows > 0
    assert_same_rows(results[name, archive].result(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "daily_territory_sales_layers",
        "sales_by_state_snapshots",
        "transaction_upsert",
        "territory_state_rollup",
    ],
)
def test_query_handles_empty_hubs(spark, tmp_path, name):
    write_edge_case_archive(tmp_path, purchases=0, views=0)
    assert_same_rows(
        run_query(spark, name, str(tmp_path)),
        run_duckdb_query(tmp_path, sql.load_statement(name)),
    )


def test_every_sql_statement_has_a_registered_query():
    assert set(sql.names()) <= set(QUERIES)

"""Test that every query with a reference SQL statement returns the same rows as that statement does in DuckDB."""

import importlib

import pytest

from tests.support import assert_matches_sql, data_dir, run_queries

MODULES = (
    "ingestion",
    "lakehouse",
    "quality",
    "runs",
    "search",
    "streams",
    "consumption",
)


def _collect_sql_statements() -> dict:
    """Map each query function to its `<NAME>_SQL` constant in the sibling `_sql` module."""
    sql_by_query = {}
    for module_name in MODULES:
        query_module, sql_module = (
            importlib.import_module(f"wattlake.queries.{module_name}{suffix}")
            for suffix in ("", "_sql")
        )
        for query_name, query in vars(query_module).items():
            if hasattr(sql_module, f"{query_name.upper()}_SQL"):
                sql_by_query[query] = getattr(sql_module, f"{query_name.upper()}_SQL")
    return sql_by_query


STATEMENTS = _collect_sql_statements()


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def outcome(request):
    """Return a dataset directory and the results of running the selected queries on it.

    The edge-case ("odd") dataset uses a session that forces the code paths for very large inputs.
    """
    dataset = request.param
    input_dir = (
        data_dir("sf0.01")
        if dataset == "sample"
        else request.getfixturevalue(f"{dataset}_dir")
    )
    session = request.getfixturevalue("cramped" if dataset == "odd" else "spark")
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    return input_dir, run_queries(
        session,
        input_dir,
        [params["query"] for params in selected_params if params["outcome"] == dataset],
    )


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(outcome, query):
    input_dir, results = outcome
    assert_matches_sql(results[query].result(), input_dir, STATEMENTS[query])

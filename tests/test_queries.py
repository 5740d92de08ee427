"""Compare each query with its reference SQL on sample data, edge cases and empty tables."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import citeloom.queries
from tests.support import LARGE_SCALE_CONF, bag, configured, run_duckdb_query


def discover():
    """Return all queries and any reference SQL from their sibling `_sql` modules, keyed by name."""
    modules = {
        module_info.name: importlib.import_module(
            f"citeloom.queries.{module_info.name}"
        )
        for module_info in pkgutil.iter_modules(citeloom.queries.__path__)
    }
    queries, statements = {}, {}
    for module_name, module in modules.items():
        if not module_name.endswith("_sql"):
            queries |= (module_queries := citeloom.queries.discover_queries(module))
            sql_module = modules.get(f"{module_name}_sql")
            sql_by_name = {
                name: getattr(sql_module, name.upper(), None) for name in module_queries
            }
            statements |= {
                name: statement for name, statement in sql_by_name.items() if statement
            }
    return queries, statements


QUERIES, STATEMENTS = discover()
CASES = [
    (dir_fixture, name)
    for dir_fixture in ("sample_dir", "odd_dir")
    for name in STATEMENTS
]
CASES += [("empty_dir", name) for name in QUERIES]


@pytest.fixture(scope="module")
def runs(spark, request):
    """Submit selected cases to a thread pool up front, as Spark is mostly idle on small tables."""

    def run_query(query, data_dir, spark_conf):
        session = spark.newSession()
        with configured(session, spark_conf):
            result_df = query(session, data_dir)
            return result_df.columns, bag(result_df)

    module_tests = (item for item in request.session.items if item.path == request.path)
    selected_cases = (item.callspec.params for item in module_tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["tables"], case["name"]): pool.submit(
            run_query,
            QUERIES[case["name"]],
            request.getfixturevalue(case["tables"]),
            LARGE_SCALE_CONF if case["tables"] == "odd_dir" else {},
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query(runs, request, tables, name):
    columns, rows = runs[tables, name].result()
    if name not in STATEMENTS:
        assert len(rows) == (57 if name == "profile_store" else 0)
        return
    expected_columns, expected_rows = run_duckdb_query(
        request.getfixturevalue(tables), STATEMENTS[name]
    )
    assert columns == expected_columns
    assert rows == bag(expected_rows)
    assert expected_rows or tables == "empty_dir"

"""Check that every query with a SQL equivalent matches DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from furrow.catalog import QUERIES
from furrow.sqltext import load_sql, list_statement_names
from tests.building import write_tables
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = sorted(set(QUERIES) & list_statement_names())


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory) -> dict:
    """Return paths to the sample data, a copy with extra nulls and duplicates, and empty tables."""
    empty_dir = tmp_path_factory.mktemp("empty")
    write_tables(empty_dir)
    return {
        "sample": data_root / "sf0.01",
        "odd": data_root / "odd",
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    """Run the selected comparisons in a thread pool, since each one leaves most cores idle."""

    def run_comparison(tables: str, name: str) -> None:
        data_dir = folders[tables]
        assert_matches_sql(
            QUERIES[name](spark, str(data_dir)), load_sql(name), data_dir
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(run_comparison, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(request, comparisons, folders, tables, name):
    if tables == "odd" and not folders[tables].exists():
        pytest.skip("the tables with more nulls and repeats are optional")
    comparisons[request.node.name].result()

"""Check that corpus queries with a SQL equivalent match DuckDB on the same tables."""

import pytest

from furrow.llm import queries
from furrow.sqltext import load_sql
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = [
    queries.warc_revisits,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.top_inner_products,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = data_root / "sf0.001"
    assert_matches_sql(query(spark, str(data_dir)), load_sql(query.__name__), data_dir)

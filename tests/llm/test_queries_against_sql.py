"""Tests that the deduplication queries match their SQL equivalents."""

import pytest

from tagloom.llm import queries, queries_sql
from tests.comparison import assert_same_table, run_sql

EQUIVALENT_SQL = {
    queries.exact_copies: queries_sql.EXACT_DUPLICATES_SQL,
    queries.near_copies: queries_sql.NEAR_DUPLICATES_SQL,
}


@pytest.mark.parametrize("query", EQUIVALENT_SQL)
def test_query_matches_sql_on_stored_corpus(spark, data_dir, query):
    assert_same_table(query(spark, data_dir), run_sql(data_dir, EQUIVALENT_SQL[query]))

import pytest

from shelfrank.llm import queries, queries_sql
from tests.support import assert_same_rows, data_dir, run_sql

CASES = {
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES,
}


@pytest.mark.parametrize("query", CASES)
def test_query_matches_reference_sql(spark, query):
    assert_same_rows(
        query(spark, data_dir("sf0.01")), run_sql(CASES[query], data_dir("sf0.01"))
    )

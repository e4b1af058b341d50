"""Test every query on empty tables and on tables with nulls, duplicates and clashing column names."""

import pytest

from shelfrank.llm.__main__ import QUERIES
from tests.llm.corpora import with_clashing_columns
from tests.support import make_df

# Each table's schema and one synthetic row.
TABLES = {
    "documents": ("doc_id bigint, text string, source string", (50, "some words", "a")),
    "labels": ("doc_id bigint, toxic int", (50, 1)),
    "pages": (
        "page_id bigint, url string, html string",
        (1, "https://example.com", "<p>some words"),
    ),
    "conversations": (
        "conv_id bigint, turn bigint, role string, text string",
        (1, 0, "user", "Hello"),
    ),
    "embeddings": ("vec_id bigint, embedding array<float>", (50, [1.0])),
}
# Expected row counts for queries that do not return one row for each of the six documents or pages.
ROW_COUNTS = {"chat_windows": 2, "nearest_embeddings": 0}


@pytest.fixture(scope="module", params=[False, True], ids=["empty", "odd"])
def tables(request, spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("tables")
    for name, (schema, row) in TABLES.items():
        rows_with_null = [(*row[:i], None, *row[i + 1 :]) for i in range(len(row))]
        rows = [row, row, (None,) * len(row), *rows_with_null] if request.param else []
        with_clashing_columns(make_df(spark, schema, rows)).write.parquet(
            f"{input_dir}/{name}.parquet"
        )
    return str(input_dir), request.param


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_row_count(spark, tables, name):
    input_dir, has_rows = tables
    assert len(QUERIES[name](spark, input_dir).collect()) == has_rows * ROW_COUNTS.get(
        name, 6
    )

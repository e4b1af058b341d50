"""Tests that seeded and approximate results are independent of input order and partitioning."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfrank.queries import candidates, content, hybrid, preparation
from shelfrank.sources.inputs import SCHEMAS
from tests.support import assert_same_rows, data_dir, settings

QUERIES = [
    preparation.prepare_reviews_job,
    preparation.approx_review_counts,
    candidates.generate_candidates,
    candidates.sample_report_users,
    content.approx_similar_products,
    content.cluster_products,
    hybrid.rating_only_recommend_job,
    hybrid.hybrid_recommend_job,
]


@pytest.fixture(scope="module")
def shuffled_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("shuffled")
    rng = np.random.default_rng(0)
    for name in SCHEMAS:
        table = pq.read_table(Path(data_dir("sf0.01"), f"{name}.parquet"))
        (output_dir / f"{name}.parquet").mkdir()
        for part, row_indices in enumerate(
            np.array_split(rng.permutation(len(table)), 5)
        ):
            pq.write_table(
                table.take(row_indices),
                output_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(output_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_are_independent_of_row_order_and_partitioning(
    spark, shuffled_dir, query
):
    expected = query(spark, data_dir("sf0.01")).toArrow()
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert_same_rows(query(spark, shuffled_dir), expected, tolerance=1e-8)

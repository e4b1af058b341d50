"""Tests for scoring and ranking caller-supplied candidates and fitting blend weights."""

from functools import partial

import numpy as np
import pytest
from shelfrank.operators.content import build_product_index, with_cosines
from shelfrank.operators.feedback import SIGNALS, fit_blend_weights
from shelfrank.operators.rerank import (
    SCORE_COLUMNS,
    BlendWeights,
    top_n_per_request,
    build_nearest_neighbour_signal,
    score_requests,
)
from shelfrank.queries import hybrid
from shelfrank.queries.shared_sql import SCORED_BY_NEAREST
from shelfrank.sources.inputs import SCHEMAS
from tests.support import NEW_YEAR, assert_same_rows, data_dir, make_df, run_sql

CATALOGUE_SCHEMA = "product_id string, avg_rating double"
VECTORS_SCHEMA = "product_id string, embedding array<double>"


def make_requests_df(spark, *requests):
    """Build a requests DataFrame from (user, target, candidates) tuples."""
    return make_df(
        spark,
        SCHEMAS["rec_requests"],
        [(n, *request) for n, request in enumerate(requests)],
    )


def test_rerank_matches_known_scores(spark):
    catalogue = make_df(spark, CATALOGUE_SCHEMA, [("a", 4.3), ("b", 3.1), ("c", 5.0)])
    vectors = [
        ("a", [0.902301, 0.431106606, 0.0]),
        ("b", [0.889534, 0.21897967, 0.400970282]),
    ]
    index = build_product_index(
        make_df(spark, VECTORS_SCHEMA, [*vectors, ("c", [1.0, 0.0, 0.0])])
    )
    # Columns: user_id, rank, product_id, score, cb_score, rating_score, ncf_score.
    expected = [
        ("u1", 1, "c", 0.807499, 0.902301, 1.0, 0.488596),
        ("u1", 2, "b", 0.621553, 0.897031, 0.62, 0.255800),
        ("u2", 1, "c", 0.845305, 0.889534, 1.0, 0.631638),
        ("u2", 2, "a", 0.804626, 0.897031, 0.86, 0.626044),
        ("u3", 1, "a", 0.826157, 0.902301, 1.0, 0.550790),
        ("u3", 2, "b", 0.665456, 0.889534, 0.72093, 0.311213),
    ]
    ncf_rows = [(row[0], row[2], row[-1]) for row in expected]
    ncf_df = make_df(
        spark, "user_id string, product_id string, ncf_score double", ncf_rows
    )
    requests = make_requests_df(
        spark, ("u1", "a", ["b", "c"]), ("u2", "b", ["a", "c"]), ("u3", "c", ["a", "b"])
    )
    top_n = top_n_per_request(
        score_requests(
            requests, catalogue, build_nearest_neighbour_signal(index, requests), ncf_df
        )
    )
    assert_same_rows(
        top_n.select("user_id", "rank", "product_id", *SCORE_COLUMNS), expected, 1e-6
    )


def test_candidate_count_sets_neighbour_cutoff_for_content_scores(spark):
    catalogue = make_df(spark, CATALOGUE_SCHEMA, [("b", 4.0), ("d", 5.0)])
    embeddings = {
        "a": [1.0, 0.0],
        "b": [0.8, 0.6],
        "c": [0.6, 0.8],
        "d": [0.28, 0.96],
        "z": [0.0, 0.0],
    }
    vectors = make_df(spark, VECTORS_SCHEMA, list(embeddings.items()))
    requests = make_requests_df(
        spark, ("u", "a", ["b", "d"]), ("u", "a", ["d", "d", None]), ("u", "?", ["b"])
    )

    def compute_scores(content_signal):
        return score_requests(requests, catalogue, content_signal).select(
            "request_id", "product_id", "score"
        )

    common_rows = [(0, "b", 0.56), (1, "d", 0.412), (2, "b", 0.3)]
    assert_same_rows(
        compute_scores(
            build_nearest_neighbour_signal(build_product_index(vectors), requests)
        ),
        [*common_rows, (0, "d", 0.3)],
    )
    assert_same_rows(
        compute_scores(partial(with_cosines, vectors=vectors)),
        [*common_rows, (0, "d", 0.412)],
    )


def test_scoring_handles_missing_signals_and_non_positive_ratings(spark):
    catalogue = make_df(spark, CATALOGUE_SCHEMA, [("zero", 0.0), ("negative", -2.0)])
    requests = make_requests_df(spark, ("u", None, ["zero", "negative"]))
    assert_same_rows(
        score_requests(requests, catalogue, weights=BlendWeights(1, 1, 2)).select(
            *SCORE_COLUMNS
        ),
        [(0.0, 0.0, 0.0, 0.0), (-4.0, 0.0, -2.0, 0.0)],
    )


def test_approx_rerank_closely_matches_exact_scores(spark):
    exact = run_sql(
        f"WITH {SCORED_BY_NEAREST} FROM blended", data_dir("sf0.01")
    ).to_pandas()
    approx = hybrid.approx_hybrid_rerank(spark, data_dir("sf0.01")).toPandas()
    joined = approx.merge(
        exact, on=["request_id", "product_id"], suffixes=("", "_exact")
    )
    assert len(joined) == len(approx) == len(exact)
    n_matching = (
        (joined.cb_score != 0) & np.isclose(joined.cb_score, joined.cb_score_exact)
    ).sum()
    assert n_matching >= 0.95 * max(
        (joined.cb_score != 0).sum(), (joined.cb_score_exact != 0).sum()
    )
    assert np.allclose(
        joined.score - 0.4 * joined.cb_score,
        joined.score_exact - 0.4 * joined.cb_score_exact,
    )


@pytest.mark.parametrize(
    ("outcomes", "n_terms"), [([False, False], 0), ([False] * 99 + [True], 4)]
)
def test_blend_fit_requires_both_classes_and_handles_perfect_separation(
    spark, outcomes, n_terms
):
    schema = f"user_id string, requested_at timestamp, is_taken boolean, {' double, '.join(SIGNALS)} double"
    rows = [
        ("u", NEW_YEAR, is_taken, float(is_taken), 0.0, 1.0) for is_taken in outcomes
    ]
    assert fit_blend_weights(make_df(spark, schema, rows)).count() == n_terms

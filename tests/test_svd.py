"""Tests for truncated SVD, using NumPy's full decomposition as the reference."""

import numpy as np
import pytest
from shelfrank.plans.collaborative import fold_in_users, write_factor_space
from shelfrank.sources.store import Store
from tests.support import (
    assert_same_rows,
    data_dir,
    make_ratings_df,
    to_sorted_rows,
    read_valid_reviews,
)


def make_matrix_entries_df(spark, matrix):
    """Build ratings from the non-zero entries, plus the diagonal so every row and column is present."""
    return make_ratings_df(
        spark,
        [
            (f"u{u:03}", f"p{p:03}", value)
            for (u, p), value in np.ndenumerate(matrix)
            if value or u % matrix.shape[1] == p % matrix.shape[0]
        ],
    )


def to_dense_matrix(reviews):
    return (
        reviews.groupby(["user_id", "product_id"]).rating.mean().unstack(fill_value=0.0)
    )


@pytest.fixture(scope="module")
def sample():
    matrix = to_dense_matrix(read_valid_reviews(data_dir("sf0.01")))
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.to_numpy().T @ matrix.to_numpy())
    return matrix, np.sqrt(eigenvalues[::-1].clip(0)), eigenvectors[:, :-21:-1]


def test_fold_in_preserves_existing_user_factors(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    existing_factors = to_sorted_rows(
        write_factor_space(
            make_matrix_entries_df(spark, np.array([[5, 1, 0], [0, 2, 4]])), store
        )
    )
    copied_ratings = [("twin", "p000", 5), ("twin", "p001", 1)]
    new_ratings_df = make_ratings_df(
        spark, [*copied_ratings, ("stranger", "unknown", 5), ("u000", "p002", 5)]
    )
    assert fold_in_users(store, new_ratings_df).count() == 2
    assert fold_in_users(store, new_ratings_df).count() == 0
    new_factors = [("twin", *existing_factors[0][1:]), ("stranger", [0.0, 0.0], 0.0)]
    assert_same_rows(
        Store(spark, str(tmp_path)).read("user_factors"), existing_factors + new_factors
    )

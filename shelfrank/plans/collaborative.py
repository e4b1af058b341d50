"""Collaborative filtering job and the latent factor space it persists between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfrank.operators.catalogue import product_catalogue, with_product_details
from shelfrank.operators.cleaning import clean_reviews, with_review_ids
from shelfrank.operators.collaborative import (
    N_FACTORS,
    build_factor_index,
    recommend_from_neighbours,
    find_user_neighbours,
)
from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.matrix import rating_matrix
from shelfrank.operators.svd import Decomposition, truncated_svd
from shelfrank.sources.scratch import materialize, materialize_with_metrics
from shelfrank.sources.store import Store

_FACTOR_COLUMNS = ("user_id", "factors", "row_norm")


def write_factor_space(
    matrix: DataFrame, store: Store, n_factors: int = N_FACTORS
) -> DataFrame:
    """Write ``user_factors``, ``product_factors`` and ``singular_values``; return ``user_factors``."""
    svd = truncated_svd(matrix, n_factors)
    store.replace_all(
        user_factors=svd.project(matrix).select(*_FACTOR_COLUMNS),
        product_factors=svd.product_vectors,
        singular_values=svd.spectrum(),
    )
    return store.read("user_factors")


def read_factor_space(store: Store) -> Decomposition:
    spectrum = sorted(store.read("singular_values").collect())
    return Decomposition(
        tuple(row.singular_value for row in spectrum),
        store.read("product_factors"),
        spectrum[0].total_energy if spectrum else 0.0,
    )


def fold_in_users(store: Store, reviews: DataFrame) -> DataFrame:
    """Project new users into the stored factor space without refitting; append and return their factors."""
    existing_users = store.read("user_factors").select("user_id")
    new_ratings = rating_matrix(
        skew_safe_join(reviews, existing_users, "user_id", "left_anti")
    )
    new_factors, metrics = materialize_with_metrics(
        read_factor_space(store).project(new_ratings), n_users="count(*)"
    )
    if metrics["n_users"]:
        store.append("user_factors", new_factors.select(*_FACTOR_COLUMNS))
        store.commit()
    return new_factors


def recommend_collaboratively(
    raw_reviews: DataFrame,
    output_path: str,
    n_factors: int = N_FACTORS,
    top_n: int = 5,
    users: DataFrame | None = None,
    recall: float | None = None,
) -> Store:
    """Write the factor space and each user's ``top_n`` ``recommendations`` from ten nearest neighbours.

    ``users`` restricts who gets recommendations; ``recall`` enables approximate neighbour search.
    """
    reviews = clean_reviews(with_review_ids(raw_reviews))
    matrix = materialize(rating_matrix(reviews))
    store = Store(raw_reviews.sparkSession, output_path)
    index = build_factor_index(write_factor_space(matrix, store, n_factors), recall)
    recommendations = recommend_from_neighbours(
        find_user_neighbours(index, audience=users), matrix, top_n
    )
    store.replace(
        "recommendations",
        with_product_details(recommendations, product_catalogue(reviews), "avg_rating"),
    )
    store.publish()
    return store

"""Fit every recommender once on all reviews, then serve recommendations for any set of users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.catalogue import product_catalogue, with_product_details
from shelfrank.operators.cleaning import clean_reviews, require_columns, with_review_ids
from shelfrank.operators.collaborative import (
    build_factor_index,
    recommend_from_neighbours,
    find_user_neighbours,
)
from shelfrank.operators.content import build_product_index
from shelfrank.operators.embedding import TextEncoder, product_embeddings
from shelfrank.operators.hybrid import HybridOptions, recommend_from_pool
from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.matrix import rating_matrix
from shelfrank.operators.rating_model import RatingModel
from shelfrank.operators.report import build_report_blocks
from shelfrank.operators.training import TrainingOptions
from shelfrank.operators.users import ANCHOR_PRODUCT_EXPR, get_distinct_users
from shelfrank.plans.collaborative import write_factor_space
from shelfrank.plans.hybrid import write_report
from shelfrank.plans.rating import write_rating_model
from shelfrank.plans.stages import compute_fingerprint, run_stage
from shelfrank.sources.scratch import materialize, materialize_all
from shelfrank.sources.store import Store


def fit_recommenders(
    raw_reviews: DataFrame,
    encoder: TextEncoder,
    output: str,
    training: TrainingOptions = TrainingOptions(),
) -> Store:
    """Save ``ratings``, ``catalogue``, ``product_vectors``, the latent factors and the rating model.

    No data is held out. A rerun executes only incomplete or stale stages.
    """
    require_columns(raw_reviews)
    store = Store(raw_reviews.sparkSession, output)
    reviews_fingerprint = compute_fingerprint(raw_reviews)
    reviews = clean_reviews(with_review_ids(raw_reviews))

    def tabulate() -> None:
        ratings = reviews.select("review_id", "user_id", "product_id", "rating")
        store.replace_all(
            ratings=ratings,
            rating_matrix=rating_matrix(reviews),
            catalogue=product_catalogue(reviews),
        )

    def embed() -> None:
        store.replace("product_vectors", product_embeddings(reviews, encoder))

    def factorise() -> None:
        write_factor_space(store.read("rating_matrix"), store)

    def fit() -> None:
        write_rating_model(store.read("ratings"), store, training)

    run_stage(store, tabulate, reviews_fingerprint)
    run_stage(store, embed, reviews_fingerprint, compute_fingerprint(encoder))
    run_stage(store, factorise, reviews_fingerprint)
    run_stage(store, fit, reviews_fingerprint, training)
    return store


def recommend_for_users(
    store: Store,
    users: DataFrame,
    options: HybridOptions = HybridOptions(),
    collaborative_top_n: int = 5,
) -> Store:
    """Overwrite ``recommendations`` and ``report`` with results for ``users``, without retraining.

    Each user gets recommendations with ``method`` 'hybrid', plus 'collaborative' if they have reviews.
    With exact search, a user's results do not depend on the other users requested. ``store`` must be
    the output of ``fit_recommenders``.
    """
    audience = materialize(get_distinct_users(users))
    ratings = store.read("ratings")
    catalogue = store.read("catalogue")

    def recommend_hybrid() -> DataFrame:
        index = build_product_index(store.read("product_vectors"), options.recall)
        model = RatingModel.from_tables(store.read)
        return recommend_from_pool(
            ratings, catalogue, index, model, options, audience, count_candidates=True
        )

    def recommend_collaborative() -> DataFrame:
        neighbours = find_user_neighbours(
            build_factor_index(store.read("user_factors"), options.recall),
            audience=audience,
        )
        recommendations = recommend_from_neighbours(
            neighbours, store.read("rating_matrix"), collaborative_top_n
        )
        anchors = (
            skew_safe_join(ratings, audience, "user_id", "left_semi")
            .groupBy("user_id")
            .agg(F.expr(ANCHOR_PRODUCT_EXPR))
        )
        return with_product_details(
            recommendations.withColumnRenamed("cf_score", "score"), catalogue
        ).join(anchors, "user_id")

    hybrid, collaborative = materialize_all(
        store.spark, recommend_hybrid, recommend_collaborative
    )
    hybrid_exprs = ["user_id", "'hybrid' AS method", "rank", "* EXCEPT (user_id, rank)"]
    tagged_collaborative = collaborative.selectExpr("*", "'collaborative' AS method")
    store.replace(
        "recommendations",
        hybrid.selectExpr(*hybrid_exprs).unionByName(
            tagged_collaborative, allowMissingColumns=True
        ),
    )
    write_report(build_report_blocks(hybrid), store)
    store.publish()
    return store

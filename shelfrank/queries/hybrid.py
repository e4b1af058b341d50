"""Hybrid recommendations that blend content similarity, rating model scores and mean ratings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.candidates import sample_candidate_pairs, build_candidate_pool
from shelfrank.operators.catalogue import product_catalogue, with_product_details
from shelfrank.operators.collaborative import recommend_from_neighbours
from shelfrank.operators.content import recommend_by_content, with_cosines
from shelfrank.operators.hybrid import recommend_from_pool, recommend_from_sources
from shelfrank.operators.matrix import rating_matrix
from shelfrank.operators.nearest import APPROXIMATE_RECALL
from shelfrank.operators.report import build_report_blocks
from shelfrank.operators.rerank import (
    SCORE_COLUMNS,
    top_n_per_request,
    build_nearest_neighbour_signal,
    score_requests,
    with_rank,
)
from shelfrank.operators.users import sample_users
from shelfrank.plans import hybrid
from shelfrank.plans.named_users import recommend_for_users, fit_recommenders
from shelfrank.queries.dataset import VECTOR_SIZE, FULL_POOL_OPTIONS, Dataset
from shelfrank.sources.scratch import materialize, materialize_all


def score_requests_by_nearest(
    dataset: Dataset, recall: float | None = None
) -> DataFrame:
    """Score all request candidates, giving a content score only to the target's nearest neighbours."""
    requests = dataset.table("rec_requests")
    content_signal = build_nearest_neighbour_signal(
        dataset.index_of(dataset.catalogue, recall), requests
    )
    return score_requests(
        requests, dataset.catalogue, content_signal, dataset.model.score
    )


def score_requests_by_cosine(dataset: Dataset) -> DataFrame:
    """Score all request candidates using their exact cosine similarity to the target."""
    content_signal = partial(
        with_cosines, vectors=dataset.vectors_of(dataset.catalogue)
    )
    return score_requests(
        dataset.table("rec_requests"),
        dataset.catalogue,
        content_signal,
        dataset.model.score,
    )


def build_hybrid_recommendations(
    dataset: Dataset, reviews: DataFrame, audience: DataFrame | None = None
) -> DataFrame:
    """Build hybrid recommendations from ``reviews`` using the precomputed vectors and saved model."""
    catalogue = product_catalogue(reviews)
    index = dataset.index_of(reviews)
    return recommend_from_pool(
        reviews, catalogue, index, dataset.model, FULL_POOL_OPTIONS, audience
    )


def hybrid_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw reviews to the report and return ten recommendations per user."""
    dataset = Dataset(spark, data_dir)
    store = hybrid.recommend_from_reviews(
        dataset.raw_reviews, dataset.table("token_vectors"), dataset.output
    )
    return store.read("recommendations")


def named_users_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the models and return hybrid and collaborative recommendations for requesting users."""
    dataset = Dataset(spark, data_dir)
    store = fit_recommenders(
        dataset.raw_reviews, dataset.table("token_vectors"), dataset.output
    )
    return recommend_for_users(store, dataset.requesting_users).read("recommendations")


def rating_only_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per user, sampled from the top-rated pool and ranked by rating only."""
    dataset = Dataset(spark, data_dir)
    return hybrid.recommend_by_rating_only(dataset.raw_reviews, dataset.output).read(
        "recommendations"
    )


def hybrid_from_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per user using the precomputed vectors and saved model."""
    dataset = Dataset(spark, data_dir)
    vectors = dataset.table("product_vectors")
    store = hybrid.serve_from_saved_models(
        dataset.raw_reviews,
        vectors,
        VECTOR_SIZE,
        dataset.model,
        dataset.output,
        FULL_POOL_OPTIONS,
    )
    return store.read("recommendations")


def hybrid_for_requesting_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``hybrid_from_saved_models`` recommendations (pool size 50) for requesting users.

    Includes cold-start users with no reviews. ``named_users_recommend_job`` uses a pool size of 500.
    """
    dataset = Dataset(spark, data_dir)
    return build_hybrid_recommendations(
        dataset, dataset.reviews, dataset.requesting_users
    )


def spot_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ``write_recommendation_report`` blocks for five random users before release.

    Uses the same 50-product candidate pool so that the preview matches the full report.
    """
    dataset = Dataset(spark, data_dir)
    return build_report_blocks(
        build_hybrid_recommendations(
            dataset, dataset.reviews, sample_users(dataset.reviews)
        )
    )


def write_recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recommendation report as text and return its blocks, one per user."""
    dataset = Dataset(spark, data_dir)
    blocks = materialize(
        build_report_blocks(build_hybrid_recommendations(dataset, dataset.reviews))
    )
    store = dataset.store()
    hybrid.write_report(blocks, store)
    store.publish()
    return blocks


def rerank_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top N candidates per request with their rank and three component scores."""
    dataset = Dataset(spark, data_dir)
    top_candidates = top_n_per_request(score_requests_by_nearest(dataset))
    return with_product_details(
        top_candidates.select("request_id", "rank", "product_id", *SCORE_COLUMNS),
        dataset.catalogue,
    )


def rerank_all_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top N candidates per request, using exact cosine similarity for every candidate."""
    top_candidates = top_n_per_request(
        score_requests_by_cosine(Dataset(spark, data_dir))
    )
    return top_candidates.select("request_id", "rank", "product_id", *SCORE_COLUMNS)


def approx_hybrid_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all candidates in each request using approximate nearest neighbour search."""
    ranked = with_rank(
        score_requests_by_nearest(Dataset(spark, data_dir), APPROXIMATE_RECALL),
        "request_id",
    )
    return ranked.select("request_id", "product_id", "rank", *SCORE_COLUMNS)


def hybrid_multi_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per user from top-rated, content-based and collaborative candidates."""
    dataset = Dataset(spark, data_dir)
    matrix = materialize(rating_matrix(dataset.reviews))
    catalogue = dataset.catalogue
    collaborative_candidates, content_candidates = materialize_all(
        spark,
        lambda: recommend_from_neighbours(dataset.neighbours_in(matrix), matrix),
        lambda: recommend_by_content(dataset.index_of(catalogue), dataset.reviews),
    )
    pool_candidates = sample_candidate_pairs(
        matrix, build_candidate_pool(catalogue, FULL_POOL_OPTIONS.pool_size)
    )
    sources = {
        "collaborative": collaborative_candidates,
        "content": content_candidates,
        "pool": pool_candidates,
    }
    vectors = dataset.vectors_of(catalogue)
    return recommend_from_sources(
        sources, dataset.reviews, catalogue, vectors, dataset.model
    )

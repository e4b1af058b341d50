"""Queries for user selection and candidate generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import candidates, users
from shelfrank.operators.catalogue import compute_mean_ratings, product_catalogue
from shelfrank.queries.dataset import FULL_POOL_OPTIONS, Dataset


def anchor_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product each user's candidates are compared with: their favourite, else the top-rated one."""
    dataset = Dataset(spark, data_dir)
    return users.select_anchor_products(
        dataset.reviews, compute_mean_ratings(dataset.reviews), dataset.requesting_users
    )


def popular_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 products with the highest mean rating."""
    top_rated = candidates.get_top_rated(
        product_catalogue(Dataset(spark, data_dir).reviews)
    )
    return top_rated.select("rank", "product_id", "avg_rating", "n_reviews")


def generate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sample of 50 pool products, before and after excluding those they reviewed."""
    dataset = Dataset(spark, data_dir)
    pool = candidates.build_candidate_pool(compute_mean_ratings(dataset.reviews))
    audience = dataset.reviews.select("user_id").union(dataset.requesting_users)
    return candidates.generate_candidates(dataset.reviews, pool, audience=audience)


def candidates_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of each user's reviewed products and the 50 top-rated products."""
    reviews = Dataset(spark, data_dir).reviews
    pool = candidates.build_candidate_pool(
        compute_mean_ratings(reviews), FULL_POOL_OPTIONS.pool_size
    )
    return candidates.generate_candidates_with_history(reviews, pool)


def sample_report_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five random users for a spot check of their recommendations."""
    return users.sample_users(Dataset(spark, data_dir).reviews)

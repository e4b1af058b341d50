"""Feature tables for the models: catalogue, product texts, rating matrix, ID codes and user history."""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import catalogue, codes, matrix, users
from shelfrank.operators.rating_model import RatingScale
from shelfrank.queries.dataset import Dataset

_WIDE_COLUMNS = [f"rating_{rank}" for rank in range(1, 11)]


def product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's name, category, mean rating and review count."""
    return catalogue.product_catalogue(Dataset(spark, data_dir).reviews)


def product_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each product's reviews and category into one text."""
    texts = catalogue.build_product_texts(Dataset(spark, data_dir).reviews)
    return texts.selectExpr("*", "bigint(length(text)) AS text_length")


def product_text_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's full text as numbered chunks of up to 4,096 characters."""
    return catalogue.build_product_text_chunks(Dataset(spark, data_dir).reviews)


def catalogue_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose reviews have conflicting product names or categories."""
    return catalogue.find_catalogue_conflicts(Dataset(spark, data_dir).reviews)


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating for each observed user-product pair."""
    return matrix.rating_matrix(Dataset(spark, data_dir).reviews)


def rating_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each user's ratings of the ten most reviewed products into one column per product."""
    reviews = Dataset(spark, data_dir).reviews
    top_products = matrix.get_most_reviewed_products(reviews, len(_WIDE_COLUMNS))
    return matrix.pivot_ratings(reviews, dict(zip_longest(_WIDE_COLUMNS, top_products)))


def id_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mappings from user and product IDs to dense integer codes."""
    dataset = Dataset(spark, data_dir)
    return dataset.publish(id_codes=codes.id_codes(dataset.reviews)).read("id_codes")


def ncf_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each review as a user code, a product code and a rating scaled to [0, 1]."""
    reviews = Dataset(spark, data_dir).reviews
    encoded = codes.with_id_codes(
        RatingScale.of(reviews).with_targets(reviews), codes.id_codes(reviews)
    )
    return encoded.select("review_id", "user_idx", "item_idx", "target")


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's reviewed products in review order."""
    return users.build_user_history(Dataset(spark, data_dir).reviews)

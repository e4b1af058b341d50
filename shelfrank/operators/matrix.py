"""Sparse user-product matrix of mean ratings, stored as one row per rated pair."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rating_matrix(reviews: DataFrame) -> DataFrame:
    """Return the mean ``rating`` and ``n_reviews`` per user and product. Missing entries represent 0."""
    return reviews.groupBy("user_id", "product_id").agg(
        F.expr("avg(rating) AS rating"), F.expr("count(*) AS n_reviews")
    )


def get_most_reviewed_products(reviews: DataFrame, top_n: int) -> list[str]:
    review_counts = (
        reviews.groupBy("product_id").count().orderBy(F.desc("count"), "product_id")
    )
    return [row.product_id for row in review_counts.take(top_n)]


def pivot_ratings(reviews: DataFrame, columns: Mapping[str, str | None]) -> DataFrame:
    """Pivot mean ratings to one row per user, filling missing ratings with 0.

    ``columns`` maps each output column name to a product id.
    """
    rating_columns = [
        F.coalesce(
            F.avg(F.when(F.col("product_id") == product_id, F.col("rating"))),
            F.lit(0.0),
        )
        for product_id in columns.values()
    ]
    return reviews.groupBy("user_id").agg(*rating_columns).toDF("user_id", *columns)

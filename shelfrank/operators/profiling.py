"""Summary statistics for reviews and coverage checks for the supplied models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.parsing import utc_date
from shelfrank.functions.vectors import is_valid_vector, is_zero_vector
from shelfrank.operators.cleaning import rejection_reason, require_columns
from shelfrank.operators.rating_model import RatingModel
from shelfrank.operators.splitting import STRATIFY_USER_THRESHOLD

# Keeping the 2**14 smallest hashes gives about 0.8% distinct-count error, regardless of row order.
_SKETCH_BITS = 14
# Merge sketches in two stages so that no task receives all of a month's partial sketches.
_SKETCHES_PER_MONTH = 256


def summarize_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Return one row of exact counts and the rating range, which determine the split and model sizes."""
    require_columns(raw_reviews)
    validated = raw_reviews.withColumn(
        "is_valid", F.isnull(rejection_reason())
    ).selectExpr(
        "if(is_valid, user_id, NULL) AS user_id",
        "if(is_valid, product_id, NULL) AS product_id",
        "if(is_valid, try_cast(rating AS double), NULL) AS rating",
    )
    return validated.selectExpr(
        "count(*) AS n_rows",
        "count(rating) AS n_valid",
        "count(DISTINCT user_id) AS n_users",
        "count(DISTINCT product_id) AS n_products",
        "count(DISTINCT user_id, product_id) AS n_cells",
        "min(rating) AS min_rating",
        "max(rating) AS max_rating",
    ).selectExpr(
        "*",
        f"if(n_users > {STRATIFY_USER_THRESHOLD}, 'stratified', 'random') AS split_kind",
        "n_valid > 0 AS can_train",
    )


def estimate_distinct_counts(reviews: DataFrame) -> DataFrame:
    """Estimate distinct users, products and user-product pairs per load month and overall.

    The reviews are scanned once: the 'all' row is computed by merging the monthly sketches.
    """
    metric_columns = {
        "n_users": "user_id",
        "n_products": "product_id",
        "n_cells": "user_id, product_id",
    }
    salted = reviews.selectExpr(
        "*", f"spark_partition_id() % {_SKETCHES_PER_MONTH} AS salt"
    )
    monthly_sketches = salted.groupBy(
        F.trunc(utc_date("loaded_at"), "month").alias("month"), "salt"
    ).agg(
        F.expr("count(*) AS n_reviews"),
        *(
            F.expr(f"theta_sketch_agg(xxhash64({columns}), {_SKETCH_BITS}) AS {name}")
            for name, columns in metric_columns.items()
        ),
    )
    periods = monthly_sketches.selectExpr(
        "*", "explode(array(left(string(month), 7), 'all')) AS period"
    )
    default_total_row = reviews.sparkSession.sql(
        "SELECT 'all' AS period, 0L AS n_reviews"
    )
    periods = periods.unionByName(default_total_row, allowMissingColumns=True)
    return periods.groupBy("period").agg(
        F.expr("sum(n_reviews) AS n_reviews"),
        *(
            F.expr(
                f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_BITS})) AS {name}"
            )
            for name in metric_columns
        ),
    )


def audit_coverage(
    reviews: DataFrame, vectors: DataFrame, vector_size: int, model: RatingModel
) -> DataFrame:
    """Return ``(source, id, problem, n_reviews)`` for IDs that would silently score 0 or go unused."""

    def select_audit_rows(
        source: str, df: DataFrame, id_col: str, issue: Column
    ) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            F.col(id_col).alias("id"),
            issue.alias("flaw"),
        )

    zero_issue = F.when(is_zero_vector("embedding"), "zero")
    vector_issue = F.when(
        ~is_valid_vector("embedding", vector_size), "unusable"
    ).otherwise(zero_issue)
    supplied_ids = (
        select_audit_rows("product_vectors", vectors, "product_id", vector_issue)
        .union(
            select_audit_rows(
                "product_weights", model.products, "product_id", zero_issue
            )
        )
        .union(select_audit_rows("user_weights", model.users, "user_id", zero_issue))
        .selectExpr("*", "true AS is_supplied")
    )
    required_ids = (
        reviews.selectExpr(
            "stack(3, 'product_vectors', product_id, 'product_weights', product_id, "
            "'user_weights', user_id) AS (source, id)"
        )
        .groupBy("source", "id")
        .agg(F.expr("count(*) AS n_reviews"))
    )
    coverage = required_ids.join(supplied_ids, ["source", "id"], "full").selectExpr(
        "source",
        "id",
        """CASE
            WHEN is_supplied IS NULL THEN 'missing'
            WHEN n_reviews IS NULL THEN 'unused'
            ELSE flaw
        END AS problem""",
        "coalesce(n_reviews, 0) AS n_reviews",
    )
    return coverage.filter("problem IS NOT NULL")

"""Per-user data derived from reviews: review history and anchor products."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.hashing import DEFAULT_SEED, seeded_hash
from shelfrank.functions.scores import score_desc_order
from shelfrank.operators.cleaning import require_columns
from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.nearest.base import MAX_SHORT_LIST_LENGTH
from shelfrank.operators.ordering import (
    top_n_global,
    collect_ordered_lists,
    top_n_per_group,
)
from shelfrank.session import max_group_rows
from shelfrank.sources.scratch import materialize_with_metrics

# Aggregate for a user's anchor: their highest-rated product, with ties broken by the smallest ID.
ANCHOR_PRODUCT_EXPR = (
    "min_by(product_id, struct(-rating, product_id)) AS anchor_product_id"
)


def get_distinct_users(df: DataFrame) -> DataFrame:
    """Return the distinct non-null, non-empty ``user_id`` values of any DataFrame."""
    require_columns(df, ["user_id"])
    return (
        df.selectExpr("string(user_id) AS user_id").filter("user_id <> ''").distinct()
    )


def get_seen_pairs(reviews: DataFrame) -> DataFrame:
    """Return the review history as distinct ``(user_id, product_id)`` pairs for use in joins."""
    return reviews.select("user_id", "product_id").distinct()


def top_n_unseen(
    user_depths: DataFrame,
    get_candidates: Callable[[DataFrame], DataFrame],
    seen_pairs: DataFrame,
    top_n: int,
    postprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return each user's ``top_n`` candidates by ``position`` not in ``seen_pairs``, with their ``rank``.

    ``get_candidates`` generates candidates for a subset of ``user_depths(user_id, depth)``, where
    ``depth`` allows for all of a user's seen products. A short history is collected into one array,
    so that user's candidates are filtered, limited and passed to ``postprocess`` in a single task.
    The long candidate lists of heavy users are spread across tasks.
    """
    limit = min(MAX_SHORT_LIST_LENGTH, max_group_rows(user_depths.sparkSession))
    user_depths, metrics = materialize_with_metrics(
        user_depths, n_deep=f"count_if(depth > {limit})"
    )
    heavy_users = user_depths.filter(f"depth > {limit}")
    n_heavy = metrics["n_deep"]
    regular_seen, heavy_seen = (
        skew_safe_join(
            seen_pairs.select("user_id", "product_id"),
            heavy_users.select("user_id"),
            "user_id",
            how,
            n_heavy,
        )
        for how in ("left_anti", "left_semi")
    )
    histories = regular_seen.groupBy("user_id").agg(
        F.expr("collect_list(product_id) AS _seen")
    )
    candidates = get_candidates(user_depths.filter(f"depth <= {limit}")).join(
        histories.hint("merge"), "user_id", "left"
    )
    unseen_dfs = [
        candidates.filter("array_contains(_seen, product_id) IS NOT TRUE").drop("_seen")
    ]
    if n_heavy:
        unseen_dfs.append(
            get_candidates(heavy_users).join(
                heavy_seen, ["user_id", "product_id"], "left_anti"
            )
        )
    ranked_dfs = (
        postprocess(top_n_per_group(df, ["user_id"], ["position"], top_n))
        for df in unseen_dfs
    )
    return reduce(DataFrame.unionByName, ranked_dfs)


def build_user_history(reviews: DataFrame) -> DataFrame:
    """Collect each user's ``product_ids`` in review order, keeping duplicates."""
    histories = collect_ordered_lists(reviews, "user_id", "review_id", "product_id")
    return histories.selectExpr(
        "user_id",
        "items AS product_ids",
        "bigint(size(array_distinct(items))) AS n_products",
    )


def select_anchor_products(
    reviews: DataFrame, catalogue: DataFrame, extra_users: DataFrame
) -> DataFrame:
    """Select the product to compare candidates with for each user in ``reviews`` or ``extra_users``.

    Users without reviews fall back to the highest-rated product in the catalogue.
    """
    anchors = reviews.groupBy("user_id").agg(
        F.expr(ANCHOR_PRODUCT_EXPR), F.expr("max(rating) AS anchor_rating")
    )
    top_rated = (
        catalogue.select("product_id", "avg_rating")
        .orderBy(*score_desc_order("avg_rating"))
        .first()
    )
    fallback_product_id, fallback_rating = top_rated or (None, None)
    return anchors.join(
        extra_users.select("user_id").distinct(), "user_id", "full"
    ).select(
        "user_id",
        F.coalesce("anchor_product_id", F.lit(fallback_product_id)).alias(
            "anchor_product_id"
        ),
        F.coalesce("anchor_rating", F.lit(fallback_rating)).alias("anchor_rating"),
        F.isnull("anchor_product_id").alias("is_fallback"),
    )


def sample_users(
    reviews: DataFrame, sample_size: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``sample_size`` distinct users uniformly, regardless of their review counts."""
    users, metrics = materialize_with_metrics(
        reviews.groupBy("user_id").agg(F.expr("count(*) AS n_reviews")),
        n_users="count(*)",
    )
    sampled = top_n_global(
        users, [seeded_hash(seed, "sample", "user_id"), "user_id"], sample_size
    )
    return sampled.selectExpr(
        "int(position) AS draw_no",
        "user_id",
        "n_reviews",
        f"{metrics['n_users']}L AS n_users",
    )

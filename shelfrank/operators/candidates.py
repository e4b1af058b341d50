"""Per-user candidate generation by sampling from a pool of top-rated products.

A sample is a short array of pool positions, computed within the user's row. Users are never
cross-joined with the pool, and each user's history is reduced to the pool positions it covers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.hashing import DEFAULT_SEED, sample_positions
from shelfrank.functions.scores import score_desc_order, rank_key
from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.ordering import top_n_global
from shelfrank.operators.users import ANCHOR_PRODUCT_EXPR, get_distinct_users
from shelfrank.session import repartition_for_fanout
from shelfrank.sources.scratch import materialize_with_metrics

# Sample 50 candidates per user from the 500 top-rated products.
DEFAULT_SAMPLE_SIZE = 50
POOL_SIZE = 500


@dataclass(frozen=True)
class CandidatePool:
    """The top-rated catalogue rows, each with its pool position in ``place``, and their row count."""

    products: DataFrame
    size: int

    def join(self, df: DataFrame, on: str, how: str = "inner") -> DataFrame:
        """Join ``df`` with the pool on 'place' or on 'product_id'."""
        return skew_safe_join(df, self.products, on, how, self.size)


def get_top_rated(catalogue: DataFrame, n: int = POOL_SIZE) -> DataFrame:
    """Return the ``n`` catalogue rows with the highest mean rating, with their ``rank``."""
    top_rated = top_n_global(catalogue, score_desc_order("avg_rating"), n)
    return top_rated.withColumn("rank", F.expr("int(position)")).drop("position")


def get_guaranteed_top_rated(previous_top: DataFrame, changed: DataFrame) -> DataFrame:
    """Return the products guaranteed to rank highest once the ``changed`` rows are upserted.

    ``previous_top`` is an earlier result of ``get_top_rated``, and its last row is the cutoff. All other
    unchanged products rank below the cutoff, so any product now at or above it outranks them all.
    """
    rating_key = rank_key("avg_rating")
    cutoff = (
        previous_top.orderBy(F.desc("rank")).select(rating_key, "product_id").first()
    )
    if cutoff is None:
        return changed.limit(0)
    meets_cutoff = (rating_key > cutoff[0]) | (
        (rating_key == cutoff[0]) & (F.col("product_id") <= cutoff[1])
    )
    return (
        previous_top.drop("rank")
        .join(changed, "product_id", "left_anti")
        .unionByName(changed.filter(meets_cutoff))
    )


def build_candidate_pool(catalogue: DataFrame, size: int = POOL_SIZE) -> CandidatePool:
    top_rated = get_top_rated(catalogue, size).withColumnRenamed("rank", "place")
    products, metrics = materialize_with_metrics(top_rated, size="count(*)")
    return CandidatePool(products, metrics["size"])


def sample_pool_positions(
    reviews: DataFrame,
    pool: CandidatePool,
    seed: int = DEFAULT_SEED,
    sample_size: int = DEFAULT_SAMPLE_SIZE,
    audience: DataFrame | None = None,
) -> DataFrame:
    """Return each user's ``anchor_product_id``, sampled pool positions (``drawn``) and their ``unseen`` subset.

    Users come from ``audience`` if given, otherwise from ``reviews``. A user without reviews keeps
    the full sample and gets the top-rated product as anchor.
    """
    ratings = reviews.select("user_id", "product_id", "rating")
    if audience is not None:
        audience = get_distinct_users(audience)
        ratings = skew_safe_join(ratings, audience, "user_id", "left_semi")
    with_positions = pool.join(ratings, "product_id", "left")
    users = with_positions.groupBy("user_id").agg(
        F.expr(ANCHOR_PRODUCT_EXPR), F.expr("collect_set(place) AS seen")
    )
    if audience is not None:
        users = audience.join(users, "user_id", "left")
        if top_product := pool.products.filter("place = 1").first():
            users = users.fillna({"anchor_product_id": top_product.product_id})
    sampled = repartition_for_fanout(users, "user_id").withColumn(
        "drawn", sample_positions(seed, "user_id", sample_size, pool.size)
    )
    return sampled.withColumn("seen", F.expr("coalesce(seen, array())")).selectExpr(
        "*", "array_except(drawn, seen) AS unseen"
    )


def generate_candidates(
    reviews: DataFrame,
    pool: CandidatePool,
    seed: int = DEFAULT_SEED,
    sample_size: int = DEFAULT_SAMPLE_SIZE,
    audience: DataFrame | None = None,
) -> DataFrame:
    """Return each user's sampled products (``drawn_ids``) and those not yet reviewed (``candidate_ids``)."""
    users = sample_pool_positions(reviews, pool, seed, sample_size, audience)
    sampled = users.selectExpr(
        "user_id", "seen", "explode_outer(drawn) AS place"
    ).selectExpr(
        "user_id",
        "size(seen) AS n_seen_in_pool",
        "place",
        "array_contains(seen, place) AS is_seen",
    )
    with_products = pool.join(sampled, "place", "left")
    return with_products.groupBy("user_id").agg(
        F.expr("int(count(product_id)) AS n_drawn"),
        F.expr("max(n_seen_in_pool) AS n_seen_in_pool"),
        F.expr("sort_array(collect_list(product_id)) AS drawn_ids"),
        F.expr(
            "sort_array(collect_list(product_id) FILTER (WHERE NOT is_seen)) AS candidate_ids"
        ),
    )


def sample_candidate_pairs(
    reviews: DataFrame,
    pool: CandidatePool,
    seed: int = DEFAULT_SEED,
    sample_size: int = DEFAULT_SAMPLE_SIZE,
) -> DataFrame:
    """Return ``(user_id, product_id)`` pairs for each user's full sample, including reviewed products."""
    users = repartition_for_fanout(reviews.select("user_id").distinct(), "user_id")
    positions = users.withColumn(
        "place", F.explode(sample_positions(seed, "user_id", sample_size, pool.size))
    )
    return pool.join(positions, "place").select("user_id", "product_id")


def generate_candidates_with_history(
    reviews: DataFrame,
    pool: CandidatePool,
    seed: int = DEFAULT_SEED,
    sample_size: int = DEFAULT_SAMPLE_SIZE,
) -> DataFrame:
    """Return repeat-purchase candidates: the union of each user's reviewed and sampled products."""
    history = reviews.selectExpr("user_id", "product_id", "true AS is_own")
    sampled = sample_candidate_pairs(reviews, pool, seed, sample_size).selectExpr(
        "*", "false AS is_own"
    )
    return (
        history.union(sampled)
        .groupBy("user_id", "product_id")
        .agg(
            F.expr("bool_or(is_own) AS in_history"),
            F.expr("bool_or(NOT is_own) AS in_pool"),
        )
    )

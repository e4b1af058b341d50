"""Collaborative filtering: recommend products rated highly by the most similar users.

A product's ``cf_score`` is the sum of the neighbours' ratings divided by the number of neighbours.
Missing ratings count as 0, and ratings are not weighted by similarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import score_desc_order
from shelfrank.functions.vectors import dot
from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.nearest import VectorIndex, build_index
from shelfrank.operators.ordering import (
    add_group_positions,
    join_top_entries,
    shared_list_heads,
    top_n_per_group,
)
from shelfrank.operators.users import get_distinct_users
from shelfrank.session import max_group_rows, repartition_for_fanout
from shelfrank.sources.scratch import materialize, materialize_with_metrics

# Each user is represented by 20 latent factors and gets recommendations from 10 neighbours.
N_FACTORS = 20
N_NEIGHBOURS = 10
_MIN_FACTOR_NORM = 1e-6
# Ratings above this threshold still rank above 0 after division by the number of neighbours.
_POSITIVE_SCORE_THRESHOLD = 0.01
_USER_PRODUCT_KEYS = ["user_id", "product_id"]


def build_embedding_index(embeddings: DataFrame, reviews: DataFrame) -> VectorIndex:
    """Index the precomputed ``embedding`` of each user who appears in ``reviews``."""
    active_embeddings = embeddings.join(
        reviews.select("user_id").distinct(), "user_id", "left_semi"
    )
    return build_index(active_embeddings, "user_id", "embedding")


def build_factor_index(factors: DataFrame, recall: float | None = None) -> VectorIndex:
    """Index users by their ``factors``. Vectors with a negligible norm are treated as noise and zeroed."""
    has_min_norm = dot("factors", "factors") >= _MIN_FACTOR_NORM**2
    cleaned = F.when(has_min_norm, F.col("factors")).otherwise(
        F.expr("array_repeat(0D, size(factors))")
    )
    return build_index(
        factors.withColumn("factors", cleaned), "user_id", "factors", recall
    )


def find_user_neighbours(
    index: VectorIndex,
    n_neighbours: int = N_NEIGHBOURS,
    audience: DataFrame | None = None,
) -> DataFrame:
    """Return ``(user_id, rank, neighbour_id, similarity)`` for all indexed users, or those in ``audience``."""
    if audience is None:
        matches = index.neighbours(n_neighbours)
    else:
        query_ids = get_distinct_users(audience).selectExpr(
            "user_id AS id", f"{n_neighbours} AS depth"
        )
        matches = index.neighbours_of(query_ids)
    return matches.selectExpr(
        "query_id AS user_id", "rank", "id AS neighbour_id", "similarity"
    )


def _as_neighbour_ratings(matrix: DataFrame) -> DataFrame:
    return matrix.selectExpr("user_id AS neighbour_id", "product_id", "rating")


def compute_cf_scores(
    pairs: DataFrame, neighbours: DataFrame, matrix: DataFrame
) -> DataFrame:
    """Compute ``cf_score`` for distinct ``pairs(user_id, product_id)`` whose user has neighbours."""
    with_neighbours = skew_safe_join(
        pairs, neighbours.select("user_id", "neighbour_id"), "user_id"
    )
    with_ratings = skew_safe_join(
        with_neighbours,
        _as_neighbour_ratings(matrix),
        ["neighbour_id", "product_id"],
        "left",
    )
    return with_ratings.groupBy("user_id", "product_id").agg(
        F.expr("avg(coalesce(rating, 0D)) AS cf_score")
    )


def _build_neighbourhoods(
    neighbours: DataFrame, matrix: DataFrame, top_n: int
) -> DataFrame:
    """Return each user's neighbours, the ``hubs`` among them, and the candidate list ``depth``.

    A hub is a user with so many ratings, who is a neighbour of so many users, that the join fan-out
    would overload the job. ``depth`` is large enough to leave ``top_n`` candidates after seen products
    are excluded and negative ratings from non-hub neighbours demote others. It is 0 for a user without
    hubs if a single neighbour rates that many products positively, since no padding is then needed.
    """
    max_rows = max_group_rows(matrix.sparkSession)
    rating_counts = matrix.groupBy("user_id").agg(
        F.expr("count(*) AS n_cells"),
        F.expr("count_if(rating > 0) AS n_seen"),
        F.expr(f"count_if(rating > {_POSITIVE_SCORE_THRESHOLD}) AS n_liked"),
        F.expr("count_if(rating < 0) AS n_negative"),
    )
    in_degrees = neighbours.groupBy("neighbour_id").agg(
        F.expr("count(*) AS n_followers")
    )
    neighbour_stats = in_degrees.join(
        rating_counts.withColumnRenamed("user_id", "neighbour_id"), "neighbour_id"
    )
    is_hub = (
        f"n_cells > sqrt({max_rows}) AND n_cells * n_followers > {max_rows} AS is_hub"
    )
    neighbour_stats = neighbour_stats.selectExpr(
        "neighbour_id", "n_liked", "n_negative", is_hub
    )
    neighbourhoods = (
        skew_safe_join(neighbours, neighbour_stats, "neighbour_id", "left")
        .groupBy("user_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(rank, neighbour_id AS id))).id AS neighbour_ids"
            ),
            F.expr(
                "sort_array(collect_list(neighbour_id) FILTER (WHERE is_hub)) AS hubs"
            ),
            F.expr("sum(n_negative) FILTER (WHERE NOT is_hub) AS n_pushed"),
            F.expr("max(n_liked) AS n_liked"),
        )
    )
    required_depth = f"{top_n} + coalesce(n_seen, 0) + coalesce(n_pushed, 0)"
    return neighbourhoods.join(
        rating_counts.select("user_id", "n_seen"), "user_id", "left"
    ).selectExpr(
        "user_id",
        "neighbour_ids",
        "hubs",
        "size(neighbour_ids) AS n_neighbours",
        f"n_seen > {max_rows} AS is_heavy",
        "to_json(struct(hubs, size(neighbour_ids))) AS hub_set",
        f"if(size(hubs) = 0 AND n_liked >= {required_depth}, 0, {required_depth}) AS depth",
    )


def _rank_hub_products(
    neighbourhoods: DataFrame, matrix: DataFrame, products: DataFrame
) -> DataFrame:
    """Rank products for each distinct hub set by the sum of those hubs' ratings."""
    hub_sets = neighbourhoods.groupBy("hub_set").agg(
        F.expr("any_value(hubs) AS hubs"),
        F.expr("max(n_neighbours) AS n_neighbours"),
        F.expr("max(depth) AS depth"),
    )
    hub_members = hub_sets.selectExpr(
        "hub_set", "n_neighbours", "explode(hubs) AS neighbour_id"
    )
    hub_scores = materialize(
        skew_safe_join(_as_neighbour_ratings(matrix), hub_members, "neighbour_id")
        .groupBy("hub_set", "product_id")
        .agg(F.expr("sum(rating) / max(n_neighbours) AS hub_score"))
    )
    negative_counts = (
        hub_scores.filter("hub_score < 0")
        .groupBy("hub_set")
        .agg(F.expr("count(*) AS n_negative"))
    )
    depths = hub_sets.join(negative_counts, "hub_set", "left").selectExpr(
        "hub_set", "depth + coalesce(n_negative, 0) AS depth"
    )
    padding = shared_list_heads(depths, products, ["product_id"]).drop("position")
    scored = hub_scores.join(padding, ["hub_set", "product_id"], "full").fillna(
        0.0, ["hub_score"]
    )
    ranked = add_group_positions(
        materialize(scored), ["hub_set"], score_desc_order("hub_score")
    )
    return materialize(ranked.drop("group_rows"))


def _repartition_by_user(
    df: DataFrame, heavy_users: DataFrame, n_heavy: int
) -> DataFrame:
    """Repartition by user so that a single task can both sum the scores and select the top N.

    ``heavy_users`` have too many rows for one task, so they are also partitioned by product.
    """
    if not n_heavy:
        return repartition_for_fanout(df, "user_id")
    flagged = skew_safe_join(
        df,
        heavy_users.selectExpr("user_id", "true AS is_heavy"),
        "user_id",
        "left",
        n_heavy,
    )
    return repartition_for_fanout(
        flagged.selectExpr("*", "if(is_heavy, product_id, NULL) AS part"),
        "user_id",
        "part",
    )


def _sum_non_hub_scores(
    neighbourhoods: DataFrame,
    candidates: DataFrame,
    matrix: DataFrame,
    seen: DataFrame,
    n_heavy: int,
) -> DataFrame:
    """Sum the non-hub neighbours' contributions to ``cf_score``.

    Covers the products they rated plus ``candidates``, excluding ``seen`` products.
    """
    non_hub_neighbours = repartition_for_fanout(neighbourhoods, "user_id").selectExpr(
        "user_id",
        "n_neighbours",
        "explode(array_except(neighbour_ids, hubs)) AS neighbour_id",
    )
    neighbour_ratings = skew_safe_join(
        non_hub_neighbours, _as_neighbour_ratings(matrix), "neighbour_id"
    )
    contributions = (
        neighbour_ratings.selectExpr(
            *_USER_PRODUCT_KEYS, "rating / n_neighbours AS share", "false AS is_seen"
        )
        .union(candidates.selectExpr(*_USER_PRODUCT_KEYS, "0D", "false"))
        .union(seen.selectExpr(*_USER_PRODUCT_KEYS, "0D", "true"))
    )
    contributions = _repartition_by_user(
        contributions, neighbourhoods.filter("is_heavy"), n_heavy
    )
    return (
        contributions.groupBy(*contributions.drop("share", "is_seen").columns)
        .agg(F.expr("sum(share) AS cf_score"), F.expr("bool_or(is_seen) AS is_seen"))
        .filter("NOT is_seen")
    )


def _select_top_n(
    scored: DataFrame, neighbourhoods: DataFrame, top_n: int
) -> DataFrame:
    top_products = top_n_per_group(
        scored.select(*_USER_PRODUCT_KEYS, "cf_score"),
        ["user_id"],
        score_desc_order("cf_score"),
        top_n,
    )
    return top_products.join(
        neighbourhoods.select("user_id", "neighbour_ids"), "user_id"
    ).select("user_id", "rank", "product_id", "cf_score", "neighbour_ids")


def recommend_from_neighbours(
    neighbours: DataFrame, matrix: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each user's top unseen products as ``(user_id, rank, product_id, cf_score, neighbour_ids)``.

    A product is seen if the user's rating is above 0. All other products in ``matrix`` are eligible,
    so short lists are padded with unrated ones. Only products that can reach the top N are scored:
    those rated by the user's non-hub neighbours, and the top entries of a list shared by all users
    with the same hubs. For users without hubs, that list is the catalogue ordered by id, and the top N
    is selected in the task that sums the scores; only users with hubs need further joins.
    ``matrix`` is read several times.
    """
    products = matrix.select("product_id").distinct()
    seen = matrix.filter("rating > 0")
    neighbourhoods, metrics = materialize_with_metrics(
        _build_neighbourhoods(materialize(neighbours), matrix, top_n),
        n_followers="count_if(size(hubs) > 0)",
        deepest="coalesce(max(if(size(hubs) = 0, depth, 0)), 0)",
        n_heavy="count_if(is_heavy)",
        n_followed="sum(if(size(hubs) > 0, n_neighbours, 0))",
    )
    without_hubs = neighbourhoods.filter("size(hubs) = 0")
    with_hubs = neighbourhoods.filter("size(hubs) > 0")
    candidates = shared_list_heads(
        without_hubs.select("user_id", "depth"),
        products,
        ["product_id"],
        metrics["deepest"],
    )
    recommendations = _select_top_n(
        _sum_non_hub_scores(without_hubs, candidates, matrix, seen, metrics["n_heavy"]),
        without_hubs,
        top_n,
    )
    if not (n_users_with_hubs := metrics["n_followers"]):
        return recommendations

    neighbour_ids = with_hubs.selectExpr("explode(neighbour_ids) AS user_id").distinct()
    neighbour_ratings = materialize(
        skew_safe_join(
            matrix, neighbour_ids, "user_id", "left_semi", metrics["n_followed"]
        )
    )
    hub_rankings = _rank_hub_products(with_hubs, neighbour_ratings, products)
    candidates = join_top_entries(
        with_hubs.select("user_id", "hub_set", "depth"), hub_rankings, ["hub_set"]
    )
    seen = skew_safe_join(
        seen, with_hubs.select("user_id"), "user_id", "left_semi", n_users_with_hubs
    )
    scored = _sum_non_hub_scores(
        with_hubs, candidates, neighbour_ratings, seen, metrics["n_heavy"]
    )
    scored = skew_safe_join(scored, with_hubs.select("user_id", "hub_set"), "user_id")
    scored = skew_safe_join(scored, hub_rankings, ["hub_set", "product_id"], "left")
    scored = scored.withColumn("cf_score", F.expr("cf_score + coalesce(hub_score, 0D)"))
    return recommendations.union(_select_top_n(scored, with_hubs, top_n))

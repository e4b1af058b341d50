"""Content-based recommendations using cosine similarity between product text embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.vectors import cosine, is_valid_vector
from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.nearest import VectorIndex, build_index
from shelfrank.operators.ordering import join_top_entries
from shelfrank.operators.users import ANCHOR_PRODUCT_EXPR, top_n_unseen
from shelfrank.sources.scratch import materialize

N_SIMILAR_PRODUCTS = 5


def filter_valid_vectors(
    vectors: DataFrame, products: DataFrame, vector_size: int
) -> DataFrame:
    """Keep the ``vectors`` that have ``vector_size`` finite values and whose product is in ``products``."""
    product_ids = products.select("product_id").distinct()
    return vectors.filter(is_valid_vector("embedding", vector_size)).join(
        product_ids, "product_id", "left_semi"
    )


def build_product_index(vectors: DataFrame, recall: float | None = None) -> VectorIndex:
    """Index ``vectors(product_id, embedding)``. Setting ``recall`` enables approximate search."""
    return build_index(vectors, "product_id", "embedding", recall)


def as_similar_products(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(
        "query_id AS target_product_id",
        "rank",
        "id AS product_id",
        "similarity AS cb_score",
    )


def similar_products(index: VectorIndex, top_n: int = N_SIMILAR_PRODUCTS) -> DataFrame:
    """Return ``(target_product_id, rank, product_id, cb_score)`` for every indexed product."""
    return as_similar_products(index.neighbours(top_n))


def find_similar_to_targets(index: VectorIndex, requests: DataFrame) -> DataFrame:
    """Return ``similar_products`` for the targets in ``requests(target_product_id, depth)``.

    Targets are deduplicated, so each is searched once at its maximum requested depth.
    """
    return as_similar_products(index.neighbours_of(_deduplicate_targets(requests)))


def find_similar_among(
    index: VectorIndex, requests: DataFrame, products: DataFrame, n_products: int
) -> DataFrame:
    """Filter ``find_similar_to_targets`` to ``products`` (``n_products`` rows), keeping the original ranks."""
    candidate_ids = products.selectExpr("product_id AS id")
    return as_similar_products(
        index.neighbours_among(
            _deduplicate_targets(requests), candidate_ids, n_products
        )
    )


def _deduplicate_targets(requests: DataFrame) -> DataFrame:
    return requests.groupBy(F.expr("target_product_id AS id")).agg(
        F.expr("max(depth) AS depth")
    )


def _find_similar_per_request(index: VectorIndex, requests: DataFrame) -> DataFrame:
    requests = requests.withColumn("depth", F.expr(f"least(depth, {index.size})"))
    matches = find_similar_to_targets(index, requests).selectExpr(
        "*", "bigint(rank) AS position"
    )
    return join_top_entries(requests, matches, ["target_product_id"])


def get_similar_products_for_requests(
    index: VectorIndex, requests: DataFrame
) -> DataFrame:
    """Return the ``top_n`` (5 if null) products most similar to each distinct request's target."""
    request_depths = requests.selectExpr(
        "request_id",
        "target_product_id",
        f"coalesce(top_n, {N_SIMILAR_PRODUCTS}) AS depth",
    )
    indexed_ids = index.vectors.selectExpr("id AS target_product_id")
    valid_requests = skew_safe_join(
        request_depths.distinct(), indexed_ids, "target_product_id", "left_semi"
    )
    return _find_similar_per_request(index, valid_requests).select(
        "request_id", "rank", "product_id", "cb_score"
    )


def recommend_by_content(
    index: VectorIndex, reviews: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` unreviewed products most similar to each user's anchor product."""
    seen = materialize(
        reviews.groupBy("user_id", "product_id").agg(F.expr("max(rating) AS rating"))
    )
    users = seen.groupBy("user_id").agg(
        F.expr(ANCHOR_PRODUCT_EXPR), F.expr(f"count(*) - 1 + {top_n} AS depth")
    )
    requests = users.withColumnRenamed("anchor_product_id", "target_product_id")
    top_products = top_n_unseen(
        requests,
        lambda df: _find_similar_per_request(index, df).drop("rank"),
        seen,
        top_n,
    )
    return top_products.selectExpr(
        "user_id",
        "target_product_id AS anchor_product_id",
        "rank",
        "product_id",
        "cb_score",
    )


def with_cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add ``cb_score``, the cosine similarity between each row's product and ``target_product_id``.

    The score is null if either product has no vector or the two are the same product.
    """
    product_vectors = vectors.selectExpr("product_id", "embedding AS _own")
    target_vectors = vectors.selectExpr(
        "product_id AS target_product_id", "embedding AS _target"
    )
    # The target is the more skewed join key, so join on it first while the rows are still narrow.
    joined = skew_safe_join(
        skew_safe_join(pairs, target_vectors, "target_product_id", "left"),
        product_vectors,
        "product_id",
        "left",
    )
    similarity = F.when(
        F.expr("product_id <> target_product_id"), cosine("_own", "_target")
    )
    return joined.withColumn("cb_score", similarity).drop("_own", "_target")

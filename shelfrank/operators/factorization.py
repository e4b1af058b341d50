"""Matrix factorization models that use user-product interactions to personalize rankings.

Both models use ``truncated_svd``. Alternating least squares would collect all users of a popular
product in one task, whereas the SVD only needs sums over them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.hashing import DEFAULT_SEED
from shelfrank.functions.scores import deterministic_sum_sql
from shelfrank.functions.vectors import dot, batched_dot
from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.matrix import rating_matrix
from shelfrank.operators.nearest import build_index
from shelfrank.operators.ordering import top_n_global
from shelfrank.operators.svd import truncated_svd
from shelfrank.operators.users import top_n_unseen, get_seen_pairs
from shelfrank.session import max_broadcast_bytes
from shelfrank.sources.scratch import materialize, materialize_with_metrics

# A loose tolerance is enough: prediction quality plateaus long before the solver converges.
_TOLERANCE = 0.02
# Degree normalization exponent, which down-weights reviews from active users and of popular
# products. At 0.5 or above, small isolated groups of users would dominate the factors.
_DEGREE_POWER = 0.4
# Regularize each bias as if its user or product had this many additional average reviews.
_BIAS_DAMPING = 3
_INTERACTION_SHRINKAGE = 0.5


@dataclass(frozen=True)
class FactorModel:
    """Latent factors ``users(user_id, factors)`` and ``products(product_id, factors)``, scored by dot product."""

    users: DataFrame
    products: DataFrame

    def top_unseen(self, reviews: DataFrame, top_n: int = 10) -> DataFrame:
        """Return each user's top products not in ``reviews`` as ``(user_id, rank, product_id, score)``.

        An extra dimension gives all product vectors the same norm (Bachrach et al. 2014), which
        reduces maximum inner product search to cosine nearest-neighbour search.
        """
        squared_norm = dot("factors", "factors")
        products, metrics = materialize_with_metrics(
            self.products.withColumn("squared", squared_norm),
            longest="coalesce(max(squared), 0D)",
        )
        max_squared_norm = f"{metrics['longest']!r}D"
        index = build_index(
            products,
            "product_id",
            f"array_append(factors, sqrt({max_squared_norm} - squared))",
        )

        def find_candidates(user_depths: DataFrame) -> DataFrame:
            queries = self.users.join(user_depths, "user_id").selectExpr(
                "user_id AS query_id", "array_append(factors, 0D) AS vector", "depth"
            )
            return index.search(queries, skip_own_id=False).selectExpr(
                "query_id AS user_id",
                "id AS product_id",
                "similarity",
                "rank AS position",
            )

        def rank_by_score(top_products: DataFrame) -> DataFrame:
            with_norms = top_products.join(
                self.users.select("user_id", squared_norm.alias("squared")),
                "user_id",
                "left",
            )
            return with_norms.selectExpr(
                "user_id",
                "product_id",
                f"round(similarity * sqrt(squared * {max_squared_norm}), 9) AS score",
            ).selectExpr(
                "user_id",
                "row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank",
                "product_id",
                "score",
            )

        seen = materialize(get_seen_pairs(reviews))
        depths = seen.groupBy("user_id").agg(F.expr(f"count(*) + {top_n} AS depth"))
        users = (
            self.users.select("user_id")
            .join(depths, "user_id", "left")
            .fillna(top_n, ["depth"])
        )
        return top_n_unseen(users, find_candidates, seen, top_n, rank_by_score)


def fit_review_factors(
    reviews: DataFrame, n_factors: int = 20, seed: int = DEFAULT_SEED
) -> FactorModel:
    """Fit factors whose dot product is high for likely reviews, using implicit feedback only.

    This is PureSVD (Cremonesi et al. 2010) on a degree-normalized user-product matrix.
    """
    seen = materialize(get_seen_pairs(reviews))
    degree_weight = f"pow(count(*), {_DEGREE_POWER}D)"
    user_weights = seen.groupBy("user_id").agg(F.expr(f"{degree_weight} AS activity"))
    product_weights = seen.groupBy("product_id").agg(
        F.expr(f"{degree_weight} AS popularity")
    )
    normalized_matrix = materialize(
        skew_safe_join(
            skew_safe_join(seen, user_weights, "user_id"), product_weights, "product_id"
        ).selectExpr("user_id", "product_id", "1 / (activity * popularity) AS rating")
    )
    svd = truncated_svd(normalized_matrix, n_factors, _TOLERANCE, seed)
    product_factors = svd.product_vectors.join(
        product_weights, "product_id"
    ).selectExpr("product_id", "transform(vector, x -> x * popularity) AS factors")
    return FactorModel(
        svd.project(normalized_matrix).select("user_id", "factors"), product_factors
    )


@dataclass(frozen=True)
class InteractionModel:
    """Biased matrix factorization model: ``users`` and ``products`` each have a ``bias`` and ``factors``.

    A rating is predicted as the sum of the two biases and the dot product of the factors.
    """

    users: DataFrame
    products: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction``, which is null for an unknown user or product. ``pairs`` is read several times.

        Product factors are shuffled only for pairs with an infrequent product. The most frequent
        products, up to the broadcast size limit, are broadcast-joined after the shuffle.
        """
        users = self.users.selectExpr("user_id", "struct(bias, factors) AS _user")
        products = self.products.selectExpr(
            "product_id", "struct(bias, factors) AS _product"
        )
        frequent_ids = F.broadcast(self._most_frequent(pairs))
        rare_pairs = skew_safe_join(
            pairs.join(frequent_ids, "product_id", "left_anti"),
            products,
            "product_id",
            "left",
        )
        all_pairs = rare_pairs.unionByName(
            pairs.join(frequent_ids, "product_id", "left_semi"),
            allowMissingColumns=True,
        )
        frequent_products = products.join(
            frequent_ids, "product_id", "left_semi"
        ).withColumnRenamed("_product", "_shared")
        joined = (
            skew_safe_join(all_pairs, users, "user_id", "left")
            .join(F.broadcast(frequent_products), "product_id", "left")
            .withColumn("_product", F.coalesce("_product", "_shared"))
        )
        prediction = F.expr("_user.bias + _product.bias") + batched_dot(
            "_user.factors", "_product.factors"
        )
        return joined.withColumn("prediction", prediction).drop(
            "_user", "_product", "_shared"
        )

    def _most_frequent(self, pairs: DataFrame) -> DataFrame:
        size_row = self.products.selectExpr("array_size(factors)").dropna().first()
        max_products = max_broadcast_bytes(pairs.sparkSession) // (
            256 + 8 * (size_row[0] if size_row else 0)
        )
        product_counts = materialize(pairs.groupBy("product_id").count())
        return materialize(
            top_n_global(
                product_counts, [F.desc("count"), "product_id"], max_products
            ).select("product_id")
        )


def _remove_bias(ratings: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    weighted_sum = deterministic_sum_sql("n_reviews * rating")
    damped_mean = F.expr(f"{weighted_sum} / (sum(n_reviews) + {_BIAS_DAMPING}) AS bias")
    biases = materialize(ratings.groupBy(key).agg(damped_mean))
    residuals = skew_safe_join(ratings, biases, key).withColumn(
        "rating", F.expr("rating - bias")
    )
    return biases, residuals.drop("bias")


def fit_interaction_model(
    reviews: DataFrame, n_params: int = 32, seed: int = DEFAULT_SEED
) -> InteractionModel:
    """Fit ``n_params`` parameters per user and product: a damped bias, plus factors of the residuals."""
    ratings, metrics = materialize_with_metrics(
        rating_matrix(reviews),
        mean=f"coalesce({deterministic_sum_sql('n_reviews * rating', bits=24)} / sum(n_reviews), 0D)",
    )
    global_mean = f"({metrics['mean']!r}D)"
    product_biases, ratings = _remove_bias(
        ratings.withColumn("rating", F.expr(f"rating - {global_mean}")), "product_id"
    )
    user_biases, ratings = _remove_bias(ratings, "user_id")
    ratings = materialize(ratings)
    svd = truncated_svd(ratings, n_params - 1, _TOLERANCE, seed)
    users = svd.project(ratings).join(user_biases, "user_id")
    products = svd.product_vectors.join(product_biases, "product_id").selectExpr(
        "product_id",
        f"{global_mean} + bias AS bias",
        f"transform(vector, x -> x * {_INTERACTION_SHRINKAGE}D) AS factors",
    )
    return InteractionModel(users.select("user_id", "bias", "factors"), products)

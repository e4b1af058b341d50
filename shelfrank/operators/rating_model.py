"""Neural rating model: sigmoid(dot(w_user, user embedding) + dot(w_item, product embedding) + bias).

Each embedding is reduced to a scalar term before any join. The terms are purely additive, so the
model ranks products in the same order for every user and only the score level differs between
users. See ``factorization`` for models with user-product interactions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfrank.functions.scores import score_desc_order, sigmoid
from shelfrank.functions.vectors import array_literal_sql, dot
from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.ordering import shared_list_heads, add_global_position
from shelfrank.operators.users import top_n_unseen, get_seen_pairs
from shelfrank.sources.scratch import materialize

OUTPUT_LAYER = "output"


@dataclass(frozen=True)
class RatingScale:
    """Min-max scaling of ratings from ``[low, high]`` to the model's range, ``[0, 1]``."""

    low: float
    high: float

    @classmethod
    def of(cls, reviews: DataFrame) -> RatingScale:
        low, high = reviews.selectExpr("min(rating)", "max(rating)").first()
        return cls(low or 0.0, high or 0.0)

    def with_targets(self, reviews: DataFrame) -> DataFrame:
        """Add ``target``: the scaled rating, or 0.5 if all ratings are equal."""
        # Halve before subtracting so that the difference of two finite ratings cannot overflow.
        half_range = self.high / 2 - self.low / 2
        target_sql = (
            f"(rating / 2 - ({self.low / 2!r}D)) / {half_range!r}D"
            if half_range
            else "0.5D"
        )
        return reviews.selectExpr("*", f"{target_sql} AS target")

    def rating(self, score_col: str) -> Column:
        """Convert a model score back to the original rating scale."""
        return F.expr(
            f"{self.low!r}D + {score_col} * ({self.high!r}D - ({self.low!r}D))"
        )


@dataclass(frozen=True)
class OutputLayer:
    w_user: tuple[float, ...]
    w_item: tuple[float, ...]
    bias: float

    @classmethod
    def of(cls, row: Row) -> OutputLayer:
        return cls(tuple(row.w_user), tuple(row.w_item), row.bias)


def score_from_terms() -> Column:
    """Compute the model score from the user and product terms; null if either is null."""
    return sigmoid("user_term + product_term")


@dataclass(frozen=True)
class RatingModel:
    """Holds ``users(user_id, embedding)``, ``products(product_id, embedding)`` and the output layer."""

    users: DataFrame
    products: DataFrame
    layer: OutputLayer

    @classmethod
    def from_tables(cls, read_table: Callable[[str], DataFrame]) -> RatingModel:
        """Load a model exported by ``tables``, using ``read_table`` to read each table by name."""
        row = (
            read_table("layer_weights").filter(f"layer_name = '{OUTPUT_LAYER}'").first()
        )
        if row is None:
            raise ValueError(f"layer_weights has no layer named '{OUTPUT_LAYER}'")
        return cls(
            read_table("user_weights"),
            read_table("product_weights"),
            OutputLayer.of(row),
        )

    def tables(self) -> dict[str, DataFrame]:
        """Export the model as three DataFrames keyed by table name."""
        layer = pa.Table.from_pylist([{"layer_name": OUTPUT_LAYER, **vars(self.layer)}])
        return {
            "user_weights": self.users,
            "product_weights": self.products,
            "layer_weights": self.users.sparkSession.createDataFrame(layer),
        }

    def user_terms(self) -> DataFrame:
        """Return ``(user_id, user_term)``, with the bias included in the term."""
        term = dot("embedding", array_literal_sql(self.layer.w_user)) + self.layer.bias
        return self.users.select("user_id", term.alias("user_term"))

    def product_terms(self) -> DataFrame:
        term = dot("embedding", array_literal_sql(self.layer.w_item))
        return self.products.select("product_id", term.alias("product_term"))

    def reduced(self) -> RatingModel:
        """Materialize an equivalent model with one scalar per ID, for repeated batch scoring."""
        users = self.user_terms().selectExpr("user_id", "array(user_term) AS embedding")
        products = self.product_terms().selectExpr(
            "product_id", "array(product_term) AS embedding"
        )
        return RatingModel(
            materialize(users), materialize(products), OutputLayer((1.0,), (1.0,), 0.0)
        )

    def covered(self, pairs: DataFrame) -> DataFrame:
        """Return the rows whose user and product both have weights."""
        known_user_pairs = skew_safe_join(
            pairs, self.users.select("user_id"), "user_id", "left_semi"
        )
        return skew_safe_join(
            known_user_pairs,
            self.products.select("product_id"),
            "product_id",
            "left_semi",
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``ncf_score``; null for an unknown user or product."""
        with_user_term = skew_safe_join(pairs, self.user_terms(), "user_id", "left")
        with_terms = skew_safe_join(
            with_user_term, self.product_terms(), "product_id", "left"
        )
        return with_terms.withColumn("ncf_score", score_from_terms()).drop(
            "user_term", "product_term"
        )

    def rank_catalogue(self, user_id: str | None) -> DataFrame:
        """Score and rank every product for one user; return no rows for an unknown user."""
        user = self.user_terms().filter(F.col("user_id") == user_id).first()
        scored = (
            self.product_terms()
            .filter(F.lit(user is not None))
            .withColumn("user_term", F.lit(user.user_term if user else 0.0))
            .select("product_id", score_from_terms().alias("ncf_score"))
        )
        return add_global_position(scored, score_desc_order("ncf_score")).select(
            F.lit(user_id).cast("string").alias("user_id"),
            "product_id",
            "ncf_score",
            F.expr("position AS rank"),
        )

    def top_products(self, top_n: int = 10) -> DataFrame:
        """Return each user's ``top_n`` products by score, including those already reviewed."""
        user_depths = self.user_terms().selectExpr("*", f"{top_n} AS depth")
        order = [F.desc("product_term"), "product_id"]
        top_entries = shared_list_heads(
            user_depths, self.product_terms(), order, deepest=top_n
        )
        return _select_recommendation_columns(
            top_entries.selectExpr("*", "int(position) AS rank")
        )

    def top_unseen(self, reviews: DataFrame, top_n: int = 10) -> DataFrame:
        """Return each user's ``top_n`` products by score among those reviewed only by other users."""
        seen_pairs = materialize(get_seen_pairs(reviews))
        seen_counts = seen_pairs.groupBy("user_id").agg(F.expr("count(*) AS n_seen"))
        user_depths = (
            self.user_terms()
            .join(seen_counts, "user_id", "left")
            .selectExpr(
                "user_id", "user_term", f"{top_n} + coalesce(n_seen, 0) AS depth"
            )
        )
        eligible = materialize(
            self.product_terms().join(
                seen_pairs.select("product_id").distinct(), "product_id"
            )
        )
        get_candidates = partial(
            shared_list_heads, entries=eligible, order=score_desc_order("product_term")
        )
        return top_n_unseen(
            user_depths,
            get_candidates,
            seen_pairs,
            top_n,
            _select_recommendation_columns,
        )


def _select_recommendation_columns(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        "user_id", "rank", "product_id", score_from_terms().alias("ncf_score")
    )

"""Rerank candidates by a weighted blend of three signals.

``cb_score`` is the similarity to a target product, ``ncf_score`` is the rating model's score, and
``rating_score`` is the mean rating normalized by the maximum among the request's candidates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.scores import score_desc_order
from shelfrank.operators.content import find_similar_to_targets
from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.nearest import VectorIndex
from shelfrank.session import repartition_for_fanout
from shelfrank.sources.scratch import materialize

DEFAULT_TOP_N = 10
IS_IN_TOP_N = f"rank <= coalesce(top_n, {DEFAULT_TOP_N})"
SCORE_COLUMNS = ("score", "cb_score", "rating_score", "ncf_score")

# Either a DataFrame of scores, joined to the candidates on their shared ID columns, or a function
# that adds the score column to the candidates.
Signal = DataFrame | Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BlendWeights:
    """The weights of the three signals in ``score``."""

    content: float = 0.4
    model: float = 0.3
    rating: float = 0.3


def add_blended_score(
    candidates: DataFrame, key: str, weights: BlendWeights = BlendWeights()
) -> DataFrame:
    """Add ``rating_score`` (``avg_rating`` normalized per ``key``) and the blended ``score``.

    A null or missing ``cb_score`` or ``ncf_score`` defaults to 0.
    """
    input_columns = candidates.columns
    signals = {
        name: F.expr(f"coalesce(double({name}), 0D)" if name in input_columns else "0D")
        for name in ("cb_score", "ncf_score")
    }
    with_rating_score = candidates.withColumns(
        {**signals, "_best": F.expr(f"max(avg_rating) OVER (PARTITION BY {key})")}
    ).selectExpr(
        "* EXCEPT (_best)", "avg_rating / if(_best > 0, _best, 1D) AS rating_score"
    )
    return with_rating_score.selectExpr(
        "*",
        f"{float(weights.content)!r}D * cb_score + {float(weights.model)!r}D * ncf_score "
        f"+ {float(weights.rating)!r}D * rating_score AS score",
    )


def with_rank(scored: DataFrame, key: str) -> DataFrame:
    """Add ``rank`` by ``score`` per ``key``. Each group came from one array, so it fits in a task."""
    window = Window.partitionBy(key).orderBy(*score_desc_order("score"))
    return scored.withColumn("rank", F.row_number().over(window))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop requests without candidates and deduplicate the rest by ``request_id``."""
    return requests.filter("size(candidates) > 0").dropDuplicates(["request_id"])


def build_nearest_neighbour_signal(index: VectorIndex, requests: DataFrame) -> Signal:
    """Build a cosine similarity signal for the target's n nearest products (n = candidate count)."""
    neighbours = find_similar_to_targets(
        index, requests.selectExpr("target_product_id", "size(candidates) AS depth")
    )

    def add_content_score(candidates: DataFrame) -> DataFrame:
        joined = skew_safe_join(
            candidates,
            materialize(neighbours),
            ["target_product_id", "product_id"],
            "left",
        )
        return joined.withColumn(
            "cb_score", F.expr("if(rank <= n_listed, cb_score, 0D)")
        ).drop("rank")

    return add_content_score


def _with_signal(
    candidates: DataFrame, signal: Signal | None, score_col: str
) -> DataFrame:
    if signal is None:
        return candidates
    if not isinstance(signal, DataFrame):
        return signal(candidates)
    id_columns = ("product_id", "request_id", "user_id", "target_product_id")
    join_keys = [column for column in id_columns if column in signal.columns]
    return skew_safe_join(
        candidates, signal.select(*join_keys, score_col), join_keys, "left"
    )


def score_requests(
    requests: DataFrame,
    catalogue: DataFrame,
    content_signal: Signal | None = None,
    model_signal: Signal | None = None,
    weights: BlendWeights = BlendWeights(),
) -> DataFrame:
    """Return one scored row per distinct request and distinct candidate found in the catalogue.

    ``content_signal`` supplies ``cb_score`` and ``model_signal`` supplies ``ncf_score``; either
    can come from any source.
    """
    candidates = repartition_for_fanout(
        deduplicate_requests(requests), "request_id"
    ).selectExpr(
        "* EXCEPT (candidates)",
        "size(candidates) AS n_listed",
        "explode(array_distinct(candidates)) AS product_id",
    )
    matched = skew_safe_join(
        candidates, catalogue.select("product_id", "avg_rating"), "product_id"
    )
    with_signals = _with_signal(
        _with_signal(matched, content_signal, "cb_score"), model_signal, "ncf_score"
    )
    return add_blended_score(with_signals, "request_id", weights)


def top_n_per_request(scored: DataFrame) -> DataFrame:
    """Rank the output of ``score_requests`` and keep each request's ``top_n`` rows (10 if null)."""
    return with_rank(scored, "request_id").filter(IS_IN_TOP_N)

"""Monitoring metrics for served recommendations: product exposure, diversity and score distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.vectors import dot, is_zero_vector, l2_normalize
from shelfrank.operators.joins import can_broadcast, skew_safe_join
from shelfrank.operators.ordering import add_running_total
from shelfrank.operators.rerank import IS_IN_TOP_N, SCORE_COLUMNS, with_rank
from shelfrank.session import repartition_for_fanout
from shelfrank.sources.scratch import materialize, materialize_with_metrics

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def compute_product_exposure(scored: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count how often each catalogue product is a candidate, is shown and ranks first in scored requests.

    ``cumulative_share`` is the running share of impressions, with products ordered by descending ``n_shown``.
    """
    ranked = with_rank(scored, "request_id").selectExpr(
        "product_id", f"if({IS_IN_TOP_N}, rank, NULL) AS rank"
    )
    counts = ranked.groupBy("product_id").agg(
        F.expr("count(*) AS n_offered"),
        F.expr("count(rank) AS n_shown"),
        F.expr("count_if(rank = 1) AS n_first"),
        F.expr("avg(rank) AS mean_rank"),
    )
    products = catalogue.select("product_id").join(counts, "product_id", "left")
    products = materialize(products.fillna(0, ["n_offered", "n_shown", "n_first"]))
    cumulative, total_shown = add_running_total(
        products, [F.desc("n_shown"), "product_id"], "n_shown"
    )
    return cumulative.selectExpr(
        "* EXCEPT (running_total)",
        f"try_divide(running_total, {total_shown}) AS cumulative_share",
    )


def compute_list_diversity(
    recommendations: DataFrame, vectors: DataFrame, vector_size: int
) -> DataFrame:
    """Compute the distinct category count and mean pairwise cosine similarity of each user's list.

    No self-join is needed: the squared norm of a sum of unit vectors equals their count plus twice
    the sum of their pairwise cosines.
    """
    recommendations = materialize(
        recommendations.select("user_id", "product_id", "category", "cb_score")
    )
    recommended_vectors = vectors.join(
        recommendations.select("product_id").distinct(), "product_id", "left_semi"
    )
    unit_vectors = recommended_vectors.select(
        "product_id",
        l2_normalize("embedding").alias("unit"),
        is_zero_vector("embedding").alias("is_zero"),
    )
    unit_vectors, metrics = materialize_with_metrics(unit_vectors, n_units="count(*)")
    # Lists from a shared candidate pool have few distinct products, so their vectors can be broadcast
    # and only the narrow recommendation rows are shuffled. Every eight vector values count as one narrow row.
    equivalent_rows = metrics["n_units"] * (1 + vector_size // 8)
    if can_broadcast(recommendations.sparkSession, equivalent_rows):
        recommendations = repartition_for_fanout(recommendations, "user_id")
    sum_exprs = ", ".join(f"sum(unit[{i}])" for i in range(vector_size))
    user_stats = (
        skew_safe_join(
            recommendations, unit_vectors, "product_id", "left", equivalent_rows
        )
        .groupBy("user_id")
        .agg(
            F.expr("int(count(*)) AS n_products"),
            F.expr("size(collect_set(category)) AS n_categories"),
            F.expr("int(count_if(cb_score <> 0)) AS n_with_content"),
            F.expr("int(count(unit) * (count(unit) - 1) DIV 2) AS n_pairs"),
            F.expr("count_if(NOT is_zero) AS n_units"),
            F.expr(f"array({sum_exprs}) AS total"),
        )
    )
    cosine_sum = (dot("total", "total") - F.col("n_units")) / 2
    return user_stats.withColumn(
        "mean_similarity", F.try_divide(cosine_sum, "n_pairs")
    ).drop("n_units", "total")


def compute_score_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of the blended score and each signal, with a 0.001 relative rank error."""
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    percentile_exprs = ", ".join(
        f"'{name}', approx_percentile({name}, array({quantiles}), 1000)"
        for name in SCORE_COLUMNS
    )
    return (
        scored.selectExpr(
            f"map({percentile_exprs}) AS sketches", "count(*) AS n_values"
        )
        .selectExpr("explode(sketches) AS (signal, estimates)", "n_values")
        .selectExpr("signal", "posexplode(estimates) AS (place, estimate)", "n_values")
        .selectExpr(
            "signal",
            f"array({', '.join(map(str, percentiles))})[place] AS percentile",
            "estimate",
            "n_values",
        )
    )

"""Tune the blend weights from implicit feedback: the candidates that users later reviewed."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.parsing import days_in_micros, period_number
from shelfrank.functions.scores import rank_key, sigmoid
from shelfrank.functions.vectors import array_literal_sql
from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.rerank import DEFAULT_TOP_N
from shelfrank.sources.scratch import materialize, materialize_with_metrics

OUTCOME_DAYS = 7
SIGNALS = ("cb_score", "ncf_score", "rating_score")
_MAX_NEWTON_STEPS = 100


def label_outcomes(
    candidates: DataFrame, reviews: DataFrame, days: int = OUTCOME_DAYS
) -> DataFrame:
    """Add ``is_taken``: whether the user reviewed the product within ``days`` of the request.

    Timestamps are bucketed into periods of ``days``. A request's window spans the end of one period
    and the start of the next, so the label depends only on the last review in the first period and
    the first review in the second. This takes a single lookup per candidate, regardless of how often
    a user requests or reviews a product.
    """
    bucketed_reviews = reviews.filter("reviewed_at IS NOT NULL").withColumn(
        "own", period_number("reviewed_at", days)
    )
    period_bounds = (
        bucketed_reviews.selectExpr("*", "explode(array(own, own - 1)) AS _period")
        .groupBy("user_id", "product_id", "_period")
        .agg(
            F.expr(
                "max(unix_micros(reviewed_at)) FILTER (WHERE own = _period) AS _last"
            ),
            F.expr(
                "min(unix_micros(reviewed_at)) FILTER (WHERE own > _period) AS _next"
            ),
        )
    )
    bucketed_candidates = candidates.withColumn(
        "_period", period_number("requested_at", days)
    )
    window_start = "unix_micros(requested_at)"
    return skew_safe_join(
        bucketed_candidates, period_bounds, ["user_id", "product_id", "_period"], "left"
    ).selectExpr(
        "* EXCEPT (_period, _last, _next)",
        f"(_last >= {window_start} OR _next <= {window_start} + {days_in_micros(days)}) IS TRUE AS is_taken",
    )


def grid_search_blend_weights(
    outcomes: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Compute hits at ``top_n`` and mean reciprocal rank for all 66 weight combinations in steps of 0.1.

    No sort is needed: the best positive candidate's rank is 1 plus the number of candidates ahead of it.
    """
    blends = [(cb, ncf, 10 - cb - ncf) for cb in range(11) for ncf in range(11 - cb)]
    eligible_candidates = materialize(
        outcomes.selectExpr(
            "*", "bool_or(is_taken) OVER (PARTITION BY request_id) AS counts"
        )
        .filter("counts")
        .select("request_id", "product_id", "is_taken", *SIGNALS)
    )
    blended_score = " + ".join(
        f"{array_literal_sql(np.array(tenths) / 10)}[blend] * {signal}"
        for signal, tenths in zip(SIGNALS, zip(*blends))
    )
    sort_key = F.struct((-rank_key(blended_score)).alias("deficit"), "product_id")
    best_positive_keys = (
        eligible_candidates.filter("is_taken")
        .selectExpr("*", f"explode(sequence(0, {len(blends) - 1})) AS blend")
        .groupBy("request_id", "blend")
        .agg(F.min(sort_key).alias("mark"))
        .groupBy("request_id")
        .agg(F.expr("collect_list(struct(blend, mark)) AS marks"))
    )
    ranks = (
        eligible_candidates.join(best_positive_keys, "request_id")
        .selectExpr("* EXCEPT (marks)", "inline(marks)")
        .groupBy("request_id", "blend")
        .agg((F.count_if(sort_key < F.col("mark")) + 1).alias("rank"))
    )
    blend_metrics = ranks.groupBy("blend").agg(
        F.expr("count(*) AS n_requests"),
        F.expr(f"count_if(rank <= {top_n}) AS n_hits"),
        F.expr("avg(1 / rank) AS mrr"),
    )
    columns = [range(len(blends)), *zip(*blends)]
    column_names = ["blend", "cb_tenths", "ncf_tenths", "rating_tenths"]
    grid = pa.table([pa.array(column, pa.int32()) for column in columns], column_names)
    results = outcomes.sparkSession.createDataFrame(grid).join(
        blend_metrics, "blend", "left"
    )
    return results.fillna(0, ["n_requests", "n_hits"]).drop("blend")


def _compute_log_loss(
    examples: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean log loss, gradient and Hessian at ``weights`` in a single aggregation."""
    features = (*SIGNALS, "1D")
    logit = " + ".join(
        f"({float(weight)!r}D) * {x}" for weight, x in zip(weights, features)
    )
    feature_pairs = list(combinations_with_replacement(features, 2))
    loss, *derivatives = (
        examples.selectExpr("*", f"{logit} AS logit")
        .withColumn("chance", sigmoid("logit"))
        .selectExpr(
            "avg(greatest(logit, 0D) + log1p(exp(-abs(logit))) - label * logit)",
            *(f"avg((chance - label) * {x})" for x in features),
            *(f"avg(chance * (1 - chance) * {x} * {y})" for x, y in feature_pairs),
        )
        .first()
    )
    hessian = np.zeros((len(features), len(features)))
    hessian[np.triu_indices(len(features))] = derivatives[len(features) :]
    return loss, np.array(derivatives[: len(features)]), hessian + np.triu(hessian, 1).T


def _fit_logistic(examples: DataFrame, base_rate: float, penalty: float) -> np.ndarray:
    """Fit logistic regression by Newton's method with step halving. Four weights take only a few passes."""
    ridge = np.array([penalty] * len(SIGNALS) + [0.0])
    weights = np.array([0.0] * len(SIGNALS) + [np.log(base_rate / (1 - base_rate))])
    best_objective = np.inf
    step = np.zeros_like(weights)
    for _ in range(_MAX_NEWTON_STEPS):
        trial_weights = weights + step
        loss, gradient, hessian = _compute_log_loss(examples, trial_weights)
        objective = loss + ridge @ trial_weights**2
        if objective > best_objective + 1e-12:
            step = step / 2
            continue
        weights, best_objective = trial_weights, objective
        step = -np.linalg.solve(
            hessian + 2 * np.diag(ridge), gradient + 2 * ridge * weights
        )
        if np.abs(step).max() < 1e-5:
            return weights + step
    raise ArithmeticError(
        f"The blend weights did not settle in {_MAX_NEWTON_STEPS} steps"
    )


def fit_blend_weights(outcomes: DataFrame, penalty: float = 1e-4) -> DataFrame:
    """Fit a logistic regression of ``is_taken`` on the three signals and return one row per ``term``.

    L2 regularization adds ``penalty`` times the squared signal weights to the mean log loss.
    The result is empty unless both classes are present.
    """
    eligible = outcomes.filter("user_id <> '' AND requested_at IS NOT NULL")
    examples, metrics = materialize_with_metrics(
        eligible.selectExpr(*SIGNALS, "double(is_taken) AS label"),
        n_examples="count(*)",
        n_positive="count_if(label = 1)",
    )
    terms, weights = [], []
    if 0 < metrics["n_positive"] < metrics["n_examples"]:
        terms = [*SIGNALS, "intercept"]
        weights = _fit_logistic(
            examples, metrics["n_positive"] / metrics["n_examples"], penalty
        )
    coefficients = pa.table(
        {
            "term": pa.array(terms, pa.string()),
            "weight": pa.array(weights, pa.float64()),
        }
    )
    count_exprs = (f"{count}L AS {name}" for name, count in sorted(metrics.items()))
    return outcomes.sparkSession.createDataFrame(coefficients).selectExpr(
        "*", *count_exprs
    )

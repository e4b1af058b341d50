"""Running aggregates per product, user and day.

Product and user aggregates are stateful streaming aggregations with a few values per key. Daily
metrics are sums added directly to their output table, so past days hold no streaming state.
Watermarks are not used, because results must not depend on when a row arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.parsing import days_in_micros, utc_date
from shelfrank.operators.candidates import (
    POOL_SIZE,
    get_top_rated,
    get_guaranteed_top_rated,
)
from shelfrank.operators.catalogue import product_catalogue
from shelfrank.operators.cleaning import clean_reviews
from shelfrank.operators.ordering import collect_ordered_lists
from shelfrank.operators.rating_model import RatingModel, RatingScale
from shelfrank.operators.users import ANCHOR_PRODUCT_EXPR
from shelfrank.sources.scratch import materialize_with_metrics
from shelfrank.sources.store import Store
from shelfrank.streaming.sink import start_transactional_sink

MAX_DAYS_LATE = 7
# Keep this multiple of the pool size ranked, so products that drop out of the pool can be replaced.
_LATENESS_MARGIN = 4


def start_catalogue(
    raw: DataFrame, output: str, pool_size: int = POOL_SIZE, interval: str | None = None
) -> StreamingQuery:
    """Upsert changed products into ``catalogue`` and refresh the top-rated ``pool`` with it.

    The pool is the top of the larger ``leaders`` table, which is updated incrementally from each
    micro-batch. The full catalogue is scanned only when too few leaders remain to fill the pool.
    """
    rating_cols = ["product_id", "avg_rating"]

    def get_pool_candidates(updates_df: DataFrame, store: Store) -> DataFrame:
        if "leaders" in store:
            top_rated_df, metrics = materialize_with_metrics(
                get_guaranteed_top_rated(
                    store.read("leaders"), updates_df.select(rating_cols)
                ),
                n="count(*)",
            )
            if metrics["n"] >= pool_size:
                return top_rated_df
        return store.read("catalogue").select(rating_cols)

    def write_batch(updates_df: DataFrame, store: Store) -> None:
        store.upsert("catalogue", updates_df, ["product_id"])
        leaders_df = store.replace(
            "leaders",
            get_top_rated(
                get_pool_candidates(updates_df, store), _LATENESS_MARGIN * pool_size
            ),
        )
        store.replace("pool", leaders_df.filter(F.col("rank") <= pool_size))

    return start_transactional_sink(
        product_catalogue(clean_reviews(raw)), output, write_batch, interval, "update"
    )


def start_user_state(
    raw: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert changed users and their anchor product into ``users``, and user-product pairs into ``seen``.

    Review history uses one state row per product rather than an array, to avoid rewriting a large
    value on every review by a very active user. The user-level row has a null ``seen_id``.
    """
    keyed_df = clean_reviews(raw).selectExpr(
        "*", "explode(array(product_id, NULL)) AS seen_id"
    )
    state_df = keyed_df.groupBy("user_id", "seen_id").agg(
        F.expr(ANCHOR_PRODUCT_EXPR),
        F.expr("max(rating) AS anchor_rating"),
        F.expr("max(reviewed_at) AS last_reviewed_at"),
    )

    def write_batch(updates_df: DataFrame, store: Store) -> None:
        seen_df = updates_df.filter("seen_id IS NOT NULL").selectExpr(
            "user_id", "seen_id AS product_id"
        )
        store.upsert("seen", seen_df, ["user_id", "product_id"])
        store.upsert(
            "users", updates_df.filter("seen_id IS NULL").drop("seen_id"), ["user_id"]
        )

    return start_transactional_sink(state_df, output, write_batch, interval, "update")


def read_user_state(store: Store) -> DataFrame:
    """Join the two tables of ``start_user_state`` into one row per user, with sorted ``seen_ids``."""
    seen_df = collect_ordered_lists(
        store.read("seen"), "user_id", "product_id", "product_id"
    )
    return seen_df.withColumnRenamed("items", "seen_ids").join(
        store.read("users"), "user_id"
    )


def _upsert_running_sums(
    store: Store, table_name: str, increments_df: DataFrame, key_cols: list[str]
) -> None:
    """Add the non-key columns of ``increments_df`` to the stored running sums for each key.

    The last key column must be a date. The table is partitioned by it, so each batch reads only the
    partitions for its own dates.
    """
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}")
        for name in increments_df.columns
        if name not in key_cols
    ]
    date_col = key_cols[-1]
    totals_df = increments_df.groupBy(*key_cols).agg(*sum_exprs)
    if table_name not in store:
        store.replace(
            table_name, totals_df.hint("rebalance", date_col), partition_by=[date_col]
        )
        return
    batch_totals_df, metrics = materialize_with_metrics(
        totals_df, days=f"collect_set(string({date_col}))"
    )
    affected_partitions_df = store.read(table_name).filter(
        F.col(date_col).cast("string").isin(metrics["days"])
    )
    existing_df = affected_partitions_df.join(batch_totals_df, key_cols, "left_semi")
    store.upsert(
        table_name,
        batch_totals_df.unionByName(existing_df).groupBy(*key_cols).agg(*sum_exprs),
        key_cols,
    )


def start_daily_ratings(
    raw: DataFrame,
    output: str,
    max_days_late: int = MAX_DAYS_LATE,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``daily_ratings`` by product and UTC review date.

    A review loaded more than ``max_days_late`` days after it was written counts only towards
    ``n_too_late``. Late and undated reviews are appended to ``set_aside``.
    """
    delay_micros_sql = "unix_micros(loaded_at) - unix_micros(reviewed_at)"

    def write_batch(batch_df: DataFrame, store: Store) -> None:
        flagged_df = batch_df.selectExpr(
            "*", f"{delay_micros_sql} > {days_in_micros(max_days_late)} AS is_late"
        )
        quarantined_df = flagged_df.filter("is_late IS NOT FALSE").selectExpr(
            "* EXCEPT (is_late)", "if(is_late, 'too_late', 'undated') AS reason"
        )
        increments_df = flagged_df.filter("reviewed_at IS NOT NULL").select(
            "product_id",
            utc_date("reviewed_at").alias("review_date"),
            F.expr("bigint(NOT is_late) AS n_reviews"),
            F.expr("if(is_late, 0D, rating) AS rating_sum"),
            F.expr("bigint(is_late) AS n_too_late"),
        )
        store.append("set_aside", quarantined_df)
        _upsert_running_sums(
            store, "daily_ratings", increments_df, ["product_id", "review_date"]
        )

    return start_transactional_sink(clean_reviews(raw), output, write_batch, interval)


def read_daily_ratings(store: Store) -> DataFrame:
    return store.read("daily_ratings").selectExpr(
        "product_id",
        "review_date",
        "n_reviews",
        "try_divide(rating_sum, n_reviews) AS avg_rating",
        "n_too_late",
    )


def start_model_error(
    raw: DataFrame,
    model: RatingModel,
    scale: RatingScale,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain running sums for model coverage and error metrics in ``model_error``, by load date.

    Each micro-batch is scored as a static DataFrame, so the joins can split skewed product keys.
    """
    model = model.reduced()

    def write_batch(batch_df: DataFrame, store: Store) -> None:
        scores_by_date = model.score(batch_df).groupBy("load_date")
        increments_df = scores_by_date.agg(
            F.expr("count(ncf_score) AS n_scored"),
            F.expr("count_if(ncf_score IS NULL) AS n_unscored"),
            F.expr("sum(pow(ncf_score - target, 2)) AS error_sum"),
            F.expr("sum(ncf_score) AS score_sum"),
            F.expr("sum(target) FILTER (WHERE ncf_score IS NOT NULL) AS target_sum"),
        )
        _upsert_running_sums(store, "model_error", increments_df, ["load_date"])

    targets_df = scale.with_targets(clean_reviews(raw)).select(
        "user_id", "product_id", "target", utc_date("loaded_at").alias("load_date")
    )
    return start_transactional_sink(targets_df, output, write_batch, interval)


def read_model_error(store: Store) -> DataFrame:
    return store.read("model_error").selectExpr(
        "load_date",
        "n_scored",
        "n_unscored",
        "try_divide(error_sum, n_scored) AS mse",
        "try_divide(score_sum, n_scored) AS mean_score",
        "try_divide(target_sum, n_scored) AS mean_target",
    )

"""Streaming jobs that rerank recommendation requests and match them to review outcomes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.parsing import days_in_micros, period_number
from shelfrank.operators.cleaning import clean_reviews
from shelfrank.operators.feedback import OUTCOME_DAYS
from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.nearest import VectorIndex
from shelfrank.operators.rating_model import RatingModel
from shelfrank.operators.rerank import (
    SCORE_COLUMNS,
    BlendWeights,
    top_n_per_request,
    build_nearest_neighbour_signal,
    score_requests,
)
from shelfrank.sources.scratch import materialize_with_metrics
from shelfrank.sources.store import Store
from shelfrank.streaming.sink import start_transactional_sink


def _deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key`` without a watermark, so duplicates may arrive arbitrarily late.

    Streaming ``dropDuplicates`` shuffles all rows for a key to one task, so most duplicates are
    removed within each Arrow batch first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def start_reranking(
    requests: DataFrame,
    catalogue: DataFrame,
    index: VectorIndex,
    model: RatingModel,
    output: str,
    weights: BlendWeights = BlendWeights(),
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate requests and append their ranked candidates to the ``answers`` table."""
    index.prepare()
    model = model.reduced()

    def write_batch(batch_df: DataFrame, store: Store) -> None:
        scored = score_requests(
            batch_df,
            catalogue,
            build_nearest_neighbour_signal(index, batch_df),
            model.score,
            weights,
        )
        ranked = top_n_per_request(scored).select(
            "request_id", "rank", "product_id", *SCORE_COLUMNS
        )
        store.append("answers", ranked)

    return start_transactional_sink(
        _deduplicate_stream(requests, "request_id"),
        output,
        write_batch,
        interval,
        "append",
    )


def _find_new_rows(
    batch_df: DataFrame, store: Store, table_name: str, key: str
) -> tuple[DataFrame, dict]:
    """Return distinct rows whose non-null ``key`` is not yet stored, and their ``first`` and ``last`` event times."""
    new_rows = batch_df.filter(f"{key} IS NOT NULL").distinct()
    if table_name in store:
        new_rows = new_rows.join(store.read(table_name).select(key), key, "left_anti")
    return materialize_with_metrics(new_rows, first="min(micros)", last="max(micros)")


def _read_user_rows_between(
    store: Store, table_name: str, users: DataFrame, start_micros: int, end_micros: int
) -> DataFrame:
    """Read the stored rows for ``users`` within an inclusive time range."""
    df = store.read(table_name).filter(
        f"micros BETWEEN {start_micros} AND {end_micros}"
    )
    return skew_safe_join(
        df, users.select("user_id").distinct(), "user_id", "left_semi"
    )


def _join_requests_to_reviews(
    requests: DataFrame, reviews: DataFrame, days: int
) -> DataFrame:
    """Join each request to the user's reviews of its candidates within the following ``days``.

    The join key includes the product and a time bucket of ``days``, which limits skew even for a
    shared guest account. Each review is exploded into its own bucket and the previous one.
    """
    period = period_number("timestamp_micros(micros)", days)
    candidates = requests.withColumn("period", period).selectExpr(
        "request_id",
        "user_id",
        "period",
        "micros AS asked",
        "explode(candidates) AS product_id",
    )
    bucketed_reviews = reviews.withColumn("own", period).selectExpr(
        "*", "explode(array(own, own - 1)) AS period"
    )
    return (
        candidates.join(
            bucketed_reviews.hint("merge"), ["user_id", "product_id", "period"]
        )
        .withColumn("delay", F.expr("micros - asked"))
        .filter(f"delay BETWEEN 0 AND {days_in_micros(days)}")
        .selectExpr(
            "request_id",
            "review_id",
            "user_id",
            "product_id",
            "rating",
            "delay DIV 1000000 AS delay_seconds",
        )
    )


def start_outcome_matching(
    requests: DataFrame,
    raw_reviews: DataFrame,
    output: str,
    days: int = OUTCOME_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append to ``matches`` every review of a candidate within ``days`` of the user's request.

    Either side may arrive first and the other arbitrarily late, so both are deduplicated and retained
    indefinitely in the ``requests`` and ``reviews`` tables, which are committed with the matches. Each
    micro-batch joins its new rows with each other and with the stored rows, so every match is emitted
    exactly once, when its second side arrives.
    """
    request_events = requests.filter(
        "user_id <> '' AND requested_at IS NOT NULL"
    ).selectExpr(
        "request_id",
        "user_id",
        "array_distinct(candidates) AS candidates",
        "unix_micros(requested_at) AS micros",
    )
    review_events = (
        clean_reviews(raw_reviews)
        .filter("reviewed_at IS NOT NULL")
        .selectExpr(
            "review_id",
            "user_id",
            "product_id",
            "rating",
            "unix_micros(reviewed_at) AS micros",
        )
    )
    window_micros = days_in_micros(days)

    def write_batch(batch_df: DataFrame, store: Store) -> None:
        new_requests, request_bounds = _find_new_rows(
            batch_df.select(request_events.columns), store, "requests", "request_id"
        )
        new_reviews, review_bounds = _find_new_rows(
            batch_df.select(review_events.columns), store, "reviews", "review_id"
        )
        matches = _join_requests_to_reviews(new_requests, new_reviews, days)
        if "reviews" in store and request_bounds["first"] is not None:
            stored_df = _read_user_rows_between(
                store,
                "reviews",
                new_requests,
                request_bounds["first"],
                request_bounds["last"] + window_micros,
            )
            matches = matches.union(
                _join_requests_to_reviews(new_requests, stored_df, days)
            )
        if "requests" in store and review_bounds["first"] is not None:
            stored_df = _read_user_rows_between(
                store,
                "requests",
                new_reviews,
                review_bounds["first"] - window_micros,
                review_bounds["last"],
            )
            matches = matches.union(
                _join_requests_to_reviews(stored_df, new_reviews, days)
            )
        store.append("matches", matches)
        store.upsert("requests", new_requests, ["request_id"])
        store.upsert("reviews", new_reviews, ["review_id"])

    events = request_events.unionByName(review_events, allowMissingColumns=True)
    return start_transactional_sink(events, output, write_batch, interval, "append")

"""Queries that run each streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.rating_model import RatingScale
from shelfrank.queries.dataset import RATING_COLUMNS, Dataset
from shelfrank.streaming import aggregates
from shelfrank.streaming.ingest import start_review_ingest
from shelfrank.streaming.requests import start_outcome_matching, start_reranking
from shelfrank.streaming.training import start_online_training


def stream_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each valid review exactly once, deduplicating redelivered records."""
    dataset = Dataset(spark, data_dir)
    start_review_ingest(dataset.stream("reviews"), dataset.output).awaitTermination()
    reviews = dataset.store().read("reviews")
    return reviews.select(*RATING_COLUMNS, "review_content", "reviewed_at", "load_date")


def stream_product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally maintained catalogue with each product's candidate pool rank."""
    dataset = Dataset(spark, data_dir)
    aggregates.start_catalogue(
        dataset.stream("reviews"), dataset.output
    ).awaitTermination()
    store = dataset.store()
    pool_ranks = store.read("pool").selectExpr("product_id", "rank AS pool_rank")
    return store.read("catalogue").join(pool_ranks, "product_id", "left")


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's reviewed products, anchor product and latest review time."""
    dataset = Dataset(spark, data_dir)
    aggregates.start_user_state(
        dataset.stream("reviews"), dataset.output
    ).awaitTermination()
    return aggregates.read_user_state(dataset.store())


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily review count and mean rating, dropping reviews over a week late."""
    dataset = Dataset(spark, data_dir)
    aggregates.start_daily_ratings(
        dataset.stream("reviews"), dataset.output
    ).awaitTermination()
    return aggregates.read_daily_ratings(dataset.store())


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the saved model's error and coverage per load date to detect when it needs retraining."""
    dataset = Dataset(spark, data_dir)
    scale = RatingScale.of(dataset.reviews)
    aggregates.start_model_error(
        dataset.stream("reviews"), dataset.model, scale, dataset.output
    ).awaitTermination()
    return aggregates.read_model_error(dataset.store())


def stream_rerank_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each streamed reranking request exactly once and return the responses."""
    dataset = Dataset(spark, data_dir)
    requests = dataset.stream("rec_requests")
    index = dataset.index_of(dataset.catalogue)
    start_reranking(
        requests, dataset.catalogue, index, dataset.model, dataset.output
    ).awaitTermination()
    return dataset.store().read("answers")


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request to the user's reviews of its candidates within the following week."""
    dataset = Dataset(spark, data_dir)
    requests = dataset.stream("rec_requests")
    reviews = dataset.stream("reviews")
    start_outcome_matching(requests, reviews, dataset.output).awaitTermination()
    return dataset.store().read("matches")


def stream_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue training the saved model on the review stream and return the per-batch losses."""
    dataset = Dataset(spark, data_dir)
    scale = RatingScale.of(dataset.reviews)
    start_online_training(
        dataset.stream("reviews"), dataset.model, scale, dataset.output
    ).awaitTermination()
    return dataset.store().read("batch_losses")

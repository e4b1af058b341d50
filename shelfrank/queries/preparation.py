"""Queries that ingest, clean, split and profile the reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import cleaning, profiling, splitting
from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.review_files import parse_file_records, build_file_report
from shelfrank.plans.ingest import load_review_files
from shelfrank.plans.prepare import prepare_reviews
from shelfrank.queries.dataset import RATING_COLUMNS, Dataset


def ingest_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from all incoming CSV files into one typed table."""
    dataset = Dataset(spark, data_dir)
    return load_review_files(dataset.table("review_files"), dataset.output).read(
        "reviews"
    )


def check_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns and malformed and valid record counts for each incoming CSV file."""
    files = Dataset(spark, data_dir).table("review_files")
    return build_file_report(files, parse_file_records(files)).drop("file_name")


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, valid reviews used as input to every model."""
    return Dataset(spark, data_dir).reviews


def rejected_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected reviews with their rejection reason, writing the full rows to a quarantine table."""
    dataset = Dataset(spark, data_dir)
    store = dataset.publish(
        quarantine=cleaning.get_rejected_reviews(dataset.raw_reviews)
    )
    return store.read("quarantine").select(*RATING_COLUMNS, "reason")


def parse_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct rating count string, such as '7,252' or '1.4K', into a number."""
    return cleaning.profile_rating_counts(Dataset(spark, data_dir).table("reviews"))


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the reviews at random, assigning exactly 20% to the test set."""
    return splitting.split_random(
        Dataset(spark, data_dir).reviews.select(*RATING_COLUMNS)
    )


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the reviews 80/20 into train and test sets, stratified by user with exact totals."""
    return splitting.split_stratified(
        Dataset(spark, data_dir).reviews.select(*RATING_COLUMNS)
    )


def prepare_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job and return each review with its split and training-set aggregates."""
    dataset = Dataset(spark, data_dir)
    store = prepare_reviews(dataset.raw_reviews, dataset.output)
    avg_ratings = store.read("catalogue").select("product_id", "avg_rating")
    matrix_ratings = store.read("rating_matrix").selectExpr(
        "user_id", "product_id", "rating AS cell"
    )
    enriched_reviews = skew_safe_join(
        store.read("splits"), avg_ratings, "product_id", "left"
    )
    return skew_safe_join(
        enriched_reviews, matrix_ratings, ["user_id", "product_id"], "left"
    ).select(
        *RATING_COLUMNS,
        F.lit(store.notes["split_kind"]).alias("split_kind"),
        "split",
        "avg_rating",
        F.expr("coalesce(cell, 0D) AS matrix_rating"),
    )


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of rows, users, products and user-product pairs, plus the rating range."""
    return profiling.summarize_reviews(Dataset(spark, data_dir).raw_reviews)


def approx_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users, products and user-product pairs, per month and overall."""
    return profiling.estimate_distinct_counts(Dataset(spark, data_dir).reviews)

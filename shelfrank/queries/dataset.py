"""Access to a folder of input tables and the derived data shared by most queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.catalogue import product_catalogue
from shelfrank.operators.cleaning import clean_reviews
from shelfrank.operators.collaborative import (
    build_embedding_index,
    find_user_neighbours,
)
from shelfrank.operators.content import build_product_index, filter_valid_vectors
from shelfrank.operators.edits import EditedReviews
from shelfrank.operators.hybrid import HybridOptions
from shelfrank.operators.nearest import VectorIndex
from shelfrank.operators.rating_model import RatingModel
from shelfrank.operators.splitting import hold_out_latest
from shelfrank.sources.inputs import read_reviews, read_table, stream_table
from shelfrank.sources.scratch import materialize, new_scratch_path
from shelfrank.sources.store import Store

RATING_COLUMNS = ("review_id", "user_id", "product_id", "rating")
# Embedding dimension of the product_vectors table.
VECTOR_SIZE = 64
# The pool is no larger than the sample size, so every user gets all of it and results are deterministic.
FULL_POOL_OPTIONS = HybridOptions(pool_size=50)


class Dataset:
    """Input tables stored as ``<data_dir>/<name>.parquet``."""

    def __init__(
        self, spark: SparkSession, data_dir: str, vector_size: int = VECTOR_SIZE
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.vector_size = vector_size

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, name)

    @cached_property
    def output(self) -> str:
        """A new scratch directory for the query's output."""
        return new_scratch_path(self.spark, "output")

    def store(self) -> Store:
        return Store(self.spark, self.output)

    def publish(self, **tables: DataFrame) -> Store:
        store = self.store()
        store.replace_all(**tables)
        store.publish()
        return store

    @cached_property
    def raw_reviews(self) -> DataFrame:
        return read_reviews(self.spark, f"{self.data_dir}/reviews.parquet")

    @cached_property
    def reviews(self) -> DataFrame:
        return clean_reviews(self.raw_reviews)

    @cached_property
    def catalogue(self) -> DataFrame:
        return materialize(product_catalogue(self.reviews))

    @cached_property
    def holdout(self) -> DataFrame:
        """All ratings, with the latest 20% per user flagged as ``held_out``."""
        return materialize(hold_out_latest(self.reviews.select(*RATING_COLUMNS)))

    @property
    def train(self) -> DataFrame:
        return self.holdout.filter("NOT held_out")

    @property
    def test(self) -> DataFrame:
        return self.holdout.filter("held_out")

    @cached_property
    def edited(self) -> EditedReviews:
        return EditedReviews.of(self.raw_reviews, self.table("review_edits"))

    @cached_property
    def model(self) -> RatingModel:
        return RatingModel.from_tables(self.table)

    @property
    def requesting_users(self) -> DataFrame:
        return self.table("rec_requests").filter("user_id <> ''").select("user_id")

    def neighbours_in(
        self, reviews: DataFrame, audience: DataFrame | None = None
    ) -> DataFrame:
        """Find nearest neighbours among the users in ``reviews``, using the pretrained user weights."""
        index = build_embedding_index(self.table("user_weights"), reviews)
        return find_user_neighbours(index, audience=audience)

    def vectors_of(self, products: DataFrame) -> DataFrame:
        """Return the valid precomputed vectors for ``products``."""
        return filter_valid_vectors(
            self.table("product_vectors"), products, self.vector_size
        )

    def index_of(self, products: DataFrame, recall: float | None = None) -> VectorIndex:
        return build_product_index(self.vectors_of(products), recall)

"""Prepare the model training tables from raw reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfrank.functions.hashing import DEFAULT_SEED
from shelfrank.operators.catalogue import product_catalogue, build_product_text_chunks
from shelfrank.operators.cleaning import clean_reviews, with_review_ids
from shelfrank.operators.matrix import rating_matrix
from shelfrank.operators.splitting import split_reviews
from shelfrank.sources.store import Store


def write_splits(raw_reviews: DataFrame, store: Store, seed: int) -> None:
    """Clean ``raw_reviews`` and write them to the ``splits`` table, partitioned into train and test."""
    splits, store.notes["split_kind"] = split_reviews(
        clean_reviews(with_review_ids(raw_reviews)), seed
    )
    store.replace("splits", splits, partition_by=["split"])


def read_split(store: Store, split: str) -> DataFrame:
    return store.read("splits").filter(f"split = '{split}'").drop("split")


def prepare_reviews(
    raw_reviews: DataFrame, output: str, seed: int = DEFAULT_SEED
) -> Store:
    """Write ``splits``, then ``catalogue``, ``product_texts`` and ``rating_matrix`` from the train split.

    Extra input columns pass through to the train and test splits. A rerun overwrites all four
    tables in one commit.
    """
    store = Store(raw_reviews.sparkSession, output)
    write_splits(raw_reviews, store, seed)
    train = read_split(store, "train")
    store.replace_all(
        catalogue=product_catalogue(train),
        product_texts=build_product_text_chunks(train),
        rating_matrix=rating_matrix(train),
    )
    store.publish()
    return store

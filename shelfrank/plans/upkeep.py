"""Recurring incremental job that keeps the raw reviews and their derived tables in sync."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfrank.operators.catalogue import product_catalogue
from shelfrank.operators.cleaning import clean_reviews, require_columns
from shelfrank.operators.codes import id_codes
from shelfrank.operators.edits import STORED_COLUMNS, EditedReviews
from shelfrank.operators.embedding import embed_products
from shelfrank.operators.matrix import rating_matrix
from shelfrank.plans import refresh
from shelfrank.sources.store import Store


def apply_incremental_edits(
    raw_reviews: DataFrame, edits: DataFrame, vocabulary: DataFrame, output: str
) -> Store:
    """Apply ``edits`` to ``reviews``, ``catalogue``, ``rating_matrix``, ``id_codes`` and ``product_vectors``.

    The first run bootstraps the tables from ``raw_reviews``; later runs use the stored reviews. All
    five tables are updated in one commit, or left unchanged if the edits are already applied.
    """
    store = Store(raw_reviews.sparkSession, output)
    if "reviews" not in store:
        require_columns(raw_reviews, STORED_COLUMNS)
        reviews = clean_reviews(raw_reviews)
        store.replace_all(
            reviews=raw_reviews,
            catalogue=product_catalogue(reviews),
            rating_matrix=rating_matrix(reviews),
            id_codes=id_codes(reviews),
            product_vectors=embed_products(reviews, vocabulary),
        )
    edited = EditedReviews.of(store.read("reviews"), edits)
    refresh.refresh_catalogue(store, edited)
    refresh.refresh_rating_matrix(store, edited)
    refresh.extend_id_codes(store, edited)
    refresh.refresh_product_vectors(store, edited, vocabulary)
    refresh.merge_edits(store, edits)
    store.commit()
    return store

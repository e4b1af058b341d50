"""Incremental refreshes from review edits. Each query publishes a baseline table, then refreshes it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.catalogue import product_catalogue
from shelfrank.operators.codes import id_codes
from shelfrank.operators.content import similar_products
from shelfrank.operators.edits import STORED_COLUMNS
from shelfrank.operators.embedding import embed_products
from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.matrix import rating_matrix
from shelfrank.plans import refresh
from shelfrank.queries.dataset import Dataset
from shelfrank.queries.hybrid import build_hybrid_recommendations
from shelfrank.session import run_in_parallel


def merge_review_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the edits into the raw reviews and label each row as kept, updated or inserted."""
    dataset = Dataset(spark, data_dir)
    store = dataset.publish(reviews=dataset.raw_reviews.select(*STORED_COLUMNS))
    changes = refresh.merge_edits(store, dataset.table("review_edits"))
    store.commit()
    return skew_safe_join(store.read("reviews"), changes, "review_id", "left").fillna(
        {"change": "kept"}
    )


def refresh_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the catalogue and return each product with its change type, including removed products."""
    dataset = Dataset(spark, data_dir)
    store = dataset.publish(catalogue=product_catalogue(dataset.reviews))
    changes = refresh.refresh_catalogue(store, dataset.edited)
    store.commit()
    with_changes = store.read("catalogue").join(changes, "product_id", "full")
    return with_changes.fillna({"n_reviews": 0, "change": "same"})


def refresh_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the rating matrix and return the added, removed and changed entries."""
    dataset = Dataset(spark, data_dir)
    store = dataset.publish(rating_matrix=rating_matrix(dataset.reviews))
    changes = refresh.refresh_rating_matrix(store, dataset.edited)
    store.commit()
    return changes


def refresh_product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the product embeddings and flag those that had to be recomputed."""
    dataset = Dataset(spark, data_dir)
    vocabulary = dataset.table("token_vectors")
    store = dataset.publish(product_vectors=embed_products(dataset.reviews, vocabulary))
    changes = refresh.refresh_product_vectors(store, dataset.edited, vocabulary)
    store.commit()
    with_changes = store.read("product_vectors").join(changes, "product_id", "left")
    return with_changes.selectExpr(
        "product_id", "coalesce(change, 'same') AS change", "embedding"
    )


def refresh_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the similar-product lists and return each entry with its previous rank."""
    dataset = Dataset(spark, data_dir)
    store = dataset.publish(
        similar_products=similar_products(dataset.index_of(dataset.reviews))
    )
    changes = refresh.refresh_similar_products(
        store, dataset.vectors_of(dataset.edited.after())
    )
    store.commit()
    with_changes = store.read("similar_products").join(
        changes, ["target_product_id", "product_id"], "left"
    )
    return with_changes.selectExpr(
        "target_product_id",
        "rank",
        "product_id",
        "cb_score",
        "if(change IS NULL, rank, old_rank) AS old_rank",
    )


def extend_id_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append codes for new IDs and return the full ID mappings. Existing codes are unchanged."""
    dataset = Dataset(spark, data_dir)
    store = dataset.publish(id_codes=id_codes(dataset.reviews))
    new_ids = refresh.extend_id_codes(store, dataset.edited).selectExpr(
        "kind", "id", "true AS is_new"
    )
    store.commit()
    return (
        store.read("id_codes")
        .join(new_ids, ["kind", "id"], "left")
        .fillna({"is_new": False})
    )


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the hybrid recommendations and return the added, removed and moved entries.

    A single edit can change the candidate pool for every user, so all lists are recomputed. Only
    changed lists are written.
    """
    dataset = Dataset(spark, data_dir)
    edited = dataset.edited
    columns = ["user_id", "rank", "product_id"]
    store, new_recommendations = run_in_parallel(
        spark,
        lambda: dataset.publish(
            recommendations=build_hybrid_recommendations(
                dataset, edited.before()
            ).select(*columns)
        ),
        lambda: build_hybrid_recommendations(dataset, edited.after()).select(*columns),
    )
    changes = refresh.replace_changed_lists(
        store, "recommendations", new_recommendations, "user_id"
    )
    store.commit()
    return changes

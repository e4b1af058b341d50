"""Hybrid recommendation pipelines that run end to end from raw reviews or serve from pretrained models.

Each job serves all users with a review, or only the ``user_id`` values in ``users`` if provided.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from shelfrank.operators.catalogue import product_catalogue
from shelfrank.operators.cleaning import clean_reviews, require_columns, with_review_ids
from shelfrank.operators.content import build_product_index, filter_valid_vectors
from shelfrank.operators.embedding import TextEncoder, product_embeddings
from shelfrank.operators.hybrid import HybridOptions, recommend_from_pool
from shelfrank.operators.rating_model import RatingModel
from shelfrank.operators.report import build_report_blocks
from shelfrank.operators.training import TrainingOptions
from shelfrank.plans.prepare import read_split, write_splits
from shelfrank.plans.rating import write_rating_model
from shelfrank.plans.stages import compute_fingerprint, run_stage
from shelfrank.sources.store import Store

log = logging.getLogger(__name__)

# Without models, candidates come from the 100 top-rated products.
RATING_ONLY_OPTIONS = HybridOptions(pool_size=100)


def serve_from_saved_models(
    raw_reviews: DataFrame,
    vectors: DataFrame,
    vector_size: int,
    model: RatingModel,
    output: str,
    options: HybridOptions = HybridOptions(),
    users: DataFrame | None = None,
) -> Store:
    """Overwrite the ``recommendations`` table using precomputed vectors and a saved model."""
    reviews = clean_reviews(with_review_ids(raw_reviews))
    index = build_product_index(
        filter_valid_vectors(vectors, reviews, vector_size), options.recall
    )
    recommendations = recommend_from_pool(
        reviews, product_catalogue(reviews), index, model, options, users
    )
    store = Store(raw_reviews.sparkSession, output)
    store.replace("recommendations", recommendations)
    store.publish()
    return store


def recommend_by_rating_only(
    raw_reviews: DataFrame,
    output: str,
    options: HybridOptions = RATING_ONLY_OPTIONS,
    users: DataFrame | None = None,
) -> Store:
    """Overwrite the ``recommendations`` table using ratings alone, without a model."""
    reviews = clean_reviews(with_review_ids(raw_reviews))
    recommendations = recommend_from_pool(
        reviews, product_catalogue(reviews), options=options, audience=users
    )
    store = Store(raw_reviews.sparkSession, output)
    store.replace("recommendations", recommendations.drop("anchor_product_id"))
    store.publish()
    return store


def write_report(blocks: DataFrame, store: Store) -> None:
    """Overwrite ``report``, a folder of UTF-8 text files, with the output of ``build_report_blocks``."""
    store.replace("report", blocks.selectExpr("block AS value"), form="text")


def recommend_from_reviews(
    raw_reviews: DataFrame,
    encoder: TextEncoder,
    output: str,
    options: HybridOptions = HybridOptions(),
    training: TrainingOptions | None = None,
    users: DataFrame | None = None,
) -> Store:
    """Clean and split the reviews, fit both models on the train split, and recommend to its users.

    Writes ``splits``, ``catalogue``, ``product_vectors``, the model's weights, ``recommendations``
    and the ``report``. Each stage commits with a fingerprint of its inputs, so a rerun executes only
    incomplete or stale stages. For example, changing the blend weights does not trigger retraining.
    """
    require_columns(raw_reviews)
    store = Store(raw_reviews.sparkSession, output)
    training = training or TrainingOptions(seed=options.seed)

    def prepare() -> None:
        write_splits(raw_reviews, store, options.seed)
        store.replace("catalogue", product_catalogue(read_split(store, "train")))

    def embed() -> None:
        store.replace(
            "product_vectors", product_embeddings(read_split(store, "train"), encoder)
        )

    def fit() -> None:
        train = read_split(store, "train")
        store.notes["has_rating_model"] = not train.isEmpty()
        if store.notes["has_rating_model"]:
            write_rating_model(train, store, training)
        else:
            log.warning("The train set holds no rating, so the rating model is skipped")

    def recommend() -> None:
        catalogue = store.read("catalogue")
        index = build_product_index(store.read("product_vectors"), options.recall)
        model = (
            RatingModel.from_tables(store.read)
            if store.notes["has_rating_model"]
            else None
        )
        recommendations = recommend_from_pool(
            read_split(store, "train"), catalogue, index, model, options, users
        )
        write_report(
            build_report_blocks(store.replace("recommendations", recommendations)),
            store,
        )

    prepare_fingerprint = run_stage(
        store, prepare, compute_fingerprint(raw_reviews), options.seed
    )
    embed_fingerprint = run_stage(
        store, embed, prepare_fingerprint, compute_fingerprint(encoder)
    )
    fit_fingerprint = run_stage(store, fit, prepare_fingerprint, training)
    run_stage(
        store,
        recommend,
        embed_fingerprint,
        fit_fingerprint,
        options,
        users is not None and compute_fingerprint(users),
    )
    return store

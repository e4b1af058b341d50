"""Online training of the rating model on a stream of reviews."""

from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators.cleaning import clean_reviews
from shelfrank.operators.rating_model import RatingModel, RatingScale
from shelfrank.operators.training import (
    Examples,
    TrainingOptions,
    TrainingState,
    random_embeddings,
    run_epoch,
)
from shelfrank.sources.scratch import materialize_with_metrics
from shelfrank.sources.store import Store
from shelfrank.streaming.sink import start_transactional_sink

# The model is pretrained, so fine-tune for a few epochs per batch at a low learning rate.
ONLINE_OPTIONS = TrainingOptions(epochs=3, learning_rate=0.01)
_LOSS_SCHEMA = pa.schema(
    dict.fromkeys(["checkpoint", "n_rows", "n_new_ids"], pa.int64())
    | {"pass_no": pa.int32(), "loss": pa.float64()}
)


def _train_on_batch(
    examples: Examples, store: Store, options: TrainingOptions
) -> list[dict]:
    """Train on ``examples``, upsert the embeddings for their IDs, and return per-epoch metrics."""
    full_state = TrainingState.load(store)
    batch_keys = examples.keys()
    new_keys = batch_keys.join(full_state.embeddings, "key", "left_anti")
    new_embeddings = random_embeddings(new_keys, full_state.size, options.seed)
    existing_embeddings = full_state.embeddings.join(
        batch_keys, "key", "left_semi"
    ).selectExpr("*", "false AS is_new")
    batch_embeddings, counts = materialize_with_metrics(
        existing_embeddings.unionByName(
            new_embeddings.selectExpr("*", "true AS is_new")
        ),
        n_ids="count(*)",
        n_new="count_if(is_new)",
    )
    state = replace(
        full_state,
        embeddings=batch_embeddings.drop("is_new"),
        n_ids=counts["n_ids"],
        losses=(),
    )
    for _ in range(options.epochs):
        state = run_epoch(state, examples, options)

    store.upsert("embeddings", state.embeddings, ["key"])
    store.notes.update(replace(state, n_ids=full_state.n_ids + counts["n_new"]).notes())
    batch_metrics = {
        "checkpoint": store.version + 1,
        "n_rows": examples.n_rows,
        "n_new_ids": counts["n_new"],
    }
    return [
        {**batch_metrics, "pass_no": epoch, "loss": loss}
        for epoch, loss in enumerate(state.losses, 1)
    ]


def start_online_training(
    raw: DataFrame,
    start: RatingModel,
    scale: RatingScale,
    output: str,
    options: TrainingOptions = ONLINE_OPTIONS,
    interval: str | None = None,
) -> StreamingQuery:
    """Train for ``options.epochs`` epochs on each micro-batch, warm-starting from the model ``start``.

    Only embeddings for IDs in the batch are updated and rewritten; new IDs are randomly initialized.
    Every batch commits a full checkpoint, readable with ``TrainingState.load``, and appends to
    ``batch_losses``. The first epoch's loss measures the error on previously unseen reviews.
    """

    def write_batch(batch_df: DataFrame, store: Store) -> None:
        if "embeddings" not in store:
            initial_state = TrainingState.from_model(start)
            store.replace("embeddings", initial_state.embeddings)
            store.notes.update(initial_state.notes())
        examples = Examples.of(batch_df)
        epoch_metrics = (
            _train_on_batch(examples, store, options) if examples.n_rows else []
        )
        losses = store.spark.createDataFrame(
            pa.Table.from_pylist(epoch_metrics, _LOSS_SCHEMA)
        )
        store.append("batch_losses", losses)

    training_df = scale.with_targets(clean_reviews(raw)).select(
        "review_id", "user_id", "product_id", "target"
    )
    return start_transactional_sink(training_df, output, write_batch, interval)

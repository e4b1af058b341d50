"""Tests for rating model training against a NumPy reference implementation."""

import hashlib
import re
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from shelfrank.cli import main
from shelfrank.operators.rating_model import RatingScale
from shelfrank.queries.dataset import Dataset
from shelfrank.session import MAX_BROADCAST_BYTES
from shelfrank.sources.store import Store
from tests.support import (
    assert_same_rows,
    data_dir,
    make_ratings_df,
    settings,
    read_valid_reviews,
)


def train_reference_adam(input_dir, epochs, learning_rate, batch_size=None):
    """Train the saved model with Adam on unaggregated reviews and return the losses and final weight rows."""
    users, products = (
        pd.read_parquet(f"{input_dir}/{kind}_weights.parquet")
        .set_index(f"{kind}_id")
        .embedding
        for kind in ("user", "product")
    )
    layer = pd.read_parquet(f"{input_dir}/layer_weights.parquet").iloc[0]
    start = [
        np.stack(users),
        np.stack(products),
        layer.w_user,
        layer.w_item,
        [layer.bias],
    ]
    weights = [np.array(values, float) for values in start]
    reviews = read_valid_reviews(input_dir)
    target = (
        (reviews.rating - reviews.rating.min()) / np.ptp(reviews.rating)
    ).to_numpy()
    u, p = users.index.get_indexer(reviews.user_id), products.index.get_indexer(
        reviews.product_id
    )
    rows = [row for row in zip(reviews.review_id, u, p, target) if min(row[1:3]) >= 0]

    losses = []
    first_moment = [0.0] * 5
    second_moment = [0.0] * 5
    step = 0
    for epoch in range(1, epochs + 1):
        rows.sort(
            key=lambda row: hashlib.md5(f"42:{epoch}:{row[0]}".encode()).hexdigest()
        )
        squared_error_sum = 0.0
        size = batch_size or len(rows)
        for start in range(0, len(rows), size):
            _, u, p, target = map(np.array, zip(*rows[start : start + size]))
            e_user, e_product, w_user, w_item, bias = weights
            score = 1 / (
                1 + np.exp(-(e_user[u] @ w_user + e_product[p] @ w_item + bias))
            )
            squared_error_sum = squared_error_sum + float(np.sum((score - target) ** 2))
            step = step + 1
            logit_grad = 2 * (score - target) * score * (1 - score) / len(target)
            gradients = [
                0 * e_user,
                0 * e_product,
                logit_grad @ e_user[u],
                logit_grad @ e_product[p],
                logit_grad.sum(),
            ]
            np.add.at(gradients[0], u, np.outer(logit_grad, w_user))
            np.add.at(gradients[1], p, np.outer(logit_grad, w_item))
            for n, gradient in enumerate(gradients):
                first_moment[n] = 0.9 * first_moment[n] + 0.1 * gradient
                second_moment[n] = 0.999 * second_moment[n] + 0.001 * gradient**2
                denominator = np.sqrt(second_moment[n] / (1 - 0.999**step)) + 1e-8
                weights[n] = (
                    weights[n]
                    - learning_rate * first_moment[n] / (1 - 0.9**step) / denominator
                )
        losses.append((epoch, squared_error_sum / len(rows), len(rows)))
    ids = {
        "user": users.index,
        "product": products.index,
        "layer": ["w_user", "w_item", "bias"],
    }
    tables = zip(ids.items(), [weights[0], weights[1], weights[2:]])
    return losses, [
        (kind, i, row.tolist())
        for (kind, names), rows in tables
        for i, row in zip(names, rows)
    ]


@pytest.mark.parametrize(("batch_size", "task_bytes"), [(50, 200_000), (300, 2000)])
def test_chunked_and_distributed_mini_batch_training_match_reference(
    spark, awkward_dir, tmp_path, batch_size, task_bytes
):
    losses, weights = train_reference_adam(awkward_dir, 2, 0.01, batch_size)
    options = f"--epochs 2 --learning-rate 0.01 --epsilon 1e-8 --batch-size {batch_size}".split()
    with settings(spark, {MAX_BROADCAST_BYTES: str(task_bytes)}):
        main(
            [
                "train",
                f"{awkward_dir}/reviews.parquet",
                str(tmp_path),
                "--models",
                awkward_dir,
                *options,
            ]
        )
    store = Store(spark, str(tmp_path))
    assert_same_rows(store.read("epoch_losses").drop("n_batches"), losses)
    assert_same_rows(
        store.read("user_weights"), [row[1:] for row in weights if row[0] == "user"]
    )


def test_equal_ratings_scale_to_a_half(spark):
    reviews = make_ratings_df(spark, [("u", "p", 4), ("v", "p", 4)])
    assert {
        row.target for row in RatingScale.of(reviews).with_targets(reviews).collect()
    } == {0.5}


def test_an_unknown_user_gets_no_ranking(spark, awkward_dir):
    ranking = Dataset(spark, awkward_dir).model.rank_catalogue("nobody's id")
    assert ranking.columns == ["user_id", "product_id", "ncf_score", "rank"]
    assert ranking.isEmpty()


N_IDS = 2997


@pytest.fixture
def many_rows(spark):
    return spark.range(6000).selectExpr(
        "string(id % 2000) AS user_id",
        "string(id % 997) AS product_id",
        "id % 5 / 4 AS target",
    )

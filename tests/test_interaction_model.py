"""Tests for user-product interaction model predictions."""

import numpy as np

from shelfrank.operators.factorization import InteractionModel
from shelfrank.session import MAX_BROADCAST_BYTES
from tests.support import assert_same_rows, make_df, settings, traffic


def test_predict_avoids_shuffling_factors_for_hot_products(spark):
    rng, n_pairs = np.random.default_rng(0), 8000
    users = rng.normal(size=(1000, 32))
    products = rng.normal(size=(300, 32))
    model = InteractionModel(
        *(
            make_df(
                spark,
                f"{entity}_id string, bias double, factors array<double>",
                [(str(n), row[0], row[1:]) for n, row in enumerate(rows.tolist())],
            )
            for entity, rows in (("user", users), ("product", products))
        )
    )
    sampled_pairs = zip(
        rng.integers(1000, size=n_pairs), rng.geometric(0.03, n_pairs) % 300
    )
    expected = [
        (
            str(u),
            str(p),
            float(users[u, 0] + products[p, 0] + users[u, 1:] @ products[p, 1:]),
        )
        for u, p in sampled_pairs
    ]
    expected += [
        ("1", "stranger", None),
        ("stranger", "1", None),
        ("1", None, None),
        (None, "1", None),
    ]
    pairs = make_df(
        spark, "user_id string, product_id string", [row[:2] for row in expected]
    )
    large_table_conf = {
        MAX_BROADCAST_BYTES: "50000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
    }
    with settings(spark, large_table_conf), traffic(spark) as metrics:
        actual = (
            model.predict(pairs).select("user_id", "product_id", "prediction").toArrow()
        )
    assert_same_rows(actual, expected)
    assert 0 < metrics["shuffled"] < 0.7 * n_pairs * 32 * 8

"""Tests for user-based collaborative filtering and factor model recommendations."""

import random

import numpy as np
import pytest

from shelfrank.operators.collaborative import recommend_from_neighbours
from shelfrank.operators.factorization import FactorModel
from shelfrank.plans.collaborative import recommend_collaboratively
from shelfrank.session import MAX_GROUP_ROWS
from shelfrank.sources.inputs import SCHEMAS
from tests.support import (
    assert_same_rows,
    data_dir,
    make_df,
    make_ratings_df,
    make_raw_review,
    settings,
)


def brute_force(neighbours_by_user, ratings, top_n):
    products = sorted({product for _, product in ratings})
    rows = []
    for user, neighbours in neighbours_by_user.items():
        scores = {
            p: sum(ratings.get((other, p), 0.0) for other in neighbours)
            / len(neighbours)
            for p in products
        }
        unseen = [p for p in products if ratings.get((user, p), 0) <= 0]
        top_products = sorted(unseen, key=lambda p: -round(scores[p], 9))[:top_n]
        rows += [
            (user, rank, p, scores[p], neighbours)
            for rank, p in enumerate(top_products, 1)
        ]
    return rows


def test_recommendations_match_hand_computed_example(spark, tmp_path):
    ratings_text = "u1 p1 5, u1 p2 2, u1 p2 4, u2 p1 4, u2 p3 2, u3 p2 1, u3 p3 4, u4 p1 3, u4 p4 0"
    raw_reviews = [
        make_raw_review(n, *review.split())
        for n, review in enumerate(ratings_text.split(", "))
    ]
    store = recommend_collaboratively(
        make_df(spark, SCHEMAS["reviews"], raw_reviews), str(tmp_path)
    )
    assert_same_rows(
        store.read("recommendations").select(
            "user_id", "rank", "product_id", "cf_score"
        ),
        [
            ("u1", 1, "p3", 2.0),
            ("u1", 2, "p4", 0.0),
            ("u2", 1, "p2", 4 / 3),
            ("u2", 2, "p4", 0.0),
            ("u3", 1, "p1", 4.0),
            ("u3", 2, "p4", 0.0),
            ("u4", 1, "p3", 2.0),
            ("u4", 2, "p2", 4 / 3),
            ("u4", 3, "p4", 0.0),
        ],
    )
    assert {len(row.factors) for row in store.read("user_factors").collect()} == {3}


@pytest.mark.parametrize("limit", ["100000", "200"], ids=["no hubs", "three hubs"])
def test_skewed_neighbours_and_negative_ratings_match_brute_force(spark, limit):
    rng = random.Random(5)
    users = [f"u{n}" for n in range(60)]
    products = [f"p{n}" for n in range(40)]
    ratings = {
        (user, product): float(
            rng.choice([-9, -2, -1, 0, 1, 5] if n % 2 else [-4, -1, 0])
        )
        for n, user in enumerate(users)
        for product in rng.sample(products, 33 if n < 3 else rng.randint(1, 12))
    }
    neighbours_by_user = {}
    for user in users:
        sampled = rng.sample(users[:3], rng.randint(0, 3)) + rng.sample(
            users[3:], rng.randint(2, 3)
        )
        neighbours_by_user[user] = [other for other in sampled if other != user]
    neighbour_rows = [
        (user, n, other)
        for user in users
        for n, other in enumerate(neighbours_by_user[user], 1)
    ]
    neighbours = make_df(
        spark, "user_id string, rank int, neighbour_id string", neighbour_rows
    )
    matrix = make_ratings_df(
        spark, [(*pair, rating) for pair, rating in ratings.items()]
    )
    with settings(spark, {MAX_GROUP_ROWS: limit}):
        assert_same_rows(
            recommend_from_neighbours(neighbours, matrix, 4),
            brute_force(neighbours_by_user, ratings, 4),
        )


def test_top_unseen_returns_exact_largest_dot_products(spark):
    rng = np.random.default_rng(0)
    users = {f"u{n}": rng.normal(size=4) * (n > 0) for n in range(9)}
    products = {f"p{n:02}": rng.normal(size=4) * n for n in range(30)}
    seen = {
        (user, product)
        for n, user in enumerate(users)
        for product in list(products)[30 - 3 * n :]
    }
    model = FactorModel(
        *(
            make_df(
                spark,
                f"{key} string, factors array<double>",
                [(k, v.tolist()) for k, v in vectors.items()],
            )
            for key, vectors in (("user_id", users), ("product_id", products))
        )
    )
    expected = []
    for user, factors in users.items():
        scores = {
            p: float(factors @ v) for p, v in products.items() if (user, p) not in seen
        }
        top_products = sorted(scores, key=lambda p: -scores[p])[:5]
        expected += [
            (user, rank, p, scores[p]) for rank, p in enumerate(top_products, 1)
        ]
    assert_same_rows(
        model.top_unseen(make_ratings_df(spark, [(*pair, 1) for pair in seen]), 5),
        expected,
        1e-8,
    )

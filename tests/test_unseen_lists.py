"""Tests for top-k recommendations that exclude products the user has already reviewed."""

import re

from shelfrank.operators.rating_model import OutputLayer, RatingModel
from shelfrank.session import MAX_GROUP_ROWS
from tests.support import assert_same_rows, make_df, make_ratings_df, settings

HISTORIES = {
    "busy": range(0, 120, 2),
    "other": range(1, 120, 2),
    "rare": [0, 2],
    "new": [],
}


def get_top_unseen(spark):
    model = RatingModel(
        make_df(
            spark,
            "user_id string, embedding array<double>",
            [(user, [0.0]) for user in HISTORIES],
        ),
        make_df(
            spark,
            "product_id string, embedding array<double>",
            [(f"p{n}", [-n / 9]) for n in range(120)],
        ),
        OutputLayer((1.0,), (1.0,), 0.0),
    )
    reviews = make_ratings_df(
        spark, [(user, f"p{n}", 3) for user, seen in HISTORIES.items() for n in seen]
    )
    return model.top_unseen(reviews, 3).drop("ncf_score")


def test_excludes_seen_products_for_long_short_and_empty_histories(spark):
    top_products = {
        "busy": [1, 3, 5],
        "other": [0, 2, 4],
        "rare": [1, 3, 4],
        "new": [0, 1, 2],
    }
    expected = [
        (user, rank, f"p{n}")
        for user, products in top_products.items()
        for rank, n in enumerate(products, 1)
    ]
    with settings(spark, {MAX_GROUP_ROWS: "20"}):
        assert_same_rows(get_top_unseen(spark), expected)


def test_short_lists_are_filtered_and_truncated_with_one_shuffle(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = spark._jvm.PythonSQLUtils.explainString(
            get_top_unseen(spark)._jdf.queryExecution(), "formatted"
        )
    shuffles = re.findall(r"\) Exchange\nInput.*", plan)
    assert (
        sum("position#" in columns and "user_id#" in columns for columns in shuffles)
        == 1
    )

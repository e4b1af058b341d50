"""Tests for train/test splitting."""

import math

import pytest

from shelfrank.operators.splitting import (
    hold_out_latest,
    split_random,
    split_reviews,
    split_stratified,
)
from shelfrank.queries import preparation
from shelfrank.queries.dataset import RATING_COLUMNS, Dataset
from tests.support import assert_same_rows, data_dir, make_ratings_df, to_sorted_rows


@pytest.fixture
def reviews(spark, awkward_dir):
    return Dataset(spark, awkward_dir).reviews.select(*RATING_COLUMNS)


@pytest.mark.parametrize("split", [split_random, split_stratified])
def test_split_preserves_rows_has_exact_size_and_is_deterministic(
    reviews, any_limits, split
):
    rows = to_sorted_rows(split(reviews))
    assert sorted(row[:4] for row in rows) == sorted(to_sorted_rows(reviews))
    assert sum(row[-1] == "test" for row in rows) == math.ceil(len(rows) / 5)
    assert (
        to_sorted_rows(split(reviews.orderBy("rating").repartition(7, "product_id")))
        == rows
    )
    assert to_sorted_rows(split(reviews, seed=1)) != rows


def test_stratified_split_allocates_quotas_by_largest_remainder(spark):
    rows = preparation.split_stratified(spark, data_dir("sf0.01")).toPandas()
    n_train = len(rows) - math.ceil(len(rows) / 5)
    by_user = rows.assign(train=rows.split == "train").groupby("user_id")
    quota_numerator = by_user.size() * n_train
    assert by_user.user_rows.max().equals(by_user.size())
    assert by_user.base_quota.max().equals(quota_numerator // len(rows))
    extra_rows = by_user.train.sum() - quota_numerator // len(rows)
    remainder = quota_numerator % len(rows)
    assert set(extra_rows) == {0, 1} and by_user.train.sum().sum() == n_train
    assert remainder[extra_rows == 1].min() >= remainder[extra_rows == 0].max()


def test_random_split_is_not_biased_by_rating_or_position(spark):
    rows = preparation.split_random(spark, data_dir("sf0.01")).toPandas()
    for mask in (rows.rating >= 4, rows.review_id > rows.review_id.median()):
        assert (rows[mask].split == "test").mean() == pytest.approx(0.2, abs=0.02)


@pytest.mark.parametrize(("n_users", "kind"), [(100, "random"), (101, "stratified")])
def test_split_is_stratified_above_100_users(spark, n_users, kind):
    reviews = make_ratings_df(
        spark, [(f"u{u}", f"p{p}", 4) for u in range(n_users) for p in range(5)]
    )
    splits, strategy = split_reviews(
        reviews.selectExpr("*", "'kept' AS position", "1 AS bucket")
    )
    test_set = splits.where("split = 'test'").toPandas()
    assert (strategy, len(test_set)) == (kind, n_users)
    assert test_set.user_id.is_unique == (kind == "stratified")
    assert set(test_set.position) == {"kept"} and set(test_set.bucket) == {1}


@pytest.mark.parametrize("split", [split_random, split_stratified])
@pytest.mark.parametrize("n_rows", [0, 1])
def test_split_handles_empty_and_single_row_inputs(spark, split, n_rows):
    reviews = make_ratings_df(spark, [("u", "p", 4)] * n_rows)
    assert [row.split for row in split(reviews).collect()] == ["test"] * n_rows


def test_holds_out_latest_20_percent_per_user(spark, any_limits):
    reviews = make_ratings_df(spark, [("busy", "p", 4)] * 34 + [("quiet", "p", 4)] * 4)
    holdout_ids = hold_out_latest(reviews).where("held_out").select("review_id")
    assert_same_rows(holdout_ids, [(n,) for n in range(28, 34)])

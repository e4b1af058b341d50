"""Tests for approximate distinct counts over the reviews."""

from shelfrank.queries import preparation
from tests.support import assert_same_rows, data_dir, to_sorted_rows, read_valid_reviews


def test_approx_counts_are_within_tolerance_per_month_and_overall(spark):
    reviews = read_valid_reviews(data_dir("sf0.01"))
    months = reviews.loaded_at.dt.tz_convert("UTC").dt.strftime("%Y-%m")
    reviews_by_period = {"all": reviews, **dict(list(reviews.groupby(months)))}
    actual = to_sorted_rows(preparation.approx_review_counts(spark, data_dir("sf0.01")))
    assert [row[0] for row in actual] == sorted(reviews_by_period)
    for period, n_reviews, *estimates in actual:
        rows = reviews_by_period[period]
        exact_counts = [
            len(rows.groupby(keys))
            for keys in ("user_id", "product_id", ["user_id", "product_id"])
        ]
        assert n_reviews == len(rows)
        assert all(
            abs(estimate - count) <= 0.03 * count
            for estimate, count in zip(estimates, exact_counts)
        )


def test_overall_row_is_returned_when_there_are_no_reviews(spark, barren_dir):
    assert_same_rows(
        preparation.approx_review_counts(spark, barren_dir), [("all", 0, 0, 0, 0)]
    )

"""Tests for sampling users and sampling candidates from the pool of top-rated products."""

import numpy as np
from pyspark.sql import functions as F

from shelfrank.functions.hashing import sample_positions
from shelfrank.operators.candidates import generate_candidates, build_candidate_pool
from shelfrank.operators.catalogue import compute_mean_ratings
from shelfrank.operators.users import sample_users
from shelfrank.queries import candidates, candidates_sql
from tests.support import (
    assert_same_rows,
    data_dir,
    make_df,
    make_ratings_df,
    to_sorted_rows,
    run_sql,
    read_valid_reviews,
)


def test_candidates_are_sampled_uniformly_and_exclude_reviewed_products(spark):
    folder = data_dir("sf0.01")
    pool = set(run_sql(candidates_sql.POPULAR_POOL, folder)["product_id"].to_pylist())
    reviewed_by_user = read_valid_reviews(folder).groupby("user_id").product_id.agg(set)
    users = candidates.generate_candidates(spark, folder).toPandas()
    assert sorted(users.user_id) == sorted(
        run_sql(candidates_sql.ANCHOR_PRODUCTS, folder)[0].to_pylist()
    )
    for user in users.itertuples():
        reviewed = reviewed_by_user.get(user.user_id, set())
        assert list(user.drawn_ids) == sorted(pool & set(user.drawn_ids))
        assert list(user.candidate_ids) == sorted(set(user.drawn_ids) - reviewed)
        assert (user.n_drawn, len(user.drawn_ids), user.n_seen_in_pool) == (
            50,
            50,
            len(reviewed & pool),
        )
    counts = users.drawn_ids.explode().value_counts()
    assert len(counts) == 500
    assert (counts - 0.1 * len(users)).abs().max() < 5 * np.sqrt(len(users) * 0.1 * 0.9)


def test_sample_positions_is_uniform_over_subsets(spark):
    subset_counts = (
        spark.range(30_000)
        .groupBy(F.sort_array(sample_positions(42, "id", 2, 5)))
        .count()
        .collect()
    )
    assert len(subset_counts) == 10
    assert all(abs(count - 3000) < 250 for _, count in subset_counts)


def test_sampling_depends_on_seed_but_not_partitioning(spark, any_limits):
    reviews = make_ratings_df(spark, [(f"u{n % 7}", f"p{n}", n % 5) for n in range(80)])

    def sample(df, seed):
        return to_sorted_rows(
            generate_candidates(
                df, build_candidate_pool(compute_mean_ratings(df), 30), seed, 5
            )
        )

    assert (
        sample(reviews, 42) == sample(reviews.repartition(5), 42) != sample(reviews, 1)
    )


def test_handles_users_who_reviewed_all_or_none_of_the_pool(spark):
    reviews = make_ratings_df(spark, [("all", "a", 5), ("all", "b", 0)])
    target_users = make_df(spark, "user_id string", [("all",), ("none",), ("none",)])
    assert_same_rows(
        generate_candidates(
            reviews,
            build_candidate_pool(compute_mean_ratings(reviews)),
            audience=target_users,
        ),
        [("all", 2, 2, ["a", "b"], []), ("none", 2, 0, ["a", "b"], ["a", "b"])],
    )


def test_sampled_users_are_distinct_with_correct_counts(spark, awkward_dir):
    counts = read_valid_reviews(awkward_dir).user_id.value_counts()
    sampled = to_sorted_rows(candidates.sample_report_users(spark, awkward_dir))
    assert len({user for _, user, _, _ in sampled}) == 5
    assert sampled == [
        (n, row[1], counts[row[1]], len(counts)) for n, row in enumerate(sampled, 1)
    ]
    assert (
        sample_users(make_ratings_df(spark, [("a", "p", 1), ("b", "p", 1)])).count()
        == 2
    )

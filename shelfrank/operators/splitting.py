"""Exact-size train/test splits, reproducible for a given seed regardless of input partitioning."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.hashing import DEFAULT_SEED, seeded_hash
from shelfrank.operators.ordering import SortOrder, add_group_positions

# Hold out 20% of the rows for testing; stratify by user when there are more than 100 users.
TEST_FRACTION = Fraction(1, 5)
STRATIFY_USER_THRESHOLD = 100
_BUCKET_BITS = 12


def _flag_first_n(
    df: DataFrame, n: int, bucket_sizes: Mapping[int, int], order: SortOrder
) -> DataFrame:
    """Add ``is_first``, true for the first ``n`` rows sorted by ``bucket``, then ``order``.

    Since ``bucket_sizes`` is known, only the bucket containing the cutoff needs to be sorted.
    """
    boundary = 0
    for boundary in sorted(bucket_sizes):
        if n <= bucket_sizes[boundary]:
            break
        n -= bucket_sizes[boundary]
    other_rows = df.filter(f"bucket <> {boundary}").selectExpr(
        "*", f"bucket < {boundary} AS is_first"
    )
    numbered = add_group_positions(
        df.filter(f"bucket = {boundary}"),
        ["bucket"],
        order,
        bucket_sizes.get(boundary, 0),
    )
    boundary_rows = numbered.selectExpr("*", f"position <= {n} AS is_first")
    return other_rows.unionByName(boundary_rows.drop("position", "group_rows"))


def _with_random_key(reviews: DataFrame, seed: int) -> DataFrame:
    """Add the random sort key ``lot``, nesting each row in a struct to avoid column name collisions."""
    random_key = seeded_hash(seed, "split", "review_id").alias("lot")
    return reviews.select("user_id", random_key, F.expr("struct(*) AS review"))


def split_random(reviews: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``split``: 'test' for exactly 20% of the rows (rounded up) and 'train' for the rest."""
    bucketed = _with_random_key(reviews, seed).selectExpr(
        "*", f"lot >> {64 - _BUCKET_BITS} AS bucket"
    )
    bucket_sizes = dict(bucketed.groupBy("bucket").count().collect())
    n_test = math.ceil(sum(bucket_sizes.values()) * TEST_FRACTION)
    flagged = _flag_first_n(bucketed, n_test, bucket_sizes, ["lot"])
    return flagged.selectExpr("review.*", "if(is_first, 'test', 'train') AS split")


def _count_rows_per_user(reviews: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Return per-user row counts and their histogram, which has fewer than sqrt(2n) entries."""
    user_counts = reviews.groupBy("user_id").agg(F.expr("count(*) AS user_rows"))
    return user_counts, dict(user_counts.groupBy("user_rows").count().collect())


def _stratify(
    reviews: DataFrame, user_counts: DataFrame, histogram: Mapping[int, int], seed: int
) -> DataFrame:
    n_rows = max(
        1, sum(user_rows * n_users for user_rows, n_users in histogram.items())
    )
    n_train = n_rows - math.ceil(n_rows * TEST_FRACTION)
    n_unallocated, bucket_sizes = n_train, Counter()
    for user_rows, n_users in histogram.items():
        quota, remainder = divmod(user_rows * n_train, n_rows)
        n_unallocated -= quota * n_users
        bucket_sizes[-remainder] += n_users

    numerator_sql = f"cast(user_rows AS decimal(18)) * {n_train}"
    quotas = user_counts.selectExpr(
        "*",
        f"{numerator_sql} DIV {n_rows} AS base_quota",
        f"-bigint({numerator_sql} % {n_rows}) AS bucket",
    )
    quotas = _flag_first_n(
        quotas,
        n_unallocated,
        bucket_sizes,
        [seeded_hash(seed, "spare", "user_id"), "user_id"],
    )
    numbered = add_group_positions(
        _with_random_key(reviews, seed),
        ["user_id"],
        ["lot"],
        max(histogram, default=0),
        per_key=quotas,
    )
    return numbered.selectExpr(
        "review.*",
        "user_rows",
        "base_quota",
        "if(position <= base_quota + int(is_first), 'train', 'test') AS split",
    )


def split_stratified(reviews: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``split``, stratified by user, with the same train and test sizes as ``split_random``.

    A user with ``user_rows`` rows gets ``base_quota`` train rows, their proportional share rounded
    down. The rest are allocated by the largest remainder method, which handles single-row users.
    """
    return _stratify(reviews, *_count_rows_per_user(reviews), seed)


def split_reviews(
    reviews: DataFrame, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, str]:
    """Add ``split`` using a strategy chosen by user count; also return the strategy name."""
    user_counts, histogram = _count_rows_per_user(reviews)
    if sum(histogram.values()) <= STRATIFY_USER_THRESHOLD:
        return split_random(reviews, seed), "random"
    return (
        _stratify(reviews, user_counts, histogram, seed).drop(
            "user_rows", "base_quota"
        ),
        "stratified",
    )


def hold_out_latest(reviews: DataFrame) -> DataFrame:
    """Add ``held_out``, true for the last 20% (rounded down) of each user's rows by ``review_id``."""
    numbered = add_group_positions(reviews, ["user_id"], ["review_id"])
    holdout_size_sql = (
        f"group_rows * {TEST_FRACTION.numerator} DIV {TEST_FRACTION.denominator}"
    )
    flagged = numbered.selectExpr(
        "*", f"position > group_rows - {holdout_size_sql} AS held_out"
    )
    return flagged.drop("position", "group_rows")

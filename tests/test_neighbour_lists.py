"""Tests for the shuffle cost of building recommendations from nearest neighbours."""

from shelfrank.operators.collaborative import recommend_from_neighbours
from shelfrank.session import MAX_GROUP_ROWS
from shelfrank.sources.scratch import materialize
from tests.support import assert_same_rows, settings, traffic


def test_top_n_recommendations_shuffle_neighbour_ratings_once(spark):
    n_users, n_rated = 300, 12
    matrix = spark.range(n_users * n_rated).selectExpr(
        f"md5(string(id div {n_rated})) AS user_id",
        "lpad(id, 4, '0') AS product_id",
        "5D AS rating",
    )
    neighbours = spark.range(n_users * 10).selectExpr(
        "md5(string(id div 10)) AS user_id",
        "int(id % 10 + 1) AS rank",
        f"md5(string((id div 10 + id % 10 + 1) % {n_users})) AS neighbour_id",
    )
    matrix = materialize(matrix)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        recommendations = recommend_from_neighbours(neighbours, matrix)
        with traffic(spark) as io_metrics:
            actual = recommendations.collect()
    first_user_id = matrix.filter("product_id = '0000'").first().user_id
    first_user_recs = [
        (row.rank, row.product_id, row.cf_score)
        for row in actual
        if row.user_id == first_user_id
    ]
    assert len(actual) == 5 * n_users
    assert sorted(first_user_recs) == [
        (n + 1, f"{n_rated + n:04}", 0.5) for n in range(5)
    ]
    assert 0 < io_metrics["shuffled"] < 45 * n_users * 10 * n_rated


def test_skewed_neighbour_adds_shuffles_only_for_affected_users(spark):
    n_users, n_rated = 500, 20
    matrix = spark.range(-300, n_users * n_rated).selectExpr(
        f"md5(string(greatest(id, 0) div {n_rated})) AS user_id",
        "md5(string(id)) AS product_id",
        "1D + pmod(id, 5) AS rating",
    )
    neighbours = spark.range(n_users * 10).selectExpr(
        "md5(string(id div 10)) AS user_id",
        "int(id % 10 + 1) AS rank",
        f"md5(string((id div 10 + id % 10 + 1) % {n_users})) AS neighbour_id",
    )
    matrix = materialize(matrix)
    results = []
    shuffle_bytes = []
    for limit in ("100000", "2000"):
        with settings(
            spark, {MAX_GROUP_ROWS: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"}
        ):
            recommendations = recommend_from_neighbours(neighbours, matrix)
            with traffic(spark) as io_metrics:
                results.append(recommendations.toArrow())
        shuffle_bytes.append(io_metrics["shuffled"])
    assert_same_rows(*results)
    assert 0 < shuffle_bytes[1] < 1.3 * shuffle_bytes[0]

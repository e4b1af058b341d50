"""Tests for metrics on served recommendation lists."""

from shelfrank.functions.hashing import random_vector
from shelfrank.operators.monitoring import compute_list_diversity
from tests.support import settings, traffic


def test_list_diversity_avoids_per_user_vector_shuffle_for_shared_pool(spark):
    products = spark.range(50).selectExpr("string(id) AS product_id")
    vectors = products.withColumn("embedding", random_vector(0, 64, 1, "product_id"))
    recommendations = spark.range(10_000).selectExpr(
        "string(id % 1000) AS user_id",
        "string(5 * (id DIV 1000) + pmod(hash(id), 5)) AS product_id",
        "'tools' AS category",
        "0D AS cb_score",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), traffic(
        spark
    ) as metrics:
        diversity = compute_list_diversity(recommendations, vectors, 64).toPandas()
    assert len(diversity) == 1000 and set(diversity.n_pairs) == {45}
    assert 0 < metrics["shuffled"] < 1000 * 64 * 8

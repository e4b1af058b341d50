"""Tests for replacing only the stored recommendation lists that have changed."""

from shelfrank.plans.refresh import replace_changed_lists
from shelfrank.sources.store import Store
from tests.support import assert_same_rows, make_df, settings, traffic


def test_replace_changed_lists_compares_whole_lists_and_returns_only_changes(
    spark, tmp_path
):
    schema = "user_id string, rank int, product_id string"
    n_entries = 40_000
    unchanged_df = spark.range(n_entries).selectExpr(
        "md5(string(id div 20)) AS user_id",
        "int(id % 20 + 1) AS rank",
        "'p' || id % 20 AS product_id",
    )
    old_df = make_df(
        spark, schema, [("u", 1, "a"), ("u", 2, "b"), ("u", 3, "c"), ("gone", 1, "a")]
    )
    new_df = make_df(
        spark, schema, [("u", 1, "a"), ("u", 2, "c"), ("u", 3, "d"), ("come", 1, "b")]
    )
    store = Store(spark, str(tmp_path))
    store.replace("lists", unchanged_df.union(old_df))
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}), traffic(
        spark
    ) as io_metrics:
        changes = replace_changed_lists(
            store, "lists", unchanged_df.union(new_df), "user_id"
        ).toArrow()
    expected = [
        ("u", "b", 2, None, "removed"),
        ("u", "c", 3, 2, "moved"),
        ("u", "d", None, 3, "added"),
        ("gone", "a", 1, None, "removed"),
        ("come", "b", None, 1, "added"),
    ]
    assert_same_rows(changes, expected)
    assert_same_rows(store.read("lists"), unchanged_df.union(new_df).toArrow())
    assert 0 < io_metrics["shuffled"] < 20 * n_entries

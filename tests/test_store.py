"""Tests for the versioned table store and scratch storage."""

import os
from types import SimpleNamespace

import pytest

from shelfrank.sources import store as store_module
from shelfrank.sources.scratch import (
    RollingMaterializer,
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
)
from shelfrank.sources.store import Store
from tests.support import assert_same_rows, make_df


@pytest.fixture
def table(spark):
    return lambda *rows: make_df(spark, "key string, value int", list(rows))


def test_writes_are_not_visible_until_commit(spark, tmp_path, table):
    writer = Store(spark, str(tmp_path))
    writer.replace_all(left=table(("a", 1)), right=table(("a", 1)))
    writer.commit(step=1)
    writer.replace("left", table(("b", 2)))
    writer.upsert("right", table(("a", 2)), ["key"])

    reader = Store(spark, str(tmp_path))
    assert_same_rows(
        reader.read("left").union(reader.read("right")), [("a", 1), ("a", 1)]
    )
    writer.commit(step=2)
    assert_same_rows(reader.read("left"), [("a", 1)])
    reader = Store(spark, str(tmp_path))
    assert_same_rows(
        reader.read("left").union(reader.read("right")), [("b", 2), ("a", 2)]
    )
    assert reader.notes == {"step": 2}


def test_publish_removes_superseded_versions_from_current_run_only(
    spark, tmp_path, table
):
    previous_store = Store(spark, str(tmp_path))
    previous_store.replace("t", table(("a", 1)))
    previous_store.publish()
    (tmp_path / "t" / "mine").mkdir()
    store = Store(spark, str(tmp_path))
    for value in (2, 3):
        store.replace("t", table(("a", value)))
        store.publish()
    assert {str(path) for path in (tmp_path / "t").iterdir()} == {
        *store.folders("t"),
        f"{tmp_path}/t/mine",
    }
    assert len(list((tmp_path / "_history" / "t").iterdir())) == 1
    assert_same_rows(
        previous_store.read("t").union(store.read("t")), [("a", 1), ("a", 3)]
    )


def test_upsert_replaces_or_deletes_all_rows_for_a_key(
    spark, tmp_path, table, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 3)
    store = Store(spark, str(tmp_path))
    store.replace(
        "t", table(("a", 1), ("a", 2), ("b", 1), ("c", 1), ("d", 1), ("d", 1))
    )
    store.upsert(
        "t", table(("a", 3), ("e", 1), ("e", 2)), ["key"], delete=table(("b", 0))
    )
    store.upsert("t", table(("b", 4)), ["key"], delete=table(("c", 0), ("e", 0)))
    assert_same_rows(store.read("t"), [("a", 3), ("b", 4), ("d", 1), ("d", 1)])
    store.upsert("t", table(("a", 5)), ["key"])
    assert len(store.folders("t")) == 1
    assert_same_rows(store.read("t"), [("a", 5), ("b", 4), ("d", 1), ("d", 1)])


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, table, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 2)
    store = Store(spark, str(tmp_path))
    rows = {f"k{n}": n for n in range(5000)}
    store.replace("t", table(*rows.items()))
    (base_path,) = store.folders("t")
    store.upsert(
        "t", table(("k0", -1), ("k1", -1)), ["key"], delete=table(("k2", 0), ("k3", 0))
    )
    store.upsert("t", table(("k0", -2)), ["key"])
    store.upsert("t", table(("k2", -3)), ["key"], delete=table(("k1", 0)))
    assert store.folders("t")[:-1] == [base_path]
    del rows["k1"], rows["k3"]
    assert_same_rows(store.read("t"), list((rows | {"k0": -2, "k2": -3}).items()))


def test_free_superseded_deletes_only_own_versions_after_retention_period(
    spark, tmp_path, table
):
    version_paths = []
    for values in ([1], [2, 3]):
        store = Store(spark, str(tmp_path))
        for value in values:
            store.replace("t", table(("a", value)))
            store.commit()
            version_paths += store.folders("t")
    store.free_superseded(3600)
    assert all(map(os.path.exists, version_paths))
    store.free_superseded(0)
    assert list(map(os.path.exists, version_paths)) == [True, False, True]


def test_partitions_are_pruned_across_appends(spark, tmp_path, table, capsys):
    store = Store(spark, str(tmp_path))
    for rows in ([], [("a", 1), ("b", 2)], [("c", 1)]):
        store.append("t", table(*rows), partition_by=["value"])
    filtered_df = store.read("t").filter("value = 1")
    assert_same_rows(filtered_df, [("a", 1), ("c", 1)])
    filtered_df.explain()
    assert "PartitionFilters: [isnotnull(value" in capsys.readouterr().out


def test_store_opens_at_latest_commit(spark, tmp_path):
    for commit_number in range(1, 12):
        Store(spark, str(tmp_path)).commit(number=commit_number)
        assert Store(spark, str(tmp_path)).notes == {"number": commit_number}


def test_conflicting_commit_raises(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit(writer=1)
    with pytest.raises(FileExistsError):
        second_writer.commit(writer=2)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="'absent'"):
        Store(spark, str(tmp_path)).read("absent")


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark, table):
    outer_df, metrics = materialize_with_metrics(
        table(("a", 1), ("b", 2)), total="sum(value)"
    )
    assert metrics == {"total": 3}
    with scratch_scope(spark):
        inner_df = materialize(outer_df)
    outer_file, inner_file = (
        df.inputFiles()[0].removeprefix("file://") for df in (outer_df, inner_df)
    )
    assert outer_file.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert os.path.exists(outer_file) and not os.path.exists(inner_file)


def test_rolling_materializer_keeps_only_latest_state(table):
    materializer = RollingMaterializer()
    first_df = materializer(table(("a", 1)))
    first_file = first_df.inputFiles()[0].removeprefix("file://")
    second_df = materializer(first_df.selectExpr("key", "value + 1 AS value"))
    assert not os.path.exists(first_file)
    assert_same_rows(second_df, [("a", 2)])


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "table")

"""Tests for row numbering, top-N and ordered lists on data skewed by a hot key and duplicate rows."""

import random
from functools import reduce
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import deterministic_sum_sql
from shelfrank.operators import ordering
from shelfrank.operators.joins import skew_safe_join
from tests.support import assert_same_rows, make_df, settings

ROWS = (
    [("hot", n) for n in range(90)]
    + [("copies", 5)] * 70
    + [(f"k{n % 9}", n) for n in range(40)]
)
GROUPS = {
    key: sorted(value for row_key, value in ROWS if row_key == key) for key, _ in ROWS
}


@pytest.fixture
def rows(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield make_df(
            spark, "key string, value bigint", random.Random(3).sample(ROWS, len(ROWS))
        )


def test_global_position_numbers_all_rows_in_sort_order(rows):
    numbered = ordering.add_global_position(rows, [F.desc("value"), "key"])
    sorted_rows = sorted(ROWS, key=lambda row: (-row[1], row[0]))
    assert_same_rows(numbered, [(*row, n) for n, row in enumerate(sorted_rows, 1)])
    assert len(numbered.inputFiles()) > 1


def test_running_total_accumulates_across_partitions(rows):
    actual, total = ordering.add_running_total(rows, ["key", "value"], "value")
    totals = list(accumulate(value for _, value in sorted(ROWS)))
    assert_same_rows(
        actual,
        [(*row, running_total) for row, running_total in zip(sorted(ROWS), totals)],
    )
    assert total == totals[-1]


def test_group_positions(rows, any_limits):
    assert_same_rows(
        ordering.add_group_positions(rows, ["key"], ["value"]),
        [
            (k, v, n, len(values))
            for k, values in GROUPS.items()
            for n, v in enumerate(values, 1)
        ],
    )


@pytest.mark.parametrize("count", [3, 30, 1001])
def test_top_n_per_group(rows, any_limits, count):
    assert_same_rows(
        ordering.top_n_per_group(rows, ["key"], ["value"], count),
        [
            (k, v, n)
            for k, values in GROUPS.items()
            for n, v in enumerate(values[:count], 1)
        ],
    )


def test_top_n_applies_partial_limit_before_shuffle(rows, capsys):
    ordering.top_n_per_group(rows, ["key"], ["value"], 3).explain()
    assert "3, Partial" in capsys.readouterr().out


def test_ordered_lists_contain_all_values(rows, any_limits):
    assert_same_rows(
        ordering.collect_ordered_lists(rows, "key", "value", "value"),
        list(GROUPS.items()),
    )


def test_offsets_reset_for_each_group(rows, any_limits):
    actual = reduce(
        DataFrame.union, ordering.add_group_offsets(rows, "key", ["value"], "value")
    )
    assert_same_rows(
        actual,
        [
            (k, v, sum(values[:n]))
            for k, values in GROUPS.items()
            for n, v in enumerate(values)
        ],
    )


def test_deterministic_sum_is_independent_of_row_order(spark):
    terms = spark.range(200_000).selectExpr("id", "1e6 * sin(id) + 1e6 AS x")
    layouts = (terms, terms.repartition(7), terms.orderBy("x").coalesce(1))
    assert (
        len({df.selectExpr(deterministic_sum_sql("x")).first()[0] for df in layouts})
        == 1
    )


def test_shared_list_heads_returns_requested_depth_per_reader(spark, any_limits):
    depths = [
        ("none", 0),
        ("negative", -1),
        ("short", 2),
        ("deep", 1500),
        ("beyond", 5000),
    ]
    readers = make_df(spark, "reader string, depth int", depths)
    heads = ordering.shared_list_heads(readers, spark.range(2100), [F.desc("id")])
    assert_same_rows(
        heads.select("reader", "position", "id"),
        [
            (reader, n, 2100 - n)
            for reader, depth in depths
            for n in range(1, min(depth, 2100) + 1)
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_safe_join_lets_aqe_split_hot_key_between_aggregations(spark, capsys, how):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    facts = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    with settings(spark, skew_join_conf):
        joined = skew_safe_join(facts, facts.groupBy("key").count(), "key", how)
        aggregated = joined.groupBy("key").agg(F.max("value"), F.max("count"))
        assert len(aggregated.collect()) == 40_001
        aggregated.explain()
    assert "skew=true" in capsys.readouterr().out


def test_exploded_rows_are_never_broadcast(spark, capsys):
    exploded = spark.range(1).selectExpr("explode(sequence(id - 2, id + 5000)) AS key")
    lookup_df = spark.range(1000).selectExpr("id AS key", "id AS value")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        joined = skew_safe_join(exploded, lookup_df, "key")
        joined.explain()
        assert_same_rows(joined, lookup_df)
    assert "Broadcast" not in capsys.readouterr().out


def test_broadcast_hint_is_applied_only_within_size_limit(spark, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for max_rows, is_broadcast in ((1000, True), (10**9, False)):
            skew_safe_join(
                spark.range(9), spark.range(9), "id", table_rows=max_rows
            ).explain()
            assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast

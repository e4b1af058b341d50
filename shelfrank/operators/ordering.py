"""Row numbering, top-N and ordered list operators that never sort a large group in one task."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.joins import skew_safe_join
from shelfrank.session import (
    max_group_rows,
    repartition_for_fanout,
    estimate_partition_count,
    get_task_count,
)
from shelfrank.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

SortOrder = Sequence[Column | str]
_PAGE_ROWS = 1024
# A task that keeps only its top N rows may read this multiple of the usual per-task row limit.
_MERGE_LIMIT_FACTOR = 10


def _range_sort_into_runs(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition ``df`` into numbered, sorted runs; ``_serial`` increments within each run.

    The input partition ID breaks ties, so even identical rows are spread across several runs. The
    partition count is fixed because such rows compress so well that AQE would coalesce them again.
    """
    return materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(get_task_count(df.sparkSession), *order, "_origin")
        .sortWithinPartitions(*order)
        .drop("_origin")
        .selectExpr(
            "*",
            "spark_partition_id() AS _run",
            "monotonically_increasing_id() AS _serial",
        )
    )


def _build_run_lookup_expr(values_by_run: dict[int, int]) -> str:
    values_csv = ",".join(
        str(values_by_run.get(run, 0))
        for run in range(max(values_by_run, default=0) + 1)
    )
    return f"cast(split('{values_csv}', ',') AS array<bigint>)[_run]"


def add_global_position(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add ``position``, the 1-based global row number when sorted by ``order``."""
    runs = _range_sort_into_runs(df, order)
    run_stats = sorted(
        runs.groupBy("_run").agg(F.count("*"), F.min("_serial")).collect()
    )
    starts = accumulate((size for _, size, _ in run_stats), initial=1)
    offsets = {
        run: start - min_serial
        for (run, _, min_serial), start in zip(run_stats, starts)
    }
    return runs.selectExpr(
        "*", f"_serial + {_build_run_lookup_expr(offsets)} AS position"
    ).drop("_run", "_serial")


def add_running_total(
    df: DataFrame, order: SortOrder, value_col: str
) -> tuple[DataFrame, int]:
    """Add the ``running_total`` of integer column ``value_col``; also return the grand total."""
    runs = _range_sort_into_runs(df, order)
    run_totals = dict(sorted(runs.groupBy("_run").agg(F.sum(value_col)).collect()))
    offsets = dict(zip(run_totals, accumulate(run_totals.values(), initial=0)))
    run_sum_sql = f"sum({value_col}) OVER (PARTITION BY _run ORDER BY _serial)"
    with_totals = runs.selectExpr(
        "*", f"{_build_run_lookup_expr(offsets)} + {run_sum_sql} AS running_total"
    )
    return with_totals.drop("_run", "_serial"), sum(run_totals.values())


def add_large_group_positions(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n_groups: int
) -> DataFrame:
    """Like ``add_group_positions``, using one range sort for at most ``n_groups`` large groups."""
    numbered = add_global_position(df, [*keys, *order])
    group_stats = numbered.groupBy(*keys).agg(
        F.expr("min(position) AS _start"), F.expr("count(*) AS group_rows")
    )
    joined = skew_safe_join(numbered, group_stats, keys, table_rows=n_groups)
    return joined.withColumn("position", F.expr("position - _start + 1")).drop("_start")


def _split_hot_keys(
    df: DataFrame, keys: Sequence[str], largest_group_size: int | None = None
) -> tuple[DataFrame, DataFrame, int]:
    """Return regular rows, hot-key rows and the number of hot keys (too large for one task)."""
    limit = max_group_rows(df.sparkSession)
    if largest_group_size is None or largest_group_size > limit:
        sizes = df.groupBy(*keys).agg(F.expr("count(*) AS _rows"))
        hot_keys, metrics = materialize_with_metrics(
            sizes.filter(f"_rows > {limit}").select(*keys), n_hot="count(*)"
        )
        if n_hot := metrics["n_hot"]:
            log.info(
                "Splitting %d groups by %s that exceed %d rows", n_hot, keys, limit
            )
            regular_rows = skew_safe_join(df, hot_keys, keys, "left_anti", n_hot)
            return (
                regular_rows,
                skew_safe_join(df, hot_keys, keys, "left_semi", n_hot),
                n_hot,
            )
    return df, df.limit(0), 0


def add_group_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    largest_group_size: int | None = None,
    per_key: DataFrame | None = None,
) -> DataFrame:
    """Add the 1-based ``position`` and group size ``group_rows``, grouping by non-null ``keys``.

    Regular groups use a window and hot groups use a range sort. Passing ``largest_group_size``
    skips hot-key detection if that group fits in one task. ``per_key``, a lookup table with a row
    for every key, is joined without a second shuffle of ``df``.
    """
    regular_rows, hot_rows, n_hot = _split_hot_keys(df, keys, largest_group_size)
    if per_key is not None:
        regular_rows = regular_rows.join(per_key, list(keys))
    window = Window.partitionBy(*keys)
    numbered = regular_rows.withColumns(
        {
            "position": F.row_number().over(window.orderBy(*order)).cast("bigint"),
            "group_rows": F.count("*").over(window),
        }
    )
    if not n_hot:
        return numbered
    hot_rows = add_large_group_positions(hot_rows, keys, order, n_hot)
    return numbered.unionByName(
        hot_rows if per_key is None else skew_safe_join(hot_rows, per_key, keys)
    )


def add_group_offsets(
    df: DataFrame, key: str, order: SortOrder, size_col: str
) -> list[DataFrame]:
    """Add ``offset``, the sum of ``size_col`` over the preceding rows with the same ``key``.

    Return one DataFrame of regular groups, partitioned by key, and a second of hot groups, if any.
    """
    regular_rows, hot_rows, n_hot = _split_hot_keys(df, [key])
    window = (
        Window.partitionBy(key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    results = [
        regular_rows.withColumn(
            "offset", F.sum(size_col).over(window) - F.col(size_col)
        )
    ]
    if n_hot:
        totals, _ = add_running_total(hot_rows, [key, *order], size_col)
        totals = totals.withColumn("offset", F.expr(f"running_total - {size_col}"))
        starts = totals.groupBy(key).agg(F.expr("min(offset) AS _start"))
        rebased = skew_safe_join(totals, starts, key, table_rows=n_hot).withColumn(
            "offset", F.expr("offset - _start")
        )
        results.append(rebased.select(*results[0].columns))
    return results


def _can_merge_in_single_task(df: DataFrame, n: int) -> bool:
    """Return whether a single task can merge the top ``n`` rows from every partition."""
    limit = max_group_rows(df.sparkSession)
    return (
        n <= limit and n * estimate_partition_count(df) <= _MERGE_LIMIT_FACTOR * limit
    )


def _limit_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(window)).filter(f"rank <= {n}")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their ``rank``.

    For small ``n``, Spark applies the group limit before the shuffle. With many partitions, a hot
    key's partial results can still be too large, so they are first reduced in salted subgroups,
    using fewer salts each round.
    """
    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        numbered = add_group_positions(materialize(df), keys, order).filter(
            f"position <= {n}"
        )
        return numbered.withColumn("rank", F.expr("int(position)")).drop(
            "position", "group_rows"
        )
    if not _can_merge_in_single_task(df, n):
        regular_rows, hot_rows, _ = _split_hot_keys(df, keys)
        fan_in = max(8, _MERGE_LIMIT_FACTOR * max_group_rows(spark) // n)
        n_salts = estimate_partition_count(df)
        hot_rows = hot_rows.withColumn("_salt", F.spark_partition_id())
        while (n_salts := math.ceil(n_salts / fan_in)) > 1:
            hot_rows = _limit_per_group(
                hot_rows.withColumn("_salt", F.col("_salt") % n_salts),
                [*keys, "_salt"],
                order,
                n,
            )
        df = regular_rows.unionByName(hot_rows.select(*df.columns))
    return _limit_per_group(df, keys, order, n)


def top_n_global(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows of the whole DataFrame, with their ``position``."""
    if not _can_merge_in_single_task(df, n):
        return add_global_position(df, order).filter(f"position <= {n}")
    # The unpartitioned window is safe because the preceding limit bounds the row count.
    position = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(max(n, 0)).withColumn("position", position)


def join_top_entries(
    readers: DataFrame, ranked_lists: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row of ``readers`` to the top ``depth`` entries of the list matching its ``keys``.

    ``ranked_lists`` is numbered by ``position``, which is part of the join key. Cost therefore
    scales with the entries returned, not the list length, and large depths are spread across tasks.
    """
    pages = readers.filter("depth > 0").selectExpr(
        "*", f"explode(sequence(1L, depth, {_PAGE_ROWS}L)) AS _from"
    )
    positions = repartition_for_fanout(pages).selectExpr(
        "*",
        f"explode(sequence(_from, least(_from + {_PAGE_ROWS - 1}, depth))) AS position",
    )
    return skew_safe_join(
        positions.drop("_from", "depth"), ranked_lists, [*keys, "position"]
    )


def shared_list_heads(
    readers: DataFrame, entries: DataFrame, order: SortOrder, deepest: int | None = None
) -> DataFrame:
    """Like ``join_top_entries`` for one shared list: the narrow table ``entries`` sorted by ``order``.

    The top of the list is broadcast; only rows whose ``depth`` exceeds it join the full list.
    Pass the maximum depth as ``deepest`` to skip the pass that computes it.
    """
    if deepest is None:
        readers, metrics = materialize_with_metrics(
            readers, deepest="coalesce(max(depth), 0)"
        )
        deepest = metrics["deepest"]
    broadcast_depth = min(deepest, max_group_rows(readers.sparkSession))
    positions = readers.filter(f"depth BETWEEN 1 AND {broadcast_depth}").selectExpr(
        "*", "explode(sequence(1L, depth)) AS position"
    )
    top_entries = top_n_global(entries, order, broadcast_depth)
    shallow_matches = skew_safe_join(
        positions.drop("depth"), top_entries, "position", table_rows=broadcast_depth
    )
    if deepest == broadcast_depth:
        return shallow_matches
    deep_matches = join_top_entries(
        readers.filter(f"depth > {broadcast_depth}"),
        add_global_position(entries, order),
        [],
    )
    return shallow_matches.unionByName(deep_matches)


def _collect_sorted(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value_col: str,
    first_row_cols: Sequence[str],
) -> DataFrame:
    sorted_list_sql = (
        f"sort_array(collect_list(struct({order} AS place, {value_col} AS item)))"
    )
    return df.groupBy(*keys).agg(
        F.expr(f"{sorted_list_sql}.item AS items"),
        *(F.expr(f"min_by({name}, {order}) AS {name}") for name in first_row_cols),
    )


def _collect_lists_by_skew(
    df: DataFrame, key: str, order: str, value_col: str, first_row_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    projected = df.selectExpr(*dict.fromkeys([key, order, value_col, *first_row_cols]))
    regular_rows, hot_rows, n_hot = _split_hot_keys(projected, [key])
    regular_lists = _collect_sorted(
        regular_rows, [key], order, value_col, first_row_cols
    )
    if not n_hot:
        return regular_lists, None
    hot_rows = add_large_group_positions(hot_rows, [key], [order], n_hot)
    chunked = hot_rows.selectExpr(
        "*", f"(position - 1) DIV {max_group_rows(df.sparkSession)} AS part"
    )
    return regular_lists, _collect_sorted(
        chunked, [key, "part"], "position", value_col, first_row_cols
    )


def collect_ordered_lists(
    df: DataFrame,
    key: str,
    order: str,
    value_col: str,
    first_row_cols: Sequence[str] = (),
) -> DataFrame:
    """Collect each key's values into the ordered array ``items``, with its first row's ``first_row_cols``.

    A hot key is sorted in chunks across tasks, and a single task only concatenates the chunks.
    The resulting array must still fit in a Spark value (2 GB).
    """
    regular_lists, hot_chunks = _collect_lists_by_skew(
        df, key, order, value_col, first_row_cols
    )
    if hot_chunks is None:
        return regular_lists
    hot_lists = _collect_sorted(hot_chunks, [key], "part", "items", first_row_cols)
    return regular_lists.unionByName(hot_lists.withColumn("items", F.flatten("items")))

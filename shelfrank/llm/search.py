"""Exact top-k inner product search over a forest of cover trees.

Pivots partition the space into cells, and each cell's vectors are sharded into trees of bounded size.
Queries are indexed in the same way. Each query first searches one tree in its own cell to get a lower
bound (``floor``) on its k-th score. Query trees are then joined to data trees wherever their roots'
covering radii allow a score that reaches the query tree's smallest lower bound, and the dual-tree
search prunes further within each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.cover_tree import (
    NO_SCORE,
    TOLERANCE,
    CoverTree,
    DualTreeSearch,
    farthest_first_traversal,
)
from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.ordering import top_n_per_group
from shelfrank.session import max_block_vectors, get_task_count
from shelfrank.sources.scratch import materialize, materialize_with_metrics

# The pivots and their sample only affect the tree layout; an oversized cell is split into more trees.
_MAX_PIVOT_VALUES = 2**17
_SAMPLE_PER_PIVOT = 16
_MAX_VALUES_PER_TREE = 2**20
_MIN_POINTS_PER_TREE = 1024
_TREE_SCHEMA = (
    "tree binary, centre array<double>, norm double, radius double, floor bigint"
)


def quantise(vector: Column, scale: float) -> Column:
    """Apply ``floor(scale * x)`` per component; null if the vector or a component is null or not finite."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _to_point_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    points = np.zeros((len(vectors), dim), np.int64)
    points[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors)
    )
    return points


def _filter_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str
) -> tuple[DataFrame, int, int]:
    """Return the valid rows with a random salt (``draw``), their count and their maximum dimension."""
    valid_df = (
        df.select(F.col(id_col).cast("bigint"), F.col(vector_col).cast("array<bigint>"))
        .toDF("id", "vector")
        .filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .selectExpr(
            "*",
            "xxhash64(id, monotonically_increasing_id()) AS draw",
            f"{NO_SCORE}L AS floor",
        )
    )
    valid_df, metrics = materialize_with_metrics(
        valid_df, n="count(*)", width="coalesce(max(size(vector)), 0)"
    )
    return valid_df, metrics["n"], metrics["width"]


def _select_pivots(data: DataFrame, target_count: int, dim: int) -> np.ndarray:
    n_pivots = max(1, min(target_count, _MAX_PIVOT_VALUES // max(dim, 64)))
    sample = data.orderBy("draw").limit(_SAMPLE_PER_PIVOT * n_pivots).toArrow()
    points = _to_point_matrix(sample["vector"], dim).astype(float)
    return points[farthest_first_traversal(points, n_pivots, math.inf)[0]]


def _assign_cells(df: DataFrame, pivots: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """Add ``cell``, the index of the nearest pivot, and count the rows per cell."""

    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        points = _to_point_matrix(vectors, pivots.shape[1])
        sq_norms = (pivots**2).sum(axis=1)
        chunks = np.array_split(
            points, 1 + len(points) * len(pivots) // _MAX_VALUES_PER_TREE
        )
        return pa.array(
            np.concatenate(
                [(sq_norms - 2 * (chunk @ pivots.T)).argmin(axis=1) for chunk in chunks]
            )
        )

    assigned_df = materialize(
        df.withColumn("cell", F.arrow_udf(find_nearest_pivot, "bigint")("vector"))
    )
    counts = assigned_df.groupBy("cell").count().toArrow()
    return assigned_df, np.bincount(
        counts[0].to_numpy(), counts[1].to_numpy(), len(pivots)
    ).astype(np.int64)


def _cell_lookup_sql(values: np.ndarray) -> str:
    return (
        f"cast(split('{','.join(map(str, values))}', ',') AS array<bigint>)[int(cell)]"
    )


def _build_tree(rows: pa.Table, dim: int) -> CoverTree:
    return CoverTree.build(
        rows["id"].to_numpy(),
        _to_point_matrix(rows["vector"], dim),
        rows["floor"].to_numpy(),
    )


def _build_trees(df: DataFrame, tree_id_sql: str, dim: int) -> DataFrame:
    """Build one cover tree, with its root statistics, per value of the SQL expression ``tree_id_sql``."""

    def build_tree_row(group: pa.Table) -> pa.Table:
        tree = _build_tree(group, dim)
        centre = tree.points[0].astype(float)
        row = {
            "number": group["number"][0].as_py(),
            "tree": tree.to_bytes(),
            "centre": centre,
            "norm": np.linalg.norm(centre),
            "radius": tree.radius[0],
            "floor": tree.floors.min(),
        }
        return pa.Table.from_pylist([row])

    keyed_df = df.selectExpr("id", "vector", "floor", f"{tree_id_sql} AS number")
    grouped = keyed_df.repartition(get_task_count(df.sparkSession), "number").groupBy(
        "number"
    )
    return materialize(
        grouped.applyInArrow(build_tree_row, f"number bigint, {_TREE_SCHEMA}")
    )


def _join_trees(queries: DataFrame, data: DataFrame, keys: list[str]) -> DataFrame:
    """Join query trees to data trees across many partitions, as the rows are few but costly to process."""
    n_tasks = get_task_count(data.sparkSession)
    queries = queries.selectExpr(*keys, "tree AS queries").repartition(n_tasks, *keys)
    return (
        data.select(*keys, "tree")
        .repartition(n_tasks, *keys)
        .join(queries.hint("merge"), keys)
    )


def _with_score_lower_bounds(
    queries: DataFrame, data_trees: DataFrame, k: int, dim: int
) -> DataFrame:
    """Set each query's ``floor`` to its k-th best score in the data tree identified by ``number``.

    The queries for each tree are split by the salt column ``crowd`` to bound the size of each group.
    """

    def compute_lower_bounds(group: pa.Table, data_tree: pa.Table) -> pa.Table:
        if not len(data_tree):
            return group
        query_tree = _build_tree(group, dim)
        bounds = (
            DualTreeSearch(
                query_tree, CoverTree.from_bytes(data_tree["tree"][0].as_py()), k
            )
            .scores[:, -1]
            .copy()
        )
        return (
            group.take(query_tree.rows)
            .drop_columns("floor")
            .append_column("floor", [bounds])
        )

    keys = ["number", "crowd"]
    n_tasks = get_task_count(queries.sparkSession)
    salted_keys = queries.selectExpr("number AS home", "crowd AS visit").distinct()
    replicated_trees = data_trees.selectExpr("number AS home", "tree").join(
        salted_keys, "home"
    )
    partitioned_trees = replicated_trees.repartition(n_tasks, "home", "visit")
    cogrouped = (
        queries.repartition(n_tasks, *keys)
        .groupBy(*keys)
        .cogroup(partitioned_trees.groupBy("home", "visit"))
    )
    return cogrouped.applyInArrow(compute_lower_bounds, queries.schema)


def _find_candidate_tree_pairs(
    query_trees: DataFrame,
    n_query_trees: int,
    data_trees: DataFrame,
    n_salts: int,
    dim: int,
) -> DataFrame:
    """Return the tree pairs not pruned by their root bounds, in ``n_salts`` buckets per query tree."""
    query_trees = query_trees.withColumnRenamed("number", "batch")
    query_roots = query_trees.selectExpr(
        "batch", "struct(centre, norm, radius, floor) AS q"
    )
    replicated_data = data_trees.selectExpr(
        "*", f"explode(sequence(0L, {n_query_trees - 1}L)) AS batch"
    )
    dot_product_sql = "aggregate(zip_with(centre, q.centre, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    upper_bound_sql = f"{dot_product_sql} + (norm + radius) * (q.norm + q.radius) * {1 + TOLERANCE!r}D - norm * q.norm"
    candidates = skew_safe_join(
        replicated_data,
        query_roots,
        "batch",
        table_rows=n_query_trees * (1 + dim // 16),
    )
    candidates = candidates.filter(
        f"q.floor <= {NO_SCORE + 1}L OR {upper_bound_sql} >= q.floor"
    )
    salted_queries = query_trees.selectExpr(
        "*", f"explode(sequence(0L, {n_salts - 1}L)) AS lane"
    )
    return _join_trees(
        salted_queries,
        candidates.selectExpr("*", f"number % {n_salts} AS lane"),
        ["batch", "lane"],
    )


def _search_tree_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Run the dual-tree search on each pair of trees, returning at most ``k`` rows per query and pair."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for serialized_pair in zip(batch["queries"], batch["tree"]):
                query_tree, data_tree = (
                    CoverTree.from_bytes(tree.as_py()) for tree in serialized_pair
                )
                result = DualTreeSearch(query_tree, data_tree, k)
                hit_indices = np.nonzero(result.scores > NO_SCORE)
                columns = [
                    query_tree.ids[hit_indices[0]],
                    result.ids[hit_indices],
                    result.scores[hit_indices],
                ]
                yield pa.record_batch(columns, ["query_id", "id", "score"])

    return pairs.mapInArrow(
        search_partition, "query_id bigint, id bigint, score bigint"
    )


def top_k_search(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Return each query's exact top ``k`` inner products as ``(query_id, rank, <id_col>, score)``.

    Vectors must hold integers; see ``quantise``. Ties go to the smaller id, ``rank`` starts at 1, and
    a query never matches a row with its own id. Rows with a null id, vector or component are dropped.
    Shorter vectors are zero-padded. Duplicate data rows are separate candidates, and queries with the
    same id share one result list. Scores that overflow 64 bits saturate. Extra columns are ignored, and
    empty input on either side returns no rows.

    Pruning depends on structure in the data. For vectors spread uniformly over many dimensions the
    bounds prune little and the cost approaches brute force (queries times rows), though at most ``k``
    rows are emitted per query and tree.
    """
    spark = data.sparkSession
    data, n_data, data_dim = _filter_valid_vectors(data, id_col, vector_col)
    queries, n_queries, query_dim = _filter_valid_vectors(queries, id_col, vector_col)
    if min(n_data, n_queries, k) < 1:
        return spark.createDataFrame(
            [], f"query_id bigint, rank int, `{id_col}` bigint, score bigint"
        )
    dim = max(data_dim, query_dim, 1)
    max_tree_size = max(1, min(max_block_vectors(spark), _MAX_VALUES_PER_TREE // dim))
    target_tree_size = min(
        max_tree_size, max(_MIN_POINTS_PER_TREE, n_data // get_task_count(spark))
    )
    pivots = _select_pivots(data, n_data // target_tree_size, dim)

    data, data_counts = _assign_cells(data, pivots)
    queries, query_counts = _assign_cells(queries, pivots)
    # Shard each cell's rows randomly across as many trees as needed, so duplicate vectors are spread too.
    shard_counts = np.maximum(-(-data_counts // target_tree_size), 1)
    tree_id_sql = f"{_cell_lookup_sql(np.cumsum(shard_counts) - shard_counts)} + pmod(draw, {_cell_lookup_sql(shard_counts)})"
    data_trees = _build_trees(data, tree_id_sql, dim)
    salt_sql = f"pmod(xxhash64(draw), {_cell_lookup_sql(1 + query_counts // (shard_counts * max_tree_size))})"
    queries = _with_score_lower_bounds(
        queries.selectExpr("*", f"{tree_id_sql} AS number", f"{salt_sql} AS crowd"),
        data_trees,
        k,
        dim,
    )
    # Each query tree needs a copy of the data it is joined to, so pack consecutive cells into full trees.
    position_sql = f"{_cell_lookup_sql(np.cumsum(query_counts) - query_counts)} + pmod(draw, {_cell_lookup_sql(query_counts)})"
    query_trees = _build_trees(queries, f"({position_sql}) DIV {max_tree_size}", dim)
    n_query_trees = math.ceil(n_queries / max_tree_size)
    n_salts = min(
        shard_counts.sum(), math.ceil(4 * get_task_count(spark) / n_query_trees)
    )

    pairs = _find_candidate_tree_pairs(
        query_trees, n_query_trees, data_trees, n_salts, dim
    )
    top_k_df = top_n_per_group(
        _search_tree_pairs(pairs, k), ["query_id"], [F.desc("score"), "id"], k
    )
    return top_k_df.select("query_id", "rank", F.col("id").alias(id_col), "score")

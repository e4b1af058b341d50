"""k-means on unit vectors. Initial centres come from a bounded sample; all other steps scan the full table."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.functions.hashing import DEFAULT_SEED
from shelfrank.functions.matrices import (
    SCORES_PER_BATCH,
    to_lists,
    to_matrix,
    normalize_rows,
)
from shelfrank.operators.dense import sample_vectors, sum_over_batches
from shelfrank.session import get_task_count
from shelfrank.sources.scratch import materialize_with_metrics

_SAMPLE_PER_CLUSTER = 128
_N_RESTARTS = 8
_MAX_PASSES = 1000
_SETTLED_SHIFT = 1e-3


@dataclass(frozen=True)
class Clustering:
    """The result of k-means: ``members(id, cluster, distance)`` and ``centres(cluster, centre)``."""

    members: DataFrame
    centres: DataFrame


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squared_norms = np.vecdot(points, points)[:, None] + np.vecdot(centres, centres)
    return np.maximum(squared_norms - 2 * points @ centres.T, 0.0)


def _assign_clusters(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, len(points) * len(centres) // SCORES_PER_BATCH + 1)
    return np.concatenate(
        [_squared_distances(chunk, centres).argmin(axis=1) for chunk in chunks]
    )


def _compute_cluster_sums(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Sum the points nearest to each centre, with their count in the last column."""
    sums = np.zeros((len(centres), points.shape[1] + 1))
    np.add.at(
        sums,
        _assign_clusters(points, centres),
        np.column_stack([points, np.ones(len(points))]),
    )
    return sums


def _compute_cluster_means(sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] / np.maximum(counts, 1), centres)


def init_centres(
    sample: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize up to ``n_clusters`` centres by greedy k-means++ (Arthur and Vassilvitskii 2007)."""
    centre_indices = [rng.integers(len(sample))]
    min_distances = _squared_distances(sample, sample[centre_indices])[:, 0]
    while len(centre_indices) < n_clusters and min_distances.max() > 1e-12:
        candidates = rng.choice(
            len(sample), size=4, p=min_distances / min_distances.sum()
        )
        candidate_distances = np.minimum(
            _squared_distances(sample, sample[candidates]), min_distances[:, None]
        )
        best = candidate_distances.sum(axis=0).argmin()
        centre_indices.append(candidates[best])
        min_distances = candidate_distances[:, best]
    centres = sample[centre_indices]
    for _ in range(10):
        centres = _compute_cluster_means(
            _compute_cluster_sums(sample, centres), centres
        )
    return centres


def update_centres(vectors: DataFrame, size: int, centres: np.ndarray) -> np.ndarray:
    """Run one k-means iteration over all ``size`` rows and return the mean unit vector of each cluster."""

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        return _compute_cluster_sums(
            normalize_rows(to_matrix(batch["vector"])), centres
        )

    shape = (len(centres), centres.shape[1] + 1)
    n_tasks = get_task_count(vectors.sparkSession, size, 10_000)
    return _compute_cluster_means(
        sum_over_batches(vectors.select("vector"), compute_batch_sums, shape, n_tasks),
        centres,
    )


def _select_best_init(
    vectors: DataFrame, size: int, inits: list[np.ndarray]
) -> np.ndarray:
    def compute_batch_costs(batch: pa.RecordBatch) -> np.ndarray:
        points = normalize_rows(to_matrix(batch["vector"]))
        return np.array(
            [
                ((points - centres[_assign_clusters(points, centres)]) ** 2).sum()
                for centres in inits
            ]
        )

    n_tasks = get_task_count(vectors.sparkSession, size, 10_000)
    mean_costs = (
        sum_over_batches(
            vectors.select("vector"), compute_batch_costs, (1, len(inits)), n_tasks
        )
        / size
    )
    return inits[mean_costs.round(9).argmin()]


def cluster_vectors(
    vectors: DataFrame, n_clusters: int, seed: int = DEFAULT_SEED
) -> Clustering:
    """Cluster an ``(id, vector)`` table by direction into at most ``n_clusters`` clusters.

    ``distance`` is the squared distance from a member's unit vector to its cluster's centroid.
    Iterates until the centres converge, and raises ``ArithmeticError`` if they do not.
    """
    spark = vectors.sparkSession
    vectors, metrics = materialize_with_metrics(vectors, size="count(*)")
    member_schema = "id string, cluster int, distance double"
    centre_schema = "cluster int, centre array<double>"
    if not metrics["size"]:
        return Clustering(
            *(
                spark.createDataFrame([], schema)
                for schema in (member_schema, centre_schema)
            )
        )

    sample = normalize_rows(
        sample_vectors(vectors, metrics["size"], n_clusters * _SAMPLE_PER_CLUSTER, seed)
    )
    rng = np.random.default_rng(seed)
    means = _select_best_init(
        vectors,
        metrics["size"],
        [init_centres(sample, n_clusters, rng) for _ in range(_N_RESTARTS)],
    )
    for _ in range(_MAX_PASSES):
        centres, means = means, update_centres(vectors, metrics["size"], means)
        if ((means - centres) ** 2).sum(axis=1).max() < _SETTLED_SHIFT:
            break
    else:
        raise ArithmeticError(f"The clusters did not settle in {_MAX_PASSES} passes")

    def assign_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = normalize_rows(to_matrix(batch["vector"]))
            cluster = _assign_clusters(points, centres).astype(np.int32)
            distance = ((points - means[cluster]) ** 2).sum(axis=1)
            yield pa.record_batch(
                {"id": batch["id"], "cluster": cluster, "distance": distance}
            )

    centre_table = pa.table(
        {"cluster": np.arange(len(means), dtype=np.int32), "centre": to_lists(means)}
    )
    return Clustering(
        vectors.mapInArrow(assign_members, member_schema),
        spark.createDataFrame(centre_table, centre_schema),
    )

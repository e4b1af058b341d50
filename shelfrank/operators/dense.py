"""Reduce large vector tables to small dense results: matrix sums and samples."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.functions.hashing import seeded_hash
from shelfrank.functions.matrices import to_matrix
from shelfrank.session import max_broadcast_bytes


def _sum_slices(reduce_op: np.ufunc, slices: pa.Table) -> pa.Table:
    totals: dict[int, np.ndarray] = {}
    for slice_id, serialized in zip(slices["slice"].to_pylist(), slices["values"]):
        totals[slice_id] = reduce_op(
            totals.get(slice_id, 0.0), np.frombuffer(serialized.as_buffer())
        )
    slice_ids = sorted(totals)
    return pa.table(
        {"slice": slice_ids, "values": [totals[i].tobytes() for i in slice_ids]}
    )


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
    n_tasks: int,
    reduce_op: np.ufunc = np.add,
) -> np.ndarray:
    """Sum ``batch_fn(batch)``, a matrix of ``shape``, over all batches of a non-empty DataFrame.

    If the per-task partial sums are too large to collect, they are shuffled and reduced by slice.
    With ``reduce_op=np.maximum`` the result is the element-wise maximum, floored at 0.
    """
    n_slices = math.ceil(
        n_tasks * math.prod(shape) * 8 / max_broadcast_bytes(df.sparkSession)
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            reduce_op(total, batch_fn(batch), out=total)
        slices = [chunk.tobytes() for chunk in np.array_split(total.ravel(), n_slices)]
        yield pa.record_batch({"slice": range(n_slices), "values": slices})

    schema = "slice bigint, values binary"
    partial_sums = df.coalesce(n_tasks).mapInArrow(sum_partition, schema)
    if n_slices > 1:
        partial_sums = partial_sums.groupBy("slice").applyInArrow(
            lambda group: _sum_slices(reduce_op, group), schema
        )
    total = _sum_slices(reduce_op, partial_sums.toArrow())
    return np.frombuffer(b"".join(total["values"].to_pylist())).reshape(shape)


def sample_rows(
    df: DataFrame, key: str, n_rows: int, sample_size: int, seed: int
) -> pa.Table:
    """Collect a seeded sample of at most ``sample_size`` rows from ``df``, which has ``n_rows`` rows."""
    hashed = df.withColumn("_lot", seeded_hash(seed, "sample", key))
    # Pre-filter by hash so that each task sends only a few rows to the global limit.
    candidates = hashed.filter(
        f"_lot / {2.0**64}D + 0.5 <= {(2 * sample_size + 64) / n_rows}D"
    )
    return candidates.orderBy("_lot", key).limit(sample_size).drop("_lot").toArrow()


def sample_vectors(
    vectors: DataFrame, n_rows: int, sample_size: int, seed: int
) -> np.ndarray:
    """Sample ``vectors(id, vector)`` with ``sample_rows`` and return the result as a matrix."""
    return to_matrix(
        sample_rows(vectors.select("id", "vector"), "id", n_rows, sample_size, seed)[
            "vector"
        ]
    )

"""Drop queries whose top-k cannot contain any of a small set of target vectors, without a full search.

A sample of the index serves as reference vectors. If more than ``depth`` of them are clearly closer to a
query than every target, no target can be in its top-k. The sample affects only how many queries are
pruned, never the search results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.matrices import (
    NO_MIN_SIMILARITY,
    top_k_lower_bound,
    float32_error_margin,
    to_matrix,
    normalize_rows,
)

_CHUNK_ROWS = 1024
# The maximum cosines of this many reference chunks give a similarity threshold for any smaller depth.
_MIN_CHUNKS = 256


def _build_float32_chunks(df: DataFrame, min_chunks: int) -> list[np.ndarray]:
    vectors = df.select("vector").toArrow()["vector"]
    if not len(vectors):
        return []
    n_chunks = max(min(min_chunks, len(vectors)), math.ceil(len(vectors) / _CHUNK_ROWS))
    return [
        normalize_rows(chunk).astype(np.float32).T
        for chunk in np.array_split(to_matrix(vectors), n_chunks)
    ]


def _prefilter_batches(
    queries: pa.RecordBatch,
    target_chunks: list[np.ndarray],
    reference_chunks: list[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    unit_vectors = normalize_rows(to_matrix(queries["vector"])).astype(np.float32)
    depth = queries["depth"].to_numpy()
    margin = float32_error_margin(unit_vectors.shape[1])
    target_upper_bound = (
        np.max([(unit_vectors @ chunk).max(axis=1) for chunk in target_chunks], axis=0)
        + margin
    )
    active_rows = np.arange(len(unit_vectors))
    n_closer = np.zeros(len(unit_vectors), np.int64)
    max_cosines = np.zeros((len(unit_vectors), len(reference_chunks)))
    for chunk_index, chunk in enumerate(reference_chunks):
        cosines = unit_vectors[active_rows] @ chunk
        max_cosines[active_rows, chunk_index] = cosines.max(axis=1)
        closer_rows = (
            np.flatnonzero(cosines > target_upper_bound[active_rows, None])
            // chunk.shape[1]
        )
        n_closer[active_rows] += np.bincount(closer_rows, minlength=len(active_rows))
        # One of the reference vectors may be the query itself.
        active_rows = active_rows[n_closer[active_rows] <= depth[active_rows]]
        if not len(active_rows):
            return
    thresholds = (
        top_k_lower_bound(max_cosines[active_rows], int(depth[active_rows].max()) + 1)
        - margin
    )
    yield queries.take(active_rows).append_column("floor", pa.array(thresholds))


def prefilter_queries(
    queries: DataFrame, targets: DataFrame, references: DataFrame
) -> DataFrame:
    """Return the ``queries`` whose top-k may contain a target, with a lower bound (``floor``) on its similarities.

    ``targets`` and ``references`` are vectors from the index, and each must fit in a broadcast.
    """
    unfiltered_queries = queries.withColumn("floor", F.lit(NO_MIN_SIMILARITY))
    target_chunks = _build_float32_chunks(targets, 1)
    reference_chunks = _build_float32_chunks(references, _MIN_CHUNKS)
    if not target_chunks or not reference_chunks:
        return unfiltered_queries if target_chunks else unfiltered_queries.limit(0)
    chunks_broadcast = queries.sparkSession.sparkContext.broadcast(
        (target_chunks, reference_chunks)
    )

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _CHUNK_ROWS):
                yield from _prefilter_batches(
                    batch.slice(start, _CHUNK_ROWS), *chunks_broadcast.value
                )

    return queries.mapInArrow(filter_partition, unfiltered_queries.schema)

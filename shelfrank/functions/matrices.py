"""NumPy helpers that operate on a single size-bounded batch of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.scores import RANK_SCALE

# Lower than any cosine similarity, so using it as the threshold disables filtering.
NO_MIN_SIMILARITY = -2.0
# Unit vectors that match to this many decimal places are treated as duplicates.
DEDUP_DECIMALS = 13
SCORES_PER_BATCH = 2**20
_MIN_QUERIES_PER_BATCH = 64
_PAIRS_PER_BATCH = 512


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a float64 matrix, one row per list."""
    values = pc.list_flatten(list_array).to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(list_array), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).ravel())


def to_packed(matrix: np.ndarray) -> pa.Array:
    """Serialize each row as float64 bytes, since Spark transfers binary values much faster than arrays."""
    values = np.ascontiguousarray(matrix, dtype=np.float64)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * (8 * values.shape[1])
    return pa.Array.from_buffers(
        pa.binary(), len(values), [None, *map(pa.py_buffer, (offsets, values))]
    )


def from_packed(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False))).reshape(
        len(packed), -1
    )


def true_column_indices(mask: np.ndarray) -> pa.ListArray:
    """Return the column indices of the true values in each row of a boolean matrix."""
    offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, mask.nonzero()[1].astype(np.int32))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right, dtype=np.float64)


def row_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_norm_products = row_dots(left, left) * row_dots(right, right)
    return row_dots(left, right) / np.sqrt(
        np.where(sq_norm_products > 0, sq_norm_products, 1.0)
    )


def float32_error_margin(dim: int) -> float:
    """Return twice the worst-case float32 error of a cosine similarity, plus two rank key increments."""
    return (dim + 4) * 2.0**-23 + 2 / RANK_SCALE


def iter_top_k_batches(
    queries: pa.RecordBatch,
    item_ids: pa.Array,
    item_vectors: np.ndarray,
    exclude_self: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield ``(query_id, id, similarity, rank)`` batches with the top ``depth`` items per query.

    ``item_vectors`` must be unit vectors aligned with the sorted ``item_ids``. If ``queries`` has a
    ``floor`` column, it is used as a minimum similarity. Each small batch of queries is first scored
    in float32 to prune most items, and the remaining candidates are then rescored in float64.
    """
    query_vectors = normalize_rows(to_matrix(queries["vector"]))
    top_k = queries["depth"].to_numpy()
    has_min_similarity = "floor" in queries.schema.names
    min_similarity = (
        queries["floor"].to_numpy()
        if has_min_similarity
        else np.full(len(queries), NO_MIN_SIMILARITY)
    )
    self_idx = np.full(len(queries), -1)
    if exclude_self:
        self_idx = pc.index_in(queries["query_id"], item_ids).fill_null(-1).to_numpy()

    item_vectors_f32 = item_vectors.astype(np.float32)
    margin = float32_error_margin(item_vectors.shape[1])
    query_order = np.argsort(top_k, kind="stable")
    batch_size = max(_MIN_QUERIES_PER_BATCH, SCORES_PER_BATCH // len(item_ids))
    buffer = np.empty((min(batch_size, len(queries)), len(item_ids)), np.float32)
    for start in range(0, len(queries), batch_size):
        batch_idx = query_order[start : start + batch_size]
        scores = np.matmul(
            query_vectors[batch_idx].astype(np.float32),
            item_vectors_f32.T,
            out=buffer[: len(batch_idx)],
        )
        has_self_match = self_idx[batch_idx] >= 0
        scores[has_self_match, self_idx[batch_idx][has_self_match]] = -np.inf
        threshold = (
            np.maximum(
                top_k_lower_bound(scores, int(top_k[batch_idx].max())),
                min_similarity[batch_idx],
            )
            - margin
        )
        row_idx, item_idx = np.divmod(
            np.flatnonzero(scores >= threshold.astype(np.float32)[:, None]),
            len(item_ids),
        )

        similarity = dot_products(
            query_vectors[batch_idx], row_idx, item_vectors, item_idx
        )
        order = np.lexsort((-np.rint(similarity * RANK_SCALE), row_idx))
        rank = (
            np.arange(len(row_idx))
            - np.searchsorted(row_idx, np.arange(len(batch_idx)))[row_idx]
            + 1
        )
        in_top_k = rank <= top_k[batch_idx][row_idx]
        yield pa.record_batch(
            {
                "query_id": queries["query_id"].take(batch_idx[row_idx[in_top_k]]),
                "id": item_ids.take(item_idx[order[in_top_k]]),
                "similarity": similarity[order[in_top_k]],
                "rank": rank[in_top_k].astype(np.int32),
            }
        )


def dot_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute the dot product for each pair of row indices, in batches of at most ``_PAIRS_PER_BATCH``."""
    num_batches = len(left_indices) // _PAIRS_PER_BATCH + 1
    index_batches = zip(
        np.array_split(left_indices, num_batches),
        np.array_split(right_indices, num_batches),
    )
    return np.concatenate([np.vecdot(left[i], right[j]) for i, j in index_batches])


def top_k_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's k-th largest score, computed from the maxima of column groups."""
    num_rows, num_cols = scores.shape
    if k >= num_cols:
        return np.full(num_rows, NO_MIN_SIMILARITY)
    num_groups = min(num_cols, max(512, 8 * k))
    group_maxima = (
        scores[:, : num_cols - num_cols % num_groups]
        .reshape(num_rows, -1, num_groups)
        .max(axis=1)
    )
    return np.partition(group_maxima, -k, axis=1)[:, -k]

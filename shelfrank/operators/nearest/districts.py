"""Group neighbouring cells into shards, so a query is shuffled once per shard rather than once per cell."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.matrices import (
    NO_MIN_SIMILARITY,
    SCORES_PER_BATCH,
    dot_products,
    top_k_lower_bound,
    float32_error_margin,
    to_matrix,
    true_column_indices,
    normalize_rows,
)
from shelfrank.functions.scores import RANK_SCALE

# Cells are never split across shards, so leave headroom when sizing the shards.
_SHARD_FILL_FACTOR = 0.9
QUERY_CHUNK_SIZE = 8192
BLOCK_MATCH_SCHEMA = "query_id string, id string, similarity double, depth bigint"
SHARD_MATCH_SCHEMA = f"{BLOCK_MATCH_SCHEMA}, n_found bigint"


def _partition_cells(
    cells: np.ndarray, centres: np.ndarray, sizes: np.ndarray, n_parts: int
) -> list[np.ndarray]:
    """Split ``cells`` into ``n_parts`` of similar size by recursive bisection along the principal axis."""
    if n_parts == 1 or len(cells) == 1:
        return [cells]
    offsets = centres[cells] - centres[cells].mean(axis=0)
    cells = cells[np.argsort(offsets @ np.linalg.eigh(offsets.T @ offsets)[1][:, -1])]
    cumulative_sizes = sizes[cells].cumsum()
    split = (
        np.abs(
            cumulative_sizes[:-1] - cumulative_sizes[-1] * (n_parts // 2) / n_parts
        ).argmin()
        + 1
    )
    n_left = int(
        np.clip(
            np.rint(n_parts * cumulative_sizes[split - 1] / cumulative_sizes[-1]),
            1,
            n_parts - 1,
        )
    )
    return _partition_cells(cells[:split], centres, sizes, n_left) + _partition_cells(
        cells[split:], centres, sizes, n_parts - n_left
    )


@dataclass(frozen=True)
class ShardLayout:
    """Assignment of cells with the given ``sizes`` to shards of about ``capacity`` vectors.

    Empty cells are unassigned. A query's route is a bitmap in which ``cells[i]`` maps to bit
    ``bits[i]``. The bits of shard ``j`` occupy bytes ``starts[j]:starts[j + 1]``.
    """

    sizes: np.ndarray
    capacity: int
    cells: np.ndarray
    bits: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, centres: np.ndarray, sizes: np.ndarray, capacity: int) -> ShardLayout:
        """Build the layout. Special cells, indexed past the last centre, each get their own shard."""
        non_empty_cells = np.flatnonzero(sizes)
        regular_cells, shards = non_empty_cells[non_empty_cells < len(centres)], list(
            non_empty_cells[non_empty_cells >= len(centres), None]
        )
        if len(regular_cells):
            shards += _partition_cells(
                regular_cells,
                centres,
                sizes,
                math.ceil(sizes[regular_cells].sum() / (_SHARD_FILL_FACTOR * capacity)),
            )
        starts = np.cumsum([0, *(math.ceil(len(shard) / 8) for shard in shards)])
        bits = [
            8 * start + np.arange(len(shard)) for start, shard in zip(starts, shards)
        ]
        return cls(
            sizes, capacity, np.concatenate(shards), np.concatenate(bits), starts
        )

    def addresses(self) -> pa.Table:
        """Return each cell's shard (``district``) and its ``bit`` in that shard's slice of the route bitmap."""
        shard_ids = np.searchsorted(8 * self.starts, self.bits, side="right") - 1
        bit_offsets = self.bits - 8 * self.starts[shard_ids]
        return pa.table(
            {
                "cell": self.cells,
                "district": shard_ids.astype(np.int32),
                "bit": bit_offsets,
            }
        )

    def table(self) -> pa.Table:
        """Return each shard's byte range in the route bitmap and the number of ``blocks`` its vectors need."""
        shard_sizes = np.bincount(self.addresses()["district"], self.sizes[self.cells])
        return pa.table(
            {
                "district": np.arange(len(shard_sizes), dtype=np.int32),
                "first_byte": self.starts[:-1].astype(np.int32),
                "n_bytes": np.diff(self.starts).astype(np.int32),
                "blocks": np.ceil(shard_sizes / self.capacity).astype(np.int64),
            }
        )

    def routed(self, queries: pa.RecordBatch, probe_mask: np.ndarray) -> pa.RecordBatch:
        """Append the route bitmap (``cells``) and shard ids (``districts``) from a boolean query-by-cell mask."""
        route_bits = np.zeros((len(probe_mask), 8 * self.starts[-1]), bool)
        route_bits[:, self.bits] = probe_mask[:, self.cells]
        routes = np.packbits(route_bits, axis=1)
        shard_mask = np.maximum.reduceat(routes, self.starts[:-1], axis=1) > 0
        bitmaps = pa.array([route.tobytes() for route in routes], pa.binary())
        return queries.append_column("cells", bitmaps).append_column(
            "districts", true_column_indices(shard_mask)
        )


def decode_route_bitmaps(routes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(
        b"".join(routes.to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(len(routes), -1)


def _test_route_bits(routes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return routes[:, bits // 8] & (128 >> bits % 8).astype(np.uint8) > 0


class _TopKBuffer:
    """Running top-k items per query, with the threshold (``cut``) a candidate's float32 score must reach."""

    def __init__(
        self,
        vectors: np.ndarray,
        depth: np.ndarray,
        floor: np.ndarray,
        self_indices: np.ndarray,
        unit_vectors: np.ndarray,
    ):
        self.vectors, self.depth = vectors, depth
        self.own = self_indices
        self.units = unit_vectors
        self.margin = float32_error_margin(unit_vectors.shape[1])
        self.cut = (floor - self.margin).astype(np.float32)
        self.row = np.zeros(0, np.intp)
        self.item = np.zeros(0, np.intp)
        self.cosine = np.zeros(0)
        self.offers, self.n_offers, self.room = [], 0, 2 * self.depth.sum()

    def offer(
        self, rows: np.ndarray, items: np.ndarray, approx_scores: np.ndarray
    ) -> None:
        is_candidate = approx_scores >= self.cut[rows, None]
        if np.count_nonzero(is_candidate) > 2 * self.depth[rows].sum():
            # Use depth + 1, since one of the items may be the query itself.
            lower_bound = top_k_lower_bound(
                approx_scores, int(self.depth[rows].max()) + 1
            )
            self.cut[rows] = np.maximum(self.cut[rows], lower_bound - self.margin)
            is_candidate = approx_scores >= self.cut[rows, None]
        row, item = np.divmod(np.flatnonzero(is_candidate), len(items))
        pairs = np.array([rows[row], items[item]])
        self.offers.append(pairs[:, self.own[pairs[0]] != pairs[1]])
        self.n_offers += len(row)
        if self.n_offers > self.room:
            self.settle()

    def settle(self) -> None:
        """Rescore buffered candidates in float64 and keep the top-k, breaking ties by lowest item index."""
        if not self.offers:
            return
        row, item = np.hstack(self.offers)
        cosine = np.append(
            self.cosine, dot_products(self.vectors, row, self.units, item)
        )
        row = np.append(self.row, row)
        item = np.append(self.item, item)
        order = np.lexsort(
            (item, (row << 32) - np.rint(cosine * RANK_SCALE).astype(np.int64))
        )
        row = row[order]
        item = item[order]
        cosine = cosine[order]
        rank = (
            np.arange(len(row))
            - np.searchsorted(row, np.arange(len(self.depth)))[row]
            + 1
        )
        in_top_k = rank <= self.depth[row]
        is_kth = rank == self.depth[row]
        self.cut[row[is_kth]] = np.maximum(
            self.cut[row[is_kth]], cosine[is_kth] - self.margin
        )
        self.row, self.item, self.cosine = (
            row[in_top_k],
            item[in_top_k],
            cosine[in_top_k],
        )
        self.offers, self.n_offers = [], 0


class VectorBlock:
    """Normalized vectors grouped by cell for scoring. ``cells`` holds the distinct values of column ``cell``."""

    def __init__(self, members: pa.Table, cell: str):
        members = members.sort_by("id")
        self.ids = members["id"].combine_chunks()
        self.units = normalize_rows(to_matrix(members["vector"]))
        cell_order = np.argsort(members[cell].to_numpy(), kind="stable")
        self.cells, starts = np.unique(
            members[cell].take(cell_order), return_index=True
        )
        self.parts = [
            (indices, self.units[indices].astype(np.float32).T)
            for indices in np.split(cell_order, starts[1:])
        ]

    def places(
        self, query_ids: pa.Array | pa.ChunkedArray, skip_own_id: bool
    ) -> np.ndarray:
        """Return the index of the self-match to exclude for each query, or -1 if there is none."""
        if not skip_own_id:
            return np.full(len(query_ids), -1)
        return pc.index_in(query_ids, self.ids).fill_null(-1).to_numpy()

    def match(
        self,
        vectors: np.ndarray,
        depth: np.ndarray,
        floor: np.ndarray,
        self_indices: np.ndarray,
        probe_mask: np.ndarray,
        count_pairs: Callable[[int], None],
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return the query row, id and cosine of the top matches in the cells selected by ``probe_mask``.

        Matches well below a query's ``floor`` threshold are dropped. Float32 scores prune nearly all
        vectors; the few remaining candidates are rescored in float64.
        """
        top_k = _TopKBuffer(vectors, depth, floor, self_indices, self.units)
        queries_f32 = vectors.astype(np.float32)
        for query_mask, (items, items_f32) in zip(probe_mask.T, self.parts):
            query_rows = np.flatnonzero(query_mask)
            chunk_size = max(32, SCORES_PER_BATCH // (4 * len(items)))
            count_pairs(len(query_rows) * len(items))
            for start in range(0, len(query_rows), chunk_size):
                rows = query_rows[start : start + chunk_size]
                top_k.offer(rows, items, queries_f32[rows] @ items_f32)
        top_k.settle()
        return top_k.row, self.ids.take(top_k.item), top_k.cosine


def search_shard(
    queries: pa.Table,
    members: pa.Table,
    skip_own_id: bool,
    count_pairs: Callable[[int], None],
    last_match_only: bool,
) -> Iterator[pa.Table]:
    """Yield each query's top matches in the cells it is routed to.

    With ``last_match_only``, yield only each query's lowest-ranked match, with its match count in
    ``n_found``. Otherwise ``n_found`` is 0.
    """
    block = VectorBlock(members, "bit")
    self_indices = block.places(queries["query_id"], skip_own_id)
    for start in range(0, len(queries), QUERY_CHUNK_SIZE):
        chunk = queries.slice(start, QUERY_CHUNK_SIZE)
        vectors = normalize_rows(to_matrix(chunk["vector"]))
        depth = chunk["depth"].to_numpy()
        probe_mask = _test_route_bits(decode_route_bitmaps(chunk["cells"]), block.cells)
        thresholds = np.full(len(chunk), NO_MIN_SIMILARITY)
        row, ids, cosine = block.match(
            vectors, depth, thresholds, self_indices[start:], probe_mask, count_pairs
        )
        columns = {
            "query_id": chunk["query_id"].take(row),
            "id": ids,
            "similarity": cosine,
        }
        matches = pa.table(
            {
                **columns,
                "depth": depth[row],
                "n_found": np.bincount(row)[row] * last_match_only,
            }
        )
        yield (
            matches.filter(np.diff(row, append=-1) != 0) if last_match_only else matches
        )

"""Search cells across the whole index with a block nested-loop join, avoiding per-shard replication.

The indexed vectors are written once as serialized blocks, and the queries are partitioned once into
batches. Each task holds one query batch and streams a subset of the blocks. It keeps a running top-k
across blocks, so the similarity thresholds tighten and only the final matches are emitted. Shuffle and
write volume per vector is therefore independent of the index size, however little the bounds prune.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.matrices import (
    NO_MIN_SIMILARITY,
    SCORES_PER_BATCH,
    to_matrix,
    normalize_rows,
)
from shelfrank.functions.scores import RANK_SCALE
from shelfrank.operators.nearest.districts import (
    BLOCK_MATCH_SCHEMA,
    QUERY_CHUNK_SIZE,
    VectorBlock,
)
from shelfrank.session import max_block_vectors, max_broadcast_bytes, get_task_count
from shelfrank.sources.scratch import materialize

# Maps a slice of a query batch and an array of cells to a cosine upper bound per query and cell.
BoundsFn = Callable[[slice, np.ndarray], np.ndarray]

# Number of tasks that split the blocks for one query batch. Each may emit a full top-k per query.
_NUM_BLOCK_GROUPS = 4
# Maximum size of a query batch, as a multiple of the block size.
_BLOCKS_PER_QUERY_BATCH = 4
_IS_FIRST_IN_PARTITION = f"monotonically_increasing_id() % {2**33} = 0"


def get_block_size(vectors: DataFrame, width: int) -> int:
    spark = vectors.sparkSession
    return min(
        max_block_vectors(spark),
        max(256, max_broadcast_bytes(spark) // (8 * width * _BLOCKS_PER_QUERY_BATCH)),
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_table(value: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(value.as_py()).read_all()


def build_serialized_blocks(
    members: DataFrame, sizes: np.ndarray, block_size: int
) -> DataFrame:
    """Serialize ``members(id, vector, cell)`` into rows of about ``block_size`` vectors, skipping cells of size 0."""
    spark = members.sparkSession
    non_empty_cells = np.flatnonzero(sizes)
    cell_ranges = pa.table(
        {
            "cell": non_empty_cells,
            "start": (sizes.cumsum() - sizes)[non_empty_cells],
            "size": sizes[non_empty_cells],
        }
    )
    assignments = members.join(
        F.broadcast(spark.createDataFrame(cell_ranges)), "cell"
    ).selectExpr(
        "id",
        "vector",
        "cell",
        f"(start + pmod(xxhash64(id), size)) div {block_size} AS block",
    )

    def serialize_block(block: pa.Table) -> pa.Table:
        return pa.table(
            {"members": [_serialize_table(block.drop_columns("block").sort_by("id"))]}
        )

    groups = assignments.repartition(
        get_task_count(spark, int(sizes.sum()), block_size), "block"
    ).groupBy("block")
    # Write one file per block, since Parquet is written and read many rows at a time.
    return materialize(
        groups.applyInArrow(serialize_block, "members binary"), maxRecordsPerFile="1"
    )


def _serialize_query_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize a partition of queries into one row, joining in the thresholds that arrive as separate rows."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    threshold_rows = table.filter(table["floor"].is_valid())
    queries = table.filter(table["floor"].is_null())
    thresholds = (
        threshold_rows["floor"]
        .take(pc.index_in(queries["query_id"], threshold_rows["query_id"]))
        .fill_null(NO_MIN_SIMILARITY)
    )
    yield pa.record_batch(
        {
            "queries": [
                _serialize_table(
                    queries.drop_columns("floor").append_column("floor", thresholds)
                )
            ]
        }
    )


class _QueryBatch:
    """A batch of queries and their running top-k matches over the blocks scanned so far."""

    def __init__(
        self, queries: pa.Table, make_bounds_fn: Callable[[np.ndarray], BoundsFn]
    ):
        self.ids = queries["query_id"].combine_chunks()
        self.units = normalize_rows(to_matrix(queries["vector"]))
        self.depth = queries["depth"].to_numpy()
        self.floor = queries["floor"].to_numpy().copy()
        self.bounds = make_bounds_fn(self.units)
        self.found, self.n_fresh = [], 0

    def meet(
        self, block: VectorBlock, skip_own_id: bool, count_pairs: Callable[[int], None]
    ) -> None:
        self_indices = block.places(self.ids, skip_own_id)
        chunk_size = min(
            QUERY_CHUNK_SIZE, math.ceil(SCORES_PER_BATCH / len(block.cells))
        )
        for start in range(0, len(self.ids), chunk_size):
            rows = slice(start, start + chunk_size)
            probe_mask = self.bounds(rows, block.cells) >= self.floor[rows, None]
            query_args = (
                self.units[rows],
                self.depth[rows],
                self.floor[rows],
                self_indices[rows],
            )
            row, ids, cosine = block.match(*query_args, probe_mask, count_pairs)
            if len(row):
                self.found.append(
                    pa.table({"row": start + row, "id": ids, "similarity": cosine})
                )
                self.n_fresh += len(row)
        if 2 * self.n_fresh > self.depth.sum():
            self._settle()

    def _settle(self) -> None:
        """Keep each query's top-k, breaking ties by smallest id, and raise its threshold if it has k matches."""
        candidates = pa.concat_tables(self.found)
        row = candidates["row"].to_numpy()
        cosine = candidates["similarity"].to_numpy()
        sort_key = (row << 32) - np.rint(cosine * RANK_SCALE).astype(np.int64)
        sort_table = pa.table({"key": sort_key, "id": candidates["id"]})
        order = pc.sort_indices(
            sort_table, [("key", "ascending"), ("id", "ascending")]
        ).to_numpy()
        row, cosine = row[order], cosine[order]
        rank = (
            np.arange(len(row))
            - np.searchsorted(row, np.arange(len(self.depth)))[row]
            + 1
        )
        is_kth = rank == self.depth[row]
        self.floor[row[is_kth]] = np.maximum(self.floor[row[is_kth]], cosine[is_kth])
        self.found, self.n_fresh = [candidates.take(order[rank <= self.depth[row]])], 0

    def matches(self) -> Iterator[pa.RecordBatch]:
        if not self.found:
            return
        self._settle()
        for batch in self.found[0].to_batches(QUERY_CHUNK_SIZE):
            row = batch["row"].to_numpy()
            columns = [
                self.ids.take(row),
                batch["id"],
                batch["similarity"],
                self.depth[row],
            ]
            yield pa.record_batch(columns, ["query_id", "id", "similarity", "depth"])


def scan_blocks(
    queries: DataFrame,
    thresholds: DataFrame,
    blocks: DataFrame,
    query_load: float,
    make_bounds_fn: Callable[[np.ndarray], BoundsFn],
    skip_own_id: bool,
    pairs_scored: Accumulator,
) -> DataFrame:
    """Return each query's top matches per partition of ``blocks``, pruning cells bounded below its threshold.

    ``thresholds(query_id, floor)`` may omit queries. ``query_load`` is the size of the queries and their
    results, measured in blocks. ``make_bounds_fn`` receives the unit vectors of a query batch.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_batch = None
        for batch in batches:
            query_batch = query_batch or _QueryBatch(
                _deserialize_table(batch["queries"][0]), make_bounds_fn
            )
            for serialized_block in batch["members"]:
                query_batch.meet(
                    VectorBlock(_deserialize_table(serialized_block), "cell"),
                    skip_own_id,
                    pairs_scored.add,
                )
        if query_batch:
            yield from query_batch.matches()

    min_query_batches = min(
        queries.sparkSession.sparkContext.defaultParallelism / _NUM_BLOCK_GROUPS,
        query_load,
    )
    n_query_batches = math.ceil(
        max(min_query_batches, query_load / _BLOCKS_PER_QUERY_BATCH)
    )
    partitioned_queries = queries.unionByName(
        thresholds, allowMissingColumns=True
    ).repartition(n_query_batches, "query_id")
    query_batches = partitioned_queries.mapInArrow(
        _serialize_query_batch, "queries binary"
    )
    # Spark buffers the right side of this join (one query batch) and streams the left.
    pairs = blocks.coalesce(_NUM_BLOCK_GROUPS).crossJoin(
        query_batches.hint("shuffle_replicate_nl")
    )
    search_input = pairs.selectExpr(
        "members", f"if({_IS_FIRST_IN_PARTITION}, queries, NULL) AS queries"
    )
    return search_input.mapInArrow(search_partition, BLOCK_MATCH_SCHEMA)

"""Nearest-neighbour search over a vector set of any size, partitioned into k-means cells (an IVF index).

Each query first probes its nearest cells; approximate search stops there. Exact search keeps only the
k-th best similarity from that probe as a threshold (``floor``), then computes the top-k from all cells
whose geometric upper bound on cosine similarity reaches the threshold.

Neighbouring cells are grouped into shards (``district``), and the initial probe sends a query once to
each shard that holds any of its cells. Each shard's vectors are split into blocks and its queries into
batches (``lane``), both of bounded size, so a large or hot shard becomes many normal-sized groups. Each
group emits only its top matches. The remaining cells may be in any shard, so the second pass streams
the vectors past the queries instead; see ``scan_blocks``.

The cells are built lazily, because a few queries are cheaper to answer with one brute-force scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.hashing import DEFAULT_SEED
from shelfrank.functions.matrices import (
    DEDUP_DECIMALS,
    NO_MIN_SIMILARITY,
    SCORES_PER_BATCH,
    iter_top_k_batches,
    to_lists,
    to_matrix,
    normalize_rows,
)
from shelfrank.functions.scores import score_desc_order
from shelfrank.operators.clustering import update_centres, init_centres
from shelfrank.operators.dense import sample_rows, sample_vectors, sum_over_batches
from shelfrank.operators.nearest.base import (
    MATCH_SCHEMA,
    MAX_SHORT_LIST_LENGTH,
    VectorIndex,
)
from shelfrank.operators.nearest.districts import (
    BLOCK_MATCH_SCHEMA,
    SHARD_MATCH_SCHEMA,
    ShardLayout,
    search_shard,
)
from shelfrank.operators.nearest.screening import prefilter_queries
from shelfrank.operators.nearest.sweep import (
    BoundsFn,
    get_block_size,
    build_serialized_blocks,
    scan_blocks,
)
from shelfrank.operators.ordering import top_n_global, top_n_per_group
from shelfrank.session import (
    max_block_vectors,
    max_broadcast_bytes,
    repartition_for_fanout,
    get_task_count,
)
from shelfrank.sources.scratch import materialize, materialize_with_metrics

_FITTING_PASSES = 2
_CALIBRATION_QUERIES = 256
# The size of the random reference sample varies, so target only this fraction of the broadcast limit.
_REFERENCE_FILL_FACTOR = 0.95
# Queries with a similarity threshold emit few matches, so one scan can handle this many blocks of them.
_SCANNED_BLOCKS = 2

# The initial probe covers this many times a query's ``depth`` in vectors.
_COVERAGE_FACTOR = 4
_BOUND_TOLERANCE = 1e-6
# Upper bound on the cosine error from rounding one of the unit vectors to float32.
_ROUNDING_TOLERANCE = 2.0**-22
_DUPLICATE_THRESHOLD = 32
# Zero vectors have no direction, so they get a dedicated cell. A zero query ties with every vector,
# so its result is the smallest ids, which are copied to a second dedicated cell.
_ZERO_VECTOR_CELL = -1
_SMALLEST_IDS_CELL = -2
# Maximum shard size as a multiple of ``max_block_vectors``; a query scores few of those vectors at once.
_BLOCKS_PER_SHARD = 8
_MIN_SHARDS = 4
# Queries with a greater depth count as extra load, so fewer of them fit in a query batch.
_QUERY_BATCH_DEPTH = 24
_QUERY_LOAD_EXPR = f"sum(greatest(depth / {_QUERY_BATCH_DEPTH}, 1))"
_QUERY_STATS_EXPRS = {
    "size": "count(*)",
    "load": _QUERY_LOAD_EXPR,
    "shallowest": "min(depth)",
    "deepest": "max(depth)",
    "has_zero": "bool_or(array_min(vector) = 0 AND array_max(vector) = 0)",
}
_ROUTE_SCHEMA = (
    "query_id string, vector {}, depth bigint, cells binary, districts array<int>"
)
_SHARD_MATCH_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.string(), "id": pa.string(), "similarity": pa.float64()}
    | dict.fromkeys(["depth", "n_found"], pa.int64())
)
# Aggregates a query's last match from each block into a similarity that at least ``depth`` vectors reach.
_MIN_SIMILARITY_EXPR = f"""coalesce(
    max(similarity) FILTER (WHERE n_found = depth),
    if(sum(n_found) >= max(depth), min(similarity), {NO_MIN_SIMILARITY}D)) - {_ROUNDING_TOLERANCE}D AS floor"""


def _compute_cosine_upper_bounds(
    centre_cosines: np.ndarray,
    landmark_cosines: np.ndarray,
    landmark_centre_cosines: np.ndarray,
    radii: np.ndarray,
    min_margins: np.ndarray,
) -> np.ndarray:
    """Return, per query and cell, an upper bound on the cosine similarity to any vector in the cell.

    Uses the tighter of two bounds. The radius bound holds because every vector lies within its cell's
    radius. The hyperplane bound uses the plane bisecting the cell's centre and the query's nearest
    landmark: the query lies at some angle on one side, and ``min_margins`` gives the minimum angle of
    the cell's vectors on the other side.
    """
    radius_bound = np.arccos(centre_cosines.clip(-1, 1)) - radii
    distances = np.sqrt(np.maximum(2 - 2 * landmark_centre_cosines, 0))
    scale = np.divide(
        1, distances, out=np.zeros_like(distances), where=distances > 1e-3
    )
    query_offset = (landmark_cosines[:, None] - centre_cosines) * scale
    cell_offset = min_margins * scale
    plane_bound = sum(
        np.arcsin((offset - _BOUND_TOLERANCE).clip(-1, 1))
        for offset in (query_offset, cell_offset)
    )
    return (
        np.cos(np.maximum(np.maximum(radius_bound, plane_bound), 0)) + _BOUND_TOLERANCE
    )


class CellIndex(VectorIndex):
    """IVF index that is exact if ``recall`` is None, and otherwise calibrated to that target recall.

    Uses ``2 * sqrt(size)`` cells, capped so that their centres fit in a broadcast.
    ``pairs_scored`` counts the query-vector pairs compared across all searches.
    """

    def __init__(
        self, vectors: DataFrame, size: int, width: int, recall: float | None = None
    ):
        super().__init__(vectors, size)
        self.pairs_scored = self.spark.sparkContext.accumulator(0)
        self._recall = recall
        self._members = None
        self._building = Lock()
        self._room = max(1, max_broadcast_bytes(self.spark) // (8 * width))
        self._block_size = get_block_size(vectors, width)
        self._n_cells = min(self._room, math.ceil(2 * math.sqrt(size)))

    def prepare(self) -> None:
        with self._building:
            if self._members is None:
                self._centres = self.spark.sparkContext.broadcast(
                    self._fitted_centres()
                )
                self._leads = (
                    None
                    if self._recall
                    else self.spark.sparkContext.broadcast(self._least_leads())
                )
                self._members = materialize(self._placed())

    def _fitted_centres(self) -> np.ndarray:
        """Fit k-means on all vectors, initialized from a sample (with k-means++ when that is cheap enough)."""
        n_cells = self._n_cells
        sample = normalize_rows(
            sample_vectors(
                self.vectors, self.size, min(16 * n_cells, self._room), DEFAULT_SEED
            )
        )
        centres = sample[:n_cells]
        if len(sample) * n_cells <= 16 * SCORES_PER_BATCH:
            centres = init_centres(sample, n_cells, np.random.default_rng(DEFAULT_SEED))
        for _ in range(_FITTING_PASSES):
            centres = update_centres(self.vectors, self.size, centres)
        centres[~centres.any(axis=1), 0] = 1.0
        return normalize_rows(centres)

    def _least_leads(self) -> np.ndarray:
        """Return the minimum margin of each cell's vectors, per landmark and cell.

        A vector's margin is its cosine to its own centre minus its cosine to the landmark. The landmarks
        are the first centres, limited in number so that this matrix fits in a broadcast.
        """
        centres = self._centres
        n_cells = len(self._centres.value)
        shape = (
            n_cells,
            max(1, min(n_cells, max_broadcast_bytes(self.spark) // (8 * n_cells))),
        )

        def compute_max_deficits(batch: pa.RecordBatch) -> np.ndarray:
            max_deficits = np.zeros(shape)
            for chunk in _split_batches([batch], n_cells):
                cosines = normalize_rows(to_matrix(chunk["vector"])) @ centres.value.T
                cosines = cosines[to_matrix(chunk["vector"]).any(axis=1)]
                margins = cosines.max(axis=1, keepdims=True) - cosines[:, : shape[1]]
                np.maximum.at(max_deficits, cosines.argmax(axis=1), 2 - margins)
            return max_deficits

        n_tasks = get_task_count(self.spark, self.size, 10_000)
        return (
            2
            - sum_over_batches(
                self.vectors.select("vector"),
                compute_max_deficits,
                shape,
                n_tasks,
                np.maximum,
            ).T
        )

    def _placed(self) -> DataFrame:
        centres = self._centres

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches, len(centres.value)):
                unit_vectors = normalize_rows(to_matrix(batch["vector"]))
                cosines = unit_vectors @ centres.value.T
                cell = np.where(
                    unit_vectors.any(axis=1), cosines.argmax(axis=1), _ZERO_VECTOR_CELL
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "vector": batch["vector"],
                        "cell": cell.astype(np.int32),
                        "angle": np.arccos(cosines.max(axis=1).clip(-1, 1)),
                        "direction": [
                            row.tobytes() for row in unit_vectors.round(DEDUP_DECIMALS)
                        ],
                    }
                )

        schema = f"id string, vector {_get_vector_type(self.vectors)}, cell int, angle double"
        assignments = self.vectors.mapInArrow(
            assign_cells, f"{schema}, direction binary"
        )
        return assignments.withColumn("direction", F.md5("direction"))

    def _search(
        self, queries: DataFrame, skip_own_id: bool, is_stored: bool
    ) -> DataFrame:
        if is_stored:
            query_stats = (
                queries.selectExpr(
                    *(f"{sql} AS {name}" for name, sql in _QUERY_STATS_EXPRS.items())
                )
                .first()
                .asDict()
            )
        else:
            queries, query_stats = materialize_with_metrics(
                queries, **_QUERY_STATS_EXPRS
            )
        if not query_stats["size"]:
            return self.spark.createDataFrame([], MATCH_SCHEMA)
        if query_stats["shallowest"] <= MAX_SHORT_LIST_LENGTH < query_stats["deepest"]:
            shallow_queries, deep_queries = (
                queries.filter(f"depth {op} {MAX_SHORT_LIST_LENGTH}")
                for op in ("<=", ">")
            )
            matches = self._search(shallow_queries, skip_own_id, is_stored=True)
            return matches.union(
                self._search(deep_queries, skip_own_id, is_stored=True)
            )
        # Cell assignment compares every vector with every centre, so brute force costs no more for this few queries.
        if (
            self._members is None
            and not self._recall
            and query_stats["size"] <= self._n_cells
        ):
            candidates = self._scan(
                _to_record_batch(queries.toArrow()), self.vectors, skip_own_id
            )
            return _get_top_matches(candidates, query_stats["deepest"]).select(
                "query_id", "id", "similarity", "rank"
            )
        self.prepare()
        return self._answer(queries, query_stats, skip_own_id)

    def _search_for(
        self, queries: DataFrame, targets: DataFrame, n_targets: int
    ) -> DataFrame:
        if self._recall or n_targets > self._room:
            return self.search(queries)
        references = self.vectors.sample(
            min(1.0, _REFERENCE_FILL_FACTOR * self._room / self.size), DEFAULT_SEED
        )
        filtered_queries, query_stats = materialize_with_metrics(
            prefilter_queries(self._bounded(queries), targets, references),
            size="count(*)",
            deepest="max(depth)",
        )
        if (
            not 0 < query_stats["size"] <= _SCANNED_BLOCKS * self._block_size
            or query_stats["deepest"] > MAX_SHORT_LIST_LENGTH
        ):
            return self.search(filtered_queries, is_stored=True)
        candidates = self._scan(
            _to_record_batch(filtered_queries.toArrow()), self.vectors, skip_own_id=True
        )
        return _get_top_matches(candidates, query_stats["deepest"]).select(
            "query_id", "id", "similarity", "rank"
        )

    def _answer(
        self, queries: DataFrame, query_stats: dict, skip_own_id: bool
    ) -> DataFrame:
        max_depth = query_stats["deepest"]
        members, sizes, radii = self._listable(max_depth)
        n_probes = self._probes_for_recall(
            queries, query_stats["size"], members, skip_own_id
        )
        if query_stats["has_zero"]:
            smallest_id_members = top_n_global(members, ["id"], max_depth + 1).drop(
                "position"
            )
            members = members.unionByName(
                smallest_id_members.withColumn("cell", F.lit(_SMALLEST_IDS_CELL))
            )
            sizes[_SMALLEST_IDS_CELL] = max_depth + 1
        members = members.withColumn("cell", F.expr(f"pmod(cell, {len(sizes)})"))

        max_block_size = max_block_vectors(self.spark)
        shard_size = max(
            max_block_size // _MIN_SHARDS, math.ceil(self.size / _MIN_SHARDS)
        )
        layout = ShardLayout.of(
            self._centres.value,
            sizes,
            min(self._room, _BLOCKS_PER_SHARD * max_block_size, shard_size),
        )
        routed_queries = materialize(self._nearest_cells(queries, layout, n_probes))
        matches = self._visit(routed_queries, members, layout, skip_own_id)
        if not self._recall:
            probe_matches = materialize(matches)
            thresholds = (
                probe_matches.filter("n_found > 0")
                .groupBy("query_id")
                .agg(F.expr(_MIN_SIMILARITY_EXPR))
            )
            scan_sizes = sizes.copy()
            scan_sizes[_SMALLEST_IDS_CELL] = 0
            blocks = build_serialized_blocks(members, scan_sizes, self._block_size)
            make_bounds_fn = self._bounds(radii)
            query_load = query_stats["load"] / self._block_size
            scan_matches = scan_blocks(
                queries,
                thresholds,
                blocks,
                query_load,
                make_bounds_fn,
                skip_own_id,
                self.pairs_scored,
            )
            matches = scan_matches.unionByName(
                probe_matches.filter("n_found = 0").drop("n_found")
            )
        return _get_top_matches(matches, max_depth).select(
            "query_id", "id", "similarity", "rank"
        )

    def _listable(self, max_depth: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
        """Return the vectors that can appear in a top-k result, and each cell's size and radius.

        Ties are broken by smallest id, so only the first few duplicates of a vector are kept. The
        two special cells occupy the last two entries of the arrays.
        """
        members = self._members
        cell_stats = (
            members.groupBy("cell", "direction")
            .agg(F.expr("count(*) AS copies"), F.expr("max(angle) AS angle"))
            .groupBy("cell")
            .agg(
                F.expr(
                    f"sum(least(copies, {max(max_depth + 1, _DUPLICATE_THRESHOLD)})) AS size"
                ),
                F.expr("max(angle) AS radius"),
            )
            .toArrow()
        )
        n_cells = len(self._centres.value) + 2
        sizes = np.zeros(n_cells, np.int64)
        radii = np.zeros(n_cells)
        sizes[cell_stats["cell"].to_numpy()] = cell_stats["size"].to_numpy()
        radii[cell_stats["cell"].to_numpy()] = cell_stats["radius"].to_numpy()
        if sizes.sum() < self.size:
            capped_members = top_n_per_group(
                members,
                ["cell", "direction"],
                ["id"],
                max(max_depth + 1, _DUPLICATE_THRESHOLD),
            )
            members = materialize(capped_members)
        return members.select("id", "vector", "cell"), sizes, radii

    def _scan(
        self, queries: pa.RecordBatch, members: DataFrame, skip_own_id: bool
    ) -> DataFrame:
        """Return the top matches of a small query set in each batch of ``members``, by brute force."""
        pairs_scored = self.pairs_scored

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs_scored.add(len(queries) * len(batch))
                yield from _match_block(queries, batch, skip_own_id).to_batches()

        return members.select("id", "vector").mapInArrow(
            scan_partition, BLOCK_MATCH_SCHEMA
        )

    def _probes_for_recall(
        self, queries: DataFrame, n_queries: int, members: DataFrame, skip_own_id: bool
    ) -> int:
        """Estimate how many cells to probe for the target recall, from sampled queries at their own depth."""
        if not self._recall:
            return 1
        sample = _to_record_batch(
            sample_rows(queries, "query_id", n_queries, _CALIBRATION_QUERIES, seed=0)
        )
        ground_truth = _get_top_matches(
            self._scan(sample, members, skip_own_id), pc.max(sample["depth"]).as_py()
        )
        neighbour_cells = ground_truth.filter("similarity <> 0").join(
            members.select("id", "cell"), "id"
        )
        hits = neighbour_cells.groupBy("query_id", "cell").count().toArrow()
        if not len(hits):
            return 1
        cosines = normalize_rows(to_matrix(sample["vector"])) @ self._centres.value.T
        cell_ranks = np.argsort(np.argsort(-cosines, axis=1), axis=1) + 1
        required_probes = cell_ranks[
            pc.index_in(hits["query_id"], sample["query_id"]).to_numpy(),
            hits["cell"].to_numpy(),
        ]
        return int(
            np.quantile(
                required_probes,
                self._recall,
                weights=hits["count"].to_numpy(),
                method="inverted_cdf",
            )
        )

    def _nearest_cells(
        self, queries: DataFrame, layout: ShardLayout, n_probes: int
    ) -> DataFrame:
        """Route each query to its ``n_probes`` nearest cells, and to more if they hold too few vectors.

        Exact search needs only a similarity threshold from this probe, so it sends float32 unit vectors.
        """
        centres = self._centres
        sizes = layout.sizes
        is_exact = not self._recall

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches, len(centres.value)):
                unit_vectors = normalize_rows(to_matrix(batch["vector"]))
                cosines = np.pad(unit_vectors @ centres.value.T, ((0, 0), (0, 2)))
                cosines[:, _SMALLEST_IDS_CELL] = NO_MIN_SIMILARITY
                order = np.argsort(-cosines, axis=1)
                n_covered = sizes[order].cumsum(axis=1) - sizes[order]
                sorted_mask = (
                    n_covered <= _COVERAGE_FACTOR * batch["depth"].to_numpy()[:, None]
                )
                sorted_mask[:, :n_probes] = True
                probe_mask = np.empty_like(sorted_mask)
                np.put_along_axis(
                    probe_mask,
                    order,
                    sorted_mask & unit_vectors.any(axis=1)[:, None],
                    axis=1,
                )
                probe_mask[:, _SMALLEST_IDS_CELL] = ~unit_vectors.any(axis=1)
                if is_exact:
                    batch = batch.set_column(
                        1, "vector", to_lists(unit_vectors.astype(np.float32))
                    )
                yield layout.routed(batch, probe_mask)

        vector_type = "array<float>" if is_exact else _get_vector_type(queries)
        return queries.mapInArrow(route_queries, _ROUTE_SCHEMA.format(vector_type))

    def _bounds(self, radii: np.ndarray) -> Callable[[np.ndarray], BoundsFn]:
        """Return a factory that builds the cosine upper-bound function for a query batch.

        Zero queries already have their final results, so all their bounds are -inf and every cell is pruned.
        """
        centres_broadcast = self._centres
        margins_broadcast = self._leads

        def make_bounds_fn(unit_vectors: np.ndarray) -> BoundsFn:
            centres = centres_broadcast.value
            min_margins = margins_broadcast.value
            is_zero = ~unit_vectors.any(axis=1)
            chunks = np.array_split(
                unit_vectors,
                math.ceil(len(unit_vectors) * len(min_margins) / SCORES_PER_BATCH),
            )
            landmarks = np.concatenate(
                [
                    (chunk @ centres[: len(min_margins)].T).argmax(axis=1)
                    for chunk in chunks
                ]
            )
            landmark_cosines = np.vecdot(unit_vectors, centres[landmarks])

            def compute_bounds(rows: slice, cells: np.ndarray) -> np.ndarray:
                has_centre = cells < len(centres)
                row_landmarks = landmarks[rows]
                regular_cells = cells[has_centre]
                landmark_centre_cosines = (centres @ centres[regular_cells].T)[
                    row_landmarks
                ]
                margins = min_margins[:, regular_cells][row_landmarks]
                upper_bounds = np.full(
                    (len(row_landmarks), len(cells)), _BOUND_TOLERANCE
                )
                upper_bounds[:, has_centre] = _compute_cosine_upper_bounds(
                    unit_vectors[rows] @ centres[regular_cells].T,
                    landmark_cosines[rows],
                    landmark_centre_cosines,
                    radii[regular_cells],
                    margins,
                )
                upper_bounds[is_zero[rows]] = -np.inf
                return upper_bounds

            return compute_bounds

        return make_bounds_fn

    def _visit(
        self,
        routed_queries: DataFrame,
        members: DataFrame,
        layout: ShardLayout,
        skip_own_id: bool,
    ) -> DataFrame:
        """Return each query's top matches per shard block, searching only the cells it is routed to.

        Exact search returns only the last of the ``n_found`` matches in each block. Results for zero
        queries are already final, so they are returned in full with ``n_found`` set to 0.
        """
        capacity = layout.capacity
        pairs_scored = self.pairs_scored
        is_exact = not self._recall
        shard_queries = routed_queries.selectExpr("*", "explode(districts) AS district")
        batch_counts = shard_queries.groupBy("district").agg(
            F.expr(f"ceil({_QUERY_LOAD_EXPR} / {capacity}) AS lanes")
        )
        # Safe to broadcast: one row per shard or cell, so both tables are smaller than the centres.
        shard_metadata = F.broadcast(
            batch_counts.join(self.spark.createDataFrame(layout.table()), "district")
        )
        cell_lookup = F.broadcast(self.spark.createDataFrame(layout.addresses()))

        replicated_queries = shard_queries.join(shard_metadata, "district").selectExpr(
            *("query_id", "vector", "depth", "district"),
            "substring(cells, first_byte + 1, n_bytes) AS cells",
            "explode(sequence(0L, blocks - 1)) AS block",
            "pmod(xxhash64(query_id), lanes) AS lane",
        )
        replicated_members = (
            members.join(cell_lookup, "cell")
            .join(shard_metadata, "district")
            .selectExpr(
                *("id", "vector", "bit", "district"),
                f"cell = {len(layout.sizes) + _SMALLEST_IDS_CELL} AS is_final",
                "pmod(xxhash64(id), blocks) AS block",
                "explode(sequence(0L, lanes - 1)) AS lane",
            )
        )

        def search_group(queries: pa.Table, block: pa.Table) -> pa.Table:
            if not len(queries) or not len(block):
                return _SHARD_MATCH_ARROW_SCHEMA.empty_table()
            last_match_only = is_exact and not block["is_final"][0].as_py()
            return pa.concat_tables(
                search_shard(
                    queries, block, skip_own_id, pairs_scored.add, last_match_only
                )
            )

        group_keys = ["district", "block", "lane"]
        groups = [
            repartition_for_fanout(df, *group_keys).groupBy(*group_keys)
            for df in (replicated_queries, replicated_members)
        ]
        return (
            groups[0].cogroup(groups[1]).applyInArrow(search_group, SHARD_MATCH_SCHEMA)
        )


def _split_batches(
    batches: Iterator[pa.RecordBatch], n_cells: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks to limit the memory used by their cosines to all centres."""
    chunk_size = max(1, SCORES_PER_BATCH // n_cells)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield batch.slice(start, chunk_size)


def _match_block(
    queries: pa.RecordBatch, block: pa.RecordBatch, skip_own_id: bool
) -> pa.Table:
    block = block.sort_by("id")
    match_batches = iter_top_k_batches(
        queries, block["id"], normalize_rows(to_matrix(block["vector"])), skip_own_id
    )
    matches = pa.Table.from_batches(match_batches).drop_columns("rank")
    depth = queries["depth"].take(pc.index_in(matches["query_id"], queries["query_id"]))
    return matches.append_column("depth", depth)


def _get_top_matches(matches: DataFrame, max_depth: int) -> DataFrame:
    ranked = top_n_per_group(
        matches, ["query_id"], score_desc_order("similarity", "id"), max_depth
    )
    return ranked.filter("rank <= depth")


def _get_vector_type(df: DataFrame) -> str:
    return df.schema["vector"].dataType.simpleString()


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return table.combine_chunks().to_batches()[0]

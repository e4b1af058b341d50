"""Remove passages that already occur in an earlier document, by compacting a De Bruijn graph.

Every window of k words is an edge, from its first k - 1 words to its last k - 1, and a document is a
walk along edges. The job finds the subgraph that documents share:

1. A window's minimizer is the smallest hash of its half-length n-grams. Equal windows have equal
   minimizers, so windows whose minimizer occurs in only one document are filtered out, at a cost of
   one shuffled row per roughly k / 4 windows.
2. An edge branches if its occurrences differ in their preceding or following edge. An aggregation
   finds these edges, and a join marks them in every walk. Edges are enumerated only where the
   context of their minimizer differs between occurrences; no other edge can branch.
3. Splitting the walks at the branch points yields nonbranching paths. All edges of a path occur in
   the same documents, so a single row represents them.
4. Each occurrence of a path is read from its source offsets and compared by a cryptographic digest
   of its words. All occurrences except those in the earliest document are removed.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.blocks import TextBlocks
from shelfrank.llm.words import WordIndex, as_bytes, concat_ranges, mix64, to_valid_text
from shelfrank.operators.joins import skew_safe_join
from shelfrank.sources.scratch import materialize

# Any odd number works as the base of the rolling hash; this is 2^64 divided by the golden ratio.
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


class _DocumentWalks:
    """A block's documents as graph walks. An edge is identified by its first word's index in the block."""

    def __init__(self, rows: pa.Table, window: int):
        self.window = window
        self.words = WordIndex(as_bytes(rows["text"]))
        self.hashes = self.words.hashes()
        n_words = len(self.hashes)
        self._sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(n_words, _ROLLING_HASH_BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._undo = np.cumprod(
            np.full(n_words, pow(_ROLLING_HASH_BASE, -1, 2**64), np.uint64)
        )

    def hash(self, first: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        """Return a position-independent hash of the words ``first`` to ``stop - 1``."""
        return mix64((self._sums[stop] - self._sums[first]) * self._undo[first])

    def neighbours(
        self, first: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the words before and after each span, or 0 at a document boundary."""
        doc_indices = self.words.owners(first)
        before = np.where(
            first > self.words.first[doc_indices], self.hashes[first - 1], 0
        )
        after = np.where(
            stop < self.words.first[doc_indices + 1],
            self.hashes.take(stop, mode="clip"),
            0,
        )
        return before, after

    def minimizers(self, edges: np.ndarray) -> np.ndarray:
        ngram_size = (self.window + 1) // 2
        n_words = len(self.hashes)
        min_hashes = self.hash(
            slice(0, max(n_words + 1 - ngram_size, 0)), slice(ngram_size, n_words + 1)
        )
        n_covered = 1
        n_ngrams = self.window - ngram_size + 1
        while n_covered < n_ngrams:
            step = min(n_covered, n_ngrams - n_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        return min_hashes[edges]


def _split_consecutive_runs(
    edges: np.ndarray, split_before: np.ndarray | bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Split ascending ``edges`` into consecutive runs and return each run's start index and length."""
    run_starts = np.flatnonzero((np.diff(edges, prepend=-2) != 1) | split_before)
    return run_starts, np.diff(run_starts, append=len(edges))


def _expand_edge_runs(runs: pa.Table) -> np.ndarray:
    runs = runs.sort_by("first")
    return concat_ranges(runs["first"].to_numpy(), runs["edges"].to_numpy())


def _compute_minimizer_runs(window: int, rows: pa.Table) -> pa.Table:
    walks = _DocumentWalks(rows, window)
    words = walks.words
    edges = concat_ranges(words.first[:-1], np.maximum(words.counts - window + 1, 0))
    minimizers = walks.minimizers(edges)
    run_starts, run_lengths = _split_consecutive_runs(
        edges, minimizers != np.roll(minimizers, 1)
    )
    first = edges[run_starts]
    stop = edges[run_starts] + run_lengths + window - 1
    before, after = walks.neighbours(first, stop)
    context_hashes = mix64(walks.hash(first, stop) ^ before) ^ after
    return pa.table(
        {
            "minimizer": minimizers[run_starts].view(np.int64),
            "setting": context_hashes.view(np.int64),
            "id": rows["id"].take(words.owners(first)),
            "first": first,
            "edges": run_lengths,
        }
    )


def _hash_edges(window: int, rows: pa.Table, runs: pa.Table) -> pa.Table:
    walks = _DocumentWalks(rows, window)
    first = _expand_edge_runs(runs)
    hashes = [
        walks.hash(first, first + window),
        *walks.neighbours(first, first + window),
    ]
    return pa.table(
        [*(column.view(np.int64) for column in hashes), first],
        ["edge", "way_in", "way_out", "first"],
    )


def _build_paths(window: int, rows: pa.Table, marks: pa.Table) -> pa.Table:
    """Build nonbranching paths from ``marks``: runs of shared edges, and branch points as empty runs."""
    words = WordIndex(as_bytes(rows["text"]))
    edges = _expand_edge_runs(marks)
    branch_points = marks.filter(pc.field("edges") == 0)["first"].to_numpy()
    run_starts, run_lengths = _split_consecutive_runs(
        edges, np.isin(edges, branch_points)
    )
    first = edges[run_starts]
    starts, ends = words.extent(first, first + run_lengths + window - 1)
    digests = [
        hashlib.blake2b(
            b" ".join(words.data[start:end].split()), digest_size=16
        ).digest()
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    ids = rows["id"].take(words.owners(first))
    return pa.table(
        {
            "digest": pa.array(digests, pa.binary()),
            "id": ids,
            "first": first,
            "edges": run_lengths,
        }
    )


def _remove_repeated_spans(window: int, rows: pa.Table, repeats: pa.Table) -> pa.Table:
    texts = as_bytes(rows["text"])
    words = WordIndex(texts)
    edges = _expand_edge_runs(repeats)
    run_starts, run_lengths = _split_consecutive_runs(edges)
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[concat_ranges(edges[run_starts], run_lengths + window - 1)] = True
    repeated_words = np.flatnonzero(is_repeated)
    run_starts, run_lengths = _split_consecutive_runs(
        repeated_words, np.isin(repeated_words, words.first)
    )
    first = repeated_words[run_starts]
    doc_indices = words.owners(repeated_words[run_starts])
    starts, ends = (
        offset - words.text_starts[doc_indices]
        for offset in words.extent(first, first + run_lengths)
    )
    boundaries: list[list[int]] = [[0] for _ in texts]
    removed_spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    for doc, start, end, word, length in zip(
        doc_indices, starts, ends, first - words.first[doc_indices], run_lengths
    ):
        boundaries[doc] += [start, end]
        removed_spans[doc].append((word, word + length))
    cleaned_texts = [
        b"".join(
            text[start:end] for start, end in zip(offsets[::2], [*offsets[1::2], None])
        )
        for text, offsets in zip(texts, boundaries)
    ]
    return pa.table(
        {
            "id": rows["id"],
            "text": pa.array(cleaned_texts, pa.string()),
            "n_words": words.counts,
            "n_removed": np.bincount(doc_indices, run_lengths, len(texts)).astype(
                np.int64
            ),
            "removed": pa.array(
                removed_spans,
                pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
            ),
        }
    )


def _find_shared_runs(blocks: TextBlocks, window: int) -> DataFrame:
    """Return the edge runs whose minimizer occurs in multiple documents, with a ``may_branch`` flag."""
    schema = "minimizer bigint, setting bigint, id bigint, first bigint, edges bigint"
    runs = blocks.map(partial(_compute_minimizer_runs, window), schema)
    minimizers = runs.groupBy("minimizer").agg(
        F.expr("min(id) < max(id) AS is_shared"),
        F.expr("min(setting) < max(setting) AS may_branch"),
    )
    shared_runs = skew_safe_join(
        runs, minimizers.filter("is_shared").drop("is_shared"), "minimizer"
    )
    return materialize(shared_runs.select("block", "first", "edges", "may_branch"))


def _find_branch_points(blocks: TextBlocks, runs: DataFrame, window: int) -> DataFrame:
    """Return the positions ``(block, first)`` before which a walk is split because the graph branches."""
    schema = "edge bigint, way_in bigint, way_out bigint, first bigint"
    edges = blocks.map_with(runs, partial(_hash_edges, window), schema)
    branch_flags = edges.groupBy("edge").agg(
        F.expr("min(way_in) < max(way_in) AS merges"),
        F.expr("min(way_out) < max(way_out) AS forks"),
    )
    branching_edges = skew_safe_join(
        edges, branch_flags.filter("merges OR forks"), "edge"
    )
    positions_sql = (
        "explode(array(if(merges, first, NULL), if(forks, first + 1, NULL))) AS first"
    )
    return branching_edges.selectExpr("block", positions_sql).filter(
        "first IS NOT NULL"
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are compared exactly, whitespace between them is ignored, and matches are computed on the
    original input. Returns each row's id, the remaining ``text`` (including the whitespace around each
    removed span), ``n_words``, ``n_removed`` and the ``removed`` word ranges (zero-based, end-exclusive).

    Null text is treated as empty. Repeats within a document, or between rows with the same id, are
    kept. A row with a null id is neither earlier nor later than any other. Extra columns are ignored,
    and empty input returns no rows. ``block_bytes`` limits how much text a task holds in memory at once,
    unless a single text is larger; it does not affect the result.
    """
    if window < 2:
        raise ValueError("window must be at least 2 words")
    rows = docs.select(
        F.col(id_col).cast("bigint").alias("id"), to_valid_text(text_col).alias("text")
    )
    blocks = TextBlocks(rows, block_bytes)
    shared_runs = _find_shared_runs(blocks, window)
    branch_points = _find_branch_points(
        blocks, shared_runs.filter("may_branch"), window
    )
    marks = shared_runs.drop("may_branch").unionByName(
        branch_points.selectExpr("*", "0L AS edges")
    )
    schema = "digest binary, id bigint, first bigint, edges bigint"
    paths = materialize(blocks.map_with(marks, partial(_build_paths, window), schema))
    sources = paths.groupBy("digest").agg(
        F.expr("min(id) AS source_id"), F.expr("max(id) AS last_id")
    )
    shared_paths = skew_safe_join(
        paths, sources.filter("source_id < last_id").drop("last_id"), "digest"
    )
    repeats = shared_paths.filter("source_id < id").select("block", "first", "edges")
    schema = (
        "id bigint, text string, n_words bigint, n_removed bigint, "
        "removed array<struct<start: bigint, end: bigint>>"
    )
    cleaned = blocks.map_with(repeats, partial(_remove_repeated_spans, window), schema)
    return cleaned.drop("block").withColumnRenamed("id", id_col)

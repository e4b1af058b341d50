"""Exact nearest-neighbour search over a vector set known to fit in a broadcast."""

from __future__ import annotations

from collections.abc import Iterator
from threading import Lock

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.matrices import (
    DEDUP_DECIMALS,
    iter_top_k_batches,
    to_matrix,
    normalize_rows,
)
from shelfrank.operators.nearest.base import (
    MATCH_SCHEMA,
    MAX_SHORT_LIST_LENGTH,
    VectorIndex,
)
from shelfrank.session import get_task_count


class BroadcastIndex(VectorIndex):
    """Index that broadcasts all vectors, so each task computes the final top-k for its query partition."""

    def __init__(self, vectors: DataFrame, size: int):
        super().__init__(vectors, size)
        self._shared, self._building = None, Lock()

    def prepare(self) -> None:
        with self._building:
            if self.size and self._shared is None:
                self._shared = self._broadcast()

    def _broadcast(self) -> Broadcast:
        table = self.vectors.toArrow().sort_by("id")
        unit_vectors = normalize_rows(to_matrix(table["vector"]))
        dedup_keys = pd.Series(
            [row.tobytes() for row in unit_vectors.round(DEDUP_DECIMALS)]
        )
        duplicate_ranks = (
            dedup_keys.groupby(dedup_keys, sort=False).cumcount().to_numpy()
        )
        return self.spark.sparkContext.broadcast(
            (table["id"].combine_chunks(), unit_vectors, duplicate_ranks)
        )

    def _search(
        self, queries: DataFrame, skip_own_id: bool, is_stored: bool
    ) -> DataFrame:
        self.prepare()
        index_broadcast = self._shared

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ids, unit_vectors, duplicate_ranks = index_broadcast.value
            for batch in batches:
                depth = batch["depth"].to_numpy()
                for depth_mask in filter(
                    np.any,
                    (depth <= MAX_SHORT_LIST_LENGTH, depth > MAX_SHORT_LIST_LENGTH),
                ):
                    # Ties are broken by smallest id, so later duplicates of a vector cannot reach the top-k.
                    is_candidate = duplicate_ranks <= depth[depth_mask].max()
                    candidates = (
                        unit_vectors
                        if is_candidate.all()
                        else unit_vectors[is_candidate]
                    )
                    yield from iter_top_k_batches(
                        batch.filter(depth_mask),
                        ids.filter(is_candidate),
                        candidates,
                        skip_own_id,
                    )

        partitioned_queries = queries.repartition(
            get_task_count(self.spark), F.xxhash64("query_id")
        )
        return partitioned_queries.mapInArrow(search_partition, MATCH_SCHEMA)

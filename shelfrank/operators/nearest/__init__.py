"""Nearest-neighbour search by cosine similarity, without materializing all pairs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from shelfrank.operators.nearest.base import VectorIndex
from shelfrank.operators.nearest.broadcast import BroadcastIndex
from shelfrank.operators.nearest.cells import CellIndex
from shelfrank.session import max_broadcast_bytes
from shelfrank.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

APPROXIMATE_RECALL = 0.98


def build_index(
    vectors: DataFrame, key: str, vector_expr: str, recall: float | None = None
) -> VectorIndex:
    """Index finite vectors of equal dimension by a unique string key.

    Search is exact by default, using ``BroadcastIndex`` if the vectors' measured size fits the broadcast
    limit and ``CellIndex`` otherwise. With ``recall``, search is approximate and probes only as many
    cells as are needed to reach that recall.
    """
    materialized, metrics = materialize_with_metrics(
        vectors.selectExpr(f"{key} AS id", f"{vector_expr} AS vector"),
        size="count(*)",
        width="max(size(vector))",
        bytes="sum(8L * size(vector) + octet_length(id))",
    )
    n_vectors = metrics["size"]
    use_broadcast = not n_vectors or (
        not recall
        and metrics["bytes"] <= max_broadcast_bytes(materialized.sparkSession)
    )
    log.info(
        "Indexing %d vectors by %s",
        n_vectors,
        "broadcast" if use_broadcast else "cells",
    )
    return (
        BroadcastIndex(materialized, n_vectors)
        if use_broadcast
        else CellIndex(materialized, n_vectors, metrics["width"], recall)
    )

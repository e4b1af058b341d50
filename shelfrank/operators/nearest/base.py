"""Base class for nearest-neighbour indexes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from shelfrank.operators.joins import skew_safe_join

MATCH_SCHEMA = "query_id string, id string, similarity double, rank int"
# Queries for longer lists run separately, so that an occasional deep query does not slow down the rest.
MAX_SHORT_LIST_LENGTH = 1000


class VectorIndex(ABC):
    """A searchable table ``vectors(id, vector)`` with ``size`` rows.

    Searches return ``(query_id, id, similarity, rank)`` rows. ``similarity`` is the cosine similarity,
    or 0 if either vector is zero. Ranks start at 1 and are ordered by descending similarity at nine
    decimal places, with ties broken by the smallest id.
    """

    def __init__(self, vectors: DataFrame, size: int):
        self.vectors = vectors
        self.size = size
        self.spark = vectors.sparkSession

    def prepare(self) -> None:
        """Eagerly build any lazily initialized search state, so that it persists across micro-batches."""

    def search(
        self, queries: DataFrame, skip_own_id: bool = True, is_stored: bool = False
    ) -> DataFrame:
        """Return the top ``depth`` matches for each row of ``queries(query_id, vector, depth)``.

        Set ``is_stored`` if the queries are cheap to read repeatedly and do not need to be materialized.
        """
        if not self.size:
            return self.spark.createDataFrame([], MATCH_SCHEMA)
        return self._search(self._bounded(queries), skip_own_id, is_stored)

    def neighbours(self, depth: int) -> DataFrame:
        """Return the ``depth`` nearest neighbours of every indexed vector, excluding self-matches."""
        queries = self.vectors.selectExpr(
            "id AS query_id", "vector", f"{depth} AS depth"
        )
        return self.search(queries, is_stored=True)

    def neighbours_of(self, query_ids: DataFrame) -> DataFrame:
        """Return the nearest neighbours for distinct ``query_ids(id, depth)``, excluding self-matches.

        Ids that are not in the index produce no rows.
        """
        return self.search(self._as_queries(query_ids))

    def neighbours_among(
        self, query_ids: DataFrame, candidate_ids: DataFrame, n_candidates: int
    ) -> DataFrame:
        """Filter ``neighbours_of`` to matches in ``candidate_ids(id)``, which has ``n_candidates`` rows."""
        candidates = skew_safe_join(
            self.vectors, candidate_ids, "id", "left_semi", n_candidates
        )
        matches = self._search_for(
            self._as_queries(query_ids), candidates, n_candidates
        )
        return skew_safe_join(
            matches, candidate_ids, "id", "left_semi", n_candidates
        ).select(*matches.columns)

    def _as_queries(self, query_ids: DataFrame) -> DataFrame:
        return self.vectors.join(query_ids, "id").withColumnRenamed("id", "query_id")

    def _bounded(self, queries: DataFrame) -> DataFrame:
        return queries.filter("depth > 0").selectExpr(
            "query_id", "vector", f"bigint(least(depth, {self.size})) AS depth"
        )

    def _search_for(
        self, queries: DataFrame, candidates: DataFrame, n_candidates: int
    ) -> DataFrame:
        """Run ``search``. Subclasses may skip queries whose results contain none of the ``candidates``."""
        return self.search(queries)

    @abstractmethod
    def _search(
        self, queries: DataFrame, skip_own_id: bool, is_stored: bool
    ) -> DataFrame: ...

"""Exact deduplication against a persistent index of text digests, using only Spark SQL."""

from __future__ import annotations

import json
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.selection import select_kept_rows, row_key
from shelfrank.operators.joins import skew_safe_join
from shelfrank.session import get_task_count
from shelfrank.sources.files import HadoopFolder
from shelfrank.sources.scratch import materialize

_LAYOUT_FILE = "_layout.json"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 of the text after ASCII lowercasing, treating null as empty."""
    lowercased = F.translate(
        text.cast("string"), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.unhex(F.sha2(F.coalesce(lowercased, F.lit("")), 256))


class DigestIndex:
    """Index of all ingested text digests, in a Parquet table at ``path`` bucketed and sorted by digest.

    Documents are ingested in named batches (deliveries), one at a time. Each batch is sort-merge
    anti-joined with the index, without shuffling the index, and its new digests are appended. The first
    batch to contain a text keeps it; within a batch, the row with the largest id is kept, with null ids
    sorting lowest. Only one of a set of identical rows is kept. Null and empty texts are equal.
    Ingestion is idempotent: rerunning a batch under the same name, even after a crash, returns the same
    result and adds no duplicate digests. The full text is hashed, other columns are ignored, and an
    empty batch adds nothing.

    ``buckets`` (default: the number of shuffle partitions) only applies when the index is created.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        folder = HadoopFolder(spark, path)
        if not folder.exists(_LAYOUT_FILE):
            folder.create_text(
                _LAYOUT_FILE, json.dumps({"buckets": buckets or get_task_count(spark)})
            )
        self._spark, self._path = spark, folder.address()
        self._buckets = json.loads(folder.read_text(_LAYOUT_FILE))["buckets"]

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        """Temporarily register an external table so Spark sees the bucketing. Dropping it keeps the files."""
        table_name = f"shelfrank_digests_{uuid.uuid4().hex}"
        location = self._path.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} (digest binary, keep_id bigint, delivery string) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def entries(self) -> DataFrame:
        """Return ``(digest, keep_id, delivery)`` for every distinct text."""
        with self._as_table() as table:
            return self._spark.table(table)

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index. Only ``df`` is shuffled."""
        indexed_digests = self.entries().select("digest").hint("merge")
        return df.repartition(self._buckets, "digest").join(
            indexed_digests, "digest", "left_anti"
        )

    def add(
        self,
        docs: DataFrame,
        delivery: str,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Ingest a batch and return the deduplication decision for each row.

        The columns are the id, ``keep_id`` (the document retained for this text, possibly from an earlier
        batch), ``group_size`` (the number of rows in this batch with this text), ``kept`` and ``digest``.
        """
        decisions = self._enter(docs, delivery, id_col, text_col)
        return decisions.select(
            F.col("id").alias(id_col), "keep_id", "group_size", "kept", "digest"
        )

    def deduplicate(
        self,
        docs: DataFrame,
        delivery: str,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Ingest a batch and return its retained rows unchanged."""
        return select_kept_rows(
            docs,
            row_key(id_col, text_col),
            self._enter(docs, delivery, id_col, text_col),
        )

    def _enter(
        self, docs: DataFrame, delivery: str, id_col: str, text_col: str
    ) -> DataFrame:
        hashed_df = materialize(
            docs.select(
                F.col(id_col).cast("bigint").alias("id"),
                row_key(id_col, text_col),
                F.monotonically_increasing_id().alias("serial"),
                text_digest(F.col(text_col)).alias("digest"),
            )
        )
        digest_groups = materialize(
            hashed_df.groupBy("digest").agg(
                F.expr("max(struct(id, row_key, serial)) AS best"),
                F.expr("count(*) AS group_size"),
            )
        )
        # Materialize the new entries first so that a retried append never reads its own output.
        new_entries = materialize(
            self.unknown(digest_groups.selectExpr("digest", "best.id AS keep_id"))
        )
        new_entries = new_entries.withColumn("delivery", F.lit(delivery)).repartition(
            self._buckets, "digest"
        )
        with self._as_table() as table:
            new_entries.write.insertInto(table)
        indexed_groups = digest_groups.join(self.entries().hint("merge"), "digest")
        is_kept = (F.col("delivery") == delivery) & F.expr("serial = best.serial")
        return skew_safe_join(hashed_df, indexed_groups, "digest", "left").withColumn(
            "kept", is_kept
        )

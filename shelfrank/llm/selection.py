"""Filter full documents using keep/drop decisions computed on a narrow projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import skew_safe_join
from shelfrank.sources.scratch import materialize_with_metrics


def row_key(id_col: str, text_col: str) -> Column:
    """Build a key from the id and a text hash, to distinguish documents with null or duplicate ids."""
    return F.concat_ws(":", F.col(id_col).cast("string"), F.xxhash64(text_col)).alias(
        "row_key"
    )


def select_kept_rows(docs: DataFrame, key: Column, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per kept ``key``. ``decisions`` has ``(row_key, kept)`` for each row.

    Only dropped or duplicate keys are joined to the documents. They are broadcast if their count is
    small, which avoids shuffling the text; otherwise a shuffle join is used.
    """
    key_stats = decisions.groupBy("row_key").agg(
        F.expr("count(*) AS rows"), F.expr("max(kept) AS kept")
    )
    flagged_keys, metrics = materialize_with_metrics(
        key_stats.filter("rows > 1 OR NOT kept"), n="count(*)", kept="count_if(kept)"
    )
    keyed_docs = docs.select(F.struct("*").alias("doc"), key)
    kept_docs = skew_safe_join(
        keyed_docs, flagged_keys.select("row_key"), "row_key", "left_anti", metrics["n"]
    )
    if metrics["kept"]:
        duplicate_keys = flagged_keys.filter("kept").select("row_key")
        duplicate_docs = skew_safe_join(
            keyed_docs, duplicate_keys, "row_key", "left_semi", metrics["kept"]
        )
        kept_docs = kept_docs.unionByName(duplicate_docs.dropDuplicates(["row_key"]))
    return kept_docs.select("doc.*")

"""Near-duplicate detection: group documents whose SimHash fingerprints are close in Hamming distance."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.components import connected_components
from shelfrank.llm.pigeonhole import FINGERPRINT_BITS, find_hamming_edges
from shelfrank.llm.selection import select_kept_rows, row_key
from shelfrank.llm.words import as_bytes
from shelfrank.operators.joins import skew_safe_join
from shelfrank.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def simhash_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the word shingles, counting
    duplicates, after ASCII lowercasing. A text with fewer than ``shingle_words`` words forms a single
    shingle; null text or text without words returns 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in as_bytes(texts)],
            pa.int64(),
        )

    return F.arrow_udf(fingerprint_batch, "bigint")(text.cast("string"))


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``id``, ``row_key``, ``fingerprint`` and group representative (``leader``)."""
    simhash = simhash_fingerprint(F.col(text_col), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col), simhash)
    )
    components = connected_components(
        find_hamming_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labelled_df = skew_safe_join(fingerprints, components, "fingerprint", "left")
    labelled_df = materialize(
        labelled_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives = labelled_df.groupBy("root").agg(
        F.expr("min(struct(id IS NULL, id, row_key)) AS leader")
    )
    return skew_safe_join(labelled_df, representatives, "root", "left")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its group.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is a group. Exact duplicates share one fingerprint, so they add no comparisons.
    Null and empty texts have fingerprint 0 and are linked like any other. ``component_id`` is null only
    if all ids in the group are null. Duplicate rows each produce an output row. Texts are not truncated,
    extra columns are ignored, and empty input returns no rows.
    """
    grouped = _with_group_representatives(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return grouped.select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest id, from each of the ``near_duplicate_groups``."""
    grouped = _with_group_representatives(
        docs, shingle_words, max_distance, id_col, text_col
    )
    decisions = grouped.selectExpr("row_key", "row_key = leader.row_key AS kept")
    return select_kept_rows(docs, row_key(id_col, text_col), decisions)

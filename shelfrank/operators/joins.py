"""Join helpers that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.session import max_broadcast_bytes

# Conservative size estimate for an id, a few numeric columns and their hash table entry.
_NARROW_ROW_BYTES = 256


def can_broadcast(spark: SparkSession, n_rows: int) -> bool:
    """Return whether ``n_rows`` narrow rows (an id and a few numbers) fit within the broadcast limit."""
    return n_rows <= max_broadcast_bytes(spark) // _NARROW_ROW_BYTES


def skew_safe_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    table_rows: int | None = None,
) -> DataFrame:
    """Equi-join ``df``, whose join keys may be heavily skewed, with ``table``.

    ``table_rows`` is an upper bound on the row count of a narrow ``table``, which is broadcast if that
    many rows fit. Otherwise Spark picks the join strategy by size, and in a shuffle join, adaptive
    query execution (AQE) splits each skewed partition across tasks. AQE only does this if the join
    shares no shuffle with an upstream or downstream aggregate or window; adding a hash of the key
    to the join keys guarantees that.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if table_rows is not None and can_broadcast(df.sparkSession, table_rows):
        return df.join(F.broadcast(table), keys, how)
    key_hash = f"hash(cast({keys[0]} AS string))"
    df = df.selectExpr("*", f"{key_hash} AS _hash")
    table = table.selectExpr("*", f"{key_hash} AS _hash", f"{key_hash} AS _matched")
    if how != "inner":
        return df.join(table, [*keys, "_hash"], how).drop("_hash", "_matched")
    # Spark's row estimates ignore explode, so an inner join might broadcast a large exploded left side.
    # A filter that references both sides keeps this a left outer join, which cannot broadcast that side.
    joined = df.join(table, [*keys, "_hash"], "left").filter("_matched <=> _hash")
    return joined.drop("_hash", "_matched")

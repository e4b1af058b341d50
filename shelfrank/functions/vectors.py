"""Vector expressions on array columns. All arithmetic uses double precision."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType

from shelfrank.functions.matrices import (
    from_packed,
    row_cosines,
    row_dots,
    to_lists,
    to_matrix,
    to_packed,
)


def array_literal_sql(values: Iterable[float]) -> str:
    """Return SQL for an array of doubles. A single string parses much faster than one literal per value."""
    return f"cast(split('{','.join(repr(float(value)) for value in values)}', ',') AS array<double>)"


def dot(left: str, right: str) -> Column:
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (sum, x) -> sum + x)"
    )


def l2_normalize(vector: str) -> Column:
    """Scale ``vector`` to unit length. A zero vector is unchanged, so its cosine similarities are 0."""
    return F.expr(
        f"aggregate({vector}, 0D, (sum, x) -> sum + double(x) * x, "
        f"sum -> transform({vector}, x -> if(sum > 0, x / sqrt(sum), 0D)))"
    )


def _apply_batch_udf(
    metric_fn: Callable[[np.ndarray, np.ndarray], np.ndarray], *vectors: str
) -> Column:
    def compute_metric(left: pa.Array, right: pa.Array) -> pa.Array:
        valid_mask = pc.and_(left.is_valid(), right.is_valid()).to_numpy(
            zero_copy_only=False
        )
        values = np.zeros(len(left))
        if num_valid := valid_mask.sum():
            flat_arrays = (
                array.filter(valid_mask).flatten().to_numpy() for array in (left, right)
            )
            values[valid_mask] = metric_fn(
                *(array.reshape(num_valid, -1) for array in flat_arrays)
            )
        return pa.array(values, mask=~valid_mask)

    return F.arrow_udf(compute_metric, DoubleType())(*vectors)


def batched_dot(left: str, right: str) -> Column:
    """Compute ``dot`` with a vectorized Arrow UDF. Returns null if either vector is null.

    Spark interprets higher-order array functions element by element. That is fine once per id, but
    for a table of pairs, batching in NumPy is several times faster.
    """
    return _apply_batch_udf(row_dots, left, right)


def cosine(left: str, right: str) -> Column:
    """Return the cosine similarity of equal-length vectors: 0 for a zero vector, null for a null one."""
    return _apply_batch_udf(row_cosines, left, right)


def pack_vector(vector: str) -> Column:
    """Serialize an array column as float64 bytes."""

    def pack_batch(vectors: pa.Array) -> pa.Array:
        return to_packed(to_matrix(vectors))

    return F.arrow_udf(pack_batch, BinaryType())(vector)


def unpack_vector(packed: str) -> Column:
    def unpack_batch(vectors: pa.Array) -> pa.Array:
        return to_lists(from_packed(vectors))

    return F.arrow_udf(unpack_batch, ArrayType(DoubleType()))(packed)


def is_valid_vector(vector: str, size: int) -> Column:
    """Check whether ``vector`` has exactly ``size`` elements, all finite. Never returns null."""
    # array_contains returns null if it finds no NaN but there is a null element, so this rejects both.
    return F.expr(
        f"""(size({vector}) = {size} AND NOT array_contains({vector}, float('nan'))
        AND array_min({vector}) > float('-inf') AND array_max({vector}) < float('inf')) IS TRUE"""
    )


def is_zero_vector(vector: str) -> Column:
    return F.expr(f"array_min({vector}) = 0 AND array_max({vector}) = 0")

"""Block storage that lets multi-pass operators avoid reshuffling text.

An operator that makes several passes over its texts writes them once to the shared scratch directory
in size-bounded blocks, bucketed by block id. Only the intermediate results for each block are
shuffled between passes. A block's rows are immutable once written, so row positions within a block
remain valid across task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shelfrank.sources.scratch import materialize_bucketed

# A block id is the input partition id shifted left by this many bits, plus the block's index in the partition.
PARTITION_SHIFT = 24
_ROW_BYTES = 64


class TextBlocks:
    """A DataFrame with a ``text`` column, stored in blocks of about ``block_bytes``. Texts are never split."""

    def __init__(self, df: DataFrame, block_bytes: int):
        def assign_block_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_block_id = TaskContext.get().partitionId() << PARTITION_SHIFT
            total_bytes = 0
            for batch in batches:
                row_sizes = (
                    pc.binary_length(batch["text"])
                    .fill_null(0)
                    .to_numpy()
                    .astype(np.int64)
                    + _ROW_BYTES
                )
                offsets = total_bytes + np.cumsum(row_sizes) - row_sizes
                total_bytes += row_sizes.sum()
                block_ids = pa.array(first_block_id + offsets // block_bytes)
                yield batch.append_column("block", block_ids).append_column(
                    "offset", pa.array(offsets)
                )

        schema = df.selectExpr(
            "*", "bigint(NULL) AS block", "bigint(NULL) AS offset"
        ).schema
        self._table = materialize_bucketed(
            df.mapInArrow(assign_block_ids, schema), "block", compression="zstd"
        )

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func(rows)`` to each block and append a ``block`` column to the result."""
        return self._table.groupBy("block").applyInArrow(
            lambda rows: _with_block_id(func(_sort_by_offset(rows)), rows),
            f"{schema}, block bigint",
        )

    def map_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like ``map``, but cogroup with ``other_df`` on ``block`` and call ``func(rows, other_rows)``."""
        cogrouped = self._table.groupBy("block").cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, other_rows: _with_block_id(
                func(_sort_by_offset(rows), other_rows), rows
            ),
            f"{schema}, block bigint",
        )


def _sort_by_offset(rows: pa.Table) -> pa.Table:
    return rows.sort_by("offset") if (np.diff(rows["offset"]) < 0).any() else rows


def _with_block_id(result: pa.Table, rows: pa.Table) -> pa.Table:
    # Arrow's memory pool would otherwise retain the block's working memory, so NumPy could not reuse it.
    pa.default_memory_pool().release_unused()
    return result.append_column("block", pa.repeat(rows["block"][0], len(result)))

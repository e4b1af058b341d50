"""Human-readable recommendation report with one text block per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import on_one_line, six_decimals
from shelfrank.operators.rerank import SCORE_COLUMNS

# User, anchor product, recommendation lines and a separator of 50 equals signs.
_BLOCK_FORMAT = "User: %s\nAnchor product: %s\nHybrid recommendations:\n%s\n" + "=" * 50


def build_report_blocks(recommendations: DataFrame) -> DataFrame:
    """Build ``(user_id, n_products, block)`` from ranked hybrid recommendations with product details.

    Each block is a single value, so it is never split across output files.
    """
    text_columns = map(on_one_line, ("product_id", "product_name", "category"))
    line = F.concat_ws("\t", *text_columns, *map(six_decimals, SCORE_COLUMNS))
    user_lines = (
        recommendations.withColumn("line", line)
        .groupBy("user_id", "anchor_product_id")
        .agg(F.expr("sort_array(collect_list(struct(rank, line))).line AS lines"))
    )
    block = F.format_string(
        _BLOCK_FORMAT,
        on_one_line("user_id"),
        on_one_line("anchor_product_id"),
        F.array_join("lines", "\n"),
    )
    return user_lines.select(
        "user_id", F.expr("size(lines) AS n_products"), block.alias("block")
    )

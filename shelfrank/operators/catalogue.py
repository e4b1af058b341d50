"""Derive the product catalogue and per-product text from reviews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.ordering import add_group_offsets, collect_ordered_lists

TEXT_CHUNK_SIZE = 4096


def product_catalogue(reviews: DataFrame) -> DataFrame:
    """Return each product's name and category (from its first review), mean rating and review count.

    Also supports streaming DataFrames.
    """
    return reviews.groupBy("product_id").agg(
        F.expr("min_by(product_name, review_id) AS product_name"),
        F.expr("min_by(category, review_id) AS category"),
        F.expr("avg(rating) AS avg_rating"),
        F.expr("count(*) AS n_reviews"),
    )


def compute_mean_ratings(reviews: DataFrame) -> DataFrame:
    """Return ``(product_id, avg_rating)``, the only catalogue columns needed for ranking."""
    return reviews.groupBy("product_id").agg(F.expr("avg(rating) AS avg_rating"))


def with_product_details(
    df: DataFrame, catalogue: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join in name, category and ``extra_cols`` after ``product_id``. Truncate ranked lists before calling."""
    detail_cols = ["product_id", "product_name", "category", *extra_cols]
    columns = list(df.columns)
    key_index = columns.index("product_id")
    columns[key_index : key_index + 1] = detail_cols
    return skew_safe_join(df, catalogue.select(*detail_cols), "product_id").select(
        *columns
    )


def build_product_texts(reviews: DataFrame) -> DataFrame:
    """Build each product's full ``text``: its reviews in order, then its category, joined by spaces."""
    review_lists = collect_ordered_lists(
        reviews, "product_id", "review_id", "review_content", ["category"]
    )
    return review_lists.selectExpr(
        "product_id", "concat_ws(' ', items, category) AS text"
    )


def build_product_text_chunks(
    reviews: DataFrame, chunk_size: int = TEXT_CHUNK_SIZE
) -> DataFrame:
    """Return the text of ``build_product_texts`` in chunks of ``chunk_size`` code points.

    Each chunk has a 1-based ``part_no``, ``part_text`` and ``part_length``. Jobs store this form because
    a best seller's text can exceed the size limit of a single value. The full text is never
    materialized: each review is assigned an offset and split across the chunks that it overlaps.
    """
    contents = reviews.selectExpr(
        "product_id", "false AS is_last", "review_id", "review_content || ' ' AS text"
    )
    categories = reviews.groupBy("product_id").agg(
        F.expr("min_by(category, review_id) AS text")
    )
    segments = contents.union(
        categories.filter("text <> ''").selectExpr("product_id", "true", "0L", "text")
    )
    start_expr = f"greatest((part_no - 1) * {chunk_size} - offset, 0)"
    fragment_expr = f"substring(text, int({start_expr}) + 1, int(part_no * {chunk_size} - offset - {start_expr}))"
    sorted_fragments_expr = (
        f"sort_array(collect_list(struct(offset, {fragment_expr} AS own))).own"
    )

    def build_chunks(df: DataFrame) -> DataFrame:
        part_no_expr = f"explode(sequence(offset DIV {chunk_size} + 1, (offset + length - 1) DIV {chunk_size} + 1)) AS part_no"
        by_chunk = df.selectExpr("*", part_no_expr).groupBy("product_id", "part_no")
        return by_chunk.agg(
            F.expr(f"array_join({sorted_fragments_expr}, '') AS part_text")
        )

    offset_dfs = add_group_offsets(
        segments.withColumn("length", F.length("text")),
        "product_id",
        ["is_last", "review_id"],
        "length",
    )
    return reduce(DataFrame.union, map(build_chunks, offset_dfs)).withColumn(
        "part_length", F.length("part_text")
    )


def find_catalogue_conflicts(reviews: DataFrame) -> DataFrame:
    """Return the first and most frequent value of each product field that differs between reviews."""
    value_counts = (
        reviews.selectExpr(
            "product_id",
            "review_id",
            "stack(2, 'product_name', product_name, 'category', category) AS (field, value)",
        )
        .groupBy("product_id", "field", "value")
        .agg(F.expr("count(*) AS n_rows"), F.expr("min(review_id) AS first_id"))
    )
    summary = value_counts.groupBy("product_id", "field").agg(
        F.expr("count(*) AS n_values"),
        F.expr("min_by(value, first_id) AS first_value"),
        F.expr("min_by(value, struct(-n_rows, value)) AS usual_value"),
        F.expr("sum(n_rows) - min_by(n_rows, first_id) AS n_differing"),
    )
    return summary.filter("n_values > 1")

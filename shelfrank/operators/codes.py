"""Dense integer codes for user and product ids, for models that look up rows by index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.ordering import add_large_group_positions


def _distinct_ids(reviews: DataFrame) -> DataFrame:
    unpivot_expr = "stack(2, 'user', user_id, 'product', product_id) AS (kind, id)"
    return reviews.selectExpr(unpivot_expr).distinct()


def _assign_codes(ids: DataFrame) -> DataFrame:
    with_positions = add_large_group_positions(ids, ["kind"], ["id"], n_groups=2)
    return with_positions.selectExpr("kind", "id", "position - 1 AS code")


def id_codes(reviews: DataFrame) -> DataFrame:
    """Return ``(kind, id, code)``, with the ids of each kind numbered from 0 in sorted order."""
    return _assign_codes(_distinct_ids(reviews))


def build_new_id_codes(codes: DataFrame, reviews: DataFrame) -> DataFrame:
    """Assign codes to the ids in ``reviews`` that are missing from ``codes``, continuing its numbering."""
    offsets = codes.groupBy("kind").agg(F.expr("max(code) + 1 AS n_taken"))
    new_codes = _assign_codes(
        _distinct_ids(reviews).join(codes, ["kind", "id"], "left_anti")
    )
    return skew_safe_join(new_codes, offsets, "kind", "left", table_rows=2).selectExpr(
        "kind", "id", "code + coalesce(n_taken, 0) AS code"
    )


def with_id_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the codes of each row's user and product as ``user_idx`` and ``item_idx``."""
    user_codes = codes.filter("kind = 'user'").selectExpr(
        "id AS user_id", "code AS user_idx"
    )
    product_codes = codes.filter("kind = 'product'").selectExpr(
        "id AS product_id", "code AS item_idx"
    )
    return skew_safe_join(
        skew_safe_join(df, user_codes, "user_id"), product_codes, "product_id"
    )

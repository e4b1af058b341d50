"""Validate and cast raw review rows, and report why rows are rejected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.parsing import is_number, parse_count
from shelfrank.operators.ordering import add_global_position

# The columns that every review export must have.
REQUIRED_COLUMNS = (
    "user_id",
    "product_id",
    "rating",
    "review_content",
    "product_name",
    "category",
)
_TEXT_COLUMNS = ("review_content", "product_name", "category")


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"The input lacks required columns: {', '.join(missing)}")
        self.missing = list(missing)


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> None:
    present = set(df.columns)
    if missing := [name for name in required if name not in present]:
        raise MissingColumnsError(missing)


def rejection_reason() -> Column:
    """Return the reason a raw row fails validation, or null if it is valid."""
    basic_checks = F.expr("""CASE
            WHEN coalesce(string(user_id), '') = '' THEN 'missing_user'
            WHEN coalesce(string(product_id), '') = '' THEN 'missing_product'
            WHEN contains(string(user_id), ',') THEN 'several_users'
            WHEN coalesce(trim(string(rating)), '') = '' THEN 'missing_rating'
        END""")
    return F.coalesce(basic_checks, F.when(~is_number("string(rating)"), "bad_rating"))


def clean_reviews(raw: DataFrame, literal_k: bool = False) -> DataFrame:
    """Keep the rows with a single user, a product and a numeric rating, and cast their columns.

    Ids are preserved verbatim, null text becomes '', ratings are not range-checked, and other
    columns pass through. ``rating_count`` is optional; see ``parse_count`` for ``literal_k``.
    """
    require_columns(raw)
    typed_cols = {
        "user_id": F.expr("string(user_id)"),
        "product_id": F.expr("string(product_id)"),
        "rating": F.expr("try_cast(rating AS double)"),
        **{name: F.expr(f"coalesce(string({name}), '')") for name in _TEXT_COLUMNS},
    }
    count_type = dict(raw.dtypes).get("rating_count")
    if count_type == "string":
        typed_cols["rating_count"] = parse_count("rating_count", literal_k)
    elif count_type:
        typed_cols["rating_count"] = F.expr("try_cast(rating_count AS double)")
    # Unlike ``rejection_reason``, a plain conjunction allows predicate pushdown into the scan.
    has_valid_ids = "string(user_id) <> '' AND string(product_id) <> '' AND string(user_id) NOT LIKE '%,%'"
    return (
        raw.filter(has_valid_ids)
        .filter(is_number("string(rating)"))
        .withColumns(typed_cols)
    )


def get_rejected_reviews(raw: DataFrame) -> DataFrame:
    """Return the raw rows that ``clean_reviews`` drops, with all their columns and a ``reason``."""
    require_columns(raw)
    return raw.withColumn("reason", rejection_reason()).filter("reason IS NOT NULL")


def with_review_ids(raw: DataFrame) -> DataFrame:
    """Cast ``review_id`` to bigint. A null or non-integer id raises an error when it is evaluated.

    If the column is missing, rows are numbered by content hash, so ids do not depend on row order.
    """
    require_columns(raw)
    if id_type := dict(raw.dtypes).get("review_id"):
        id_expr = (
            "review_id"
            if id_type == "bigint"
            else "try_cast(string(review_id) AS bigint)"
        )
        error_expr = "raise_error('review_id must be a whole number: ' || coalesce(string(review_id), 'null'))"
        return raw.withColumn("review_id", F.expr(f"coalesce({id_expr}, {error_expr})"))
    hashed = raw.selectExpr("struct(*) AS review", "md5(to_json(struct(*))) AS digest")
    return add_global_position(hashed, ["digest"]).selectExpr(
        "position AS review_id", "review.*"
    )


def profile_rating_counts(raw: DataFrame) -> DataFrame:
    """Count each distinct ``rating_count`` string and parse it both with and without ``literal_k``."""
    by_raw_count = raw.groupBy(F.expr("coalesce(rating_count, '') AS raw_count"))
    return by_raw_count.agg(F.expr("count(*) AS n_rows")).withColumns(
        {
            "rating_count": parse_count("raw_count"),
            "literal_count": parse_count("raw_count", literal_k=True),
        }
    )

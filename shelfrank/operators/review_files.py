"""Parse and validate review exports delivered as whole CSV files, each with its own header.

Each file is one ``(file_id, file_name, csv_text)`` row. Its task only finds the record boundaries;
the records are then shuffled so that a very large file is parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.csv_text import (
    parse_csv_fields,
    extract_csv_header,
    split_csv_records,
    has_runaway_quote,
    has_unclosed_quote,
)
from shelfrank.operators.cleaning import (
    REQUIRED_COLUMNS,
    clean_reviews,
    rejection_reason,
)
from shelfrank.operators.joins import skew_safe_join
from shelfrank.session import repartition_for_fanout

REVIEW_COLUMNS = (*REQUIRED_COLUMNS, "rating_count")


def _with_header(files: DataFrame) -> DataFrame:
    required_sql = ", ".join(f"'{name}'" for name in REQUIRED_COLUMNS)
    return (
        files.withColumn("header_line", extract_csv_header("coalesce(csv_text, '')"))
        .withColumn("header", parse_csv_fields("header_line"))
        .selectExpr(
            "*", f"array_except(array({required_sql}), header) AS missing_columns"
        )
    )


def parse_file_records(files: DataFrame) -> DataFrame:
    """Return one row per record with its raw text, review fields and rejection ``reason``, if any."""
    records = _with_header(files).select(
        "file_id",
        "header",
        F.expr("size(missing_columns) > 0 AS is_refused"),
        F.posexplode(split_csv_records("csv_text")).alias("record_no", "record"),
    )
    return _validate_records(
        repartition_for_fanout(records.filter("record_no > 0"), "file_id", "record_no")
    )


def validate_split_records(
    headers: DataFrame, records: DataFrame, n_files: int
) -> DataFrame:
    """Like ``parse_file_records``, for files already split into ``records(file_id, record_no, record)``.

    ``headers`` holds at most ``n_files`` files; their ``csv_text`` only needs the header record.
    """
    schemas = _with_header(headers).selectExpr(
        "file_id", "header", "size(missing_columns) > 0 AS is_refused"
    )
    return _validate_records(
        skew_safe_join(
            records.filter("record_no > 0"), schemas, "file_id", table_rows=n_files
        )
    )


def _validate_records(records: DataFrame) -> DataFrame:
    parsed = records.withColumns(
        {"fields": parse_csv_fields("record"), "record_no": F.expr("bigint(record_no)")}
    )
    field_exprs = [
        f"get(fields, int(array_position(header, '{name}')) - 1) AS {name}"
        for name in REVIEW_COLUMNS
    ]
    reason = (
        F.when(
            has_unclosed_quote("record") | has_runaway_quote("record"), "unclosed_quote"
        )
        .when(F.expr("size(fields) <> size(header)"), "field_count")
        .when(F.col("is_refused"), "missing_columns")
        .otherwise(rejection_reason())
    )
    validated = parsed.selectExpr("*", *field_exprs).withColumn("reason", reason)
    return validated.select("file_id", "record_no", "record", *REVIEW_COLUMNS, "reason")


def get_valid_reviews(records: DataFrame) -> DataFrame:
    """Return the valid rows from ``parse_file_records`` as typed reviews with their ``file_id``."""
    return clean_reviews(
        records.filter("reason IS NULL").select("file_id", *REVIEW_COLUMNS)
    )


def skipped_records(records: DataFrame) -> DataFrame:
    """Return the rejected records, stripping the file's trailing newlines from truncated ones."""
    record = F.rtrim("record", F.lit("\r\n")).alias("record")
    return records.filter("reason IS NOT NULL").select(
        "file_id", "record_no", record, "reason"
    )


def build_file_report(files: DataFrame, records: DataFrame) -> DataFrame:
    """Report each file's header status and its total, malformed and valid record counts."""
    counts = records.groupBy("file_id").agg(
        F.expr("count(*) AS n_records"),
        F.expr("count_if(reason IN ('unclosed_quote', 'field_count')) AS n_malformed"),
        F.expr("count_if(reason IS NULL) AS n_valid"),
    )
    headers = _with_header(files).selectExpr(
        "file_id",
        "file_name",
        """CASE
            WHEN header_line = '' THEN 'empty'
            WHEN size(missing_columns) > 0 THEN 'missing_columns'
            ELSE 'ok'
        END AS status""",
        "missing_columns",
    )
    return headers.join(counts, "file_id", "left").fillna(
        0, ["n_records", "n_malformed", "n_valid"]
    )

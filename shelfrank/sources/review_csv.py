"""Reader for CSV files of any size with a header row and multiline quoted fields.

Spark's built-in reader uses one task per multiline file, because a task starting mid-file cannot
tell whether it is inside a quoted field. It also converts quoted CRLF to LF. This module therefore
splits the records itself, reading small files whole and large files line by line, and leaves field
parsing to Spark.

Each line defines a transition from the quote state at its start to the state at its end:
``is_open = (coalesce(base, was_open) + flips) % 2``, where ``base`` is null unless the end state
is independent of the start state. Transitions compose, so each block reduces to a single
transition, and a prefix scan over those gives the start state of every block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.csv_text import (
    parse_csv_fields,
    split_csv_records,
    has_runaway_quote,
    has_unclosed_quote,
)
from shelfrank.operators.ordering import add_group_positions
from shelfrank.session import max_whole_file_bytes
from shelfrank.sources.files import require_path
from shelfrank.sources.scratch import materialize

_BLOCK_WINDOW = "OVER (PARTITION BY file, block ORDER BY place)"
_FILE_WINDOW = "OVER (PARTITION BY file ORDER BY place)"


def read_review_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a common header. All fields are strings, so IDs keep leading zeros.

    A mismatched header, unclosed quote or wrong field count raises an error naming the file and
    record. To quarantine malformed records instead, load the folder with ``streaming.ingest`` first.
    """
    require_path(spark, path)
    first_row = spark.read.csv(path, escape='"', multiLine=True).first()
    header = [name or "" for name in first_row or [""]]
    records_df = read_records(spark, path).select(
        "*", F.explode(F.array(parse_csv_fields("record"))).alias("fields")
    )
    error_reason = (
        F.when(
            (F.col("record_no") == 0) & (F.col("fields") != F.lit(header)),
            "The header differs",
        )
        .when(
            has_unclosed_quote("record") | has_runaway_quote("record"),
            "A quote is not closed",
        )
        .when(F.size("fields") != len(header), f"There are not {len(header)} fields")
    )
    raise_error_expr = F.raise_error(
        F.concat(error_reason, F.expr("' in record ' || record_no || ' of ' || file"))
    )
    valid_df = records_df.filter(
        F.when(error_reason.isNull(), F.col("record_no") > 0).otherwise(
            raise_error_expr
        )
    )
    values_df = valid_df.selectExpr(
        *(f"nullif(get(fields, {index}), '')" for index in range(len(header)))
    )
    return values_df.toDF(*(name or f"_c{index}" for index, name in enumerate(header)))


def read_records(
    spark: SparkSession, path: str, file_paths: list[str] | None = None
) -> DataFrame:
    """Return ``(file, record_no, record)`` for the files at ``path``, optionally only ``file_paths``.

    The header is record 0, and empty lines are skipped. File size only determines whether a file is
    read by one task or split across several.
    """
    file_filter = (
        F.lit(True)
        if file_paths is None
        else F.col("_metadata.file_path").isin(file_paths)
    )
    is_large = F.col("_metadata.file_size") > max_whole_file_bytes(spark)
    records_df = _read_records_by_file(spark, path, file_filter & ~is_large)
    if (
        not spark.read.format("binaryFile")
        .load(path)
        .filter(file_filter & is_large)
        .isEmpty()
    ):
        records_df = records_df.unionByName(
            _read_records_by_block(spark, path, file_filter & is_large)
        )
    return records_df


def _read_records_by_file(
    spark: SparkSession, path: str, file_filter: Column
) -> DataFrame:
    files_df = spark.read.text(path, wholetext=True).filter(file_filter)
    records_df = files_df.select(
        F.expr("_metadata.file_path AS file"), F.posexplode(split_csv_records("value"))
    )
    return records_df.selectExpr("file", "bigint(pos) AS record_no", "col AS record")


def _compose_transitions(transitions_df: DataFrame, window: str) -> DataFrame:
    """Replace each row's quote-state transition with the cumulative transition over ``window``."""
    return transitions_df.selectExpr("*", f"sum(flips) {window} AS total").selectExpr(
        "* EXCEPT (base, flips, total)",
        f"last(base + flips - total, true) {window} AS base",
        "total AS flips",
    )


def _merge_quoted_fragments(
    fragments_df: DataFrame, window: str, *group_cols: str
) -> DataFrame:
    """Concatenate each fragment that starts inside a quoted field with the preceding fragments."""
    numbered_df = fragments_df.selectExpr("*", f"sum(1 - was_open) {window} AS record")
    return numbered_df.groupBy(*group_cols, "record").agg(
        F.expr("min(place) AS place"),
        F.expr("min(was_open) AS was_open"),
        F.expr("max_by(is_open, place) AS is_open"),
        F.expr(
            r"array_join(sort_array(collect_list(struct(place, text))).text, '\n') AS text"
        ),
    )


def _read_records_by_block(
    spark: SparkSession, path: str, file_filter: Column
) -> DataFrame:
    """Return the same rows as ``_read_records_by_file``, reading at most one block of a file per task."""
    lines_df = (
        spark.read.text(path, lineSep="\n")
        .filter(file_filter)
        .selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "array(_metadata.file_block_start, monotonically_increasing_id()) AS place",
            "value AS text",
        )
    )
    ends_open_from_outside = has_unclosed_quote("text")
    ends_open_from_inside = has_unclosed_quote("""'"' || text""")
    transition_cols = {
        "base": F.when(ends_open_from_outside == ends_open_from_inside, 0),
        "flips": ends_open_from_outside.cast("int"),
    }
    lines_df = _compose_transitions(
        lines_df.withColumns(transition_cols), _BLOCK_WINDOW
    )

    blocks_df = lines_df.groupBy("file", "block").agg(
        *(
            F.expr(f"max_by({name}, place) AS {name}")
            for name in ("place", "base", "flips")
        )
    )
    start_states_df = _compose_transitions(blocks_df, _FILE_WINDOW).selectExpr(
        "file",
        "block",
        f"lag(pmod(coalesce(base, 0) + flips, 2), 1, 0) {_FILE_WINDOW} AS start",
    )
    lines_df = (
        lines_df.join(start_states_df, ["file", "block"])
        .selectExpr("*", "pmod(coalesce(base, start) + flips, 2) AS is_open")
        .selectExpr("*", f"coalesce(lag(is_open) {_BLOCK_WINDOW}, start) AS was_open")
    )
    fragments_df = materialize(
        _merge_quoted_fragments(lines_df, _BLOCK_WINDOW, "file", "block")
    )
    # Only a block's first and last fragments can belong to a record that spans blocks.
    cross_block_df = _merge_quoted_fragments(
        fragments_df.filter("was_open + is_open > 0").drop("record"),
        _FILE_WINDOW,
        "file",
    )
    records_df = (
        fragments_df.filter("was_open + is_open = 0")
        .drop("block")
        .unionByName(cross_block_df)
        .selectExpr("file", "place", r"regexp_replace(text, r'\r\z', '') AS text")
        .filter("text <> ''")
    )
    numbered_df = add_group_positions(records_df, ["file"], ["place"])
    return numbered_df.selectExpr("file", "position - 1 AS record_no", "text AS record")

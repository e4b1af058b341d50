"""Ingest review exports into a single typed table, loading each file only once."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfrank.operators.review_files import (
    parse_file_records,
    build_file_report,
    validate_split_records,
    get_valid_reviews,
    skipped_records,
)
from shelfrank.session import run_in_parallel
from shelfrank.sources.inputs import list_empty_files
from shelfrank.sources.review_csv import read_records
from shelfrank.sources.scratch import materialize
from shelfrank.sources.store import Store

log = logging.getLogger(__name__)


def append_review_files(files: DataFrame, store: Store) -> None:
    """Append files not yet ingested to the three ingest tables in ``store``, without committing.

    Valid records go to ``reviews``, and invalid ones to ``skipped_records`` with a reason.
    ``files`` gets one row per file with its status and missing columns, and also tracks which
    files have been ingested.
    """
    files = _filter_new_files(files, store)
    _append_ingest_tables(files, parse_file_records(files), store)


def append_folder_files(folder: str, arrived: DataFrame, store: Store) -> None:
    """Like ``append_review_files``, for files of any size in ``folder`` listed in ``arrived.file``.

    Zero-byte files in the folder are also reported.
    """
    spark = store.spark
    file_name_expr = (
        "url_decode(replace(substring_index(file, '/', -1), '+', '%2B')) AS file_name"
    )
    empty_files = list_empty_files(spark, folder).selectExpr(
        "xxhash64(file) AS file_id", file_name_expr
    )
    new_files = _filter_new_files(
        materialize(
            arrived.selectExpr("xxhash64(file) AS file_id", file_name_expr, "file"),
            spark,
        ),
        store,
    )
    # Safe to collect: this is no larger than the stream's own file listing for the micro-batch.
    paths = [row.file for row in new_files.select("file").collect()]
    records = materialize(
        read_records(spark, folder, paths).withColumn("file_id", F.xxhash64("file"))
    )
    header_records = records.filter("record_no = 0").selectExpr(
        "file_id", "record AS csv_text"
    )
    file_headers = (
        new_files.drop("file")
        .union(_filter_new_files(empty_files, store))
        .join(header_records, "file_id", "left")
    )
    _append_ingest_tables(
        file_headers, validate_split_records(header_records, records, len(paths)), store
    )


def _filter_new_files(files: DataFrame, store: Store) -> DataFrame:
    if "files" not in store:
        return files
    return files.join(store.read("files").select("file_id"), "file_id", "left_anti")


def _append_ingest_tables(files: DataFrame, records: DataFrame, store: Store) -> None:
    records = materialize(records)
    rejection_metrics = Observation()
    report = build_file_report(files, records).observe(
        rejection_metrics, F.expr("count_if(status <> 'ok') AS n")
    )
    run_in_parallel(
        store.spark,
        partial(store.append, "reviews", get_valid_reviews(records)),
        partial(store.append, "skipped_records", skipped_records(records)),
        partial(store.append, "files", report),
    )
    if rejection_metrics.get["n"]:
        log.warning(
            "Refused %d files; the table 'files' names what each lacks",
            rejection_metrics.get["n"],
        )


def load_review_files(files: DataFrame, output: str) -> Store:
    """Ingest a DataFrame of files. To ingest a folder, see ``streaming.ingest.start_file_ingest``."""
    store = Store(files.sparkSession, output)
    append_review_files(files, store)
    store.commit()
    return store

"""Streaming ingestion of reviews from DataFrames or CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.parsing import utc_date
from shelfrank.operators.cleaning import clean_reviews, get_rejected_reviews
from shelfrank.plans.ingest import append_folder_files
from shelfrank.session import run_in_parallel, get_task_count
from shelfrank.sources.inputs import stream_file_names
from shelfrank.sources.store import Store
from shelfrank.streaming.sink import start_transactional_sink


def _append_new_rows(
    store: Store, name: str, rows: DataFrame, partition_by: list[str]
) -> None:
    new_df = rows.distinct()
    if name in store:
        load_dates = [
            load_date for (load_date,) in rows.select("load_date").distinct().collect()
        ]
        existing_df = store.read(name).filter(F.col("load_date").isin(load_dates))
        new_df = new_df.join(existing_df.select("review_id"), "review_id", "left_anti")
    if partition_by:
        # Range partitioning limits the files per date while spreading large dates across tasks.
        new_df = new_df.repartitionByRange(
            get_task_count(store.spark), *partition_by, "review_id"
        )
    store.append(name, new_df, partition_by)


def start_review_ingest(
    raw: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate reviews and append valid ones to ``reviews`` and invalid ones to ``rejected``.

    ``reviews`` is partitioned by load date, and duplicates share the original's load time. However
    late a duplicate arrives, only one partition is checked, which avoids unbounded streaming state.
    """

    def write_batch(batch_df: DataFrame, store: Store) -> None:
        dated_df = batch_df.withColumn("load_date", utc_date("loaded_at"))
        run_in_parallel(
            store.spark,
            partial(
                _append_new_rows,
                store,
                "reviews",
                clean_reviews(dated_df),
                ["load_date"],
            ),
            partial(
                _append_new_rows, store, "rejected", get_rejected_reviews(dated_df), []
            ),
        )

    return start_transactional_sink(raw, output, write_batch, interval)


def start_file_ingest(
    spark: SparkSession,
    input_dir: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest the CSV files in ``input_dir``, each using its own header. Reruns read only new files."""
    files_df = stream_file_names(spark, input_dir, files_per_batch)
    return start_transactional_sink(
        files_df, output, partial(append_folder_files, input_dir), interval
    )

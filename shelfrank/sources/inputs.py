"""Batch and streaming readers for the input tables and for raw CSV or Parquet reviews."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.files import require_path
from shelfrank.sources.review_csv import read_review_csv
from shelfrank.sources.store import COMMITS_DIR, Store

_REVIEW_FIELDS = (
    "user_id string, product_id string, rating string, review_content string, "
    "product_name string, category string, rating_count string"
)
SCHEMAS = {
    "reviews": f"review_id bigint, {_REVIEW_FIELDS}, reviewed_at timestamp, loaded_at timestamp",
    "review_files": "file_id bigint, file_name string, csv_text string",
    "review_edits": (
        f"edit_id bigint, review_id bigint, edit_kind string, edited_at timestamp, {_REVIEW_FIELDS}"
    ),
    "rec_requests": (
        "request_id bigint, user_id string, target_product_id string, "
        "candidates array<string>, top_n int, requested_at timestamp"
    ),
    "product_vectors": "product_id string, embedding array<float>",
    "token_vectors": "token string, embedding array<float>",
    "user_weights": "user_id string, embedding array<float>",
    "product_weights": "product_id string, embedding array<float>",
    "layer_weights": "layer_name string, w_user array<float>, w_item array<float>, bias float",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_TABLE_PREFIX = "table:"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    location = require_path(spark, f"{data_dir}/{name}.parquet")
    return spark.read.schema(SCHEMAS[name]).parquet(location.path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    path = f"{data_dir}/{name}.parquet"
    if require_path(spark, path).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Read reviews or other rows from ``table:<catalog name>``, a Parquet or CSV path, or a job's output."""
    if source.startswith(_TABLE_PREFIX):
        table_name = source.removeprefix(_TABLE_PREFIX)
        if not spark.catalog.tableExists(table_name):
            raise FileNotFoundError(f"Input not found: {source}")
        return spark.table(table_name)
    folder = require_path(spark, source)
    if folder.exists(COMMITS_DIR):
        return Store(spark, source).read("reviews")
    if folder.path.endswith(".parquet") or folder.has_match("{*.parquet,*=*}"):
        return spark.read.parquet(source)
    return read_review_csv(spark, source)


def stream_file_names(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the URI of each file arriving in ``input_dir`` as column ``file``, without opening it.

    A zero-byte file triggers a micro-batch but produces no row; see ``list_empty_files``.
    """
    require_path(spark, input_dir)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(input_dir).selectExpr("_metadata.file_path AS file")


def list_empty_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the URIs of zero-byte files, which Spark lists but never scans, as column ``file``."""
    files_df = spark.read.format("binaryFile").load(input_dir)
    listed_df = spark.createDataFrame(
        pa.table({"file": pa.array(files_df.inputFiles(), pa.string())})
    )
    scanned_df = files_df.selectExpr("replace(_metadata.file_path, ':///', ':/')")
    return listed_df.selectExpr("replace(file, ':///', ':/') AS file").subtract(
        scanned_df
    )

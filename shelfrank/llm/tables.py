"""Read the input tables of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.files import require_path

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit.

    Spark's default batch of 10,000 documents uses hundreds of megabytes of off-heap memory per task.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, and apply ``limit_arrow_batch_size``."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(require_path(spark, f"{data_dir}/{name}.parquet").path)

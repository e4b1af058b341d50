"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Results that are reused or feed an iterative computation are written as Parquet. This truncates
lineage, tolerates executor loss, and gives the optimizer actual sizes rather than estimates when
it chooses between a broadcast join and a shuffle join.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfrank.session import run_in_parallel, is_local, get_task_count
from shelfrank.sources.files import ManagedFolder

_run_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfrank-"))
    return sc.getCheckpointDir()


def _get_run_folder(spark: SparkSession) -> str:
    checkpoint_dir = _get_checkpoint_dir(spark)
    if checkpoint_dir not in _run_folders:
        folder = ManagedFolder(spark, checkpoint_dir)
        folder.remove_at_exit()
        _run_folders[checkpoint_dir] = folder.address()
    return _run_folders[checkpoint_dir]


def _get_current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _get_run_folder(spark)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path, cleaned up when the current scope or application ends."""
    return f"{_get_current_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's intermediate tables on exit, so streaming jobs do not accumulate them."""
    folder = ManagedFolder(spark, _get_run_folder(spark))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def _write_and_scan(
    df: DataFrame, path: str, reader: SparkSession, **options: str
) -> DataFrame:
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.options(**options).parquet(path)
    return reader.read.schema(df.schema).parquet(path)


def _write_buckets(df: DataFrame, path: str, key: str, **options: str) -> DataFrame:
    spark = df.sparkSession
    table_name = f"shelfrank_{uuid.uuid4().hex}"
    num_buckets = min(
        get_task_count(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    df.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=path, **options
    )
    bucketed_df = spark.table(table_name)
    # This only drops the catalog entry. The files remain and the DataFrame keeps its bucket spec.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def materialize_bucketed(df: DataFrame, key: str, **options: str) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so joins and aggregations on that key do not shuffle it.

    The write does not shuffle either, so each input partition should span only a few buckets.
    """
    return _write_buckets(
        df, new_scratch_path(df.sparkSession, "buckets"), key, **options
    )


def materialize(
    df: DataFrame, reader: SparkSession | None = None, **options: str
) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and read it back, using session ``reader`` if given."""
    spark = reader or df.sparkSession
    return _write_and_scan(df, new_scratch_path(spark, "table"), spark, **options)


def materialize_all(
    spark: SparkSession, *builders: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Build and materialize independent DataFrames in parallel."""
    return run_in_parallel(
        spark, *(lambda build=build: materialize(build()) for build in builders)
    )


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate the named SQL aggregates in the same pass."""
    observation = Observation()
    metrics = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return materialize(df.observe(observation, *metrics)), observation.get


class RollingMaterializer:
    """Materialize each iteration's state, optionally bucketed, retaining the latest ``keep`` results."""

    def __init__(self, bucket_key: str | None = None, keep: int = 1) -> None:
        self._bucket_key, self._keep = bucket_key, keep
        self._kept: list[ManagedFolder] = []

    def __call__(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        folder = ManagedFolder(spark, _get_current_folder(spark))
        path = f"{folder.path}/table"
        key = self._bucket_key
        materialized_df = (
            _write_buckets(df, path, key) if key else _write_and_scan(df, path, spark)
        )
        self._kept.append(folder)
        if len(self._kept) > self._keep:
            self._kept.pop(0).remove()
        return materialized_df

"""Spark session setup, configurable size limits, and parallelism helpers."""

from __future__ import annotations

import contextvars
import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Recording the Python call site of every column costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state grows with the number of products and users, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_GROUP_ROWS = "spark.shelfrank.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.shelfrank.maxBroadcastBytes"
MAX_BLOCK_VECTORS = "spark.shelfrank.maxBlockVectors"
MAX_WHOLE_FILE_BYTES = "spark.shelfrank.maxWholeFileBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(
    app_name: str = "shelfrank",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session with the project defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may sort or collect."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the size limit in bytes for an explicit collect or broadcast by this library."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 2**20)))


def max_block_vectors(spark: SparkSession) -> int:
    """Return the maximum number of vectors per side of a nearest-neighbour search block."""
    return int(spark.conf.get(MAX_BLOCK_VECTORS, "16384"))


def max_whole_file_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a CSV file read by a single task."""
    return int(spark.conf.get(MAX_WHOLE_FILE_BYTES, str(128 * 2**20)))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_task_count(
    spark: SparkSession, row_count: int | None = None, rows_per_task: int = 1
) -> int:
    """Return the shuffle partition count, capped at the number of tasks ``row_count`` needs."""
    num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        num_partitions = spark.sparkContext.defaultParallelism
    return (
        num_partitions
        if row_count is None
        else max(1, min(num_partitions, math.ceil(row_count / rows_per_task)))
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the maximum partition count of ``df`` from its input splits and shuffle partitions."""
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    relations = [
        scan.relation() for scan in scans if scan.nodeName() == "LogicalRelation"
    ]
    file_relations = [
        relation
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    ]
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    num_splits = sum(
        len(relation.inputFiles()) + relation.sizeInBytes() // split_bytes
        for relation in file_relations
    )
    return max(get_task_count(spark), num_splits)


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` to increase parallelism before an operation that multiplies its rows.

    Adaptive query execution sizes partitions by bytes, so it would give the small input too few
    tasks. The count must differ from the shuffle partition count, or Spark would optimize the
    repartition away after a grouping by ``keys``.
    """
    return df.repartition(2 * get_task_count(df.sparkSession), *keys)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as thread_pool:
        futures = [
            thread_pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]

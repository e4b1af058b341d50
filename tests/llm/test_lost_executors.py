"""Test that results are unchanged when shuffle output is lost, as happens on executor failure."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from shelfrank.llm import queries
from tests.support import assert_same_rows, data_dir

SLOW_QUERIES = [
    queries.encoded_documents,
    queries.source_mix,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.nearest_embeddings,
    queries.chat_windows,
    queries.near_duplicates,
]
CASES = [
    queries.exact_duplicates,
    *(pytest.param(query, marks=pytest.mark.thorough) for query in SLOW_QUERIES),
]


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister all shuffle output once during each job, yielding the set of affected job IDs."""
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_jobs = set()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.005):
            if new_jobs := set(status_tracker.getActiveJobsIds()) - affected_jobs:
                affected_jobs.update(new_jobs)
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield affected_jobs
        finally:
            stop_event.set()
            future.result()


def test_lost_shuffle_output_is_recomputed(spark):
    task_count = spark.sparkContext.accumulator(0)

    def count_task(batches):
        task_count.add(1)
        return batches

    df = spark.range(0, 100, 1, 2).mapInArrow(count_task, "id bigint")
    for n_partitions in (9, 8, 7):
        df = df.repartition(n_partitions, "id").mapInArrow(
            lambda batches: batches, "id bigint"
        )
    with losing_shuffles(spark):
        assert len(df.collect()) == 100
    assert task_count.value > 2


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_result_is_unchanged_after_shuffle_loss(spark, query):
    expected = query(spark, data_dir("sf0.001")).toArrow()
    with losing_shuffles(spark) as affected_jobs:
        actual = query(spark, data_dir("sf0.001")).toArrow()
    assert affected_jobs
    assert_same_rows(actual, expected)

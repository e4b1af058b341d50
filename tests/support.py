"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.queries.shared_sql import VALID_REVIEWS
from shelfrank.session import MAX_BLOCK_VECTORS, MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from shelfrank.sources.inputs import SCHEMAS

# Limits low enough that small inputs exercise the code paths for hot keys and very large tables.
TINY_LIMITS = {
    MAX_GROUP_ROWS: "20",
    MAX_BROADCAST_BYTES: "2000",
    MAX_BLOCK_VECTORS: "16",
}
NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)


def data_dir(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def traffic(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict filled on exit with the block's shuffle write (``shuffled``) and output (``wrote``) bytes."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = {}
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        n
        for job in tracker.getJobIdsForGroup(job_group)
        for n in tracker.getJobInfo(job).stageIds
    }
    stages = [
        status_store.lastStageAttempt(n) for n in stage_ids if tracker.getStageInfo(n)
    ]
    metrics["shuffled"] = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics["wrote"] = sum(stage.outputBytes() for stage in stages)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_raw_review(
    review_id: int, user: str | None, product: str | None, rating, **overrides
) -> dict:
    return {
        "review_id": review_id,
        "user_id": user,
        "product_id": product,
        "rating": None if rating is None else str(rating),
        "review_content": f"review {review_id}",
        "product_name": f"name of {product}",
        "category": "Home|Lamps",
        "reviewed_at": NEW_YEAR,
        "loaded_at": NEW_YEAR,
        **overrides,
    }


def make_ratings_df(
    spark: SparkSession, triples: list[tuple[str, str, float]]
) -> DataFrame:
    """Build valid reviews from (user, product, rating) tuples, assigning review IDs in input order."""
    rows = [
        (n, user, product, float(rating))
        for n, (user, product, rating) in enumerate(triples)
    ]
    return make_df(
        spark,
        "review_id bigint, user_id string, product_id string, rating double",
        rows,
    )


def write_tables(folder: Path, tables: Mapping[str, list]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def read_valid_reviews(folder: str) -> pd.DataFrame:
    return run_sql(f"WITH {VALID_REVIEWS} FROM given", folder).to_pandas()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float values first to tolerate floating-point error."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    exact_keys, float_keys = [], []
    for value in row:
        for item in value if isinstance(value, list) else [value]:
            if isinstance(item, float):
                float_keys.append(item)
            else:
                exact_keys.append(
                    str(item.timestamp()) if isinstance(item, datetime) else repr(item)
                )
    return exact_keys, float_keys


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | list,
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order. If ``expected`` is an Arrow table, also compare column names."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names, (
            actual.schema,
            expected.schema,
        )
    actual_rows = to_sorted_rows(actual)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else to_sorted_rows(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"

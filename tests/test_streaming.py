"""Streaming results match batch results for any arrival order, including when a batch is replayed."""

import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfrank.cli import main
from shelfrank.queries import (
    candidates_sql,
    features_sql,
    preparation_sql,
    streams,
    streams_sql,
)
from shelfrank.queries.dataset import Dataset
from shelfrank.sources.inputs import SCHEMAS
from shelfrank.sources.store import Store
from shelfrank.streaming.aggregates import (
    read_daily_ratings,
    read_model_error,
    read_user_state,
    start_catalogue,
)
from shelfrank.streaming.requests import start_outcome_matching
from shelfrank.streaming.sink import GRACE_SECONDS_KEY
from tests.awkward_tables import build_edge_case_tables
from tests.support import (
    NEW_YEAR,
    make_arrow_table,
    assert_same_rows,
    make_raw_review,
    run_sql,
    settings,
    read_valid_reviews,
    write_tables,
)


@pytest.fixture
def run_with_stops(spark, tmp_path, monkeypatch):
    """Stream the input in two halves, failing the first run between the store and checkpoint commits."""

    def run(name: str, streamed_tables=("reviews", "rec_requests")) -> Store:
        tables = build_edge_case_tables()
        inputs = tmp_path / "inputs"
        output = str(tmp_path / "output")
        for table in streamed_tables:
            (inputs / f"{table}.parquet").mkdir(parents=True)
        write_tables(
            inputs,
            {
                table: rows
                for table, rows in tables.items()
                if table not in streamed_tables
            },
        )
        command = ["stream", str(inputs), output, name, "--rating-range", "-3", "7.5"]

        def write_input_batch(half: int) -> None:
            for table in streamed_tables:
                rows = make_arrow_table(SCHEMAS[table], tables[table][::-1])
                part = rows.slice(
                    half * (len(rows) // 2), None if half else len(rows) // 2
                )
                pq.write_table(part, inputs / f"{table}.parquet" / f"{half}.parquet")

        def commit_and_fail(store, **metadata):
            original_commit(store, **metadata)
            raise ConnectionError("stopped for the test")

        original_commit = Store.commit
        write_input_batch(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for"
        ):
            patch.setattr(Store, "commit", commit_and_fail)
            main(command)
        write_input_batch(1)
        main(command)
        assert Store(spark, output).version == 2
        return Store(spark, output)

    return run


def assert_matches_sql(df, sql, input_dir):
    expected = run_sql(sql, input_dir)
    assert_same_rows(df.select(*expected.column_names), expected)


def test_ingested_reviews(run_with_stops, awkward_dir):
    store = run_with_stops("reviews")
    assert_matches_sql(store.read("reviews"), streams_sql.INGESTED_REVIEWS, awkward_dir)
    rejected_sql = f"SELECT DISTINCT * FROM ({preparation_sql.REJECTED_REVIEWS})"
    assert_matches_sql(store.read("rejected"), rejected_sql, awkward_dir)


def test_catalogue_and_pool(run_with_stops, awkward_dir):
    store = run_with_stops("catalogue")
    assert_matches_sql(
        store.read("catalogue"), features_sql.PRODUCT_CATALOGUE, awkward_dir
    )
    pool_sql = f"SELECT rank, product_id FROM ({candidates_sql.POPULAR_POOL})"
    assert_matches_sql(store.read("pool"), pool_sql, awkward_dir)


def test_catalogue_is_scanned_only_when_pool_candidates_are_exhausted(
    spark, tmp_path, monkeypatch
):
    # The top candidates start as a to d. Then a's rating drops while f stays tied with d. Then b to d drop too.
    batches = [
        dict.fromkeys("abcdef", 4),
        {"a": 1, "f": 4},
        dict.fromkeys("bcd", 1),
        {"z": 5},
    ]
    (inputs := tmp_path / "inputs").mkdir()
    for batch_id, batch in enumerate(batches):
        rows = [
            make_raw_review(10 * batch_id + n, "u", *review)
            for n, review in enumerate(batch.items())
        ]
        pq.write_table(
            make_arrow_table(SCHEMAS["reviews"], rows), inputs / f"{batch_id}.parquet"
        )
        os.utime(inputs / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1))
    original_read = Store.read
    original_commit = Store.commit
    scanned_versions = set()
    pool_product_ids = []

    def spy_read(store, name):
        if name == "catalogue":
            scanned_versions.add(store.version)
        return original_read(store, name)

    def spy_commit(store, **metadata):
        pool_product_ids.extend(row.product_id for row in store.read("pool").collect())
        original_commit(store, **metadata)

    monkeypatch.setattr(Store, "read", spy_read)
    monkeypatch.setattr(Store, "commit", spy_commit)
    raw_df = (
        spark.readStream.schema(SCHEMAS["reviews"])
        .option("maxFilesPerTrigger", 1)
        .parquet(str(inputs))
    )
    with settings(spark, {GRACE_SECONDS_KEY: "0"}):
        start_catalogue(
            raw_df, str(tmp_path / "output"), pool_size=1
        ).awaitTermination()
    assert (pool_product_ids, scanned_versions) == (["a", "b", "e", "z"], {0, 2})
    assert len(list((tmp_path / "output" / "pool").iterdir())) == 1


def test_user_state(run_with_stops, awkward_dir):
    assert_matches_sql(
        read_user_state(run_with_stops("users")), streams_sql.USER_STATE, awkward_dir
    )


def test_daily_ratings(run_with_stops, awkward_dir):
    store = run_with_stops("daily-ratings")
    daily_ratings_df = read_daily_ratings(store)
    assert_matches_sql(daily_ratings_df, streams_sql.DAILY_RATINGS, awkward_dir)
    n_undated = read_valid_reviews(awkward_dir).reviewed_at.isna().sum()
    assert dict(store.read("set_aside").groupBy("reason").count().collect()) == {
        "too_late": daily_ratings_df.toPandas().n_too_late.sum(),
        "undated": n_undated,
    }


def test_model_error(run_with_stops, awkward_dir):
    errors_df = read_model_error(run_with_stops("model-error"))
    assert_matches_sql(errors_df, streams_sql.DAILY_MODEL_ERROR, awkward_dir)


def test_rerank_responses(run_with_stops, awkward_dir):
    store = run_with_stops("rerank", streamed_tables=["rec_requests"])
    assert_matches_sql(
        store.read("answers"), streams_sql.REQUEST_RESPONSES, awkward_dir
    )


def test_outcomes(run_with_stops, awkward_dir):
    assert_matches_sql(
        run_with_stops("outcomes").read("matches"),
        streams_sql.REQUEST_OUTCOMES,
        awkward_dir,
    )


def test_online_training_without_a_valid_review(spark, barren_dir):
    assert streams.stream_online_training(spark, barren_dir).isEmpty()


def test_outcome_matching_deduplicates_without_state_store(spark, tmp_path):
    request = {
        "request_id": 1,
        "user_id": "u",
        "candidates": list("abcda"),
        "requested_at": NEW_YEAR,
    }
    window_end, after_window = (
        NEW_YEAR + timedelta(days=7, microseconds=n) for n in (0, 1)
    )
    first = make_raw_review(1, "u", "a", "5", reviewed_at=window_end)
    later = [
        make_raw_review(2, "u", "b", "4", reviewed_at=window_end),
        make_raw_review(3, "u", "c", "3", reviewed_at=after_window),
    ]
    dataset = Dataset(spark, str(tmp_path))
    output = str(tmp_path / "output")
    for batch_id, batch in enumerate(
        [([], [first]), ([request] * 2, []), ([request], [first, *later * 2])]
    ):
        for name, rows in zip(("rec_requests", "reviews"), batch):
            (table_dir := tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(SCHEMAS[name], rows), table_dir / f"{batch_id}.parquet"
            )
        query = start_outcome_matching(
            dataset.stream("rec_requests"), dataset.stream("reviews"), output
        )
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    store = Store(spark, output)
    assert_same_rows(
        store.read("matches"),
        [(1, 1, "u", "a", 5.0, 604800), (1, 2, "u", "b", 4.0, 604800)],
    )
    assert (store.read("requests").count(), store.read("reviews").count()) == (1, 3)

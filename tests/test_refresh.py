"""Tests that an incremental refresh matches a full rebuild and is idempotent."""

from functools import partial

import pytest

from shelfrank.cli import main
from shelfrank.operators.catalogue import product_catalogue
from shelfrank.operators.cleaning import clean_reviews
from shelfrank.operators.codes import id_codes
from shelfrank.operators.content import similar_products
from shelfrank.operators.matrix import rating_matrix
from shelfrank.plans import refresh
from shelfrank.queries.dataset import Dataset
from tests.awkward_tables import build_edge_case_tables
from tests.support import assert_same_rows, write_tables


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def run_refresh_twice(data, table_name, initial_df, refresh_fn):
    data.publish(**{table_name: initial_df})
    for _ in range(2):
        store = data.store()
        refresh_fn(store)
        store.commit()
        assert data.store().version == 2
    return data.store().read(table_name)


def test_merge_edits_applies_valid_edits_and_quarantines_invalid_ones(data):
    edits = data.table("review_edits")
    merged = run_refresh_twice(
        data, "reviews", data.edited.raw, partial(refresh.merge_edits, edits=edits)
    )
    assert_same_rows(merged, data.edited.merged())
    invalid_edits = edits.where("edit_kind IS NULL OR edit_kind = 'DELETE'").distinct()
    assert_same_rows(data.store().read("unknown_edits"), invalid_edits)


def test_refresh_job_updates_tables_atomically(data, tmp_path, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError("stopped for the test")

    def assert_store_matches(raw_reviews):
        assert_same_rows(
            data.store().read("reviews").select(*raw_reviews.columns), raw_reviews
        )
        assert_same_rows(
            data.store().read("catalogue"),
            product_catalogue(clean_reviews(raw_reviews)),
        )

    unedited_dir = write_tables(
        tmp_path, {**build_edge_case_tables(), "review_edits": []}
    )
    main(["refresh", unedited_dir, data.output])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(refresh, "merge_edits", raise_connection_error)
        main(["refresh", data.data_dir, data.output])
    assert_store_matches(data.edited.raw)
    main(["refresh", data.data_dir, data.output])
    assert_store_matches(data.edited.merged())
    undated_reviews = data.store().read("reviews").where("loaded_at IS NULL")
    assert undated_reviews.join(data.raw_reviews, "review_id", "left_semi").isEmpty()


@pytest.mark.parametrize(
    ("name", "build", "update"),
    [
        ("catalogue", product_catalogue, refresh.refresh_catalogue),
        ("rating_matrix", rating_matrix, refresh.refresh_rating_matrix),
    ],
)
def test_aggregate_refresh_matches_full_rebuild(data, name, build, update):
    refreshed = run_refresh_twice(
        data, name, build(data.reviews), lambda store: update(store, data.edited)
    )
    assert_same_rows(refreshed, build(data.edited.after()))


def test_similar_products_refresh_matches_full_rebuild(data):
    vectors = data.vectors_of(data.edited.after())
    refreshed = run_refresh_twice(
        data,
        "similar_products",
        similar_products(data.index_of(data.reviews)),
        lambda store: refresh.refresh_similar_products(store, vectors),
    )
    assert_same_rows(refreshed, similar_products(data.index_of(data.edited.after())))


def test_extended_id_codes_are_contiguous(data):
    codes = run_refresh_twice(
        data,
        "id_codes",
        id_codes(data.reviews),
        lambda store: refresh.extend_id_codes(store, data.edited),
    )
    for _, kind_codes in codes.toPandas().groupby("kind").code:
        assert sorted(kind_codes) == list(range(len(kind_codes)))

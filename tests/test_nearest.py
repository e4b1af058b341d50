"""Tests for nearest-neighbour search and clustering, checked against brute-force results."""

import numpy as np
import pytest

from shelfrank.functions.matrices import normalize_rows
from shelfrank.operators import clustering
from shelfrank.operators.clustering import cluster_vectors
from shelfrank.operators.nearest import BroadcastIndex, CellIndex, build_index
from shelfrank.queries import content
from shelfrank.queries.dataset import Dataset
from shelfrank.session import MAX_BLOCK_VECTORS, MAX_BROADCAST_BYTES
from tests.support import (
    TINY_LIMITS,
    assert_same_rows,
    data_dir,
    make_df,
    to_sorted_rows,
    settings,
    traffic,
)


def table(spark, vectors):
    rows = [
        (vector_id, np.asarray(vector, float).tolist())
        for vector_id, vector in vectors.items()
    ]
    return make_df(spark, "id string, vector array<double>", rows)


def brute_force(vectors, depths):
    ids = sorted(vectors)
    unit_vectors = normalize_rows(
        np.array([vectors[vector_id] for vector_id in ids], float)
    )
    matches = []
    for query_id, cosines in zip(ids, unit_vectors @ unit_vectors.T):
        ranked = [
            i
            for i in np.argsort(-cosines.round(9), kind="stable")
            if ids[i] != query_id
        ]
        top_k = ranked[: max(depths.get(query_id, 0), 0)]
        matches += [
            (query_id, ids[i], float(cosines[i]), rank)
            for rank, i in enumerate(top_k, 1)
        ]
    return matches


@pytest.fixture(scope="module")
def vectors():
    """Return clustered vectors and outliers; a third are scaled copies of one vector, and many are zero."""
    rng = np.random.default_rng(0)
    clustered = rng.normal(size=(6, 5)).repeat(25, axis=0) + rng.normal(
        0, 0.2, (150, 5)
    )
    scaled_copies = np.outer(2.0 ** rng.integers(-3, 3, 110), clustered[0])
    rows = np.vstack(
        [clustered, rng.normal(size=(30, 5)), scaled_copies, np.zeros((40, 5))]
    )
    return {f"v{n}": row for n, row in zip(rng.permutation(len(rows)), rows)}


def test_index_type_is_selected_by_data_size(spark, vectors):
    assert isinstance(
        build_index(table(spark, vectors), "id", "vector"), BroadcastIndex
    )
    with settings(spark, TINY_LIMITS):
        assert isinstance(build_index(table(spark, vectors), "id", "vector"), CellIndex)


def test_search_is_exact_at_every_depth(spark, vectors, any_limits):
    index = build_index(table(spark, vectors), "id", "vector")
    assert_same_rows(
        index.neighbours(4), brute_force(vectors, dict.fromkeys(vectors, 4))
    )
    depths = dict(zip(sorted(vectors)[::3], [1, 7, 60, 2**31 - 1, 0, -1] * 10)) | {
        "stranger": 3
    }
    queries = make_df(spark, "id string, depth int", list(depths.items()))
    assert_same_rows(index.neighbours_of(queries), brute_force(vectors, depths))


def test_search_is_exact_on_large_index_with_one_deep_query(spark):
    embeddings = {
        f"v{n}": row
        for n, row in enumerate(np.random.default_rng(1).integers(-2, 3, (2500, 6)))
    }
    depths = dict.fromkeys(embeddings, 3) | {"v0": 1500}
    expected = brute_force(embeddings, depths)
    queries = make_df(spark, "id string, depth int", list(depths.items()))
    assert_same_rows(
        BroadcastIndex(table(spark, embeddings), len(embeddings)).neighbours_of(
            queries
        ),
        expected,
    )
    assert_same_rows(
        CellIndex(table(spark, embeddings), len(embeddings), 6).neighbours_of(queries),
        expected,
    )


@pytest.mark.parametrize("recall", [None, 0.98])
@pytest.mark.parametrize(
    "few", [{}, {"a": [1, 2]}, {"a": [0, 0], "b": [0, 0]}], ids=["0", "1", "2"]
)
def test_search_handles_empty_and_tiny_indexes(spark, few, recall):
    actual = build_index(table(spark, few), "id", "vector", recall).neighbours(5)
    assert_same_rows(actual, brute_force(few, dict.fromkeys(few, 5)) if few else [])


def assert_high_recall(actual, vectors, depth):
    exact = brute_force(vectors, dict.fromkeys(vectors, depth))
    cutoffs = {query_id: cosine for query_id, _, cosine, _ in exact}
    unit_vectors = dict(zip(vectors, normalize_rows(np.array(list(vectors.values())))))
    assert sorted(row[:2] for row in actual) == sorted(
        (row[0], row[3]) for row in exact
    )
    assert len(
        {
            (query_id, match_id)
            for query_id, _, match_id, _ in actual
            if query_id != match_id
        }
    ) == len(actual)
    assert all(
        cosine == pytest.approx(unit_vectors[a] @ unit_vectors[b], abs=1e-9)
        for a, _, b, cosine in actual
    )
    assert (
        np.mean(
            [cosine >= cutoffs[query_id] - 1e-6 for query_id, _, _, cosine in actual]
        )
        >= 0.95
    )


def test_approx_similar_products_has_high_recall(spark):
    data = Dataset(spark, data_dir("sf0.01"))
    actual = to_sorted_rows(content.approx_similar_products(spark, data.data_dir))
    assert_high_recall(actual, dict(data.vectors_of(data.reviews).collect()), 5)


def test_recall_is_high_on_unclustered_vectors(spark):
    embeddings = {
        f"v{n}": row
        for n, row in enumerate(np.random.default_rng(2).normal(size=(1500, 24)))
    }
    matches = build_index(
        table(spark, embeddings), "id", "vector", recall=0.98
    ).neighbours(5)
    assert_high_recall(
        to_sorted_rows(matches.select("query_id", "rank", "id", "similarity")),
        embeddings,
        5,
    )


def test_recall_is_high_for_large_k(spark):
    embeddings = {
        f"v{n}": row
        for n, row in enumerate(np.random.default_rng(3).normal(size=(2000, 48)))
    }
    depths = dict.fromkeys(list(embeddings)[:150], 180)
    index = build_index(table(spark, embeddings), "id", "vector", recall=0.98)
    actual = to_sorted_rows(
        index.neighbours_of(
            make_df(spark, "id string, depth int", list(depths.items()))
        )
    )
    exact_pairs = {row[:2] for row in brute_force(embeddings, depths)}
    assert (
        len(actual) == len(exact_pairs)
        and np.mean([row[:2] in exact_pairs for row in actual]) >= 0.97
    )


@pytest.mark.parametrize(
    "room", [2**26, 40_000], ids=["all centres are landmarks", "some are"]
)
def test_larger_index_scores_smaller_fraction_of_pairs(spark, room):
    rng = np.random.default_rng(4)
    scored_fractions = []
    centroids = rng.normal(size=(30, 16))
    for size in (600, 3000):
        rows = centroids[rng.integers(30, size=size)] + rng.normal(0, 0.3, (size, 16))
        vectors = {f"v{n}": row for n, row in enumerate(rows)}
        with settings(spark, {MAX_BROADCAST_BYTES: str(room)}):
            index = CellIndex(table(spark, vectors), size, 16)
            assert_same_rows(
                index.neighbours(50), brute_force(vectors, dict.fromkeys(vectors, 50))
            )
        scored_fractions.append(index.pairs_scored.value / size**2)
    assert scored_fractions[1] < min(scored_fractions[0] / 2, 0.15)


def test_small_query_set_uses_single_scan(spark, vectors):
    depths = dict(zip(sorted(vectors)[::30], [1, 7, 60, 5000] * 3))
    index = CellIndex(table(spark, vectors), len(vectors), 5)
    actual = index.neighbours_of(
        make_df(spark, "id string, depth int", list(depths.items()))
    )
    assert_same_rows(actual, brute_force(vectors, depths))
    assert index.pairs_scored.value == len(depths) * len(vectors)


def test_clustering_raises_if_not_converged(spark, vectors, monkeypatch):
    monkeypatch.setattr(clustering, "_MAX_PASSES", 2)
    monkeypatch.setattr(clustering, "_SETTLED_SHIFT", 0.0)
    with pytest.raises(ArithmeticError, match="did not settle"):
        cluster_vectors(table(spark, vectors), 3)


def test_product_clusters_are_compact_and_converged(spark):
    data = Dataset(spark, data_dir("sf0.01"))
    members = content.cluster_products(spark, data.data_dir)
    members = members.join(data.table("product_vectors"), "product_id").toPandas()
    points = normalize_rows(np.stack(members.embedding).astype(float))
    centroids = np.array([points[members.cluster == n].mean(axis=0) for n in range(20)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert members.distance.to_numpy() == pytest.approx(
        distances[members.index, members.cluster]
    )
    assert (distances.argmin(axis=1) == members.cluster).mean() >= 0.99
    assert members.distance.sum() <= 0.55 * ((points - points.mean(axis=0)) ** 2).sum()


def test_clustering_handles_fewer_distinct_directions_than_clusters(spark):
    vectors_df = table(spark, {"a": [1, 0], "b": [2, 0], "c": [0, 3]})
    a, b, c = sorted(cluster_vectors(vectors_df, 20).members.collect())
    assert a.cluster == b.cluster != c.cluster
    assert a.distance == b.distance == c.distance == 0


def test_queries_are_not_replicated_per_probed_cell(spark):
    embeddings = {
        f"v{n}": row
        for n, row in enumerate(np.random.default_rng(5).normal(size=(1500, 48)))
    }
    index = CellIndex(table(spark, embeddings), 1500, 48)
    with traffic(spark) as io_metrics:
        actual = index.neighbours(3).toArrow()
    assert_same_rows(actual, brute_force(embeddings, dict.fromkeys(embeddings, 3)))
    assert 0 < io_metrics["shuffled"] < 10 * 1500 * 48 * 8


def test_exact_search_io_scales_at_most_linearly_with_index_size(spark):
    total_bytes = []
    for size in (600, 2400):
        embeddings = {
            f"v{n}": row
            for n, row in enumerate(np.random.default_rng(6).normal(size=(size, 48)))
        }
        with settings(spark, {MAX_BLOCK_VECTORS: "32"}), traffic(spark) as io_metrics:
            actual = (
                CellIndex(table(spark, embeddings), size, 48).neighbours(3).toArrow()
            )
        assert_same_rows(actual, brute_force(embeddings, dict.fromkeys(embeddings, 3)))
        total_bytes.append(io_metrics["shuffled"] + io_metrics["wrote"])
    assert 0 < total_bytes[1] < 4.2 * total_bytes[0]


def test_exact_search_does_not_materialize_intermediate_neighbour_lists(spark):
    embeddings = {
        f"v{n}": row
        for n, row in enumerate(np.random.default_rng(7).normal(size=(800, 4)))
    }
    with traffic(spark) as io_metrics:
        actual = CellIndex(table(spark, embeddings), 800, 4).neighbours(80).toArrow()
    assert_same_rows(actual, brute_force(embeddings, dict.fromkeys(embeddings, 80)))
    assert 0 < io_metrics["wrote"] < 800 * 80 * 8 / 2


def test_neighbours_among_preserves_unfiltered_ranks(spark, vectors, any_limits):
    index = CellIndex(table(spark, vectors), len(vectors), 5)
    depths = dict(zip(vectors, [1, 7, 30] * 110))
    queries = make_df(spark, "id string, depth int", list(depths.items()))
    all_matches = brute_force(vectors, depths)
    for candidates in (sorted(vectors)[::40], ["stranger"]):
        actual = index.neighbours_among(
            queries, make_df(spark, "id string", list(zip(candidates))), len(candidates)
        )
        assert_same_rows(actual, [row for row in all_matches if row[1] in candidates])


def test_neighbours_among_prunes_queries_that_cannot_match_a_candidate(spark):
    embeddings = {
        f"v{n}": row
        for n, row in enumerate(np.random.default_rng(8).normal(size=(2000, 8)))
    }
    depths = dict.fromkeys(embeddings, 30)
    candidates = ["v1", "v2", "v3"]
    queries = make_df(spark, "id string, depth int", list(depths.items()))
    with settings(spark, {MAX_BROADCAST_BYTES: "64000"}), traffic(spark) as io_metrics:
        index = build_index(table(spark, embeddings), "id", "vector")
        actual = index.neighbours_among(
            queries, make_df(spark, "id string", list(zip(candidates))), 3
        ).toArrow()
    assert_same_rows(
        actual, [row for row in brute_force(embeddings, depths) if row[1] in candidates]
    )
    assert 0 < index.pairs_scored.value < 0.15 * 2000**2
    assert 0 < io_metrics["shuffled"] < 2000 * 30 * 8


def test_self_search_does_not_rematerialize_vectors_as_queries(spark):
    embeddings = {
        f"v{n}": row
        for n, row in enumerate(np.random.default_rng(9).normal(size=(1000, 64)))
    }
    with traffic(spark) as build_metrics:
        indexed_vectors = build_index(table(spark, embeddings), "id", "vector").vectors
    with traffic(spark) as search_metrics:
        actual = CellIndex(indexed_vectors, 1000, 64).neighbours(1).toArrow()
    assert_same_rows(actual, brute_force(embeddings, dict.fromkeys(embeddings, 1)))
    assert 0 < search_metrics["wrote"] < 3 * build_metrics["wrote"]

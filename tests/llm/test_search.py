import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from shelfrank.llm.search import quantise, top_k_search
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_same_rows, make_df

SCHEMA = "vec_id bigint, vector array<bigint>"


def generate_clustered_vectors(n_vectors: int, dim: int, n_clusters: int) -> np.ndarray:
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 100, (n_clusters, dim))
    return (
        centres[rng.integers(n_clusters, size=n_vectors)]
        + rng.normal(0, 5, (n_vectors, dim))
    ).astype(np.int64)


def build_cover_tree(ids: np.ndarray, points: np.ndarray) -> CoverTree:
    return CoverTree.from_bytes(
        CoverTree.build(ids, points, np.full(len(ids), NO_SCORE), 16).to_bytes()
    )


def brute_force(queries: list[tuple], data: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return results


def test_cover_tree_satisfies_covering_and_nesting_invariants():
    tree = build_cover_tree(
        np.arange(900),
        np.vstack([generate_clustered_vectors(600, 4, 5), np.full((300, 4), 128)]),
    )
    assert sorted(tree.ids) == list(range(900))
    for node, (start, stop) in enumerate(zip(tree.start, tree.stop)):
        points = tree.points[start:stop].astype(float)
        children = slice(*tree.child[node : node + 2])
        assert np.linalg.norm(points - points[0], axis=1).max() <= tree.radius[node]
        assert stop - start <= 16 or [start, *tree.stop[children]] == [
            *tree.start[children],
            stop,
        ]


def test_search_on_clustered_vectors_is_exact_and_prunes_most_pairs():
    ids = np.arange(20_000)
    points = generate_clustered_vectors(20_000, 16, 30)
    query_tree = build_cover_tree(ids[::20], points[::20])
    search = DualTreeSearch(query_tree, build_cover_tree(ids, points), 5)
    dot_products = query_tree.points.astype(float) @ points.T
    dot_products[np.arange(1000), query_tree.ids] = -np.inf
    assert (search.ids == np.argsort(-dot_products, kind="stable")[:, :5]).all()
    assert search.scored < 0.15 * dot_products.size


def test_ties_duplicates_and_edge_cases_match_brute_force(spark, any_limits):
    data = list(enumerate(generate_clustered_vectors(200, 3, 4).tolist())) + [
        (n, [90, 90, 90]) for n in range(200, 330)
    ]
    data += [
        (-5, [0, 0, 0]),
        (400, []),
        (405, [7]),
        (410, [2**30 + 1, 1, 0]),
        (411, [2**30 + 1, 2, 0]),
        (411, [9, 9, 9]),
    ]
    invalid_rows = [(None, [1, 2, 3]), (500, None), (505, [1, None, 3])]
    vectors = with_clashing_columns(make_df(spark, SCHEMA, data + invalid_rows))
    expected = brute_force([row for row in data if row[0] % 5 == 0], data, 4)
    assert_same_rows(
        top_k_search(vectors.filter("vec_id % 5 = 0"), vectors, 4), expected
    )


@pytest.mark.parametrize("data", [[], [(0, [1])], [(0, [1]), (1, [-2])]])
def test_handles_fewer_than_k_vectors(spark, data):
    vectors = make_df(spark, SCHEMA, data)
    assert_same_rows(top_k_search(vectors, vectors, 5), brute_force(data, data, 5))


def test_quantise_rounds_down_and_returns_null_for_non_finite_input(spark):
    rows = list(
        enumerate([[0.5, -0.001], None, [None], [float("nan")], [-float("inf")]])
    )
    vectors = make_df(spark, "n int, x array<float>", rows).select(
        "n", quantise(F.col("x"), 256).alias("x")
    )
    assert_same_rows(vectors.dropna(), [(0, [128, -1])])

import itertools
import random

import numpy as np
import pytest
import xxhash

from shelfrank.llm import queries
from shelfrank.llm.components import connected_components
from shelfrank.llm.pigeonhole import (
    BitPartitioning,
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
    choose_num_parts,
)
from shelfrank.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import assert_same_rows, data_dir, make_df, run_sql


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def brute_force_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3])
        for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(
    fingerprints: list[int], ids: list[int], max_distance: int
) -> list[int]:
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    labels = np.array(ids)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while (
        (min_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) < labels
    ).any():
        labels = min_labels
    return labels.tolist()


def generate_skewed_fingerprints() -> list[int]:
    """Generate fingerprints by random bit-flip walks; half the starting values share their low 30 bits."""
    rng, values = random.Random(7), set()
    for walk in range(120):
        value = rng.getrandbits(64) >> 30 * (walk % 2) << 30 * (walk % 2)
        for _ in range(8):
            value ^= sum(2**bit for bit in rng.sample(range(64), rng.randrange(1, 5)))
            values.add(to_signed_int64(value))
    return sorted(values)


@pytest.mark.parametrize(
    "distance, parts, max_cell", [(2, None, 1024), (2, 2, 1024), (2, 3, 2), (3, 3, 3)]
)
def test_hamming_edges_are_within_distance_and_preserve_components(
    spark, distance, parts, max_cell
):
    values = generate_skewed_fingerprints()
    edges = find_hamming_edges(
        make_df(spark, "fingerprint bigint", [(value,) for value in values]),
        distance,
        parts,
        max_cell,
    )
    assert all(
        ((high ^ low) % 2**64).bit_count() <= distance for high, low in edges.collect()
    )
    roots = dict(connected_components(edges).collect())
    assert [roots.get(value, value) for value in values] == brute_force_groups(
        values, values, distance
    )


def test_thresholds_minimise_cost_under_sum_constraint():
    costs = np.random.default_rng(8).random((3, 4, 50)).cumsum(axis=1)
    options = [
        option
        for option in itertools.product(range(-1, 3), repeat=3)
        if sum(option) == 0
    ]
    for row, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds) == min(
            options, key=lambda option: costs[range(3), np.add(option, 1), row].sum()
        )


def test_correlated_bits_are_grouped_into_one_skipped_partition(spark):
    bits = np.random.default_rng(9).integers(2, size=(4000, 64))
    bits[:, ::3] = bits[:, :1]
    assert sorted(group_correlated_bits(bits.T @ bits / len(bits), 3)[0]) == list(
        range(0, 64, 3)
    )
    values = np.packbits(bits, axis=1, bitorder="little").view(np.int64).ravel()
    partitioning = BitPartitioning(
        make_df(spark, "fingerprint bigint", [(value,) for value in values.tolist()]),
        4000,
        2,
        3,
    )
    assert (allocate_thresholds(partitioning.costs(values))[0] == -1).all()
    assert (choose_num_parts(10**6, 2), choose_num_parts(10**10, 2)) == (3, 2)


def test_long_chain_and_large_star_each_form_one_component(spark, any_limits):
    chain = random.Random(10).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(chain)] + [
        (999, n) for n in range(500, 900)
    ]
    expected = [(n, 0) for n in chain] + [(n, 500) for n in [*range(500, 900), 999]]
    assert_same_rows(
        connected_components(make_df(spark, "high bigint, low bigint", edges)), expected
    )


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    long_text = generate_text(1, 70_000)
    rows = [
        (9, None),
        (8, " \n"),
        (1, "One"),
        (2, "one"),
        (3, "É two"),
        (4, "é two"),
        (5, long_text),
        (6, f"{long_text} more"),
    ]
    rows += [
        (7, "a b c d"),
        (7, "a b c d"),
        (7, "A  b c d"),
        (None, "ONE"),
        (None, "all alone"),
    ]
    group_ids = [8, 8, 1, 1, 3, 4, 5, 5, 7, 7, 7, 1, None]
    docs = make_documents_df(spark, rows)
    expected = [
        (n, to_signed_int64(brute_force_fingerprint(text)), group_id)
        for (n, text), group_id in zip(rows, group_ids)
    ]
    assert_same_rows(near_duplicate_groups(docs), expected)
    deduplicated = drop_near_duplicates(docs).collect()
    assert set(deduplicated) <= set(docs.collect())
    assert sorted((row.doc_id for row in deduplicated), key=str) == [
        1,
        3,
        4,
        5,
        7,
        8,
        None,
    ]


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark):
    ids, texts = (
        run_sql("SELECT doc_id, text FROM documents", data_dir("sf0.01"))
        .to_pydict()
        .values()
    )
    values = list(map(brute_force_fingerprint, texts))
    expected = list(
        zip(
            ids,
            (f"{value:016x}" for value in values),
            brute_force_groups(values, ids, 2),
        )
    )
    assert_same_rows(queries.near_duplicates(spark, data_dir("sf0.01")), expected)

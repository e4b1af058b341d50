import random
from collections import Counter

import pytest

from shelfrank.llm import queries
from shelfrank.llm.mixing import allocate_budget, apply_mix_plan, plan_mix
from tests.llm.corpora import make_documents_df, get_physical_plan, generate_text
from tests.support import assert_same_rows, make_df, to_sorted_rows, settings


def brute_force_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped: dict = {}
    while len(capped) < len(sizes):
        budget_per_weight = (budget - sum(capped.values())) / sum(
            weights[name] for name in sizes if name not in capped
        )
        allocations = {
            name: budget_per_weight * weights[name]
            for name in sizes
            if name not in capped
        }
        newly_capped = {
            name: max_epochs * sizes[name]
            for name in allocations
            if allocations[name] > max_epochs * sizes[name]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped
    return capped


@pytest.mark.parametrize("volume", [0.5, 1.9, 3.0])
def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark, volume):
    sizes = {n: 3**n for n in range(9)}
    weights = {n: 1.0 + n % 4 for n in range(9)}
    sources = make_df(
        spark,
        "n int, source_size bigint, weight double",
        [(n, sizes[n], weights[n]) for n in sizes],
    )
    budget = volume * sum(sizes.values())
    expected = brute_force_targets(sizes, weights, budget, 2.0)
    assert_same_rows(
        allocate_budget(sources, budget, 2).select("n", "target"),
        list(expected.items()),
    )


def test_production_mix_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(3)
    names = ["", "B", "a", "hot", "silent", "é", "\U0001f99c", None]
    sources = rng.choices(
        [name for name in names if name != "silent"], [1, 1, 2, 9, 1, 1, 2], k=1500
    )
    rows = [
        (n, generate_text(n, rng.randrange(30)), source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (None, "no id", "a"),
        (7, "again", "a"),
        (7, "again", "a"),
        (-1, None, "silent"),
        (-2, " ", "B"),
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    weights = {name: queries.SOURCE_WEIGHTS[n % 3] for n, name in enumerate(names)}
    targets = brute_force_targets(sizes, weights, 1.5 * sizes.total(), 2)

    docs = make_documents_df(spark, rows)
    plan = queries.plan_production_mix(docs)
    assert "Python" not in get_physical_plan(plan)
    plan_rows = plan.collect()
    sampled_sizes = Counter()
    for row in plan_rows:
        source = row.doc.source
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            row.copies <= 2
            and abs(row.copies - row.target / max(row.source_size, 1)) < 1
        )
        sampled_sizes[source] += row.copies * row["size"]
    assert len(plan_rows) == len(rows)
    assert all(abs(sampled_sizes[name] - targets[name]) <= 16 for name in names)

    mixed = apply_mix_plan(plan)
    assert mixed.columns == docs.columns
    assert Counter(mixed.collect()) == Counter(
        row.doc for row in plan_rows for _ in range(row.copies)
    )
    with settings(
        spark,
        {"spark.shelfrank.maxGroupRows": "2", "spark.shelfrank.maxBroadcastBytes": "1"},
    ):
        assert to_sorted_rows(
            apply_mix_plan(queries.plan_production_mix(docs.repartition(5)))
        ) == to_sorted_rows(mixed)


def test_excludes_sources_without_positive_weight(spark):
    docs = make_documents_df(
        spark,
        [
            (1, generate_text(1, 200_000), "a"),
            (2, "x", "b"),
            (3, "y", "c"),
            (4, "z", "d"),
        ],
    )
    weights = make_df(
        spark,
        "source string, weight double",
        [("a", 1.0), ("b", None), ("c", -1.0), ("e", 9.0)],
    )
    plan = plan_mix(docs, weights, volume=5, max_epochs=3).select(
        "doc.doc_id", "size", "copies"
    )
    assert_same_rows(plan, [(1, 200_000, 3), (2, 1, 0), (3, 1, 0), (4, 1, 0)])


def test_empty_input_returns_empty_mix(spark):
    assert (
        apply_mix_plan(
            queries.plan_production_mix(make_documents_df(spark, []))
        ).count()
        == 0
    )

import random

import pytest

from shelfrank.llm.repeats import remove_repeated_passages
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import assert_same_rows


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    docs = [(doc_id, (text or "").split()) for doc_id, text in rows]
    first_doc_by_ngram: dict[tuple, int] = {}
    for doc_id, words in sorted(doc for doc in docs if doc[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    results = []
    for doc_id, words in docs:
        offsets = range(len(words) - window + 1) if doc_id is not None else []
        removed = {
            n
            for offset in offsets
            if first_doc_by_ngram[tuple(words[offset : offset + window])] < doc_id
            for n in range(offset, offset + window)
        }
        results.append(
            (
                doc_id,
                [word for n, word in enumerate(words) if n not in removed],
                len(words),
                len(removed),
            )
        )
    return results


def assert_equals_brute_force(spark, rows: list[tuple], window: int) -> None:
    cleaned = remove_repeated_passages(
        make_documents_df(spark, rows), window, block_bytes=20_000
    ).collect()
    actual = [
        (row.doc_id, row.text.split(), row.n_words, row.n_removed) for row in cleaned
    ]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, window), key=repr)


@pytest.mark.parametrize("window, vocabulary", [(2, 60), (5, 6), (12, 2)])
def test_graphs_with_branches_and_cycles_match_brute_force(spark, window, vocabulary):
    rows = [(n * 37 % 290, generate_text(n, n % 60, vocabulary)) for n in range(300)]
    assert_equals_brute_force(spark, rows, window)


def test_duplicates_shared_passages_and_edge_cases_match_brute_force(spark):
    rng = random.Random(4)
    passage = generate_text(0, 300).split()
    rows = [
        (None, " ".join(passage)),
        (-3, None),
        (-2, ""),
        (-1, generate_text(1, 70)),
        (-1, generate_text(1, 70)),
    ]
    for doc_id in rng.sample(range(1000), 150):
        start = rng.randrange(200)
        excerpt = [
            word if rng.random() > 0.01 else "typo"
            for word in passage[start : start + rng.randrange(45, 130)]
        ]
        rows.append(
            (
                doc_id,
                "\n".join(
                    [
                        generate_text(doc_id + 9, doc_id % 7),
                        *excerpt,
                        generate_text(doc_id + 5000, doc_id % 3),
                    ]
                ),
            )
        )
    rows += [(1000 + n, "la " * (48 + n) + "di da " * 40 * (n % 2)) for n in range(6)]
    rows += [(2000 + n, generate_text(2, 60)) for n in range(200)]
    rows += [
        (3000, generate_text(3, 50_000)),
        (3001, "new " + generate_text(3, 60_000)),
        (3002, generate_text(4, 60) + " " + generate_text(4, 60)),
    ]
    assert_equals_brute_force(spark, rows, 50)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = make_documents_df(
        spark, [(1, "é b c"), (2, "Ä\tx é  b\nc y\n"), (3, "É b c")]
    )
    expected = [
        (1, "é b c", 3, 0, []),
        (2, "Ä\tx  y\n", 6, 3, [{"start": 2, "end": 5}]),
        (3, "É b c", 3, 0, []),
    ]
    assert_same_rows(remove_repeated_passages(docs, 3), expected)


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0
    assert_same_rows(
        remove_repeated_passages(make_documents_df(spark, [(1, None)])),
        [(1, "", 0, 0, [])],
    )

import pyarrow.parquet as pq

from shelfrank.llm.digest_index import DigestIndex
from tests.llm.corpora import make_documents_df, get_physical_plan, generate_text
from tests.support import assert_same_rows, make_df

LONG_TEXT = generate_text(1, 300_000)
FIRST_BATCH = [
    (1, "Same"),
    (2, "sAME"),
    (3, "É"),
    (4, "é"),
    (5, None),
    (6, ""),
    (7, "twice"),
    (7, "twice"),
]
FIRST_BATCH += [
    (None, "same"),
    (None, "no id"),
    (8, LONG_TEXT),
    (9, f"{LONG_TEXT}!"),
    (10, "INDIGO"),
    (11, "indigo"),
]
SECOND_BATCH = [(20, "SAME"), (21, "new"), (22, "New"), (7, "twice")]


def test_deduplication_keeps_highest_doc_id(spark, tmp_path, any_limits):
    index = DigestIndex(spark, str(tmp_path))
    docs = make_documents_df(spark, FIRST_BATCH)
    expected = [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 6, 2, False),
    ]
    expected += [
        (6, 6, 2, True),
        (7, 7, 2, True),
        (7, 7, 2, False),
        (None, 2, 3, False),
        (None, None, 1, True),
    ]
    expected += [
        (8, 8, 1, True),
        (9, 9, 1, True),
        (10, 11, 2, False),
        (11, 11, 2, True),
    ]
    assert_same_rows(index.add(docs, "first").drop("digest"), expected)
    deduplicated = index.deduplicate(docs, "first")
    assert deduplicated.columns == docs.columns and "Python" not in get_physical_plan(
        deduplicated
    )
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [row for row, decision in zip(FIRST_BATCH, expected) if decision[3]],
    )


def test_index_persists_in_files_and_batch_replay_is_idempotent(spark, tmp_path):
    tables_before = {table.name for table in spark.catalog.listTables()}
    DigestIndex(spark, str(tmp_path), buckets=5).add(
        make_documents_df(spark, FIRST_BATCH), "first"
    )
    assert {table.name for table in spark.catalog.listTables()} == tables_before
    for file in tmp_path.glob("*.parquet"):
        digests = pq.read_table(file)["digest"].to_pylist()
        assert digests == sorted(digests)
    index = DigestIndex(spark, str(tmp_path), buckets=2)
    expected = [
        (20, 2, 1, False),
        (21, 22, 2, False),
        (22, 22, 2, True),
        (7, 7, 1, False),
    ]
    for _ in range(2):
        assert_same_rows(
            index.add(make_documents_df(spark, SECOND_BATCH), "second").drop("digest"),
            expected,
        )
        assert index.entries().count() == 10

    plan = get_physical_plan(
        index.unknown(make_df(spark, "digest binary", [(b"x",), (b"y",)]))
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_empty_batch_adds_no_entries(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    assert (
        index.deduplicate(make_documents_df(spark, []), "none").count()
        == index.entries().count()
        == 0
    )

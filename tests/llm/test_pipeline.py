from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfrank.sources.scratch import materialize
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import make_arrow_table

# "grobnik" is a made-up word that stands in for a toxic term.
CLEAN_DOCS = [(n, generate_text(n, 30, 200), "abc"[n % 3]) for n in range(300)]
TOXIC_DOCS = [(n, f"{generate_text(n, 30, 200)} grobnik", "a") for n in range(300, 340)]
EDGE_CASE_DOCS = [
    (400, generate_text(0, 20_000, 200), None),
    (401, generate_text(0, 20_001, 200), None),
    (402, None, "b"),
    (403, " ", "b"),
]
EDGE_CASE_DOCS += [
    (404, CLEAN_DOCS[0][1].upper(), "c"),
    CLEAN_DOCS[1],
    (None, "without an id", "c"),
]


def write_labels(directory, rows: list[tuple]) -> str:
    pq.write_table(
        make_arrow_table("doc_id bigint, toxic int", rows), directory / "labels.parquet"
    )
    return str(directory)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    input_dir = write_labels(tmp_path, [(n, int(n >= 300)) for n in range(0, 340, 2)])
    docs = input_docs = make_documents_df(
        spark, CLEAN_DOCS + TOXIC_DOCS + EDGE_CASE_DOCS
    )
    id_counts = [Counter(row[0] for row in CLEAN_DOCS + TOXIC_DOCS + EDGE_CASE_DOCS)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_docs.columns
        docs = materialize(stage(spark, docs, input_dir))
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))
    assert id_counts[0] - id_counts[1] == Counter(range(300, 340))
    assert id_counts[1] - id_counts[2] == Counter([0, 1])
    assert id_counts[2] - id_counts[3] == Counter([401, 403])
    assert set(id_counts[4]) <= set(id_counts[3]) and max(id_counts[4].values()) == 2
    assert id_counts[5] == id_counts[4] and docs.filter("NOT round_trip").isEmpty()


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_empty_or_all_null_corpus_returns_no_rows(spark, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, write_labels(tmp_path, [])).count() == 0

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import queries
from shelfrank.llm.toxicity import SparseSample, fit_toxicity, pu_risk
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import data_dir, make_df, to_sorted_rows

# The insults are made up for the test. Every tenth document has one.
INSULTS = ["grobnik", "snarfle", "blatherskite"]
ROWS = [
    (n, generate_text(n, 40, 300) + (f" {INSULTS[n % 3]}" if n % 10 == 0 else ""))
    for n in range(1500)
]


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(spark, [*ROWS, (None, None), (1, ""), ROWS[0]])
    return fit_toxicity(
        docs.filter("doc_id % 20 = 0"), docs, prior=0.1, max_unlabelled=1000
    )


def test_drops_unlabelled_toxic_text_and_keeps_clean_text(spark, model):
    docs = make_documents_df(spark, ROWS)
    assert to_sorted_rows(model.drop_toxic(docs)) == to_sorted_rows(
        docs.filter("doc_id % 10 != 0")
    )


def test_scores_full_text_ignoring_case_and_punctuation(spark, model):
    long_text = generate_text(0, 300_000, 300)
    texts = [None, "", "?!", long_text, f"{long_text} snarfle", "“GROBNIK”!"]
    scores = dict(
        make_documents_df(spark, list(enumerate(texts)))
        .select("doc_id", model.score())
        .collect()
    )
    assert [scores[n] >= 0.5 for n in range(6)] == [False] * 4 + [True] * 2
    assert 0 < scores[0] == scores[1] == min(scores.values())


@pytest.mark.parametrize("prior, is_clamped", [(0.2, False), (0.9, True)])
def test_pu_risk_matches_formula_and_numerical_gradient(prior, is_clamped):
    toxic = SparseSample(2, np.array([0, 0, 1]), np.array([0, 1, 1]))
    unlabelled = SparseSample(4, np.array([0, 1]), np.array([0, 2]))
    parameters = np.array([3.0, 0.5, -2.0])
    toxic_mean, unlabelled_mean = (
        (1 / (1 + np.exp(-np.array(z)))).mean() for z in ([1, 1.5], [1, -2, -1.5, -2])
    )
    assert (unlabelled_mean < prior * toxic_mean) == is_clamped
    risk, gradient = pu_risk(parameters, toxic, unlabelled, prior)
    assert risk == pytest.approx(
        prior * (1 - toxic_mean) + max(0, unlabelled_mean - prior * toxic_mean)
    )
    perturbed_risks = [
        pu_risk(parameters + step, toxic, unlabelled, prior)[0]
        for step in 1e-7 * np.eye(3)
    ]
    assert np.allclose((np.array(perturbed_risks) - risk) / 1e-7, gradient, atol=1e-6)


def test_score_equals_prior_without_positive_examples(spark):
    docs = make_documents_df(spark, ROWS[:3])
    empty_df = make_documents_df(spark, [])
    assert [
        row[0]
        for row in docs.select(fit_toxicity(empty_df, docs, 0.2).score()).collect()
    ] == [pytest.approx(0.2)] * 3
    assert fit_toxicity(docs.limit(1), docs, 0.2).drop_toxic(empty_df).count() == 0


def test_keeps_clean_text_with_few_examples_and_high_prior(spark):
    rows = [(n, generate_text(n, 20) + " grobnik" * (n < 18)) for n in range(30)]
    docs = make_documents_df(spark, rows)
    clean_docs = fit_toxicity(docs.filter("doc_id < 15"), docs, prior=0.6).drop_toxic(
        docs
    )
    assert sorted(row.doc_id for row in clean_docs.collect()) == list(range(18, 30))


def test_insult_seen_only_with_another_still_raises_score(spark):
    rows = [
        (n, generate_text(n, 20, 300) + " grobnik" * (n < 100) + " snarfle" * (n < 97))
        for n in range(1000)
    ]
    docs = make_documents_df(spark, rows)
    model = fit_toxicity(docs.filter("doc_id < 100"), docs, prior=0.1)
    scores = dict(
        make_documents_df(spark, [(0, "w1"), (1, "w1 snarfle")])
        .select("doc_id", model.score())
        .collect()
    )
    assert scores[1] > 5 * scores[0]


def test_detects_word_that_is_toxic_only_when_repeated(spark):
    rows = [
        (n, generate_text(n, 20, 300) + " grobnik" * (3 if n < 100 else n % 2))
        for n in range(1000)
    ]
    docs = make_documents_df(spark, rows)
    clean_docs = fit_toxicity(docs.filter("doc_id < 50"), docs, prior=0.1).drop_toxic(
        docs
    )
    assert sorted(row.doc_id for row in clean_docs.collect()) == list(range(100, 1000))


def test_held_out_labels_do_not_leak_into_training(spark):
    docs = make_documents_df(spark, ROWS)
    labels = make_df(
        spark,
        "doc_id bigint, toxic int",
        [*((n, int(n % 10 == 0)) for n in range(900)), (None, 1), (950, None)],
    )
    flipped_labels = labels.withColumn(
        "toxic",
        F.when(queries.is_held_out(F.col("doc_id")), 1).otherwise(F.col("toxic")),
    )
    first, second = (
        queries.train_toxicity_model(docs, label_df)
        for label_df in (labels, flipped_labels)
    )
    assert len(first.weights) and first.weights.tolist() == second.weights.tolist()
    assert first.bias == second.bias


def test_held_out_accuracy_on_sample_corpus(spark):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    predictions = (
        queries.toxicity_scores(spark, data_dir("sf0.1"))
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rates = dict(predictions.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.01

"""Queries that run each corpus operator with production settings on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import (
    chat,
    html_text,
    mixing,
    personal_data,
    repeats,
    search,
    simhash,
    tokenization,
    toxicity,
)
from shelfrank.llm.digest_index import DigestIndex
from shelfrank.llm.piece_model import PieceModel
from shelfrank.llm.tables import read_corpus_table
from shelfrank.llm.words import split_words
from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.ordering import add_global_position
from shelfrank.sources.scratch import materialize, new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
MAX_TOXIC_EXAMPLES = 20_000


def is_held_out(doc_id: Column) -> Column:
    """Flag the 20% of documents held out from training to evaluate the toxicity model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train on up to ``MAX_TOXIC_EXAMPLES`` positive examples, using all training text as unlabelled data.

    Negative labels are used only to estimate the class prior. Held-out documents are excluded.
    """
    in_training = ~is_held_out(F.col("doc_id"))
    docs = docs.select("doc_id", "text").filter(in_training)
    labels = labels.filter(in_training)
    prior = labels.agg(F.expr("avg(int(toxic = 1))")).first()[0] or 0.0
    positive_ids = labels.filter("toxic = 1").select("doc_id").distinct()
    positive_ids = positive_ids.orderBy(F.xxhash64("doc_id")).limit(MAX_TOXIC_EXAMPLES)
    positive_docs = skew_safe_join(
        docs, positive_ids, "doc_id", "left_semi", MAX_TOXIC_EXAMPLES
    )
    return toxicity.fit_toxicity(positive_docs, docs, prior, MAX_TOXIC_EXAMPLES)


def plan_production_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus word count, capped at two epochs per source.

    ``SOURCE_WEIGHTS`` are assigned round-robin to the sources, sorted by name with nulls last.
    """
    sources = add_global_position(
        materialize(docs.select("source").distinct()), [F.asc_nulls_last("source")]
    )
    weight_index = ((F.col("position") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    weights = sources.select(
        "source", F.lit(list(SOURCE_WEIGHTS))[weight_index].alias("weight")
    )
    return mixing.plan_mix(docs, weights, volume=1.5, max_epochs=2)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    return tokenization.encode(
        read_corpus_table(spark, data_dir, "documents"), PieceModel()
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    plan = plan_production_mix(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "text", "source"
        )
    )
    return plan.selectExpr(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, read_corpus_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        model.score().alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", html_text.main_text().alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words seen in earlier documents; return word counts and a hash of the remaining text."""
    cleaned = repeats.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=50
    )
    digest = F.sha2(F.array_join(split_words(F.col("text")), " "), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by inner product, with vectors quantised to 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantise(F.col("embedding"), 256).alias("vector")
    )
    return search.top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation into 2,048-token windows, with the spans to train on."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents through a new digest index, mapping each to the document retained for its text."""
    index = DigestIndex(spark, new_scratch_path(spark, "digests"))
    report = index.add(
        read_corpus_table(spark, data_dir, "documents"), delivery="documents"
    )
    return report.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a hash of the unobfuscated ones."""
    docs = read_corpus_table(spark, data_dir, "documents")
    detections = docs.select("doc_id", personal_data.detect_pii().alias("found"))

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"

    return detections.withColumn(
        "plain", F.expr("filter(found, s -> NOT s.disguised)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(plain, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in personal_data.PII_KINDS
        ),
        f"sha2({format_spans_sql('plain')}, 256) AS base_sha256",
        f"{format_spans_sql('found')} AS spans",
    )

"""Pipeline that turns raw documents into token ids for a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. Every stage but the last returns rows of ``docs`` unchanged,
including any extra columns. All stages read texts without truncation, treat null text as empty, accept
null and duplicate ids, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm import mixing, queries, simhash, tokenization
from shelfrank.llm.digest_index import DigestIndex
from shelfrank.llm.piece_model import PieceModel
from shelfrank.llm.tables import read_corpus_table, limit_arrow_batch_size
from shelfrank.sources.scratch import materialize, new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``labels``. With no training examples, keep all rows."""
    return queries.train_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text counts as empty."""
    return DigestIndex(spark, new_scratch_path(spark, "digests")).deduplicate(
        docs, delivery="documents"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash group, the one with the smallest id. Texts with no words form one group."""
    limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the production mix, emitting each row zero, one or two times."""
    return mixing.apply_mix_plan(queries.plan_production_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and verify by decoding. Null text yields no token ids."""
    limit_arrow_batch_size(spark)
    return tokenization.encode(docs, PieceModel())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally.
CLASHING_COLUMNS = "id doc block offset row_key digest kept size draw weight target copies score fingerprint key"


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in [*CLASHING_COLUMNS.split(), "a.b"]}
    )


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, source])`` rows and add clashing columns."""
    df = make_df(spark, "doc_id bigint, text string, source string", rows)
    return with_clashing_columns(df.repartition(3))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

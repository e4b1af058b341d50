"""Resample corpus sources to match target mixture weights, in pure Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.words import split_words
from shelfrank.operators.joins import skew_safe_join
from shelfrank.session import max_group_rows
from shelfrank.sources.scratch import materialize, materialize_with_metrics

_RADIX_BITS = 8


def allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate ``budget`` across ``sources`` in proportion to ``weight``, adding a ``target`` column.

    Each source is capped at ``max_epochs`` times its ``source_size``. The excess from capped sources
    is redistributed among the others until none exceeds its cap. If all are capped, the remaining
    budget is unused. Each iteration collects only three aggregates, regardless of the source count.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * scale >= cap
        n_capped, capped_total, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * scale))
        scale = max(scale, (budget - (capped_total or 0.0)) / uncapped_weight)
        prev_n_capped = n_capped


def _find_quota_cutoffs(
    doc_sizes: DataFrame, quotas: DataFrame, n_sources: int
) -> DataFrame:
    """Find the ``draw`` at which each source's cumulative size, in draw order, exceeds its quota ``rest``.

    Radix histograms narrow the search one byte of the draw at a time until few enough rows remain to
    sort, so a skewed source never ends up in a single task. In the result, ``rest`` is the quota left
    unfilled by the documents before the cutoff.
    """
    candidates = skew_safe_join(doc_sizes, quotas, "source_key", table_rows=n_sources)
    shift = 64 - _RADIX_BITS
    while True:
        bins = candidates.groupBy(
            "source_key", "rest", F.shiftright("draw", shift).alias("cut")
        ).agg(F.expr("sum(size) AS words"), F.expr("count(*) AS rows"))
        preceding_words = (
            "(sum(words) OVER (PARTITION BY source_key ORDER BY cut) - words)"
        )
        cutoff_bins = bins.withColumn(
            "rest", F.expr(f"rest - {preceding_words}")
        ).filter("rest >= 0 AND rest < words")
        cutoff_bins, metrics = materialize_with_metrics(
            cutoff_bins, largest="coalesce(max(rows), 0)"
        )
        if not shift:
            return cutoff_bins.select("source_key", "cut", "rest")
        binned = doc_sizes.withColumn("cut", F.shiftright("draw", shift))
        join_keys = ["source_key", "cut"]
        candidates = skew_safe_join(
            binned,
            cutoff_bins.select(*join_keys, "rest"),
            join_keys,
            table_rows=n_sources,
        )
        shift = (
            0
            if metrics["largest"] <= max_group_rows(doc_sizes.sparkSession)
            else shift - _RADIX_BITS
        )


def _select_top_up_docs(
    doc_sizes: DataFrame, cutoffs: DataFrame, n_sources: int
) -> DataFrame:
    """Return, per source, the draw of the extra document that most reduces the quota error, if any does."""
    candidates = skew_safe_join(
        doc_sizes, cutoffs, "source_key", table_rows=n_sources
    ).filter("draw >= cut AND size < 2 * rest")
    quota_errors = candidates.groupBy("source_key", "rest", "draw").agg(
        F.expr("abs(sum(size) - rest) AS miss")
    )
    best_draw = F.expr("min_by(draw, struct(miss, draw)) AS filler")
    return quota_errors.filter("miss < rest").groupBy("source_key").agg(best_draw)


def _null_safe_source_key(source_col: str) -> Column:
    """Build a null-safe join key from the source column."""
    return F.coalesce(
        F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")
    ).alias("source_key")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``volume`` times the total word count is allocated by ``weights``, a table of
    ``(source, weight)``; see ``allocate_budget``. Every document is included once per full epoch of its
    source. For the remaining partial epoch, documents are sampled in seeded random order while they
    fit, followed by the one that best fills the remaining quota. A source therefore deviates from its
    target by at most half a document, and usually far less. Rows with the same id and text share one
    random draw and count as one document.

    Returns ``doc`` (the input row), ``size`` (its word count), ``source_size``, ``target`` and
    ``copies`` for each row. Null text counts as zero words, and a null source is treated like any
    other. Sources with no words or no positive weight are excluded from the mix; duplicate weights for
    a source are summed. Documents are never truncated. Extra columns are preserved inside ``doc``, and
    empty input returns no rows.
    """
    if volume < 0 or max_epochs < 0:
        raise ValueError("volume and max_epochs must not be negative")
    sized_docs = docs.select(
        F.struct("*").alias("doc"),
        _null_safe_source_key(source_col),
        F.size(split_words(F.col(text_col))).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), id_col, text_col).alias("draw"),
    )
    doc_sizes = materialize(sized_docs.drop("doc"))
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    sources, metrics = materialize_with_metrics(
        doc_sizes.selectExpr("source_key", "size", "0D AS weight")
        .union(weights.select(_null_safe_source_key("source"), F.lit(0), weight))
        .groupBy("source_key")
        .agg(F.expr("sum(size) AS source_size"), F.expr("sum(weight) AS weight")),
        n="count(*)",
        words="coalesce(sum(source_size), 0)",
    )
    target_words = "bigint(floor(target))"
    epoch_words = "greatest(source_size, 1)"
    quotas = allocate_budget(sources, volume * metrics["words"], max_epochs).selectExpr(
        "source_key",
        "source_size",
        "target",
        f"{target_words} DIV {epoch_words} AS epochs",
        f"{target_words} % {epoch_words} AS rest",
    )
    cutoffs = _find_quota_cutoffs(
        doc_sizes, quotas.filter("rest > 0").select("source_key", "rest"), metrics["n"]
    )
    sampling_rules = quotas
    for lookup in (
        cutoffs.drop("rest"),
        _select_top_up_docs(doc_sizes, cutoffs, metrics["n"]),
    ):
        sampling_rules = skew_safe_join(
            sampling_rules, lookup, "source_key", "left", metrics["n"]
        )
    copies_expr = "epochs + if(draw < cut OR draw = filler, 1, 0) AS copies"
    plan = skew_safe_join(
        sized_docs, sampling_rules, "source_key", "left", metrics["n"]
    )
    return plan.selectExpr("doc", "size", "source_size", "target", copies_expr)


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand a ``plan_mix`` result by repeating each original document row ``copies`` times."""
    return plan.selectExpr("doc", "explode(array_repeat(0, int(copies)))").select(
        "doc.*"
    )

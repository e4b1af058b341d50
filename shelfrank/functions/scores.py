"""Score arithmetic and the sort order shared by all rankings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare scores at nine decimal places so floating-point summation order cannot change a ranking.
RANK_SCALE = 1e9
SUM_BITS = 36


def rank_key(score: str) -> Column:
    """Scale ``score`` by ``RANK_SCALE`` and round it to the nearest integer."""
    return F.expr(f"rint(({score}) * {RANK_SCALE}D)")


def score_desc_order(score: str, tiebreaker: str = "product_id") -> list[Column]:
    """Return sort columns that order by ``score`` descending, then ``tiebreaker`` ascending."""
    return [rank_key(score).desc(), F.expr(tiebreaker)]


def sigmoid(logit: str) -> Column:
    return F.expr(f"1D / (1D + exp(-({logit})))")


def deterministic_sum_sql(term: str, bits: int = SUM_BITS) -> str:
    """Return SQL for a sum that is independent of row order, for any number of rows.

    Terms are rounded to multiples of 2**-bits and summed as decimals. Individual terms with a
    magnitude of 2**(63 - bits) or more would overflow, so they are summed in floating point instead.
    """
    scaled_term = f"rint(({term}) * {2**bits}D)"
    fits_in_bigint = f"abs({scaled_term}) < {2**63}D"
    exact_sum = (
        f"sum(cast(bigint(if({fits_in_bigint}, {scaled_term}, 0D)) AS decimal(28)))"
    )
    return f"(double({exact_sum}) + sum(if({fits_in_bigint}, 0D, {scaled_term}))) / {2**bits}D"

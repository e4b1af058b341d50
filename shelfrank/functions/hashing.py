"""Deterministic pseudo-random values derived by hashing a seed with a row's keys.

Results are independent of row order and partitioning, so task retries and reruns reproduce them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def _hash_sql(seed: int, salt: str, *keys: str) -> str:
    return f"xxhash64({int(seed)}L, '{salt}', {', '.join(keys)})"


def seeded_hash(seed: int, salt: str, *keys: str) -> Column:
    """Return a uniform 64-bit hash. Different salts give independent values for the same keys."""
    return F.expr(_hash_sql(seed, salt, *keys))


def sample_positions(
    seed: int, key: str, sample_size: int, population_size: int
) -> Column:
    """Sample ``sample_size`` distinct integers uniformly from 1 to ``population_size``, independently per key.

    Uses Floyd's algorithm (Bentley and Floyd 1987), which needs one hash per sampled value.
    """
    if sample_size >= population_size:
        return F.expr(f"slice(sequence(0, {population_size}), 2, {population_size})")
    candidate_sql = f"int(pmod({_hash_sql(seed, 'draw', key, 'top')}, top)) + 1"
    return F.expr(
        f"""aggregate(
            slice(sequence({population_size - sample_size}, {population_size}), 2, {sample_size}),
            cast(array() AS array<int>),
            (drawn, top) -> concat(drawn, array(if(array_contains(drawn, {candidate_sql}), top, {candidate_sql}))))"""
    )


def random_vector(seed: int, size: int, bound: float, *keys: str) -> Column:
    """Return an array of ``size`` values uniformly distributed between ``-bound`` and ``bound``."""
    element_sql = f"{_hash_sql(seed, 'vector', *keys, 'place')} * {bound / 2**63!r}D"
    return F.expr(f"transform(sequence(1, {size}), place -> {element_sql})")


def content_digest_sql(*columns: str) -> str:
    """Return aggregate SQL that computes an order-independent checksum of the rows."""
    return f"concat_ws(':', count(*), sum(cast(xxhash64({', '.join(columns)}) AS decimal(28))))"

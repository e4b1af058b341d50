"""Hamming-distance similarity join on 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m parts and assign each a threshold of at least -1, such that the thresholds sum
to ``distance - m + 1``. Two fingerprints within ``distance`` are then within the threshold on at
least one part (Qin et al., 2018). Any such allocation finds every matching pair, so each fingerprint
uses the one that minimises its estimated candidate count. A threshold of -1 skips the part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import skew_safe_join
from shelfrank.session import repartition_for_fanout
from shelfrank.sources.scratch import materialize_with_metrics

FINGERPRINT_BITS = 64
_HISTOGRAM_BITS = 11
# Shuffling and sorting one probe costs about as much as verifying this many candidates.
_PROBE_COST = 16


def _bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(
        -(2**bit) if bit == FINGERPRINT_BITS - 1 else 2**bit for bit in map(int, bits)
    )


def _flip_masks(bits: Sequence[int], max_flips: int) -> list[int]:
    return [
        _bitmask(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    ]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, count) for count in range(radius + 1))


def _to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8).reshape(-1, 8),
        axis=1,
        bitorder="little",
    )


def _aggregate_bit_counts(fingerprints: DataFrame, size: int, count_fn) -> np.ndarray:
    """Sum ``count_fn(bit_matrix)``, a vector of ``size`` integer counts, over all fingerprint batches."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += count_fn(_to_bit_matrix(batch["fingerprint"].to_numpy())).astype(
                np.int64
            )
        yield pa.record_batch({"place": np.flatnonzero(total), "n": total[total != 0]})

    sums = (
        fingerprints.mapInArrow(sum_partition, "place bigint, n bigint")
        .groupBy("place")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(size)
    totals[sums[0].to_numpy()] = sums[1].to_numpy()
    return totals


def choose_num_parts(n_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost part count, assuming uniform bits. Wider parts mean more probes but fewer candidates."""

    def estimate_cost(n_parts: int) -> float:
        width, (base_budget, remainder) = FINGERPRINT_BITS // n_parts, divmod(
            distance + 1, n_parts
        )
        n_probes = remainder * _hamming_ball_size(width, base_budget) + (
            n_parts - remainder
        ) * _hamming_ball_size(width, base_budget - 1)
        return n_probes * (_PROBE_COST + n_fingerprints / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(cooccurrence: np.ndarray, n_parts: int) -> list[list[int]]:
    """Greedily cluster the most correlated bits into ``n_parts`` groups of near-equal size.

    ``cooccurrence[i, j]`` is the fraction of fingerprints with both bits i and j set. Concentrating the
    skew in a few parts keeps the others selective, so threshold allocation can avoid the skewed ones.
    """
    bit_means = np.diag(cooccurrence)
    stddev = np.sqrt(bit_means * (1 - bit_means))
    scale = np.outer(stddev, stddev)
    covariance = np.abs(cooccurrence - np.outer(bit_means, bit_means))
    # A constant bit adds no information, so treat it as fully correlated with every other bit.
    correlation = np.divide(covariance, scale, out=np.ones_like(scale), where=scale > 0)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for size in map(len, np.array_split(unassigned, n_parts)):
        group: list[int] = []
        while len(group) < size:
            group.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds ``[part, row]``, where ``costs[part, t + 1, row]`` is the cost of t.

    Uses dynamic programming over the parts; the state is how much of the ``distance + 1`` budget is used.
    """
    n_parts, n_states, n_rows = costs.shape
    min_costs = costs[0]
    choices = [np.repeat(np.arange(n_states)[:, None], n_rows, axis=1)]
    for part in range(1, n_parts):
        candidate_costs = np.full((n_states, n_states, n_rows), np.inf)
        for part_budget in range(n_states):
            candidate_costs[part_budget, part_budget:] = (
                costs[part, part_budget] + min_costs[: n_states - part_budget]
            )
        min_costs = candidate_costs.min(axis=0)
        choices.append(candidate_costs.argmin(axis=0))
    thresholds = np.empty((n_parts, n_rows), np.int64)
    remaining = np.full(n_rows, n_states - 1)
    for part in reversed(range(n_parts)):
        allocated = choices[part][remaining, np.arange(n_rows)]
        thresholds[part], remaining = allocated - 1, remaining - allocated
    return thresholds


def _extract_field_values(bits: np.ndarray, field: Sequence[int]) -> np.ndarray:
    return bits[:, field].astype(np.int64) @ (1 << np.arange(len(field)))


class BitPartitioning:
    """A partitioning of the fingerprint bits, with histograms for estimating candidate counts."""

    def __init__(self, fingerprints: DataFrame, n: int, distance: int, n_parts: int):
        self.n, self.distance = max(n, 1), distance
        pair_counts = _aggregate_bit_counts(
            fingerprints,
            FINGERPRINT_BITS * FINGERPRINT_BITS,
            lambda bits: (bits.T @ bits.astype(float)).ravel(),
        )
        self.groups = group_correlated_bits(
            pair_counts.reshape(FINGERPRINT_BITS, FINGERPRINT_BITS) / self.n, n_parts
        )
        # A part is too wide for a single histogram, so split it into fields with one histogram each.
        fields = [
            (part, field)
            for part, group in enumerate(self.groups)
            for field in np.array_split(group, math.ceil(len(group) / _HISTOGRAM_BITS))
        ]
        n_bins = 2**_HISTOGRAM_BITS

        def build_histograms(bits: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [
                    np.bincount(_extract_field_values(bits, field), minlength=n_bins)
                    for _, field in fields
                ]
            )

        frequencies = (
            _aggregate_bit_counts(
                fingerprints, len(fields) * n_bins, build_histograms
            ).reshape(-1, n_bins)
            / self.n
        )
        # rings[f, d, v] is the fraction of fingerprints whose field f is at Hamming distance d from value v.
        self.fields = fields
        self.rings = np.zeros((len(fields), distance + 1, n_bins))
        for mask in _flip_masks(range(_HISTOGRAM_BITS), distance):
            self.rings[:, mask.bit_count()] += frequencies[:, np.arange(n_bins) ^ mask]

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate probe plus candidate costs for ``allocate_thresholds``, assuming a part's fields are independent."""
        bits = _to_bit_matrix(fingerprints)
        n_distances = self.distance + 1
        candidate_counts = np.zeros((len(self.groups), n_distances, len(fingerprints)))
        candidate_counts[:, 0] = self.n
        for (part, field), distance_table in zip(self.fields, self.rings):
            distance_probs = distance_table[:, _extract_field_values(bits, field)]
            candidate_counts[part] = [
                (candidate_counts[part, : d + 1] * distance_probs[d::-1]).sum(axis=0)
                for d in range(n_distances)
            ]
        probe_counts = np.array(
            [
                [
                    _hamming_ball_size(len(group), radius)
                    for radius in range(n_distances)
                ]
                for group in self.groups
            ]
        )
        return np.pad(
            candidate_counts.cumsum(axis=1) + _PROBE_COST * probe_counts[:, :, None],
            [(0, 0), (1, 0), (0, 0)],
        )

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the ``(part, signature)`` buckets to probe for each fingerprint."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            for part, (group, thresholds) in enumerate(
                zip(self.groups, allocate_thresholds(self.costs(fingerprints)))
            ):
                for radius in np.unique(thresholds[thresholds >= 0]):
                    selected = fingerprints[thresholds == radius]
                    masks = np.array(_flip_masks(group, radius))
                    signatures = ((selected & _bitmask(group))[:, None] ^ masks).ravel()
                    part_ids = np.full(len(signatures), part, np.int32)
                    columns = [part_ids, signatures, np.repeat(selected, len(masks))]
                    yield pa.record_batch(columns, ["part", "signature", "fingerprint"])

    def cells(self) -> Column:
        """Explode each fingerprint into the ``(part, signature)`` buckets it belongs to."""
        signatures = [
            F.col("fingerprint").bitwiseAND(_bitmask(group)) for group in self.groups
        ]
        return F.posexplode(F.array(*signatures)).alias("part", "signature")


def _find_midpoint_edges(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return edges with the same connected components as all matching pairs, at a fixed cost per fingerprint.

    Two fingerprints are within ``distance`` if and only if they share a Hamming midpoint. A fingerprint
    at most half the distance from a midpoint matches all others that share it, so a star graph with
    that fingerprint as its hub preserves their connectivity.
    """
    masks = F.split(
        F.lit(
            ",".join(
                map(str, _flip_masks(range(FINGERPRINT_BITS), (distance + 1) // 2))
            )
        ),
        ",",
    )
    exploded = repartition_for_fanout(fingerprints, "fingerprint").withColumn(
        "flip", F.explode(masks.cast("array<bigint>"))
    )
    hub_expr = f"min(if(bit_count(flip) <= {distance // 2}, fingerprint, NULL))"
    star_edges = exploded.selectExpr(
        "fingerprint", f"{hub_expr} OVER (PARTITION BY fingerprint ^ flip) AS hub"
    )
    return star_edges.filter("hub != fingerprint").selectExpr(
        "greatest(fingerprint, hub) AS high", "least(fingerprint, hub) AS low"
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    distance: int,
    n_parts: int | None = None,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Return ``(high, low)`` edges within Hamming ``distance`` that transitively connect all matching pairs.

    Probes are joined to the buckets and verified in the join. A hot bucket with more than
    ``max_bucket_size`` distinct fingerprints, such as a large cluster of near-duplicates, is excluded
    from the pairwise join: its members and the fingerprints probing it are connected through midpoints
    instead. ``n_parts`` and ``max_bucket_size`` affect performance, not the connected components.
    """
    distinct, metrics = materialize_with_metrics(
        fingerprints.select("fingerprint").distinct(), n="count(*)"
    )
    partitioning = BitPartitioning(
        distinct,
        metrics["n"],
        distance,
        n_parts or choose_num_parts(metrics["n"], distance),
    )
    bucket_keys = ["part", "signature"]
    members = distinct.select(partitioning.cells(), "fingerprint")
    probes = distinct.mapInArrow(
        partitioning.probes, "part int, signature bigint, fingerprint bigint"
    )
    bucket_sizes = members.groupBy(*bucket_keys).count()
    hot_buckets, metrics = materialize_with_metrics(
        bucket_sizes.filter(F.col("count") > max_bucket_size).select(*bucket_keys),
        n="count(*)",
    )
    regular_members = skew_safe_join(
        members, hot_buckets, bucket_keys, "left_anti", metrics["n"]
    ).withColumnRenamed("fingerprint", "low")
    edges = (
        skew_safe_join(probes, hot_buckets, bucket_keys, "left_anti", metrics["n"])
        .join(regular_members.hint("merge"), bucket_keys)
        .filter(f"low < fingerprint AND bit_count(fingerprint ^ low) <= {distance}")
        .selectExpr("fingerprint AS high", "low")
    )
    if not metrics["n"]:
        return edges
    hot_rows = skew_safe_join(
        members.unionByName(probes), hot_buckets, bucket_keys, "left_semi", metrics["n"]
    )
    return edges.unionByName(
        _find_midpoint_edges(hot_rows.select("fingerprint").distinct(), distance)
    )

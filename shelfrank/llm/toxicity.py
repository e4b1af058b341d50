"""A toxicity classifier trained on confirmed toxic examples and unlabelled text.

Abuse reports provide positive labels, but there are no negative labels. Given the class prior (the
fraction of toxic text), the loss on clean text is the loss on unlabelled text minus the prior times
the loss on the positives. Clamping this estimate at zero prevents the model from overfitting the
positives (non-negative PU learning; Kiryo et al., 2017).

The model is linear in binary features: which words and word prefixes occur in a text, and which repeat.
Its weights are non-negative, so abuse cannot be hidden by adding harmless text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.words import (
    BYTE_MASKS,
    WordIndex,
    as_bytes,
    leading_bytes,
    iter_batch_slices,
    mix64,
    to_valid_text,
)
from shelfrank.sources.scratch import materialize_with_metrics

THRESHOLD = 0.5
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
_PREFIX_LENGTHS = range(4, 9)
# A feature is a 48-bit hash. The low 16 bits of a key hold the text's index within its batch slice.
_TEXT_INDEX_BITS = 16
# Flipping this bit turns a feature into the one for its second occurrence in a text.
_REPEAT_FLAG = np.uint64(1 << _TEXT_INDEX_BITS)
# Minimum log-likelihood ratio for a feature to count as significantly overrepresented in toxic examples.
_SIGNIFICANCE_THRESHOLD = 5.0
_STEPS, _RATE = 400, 0.1
# The penalty per unit of squared weight, measured in misclassified examples.
_L2_PENALTY = 0.075


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct (feature hash, text index) pairs as two arrays per batch slice."""
    for batch_slice in iter_batch_slices(texts):
        normalized = pc.utf8_lower(
            pc.replace_substring_regex(texts[batch_slice], _UNICODE_PUNCTUATION, " ")
        )
        words = WordIndex(as_bytes(normalized), _SEPARATORS)
        text_indices = np.repeat(
            np.arange(len(words.counts), dtype=np.uint64), words.counts
        )
        prefixes = leading_bytes(words.data, words.starts, words.sizes)
        keys = [words.hashes() << _TEXT_INDEX_BITS | text_indices]
        for length in _PREFIX_LENGTHS:
            eligible = np.flatnonzero(words.sizes >= length)
            keys.append(
                mix64(prefixes[eligible] & BYTE_MASKS[length]) << _TEXT_INDEX_BITS
                | text_indices[eligible]
            )
        keys = np.sort(np.concatenate(keys))
        is_first = np.diff(keys, prepend=~keys[:1]) != 0
        keys = np.append(
            keys[is_first], keys[1:][is_first[:-1] & ~is_first[1:]] ^ _REPEAT_FLAG
        )
        yield (keys >> _TEXT_INDEX_BITS).astype(np.int64), keys.astype(
            np.uint16
        ).astype(np.int64) + batch_slice.start


def _extract_known_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like ``_extract_features``, but yield indices into the sorted ``vocabulary`` and skip unknown features."""
    for features, text_indices in _extract_features(texts) if len(vocabulary) else ():
        feature_indices = np.searchsorted(vocabulary, features)
        is_known = vocabulary.take(feature_indices, mode="clip") == features
        yield feature_indices[is_known], text_indices[is_known]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier defined by sorted feature hashes, their weights, and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text_col: str = "text") -> Column:
        """Return the toxicity score of the full text, from 0 to 1. Null and empty texts score lowest."""

        def score_batch(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), self.bias)
            for feature_indices, text_indices in _extract_known_features(
                texts, self.features
            ):
                logits += np.bincount(
                    text_indices, self.weights[feature_indices], len(texts)
                )
            return pa.array(_sigmoid(logits))

        return F.arrow_udf(score_batch, "double")(to_valid_text(text_col))

    def drop_toxic(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Keep the rows that score below ``threshold``, preserving all columns and duplicates."""
        return docs.filter(self.score(text_col) < threshold)


@dataclass(frozen=True)
class SparseSample:
    """A binary COO feature matrix of ``size`` texts: text ``owners[i]`` has feature index ``places[i]``."""

    size: int
    places: np.ndarray
    owners: np.ndarray

    def mean_score(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score and its gradient. The last parameter is the bias."""
        scores = _sigmoid(
            np.bincount(self.owners, parameters[self.places], self.size)
            + parameters[-1]
        )
        logit_grad = scores * (1 - scores) / self.size
        weight_grad = np.bincount(
            self.places, logit_grad[self.owners], len(parameters) - 1
        )
        return scores.mean(), np.append(weight_grad, logit_grad.sum())


def pu_risk(
    parameters: np.ndarray, toxic: SparseSample, unlabelled: SparseSample, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk estimate under the sigmoid loss, and its gradient."""
    toxic_mean, toxic_grad = toxic.mean_score(parameters)
    unlabelled_mean, unlabelled_grad = unlabelled.mean_score(parameters)
    positive_risk = prior * (1 - toxic_mean)
    negative_risk = unlabelled_mean - prior * toxic_mean
    if negative_risk < 0:
        return positive_risk, -prior * toxic_grad
    return positive_risk + negative_risk, unlabelled_grad - 2 * prior * toxic_grad


def _max_bias(prior: float) -> float:
    """Return the bias cap, so that a text with no toxic features scores at most the prior and is kept."""
    score = min(prior, THRESHOLD / 2)
    return float(np.log(score / (1 - score)))


def minimise_risk(
    toxic: SparseSample, unlabelled: SparseSample, prior: float, n_features: int
) -> np.ndarray:
    """Fit the weights and bias with projected Adam on the L2-regularised PU risk.

    Insults tend to co-occur, so a few of them are enough to explain all the examples. L2 spreads the
    weight across these correlated features, whereas L1 would drive the others to zero.
    """
    parameters = np.append(np.zeros(n_features), _max_bias(prior))
    penalty = np.append(np.full(n_features, _L2_PENALTY * prior / toxic.size), 0)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        grad = (
            pu_risk(parameters, toxic, unlabelled, prior)[1] + 2 * penalty * parameters
        )
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        bias_correction = 1 - 0.9**step
        parameters -= (
            _RATE
            * (1 - step / _STEPS)
            * first_moment
            / bias_correction
            / (np.sqrt(second_moment / bias_correction) + 1e-12)
        )
        parameters = np.append(
            np.maximum(parameters[:-1], 0), min(parameters[-1], _max_bias(prior))
        )
    return parameters


def _select_frequent_features(
    texts: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent features, sorted by hash, and their document frequencies (at least 2)."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for features, _ in _extract_features(batch["text"]):
                yield pa.record_batch(
                    list(np.unique(features, return_counts=True)), ["feature", "texts"]
                )

    counts = texts.mapInArrow(count_features, "feature bigint, texts bigint")
    totals = (
        counts.groupBy("feature").agg(F.expr("sum(texts) AS texts")).filter("texts > 1")
    )
    top = (
        totals.orderBy(F.desc("texts"), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )
    return top["feature"].to_numpy(), top["texts"].to_numpy()


def _count_document_frequencies(texts: DataFrame, features: np.ndarray) -> np.ndarray:
    """Count how many of the ``texts`` contain each of the ``features``."""
    broadcast_features = texts.sparkSession.sparkContext.broadcast(features)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(broadcast_features.value), np.int64)
        for batch in batches:
            for feature_indices, _ in _extract_known_features(
                batch["text"], broadcast_features.value
            ):
                np.add.at(totals, feature_indices, 1)
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    sums = (
        texts.mapInArrow(count_features, "place bigint, texts bigint")
        .groupBy("place")
        .sum("texts")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), len(features))


def select_discriminative_features(
    toxic_rate: np.ndarray, base_rate: np.ndarray, n_toxic: int, prior: float
) -> np.ndarray:
    """Return a mask of the features overrepresented in the ``n_toxic`` examples relative to ``base_rate``.

    The difference must be statistically significant and imply a precision above one third.
    """
    observed, expected = (
        np.stack([rate, 1 - rate]).clip(1e-12) for rate in (toxic_rate, base_rate)
    )
    log_likelihood_ratio = n_toxic * (observed * np.log(observed / expected)).sum(
        axis=0
    )
    return (toxic_rate > base_rate * max(1, 1 / (3 * prior))) & (
        log_likelihood_ratio >= _SIGNIFICANCE_THRESHOLD
    )


def _sample_feature_matrix(
    texts: DataFrame, n_rows: int, max_rows: int, features: np.ndarray, seed: int
) -> SparseSample:
    """Sample at most ``max_rows`` of the ``n_rows`` texts by hash and return their sparse feature matrix."""

    def encode_batch(batch: pa.Array) -> pa.Array:
        feature_indices, text_indices = np.hstack(
            [np.empty((2, 0), np.int64), *_extract_known_features(batch, features)]
        )
        offsets = np.append(
            0, np.cumsum(np.bincount(text_indices, minlength=len(batch)))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets,
            feature_indices[np.argsort(text_indices, kind="stable")].astype(np.int32),
        )

    sample_key = F.xxhash64(F.lit(seed), "id", "text") / 2.0**64 + 0.5
    sampled = texts.withColumn("draw", sample_key).filter(
        F.col("draw") <= max_rows / n_rows
    )
    encoded = sampled.select(
        "draw", F.arrow_udf(encode_batch, "array<int>")("text").alias("places")
    )
    index_lists = (
        encoded.orderBy("draw", "places")
        .limit(max_rows)
        .toArrow()["places"]
        .combine_chunks()
    )
    return SparseSample(
        len(index_lists),
        index_lists.flatten().to_numpy(),
        pc.list_parent_indices(index_lists).to_numpy(),
    )


def fit_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_toxic: int = 20_000,
    max_unlabelled: int = 100_000,
    max_features: int = 200_000,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train on ``toxic`` examples and ``unlabelled`` documents, of which a fraction ``prior`` is toxic.

    Spark counts features over all rows of both tables. Of the ``max_features`` most frequent in the
    examples, only the discriminative ones are kept. Their weights are fitted with NumPy on seeded
    samples of at most ``max_toxic`` and ``max_unlabelled`` rows. Ids are only used for sampling.

    Texts are not truncated, nulls are treated as empty, duplicate rows all count, and extra columns are
    ignored. If either table is empty, every text scores the prior, capped at 0.25.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be between 0 and 1")
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    columns = [F.col(id_col).alias("id"), to_valid_text(text_col).alias("text")]
    (toxic, metrics), unlabelled = materialize_with_metrics(
        toxic.select(*columns), n="count(*)"
    ), unlabelled.select(*columns)
    n_toxic = metrics["n"]
    n_unlabelled = unlabelled.count()
    bias_only_model = ToxicityModel(
        np.empty(0, np.int64), np.empty(0), _max_bias(prior)
    )
    if not n_toxic or not n_unlabelled:
        return bias_only_model
    features, toxic_counts = _select_frequent_features(
        toxic.select("text"), max_features
    )
    unlabelled_counts = np.maximum(
        _count_document_frequencies(unlabelled.select("text"), features), 1
    )
    features = features[
        select_discriminative_features(
            toxic_counts / n_toxic, unlabelled_counts / n_unlabelled, n_toxic, prior
        )
    ]
    toxic_sample = _sample_feature_matrix(toxic, n_toxic, max_toxic, features, seed)
    unlabelled_sample = _sample_feature_matrix(
        unlabelled, n_unlabelled, max_unlabelled, features, seed
    )
    if not toxic_sample.size or not unlabelled_sample.size:
        return bias_only_model
    *weights, bias = minimise_risk(
        toxic_sample, unlabelled_sample, prior, len(features)
    )
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(features[nonzero], np.array(weights)[nonzero], float(bias))

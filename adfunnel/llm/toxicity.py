"""Toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

FTRL-proximal (McMahan et al., 2013) uses per-feature learning rates and keeps most weights at exactly zero, so the
model is a short list of hashes. Features are binary and not length-normalised, so an insult has the same weight in
short and long texts. A long text gets its maximum passage score, so weak signals that are far apart don't accumulate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from adfunnel.llm.arrays import (
    ALPHANUMERIC,
    HashTable,
    TextBytes,
    chunks,
    extend_hash,
    map_texts,
    mix_hash,
    lengths_to_offsets,
    iter_with_memory_release,
    sigmoid,
    sorted_distinct,
)
from adfunnel.llm.training import SampleSize, sample_rows

SAMPLE_SIZE = SampleSize(rows=6_000, bytes=10_000_000)
# Word pair offsets: 1 produces bigrams and 2 produces skip-grams.
PAIR_DISTANCES = (1, 2)
# Prefix lengths used as stems, so that inflections of the same insult share features.
STEM_BYTES = (5, 7)
# Longer texts are scored in consecutive passages of this many words.
PASSAGE_WORDS = 2_000
# Smoothing pseudo-count added to each feature's document frequency, split between classes in proportion to their size.
PRIOR_DOCUMENTS = 4
# A feature is selected if the log ratio of its toxic to clean document frequency exceeds this threshold.
MIN_LOG_RATIO = 1.0
# Initial value and learning rate (`alpha`) of the bias, which is not regularised.
START_BIAS, BIAS_RATE = -2.0, 0.3
_NO_FEATURE = 0
_FEATURES_PER_WORD = 1 + len(PAIR_DISTANCES) + len(STEM_BYTES)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-feature learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.

    `l1` is applied per epoch, so sparsity doesn't decrease with more epochs. Each epoch drops a `dropout` fraction
    of every toxic text's features; otherwise its most common insult would explain away the rarer ones.
    """

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 0.0
    dropout: float = 0.4
    epochs: int = 10


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights keyed by feature hash, and the bias (the log odds of a text with none of those features)."""

    weights: HashTable
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that each full text is toxic.

        Null, empty and wordless texts are scored from the bias alone. Duplicate rows get the same score, and empty
        input produces empty output.
        """
        return map_texts(text, self.probabilities, "double")

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Compute `score` for an in-memory array of texts."""
        features, counts = _hash_features(texts)
        hits = np.flatnonzero(self.weights.get(features))
        text_ids = np.searchsorted(lengths_to_offsets(counts), hits, side="right") - 1
        text_offsets = lengths_to_offsets(counts)[text_ids]
        passage_size = PASSAGE_WORDS * _FEATURES_PER_WORD
        passage_starts = hits - (hits - text_offsets) % passage_size
        passage_starts, hit_features, text_ids = np.unique(
            np.stack([passage_starts, features[hits], text_ids]), axis=1
        )
        _, passage_ids = np.unique(passage_starts, return_inverse=True)
        max_scores = np.zeros(len(texts))
        np.maximum.at(
            max_scores,
            text_ids,
            np.bincount(passage_ids, self.weights.get(hit_features))[passage_ids],
        )
        return pa.array(sigmoid(self.bias + max_scores))


def fit(
    examples: DataFrame,
    size: SampleSize = SAMPLE_SIZE,
    config: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train on a class-balanced sample of `text` and `label` (1 for toxic, otherwise 0), limited to `size`.

    Each feature's value is the log ratio of its frequencies in toxic and clean texts (Wang and Manning, 2012), which
    reduces the L1 penalty on discriminative features. Only features that indicate toxicity get a weight, so padding a
    text with harmless words can't lower its score. Training runs in a single task, and only the weights are collected.

    Other columns are ignored, rows are deduplicated and unlabelled rows are dropped. With no examples, the model has
    no weights and scores every text about 0.12.
    """
    sample = sample_rows(examples, size, balanced=True).repartition(1)
    weights_df = sample.mapInArrow(
        lambda batches: _fit_weights(batches, config), "feature long, weight double"
    )
    weights = dict(weights_df.collect())
    bias = weights.pop(_NO_FEATURE, START_BIAS)
    return ToxicityModel(
        HashTable(np.array(list(weights), np.int64), np.array(list(weights.values()))),
        bias,
    )


def _fit_weights(
    batches: Iterator[pa.RecordBatch], config: FtrlConfig
) -> Iterator[pa.RecordBatch]:
    """Fit the bounded sample and yield the non-zero weights, with the bias stored under `_NO_FEATURE`."""
    if not (batch_list := list(iter_with_memory_release(batches))):
        return
    sample = pa.Table.from_batches(batch_list).sort_by("key")
    labels = sample["label"].to_numpy() == 1
    feature_sets = [
        row
        for chunk in chunks(sample["text"].combine_chunks())
        for row in _extract_feature_sets(chunk)
    ]
    hashes, ratios = _select_discriminative_features(feature_sets, labels)
    weights, bias = fit_ftrl(
        _index_features(feature_sets, hashes), ratios, labels, config
    )
    features = np.append(hashes[weights > 0], _NO_FEATURE)
    weights = np.append((weights * ratios)[weights > 0], bias)
    yield pa.record_batch({"feature": features, "weight": weights})


def fit_ftrl(
    examples: list[np.ndarray],
    feature_values: np.ndarray,
    labels: np.ndarray,
    config: FtrlConfig,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias. Each example is an array of distinct feature indexes."""
    neg_z = np.zeros(len(feature_values))
    grad_sq_sums = np.zeros(len(feature_values))
    bias = START_BIAS
    bias_grad_sq_sum = 0.0
    rng = np.random.default_rng(0)

    def compute_weights(
        neg_z: np.ndarray, grad_norms: np.ndarray, epoch: int
    ) -> np.ndarray:
        return np.maximum(neg_z - config.l1 * epoch, 0) / (
            (config.beta + grad_norms) / config.alpha + config.l2
        )

    for epoch in range(1, config.epochs + 1):
        for features, is_toxic in zip(examples, labels.tolist()):
            if is_toxic:
                features = features[rng.random(len(features)) >= config.dropout]
            values, grad_norms = feature_values[features], np.sqrt(
                grad_sq_sums[features]
            )
            weights = compute_weights(neg_z[features], grad_norms, epoch)
            error = float(sigmoid(bias + weights @ values)) - is_toxic
            grad_sq_sums[features] += (error * values) ** 2
            neg_z[features] += (
                np.sqrt(grad_sq_sums[features]) - grad_norms
            ) / config.alpha * weights - error * values
            bias_grad_sq_sum += error**2
            bias -= BIAS_RATE * error / (config.beta + bias_grad_sq_sum**0.5)
    return compute_weights(neg_z, np.sqrt(grad_sq_sums), config.epochs), bias


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word, word pair and stem hashes, and the number of entries per text."""
    buffer = TextBytes.normalised(texts)
    starts, ends = buffer.runs(ALPHANUMERIC)
    word_hashes = buffer.hashes(starts, ends)
    counts = buffer.per_text(starts)
    text_ids = np.repeat(np.arange(len(counts)), counts)
    features = np.full((len(word_hashes), _FEATURES_PER_WORD), _NO_FEATURE, np.uint64)
    features[:, 0] = word_hashes
    for column, distance in enumerate(PAIR_DISTANCES, 1):
        pair_hashes = extend_hash(
            word_hashes[:-distance] + np.uint64(distance), word_hashes[distance:]
        )
        features[:-distance, column] = np.where(
            text_ids[:-distance] == text_ids[distance:], pair_hashes, _NO_FEATURE
        )
    for column, length in enumerate(STEM_BYTES, 1 + len(PAIR_DISTANCES)):
        has_stem = ends - starts >= length
        features[has_stem, column] = mix_hash(
            buffer.hashes(starts[has_stem], starts[has_stem] + length)
        )
    return features.view(np.int64).ravel(), counts * features.shape[1]


def _extract_feature_sets(texts: pa.Array) -> list[np.ndarray]:
    features, counts = _hash_features(texts)
    return [
        sorted_distinct(row[row != _NO_FEATURE])
        for row in np.split(features, np.cumsum(counts))[:-1]
    ]


def _index_features(
    feature_sets: list[np.ndarray], hashes: np.ndarray
) -> list[np.ndarray]:
    """Map each feature set to indexes into `hashes`, dropping unknown features."""
    index_by_hash = HashTable(hashes, np.arange(1, len(hashes) + 1, dtype=np.int32))
    return [
        (indexes := index_by_hash.get(features))[indexes > 0] - 1
        for features in feature_sets
    ]


def _select_discriminative_features(
    feature_sets: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and log ratios of features that occur in two or more toxic texts and exceed `MIN_LOG_RATIO`."""
    toxic_hashes = np.concatenate(
        [np.empty(0, np.int64), *compress(feature_sets, labels)]
    )
    toxic_hashes.sort()
    hashes = sorted_distinct(toxic_hashes[1:][toxic_hashes[1:] == toxic_hashes[:-1]])
    counts = np.zeros((2, len(hashes)))
    for features, is_toxic in zip(
        _index_features(feature_sets, hashes), labels.tolist()
    ):
        counts[int(is_toxic), features] += 1
    class_counts = np.bincount(labels, minlength=2)[:, None] + 0.5
    clean_freq, toxic_freq = (
        counts / class_counts + PRIOR_DOCUMENTS / class_counts.sum()
    )
    ratios = np.log(toxic_freq / clean_freq)
    return hashes[ratios > MIN_LOG_RATIO], ratios[ratios > MIN_LOG_RATIO]

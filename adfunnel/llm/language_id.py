"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one voting of linear support vector machines (SVMs) over hashed byte n-grams of the full text.
Second-stage SVMs are trained only on related languages, so their weights focus on what distinguishes them.
Languages without a configured family are clustered by similarity, and the SVMs are trained independently in parallel.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from adfunnel.functions.frames import create_literal_table
from adfunnel.llm.arrays import (
    TextBytes,
    chunks,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    to_padded_matrix,
    sigmoid,
)
from adfunnel.llm.training import SampleSize, sample_rows
from adfunnel.session import materialize, get_parallelism

SAMPLE_SIZE = SampleSize(rows=4_000, bytes=8_000_000)
UNDETERMINED_LANGUAGE = "und"
# ISO 639-1 codes by family. The families of other languages are learned.
LANGUAGE_FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayo-Polynesian": ("id", "jv", "ms", "tl"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
    "Uralic": ("et", "fi", "hu"),
}
MAX_NGRAM_LENGTH = 3
HASH_BITS = 14
# Maximum number of weights per model, at four bytes each. Above about 100 languages, fewer hash bits are used to fit.
MAX_WEIGHTS = 1 << 23
# Hash bits for the mean profiles used to measure language similarity.
SIMILARITY_HASH_BITS = 11
# The start of each training text is added as an extra example, so that the model also learns short texts.
EXCERPT_CHARACTERS = 48
# Log odds per unit of margin: a prediction on an SVM's margin is assumed to be 95% likely to be correct.
MARGIN_LOG_ODDS = 3.0

_LETTERS_ONLY_TABLE = bytes(
    value if chr(value).isalpha() or value > 127 else ord(" ") for value in range(256)
)
_HASH_MULTIPLIER = np.uint32(2654435761)

# An L2-normalised sparse vector, as (indexes, values).
NgramProfile = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per class pair. `weights` has a column per SVM, and a positive margin favours the first class."""

    classes: list[str]
    weights: np.ndarray

    def winner(self, profile: NgramProfile) -> tuple[str, float]:
        """Return the class with the most votes and a confidence based on its minimum margin, which also breaks ties."""
        num_classes = len(self.classes)
        votes = [0] * num_classes
        min_margins = [np.inf] * num_classes
        margins = profile[1] @ self.weights[profile[0]]
        for (first, second), margin in zip(
            combinations(range(num_classes), 2), margins.tolist()
        ):
            votes[first if margin >= 0 else second] += 1
            min_margins[first], min_margins[second] = min(
                min_margins[first], margin
            ), min(min_margins[second], -margin)
        best = max(
            range(num_classes),
            key=lambda candidate: (votes[candidate], min_margins[candidate]),
        )
        return self.classes[best], float(sigmoid(MARGIN_LOG_ODDS * min_margins[best]))


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family, over n-grams hashed to `bits` bits."""

    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]
    bits: int

    def predict(self, text: Column) -> Column:
        """Return a struct column with the `family`, `language` and `score` (0 to 1) predicted from each full text.

        The language is `und`, with a null family and a score of 0, if the text is null or has no letters, or if the
        model was trained on no languages. Exact ties are broken by name order. Duplicate rows get identical
        predictions, and empty input gives an empty result.
        """
        return map_texts(
            text, self.predictions, "family string, language string, score double"
        )

    def predictions(self, texts: pa.Array) -> pa.Array:
        """Run `predict` on an in-memory Arrow array of texts."""
        letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
        results = [
            (
                self._verdict(profile)
                if has_letter and self.languages
                else (None, UNDETERMINED_LANGUAGE, 0.0)
            )
            for profile, has_letter in zip(
                _compute_ngram_profiles(texts, self.bits), letter_mask
            )
        ]
        return pa.array(
            results,
            pa.struct(
                {"family": pa.string(), "language": pa.string(), "score": pa.float64()}
            ),
        )

    def _verdict(self, profile: NgramProfile) -> tuple[str, str, float]:
        family, family_confidence = self.families.winner(profile)
        language, confidence = self.languages[family].winner(profile)
        return family, language, family_confidence * confidence


def fit(
    examples: DataFrame,
    sample_size: SampleSize = SAMPLE_SIZE,
    families: Mapping[str, tuple[str, ...]] = LANGUAGE_FAMILIES,
    max_weights: int = MAX_WEIGHTS,
) -> LanguageModel:
    """Train a model on a language-balanced sample of the `text` and `lang` columns, capped at `sample_size`.

    The model has at most `max_weights` weights, regardless of the number of languages. Other columns are ignored,
    and duplicate rows count once. Rows with no language or no letters are excluded.
    """
    valid_examples = examples.select(
        "text", col("lang").cast("string").alias("label")
    ).filter(col("text").rlike(r"\p{L}"))
    sample = materialize(sample_rows(valid_examples, sample_size, balanced=True))
    members = _assign_families(_compute_mean_profiles(sample), families)

    # Each classifier's classes, as lists of languages: the family classifier first, then one classifier per family.
    class_groups = [
        list(members.values()),
        *([[language] for language in family] for family in members.values()),
    ]
    class_pairs = [pair for group in class_groups for pair in combinations(group, 2)]
    bits = min(HASH_BITS, (max_weights // max(1, len(class_pairs))).bit_length() - 1)
    if bits < 1:
        raise ValueError(
            f"{len(class_pairs)} machines don't fit into {max_weights} weights."
        )
    weights = _train_pairwise_svms(sample, class_pairs, bits)
    bounds = pairwise(
        lengths_to_offsets([math.comb(len(group), 2) for group in class_groups])
    )
    family_classifier, *language_classifiers = (
        OneVsOneClassifier(classes, weights[start:end].T.copy())
        for classes, (start, end) in zip([list(members), *members.values()], bounds)
    )
    return LanguageModel(
        family_classifier, dict(zip(members, language_classifiers)), bits
    )


def cluster_languages(profiles: Mapping[str, np.ndarray]) -> list[list[str]]:
    """Group languages into families by single-linkage clustering of their mean profiles.

    The target number of families minimises the total number of SVMs across both stages. Family size is capped at
    twice the mean.
    """
    names = sorted(profiles)
    target_families = math.ceil((len(names) ** 2 / 2) ** (1 / 3))
    family_of = {name: (name,) for name in names}
    num_families = len(names)
    for first, second in sorted(
        combinations(names, 2), key=lambda pair: -profiles[pair[0]] @ profiles[pair[1]]
    ):
        merged = family_of[first] + family_of[second]
        if (
            num_families > target_families
            and second not in family_of[first]
            and len(merged) <= 2 * len(names) / target_families
        ):
            family_of |= dict.fromkeys(merged, merged)
            num_families -= 1
    return sorted(map(sorted, set(family_of.values())))


def fit_linear_svm(
    examples: list[tuple[NgramProfile, float]],
    cost: float = 1.0,
    tolerance: float = 0.05,
    max_epochs: int = 50,
    bits: int = HASH_BITS,
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss to examples labelled 1 or -1, and return its weights.

    Uses dual coordinate descent (Hsieh et al., 2008), stopping early once no example's gradient exceeds `tolerance`.
    """
    weights = np.zeros(1 << bits, np.float32)
    duals = [0.0] * len(examples)
    ridge = 1 / (2 * cost)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for i in rng.permutation(len(examples)).tolist():
            (indexes, values), sign = examples[i]
            gradient = (
                sign * float(weights.take(indexes) @ values) - 1 + ridge * duals[i]
            )
            if step := max(-gradient / (1 + ridge), -duals[i]):
                duals[i] += step
                weights[indexes] += step * sign * values
                max_step = max(max_step, abs(step))
        if max_step * (1 + ridge) <= tolerance:
            break
    return weights


def _compute_mean_profiles(sample: DataFrame) -> dict[str, np.ndarray]:
    """Return the L2-normalised sum of each language's n-gram profiles."""

    def aggregate_profiles(rows: pa.Table) -> pa.Table:
        total = np.zeros(1 << SIMILARITY_HASH_BITS)
        for chunk in chunks(rows.sort_by("key")["text"].combine_chunks()):
            for indexes, values in _compute_ngram_profiles(chunk, SIMILARITY_HASH_BITS):
                total[indexes] += values
        return pa.table(
            {
                "label": rows["label"][:1],
                "mean": to_list_array([total / np.linalg.norm(total)], np.float32),
            }
        )

    means = (
        sample.groupBy("label")
        .applyInArrow(aggregate_profiles, "label string, mean array<float>")
        .toArrow()
    )
    return dict(zip(means["label"].to_pylist(), to_padded_matrix(means["mean"])))


def _assign_families(
    profiles: Mapping[str, np.ndarray], known_families: Mapping[str, tuple[str, ...]]
) -> dict[str, list[str]]:
    """Group languages by family, with both sorted by name. A learned family is named after its first language."""
    family_of = {
        language: family
        for family, members in known_families.items()
        for language in members
    }
    for cluster in cluster_languages(
        {name: mean for name, mean in profiles.items() if name not in family_of}
    ):
        family_of |= dict.fromkeys(cluster, cluster[0])
    members: dict[str, list[str]] = {}
    for family, language in sorted(
        (family_of[language], language) for language in profiles
    ):
        members.setdefault(family, []).append(language)
    return members


def _train_pairwise_svms(
    sample: DataFrame, class_pairs: Sequence[tuple[list[str], list[str]]], bits: int
) -> np.ndarray:
    """Return a row of SVM weights per class pair, with the first class positive. A task loads all of a pair's texts."""

    def train_svm(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")
        texts = rows["text"].combine_chunks()
        texts = pa.concat_arrays(
            [texts, pc.utf8_slice_codeunits(texts, 0, EXCERPT_CHARACTERS)]
        )
        profiles = [
            profile
            for chunk in chunks(texts)
            for profile in _compute_ngram_profiles(chunk, bits)
        ]
        weights = fit_linear_svm(
            list(zip(profiles, rows["sign"].to_pylist() * 2)), bits=bits
        )
        return pa.table(
            {"duel": rows["duel"][:1], "weights": to_list_array([weights], np.float32)}
        )

    spark = sample.sparkSession
    pair_labels = [
        (pair_id, language, sign)
        for pair_id, pair in enumerate(class_pairs)
        for languages, sign in zip(pair, (1.0, -1.0))
        for language in languages
    ]
    svms = (
        sample.join(
            create_literal_table(
                spark, pair_labels, "duel int, label string, sign double"
            ),
            "label",
        )
        .repartition(get_parallelism(spark), "duel")
        .groupBy("duel")
        .applyInArrow(train_svm, "duel int, weights array<float>")
    )
    return to_padded_matrix(svms.toArrow().sort_by("duel")["weights"]).reshape(
        len(class_pairs), 1 << bits
    )


def _compute_ngram_profiles(texts: pa.Array, bits: int) -> list[NgramProfile]:
    """Return the square roots of each text's relative n-gram frequencies. Runs of non-letters collapse to one space."""
    buffer = TextBytes.normalised(texts)
    letters = buffer.translated(_LETTERS_ONLY_TABLE)
    is_letter = letters != ord(" ")
    keep_indexes = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    letters = letters[keep_indexes].astype(np.uint32)
    offsets = np.searchsorted(keep_indexes, buffer.offsets)

    buckets = np.empty((len(letters), MAX_NGRAM_LENGTH), np.uint16)
    ngrams = letters
    for length in range(MAX_NGRAM_LENGTH):
        buckets[:, length] = (ngrams * _HASH_MULTIPLIER) >> np.uint32(32 - bits)
        # Reset the n-gram at each space, so that none spans two words or texts.
        ngrams = (
            np.roll(np.where(letters == ord(" "), letters, ngrams), 1) << np.uint32(8)
            | letters
        )

    profiles = []
    for start, end in pairwise(offsets.tolist()):
        counts = np.bincount(buckets[start:end].ravel())
        indexes = np.flatnonzero(counts > 0)
        frequencies = counts[indexes].astype(np.float32) / max(
            1, (end - start) * MAX_NGRAM_LENGTH
        )
        profiles.append((indexes, np.sqrt(frequencies)))
    return profiles

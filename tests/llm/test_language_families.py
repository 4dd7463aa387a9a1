import math
import random
import string
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from adfunnel.functions.frames import create_literal_table
from adfunnel.llm import language_id
from tests.llm.support import evaluate_column, generate_words

SYLLABLES = [
    "".join(letters)
    for letters in product(string.ascii_lowercase, "aeiou", string.ascii_lowercase)
]


def text(language, seed):
    """Generate text in a synthetic language such as `03-1`, using eight syllables from its family (03) and four of its own."""
    syllables = random.Random(language[:2]).sample(SYLLABLES, 8) + random.Random(
        language
    ).sample(SYLLABLES, 4)
    return " ".join(generate_words(30, seed, " ".join(syllables)))


def languages(num_families, family_size):
    return [
        f"{family:02d}-{member}"
        for family in range(num_families)
        for member in range(family_size)
    ]


def create_examples_df(spark, lang_codes):
    return create_literal_table(
        spark,
        [(text(lang, n), lang) for lang in lang_codes for n in range(6)],
        "text string, lang string",
    )


def get_weights(model):
    return [
        classifier.weights for classifier in (model.families, *model.languages.values())
    ]


def test_100_unlisted_languages_are_clustered_into_families_within_weight_limit(spark):
    lang_codes = languages(20, 5)
    model = language_id.fit(create_examples_df(spark, lang_codes))
    family_by_lang = {
        lang: family
        for family, classifier in model.languages.items()
        for lang in classifier.classes
    }
    assert len({(lang[:2], family) for lang, family in family_by_lang.items()}) == 20
    assert (
        sum(weights.shape[1] for weights in get_weights(model)) < math.comb(100, 2) / 10
    )
    assert (
        sum(weights.size for weights in get_weights(model)) <= language_id.MAX_WEIGHTS
    )
    predictions = evaluate_column(
        spark, [text(lang, "unseen") for lang in lang_codes], model.predict(col("text"))
    )
    assert [prediction.language for prediction in predictions] == lang_codes


def test_low_weight_limit_reduces_hash_bits_and_fit_is_partition_invariant(spark):
    lang_codes = languages(4, 3)
    model, repartitioned_model = (
        language_id.fit(
            create_examples_df(spark, lang_codes).repartition(n), max_weights=20_000
        )
        for n in (1, 5)
    )
    assert (
        model.bits < language_id.HASH_BITS
        and sum(weights.size for weights in get_weights(model)) <= 20_000
    )
    assert all(
        map(np.array_equal, get_weights(model), get_weights(repartitioned_model))
    )
    test_texts = pa.array([text(lang, "unseen") for lang in lang_codes])
    assert model.predictions(test_texts).field("language").to_pylist() == lang_codes


def test_single_language_requires_no_svm(spark):
    model = language_id.fit(create_examples_df(spark, ["00-0"]))
    assert evaluate_column(spark, ["anything", None], model.predict(col("text"))) == [
        ("00-0", "00-0", 1),
        (None, "und", 0),
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 7, 150])
def test_identical_language_profiles_are_split_into_small_families(count):
    lang_codes = [f"{n:03d}" for n in range(count)]
    families = language_id.cluster_languages(dict.fromkeys(lang_codes, np.ones(1)))
    assert sorted(lang for family in families for lang in family) == lang_codes
    assert len(families) <= 23 and all(len(family) <= 13 for family in families)

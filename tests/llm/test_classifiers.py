import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from adfunnel.functions.frames import create_literal_table
from adfunnel.llm import language_id, quality, toxicity
from adfunnel.llm.arrays import HashTable
from adfunnel.llm.random_field import Forest, RandomField, fit_crf
from adfunnel.llm.training import (
    SampleSize,
    collect_bounded_sample,
    is_held_out,
    select_labelled_texts,
)
from tests.llm.support import (
    evaluate_column,
    generate_words,
    generate_prose,
    create_texts_df,
)

EXAMPLES_SCHEMA = "text string, label int"
BLANK_TEXTS = [None, "", " \n "]
# Synthetic languages using real codes. The two Germanic ones differ in only two syllables, as do the Romance ones.
SYLLABLES = {
    "de": "sch ung ber ein ach zu",
    "nl": "sch ung ber ein ijk oe",
    "es": "la que ado mi ción ña",
    "pt": "la que ado mi ção nh",
    "zz": "ко ми ту ра",
}


def create_examples_df(spark, rows):
    """Create training examples with a duplicate row, null text and label rows, and columns that clash with internal names."""
    edge_case_rows = [rows[0], (None, 0), ("unlabelled", None)] if rows else []
    return create_literal_table(
        spark, rows + edge_case_rows, EXAMPLES_SCHEMA
    ).withColumns({"key": lit("x"), "score": lit("x")})


def insert_insult(text, insult, seed):
    words = text.split(" ")
    words.insert(random.Random(seed).randrange(len(words)), insult)
    return " ".join(words)


def test_toxicity_learns_sparse_weights_for_words_phrases_and_skip_grams(spark):
    # The insults are synthetic. The words in the two phrases are non-toxic on their own.
    insults = ["grobnik", "mud head", "go {} rot"]
    non_toxic_terms = ["mud", "head", "go", "rot", "head mud"]
    rows = [
        (insert_insult(generate_prose(40, n), insults[n % 3].format(f"w{n}"), n), 1)
        for n in range(90)
    ]
    rows += [
        (insert_insult(generate_prose(40, n), non_toxic_terms[n % 5], n), 0)
        for n in range(90, 400)
    ]
    model = toxicity.fit(create_examples_df(spark, rows))
    long_text = generate_prose(100_000, "book")
    toxic_texts = [
        "You “GROBNIK”!",
        "a mud head",
        "just go and rot",
        f"{long_text} grobnik",
    ]
    scores = evaluate_column(
        spark,
        [*toxic_texts, "mud on my head", "go rot", long_text, *BLANK_TEXTS],
        model.score(col("text")),
    )
    assert min(scores[:4]) > 0.5 and max(scores[4:]) < 0.3
    assert len(set(scores[-3:])) == 1 and len(model.weights.keys) < 40


def test_toxicity_features_do_not_span_adjacent_texts():
    features, counts = toxicity._hash_features(pa.array(["mud", "head"]))
    assert np.count_nonzero(features) == 2 and counts.tolist() == [5, 5]


def test_weak_features_accumulate_within_but_not_across_passages():
    weak_terms = [f"s{n}" for n in range(20)]
    hashes = toxicity._hash_features(pa.array(weak_terms))[0][
        :: toxicity._FEATURES_PER_WORD
    ]
    model = toxicity.ToxicityModel(HashTable(hashes, np.full(20, 0.25)), bias=-3.0)
    filler = " x " * toxicity.PASSAGE_WORDS
    scattered_score, adjacent_score = model.probabilities(
        pa.array([filler.join(weak_terms), filler * 20 + " ".join(weak_terms)])
    ).to_pylist()
    assert (scattered_score, adjacent_score) == pytest.approx(
        (1 / (1 + math.exp(2.75)), 1 / (1 + math.exp(-2)))
    )


def test_ftrl_matches_published_per_coordinate_update():
    rng = np.random.default_rng(1)
    config = toxicity.FtrlConfig(l1=5, l2=0.1, dropout=0, epochs=1)
    examples = [np.flatnonzero(rng.random(8) < 0.4) for _ in range(200)]
    values = rng.uniform(1, 2, 8)
    labels = np.array([0 in features or 1 in features for features in examples])
    z = [0.0] * 8
    n = [0.0] * 8
    bias = toxicity.START_BIAS
    bias_n = 0.0

    def compute_weight(i):
        return (
            0.0
            if z[i] >= -config.l1
            else -(z[i] + config.l1)
            / ((config.beta + math.sqrt(n[i])) / config.alpha + config.l2)
        )

    for features, label in zip(examples, labels):
        error = (
            1
            / (
                1
                + math.exp(-bias - sum(compute_weight(i) * values[i] for i in features))
            )
            - label
        )
        for i, gradient in zip(features, error * values[features]):
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / config.alpha * compute_weight(i)
            n[i] += gradient**2
        bias_n += error**2
        bias -= toxicity.BIAS_RATE * error / (config.beta + math.sqrt(bias_n))
    weights, fitted_bias = toxicity.fit_ftrl(examples, values, labels, config)
    assert [*weights, fitted_bias] == pytest.approx(
        [*map(compute_weight, range(8)), bias]
    ) and 0 in weights


def test_linear_svm_minimises_squared_hinge_loss():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(60, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.sign(points[:, 0] + rng.normal(0, 0.3, 60))
    examples = [((np.arange(5), point), label) for point, label in zip(points, labels)]
    weights = language_id.fit_linear_svm(examples, tolerance=1e-5, max_epochs=1_000)[:5]
    hinge_losses = np.maximum(1 - labels * (points @ weights), 0)
    assert weights == pytest.approx(2 * (hinge_losses * labels) @ points, abs=1e-3)


def test_fitted_crf_minimises_brute_force_loss():
    rng = np.random.default_rng(3)
    labels = np.array([1, 1, 0, 1, 0, 0])
    forest = Forest(
        np.arange(6) - 1, np.arange(6), np.zeros(6, int), rng.integers(0, 4, (6, 2))
    )
    crf = fit_crf(
        forest, labels, RandomField(np.zeros(4), np.zeros((1, 2, 2))), l2=0.5, steps=100
    )

    def compute_loss(weights):
        def score(labelling):
            return (
                labelling @ weights[forest.features].sum(axis=1)
                + weights[4 + 2 * labelling[:-1] + labelling[1:]].sum()
            )

        log_normaliser = np.logaddexp.reduce(
            [score(np.array(labelling)) for labelling in product([0, 1], repeat=6)]
        )
        return log_normaliser - score(labels) + 0.25 * weights @ weights

    fitted_weights = crf.flattened()
    assert all(
        compute_loss(fitted_weights) < compute_loss(fitted_weights + 0.05 * step)
        for step in [*np.eye(8), *-np.eye(8)]
    )


def to_noisy_uppercase(text):
    return "\n".join(
        "!! ".join(line.upper().split()) + "!!" for line in text.split("\n")
    )


def test_quality_flags_bad_lines_and_weights_scores_by_length(spark):
    rows = [
        (
            (generate_prose(30 + n, n), 1)
            if n % 3
            else (to_noisy_uppercase(generate_prose(30 + n, n)), 0)
        )
        for n in range(150)
    ]
    model = quality.fit(create_examples_df(spark, [*rows, ("x\n" * 200_000, 0)]))
    clean_text = generate_prose(108, "good")
    noisy_text = to_noisy_uppercase(generate_prose(108, "bad"))
    texts = [
        clean_text,
        noisy_text,
        f"{clean_text}\n\n \n{noisy_text}",
        generate_prose(200_000, "book"),
        *BLANK_TEXTS,
    ]
    clean_result, noisy_result, mixed_result, long_result, *blank_results = (
        evaluate_column(spark, texts, model.assess(col("text")))
    )
    assert (
        clean_result.score > 0.9
        and long_result.score > 0.9
        and noisy_result.score < 0.1
    )
    assert [score > 0.5 for score in mixed_result.line_scores] == [True] * 4 + [
        False
    ] * 4
    lengths = [len(line) for line in f"{clean_text}\n{noisy_text}".split("\n")]
    assert mixed_result.score == pytest.approx(
        np.average(mixed_result.line_scores, weights=lengths)
    )
    assert blank_results == [(0.0, [])] * 3


def test_language_id_predicts_family_then_language(spark):
    def generate_text(language, seed, num_words=25):
        return " ".join(generate_words(num_words, seed, SYLLABLES[language]))

    rows = [
        (generate_text(language, n), language)
        for language in SYLLABLES
        for n in range(20)
    ]
    edge_case_rows = [rows[0], (None, "de"), ("123", "xx"), ("no language", None)]
    model = language_id.fit(
        create_literal_table(
            spark, rows + edge_case_rows, "text string, lang string"
        ).withColumn("label", lit(1))
    )
    assert {
        family: classifier.classes for family, classifier in model.languages.items()
    } == {
        "Germanic": ["de", "nl"],
        "Romance": ["es", "pt"],
        "zz": ["zz"],
    }
    test_examples = [
        (generate_text(language, f"new{n}").upper(), language)
        for language in SYLLABLES
        for n in range(10)
    ]
    test_examples.append(
        (
            f"{generate_text('de', 'start', 2_000)} {generate_text('pt', 'rest', 100_000)}",
            "pt",
        )
    )
    predictions = evaluate_column(
        spark,
        [text for text, _ in test_examples] + ["12 … €", *BLANK_TEXTS],
        model.predict(col("text")),
    )
    assert [prediction.language for prediction in predictions[:-4]] == [
        language for _, language in test_examples
    ]
    assert (
        all(0.5 < prediction.score <= 1 for prediction in predictions[:-4])
        and predictions[-4:] == [(None, "und", 0.0)] * 4
    )


def test_models_fitted_on_empty_input_return_defaults(spark):
    empty_df = create_examples_df(spark, [])
    text_col = col("text")
    columns = [
        toxicity.fit(empty_df).score(text_col),
        quality.fit(empty_df).assess(text_col).score,
        language_id.fit(empty_df.withColumnRenamed("label", "lang"))
        .predict(text_col)
        .language,
    ]
    assert create_texts_df(spark, ["Some words."]).select(columns).first() == (
        pytest.approx(0.12, abs=0.005),
        0.5,
        "und",
    )
    assert create_texts_df(spark, []).select(columns).collect() == []


def test_balanced_sample_respects_size_limits_and_keeps_minority_class(spark):
    rows = [(f"text {n:04d}", int(n < 5)) for n in range(500)] + [
        ("too long " * 100, 1)
    ]
    examples_df = create_literal_table(spark, rows * 2, EXAMPLES_SCHEMA)
    sample = collect_bounded_sample(
        examples_df, SampleSize(rows=40, bytes=270), balanced=True
    )
    assert (
        len(set(sample["text"].to_pylist())) == len(sample) == 30
        and sum(sample["label"].to_pylist()) == 5
    )
    assert (
        collect_bounded_sample(
            examples_df.repartition(3), SampleSize(rows=40, bytes=270), balanced=True
        )
        == sample
    )


def test_held_out_labels_are_excluded_from_training(spark):
    documents_df = create_texts_df(spark, map(str, range(60)))
    labels_df = create_literal_table(
        spark,
        [(n, 1) for n in range(70)] + [(None, 1), (3, None), (4, 7)],
        "doc_id long, toxic int",
    )
    held_out_texts = {
        row.text for row in documents_df.filter(is_held_out(col("doc_id"))).collect()
    }
    training_texts = {
        row.text
        for row in select_labelled_texts(
            documents_df, labels_df, "toxic", SampleSize(100, 1000)
        ).collect()
    }
    assert (
        len(held_out_texts) > 8
        and training_texts == set(map(str, range(60))) - held_out_texts
    )


@pytest.mark.parametrize(
    "parents", [[0, 0, 1, 2, 3, 4], [0, 0, 0, 1, 4, 4]], ids=["chain", "two trees"]
)
def test_sum_product_matches_brute_force(parents):
    rng = np.random.default_rng(7)
    depths = []
    edge_types = [0, 1, 0, 1, 0, 1]
    for node, parent in enumerate(parents):
        depths.append(0 if node == parent else depths[parent] + 1)
    crf = RandomField(rng.normal(size=6), rng.normal(size=(2, 2, 2)))
    labellings = np.array(list(product([0, 1], repeat=6)))
    edge_scores = [
        crf.edge_weights[edge_types[n], labellings[:, parents[n]], labellings[:, n]]
        for n in range(6)
        if depths[n]
    ]
    weights = np.exp(labellings @ crf.node_weights + sum(edge_scores))
    forest = Forest(
        *map(np.array, (parents, depths, edge_types)), features=np.arange(6)[:, None]
    )
    marginals, _, log_normaliser = crf.sum_product(forest)
    assert marginals == pytest.approx(weights @ labellings / weights.sum())
    assert log_normaliser == pytest.approx(np.log(weights.sum()))

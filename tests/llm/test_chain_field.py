import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from adfunnel.functions.frames import create_literal_table
from adfunnel.llm import chain_field, quality
from adfunnel.llm.chain_field import ChainField, Chains, compute_loss_and_gradient
from tests.llm.support import generate_prose

LENGTHS = [5, 1, 3, 2]
LABELS = np.array([1, 0, 0, 1])
FEATURES = 4


def random_case():
    rng = np.random.default_rng(1)
    starts = np.concatenate([np.arange(length) == 0 for length in LENGTHS])
    weights = np.concatenate([rng.dirichlet(np.ones(length)) for length in LENGTHS])
    return rng.normal(size=3 * (FEATURES + 1) + 4), Chains(
        rng.integers(0, FEATURES, (len(starts), 2)), starts, weights
    )


def marginals_by_enumeration(crf, chains):
    """Yield each chain's marginals, computed by brute force over all label sequences."""
    for features in np.split(chains.features, np.cumsum(LENGTHS)[:-1]):
        padded, (w_curr, w_prev, w_next) = [[-1], *features, [-1]], crf.node_weights
        scores = [
            w_prev[a].sum() + w_curr[b].sum() + w_next[c].sum()
            for a, b, c in zip(padded, padded[1:], padded[2:])
        ]
        labellings = np.array(list(product([0, 1], repeat=len(features))))
        weights = np.exp(
            labellings @ scores
            + crf.transitions[labellings[:, :-1], labellings[:, 1:]].sum(axis=1)
        )
        yield weights @ labellings / weights.sum()


@pytest.mark.parametrize("nodes_at_once", [1, 3, 64])
def test_forward_backward_matches_brute_force_per_chain(monkeypatch, nodes_at_once):
    monkeypatch.setattr(chain_field, "NODES_AT_ONCE", nodes_at_once)
    weights, chains = random_case()
    crf = ChainField.from_vector(weights)
    assert crf.marginals(chains) == pytest.approx(
        np.concatenate(list(marginals_by_enumeration(crf, chains)))
    )


def test_loss_and_gradient_match_brute_force():
    weights, chains = random_case()

    def compute_loss(weights):
        marginals = marginals_by_enumeration(ChainField.from_vector(weights), chains)
        means = np.array(
            [
                a @ b
                for a, b in zip(
                    marginals, np.split(chains.weights, np.cumsum(LENGTHS)[:-1])
                )
            ]
        )
        label_probs = np.where(LABELS, means, 1 - means)
        return -np.log(
            label_probs * (1 - chain_field.LABEL_NOISE)
            + (1 - label_probs) * chain_field.LABEL_NOISE
        ).sum()

    loss, gradient = compute_loss_and_gradient(
        ChainField.from_vector(weights), chains, LABELS
    )
    finite_diffs = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-5
        for step in 1e-5 * np.eye(len(weights))
    ]
    assert loss == pytest.approx(compute_loss(weights)) and gradient == pytest.approx(
        finite_diffs, abs=1e-6
    )


@pytest.fixture(scope="module")
def model(spark):
    # The low-quality examples are synthetic.
    rows = [(generate_prose(60 + n, n), 1) for n in range(40)] + [
        (f"$$$ {n} >>> ###\n" * (1 + n % 5), 0) for n in range(40)
    ]
    return quality.fit(create_literal_table(spark, rows, "text string, label int"))


def test_batch_scores_match_individual_scores(model):
    texts = [
        generate_prose(90, "a"),
        "$$$ 1 >>>",
        "",
        f"### 2 $$$\n{generate_prose(9, 'b')}",
        generate_prose(5, "c"),
    ]
    individual_scores = [
        model.assessments(pa.array([text]))[0]["score"].as_py() for text in texts
    ]
    assert model.assessments(pa.array(texts)).field(
        "score"
    ).to_pylist() == pytest.approx(individual_scores)


def test_peak_memory_is_bounded_for_million_line_text(model):
    text = pa.array(["x\n" * 1_000_000])
    tracemalloc.start()
    try:
        assessments = model.assessments(text)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(assessments[0]["line_scores"]) == 1_000_000 and peak_bytes < 150e6

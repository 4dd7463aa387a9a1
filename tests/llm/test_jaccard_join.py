import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from adfunnel.functions.frames import create_literal_table
from adfunnel.llm import jaccard_join
from adfunnel.llm.graph import connected_components
from adfunnel.llm.jaccard_join import (
    SimilarityConfig,
    choose_prefix_boundary,
    cluster_near_duplicates,
    find_similar_pairs,
)
from adfunnel.llm.shingles import compute_shingle_sets
from tests.llm.support import generate_words, run_named_actions
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string"


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(1, len(words) - 4))
        if words
    )


def brute_force_edges(rows):
    shingle_sets = {
        doc_id: shingles(text)
        for doc_id, text in rows
        if doc_id is not None and shingles(text)
    }
    pairs = combinations(sorted(shingle_sets), 2)
    return {
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    }


def brute_force_components(rows):
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    edges = brute_force_edges(rows)
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return [
        (doc_id, len(shingles(text)), component_ids[doc_id]) for doc_id, text in rows
    ]


def generate_corpus():
    """Generate variants above and below the similarity threshold, a sliding-window chain, texts sharing a passage, and edge cases."""
    rng, texts = random.Random(1), []
    for seed, length in enumerate([8, 9, 13, 14, 24, 40, 90, 200]):
        base_words = generate_words(length, seed)
        for _ in range(7):
            words = base_words[
                : length - rng.choice([0, 0, 1, length // 6, length // 4])
            ]
            for _ in range(rng.choice([0, 0, 1, length // 45])):
                words[rng.randrange(len(words))] = f"edit{len(texts)}"
            texts.append(" ".join(words))
    chain_words = generate_words(400, "chain")
    shared_passage = generate_words(60, "passage")
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 250, 10)]
    texts += [
        " ".join(shared_passage + generate_words(suffix_length, f"own{suffix_length}"))
        for suffix_length in range(1, 30, 2)
    ]
    # Pair 400-shingle sets with 500- or 501-shingle sets, where every differing shingle is rarer than every shared one.
    for length in (504, 505):
        texts += [
            " ".join(generate_words(length, f"edge{length}")[:end])
            for end in (404, length)
        ]
    long_text = " ".join(generate_words(30_000, "long"))
    texts += [
        long_text,
        long_text + " and a little more",
        None,
        "",
        " \t\n",
        "one two",
        "ONE\x0btwo",
        "one\xa0two",
    ]
    texts += ["Éa b", "éa b", "la " * 50, "la " * 9]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return [*rows, rows[0], (None, "one two")]


ROWS = generate_corpus()
# Sixty near-duplicates of one text, each with a different word replaced.
DENSE_CLUSTER_ROWS = [
    (
        1_000 + n,
        " ".join(
            "changed" if index == 3 * n else word
            for index, word in enumerate(generate_words(200, "crowd"))
        ),
    )
    for n in range(60)
]


@pytest.fixture(scope="module")
def results(spark):
    conflicting_columns = dict.fromkeys(
        ["id", "size", "component_id", "shingles"], lit("x")
    )
    documents_df = (
        create_literal_table(spark, ROWS, SCHEMA)
        .withColumns(conflicting_columns)
        .coalesce(2)
    )

    def collect_similar_pairs(boundary):
        edges_df, members_df = find_similar_pairs(
            documents_df, SimilarityConfig(boundary=boundary, block_shingles=9_000)
        )
        return collect_sorted_rows(edges_df, "a", "b"), collect_sorted_rows(
            members_df, "doc_id", "representative"
        )

    def collect_leader_pairs():
        _, postings_df = jaccard_join._index(dense_corpus_df, SimilarityConfig())
        return collect_sorted_rows(
            jaccard_join._find_leader_pairs(postings_df, SimilarityConfig())
        )

    dense_corpus_df = create_literal_table(
        spark, ROWS + DENSE_CLUSTER_ROWS, SCHEMA
    ).coalesce(2)
    actions = {
        "classes": lambda: cluster_near_duplicates(documents_df).collect(),
        "crowded classes": lambda: cluster_near_duplicates(dense_corpus_df).collect(),
        "ahead of the join": collect_leader_pairs,
        "empty": lambda: cluster_near_duplicates(
            create_literal_table(spark, [], SCHEMA)
        ).collect(),
        "all large": lambda: collect_similar_pairs(0),
        "mostly small": lambda: collect_similar_pairs(20),
    }
    return run_named_actions(spark, actions)


def test_clusters_match_brute_force_including_edge_cases(results):
    expected = brute_force_components(ROWS)
    assert sorted(map(tuple, results["classes"]), key=str) == sorted(expected, key=str)
    assert 20 < len({component for _, _, component in expected}) < len(ROWS) - 40


def test_only_dense_clusters_are_connected_before_the_join(results):
    assert sorted(map(tuple, results["crowded classes"]), key=str) == sorted(
        brute_force_components(ROWS + DENSE_CLUSTER_ROWS), key=str
    )
    assert {doc_id for pair in results["ahead of the join"] for doc_id in pair} == set(
        dict(DENSE_CLUSTER_ROWS)
    )
    assert len(results["ahead of the join"]) <= len(DENSE_CLUSTER_ROWS)


@pytest.mark.parametrize("boundary", ["all large", "mostly small"])
def test_finds_all_similar_pairs_on_both_sides_of_prefix_boundary(results, boundary):
    edges, members = results[boundary]
    representatives = dict(members)
    representative_pairs = {
        tuple(sorted((representatives[a], representatives[b])))
        for a, b in brute_force_edges(ROWS)
    }
    assert edges == sorted((a, b) for a, b in representative_pairs if a != b)


def test_empty_input_returns_no_clusters(results):
    assert results["empty"] == []


def test_prefix_boundary_is_break_even_point_for_subset_enumeration():
    assert (
        choose_prefix_boundary([(8, 500, 100), (2, 10, 50), (3, 30, 25), (4, 20, 60)])
        == 5
    )
    assert (
        choose_prefix_boundary([(2, 10, 5)])
        == choose_prefix_boundary([(10_000, 5, 10)])
        == choose_prefix_boundary([])
        == 0
    )


def test_config_rejects_50_percent_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=50)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAb é\0\n\x1c", max_size=40), max_size=6))
def test_hashing_preserves_shingle_intersection_sizes(texts):
    hashed_sets = compute_shingle_sets(pa.array(texts, pa.string()), 5)
    reference_sets = list(map(shingles, texts))
    assert [len(np.intersect1d(a, b)) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_connected_components_handles_shuffled_chain_star_and_degenerate_edges(spark):
    chain = random.Random(2).sample(range(30), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 120)),
        (500, 100),
        (70, 70),
        (80, None),
    ]
    expected = [(node, 0) for node in range(1, 30)] + [
        (node, 100) for node in (*range(101, 120), 500)
    ]
    assert (
        collect_sorted_rows(
            connected_components(
                create_literal_table(spark, edges, "a long, b long").coalesce(1)
            )
        )
        == expected
    )

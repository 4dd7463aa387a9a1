import math
from itertools import combinations

import numpy as np
import pytest
from pyarrow import parquet
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql.functions import col, lit

from adfunnel.functions.frames import create_literal_table
from adfunnel.llm import queries
from adfunnel.llm.binary_codes import Codebook, compute_residuals, normalize_rows
from adfunnel.llm.embedding_dedup import (
    EmbeddingDedupConfig,
    find_near_duplicate_vectors,
)
from adfunnel.llm.top_k import SelectionConfig, quantise, top_k
from tests.llm.support import run_named_actions
from tests.support import collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def unit_vector_with_cosine(rng, unit_vector, cosine):
    """Return a random unit vector with the given cosine similarity to `unit_vector`."""
    orthogonal = rng.standard_normal(len(unit_vector))
    orthogonal -= (orthogonal @ unit_vector) * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def generate_embeddings():
    """Generate pairs just above and below cosine 0.93, a chain, many near and exact duplicates, and edge cases."""
    rng, rows = np.random.default_rng(4), []
    for pair_id, vector in enumerate(normalize_rows(rng.standard_normal((90, 24)))):
        rows += [
            (vector, pair_id % 2),
            (
                3
                * unit_vector_with_cosine(
                    rng, vector, rng.choice([0.9299, 0.9301, 0.96])
                ),
                pair_id % 2,
            ),
        ]
    for _ in range(8):
        rows.append(
            (
                unit_vector_with_cosine(
                    rng, rows[-1][0] / np.linalg.norm(rows[-1][0]), 0.94
                ),
                1,
            )
        )
    centre = rows[0][0]
    rows += (
        [(unit_vector_with_cosine(rng, centre, 0.97), 0) for _ in range(120)]
        + [(centre, 0)] * 30
        + [(centre, 1), (centre, None)]
    )
    rows = [(embedding.tolist(), label) for embedding, label in rows]
    for edge_case in (
        None,
        [],
        [0.0] * 24,
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0],
        [1e200, 2e200],
    ):
        rows += [(edge_case, 0)] * 2
    rows_with_ids = [
        (vec_id, *row) for vec_id, row in zip(rng.permutation(len(rows)).tolist(), rows)
    ]
    return [*rows_with_ids, rows_with_ids[5], (None, centre.tolist(), 0)]


ROWS = generate_embeddings()


def is_finite(vector):
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def brute_force_near_duplicates():
    unit_vectors = {
        i: normalize_rows(np.array([vector]))[0]
        for i, (vec_id, vector, label) in enumerate(ROWS)
        if None not in (vec_id, label) and is_finite(vector) and any(vector)
    }
    group_keys = {i: (ROWS[i][2], len(vector)) for i, vector in unit_vectors.items()}
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if group_keys[a] == group_keys[b] and unit_vectors[a] @ unit_vectors[b] >= 0.93
    ]
    cluster_ids = [row[0] for row in ROWS]
    degrees = np.bincount(np.ravel(edges), minlength=len(ROWS)).tolist()
    while any(cluster_ids[a] != cluster_ids[b] for a, b in edges):
        for a, b in edges:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    return [
        (row[0], degree, root, row[0] == root)
        for row, degree, root in zip(ROWS, degrees, cluster_ids)
    ]


def brute_force_top_k(rows, k):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector, _ in rows
        if vec_id is not None and is_finite(vector)
    ]
    neighbours = []
    for query_id, query in dict(vectors).items():
        scores = sorted(
            (-sum(map(math.prod, zip(query, candidate))), candidate_id)
            for candidate_id, candidate in vectors
            if candidate_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(neighbours)


# Scores above 2^53 that differ by 1 and would be indistinguishable in double precision.
LARGE_VALUE_ROWS = [
    (0, [2.0**21, 1 / 256], 0),
    (1, [2.0**21, 0.0], 0),
    (2, [2.0**21, 1 / 256], 0),
]
# Scores near both int64 limits, and intermediate products that exceed them but cancel out.
LARGE_NORM_ROWS = [
    (0, [1.0, 0.0], 0),
    (1, [1e7, 0.0], 0),
    (2, [0.5, 0.5], 0),
    (50, [1e7, 1.0], 0),
    (3, [-1.1e7, 0.0], 0),
]
LARGE_NORM_ROWS += [(4, [0.0, 0.0, 1e12, 1e12], 0), (5, [0.0, 1.0, 1e12, -1e12], 0)]
SEARCH_ROWS = [row for row in ROWS if row[1] != [1e200, 2e200]]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def create_embeddings_df(rows):
        colliding_columns = dict.fromkeys(
            ["id", "score", "row", "fingerprint", "kept"], lit("x")
        )
        return (
            create_literal_table(spark, rows, SCHEMA)
            .withColumns(colliding_columns)
            .coalesce(2)
        )

    def collect_top_k(rows, config):
        vectors_df = create_embeddings_df(rows).withColumn(
            "vector", quantise(col("embedding"))
        )
        return collect_sorted_rows(top_k(vectors_df, vectors_df, 5, config))

    folder = tmp_path_factory.mktemp("vectors")
    parquet.write_table(
        create_embeddings_df(ROWS).toArrow(), folder / "embeddings.parquet"
    )
    actions = {
        "blocks": lambda: find_near_duplicate_vectors(
            create_embeddings_df(ROWS), EmbeddingDedupConfig(block_rows=64)
        ).collect(),
        "bands": lambda: find_near_duplicate_vectors(
            create_embeddings_df(ROWS), EmbeddingDedupConfig(block_rows=8)
        ).collect(),
        "query": lambda: queries.embedding_near_dedup(spark, str(folder)).collect(),
        "no duplicates": lambda: find_near_duplicate_vectors(
            create_embeddings_df([])
        ).collect(),
        "best": lambda: collect_top_k(
            SEARCH_ROWS, SelectionConfig(bins=100, query_block=200, candidate_block=90)
        ),
        "few": lambda: collect_top_k(LARGE_VALUE_ROWS, SelectionConfig(bins=1 << 20)),
        "long": lambda: collect_top_k(LARGE_NORM_ROWS, SelectionConfig(bins=1 << 22)),
        "no best": lambda: collect_top_k([], SelectionConfig()),
    }
    return run_named_actions(spark, actions)


@pytest.mark.parametrize("run", ["blocks", "bands", "query"])
def test_link_counts_and_clusters_match_brute_force_across_bands_and_blocks(
    results, run
):
    assert sorted(map(tuple, results[run]), key=str) == sorted(
        brute_force_near_duplicates(), key=str
    )


def generate_clustered_vectors(rng, count):
    """Generate unit vectors clustered around one direction, with a mean pairwise cosine similarity of 0.75."""
    return normalize_rows(
        math.sqrt(0.75) * np.eye(64)[0] + 0.5 * rng.standard_normal((count, 64)) / 8
    )


@pytest.mark.parametrize(
    "block_rows", [2048, 24], ids=["one bucket", "bands and inner vectors"]
)
def test_candidate_pruning_has_no_false_negatives_on_clustered_vectors(
    spark, block_rows
):
    rng = np.random.default_rng(8)
    observation = Observation()
    unit_vectors = np.vstack([np.eye(64)[0], generate_clustered_vectors(rng, 1_299)])
    unit_vectors = np.vstack(
        [
            unit_vectors,
            [
                unit_vector_with_cosine(rng, vector, 0.9301)
                for vector in unit_vectors[:200]
            ],
        ]
    )
    embeddings_df = create_literal_table(
        spark,
        [(i, vector, 0) for i, vector in enumerate(unit_vectors.tolist())],
        SCHEMA,
    )
    rows = sorted(
        find_near_duplicate_vectors(
            embeddings_df, EmbeddingDedupConfig(block_rows=block_rows), observation
        ).collect()
    )
    cosines = unit_vectors @ unit_vectors.T
    assert cosines.mean() == pytest.approx(0.75, abs=0.02)
    assert [row.n_links for row in rows] == ((cosines >= 0.93).sum(axis=1) - 1).tolist()
    assert (
        200 <= observation.get["exact_cosines"] < 0.01 * math.comb(len(unit_vectors), 2)
    )


def test_lsh_bands_have_high_recall_and_few_collisions_for_large_clustered_label():
    rng = np.random.default_rng(9)
    config = EmbeddingDedupConfig()
    label_rows = 100_000_000
    unit_vectors = generate_clustered_vectors(rng, 300)
    unit_vectors = np.vstack(
        [
            unit_vectors,
            [unit_vector_with_cosine(rng, vector, 0.93) for vector in unit_vectors],
        ]
    )
    directions, radii = compute_residuals(unit_vectors, unit_vectors[:300].mean(axis=0))
    codes = Codebook(64, 256, 0).encode(directions)[0]
    band_counts = config.band_counts(radii, label_rows)
    shared_bands = np.minimum(band_counts[:300, None], band_counts[300:])
    is_candidate = shared_bands == 0
    for band, buckets in enumerate(
        config.buckets(codes, label_rows, shared_bands.max())
    ):
        is_candidate |= (buckets[:300, None] == buckets[300:]) & (band < shared_bands)
    assert is_candidate.diagonal().mean() >= 0.99 and is_candidate.mean() < 0.05


def test_top_k_matches_brute_force_with_ties_across_blocks(results):
    assert results["best"] == brute_force_top_k(SEARCH_ROWS, 5)


def test_top_k_returns_all_candidates_in_exact_order_when_fewer_than_k(results):
    assert results["few"] == brute_force_top_k(LARGE_VALUE_ROWS, 5)
    assert results["few"][:2] == [(0, 1, 2, 2**58 + 1), (0, 2, 1, 2**58)]


def test_top_k_includes_finite_vectors_with_large_norms(results):
    assert results["long"] == brute_force_top_k(LARGE_NORM_ROWS, 5)


@pytest.mark.parametrize("size", [1e8, 1e200], ids=["score", "component"])
def test_int64_overflow_raises_instead_of_dropping_rows(spark, size):
    embeddings_df = create_literal_table(
        spark, [(0, [size], 0), (1, [size], 0)], SCHEMA
    )
    vectors_df = embeddings_df.withColumn("vector", quantise(col("embedding")))
    with pytest.raises(PySparkException, match="exceeds 64 bits"):
        top_k(vectors_df, vectors_df, 1).collect()


def test_empty_input_returns_no_rows(results):
    assert results["no duplicates"] == results["no best"] == []


@pytest.mark.parametrize("cosine", [0.3, 0.93])
def test_binary_code_cosine_estimates_are_unbiased_and_within_error_bounds(cosine):
    rng = np.random.default_rng(5)
    base_vector = normalize_rows(rng.standard_normal((1, 16)))[0]
    pair = np.stack([base_vector, unit_vector_with_cosine(rng, base_vector, cosine)])
    estimates = []
    within_bounds = []
    for seed in range(600):
        codebook = Codebook(16, 64, seed)
        left, right = (
            codebook.decode(*codebook.encode(pair[side : side + 1]), side)
            for side in (0, 1)
        )
        estimates.append((left.vectors @ right.vectors.T).item())
        within_bounds.append(
            [left.may_reach(right, cosine, sigmas).item() for sigmas in (1, 5)]
        )
    assert np.mean(estimates) == pytest.approx(cosine, abs=0.015)
    assert np.mean(within_bounds, axis=0).tolist() == [pytest.approx(0.84, abs=0.05), 1]


def test_binary_codes_prune_nearly_all_unrelated_pairs():
    unit_vectors = normalize_rows(np.random.default_rng(6).standard_normal((400, 64)))
    codebook = Codebook(64, 256, 0)
    left, right = (
        codebook.decode(*codebook.encode(unit_vectors[side::2]), side)
        for side in (0, 1)
    )
    assert left.may_reach(right, 0.93, 5).mean() < 1e-3

"""Test importance resampling against a brute-force count and full sort. All texts are synthetic."""

import hashlib
import math
import re
import zlib
from collections import Counter
from functools import partial

import pytest

from adfunnel.functions.frames import create_literal_table
from adfunnel.llm.resampling import (
    Features,
    ResamplingConfig,
    find_score_bounds,
    score_and_sample,
    resample,
)
from tests.llm.support import (
    generate_words,
    generate_prose,
    run_named_actions,
    create_texts_df,
)

# The extra columns deliberately collide with output column names.
SCHEMA = "doc_id long, text string, score string, key int"
TOPIC = "qua dra tic lem ma"
TARGET = [" ".join(generate_words(200, n, TOPIC)) for n in range(20)] + [None, ""]
ON_TOPIC = {n: " ".join(generate_words(30, -n, TOPIC)) for n in range(1_000, 1_020)}
ROWS = [(n, generate_prose(15 + n % 30, n)) for n in range(250)] + list(
    ON_TOPIC.items()
)
ROWS += [
    (300, None),
    (301, ""),
    (302, "ÉCOLE école It's A_B 42—x 🌙 " * 9),
    (303, generate_prose(200_000, "long")),
]
ROWS += [(None, generate_prose(25, "no id")), (None, None)]
TIED_ROWS = [(7, generate_prose(30, "again"))] * 40 + [
    (None, generate_prose(30, "again"))
] * 10
CASES = {
    "defaults": (ROWS, TARGET, ResamplingConfig()),
    "coarse sketch": (
        ROWS,
        TARGET,
        ResamplingConfig(percent=37, sketch_accuracy=2, margin=1e-9),
    ),
    "runs of three": (
        ROWS,
        TARGET,
        ResamplingConfig(percent=100, min_words=0, seed=1, features=Features(3, 97)),
    ),
    "no target": (ROWS[:50], [], ResamplingConfig()),
    "repeated rows": (TIED_ROWS, TARGET, ResamplingConfig(percent=50)),
    "too few to draw": (ROWS[:9], TARGET, ResamplingConfig()),
    "no documents": ([], TARGET, ResamplingConfig()),
}


def create_documents_df(spark, rows):
    return create_literal_table(spark, [(*row, "x", 1) for row in rows], SCHEMA)


def brute_force_resample(rows, target, config: ResamplingConfig) -> Counter:
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        words = tokenize(text)
        sizes = range(1, config.features.max_words + 1)
        ngrams = (
            b" ".join(words[start : start + size])
            for size in sizes
            for start in range(len(words) - size + 1)
        )
        return [zlib.crc32(ngram) % num_buckets for ngram in ngrams]

    num_buckets = config.features.buckets
    source_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    source_total = source_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    scored = []
    for doc_id, text in rows:
        digest = hashlib.sha256(
            f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        log_weight = sum(log_ratios[bucket] for bucket in hash_ngrams(text))
        scored.append(
            (
                doc_id,
                len(tokenize(text)),
                len(hash_ngrams(text)),
                log_weight,
                log_weight + gumbel_noise,
            )
        )
    scored.sort(
        key=lambda row: (
            row[1] < config.min_words,
            -row[4],
            -1 if row[0] is None else row[0],
        )
    )
    sample_size = (
        config.percent * sum(row[1] >= config.min_words for row in scored) // 100
    )
    return Counter(
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(scored, 1)
    )


@pytest.fixture(scope="module")
def draws(spark):
    def collect_scored_rows(rows, target, config):
        return (
            score_and_sample(
                create_documents_df(spark, rows), create_texts_df(spark, target), config
            )
            .drop("fingerprint")
            .collect()
        )

    return run_named_actions(
        spark,
        {name: partial(collect_scored_rows, *case) for name, case in CASES.items()},
    )


@pytest.mark.parametrize("case", CASES)
def test_sample_matches_brute_force(draws, case):
    assert Counter(map(tuple, draws[case])) == brute_force_resample(*CASES[case])


def test_resample_preserves_columns_and_includes_all_on_topic_rows(spark):
    rows = resample(
        create_documents_df(spark, ROWS[:270]), create_texts_df(spark, TARGET)
    ).collect()
    assert len(rows) == 22 and {(*row, "x", 1) for row in ON_TOPIC.items()} <= set(rows)


@pytest.mark.parametrize(
    ("accuracy", "widest"), [(10_000, 60), (3, 100_000)], ids=["confirmed", "widened"]
)
def test_score_bounds_contain_cutoff_regardless_of_sketch_accuracy(
    spark, accuracy, widest
):
    scores_df = spark.range(100_000).withColumnRenamed("id", "score")
    low, high, count_above = find_score_bounds(
        scores_df, 10_000, 100_000, accuracy, 2e-4
    )
    assert low <= 90_000 <= high < low + widest and count_above == 99_999 - high


def test_config_rejects_percent_above_100():
    with pytest.raises(ValueError, match="percent"):
        ResamplingConfig(percent=101)

"""Test collocation mining against a brute-force reference. All texts are synthetic."""

import random
import re
import string
from collections import Counter
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from adfunnel.functions.frames import create_literal_table
from adfunnel.llm import collocations, suffix_trees
from adfunnel.llm.collocations import CollocationConfig, mine_collocations
from tests.llm.support import run_named_actions

# The extra columns deliberately clash with output column names.
SCHEMA = "lang string, text string, phrase int, count string"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SMALL_CONFIG = CollocationConfig(min_count=3, top=10_000)


def generate_skewed_text(seed: int, num_words: int) -> str:
    """Generate text in which one word makes up a third of the tokens and a few contain special characters."""
    rng = random.Random(seed)
    vocabulary = (
        ["the"] * 12
        + ["New", "YORK", "é", "É", "a\x00b", "x y", "🌙", "it's"]
        + list("bcdefghijklmnopq")
    )
    separators = [" "] * 30 + [
        "\t",
        "  ",
        ". ",
        ",",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\v",
        "\f",
        "\r\n",
    ]
    return "".join(
        rng.choice(vocabulary) + rng.choice(separators) for _ in range(num_words)
    )


ROWS = [
    (["en", "de", None, "und", ""][n % 5], generate_skewed_text(n, 300))
    for n in range(40)
]
ROWS += [
    ("en", None),
    ("xx", ""),
    ("xx", " ,. "),
    ("en", "la " * 600_000),
    ("de", f"{'w' * 50_000} z. " * 3),
]
ROWS += [("fr", "hot dog stand near me, hot dog")] * 5 + [("en", "la la la la")] * 40
CASES = {
    "one group": SMALL_CONFIG,
    "extended prefixes": replace(SMALL_CONFIG, group_bytes=20_000),
    "longer phrases": replace(
        SMALL_CONFIG, max_words=6, min_count=2, subsumed_percent=50, group_bytes=50_000
    ),
    "top three": replace(SMALL_CONFIG, max_words=2, min_count=1, top=3),
}


def create_documents_df(spark, rows):
    return create_literal_table(spark, [(*row, 1, "x") for row in rows], SCHEMA)


def brute_force_collocations(rows, config: CollocationConfig) -> list[tuple]:
    ngram_counts, word_totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)
        ):
            segment = re.findall(r"[^\x20\x09]+", segment)
            word_totals[lang] += len(segment)
            for size in range(1, config.max_words + 1):
                ngram_counts.update(
                    (lang, ngram)
                    for ngram in zip(*(segment[start:] for start in range(size)))
                )

    candidates = {
        key: count
        for key, count in ngram_counts.items()
        if len(key[1]) > 1 and count >= config.min_count
    }
    subsumed = {
        (lang, ngram[start:end])
        for (lang, ngram), count in candidates.items()
        for start in range(len(ngram))
        for end in range(start + 2, len(ngram) + 1)
        if end - start < len(ngram)
        and 100 * count
        >= config.subsumed_percent * ngram_counts[lang, ngram[start:end]]
    }
    scored = []
    for lang, ngram in candidates.keys() - subsumed:
        count = ngram_counts[lang, ngram]
        splits = [
            (ngram_counts[lang, ngram[:k]], ngram_counts[lang, ngram[k:]])
            for k in range(1, len(ngram))
        ]
        left, right = min(splits, key=lambda split: 2_000_000 * count // sum(split))
        scored.append(
            (
                lang,
                " ".join(ngram),
                count,
                left,
                right,
                word_totals[lang],
                2_000_000 * count // (left + right),
            )
        )
    ranks, result = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (row[0], -row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        result.append((lang, ranks[lang], *rest))
    return [row for row in result if row[1] <= config.top]


@pytest.fixture(scope="module")
def mined(spark):
    def collect_collocations(rows, config):
        return sorted(
            mine_collocations(create_documents_df(spark, rows), config).collect()
        )

    actions = {
        name: partial(collect_collocations, ROWS, config)
        for name, config in CASES.items()
    }
    actions |= {
        "no rows": partial(collect_collocations, [], SMALL_CONFIG),
        "no words": partial(
            collect_collocations, [(None, None), ("en", "...")], SMALL_CONFIG
        ),
    }
    return run_named_actions(spark, actions)


@pytest.mark.parametrize("case", CASES)
def test_collocations_match_brute_force(mined, case):
    assert mined[case] and mined[case] == brute_force_collocations(ROWS, CASES[case])


def test_drops_phrases_subsumed_by_longer_phrases(mined):
    french_rows = [
        (row.phrase, row.a, row.l, row.r, row.n, row.score)
        for row in mined["one group"]
        if row.lang == "fr"
    ]
    assert french_rows == [
        ("hot dog", 10, 10, 10, 35, 1_000_000),
        ("dog stand near me", 5, 10, 5, 35, 666_666),
        ("hot dog stand near", 5, 10, 5, 35, 666_666),
    ]


def test_input_without_words_returns_no_phrases(mined):
    assert mined["no rows"] == mined["no words"] == []


def test_suffix_groups_stay_within_memory_budget(spark):
    rows, budget = ROWS[:40], 20_000
    texts_df = create_documents_df(spark, [("en", text) for _, text in rows]).select(
        "lang", "text"
    )
    plan = suffix_trees.plan_prefix_groups(texts_df, 4, budget)
    tokenized = suffix_trees._Text.of(
        pa.record_batch({"lang": ["en"] * 40, "text": [text for _, text in rows]}), 4
    )
    starts = np.arange(len(tokenized.ids))
    groups, prefix_lengths, _ = tokenized.route(starts, plan)
    group_bytes = Counter()
    for group, prefix_length, suffix_length, suffix_bytes in zip(
        groups, prefix_lengths, tokenized.lengths, tokenized.memory(starts)
    ):
        group_bytes[prefix_length, group] += (
            suffix_bytes if suffix_length >= prefix_length else 0
        )
    assert len(plan) == 4 and groups.min() >= 0
    assert (
        max(
            num_bytes
            for (prefix_length, _), num_bytes in group_bytes.items()
            if prefix_length < 4
        )
        <= budget
    )
    assert len(group_bytes) < 3 * group_bytes.total() / budget


def test_duplicate_leaves_are_merged_incrementally():
    block = {
        "words": [b"la la la "],
        "lengths": [bytes([2, 1])],
        "counts": [np.array([2**31 - 1, 1], "<i4").tobytes()],
    }
    leaves = suffix_trees._Leaves.gather([pa.record_batch(block)] * 500, budget=1_000)
    assert leaves.memory <= 1_000
    counts = [
        dict(zip(phrases.to_pylist(), totals)) for phrases, totals in leaves.nodes(1, 1)
    ]
    assert counts == [
        {b"": 500 * 2**31},
        {b"la ": 500 * 2**31},
        {b"la la ": 500 * (2**31 - 1)},
    ]


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    phrase_count = 2**62 + 1
    left_count = 2**62 + 2
    right_count = 2**62 + 1
    rows = [
        ("en", "x y", 2, phrase_count),
        ("en", "x", 1, left_count),
        ("en", "y", 1, right_count),
    ]
    counts_df = create_literal_table(
        spark, rows, "lang string, phrase string, words int, count long"
    )
    candidates_df = collocations._drop_subsumed(
        counts_df.filter("words > 1").withColumnRenamed("count", "a"), 80
    )
    assert (
        collocations._find_weakest_splits(candidates_df, counts_df).first().score
        == 999_999
    )


def test_config_rejects_max_words_below_two():
    with pytest.raises(ValueError, match="2 to 255 words"):
        CollocationConfig(max_words=1)

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, lit, when

from adfunnel.functions.frames import create_literal_table
from adfunnel.llm.curriculum import MixConfig, plan_mix, build_training_order
from tests.llm.support import run_named_actions
from tests.test_physical_plans import get_physical_plan

SCHEMA = "doc_id long, text string, source string"
# In code point order, the source weights are 3, 1, 2, 3 and 1.
SIZES = {"": 100, "B": 1000, "a": 1000, "é": 0, None: 900}
# Of the 4,500-word budget, "é" gets none, "" is capped at 200, "a" is then capped at 2,000, and the other two split the rest.
TARGETS = {"": 200, "B": 1150, "a": 2000, "é": 0, None: 1150}


def generate_corpus():
    ten_words = "w\tw\nw\x0bw\x0cw\rw  w w\xa0w w w"
    sources = [source for source, size in SIZES.items() for _ in range(size // 10)]
    rows = [(doc_id, ten_words, source) for doc_id, source in enumerate(sources)]
    rows[20], rows[21] = rows[22], (None, ten_words, "B")
    return [*rows, (900, None, "é"), (901, " \n", "a")]


ROWS = generate_corpus()


def fading(source, natural, target):
    return when(source == "B", array(lit(1), lit(0), lit(0))).otherwise(
        array(lit(1), lit(1))
    )


@pytest.fixture(scope="module")
def results(spark):
    conflicting_columns = dict.fromkeys(
        ["size", "position", "document", "column_0"], lit("own")
    )
    documents_df = create_literal_table(spark, ROWS, SCHEMA).withColumns(
        conflicting_columns
    )
    actions = {
        "plan": lambda: plan_mix(documents_df).collect(),
        "order": lambda: build_training_order(documents_df.repartition(5)),
        "fading": lambda: plan_mix(documents_df, MixConfig(schedule=fading)).collect(),
        "empty": lambda: build_training_order(
            create_literal_table(spark, [], SCHEMA)
        ).collect(),
        "one long text": lambda: plan_mix(
            create_literal_table(spark, [(1, "w " * 300_000, "a")], SCHEMA)
        ).first(),
    }
    return run_named_actions(spark, actions)


def test_source_targets_are_capped_redistributed_and_met(results):
    sampled_words = Counter()
    for row in results["plan"]:
        source = row.document.source
        assert (row.source_size, row.target) == (
            SIZES[source],
            pytest.approx(TARGETS[source]),
        )
        assert (
            row.size == (10 if (row.document.text or "").strip() else 0)
            and len(row.positions) <= 2
        )
        sampled_words[source] += row.size * len(row.positions)
    assert len(results["plan"]) == len(ROWS) and dict(sampled_words) == TARGETS


def test_training_order_matches_plan_regardless_of_partitioning(results):
    samples = sorted(
        (position, row.document.doc_id or 0, row.document)
        for row in results["plan"]
        for position in row.positions
    )
    assert results["order"].collect() == [document for _, _, document in samples]


def test_mixing_uses_no_python_udfs(results):
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(results["order"]))


def test_positions_follow_inverse_cdf_of_schedule(results):
    positions = defaultdict(list)
    for row in results["fading"]:
        positions[row.document.source] += row.positions
    fractions = [(word_offset + 5) / 1150 for word_offset in range(0, 1150, 10)]
    assert sorted(positions[None]) == pytest.approx(fractions)
    # With weight 1 - 2t, the cumulative fraction of the target at time t is 1 - (1 - 2t)^2.
    assert sorted(positions["B"]) == pytest.approx(
        [(1 - (1 - fraction) ** 0.5) / 2 for fraction in fractions]
    )


def test_handles_empty_input_and_single_long_text(results):
    assert results["empty"] == []
    assert results["one long text"][1:4] == (300_000, 300_000, pytest.approx(450_000))

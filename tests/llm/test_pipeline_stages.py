"""Test each pipeline stage on edge-case rows. The texts, insult and password are synthetic."""

from collections import Counter
from functools import partial

import pytest
from pyarrow import parquet

import corpus_pipeline
from adfunnel.functions.frames import create_literal_table
from tests.llm.support import DOCUMENTS_SCHEMA, generate_prose, run_named_actions

EXTRA_COLUMNS_SCHEMA = (
    "score string, position string, component_id string, `a.b` string, n_tokens string"
)
TEXTS = [
    (1, None),
    (2, ""),
    (None, generate_prose(30, "no id")),
    (3, generate_prose(100_000, "book")),
    (4, "password: made-up-value"),
]
TEXTS += [(5, generate_prose(40, "again"))] * 2 + [
    (6, generate_prose(40, "again")),
    (7, generate_prose(40, "rude") + " grobnik"),
]
ROWS = [
    (doc_id, text, None, None, text and len(text) or 0, *["own"] * 5)
    for doc_id, text in TEXTS
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("labelled")
    documents = [
        (n, generate_prose(60, n) + " grobnik" * (n % 5 == 0), "en", "web", 0)
        for n in range(150)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(150)]
    parquet.write_table(
        create_literal_table(spark, documents, DOCUMENTS_SCHEMA).toArrow(),
        path / "documents.parquet",
    )
    parquet.write_table(
        create_literal_table(spark, labels, "doc_id long, toxic int").toArrow(),
        path / "labels.parquet",
    )
    return str(path)


@pytest.fixture(scope="module")
def results(spark, folder):
    def run_stage(stage, rows):
        return stage(
            spark,
            create_literal_table(
                spark, rows, f"{DOCUMENTS_SCHEMA}, {EXTRA_COLUMNS_SCHEMA}"
            ),
            folder,
        ).collect()

    stages = corpus_pipeline.STAGES
    actions = {name: partial(run_stage, stage, ROWS) for name, stage in stages}
    return run_named_actions(
        spark,
        actions
        | {f"empty {name}": partial(run_stage, stage, []) for name, stage in stages},
    )


def test_every_stage_returns_no_rows_for_empty_input(results):
    assert all(results[f"empty {name}"] == [] for name, _ in corpus_pipeline.STAGES)


@pytest.mark.parametrize(
    ("stage", "dropped"), [("toxicity", 7), ("near_duplicates", 6)]
)
def test_filter_drops_expected_document_and_preserves_others(results, stage, dropped):
    assert Counter(map(tuple, results[stage])) == Counter(
        row for row in ROWS if row[0] != dropped
    )


def test_redaction_changes_only_secrets_and_character_counts(results):
    redacted_texts = {4: "password: [REDACTED]"}
    texts = [(doc_id, redacted_texts.get(doc_id, text)) for doc_id, text in TEXTS]
    expected = [
        (doc_id, text, None, None, None if text is None else len(text), *["own"] * 5)
        for doc_id, text in texts
    ]
    assert Counter(map(tuple, results["secrets"])) == Counter(expected)


def test_mix_samples_each_non_empty_document_once_or_twice(results):
    output_counts = Counter(map(tuple, results["mix"]))
    input_counts = Counter(row for row in ROWS if row[1])
    assert input_counts <= output_counts <= input_counts + input_counts


def test_tokenize_preserves_rows_and_order(results):
    rows = sorted(results["tokenize"], key=lambda row: row.training_position)
    assert [(row.doc_id, bool(row.token_ids), row["a.b"]) for row in rows] == [
        (doc_id, bool(text), "own") for doc_id, text in TEXTS
    ]
    assert all(row.n_tokens == len(row.token_ids) for row in rows)


def test_training_position_restores_mix_order_across_files(
    spark, folder, tmp_path, many_partitions
):
    documents = [
        (n, generate_prose(5 + n % 20, n), "en", f"source {n % 3}", 0)
        for n in range(200)
    ]
    mixed_df = corpus_pipeline.mix_sources(
        spark, create_literal_table(spark, documents, DOCUMENTS_SCHEMA), folder
    )
    mixed_df.write.option("maxRecordsPerFile", 25).parquet(str(tmp_path / "mix"))
    reloaded_df = spark.read.parquet(str(tmp_path / "mix"))
    tokenized_df = corpus_pipeline.tokenize(spark, reloaded_df, folder).select(
        "training_position", "doc_id"
    )
    expected_order = [row.doc_id for row in mixed_df.collect()]
    assert (
        [doc_id for _, doc_id in sorted(tokenized_df.collect())]
        == expected_order
        != [row.doc_id for row in reloaded_df.collect()]
    )

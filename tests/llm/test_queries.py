"""Test the predefined queries and corpus pipeline on sample tables against brute-force results and held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter
from functools import partial

import duckdb
import pytest
import tiktoken
from pyarrow import parquet

import corpus_pipeline
from adfunnel.functions.frames import create_literal_table
from adfunnel.llm import queries, queries_sql
from adfunnel.llm.word_split import SPLIT_PATTERN
from tests.llm.support import DOCUMENTS_SCHEMA, generate_prose, run_named_actions

QUERIES = [
    queries.ngram_jaccard_join,
    queries.byte_bpe_round_trip,
    queries.embedding_near_dedup,
    queries.exact_top_k,
    queries.quality_scores,
    queries.html_main_text,
    queries.curriculum_mix,
    queries.language_predictions,
    queries.toxicity_scores,
    queries.secret_spans,
    queries.phrase_collocations,
    queries.balanced_shards,
    queries.importance_resampling,
]
SQL_BY_QUERY = {
    queries.ngram_jaccard_join: queries_sql.NEAR_DUPLICATE_CLUSTERS_SQL,
    queries.exact_top_k: queries_sql.NEAREST_NEIGHBOURS_SQL,
    queries.phrase_collocations: queries_sql.COLLOCATIONS_SQL,
    queries.importance_resampling: queries_sql.IMPORTANCE_RESAMPLING_SQL,
}


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def results(spark, folder):
    def run_query(query):
        return sorted(query(spark, folder).collect())

    return run_named_actions(
        spark, {query: partial(run_query, query) for query in QUERIES}
    )


@pytest.fixture(scope="module")
def tokenizer():
    vocabulary = queries.load_default_vocabulary()
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def read_column_by_id(folder, table, column):
    arrow_table = parquet.read_table(f"{folder}/{table}.parquet")
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
    )


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, folder, query):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "benchmark"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    assert results[query] and results[query] == sorted(
        connection.execute(SQL_BY_QUERY[query]).fetchall()
    )


def test_balanced_shards_assigns_unique_slot_per_document(results, folder):
    rows = results[queries.balanced_shards]
    texts = read_column_by_id(folder, "documents", "text")
    expected = [
        (key, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for key, text in texts.items()
    ]
    assert [row[:4] for row in rows] == expected
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(index, 40) for index in range(len(rows))
    ]
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


@pytest.mark.parametrize(
    ("query", "table", "label", "prediction", "accuracy"),
    [
        (queries.quality_scores, "labels", "quality", "predicted", 0.97),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0.93),
        (queries.language_predictions, "documents", "lang", "lang_pred", 0.97),
    ],
    ids=["quality", "toxicity", "language"],
)
def test_held_out_accuracy(results, folder, query, table, label, prediction, accuracy):
    labels = read_column_by_id(folder, table, label)
    rows = results[query]
    assert [row.doc_id for row in rows] == list(
        read_column_by_id(folder, "documents", "text")
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    correct = [
        row[prediction] == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(correct) / len(correct) >= accuracy


def test_held_out_toxicity_recall_and_false_positive_rate(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = read_column_by_id(folder, "labels", "toxic")
    scores_df = queries.toxicity_scores(spark, folder).filter("held_out")
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scores_df.collect()
    )
    assert (
        confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] <= 0.02 * confusion[0, 0]
    )


def test_token_digests_match_tiktoken(results, folder, tokenizer):
    texts = read_column_by_id(folder, "documents", "text")
    encoded = [
        (key, text, tokenizer.encode_ordinary(text)) for key, text in texts.items()
    ]
    expected = [
        (key, len(ids), digest(" ".join(map(str, ids))), digest(text))
        for key, text, ids in encoded
    ]
    assert results[queries.byte_bpe_round_trip] == expected


def test_html_main_text_extracts_article_content(results, folder):
    def extract_article(page):
        parts = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", " ", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    expected = [
        extract_article(page)
        for page in read_column_by_id(folder, "pages", "html").values()
    ]
    assert [row[2:] for row in results[queries.html_main_text]] == [
        (text, len(text)) for text in expected
    ]


def test_base_secret_rules_match_full_regex_scan(results, folder):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    texts = read_column_by_id(folder, "documents", "text").values()
    total_counts = Counter()
    for row, text in zip(results[queries.secret_spans], texts, strict=True):
        spans = [
            (kind, *match.span())
            for kind, pattern, group, min_length in rules
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        formatted_spans = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        counts = Counter(kind for kind, _, _ in spans)
        assert row[1:5] == (
            counts["assign"],
            counts["access"],
            counts["hex"],
            digest(",".join(formatted_spans)),
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
        total_counts += counts
    assert total_counts["assign"] and total_counts["hex"]


def test_embedding_dedup_returns_one_row_per_vector(results, folder):
    ids = list(read_column_by_id(folder, "embeddings", "label"))
    assert [row.vec_id for row in results[queries.embedding_near_dedup]] == ids


def test_curriculum_mix_is_within_half_a_document_of_each_source_target(
    results, folder
):
    sizes = [
        len(text.encode().split())
        for text in read_column_by_id(folder, "documents", "text").values()
    ]
    assert [row.size for row in results[queries.curriculum_mix]] == sizes
    source_by_id = read_column_by_id(folder, "documents", "source")
    targets = []
    for source in set(source_by_id.values()):
        rows = [
            row
            for row in results[queries.curriculum_mix]
            if source_by_id[row.doc_id] == source
        ]
        targets.append(rows[0].target)
        assert (
            rows[0].target
            <= 2 * rows[0].source_size
            == 2 * sum(row.size for row in rows)
        )
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
    assert sum(targets) == pytest.approx(
        1.5 * sum(row.size for row in results[queries.curriculum_mix])
    )


def test_pipeline_filters_redacts_mixes_and_tokenizes(spark, tmp_path, tokenizer):
    # The toxic word and password are synthetic. With one source, the mix samples each non-blank text once or twice.
    texts = {n: generate_prose(60, n) + " grobnik" * (n % 5 == 0) for n in range(200)}
    texts |= {
        201: texts[1],
        202: texts[2] + " more",
        203: "my password: made-up-value",
        204: None,
        206: "",
    }
    documents = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in texts.items()
    ]
    labels = [(n, 1, int(n % 5 == 0)) for n in range(150)]

    def run_pipeline(name, documents, labels):
        (tmp_path / name).mkdir()
        tables = {
            "documents": (documents, DOCUMENTS_SCHEMA),
            "labels": (labels, "doc_id long, quality int, toxic int"),
        }
        for table, table_spec in tables.items():
            parquet.write_table(
                create_literal_table(spark, *table_spec).toArrow(),
                tmp_path / name / f"{table}.parquet",
            )
        return corpus_pipeline.run(spark, str(tmp_path / name)).collect()

    edge_cases = [documents[3], (None, "no id", None, "web", None)]
    actions = {
        "full": partial(run_pipeline, "full", documents + edge_cases, labels),
        "empty": partial(run_pipeline, "empty", [], []),
    }
    rows, empty_result = run_named_actions(spark, actions).values()
    expected = {n: texts[n] for n in range(200) if n % 5} | {
        203: "my password: [REDACTED]",
        None: "no id",
    }
    assert {row.doc_id: tokenizer.decode(row.token_ids) for row in rows} == expected
    assert all(
        row.n_chars == len(expected[row.doc_id]) and row.n_tokens == len(row.token_ids)
        for row in rows
    )
    assert len(rows) == pytest.approx(1.5 * len(expected), abs=4) and empty_result == []

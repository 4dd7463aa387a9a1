"""Test secret detection, redaction and the trigram index. All credentials are fake."""

import re
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from adfunnel.llm.queries import secret_spans
from adfunnel.llm.secret_scan import RULES, SecretScanner, find_secrets, redact_secrets
from adfunnel.llm.trigram_index import MATCH_ALL, TrigramIndex, build_trigram_query
from tests.llm.support import evaluate_column, create_texts_df

HEX = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "MADEUP012345"


def test_spans_use_code_point_offsets_and_exclude_short_matches(spark):
    cases = {
        None: [],
        "": [],
        f'😀é API_Key\' = "{HEX}"': [("assign", 15, 47), ("hex", 15, 47)],
        f"{FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1]} {HEX[:-1]} token=1234567 toKen: 12345678": [
            ("access", 0, 16),
            ("assign", 86, 94),
        ],
        "secret=token =made-up-value": [],
        "toKen=made-up-value paſsword=made-up-value": [],
        "see https://me:made-up@example.com or ghp_"
        + "x" * 36: [("url_password", 15, 22), ("github_token", 38, 78)],
        "word " * 400_000 + FAKE_ACCESS_KEY: [("access", 2_000_000, 2_000_016)],
    }
    assert evaluate_column(spark, cases, find_secrets(col("text"))) == list(
        cases.values()
    )
    assert evaluate_column(spark, [], find_secrets(col("text"))) == []


def test_reported_assignment_span_includes_keyword_but_min_length_applies_to_value(
    spark, tmp_path
):
    create_texts_df(spark, [f'😀 token = "{HEX}" password=1234567']).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (row,) = secret_spans(spark, str(tmp_path)).collect()
    spans = "assign:2:43,hex:11:43"
    assert row[1:] == (1, 0, 1, sha256(spans.encode()).hexdigest(), spans)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        None: None,
        "": "",
        "clean": "clean",
        f"é token={HEX}.x, {FAKE_ACCESS_KEY}": "é token=[REDACTED], [REDACTED]",
    }
    assert evaluate_column(spark, cases, redact_secrets(col("text"))) == list(
        cases.values()
    )


def test_index_prunes_candidates_and_only_hex_rule_needs_full_scan():
    scanner = SecretScanner()
    index = TrigramIndex(
        pa.array(["a PASSWD", "pass the word", "apikey", "api_key", "api key", ""]),
        scanner.trigrams,
    )
    assert index.search(scanner.queries[0]).tolist() == [0, 2, 3]
    assert [
        rule.kind for rule, query in zip(RULES, scanner.queries) if query == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        ("Hello.*wor", {b"hel", b"ell", b"llo", b"wor"}),
        ("ab[cd]e?", {b"abc", b"abd", b"bce", b"bde"}),
        ("(?:ab){2,}", {b"aba", b"bab"}),
        ("abc|x", set()),
        ("(?:abc)*", set()),
    ],
)
def test_mandatory_trigrams(pattern, trigrams):
    assert build_trigram_query(re.compile(pattern)).trigrams() == trigrams


ATOMS = st.sampled_from(
    ["a", "abk", "Kab", "é", "[ab]", "[^a]", ".", r"\b", "(?=a)", "(?i:kab)"]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda parts: st.lists(parts, min_size=2, max_size=3).map("".join)
    | st.tuples(parts, parts).map(lambda pair: "(?:{}|{})".format(*pair))
    | st.tuples(parts, st.sampled_from(["?", "*", "+", "{2}", "{1,2}", "{4}"])).map(
        lambda p: "(?:{}){}".format(*p)
    ),
    max_leaves=5,
)
TEXTS = st.lists(
    st.lists(
        st.sampled_from(["a", "b", "abk", "Kab", "Kab", "é", "É", " "]), max_size=6
    ).map("".join)
)


@settings(deadline=None, max_examples=300)
@given(PATTERNS, st.sampled_from([0, re.IGNORECASE, re.IGNORECASE | re.ASCII]), TEXTS)
def test_index_has_no_false_negatives(pattern, flags, texts):
    regex = re.compile(pattern, flags)
    query = build_trigram_query(regex)
    candidates = TrigramIndex(pa.array(texts, pa.string()), query.trigrams()).search(
        query
    )
    assert {i for i, text in enumerate(texts) if regex.search(text)} <= set(
        candidates.tolist()
    )

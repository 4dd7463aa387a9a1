import random
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import parquet
from pyspark.sql.functions import col, lit

from adfunnel.llm import byte_bpe
from adfunnel.llm.byte_bpe import Vocabulary, decode, encode, merge_long_word
from adfunnel.llm.queries import load_default_vocabulary
from adfunnel.llm.word_split import SPLIT_PATTERN, split_words
from tests.llm.support import run_named_actions, create_texts_df
from tests.test_physical_plans import get_physical_plan


def generate_edge_case_texts():
    rng = random.Random(3)
    alphabet = "aab  \n\t'sll0é漢😀!\0\x1c\x85\xa0 ́"
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(150)
    ]
    char_runs = ["a" * length for length in (7, 300, 300, 511, 512, 513, 60_000)]
    return [
        None,
        "",
        " ",
        "I'll've  done\r\n\r\nit  ",
        "<|endoftext|>",
        "again " * 40_000,
        *char_runs,
        *random_texts,
        "x",
        "x",
    ]


TEXTS = generate_edge_case_texts()


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def results(spark, vocabulary):
    def round_trip(texts, lexicon_size):
        documents = (
            create_texts_df(spark, texts)
            .withColumn("token_ids", lit("stale"))
            .coalesce(2)
        )
        encoded = encode(documents, vocabulary, lexicon_size)
        return sorted(
            encoded.select(
                "doc_id", "token_ids", decode(col("token_ids"), vocabulary)
            ).collect()
        )

    actions = {
        "with lexicon": lambda: round_trip(TEXTS, 1000),
        "without lexicon": lambda: round_trip(TEXTS, 0),
        "empty": lambda: round_trip([], 1000),
    }
    return run_named_actions(spark, actions)


@pytest.mark.parametrize("route", ["with lexicon", "without lexicon"])
def test_token_ids_match_tiktoken_and_round_trip(results, library, route):
    assert [ids for _, ids, _ in results[route]] == [
        library.encode_ordinary(text or "") for text in TEXTS
    ]
    assert [bytes(decoded) for _, _, decoded in results[route]] == [
        (text or "").encode() for text in TEXTS
    ]


def test_rank_map_is_not_inlined_in_physical_plan(spark, vocabulary):
    assert (
        len(get_physical_plan(encode(create_texts_df(spark, ["a b"]), vocabulary)))
        < 20_000
    )


def test_repeated_long_word_is_stored_once_in_lexicon(spark, vocabulary):
    documents = create_texts_df(spark, ["=" * 500, "=" * 500, "twice", "twice", "once"])
    parts = byte_bpe._frequent_words(
        documents, byte_bpe._build_rank_map(spark, vocabulary), max_words=1
    )
    assert [
        parquet.read_table(pa.BufferReader(part))["word"].to_pylist() for part in parts
    ] == [[b"=" * 500]]


def test_encode_empty_input_returns_no_rows(results):
    assert results["empty"] == []


@settings(deadline=None)
@given(word=st.text("aehtn漢", min_size=1, max_size=80))
def test_merge_long_word_matches_tiktoken(vocabulary, library, word):
    assert merge_long_word(word.encode(), vocabulary.ranks) == library.encode_ordinary(
        word
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none()
        | st.text("  ''srelvS\n\x1c\x851²é😀!", max_size=20)
        | st.text(max_size=8),
        max_size=5,
    )
)
def test_split_words_matches_split_pattern(texts):
    words, offsets = split_words(pa.array(texts, pa.string()))
    actual = [
        [word.decode() for word in words[start:end].to_pylist()]
        for start, end in pairwise(offsets)
    ]
    assert actual == [[*regex.findall(SPLIT_PATTERN, text or ""), ""] for text in texts]


def test_vocabulary_requires_all_byte_values():
    with pytest.raises(ValueError):
        Vocabulary({b"a": 0})

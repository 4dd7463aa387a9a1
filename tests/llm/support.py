"""Test helpers for generating synthetic corpora and running slow Spark actions concurrently."""

import random
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from adfunnel.functions.frames import create_literal_table
from adfunnel.session import run_concurrently

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_words(
    count: int, seed: object, syllables: str = "ka lo mi nu pe ra si to ve zu"
) -> list[str]:
    """Generate synthetic words. Sequences from different seeds share almost no 5-grams."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(num_words: int, seed: object) -> str:
    """Generate synthetic text with three sentences per line."""
    words = generate_words(num_words, seed)
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def create_texts_df(spark: SparkSession, texts) -> DataFrame:
    """Create a DataFrame with a zero-based `doc_id` and a `text` column."""
    return create_literal_table(spark, enumerate(texts), "doc_id long, text string")


def evaluate_column(spark: SparkSession, texts, column) -> list:
    """Evaluate a column expression on each text and return the values in input order."""
    return [
        value
        for _, value in sorted(
            create_texts_df(spark, texts).select("doc_id", column).collect()
        )
    ]


def run_named_actions(spark: SparkSession, actions: Mapping[str, Callable]) -> dict:
    """Run independent actions concurrently and return their results by name. Running serially would leave most cores idle."""
    return dict(zip(actions, run_concurrently(spark, actions.values())))

"""Converts raw documents to token ids in training order.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes the session, the previous stage's output, and the input table directory. Its result is written as
Parquet and read back, so losing an executor never recomputes an earlier stage.

Parquet files don't guarantee row order, so sort the result by `training_position` to get the training order.

Every stage handles texts of any length without truncation, returns an empty table for empty input, and passes extra
columns of any name through unless its docstring says that it sets them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, octet_length, size

from adfunnel.llm import byte_bpe, curriculum, jaccard_join, secret_scan
from adfunnel.llm.queries import (
    TOXICITY_THRESHOLD,
    load_default_vocabulary,
    read_table,
    train_toxicity_model,
)
from adfunnel.session import new_scratch_path, session_builder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at least `TOXICITY_THRESHOLD` under a model trained on the labels in `sf_dir`.

    A null or empty text is never toxic. Duplicate rows are either all kept or all dropped.
    """
    is_toxic = (
        train_toxicity_model(spark, sf_dir).score(col("text")) >= TOXICITY_THRESHOLD
    )
    return docs.filter(~is_toxic | (coalesce(octet_length("text"), lit(0)) == 0))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Texts without words, rows with a null id, and rows tied for the smallest id are all kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and recompute `n_chars`. Overlapping secrets share one placeholder.

    All rows are kept, including duplicates, and null text stays null.
    """
    redacted = docs.withColumn("text", secret_scan.redact_secrets(col("text")))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times according to its source's weight, and return the rows in training order.

    A null source is treated as its own source, and null or blank texts are never sampled. Duplicate rows count as
    separate documents. Ties in position are broken by `doc_id`.
    """
    return curriculum.build_training_order(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, and set `n_tokens` and `training_position` (the stored row order).

    A null or empty text has no tokens. Positions are unique, even for duplicate rows.
    """
    indexed = docs.withColumn("training_position", curriculum.get_write_order(docs))
    encoded = byte_bpe.encode(indexed, load_default_vocabulary()).drop("text")
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's `documents`. Their results stay in a new folder under `spark.checkpoint.dir`."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, redact, mix and tokenize a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(session_builder("corpus-pipeline").getOrCreate(), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()

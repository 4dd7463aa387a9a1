"""Holdout split and size-bounded sampling for training the classifiers."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from adfunnel.functions.frames import create_literal_table
from adfunnel.llm.graph import aggregate_for_skew_join
from adfunnel.session import materialize


@dataclass(frozen=True)
class SampleSize:
    """Upper limits on a training sample: the number of distinct texts and their total size in bytes."""

    rows: int
    bytes: int


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% held out for evaluation. False for a null id."""
    return (crc32(doc_id.cast("string").cast("binary")) % 4).eqNullSafe(2)


def select_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    size: SampleSize,
    balanced: bool = False,
) -> DataFrame:
    """Return `text` and `label` for at most `size.rows` documents labelled 0 or 1, excluding the held-out fold.

    Ids are sampled first to avoid shuffling the text. A document with conflicting labels is treated as 1.
    """
    int_labels = labels.select("doc_id", col(label_col).try_cast("int").alias("label"))
    training_labels = (
        int_labels.filter(col("label").isin(0, 1) & ~is_held_out(col("doc_id")))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled = _limit_by_hash_key(
        training_labels.withColumn("key", xxhash64("doc_id")), size.rows, balanced
    )
    ids = documents.sparkSession.createDataFrame(sampled.toArrow(), sampled.schema)
    return materialize(
        documents.select("doc_id", "text")
        .join(broadcast(ids), "doc_id")
        .select("text", "label")
    )


def collect_bounded_sample(
    examples: DataFrame, size: SampleSize, balanced: bool = False
) -> pa.Table:
    """Collect the result of `sample_rows` to the driver, ordered by its pseudorandom key."""
    return (
        sample_rows(examples, size, balanced)
        .toArrow()
        .sort_by("key")
        .select(["text", "label"])
    )


def sample_rows(
    examples: DataFrame, size: SampleSize, balanced: bool = False
) -> DataFrame:
    """Deterministically sample distinct `text` and `label` rows within `size`, adding a pseudorandom sort `key`.

    Texts are never truncated; any that exceed the remaining byte budget are skipped. Null texts become empty strings
    and unlabelled rows are dropped. With `balanced`, labels are interleaved to maximise the coverage of rare classes.
    """
    rows = examples.select(
        coalesce(col("text").cast("string"), lit("")).alias("text"), "label"
    )
    keyed = rows.filter(col("label").isNotNull()).withColumn(
        "key", xxhash64("text", "label")
    )
    candidates = keyed.select(
        "key", octet_length("text").alias("bytes"), "label"
    ).distinct()
    keys = _select_keys_within_budget(
        _limit_by_hash_key(candidates, size.rows, balanced)
        .select("key", "bytes")
        .collect(),
        size.bytes,
    )
    sampled = keyed.join(
        broadcast(create_literal_table(examples.sparkSession, keys, "key long")),
        "key",
        "left_semi",
    )
    # Rehash to make the order independent of the label: a rare label's sampled keys extend to higher values.
    return sampled.distinct().withColumn("key", xxhash64("key"))


def _limit_by_hash_key(df: DataFrame, max_rows: int, balanced: bool) -> DataFrame:
    """Return the rows with the smallest hash `key`, either overall or interleaved by `label`.

    A row's rank within its label is estimated as its key's quantile times the label's row count, which avoids
    sorting a whole label in a single task.
    """
    approx_rank = col("key") / 2.0**64 + 0.5
    if balanced:
        df = df.join(
            aggregate_for_skew_join(df, ["label"], count("*").alias("label_rows")),
            "label",
        )
        approx_rank *= col("label_rows")
    return df.orderBy(approx_rank, "key").limit(max_rows).drop("label_rows")


def _select_keys_within_budget(
    candidates: Sequence[tuple[int, int]], byte_budget: int
) -> list[tuple[int]]:
    keys = []
    for key, length in candidates:
        if length <= byte_budget:
            keys.append((key,))
            byte_budget -= length
    return keys

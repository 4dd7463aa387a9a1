"""Hashed word shingle sets, and the rarest-first ordering used for prefix filtering in set similarity joins."""

import hashlib
from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, pmod

from adfunnel.llm.arrays import (
    NON_SPACE,
    HashTable,
    TextBytes,
    extend_hash,
    limit_arrow_batch_size,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    sorted_distinct,
    iter_text_windows,
)
from adfunnel.session import materialize

# Maximum number of shingles whose frequencies are collected and sent to the executors.
MAX_COMMON_SHINGLES = 200_000
# Size of the text window in which shingle repeats are pre-aggregated before the shuffle.
COUNT_WINDOW_BYTES = 16 << 20


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words produces a single
    shingle of all its words, and a null or blank text produces none.
    """
    word_hashes, word_counts = TextBytes.of(pc.ascii_lower(texts)).words(NON_SPACE)
    # Zero-pad each text so that one shorter than `width` still forms a complete shingle.
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[
        np.arange(len(word_hashes))
        + width * np.repeat(np.arange(len(word_counts)), word_counts)
    ] = word_hashes
    shingles = padded[:-width]
    for offset in range(1, width):
        shingles = extend_hash(shingles, padded[offset : offset - width])
    sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    signed = shingles.view(np.int64)
    return [
        sorted_distinct(signed[start : start + size])
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]


def shingle_set_column(text: Column, width: int) -> Column:
    """Return the result of `compute_shingle_sets` as a binary column of packed 64-bit integers."""
    return map_texts(
        text,
        lambda texts: pa.array(
            [row.tobytes() for row in compute_shingle_sets(texts, width)], pa.binary()
        ),
        "binary",
    )


def find_common_shingles(
    documents: DataFrame, width: int, limit: int = MAX_COMMON_SHINGLES
) -> HashTable:
    """Return up to `limit` of the most repeated shingles in the corpus, mapped to their log2-scaled repeat counts.

    All texts are scanned, but only shingles that repeat within a window of adjacent texts are shuffled. The table is
    used only for ordering: a join finds the same pairs under any order, but rarest-first minimizes comparisons.
    """

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for window in iter_text_windows(batches, COUNT_WINDOW_BYTES):
            hashes = np.concatenate(
                [row for texts in window for row in compute_shingle_sets(texts, width)]
            )
            hashes.sort()
            duplicates, repeat_counts = np.unique(
                hashes[1:][hashes[1:] == hashes[:-1]], return_counts=True
            )
            yield pa.record_batch({"shingle": duplicates, "repeats": repeat_counts})

    limit_arrow_batch_size(documents.sparkSession)
    partial_counts = documents.select("text").mapInArrow(
        count_repeats, "shingle long, repeats long"
    )
    totals = partial_counts.groupBy("shingle").agg(F.sum("repeats").alias("repeats"))
    # Use four frequency tiers per doubling, each split into 64 hash buckets, so the cutoff lands close to the limit.
    tier = 64 * floor(4 * log2("repeats")) + pmod("shingle", lit(64))
    tiered = materialize(totals.withColumn("tier", tier))
    tiers = sorted(tiered.groupBy("tier").count().collect(), reverse=True)
    excluded_tiers = [
        row.tier
        for row, size in zip(tiers, accumulate(row["count"] for row in tiers))
        if size > limit
    ]
    top_shingles = tiered.filter(
        col("tier") > max(excluded_tiers, default=-1)
    ).toArrow()
    return HashTable(
        top_shingles["shingle"].to_numpy(),
        np.log2(top_shingles["repeats"].to_numpy()).astype(np.uint8) + 1,
    )


def shingle_set_profile(
    text: Column,
    width: int,
    common_shingles: HashTable,
    threshold_pct: int,
    min_overlap: Callable,
) -> Column:
    """Return a struct of the shingle set's `size`, 128-bit `fingerprint`, and `prefix` of rarest shingles.

    If two sets have a Jaccard similarity of at least `threshold_pct` percent, their prefixes share at least
    `min_overlap(n)` shingles, where n is the size of the smaller set.
    """

    def compute_profiles(texts: pa.Array) -> pa.Array:
        sets = compute_shingle_sets(texts, width)
        sizes = np.array([len(row) for row in sets], np.int64)
        frequencies = common_shingles.get(np.concatenate(sets))
        lengths = (
            sizes
            - (sizes * threshold_pct + 99) // 100
            + min_overlap(sizes).astype(np.int64)
        )
        prefixes = [
            row[np.argsort(frequencies[start:end], kind="stable")[:length]]
            for row, length, (start, end) in zip(
                sets, lengths.tolist(), pairwise(lengths_to_offsets(sizes).tolist())
            )
        ]
        fingerprints = pa.array(
            [hashlib.sha256(row).digest()[:16] for row in sets], pa.binary()
        )
        columns = [sizes, fingerprints, to_list_array(prefixes, np.int64)]
        return pa.StructArray.from_arrays(columns, ["size", "fingerprint", "prefix"])

    return map_texts(
        text, compute_profiles, "size long, fingerprint binary, prefix array<long>"
    )

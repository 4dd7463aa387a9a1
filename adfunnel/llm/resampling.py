"""Sample documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Word n-grams are hashed into buckets, and each bucket gets the log ratio of its target probability to its source
probability. A document's weight is the sum of its features' log ratios, read from a single lookup array. After adding
Gumbel noise, the top scores form a sample without replacement, proportional to the importance weights.

The cutoff score is found without a global sort. A quantile sketch estimates bounds around the cutoff, exact counts
validate or widen them, and only the rows within the bounds are sorted.
"""

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count_if,
    desc,
    floor,
    isnotnull,
    lit,
    ln,
    monotonically_increasing_id,
    percentile_approx,
    sha2,
    struct,
    substring,
    xxhash64,
)

from adfunnel.functions.frames import add_row_number_by_range
from adfunnel.llm.arrays import (
    ALPHANUMERIC,
    TextBytes,
    chunks,
    limit_arrow_batch_size,
    map_texts,
    lengths_to_offsets,
    positions_within_runs,
    iter_with_memory_release,
    extract_spans,
)
from adfunnel.session import materialize_with_metric

# Log ratios, weights and scores are fixed-point natural logs (integer thousandths), so sums are order-independent.
FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class Features:
    """Word n-grams of length 1 to `max_words`, joined by spaces and hashed with CRC-32 into `buckets` buckets.

    A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lowercased.
    """

    max_words: int = 1
    buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or not 1 <= self.buckets <= 1 << 24:
            raise ValueError("Features need at least one word, and 1 to 2^24 buckets.")

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n from 1 to `max_words`, yield the bucket ids of all n-grams and the n-gram count per text."""
        buffer = TextBytes.of(texts)
        starts, ends = buffer.runs(ALPHANUMERIC)
        words = extract_spans(buffer.data.lower(), starts, ends)
        word_counts = buffer.per_text(starts)
        yield self._hashed(words), word_counts
        for n in range(2, self.max_words + 1):
            ngram_counts = np.maximum(word_counts - n + 1, 0)
            ngram_starts = np.repeat(
                lengths_to_offsets(word_counts)[:-1], ngram_counts
            ) + positions_within_runs(ngram_counts)
            parts = (words.take(ngram_starts + offset) for offset in range(n))
            yield self._hashed(
                pc.binary_join_element_wise(*parts, pa.scalar(b" ", words.type))
            ), ngram_counts

    def histogram(self, documents_df: DataFrame) -> np.ndarray:
        """Count the features in each bucket across all documents."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for texts in (
                chunk
                for batch in iter_with_memory_release(batches)
                for chunk in chunks(batch["text"])
            ):
                for bucket_ids, _ in self.of(texts):
                    np.add.at(counts, bucket_ids, 1)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "features": counts[counts > 0]}
            )

        limit_arrow_batch_size(documents_df.sparkSession)
        partial_counts_df = documents_df.select(col("text").cast("string")).mapInArrow(
            count_partition, "bucket long, features long"
        )
        nonempty_buckets, totals = (
            partial_counts_df.groupBy("bucket").sum("features").toArrow().columns
        )
        histogram = np.zeros(self.buckets, np.int64)
        histogram[nonempty_buckets.to_numpy()] = totals.to_numpy()
        return histogram

    def _hashed(self, ngrams: pa.Array) -> np.ndarray:
        encoded = ngrams.dictionary_encode()
        checksums = np.fromiter(
            map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)), np.int64
        )
        return (checksums % self.buckets)[encoded.indices.to_numpy()]


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for sampling `percent` of the documents with at least `min_words` words, rounding the count down.

    The quantile sketch has a relative rank error of 1 / `sketch_accuracy`, and the initial bounds extend `margin` (a
    fraction of the rows) to each side of the cutoff. These two settings affect performance but not the result.
    """

    percent: int = 10
    min_words: int = 20
    seed: int = 2024
    features: Features = Features()
    sketch_accuracy: int = 10_000
    margin: float = 2e-4

    def __post_init__(self):
        if not 0 <= self.percent <= 100 or self.margin <= 0 or self.sketch_accuracy < 1:
            raise ValueError(
                "A draw takes 0 to 100 percent, and needs a positive margin and accuracy."
            )


def compute_bucket_log_ratios(
    documents_df: DataFrame, target_df: DataFrame, features: Features = Features()
) -> np.ndarray:
    """Return each bucket's fixed-point log probability ratio of `target_df` to `documents_df`, add-one smoothed."""
    source_counts, target_counts = (
        features.histogram(df) + 1 for df in (documents_df, target_df)
    )
    ratios = (
        target_counts
        * float(source_counts.sum())
        / (source_counts * float(target_counts.sum()))
    )
    return np.floor(FIXED_POINT_SCALE * np.log(ratios)).astype(np.int64)


def score_and_sample(
    documents_df: DataFrame,
    target_df: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, text `fingerprint`, `n_words`, `n_features`, `weight`, `score` and `rank`.

    Sampled rows are ranked from 1 by descending score; all others have a null rank. Ties are broken by ascending id,
    nulls first. The noise is derived from the seed and the id, so results are reproducible; a null id is hashed as an
    empty string.

    Only `doc_id` and `text` are read (only `text` from `target_df`), so other columns may have any name. Null and
    empty texts have no features and a weight of 0, and long texts are not truncated. Duplicate rows are counted and
    sampled individually. Empty input produces empty output, and an empty target is treated as uniform over the buckets.
    """
    features = config.features
    log_ratios_bc = documents_df.sparkSession.sparkContext.broadcast(
        compute_bucket_log_ratios(documents_df, target_df, features)
    )
    weight_struct = map_texts(
        col("text"),
        lambda texts: _compute_importance_weights(texts, features, log_ratios_bc.value),
        "struct<n_words: long, n_features: long, weight: long>",
    )
    weighted_df = documents_df.select(
        "doc_id", xxhash64("text").alias("fingerprint"), weight_struct.alias("weighed")
    )
    weighted_df = weighted_df.select("doc_id", "fingerprint", "weighed.*").withColumns(
        {
            "score": col("weight") + _gumbel_noise(config.seed),
            "serial": monotonically_increasing_id(),
        }
    )
    is_eligible = col("n_words") >= config.min_words
    scored_df, n_eligible = materialize_with_metric(weighted_df, count_if(is_eligible))

    is_sampled = lit(False)
    if sample_size := config.percent * n_eligible // 100:
        cutoff_row = _find_cutoff_row(
            scored_df.filter(is_eligible), sample_size, n_eligible, config
        )
        is_sampled = is_eligible & (
            _build_sort_key(col) <= _build_sort_key(lambda name: lit(cutoff_row[name]))
        )
    ranked_df = _rank_by_score(scored_df.filter(is_sampled))
    return ranked_df.unionByName(
        scored_df.filter(~is_sampled), allowMissingColumns=True
    ).drop("serial")


def resample(
    documents_df: DataFrame,
    target_df: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return the rows selected by `score_and_sample`, with all their original columns.

    Rows with the same id and text are kept or dropped together.
    """
    sampled_df = score_and_sample(documents_df, target_df, config).filter(
        isnotnull("rank")
    )
    keys_df = sampled_df.select(struct("doc_id", "fingerprint").alias("key"))
    join_key = struct(
        documents_df["doc_id"], xxhash64(documents_df["text"]).alias("fingerprint")
    )
    return documents_df.join(keys_df, join_key == keys_df["key"], "left_semi")


def find_score_bounds(
    df: DataFrame, cutoff_rank: int, n_rows: int, accuracy: int, margin: float
) -> tuple[int, int, int]:
    """Return lower and upper bounds on the score at `cutoff_rank`, and the exact row count above the upper bound."""
    score = col("score")
    quantile = 1 - (cutoff_rank - 0.5) / n_rows
    approx_quantile = partial(percentile_approx, score, accuracy=accuracy)
    while True:
        lower_expr = (
            approx_quantile(quantile - margin)
            if quantile - margin > 0
            else F.min(score)
        )
        upper_expr = (
            approx_quantile(quantile + margin)
            if quantile + margin < 1
            else F.max(score)
        )
        lower, upper = df.agg(lower_expr, upper_expr).first()
        n_above, n_below = df.agg(
            count_if(score > upper), count_if(score < lower)
        ).first()
        if n_above < cutoff_rank <= n_rows - n_below:
            return lower, upper, n_above
        margin = max(4 * margin, 1 / n_rows)


def _find_cutoff_row(
    df: DataFrame, cutoff_rank: int, n_rows: int, config: ResamplingConfig
) -> Row:
    """Return the row at `cutoff_rank`.

    Ties can put the entire table within the score bounds, so even those rows are sorted with range partitioning.
    """
    lower, upper, n_above = find_score_bounds(
        df, cutoff_rank, n_rows, config.sketch_accuracy, config.margin
    )
    return (
        _rank_by_score(df.filter(col("score").between(lower, upper)))
        .filter(col("rank") == cutoff_rank - n_above)
        .first()
    )


def _build_sort_key(get_column: Callable[[str], Column]) -> Column:
    """Build a unique sort key that orders rows by descending score, then by `doc_id` and `serial`."""
    return struct(
        (-get_column("score")).alias("score"),
        *(get_column(name).alias(name) for name in ("doc_id", "serial")),
    )


def _rank_by_score(df: DataFrame) -> DataFrame:
    return add_row_number_by_range(df, "rank", [], [desc("score"), "doc_id", "serial"])


def _gumbel_noise(seed: int) -> Column:
    hash_input = concat(
        lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit(""))
    )
    uniform = (
        conv(substring(sha2(hash_input, 256), 1, 8), 16, 10).cast("double") + 0.5
    ) / 2.0**32
    return floor(-FIXED_POINT_SCALE * ln(-ln(uniform)))


def _compute_importance_weights(
    texts: pa.Array, features: Features, log_ratios: np.ndarray
) -> pa.Array:
    counts, weights = [], []
    for bucket_ids, ngram_counts in features.of(texts):
        counts.append(ngram_counts)
        weights.append(
            np.diff(
                lengths_to_offsets(log_ratios[bucket_ids])[
                    lengths_to_offsets(ngram_counts)
                ]
            )
        )
    return pa.StructArray.from_arrays(
        [counts[0], sum(counts), sum(weights)], ["n_words", "n_features", "weight"]
    )

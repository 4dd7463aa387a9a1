"""Exact top-k search by integer inner product, using distributed histogram selection.

Queries and candidates are hash-partitioned into blocks, and each task scores a query block against a candidate block.
Instead of shuffling scores, tasks emit a histogram per query. The histograms are summed, and the bin containing the
k-th score becomes the search range for the next pass. Once every range is a single value, a final pass selects the
candidates that meet that threshold.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    least,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from adfunnel.llm.arrays import to_padded_matrix
from adfunnel.session import materialize

LOWEST_SCORE, HIGHEST_SCORE = -(2**63), 2**63 - 1
# Maximum number of scores a task holds in memory at once.
MAX_SCORES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class SelectionConfig:
    """Histogram bin count and expected rows per block. These settings affect performance but not the result."""

    bins: int = 1024
    query_block: int = 8192
    candidate_block: int = 8192

    def __post_init__(self):
        if self.bins < 2:
            raise ValueError("A histogram needs two bins or more to narrow a range.")


def quantise(embedding: Column, scale: float = 256) -> Column:
    """Quantise an embedding by computing floor(scale * x) for each component x.

    Returns null if the vector is null or has a null or non-finite component. Raises if a result overflows 64 bits.
    """

    def quantise_component(x: Column) -> Column:
        in_range = (x * scale >= -(2.0**63)) & (x * scale < 2.0**63)
        return when(in_range, floor(x * scale)).otherwise(
            raise_error("A quantised component exceeds 64 bits.")
        )

    vector = embedding.cast("array<double>")
    return when(
        forall(vector, lambda x: F.abs(x) < math.inf),
        transform(vector, quantise_component),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    config: SelectionConfig = SelectionConfig(),
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `vector`; other columns are ignored. Candidates with the query's ID
    are excluded. Ties are broken by the smaller ID, and a query with fewer than `k` candidates returns them all.
    Rows with a null ID, vector or component are dropped, and shorter vectors are zero-padded. Duplicate candidates are
    ranked separately. Queries are deduplicated by ID, keeping the smallest vector. Empty input returns no rows.
    Vectors may have any dimension and magnitude, but a final score that overflows 64 bits raises an error.
    """
    if k < 1:
        raise ValueError("k must be 1 or more.")
    candidates = materialize(_filter_valid_vectors(candidates))
    queries_by_id = _filter_valid_vectors(queries).groupBy(
        col("vec_id").alias("query_id")
    )
    queries = materialize(queries_by_id.agg(F.min("vector").alias("vector")))
    (query_count, query_norm), (candidate_count, candidate_norm) = (
        _get_count_and_max_norm(queries),
        _get_count_and_max_norm(candidates),
    )
    grid = _BlockGrid(
        candidates,
        query_blocks=max(1, math.ceil(query_count / config.query_block)),
        candidate_blocks=max(1, math.ceil(candidate_count / config.candidate_block)),
    )

    # Invariant: a query's k-th score has rank `wanted` within [low, high], which spans at most `range_width` values.
    score_bound = math.ceil(query_norm * candidate_norm * (1 + 1e-9))
    low = max(-score_bound, LOWEST_SCORE)
    high = min(score_bound, HIGHEST_SCORE)
    ranges = queries.withColumns({"low": lit(low), "high": lit(high), "wanted": lit(k)})
    range_width = high - low + 1
    while range_width > 1:
        bin_width = -(-range_width // config.bins)
        histograms = grid.scan(
            ranges, _make_histogram_reducer(bin_width), "bin", "count"
        )
        ranges = materialize(_narrow_score_ranges(ranges, histograms, bin_width))
        range_width = bin_width

    top_candidates = grid.scan(ranges, _select_by_threshold, "vec_id", "score")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return top_candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


# Reduces a query and a block's candidate IDs and scores (sorted by ID) to two output columns.
ScoreReducer = Callable[[dict, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _BlockGrid:
    """Blockwise cross join of queries and candidates. Neither side is broadcast or held in memory in full."""

    candidates: DataFrame
    query_blocks: int
    candidate_blocks: int

    def scan(
        self, queries: DataFrame, reducer: ScoreReducer, *columns: str
    ) -> DataFrame:
        """Score all pairs and return `query_id` with the `columns` that `reducer` produces from each block's scores."""

        def group_by_tile(
            df: DataFrame,
            key: str,
            block_col: str,
            num_blocks: int,
            other_col: str,
            num_other_blocks: int,
        ):
            bucketed = df.withColumn(
                block_col, pmod(xxhash64(key), lit(num_blocks)).cast("int")
            )
            replicated = bucketed.withColumn(
                other_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
            )
            return replicated.groupBy("row", "column")

        col_names = ["query_id", *columns]
        schema = ", ".join(f"{name} long" for name in col_names)
        query_tiles = group_by_tile(
            queries,
            "query_id",
            "row",
            self.query_blocks,
            "column",
            self.candidate_blocks,
        )
        candidate_tiles = group_by_tile(
            self.candidates,
            "vec_id",
            "column",
            self.candidate_blocks,
            "row",
            self.query_blocks,
        )
        return query_tiles.cogroup(candidate_tiles).applyInArrow(
            lambda left, right: _reduce_tile(left, right, reducer, col_names), schema
        )


def _squared_norm(vector: Column) -> Column:
    return aggregate(vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))


def _get_count_and_max_norm(vectors: DataFrame) -> tuple[int, float]:
    """Return the number of vectors and their maximum L2 norm."""
    count, max_squared_norm = vectors.agg(
        F.count("*"), F.max(_squared_norm(col("vector")))
    ).first()
    return count, math.sqrt(max_squared_norm or 0)


def _reduce_tile(
    queries: pa.Table, candidates: pa.Table, reducer: ScoreReducer, col_names: list[str]
) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    results = [np.empty((3, 0), np.int64)]
    for query, scores in zip(
        queries.drop_columns("vector").to_pylist(), _compute_scores(queries, candidates)
    ):
        non_self_mask = ids != query["query_id"]
        keys, values = reducer(query, ids[non_self_mask], scores[non_self_mask])
        results.append(np.stack([np.full(len(keys), query["query_id"]), keys, values]))
    return pa.table(list(np.hstack(results)), col_names)


def _compute_scores(queries: pa.Table, candidates: pa.Table) -> Iterator[np.ndarray]:
    """Yield one row of scores per query, multiplying in float64 when that is exact and in int64 otherwise."""
    query_matrix, candidate_matrix = to_padded_matrix(
        queries["vector"]
    ), to_padded_matrix(candidates["vector"])
    dim = min(query_matrix.shape[1], candidate_matrix.shape[1])
    score_bound = dim * math.prod(
        np.abs(matrix.astype(float)).max(initial=0)
        for matrix in (query_matrix, candidate_matrix)
    )
    dtype = np.float64 if score_bound < 2.0**53 else np.int64
    query_matrix, candidate_matrix = query_matrix[:, :dim].astype(
        dtype
    ), candidate_matrix[:, :dim].astype(dtype)
    batch_size = max(1, MAX_SCORES_PER_BATCH // max(1, len(candidate_matrix)))
    for start in range(0, len(query_matrix), batch_size):
        if score_bound >= 2.0**62:
            non_self_mask = (
                queries["query_id"].to_numpy()[start : start + batch_size, None]
                != candidates["vec_id"].to_numpy()
            )
            _check_overflow(
                query_matrix[start : start + batch_size],
                candidate_matrix,
                non_self_mask,
            )
        yield from (
            query_matrix[start : start + batch_size] @ candidate_matrix.T
        ).astype(np.int64)


def _check_overflow(
    query_matrix: np.ndarray, candidate_matrix: np.ndarray, pair_mask: np.ndarray
) -> None:
    """Raise if the score of any pair in `pair_mask` overflows int64.

    Integer sums wrap around, so a score is correct whenever its final value fits. The few that may not fit are
    recomputed with arbitrary precision.
    """
    may_overflow = (
        np.abs(query_matrix.astype(float)) @ np.abs(candidate_matrix.astype(float)).T
        >= 2.0**62
    )
    for row, column in np.argwhere(may_overflow & pair_mask):
        score = math.sumprod(
            query_matrix[row].tolist(), candidate_matrix[column].tolist()
        )
        if not LOWEST_SCORE <= score <= HIGHEST_SCORE:
            raise OverflowError(
                f"The score {score} exceeds 64 bits. Quantise the vectors with a smaller scale."
            )


def _make_histogram_reducer(bin_width: int) -> ScoreReducer:
    def compute_histogram(
        query: dict, _: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty bins from the top down to the block's k-th score, a lower bound on the global one."""
        offsets = (
            scores[(scores >= query["low"]) & (scores <= query["high"])] - query["low"]
        )
        counts = np.bincount(
            (offsets.view(np.uint64) // np.uint64(bin_width)).view(np.int64)
        )
        nonempty_bins = np.flatnonzero(counts)[::-1]
        top_bins = nonempty_bins[
            : np.searchsorted(np.cumsum(counts[nonempty_bins]), query["wanted"]) + 1
        ]
        return top_bins, counts[top_bins]

    return compute_histogram


def _narrow_score_ranges(
    ranges: DataFrame, histograms: DataFrame, bin_width: int
) -> DataFrame:
    """Narrow each range to the bin with the k-th score, or to the lowest non-empty bin if there are too few scores."""
    totals = histograms.groupBy("query_id", "bin").agg(F.sum("count").alias("count"))
    count_above = F.sum("count").over(
        Window.partitionBy("query_id").orderBy(desc("bin"))
    ) - col("count")
    target_bins = (
        totals.withColumn("above", count_above)
        .join(ranges.select("query_id", "wanted"), "query_id")
        .filter(col("above") < col("wanted"))
        .groupBy("query_id")
        .agg(F.min("bin").alias("bin"), F.max("above").alias("above"))
    )
    # Use decimal arithmetic because a range's width can overflow a long.
    low = col("low") + col("bin").cast("int") * lit(Decimal(bin_width))
    high = least("high", low + lit(Decimal(bin_width - 1)))
    narrowed_cols = {
        "low": low.cast("long"),
        "high": high.cast("long"),
        "wanted": col("wanted") - col("above"),
    }
    return (
        ranges.join(target_bins, "query_id")
        .withColumns(narrowed_cols)
        .drop("bin", "above")
    )


def _select_by_threshold(
    query: dict, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select all candidates above the k-th score, plus up to `wanted` ties with the smallest IDs."""
    indices = np.append(
        np.flatnonzero(scores > query["low"]),
        np.flatnonzero(scores == query["low"])[: query["wanted"]],
    )
    return ids[indices], scores[indices]

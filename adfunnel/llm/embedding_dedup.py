"""Find near-duplicate embeddings by filtering on binary codes and verifying with exact cosine similarity.

Identical vectors are deduplicated, then quantized as residuals from their label's centroid. Each label's vectors are
assigned to LSH buckets by a subset of their code bits, with enough bands that a pair at the threshold almost surely
collides in one. A vector too close to the centroid for banding to pay off is compared with its whole label instead.
An oversized bucket, such as a large group of near-duplicates, is split into blocks, and each pair of blocks forms a
tile. Initially only the codes are shuffled to the tiles. Full vectors are joined in where a confidence bound cannot
rule out a match, and each tile emits match counts and a spanning forest rather than all matching pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    hypot,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from adfunnel.llm.arrays import to_list_array, to_padded_matrix
from adfunnel.llm.binary_codes import (
    Codebook,
    compute_residual_cosines,
    compute_residuals,
    normalize_rows,
)
from adfunnel.llm.graph import (
    connected_components,
    aggregate_for_skew_join,
    with_component,
)
from adfunnel.session import materialize

TILE_KEYS = ("label", "dimensions", "band", "bucket", "row", "column")
# Number of vectors encoded, or compared with a block, per batch.
ROW_BATCH_SIZE = 512
# Single-bucket band in which unbanded vectors are compared with all other vectors of their label.
WHOLE_LABEL_BAND = -1


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Near-duplicate search settings. Vectors match only if their cosine similarity is at least `threshold`.

    The band count is chosen so that a pair exactly at the threshold shares no bucket with probability `miss_rate`.
    For very large labels the rate is several times higher, because their bands reuse bits. A pair is also missed if
    its estimate is `sigmas` standard deviations too low. More similar pairs are missed far less often. A label with
    only a few times `block_rows` vectors does not benefit from banding and uses a single bucket.
    """

    threshold: float = 0.93
    miss_rate: float = 1e-4
    sigmas: float = 5.0
    min_bits: int = 256
    block_rows: int = 2048
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.miss_rate < 1:
            raise ValueError(
                "The threshold and the miss rate must lie above 0 and up to 1."
            )

    def band_bits(self, label_rows: int) -> int:
        """Return the number of code bits per bucket key needed for an average bucket to fit in one block."""
        return max(0, math.ceil(math.log2(label_rows / self.block_rows)))

    def band_counts(self, radii: np.ndarray, label_rows: int) -> np.ndarray:
        """Return the number of leading bands to use for each radius, or 0 if the label has fewer blocks than that.

        The larger a vector's radius, the smaller the angle at the centroid between it and any match. The bands that
        two vectors have in common, those of the one with the larger radius, are therefore sufficient.
        """
        max_distance = math.sqrt(2 * (1 - self.threshold))
        bit_match_prob = 1 - np.arcsin(np.minimum(max_distance / radii, 1)) / math.pi
        collision_prob = np.minimum(
            bit_match_prob ** self.band_bits(label_rows), 1 - self.miss_rate / 2
        )
        counts = np.ceil(math.log(self.miss_rate) / np.log1p(-collision_prob))
        return np.where(
            (radii > max_distance) & (counts < label_rows / self.block_rows), counts, 0
        ).astype(np.int32)

    def buckets(
        self, codes: np.ndarray, label_rows: int, num_bands: int
    ) -> Iterator[np.ndarray]:
        """Yield the bucket IDs of the codes for each of the first `num_bands` bands."""
        bits = np.unpackbits(codes, axis=1)
        band_width = self.band_bits(label_rows)
        for bit_indices in np.random.default_rng(self.seed).integers(
            2 * self.min_bits, size=(num_bands, band_width)
        ):
            yield bits[:, bit_indices] @ (1 << np.arange(band_width))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    config: EmbeddingDedupConfig = EmbeddingDedupConfig(),
    observation: Observation | None = None,
) -> DataFrame:
    """Return one row per vector: `vec_id`, `n_links`, `component_id` (its component's minimum ID) and `kept`.

    `observation`, if given, records `exact_cosines`: the number of candidate pairs of distinct vectors verified.

    Only `vec_id`, `label` and `embedding` are read, and only vectors with the same label and dimension are compared.
    A row has no matches if its ID, label or vector is null, or if the vector is empty, zero or has a null or
    non-finite element. A row with a null ID gets a null component and is kept. Duplicate rows match each other like
    any identical vectors. Empty input gives an empty result.
    """
    input_df = embeddings.select(
        col("vec_id").cast("long"),
        col("label").cast("string"),
        col("embedding").cast("array<double>"),
    )
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & _is_finite_nonzero(col("embedding"))
    )
    fingerprint = unhex(sha2(to_json(struct("label", "embedding")), 256))
    valid_df = input_df.filter(is_valid).withColumn("fingerprint", fingerprint)
    distinct_vectors = materialize(
        valid_df.groupBy("fingerprint", "label").agg(
            F.min("vec_id").alias("id"),
            count("*").alias("copies"),
            any_value("embedding").alias("embedding"),
        )
    )

    tasks = _Tasks(config)
    tiled_df = _assign_tiles(_quantize_vectors(distinct_vectors, tasks), tasks)
    candidates_df = tiled_df.groupBy(*TILE_KEYS).applyInArrow(
        lambda tile: tasks.screen(tile), tiled_df.schema
    )
    candidate_tiles = candidates_df.join(
        distinct_vectors.drop("label"), "fingerprint"
    ).groupBy(*TILE_KEYS)
    schema = "fingerprint binary, a long, b long, links long, compared long"
    verified_df = candidate_tiles.applyInArrow(lambda tile: tasks.confirm(tile), schema)
    if observation is not None:
        verified_df = verified_df.observe(
            observation, coalesce(F.sum("compared"), lit(0)).alias("exact_cosines")
        )
    matches_df = materialize(verified_df.filter(col("links") > 0))

    link_counts = matches_df.select("fingerprint", "links").union(
        distinct_vectors.select("fingerprint", col("copies") - 1)
    )
    vector_components = with_component(
        distinct_vectors.select("fingerprint", "id"), connected_components(matches_df)
    )
    vector_summary = aggregate_for_skew_join(
        link_counts.unionByName(vector_components, allowMissingColumns=True),
        ["fingerprint"],
        F.sum("links").alias("n_links"),
        F.min("component").alias("component_id"),
    )
    valid_results = valid_df.join(vector_summary, "fingerprint").select(
        "vec_id", "n_links", "component_id"
    )
    invalid_results = input_df.filter(~is_valid).select("vec_id", lit(0), "vec_id")
    return valid_results.union(invalid_results).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return coalesce(is_finite & exists(vector, lambda x: x != 0), lit(False))


def _compute_centroids(vectors: DataFrame) -> DataFrame:
    """Return the vector count and the mean of the L2-normalized vectors for each label and dimension."""
    with_norms = vectors.withColumn(
        "length", aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    )
    axis_means = (
        with_norms.select(
            "label", "dimensions", "length", posexplode("embedding").alias("axis", "x")
        )
        .groupBy("label", "dimensions", "axis")
        .agg(
            count("*").alias("rows"),
            avg(col("x") / col("length")).cast("float").alias("mean"),
        )
    )
    centroid = sort_array(collect_list(struct("axis", "mean")))["mean"]
    return aggregate_for_skew_join(
        axis_means,
        ["label", "dimensions"],
        F.max("rows").alias("label_rows"),
        centroid.alias("centre"),
    )


def _quantize_vectors(vectors: DataFrame, tasks: "_Tasks") -> DataFrame:
    """Materialize the index: each distinct vector's `code`, correction `factors`, `radius` and number of `bands`."""
    with_dims = vectors.select(
        "fingerprint", "label", size("embedding").alias("dimensions"), "embedding"
    )
    passthrough_schema = (
        "label string, dimensions int, fingerprint binary, label_rows long"
    )
    schema = f"{passthrough_schema}, code binary, factors array<float>, radius float, bands int"
    return materialize(
        with_dims.join(
            _compute_centroids(with_dims), ["label", "dimensions"]
        ).mapInArrow(tasks.encode, schema)
    )


def _assign_tiles(codes_df: DataFrame, tasks: "_Tasks") -> DataFrame:
    """Return one row per code and tile, pairing the code's block with each block of its bucket in every band.

    In the whole-label bucket, banded vectors go into probe-only blocks (`guest_blocks`), which are not paired with
    each other.
    """
    bucket_keys = TILE_KEYS[:4]
    bucketed_df = codes_df.mapInArrow(
        tasks.file, f"{codes_df.schema.toDDL()}, band int, bucket long"
    )
    is_probe = (col("band") == WHOLE_LABEL_BAND) & (col("bands") > 0)
    base_blocks = col("host_blocks")
    probe_blocks = col("guest_blocks")
    block_counts = aggregate_for_skew_join(
        bucketed_df,
        bucket_keys,
        ceil(count_if(~is_probe) / tasks.screening.block_rows).alias("host_blocks"),
        ceil(count_if(is_probe) / tasks.screening.block_rows).alias("guest_blocks"),
    )
    row_hash = xxhash64("fingerprint")
    return (
        bucketed_df.join(block_counts.filter(base_blocks > 0), list(bucket_keys))
        .withColumn(
            "block",
            when(is_probe, base_blocks + pmod(row_hash, probe_blocks)).otherwise(
                pmod(row_hash, base_blocks)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0),
                    when(is_probe, base_blocks).otherwise(base_blocks + probe_blocks)
                    - 1,
                )
            ),
        )
        .withColumns(
            {"row": least("block", "other"), "column": greatest("block", "other")}
        )
        .drop("bands", "host_blocks", "guest_blocks", "other")
    )


class _Tasks:
    """Executor-side Arrow functions for batches and tiles. Codebooks are built lazily and cached."""

    def __init__(self, config: EmbeddingDedupConfig):
        self.screening = config
        self._codebooks: dict[int, Codebook] = {}

    def codebook(self, dimensions: int) -> Codebook:
        if dimensions not in self._codebooks:
            self._codebooks[dimensions] = Codebook(
                dimensions, self.screening.min_bits, self.screening.seed
            )
        return self._codebooks[dimensions]

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each `embedding` and `centre` with the residual's code, factors, radius and number of bands."""
        for group, dimensions, label_rows in _group_by_shape(batches):
            for start in range(0, len(group), ROW_BATCH_SIZE):
                batch = group.slice(start, ROW_BATCH_SIZE)
                unit_vectors = normalize_rows(to_padded_matrix(batch["embedding"]))
                directions, radii = compute_residuals(
                    unit_vectors, to_padded_matrix(batch["centre"])
                )
                codes, factors = self.codebook(dimensions).encode(directions)
                yield (
                    batch.drop_columns(["embedding", "centre"])
                    .append_column("code", pa.array([code.tobytes() for code in codes]))
                    .append_column("factors", to_list_array(list(factors), np.float32))
                    .append_column("radius", pa.array(radii.astype(np.float32)))
                    .append_column(
                        "bands", pa.array(self.screening.band_counts(radii, label_rows))
                    )
                )

    def file(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each encoded row with a `band` and a `bucket`, once for its whole label and once per band."""

        def with_bucket(
            batch: pa.RecordBatch, band: int, buckets: np.ndarray
        ) -> pa.RecordBatch:
            with_band = batch.append_column(
                "band", pa.array(np.full(len(batch), band, np.int32))
            )
            return with_band.append_column("bucket", pa.array(buckets))

        for batch, _, label_rows in _group_by_shape(batches):
            yield with_bucket(batch, WHOLE_LABEL_BAND, np.zeros(len(batch), np.int64))
            band_counts = batch["bands"].to_numpy()
            for band, buckets in enumerate(
                self.screening.buckets(
                    _to_code_matrix(batch), label_rows, band_counts.max()
                )
            ):
                yield with_bucket(batch, band, buckets).filter(band_counts > band)

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the rows of a tile that belong to at least one candidate pair."""
        is_candidate = np.zeros(len(tile), bool)
        for left, right, _ in self._candidates(tile):
            is_candidate[left] = is_candidate[right] = True
        return tile.filter(is_candidate)

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs with exact cosine similarity.

        Returns, for each vector `a`, the number of matching rows (`links`), the minimum ID in its component within
        the tile (`b`) and the number of pairs `compared`.
        """
        tile = tile.sort_by("id")
        unit_vectors = normalize_rows(to_padded_matrix(tile["embedding"]))
        copies = tile["copies"].to_numpy()
        (link_counts, comparison_counts), roots = np.zeros(
            (2, len(tile)), np.int64
        ), np.arange(len(tile))
        for left, right, candidate_mask in self._candidates(tile):
            match_mask = candidate_mask & (
                unit_vectors[left] @ unit_vectors[right].T >= self.screening.threshold
            )
            comparison_counts[left] += candidate_mask.sum(axis=1)
            link_counts[left] += match_mask @ copies[right]
            link_counts[right] += copies[left] @ match_mask
            rows, columns = np.nonzero(match_mask)
            roots = _merge_components(roots, left[rows], right[columns])
        edge_columns = {
            "fingerprint": tile["fingerprint"],
            "a": tile["id"],
            "b": tile["id"].take(roots),
        }
        return pa.table(
            edge_columns | {"links": link_counts, "compared": comparison_counts}
        )

    def _candidates(
        self, tile: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of left and right row indices, with a mask of the pairs that need an exact cosine.

        Each pair is a candidate in only one tile: that of the first band in which it shares a bucket.
        """
        config = self.screening
        tile_info = tile.slice(0, 1).to_pylist()[0]
        codes = _to_code_matrix(tile)
        factors = to_padded_matrix(tile["factors"])
        radii = tile["radius"].to_numpy()
        blocks = tile["block"].to_numpy()
        ranks = (
            pc.rank(tile["fingerprint"]).to_numpy()
            if tile_info["row"] == tile_info["column"]
            else blocks
        )
        all_left = np.flatnonzero(blocks == tile_info["row"])
        right = np.flatnonzero(blocks == tile_info["column"])
        codebook = self.codebook(tile_info["dimensions"])
        right_decoded = codebook.decode(codes[right], factors[right], side=1)
        for start in range(0, len(all_left), ROW_BATCH_SIZE):
            left = all_left[start : start + ROW_BATCH_SIZE]
            left_decoded = codebook.decode(codes[left], factors[left], side=0)
            min_cosines = compute_residual_cosines(
                radii[left], radii[right], config.threshold
            )
            pair_mask = left_decoded.may_reach(
                right_decoded, min_cosines, config.sigmas
            ) & (ranks[left, None] < ranks[right])
            left_candidates, right_candidates, pair_mask = _drop_empty_rows_and_columns(
                left, right, pair_mask
            )
            candidate_codes = codes[np.append(left_candidates, right_candidates)]
            for buckets in config.buckets(
                candidate_codes, tile_info["label_rows"], max(tile_info["band"], 0)
            ):
                if not pair_mask.any():
                    break
                pair_mask &= (
                    buckets[: len(left_candidates), None]
                    != buckets[len(left_candidates) :]
                )
            yield _drop_empty_rows_and_columns(
                left_candidates, right_candidates, pair_mask
            )


def _group_by_shape(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, int, int]]:
    """Group each batch by `dimensions` and `label_rows`, yielding each group with those two values."""
    for batch in batches:
        shapes = np.stack(
            [batch["dimensions"].to_numpy(), batch["label_rows"].to_numpy()], axis=1
        )
        for dimensions, label_rows in np.unique(shapes, axis=0).tolist():
            yield batch.filter(
                (shapes == (dimensions, label_rows)).all(axis=1)
            ), dimensions, label_rows


def _to_code_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(
        len(batch), -1
    )


def _drop_empty_rows_and_columns(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_mask = pair_mask.any(axis=1)
    column_mask = pair_mask.any(axis=0)
    return left[row_mask], right[column_mask], pair_mask[row_mask][:, column_mask]


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return each row's union-find root (its component's minimum index) after adding edges from `src` to `dst`."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots

"""An exact Jaccard self-join of word-shingle sets, using a size-aware heavy-light join (Deng, Tao and Li, 2018).

Identical sets are deduplicated before the join. Two distinct sets that meet the similarity threshold share at least
two shingles in their prefixes (ordered rarest first), which reduces the problem to an overlap join on the prefixes.
Small prefixes are matched by enumerating their two-element subsets, and pairs involving a large prefix by scanning
inverted lists. The boundary between small and large is chosen to minimise the estimated cost. Every candidate pair
is then verified against the full sets.

Shingles are compared by 64-bit hashes.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    approx_count_distinct,
    array,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    mode,
    pmod,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

from adfunnel.functions.frames import JoinKeyBloomFilter, broadcast_if_small
from adfunnel.llm.arrays import iter_with_memory_release
from adfunnel.llm.graph import (
    connected_components,
    aggregate_for_skew_join,
    with_component,
)
from adfunnel.llm.shingles import (
    find_common_shingles,
    shingle_set_profile,
    shingle_set_column,
)
from adfunnel.session import materialize, materialize_with_metric

# Minimum number of prefix shingles a candidate pair must share. Also the size of the enumerated subsets.
MIN_PREFIX_OVERLAP = 2
# The prefix length and required overlap both grow by one per this many shingles. Otherwise any passage shared by two
# long texts would make them a candidate pair.
SHINGLES_PER_EXTRA_OVERLAP = 100
# Longer prefixes are treated as large regardless of cost, because their subsets wouldn't fit in one row.
MAX_SMALL_PREFIX_LENGTH = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their `width`-word shingle sets is at least `percent` percent.

    The other fields only affect performance. `boundary` sets the minimum length of a large prefix, overriding the
    cost-based choice. `block_shingles` is the approximate number of shingles a verification task holds in memory.
    When at least `crowd` sets share a prefix shingle, they are pre-clustered before the join where possible.
    """

    width: int = 5
    percent: int = 80
    boundary: int | None = None
    block_shingles: int = 2_000_000
    crowd: int = 16

    def __post_init__(self):
        if self.width < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be above 50 and at most 100."
            )


def find_similar_pairs(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the mapping from documents to sets.

    The first DataFrame has `a`, `b` and `jaccard`, where `a < b` and each set is represented by its smallest `doc_id`.
    The second has `doc_id`, `n_shingles` and that `representative`. Edge cases are handled as in
    `cluster_near_duplicates`, which should be used instead when clusters are too large to enumerate their pairs.
    """
    texts = _select_texts(documents)
    members, postings = _index(texts, config)
    candidates = _candidates(postings.withColumn("component", col("id")), config)
    membership = members.select(
        "doc_id", "n_shingles", col("id").alias("representative")
    )
    return _verify_pairs(candidates, texts, config).distinct(), membership


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_shingles` and `component_id`, the smallest `doc_id` in its cluster.

    The join alone would enumerate every pair in a large group of near-duplicates. To avoid this, each set in such a
    group is first compared only with its most likely match, which connects the group in linear time. The join then
    finds the remaining matches, skipping pairs that are already connected because they can't change the clusters.

    Only `doc_id` and `text` are read, and texts are never truncated. A null or blank text has no shingles and forms
    a singleton cluster. A row with a null id matches nothing and gets a null `component_id`. Duplicate input rows
    each produce an output row, and empty input gives an empty result.
    """
    texts = _select_texts(documents)
    members, postings = _index(texts, config)
    initial_components = connected_components(
        _verify_pairs(_find_leader_pairs(postings, config), texts, config)
    )
    cross_edges = _verify_pairs(
        _candidates(with_component(postings, initial_components), config), texts, config
    )
    components = connected_components(
        cross_edges.select("a", "b").union(initial_components)
    )
    return with_component(members, components).select(
        "doc_id", "n_shingles", col("component").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows whose `doc_id` is null or the smallest in its cluster, preserving all columns."""
    clusters = cluster_near_duplicates(documents, config)
    duplicates = materialize(
        clusters.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    return documents.join(
        broadcast_if_small(duplicates),
        documents["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def choose_prefix_boundary(costs: Iterable[tuple[int, float, float]]) -> int:
    """Return the minimum prefix length for inverted list scans, given (length, subset cost, scan cost) per bucket."""
    boundary, cost_delta, min_cost_delta = 0, 0.0, 0.0
    for length, subset_cost, scan_cost in sorted(costs):
        cost_delta += subset_cost - scan_cost
        if cost_delta < min_cost_delta and length <= MAX_SMALL_PREFIX_LENGTH:
            boundary, min_cost_delta = length + 1, cost_delta
    return boundary


def _required_overlap(size: Column | np.ndarray) -> Column | np.ndarray:
    """Return the number of prefix shingles a set must share with any matching set of equal or greater size."""
    return (
        MIN_PREFIX_OVERLAP
        + (size - size % SHINGLES_PER_EXTRA_OVERLAP) / SHINGLES_PER_EXTRA_OVERLAP
    )


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))


def _index(texts: DataFrame, config: SimilarityConfig) -> tuple[DataFrame, DataFrame]:
    """Return each document with its set `id`, and the postings for shingles that occur in more than one prefix.

    A posting's `reach` is the size of the largest set that could still match via a shingle at this prefix position.
    """
    width, percent = config.width, config.percent
    profile = shingle_set_profile(
        col("text"),
        width,
        find_common_shingles(texts, width),
        percent,
        _required_overlap,
    )
    profiles = materialize(
        texts.select("doc_id", profile.alias("set")).select("doc_id", "set.*")
    )
    is_matchable = (col("size") > 0) & col("doc_id").isNotNull()
    distinct_sets = materialize(
        profiles.filter(is_matchable)
        .groupBy("fingerprint", "size")
        .agg(F.min("doc_id").alias("id"), any_value("prefix").alias("prefix"))
    )
    matchable_docs = profiles.filter(is_matchable).join(
        distinct_sets.select("fingerprint", "id"), "fingerprint"
    )
    members = matchable_docs.unionByName(
        profiles.filter(~is_matchable).withColumn("id", col("doc_id"))
    )

    postings = distinct_sets.select(
        "id", "size", posexplode("prefix").alias("place", "shingle")
    )
    shingle_counts = postings.groupBy("shingle").count()
    shared_shingles = materialize(
        shingle_counts.filter(col("count") > 1).select("shingle")
    )
    max_overlap = col("size") - col("place") + _required_overlap(col("size")) - 1
    max_match_size = floor(max_overlap * (100 + percent) / percent) - col("size")
    # Use an inner join, because Spark would push a semi-join, and its shuffle, below the Bloom filter.
    filtered = (
        JoinKeyBloomFilter(shared_shingles, ["shingle"])
        .possible_partners(postings)
        .join(shared_shingles, "shingle")
    )
    postings = materialize(filtered.withColumn("reach", max_match_size))
    return members.select("doc_id", col("size").alias("n_shingles"), "id"), postings


def _find_leader_pairs(postings: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair each set in a large group (`b`) with at most one other: the most frequent leader of its inverted lists (`a`).

    A list's leader is the set with the shingle earliest in its prefix. Among near-duplicates, it has the fewest edits.
    """
    leader = F.min(struct("place", "id", "size")).alias("leader")
    leaders = aggregate_for_skew_join(
        postings, ["shingle"], leader, count("*").alias("listed")
    )
    sizes = (col("size"), col("leader.size"))
    percent = config.percent
    # The overlap required for a match, minus the part that could fall outside the prefixes.
    prefix_overlap = (sizes[0] + sizes[1]) * percent / (100 + percent) - greatest(
        *sizes
    ) * percent / 100
    is_likely_match = (count("*") >= F.min(prefix_overlap) / 2) & (
        F.max("listed") >= config.crowd
    )
    return (
        postings.join(leaders, "shingle")
        .filter(
            (col("leader.id") != col("id"))
            & (100 * least(*sizes) >= percent * greatest(*sizes))
        )
        .groupBy(col("id").alias("b"))
        .agg(
            mode("leader.id", deterministic=True).alias("a"),
            is_likely_match.alias("likely"),
        )
        .filter("likely")
        .select("a", "b")
    )


def _candidates(postings: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the pairs `a < b` from different components that pass the prefix overlap, position and size filters."""
    prefixes = materialize(_prune_prefixes(postings, config.percent))
    boundary = (
        choose_prefix_boundary(_estimate_costs(prefixes))
        if config.boundary is None
        else config.boundary
    )
    entries = materialize(_entries(prefixes, boundary))

    # Each set probes for sets of equal or greater size. It is first joined to one summary row per key and component,
    # so all members of its own component are skipped at once.
    indexed = entries.filter("listed").select(
        "key",
        *(
            col(name).alias(f"other_{name}")
            for name in ("id", "component", "size", "reach")
        ),
    )
    summaries = indexed.groupBy("key", "other_component").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    within_size_bounds = (col("other_size") <= col("reach")) & (
        col("size") <= col("other_reach")
    )
    key_matches = (
        entries.filter(col("probing") & (col("size") <= col("reach")))
        .join(summaries, "key")
        .filter(within_size_bounds & (col("component") != col("other_component")))
        .drop("other_size", "other_reach")
        .join(indexed, ["key", "other_component"])
        .filter(
            within_size_bounds & (array("size", "id") < array("other_size", "other_id"))
        )
        .filter(100 * col("size") >= config.percent * col("other_size"))
    )
    pairs = key_matches.groupBy(
        least("id", "other_id").alias("a"), greatest("id", "other_id").alias("b")
    )
    has_required_overlap = F.sum("shingles") >= _required_overlap(F.min("size"))
    return (
        pairs.agg(has_required_overlap.alias("enough"))
        .filter("enough")
        .select("a", "b")
    )


def _prune_prefixes(postings: DataFrame, percent: int) -> DataFrame:
    """Drop shingles found in only one component from each set's `prefix`, and estimate the set's list scan cost."""
    length = approx_count_distinct("component", rsd=0.25).alias("length")
    list_stats = aggregate_for_skew_join(
        postings,
        ["shingle"],
        length,
        (F.min("component") < F.max("component")).alias("open"),
    )
    return (
        postings.join(list_stats.filter("open"), "shingle")
        .groupBy("id", "size", "component")
        .agg(
            collect_list(struct("shingle", "reach")).alias("prefix"),
            F.sum("length").alias("scanned"),
        )
        .filter(
            F.size("prefix") >= _required_overlap(floor(col("size") * percent / 100))
        )
    )


def _estimate_costs(prefixes: DataFrame) -> list[tuple[int, float, float]]:
    """Estimate subsets to enumerate and postings to scan per prefix length bucket (four per doubling, at most 124)."""
    length = F.size("prefix")
    buckets = prefixes.groupBy(floor(4 * log2(length)))
    costs = buckets.agg(
        F.max(length),
        F.sum(length / 2 * (length - 1)),
        F.sum(col("scanned").cast("double")),
    )
    return [tuple(row)[1:] for row in costs.collect()]


def _entries(prefixes: DataFrame, boundary: int) -> DataFrame:
    """Return the join keys each set is indexed under (`listed`) or looks up (`probing`).

    `shingles` is the number of shared shingles that a match on the key implies. Each shingle has one inverted list of
    large sets and one of small sets. A large set probes both. A small set probes only the list of large sets, because
    it matches other small sets on its subset keys.
    """
    prefix = col("prefix")

    def make_entry(
        key: Column, max_match_size: Column, overlap: int, indexed: bool, probing: bool
    ) -> Column:
        flags = [lit(indexed).alias("listed"), lit(probing).alias("probing")]
        return struct(
            key.alias("key"),
            max_match_size.alias("reach"),
            lit(overlap).alias("shingles"),
            *flags,
        )

    def make_list_entries(size_class: str, indexed: bool, probing: bool) -> Column:
        return transform(
            prefix,
            lambda x: make_entry(
                xxhash64(x.shingle, lit(size_class)), x.reach, 1, indexed, probing
            ),
        )

    def make_subset_entries(x: Column) -> Column:
        def make_subset_entry(y: Column) -> Column:
            return make_entry(
                xxhash64(x.shingle, y.shingle),
                least(x.reach, y.reach),
                MIN_PREFIX_OVERLAP,
                True,
                True,
            )

        return transform(
            F.filter(prefix, lambda y: y.shingle > x.shingle), make_subset_entry
        )

    large = concat(
        make_list_entries("large", indexed=True, probing=True),
        make_list_entries("small", indexed=False, probing=True),
    )
    small = concat(
        make_list_entries("large", indexed=False, probing=True),
        make_list_entries("small", indexed=True, probing=False),
        flatten(transform(prefix, make_subset_entries)),
    )
    entries = when(F.size(prefix) >= boundary, large).otherwise(small)
    return prefixes.select("id", "size", "component", inline(entries))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `a`, `b` and `jaccard` for the pairs whose full shingle sets meet the similarity threshold.

    The `b` sets (build side) are hash-partitioned into blocks of bounded size. Each `a` set (probe side) is shuffled
    once per block in which it has candidates, rather than once per pair, and is streamed against that block.
    """
    pairs = materialize(pairs)
    pair_texts = JoinKeyBloomFilter(
        pairs.select(explode(array("a", "b")).alias("doc_id")), ["doc_id"]
    ).possible_partners(texts)
    shingle_sets = pair_texts.select(
        "doc_id", shingle_set_column(col("text"), config.width).alias("shingles")
    )
    shingle_sets, total_shingles = materialize_with_metric(
        shingle_sets, F.sum(F.length("shingles") / 8)
    )

    num_blocks = math.ceil((total_shingles or 1) / config.block_shingles)
    join_sides = array(
        struct("a", "b"), struct(col("b").alias("a"), lit(None).cast("long").alias("b"))
    )
    return (
        pairs.select(
            pmod(xxhash64("b"), lit(num_blocks)).alias("block"),
            inline(join_sides).alias("doc_id", "partner"),
        )
        .groupBy("block", "doc_id", col("partner").isNotNull().alias("visits"))
        .agg(collect_list("partner").alias("partners"))
        .join(shingle_sets, "doc_id")
        .repartition("block")
        .sortWithinPartitions("block", "visits")
        .mapInArrow(
            lambda batches: _compare_shingle_sets(batches, config.percent),
            "a long, b long, jaccard double",
        )
    )


def _compare_shingle_sets(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each block's build-side sets, which are sorted first, and intersect the probe-side sets with them."""
    schema = pa.schema({"a": pa.int64(), "b": pa.int64(), "jaccard": pa.float64()})
    current_block, build_sets = None, defaultdict(set)
    for batch in iter_with_memory_release(batches):
        for row in (record.as_py() for record in batch.to_struct_array()):
            if row["block"] != current_block:
                current_block, build_sets = row["block"], defaultdict(set)
            if not row["visits"]:
                build_sets[row["doc_id"]].add(row["shingles"])
                continue
            probe_set = np.frombuffer(row["shingles"], np.int64)
            matches = []
            for candidate_id in row["partners"]:
                for build_set in (
                    np.frombuffer(packed, np.int64)
                    for packed in build_sets[candidate_id]
                ):
                    intersection = len(
                        np.intersect1d(probe_set, build_set, assume_unique=True)
                    )
                    union = len(probe_set) + len(build_set) - intersection
                    if 100 * intersection >= percent * union:
                        matches.append(
                            {
                                "a": row["doc_id"],
                                "b": candidate_id,
                                "jaccard": intersection / union,
                            }
                        )
            if matches:
                yield pa.RecordBatch.from_pylist(matches, schema)

"""Exact phrase counts from a depth-truncated, word-level suffix tree built as independent subtrees.

The tree is partitioned vertically, as in ERA (Mansour et al., 2011). A scan estimates the memory needed by the suffixes
under each one-word prefix. Prefixes that fit are packed into groups within the memory budget. The rest are extended by
one word and measured again. Each suffix is then shuffled to its prefix's group, where a single task builds the subtrees
and computes each phrase's count by summing the leaf counts below its node.

Prefixes are measured and packed by hash range, so the plan size is bounded regardless of vocabulary size.
Hashes are used only for routing; words are always compared in full.
"""

import math
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rtrim, shiftright

from adfunnel.llm.arrays import (
    TextBytes,
    to_binary_array,
    build_byte_class_table,
    extend_hash,
    limit_arrow_batch_size,
    lengths_to_offsets,
    positions_within_runs,
    iter_with_memory_release,
    extract_spans,
)
from adfunnel.session import materialize, materialize_with_metric

GROUP_BYTES = 64 << 20
# Memory overhead per leaf when building a subtree, excluding the leaf's text.
LEAF_BYTES = 100
# The plan has at most 2^24 hash ranges per prefix length, and roughly RANGES_PER_GROUP ranges per group.
RANGE_BITS, RANGES_PER_GROUP = 24, 64
# Maximum number of suffixes a task processes at once, regardless of text length.
SUFFIX_BATCH_SIZE = 1 << 19

# Bytes that end a phrase, and bytes that separate words within a phrase.
PHRASE_BREAKS, BLANKS = b".,;:!?\n\v\f\r", b" \t"

_SEPARATORS = PHRASE_BREAKS + BLANKS
_IS_PHRASE_BREAK = build_byte_class_table(lambda byte: byte in PHRASE_BREAKS)
_IS_WORD_BYTE = build_byte_class_table(lambda byte: byte not in _SEPARATORS)
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_EXTENDED = -1
_LEAF_BLOCK_SCHEMA = "lang string, prefix_words int, group int, words binary, lengths binary, counts binary"
_NODE_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "phrase": pa.binary(),
        "words": pa.int32(),
        "count": pa.int64(),
    }
)

# One array per prefix length, from 1, mapping each hash range to its group, or `_EXTENDED` if it needs a longer prefix.
PartitionPlan = Sequence[np.ndarray]


def count_phrases(
    texts: DataFrame, max_words: int, min_count: int, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return `lang`, `phrase`, length in `words` and `count` for phrases that occur at least `min_count` times.

    `texts` must have `text` and non-null `lang` columns. Overlapping occurrences are all counted. Each language with
    at least one word also gets an empty-phrase row holding its total word count. `group_bytes` only affects performance.
    """
    limit_arrow_batch_size(texts.sparkSession)
    plan = texts.sparkSession.sparkContext.broadcast(
        plan_prefix_groups(texts, max_words, group_bytes)
    )
    blocks = texts.mapInArrow(
        partial(_build_leaf_blocks, plan=plan, depth=max_words), _LEAF_BLOCK_SCHEMA
    )

    def build_subtrees(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        lang, prefix_words, _ = (part.as_py() for part in key)
        for depth, (phrases, counts) in enumerate(
            _Leaves.gather(batches, group_bytes).nodes(prefix_words, min_count)
        ):
            yield pa.record_batch(
                [[lang] * len(counts), phrases, [depth] * len(counts), counts],
                _NODE_SCHEMA,
            )

    nodes = blocks.groupBy("lang", "prefix_words", "group").applyInArrow(
        build_subtrees, "lang string, phrase binary, words int, count long"
    )
    # Only nodes above the subtrees (the extended prefixes) have partial counts in multiple groups.
    phrase = rtrim(col("phrase").cast("string")).alias("phrase")
    totals = nodes.groupBy("lang", phrase, "words").agg(F.sum("count").alias("count"))
    return materialize(totals.filter((col("count") >= min_count) | (col("words") == 0)))


def plan_prefix_groups(
    texts: DataFrame, depth: int, group_bytes: int = GROUP_BYTES
) -> PartitionPlan:
    """Pack prefixes into groups whose suffixes need at most `group_bytes`, using one scan per prefix length.

    The budget is raised only if the corpus is so large that an average hash range would not fit. Full-depth prefixes
    cannot be extended and do not need to be, because all their suffixes collapse into a single leaf.
    """
    plan = []
    while not plan or (plan[-1] == _EXTENDED).any():
        range_bytes = _estimate_range_memory(texts, plan, depth, group_bytes)
        half_budget = max(group_bytes // 2, 2 * int(range_bytes.mean()), 1)
        is_extended = (range_bytes > half_budget) & (len(plan) + 1 < depth)
        packed_bytes = np.where(is_extended, 0, np.minimum(range_bytes, half_budget))
        plan.append(
            np.where(
                is_extended,
                _EXTENDED,
                lengths_to_offsets(packed_bytes)[:-1] // half_budget,
            ).astype(np.int32)
        )
    return plan


def _estimate_range_memory(
    texts: DataFrame, plan: PartitionPlan, depth: int, group_bytes: int
) -> np.ndarray:
    """Estimate the memory needed by suffixes that `plan` has not yet assigned, per hash range of their next prefix."""
    broadcast_plan = texts.sparkSession.sparkContext.broadcast(list(plan))
    estimates = texts.mapInArrow(
        partial(_measure_unassigned_suffixes, plan=broadcast_plan, depth=depth),
        "range long, bytes long",
    )
    fine_ranges, total = materialize_with_metric(
        estimates.groupBy("range").agg(F.sum("bytes").alias("bytes")), F.sum("bytes")
    )
    bits = min(
        RANGE_BITS,
        (RANGES_PER_GROUP * math.ceil((total or 1) / group_bytes)).bit_length(),
    )
    ranges, sizes = (
        fine_ranges.groupBy(shiftright("range", RANGE_BITS - bits))
        .sum("bytes")
        .toArrow()
        .columns
    )
    range_bytes = np.zeros(1 << bits, np.int64)
    range_bytes[ranges.to_numpy()] = sizes.to_numpy()
    return range_bytes


def _measure_unassigned_suffixes(
    batches: Iterator[pa.RecordBatch], plan: Broadcast, depth: int
) -> Iterator[pa.RecordBatch]:
    for text, starts in _iter_suffix_chunks(batches, depth):
        groups, _, hashes = text.route(starts, plan.value)
        # Suffixes that end at an extended prefix collapse into one leaf, so extending it again would not split them.
        unassigned = (groups == _EXTENDED) & (text.lengths[starts] > len(plan.value))
        ranges, codes = _factorize(_top_bits(hashes[unassigned], RANGE_BITS))
        yield pa.record_batch(
            {
                "range": ranges,
                "bytes": _sum_by_code(
                    codes, text.memory(starts[unassigned]), len(ranges)
                ),
            }
        )


def _build_leaf_blocks(
    batches: Iterator[pa.RecordBatch], plan: Broadcast, depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's distinct suffixes and their counts, packed into one row per language and group."""
    for text, starts in _iter_suffix_chunks(batches, depth):
        unique_indices, codes = _deduplicate_runs(
            text.ids, starts, text.lengths[starts], text.lang_ids[starts]
        )
        starts = starts[unique_indices]
        counts = np.bincount(codes)
        groups, prefix_words, _ = text.route(starts, plan.value)
        keys = (
            text.lang_ids[starts].astype(np.int64) * (depth + 1) + prefix_words
        ) << 32 | groups
        order = np.argsort(keys)
        block_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        first_indices = order[block_starts]
        block_offsets = np.append(block_starts, len(order))

        lengths = text.lengths[starts[order]]
        word_bytes, word_offsets = _get_arrow_buffers(
            text.vocabulary.take(text.ids[_expand_ranges(starts[order], lengths)])
        )
        columns = {
            "lang": text.langs.take(text.lang_ids[starts[first_indices]]),
            "prefix_words": prefix_words[first_indices],
            "group": groups[first_indices],
            "words": to_binary_array(
                word_bytes, word_offsets[lengths_to_offsets(lengths)[block_offsets]]
            ),
            "lengths": to_binary_array(lengths, block_offsets),
            "counts": to_binary_array(counts[order].astype("<i4"), 4 * block_offsets),
        }
        yield pa.record_batch(columns)


@dataclass(frozen=True)
class _Text:
    """A batch of documents encoded as word IDs. A suffix starts at each word and is truncated to `lengths` words."""

    langs: pa.Array
    # Each entry includes a trailing space.
    vocabulary: pa.Array
    lang_ids: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray
    bytes_before: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, depth: int) -> "_Text":
        buffer = TextBytes.of(batch["text"])
        langs = batch["lang"].dictionary_encode()
        starts, ends = buffer.runs(_IS_WORD_BYTE)
        words = extract_spans(
            buffer.data.translate(_NORMALIZATION_TABLE), starts, ends + 1
        ).dictionary_encode()
        segment_ends = np.searchsorted(
            starts, np.flatnonzero(buffer.translated(_IS_PHRASE_BREAK).view(bool))
        )
        remaining_words = np.repeat(
            segment_ends, np.diff(segment_ends, prepend=0)
        ) - np.arange(len(starts))
        return cls(
            langs=langs.dictionary,
            vocabulary=words.dictionary,
            lang_ids=np.repeat(langs.indices.to_numpy(), buffer.per_text(starts)),
            ids=words.indices.to_numpy(),
            lengths=np.minimum(remaining_words, depth).astype(np.uint8),
            bytes_before=lengths_to_offsets(ends + 1 - starts),
        )

    @cached_property
    def word_hashes(self) -> np.ndarray:
        data, offsets = _get_arrow_buffers(self.vocabulary)
        return TextBytes(data.to_pybytes(), offsets).hashes(offsets[:-1], offsets[1:])

    def memory(self, starts: np.ndarray) -> np.ndarray:
        """Estimate the bytes each suffix needs in its subtree, assuming it has no duplicates."""
        return (
            self.bytes_before[starts + self.lengths[starts]]
            - self.bytes_before[starts]
            + LEAF_BYTES
        )

    def route(
        self, starts: np.ndarray, plan: PartitionPlan
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each suffix's group, and the length and hash of its routing prefix (the next to try if unassigned)."""
        lang_bytes = TextBytes.of(self.langs)
        hashes = lang_bytes.hashes(lang_bytes.offsets[:-1], lang_bytes.offsets[1:])[
            self.lang_ids[starts]
        ]
        groups = np.full(len(starts), _EXTENDED, np.int32)
        prefix_words = np.zeros(len(starts), np.int32)
        for level in range(len(plan) + 1):
            unassigned = np.flatnonzero(groups == _EXTENDED)
            positions = starts[unassigned]
            next_hashes = self.word_hashes[
                self.ids.take(positions + level, mode="clip")
            ] * (self.lengths[positions] > level)
            hashes[unassigned], prefix_words[unassigned] = (
                extend_hash(hashes[unassigned], next_hashes),
                level + 1,
            )
            if level < len(plan):
                groups[unassigned] = plan[level][
                    _top_bits(hashes[unassigned], len(plan[level]).bit_length() - 1)
                ]
        return groups, prefix_words, hashes


@dataclass(frozen=True)
class _Leaves:
    """A group's suffixes, stored as a flattened word array with each suffix's length and occurrence count."""

    words: pa.Array
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def gather(cls, blocks: Iterable[pa.RecordBatch], budget: int) -> "_Leaves":
        """Unpack a group's blocks. Every task can emit the same leaf, so duplicates are merged when over `budget`."""
        parts = []
        for batch in blocks:
            words, lengths, counts = (
                b"".join(batch[name].to_pylist())
                for name in ("words", "lengths", "counts")
            )
            offsets = np.append(
                0, np.flatnonzero(np.frombuffer(words, np.uint8) == ord(" ")) + 1
            )
            parts.append(
                cls(
                    to_binary_array(words, offsets),
                    np.frombuffer(lengths, "u1"),
                    np.frombuffer(counts, "<i4"),
                )
            )
            if sum(part.memory for part in parts) > budget:
                parts = [cls._chained(parts)._merged()]
                budget = max(budget, 2 * parts[0].memory)
        return cls._chained(parts)

    @property
    def memory(self) -> int:
        return self.words.buffers()[2].size + LEAF_BYTES * len(self.counts)

    def nodes(
        self, prefix_words: int, min_count: int
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield the phrases and summed leaf counts of the nodes at each depth, starting from the root.

        Nodes shallower than `prefix_words` also have leaves in other groups, so their partial counts are always
        emitted. From that depth on, counts are complete and branches below `min_count` are pruned.
        """
        encoded = self.words.dictionary_encode()
        empty_bytes = pa.scalar(b"", pa.large_binary())
        ids = encoded.indices.to_numpy()
        starts = lengths_to_offsets(self.lengths)
        leaves = np.arange(len(self.counts))
        parents = np.zeros(len(self.counts), np.int64)
        phrases = pa.array([empty_bytes])
        yield phrases, self.counts.sum(dtype=np.int64, keepdims=True)
        for level in range(self.lengths.max()):
            is_active = (self.lengths[leaves] > level) & (parents >= 0)
            leaves = leaves[is_active]
            edges, children = _factorize(
                parents[is_active] << 32 | ids[starts[leaves] + level]
            )
            totals = _sum_by_code(children, self.counts[leaves], len(edges))
            keep_mask = totals >= (min_count if level + 1 >= prefix_words else 1)
            prefixes = phrases.take(edges[keep_mask] >> 32)
            last_words = encoded.dictionary.take(edges[keep_mask] & 0xFFFFFFFF)
            phrases = pc.binary_join_element_wise(prefixes, last_words, empty_bytes)
            parents = np.where(keep_mask, np.cumsum(keep_mask) - 1, -1)[children]
            yield phrases, totals[keep_mask]

    @classmethod
    def _chained(cls, parts: Sequence["_Leaves"]) -> "_Leaves":
        words, lengths, counts = zip(
            *((part.words, part.lengths, part.counts) for part in parts)
        )
        return cls(
            pa.concat_arrays(words), np.concatenate(lengths), np.concatenate(counts)
        )

    def _merged(self) -> "_Leaves":
        ids = self.words.dictionary_encode().indices.to_numpy()
        starts = lengths_to_offsets(self.lengths)[:-1]
        unique_indices, codes = _deduplicate_runs(
            ids, starts, self.lengths, np.zeros(len(starts), np.int32)
        )
        words = self.words.take(
            _expand_ranges(starts[unique_indices], self.lengths[unique_indices])
        )
        return _Leaves(
            words,
            self.lengths[unique_indices],
            _sum_by_code(codes, self.counts, len(unique_indices)),
        )


def _iter_suffix_chunks(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[tuple[_Text, np.ndarray]]:
    for batch in iter_with_memory_release(batches):
        text = _Text.of(batch, depth)
        if num_words := len(text.ids):
            yield from (
                (text, chunk)
                for chunk in np.array_split(
                    np.arange(num_words), math.ceil(num_words / SUFFIX_BATCH_SIZE)
                )
            )


def _deduplicate_runs(
    ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, root_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate runs by root and word IDs, returning one index per distinct run and the code of every run."""
    codes = root_ids.astype(np.int64)
    bits = (int(ids.max()) + 1).bit_length()
    for offset in range(lengths.max()):
        # Bit-pack the IDs into one integer, factorizing it only when the next ID would overflow.
        if int(codes.max()).bit_length() + bits > 63:
            codes = _factorize(codes)[1].astype(np.int64)
        codes = codes << bits | (ids.take(starts + offset, mode="clip") + 1) * (
            lengths > offset
        )
    _, codes = _factorize(codes)
    unique_indices = np.empty(codes.max() + 1, np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return unique_indices, codes


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each input value's index among them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _sum_by_code(codes: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    np.add.at(sums, codes, values.astype(np.int64, copy=False))
    return sums


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts, lengths) + positions_within_runs(lengths)


def _get_arrow_buffers(words: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    _, offsets, data = words.buffers()
    return data, np.frombuffer(offsets, np.int64, len(words) + 1)


def _top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)

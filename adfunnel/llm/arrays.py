"""NumPy utilities for Arrow batches: text byte buffers, word hashing and list offsets."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Target size of a processing chunk. A text that exceeds it is never split.
CHUNK_BYTES = 1 << 20
# Maximum Arrow batch size sent to a Python worker. Both the JVM and the worker hold several copies during transfer.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

# SplitMix64 multipliers.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_class_table(predicate: Callable[[bytes], bool]) -> bytes:
    """Build a translation table that maps bytes matching `predicate` to 1 and all others to 0."""
    return bytes(predicate(bytes([value])) for value in range(256))


NON_SPACE = build_byte_class_table(lambda byte: not byte.isspace())
ALPHANUMERIC = build_byte_class_table(lambda byte: byte.isalnum() or not byte.isascii())


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def extend_hash(prefix_hash: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Return the hash of a sequence after appending `item`, given its current hash."""
    return mix_hash(prefix_hash * _GOLDEN + item)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate like `np.unique`, but always by sorting, which is several times faster for hashes."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def to_list_array(rows: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array from one NumPy array per row."""
    values = (
        np.concatenate(rows).astype(dtype, copy=False) if rows else np.empty(0, dtype)
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]).astype(np.int32), values
    )


def to_binary_array(
    data: bytes | np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.Array:
    """Wrap a buffer as a zero-copy Arrow binary array, split at ascending offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract spans of a buffer into an Arrow array. Spans must be ascending and must not overlap."""
    gaps_and_spans = to_binary_array(
        data, np.append(0, np.column_stack([starts, ends]))
    )
    return gaps_and_spans.take(np.arange(1, len(gaps_and_spans), 2))


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of numeric lists to a zero-padded matrix. The input must not contain nulls."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `chunk_bytes` each, without splitting any text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // chunk_bytes)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts.slice(start, end - start)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused and would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to `BATCH_BYTES`, unless it is explicitly configured."""
    spark.conf.set(
        BATCH_BYTES_SETTING, spark.conf.get(BATCH_BYTES_SETTING, BATCH_BYTES)
    )


def iter_text_windows(
    batches: Iterable[pa.RecordBatch], window_bytes: int
) -> Iterator[Iterator[pa.Array]]:
    """Group chunks of the `text` column into consecutive windows of about `window_bytes`, which may span batches."""

    def iter_chunks_with_window_id() -> Iterator[tuple[int, pa.Array]]:
        byte_offset = 0
        for batch in iter_with_memory_release(batches):
            for chunk in chunks(batch["text"]):
                yield byte_offset // window_bytes, chunk
                byte_offset += chunk.nbytes

    return (
        map(itemgetter(1), window)
        for _, window in groupby(iter_chunks_with_window_id(), itemgetter(0))
    )


def iter_with_memory_release(batches: Iterable) -> Iterator:
    """Yield the batches unchanged, calling `release_memory` before the first and after the last."""
    release_memory()
    yield from batches
    release_memory()


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` as an Arrow UDF. It takes a chunk of texts, nulls as empty, and returns one value per text."""

    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_with_memory_release(batches):
            for chunk in chunks(texts):
                yield func(chunk.fill_null(""))

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_to_chunks, result_type)(text.cast("string"))


class HashTable:
    """Lookup table keyed by 64-bit hash. A bitmap of the keys' low bits skips the binary search for most misses."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys = keys[order]
        self.values = values[order]
        self.occupied = np.zeros(1 << (len(keys).bit_length() + 4), bool)
        self.occupied[self.keys & (len(self.occupied) - 1)] = True

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each signed 64-bit key, or 0 if the key is missing."""
        result = np.zeros(len(keys), self.values.dtype)
        candidates = np.flatnonzero(self.occupied[keys & (len(self.occupied) - 1)])
        slots = np.minimum(
            np.searchsorted(self.keys, keys[candidates]), len(self.keys) - 1
        )
        result[candidates] = np.where(
            self.keys[slots] == keys[candidates], self.values[slots], 0
        )
        return result


@dataclass(frozen=True)
class TextBytes:
    """Texts concatenated into one UTF-8 buffer, each newline-terminated so that no word spans two texts."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBytes":
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return cls(
            b"\n".join([*encoded, b""]),
            lengths_to_offsets([len(text) + 1 for text in encoded]),
        )

    @classmethod
    def normalised(cls, texts: pa.Array) -> "TextBytes":
        """Build a buffer of lowercased texts, with non-ASCII punctuation and symbols replaced by spaces."""
        return cls.of(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
            )
        )

    def translated(self, table: bytes) -> np.ndarray:
        """Return the buffer with every byte replaced by its entry in `table`."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def runs(self, table: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the maximal runs of a byte class, which must exclude newline."""
        boundaries = np.flatnonzero(
            np.diff(self.translated(table).view(bool), prepend=False)
        )
        return boundaries[0::2], boundaries[1::2]

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count how many of the ascending buffer `positions` fall within each text."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading it in 8-byte blocks. Spans must be non-empty."""
        lengths = ends - starts
        n_blocks = (lengths + 7) >> 3
        block_idx = positions_within_runs(n_blocks)
        block_starts = np.repeat(starts, n_blocks) + 8 * block_idx
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        blocks = (
            uint64_view[block_starts]
            & _LOW_BYTE_MASKS[np.minimum(np.repeat(ends, n_blocks) - block_starts, 8)]
        )
        sums = np.add.reduceat(
            extend_hash((block_idx + 1).view(np.uint64), blocks),
            lengths_to_offsets(n_blocks)[:-1],
        )
        return extend_hash(lengths.astype(np.uint64), sums)

    def words(self, table: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all words (runs of a byte class) and the word count of each text."""
        starts, ends = self.runs(table)
        return self.hashes(starts, ends), self.per_text(starts)

"""Byte-level BPE encoding and decoding, using Spark higher-order functions over a literal rank map.

Merges are applied per distinct word, and document text is never shuffled. Words that repeat in the corpus are encoded
once and broadcast as a size-bounded lexicon. Words missing from the lexicon are encoded inline by the same fold
(`F.aggregate`). Python only splits texts into words and looks them up, except for rare words too long for the fold.
"""

import base64
import heapq
import json
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import parquet
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    count,
    crc32,
    expr,
    flatten,
    floor,
    from_json,
    get,
    length,
    lit,
    log2,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    substring,
    transform,
    when,
)

from adfunnel.llm.arrays import (
    HashTable,
    TextBytes,
    limit_arrow_batch_size,
    map_texts,
    release_memory,
    iter_text_windows,
)
from adfunnel.llm.word_split import split_words
from adfunnel.session import materialize

# Lexicon size limits: the number of words and their total bytes.
MAX_LEXICON_WORDS = 1_000_000
MAX_LEXICON_BYTES = 32_000_000
# Window size for pre-aggregating word counts before the shuffle.
COUNT_WINDOW_BYTES = 32 << 20
# The fold is quadratic in word length, so longer words use an equivalent heap-based merge.
MAX_FOLD_WORD_BYTES = 512
# Spark map lookups are linear scans, so a rank map is bucketed into an array of this many small maps.
RANK_BUCKETS = 1 << 14

_RANK_BITS = 24
_OFFSET_BITS = MAX_FOLD_WORD_BYTES.bit_length()
_BUCKET_SHIFT = 6
_UNRANKED = (1 << _RANK_BITS) - 1
# CRC-32 modulo this value is collision-free across all single bytes and the empty string.
_BYTE_SLOTS = 1792
_LEXICON_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to ranks, which serve as both merge priorities and token ids."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary must rank each of the 256 single bytes."
            )
        if not all(0 <= rank < _UNRANKED for rank in self.ranks.values()):
            raise ValueError(f"Ranks must lie from 0 to below {_UNRANKED}.")

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    max_lexicon_words: int = MAX_LEXICON_WORDS,
) -> DataFrame:
    """Add a `token_ids` column with the BPE encoding of the full `text`, without special tokens.

    Null or empty text produces no tokens. Among pairs of equal rank, the leftmost is merged first. All rows, including
    duplicates, and all columns are preserved; an existing `token_ids` column is overwritten. Empty input gives empty
    output. `max_lexicon_words` affects only performance.
    """
    sc = documents.sparkSession.sparkContext
    rank_map = _build_rank_map(documents.sparkSession, vocabulary)
    frequent_words = _frequent_words(documents, rank_map, max_lexicon_words)
    lexicon = _Lexicon(sc.broadcast(frequent_words), sc.broadcast(vocabulary.ranks))
    segments = map_texts(
        col("text"),
        lexicon.stretches,
        "array<struct<known: array<int>, unknown: binary>>",
    )
    segment_ids = transform(
        segments,
        lambda segment: array(segment.known, _encode_word(segment.unknown, rank_map)),
    )
    return documents.withColumn("token_ids", flatten(flatten(segment_ids)))


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to their concatenated bytes. Null and unknown ids are skipped; a null array returns null."""
    tokens_by_rank = {
        rank: base64.b64encode(token).decode()
        for token, rank in vocabulary.ranks.items()
    }
    tokens_json = json.dumps(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]
    )
    # The casts preserve the raw bytes and allow the use of array_join, which concatenates in linear time.
    tokens = from_json(lit(tokens_json), "array<binary>").cast("array<string>")
    return array_join(
        transform(token_ids, lambda token_id: get(tokens, token_id)), ""
    ).cast("binary")


def _encode_word(word: Column, rank_map: Column) -> Column:
    """Encode one binary word as token ids, skipping the merges if the word is itself a token."""

    def lookup_or_merge(bound_word: Column, ranks: Column) -> Column:
        token_id = ranks.of_words[crc32(bound_word).bitwiseAND(RANK_BUCKETS - 1)][
            F.hex(bound_word)
        ]
        return when(token_id.isNull(), _apply_bpe_merges(bound_word, ranks)).otherwise(
            array(token_id)
        )

    # Bind the map once; otherwise the query plan would contain a full copy of it for every lookup.
    return _let(
        rank_map,
        lambda arr: _let(
            arr[0], lambda ranks: _let(word, lambda w: lookup_or_merge(w, ranks))
        ),
    )


def _apply_bpe_merges(word: Column, ranks: Column) -> Column:
    """Split a word into bytes and repeatedly merge the lowest-ranked adjacent pair until no pair has a rank.

    The accumulator has one entry per token, plus a sentinel at each end. From most to least significant bits, an entry
    packs the rank of merging the token with the next one, its offset and its id. The minimum entry is therefore the
    leftmost lowest-ranked pair, and its rank is the id of the merged token.
    """
    rank_shift = _OFFSET_BITS + _RANK_BITS

    def pack_entry(offset_and_id: Column, token_id: Column, next_id: Column) -> Column:
        pair_key = shiftleft(token_id, _RANK_BITS).bitwiseOR(next_id)
        bucket = (
            shiftleft(token_id, _BUCKET_SHIFT)
            .bitwiseXOR(next_id)
            .bitwiseAND(RANK_BUCKETS - 1)
        )
        rank = coalesce(ranks.of_pairs[bucket][pair_key], lit(_UNRANKED))
        return shiftleft(rank, rank_shift).bitwiseOR(offset_and_id)

    def init_entries(ids: Column) -> Column:
        def init_entry(token_id: Column, i: Column) -> Column:
            return pack_entry(
                shiftleft(i.cast("long"), _RANK_BITS).bitwiseOR(token_id),
                token_id,
                get(ids, i + 1),
            )

        return transform(ids, init_entry)

    def merge_at(entries: Column, pos: Column) -> Column:
        merged_id = shiftright(entries[pos - 1], rank_shift)
        prev_entry = entries[pos - 2]
        next_id = entries[pos + 1].bitwiseAND(_UNRANKED)
        offset = entries[pos - 1].bitwiseAND((1 << rank_shift) - 1 - _UNRANKED)
        updated = array(
            pack_entry(
                prev_entry.bitwiseAND((1 << rank_shift) - 1),
                prev_entry.bitwiseAND(_UNRANKED),
                merged_id,
            ),
            pack_entry(offset.bitwiseOR(merged_id), merged_id, next_id),
        )
        return flatten(
            array(
                F.slice(entries, 1, pos - 2),
                updated,
                F.slice(entries, pos + 2, MAX_FOLD_WORD_BYTES),
            )
        )

    def merge_best_pair(entries: Column, _: Column) -> Column:
        best_entry = array_min(entries)
        merged = _let(
            array_position(entries, best_entry).cast("int"),
            lambda pos: merge_at(entries, pos),
        )
        return when(best_entry < _UNRANKED << rank_shift, merged).otherwise(entries)

    def extract_token_ids(entries: Column) -> Column:
        return transform(
            F.slice(entries, 2, F.size(entries) - 2),
            lambda x: x.bitwiseAND(_UNRANKED).cast("int"),
        )

    def lookup_byte_id(pos: Column) -> Column:
        byte_id = ranks.of_bytes[crc32(substring(word, pos, 1)) % _BYTE_SLOTS]
        return when(pos > 0, byte_id).otherwise(lit(_UNRANKED).cast("long"))

    initial = _let(
        transform(sequence(lit(0), length(word) + 1), lookup_byte_id), init_entries
    ).cast("array<long>")
    iterations = array_repeat(lit(0), length(word) - 1)
    return aggregate(iterations, initial, merge_best_pair, extract_token_ids)


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word like `_encode_word` but in O(n log n), using a heap of pairs and a linked list of token offsets."""
    if word in ranks:
        return [ranks[word]]
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap = []

    def push_pair(mid: int) -> None:
        if (
            0 < mid < len(word)
            and (pair := word[start_by_end[mid] : end_by_start[mid]]) in ranks
        ):
            heapq.heappush(
                heap, (ranks[pair], start_by_end[mid], mid, end_by_start[mid])
            )

    for mid in range(1, len(word)):
        push_pair(mid)
    while heap:
        _, start, mid, end = heapq.heappop(heap)
        if end_by_start.get(start) == mid and end_by_start.get(mid) == end:
            end_by_start[start], start_by_end[end] = end_by_start.pop(mid), start
            push_pair(start)
            push_pair(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once in `body`. Spark does not eliminate common subexpressions inside lambdas.

    Aggregating over an empty array is the cheapest way to bind it, since `transform` would copy the result.
    """
    return aggregate(array(), value, lambda acc, _: acc, body)


@lru_cache(maxsize=8)
def _create_session_constant(
    spark: SparkSession, json_text: str, schema: str
) -> Column:
    """Store a large literal in a session variable and return a column that references it.

    The optimizer inlines the variable's value into the plan in binary form. A regular literal would be printed in
    full in every plan description, adding megabytes each time.
    """
    name = f"session.constant_{uuid.uuid4().hex}"
    spark.sql(f"DECLARE VARIABLE {name} {schema}")
    json_schema = schema.replace("map<long", "map<string")
    spark.sql(
        f"SET VARIABLE {name} = cast(from_json(:text, '{json_schema}') AS {schema})",
        {"text": json_text},
    )
    return expr(name)


def _build_rank_map(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Build the rank lookups: `of_bytes` keyed by CRC-32, `of_words` by CRC-32 and hex, and `of_pairs` by token ids.

    The struct is wrapped in a single-element array because plan descriptions would print a bare struct in full.
    """
    ranks = vocabulary.ranks
    byte_ranks = [_UNRANKED] * _BYTE_SLOTS
    word_ranks, pair_ranks = ([{} for _ in range(RANK_BUCKETS)] for _ in range(2))
    for token, rank in ranks.items():
        word_ranks[zlib.crc32(token) % RANK_BUCKETS][token.hex().upper()] = rank
        if len(token) == 1:
            byte_ranks[zlib.crc32(token) % _BYTE_SLOTS] = rank
        for split in range(1, len(token)):
            if token[:split] in ranks and token[split:] in ranks:
                left = ranks[token[:split]]
                right = ranks[token[split:]]
                pair_ranks[(left << _BUCKET_SHIFT ^ right) % RANK_BUCKETS][
                    left << _RANK_BITS | right
                ] = rank
    ranks_json = json.dumps(
        [{"of_bytes": byte_ranks, "of_words": word_ranks, "of_pairs": pair_ranks}],
        separators=(",", ":"),
    )
    schema = "struct<of_bytes: array<long>, of_words: array<map<string, int>>, of_pairs: array<map<long, long>>>"
    return _create_session_constant(spark, ranks_json, f"array<{schema}>")


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        parquet.write_table(pa.table(batch).sort_by("word"), sink, compression="zstd")
        yield pa.record_batch({"part": [sink.getvalue().to_pybytes()]})


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for window in iter_text_windows(batches, COUNT_WINDOW_BYTES):
        counts = pa.chunked_array(
            [split_words(texts)[0] for texts in window]
        ).value_counts()
        yield pa.record_batch(counts.flatten(), ["word", "uses"])


def _frequent_words(
    documents: DataFrame, rank_map: Column, max_words: int
) -> list[bytes]:
    """Encode the words with the most repeated bytes, up to the lexicon limits, and collect them as Parquet parts."""
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(col("text").cast("string"))
    word_tiers = materialize(
        texts.mapInArrow(_count_words, "word binary, uses long")
        .filter(octet_length("word").between(1, MAX_FOLD_WORD_BYTES))
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter(col("uses") > 1)
        .select(
            "word",
            floor(8 * log2((col("uses") - 1) * octet_length("word"))).alias("tier"),
        )
    )
    tiers = sorted(
        word_tiers.groupBy("tier")
        .agg(count("*"), F.sum(octet_length("word")))
        .collect(),
        reverse=True,
    )
    cumulative_sizes = np.cumsum([tier[1:] for tier in tiers], axis=0)
    top_tiers = [
        tier["tier"]
        for tier, size in zip(tiers, cumulative_sizes)
        if all(size <= (max_words, MAX_LEXICON_BYTES))
    ]
    ids = _encode_word(col("word"), rank_map)
    frequent_words = word_tiers.filter(col("tier").isin(top_tiers))
    repartitioned = frequent_words.repartition(
        documents.sparkSession.sparkContext.defaultParallelism
    )
    parts = repartitioned.select("word", ids.alias("ids")).mapInArrow(
        _compress_batches, "part binary"
    )
    return [bytes(row.part) for row in parts.collect()]


def _hash_words(words: pa.Array, batch_size: int = 1 << 16) -> np.ndarray:
    """Hash words from the Arrow buffer. An empty word's hash is arbitrary; the lookup's equality check handles this."""

    def hash_batch(batch: pa.Array) -> np.ndarray:
        _, offsets, data = batch.buffers()
        offsets = np.frombuffer(offsets, np.int32)[batch.offset :][
            : len(batch) + 1
        ].astype(np.int64)
        buffer = TextBytes(
            bytes(data[offsets[0] : offsets[-1]]) + b"\n", offsets - offsets[0]
        )
        starts = buffer.offsets[:-1]
        return buffer.hashes(starts, np.maximum(buffer.offsets[1:], starts + 1))

    batch_hashes = (
        hash_batch(words.slice(start, batch_size))
        for start in range(0, len(words), batch_size)
    )
    return np.concatenate([np.empty(0, np.uint64), *batch_hashes]).view(np.int64)


class _Lexicon:
    """Word-to-token-ids lookup. Each task lazily indexes the broadcast table on first use."""

    def __init__(self, frequent_words: Broadcast, ranks: Broadcast):
        self._frequent_words = frequent_words
        self._ranks = ranks

    def stretches(self, texts: pa.Array) -> pa.Array:
        """Split each text into segments of `known` ids followed by one `unknown` word. An empty word ends each text."""
        words, text_offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._known_ids(dict_encoded.dictionary).take(dict_encoded.indices)

        unknown_idx = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
        known = pa.ListArray.from_arrays(
            np.append(0, ids.offsets.to_numpy()[unknown_idx]).astype(np.int32),
            ids.values,
        )
        segments = pa.StructArray.from_arrays(
            [known, words.take(unknown_idx)], ["known", "unknown"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(unknown_idx, text_offsets).astype(np.int32), segments
        )

    @cached_property
    def _index(self) -> tuple[pa.Array, pa.Array, HashTable]:
        """The words, their token ids, and a table from word hash to 1-based row number."""
        words, ids = map(self._column, _LEXICON_SCHEMA)
        rows_by_hash = HashTable(
            _hash_words(words), np.arange(1, len(words) + 1, dtype=np.int32)
        )
        release_memory()
        return words, ids, rows_by_hash

    def _column(self, field: pa.Field) -> pa.Array:
        files = (
            parquet.ParquetFile(pa.BufferReader(part))
            for part in self._frequent_words.value
        )
        parts = [
            chunk
            for file in files
            for chunk in file.read([field.name], use_threads=False)[0].chunks
        ]
        return pa.chunked_array(
            [part.cast(field.type) for part in parts], field.type
        ).combine_chunks()

    def _known_ids(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for the distinct words that are in the lexicon or too long for the fold, otherwise null."""
        lexicon_words, lexicon_ids, rows_by_hash = self._index
        # Look up hashes in sorted order for cache locality between consecutive binary searches.
        hashes, inverse = np.unique(_hash_words(words), return_inverse=True)
        row_numbers = rows_by_hash.get(hashes)[inverse]
        slots = pa.array(row_numbers - 1, mask=row_numbers == 0)
        ids = lexicon_ids.take(
            pc.if_else(pc.equal(lexicon_words.take(slots), words), slots, None)
        )

        long_word_idx = np.flatnonzero(
            pc.binary_length(words).to_numpy() > MAX_FOLD_WORD_BYTES
        )
        long_word_ids = [
            merge_long_word(word, self._ranks.value)
            for word in words.take(long_word_idx).to_pylist()
        ]
        take_idx = np.arange(len(words))
        take_idx[long_word_idx] = len(words) + np.arange(len(long_word_idx))
        return pa.concat_arrays([ids, pa.array(long_word_ids, ids.type)]).take(take_idx)

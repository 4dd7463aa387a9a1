"""Score document quality with a linear-chain conditional random field (CRF) that labels each line good or bad.

Each line is represented by its own surface features and those of the adjacent lines. Forward-backward gives each
line's probability of being good, and the document score is their mean, weighted by line length. Training only needs
document-level labels: each document is a separate chain whose line labels are latent.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from adfunnel.llm.arrays import (
    ALPHANUMERIC,
    NON_SPACE,
    TextBytes,
    build_byte_class_table,
    chunks,
    extend_hash,
    map_texts,
    lengths_to_offsets,
    positions_within_runs,
)
from adfunnel.llm.chain_field import ChainField, Chains, fit_chain_crf
from adfunnel.llm.training import SampleSize, collect_bounded_sample

SAMPLE_SIZE = SampleSize(rows=6_000, bytes=12_000_000)
MAX_SAMPLE_LINES = 100_000

_RATIO_BIN_EDGES = (0.001, 0.02, 0.05, 0.1, 0.2, 0.35, 0.6)
# Bin edges for each line-level feature. Every bin becomes an indicator feature in the CRF.
FEATURE_BIN_EDGES = {
    "bytes": (1, 8, 20, 50, 120, 300, 1000),
    "document_bytes": (1, 30, 60, 120, 250, 500, 1500),
    "word_length": (2, 3, 4, 6, 8, 11, 16),
    "capitals": _RATIO_BIN_EDGES,
    "digits": _RATIO_BIN_EDGES,
    "punctuation": _RATIO_BIN_EDGES,
    "symbols": _RATIO_BIN_EDGES,
    "short_words": _RATIO_BIN_EDGES,
    "doubled_words": _RATIO_BIN_EDGES,
    "repeated_phrases": _RATIO_BIN_EDGES,
    "starts_with_capital": (0.5,),
    "ends_sentence": (0.5,),
}
_BIN_OFFSETS = lengths_to_offsets(
    [len(edges) + 1 for edges in FEATURE_BIN_EDGES.values()]
)
_FEATURE_OFFSETS = dict(zip(FEATURE_BIN_EDGES, _BIN_OFFSETS.tolist()))

_PUNCTUATION = b".,;:'\"()-"
_BYTE_CLASSES = {
    "capitals": build_byte_class_table(bytes.isupper),
    "digits": build_byte_class_table(bytes.isdigit),
    "punctuation": build_byte_class_table(lambda byte: byte in _PUNCTUATION),
    "symbols": build_byte_class_table(
        lambda byte: byte in string.punctuation.encode() and byte not in _PUNCTUATION
    ),
}


@dataclass(frozen=True)
class QualityModel:
    """Linear-chain CRF quality model in which label 1 marks a good line."""

    field: ChainField

    def assess(self, text: Column) -> Column:
        """Return a struct of the full text's `score` (0 to 1) and its `line_scores`, one per non-blank line.

        Null, empty and blank texts have no lines and score 0. Duplicate rows get the same score, and empty input
        produces empty output.
        """
        return map_texts(
            text, self.assessments, "score double, line_scores array<double>"
        )

    def assessments(self, texts: pa.Array) -> pa.Array:
        """Score an in-memory Arrow array of texts, as described in `assess`."""
        bins, line_lengths, line_counts = _extract_line_features(texts)
        chains = _build_chains(bins, line_lengths, line_counts)
        line_probs = self.field.marginals(chains)
        text_indices = np.repeat(np.arange(len(texts)), line_counts)
        scores = np.clip(
            np.bincount(text_indices, line_probs * chains.weights, len(texts)), 0.0, 1.0
        )
        line_scores = pa.ListArray.from_arrays(
            lengths_to_offsets(line_counts).astype(np.int32), line_probs
        )
        return pa.StructArray.from_arrays(
            [scores, line_scores], ["score", "line_scores"]
        )


def fit(
    examples_df: DataFrame,
    sample_size: SampleSize = SAMPLE_SIZE,
    max_lines: int = MAX_SAMPLE_LINES,
    l2: float = 0.3,
    steps: int = 60,
) -> QualityModel:
    """Train on a sample of `text` and `label` (1 for good, otherwise 0), capped by `sample_size` and `max_lines`.

    Other columns are ignored, rows are deduplicated, and rows with no label or no non-blank lines are dropped. With no
    training examples, every line scores 0.5.
    """
    sample = collect_bounded_sample(examples_df, sample_size)
    chunk_features = [
        _extract_line_features(chunk)
        for chunk in chunks(sample["text"].combine_chunks())
    ]
    bins, line_lengths, line_counts = (
        np.concatenate(parts) for parts in zip(*chunk_features)
    )
    # If the sample exceeds the line limit, drop the documents with the most lines first.
    sort_order = np.argsort(line_counts, kind="stable")
    doc_mask = np.empty(len(line_counts), bool)
    doc_mask[sort_order] = np.cumsum(line_counts[sort_order]) <= max_lines
    doc_mask &= line_counts > 0
    line_mask = np.repeat(doc_mask, line_counts)
    labels = sample["label"].to_numpy()[doc_mask]
    chains = _build_chains(
        np.asfortranarray(bins[line_mask]),
        line_lengths[line_mask],
        line_counts[doc_mask],
    )
    return QualityModel(fit_chain_crf(chains, labels, _BIN_OFFSETS[-1], l2, steps))


def _build_chains(
    bins: np.ndarray, line_lengths: np.ndarray, lines_per_text: np.ndarray
) -> Chains:
    """Build one chain per non-blank text, weighting each line by its fraction of the text's total line length."""
    total_lengths = np.diff(
        lengths_to_offsets(line_lengths)[lengths_to_offsets(lines_per_text)]
    )
    return Chains(
        bins,
        positions_within_runs(lines_per_text) == 0,
        line_lengths / np.repeat(total_lengths, lines_per_text),
    )


def _extract_line_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the binned features and length of each non-blank line, and the number of such lines per text."""
    buffer = TextBytes.of(texts)
    starts, ends = _find_line_spans(buffer)
    bins = [
        (np.digitize(values, FEATURE_BIN_EDGES[name]) + _FEATURE_OFFSETS[name]).astype(
            np.uint8
        )
        for name, values in _iter_line_features(buffer, starts, ends)
    ]
    return np.stack(bins).T, ends - starts, buffer.per_text(starts)


def _iter_line_features(
    buffer: TextBytes, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each feature's name and per-line values, one feature at a time to save memory."""
    line_lengths = ends - starts

    def count_per_line(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(positions, ends) - np.searchsorted(positions, starts)

    yield "bytes", line_lengths
    yield "document_bytes", np.repeat(
        np.diff(buffer.offsets) - 1, buffer.per_text(starts)
    )
    yield "starts_with_capital", buffer.translated(_BYTE_CLASSES["capitals"])[starts]
    yield "ends_sentence", np.isin(
        np.frombuffer(buffer.data, np.uint8)[ends - 1], list(b'.?!"')
    )
    for name, table in _BYTE_CLASSES.items():
        yield name, count_per_line(
            np.flatnonzero(buffer.translated(table).view(bool))
        ) / line_lengths

    word_starts, word_ends = buffer.runs(ALPHANUMERIC)
    is_doubled, is_repeated = _find_repetitions(
        buffer.hashes(word_starts, word_ends), buffer.per_text(word_starts)
    )
    word_counts = np.maximum(count_per_line(word_starts), 1)
    word_offsets = lengths_to_offsets(word_ends - word_starts)
    word_bytes = (
        word_offsets[np.searchsorted(word_starts, ends)]
        - word_offsets[np.searchsorted(word_starts, starts)]
    )
    yield "word_length", word_bytes / word_counts
    yield "short_words", count_per_line(
        word_starts[word_ends - word_starts <= 3]
    ) / word_counts
    yield "doubled_words", count_per_line(word_starts[is_doubled]) / word_counts
    yield "repeated_phrases", count_per_line(word_starts[is_repeated]) / word_counts


def _find_line_spans(buffer: TextBytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of non-blank lines, excluding leading and trailing whitespace."""
    starts, ends = buffer.runs(NON_SPACE)
    runs_before_newline = np.searchsorted(
        starts, np.flatnonzero(np.frombuffer(buffer.data, np.uint8) == ord("\n"))
    )
    bounds = np.unique(np.append(0, runs_before_newline))
    return starts[bounds[:-1]], ends[bounds[1:] - 1]


def _find_repetitions(
    word_hashes: np.ndarray, words_per_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of words that equal the previous word and of words that end a trigram repeated within their text."""
    word_hashes = extend_hash(
        np.repeat(np.arange(len(words_per_text), dtype=np.uint64), words_per_text),
        word_hashes,
    )
    positions = positions_within_runs(words_per_text)
    trigram_hashes = extend_hash(
        extend_hash(np.roll(word_hashes, 2), np.roll(word_hashes, 1)), word_hashes
    )
    sort_order = np.argsort(trigram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(trigram_hashes[sort_order]) == 0)
    is_repeated = np.zeros(len(word_hashes), bool)
    is_repeated[sort_order[duplicate_indices]] = is_repeated[
        sort_order[duplicate_indices + 1]
    ] = True
    return (word_hashes == np.roll(word_hashes, 1)) & (positions >= 1), is_repeated & (
        positions >= 2
    )

"""Pre-tokenizer for byte-pair encoding: splits texts into words, whose boundaries merges never cross.

The words are the matches of `SPLIT_PATTERN`. They are found with vectorised comparisons of adjacent character
classes over a whole chunk, which is about ten times faster than running the regex.
"""

import numpy as np
import pyarrow as pa
import regex

from adfunnel.llm.arrays import TextBytes

# The GPT-2 pre-tokenization pattern, and the contraction suffixes that it attaches to an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_CHAR_CLASS_PATTERN = r"(\p{L})|(\p{N})|(\s)|(.)"
_WHITE_SPACE, _END_OF_TEXT = 3, 5


def _classify_char(character: str) -> int:
    return regex.match(_CHAR_CLASS_PATTERN, character).lastindex


_ASCII_CLASSES = bytes(_classify_char(chr(value)) for value in range(128)) + bytes(128)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words as a binary array, with an empty word terminating each text, and each text's offset into it."""
    buffer = TextBytes.of(texts)
    data = np.frombuffer(buffer.data + bytes(2), np.uint8)
    classes = _classify_bytes(buffer)
    is_start = np.ones(len(classes) + 1, bool)
    is_start[1:-1] = classes[1:] != classes[:-1]
    is_start[buffer.offsets] = True

    # The last whitespace character before a word is split off on its own, or prefixes that word if it is a plain space.
    last_whitespace = np.flatnonzero(
        (classes[:-1] == _WHITE_SPACE) & is_start[1:-1] & (classes[1:] != _END_OF_TEXT)
    )
    is_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation_byte := data[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation_byte
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data[:-1] == ord("'")) & is_start)
    for suffix in CONTRACTIONS:
        matches = apostrophes[
            np.all(
                [data[apostrophes + i] == byte for i, byte in enumerate(suffix, 1)],
                axis=0,
            )
        ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    # Removing the newline after each text leaves the empty terminator word in its place.
    word_offsets = np.flatnonzero(is_start)
    text_offsets = np.searchsorted(word_offsets, buffer.offsets)
    word_offsets -= np.repeat(
        np.arange(len(text_offsets)), np.diff(text_offsets, append=len(word_offsets))
    )
    content = np.delete(data, buffer.offsets[1:] - 1)
    buffers = [None, pa.py_buffer(word_offsets.astype(np.int32)), pa.py_buffer(content)]
    return (
        pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers),
        text_offsets,
    )


def _classify_bytes(buffer: TextBytes) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    classes = buffer.translated(_ASCII_CLASSES).copy()
    non_ascii = np.flatnonzero(classes == 0)
    characters = np.frombuffer(buffer.data, np.uint8)[non_ascii].tobytes().decode()
    codes, inverse = np.unique(
        np.frombuffer(characters.encode("utf-32-le"), "<u4"), return_inverse=True
    )
    char_info = np.array(
        [(_classify_char(chr(code)), len(chr(code).encode())) for code in codes],
        np.uint8,
    ).reshape(-1, 2)
    classes[non_ascii] = np.repeat(*char_info[inverse].T)
    classes[buffer.offsets[1:] - 1] = _END_OF_TEXT
    return classes

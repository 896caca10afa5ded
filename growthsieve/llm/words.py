"""Vectorized word splitting and shingling for batches of texts, using flat arrays.

A *bounds* array holds the offsets that split a flat array into runs: run ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
Words and shingles are identified by 64-bit hashes, so two distinct ones collide with probability 2^-64.
"""

import unicodedata
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

# Lookup tables that mark which bytes are part of a word. All bytes of non-ASCII characters are.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
ALPHABETIC = bytes(byte > 127 or bytes([byte]).isalpha() for byte in range(256))
# Unicode character name prefixes of the scripts that are written without spaces between words.
_UNSPACED_SCRIPTS = (
    "CJK",
    "IDEOGRAPHIC",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:starts[i] + lengths[i]]``; ``bounds`` groups the words by text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a signed 64-bit hash of each word, computed over all of its bytes."""
        hashes = mix64(
            mix64(read_bytes(self.data, self.starts, self.lengths))
            + self.lengths.view(np.uint64)
        )
        long_words = np.flatnonzero(self.lengths > 8)
        num_extra_blocks = (self.lengths[long_words] - 1) // 8
        run_idx, block_idx = expand_runs(num_extra_blocks)
        word_idx = long_words[run_idx]
        offsets = 8 * (block_idx + 1)
        blocks = read_bytes(
            self.data, self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        block_hashes = mix64(mix64(blocks) + offsets.view(np.uint64) * _GOLDEN)
        hashes[long_words] += np.add.reduceat(
            block_hashes, sizes_to_bounds(num_extra_blocks)[:-1]
        )
        return hashes.view(np.int64)


def split_words(texts: pa.Array, word_bytes: bytes = NON_SPACE) -> Words:
    """Split non-null texts into maximal runs of ``word_bytes``, lowercasing ASCII letters."""
    data, text_starts = _concat_texts(texts)
    starts, lengths = _find_runs(np.frombuffer(data.translate(word_bytes), bool))
    return Words(data, starts, lengths, np.searchsorted(starts, text_starts))


def split_unicode_words(texts: pa.Array) -> Words:
    """Split texts into runs of letters, marks and digits of any script, lowercasing ASCII letters.

    In scripts that are written without spaces, each character is a word.
    """
    data, text_starts = _concat_texts(texts)
    byte_values = np.frombuffer(data, np.uint8)
    in_word = np.frombuffer(data.translate(ALPHANUMERIC), bool).copy()
    char_starts = np.flatnonzero(byte_values >= 0xC0)
    char_sizes = (
        2 + (byte_values[char_starts] >= 0xE0) + (byte_values[char_starts] >= 0xF0)
    )
    codes, uniques = pd.factorize(read_bytes(data, char_starts, char_sizes))
    chars = [
        int(packed).to_bytes(4, "little").decode(errors="replace")[0]
        for packed in uniques
    ]
    is_separator = np.array(
        [unicodedata.category(char)[0] not in "LMN" for char in chars], bool
    )[codes]
    is_unspaced = np.array(
        [unicodedata.name(char, "").startswith(_UNSPACED_SCRIPTS) for char in chars],
        bool,
    )[codes]
    in_word[
        ranges(
            char_starts[is_separator | is_unspaced],
            char_sizes[is_separator | is_unspaced],
        )
    ] = False
    (starts, lengths), is_char_word = _find_runs(in_word), is_unspaced & ~is_separator
    insert_at = np.searchsorted(starts, char_starts[is_char_word])
    starts = np.insert(starts, insert_at, char_starts[is_char_word])
    lengths = np.insert(lengths, insert_at, char_sizes[is_char_word])
    return Words(data, starts, lengths, np.searchsorted(starts, text_starts))


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return b" ".join([b"", *encoded, b" " * 8]).lower(), sizes_to_bounds(
        [len(text) + 1 for text in encoded]
    )


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(mask[1:] != mask[:-1])
    return edges[::2] + 1, edges[1::2] - edges[::2]


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of ``width`` consecutive words, in text order, and their bounds.

    A text with fewer words has a single shingle containing all of them. A text with no words has no shingles.
    """
    word_counts = np.diff(words.bounds)
    padded = np.insert(
        words.hashes().view(np.uint64), np.repeat(words.bounds[1:], width - 1), 0
    )
    num_windows = max(len(padded) - width + 1, 0)
    window_hashes = padded[:num_windows].copy()
    for shift in range(1, width):
        window_hashes *= _GOLDEN
        window_hashes += padded[shift : shift + num_windows]
    sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return mix64(
        window_hashes[ranges(sizes_to_bounds(word_counts + width - 1)[:-1], sizes)]
    ).view(np.int64), sizes_to_bounds(sizes)


def unique_per_run(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of each run in ascending order, and their bounds."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return values[unique_idx], np.searchsorted(unique_idx, bounds)


def sizes_to_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the bounds of consecutive runs with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within its run, given the run sizes."""
    return np.repeat(np.arange(len(sizes)), sizes), ranges(0, sizes)


def pack_binary_runs(values: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Pack each run into one Arrow binary value without copying the data."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def unpack_binary_runs(
    runs: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into values and bounds; the inverse of :func:`pack_binary_runs`."""
    runs = runs.cast(pa.large_binary())
    itemsize = np.dtype(dtype).itemsize
    _, offsets, data = runs.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(runs) + 1, 8 * runs.offset)
    bounds = (offsets - offsets[0]) // itemsize
    return np.frombuffer(data or b"", dtype, bounds[-1], offsets[0]), bounds


def read_bytes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each start as a little-endian uint64. ``data`` must end in eight bytes of padding."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values

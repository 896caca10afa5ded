"""Byte-level BPE: encoding by backtracking over longest matches, and decoding through an offset table.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*, that is,
applying BPE to just the pair's bytes yields the same two tokens. Merges therefore never need to be replayed: the
encoder takes the longest token that an Aho-Corasick automaton matches at each position, falls back to shorter
tokens while the pair is incompatible, and backtracks when none is left. Each position is marked as a dead end at
most once, so encoding runs in linear time.

Encoding and decoding are both narrow transformations. The vocabulary, whose size is bounded by the tokenizer file,
is broadcast.
"""

import json
import math
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from pyspark.sql.types import StructType
from tokenizers.pre_tokenizers import ByteLevel

from growthsieve.functions import ColumnOrName
from growthsieve.llm.batches import map_chunks, text_or_empty
from growthsieve.llm.words import sizes_to_bounds

DEFAULT_BPE_FILE = "byte_bpe_50k.json"
# Possible leading bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_MAX_CACHE_ENTRIES = 1 << 20
_NO_TOKEN = -1


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for one tokenizer. Lists are indexed by token id."""

    spellings: list[bytes]
    specials: dict[bytes, int]
    merge_ranks: dict[tuple[int, int], int]
    # The (rank, left token, right token) of the merge that produces each token; single bytes have rank -1.
    origins: list[tuple[int, int, int]]
    # For each token, the longest token that is a proper prefix of it.
    shorter: list[int]
    # Matches every token, reversed, in bytes decoded as Latin-1.
    automaton: ahocorasick.Automaton


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a byte-level BPE file in the ``tokenizers`` format, defaulting to the one in ``$TOKENIZER_DIR``.

    Settings that would change the encoding, such as a normalizer, raise ``ValueError``. Truncation and padding
    are never applied.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_BPE_FILE),
        encoding="utf-8",
    ) as file:
        settings = json.load(file)
    _validate_byte_level_settings(settings)
    token_to_id = settings["model"]["vocab"]
    special_tokens = {
        token["content"].encode(): token["id"] for token in settings["added_tokens"]
    }
    id_to_bytes = [b""] * (max(*token_to_id.values(), *special_tokens.values()) + 1)
    id_to_merge = [(_NO_TOKEN, _NO_TOKEN, _NO_TOKEN)] * len(id_to_bytes)
    for char, byte in _build_char_to_byte_map().items():
        id_to_bytes[token_to_id[char]] = bytes([byte])
    merge_ranks = {}
    for rank, merge in enumerate(settings["model"]["merges"]):
        pair = merge.split(" ") if isinstance(merge, str) else merge
        left, right, token = (
            token_to_id[pair[0]],
            token_to_id[pair[1]],
            token_to_id["".join(pair)],
        )
        if id_to_bytes[token] or not (id_to_bytes[left] and id_to_bytes[right]):
            raise ValueError(
                f"merge {rank} does not make a new token out of earlier ones"
            )
        merge_ranks[left, right] = rank
        id_to_bytes[token], id_to_merge[token] = id_to_bytes[left] + id_to_bytes[
            right
        ], (rank, left, right)

    bytes_to_id = {
        token_bytes: token
        for token, token_bytes in enumerate(id_to_bytes)
        if token_bytes
    }
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    longest_prefix = [_NO_TOKEN] * len(id_to_bytes)
    for token_bytes, token in bytes_to_id.items():
        automaton.add_word(token_bytes[::-1].decode("latin-1"), token)
        prefixes = (token_bytes[:end] for end in range(len(token_bytes) - 1, 0, -1))
        longest_prefix[token] = next(
            (bytes_to_id[prefix] for prefix in prefixes if prefix in bytes_to_id),
            _NO_TOKEN,
        )
    automaton.make_automaton()
    for token_bytes, token in special_tokens.items():
        id_to_bytes[token] = token_bytes
    return Vocabulary(
        id_to_bytes, special_tokens, merge_ranks, id_to_merge, longest_prefix, automaton
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[ColumnOrName] = ("doc_id",)
) -> DataFrame:
    """Tokenize each text in full, returning the ``keep`` columns and ``token_ids``.

    Null or empty text yields no tokens. No special tokens are added, but any that appear in the text are encoded
    as their ids. Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    schema = "token_ids array<int>"
    return _apply_codec(
        docs,
        vocabulary,
        keep,
        text_or_empty(),
        schema,
        lambda codec, texts: [codec.encode(texts)],
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, keep: Sequence[ColumnOrName] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids``, returning the ``keep`` columns and ``text``.

    Null and unknown ids are skipped, a null array is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """
    ids = coalesce(col("token_ids"), F.array()).cast("array<int>")
    return _apply_codec(
        df,
        vocabulary,
        keep,
        ids,
        "text string",
        lambda codec, id_lists: [codec.decode(id_lists)],
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[ColumnOrName] = ("doc_id",)
) -> DataFrame:
    """Run :func:`encode` and decode the resulting ids into a ``decoded`` column in the same pass."""

    def encode_and_decode(codec: Codec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return _apply_codec(
        docs,
        vocabulary,
        keep,
        text_or_empty(),
        "token_ids array<int>, decoded string",
        encode_and_decode,
    )


class Codec:
    """Per-task encoder and decoder with bounded caches of encoded text segments and token pair compatibility."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._lengths = [len(token_bytes) for token_bytes in vocabulary.spellings]
        self._offset_table = pa.array([*vocabulary.spellings, b""], pa.large_binary())
        # Which characters count as letters depends on the Unicode version, so use the format's own pre-tokenizer.
        self._splitter = ByteLevel(add_prefix_space=False)
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self._specials = re.compile(
            b"(%s)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )
        self._stretches: dict[bytes, bytes] = {}
        self._compatible = _PairCompatibilityCache(vocabulary)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids. Each distinct segment between safe split points is encoded once."""
        text_bytes = texts.cast(pa.large_binary()).to_pylist()
        data = b"".join(text_bytes)
        text_bounds = sizes_to_bounds([len(text) for text in text_bytes])
        split_points = self._safe_cuts(data, text_bounds)
        segments = _to_binary_array(split_points, data).dictionary_encode()
        if len(self._stretches) + len(self._compatible) > _MAX_CACHE_ENTRIES:
            self._stretches.clear()
            self._compatible.clear()
        cache = self._stretches
        packed_ids = [
            cache.get(segment) or self._encode_stretch(segment)
            for segment in segments.dictionary.to_pylist()
        ]
        offsets, ids = _get_buffers(
            pa.array(packed_ids, pa.large_binary()).take(segments.indices)
        )
        id_bounds = offsets[np.searchsorted(split_points, text_bounds)] // 4
        return pa.ListArray.from_arrays(
            id_bounds, np.frombuffer(ids, np.int32, id_bounds[-1])
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode lists of token ids with a single gather from the offset table, split at the list boundaries."""
        empty_id = len(self._offset_table) - 1
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        offsets, data = _get_buffers(
            self._offset_table.take(
                np.where((ids >= 0) & (ids < empty_id), ids, empty_id)
            )
        )
        text_bytes = _to_binary_array(
            offsets[sizes_to_bounds(id_lists.value_lengths().to_numpy())], data
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def _safe_cuts(self, data: bytes, text_bounds: np.ndarray) -> np.ndarray:
        """Return offsets that start a pre-token in any context: a space before a word, or the end of a word."""
        codes = np.frombuffer(data, np.uint8)
        is_letter = (codes | 0x20) - np.uint8(ord("a")) < 26
        is_non_space = np.frombuffer(
            data.translate(
                bytes(byte not in _WHITESPACE_LEAD_BYTES for byte in range(256))
            ),
            bool,
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = (codes[:-1] == ord(" ")) & is_non_space[1:]
        # Don't split at a trailing space: the byte after it belongs to the next text.
        is_split[text_bounds - 1] = False
        is_split[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (codes[1:] < 0x80)
        for start, end in pairwise(text_bounds.tolist()):
            for match in self._specials.finditer(data, start, end):
                is_split[max(match.start() - 1, 0) : match.end()] = False
        is_split[text_bounds] = True
        return np.flatnonzero(is_split)

    def _encode_stretch(self, segment: bytes) -> bytes:
        if segment.removeprefix(b" ").decode(errors="replace").isalpha():
            ids = self._backtrack(segment)
        else:
            ids = []
            for i, part in enumerate(self._specials.split(segment)):
                if i % 2:
                    ids.append(self._vocabulary.specials[part])
                else:
                    text = part.decode(errors="replace")
                    for _, (start, end) in self._splitter.pre_tokenize_str(text):
                        ids += self._backtrack(text[start:end].encode())
        return self._stretches.setdefault(segment, array("i", ids).tobytes())

    def _backtrack(self, pre_token: bytes) -> list[int]:
        lengths = self._lengths
        longest_prefix = self._vocabulary.shorter
        compatible = self._compatible
        # In the reversed input, tokens with the same start share an end position, and the longest is reported first.
        # Positions therefore count down from the first byte, and -1 marks the end of the input.
        longest_match = dict(
            reversed(
                [*self._vocabulary.automaton.iter(pre_token[::-1].decode("latin-1"))]
            )
        )
        pos = len(pre_token) - 1
        tokens = []
        dead_ends = set()
        token = longest_match[pos]
        while pos >= 0:
            if token == _NO_TOKEN:
                dead_ends.add(pos)
                pos += lengths[tokens[-1]]
                token = longest_prefix[tokens.pop()]
            elif (tokens and not compatible[tokens[-1], token]) or pos - lengths[
                token
            ] in dead_ends:
                token = longest_prefix[token]
            else:
                tokens.append(token)
                pos -= lengths[token]
                token = longest_match.get(pos)
        return tokens


class _PairCompatibilityCache(dict):
    """Cache of whether two tokens are compatible, computed lazily on first lookup."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self._merge_ranks = vocabulary.merge_ranks
        self._origins = vocabulary.origins

    def __missing__(self, pair: tuple[int, int]) -> bool:
        """Undo the merges at the token boundary, latest first, checking that no merge across it takes priority."""
        (left, right), rank_limit = pair, math.inf
        while self._merge_ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_inner = self._origins[left]
            right_rank, right_inner, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_inner
            elif right_rank != _NO_TOKEN:
                # Merges of equal rank apply left to right, so the one across the boundary wins a tie.
                rank_limit, right = right_rank + 1, right_inner
            else:
                return self.setdefault(pair, True)
        return self.setdefault(pair, False)


def _apply_codec(
    df: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[ColumnOrName],
    input_col: Column,
    schema: str,
    convert: Callable[[Codec, pa.Array], list[pa.Array]],
) -> DataFrame:
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vars(vocabulary))
    df = df.select(struct(*keep).alias("kept"), input_col.alias("source"))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        codec = Codec(Vocabulary(**broadcast_vocab.value))
        for batch in batches:
            yield [*batch["kept"].flatten(), *convert(codec, batch["source"])]

    return map_chunks(
        df,
        process_batches,
        StructType([*df.schema["kept"].dataType, *StructType.fromDDL(schema)]),
        "source",
    )


def _validate_byte_level_settings(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    unsupported_options = [
        settings["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in settings["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _build_char_to_byte_map() -> dict[str, int]:
    """Map tokenizer file characters to bytes: visible Latin-1 maps to itself, and other bytes start at U+0100."""
    visible = {
        chr(byte): byte
        for byte in range(256)
        if chr(byte).isprintable() and byte != ord(" ")
    }
    remapped_bytes = (byte for byte in range(256) if chr(byte) not in visible)
    return visible | {chr(0x100 + i): byte for i, byte in enumerate(remapped_bytes)}


def _to_binary_array(offsets: np.ndarray, data: bytes | pa.Buffer) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _get_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, pa.Buffer]:
    _, offsets, data = values.buffers()
    return np.frombuffer(offsets, np.int64, len(values) + 1), data

"""The token ids that the ``tokenizers`` and ``sentencepiece`` libraries give, for many texts at once.

Encoding takes microseconds a word, and a corpus repeats its words. No token of the supported files runs from a visible
character into a following space. So texts are cut there, and each distinct *stretch* of some megabytes is encoded once.
"""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from growthsieve.llm import bpe
from growthsieve.llm.words import pack_binary_runs, sizes_to_bounds, unpack_binary_runs

DEFAULT_SENTENCEPIECE_FILE = "piece_bpe_32k.model"
# How SentencePiece spells a space, and the pattern by which byte-level tokenizers split a text.
_SENTENCEPIECE_SPACE = "▁"
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The parts that share their distinct stretches, and how many of those an encoder is given at once.
_PARTS_PER_GROUP, _AT_ONCE = 16, 4096
# Longer stretches would overflow the stack of tiktoken's pattern matcher.
_MAX_FAST_PATH_BYTES = 1 << 16

# The ids of some texts or stretches, one after another, and their bounds.
EncodedBatch = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer file as it travels to the tasks.

    Attributes:
        spellings: The bytes that each token id stands for.
        leading_space: Whether a space is put before every text that is not empty.
        start: Loads an encoder of stretches, inside a task.
    """

    spellings: pa.LargeBinaryArray
    leading_space: bool
    start: Callable[["Tokenizer"], Callable[[pa.Array], EncodedBatch]]

    @property
    def id_type(self) -> np.dtype:
        """The narrowest little-endian unsigned type that holds every id."""
        return np.dtype("<u2" if len(self.spellings) <= 1 << 16 else "<u4")

    def byte_lengths(self) -> np.ndarray:
        """The length of each token's spelling."""
        return pc.binary_length(self.spellings).to_numpy().astype(np.int32)

    def as_read(self, texts: pa.Array) -> pa.Array:
        """The bytes that the tokens of these texts should spell."""
        texts = texts.cast(pa.binary())
        if self.leading_space:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, b""), b"", b" "), texts, b""
            )
        return texts.cast(pa.large_binary())


def encode_batches(parts: Iterable[pa.RecordBatch], *by: Tokenizer) -> Iterator[tuple]:
    """Each of a task's parts, followed by its column ``text``, which has no nulls, as encoded ``by`` each tokenizer."""
    encoders = [tokenizer.start(tokenizer) for tokenizer in by]
    for group in batched(parts, _PARTS_PER_GROUP):
        yield from zip(
            group, *(_encode_group(group, *each) for each in zip(by, encoders))
        )
    pa.default_memory_pool().release_unused()


def load_byte_level(
    path: str | None = None, leading_space: bool = False, specials_as_text: bool = False
) -> Tokenizer:
    """A plain byte-level BPE file of the ``tokenizers`` format, by default that in ``$TOKENIZER_DIR``.

    A special token spelled out in a text becomes its id, unless ``specials_as_text``. None is added, and truncation
    and padding are never applied. Other kinds of file raise ``ValueError``.

    Most of the work is done by ``tiktoken``, which is several times faster. It merges by the rank of the result
    rather than of the pair, which is the same if every token is its own encoding; that is checked here.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_BPE_FILE)
    vocabulary = bpe.load_vocabulary(path)
    settings = json.dumps(
        json.loads(Path(path).read_bytes()) | {"truncation": None, "padding": None}
    )
    loaded = tokenizers.Tokenizer.from_str(settings)
    special_ids = list(vocabulary.specials.values())
    ordinary = {
        token: spelled
        for spelled, token in loaded.get_vocab().items()
        if token not in special_ids
    }
    if any(b" " in special for special in vocabulary.specials):
        raise ValueError("special tokens with a space are not supported")
    if any(len(loaded.model.tokenize(spelled)) != 1 for spelled in ordinary.values()):
        raise ValueError("some tokens are not their own encoding")
    by_rank = np.array(
        [
            *sorted(ordinary, key=lambda token: (vocabulary.origins[token][0], token)),
            *special_ids,
        ]
    )
    n_ordinary = len(ordinary)

    def start(tokenizer: Tokenizer) -> Callable[[pa.Array], EncodedBatch]:
        ranked = [
            (spelling, rank)
            for rank, spelling in enumerate(
                tokenizer.spellings.take(by_rank).to_pylist()
            )
        ]
        specials = (
            {}
            if specials_as_text
            else {spelling.decode(): rank for spelling, rank in ranked[n_ordinary:]}
        )
        ranks = dict(ranked[:n_ordinary])
        lengths = tokenizer.byte_lengths()
        quick = tiktoken.Encoding(
            "bytes",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=specials,
        )

        @cache
        def sturdy() -> tokenizers.Tokenizer:
            library = tokenizers.Tokenizer.from_str(settings)
            library.encode_special_tokens = specials_as_text
            return library

        def encode_text(text: bytes, longest_stretch: int) -> np.ndarray:
            if longest_stretch > _MAX_FAST_PATH_BYTES:
                return np.array(
                    sturdy()
                    .encode_batch_fast([text.decode()], add_special_tokens=False)[0]
                    .ids
                )
            return by_rank[quick.encode_to_numpy(text.decode(), allowed_special="all")]

        def encode(stretches: pa.Array) -> EncodedBatch:
            # Where two stretches meet at a safe cut, one call can take both.
            data, bounds = unpack_binary_runs(stretches, np.uint8)
            calls = np.flatnonzero(~_is_safe_split_point(data, bounds[:-1]))
            texts = pack_binary_runs(data, bounds[np.append(calls, -1)]).to_pylist()
            found = map(encode_text, texts, np.maximum.reduceat(np.diff(bounds), calls))
            ids = np.concatenate([*found])
            return ids, np.searchsorted(sizes_to_bounds(lengths[ids]), bounds)

        return encode

    return Tokenizer(
        pa.array(vocabulary.spellings, pa.large_binary()), leading_space, start
    )


def load_sentence_piece(path: str | None = None) -> Tokenizer:
    """A SentencePiece model, by default that in ``$TOKENIZER_DIR``. Special tokens in a text are plain text.

    The model must put a space before the text, keep all other spaces and have no piece that spans two words.
    Otherwise ``ValueError`` is raised.
    """
    model = Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_SENTENCEPIECE_FILE)
    ).read_bytes()
    loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
    spellings = [
        (
            bytes([int(piece[1:-1], 16)])
            if loaded.is_byte(token)
            else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
        )
        for token, piece in enumerate(loaded.id_to_piece(list(range(len(loaded)))))
    ]
    keeps_spaces = (
        b"".join(spellings[token] for token in loaded.encode("a  b ")) == b" a  b "
    )
    if not keeps_spaces or any(b" " in spelling.lstrip(b" ") for spelling in spellings):
        raise ValueError(
            "only models that keep every space and split at words are supported"
        )

    def start(tokenizer: Tokenizer) -> Callable[[pa.Array], EncodedBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lone_space = [library.piece_to_id(_SENTENCEPIECE_SPACE)]

        def encode(stretches: pa.Array) -> EncodedBatch:
            # The model itself supplies the space that every stretch begins with.
            words = [stretch[1:] for stretch in stretches.to_pylist()]
            lists = [ids or lone_space for ids in library.encode(words, num_threads=1)]
            return np.fromiter(
                chain.from_iterable(lists), tokenizer.id_type
            ), sizes_to_bounds([*map(len, lists)])

        return encode

    return Tokenizer(pa.array(spellings, pa.large_binary()), True, start)


def _encode_group(
    group: Iterable[pa.RecordBatch],
    tokenizer: Tokenizer,
    encode: Callable[[pa.Array], EncodedBatch],
) -> Iterator[EncodedBatch]:
    numbers, text_bounds, packed = _encode_distinct_segments(group, tokenizer, encode)
    # Arrow would keep the memory of its hash table, beside whatever the caller does with the ids.
    pa.default_memory_pool().release_unused()
    for first, bounds in zip(
        sizes_to_bounds([bounds[-1] for bounds in text_bounds]), text_bounds
    ):
        ids, id_bounds = unpack_binary_runs(
            packed.take(numbers.slice(first, bounds[-1])), tokenizer.id_type
        )
        yield ids, id_bounds[bounds]


def _encode_distinct_segments(
    group: Iterable[pa.RecordBatch],
    tokenizer: Tokenizer,
    encode: Callable[[pa.Array], EncodedBatch],
) -> tuple[pa.Array, tuple[np.ndarray, ...], pa.Array]:
    """The number of every stretch in turn, each part's bounds on them, and by number the packed ids."""
    stretches, text_bounds = zip(
        *(_stretches(tokenizer.as_read(part["text"])) for part in group)
    )
    stretches = pa.chunked_array(stretches).dictionary_encode().combine_chunks()
    slices = (
        stretches.dictionary.slice(first, _AT_ONCE)
        for first in range(0, len(stretches.dictionary), _AT_ONCE)
    )
    packed = [
        pack_binary_runs(ids.astype(tokenizer.id_type), bounds)
        for ids, bounds in map(encode, slices)
    ]
    return (
        stretches.indices,
        text_bounds,
        pa.chunked_array(packed, pa.large_binary()).combine_chunks(),
    )


def _stretches(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut wherever that is safe, and the bounds that group those stretches into texts again."""
    data, text_bounds = unpack_binary_runs(texts, np.uint8)
    spaces = np.flatnonzero(data == ord(" "))
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[spaces[_is_safe_split_point(data, spaces)]] = is_cut[text_bounds] = True
    cuts = np.flatnonzero(is_cut)
    return pack_binary_runs(data, cuts).cast(pa.binary()), np.searchsorted(
        cuts, text_bounds
    )


def _is_safe_split_point(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether a space stands at each place, after a character that is certainly no white space."""
    own, last, second_last, third_last = (
        data.take(places - back, mode="clip") for back in range(4)
    )
    # Outside ASCII, white space begins with the byte C2, E1, E2 or E3, and so does SentencePiece's sign for it.
    doubtful = (last >= 0x80) & (
        (second_last == 0xC2) | (third_last >= 0xE1) & (third_last <= 0xE3)
    )
    return (own == ord(" ")) & (last > ord(" ")) & ~doubtful

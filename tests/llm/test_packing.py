"""Tests that sequence packing follows the sum-of-squares heuristic and that all token IDs round-trip."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from growthsieve.llm import bpe, packing, queries, tokenizing
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_query_plan, generate_text


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizing.load_byte_level()


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_BPE_FILE)
    )
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        0,
    ]


def pack_sizes(sizes, capacity, max_padding=1.0, max_open=10**6):
    stream = (
        packing.Piece(doc_id, size, 0, np.arange(size))
        for doc_id, size in enumerate(sizes)
    )
    return list(packing.pack_pieces(stream, capacity, max_padding, max_open))


def get_window_sizes(windows):
    return sorted(sum(len(piece.ids) for piece in window) for window in windows)


def reference_window_sizes(sizes, capacity):
    """Pack by brute force, recomputing the sum of squares for each existing window and for a new one."""
    levels = []
    for size in sizes:
        candidates = []
        for i, level in enumerate([*levels, 0]):
            new_levels = [*levels[:i], level + size, *levels[i + 1 :]]
            sum_of_squares = sum(
                count**2
                for fill, count in Counter(new_levels).items()
                if fill < capacity
            )
            candidates += [(sum_of_squares, -level, new_levels)] * (
                level + size <= capacity
            )
        levels = min(candidates)[2]
    return sorted(levels)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimises_sum_of_squares(sizes):
    windows = pack_sizes(sizes, 12)
    assert get_window_sizes(windows) == reference_window_sizes(sizes, 12)
    assert sum(map(len, windows)) == len(sizes)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(1, 40), max_size=60),
    st.sampled_from([0, 0.05, 0.3, 1]),
    st.sampled_from([1, 4, 1000]),
)
def test_every_token_is_packed_exactly_once_for_any_window_limits(
    sizes, max_padding, max_open
):
    windows = pack_sizes(sizes, 16, max_padding, max_open)
    pieces = [piece for window in windows for piece in window]
    assert all(0 < fill <= 16 for fill in get_window_sizes(windows)) and all(
        piece.ids[0] == piece.start for piece in pieces
    )
    packed_tokens = sorted(
        (piece.doc_id, token) for piece in pieces for token in piece.ids
    )
    assert packed_tokens == [
        (doc_id, token) for doc_id, size in enumerate(sizes) for token in range(size)
    ]
    if max_open == 1000:
        assert 16 * len(windows) - sum(sizes) <= max(
            15, max_padding * 16 * len(windows) + 1e-9
        )


def test_heuristic_alone_keeps_padding_low_on_long_stream():
    rng = random.Random(0)
    sizes = [rng.randint(1, 100) for _ in range(20_000)]
    assert sum(sizes) > 0.995 * 128 * len(pack_sizes(sizes, 128))


def test_splits_pieces_that_do_not_fit_and_bounds_open_windows():
    stream = (packing.Piece(doc_id, 600, 0, np.arange(600)) for doc_id in range(5000))
    windows = packing.pack_pieces(stream, 1024, 0.01, max_open=500)
    first_window = next(windows)
    assert next(stream).doc_id == 501
    window_sizes = get_window_sizes([first_window, *windows])
    assert sum(window_sizes) >= 0.99 * 1024 * len(window_sizes)


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer, ids_of, capsys):
    rows = [*enumerate([*EDGE_CASE_TEXTS, generate_text(1, 9000), "a<|endoftext|>!"])]
    rows += [(3, "same id"), (3, "same id"), (None, "no id")]
    sequences_df = packing.pack_documents(
        documents(spark, rows), tokenizer, capacity=96, pad_id=7
    )
    assert "Exchange" not in get_query_plan(sequences_df, capsys)
    actual = [
        (piece.doc_id, piece.doc_tokens, piece.start + pos, token)
        for piece in packing.unpack_pieces(sequences_df).collect()
        for pos, token in enumerate(np.frombuffer(piece.token_ids, "<u4").tolist())
    ]
    tokenized_rows = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert Counter(actual) == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized_rows
        for token in enumerate(ids)
    )


@pytest.mark.parametrize(
    ("words", "padding"), [(0, 0), (2, 9), (3, 0), (6, 5), (11, 0)]
)
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, tokenizer, ids_of, words, padding
):
    (sequence,) = packing.pack_documents(
        documents(spark, [" a" * words]), tokenizer, capacity=12, pad_id=7
    ).collect()
    assert (
        np.frombuffer(sequence.token_ids, "<u4").tolist()
        == ids_of(" a" * words) + [7] * padding
    )


def test_packing_is_independent_of_row_order_within_partition(spark, tokenizer):
    rows = [(i % 40, generate_text(i, i % 23)) for i in range(60)]
    input_dfs = (
        documents(spark, ordered_rows).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    forward_df, reversed_df = (
        packing.pack_documents(docs_df, tokenizer, 64) for docs_df in input_dfs
    )
    assert_rows(packing.unpack_pieces(forward_df), packing.unpack_pieces(reversed_df))


def test_query_packs_all_documents_contiguously_with_low_padding(spark, ids_of):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    ids_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in collect_sorted_rows(
            queries.read_corpus_table(spark, data_dir), "doc_id", "text"
        )
    }
    pieces = queries.packed_sequences(spark, data_dir).collect()
    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids.tobytes())
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_offsets[piece.sequence_id]
        sequence_offsets[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(tokens) for doc_id, tokens in ids_by_doc.items()}
    assert max(sequence_offsets.values()) == 1024 and sum(
        sequence_offsets.values()
    ) >= 0.99 * 1024 * len(sequence_offsets)

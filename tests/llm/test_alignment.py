"""Test sparse-matrix token alignment against a reference implementation built on both tokenizer libraries."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from growthsieve.execution import materialize_as_parquet
from growthsieve.llm import alignment, bpe, queries, sparse, tokenizing
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a▁b",
    "<|endoftext|> <s> <0x41>",
    " ",
    "end  ",
    "=" * 301,
    generate_text(1, 3000),
    generate_text(2, 80, "de"),
]
ROWS = [*enumerate(TEXTS), (3, "same id"), (3, "same id"), (None, "no id")]


class ReferenceAlignment:
    """Token-by-token alignment of one text. The byte-level vocabulary represents each byte as one character."""

    def __init__(self, a_tokenizer, b_tokenizer, text):
        a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
        b_ids = b_tokenizer.encode(text or "")
        pieces = [
            (
                bytes.fromhex(piece[3:5])
                if b_tokenizer.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in zip(b_ids, map(b_tokenizer.id_to_piece, b_ids))
        ]
        is_alignable = text and b"".join(pieces) == f" {text}".encode()
        self.a, self.b = (a_encoding.ids, b_ids) if is_alignable else ([], [])
        token_lengths = [
            [len(token) for token in side if is_alignable]
            for side in (a_encoding.tokens, pieces)
        ]
        byte_to_token = [
            [index for index, length in enumerate(side) for _ in range(length)]
            for side in token_lengths
        ]
        self.overlaps = Counter(zip(*byte_to_token, strict=True))
        shared_boundaries = set(accumulate(token_lengths[0])) & set(
            accumulate(token_lengths[1])
        )
        group_ids = accumulate(
            offset in shared_boundaries for offset in range(len(byte_to_token[0]))
        )
        by_group = groupby(zip(group_ids, *byte_to_token), key=lambda entry: entry[0])
        self.groups = [
            [sorted(set(side)) for side in list(zip(*members))[1:]]
            for _, members in by_group
        ]

    def links(self, kind):
        group_weights = {
            (a, b): 1 for a_side, b_side in self.groups for a in a_side for b in b_side
        }
        weights = self.overlaps if kind == "overlap" else group_weights
        return [
            (a, b, self.a[a], self.b[b], weight) for (a, b), weight in weights.items()
        ]

    def spelled(self):
        return ";".join(
            "|".join(
                ",".join(str(ids[index]) for index in side)
                for ids, side in zip((self.a, self.b), group)
            )
            for group in self.groups
        )


def reference_counts(references, kind="overlap"):
    counts = Counter(
        link[2:4] for _, reference in references for link in reference.links(kind)
    )
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return {ids: (count, count == max_counts[ids[1]]) for ids, count in counts.items()}


def reference_support(text, counts):
    link_stats = [counts[link[2:4]] for link in text.links("overlap")]
    return (
        len(link_stats),
        sum(is_best for _, is_best in link_stats),
        sum(count for count, _ in link_stats),
    )


@pytest.fixture(scope="module")
def plainly():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    a_tokenizer = Tokenizer.from_file(str(tokenizer_dir / bpe.DEFAULT_BPE_FILE))
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / tokenizing.DEFAULT_SENTENCEPIECE_FILE)
    )
    return lambda rows: [
        (doc_id, ReferenceAlignment(a_tokenizer, b_tokenizer, text))
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def pair():
    return (
        tokenizing.load_byte_level(leading_space=True, specials_as_text=True),
        tokenizing.load_sentence_piece(),
    )


@pytest.fixture(scope="module")
def aligned(spark, pair):
    return materialize_as_parquet(alignment.align_texts(documents(spark, ROWS), pair))


@pytest.fixture(scope="module")
def expected(plainly):
    return plainly(ROWS)


@pytest.mark.parametrize("shape", [(30, 20, 25), (1, 1, 1), (0, 4, 3), (3, 0, 2)])
def test_sparse_product_matches_dense_product(monkeypatch, shape):
    monkeypatch.setattr(sparse, "_TERMS_PER_BLOCK", 16)
    rng = np.random.default_rng(0)
    left, right = (rng.poisson(0.3, size) for size in (shape[:2], shape[:0:-1]))

    def to_csr(dense):
        rows, columns = (
            np.repeat(index, dense[dense > 0]) for index in np.nonzero(dense)
        )
        return sparse.Csr.counting(rows[::-1], columns[::-1], *dense.shape)

    product = np.zeros((shape[0], shape[2]), np.int64)
    for rows, columns, values in sparse.multiply_in_blocks(
        to_csr(left), to_csr(right).transposed()
    ):
        product[rows, columns] = values
    assert np.array_equal(product, left @ right.T)


def test_groups_match_reference_for_edge_case_texts(aligned, expected):
    actual_df = aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_group_links", "groups"
    )
    sizes = [
        (
            len(reference.a),
            len(reference.b),
            len(reference.groups),
            len(reference.links("group")),
        )
        for _, reference in expected
    ]
    assert_rows(
        actual_df,
        [
            (doc_id, *counts, reference.spelled())
            for (doc_id, reference), counts in zip(expected, sizes)
        ],
    )
    assert [doc_id for doc_id, reference in expected if not reference.a] == [
        0,
        1,
        len(EDGE_CASE_TEXTS),
    ]


@pytest.mark.parametrize("kind", ["overlap", "group"])
def test_links_and_link_counts_match_reference(aligned, expected, pair, kind):
    links = [
        (doc_id, *link)
        for doc_id, reference in expected
        for link in reference.links(kind)
    ]
    assert_rows(alignment.build_token_links(aligned, pair, kind), links)
    counts = [(*ids, *stats) for ids, stats in reference_counts(expected, kind).items()]
    assert_rows(alignment.count_links(aligned, pair, kind), counts)


@pytest.mark.parametrize("head_pairs", [0, 100, 10**6])
def test_link_support_is_independent_of_broadcast_size(
    aligned, expected, pair, head_pairs
):
    counts = reference_counts(expected)
    link_counts_df = materialize_as_parquet(alignment.count_links(aligned, pair))
    support_df = alignment.compute_link_support(
        aligned, pair, link_counts_df, head_pairs=head_pairs
    )
    assert_rows(
        support_df,
        [
            (doc_id, *reference_support(reference, counts))
            for doc_id, reference in expected
        ],
    )


def test_handles_input_with_no_tokens(spark, pair):
    aligned_df = materialize_as_parquet(
        alignment.align_texts(documents(spark, [None, "", "▁"]), pair)
    )
    assert (
        alignment.count_links(aligned_df, pair, "group").isEmpty()
        and alignment.build_token_links(aligned_df, pair).isEmpty()
    )
    support_df = alignment.compute_link_support(
        aligned_df, pair, alignment.count_links(aligned_df, pair)
    )
    assert collect_sorted_rows(support_df) == [(doc_id, 0, 0, 0) for doc_id in range(3)]


def test_rejects_mismatched_leading_space_settings(spark, pair):
    with pytest.raises(ValueError, match="space"):
        alignment.align_texts(
            documents(spark, []), (tokenizing.load_byte_level(), pair[1])
        )


def test_alignment_query_matches_reference(spark, plainly):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    references = plainly(
        collect_sorted_rows(
            queries.read_corpus_table(spark, data_dir), "doc_id", "text"
        )
    )
    counts = reference_counts(references)
    expected = [
        (
            doc_id,
            len(reference.a),
            len(reference.b),
            len(reference.groups),
            *reference_support(reference, counts),
            digest if reference.a else "",
        )
        for doc_id, reference in references
        for digest in [hashlib.sha256(reference.spelled().encode()).hexdigest()]
    ]
    assert_rows(
        queries.tokenizer_alignment(spark, data_dir).drop("n_group_links"), expected
    )

"""Test the backtracking BPE encoder and the decoder against the tokenizers library."""

import json
import os
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from growthsieve.llm import bpe
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)

FRAGMENTS = [
    "a",
    "aa",
    "the",
    "ing",
    "'s",
    "'",
    "ll",
    " ",
    "  ",
    "\n",
    " ",
    "　",
    "\x1c",
    "\x85",
    "0",
    "00",
    ".",
]
FRAGMENTS += ["-", "=", "é", "—", "語", "😀", "<|endoftext|>", "<|", "endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe.Codec(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_BPE_FILE)
    )


def encode_with_library(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5)
)
def test_edge_case_texts_match_library_and_round_trip(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == encode_with_library(library, texts)
    assert codec.decode(ids).to_pylist() == texts


def test_encoding_matches_library_for_every_token_alone_and_paired(
    codec, library, vocabulary
):
    token_bytes = vocabulary.spellings
    texts = [
        (left + right).decode(errors="ignore")
        for left, right in zip(token_bytes, reversed(token_bytes))
    ]
    texts += [token.decode(errors="ignore") for token in token_bytes]
    assert codec.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


def test_pretokenization_matches_library_for_every_character(codec, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    texts = [f"{chr(code_point)}'s\n\n{chr(code_point)}" for code_point in code_points]
    results = zip(
        code_points,
        codec.encode(pa.array(texts)).to_pylist(),
        encode_with_library(library, texts),
    )
    assert [
        hex(code_point)
        for code_point, actual, expected in results
        if actual != expected
    ] == []


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        " " * 5001 + "a",
        "ab" * 20_000,
    ]
    rows = [*enumerate(texts), (3, "same id"), (3, "same id"), (None, "no id")]
    expected = [
        (doc_id, encode_with_library(library, [text or ""])[0], text or "")
        for doc_id, text in rows
    ]
    docs_df = documents(spark, rows)
    assert_rows(bpe.round_trip(docs_df, vocabulary), expected)
    assert_rows(
        bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary),
        [(doc_id, text) for doc_id, _, text in expected],
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, vocabulary, library):
    truncated_ids = encode_with_library(library, ["a語"])[0][:-1]
    rows = [(0, None), (1, [64, None, -1, 10**6, 65]), (2, truncated_ids)]
    decoded = collect_sorted_by_id(
        bpe.decode(
            spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), vocabulary
        )
    )
    assert [row.text for row in decoded] == ["", "ab", library.decode(truncated_ids)]


def test_trailing_spaces_are_encoded_independently_of_next_row(tmp_path):
    tokenizer_config = json.loads(
        (Path(os.environ["TOKENIZER_DIR"]) / bpe.DEFAULT_BPE_FILE).read_bytes()
    )
    tokenizer_config["model"]["vocab"]["ĠĠ"] = 50257
    tokenizer_config["model"]["merges"].append("Ġ Ġ")
    (tmp_path / "spaces.json").write_text(json.dumps(tokenizer_config))
    codec = bpe.Codec(bpe.load_vocabulary(str(tmp_path / "spaces.json")))
    assert codec.encode(pa.array(["a  ", "a"])).to_pylist() == [[64, 50257], [64]]


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )

"""Tests that segment-wise encoding matches the tokenizer libraries' output for whole texts."""

import json
import os
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from growthsieve.llm import bpe, tokenizing
from tests.llm.corpus import generate_text

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
FRAGMENTS = [
    "a",
    "the",
    "ing",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "　",
    " ",
    "\x1c",
    "\x85",
    "0",
    ".",
]
FRAGMENTS += [
    "é",
    "—",
    "語",
    "あ",
    "😀",
    "▁",
    "\x00",
    "\x7f",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
)


def with_cached_encoder(tokenizer):
    encode = tokenizer.start(tokenizer)
    return replace(tokenizer, start=lambda _: encode)


@pytest.fixture(scope="module")
def encoders():
    """Pair each encoder with a reference function that encodes a whole text using the library directly."""
    default_tokenizer, specials_as_text_tokenizer = (
        Tokenizer.from_file(str(TOKENIZER_DIR / bpe.DEFAULT_BPE_FILE)) for _ in range(2)
    )
    specials_as_text_tokenizer.encode_special_tokens = True
    sp_processor = sentencepiece.SentencePieceProcessor(
        model_file=str(TOKENIZER_DIR / tokenizing.DEFAULT_SENTENCEPIECE_FILE)
    )
    leading_space_encoder = tokenizing.load_byte_level(
        leading_space=True, specials_as_text=True
    )
    return [
        (
            with_cached_encoder(tokenizing.load_byte_level()),
            lambda text: default_tokenizer.encode(text).ids,
        ),
        (
            with_cached_encoder(leading_space_encoder),
            lambda text: specials_as_text_tokenizer.encode(text and f" {text}").ids,
        ),
        (with_cached_encoder(tokenizing.load_sentence_piece()), sp_processor.encode),
    ]


def encode_texts(encoder, texts):
    batches = pa.table({"text": pa.array(texts, pa.string())}).to_batches(
        max_chunksize=2
    )
    encoded_batches = tokenizing.encode_batches(batches, encoder)
    return [
        token_ids[start:end].tolist()
        for _, (token_ids, offsets) in encoded_batches
        for start, end in pairwise(offsets)
    ]


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_edge_case_texts_match_reference_encoding(encoders, texts):
    for encoder, reference_encode in encoders:
        assert encode_texts(encoder, texts) == [
            reference_encode(text) for text in texts
        ]


def test_segment_boundary_after_any_character_preserves_encoding(encoders):
    text = "".join(
        f"{chr(code_point)}  {chr(code_point)} x"
        for code_point in [*range(0x3100), 0xFEFF, 0x1F600]
    )
    for encoder, reference_encode in encoders:
        assert encode_texts(encoder, [text]) == [reference_encode(text)]


def test_pretokenization_matches_reference_for_every_character(encoders):
    encoder, reference_encode = encoders[0]
    text = " ".join(
        f"a{chr(code_point)}'s"
        for code_point in [
            *range(0xD800),
            *range(0xE000, 0x34000),
            *range(0xE0000, 0xE0200),
        ]
    )
    assert encode_texts(encoder, [text]) == [reference_encode(text)]


def test_many_batches_and_very_long_segments_match_reference_encoding(encoders):
    texts = [
        *(generate_text(seed, 30) for seed in range(70)),
        " " * 1_100_000 + "a",
        "ab" * 40_000 + "<|endoftext|>",
    ]
    for encoder, reference_encode in encoders:
        assert encode_texts(encoder, texts) == [
            reference_encode(text) for text in texts
        ]


def test_truncation_setting_in_tokenizer_file_is_ignored(tmp_path, encoders):
    truncation = {
        "direction": "Right",
        "max_length": 3,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    tokenizer_config = json.loads(
        (TOKENIZER_DIR / bpe.DEFAULT_BPE_FILE).read_bytes()
    ) | {"truncation": truncation}
    (tmp_path / "short.json").write_text(json.dumps(tokenizer_config))
    encoder = tokenizing.load_byte_level(str(tmp_path / "short.json"))
    text = generate_text(1, 50)
    assert encode_texts(encoder, [text]) == [encoders[0][1](text)]

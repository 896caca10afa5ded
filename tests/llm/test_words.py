"""Tests that the vectorized text helpers match pure-Python reference implementations."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from growthsieve.llm.batches import chunks
from growthsieve.llm.words import unique_per_run, hash_shingles, split_words
from tests.llm.corpus import split_lowercase_words, shingle_set

TEXTS = st.lists(
    st.lists(
        st.sampled_from(["a", "A", "é", "\x00", "abcdefgh", " ", " ", "\n", " "])
    ).map("".join)
)


@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = split_words(pa.array(texts, pa.string()))
    expected_words = [word for text in texts for word in split_lowercase_words(text)]
    assert [end - start for start, end in pairwise(tokenized.bounds)] == [
        len(split_lowercase_words(text)) for text in texts
    ]
    assert (
        len(set(zip(expected_words, tokenized.hashes())))
        == len(set(expected_words))
        == len(set(tokenized.hashes()))
    )


@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_intersections_match_python_reference(texts, width):
    values, offsets = unique_per_run(
        *hash_shingles(split_words(pa.array(texts, pa.string())), width)
    )
    hashed_shingles = [values[start:end].tolist() for start, end in pairwise(offsets)]
    reference_shingles = [
        shingle_set(split_lowercase_words(text), width) for text in texts
    ]
    assert all(hashes == sorted(set(hashes)) for hashes in hashed_shingles)
    assert [len({*a} & {*b}) for a in hashed_shingles for b in hashed_shingles] == [
        len(a & b) for a in reference_shingles for b in reference_shingles
    ]


def test_chunks_are_size_bounded_and_never_split_rows():
    texts = ["a" * size for size in (3, 4, 50, 0, 2, 9, 1, 1)]
    text_chunks = [
        chunk["text"].to_pylist()
        for chunk in chunks([pa.record_batch({"text": texts})], size=10)
    ]
    assert sum(text_chunks, []) == texts
    assert all(sum(map(len, chunk[1:])) <= 10 for chunk in text_chunks)

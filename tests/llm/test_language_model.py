"""Tests that forward-backward matches path enumeration and the HMM beats a unigram baseline on held-out text."""

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from growthsieve.llm import hmm
from growthsieve.llm.language_model import fit_language_model, score_documents
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    split_lowercase_words,
    generate_text,
)

ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(
                generate_text(seed, 150, lang)
                for seed in range(40)
                for lang in SYLLABLES
            ),
            generate_text(0, 30_000),
        ]
    ),
    *[(7, "Twice over"), (7, "Twice over"), (None, "no id")],
]


def is_training_doc(doc_id):
    return doc_id is not None and doc_id % 4 != 1


def fit(spark, **options):
    return fit_language_model(
        documents(spark, ROWS), col("doc_id") % 4 != 1, word_symbols=200, **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, head_words=50)


@pytest.fixture(scope="module")
def chain():
    rng = np.random.default_rng(1)
    return hmm.Parameters(
        *(rng.dirichlet([1] * 3, num_rows) for num_rows in (1, 3)),
        rng.dirichlet([1] * 4, 3).T,
    )


@pytest.mark.parametrize("cut_above", [1, 3, hmm.SPLIT_THRESHOLD])
def test_likelihoods_and_expected_counts_match_path_enumeration(chain, cut_above):
    sequences = [[2], [0, 3, 3, 1, 0], [1, 2], [3, 0, 0, 2, 2], [0, 1, 2]]
    likelihoods = []
    counts = hmm.Parameters(*map(np.zeros_like, chain))
    for symbols in sequences:
        path_probs = {
            path: chain.start[0, path[0]]
            * math.prod(chain.transition[transition] for transition in pairwise(path))
            * math.prod(chain.emission[emission] for emission in zip(symbols, path))
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            for matrix, indices in zip(
                counts, ([(0, path[0])], pairwise(path), zip(symbols, path))
            ):
                for index in indices:
                    matrix[index] += prob / likelihoods[-1]
    flat_symbols = np.concatenate(sequences)
    lengths = np.array([*map(len, sequences)])
    assert hmm.log10_likelihoods(
        chain, flat_symbols, lengths, cut_above
    ) == pytest.approx(np.log10(likelihoods))
    assert hmm.expected_counts(
        chain, flat_symbols, lengths, cut_above
    ).stacked() == pytest.approx(counts.stacked())


def test_splitting_long_sequences_preserves_results(chain):
    lengths = np.array([3, 40_001, 1, 20_000, 700])
    args = (chain, np.random.default_rng(2).integers(4, size=lengths.sum()), lengths)
    assert hmm.log10_likelihoods(*args) == pytest.approx(
        hmm.log10_likelihoods(*args, cut_above=10**6), rel=1e-12
    )
    unsplit_counts = hmm.expected_counts(*args, cut_above=10**6)
    assert hmm.expected_counts(*args).stacked() == pytest.approx(
        unsplit_counts.stacked(), rel=1e-9
    )


def test_counts_and_unigram_scores_match_reference(spark, model):
    counts = Counter(
        token
        for doc_id, text in ROWS
        if is_training_doc(doc_id)
        for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in ROWS:
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                score,
            )
        )
    assert_rows(score_documents(documents(spark, ROWS), model).drop("score"), expected)


def test_scores_are_independent_of_broadcast_vocabulary_size(spark, model):
    docs_df = documents(spark, ROWS)
    assert_rows(
        score_documents(docs_df, fit(spark, head_words=10**6)),
        score_documents(docs_df, model),
    )


@pytest.mark.parametrize("head_words", [1, 2, 40, 6000])
def test_broadcasts_most_frequent_words_with_ties_broken_by_hash(spark, head_words):
    texts = ["often " * 9, "twice twice", " ".join(f"once{i}" for i in range(5000))]
    model = fit_language_model(
        documents(spark, texts), iterations=0, word_symbols=0, head_words=head_words
    )
    ranked = sorted(model.vocabulary.collect(), key=lambda row: (-row.seen, row.word))
    assert list(model.head.value[0]) == [row.word for row in ranked[:head_words]]


def test_supports_separate_emissions_for_every_word(spark):
    texts = [
        " ".join(f"w{i}" for i in range(start, start + 700))
        for start in range(0, 70_000, 700)
    ]
    options = {
        "word_symbols": None,
        "min_symbol_count": 1,
        "states": 1,
        "iterations": 1,
    }
    model = fit_language_model(documents(spark, texts), **options)
    word_emissions = model.parameters.emission[256:, 0]
    assert len(word_emissions) == 70_000 and word_emissions == pytest.approx(
        word_emissions[0]
    )


def test_hmm_beats_unigram_baseline_and_captures_word_order(spark, model):
    texts = [generate_text(99, 300, lang) for lang in SYLLABLES]
    interleaved = " ".join(
        word for words in zip(*map(str.split, texts)) for word in words
    )
    *held_out_rows, ordered_row, interleaved_row = collect_sorted_by_id(
        score_documents(documents(spark, [*texts, " ".join(texts), interleaved]), model)
    )
    assert all(row.base_score + 10 < row.score < 0 for row in held_out_rows)
    assert (
        ordered_row.base_score == pytest.approx(interleaved_row.base_score)
        and ordered_row.score > interleaved_row.score + 100
    )


def test_probabilities_of_all_short_texts_sum_to_nearly_one(spark):
    model = fit_language_model(
        documents(spark, ["", "a", "a ba", "ca", "ba"] * 2000), word_symbols=1, states=2
    )
    texts = [
        " ".join(words)
        for length in range(8)
        for words in product(["a", "ba", "ca"], repeat=length)
    ]
    assert (
        0.98
        < sum(
            10**row.score
            for row in score_documents(documents(spark, texts), model).collect()
        )
        <= 1
    )

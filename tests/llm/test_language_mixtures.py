"""Tests that selected languages and mixture weights match a reference EM fit over every language subset."""

import math
from itertools import combinations

import numpy as np
import pytest

from growthsieve.llm import language_id

LANGUAGES, PENALTY, ITERATIONS = 4, 1.5, 200


def reference_fit(likelihoods, counts, subset):
    weights = np.isin(range(LANGUAGES), subset) / len(subset)
    for _ in range(ITERATIONS):
        joint = weights[:, None] * likelihoods
        weights = (joint / joint.sum(axis=0)) @ counts / counts.sum()
    return (
        counts @ np.log(weights @ likelihoods)
        - PENALTY * len(subset) * math.log1p(counts.sum()),
        weights,
    )


def test_selected_subset_maximises_penalised_likelihood():
    rng, texts = np.random.default_rng(0), []
    for words_by_language in (
        [40, 0, 0, 0],
        [0, 25, 15, 0],
        [10, 0, 20, 30],
        [0, 1, 0, 60],
        [0, 0, 1, 0],
    ):
        word_languages = np.repeat(range(LANGUAGES), words_by_language)
        likelihoods = (
            rng.uniform(0.01, 0.05, (LANGUAGES, len(word_languages)))
            + np.eye(LANGUAGES)[:, word_languages]
        )
        texts.append(
            (likelihoods, rng.integers(1, 3, len(word_languages)).astype(float))
        )
    all_likelihoods, all_counts = zip(*texts)
    bag = language_id._Bag(
        np.hstack(all_likelihoods),
        np.hstack(all_counts),
        np.array([*map(len, all_counts)]),
    )
    weights, _ = bag.fit(np.ones((LANGUAGES, len(texts))), ITERATIONS)
    selected_weights = language_id._select_languages(
        bag, weights, PENALTY, ITERATIONS
    ).T

    all_subsets = [
        subset
        for size in range(LANGUAGES)
        for subset in combinations(range(LANGUAGES), size + 1)
    ]
    for text, actual in zip(texts, selected_weights):
        _, expected = max(
            (reference_fit(*text, subset) for subset in all_subsets),
            key=lambda fit: fit[0],
        )
        assert actual == pytest.approx(expected, abs=1e-6)
    assert np.count_nonzero(selected_weights, axis=1).tolist() == [1, 2, 3, 1, 1]

"""Tests for language identification and mixture estimation on held-out texts."""

import pytest

from growthsieve.llm import language_id
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    generate_text,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (seed, generate_text(seed, 300, lang), lang)
        for seed in range(10)
        for lang in SYLLABLES
    ]
    rows += [(None, None, "en"), (1, generate_text(1, 5000, "de"), None)]
    return language_id.fit_profiles(documents(spark, rows, LABELLED_SCHEMA))


def test_identifies_unseen_short_texts_regardless_of_label(spark, profiles):
    languages = [*SYLLABLES] * 40
    rows = [
        (i, generate_text(100 + i, 6, lang).title(), "en")
        for i, lang in enumerate(languages)
    ]
    predictions = collect_sorted_by_id(
        language_id.identify_languages(
            documents(spark, rows, LABELLED_SCHEMA), profiles
        )
    )
    assert [row.lang_pred for row in predictions] == languages
    assert all(0.5 < row.score <= 1 and len(row.mixture) == 1 for row in predictions)


def test_estimates_proportions_and_ignores_single_foreign_word(spark, profiles):
    trilingual_text = " ".join(
        [
            generate_text(1, 100, "en"),
            generate_text(2, 300, "es"),
            generate_text(3, 600, "de"),
        ]
    )
    majority_last_text = (
        generate_text(4, 20_000, "en") + " " + generate_text(5, 30_000, "es")
    )
    predictions = collect_sorted_by_id(
        language_id.identify_languages(
            documents(
                spark,
                [trilingual_text, majority_last_text, generate_text(6, 500) + " keit"],
            ),
            profiles,
        )
    )
    assert [row.lang_pred for row in predictions] == ["de", "es", "en"]
    assert [dict(row.mixture) for row in predictions] == [
        pytest.approx(proportions, abs=0.03)
        for proportions in (
            {"en": 0.1, "es": 0.3, "de": 0.6},
            {"en": 0.4, "es": 0.6},
            {"en": 1},
        )
    ]


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    texts = [*EDGE_CASE_TEXTS, "€ → 😀"]
    for text, row in zip(
        texts,
        collect_sorted_by_id(
            language_id.identify_languages(documents(spark, texts), profiles)
        ),
        strict=True,
    ):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in SYLLABLES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.mixture) == ("und", 0.0, [])


def test_filter_drops_unknown_scripts_and_returns_other_rows_unchanged(spark, profiles):
    expected_rows = [
        (1, generate_text(7, 30)),
        (1, generate_text(7, 30)),
        (None, generate_text(8, 30, "de")),
    ]
    docs_df = documents(
        spark,
        [*expected_rows, (2, "это просто выдуманный текст"), (3, None), (4, "123")],
    )
    assert_rows(
        language_id.filter_by_language(docs_df, profiles),
        documents(spark, expected_rows),
    )
    assert collect_sorted_rows(
        language_id.filter_by_language(docs_df, profiles, wanted=["de"]), "doc_id"
    ) == [(None,)]


def test_ties_break_alphabetically_and_empty_training_set_predicts_undetermined(spark):
    docs_df = documents(
        spark, [(0, "same words", "b"), (1, "same words", "a")], LABELLED_SCHEMA
    )
    for training_df, expected in ((docs_df, "a"), (docs_df.limit(0), "und")):
        predictions_df = language_id.identify_languages(
            docs_df, language_id.fit_profiles(training_df)
        )
        assert collect_sorted_rows(predictions_df, "lang_pred") == [(expected,)] * 2

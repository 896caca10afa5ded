"""Tests that license scanning with the rare-word index matches a brute-force search of every position."""

import random

import pytest

from growthsieve.llm import licenses
from growthsieve.llm.license_templates import BASE_TEMPLATES, TEMPLATES, Template
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    split_lowercase_words,
    generate_text,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
VARIANTS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivs",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution Non-Commercial Share Alike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}


def scan(spark, rows, templates=TEMPLATES):
    docs_df = documents(spark, rows)
    return licenses.scan_licenses(docs_df, licenses.build_index(docs_df, templates))


def test_base_phrases_match_at_every_position_but_not_across_documents(spark):
    rng = random.Random(1)
    fragments = [
        "cc",
        "CC",
        "by",
        "BY-",
        "general public",
        "License.",
        "all_rights",
        "reserved",
        "reservedé",
        "\n",
        "x",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "all rights",
        "reserved",
        generate_text(1, 50_000) + " cc by",
        "cc by " * 20_000,
    ]
    rows = [*enumerate(texts), (5, "cc by"), (5, "cc by"), (None, "cc by")]
    phrases = [
        split_lowercase_words(template.notice, WORD_PATTERN)
        for template in BASE_TEMPLATES
    ]

    def build_expected_row(doc_id, text):
        words = split_lowercase_words(text, WORD_PATTERN)
        return (
            doc_id,
            len(words),
            [
                pos
                for pos in range(len(words))
                for p in phrases
                if words[pos : pos + len(p)] == p
            ],
        )

    assert_rows(
        scan(spark, rows, BASE_TEMPLATES).select("doc_id", "n_words", "notices.start"),
        [build_expected_row(*r) for r in rows],
    )


def test_every_template_matches_its_own_notice(spark):
    results = collect_sorted_by_id(
        scan(
            spark,
            [
                f"{generate_text(1, 7)} {template.notice} {generate_text(2, 3)}"
                for template in TEMPLATES
            ],
        )
    )
    for template_id, row in enumerate(results):
        assert (template_id, TEMPLATES[template_id].label, 7, 1.0) in row.notices


def test_fuzzy_match_allows_rewording_but_requires_key_phrases(spark):
    texts = [
        "Permission is hereby granted, wholly free of charge, to any person getting a copy of this software and "
        "associated documentation files",
        "Permission is hereby refused, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        "Licensed under the Apache License, Version 1.1",
        "Er kam mit License",
    ]
    reworded_row, *unmatched_rows = collect_sorted_by_id(scan(spark, texts))
    assert [notice.label for notice in reworded_row.notices] == [
        "mit"
    ] and 0.9 < reworded_row.notices[0].coverage < 1
    assert [row.notices for row in unmatched_rows] == [[], [], []]


def test_most_specific_notice_determines_label(spark):
    cases = {
        f"https://creativecommons.org/licenses/{variant}/4.0/": {f"cc-{variant}"}
        for variant in VARIANTS
    }
    cases |= {
        f"Creative Commons {name} 4.0": {f"cc-{variant}"}
        for variant, name in VARIANTS.items()
    }
    cases |= {
        "CC BY-NC-SA 4.0": {"cc-by", "cc-by-nc-sa"},
        "Creative Commons Attribution, or Creative Commons Attribution-ShareAlike": {
            "cc-by",
            "cc-by-sa",
        },
        "Mozilla Public License Version 2.0": {"mpl-2.0"},
        "SPDX-License-Identifier: EPL-2.0": {"epl"},
    }
    assert [
        {notice.label for notice in row.notices}
        for row in collect_sorted_by_id(scan(spark, list(cases)))
    ] == [*cases.values()]


def test_verbatim_notices_match_brute_force(spark):
    rng = random.Random(2)
    phrases = [
        split_lowercase_words(template.notice, WORD_PATTERN) for template in TEMPLATES
    ]
    tokenized_texts = [
        [
            word
            for phrase in rng.sample(phrases, 4)
            for word in phrase
            if rng.random() < 0.9
        ]
        for _ in range(300)
    ]
    docs_df = documents(spark, [" ".join(words) for words in tokenized_texts])
    results = collect_sorted_by_id(
        licenses.scan_licenses(
            docs_df, licenses.build_index(docs_df), min_coverage=1.0, slack=0
        )
    )
    for words, row in zip(tokenized_texts, results, strict=True):
        expected = []
        for pos in range(len(words)):
            matched_ids = [
                template_id
                for template_id, phrase in enumerate(phrases)
                if words[pos : pos + len(phrase)] == phrase
            ]
            for template_id in matched_ids:
                is_superseded = any(
                    TEMPLATES[other_id].label.startswith(
                        f"{TEMPLATES[template_id].label}-"
                    )
                    for other_id in matched_ids
                )
                expected += [(pos, template_id)] * (
                    TEMPLATES[template_id].always or not is_superseded
                )
        assert [(notice.start, notice.template) for notice in row.notices] == expected


def test_template_is_indexed_by_rarest_keyword_in_corpus(spark):
    docs_df = documents(
        spark, ["all", "all reserved", "reserved", "rights rights rights"]
    )
    assert (
        licenses.build_index(docs_df, [Template("x", "unseen [all rights reserved]")])
        .postings[0]
        .anchor
        == 2
    )
    with pytest.raises(ValueError, match="no key phrase"):
        licenses.build_index(docs_df, [Template("x", "nothing is mandatory")])

"""Tests for document quality metrics, bitmask-based filter policies, and rule ablations."""

import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from growthsieve.execution import materialize_as_parquet
from growthsieve.llm import quality
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_query_plan,
    generate_text,
)

GOOD_TEXT = generate_text(1, 120)
LINES = [generate_text(seed, 12) for seed in range(10)]
# Synthetic low-quality texts: each one fails only the rule it is keyed by.
FAILING_TEXT_BY_RULE = {
    "too_short": generate_text(1, 49),
    "repetitive": " ".join([generate_text(1, 30)] * 3),
    "symbol_heavy": GOOD_TEXT.replace(" ", "# "),
    "shouting": GOOD_TEXT.upper(),
    "odd_word_length": GOOD_TEXT.replace(" ", "abcdefghij "),
    "few_letters": " ".join(
        f"{word} {1000 + index}" for index, word in enumerate(GOOD_TEXT.split())
    ),
    "duplicate_lines": "\nmenu\n".join(LINES),
    "bullet_list": "\n".join(f"- {line}" for line in LINES),
    "trailing_off": "...\n".join(LINES),
    "garbled": GOOD_TEXT.replace("h", "�"),
}


@pytest.fixture(scope="module")
def ledger(spark):
    two_minor_failures_text = "\n".join(f"• {line}…" for line in LINES)
    return materialize_as_parquet(
        quality.compute_quality_metrics(
            documents(
                spark,
                [
                    *FAILING_TEXT_BY_RULE.values(),
                    GOOD_TEXT,
                    two_minor_failures_text,
                    None,
                ],
            )
        )
    )


def measure(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(2)
    texts = [
        "".join(
            rng.choices(["a ", "A ", "b\n", "😀", "#<", "\n", "\r", " "], k=size % 60)
        )
        for size in range(300)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(3, 50_000), "a " * 50_000]),
        (1, "a a a a"),
        (1, "a a a a"),
        (None, "b"),
    ]
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    expected = [(doc_id, *measure(text or "")) for doc_id, text in rows]
    assert_rows(
        quality.compute_quality_metrics(documents(spark, rows)).select(columns),
        expected,
    )


def test_each_rule_sets_a_distinct_bit(ledger):
    rows = collect_sorted_by_id(quality.apply_policy(ledger))
    assert [row.failed_rules for row in rows] == [
        *quality.RULES,
        "",
        "bullet_list,trailing_off",
        "too_short",
    ]
    assert [row.failed_bits for row in rows[: len(FAILING_TEXT_BY_RULE)]] == [
        1 << bit for bit in range(len(FAILING_TEXT_BY_RULE))
    ]


@pytest.mark.parametrize(
    ("policy", "kept"),
    [
        (quality.BASE_POLICY, range(2, 12)),
        (quality.PROSE_POLICY, [6, 7, 8, 10]),
        (quality.STRICT_POLICY, [10]),
    ],
)
def test_policies_filter_on_stored_bitmask(ledger, policy, kept):
    accepted_df = (
        quality.apply_policy(ledger, policy)
        .filter("kept")
        .select("doc_id", "policy_version")
    )
    assert_rows(accepted_df, [(doc_id, policy.version) for doc_id in kept])


def test_ablations_match_applying_policy_without_each_rule(ledger):
    policy = quality.PROSE_POLICY

    def collect_accepted_without(rules):
        mask = ~quality.rules_to_bitmask(rules)
        evaluated_df = quality.apply_policy(
            ledger,
            replace(policy, fatal=policy.fatal & mask, minor=policy.minor & mask),
        )
        return set(
            collect_sorted_rows(evaluated_df.filter("kept"), "doc_id", "n_words")
        )

    baseline = collect_accepted_without([])
    recovered_by_rule = {
        rule: collect_accepted_without([rule]) - baseline for rule in quality.RULES
    }
    rules_failed_twice = ("too_short", "bullet_list", "trailing_off")
    expected = [
        (
            rule,
            1 + (rule in rules_failed_twice),
            len(rows),
            sum(n_words for _, n_words in rows),
        )
        for rule, rows in recovered_by_rule.items()
    ]
    assert_rows(quality.compute_rule_ablations(ledger), expected)


def test_policy_comparison_reports_failed_bits_of_newly_rejected_documents(ledger):
    comparison_df = quality.compare_policies(
        ledger, quality.PROSE_POLICY, quality.STRICT_POLICY
    )
    assert collect_sorted_rows(
        comparison_df.filter("was_kept AND NOT kept"), "documents", "any_bits"
    ) == [(3, quality.PROSE_POLICY.minor)]


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, capsys):
    assert not re.search(
        "Python|Arrow|Exchange",
        get_query_plan(
            quality.compute_quality_metrics(documents(spark, [GOOD_TEXT])), capsys
        ),
    )

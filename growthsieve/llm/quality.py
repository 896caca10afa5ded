"""Rule-based quality filtering using a table of per-document metrics and failure bitmasks.

The corpus is scanned once: every rule is evaluated and recorded as one bit of ``failed_bits``. A policy is just a
pair of masks over these bits, so evaluating another policy or running a rule ablation reads only the narrow metrics
table, not the corpus. Most thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A.

All metrics and rules are column expressions, and the metrics table is built without a shuffle.
"""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    count,
    flatten,
    get,
    getbit,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

# Each rule's failure condition, as a SQL expression over the metrics. A rule's position is its bit index, so
# only append new rules to keep stored metrics tables compatible.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "shouting": "2 * n_capitals > word_chars",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "few_letters": "5 * n_letterless_words > n_words",
    "duplicate_lines": "10 * n_dup_lines > 3 * n_lines",
    "bullet_list": "10 * n_bullet_lines > 9 * n_lines",
    "trailing_off": "10 * n_ellipsis_lines > 3 * n_lines",
    "garbled": "100 * n_garbled > word_chars",
}

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def rules_to_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names. Raises ``ValueError`` for an unknown name."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """Filter policy that keeps documents failing no ``fatal`` rules and at most ``tolerated`` ``minor`` rules."""

    version: int
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        return (failed_bits.bitwiseAND(self.fatal) == 0) & (
            bit_count(failed_bits.bitwiseAND(self.minor)) <= self.tolerated
        )


BASE_POLICY = Policy(1, fatal=rules_to_bitmask(["too_short", "repetitive"]))
PROSE_POLICY = Policy(
    2,
    fatal=BASE_POLICY.fatal
    | rules_to_bitmask(
        ["symbol_heavy", "shouting", "odd_word_length", "few_letters", "garbled"]
    ),
    minor=rules_to_bitmask(["duplicate_lines", "bullet_list", "trailing_off"]),
    tolerated=1,
)
STRICT_POLICY = Policy(3, fatal=PROSE_POLICY.fatal | PROSE_POLICY.minor)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, full-text quality metrics and ``failed_bits`` for each row. Persist the result for reuse.

    Words are split on ASCII whitespace. Lines are split on line feeds and count only if they contain a word.
    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the
    lines that duplicate an earlier one, and ``n_repeat_words`` the words covered by any word trigram that occurs
    more than once. Null or empty text yields 0 for every metric and fails only ``too_short``.
    Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    tokenized_df = docs.select(
        "doc_id",
        text.alias("text"),
        regexp_extract_all(text, lit(f"[^{_WHITESPACE_CHARS}]+"), 0).alias("words"),
        F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
        ).alias("lines"),
    )
    metric_exprs = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": _count_matches("[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(col("windows")),
        "n_lines": size("lines"),
        "n_capitals": _count_matches(r"\p{Lu}"),
        "n_letterless_words": size("words")
        - _count_matches(rf"\p{{L}}[^{_WHITESPACE_CHARS}]*"),
        "n_bullet_lines": _count_matching_lines(r"^\s*+[-*•‣◦]"),
        "n_ellipsis_lines": _count_matches(r"[.…](?<=\.\.\.|…)[ \t\r]*+(?:\n|\z)"),
        "n_garbled": _count_matches(r"[\x00-\x08�]"),
    }
    metrics_df = tokenized_df.withColumn(
        "windows", _sorted_trigrams(col("words"))
    ).select(
        "doc_id",
        *[expr.cast("long").alias(name) for name, expr in metric_exprs.items()],
    )
    rule_bits = [
        shiftleft(F.expr(condition).cast("long"), bit)
        for bit, condition in enumerate(RULES.values())
    ]
    return metrics_df.withColumn("failed_bits", reduce(operator.add, rule_bits))


def apply_policy(metrics_df: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add the ``kept`` flag, ``policy_version`` and comma-separated ``failed_rules`` to the metrics table."""
    failed_rules = [
        when(getbit("failed_bits", lit(bit)) == 1, rule)
        for bit, rule in enumerate(RULES)
    ]
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(col("failed_bits")),
            "policy_version": lit(policy.version),
            "failed_rules": concat_ws(",", *failed_rules),
        }
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policy: Policy = PROSE_POLICY
) -> DataFrame:
    """For each ``rule``, count the ``failing`` documents, and the documents and words regained by disabling it.

    The metrics are pre-aggregated to one row per distinct bitmask. Empty input returns no rows.
    """
    failed_bits = col("failed_bits")
    rule_masks = [
        struct(lit(rule).alias("rule"), lit(rules_to_bitmask([rule])).alias("mask"))
        for rule in RULES
    ]
    is_regained = policy.keeps(
        failed_bits.bitwiseAND(bitwise_not("mask"))
    ) & ~policy.keeps(failed_bits)
    return (
        _aggregate_by_failed_bits(metrics_df)
        .select("*", inline(array(*rule_masks)))
        .groupBy("rule")
        .agg(
            _sum_if("documents", failed_bits.bitwiseAND(col("mask")) != 0).alias(
                "failing"
            ),
            _sum_if("documents", is_regained).alias("documents_regained"),
            _sum_if("words", is_regained).alias("words_regained"),
        )
    )


def compare_policies(metrics_df: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count ``documents`` and ``words`` by outcome under two policies (``was_kept``, ``kept``), ORing their bitmasks."""
    failed_bits = col("failed_bits")
    by_outcome = _aggregate_by_failed_bits(metrics_df).groupBy(
        old.keeps(failed_bits).alias("was_kept"), new.keeps(failed_bits).alias("kept")
    )
    return by_outcome.agg(
        *[F.sum(name).alias(name) for name in ("documents", "words")],
        bit_or(failed_bits).alias("any_bits"),
    )


def _aggregate_by_failed_bits(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy("failed_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _sum_if(column: str, condition: Column) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))


def _count_matches(pattern: str) -> Column:
    return regexp_count("text", lit(pattern))


def _count_matching_lines(pattern: str) -> Column:
    return size(F.filter("lines", lambda line: line.rlike(pattern)))


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    num_trigrams = greatest(size(words) - 2, lit(0))
    trigrams = arrays_zip(*[F.slice(words, start, num_trigrams) for start in (1, 2, 3)])
    positions = F.slice(sequence(lit(0), num_trigrams), 1, num_trigrams)
    return sort_array(arrays_zip(trigrams.alias("triple"), positions.alias("position")))


def _count_words_in_repeats(trigrams: Column) -> Column:
    def equals_next(trigram: Column, index: Column) -> Column:
        return trigram["triple"] == get(trigrams, index + 1)["triple"]

    def covered_positions(index: Column) -> Column:
        return array(
            *[
                trigrams[index + pair_offset]["position"] + word_offset
                for pair_offset in (0, 1)
                for word_offset in (0, 1, 2)
            ]
        )

    duplicate_indices = array_compact(
        transform(
            trigrams, lambda trigram, index: when(equals_next(trigram, index), index)
        )
    )
    return size(
        array_distinct(flatten(transform(duplicate_indices, covered_positions)))
    )

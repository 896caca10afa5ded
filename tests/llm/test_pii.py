"""Tests that rule-based spans match reference regexes and the GBT classifier separates PII from look-alikes.

All addresses, numbers and credentials in this file are synthetic.
"""

import random
import re

import pytest
from pyspark.sql.functions import array_contains, avg, col, size, sort_array

from growthsieve.llm import pii
from growthsieve.llm.pii_candidates import (
    _LINKING_WORDS,
    _PASSWORD_KEYWORDS,
    RULE_BASED_GENERATORS,
    CANDIDATE_GENERATORS,
)
from growthsieve.llm.pii_examples import generate_synthetic_examples
from growthsieve.llm.spans import find_spans
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_query_plan,
    generate_text,
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    checksum = sum(
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(reversed(extract_digits(value)))
    )
    return 14 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}

# Angle quotes mark the PII spans. No line exactly follows a format used in the synthetic training examples.
ANNOTATED_EXAMPLES = [
    "The key: patience and practice",
    "sorted(rows, key=operator.itemgetter(1))",
    "my password is ‹hunter22›",
    "SSN ‹123456789› and ‹987654321›",
    f"password: ‹{'correct-Horse7' * 15}›",
    "password: ‹ab1de›",
    "The password was changed yesterday, and a password is required.",
    "Her wifi passphrase is ‹Tr0ub4dor&3› according to the note",
    "A token: something that stands for something else. The secret: butter.",
    "token = lexer.next_token(); if token == EOF: return None",
    "def login(user, password: str, remember=False):",
    "password = input(prompt)",
    "password = request.form.password",
    "DB_PASSWORD=${DB_PASSWORD}\nDB_PORT=5432\nLOG_LEVEL=debug",
    "database:\n  user: admin\n  password: ‹s3cr3t!pass›\n  pool: 10",
    '{"username": "sam", "password": "‹Winter2031›", "retries": 3}',
    "export STORAGE_ACCESS_KEY=‹QX7RT2LM9PZ4WB8KD3VN›",
    "Authorization: Bearer ‹k9Xp2mQ7vL4nR8sT1wY5zB3cD6fG0hJ›",
    "min_password_length: 12\nkey: value\nprimary key: customer_id",
    "https://example.org/login?user=sam&password=‹opensesame9›",
    "https://example.org/search?q=weather&page=2&sort=newest",
    "Please call me at ‹555-010-7788› or on ‹(555) 010-1234› after six.",
    "Her cell is ‹5550102345›, if you need it.",
    "Mein Passwort ist ‹Blume1987› und meine Karte ‹5500 0000 0000 0005›.",
    "Transfer it to ‹GB29 NWBK 6016 1331 9268 19› by Friday.",
    "Invoice number 4471120093 covers order 2024000117.",
    "The population grew from 3 400 000 to 8 100 000 between 1950-2020.",
    "Meeting at 14:30, room: B204, topic: budget",
    "Write to ‹jo.doe@example.com› or ‹jo [at] example [dot] net›.",
    "Fixed in commit 9fceb02d0ae598e95dc970b74767f19372d61af8, see #1234.",
    "for (int i=0; i<n; i++) total += weights[i];",
    "The client connected from ‹192.0.2.44› and ‹2001:db8:85a3::370:7334›.",
]


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii_model(
        generate_synthetic_examples(
            documents(spark, [generate_text(seed, 60) for seed in range(50)])
        )
    )


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "0025",
        "256",
        "é😀",
        "b@c.de",
        "1.2.3",
        ".4",
        "+1 (23) 456-78",
    ]
    fragments += ["4111 1111 1111 1111", "00000000000000", "99999999999", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
    results = collect_sorted_by_id(pii.find_pii(documents(spark, texts), model))
    assert [
        [span[:3] for span in row.spans if span.kind in REFERENCE_DETECTORS]
        for row in results
    ] == [*map(plain_spans, texts)]
    assert all(
        [span.start for span in row.spans] == sorted(span.start for span in row.spans)
        for row in results
    )


def test_trigger_prefilter_drops_no_matches(spark):
    separators = [
        "=",
        '="',
        *(f" {linking_word} " for linking_word in _LINKING_WORDS.split("|")),
    ]
    sentences = [
        f"my {keyword}{separator}hunter22"
        for keyword in _PASSWORD_KEYWORDS.split("|")
        for separator in separators
    ]
    texts = [
        convert_case(text)
        for text in sentences + ANNOTATED_EXAMPLES
        for convert_case in (str, str.upper, str.title)
    ]
    generators = [*RULE_BASED_GENERATORS, *CANDIDATE_GENERATORS]
    with_triggers, without_triggers = (
        sort_array(find_spans(col("text"), generator_list)["span"])
        for generator_list in (
            generators,
            [generator._replace(trigger="") for generator in generators],
        )
    )
    actual, expected = zip(
        *documents(spark, texts).select(with_triggers, without_triggers).collect()
    )
    assert actual == expected and sum(map(bool, actual)) > 3 * len(sentences)


def test_redaction_depends_on_context_and_format(spark, model):
    cases = {
        "Grüße 😀 an ab@example.org, oder +49 30 1234 5678.": "Grüße 😀 an [EMAIL], oder [PHONE].",
        "my card is 1234 5678 9012 3456 thanks": "my card is [ACCOUNT] thanks",
        "pay to DE12 3456 7890 1234 5678 90 soon": "pay to [IBAN] soon",
        "SSN 123-45-6789 or call (555) 010-9999 now": "SSN [SSN] or call [LOCAL_PHONE] now",
        'set token = "0f1e2d3c4b5a69788796a5b4c3d2e1f0" first': 'set token = "[SECRET]" first',
        "the password: hunter22 works": "the password: [PASSWORD] works",
        "write to someone [at] example [dot] org today": "write to [SPELLED_EMAIL] today",
        "from 2001:db8::8a2e:7334 again": "from [IPV6] again",
        "root@10.0.0.1 10.0.0.2": "[EMAIL] [IP]",
    }
    non_pii_texts = [
        "your order 1234 5678 9012 3456 has shipped",
        "commit 0f1e2d3c4b5a69788796a5b4c3d2e1f0 fixes it",
        "on 2024-05-17 at 10:30:15 about 12 500 000 people paid $1299",
        "Note: nothing here, see ISBN 978-3-161-48410-1 and 3.141592653589794",
    ]
    redacted = collect_sorted_by_id(
        pii.redact(documents(spark, [*cases, *non_pii_texts]), model)
    )
    assert [row.text for row in redacted] == [*cases.values(), *non_pii_texts]


def test_classifies_held_out_values_correctly(spark, model):
    docs_df = documents(spark, [generate_text(seed, 60, "de") for seed in range(50)])
    held_out_df = generate_synthetic_examples(docs_df, 13_000).subtract(
        generate_synthetic_examples(docs_df)
    )
    predictions_df = pii.find_pii(
        held_out_df, model, keep=[(size("spans") > 0).alias("personal")]
    )
    # One in ten random numbers passes the Luhn check and is flagged as a card by rule, bypassing the classifier.
    classified_df = predictions_df.filter(~array_contains("spans.kind", "card"))
    detection_rates = dict(
        classified_df.groupBy("personal")
        .agg(avg((size("spans") > 0).cast("int")))
        .collect()
    )
    assert detection_rates[True] > 0.98 and detection_rates[False] < 0.02


def test_precision_and_recall_reach_90_percent_on_annotated_examples(spark, model):
    texts = [re.sub("[‹›]", "", line) for line in ANNOTATED_EXAMPLES]
    annotations = [re.findall("‹(.*?)›", line) for line in ANNOTATED_EXAMPLES]
    results = collect_sorted_by_id(pii.find_pii(documents(spark, texts), model))
    predictions = [
        [text[span.start : span.end] for span in row.spans]
        for text, row in zip(texts, results)
    ]
    false_negatives = [
        gold
        for expected, actual in zip(annotations, predictions)
        for gold in expected
        if not any(gold in pred for pred in actual)
    ]
    false_positives = [
        pred
        for expected, actual in zip(annotations, predictions)
        for pred in actual
        if not any(gold in pred for gold in expected)
    ]
    assert len(false_negatives) <= 0.1 * sum(map(len, annotations)) and len(
        false_positives
    ) <= 0.1 * sum(map(len, predictions)), (false_negatives, false_positives)
    assert predictions[:6] == annotations[:6]


def test_redaction_handles_edge_case_rows_and_very_long_inputs(spark, model):
    clean_rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "1" * 200_000,
                "a" * 200_000 + "@",
                generate_text(1, 50_000),
            ]
        ),
        (None, None),
    ]
    pii_rows = [
        (1, "x@y.z"),
        (1, "x@y.z"),
        (2, "a@b" + ".c" * 100_000),
        (3, "é 1.2.3.4; " * 20_000),
    ]
    expected = [
        (1, "[EMAIL]"),
        (1, "[EMAIL]"),
        (2, "[EMAIL]"),
        (3, "é [IP]; " * 20_000),
    ]
    assert_rows(
        pii.redact(documents(spark, clean_rows + pii_rows), model),
        documents(spark, clean_rows + expected),
    )


def test_model_without_training_examples_finds_only_rule_based_spans(spark):
    model = pii.fit_pii_model(
        spark.createDataFrame(
            [(None, None)], "text string, spans array<struct<start int, end int>>"
        )
    )
    (row,) = pii.redact(documents(spark, ["a@b.c 123-45-6789"]), model).collect()
    assert row.text == "[EMAIL] 123-45-6789"


def test_redaction_plan_has_no_python_udf_or_shuffle(spark, model, capsys):
    assert not re.search(
        "Python|Arrow|UDF|Exchange",
        get_query_plan(pii.redact(documents(spark, ["x"]), model), capsys),
    )


def test_fit_uses_small_broadcast_blocks_and_restores_config(spark, monkeypatch):
    original_fit = pii.GBTClassifier.fit
    observed_block_sizes = []

    def get_block_size() -> str:
        return spark.sparkContext._jsc.getConf().get("spark.broadcast.blockSize", "4m")

    def spy_fit(estimator, training_df):
        observed_block_sizes.append(get_block_size())
        return original_fit(estimator, training_df)

    monkeypatch.setattr(pii.GBTClassifier, "fit", spy_fit)
    fitted_model = pii.fit_pii_model(
        generate_synthetic_examples(
            documents(spark, [generate_text(1, 60)]), count=300
        ),
        trees=1,
        depth=2,
    )
    assert (
        fitted_model.thresholds
        and observed_block_sizes == ["128k"]
        and get_block_size() == "4m"
    )

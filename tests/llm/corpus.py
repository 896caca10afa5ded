"""Helpers for building small test corpora. All text is synthetic, generated from syllables."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th he in er an ing wh sh ly ou ed ea".split(),
    "de": "sch ein ung ich keit ver ü ä ß pf tz ge".split(),
    "es": "ción ñ ado os as que ll rr í mente ez ja".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "x",
    "A b C\x1cd\x00e",
    "İ ẞ Ǆ 😀 日本語 😀",
    "12 34 !?",
    "y" * 100_000,
]
# Column names that the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = "row kept identity spans score words digest size count column group source features windows lines".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_lowercase_words(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def shingle_set(words: list[str], width: int = 5) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def documents(
    spark: SparkSession, rows: list, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows or texts numbered from 0, adding ``CONFLICTING_COLUMNS``."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(2)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out

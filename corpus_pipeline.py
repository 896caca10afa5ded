"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, PII redaction and BPE.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input schema. ``run`` materializes each stage's output in the session's shared directory, so
losing an executor recomputes at most part of one stage.

Every stage processes texts without truncation, treats rows with null or duplicate ids as separate documents, and
returns no rows for empty input. Extra columns are passed through without being read, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from growthsieve.execution import materialize_as_parquet
from growthsieve.llm import bpe, decontamination, jaccard, language_id, pii
from growthsieve.llm.batches import text_or_empty
from growthsieve.llm.pii_examples import generate_synthetic_examples
from growthsieve.llm.queries import read_corpus_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are mostly not in a language learned from the labelled rows.

    Rows are not filtered on their own label, which may be null. If no row is labelled, the result is empty.
    """
    return language_id.filter_by_language(docs, language_id.fit_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster. Texts with no words are all kept."""
    return jaccard.deduplicate_by_jaccard(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    contamination_df = decontamination.find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, contamination_df)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. Keeps all rows and preserves nulls."""
    redacted_df = pii.redact(docs, pii.fit_pii_model(generate_synthetic_examples(docs)))
    return (
        redacted_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` and check the decoding round trip. Null and empty texts have no tokens."""
    passthrough_cols = ["doc_id", sha2(text_or_empty(), 256).alias("text_sha256")]
    return bpe.round_trip(docs, bpe.load_vocabulary(), passthrough_cols).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (sha2("decoded", 256) == col("text_sha256")).alias("round_trip_ok"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs

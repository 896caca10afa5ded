"""End-to-end queries that run each corpus operator on a full table and project its output to comparable columns.

Every query takes a session and a folder with ``documents.parquet``, ``benchmark.parquet`` and ``pages.parquet``.
Output files are written to a new directory under the session's shared folder.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from growthsieve.execution import materialize_as_parquet
from growthsieve.llm import (
    alignment,
    bpe,
    decontamination,
    jaccard,
    language_id,
    language_model,
    licenses,
    packing,
    pii,
    quality,
    sharding,
    tokenizing,
    warc,
)
from growthsieve.llm.batches import text_or_empty
from growthsieve.llm.license_templates import BASE_TEMPLATES
from growthsieve.llm.pii_examples import generate_synthetic_examples
from growthsieve.session import new_work_folder


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``folder``, inferring the schema from its files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for the rule-based kinds."""
    docs = read_corpus_table(spark, folder)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return concat_ws(",", formatted)

    return pii.find_pii(
        docs, pii.fit_pii_model(generate_synthetic_examples(docs))
    ).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.RULE_BASED_KINDS
        ],
        sha2(format_spans(filter_spans(*pii.RULE_BASED_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and outcomes under the base and default policies."""
    metrics_df = materialize_as_parquet(
        quality.compute_quality_metrics(read_corpus_table(spark, folder))
    )
    evaluated_df = quality.apply_policy(metrics_df).withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps(col("failed_bits"))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated_df.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "failed_bits",
        "failed_rules",
        "policy_version",
    )


def hmm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under HMM and unigram models trained on 80% of the corpus."""
    docs = read_corpus_table(spark, folder).select(
        "doc_id", "text", _is_held_out(folds=5)
    )
    model = language_model.fit_language_model(docs, learn_from=~col("held_out"))
    return language_model.score_documents(docs, model, keep=["doc_id", "held_out"])


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count at 0.8 Jaccard similarity of five-word shingles."""
    return jaccard.jaccard_join(read_corpus_table(spark, folder))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_corpus_table(spark, folder), bpe.load_vocabulary()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's primary language and all detected ``languages``, training on two thirds of the corpus."""
    docs = read_corpus_table(spark, folder).select(
        "doc_id", "text", "lang", _is_held_out(folds=3)
    )
    profiles = language_id.fit_profiles(docs.filter(~col("held_out")))
    predictions_df = language_id.identify_languages(
        docs, profiles, keep=["doc_id", "held_out"]
    )
    return predictions_df.withColumn(
        "languages", _join_distinct_labels(col("mixture.lang"))
    ).drop("mixture")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels, match positions for the three base templates, and top notice coverage."""
    docs = read_corpus_table(spark, folder)
    base_notices = F.filter(
        "notices", lambda notice: notice["template"] < len(BASE_TEMPLATES)
    )
    return licenses.scan_licenses(docs, licenses.build_index(docs)).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["start"]).alias("first_word"),
        array_max(base_notices["start"]).alias("last_word"),
        _join_distinct_labels(base_notices["label"]).alias("base_labels"),
        _join_distinct_labels(col("notices.label")).alias("labels"),
        coalesce(array_max("notices.coverage"), lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains 80% of any benchmark item's five-word shingles, and which items match."""
    docs = read_corpus_table(spark, folder)
    matches_df = decontamination.find_contamination(
        docs, read_corpus_table(spark, folder, "benchmark")
    )
    return decontamination.contamination_report(docs, matches_df)


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return each page's payload size and digest, resolving revisits."""
    path = new_work_folder(spark)
    warc.write_archives(
        read_corpus_table(spark, folder, "pages"), path, captured_at=datetime.now(UTC)
    )
    payload_metrics = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    captures_df = warc.read_archives(spark, path).withColumns(payload_metrics)
    metadata_cols = [
        "page_id",
        *payload_metrics,
        "record_type",
        "record_id",
        "refers_to_record",
        "problem",
    ]
    captures_df = materialize_as_parquet(captures_df.select(*metadata_cols))
    return warc.resolve_revisits(captures_df, ["page_id", *payload_metrics]).select(
        "page_id",
        *[coalesce(name, f"original.{name}").alias(name) for name in payload_metrics],
        "record_type",
        col("original.page_id").alias("refers_to"),
        "problem",
    )


def balanced_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Write the documents to size-balanced shards and read them back. ``slot`` is the row's position in its shard."""
    docs = read_corpus_table(spark, folder).select(
        col("doc_id").cast("long"), col("text").cast("string")
    )
    output_dir = new_work_folder(spark)
    loads = sharding.compute_slot_loads(docs, shards)
    slot_map = sharding.SlotMapStore(spark, f"{output_dir}/map").rebalance(
        loads, shards
    )
    sharding.write_shards(docs, slot_map, loads, f"{output_dir}/shards")
    return sharding.read_shards(spark, f"{output_dir}/shards").select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "spread",
        lit(slot_map.version).alias("map_version"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return each piece with a checksum of its packed token ids."""
    sequences_df = packing.pack_documents(
        read_corpus_table(spark, folder), tokenizing.load_byte_level()
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    pieces_df = packing.unpack_pieces(sequences_df)
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report the corpus frequency of its links."""
    tokenizers = (
        tokenizing.load_byte_level(leading_space=True, specials_as_text=True),
        tokenizing.load_sentence_piece(),
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned_df = alignment.align_texts(read_corpus_table(spark, folder), tokenizers)
    aligned_df = materialize_as_parquet(
        aligned_df.withColumn("groups_sha256", digest).drop("groups")
    )
    leading_cols = ["doc_id", "n_a", "n_b", "n_groups"]
    trailing_cols = ["groups_sha256", "n_group_links"]
    link_counts_df = materialize_as_parquet(
        alignment.count_links(aligned_df, tokenizers)
    )
    support_df = alignment.compute_link_support(
        aligned_df, tokenizers, link_counts_df, keep=leading_cols + trailing_cols
    )
    return support_df.select(
        *leading_cols, "n_links", "n_best", "count_sum", *trailing_cols
    )


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are never held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % folds
    return fold.eqNullSafe(1).alias("held_out")


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")

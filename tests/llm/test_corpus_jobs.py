"""Test the corpus queries and pipeline on sample, hand-built and empty tables. All PII here is synthetic."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

import corpus_pipeline
from growthsieve.execution import materialize_as_parquet
from growthsieve.llm import bpe, queries
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpus import documents, split_lowercase_words, generate_text
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_jaccard import brute_force_clusters
from tests.llm.test_licenses import WORD_PATTERN
from tests.llm.test_pii import plain_spans

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, n_chars long"
# Expected leading columns of each query, as name[:type]. The type defaults to bigint.
EXPECTED_COLUMNS = {
    queries.personal_data: "doc_id n_email n_ip n_card n_phone base_sha256:string spans:string",
    queries.quality_ledger: (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed:boolean kept:boolean"
    ),
    queries.hmm_scores: "doc_id held_out:boolean n_tokens n_known train_tokens base_score:double score:double",
    queries.jaccard_groups: "doc_id n_shingles component_id n_links",
    queries.bpe_round_trip: "doc_id n_tokens ids_sha256:string decoded_sha256:string",
    queries.language_mixtures: "doc_id held_out:boolean lang_pred:string score:double",
    queries.license_scan: "doc_id n_words n_base first_word last_word base_labels:string labels:string score:double",
    queries.benchmark_contamination: "doc_id contaminated:boolean n_items containment:double",
    queries.warc_round_trip: "page_id payload_bytes payload_digest:string record_type:string refers_to",
    queries.balanced_shards: "doc_id size text_crc32 law:string shard:int slot grown_shard:int",
    queries.packed_sequences: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    queries.tokenizer_alignment: "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256:string",
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def write_tables(folder, benchmark=()):
    empty_longs = pa.array([], pa.int64())
    empty_strings = pa.array([], pa.string())
    tables = {
        "documents": {
            "doc_id": empty_longs,
            "text": empty_strings,
            "lang": empty_strings,
            "source": empty_strings,
            "n_chars": empty_longs,
        },
        "pages": {"page_id": empty_longs, "url": empty_strings, "html": empty_strings},
        "benchmark": {
            "item_id": pa.array(range(len(benchmark)), pa.int64()),
            "text": pa.array(benchmark, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def given(spark, folder):
    return collect_sorted_rows(
        queries.read_corpus_table(spark, folder), "doc_id", "text", "lang"
    )


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_BPE_FILE)
    )


@pytest.mark.parametrize("query", EXPECTED_COLUMNS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, query):
    result_df = query(spark, write_tables(tmp_path))
    expected = [
        (name, dtype or "bigint")
        for name, dtype in re.findall(r"(\w+)(?::(\w+))?", EXPECTED_COLUMNS[query])
    ]
    assert result_df.dtypes[: len(expected)] == expected and result_df.collect() == []


def test_pii_span_digests_match_reference(spark, folder, given):
    expected = [
        (doc_id, sha256(",".join("%s:%d:%d" % span for span in plain_spans(text))))
        for doc_id, text, _ in given
    ]
    assert_rows(
        queries.personal_data(spark, folder).select("doc_id", "base_sha256"), expected
    )


def test_token_digests_match_library(spark, folder, given, library):
    ids = {
        text: library.encode(text, add_special_tokens=False).ids for _, text, _ in given
    }
    expected = [
        (doc_id, len(ids[text]), sha256(",".join(map(str, ids[text]))), sha256(text))
        for doc_id, text, _ in given
    ]
    assert_rows(queries.bpe_round_trip(spark, folder), expected)


def test_predicts_language_of_held_out_documents(spark, folder, given):
    expected = {
        (doc_id, lang)
        for doc_id, _, lang in given
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    actual = set(
        collect_sorted_rows(
            queries.language_mixtures(spark, folder).filter("held_out"),
            "doc_id",
            "lang_pred",
        )
    )
    assert dict(actual).keys() == dict(expected).keys() and len(
        actual & expected
    ) >= 0.97 * len(expected)


def test_warc_round_trip_preserves_digests_and_links_duplicates_to_first_page(
    spark, folder
):
    first_id_by_html, expected = {}, []
    for page_id, html in sorted(
        collect_sorted_rows(
            queries.read_corpus_table(spark, folder, "pages"), "page_id", "html"
        )
    ):
        is_revisit = (
            first_id_by_html.setdefault(html, page_id) != page_id
            and len(html.encode()) >= 100
        )
        record_fields = (
            ("revisit", first_id_by_html[html]) if is_revisit else ("response", None)
        )
        expected.append(
            (page_id, len(html.encode()), sha256(html), *record_fields, None)
        )
    assert_rows(queries.warc_round_trip(spark, folder), expected)


def test_quality_metrics_match_reference_including_boundary_cases(
    spark, given, tmp_path
):
    unique_words = [f"w{index}" for index in range(50)]
    boundary_cases = [
        unique_words,
        unique_words[:49],
        [*unique_words[:25], *["x"] * 25],
        [*unique_words[:24], *["x"] * 26],
    ]
    texts = [*map(" ".join, boundary_cases), None, *(text for _, text, _ in given)]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    expected = []
    for doc_id, text in enumerate(text or "" for text in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if split_lowercase_words(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        n_repeat_words = len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        )
        metrics = (
            len(words),
            len("".join(words)),
            len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
        )
        expected.append(
            (
                doc_id,
                *metrics,
                n_repeat_words,
                len(words) < 50 or 2 * n_repeat_words > len(words),
            )
        )
    assert [row[-1] for row in expected[:4]] == [False, True, False, True]
    quality_df = queries.quality_ledger(spark, str(tmp_path))
    assert_rows(quality_df.select(quality_df.columns[:7]), expected)


def test_unigram_scores_use_four_training_folds(spark, folder, given):
    tokens = {doc_id: [*split_lowercase_words(text), None] for doc_id, text, _ in given}
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total, expected = counts.total(), []
    for doc_id, doc_tokens in tokens.items():
        score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in doc_tokens
        )
        expected.append(
            (
                doc_id,
                doc_id in held_out,
                len(doc_tokens),
                sum(token in counts for token in doc_tokens),
                total,
                score,
            )
        )
    assert_rows(queries.hmm_scores(spark, folder).drop("score"), expected)


def test_jaccard_groups_match_brute_force(spark, folder, given):
    assert_rows(
        queries.jaccard_groups(spark, folder),
        brute_force_clusters([row[:2] for row in given], 80, 5),
    )


def test_base_license_phrases_match_reference(spark, folder, given):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    expected = []
    for doc_id, text, _ in given:
        words = split_lowercase_words(text, WORD_PATTERN)
        matches = {
            start: phrases.get(
                " ".join(words[start : start + 2 + (words[start] != "cc")])
            )
            for start in range(len(words))
        }
        matches = {start: label for start, label in matches.items() if label}
        match_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *match_bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    assert any(row[2] for row in expected)
    assert_rows(queries.license_scan(spark, folder).drop("labels", "score"), expected)


def test_contamination_matches_brute_force(spark, folder, given):
    items = collect_sorted_rows(
        queries.read_corpus_table(spark, folder, "benchmark"), "item_id", "text"
    )
    match_counts = Counter(
        doc_id
        for doc_id, *_ in reference_contamination([row[:2] for row in given], items)
    )
    actual_df = queries.benchmark_contamination(spark, folder).select(
        "doc_id", "contaminated", "n_items"
    )
    assert match_counts
    assert_rows(
        actual_df,
        [
            (doc_id, doc_id in match_counts, match_counts[doc_id])
            for doc_id, *_ in given
        ],
    )


def test_shards_contain_all_documents_and_colocate_duplicates(spark, folder, given):
    rows = queries.balanced_shards(spark, folder, shards=8).collect()
    shards_by_checksum = defaultdict(set)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text, _ in given
    ]
    assert_rows([row[:3] for row in rows], expected)
    for shard in range(8):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row.size for row in shard_rows) == pytest.approx(
            sum(row.size for row in rows) / 8, rel=0.01
        )
        for row in shard_rows:
            shards_by_checksum[row.text_crc32].add(shard)
    assert len(shards_by_checksum) < len(rows) and all(
        len(shards) == 1 for shards in shards_by_checksum.values()
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library):
    benchmark_item = generate_text(50, 25)
    duplicated_text = generate_text(51, 200)
    clean_rows = [
        (seed, generate_text(seed, 90, lang), lang)
        for seed, lang in enumerate(["en", "de", "es"] * 3)
    ]
    clean_rows += [(None, generate_text(52, 30_000), None), (10, duplicated_text, "en")]
    pii_row = (20, f"{generate_text(53, 60)} someone@example.org", "en")
    low_quality_rows = [
        (30, None, "en"),
        (31, "", None),
        (32, "1 2 3", "de"),
        (33, "это просто выдуманный текст", None),
    ]
    duplicate_rows = [(10, duplicated_text, "en"), (40, f"{duplicated_text} end", "en")]
    contaminated_rows = [
        (50, f"{generate_text(54, 300)} {benchmark_item} {generate_text(55, 9)}", "en")
    ]
    rows = [
        (*row, None)
        for row in [
            *clean_rows,
            pii_row,
            *low_quality_rows,
            *duplicate_rows,
            *contaminated_rows,
        ]
    ]

    docs_df = documents(spark, rows, DOCUMENTS_SCHEMA)
    data_dir = write_tables(tmp_path, [benchmark_item])
    row_counts = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_as_parquet(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        row_counts.append(docs_df.count())
    assert row_counts == [15, 13, 12, 12]
    assert docs_df.filter(col("n_chars") == length("text")).count() == 12
    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert_rows(
        [
            (row.doc_id, library.decode(row.token_ids), row.round_trip_ok)
            for row in encoded_rows
        ],
        [
            (doc_id, text.replace("someone@example.org", "[EMAIL]"), True)
            for doc_id, text, _ in [*clean_rows, pii_row]
        ],
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []

"""License notice detection using a positional index of each template's rarest word.

Template words are weighted by their inverse document frequency (IDF) in the corpus. Each template is indexed by its
anchor, the rarest word in its key phrases, along with that word's position. A scan looks up only the anchor words in
a document, and each hit gives a candidate start position for the template. The remaining template words are then
compared with the document at the same relative positions, and the key phrases are verified. Because a match requires
every key phrase, the anchor lookup produces no false negatives.

The index size depends on the templates rather than the corpus, and no text is shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthsieve.functions import ColumnOrName
from growthsieve.llm.batches import map_chunks, map_texts, text_or_empty
from growthsieve.llm.license_templates import TEMPLATES, Template
from growthsieve.llm.words import ALPHANUMERIC, split_words

_OOV_WORD_ID = -1
_DOC_COUNT_KEY = -1


@dataclass(frozen=True)
class Posting:
    """The index entry for one template: its word ids, key phrase positions and anchor word position."""

    label: str
    words: np.ndarray
    key_phrases: list[range]
    anchor: int
    always: bool


@dataclass(frozen=True)
class LicenseIndex:
    """The hashes of all template words, their IDF weights, and one posting per template."""

    vocabulary: np.ndarray
    idf: np.ndarray
    postings: list[Posting]


def build_index(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> LicenseIndex:
    """Build an index of ``templates`` using document frequencies from all of ``docs``, which may be empty.

    Ties for the anchor go to the first word. Raises ``ValueError`` if a template has no key phrase.
    """
    # After splitting on brackets, the odd-indexed segments are the key phrases.
    parsed = [
        split_words(pa.array(t.notice.replace("]", "[").split("[")), ALPHANUMERIC)
        for t in templates
    ]
    vocabulary = np.unique(np.concatenate([segments.hashes() for segments in parsed]))
    idf = _inverse_document_frequencies(docs, vocabulary)
    postings = []
    for template, segments in zip(templates, parsed):
        word_ids = np.searchsorted(vocabulary, segments.hashes())
        key_phrases = [
            range(start, end) for start, end in list(pairwise(segments.bounds))[1::2]
        ]
        required_positions = [position for phrase in key_phrases for position in phrase]
        if not required_positions:
            raise ValueError(f"no key phrase in {template.notice!r}")
        anchor = required_positions[idf[word_ids[required_positions]].argmax()]
        postings.append(
            Posting(template.label, word_ids, key_phrases, anchor, template.always)
        )
    return LicenseIndex(vocabulary, idf, postings)


def scan_licenses(
    docs: DataFrame,
    index: LicenseIndex,
    min_coverage: float = 0.6,
    slack: int = 2,
    keep: Sequence[ColumnOrName] = ("doc_id",),
) -> DataFrame:
    """Scan each document's full text and return the ``keep`` columns, ``n_words`` and the matched ``notices``.

    Words are runs of ASCII letters, digits and non-ASCII characters; matching is case-insensitive for ASCII only.
    Each notice has its ``template`` index, its ``label``, its implied ``start`` (a 0-based word position) and its
    ``coverage``: the IDF-weighted fraction of template words found within ``slack`` words of their expected position.
    Notices are sorted by start, then template. They may overlap, but at the same start the most specific label takes
    precedence.

    Null or empty text has no words or notices. Duplicate rows are preserved, other columns are ignored, and empty
    input returns no rows.
    """
    labels = pa.array([posting.label for posting in index.postings])
    anchor_words = [posting.words[posting.anchor] for posting in index.postings]
    postings_by_specificity = sorted(
        enumerate(index.postings), key=lambda item: -len(item[1].label)
    )

    def scan_batch(texts: pa.Array) -> list:
        word_ids, bounds = _to_word_ids(texts, index.vocabulary)
        anchor_positions = np.flatnonzero(np.isin(word_ids, anchor_words))
        matches = [(np.empty(0, np.int64),) * 3 + (np.empty(0),)]
        starts_by_label = []
        for posting_idx, posting in postings_by_specificity:
            positions = anchor_positions[
                word_ids[anchor_positions] == anchor_words[posting_idx]
            ]
            if len(positions):
                doc_idx = np.searchsorted(bounds, positions, side="right") - 1
                hits = _CandidateAlignments(
                    word_ids,
                    positions - posting.anchor,
                    bounds[doc_idx],
                    bounds[doc_idx + 1],
                )
                coverage = hits.coverage(posting, index.idf, slack)
                valid = (coverage >= min_coverage) & hits.have_key_phrases(
                    posting, slack
                )
                for label, starts in [] if posting.always else starts_by_label:
                    if label.startswith(f"{posting.label}-"):
                        valid &= ~np.isin(hits.starts, starts)
                starts_by_label.append((posting.label, hits.starts[valid]))
                start = np.maximum(hits.starts - hits.text_starts, 0)
                matches.append(
                    (
                        doc_idx[valid],
                        start[valid],
                        np.full(valid.sum(), posting_idx),
                        coverage[valid],
                    )
                )
        doc_idx, start, template_idx, coverage = map(np.concatenate, zip(*matches))
        notices = pa.StructArray.from_arrays(
            [template_idx, labels.take(template_idx), start, coverage],
            ["template", "label", "start", "coverage"],
        )
        order = np.lexsort((template_idx, start, doc_idx))
        notice_bounds = np.searchsorted(doc_idx[order], np.arange(len(bounds)))
        return [
            np.diff(bounds),
            pa.ListArray.from_arrays(notice_bounds, notices.take(order)),
        ]

    schema = "n_words long, notices array<struct<template: long, label: string, start: long, coverage: double>>"
    return map_texts(docs, scan_batch, schema, keep)


@dataclass(frozen=True)
class _CandidateAlignments:
    """Candidate start positions in ``words`` for one template, each with the bounds of its document."""

    words: np.ndarray
    starts: np.ndarray
    text_starts: np.ndarray
    text_ends: np.ndarray

    def coverage(self, posting: Posting, idf: np.ndarray, slack: int) -> np.ndarray:
        shifts = range(-slack, slack + 1)
        missing_weight = sum(
            idf[word_id]
            * ~np.any(
                [self._hold(word_id, position + shift) for shift in shifts], axis=0
            )
            for position, word_id in enumerate(posting.words)
        )
        return 1 - missing_weight / idf[posting.words].sum()

    def have_key_phrases(self, posting: Posting, slack: int) -> np.ndarray:
        """Return a mask of the candidates that contain every key phrase.

        The phrase containing the anchor gets no slack, which prevents a notice from being reported twice.
        """
        has_all_phrases = np.ones(len(self.starts), bool)
        for phrase in posting.key_phrases:
            shifts = [0] if posting.anchor in phrase else range(-slack, slack + 1)
            hits = [
                [
                    self._hold(posting.words[position], position + shift)
                    for position in phrase
                ]
                for shift in shifts
            ]
            has_all_phrases &= np.all(hits, axis=1).any(axis=0)
        return has_all_phrases

    def _hold(self, word_id: int, offset: int) -> np.ndarray:
        idx = self.starts + offset
        return (
            (idx >= self.text_starts)
            & (idx < self.text_ends)
            & (self.words.take(idx, mode="clip") == word_id)
        )


def _to_word_ids(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, ALPHANUMERIC)
    return pd.Index(vocabulary).get_indexer(words.hashes()), words.bounds


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: np.ndarray
) -> np.ndarray:
    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        frequencies = np.zeros(len(vocabulary), np.int64)
        n_docs = 0
        for batch in batches:
            word_ids, bounds = _to_word_ids(batch["text"], vocabulary)
            doc_idx = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            doc_word_keys = pd.unique(
                (doc_idx * len(vocabulary) + word_ids)[word_ids != _OOV_WORD_ID]
            )
            frequencies += np.bincount(
                doc_word_keys % len(vocabulary), minlength=len(vocabulary)
            )
            n_docs += batch.num_rows
        yield [[_DOC_COUNT_KEY, *range(len(vocabulary))], [n_docs, *frequencies]]

    partial_counts = map_chunks(
        docs.select(text_or_empty()), count_doc_frequencies, "word int, documents long"
    )
    totals = dict(partial_counts.groupBy("word").agg(F.sum("documents")).collect())
    frequencies = np.array(
        [totals.get(word_id, 0) for word_id in range(len(vocabulary))]
    )
    return 1 + np.log((1 + totals.get(_DOC_COUNT_KEY, 0)) / (1 + frequencies))

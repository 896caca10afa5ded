"""Language identification with support for multilingual documents.

A document is modelled as a mixture: each word comes from one language, and its likelihood under that language is
computed from its byte n-grams. Expectation-maximisation (EM) estimates the proportions. Languages are then selected
greedily, in descending order of proportion, while each raises the log-likelihood by more than a penalty. See Lui, Lau
and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014).

A background component, ``und``, emits random letters. It absorbs the words that no trained language explains, so that
gibberish and unseen scripts get a low score rather than the nearest label with full confidence.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from growthsieve.functions import ColumnOrName
from growthsieve.llm.batches import (
    CHUNK_BYTES,
    map_chunks,
    map_texts,
    row_struct,
    text_or_empty,
)
from growthsieve.llm.words import (
    ALPHABETIC,
    Words,
    sizes_to_bounds,
    expand_runs,
    mix64,
    read_bytes,
    split_words,
)

UNDETERMINED = "und"
# Each language adds 1 MB to the broadcast model.
MAX_LANGUAGES = 256
_NGRAM_ORDERS = (1, 2, 3, 4)
_BUCKET_BITS = 16
_NUM_FEATURES = len(_NGRAM_ORDERS) << _BUCKET_BITS
_BACKGROUND_ALPHABET_SIZE = 32
_SMOOTHING = 0.01
# Every language has foreign names and loanwords, so a single word must not be enough evidence for another language.
_INTERPOLATION_WEIGHT = 0.01
_NON_ALPHA_TO_SPACE = bytes(
    byte if is_letter else ord(" ") for byte, is_letter in enumerate(ALPHABETIC)
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Log-likelihood ratios against the random-letter background model, by language and hashed n-gram."""

    languages: list[str]
    log_ratios: np.ndarray


def fit_profiles(labelled_docs: DataFrame) -> LanguageProfiles:
    """Fit profiles from the n-gram counts of each full ``text`` by ``lang``, ignoring rows where either is null.

    Each task emits at most one count per language and feature, however skewed the language distribution is.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    labelled_docs = labelled_docs.select(
        col("lang").cast("string"), text_or_empty()
    ).where(col("lang") != UNDETERMINED)
    if labelled_docs.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    partial_counts = map_chunks(
        labelled_docs, _count_ngrams, "lang string, feature int, count double"
    )
    ngram_counts = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(ngram_counts["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), _NUM_FEATURES))
    language_idx = pc.index_in(ngram_counts["lang"], pa.array(languages, pa.string()))
    counts[language_idx.to_numpy(), ngram_counts["feature"].to_numpy()] = ngram_counts[
        "count"
    ].to_numpy()

    counts_by_order = counts.reshape(
        len(languages), len(_NGRAM_ORDERS), 1 << _BUCKET_BITS
    )
    frequencies = counts_by_order / np.maximum(
        counts_by_order.sum(axis=2, keepdims=True), 1
    )
    background_vocab_sizes = np.minimum(
        _BACKGROUND_ALPHABET_SIZE ** np.array(_NGRAM_ORDERS), 1 << _BUCKET_BITS
    )[:, None]
    log_ratios = np.log(
        (1 - _SMOOTHING) * frequencies * background_vocab_sizes + _SMOOTHING
    )
    return LanguageProfiles(
        languages, log_ratios.reshape(counts.shape).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    penalty: float = 2.0,
    iterations: int = 10,
    keep: Sequence[ColumnOrName] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and each document's languages, predicted only from its full text.

    ``mixture`` lists the selected languages with their ``share`` of the words. Each language after the first must add
    ``penalty * ln(1 + words)`` to the log-likelihood. ``lang_pred`` is the trained language with the largest
    proportion, with ties broken by name, and ``score`` is that proportion before selection. A text that is null or
    has no letters, or any text if ``profiles`` has no languages, gets ``und`` with score 0 and an empty mixture.
    Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    labels = np.array([*profiles.languages, UNDETERMINED], object)
    log_ratios = docs.sparkSession.sparkContext.broadcast(profiles.log_ratios)

    def predict_languages(texts: pa.Array) -> list:
        best_idx = np.full(len(texts), len(labels) - 1)
        score = np.zeros(len(texts))
        selected_shares = np.zeros((len(texts), len(labels)))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if has_letters.any() and len(labels) > 1:
            bag = _bag_of_words(texts.filter(has_letters), log_ratios.value)
            shares, _ = bag.fit(
                np.ones((len(labels), has_letters.sum()), np.float32), iterations
            )
            best_idx[has_letters], score[has_letters] = shares[:-1].argmax(
                axis=0
            ), shares[:-1].max(axis=0).clip(0, 1)
            selected_shares[has_letters] = _select_languages(
                bag, shares, penalty, iterations
            ).T
        text_idx, language_idx = np.nonzero(selected_shares)
        mixture_entries = pa.StructArray.from_arrays(
            [
                pa.array(labels[language_idx], pa.string()),
                selected_shares[text_idx, language_idx],
            ],
            ["lang", "share"],
        )
        return [
            labels[best_idx],
            score,
            pa.ListArray.from_arrays(
                sizes_to_bounds((selected_shares > 0).sum(axis=1)), mixture_entries
            ),
        ]

    schema = "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
    # The working arrays hold one value per word and language, so use smaller chunks when there are many languages.
    return map_texts(
        docs,
        predict_languages,
        schema,
        keep,
        size=CHUNK_BYTES * 8 // max(len(labels), 8),
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    wanted: Collection[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` (default: any trained one) with at least ``min_score``.

    Texts that are null, empty or have no letters are dropped. Duplicate rows are kept or dropped together, and empty
    input returns no rows.
    """
    is_wanted = col("lang_pred").isin(
        list(profiles.languages if wanted is None else wanted)
    )
    predictions = identify_languages(docs, profiles, keep=[row_struct()])
    return predictions.where(is_wanted & (col("score") >= min_score)).select("row.*")


@dataclass(frozen=True)
class _Bag:
    """Bag-of-words representation of a batch of texts.

    Holds ``likelihoods`` by component and word, word ``counts``, and the number of distinct words per text (``sizes``).
    """

    likelihoods: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, sizes_to_bounds(self.sizes)[:-1], axis=-1)

    def fit(self, shares: np.ndarray, iterations: int) -> tuple[np.ndarray, np.ndarray]:
        """Run EM and return the updated shares by component and text, and each text's log-likelihood under them."""
        shares = shares / shares.sum(axis=0)
        for _ in range(iterations):
            shares = (
                shares
                * self.totals(self.likelihoods * (self.counts / self._mixed(shares)))
                + 1e-9
            )
            shares /= shares.sum(axis=0)
        return shares, self.totals(
            self.counts * np.log(self._mixed(shares), dtype=np.float64)
        )

    def restrict(self, text_mask: np.ndarray, components: np.ndarray) -> "_Bag":
        """Return a bag of the texts in ``text_mask``, each restricted to its own column of ``components``."""
        word_idx = np.flatnonzero(np.repeat(text_mask, self.sizes))
        sizes = self.sizes[text_mask]
        return _Bag(
            self.likelihoods[np.repeat(components, sizes, axis=1), word_idx],
            self.counts[word_idx],
            sizes,
        )

    def _mixed(self, shares: np.ndarray) -> np.ndarray:
        return np.einsum(
            "cw,cw->w", np.repeat(shares, self.sizes, axis=1), self.likelihoods
        )


def _select_languages(
    bag: _Bag, shares: np.ndarray, penalty: float, iterations: int
) -> np.ndarray:
    """Select each text's languages by greedy forward selection on the penalised log-likelihood.

    Returns shares by component and text, refitted on the selected components and zero elsewhere.
    """
    ranking = np.argsort(-shares, axis=0, kind="stable")
    component_penalty = penalty * np.log1p(bag.totals(bag.counts))
    selected_shares = np.zeros_like(shares)
    best_scores = np.full(len(component_penalty), -np.inf)
    is_active = np.ones(len(component_penalty), bool)
    for num_components in range(1, len(shares) + 1):
        text_idx = np.flatnonzero(is_active)
        components = ranking[:num_components, is_active]
        fitted_shares, log_likelihood = bag.restrict(is_active, components).fit(
            shares[components, text_idx], iterations if num_components > 1 else 0
        )
        penalised_scores = log_likelihood - num_components * component_penalty[text_idx]
        improved = penalised_scores > best_scores[text_idx]
        selected_shares[components[:, improved], text_idx[improved]] = fitted_shares[
            :, improved
        ]
        best_scores[text_idx], is_active[text_idx] = penalised_scores, improved
        if not is_active.any():
            break
    return selected_shares


def _bag_of_words(texts: pa.Array, log_ratios: np.ndarray) -> _Bag:
    words = _split_casefolded_words(texts)
    token_word_ids, ngram_word_ids, features = _extract_ngrams(words)
    vocab_size = token_word_ids.max() + 1
    word_log_ratios = np.array(
        [
            *(
                np.bincount(ngram_word_ids, row[features], vocab_size)
                for row in log_ratios
            ),
            np.zeros(vocab_size),
        ]
    )
    # All n-gram orders cover the same letters, so their log ratios are averaged rather than summed.
    likelihoods = (
        np.exp((word_log_ratios - word_log_ratios.max(axis=0)) / len(_NGRAM_ORDERS))
        + _INTERPOLATION_WEIGHT
    ).astype(np.float32)
    token_text_ids = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    token_pair_ids, pairs = pd.factorize(token_text_ids * vocab_size + token_word_ids)
    text_ids, word_ids = np.divmod(pairs, vocab_size)
    return _Bag(
        likelihoods.take(word_ids, axis=1),
        np.bincount(token_pair_ids).astype(np.float32),
        np.bincount(text_ids),
    )


def _split_casefolded_words(texts: pa.Array) -> Words:
    return split_words(
        pa.array([text.casefold() for text in texts.to_pylist()]), ALPHABETIC
    )


def _extract_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's word id, and the word id and feature index of each n-gram of the distinct words.

    Words are padded with a space on both sides, so that the features capture word boundaries.
    """
    token_word_ids, unique_hashes = pd.factorize(words.hashes())
    sample_token_idx = np.empty(len(unique_hashes), np.int64)
    sample_token_idx[token_word_ids] = np.arange(len(token_word_ids))
    padded_lengths = words.lengths[sample_token_idx] + 2
    word_ids, offsets = expand_runs(padded_lengths - 1)
    remaining_bytes = padded_lengths[word_ids] - offsets
    packed_bytes = read_bytes(
        words.data.translate(_NON_ALPHA_TO_SPACE),
        (words.starts[sample_token_idx] - 1)[word_ids] + offsets,
        max(_NGRAM_ORDERS),
    )
    ngram_word_ids, features = [], []
    for order_idx, order in enumerate(_NGRAM_ORDERS):
        in_bounds = remaining_bytes >= order
        bucket = mix64(packed_bytes[in_bounds] & np.uint64((1 << 8 * order) - 1)) >> (
            64 - _BUCKET_BITS
        )
        ngram_word_ids.append(word_ids[in_bounds])
        features.append(bucket.view(np.int64) + (order_idx << _BUCKET_BITS))
    return token_word_ids, np.concatenate(ngram_word_ids), np.concatenate(features)


def _count_ngrams(parts: Iterator[pa.RecordBatch]) -> Iterator[list]:
    counts = defaultdict(lambda: np.zeros(_NUM_FEATURES))
    for batch in parts:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            token_word_ids, ngram_word_ids, features = _extract_ngrams(
                _split_casefolded_words(texts)
            )
            counts[language.as_py()] += np.bincount(
                features, np.bincount(token_word_ids)[ngram_word_ids], _NUM_FEATURES
            )
    for language, feature_counts in counts.items():
        nonzero_features = np.flatnonzero(feature_counts)
        yield [
            pa.repeat(language, len(nonzero_features)),
            nonzero_features,
            feature_counts[nonzero_features],
        ]

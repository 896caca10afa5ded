"""Document scoring with a hidden Markov language model trained on the corpus itself.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A to Z and appending an end token. Each latent state
emits *symbols*. A frequent word has a dedicated symbol. Any other word is emitted in two steps: the state emits the
symbol for the word's last byte, and that symbol emits one of its words according to their corpus counts. This gives
every word its own probability while bounding the parameters that each task must hold.

Word counts stay in a DataFrame. The most frequent (head) words are looked up in a bounded-size broadcast, and the
remaining (tail) words through a join, which therefore has no hot keys.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from growthsieve.execution import materialize_as_parquet
from growthsieve.functions import ColumnOrName
from growthsieve.llm.batches import map_chunks, text_or_empty
from growthsieve.llm.hmm import Parameters, expected_counts, log10_likelihoods
from growthsieve.llm.words import sizes_to_bounds, unpack_binary_runs, split_words

# No word ends in a space, so that byte's symbol is reserved for the end token.
_END_WORD, _END_BYTE = 0, ord(" ")
_NUM_BYTE_SYMBOLS = 256
_PSEUDO_COUNT = 0.5
_TIE_ALLOWANCE = 64
# Use large chunks because a step of the HMM recursions costs about the same for one sequence as for many.
_TEXT_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained hidden Markov language model.

    ``vocabulary`` holds each ``word`` hash with its training ``count``. ``head`` holds the hashes, counts and symbols
    of the broadcast words. ``masses`` is the total smoothed count of the words that each symbol can emit. ``tokens``
    and ``distinct_tokens`` are the token counts of the training set.
    """

    vocabulary: DataFrame
    head: Broadcast
    masses: np.ndarray
    parameters: Parameters
    tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame,
    learn_from: Column | None = None,
    states: int = 8,
    iterations: int = 5,
    word_symbols: int | None = 8192,
    min_symbol_count: int = 3,
    head_words: int = 1 << 18,
) -> LanguageModel:
    """Train the model with Baum-Welch on the full text of rows where ``learn_from`` is true (default: all rows).

    Other rows are only used to choose the ``head_words`` to broadcast, which does not affect scores. The most frequent
    ``word_symbols`` words that occur at least ``min_symbol_count`` times get their own emission probabilities in each
    state, with ties broken by the smaller hash. With ``word_symbols=None`` and ``min_symbol_count=1`` this applies to
    every training word, so each task holds one value per word and state. Each iteration sums the expected counts over
    all partitions. Duplicate rows are counted each time and null text is treated as empty. With no training rows, the
    model stays at its prior.
    """
    docs = docs.select(
        text_or_empty(),
        (lit(True) if learn_from is None else learn_from.eqNullSafe(True)).alias(
            "learn"
        ),
    )
    partial_counts = map_chunks(
        docs,
        _count_words,
        "word long, last_byte int, count long, seen long",
        size=_TEXT_CHUNK_BYTES,
    )
    vocabulary = materialize_as_parquet(
        partial_counts.groupBy("word").agg(
            F.min("last_byte").alias("last_byte"),
            F.sum("count").alias("count"),
            F.sum("seen").alias("seen"),
        )
    )
    known_words = vocabulary.where(col("count") > 0)
    eligible_words = vocabulary.where(
        (col("count") >= max(min_symbol_count, 1)) & (col("word") != _END_WORD)
    )
    symbol_vocab = _top_k_words(
        eligible_words,
        "count",
        eligible_words.count() if word_symbols is None else word_symbols,
    )
    symbol_vocab["symbol"] = _NUM_BYTE_SYMBOLS + np.arange(len(symbol_vocab))
    frequent_words = _top_k_words(vocabulary, "seen", head_words)
    head = pd.concat(
        [symbol_vocab, frequent_words.assign(symbol=frequent_words["last_byte"])]
    ).drop_duplicates("word")
    head = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(head["word"]), head["count"].to_numpy(), head["symbol"].to_numpy())
    )

    # Each byte symbol also reserves one pseudo-count for an out-of-vocabulary word.
    masses = (
        np.concatenate([np.zeros(_NUM_BYTE_SYMBOLS), symbol_vocab["count"]])
        + _PSEUDO_COUNT
    )
    counts_by_byte = (
        known_words.groupBy("last_byte")
        .agg(F.sum("count").alias("tokens"), count("*").alias("words"))
        .collect()
    )
    for last_byte, num_tokens, num_words in counts_by_byte:
        masses[last_byte] += num_tokens + _PSEUDO_COUNT * num_words
    masses[:_NUM_BYTE_SYMBOLS] -= np.bincount(
        symbol_vocab["last_byte"], masses[_NUM_BYTE_SYMBOLS:], _NUM_BYTE_SYMBOLS
    )

    sequences = materialize_as_parquet(
        _encode_symbol_sequences(docs.where("learn"), head, _symbol_dtype(len(masses)))
    )
    parameters = _initial_parameters(masses, states)
    for _ in range(iterations):
        parameters = _m_step(_aggregate_expected_counts(sequences, parameters), masses)
    totals = (sum(row[name] for row in counts_by_byte) for name in ("tokens", "words"))
    return LanguageModel(vocabulary, head, masses, parameters, *totals)


def score_documents(
    docs: DataFrame, model: LanguageModel, keep: Sequence[ColumnOrName] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``score``, the log10 probability of each row's full text under the model.

    ``base_score`` is the log10 probability under a unigram model with add-0.5 smoothing over all known words and one
    unknown word. ``n_tokens`` includes the end token, ``n_known`` counts the tokens seen in training, and
    ``train_tokens`` is the size of the training set. Null or empty text is scored as just the end token. Duplicate
    rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    head = model.head
    parameters = model.parameters
    log_masses = np.log10(model.masses)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            words, last_bytes, bounds = _tokenize(batch["text"])
            in_head, counts, symbols = _lookup_head_words(head, words, last_bytes)
            lengths = np.diff(bounds)
            tail_idx = np.flatnonzero(~in_head)
            yield [
                batch["kept"],
                lengths,
                np.add.reduceat(counts > 0, bounds[:-1]),
                np.add.reduceat(np.log10(1 + counts / _PSEUDO_COUNT), bounds[:-1]),
                log10_likelihoods(parameters, symbols, lengths)
                - np.add.reduceat(log_masses[symbols], bounds[:-1]),
                pa.ListArray.from_arrays(
                    np.searchsorted(tail_idx, bounds), words[tail_idx]
                ),
            ]

    rows = docs.select(struct(*keep).alias("kept"), text_or_empty())
    score_schema = StructType.fromDDL(
        "n_tokens long, head_known long, head_lift double, path double, tail array<long>"
    )
    partial_scores = map_chunks(
        rows,
        score_batches,
        StructType([rows.schema["kept"], *score_schema]),
        size=_TEXT_CHUNK_BYTES,
    )
    # Materialize so that the generated row ids stay stable even if an executor is lost.
    partial_scores = materialize_as_parquet(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    tail_scores = (
        partial_scores.select("row", explode("tail").alias("word"))
        .join(model.vocabulary.where(col("count") > 0), "word")
        .groupBy("row")
        .agg(
            count("*").alias("tail_known"),
            F.sum(log10(1 + col("count") / _PSEUDO_COUNT)).alias("tail_lift"),
        )
    )
    # A token's lift is the log ratio of its smoothed count to that of an unknown word.
    log_counts = (
        col("head_lift")
        + zeroifnull("tail_lift")
        + col("n_tokens") * log10(lit(_PSEUDO_COUNT))
    )
    total_mass = model.tokens + _PSEUDO_COUNT * (model.distinct_tokens + 1)
    return partial_scores.join(tail_scores, "row", "left").select(
        "kept.*",
        "n_tokens",
        (col("head_known") + zeroifnull("tail_known")).alias("n_known"),
        lit(model.tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log10(lit(total_mass))).alias("base_score"),
        (log_counts + col("path")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and last byte of every token, and the token offsets that delimit each text."""
    words = split_words(texts)
    last_bytes = np.frombuffer(words.data, np.uint8)[words.starts + words.lengths - 1]
    text_ends = words.bounds[1:]
    bounds = sizes_to_bounds(np.diff(words.bounds) + 1)
    return (
        np.insert(words.hashes(), text_ends, _END_WORD),
        np.insert(last_bytes, text_ends, _END_BYTE),
        bounds,
    )


def _count_words(parts: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in parts:
        words, last_bytes, bounds = _tokenize(batch["text"])
        word_ids, unique_words = pd.factorize(words)
        last_byte_by_word = np.empty(len(unique_words), np.int32)
        last_byte_by_word[word_ids] = last_bytes
        train_mask = np.repeat(
            batch["learn"].to_numpy(zero_copy_only=False), np.diff(bounds)
        )
        yield [
            unique_words,
            last_byte_by_word,
            np.bincount(word_ids[train_mask], minlength=len(unique_words)),
            np.bincount(word_ids),
        ]


def _top_k_words(vocabulary: DataFrame, column: str, limit: int) -> pd.DataFrame:
    """Return the ``limit`` words with the highest ``column`` values, breaking ties by the smaller hash.

    A plain top-k would send ``limit`` rows from every partition to one task. Instead, the cutoff is computed from a
    histogram, which has at most ``sqrt(2 * n)`` rows for ``n`` tokens. Hashes are uniformly distributed, so words tied
    at the cutoff are sampled by hash range, keeping about twice as many as needed.
    """
    histogram = (
        vocabulary.groupBy(col(column).alias("value"))
        .count()
        .toArrow()
        .sort_by([("value", "descending")])
    )
    values, num_words = (array.to_numpy() for array in histogram.columns)
    cutoff_idx = np.searchsorted(np.cumsum(num_words), limit)
    if cutoff_idx < len(num_words):
        sample_fraction = (
            2 * (limit - num_words[:cutoff_idx].sum()) + _TIE_ALLOWANCE
        ) / num_words[cutoff_idx]
        is_sampled_tie = (col(column) == int(values[cutoff_idx])) & (
            col("word") / 2.0**64 + 0.5 <= float(sample_fraction)
        )
        vocabulary = vocabulary.where(
            (col(column) > int(values[cutoff_idx])) | is_sampled_tie
        )
    return (
        vocabulary.toArrow()
        .sort_by([(column, "descending"), ("word", "ascending")])
        .slice(0, limit)
        .to_pandas()
    )


def _lookup_head_words(
    head: Broadcast, words: np.ndarray, last_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return whether each token is in the broadcast vocabulary, its count (0 if absent) and its symbol."""
    index, head_counts, head_symbols = head.value
    positions = index.get_indexer(words)
    in_head = positions >= 0
    return (
        in_head,
        np.append(head_counts, 0)[positions],
        np.where(in_head, np.append(head_symbols, 0)[positions], last_bytes),
    )


def _symbol_dtype(num_symbols: int) -> np.dtype:
    return np.dtype("<u2" if num_symbols <= 1 << 16 else "<u4")


def _encode_symbol_sequences(
    docs: DataFrame, head: Broadcast, symbol_dtype: np.dtype
) -> DataFrame:
    """Encode each text as packed symbols, sorted by length so that a batch's sequences need similar step counts."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            words, last_bytes, bounds = _tokenize(batch["text"])
            *_, symbols = _lookup_head_words(head, words, last_bytes)
            yield [
                [
                    sequence.tobytes()
                    for sequence in np.split(symbols.astype(symbol_dtype), bounds[1:-1])
                ]
            ]

    return map_chunks(
        docs.select("text"), encode_batches, "symbols binary"
    ).sortWithinPartitions(length("symbols"))


def _initial_parameters(masses: np.ndarray, states: int) -> Parameters:
    """Initialise each state with a high self-transition probability and a seeded perturbation of the unigram model."""
    emission = masses[:, None] * np.random.default_rng(0).lognormal(
        size=(len(masses), states)
    )
    return _normalise_parameters(
        Parameters(np.ones((1, states)), 0.9 * np.eye(states) + 0.1 / states, emission)
    )


def _aggregate_expected_counts(
    sequences: DataFrame, parameters: Parameters
) -> Parameters:
    """Run the E-step: sum the expected counts within each task, then sum the tasks' matrices by row in a shuffle."""
    matrix = parameters.stacked().astype(np.float32)
    symbol_dtype = _symbol_dtype(len(parameters.emission))
    state_cols = [f"state_{state_idx}" for state_idx in range(matrix.shape[1])]

    def accumulate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        totals = np.zeros(matrix.shape)
        for batch in batches:
            symbols, bounds = unpack_binary_runs(batch["symbols"], symbol_dtype)
            totals += expected_counts(
                Parameters.unstack(matrix), symbols, np.diff(bounds)
            ).stacked()
        nonzero_rows = np.flatnonzero(totals.any(axis=1))
        yield [nonzero_rows, *totals[nonzero_rows].T]

    partial_counts = map_chunks(
        sequences,
        accumulate_counts,
        ", ".join(["row long", *(f"{state_col} double" for state_col in state_cols)]),
        "symbols",
    )
    total_counts = partial_counts.groupBy("row").sum(*state_cols).toArrow()
    counts = np.zeros(matrix.shape)
    counts[total_counts["row"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in total_counts.columns[1:]]
    )
    return Parameters.unstack(counts)


def _m_step(counts: Parameters, masses: np.ndarray) -> Parameters:
    """Run the M-step, smoothing each state's emissions towards the unigram model with one pseudo-token per symbol."""
    prior = len(masses) * masses[:, None] / masses.sum()
    return _normalise_parameters(
        Parameters(
            counts.start + _PSEUDO_COUNT,
            counts.transition + _PSEUDO_COUNT,
            counts.emission + prior,
        )
    )


def _normalise_parameters(weights: Parameters) -> Parameters:
    return Parameters(
        *(
            matrix / matrix.sum(axis=axis, keepdims=True)
            for matrix, axis in zip(weights, (1, 1, 0))
        )
    )

"""Scaled forward-backward algorithm for hidden Markov models, batched over many sequences.

See Rabiner, "A Tutorial on Hidden Markov Models" (1989). Sequences are packed in time-major order, longest first,
so that one matrix product advances all sequences that are still active.

A very long sequence would become a straggler, advancing one symbol per step, so it is split into segments that are
processed in parallel. Each segment is first reduced to a transfer matrix, and chaining these gives the exact
forward and backward messages at every split point.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from growthsieve.llm.words import sizes_to_bounds, expand_runs, ranges

# Transfer matrices cost several times more per symbol, so splitting only pays off from about this length.
# The threshold does not affect results.
SPLIT_THRESHOLD = 1 << 14


class Parameters(NamedTuple):
    """Start, transition and emission probabilities, or their expected counts. Emissions are indexed [symbol, state]."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def stacked(self) -> np.ndarray:
        """Stack the three arrays into one matrix with a column per state."""
        return np.vstack(self)

    @classmethod
    def unstack(cls, matrix: np.ndarray) -> "Parameters":
        """Rebuild the parameters from the output of :meth:`stacked`."""
        return cls(*np.split(matrix, [1, 1 + matrix.shape[1]]))


class _Segments(NamedTuple):
    """Segment ``lengths`` and the initial state distribution of each segment (``entering``).

    ``cuts`` holds the offsets at which a segment continues the previous one, and ``ahead`` holds the backward
    message at each of them: the scaled likelihood of the rest of the sequence, per state.
    """

    lengths: np.ndarray
    entering: np.ndarray
    cuts: np.ndarray
    ahead: np.ndarray


def log10_likelihoods(
    model: Parameters,
    symbols: np.ndarray,
    lengths: np.ndarray,
    cut_above: int = SPLIT_THRESHOLD,
) -> np.ndarray:
    """Return the exact log10 likelihood of each sequence over all state paths. Sequences must be non-empty."""
    segments = _split_sequences(model, symbols, lengths, cut_above)
    packed, positions, steps = _pack_sequences(symbols, segments.lengths)
    _, scales = _forward(model, segments, packed, steps)
    return np.add.reduceat(
        np.log10(scales, dtype=np.float64)[positions], sizes_to_bounds(lengths)[:-1]
    )


def expected_counts(
    model: Parameters,
    symbols: np.ndarray,
    lengths: np.ndarray,
    cut_above: int = SPLIT_THRESHOLD,
) -> Parameters:
    """Compute the expected start, transition and emission counts (the E-step of Baum-Welch)."""
    segments = _split_sequences(model, symbols, lengths, cut_above)
    packed, positions, steps = _pack_sequences(symbols, segments.lengths)
    posterior, scales = _forward(model, segments, packed, steps)
    messages = model.emission.take(packed, axis=0)
    messages /= scales[:, None]
    transition_sums = np.zeros(model.transition.shape)

    def backward_step(prev_idx: slice | np.ndarray, next_messages: np.ndarray) -> None:
        transition_sums[:] += posterior[prev_idx].T @ next_messages
        beta = next_messages @ model.transition.T
        messages[prev_idx] *= beta
        posterior[prev_idx] *= beta

    backward_step(positions[segments.cuts - 1], segments.ahead)
    for (start, end), (prev_start, _) in pairwise(reversed(steps)):
        backward_step(slice(prev_start, prev_start + end - start), messages[start:end])
    start_counts = posterior[positions[sizes_to_bounds(lengths)[:-1]]].sum(
        axis=0, keepdims=True
    )
    emission_counts = np.column_stack(
        [np.bincount(packed, weights, len(model.emission)) for weights in posterior.T]
    )
    return Parameters(start_counts, transition_sums * model.transition, emission_counts)


def _split_sequences(
    model: Parameters, symbols: np.ndarray, lengths: np.ndarray, cut_above: int
) -> _Segments:
    """Split each sequence of length ``n > cut_above`` into segments of ``sqrt(n)`` symbols; leave the rest whole."""
    strides = np.where(lengths > cut_above, np.sqrt(lengths).astype(np.int64), lengths)
    seq_idx, segment_idx = expand_runs(-(-lengths // strides))
    sizes = np.minimum(
        lengths[seq_idx] - segment_idx * strides[seq_idx], strides[seq_idx]
    )
    starts = sizes_to_bounds(sizes)
    partial = np.flatnonzero(sizes < lengths[seq_idx])
    continuations = np.flatnonzero(segment_idx)
    transfers = dict(
        zip(
            partial,
            _transfer_matrices(
                model, symbols[ranges(starts[partial], sizes[partial])], sizes[partial]
            ),
        )
    )

    initial_probs = np.repeat(model.start, len(sizes), axis=0)
    for segment in continuations:
        unnormalized = initial_probs[segment - 1] @ transfers[segment - 1]
        initial_probs[segment] = unnormalized / unnormalized.sum()
    backward_messages = np.ones((len(sizes) + 1, len(model.transition)))
    for segment in continuations[::-1]:
        likelihood = transfers[segment] @ backward_messages[segment + 1]
        backward_messages[segment] = likelihood / (initial_probs[segment] @ likelihood)
    return _Segments(
        sizes, initial_probs, starts[continuations], backward_messages[continuations]
    )


def _transfer_matrices(
    model: Parameters, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each segment's probability, up to a scale factor, indexed by its first state and the state after it."""
    packed, positions, steps = _pack_sequences(symbols, lengths)
    products = np.tile(np.eye(len(model.transition)), (len(lengths), 1, 1))
    for start, end in steps:
        current = (
            products[: end - start] * model.emission[packed[start:end], None]
        ) @ model.transition
        products[: end - start] = current / current.sum(axis=(1, 2), keepdims=True)
    return products[positions[sizes_to_bounds(lengths)[:-1]]]


def _argsort_by_length_desc(lengths: np.ndarray) -> np.ndarray:
    return np.argsort(-lengths, kind="stable")


def _pack_sequences(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Return the symbols in time-major order, each symbol's packed position, and the bounds of each time step."""
    seq_idx, step = expand_runs(lengths)
    step_bounds = sizes_to_bounds(np.bincount(step))
    positions = (
        step_bounds[step] + np.argsort(_argsort_by_length_desc(lengths))[seq_idx]
    )
    packed = np.empty(len(symbols), np.intp)
    packed[positions] = symbols
    return packed, positions, list(pairwise(step_bounds.tolist()))


def _forward(
    model: Parameters,
    segments: _Segments,
    packed: np.ndarray,
    steps: list[tuple[int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the filtered state distribution after each symbol, and each symbol's probability given its prefix."""
    filtered = model.emission.take(packed, axis=0)
    scales = np.empty((len(packed), 1), filtered.dtype)
    ones = np.ones((filtered.shape[1], 1), filtered.dtype)
    predicted = segments.entering[_argsort_by_length_desc(segments.lengths)]
    for start, end in steps:
        current = filtered[start:end]
        current *= predicted[: end - start]
        current /= np.dot(current, ones, out=scales[start:end])
        predicted = np.dot(current, model.transition)
    return filtered, scales[:, 0]

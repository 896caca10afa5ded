"""Exact top-k inner product search within one tile, based on LEMP (Teflioudi, Gemulla and Mykytiuk, 2015).

An inner product is the product of two norms and a cosine. Rows are bucketed by norm in descending order, so an
anchor's current score threshold translates into a minimum cosine per bucket. If that exceeds 1, the bucket is pruned.
Otherwise it bounds each coordinate of a row's unit vector, most tightly at the anchor's largest-magnitude coordinates
(its *focus* coordinates). A bucket stores a sorted list per coordinate, so each bound is a range lookup. Only rows
that fall within all ranges are verified.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Exclusive upper bound on every squared norm, and therefore on the magnitude of every score.
SCORE_LIMIT = 1 << 62
_MIN_BUCKET_ROWS, _MAX_BUCKET_ROWS = 32, 1024
_BUCKET_LENGTH_RATIO = 0.9
_ANCHORS_AT_ONCE, _PAIRS_AT_ONCE = 256, 4096
# Above this fraction of all pairs, pruning candidates with one matrix product is faster than gathering them.
_DENSITY_THRESHOLD = 0.02
# Tolerance applied to every floating-point bound, chosen to be much larger than the rounding error.
_EPSILON = 1e-6


@dataclass(frozen=True)
class Vectors:
    """Integer vectors, one per row of ``values``, with their norms (``lengths``) and unit vectors (``directions``)."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    directions: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, values: np.ndarray) -> "Vectors":
        """Compute norms and unit vectors. Zero vectors get a zero direction; other integer vectors have norm >= 1."""
        norms = np.linalg.norm(values, axis=1)
        return cls(ids, labels, values, norms, values / np.maximum(norms, 1)[:, None])

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, index: np.ndarray | slice) -> "Vectors":
        return Vectors(*(column[index] for column in vars(self).values()))


class Bucket:
    """Rows of similar norm, indexed by one sorted list per coordinate of their unit vectors."""

    def __init__(self, rows: Vectors) -> None:
        self.rows = rows
        self.shortest = rows.lengths.min()
        self.longest = rows.lengths.max()
        order = np.argsort(rows.directions.T, axis=1)
        sorted_lists = np.take_along_axis(rows.directions.T, order, axis=1)
        self._lists = self._shifted(
            sorted_lists, np.arange(len(sorted_lists))[:, None]
        ).ravel()
        self._places = np.empty(order.shape, np.int16)
        np.put_along_axis(self._places, order, np.arange(len(rows)), axis=1)

    def least_cosines(
        self, anchor_norms: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return the minimum cosine a row in this bucket needs to reach each anchor's score threshold."""
        scale = anchor_norms * np.where(thresholds > 0, self.longest, self.shortest)
        fallback = np.where(thresholds > 0, np.inf, -np.inf)
        return np.divide(thresholds, scale, out=fallback, where=scale > 0) - _EPSILON

    def candidates(
        self, anchors: Vectors, focus: np.ndarray, min_cosines: np.ndarray
    ) -> np.ndarray:
        """Return an anchor-by-row mask of the rows within the feasible range of every ``focus`` coordinate."""
        low, high = feasible_ranges(
            np.take_along_axis(anchors.directions, focus, axis=1), min_cosines[:, None]
        )
        starts, stops = (
            (
                np.searchsorted(self._lists, self._shifted(bound, focus), side)
                - focus * len(self.rows)
            ).astype(np.int16)
            for bound, side in ((low, "left"), (high, "right"))
        )
        in_range = np.ones((len(anchors), len(self.rows)), bool)
        for coordinate, start, stop in zip(focus.T, starts.T, stops.T):
            ranks = self._places[coordinate]
            in_range &= (ranks >= start[:, None]) & (ranks < stop[:, None])
        return in_range

    @staticmethod
    def _shifted(values: np.ndarray, coordinates: np.ndarray) -> np.ndarray:
        """Offset values by coordinate so all lists form one sorted array, searchable for all anchors in one call."""
        return values + 4 * coordinates


def feasible_ranges(
    coordinates: np.ndarray, min_cosines: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return bounds on a unit vector's coordinate, given another unit vector's coordinate and their minimum cosine.

    The two vectors' angles to the coordinate axis differ by at most the angle between the vectors.
    """
    to_axis, max_gap = (
        np.arccos(np.clip(values, -1, 1)) for values in (coordinates, min_cosines)
    )
    return (
        np.cos(np.minimum(to_axis + max_gap, np.pi)) - _EPSILON,
        np.cos(np.maximum(to_axis - max_gap, 0)) + _EPSILON,
    )


def bucket_by_length(rows: Vectors) -> Iterator[Bucket]:
    """Yield buckets in descending norm order. A bucket ends once the norm drops by 10%, subject to size limits."""
    order, start = np.argsort(-rows.lengths), 0
    negated_norms = -rows.lengths[order]
    while start < len(rows):
        n_similar = (
            np.searchsorted(
                negated_norms, negated_norms[start] * _BUCKET_LENGTH_RATIO, "right"
            )
            - start
        )
        size = np.clip(n_similar, _MIN_BUCKET_ROWS, _MAX_BUCKET_ROWS)
        yield Bucket(rows[order[start : start + size]])
        start += size


class TopKTracker:
    """The running top-k rows per anchor and score band, ordered by score descending, then id ascending.

    ``lows`` and ``highs`` have one row per anchor and one column per band. Empty slots have the score ``-SCORE_LIMIT``.
    """

    def __init__(self, lows: np.ndarray, highs: np.ndarray, count: int) -> None:
        self._lows = np.where(lows <= highs, lows, SCORE_LIMIT)
        self._highs = highs
        self.scores = np.full((*lows.shape, count), -SCORE_LIMIT)
        self.ids = np.zeros_like(self.scores)

    def thresholds(self) -> np.ndarray:
        """Return, per anchor, the minimum score a row needs to enter the top-k of any band."""
        return np.maximum(self._lows, self.scores[:, :, -1]).min(axis=1)

    def offer(
        self, anchor_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored rows into the top-k, evicting lower-ranked entries."""
        k = self.scores.shape[2]
        for band in range(self.scores.shape[1]):
            kth_score = self.scores[anchor_idx, band, -1]
            kth_id = self.ids[anchor_idx, band, -1]
            qualifies = (scores > kth_score) | (scores == kth_score) & (ids < kth_id)
            qualifies &= (scores >= self._lows[anchor_idx, band]) & (
                scores <= self._highs[anchor_idx, band]
            )
            affected = np.unique(anchor_idx[qualifies])
            all_anchors = np.concatenate(
                [np.repeat(affected, k), anchor_idx[qualifies]]
            )
            all_ids = np.concatenate([self.ids[affected, band].ravel(), ids[qualifies]])
            all_scores = np.concatenate(
                [self.scores[affected, band].ravel(), scores[qualifies]]
            )
            order = np.lexsort((all_ids, -all_scores, all_anchors))
            top_idx = order[
                np.searchsorted(all_anchors[order], affected)[:, None] + np.arange(k)
            ]
            self.ids[affected, band], self.scores[affected, band] = (
                all_ids[top_idx],
                all_scores[top_idx],
            )


def search(
    anchors: Vectors,
    rows: Vectors,
    top_k: TopKTracker,
    same_label: bool,
    focus_size: int,
) -> int:
    """Update ``top_k`` with each anchor's best rows and return the number of candidate pairs.

    ``same_label`` selects rows with the anchor's label or rows with any other label. Self-matches are excluded.
    """
    focus = np.argsort(-np.abs(anchors.directions), axis=1)[:, :focus_size]
    n_candidates = 0
    for bucket in bucket_by_length(rows):
        thresholds = top_k.thresholds()
        min_cosines = bucket.least_cosines(anchors.lengths, thresholds)
        active_idx = np.flatnonzero(min_cosines <= 1)
        if not len(active_idx):
            break
        for batch_idx in np.split(
            active_idx, range(_ANCHORS_AT_ONCE, len(active_idx), _ANCHORS_AT_ONCE)
        ):
            anchor_batch = anchors[batch_idx]
            pair_mask = bucket.candidates(
                anchor_batch, focus[batch_idx], min_cosines[batch_idx]
            )
            pair_mask &= (
                anchor_batch.labels[:, None] == bucket.rows.labels
            ) == same_label
            pair_mask &= anchor_batch.ids[:, None] != bucket.rows.ids
            n_candidates += np.count_nonzero(pair_mask)
            anchor_idx, row_idx, scores = _verify_candidates(
                anchor_batch, bucket.rows, pair_mask, thresholds[batch_idx]
            )
            top_k.offer(batch_idx[anchor_idx], bucket.rows.ids[row_idx], scores)
    return n_candidates


def _verify_candidates(
    anchors: Vectors, rows: Vectors, pair_mask: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the anchor indices, row indices and exact scores of candidate pairs.

    Every pair in ``pair_mask`` that reaches its anchor's threshold is included; pairs below it may be included too.
    """
    if np.count_nonzero(pair_mask) > _DENSITY_THRESHOLD * pair_mask.size:
        upper_bounds = (anchors.directions @ rows.directions.T + _EPSILON) * np.outer(
            anchors.lengths, rows.lengths
        )
        pair_mask = pair_mask & (upper_bounds >= thresholds[:, None])
    anchor_idx, row_idx = np.nonzero(pair_mask)
    scores = np.empty(len(anchor_idx), np.int64)
    for start in range(0, len(scores), _PAIRS_AT_ONCE):
        batch = slice(start, start + _PAIRS_AT_ONCE)
        scores[batch] = np.einsum(
            "ij,ij->i",
            anchors.values[anchor_idx[batch]],
            rows.values[row_idx[batch]],
            dtype=np.int64,
        )
    return anchor_idx, row_idx, scores

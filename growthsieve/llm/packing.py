"""Sequence packing for training data using the Sum-of-Squares bin packing algorithm (Csirik et al., 2006).

A histogram counts the open (partially filled) windows at each fill level. Each document is assigned to the level that
minimizes the sum of squared counts. This keeps windows available at every level, so most later documents can fill one
exactly. The algorithm is online: it needs no lookahead and emits each window as soon as it is full.

Each task tokenizes and packs its own input partition, so neither text nor tokens are shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    monotonically_increasing_id,
    substr,
    xxhash64,
)

from growthsieve.llm.batches import map_chunks, text_or_empty
from growthsieve.llm.tokenizing import Tokenizer, encode_batches

TOKEN_ID_DTYPE = np.dtype("<u4")
# Per-task limits on the tokens buffered in open windows and in one output batch.
_OPEN_TOKENS, _BATCH_TOKENS = 16 << 20, 1 << 20
_SEQUENCE_SCHEMA = (
    "n_tokens long, token_ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


class Piece(NamedTuple):
    """A contiguous slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> "Piece":
        """Return a slice as a copy rather than a view, so an open window does not keep a whole batch in memory."""
        return self._replace(start=self.start + start, ids=self.ids[start:end].copy())


Window = list[Piece]


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenize and pack documents into one row per sequence: ``sequence_id``, ``n_tokens``, ``token_ids``, ``pieces``.

    Each document is tokenized in full and terminated with ``end_id``; every token belongs to exactly one piece.
    Pieces are listed in sequence order, each with its ``doc_id``, its ``start`` in the document, its ``length``, the
    document's total ``doc_tokens`` and its ``offset`` in the sequence. ``token_ids`` are encoded as little-endian
    uint32 and padded to ``capacity`` unless ``n_tokens`` is a power of two. Sequence ids are unique but not
    consecutive. See :func:`pack_pieces` for ``max_padding``.

    Null or empty text produces only ``end_id``. Duplicate rows and rows with a null or duplicate id are packed like
    any other. Other columns are ignored, and empty input returns no rows. Each partition is sorted by ``doc_id`` hash
    before packing, so task retries are deterministic.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ValueError("capacity must be positive and max_padding between 0 and 1")

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch, (ids, bounds) in encode_batches(batches, tokenizer):
            ids = np.insert(ids.astype(TOKEN_ID_DTYPE), bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(bounds.tolist())
            ):
                yield Piece(doc_id, end - start, 0, ids[start:end])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        windows = pack_pieces(
            tokenize_documents(batches),
            capacity,
            max_padding,
            max(_OPEN_TOKENS // capacity, 1),
        )
        for window_batch in batched(windows, max(_BATCH_TOKENS // capacity, 1)):
            yield [
                *map(
                    list,
                    zip(
                        *(
                            _build_sequence(window, capacity, pad_id)
                            for window in window_batch
                        )
                    ),
                )
            ]

    input_df = docs.select(col("doc_id").cast("long"), text_or_empty())
    sequences = map_chunks(
        input_df.sortWithinPartitions(xxhash64("doc_id"), "doc_id", "text"),
        pack_partition,
        _SEQUENCE_SCHEMA,
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode :func:`pack_documents` output into one row per piece, with its ``sequence_id`` and ``token_ids``."""
    ids = substr(
        "token_ids",
        col("offset") * TOKEN_ID_DTYPE.itemsize + 1,
        col("length") * TOKEN_ID_DTYPE.itemsize,
    )
    return sequences.select("sequence_id", inline("pieces"), "token_ids").withColumn(
        "token_ids", ids
    )


def pack_pieces(
    documents: Iterable[Piece], capacity: int, max_padding: float, max_open: int
) -> Iterator[Window]:
    """Pack a stream of documents into windows.

    A document longer than ``capacity`` is split into full windows, and its remainder is packed as usual.

    Open windows are flushed at the end of the stream and whenever there are more than ``max_open`` of them. If the
    overall padding ratio would exceed ``max_padding``, the least-filled windows are first split up to fill the others,
    until the ratio is met or the total padding is less than one window. With ``max_padding=1``, only documents longer
    than ``capacity`` are split.
    """
    level_index = FillLevelIndex(capacity)
    for document in documents:
        for start in range(0, len(document.ids), capacity):
            yield from level_index.place(document.part(start, start + capacity))
        if level_index.open_windows > max_open:
            yield from level_index.close(max_padding)
            level_index = FillLevelIndex(capacity)
    yield from level_index.close(max_padding)


class FillLevelIndex:
    """Open windows indexed by fill level. Empty and full windows are excluded from ``counts``."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open_windows = self._full_windows = 0
        self._windows: dict[int, list[Window]] = {}

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding ``size`` tokens minimizes the sum of squares; 0 means a new window.

        Ties go to the highest level.
        """
        source_counts = self.counts[: self.capacity - size + 1]
        target_counts = self.counts[size:]
        # Decrementing a count n changes its square by 1 - 2n; incrementing it changes its square by 2n + 1.
        source_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        target_delta = 2 * target_counts + 1
        source_delta[0] = target_delta[-1] = 0
        return (
            len(source_counts) - 1 - int((source_delta + target_delta)[::-1].argmin())
        )

    def place(self, piece: Piece) -> list[Window]:
        """Add a piece to a window at :meth:`best_level`. Return ``[window]`` if it is now full, otherwise ``[]``."""
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            self._full_windows += 1
            return [window]
        self._windows.setdefault(level, []).append(window)
        self.counts[level] += 1
        self.open_windows += 1
        return []

    def close(self, max_padding: float) -> list[Window]:
        """Flush all open windows, redistributing as few as ``max_padding`` requires into the others' largest gaps."""
        levels = np.repeat(np.arange(self.capacity + 1), self.counts).tolist()
        windows = [self._take(level) for level in levels]
        total_fill = self._full_windows + sum(levels) / self.capacity
        limit = (
            max(math.ceil(total_fill), math.floor(total_fill / (1 - max_padding)))
            if max_padding < 1
            else math.inf
        )
        n_excess = max(self._full_windows + len(windows) - limit, 0)
        pending_pieces = [piece for window in windows[:n_excess] for piece in window]
        for window, level in zip(windows[n_excess:], levels[n_excess:]):
            while pending_pieces and (gap := self.capacity - level):
                piece = pending_pieces.pop()
                if len(piece.ids) > gap:
                    pending_pieces.append(piece.part(gap))
                window.append(piece.part(0, gap))
                level += len(window[-1].ids)
        return windows[n_excess:]

    def _take(self, level: int) -> Window:
        self.counts[level] -= 1
        self.open_windows -= 1
        return self._windows[level].pop()


def _build_sequence(
    window: Window, capacity: int, pad_id: int
) -> tuple[int, bytes, list[tuple]]:
    ids = np.full(capacity, pad_id, TOKEN_ID_DTYPE)
    pieces = []
    offset = 0
    for piece in window:
        ids[offset : offset + len(piece.ids)] = piece.ids
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return (
        offset,
        ids[: offset if offset.bit_count() == 1 else capacity].tobytes(),
        pieces,
    )

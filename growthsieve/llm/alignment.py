"""Token alignment between two tokenizers, A and B, on the same texts, for cross-vocabulary distillation.

Each tokenization is a token-by-byte incidence matrix. Multiplying A's matrix by the transpose of B's gives one entry,
an *overlap link*, per pair of tokens that share bytes. Token boundaries common to both tokenizers split a text into
*groups*. The same product on token-by-group matrices gives *group links* between all A and B tokens in a group.

Each batch of texts is computed as one block-diagonal product within a task. Only counts per id pair are shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    length,
    monotonically_increasing_id,
    shiftleft,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from growthsieve.execution import MAX_BROADCAST_ROWS, materialize_as_parquet
from growthsieve.functions import ColumnOrName
from growthsieve.llm.batches import map_chunks, text_or_empty
from growthsieve.llm.sparse import Csr, SparseMatrix, multiply_in_blocks
from growthsieve.llm.tokenizing import Tokenizer, encode_batches
from growthsieve.llm.words import pack_binary_runs, sizes_to_bounds, unpack_binary_runs

TokenizerPair = tuple[Tokenizer, Tokenizer]
LinkKind = Literal["overlap", "group"]

# Two tokenizations and their matrices use on the order of 100 bytes per byte of text, so keep chunks small.
_CHUNK_TEXT_BYTES = 1 << 20
_CHUNK_ID_BYTES = 256 << 10
# Separator after an id in serialized groups, by what follows: same-side id, B's ids, next group, end of text.
_SEPARATORS = (",", "|", ";", "")
_SAME_SIDE, _OTHER_SIDE, _NEXT_GROUP, _TEXT_END = range(len(_SEPARATORS))


def align_texts(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    keep: Sequence[ColumnOrName] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and both tokenizations of each full text. Materialize this for downstream use.

    ``a_ids`` and ``b_ids`` are packed using each tokenizer's ``id_type``, with token counts in ``n_a`` and ``n_b``.
    ``n_groups`` and ``n_group_links`` count the groups and their links, and ``groups`` serializes the groups in the
    form ``a1,a2|b1;a3|b2,b3``.

    A text has no tokens if it is null or empty, or if either tokenization does not reproduce it byte for byte.
    Duplicate rows are preserved, other columns are ignored, and empty input produces no rows.
    """
    if tokenizers[0].leading_space != tokenizers[1].leading_space:
        raise ValueError(
            "either both tokenizers must put a space before a text, or neither"
        )

    def align_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        byte_lengths = [tok.byte_lengths() for tok in tokenizers]
        id_strings = _build_id_strings(max(len(tok.spellings) for tok in tokenizers))
        for chunk, a_encoded, b_encoded in encode_batches(chunks, *tokenizers):
            encodings, texts = (a_encoded, b_encoded), tokenizers[0].as_read(
                chunk["text"]
            )
            is_lossless = _tokens_match_texts(
                *a_encoded, tokenizers[0].spellings, texts
            ) & _tokens_match_texts(*b_encoded, tokenizers[1].spellings, texts)
            a, b = (
                _TokenizedBatch(*_filter_token_ids(is_lossless, *encoded), lengths)
                for encoded, lengths in zip(encodings, byte_lengths)
            )
            batch = _AlignedBatch(a, b)
            yield [
                *chunk["kept"].flatten(),
                *(
                    np.diff(bounds)
                    for bounds in (a.bounds, b.bounds, batch.group_bounds)
                ),
                batch.group_links_per_text(),
                batch.spelled_groups(id_strings).cast(pa.string()),
                *(
                    pack_binary_runs(side.ids, side.bounds).cast(pa.binary())
                    for side in (a, b)
                ),
            ]

    input_df = docs.select(struct(*keep).alias("kept"), text_or_empty())
    added_ddl = "n_a long, n_b long, n_groups long, n_group_links long, groups string, a_ids binary, b_ids binary"
    schema = StructType(
        [*input_df.schema["kept"].dataType, *StructType.fromDDL(added_ddl)]
    )
    return map_chunks(input_df, align_partition, schema, size=_CHUNK_TEXT_BYTES)


def build_token_links(
    aligned_df: DataFrame,
    tokenizers: TokenizerPair,
    kind: LinkKind = "overlap",
    keep: Sequence[ColumnOrName] = ("doc_id",),
) -> DataFrame:
    """Expand :func:`align_texts` output to one row per link, with the ``keep`` columns and each token's index and id.

    Indexes are relative to the text. ``weight`` is the number of shared bytes, or 1 for a group link.
    """

    def expand_links(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk, batch in _iter_aligned_batches(chunks, tokenizers):
            for a, b, weight in batch.links(kind):
                text_indexes = batch.a.texts[a]
                token_indexes = (
                    a - batch.a.bounds[text_indexes],
                    b - batch.b.bounds[text_indexes],
                )
                yield [
                    *chunk["kept"].take(text_indexes).flatten(),
                    *token_indexes,
                    batch.a.ids[a],
                    batch.b.ids[b],
                    weight,
                ]

    input_df = aligned_df.select(struct(*keep).alias("kept"), "a_ids", "b_ids")
    added_fields = StructType.fromDDL(
        "a_index long, b_index long, a_id long, b_id long, weight long"
    )
    return map_chunks(
        input_df,
        expand_links,
        StructType([*input_df.schema["kept"].dataType, *added_fields]),
        "a_ids",
        _CHUNK_ID_BYTES,
    )


def count_links(
    aligned_df: DataFrame, tokenizers: TokenizerPair, kind: LinkKind = "overlap"
) -> DataFrame:
    """Count ``links`` per linked ``a_id`` and ``b_id`` pair across all texts in :func:`align_texts` output.

    ``is_best`` flags the most frequently linked A ids for each B id, including ties, giving a vocabulary mapping.
    """

    def count_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for _, batch in _iter_aligned_batches(chunks, tokenizers):
            if kind == "group":
                yield from map(list, batch.group_links_by_id())
            elif len(batch.a.ids):
                keys = np.concatenate(
                    [batch.id_pairs(links) for links in batch.links(kind)]
                )
                keys, counts = np.unique(keys, return_counts=True)
                yield [*np.divmod(keys, 1 << 32), counts]

    input_df = aligned_df.select("a_ids", "b_ids")
    schema = "a_id long, b_id long, links long"
    partial_counts_df = map_chunks(
        input_df, count_partition, schema, "a_ids", _CHUNK_ID_BYTES
    )
    totals_df = partial_counts_df.groupBy("a_id", "b_id").agg(
        F.sum("links").alias("links")
    )
    return totals_df.withColumn(
        "is_best", col("links") == F.max("links").over(Window.partitionBy("b_id"))
    )


def compute_link_support(
    aligned_df: DataFrame,
    tokenizers: TokenizerPair,
    counts_df: DataFrame,
    keep: Sequence[ColumnOrName] = ("doc_id",),
    head_pairs: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Score each text's overlap links against materialized :func:`count_links` output.

    Returns the ``keep`` columns, ``n_links``, ``n_best`` (links whose pair is flagged ``is_best``) and ``count_sum``
    (the sum of pair counts over all links). Pairs missing from ``counts_df`` count as 0. Up to ``head_pairs`` of the
    most frequent pairs are broadcast, so the join for the remaining pairs has no hot keys. The split does not affect
    the result.
    """
    counts_df = counts_df.withColumn("key", shiftleft("a_id", 32) + col("b_id"))
    head_threshold = _min_head_count(counts_df, head_pairs)
    head = (
        counts_df.where(col("links") >= head_threshold)
        .select("key", "links", "is_best")
        .toArrow()
    )
    head = aligned_df.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in head.columns]
    )

    def score_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        # Pairs missing from the broadcast head get index -1, which selects the appended zero.
        key_index, link_counts, is_best = pd.Index(head.value[0]), *(
            np.append(column, 0) for column in head.value[1:]
        )
        for chunk, batch in _iter_aligned_batches(chunks, tokenizers):
            links = SparseMatrix(
                *map(
                    np.concatenate,
                    zip(*batch.links("overlap"), [np.empty(0, np.int64)] * 3),
                )
            )
            keys, bounds = batch.id_pairs(links), np.searchsorted(
                links.rows, batch.a.bounds
            )
            positions = key_index.get_indexer(keys)
            sums = (
                np.diff(sizes_to_bounds(values[positions])[bounds])
                for values in (is_best, link_counts)
            )
            is_tail = positions < 0
            tail_bounds = np.searchsorted(np.flatnonzero(is_tail), bounds)
            yield [
                chunk["kept"],
                np.diff(bounds),
                *sums,
                pa.ListArray.from_arrays(tail_bounds, keys[is_tail]),
            ]

    input_df = aligned_df.select(struct(*keep).alias("kept"), "a_ids", "b_ids")
    added_fields = StructType.fromDDL(
        "n_links long, n_best long, count_sum long, tail array<long>"
    )
    support_df = map_chunks(
        input_df,
        score_partition,
        StructType([input_df.schema["kept"], *added_fields]),
        "a_ids",
        _CHUNK_ID_BYTES,
    )
    if head_threshold:
        support_df = _add_tail_support(
            support_df, counts_df.where(col("links") < head_threshold)
        )
    return support_df.select("kept.*", "n_links", "n_best", "count_sum")


class _TokenizedBatch:
    """One tokenization of a batch. ``bounds`` holds text boundaries in ``ids``; ``offsets`` holds token byte offsets."""

    def __init__(
        self, ids: np.ndarray, bounds: np.ndarray, byte_lengths: np.ndarray
    ) -> None:
        self.ids = ids
        self.bounds = bounds
        self.vocabulary_size = len(byte_lengths)
        self.offsets = sizes_to_bounds(byte_lengths[ids])

    @cached_property
    def texts(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def by_byte(self) -> Csr:
        return Csr.incidence(
            self.offsets, np.arange(self.offsets[-1]), self.offsets[-1]
        )


class _AlignedBatch:
    """Both tokenizations of the same bytes. Each text ends on a shared token boundary, so links never cross texts."""

    def __init__(self, a: _TokenizedBatch, b: _TokenizedBatch) -> None:
        self.a, self.b = a, b

    @cached_property
    def members(self) -> list[Csr]:
        """The group-by-token incidence matrix for each side."""
        boundary_counts = np.zeros(self.a.offsets[-1] + 1, np.uint8)
        for side in (self.a, self.b):
            boundary_counts[side.offsets] += 1
        return [
            Csr.incidence(
                np.flatnonzero(boundary_counts[side.offsets] == 2),
                np.arange(len(side.ids)),
                len(side.ids),
            )
            for side in (self.a, self.b)
        ]

    @cached_property
    def group_bounds(self) -> np.ndarray:
        return np.searchsorted(self.members[0].bounds, self.a.bounds)

    def links(self, kind: LinkKind) -> Iterator[SparseMatrix]:
        if kind == "group":
            return multiply_in_blocks(self.members[0].transposed(), self.members[1])
        return multiply_in_blocks(self.a.by_byte(), self.b.by_byte().transposed())

    def id_pairs(self, links: SparseMatrix) -> np.ndarray:
        return self.a.ids[links.rows].astype(np.int64) << 32 | self.b.ids[links.columns]

    def group_links_by_id(self) -> Iterator[SparseMatrix]:
        """Count group links per id pair, pre-aggregating ids within each group to keep long unaligned spans cheap."""
        a_groups, b_groups = (members.transposed().columns for members in self.members)
        num_groups = self.members[0].height
        ids_by_group = Csr.counting(
            self.a.ids, a_groups, self.a.vocabulary_size, num_groups
        )
        return multiply_in_blocks(
            ids_by_group,
            Csr.counting(b_groups, self.b.ids, num_groups, self.b.vocabulary_size),
        )

    def group_links_per_text(self) -> np.ndarray:
        a_sizes, b_sizes = (np.diff(members.bounds) for members in self.members)
        return np.diff(sizes_to_bounds(a_sizes * b_sizes)[self.group_bounds])

    def spelled_groups(self, id_strings: pa.Array) -> pa.Array:
        (a, b), (a_members, b_members) = (self.a, self.b), self.members
        a_separators, b_separators = (
            np.full(len(side.ids), _SAME_SIDE, np.int32) for side in (a, b)
        )
        a_separators[a_members.bounds[1:] - 1] = _OTHER_SIDE
        b_separators[b_members.bounds[1:] - 1] = _NEXT_GROUP
        b_separators[b.bounds[b.bounds > 0] - 1] = _TEXT_END
        sizes = np.column_stack(
            [np.diff(a_members.bounds), np.diff(b_members.bounds)]
        ).ravel()
        is_a = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        string_indexes = np.empty(len(is_a), np.int32)
        for side, separators, mask in (
            (a, a_separators, is_a),
            (b, b_separators, ~is_a),
        ):
            string_indexes[mask] = (
                side.ids.astype(np.int32) * len(_SEPARATORS) + separators
            )
        data, offsets = unpack_binary_runs(id_strings.take(string_indexes), np.uint8)
        return pack_binary_runs(data, offsets[a.bounds + b.bounds])


def _iter_aligned_batches(
    chunks: Iterator[pa.RecordBatch], tokenizers: TokenizerPair
) -> Iterator[tuple[pa.RecordBatch, _AlignedBatch]]:
    column_specs = [
        (name, tok.id_type, tok.byte_lengths())
        for name, tok in zip(("a_ids", "b_ids"), tokenizers)
    ]
    for chunk in chunks:
        yield chunk, _AlignedBatch(
            *(
                _TokenizedBatch(*unpack_binary_runs(chunk[name], id_type), lengths)
                for name, id_type, lengths in column_specs
            )
        )


def _build_id_strings(vocabulary_size: int) -> pa.Array:
    """Build a lookup table of every id below ``vocabulary_size`` as a decimal string, suffixed with each separator."""
    token_ids, separator_indexes = np.divmod(
        np.arange(vocabulary_size * len(_SEPARATORS)), len(_SEPARATORS)
    )
    digits = pa.array(token_ids).cast(pa.string())
    return pc.binary_join_element_wise(
        digits, pa.array(_SEPARATORS).take(separator_indexes), ""
    ).cast(pa.large_binary())


def _tokens_match_texts(
    ids: np.ndarray, bounds: np.ndarray, token_bytes: pa.Array, texts: pa.Array
) -> np.ndarray:
    """Return a mask of the texts whose tokens decode back to the same bytes."""
    data, offsets = unpack_binary_runs(token_bytes.take(ids), np.uint8)
    return pc.equal(pack_binary_runs(data, offsets[bounds]), texts).to_numpy(
        zero_copy_only=False
    )


def _filter_token_ids(
    text_mask: np.ndarray, ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return ids[np.repeat(text_mask, np.diff(bounds))], sizes_to_bounds(
        np.diff(bounds) * text_mask
    )


def _min_head_count(counts_df: DataFrame, limit: int) -> int:
    """Return a power-of-two count threshold met by at most ``limit`` pairs, or 0 if all pairs fit within ``limit``."""
    bit_length_col = length(F.bin("links")).alias("bits")
    for bit_length, num_pairs in sorted(
        counts_df.groupBy(bit_length_col).count().collect(), reverse=True
    ):
        limit -= num_pairs
        if limit < 0:
            return 1 << bit_length
    return 0


def _add_tail_support(support_df: DataFrame, tail_counts_df: DataFrame) -> DataFrame:
    # Materialize so the generated row ids stay stable even if executors are lost later.
    support_df = materialize_as_parquet(
        support_df.withColumn("row", monotonically_increasing_id())
    )
    tail_support_df = (
        support_df.select("row", explode("tail").alias("key"))
        .join(tail_counts_df, "key")
        .groupBy("row")
        .agg(
            count_if("is_best").alias("tail_n_best"),
            F.sum("links").alias("tail_count_sum"),
        )
    )
    totals = {
        name: col(name) + zeroifnull(f"tail_{name}") for name in ("n_best", "count_sum")
    }
    return (
        support_df.drop("tail").join(tail_support_df, "row", "left").withColumns(totals)
    )

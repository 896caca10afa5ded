"""Detect benchmark items in documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document even if the item is
fully contained. As in LSH Ensemble (Zhu et al., 2016), partitioning by size turns a containment threshold into a
usable Jaccard threshold. Items are partitioned by shingle count, in powers of two. For each partition, a document
is covered with half-overlapping windows of twice that size, so a copied item falls within one window and is
similar to it regardless of document length. This similarity lower bound determines the partition's number of hash
functions. A document and an item whose signatures collide in any position are then compared exactly.

An item shorter than the shingle width is treated as a single shingle of its own length. Each such length forms an
additional partition, for which the documents are shingled again.

Items are indexed in blocks of bounded size. Blocks are broadcast one at a time, with one scan of the documents per
block; document text is never shuffled.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from growthsieve.execution import broadcast_if_small, materialize_as_parquet
from growthsieve.llm.batches import map_chunks, row_identity, row_struct, text_or_empty
from growthsieve.llm.words import (
    sizes_to_bounds,
    unique_per_run,
    expand_runs,
    mix64,
    ranges,
    hash_shingles,
    split_unicode_words,
)

# Estimated size of an item's signature in the index, excluding its shingles.
_SIGNATURE_BYTES = 1000


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    miss_rate: float = 1e-4,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Return pairs of document row and item (``item_id``, ``text``) with ``containment`` of at least ``threshold``.

    Containment is the exact fraction of the item's distinct ``width``-word shingles found anywhere in the document.
    Punctuation and ASCII case are ignored, and in scripts without spaces each character is a word. An item copied
    contiguously is missed with probability at most ``miss_rate``; one scattered across a document may be missed
    more often. ``text_hash`` distinguishes documents that share a ``doc_id``.

    Null texts and texts with no words never match. An item with fewer than ``width`` words matches wherever they
    appear consecutively, so exclude items such as "Yes". Duplicate items count once. Items are indexed in blocks of
    about ``block_bytes``.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold must be in (0, 1] and miss_rate in (0, 1)")
    docs = docs.select(row_identity(), text_or_empty()).select("identity.*", "text")
    items = items.select(col("item_id").cast("long"), text_or_empty())
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _SIGNATURE_BYTES)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)

    def search_block(block_id: int) -> DataFrame:
        block_items = (
            items.where(pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id)
            .distinct()
            .toArrow()
        )
        widths = np.minimum(
            np.diff(split_unicode_words(block_items["text"]).bounds), width
        )
        indexes = {
            item_width: _build_item_index(
                block_items.filter(widths == item_width),
                threshold,
                item_width,
                miss_rate,
            )
            for item_width in np.unique(widths[widths > 0]).tolist()
        }
        return _search_block(docs, indexes, threshold)

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Summarize ``matches`` per document row: a ``contaminated`` flag, ``n_items`` and the top match.

    The top match is the ``item_id`` with the highest ``containment``, with ties broken by smallest id; clean rows get
    null and 0. Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    sort_key = struct((-col("containment")).alias("lack"), "item_id")
    per_doc = matches.distinct().groupBy(
        struct("doc_id", "text_hash").alias("identity")
    )
    per_doc = per_doc.agg(count("*").alias("n_items"), F.min(sort_key).alias("worst"))
    return (
        docs.select("doc_id", row_identity())
        .join(per_doc, "identity", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            coalesce(-col("worst.lack"), lit(0.0)).alias("containment"),
            "worst.item_id",
        )
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that do not appear in ``matches``, preserving all columns.

    The join key is the id and text hash, so a clean row is kept even if it shares its id (including null) with a
    contaminated row. Null and empty texts are kept, duplicate rows are kept or dropped together, and empty input
    returns no rows.
    """
    matched_keys = materialize_as_parquet(
        matches.select(struct("doc_id", "text_hash").alias("identity")).distinct()
    )
    return (
        docs.select(row_struct(), row_identity())
        .join(broadcast_if_small(matched_keys), "identity", "anti")
        .select("row.*")
    )


def required_signature_length(
    item_size: int, window_size: int, threshold: float, miss_rate: float
) -> int:
    """Return the signature length needed to miss an item contained in a window with probability <= ``miss_rate``."""
    if window_size == 1:
        return 1
    min_similarity = threshold * item_size / (window_size + (1 - threshold) * item_size)
    return math.ceil(math.log(miss_rate) / math.log1p(-min_similarity))


def _window_size(stride: int) -> int:
    """Return the window size for ``stride``. A single shingle cannot span two windows, so stride 1 needs no overlap."""
    return 2 * stride if stride > 1 else 1


def _permute_hashes(hashes: np.ndarray, hash_idx: int) -> np.ndarray:
    """Permute 64-bit hashes by multiplying by an odd number, which suffices as they are already well mixed."""
    return hashes * (mix64(np.array([hash_idx + 1], np.uint64)) | 1).view(np.int64)


def _build_item_index(
    items: pa.Table, threshold: float, width: int, miss_rate: float
) -> dict:
    """Build an index of item ids, shingle sets and one MinHash bucket table per hash function and size partition."""
    values, bounds = unique_per_run(
        *hash_shingles(split_unicode_words(items["text"]), width)
    )
    sizes = np.diff(bounds)
    strides = np.where(
        sizes > 0, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64), 0
    )
    tables = {}
    for stride in np.unique(strides[strides > 0]).tolist():
        members = np.flatnonzero(strides == stride)
        member_hashes = values[ranges(bounds[members], sizes[members])]
        member_starts = sizes_to_bounds(sizes[members])[:-1]
        for hash_idx in range(
            required_signature_length(
                sizes[members].min(), _window_size(stride), threshold, miss_rate
            )
        ):
            bucket, minhashes = pd.factorize(
                np.minimum.reduceat(
                    _permute_hashes(member_hashes, hash_idx), member_starts
                )
            )
            table = (
                pd.Index(minhashes),
                sizes_to_bounds(np.bincount(bucket)),
                members[np.argsort(bucket)],
            )
            tables.setdefault(hash_idx, {})[stride] = table
    return {
        "ids": items["item_id"].combine_chunks(),
        "values": values,
        "bounds": bounds,
        "tables": tables,
    }


def _search_block(
    docs: DataFrame, indexes: dict[int, dict], threshold: float
) -> DataFrame:
    """Find and materialize the matches for one block of items, given one index per shingle width."""
    broadcast_indexes = docs.sparkSession.sparkContext.broadcast(indexes)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            words = split_unicode_words(batch["text"])
            for width, index in broadcast_indexes.value.items():
                values, bounds = hash_shingles(words, width)
                doc_idx, item_idx = _find_candidate_pairs(
                    values, bounds, index["tables"]
                )
                containment = _compute_containment(
                    values, bounds, doc_idx, item_idx, index
                )
                is_match = containment >= threshold
                matched_docs = batch.select(["doc_id", "text_hash"]).take(
                    doc_idx[is_match]
                )
                yield [
                    *matched_docs.columns,
                    index["ids"].take(item_idx[is_match]),
                    containment[is_match],
                ]

    try:
        return materialize_as_parquet(
            map_chunks(
                docs,
                process_batches,
                "doc_id long, text_hash long, item_id long, containment double",
            )
        )
    finally:
        broadcast_indexes.unpersist()


def _find_candidate_pairs(
    values: np.ndarray, bounds: np.ndarray, tables: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (document, item) index pairs where some window shares a MinHash with the item."""
    half_windows = {}
    for stride in tables.get(0, ()):
        doc_idx, window_idx = expand_runs(-(-np.diff(bounds) // stride))
        starts = bounds[doc_idx] + window_idx * stride
        has_second_half = (starts + stride < bounds[doc_idx + 1]) & (
            _window_size(stride) > stride
        )
        half_windows[stride] = (
            doc_idx,
            starts,
            np.arange(len(doc_idx)) + has_second_half,
        )
    pairs = np.empty(0, np.int64)
    for hash_idx, partitions in tables.items():
        permuted = _permute_hashes(values, hash_idx)
        for stride, (minhashes, bucket_bounds, members) in partitions.items():
            doc_idx, starts, second_half = half_windows[stride]
            half_minhashes = np.minimum.reduceat(permuted, starts)
            bucket = minhashes.get_indexer(
                np.minimum(half_minhashes, half_minhashes[second_half])
            )
            doc_idx, bucket = np.divmod(
                pd.unique(doc_idx[bucket >= 0] << 32 | bucket[bucket >= 0]), 1 << 32
            )
            sizes = bucket_bounds[bucket + 1] - bucket_bounds[bucket]
            pairs = np.union1d(
                pairs,
                np.repeat(doc_idx, sizes) << 32
                | members[ranges(bucket_bounds[bucket], sizes)],
            )
    return np.divmod(pairs, 1 << 32)


def _compute_containment(
    values: np.ndarray,
    bounds: np.ndarray,
    doc_idx: np.ndarray,
    item_idx: np.ndarray,
    index: dict,
) -> np.ndarray:
    starts = index["bounds"][item_idx]
    sizes = index["bounds"][item_idx + 1] - starts
    overlap_counts = np.zeros(len(item_idx), np.int64)
    for first, end in pairwise(
        [*np.flatnonzero(np.diff(doc_idx, prepend=-1)), len(doc_idx)]
    ):
        doc_shingles = np.sort(
            values[bounds[doc_idx[first]] : bounds[doc_idx[first] + 1]]
        )
        item_shingles = index["values"][ranges(starts[first:end], sizes[first:end])]
        is_present = (
            doc_shingles.take(np.searchsorted(doc_shingles, item_shingles), mode="clip")
            == item_shingles
        )
        overlap_counts[first:end] = np.add.reduceat(
            is_present, sizes_to_bounds(sizes[first:end])[:-1]
        )
    return overlap_counts / sizes

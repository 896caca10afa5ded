"""An exact Jaccard self-join on word n-grams, implemented as a blocked sparse matrix product.

With ``A`` the incidence matrix of documents by n-grams, ``A @ A.T`` holds the overlap of every pair. At threshold
``t``, a row of size ``n`` can only match rows with which it shares at least ``ceil(t * n)`` columns. Each step uses
that bound to prune:

1. A prefilter over about a third of the entries discards rows with too many unique shingles to have a match.
2. Identical rows are deduplicated into one weighted row, so a duplicate group costs no more than a single document.
3. Columns with one entry add nothing to the product and are dropped, as are rows left with too few columns.
4. Similar rows are packed into blocks of bounded size. Two blocks are multiplied only if they share a *prefix*
   column (matching rows share one of their ``n - ceil(t * n) + 1`` rarest) and each has a row within the other's
   *reach*: the largest set size that one of its rows could match if all its shared columns overlapped.
5. A task accumulates the overlaps of two blocks and emits match counts and a spanning forest instead of the pairs.

No step introduces false negatives. Pages that share a template but differ too much elsewhere fail the reach check and
are never multiplied. Hot keys, such as template shingles or large duplicate groups, are pre-aggregated, and salted in
joins.
"""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
)

from growthsieve.execution import broadcast_if_small, materialize_as_parquet
from growthsieve.llm.batches import map_chunks, row_identity, row_struct, text_or_empty
from growthsieve.llm.words import (
    sizes_to_bounds,
    unique_per_run,
    expand_runs,
    ranges,
    hash_shingles,
    split_words,
)
from growthsieve.operators.components import connected_components
from growthsieve.operators.skew import (
    ROWS_PER_SLICE,
    join_null_safe,
    salted_lookup_join,
)

_BLOCK_ENTRIES = 1 << 18
_STRIP_COLUMNS = 4096
_BLOCKS_PER_SLICE = 1000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def jaccard_join(
    docs: DataFrame, percent: int = 80, width: int = 5, block_rows: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (the number of matches) for each row.

    A document is represented as its set of ``width``-word shingles; words are split on ASCII whitespace and A to Z
    are lowercased. A shorter text is one shingle, and a null or wordless text is the empty set, which matches
    nothing. Two rows match if their intersection is at least ``percent`` of their union, so duplicate rows match.
    ``component_id`` is the smallest id in the connected component, null only if all its ids are null. Sharing an id
    does not by itself make rows match. Other columns are ignored, and empty input returns no rows.
    """
    return _run_similarity_join(docs, percent, width, block_rows).select(
        "identity.doc_id", "n_shingles", "component_id", "n_links"
    )


def deduplicate_by_jaccard(
    docs: DataFrame, percent: int = 80, width: int = 5, block_rows: int = 512
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each connected component of :func:`jaccard_join`.

    Ties between rows with the same id and text are broken arbitrarily. Rows with null or wordless text belong to no
    duplicate group and are all kept.
    """
    matched = _run_similarity_join(docs, percent, width, block_rows).where(
        col("n_links") > 0
    )
    members = materialize_as_parquet(
        matched.groupBy("group", "identity").agg(count("*").alias("repeats"))
    )
    sort_key = struct(col("identity.doc_id").isNull(), "identity", "repeats")
    representatives = materialize_as_parquet(
        members.groupBy("group").agg(F.min(sort_key).alias("first")).select("first.*")
    )
    duplicates = members.join(
        representatives.where(col("repeats") == 1), "identity", "anti"
    )
    repeated_representatives = representatives.where(col("repeats") > 1)

    rows = docs.select(row_struct(), row_identity())
    unique_rows = rows.join(
        broadcast_if_small(materialize_as_parquet(duplicates.select("identity"))),
        "identity",
        "anti",
    )
    repeated_rows = rows.join(
        broadcast_if_small(repeated_representatives.select("identity")),
        "identity",
        "semi",
    )
    return unique_rows.unionByName(repeated_rows.dropDuplicates(["identity"])).select(
        "row.*"
    )


def _run_similarity_join(
    docs: DataFrame, percent: int, width: int, block_rows: int
) -> DataFrame:
    if not 0 < percent <= 100:
        raise ValueError("percent must be between 1 and 100")
    docs = docs.select(col("doc_id").cast("long"), text_or_empty())
    with _shuffle_cleanup(docs.sparkSession):
        shingle_sets = materialize_as_parquet(
            _build_shingle_sets(
                docs,
                materialize_as_parquet(_find_candidate_ids(docs, percent, width)),
                width,
            )
        )
        candidates = shingle_sets.where(col("digest").isNotNull())
        # Materialize so that the generated row ids stay stable even if an executor is lost.
        distinct_sets = materialize_as_parquet(
            _deduplicate_sets(candidates).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        blocks = materialize_as_parquet(
            _pack_blocks(
                _filter_shared_columns(distinct_sets, percent), percent, block_rows
            )
        )
        tile_links = materialize_as_parquet(
            _multiply(_build_block_pairs(blocks, percent), percent)
        )

    grouped = _salted_join(
        candidates.drop("columns"),
        _build_duplicate_groups(distinct_sets, tile_links),
        "digest",
        "identity",
        distinct_sets.select("copies"),
    )
    singletons = shingle_sets.where(col("digest").isNull()).select(
        "identity",
        "n_shingles",
        col("identity.doc_id").alias("component_id"),
        lit(0).alias("n_links"),
    )
    return grouped.drop("digest", "copies").unionByName(
        singletons, allowMissingColumns=True
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, key_counts: DataFrame
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``key``, salting hot keys to spread them across tasks.

    ``key_counts`` is a materialized copy of the ``lookup_df`` column that holds each key's row count. If there are no
    hot keys, salting is skipped, since it would only increase the shuffle size.
    """
    (count_col,) = key_counts.columns
    if key_counts.where(col(count_col) > ROWS_PER_SLICE).isEmpty():
        return df.join(lookup_df, key)
    return salted_lookup_join(
        df,
        lookup_df,
        [key],
        salt_by,
        rows_per_slice=ROWS_PER_SLICE,
        counted_in=count_col,
    )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a step's shuffle files once its output is written, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _find_candidate_ids(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """Return the ids of documents that may have a match, using a prefix filter.

    In hash order, the ``k``-th shingle shared by two matching sets is among the first ``n - ceil(t * n) + k`` of both.
    Each set emits that many shingles as probes and is pruned if too many of them are emitted by no other set. A probe
    repeated within a chunk is emitted once with a null ``doc_id``, so frequent probes do not become hot keys. Null and
    duplicate ids are never pruned.
    """

    def min_overlap(sizes: np.ndarray) -> np.ndarray:
        return -(-percent * sizes // 100)

    def prefix_margin(sizes: np.ndarray) -> np.ndarray:
        return -(-min_overlap(sizes) // 8)

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            hashes, bounds = unique_per_run(
                *hash_shingles(split_words(batch["text"]), width)
            )
            sizes = np.diff(bounds)
            probe_counts = sizes - min_overlap(sizes) + prefix_margin(sizes)
            probe_ids, unique_probes = pd.factorize(
                hashes[ranges(bounds[:-1], probe_counts)]
            )
            doc_idx = np.empty(len(unique_probes), np.int64)
            doc_idx[probe_ids] = np.repeat(np.arange(batch.num_rows), probe_counts)
            masked_doc_idx = pa.array(doc_idx, mask=np.bincount(probe_ids) > 1)
            yield [
                unique_probes,
                batch["doc_id"].take(masked_doc_idx),
                (probe_counts - prefix_margin(min_overlap(sizes)))[doc_idx],
            ]

    unmatched_probes = (
        map_chunks(docs, emit_probes, "probe long, doc_id long, allowance int")
        .groupBy("probe")
        .agg(
            count("*").alias("senders"),
            F.max("doc_id").alias("doc_id"),
            F.max("allowance").alias("allowance"),
        )
        .where((col("senders") == 1) & col("doc_id").isNotNull())
        .select("doc_id", "allowance")
    )
    # Each document contributes one row with a null allowance, so the null count detects duplicate ids.
    is_pruned = (count("allowance") > F.max("allowance")) & (
        count_if(isnull("allowance")) == 1
    )
    by_id = unmatched_probes.unionByName(
        docs.select("doc_id"), allowMissingColumns=True
    ).groupBy("doc_id")
    return by_id.agg((~is_pruned.eqNullSafe(True)).alias("suspect")).where("suspect")


def _build_shingle_sets(
    docs: DataFrame, candidate_ids: DataFrame, width: int
) -> DataFrame:
    """Return each row's shingle count and, for non-empty candidates, its shingle set (``columns``) and ``digest``."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            hashes, bounds = unique_per_run(
                *hash_shingles(split_words(batch["text"]), width)
            )
            sizes = np.diff(bounds)
            candidate_sizes = sizes * batch["suspect"].is_valid().to_numpy(
                zero_copy_only=False
            )
            digests = [
                (
                    hashlib.blake2b(
                        hashes[start : start + size], digest_size=16
                    ).digest()
                    if size
                    else None
                )
                for start, size in zip(bounds, candidate_sizes)
            ]
            columns = pa.ListArray.from_arrays(
                sizes_to_bounds(candidate_sizes),
                hashes[ranges(bounds[:-1], candidate_sizes)],
            )
            yield [batch["identity"], sizes, digests, columns]

    flagged_docs = join_null_safe(
        docs, broadcast_if_small(candidate_ids), ["doc_id"], "left"
    )
    schema = "identity struct<doc_id: long, text_hash: long>, n_shingles long, digest binary, columns array<long>"
    return map_chunks(
        flagged_docs.select(row_identity(), "suspect", "text"), compute_shingles, schema
    )


def _deduplicate_sets(candidates: DataFrame) -> DataFrame:
    """Deduplicate shingle sets and count their ``copies``. A group's minimum ``node`` holds its smallest id."""
    min_id = F.min("identity.doc_id")
    node = struct(min_id.isNull().alias("lacks_id"), min_id.alias("first_id"), "digest")
    return candidates.groupBy("digest").agg(
        node.alias("node"),
        count("*").alias("copies"),
        first("columns").alias("columns"),
    )


def _filter_shared_columns(distinct_sets: DataFrame, percent: int) -> DataFrame:
    """Keep rows that share enough columns with other rows, with those ``columns``, a ``prefix`` and an ``anchor``.

    The anchor is a MinHash of the prefix, weighted towards frequent columns. Near-duplicates usually have the same
    anchor even if each has a few rare columns of its own. It only determines which rows share a block.
    """
    entries = distinct_sets.select("row", explode("columns").alias("column"))
    shared_columns = materialize_as_parquet(
        entries.groupBy("column")
        .agg(count("*").alias("frequency"))
        .where(col("frequency") > 1)
    )
    rarest_first = sort_array(collect_list(struct("frequency", "column")))
    prefix_length = F.size("shared") - ceil(col("size") * percent / 100) + 1
    prefix = F.slice("shared", 1, prefix_length.cast("int"))

    def minhash_key(entry: Column) -> Column:
        weighted_hash = (entry["column"] / 2.0**64 + 0.5) / F.pow(entry["frequency"], 2)
        return struct(weighted_hash, entry["column"].alias("column"))

    return (
        _salted_join(
            entries, shared_columns, "column", "row", shared_columns.select("frequency")
        )
        .groupBy("row")
        .agg(rarest_first.alias("shared"))
        .join(
            distinct_sets.select(
                "row", "node", "copies", F.size("columns").cast("long").alias("size")
            ),
            "row",
        )
        .where(prefix_length > 0)
        .withColumns(
            {
                "columns": col("shared.column"),
                "prefix": prefix["column"],
                "anchor": array_min(transform(prefix, minhash_key))["column"],
            }
        )
        .drop("shared")
    )


def _pack_blocks(matrix: DataFrame, percent: int, block_rows: int) -> DataFrame:
    """Sort rows by anchor and size, and split them into single-anchor blocks with bounded row and entry counts."""
    row_fields = ["node", "size", "copies", "columns"]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            _, rank_in_anchor = expand_runs(
                np.unique(batch["anchor"].to_numpy(), return_counts=True)[1]
            )
            bounds = np.append(
                np.flatnonzero(rank_in_anchor % block_rows == 0), batch.num_rows
            )
            prefix_bounds = sizes_to_bounds(batch["prefix"].value_lengths().to_numpy())[
                bounds
            ]
            prefix, prefix_bounds = unique_per_run(
                batch["prefix"].flatten().to_numpy(), prefix_bounds
            )
            max_size_sum = (
                (100 + percent)
                * batch["columns"].value_lengths().to_numpy().astype(np.int64)
                // percent
            )
            yield [
                batch["row"].take(bounds[:-1]),
                batch["size"].take(bounds[:-1]),
                np.maximum.reduceat(
                    max_size_sum - batch["size"].to_numpy(), bounds[:-1]
                ),
                pa.ListArray.from_arrays(prefix_bounds, prefix),
                pa.ListArray.from_arrays(
                    bounds, batch.select(row_fields).to_struct_array()
                ),
            ]

    row_type = matrix.select(row_fields).schema.simpleString()
    schema = f"block long, smallest long, reach long, prefix array<long>, rows array<{row_type}>"
    return map_chunks(
        matrix.orderBy("anchor", "size", "row"),
        pack_batches,
        schema,
        "columns",
        _BLOCK_ENTRIES,
    )


def _build_block_pairs(blocks: DataFrame, percent: int) -> DataFrame:
    """Return the block pairs (``left``, ``right``) that may contain a match. On the diagonal, ``right`` is empty.

    In any such pair, the block with the smaller row must satisfy ``reach >= smallest``. Only those few blocks are
    indexed for the lookup.
    """
    eligible_blocks = blocks.where(col("reach") >= col("smallest"))
    size_bounds = struct("smallest", "block", "reach")
    probes = blocks.select(explode("prefix").alias("column"), size_bounds.alias("b"))
    prefix_index = eligible_blocks.select(
        explode("prefix").alias("column"), size_bounds.alias("a")
    )
    if probes.groupBy("column").count().where(col("count") > _BLOCKS_PER_SLICE).count():
        candidate_pairs = salted_lookup_join(
            probes, prefix_index, ["column"], "b", rows_per_slice=_BLOCKS_PER_SLICE
        )
    else:
        candidate_pairs = probes.join(prefix_index, "column")
    off_diagonal = (
        candidate_pairs.where(
            "a < b AND a.reach >= b.smallest AND b.reach >= a.smallest"
        )
        .select(array("a.block", "b.block").alias("tile"))
        .distinct()
        .withColumn("block", explode("tile"))
        .join(blocks, "block")
        .groupBy("tile")
        .agg(collect_list("rows").alias("sides"))
        .select(col("sides")[0].alias("left"), col("sides")[1].alias("right"))
    )
    return off_diagonal.union(eligible_blocks.select("rows", array()))


def _multiply(tiles: DataFrame, percent: int) -> DataFrame:
    """Return the match count (``links``) and component ``root`` of each matched ``node`` within each tile."""

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            tile_links = [
                _compute_tile_links(left.values, right.values, percent)
                for left, right in zip(*batch.columns)
            ]
            yield [pa.concat_arrays(column) for column in zip(*tile_links)]

    node_type = (
        tiles.schema["left"].dataType.elementType["node"].dataType.simpleString()
    )
    return map_chunks(
        tiles,
        multiply_batches,
        f"node {node_type}, root {node_type}, links long",
        column="left",
    )


def _compute_tile_links(
    left: pa.StructArray, right: pa.StructArray, percent: int
) -> tuple[pa.Array, ...]:
    sides = (left, right if len(right) else left)
    sizes, copies = (
        [side.field(name).to_numpy() for side in sides] for name in ("size", "copies")
    )
    overlaps = _count_overlaps(*(side.field("columns") for side in sides))
    adjacency = 100 * overlaps >= percent * (np.add.outer(*sizes) - overlaps)
    if len(right):
        roots = np.concatenate(_find_component_roots(adjacency))
        link_counts = np.concatenate([adjacency @ copies[1], copies[0] @ adjacency])
    else:
        np.fill_diagonal(adjacency, True)
        roots = _find_component_roots(adjacency)[0]
        link_counts = adjacency @ copies[0] - copies[0]
    nodes = pa.concat_arrays([left.field("node"), right.field("node")])
    return (
        nodes.filter(link_counts > 0),
        nodes.take(roots[link_counts > 0]),
        pa.array(link_counts[link_counts > 0]),
    )


def _count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Multiply two sparse blocks, accumulating the product over dense strips of their common columns."""
    entries = [side.flatten().to_numpy() for side in (left, right)]
    common_columns = pd.Index(
        np.intersect1d(*map(pd.unique, entries), assume_unique=True)
    )
    col_indices = [common_columns.get_indexer(values) for values in entries]
    row_indices = [
        np.repeat(np.arange(len(side)), side.value_lengths().to_numpy())
        for side in (left, right)
    ]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_columns), _STRIP_COLUMNS):
        strips = [
            np.zeros(
                (num_rows, min(_STRIP_COLUMNS, len(common_columns) - start)), np.float32
            )
            for num_rows in overlaps.shape
        ]
        for strip, row_idx, col_idx in zip(strips, row_indices, col_indices):
            in_strip = (col_idx >= start) & (col_idx < start + _STRIP_COLUMNS)
            strip[row_idx[in_strip], col_idx[in_strip] - start] = 1
        overlaps += (strips[0] @ strips[1].T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label the left and then the right rows consecutively, and propagate the minimum label until convergence."""
    left_labels, right_labels = np.split(
        np.arange(sum(adjacency.shape)), [len(adjacency)]
    )
    while True:
        right_labels = np.minimum(
            right_labels,
            np.where(adjacency, left_labels[:, None], right_labels).min(axis=0),
        )
        new_left_labels = np.where(adjacency, right_labels, left_labels[:, None]).min(
            axis=1
        )
        if np.array_equal(new_left_labels, left_labels):
            return left_labels, right_labels
        left_labels = new_left_labels


def _build_duplicate_groups(
    distinct_sets: DataFrame, tile_links: DataFrame
) -> DataFrame:
    """Return ``copies``, ``group``, ``component_id`` and ``n_links`` for each ``digest``.

    ``group`` is the minimum node of the connected component, and ``component_id`` is that node's id.
    """
    node_stats = distinct_sets.select(
        "node",
        "copies",
        col("node").alias("component"),
        (col("copies") - 1).alias("links"),
    )
    for stats_df in (
        connected_components(tile_links.select("node", "root")),
        tile_links.drop("root"),
    ):
        node_stats = node_stats.unionByName(stats_df, allowMissingColumns=True)
    groups = node_stats.groupBy("node").agg(
        F.max("copies").alias("copies"),
        F.min("component").alias("group"),
        F.sum("links").alias("n_links"),
    )
    return groups.select(
        "node.digest",
        "copies",
        "group",
        col("group.first_id").alias("component_id"),
        "n_links",
    )

"""Exact hard negative mining for contrastive training.

A hard negative has a different label from its anchor but scores nearly as high as one of the anchor's positives.
Rows that score even higher are excluded, since they are probably mislabelled positives.

Positives and negatives come from two searches of the anchors against all rows. Rows are hash-partitioned into strips
and anchors into blocks, both of bounded size, so neither a skewed label nor many identical vectors can overload a
task. Each (block, strip) tile is searched with :mod:`~growthsieve.llm.lemp` and emits only its top-k rows per anchor.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from growthsieve.execution import (
    get_shuffle_partitions,
    repartition_by_keys,
    materialize_as_parquet,
)
from growthsieve.llm import lemp
from growthsieve.llm.words import expand_runs

# Strips with fewer rows than this are not worth the overhead of a separate task.
_MIN_STRIP_ROWS = 4096

# Maps the scores of each anchor's positives to the lower and upper score bounds to search for each positive.
_ScoreBandsFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent_band: tuple[int, int] = (50, 95),
    scale: int = 256,
    focus_size: int = 4,
    tile_components: int = 4 << 20,
) -> DataFrame:
    """Mine triplets from rows of ``vec_id``, ``label`` and ``embedding``, for anchors matching ``is_anchor``.

    Each component is quantized to ``floor(scale * x)``, and a score is the exact integer inner product with the
    anchor. Rows are ranked by descending score, with ties broken by smallest id. An anchor's positives are the top
    ``positives`` other rows with the same label. For each positive, the top ``negatives`` rows with a different label
    that score within ``percent_band`` (inclusive) of its score are returned as ``anchor_id``, ``positive_id``,
    ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``. A positive that scores below zero
    has an empty band.

    A row is dropped if its id, label, vector or any component is null or not finite, or if its squared norm exceeds
    62 bits. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest by label and vector.
    Other columns are ignored, and empty input returns no rows.

    ``focus_size`` is the number of coordinates used for pruning, and ``tile_components`` is the approximate maximum
    number of vector components on each side of a tile. Neither affects the result.
    """
    low, high = percent_band
    if positives < 1 or negatives < 1 or not 0 <= low <= high <= 100:
        raise ValueError(
            "positives and negatives must be at least 1, and percent_band within 0 to 100"
        )
    grid = _Grid.over(
        materialize_as_parquet(_quantize_embeddings(embeddings, is_anchor, scale)),
        tile_components,
        focus_size,
    )
    # Materialize separately: Spark prunes the wrong columns when both sides of a cogroup come from one DataFrame.
    anchors = materialize_as_parquet(grid.rows.filter("is_anchor"))

    def unbounded_bands(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.full_like(scores, -lemp.SCORE_LIMIT), np.full_like(
            scores, lemp.SCORE_LIMIT
        )

    def hard_negative_bands(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return -_percent_of(-scores, low), _percent_of(scores, high)

    # No positives are known yet, so each anchor searches a single band with itself as a placeholder reference.
    self_reference = array(struct("id", lit(0).cast("long").alias("score")))
    positive_hits = grid.search(
        anchors.withColumn("beside", self_reference),
        unbounded_bands,
        positives,
        same_label=True,
    )
    anchors_with_positives = anchors.join(
        positive_hits.groupBy("anchor_id").agg(
            collect_list(struct("id", "score")).alias("beside")
        ),
        col("id") == col("anchor_id"),
    )
    return grid.search(
        materialize_as_parquet(anchors_with_positives),
        hard_negative_bands,
        negatives,
        same_label=False,
    ).select(
        "anchor_id",
        col("beside_id").alias("positive_id"),
        "rank",
        col("id").alias("negative_id"),
        col("beside_score").alias("positive_score"),
        col("score").alias("negative_score"),
    )


@dataclass(frozen=True)
class _Grid:
    """The materialized ``rows`` and the number of row partitions (``strips``) and anchor partitions (``blocks``)."""

    rows: DataFrame
    dimensions: int
    strips: int
    blocks: int
    focus_size: int

    @classmethod
    def over(cls, rows: DataFrame, tile_components: int, focus_size: int) -> "_Grid":
        n_rows, n_anchors, max_dimensions = rows.agg(
            count("*"), count_if("is_anchor"), F.max(size("vector"))
        ).first()
        dimensions = max(max_dimensions or 0, 1)
        rows_per_side = max(tile_components // dimensions, 1)
        parallelism = min(
            get_shuffle_partitions(rows.sparkSession), n_rows // _MIN_STRIP_ROWS
        )
        n_strips = max(math.ceil(n_rows / rows_per_side), parallelism, 1)
        return cls(
            rows,
            dimensions,
            n_strips,
            max(math.ceil(n_anchors / rows_per_side), 1),
            focus_size,
        )

    def search(
        self, anchors: DataFrame, bands_fn: _ScoreBandsFn, top_k: int, same_label: bool
    ) -> DataFrame:
        """Return the ``top_k`` rows in the score band of each reference in each anchor's ``beside`` array."""
        dimensions = self.dimensions
        focus_size = self.focus_size
        output_cols = ["anchor_id", "beside_id", "beside_score", "id", "score"]

        def search_tile(block: pa.Table, strip: pa.Table) -> pa.Table:
            if not (len(block) and len(strip)):
                return pa.table([np.empty(0, np.int64)] * len(output_cols), output_cols)
            queries, candidates = _to_tile_vectors(block, strip, dimensions)
            references = block["beside"].combine_chunks()
            ref_ids, ref_scores = (
                _to_padded_matrix(references, field)
                for field in references.flatten().flatten()
            )
            lows, highs = bands_fn(ref_scores)
            is_valid_band = (
                np.arange(lows.shape[1])
                < references.value_lengths().to_numpy()[:, None]
            )
            tracker = lemp.TopKTracker(
                np.where(is_valid_band, lows, lemp.SCORE_LIMIT), highs, top_k
            )
            lemp.search(queries, candidates, tracker, same_label, focus_size)
            is_hit = tracker.scores > -lemp.SCORE_LIMIT
            anchor_idx, band_idx, _ = np.nonzero(is_hit)
            query_arrays = [
                queries.ids[anchor_idx],
                ref_ids[anchor_idx, band_idx],
                ref_scores[anchor_idx, band_idx],
            ]
            return pa.table(
                [*query_arrays, tracker.ids[is_hit], tracker.scores[is_hit]],
                output_cols,
            )

        vector_cols = ["id", "label", "vector"]
        tile_keys = ["block", "strip"]
        blocks = anchors.select(
            *vector_cols,
            "beside",
            _hash_partition_id(self.blocks, "block"),
            _explode_partition_ids(self.strips, "strip"),
        )
        strips = self.rows.select(
            *vector_cols,
            _explode_partition_ids(self.blocks, "block"),
            _hash_partition_id(self.strips, "strip"),
        )
        tiles = (
            repartition_by_keys(blocks, *tile_keys)
            .groupBy(*tile_keys)
            .cogroup(repartition_by_keys(strips, *tile_keys).groupBy(*tile_keys))
        )
        hits = tiles.applyInArrow(
            search_tile, ", ".join(f"{name} long" for name in output_cols)
        )
        rank = row_number().over(
            Window.partitionBy("anchor_id", "beside_id").orderBy(desc("score"), "id")
        )
        return hits.withColumn("rank", rank).filter(col("rank") <= top_k)


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # A null, NaN or infinite component fails the comparison. Flooring increases a magnitude by less than 1.
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & (squared_norm_bound < float(lemp.SCORE_LIMIT))
    )
    vector = transform(scaled, lambda x: floor(x).cast("int")).alias("vector")
    return (
        embeddings.filter(is_valid)
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(
            F.max(
                struct("label", vector, is_anchor.eqNullSafe(True).alias("is_anchor"))
            ).alias("row")
        )
        .select("id", "row.*")
    )


def _hash_partition_id(num_partitions: int, name: str) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions)).cast("int").alias(name)


def _explode_partition_ids(num_partitions: int, name: str) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1))).alias(name)


def _percent_of(scores: np.ndarray, percent: int) -> np.ndarray:
    """Return ``floor(scores * percent / 100)`` without overflowing an intermediate product."""
    quotient, remainder = np.divmod(scores, 100)
    return quotient * percent + remainder * percent // 100


def _to_padded_matrix(
    lists: pa.ListArray, values: pa.Array, width: int = 0
) -> np.ndarray:
    """Reshape the flattened ``values`` of ``lists`` into a zero-padded matrix with one row per list."""
    sizes = lists.value_lengths().to_numpy()
    values = values.to_numpy()
    matrix = np.zeros((len(sizes), max(width, sizes.max())), values.dtype)
    matrix[expand_runs(sizes)] = values
    return matrix


def _to_tile_vectors(
    block: pa.Table, strip: pa.Table, dimensions: int
) -> list[lemp.Vectors]:
    """Convert both sides of a tile to vectors, encoding their labels (of any type) with a shared dictionary."""
    labels = (
        pa.concat_arrays([side["label"].combine_chunks() for side in (block, strip)])
        .dictionary_encode()
        .indices
    )
    vectors = [side["vector"].combine_chunks() for side in (block, strip)]
    return [
        lemp.Vectors.of(
            side["id"].to_numpy(),
            label_codes,
            _to_padded_matrix(lists, lists.flatten(), dimensions),
        )
        for side, label_codes, lists in zip(
            (block, strip), np.split(labels.to_numpy(), [len(block)]), vectors
        )
    ]

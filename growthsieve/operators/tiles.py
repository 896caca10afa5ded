"""Pairwise comparisons within a group, split into tiles of bounded size.

Comparing all members of a group is a matrix product. Members are hashed into blocks, and each pair of
blocks forms a tile processed by one task. A tile holds at most two blocks regardless of group size.
Pairs are never shuffled; only members are, once for each tile they belong to.
"""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from growthsieve.execution import materialize, repartition_by_keys
from growthsieve.operators.skew import salted_lookup_join

BLOCK_SIZE = 512
# Rows are exploded or widened right after each lookup join, so the salt buckets of a hot key are kept small.
_ROWS_PER_SALT_BUCKET = 10_000

# Takes two blocks and a flag for whether they are the same block, and returns the tile's result rows.
TileFunction = Callable[[pa.Table, pa.Table, bool], pa.Table]


def compare_within_groups(
    members: DataFrame,
    series: DataFrame,
    compare_fn: TileFunction,
    schema: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply ``compare_fn`` to tiles that together cover each pair of a group's members exactly once.

    ``members`` has distinct rows of ``code`` and the grouping columns. It is read more than once, so it
    should be cheap to compute or materialized. ``series`` holds the large payload, one row per code, and is
    joined only after tiles are assigned. Blocks are sorted by code and may be empty.
    """
    group_cols = [name for name in members.columns if name != "code"]
    block_counts = members.groupBy(*group_cols).agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    tile_assignments = materialize(
        salted_lookup_join(
            members,
            block_counts,
            group_cols,
            salt_by="code",
            rows_per_slice=_ROWS_PER_SALT_BUCKET,
        )
        .withColumn("block", pmod(F.hash("code"), col("blocks")))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {
                "first_block": least("block", "partner"),
                "second_block": greatest("block", "partner"),
            }
        )
        .drop("blocks", "partner")
    )
    tile_keys = [*group_cols, "first_block", "second_block"]
    tiled = salted_lookup_join(
        tile_assignments,
        series,
        ["code"],
        salt_by=struct(*tile_keys),
        rows_per_slice=_ROWS_PER_SALT_BUCKET,
    )

    def process_tile(key: tuple, table: pa.Table) -> pa.Table:
        *_, first_block, second_block = key
        left = _block(table, first_block)
        return compare_fn(
            left,
            left if first_block == second_block else _block(table, second_block),
            first_block == second_block,
        )

    sorted_tiles = repartition_by_keys(tiled, *tile_keys).sortWithinPartitions(
        *tile_keys, "block", "code"
    )
    return sorted_tiles.groupBy(*tile_keys).applyInArrow(process_tile, schema)


def _block(table: pa.Table, block_id: pa.Scalar) -> pa.Table:
    """Return one block of a tile sorted by code, as a zero-copy slice if its rows are already contiguous and sorted."""
    sort_indices = pc.sort_indices(table["code"])
    block_indices = sort_indices.filter(
        pc.equal(table["block"].take(sort_indices), block_id)
    ).to_numpy()
    is_contiguous = (
        len(block_indices) and (block_indices[1:] == block_indices[:-1] + 1).all()
    )
    return (
        table.slice(block_indices[0], len(block_indices))
        if is_contiguous
        else table.take(block_indices)
    )

"""Lookup joins that keep partitions balanced when the join keys are skewed."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from growthsieve.execution import get_shuffle_partitions
from growthsieve.functions import ColumnOrName

ROWS_PER_SLICE = 500_000
# More salt buckets than this would not improve partition balance.
_SALT_BUCKETS_PER_PARTITION = 16


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping one copy of each join key."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()),
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: ColumnOrName,
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SLICE,
    counted_in: str | None = None,
) -> DataFrame:
    """Run a salted :func:`join_null_safe` between ``df``, which has hot keys, and a ``lookup`` with few rows per key.

    Adaptive query execution cannot split a skewed join when one side comes directly from an aggregation, as
    lookup tables usually do. Instead, the rows of each hot key are assigned to salt buckets by the hash of
    ``salt_by``, and only the lookup rows for those keys are replicated to every bucket. The salt is
    deterministic per row, so task retries produce the same assignment.

    The target bucket size is ``rows_per_slice`` rows or 1/16 of an average partition, whichever is larger. Every
    key above that size is salted. There are at most 16 such keys per partition, which bounds the size of the
    hot-key broadcast. If a column of ``lookup`` already holds the row count per key, pass its name as
    ``counted_in`` to avoid recounting.
    """
    if counted_in:
        key_counts = lookup.select(*keys, col(counted_in).alias("_rows"))
    else:
        key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    min_bucket_size = key_counts.select(
        F.sum("_rows")
        / (get_shuffle_partitions(df.sparkSession) * _SALT_BUCKETS_PER_PARTITION)
    ).scalar()
    required_buckets = ceil(
        col("_rows") / greatest(lit(rows_per_slice), min_bucket_size)
    )
    hot_keys = broadcast(
        key_counts.select(*keys, required_buckets.alias("_slices")).filter(
            col("_slices") > 1
        )
    )
    num_buckets = coalesce("_slices", lit(1))
    salted = join_null_safe(df, hot_keys, keys, "left").withColumn(
        "_slice", pmod(xxhash64(salt_by), num_buckets)
    )
    replicated_lookup = join_null_safe(lookup, hot_keys, keys, "left").withColumn(
        "_slice", explode(sequence(lit(0), num_buckets - 1))
    )
    joined = join_null_safe(
        salted.drop("_slices"),
        replicated_lookup.drop("_slices"),
        [*keys, "_slice"],
        how,
    )
    return joined.drop("_slice")

"""Exact ranks, medians and lags within groups of any size.

A window partitioned by sector would send a third of the market to one task. To avoid this skew, values are
first split into range buckets of roughly equal size. Windows run within each bucket, and a second window over
one summary row per bucket propagates the result across buckets. The bucket boundaries only balance the load
and do not affect the results.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from growthsieve.execution import materialize, get_shuffle_partitions
from growthsieve.operators.skew import join_null_safe, salted_lookup_join


def compute_value_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row of rank statistics per group and distinct non-null value of ``value_col``.

    ``below`` counts the group's rows with a smaller value, ``ties`` those with an equal value and ``total`` all
    those with a non-null value. ``df`` is read more than once, so it should be cheap to compute or materialized.
    """
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("ties"))
    )
    counts_df = _build_range_bucketizer(df, value_col).transform(counts_df)
    bucket_keys = [*group_cols, "_block"]
    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        counts_df.groupBy(*bucket_keys)
        .agg(F.sum("ties").alias("size"))
        .select(
            *bucket_keys,
            (F.sum("size").over(group_window.orderBy("_block")) - col("size")).alias(
                "_offset"
            ),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    offset_in_bucket = F.sum("ties").over(
        Window.partitionBy(*bucket_keys).orderBy(value_col)
    ) - col("ties")
    return join_null_safe(
        counts_df.withColumn("_in_block", offset_in_bucket), offsets_df, bucket_keys
    ).select(
        *group_cols,
        value_col,
        (col("_offset") + col("_in_block")).alias("below"),
        "ties",
        "total",
    )


def compute_medians(
    ranks_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's exact ``median`` from the output of :func:`compute_value_ranks`."""
    median_index = (col("total") - 1) / 2
    covers_median = (col("below") <= ceil(median_index)) & (
        col("below") + col("ties") > floor(median_index)
    )
    return (
        ranks_df.filter(covers_median)
        .groupBy(*group_cols)
        .agg(avg(value_col).alias("median"))
    )


def with_percentiles(df: DataFrame, key_col: str, measures: Sequence[str]) -> DataFrame:
    """Add ``<measure>_percentile``: the fraction of non-null values that are strictly smaller, or null for null.

    ``key_col`` must be unique. ``df`` is read more than once, so it should be cheap to compute or materialized.
    """
    long_df = df.unpivot(key_col, list(measures), "measure", "value").filter(
        col("value").isNotNull()
    )
    ranked_df = salted_lookup_join(
        long_df,
        compute_value_ranks(long_df, ["measure"], "value"),
        ["measure", "value"],
        salt_by=key_col,
    )
    percentile = col("below") / col("total")
    wide_df = ranked_df.groupBy(key_col).agg(
        *[
            F.max(when(col("measure") == name, percentile)).alias(f"{name}_percentile")
            for name in measures
        ]
    )
    return df.join(wide_df, key_col, "left")


def with_global_rank(
    df: DataFrame, key_col: str, value_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with a higher ``value_col``, which must not be null."""
    df = materialize(df.withColumn("_everyone", lit(True)))
    ranks_df = compute_value_ranks(df, ["_everyone"], value_col).select(
        value_col, (col("total") - col("below") - col("ties") + 1).alias(rank_col)
    )
    return salted_lookup_join(
        df.drop("_everyone"), ranks_df, [value_col], salt_by=key_col
    )


def with_previous_row(
    df: DataFrame, group_cols: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add the struct ``previous``: ``columns`` of the preceding row in the group by ``order_col``, or null.

    ``order_col`` must be numeric, non-null and unique within a group. ``df`` is read more than once, so it
    should be cheap to compute or materialized.
    """
    bucket_keys = [*group_cols, "_block"]
    row_struct = struct(*columns)
    bucketed_df = _build_range_bucketizer(df, order_col).transform(df)
    previous_bucket_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(max_by(row_struct, order_col).alias("last"))
        .select(
            *bucket_keys,
            lag("last")
            .over(Window.partitionBy(*group_cols).orderBy("_block"))
            .alias("_carried"),
        )
    )
    lagged_df = bucketed_df.withColumn(
        "previous",
        lag(row_struct).over(Window.partitionBy(*bucket_keys).orderBy(order_col)),
    )
    return (
        join_null_safe(lagged_df, previous_bucket_df, bucket_keys)
        .withColumn("previous", coalesce("previous", "_carried"))
        .drop("_block", "_carried")
    )


def _build_range_bucketizer(df: DataFrame, value_col: str) -> Bucketizer:
    """Build a Bucketizer that splits ``value_col`` into ranges of about one shuffle partition's worth of rows."""
    num_buckets = max(get_shuffle_partitions(df.sparkSession), 2)
    quantiles = df.approxQuantile(
        value_col, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    # Always include 0.0: Bucketizer requires at least one interior split, and an empty table has no quantiles.
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    return Bucketizer(
        splits=splits, inputCol=value_col, outputCol="_block", handleInvalid="keep"
    )

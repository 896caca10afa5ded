"""Correlations between the daily returns of codes that share a watchlist."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    explode,
    lit,
    struct,
    unix_date,
    xxhash64,
)

from growthsieve.execution import materialize
from growthsieve.operators.components import connected_components
from growthsieve.operators.skew import salted_lookup_join
from growthsieve.operators.tiles import BLOCK_SIZE, compare_within_groups

_PAIRS_SCHEMA = (
    "code_a string, code_b string, lists bigint, common_days bigint, correlation double"
)
# A variance below this fraction of its sum of squares is unreliable due to catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def compute_watchlist_correlations(
    entries: DataFrame,
    returns: DataFrame,
    min_days: int = 60,
    min_correlation: float = -1.0,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute the Pearson correlation of each pair of codes sharing a watchlist, over the days both have a return.

    A pair needs at least ``min_days`` such days, and neither code's returns may be constant over them. The output
    is quadratic in watchlist size; ``min_correlation`` is applied within each tile to keep it sparse.
    """
    # Each collected array is bounded: it holds at most one element per date.
    histories = returns.groupBy("code").agg(
        collect_list(
            struct(unix_date("quote_date").alias("day"), "daily_return")
        ).alias("history")
    )

    def correlate_blocks(left: pa.Table, right: pa.Table, same_block: bool) -> pa.Table:
        matrix = _build_returns_matrix(pa.concat_tables([left, right])["history"])
        common_days, correlation = _pairwise_correlation(
            matrix[: len(left)], matrix[len(left) :], min_days
        )
        meets_threshold = correlation >= min_correlation
        i, j = np.nonzero(
            np.triu(meets_threshold, 1) if same_block else meets_threshold
        )
        codes = left["code"].take(i), right["code"].take(j)
        return pa.table(
            {
                "code_a": pc.min_element_wise(*codes),
                "code_b": pc.max_element_wise(*codes),
                "lists": left["lists"].take(i),
                "common_days": common_days[i, j].astype("int64"),
                "correlation": correlation[i, j],
            }
        )

    return (
        compare_within_groups(
            materialize(_deduplicate_watchlists(entries)),
            histories,
            correlate_blocks,
            _PAIRS_SCHEMA,
            block_size,
        )
        .groupBy("code_a", "code_b")
        .agg(
            F.sum("lists").alias("shared_lists"),
            F.min("common_days").alias("common_days"),
            F.min("correlation").alias("correlation"),
        )
    )


def find_correlated_groups(
    entries: DataFrame, returns: DataFrame, threshold: float = 0.6
) -> DataFrame:
    """Group watchlist codes into connected components, linking pairs whose correlation exceeds ``threshold``.

    Each group is identified by its smallest code. ``links`` is a code's degree (its number of direct links).
    """
    pairs = compute_watchlist_correlations(entries, returns, min_correlation=threshold)
    edges = materialize(
        pairs.filter(F.round("correlation", 6) > threshold).select("code_a", "code_b")
    )
    members = connected_components(edges).toDF("code", "group_code")
    group_sizes = members.groupBy("group_code").agg(count("*").alias("group_size"))
    endpoints = edges.select(explode(array("code_a", "code_b")).alias("code"))
    degrees = endpoints.groupBy("code").agg(count("*").alias("links"))
    return salted_lookup_join(
        members, group_sizes, ["group_code"], salt_by="code"
    ).join(degrees, "code")


def _deduplicate_watchlists(entries: DataFrame) -> DataFrame:
    """Keep the entries of one watchlist per distinct set of codes; ``lists`` counts the watchlists with that set."""
    checksums = [
        F.sum(xxhash64("code", lit(seed)).cast("decimal(20, 0)")) for seed in range(2)
    ]
    fingerprints = entries.groupBy("list_name").agg(array(*checksums).alias("content"))
    unique_lists = fingerprints.groupBy("content").agg(
        F.min("list_name").alias("list_name"), count("*").alias("lists")
    )
    return entries.join(unique_lists.drop("content"), "list_name")


def _build_returns_matrix(histories: pa.ChunkedArray) -> np.ndarray:
    """Build a matrix with one row per history and one column per distinct day; missing returns are NaN."""
    observations = pc.list_flatten(histories)
    days, column_indices = np.unique(
        pc.struct_field(observations, "day").to_numpy(), return_inverse=True
    )
    matrix = np.full((len(histories), len(days)), np.nan)
    row_indices = pc.list_parent_indices(histories.combine_chunks()).to_numpy()
    matrix[row_indices, column_indices] = pc.struct_field(
        observations, "daily_return"
    ).to_numpy()
    return matrix


def _pairwise_correlation(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common day count and correlation (NaN if undefined) for every pair of left and right rows."""
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right)).astype(float)
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    with np.errstate(all="ignore"):
        common_days = has_x @ has_y.T
        sum_x, sum_y = x @ has_y.T, has_x @ y.T
        sum_sq_x = (x * x) @ has_y.T
        sum_sq_y = has_x @ (y * y).T
        centered_ss_x = sum_sq_x - sum_x**2 / common_days
        centered_ss_y = sum_sq_y - sum_y**2 / common_days
        correlation = (x @ y.T - sum_x * sum_y / common_days) / np.sqrt(
            centered_ss_x * centered_ss_y
        )
    is_eligible = (common_days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    correlation[~is_eligible] = np.nan
    is_unstable = (centered_ss_x < _CANCELLATION_THRESHOLD * sum_sq_x) | (
        centered_ss_y < _CANCELLATION_THRESHOLD * sum_sq_y
    )
    for i, j in zip(*np.nonzero(is_eligible & is_unstable)):
        correlation[i, j] = _direct_correlation(left[i], right[j])
    return common_days, np.clip(correlation, -1.0, 1.0)


def _direct_correlation(x: np.ndarray, y: np.ndarray) -> float:
    both_present = ~(np.isnan(x) | np.isnan(y))
    x, y = x[both_present], y[both_present]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan

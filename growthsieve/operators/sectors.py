"""Sector-level comparisons of fundamentals. A sector may hold a third of the market, so none is collected into one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_samp, year

from growthsieve.execution import broadcast_if_small, materialize
from growthsieve.functions.arithmetic import is_finite
from growthsieve.operators.keyed import latest_per_key
from growthsieve.operators.market import approximate_quantiles, with_sector
from growthsieve.operators.ordering import compute_medians, compute_value_ranks
from growthsieve.operators.skew import join_null_safe, salted_lookup_join


def rank_roe_by_sector(roe_history: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each company's latest ROE with its exact sector rank and median, excluding non-positive equity."""
    latest = latest_per_key(roe_history, ["code"], "period_end").filter(
        col("equity") > 0
    )
    peers = materialize(
        with_sector(latest, companies).select("code", "sector", "period_end", "roe")
    )
    ranks = materialize(compute_value_ranks(peers, ["sector"], "roe"))
    ranks_with_median = salted_lookup_join(
        ranks, compute_medians(ranks, ["sector"], "roe"), ["sector"], salt_by="roe"
    )
    return salted_lookup_join(
        peers, ranks_with_median, ["sector", "roe"], salt_by="code"
    ).selectExpr(
        *peers.columns,
        "total AS peers",
        "total - below - ties + 1 AS roe_rank",
        "median AS sector_median",
    )


def compute_yearly_roe_quantiles(
    roe_history: DataFrame, companies: DataFrame
) -> DataFrame:
    """Compute approximate p10, p50 and p90 ROE per sector and year, excluding non-positive equity."""
    quantiles = approximate_quantiles(
        "roe", {"roe_p10": 0.1, "roe_p50": 0.5, "roe_p90": 0.9}
    )
    return (
        with_sector(roe_history.filter(col("equity") > 0), companies)
        .groupBy("sector", year("period_end").alias("period_year"))
        .agg(count("*").alias("filings"), *quantiles)
    )


def compute_clipped_eps_growth(
    eps_history: DataFrame, companies: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute each sector's mean EPS growth after removing outliers with :func:`sigma_clip`."""
    finite_growth = eps_history.filter(is_finite("eps_growth_percent"))
    clipped = sigma_clip(
        with_sector(finite_growth, companies),
        "sector",
        "eps_growth_percent",
        num_stddevs,
    )
    return clipped.withColumnsRenamed(
        {"mean": "mean_growth", "stddev": "growth_stddev"}
    )


def sigma_clip(
    df: DataFrame, group_col: str, value_col: str, num_stddevs: float = 3.0
) -> DataFrame:
    """Iteratively drop values more than ``num_stddevs`` standard deviations from their group's mean.

    Returns ``total_values``, ``kept_values``, the number of ``rounds`` that dropped a value, and the ``mean``
    and ``stddev`` of the retained values per group. The retained values always form an interval, so the input
    is materialized once and the loop only tracks two bounds per group. Converged groups skip later iterations.
    """
    values = materialize(df.select(group_col, col(value_col).alias("value")))
    summary_aggregates = [
        count("*").alias("kept_values"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("stddev"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    ]

    def is_outlier(col_name: str) -> Column:
        exceeds_limit = F.abs(col(col_name) - col("mean")) > col("stddev") * num_stddevs
        # The mean of identical values can have a rounding error while their standard deviation is exactly 0.
        return (col("least") < col("greatest")) & exceeds_limit

    has_outliers = is_outlier("least") | is_outlier("greatest")
    initial_cols = count("*").alias("total_values"), lit(0).alias("rounds")
    state = materialize(
        values.groupBy(group_col).agg(*initial_cols, *summary_aggregates)
    )
    converged = state.filter(~has_outliers)
    while num_unconverged := state.filter(has_outliers).count():
        state = materialize(
            join_null_safe(
                values,
                broadcast_if_small(state.filter(has_outliers), num_unconverged),
                [group_col],
            )
            .filter(
                col("value").between(col("least"), col("greatest"))
                & ~is_outlier("value")
            )
            .groupBy(group_col, "total_values", (col("rounds") + 1).alias("rounds"))
            .agg(*summary_aggregates)
        )
        converged = converged.unionByName(state.filter(~has_outliers))
    return converged.select(
        group_col, "total_values", "kept_values", "rounds", "mean", "stddev"
    )

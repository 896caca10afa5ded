"""Anomaly scores for detecting unit errors and other data errors in filings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    datediff,
    expr,
    greatest,
    lit,
    log10,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from growthsieve.execution import materialize
from growthsieve.operators.filings import QUARTERLY, get_current_filings
from growthsieve.operators.market import approximate_quantiles, with_sector
from growthsieve.operators.skew import salted_lookup_join
from growthsieve.schemas import AMOUNTS

# A filing is compared with up to this many filings on either side, and needs at least this many in total.
_NUM_NEIGHBOURS = 3
# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826
# Lower bound on the spread, in log10 units (about 5%), so that very stable metrics do not cause false positives.
_MIN_SPREAD = 0.02
# A value that is off by a factor of 100 or more was most likely reported in the wrong unit.
_UNIT_ERROR_LOG10 = 2


def _log_scale_metrics() -> dict[str, Column]:
    """Return log10 magnitudes of metrics that change slowly in valid data. Year-to-date amounts are scaled per day."""
    days = datediff("period_end", coalesce("period_start", "fiscal_year_start")) + 1
    metrics = {
        "net_sales": try_divide("net_sales", days),
        "operating_profit": try_divide("operating_profit", days),
        "total_assets": col("total_assets"),
        "equity": col("equity"),
        "implied_shares": try_divide("profit", "eps"),
    }
    return {name: log10(F.abs(metric)).alias(name) for name, metric in metrics.items()}


def _rule_violations() -> Column:
    """Return the names of the failed data quality checks, which do not depend on the company's history.

    Zeros are flagged because a zero divisor would pass a screen as infinite growth or return.
    """
    checks = {
        **{
            f"zero_{name}": col(name) == 0
            for name in ("equity", "eps", "net_sales", "total_assets")
        },
        **{f"negative_{name}": col(name) < 0 for name in ("net_sales", "total_assets")},
        **{f"unreadable_{name}": col(name).isNull() for name in AMOUNTS},
    }
    return array_compact(
        array(*[when(condition, violation) for violation, condition in checks.items()])
    )


def score_filings(statements: DataFrame, companies: DataFrame) -> DataFrame:
    """Score every consolidated filing that the screens would use; higher scores are more anomalous.

    The expected value is the median of the company's neighbouring filings, which tracks its growth and is
    robust to a single outlier. The typical deviation from it is estimated per sector. ``anomaly_score`` is
    the largest robust z-score, or 0 with too few neighbours; ``suspect_measure`` names that metric and
    ``times_expected`` is its ratio to the expected value. Each rule violation in ``faults`` (zeros, invalid signs
    and unparseable amounts) adds the highest score that a 100x unit error can reach. ``suspect`` flags filings
    with a likely unit error or a rule violation.
    """
    filing_cols = ["disclosure_number", "code", "sector", "period_end", "faults"]
    metrics = _log_scale_metrics()
    metrics_df = (
        with_sector(get_current_filings(statements, QUARTERLY), companies, "left")
        .withColumn("faults", _rule_violations())
        .select(*filing_cols, *metrics.values())
        .unpivot(filing_cols, list(metrics), "measure", "size")
    )
    deviations_df = materialize(_with_deviation(metrics_df))
    sector_mad_df = deviations_df.groupBy("sector", "measure").agg(
        *approximate_quantiles("distance", {"usual": 0.5})
    )
    # Profit can shrink by any factor near break-even, so only its upward deviations count as anomalies.
    distance = when(
        (col("measure") != "operating_profit") | (col("deviation") > 0), col("distance")
    )
    score = distance / greatest(col("usual") * _MAD_TO_STDDEV, lit(_MIN_SPREAD))
    scored_metric = when(
        score.isNotNull(), struct(score.alias("score"), "measure", "deviation")
    )
    is_unit_error = (col("furthest") >= _UNIT_ERROR_LOG10).eqNullSafe(True)
    num_violations = size("faults")
    return (
        salted_lookup_join(
            deviations_df,
            sector_mad_df,
            ["sector", "measure"],
            salt_by="disclosure_number",
        )
        .groupBy(*filing_cols)
        .agg(F.max(scored_metric).alias("worst"), F.max(distance).alias("furthest"))
        .select(
            *filing_cols[:-1],
            (
                zeroifnull("worst.score")
                + num_violations * _UNIT_ERROR_LOG10 / _MIN_SPREAD
            ).alias("anomaly_score"),
            array_join("faults", ",").alias("faults"),
            col("worst.measure").alias("suspect_measure"),
            F.pow(10.0, "worst.deviation").alias("times_expected"),
            is_unit_error.alias("looks_like_unit_slip"),
            (is_unit_error | (num_violations > 0)).alias("suspect"),
        )
    )


def _with_deviation(metrics_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("code", "measure").orderBy("period_end")
    preceding = window.rowsBetween(-_NUM_NEIGHBOURS, -1)
    following = window.rowsBetween(1, _NUM_NEIGHBOURS)
    neighbours = sort_array(
        concat(
            collect_list("size").over(preceding), collect_list("size").over(following)
        )
    )
    median = expr(
        "(neighbours[int((size(neighbours) - 1) / 2)] + neighbours[int(size(neighbours) / 2)]) / 2"
    )
    return (
        metrics_df.withColumn("neighbours", neighbours)
        .withColumn(
            "deviation",
            when(size("neighbours") >= _NUM_NEIGHBOURS, col("size") - median),
        )
        .withColumn("distance", F.abs("deviation"))
        .drop("neighbours", "size")
    )

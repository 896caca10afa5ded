"""Reports built from company profiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, when

from growthsieve.execution import materialize
from growthsieve.functions.arithmetic import is_finite
from growthsieve.operators.ordering import with_global_rank, with_percentiles
from growthsieve.schemas import COMPANY_FIELDS

# Columns of the full report, in output order: (name, SQL type, export header).
REPORT_COLUMNS = (
    ("code", "string", "LocalCode"),
    ("company_name", "string", "CompanyName"),
    ("sector", "string", "Sector17CodeName"),
    ("market_code", "string", "MarketCode"),
    ("category", "string", "分類"),
    ("annual_eps", "double", "年次EPS_eps"),
    ("annual_eps_growth", "double", "年次EPS_eps_growth_percent"),
    ("annual_eps_date", "date", "年次EPS_date"),
    ("annual_eps_growth_min", "double", "年次EPS成長率_最小"),
    ("annual_eps_growth_avg", "double", "年次EPS成長率_平均"),
    ("annual_eps_growth_max", "double", "年次EPS成長率_最大"),
    ("quarter_eps", "double", "四半期EPS_eps"),
    ("quarter_eps_growth", "double", "四半期EPS_eps_growth_percent"),
    ("quarter_eps_date", "date", "四半期EPS_date"),
    ("quarter_eps_growth_min", "double", "四半期EPS成長率_最小"),
    ("quarter_eps_growth_avg", "double", "四半期EPS成長率_平均"),
    ("quarter_eps_growth_max", "double", "四半期EPS成長率_最大"),
    ("annual_sales", "double", "年次売上高_netsales"),
    ("annual_sales_growth", "double", "年次売上高_netsales_growth_percent"),
    ("annual_sales_date", "date", "年次売上高_date"),
    ("quarter_sales", "double", "四半期売上高_netsales"),
    ("quarter_sales_growth", "double", "四半期売上高_netsales_growth_percent"),
    ("quarter_sales_date", "date", "四半期売上高_date"),
    ("quarter_sales_growth_min", "double", "四半期売上成長率_最小"),
    ("quarter_sales_growth_avg", "double", "四半期売上成長率_平均"),
    ("quarter_sales_growth_max", "double", "四半期売上成長率_最大"),
    ("roe", "double", "ROE_roe"),
    ("roe_date", "date", "ROE_date"),
)
REPORT_SCHEMA = ", ".join(f"{name} {sql_type}" for name, sql_type, _ in REPORT_COLUMNS)
REPORT_HEADERS = {name: header for name, _, header in REPORT_COLUMNS}

# Compact report column -> profile column.
_LATEST_METRICS = {
    "latest_annual_eps": "annual_eps",
    "latest_annual_eps_growth": "annual_eps_growth",
    "latest_annual_date": "annual_date",
    "latest_quarter_eps": "quarter_eps",
    "latest_quarter_eps_growth": "quarter_eps_growth",
    "latest_quarter_date": "quarter_date",
    "latest_annual_netsales": "annual_sales",
    "latest_annual_netsales_growth": "annual_sales_growth",
    "latest_quarter_netsales": "quarter_sales",
    "latest_quarter_netsales_growth": "quarter_sales_growth",
    "latest_roe": "roe",
}

# Profile column -> weight in the composite score. EPS growth uses the minimum over recent periods, so
# that a single spike from a small base cannot dominate the ranking.
SCORE_WEIGHTS = {
    "annual_eps_growth_min": 0.30,
    "quarter_eps_growth_min": 0.25,
    "quarter_sales_growth_avg": 0.20,
    "roe": 0.25,
}


def build_full_report(screened: DataFrame, companies: DataFrame) -> DataFrame:
    """Return :data:`REPORT_COLUMNS` for the members of the earnings cohort that are in the company master."""
    date_cols = {
        **dict.fromkeys(
            ("annual_eps_date", "annual_sales_date", "roe_date"), col("annual_date")
        ),
        **dict.fromkeys(
            ("quarter_eps_date", "quarter_sales_date"), col("quarter_date")
        ),
    }
    return (
        screened.filter("eps_cohort")
        .join(companies, "code")
        .withColumns(date_cols)
        .select(*REPORT_HEADERS)
    )


def build_compact_report(profiles: DataFrame, companies: DataFrame) -> DataFrame:
    """Return every company in the company master with its latest metrics, which are null if it has no filings."""
    metric_exprs = [f"{source} AS {name}" for name, source in _LATEST_METRICS.items()]
    return companies.join(profiles, "code", "left").selectExpr(
        *COMPANY_FIELDS, *metric_exprs
    )


def build_shortlist(
    screened: DataFrame,
    companies: DataFrame,
    size: int = 50,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Return the first ``size`` companies that meet all conditions, sorted by ``order`` and then by code.

    ``list_position`` is assigned before the join to the company master, so an unmatched code leaves a gap.
    """
    sort_cols = [*order, col("code")]
    top_df = screened.filter("all_conditions").orderBy(*sort_cols).limit(size)
    # The unpartitioned window is safe because it runs after the limit.
    ranked_df = top_df.withColumn(
        "list_position", row_number().over(Window.orderBy(*sort_cols))
    )
    return companies.join(ranked_df, "code")


def rank_by_composite_score(
    screened: DataFrame,
    companies: DataFrame,
    weights: Mapping[str, float] = SCORE_WEIGHTS,
) -> DataFrame:
    """Rank the report's companies by a score from 0 to 100; equal scores share a rank.

    The score is the weighted mean of a company's percentiles within the report, which normalizes measures
    with very different distributions. A measure that is null, or infinite or NaN due to division by zero,
    is not evidence of quality and contributes 0 to the score.
    """
    finite_measures = [when(is_finite(name), col(name)).alias(name) for name in weights]
    cohort_df = screened.filter("eps_cohort").join(companies, "code")
    cohort_df = materialize(
        cohort_df.select(*COMPANY_FIELDS, "category", *finite_measures)
    )
    weighted_sum = sum(
        coalesce(f"{name}_percentile", lit(0.0)) * weight
        for name, weight in weights.items()
    )
    scored_df = with_percentiles(cohort_df, "code", list(weights)).withColumn(
        "composite_score", F.round(100 * weighted_sum / sum(weights.values()), 9)
    )
    return with_global_rank(scored_df, "code", "composite_score", "score_rank").select(
        "score_rank", *COMPANY_FIELDS, "category", "composite_score", *weights
    )

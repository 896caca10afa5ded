"""The four stock screens and the two cohorts they define.

A single aggregation reduces the metric panel to one profile per company. Each screen is a predicate on
that profile, so combining screens requires no joins or additional shuffles.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lead,
    least,
    lit,
    min_by,
    size,
    struct,
    try_divide,
    when,
)

from growthsieve.functions.arithmetic import is_finite, max_skipping_nan
from growthsieve.operators.filings import ANNUAL, QUARTERLY, get_current_filings
from growthsieve.operators.growth import (
    SCREENED_HISTORIES,
    GrowthConfig,
    build_metric_panel,
    compute_yoy_growth,
)

# Category labels used in published reports: all conditions, EPS conditions only, other.
ALL_CONDITIONS = "全条件"
EPS_ONLY = "EPS条件のみ"
OTHER = "その他"

SCREEN_FLAGS = ("annual_eps_pass", "quarterly_eps_pass", "sales_pass", "roe_pass")

# Profile column -> (series, panel column to take the latest value from).
_LATEST_VALUE_SOURCES = {
    "annual_date": (ANNUAL, "period_end"),
    "annual_eps": (ANNUAL, "eps"),
    "annual_eps_growth": (ANNUAL, "eps_growth_percent"),
    "annual_sales": (ANNUAL, "netsales"),
    "annual_sales_growth": (ANNUAL, "netsales_growth_percent"),
    "profit": (ANNUAL, "profit"),
    "equity": (ANNUAL, "equity"),
    "roe": (ANNUAL, "roe"),
    "quarter_date": (QUARTERLY, "period_end"),
    "quarter_eps": (QUARTERLY, "eps"),
    "quarter_eps_growth": (QUARTERLY, "eps_growth_percent"),
    "quarter_eps_step": (QUARTERLY, "eps_growth_value"),
    "quarter_sales": (QUARTERLY, "netsales"),
    "quarter_sales_growth": (QUARTERLY, "netsales_growth_percent"),
}


@dataclass(frozen=True)
class Criteria:
    """Screening criteria. Thresholds are fractions and must be strictly exceeded.

    Attributes:
        annual_eps_growth: Threshold for EPS growth in each recent year.
        quarterly_eps_growth: Threshold for EPS growth in each recent quarter.
        steady_sales_growth: Threshold for sales growth in each recent quarter.
        latest_sales_growth: Threshold for sales growth in the latest quarter, an alternative to steady growth.
        roe: Threshold for the latest annual return on equity.
        min_annual_periods: Minimum number of recent years with a growth value; by default two filings suffice.
        require_positive_equity: Whether zero or negative equity fails the ROE screen.
        rules: Configuration for the growth calculation.
    """

    annual_eps_growth: float = 0.25
    quarterly_eps_growth: float = 0.25
    steady_sales_growth: float = 0.0
    latest_sales_growth: float = 0.25
    roe: float = 0.15
    min_annual_periods: int = 1
    require_positive_equity: bool = False
    rules: GrowthConfig = GrowthConfig()

    def with_growth_threshold(self, threshold: float) -> "Criteria":
        """Return a copy that uses ``threshold`` for both EPS screens and for the latest sales growth."""
        return replace(
            self,
            annual_eps_growth=threshold,
            quarterly_eps_growth=threshold,
            latest_sales_growth=threshold,
        )


def build_company_profiles(
    panel: DataFrame,
    config: GrowthConfig = GrowthConfig(),
    keys: Sequence[str] = ("code",),
) -> DataFrame:
    """Aggregate the panel into one row per key with its latest values and lookback statistics.

    Nulls, NaN and infinities in the latest filing are preserved, with no fallback to an older filing. Each
    screened history produces the ``_min``, ``_avg``, ``_max`` and ``_count`` of its recent growth, plus a
    ``_sound`` flag that is true when growth is finite in every lookback period.
    """
    history_window = Window.partitionBy(*keys, "series").orderBy(desc("period_end"))
    recency = col("recency")
    eps_delta = col("eps_growth_value")
    # The oldest EPS delta in the lookback only has to be non-null; each later one must exceed the previous one.
    is_accelerating = when(recency == config.lookback, eps_delta.isNotNull()).otherwise(
        eps_delta > lead(eps_delta).over(history_window)
    )
    acceleration = when(
        recency < config.lookback, eps_delta - lead(eps_delta).over(history_window)
    )
    recent = panel.withColumns(
        {"steps_up": is_accelerating, "rise": acceleration}
    ).filter(recency <= config.lookback)

    series_filters = {series: col("series") == series for series in (ANNUAL, QUARTERLY)}
    latest_filters = {
        series: series_filter & (recency == 1)
        for series, series_filter in series_filters.items()
    }
    aggregates = {
        name: F.max(when(latest_filters[series], col(source_col)))
        for name, (series, source_col) in _LATEST_VALUE_SOURCES.items()
    }
    for name, history in SCREENED_HISTORIES.items():
        growth = when(series_filters[history.series], col(history.growth))
        aggregates[f"{name}_growth_min"] = F.min(growth)
        aggregates[f"{name}_growth_avg"] = avg(growth)
        aggregates[f"{name}_growth_max"] = max_skipping_nan(growth)
        aggregates[f"{name}_growth_count"] = count(growth)
        aggregates[f"{name}_growth_sound"] = (
            count_if(is_finite(growth)) == config.lookback
        )
    for series, series_filter in series_filters.items():
        aggregates[f"{series}_periods"] = count_if(series_filter).cast("int")
        aggregates[f"{series}_eps_min"] = F.min(when(series_filter, col("eps")))
    aggregates["quarter_eps_accelerates"] = (
        count_if(series_filters[QUARTERLY] & col("steps_up")) == config.lookback
    )
    aggregates["quarter_eps_rise_min"] = F.min(
        when(series_filters[QUARTERLY], col("rise"))
    )
    return recent.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )


def _exceeds_threshold(col_name: str, threshold: float) -> Column:
    return (col(col_name) > threshold).eqNullSafe(True)


def passes_annual_eps(criteria: Criteria) -> Column:
    """Check that EPS was positive and its growth exceeded the threshold in each recent year."""
    has_enough_periods = col("annual_eps_growth_count") >= criteria.min_annual_periods
    return (
        _exceeds_threshold("annual_eps_min", 0)
        & _exceeds_threshold("annual_eps_growth_min", criteria.annual_eps_growth)
        & has_enough_periods
    )


def passes_quarterly_eps(criteria: Criteria) -> Column:
    """Check that EPS was positive, grew above the threshold and rose by a larger amount in each recent quarter."""
    passes_growth = _exceeds_threshold(
        "quarter_eps_growth_min", criteria.quarterly_eps_growth
    )
    return (
        _exceeds_threshold("quarter_eps_min", 0)
        & passes_growth
        & col("quarter_eps_accelerates")
    )


def has_steady_sales_growth(criteria: Criteria) -> Column:
    """Check that sales growth exceeded ``steady_sales_growth`` in each recent quarter."""
    return _exceeds_threshold("quarter_sales_growth_min", criteria.steady_sales_growth)


def has_strong_sales_growth(criteria: Criteria) -> Column:
    """Check that sales growth exceeded ``latest_sales_growth`` in the latest quarter."""
    return _exceeds_threshold("quarter_sales_growth", criteria.latest_sales_growth)


def passes_sales(criteria: Criteria) -> Column:
    """Check that sales growth was either steady across recent quarters or strong in the latest one."""
    return has_steady_sales_growth(criteria) | has_strong_sales_growth(criteria)


def passes_roe(criteria: Criteria) -> Column:
    """Check that the latest annual ROE exceeds the threshold and, if required, that equity is positive."""
    has_high_roe = _exceeds_threshold("roe", criteria.roe)
    return (
        has_high_roe & _exceeds_threshold("equity", 0)
        if criteria.require_positive_equity
        else has_high_roe
    )


def with_screen_results(
    profiles: DataFrame, criteria: Criteria = Criteria()
) -> DataFrame:
    """Add :data:`SCREEN_FLAGS`, the cohort flags ``eps_cohort`` and ``all_conditions``, and ``category``.

    The EPS cohort passes both EPS screens and is a superset of the all-conditions cohort.
    Flags are never null.
    """
    annual_pass = passes_annual_eps(criteria)
    quarterly_pass = passes_quarterly_eps(criteria)
    return _with_screen_flags(
        profiles,
        annual_pass,
        quarterly_pass,
        passes_sales(criteria),
        passes_roe(criteria),
    )


def _with_screen_flags(
    profiles: DataFrame,
    annual_pass: Column,
    quarterly_pass: Column,
    sales_pass: Column,
    roe_pass: Column,
) -> DataFrame:
    eps_cohort = annual_pass & quarterly_pass
    all_conditions = eps_cohort & sales_pass & roe_pass
    return profiles.withColumns(
        {
            **dict(
                zip(
                    SCREEN_FLAGS,
                    (annual_pass, quarterly_pass, sales_pass, roe_pass),
                    strict=True,
                )
            ),
            "eps_cohort": eps_cohort,
            "all_conditions": all_conditions,
            "category": when(all_conditions, ALL_CONDITIONS)
            .when(eps_cohort, EPS_ONLY)
            .otherwise(OTHER),
        }
    )


def build_profiles_from_statements(
    statements: DataFrame,
    config: GrowthConfig = GrowthConfig(),
    series: str | None = None,
) -> DataFrame:
    """Run :func:`build_company_profiles` on raw disclosures, optionally restricted to one series."""
    return build_company_profiles(
        build_metric_panel(
            get_current_filings(statements, series), config, recent_only=True
        ),
        config,
    )


def screen_companies(
    statements: DataFrame, criteria: Criteria = Criteria()
) -> DataFrame:
    """Return the profile and screen results of every company that files consolidated statements."""
    return with_screen_results(
        build_profiles_from_statements(statements, criteria.rules), criteria
    )


def annual_eps_growers(
    statements: DataFrame, criteria: Criteria = Criteria()
) -> DataFrame:
    """Return the companies that pass the annual EPS screen, with the supporting metrics."""
    passing = build_profiles_from_statements(statements, criteria.rules, ANNUAL).filter(
        passes_annual_eps(criteria)
    )
    return passing.selectExpr(
        "code",
        "annual_periods AS periods",
        "annual_date AS latest_period_end",
        "annual_eps_min AS min_eps",
        "annual_eps_growth_min AS min_growth",
    )


def quarterly_eps_growers(
    statements: DataFrame, criteria: Criteria = Criteria()
) -> DataFrame:
    """Return the companies that pass the quarterly EPS screen, with the supporting metrics."""
    passing = build_profiles_from_statements(
        statements, criteria.rules, QUARTERLY
    ).filter(passes_quarterly_eps(criteria))
    return passing.selectExpr(
        "code",
        "quarter_date AS latest_period_end",
        "quarter_eps_min AS min_eps",
        "quarter_eps_growth_min AS min_growth",
        "quarter_eps_step AS latest_step",
    )


def sales_growers(statements: DataFrame, criteria: Criteria = Criteria()) -> DataFrame:
    """Return the companies that pass the sales screen, with a flag for each of its two conditions."""
    passing = build_profiles_from_statements(
        statements, criteria.rules, QUARTERLY
    ).filter(passes_sales(criteria))
    return passing.select(
        "code",
        col("quarter_date").alias("latest_period_end"),
        col("quarter_sales_growth_min").alias("min_growth"),
        col("quarter_sales_growth").alias("latest_growth"),
        has_steady_sales_growth(criteria).alias("steady_growth"),
        has_strong_sales_growth(criteria).alias("strong_latest"),
    )


def high_roe_companies(
    statements: DataFrame, criteria: Criteria = Criteria()
) -> DataFrame:
    """Return the companies that pass the ROE screen, with the supporting metrics."""
    passing = build_profiles_from_statements(statements, criteria.rules, ANNUAL).filter(
        passes_roe(criteria)
    )
    return passing.selectExpr(
        "code", "annual_date AS period_end", "profit", "equity", "roe"
    )


def filter_strict_passes(screened: DataFrame) -> DataFrame:
    """Return the all-conditions cohort, excluding short histories, zero divisors and non-positive equity."""
    passing = screened.filter(col("all_conditions") & (col("equity") > 0))
    for name in SCREENED_HISTORIES:
        passing = passing.filter(f"{name}_growth_sound")
    return passing.selectExpr(
        "code",
        "annual_eps_growth_min AS min_annual_growth",
        "quarter_eps_growth_min AS min_quarter_growth",
        "roe",
    )


def find_near_misses(
    screened: DataFrame,
    companies: DataFrame,
    criteria: Criteria = Criteria(),
    max_shortfall: float = 0.25,
) -> DataFrame:
    """Return the listed companies that fail exactly one condition, by less than ``max_shortfall``.

    ``failed_condition`` names the condition, and ``shortfall`` is ``threshold`` minus ``figure``. All values are
    fractions: acceleration is the minimum increase between consecutive EPS deltas, divided by the latest EPS. The
    sales screen uses whichever of its two conditions has the smaller shortfall. Companies with a loss or
    insufficient history are excluded.
    """

    def build_condition_struct(name: str, metric: Column, threshold: float) -> Column:
        fields = {
            "shortfall": threshold - metric,
            "failed_condition": name,
            "figure": metric,
            "threshold": threshold,
        }
        return struct(*[lit(value).alias(field) for field, value in fields.items()])

    def failure_or_null(name: str, metric: Column, threshold: float) -> Column:
        return when(
            ~(metric > threshold).eqNullSafe(True),
            build_condition_struct(name, metric, threshold),
        )

    sales_conditions = (
        build_condition_struct(
            "steady_sales_growth",
            col("quarter_sales_growth_min"),
            criteria.steady_sales_growth,
        ),
        build_condition_struct(
            "latest_sales_growth",
            col("quarter_sales_growth"),
            criteria.latest_sales_growth,
        ),
    )
    failures = array(
        failure_or_null(
            "annual_eps_growth",
            col("annual_eps_growth_min"),
            criteria.annual_eps_growth,
        ),
        failure_or_null(
            "quarterly_eps_growth",
            col("quarter_eps_growth_min"),
            criteria.quarterly_eps_growth,
        ),
        failure_or_null(
            "quarterly_eps_acceleration",
            try_divide("quarter_eps_rise_min", "quarter_eps"),
            0.0,
        ),
        when(~passes_sales(criteria), least(*sales_conditions)),
        failure_or_null("roe", col("roe"), criteria.roe),
    )
    is_eligible = _exceeds_threshold("annual_eps_min", 0) & _exceeds_threshold(
        "quarter_eps_min", 0
    )
    is_eligible &= col("annual_eps_growth_count") >= criteria.min_annual_periods
    is_eligible &= col("quarter_eps_growth_count") == criteria.rules.lookback
    if criteria.require_positive_equity:
        is_eligible &= _exceeds_threshold("equity", 0)
    return (
        screened.withColumn("failures", array_compact(failures))
        .filter(is_eligible & (size("failures") == 1))
        .join(companies, "code")
        .select("code", "company_name", "sector", inline("failures"))
        .filter(col("shortfall") < max_shortfall)
    )


def screen_companies_yoy(
    statements: DataFrame, criteria: Criteria = Criteria()
) -> DataFrame:
    """Run the four screens using year-over-year growth of standalone quarters.

    This removes seasonal and year-to-date effects. Quarterly EPS needs a positive prior-year base in every
    lookback quarter, and the year-over-year deltas must be increasing. The annual screens are unchanged.
    """
    lookback = criteria.rules.lookback
    recency = col("recency")
    eps_delta = col("eps_step")
    history_window = Window.partitionBy("code").orderBy(desc("period_end"))
    passes_growth = _exceeds_threshold("quarter_eps", 0) & _exceeds_threshold(
        "eps_yoy", criteria.quarterly_eps_growth
    )
    quarterly_profiles = (
        compute_yoy_growth(get_current_filings(statements, QUARTERLY))
        .withColumn(
            "holds_up",
            passes_growth
            & (
                (recency == lookback)
                | (eps_delta > lead(eps_delta).over(history_window))
            ),
        )
        .filter(recency <= lookback)
        .groupBy("code")
        .agg(
            F.max("period_end").alias("latest_period_end"),
            *[min_by(name, recency).alias(name) for name in ("eps_yoy", "sales_yoy")],
            (count_if("holds_up") == lookback).alias("quarterly_eps_pass"),
            F.min("sales_yoy").alias("sales_yoy_min"),
        )
    )
    sales_pass = _exceeds_threshold(
        "sales_yoy_min", criteria.steady_sales_growth
    ) | _exceeds_threshold("sales_yoy", criteria.latest_sales_growth)
    profiles = quarterly_profiles.join(
        build_profiles_from_statements(statements, criteria.rules, ANNUAL),
        "code",
        "left",
    )
    screened = _with_screen_flags(
        profiles,
        passes_annual_eps(criteria),
        col("quarterly_eps_pass"),
        sales_pass,
        passes_roe(criteria),
    )
    return screened.select(
        "code", "latest_period_end", "eps_yoy", "sales_yoy", *SCREEN_FLAGS, "category"
    )


def build_screen_funnel(screened: DataFrame, companies: DataFrame) -> DataFrame:
    """Count the listed companies remaining after each successive screen, per sector and market."""
    stages = {
        "with_filings": col("category").isNotNull(),
        "after_annual_eps": col("annual_eps_pass"),
        "after_quarterly_eps": col("eps_cohort"),
        "after_sales": col("eps_cohort") & col("sales_pass"),
        "after_roe": col("all_conditions"),
    }
    return (
        companies.join(screened, "code", "left")
        .groupBy("sector", "market_code")
        .agg(
            count("*").alias("listed"),
            *[count_if(condition).alias(name) for name, condition in stages.items()],
        )
    )


def sweep_thresholds(
    profiles: DataFrame,
    growth_percents: Sequence[int] = (10, 20, 25, 30, 40, 50),
    roe_percents: Sequence[int] = (5, 10, 15, 20, 25),
    criteria: Criteria = Criteria(),
) -> DataFrame:
    """Count both cohorts for every combination of growth and ROE thresholds in a single pass over the profiles."""
    criteria_by_growth = {
        percent: criteria.with_growth_threshold(percent / 100)
        for percent in growth_percents
    }
    eps_filters = {
        percent: passes_annual_eps(c) & passes_quarterly_eps(c)
        for percent, c in criteria_by_growth.items()
    }
    sales_filters = {
        percent: passes_sales(c) for percent, c in criteria_by_growth.items()
    }
    roe_filters = {
        percent: passes_roe(replace(criteria, roe=percent / 100))
        for percent in roe_percents
    }
    grid_cells = [
        struct(
            lit(growth_pct).alias("growth_pct"),
            lit(roe_pct).alias("roe_pct"),
            count_if(eps_filters[growth_pct]).alias("eps_cohort"),
            count_if(
                eps_filters[growth_pct]
                & sales_filters[growth_pct]
                & roe_filters[roe_pct]
            ).alias("all_conditions"),
        )
        for growth_pct, roe_pct in itertools.product(growth_percents, roe_percents)
    ]
    return profiles.agg(array(*grid_cells).alias("grid")).select(inline("grid"))

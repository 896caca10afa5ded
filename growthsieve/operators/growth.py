"""Histories of earnings, sales and return on equity, and their period-over-period growth."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    inline,
    lead,
    lit,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from growthsieve.functions import ColumnOrName
from growthsieve.functions.arithmetic import (
    ieee_divide,
    max_skipping_nan,
    positive_or_null,
)
from growthsieve.operators.filings import ANNUAL, QUARTERLY


@dataclass(frozen=True)
class GrowthConfig:
    """Configuration for growth calculations.

    Attributes:
        lookback: Number of most recent periods used by the screens and trailing statistics.
        quarter_lag: Number of filings between a quarter and its base period; 4 gives year-over-year growth.
        single_quarter_eps: Convert year-to-date EPS to single-quarter values, as is always done for sales.
        null_on_zero: Return null on division by zero. Otherwise the result is infinity or NaN, and positive
            infinity and NaN both pass any threshold.
    """

    lookback: int = 3
    quarter_lag: int = 1
    single_quarter_eps: bool = False
    null_on_zero: bool = False

    def __post_init__(self) -> None:
        if self.lookback < 1 or self.quarter_lag < 1:
            raise ValueError("lookback and quarter_lag must be at least 1")

    @property
    def depth(self) -> int:
        """Number of most recent filings that can affect the lookback window."""
        return self.lookback + self.quarter_lag + 1

    def divide(self, dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
        """Divide two columns, handling a zero divisor according to ``null_on_zero``."""
        return (try_divide if self.null_on_zero else ieee_divide)(dividend, divisor)


@dataclass(frozen=True)
class MetricHistorySpec:
    """Definition of a published metric history: its panel series, measure and output columns."""

    series: str
    measure: str
    columns: tuple[str, ...]

    @property
    def growth(self) -> str:
        """Name of the panel column that holds the measure's growth rate."""
        return f"{self.measure}_growth_percent"


def _growth_columns(measure: str) -> tuple[str, ...]:
    return (
        measure,
        f"{measure}_before",
        f"{measure}_growth_percent",
        f"{measure}_growth_value",
    )


_FILING_COLUMNS = ("disclosed_date", "code")
_PERIOD_COLUMNS = ("period_start", "period_end", "fiscal_year_start")
METRIC_HISTORIES = {
    "eps_annual": MetricHistorySpec(
        ANNUAL, "eps", (*_FILING_COLUMNS, *_PERIOD_COLUMNS, *_growth_columns("eps"))
    ),
    "eps_quarter": MetricHistorySpec(
        QUARTERLY, "eps", (*_FILING_COLUMNS, *_PERIOD_COLUMNS, *_growth_columns("eps"))
    ),
    "netsales_annual": MetricHistorySpec(
        ANNUAL,
        "netsales",
        (*_FILING_COLUMNS, *_PERIOD_COLUMNS, *_growth_columns("netsales")),
    ),
    "netsales_quarter": MetricHistorySpec(
        QUARTERLY,
        "netsales",
        (
            *_FILING_COLUMNS,
            "period_type",
            *_PERIOD_COLUMNS,
            "netsales_cumsum",
            "netsales_diff",
            *_growth_columns("netsales"),
        ),
    ),
    "roe_annual": MetricHistorySpec(
        ANNUAL,
        "roe",
        (*_FILING_COLUMNS, "period_start", "period_end", "profit", "equity", "roe"),
    ),
}
# The histories whose recent growth is screened, keyed by the names used in reports.
SCREENED_HISTORIES = {
    "annual_eps": METRIC_HISTORIES["eps_annual"],
    "quarter_eps": METRIC_HISTORIES["eps_quarter"],
    "quarter_sales": METRIC_HISTORIES["netsales_quarter"],
}


def build_metric_panel(
    filings: DataFrame,
    config: GrowthConfig = GrowthConfig(),
    keys: Sequence[str] = ("code",),
    recent_only: bool = False,
) -> DataFrame:
    """Add all growth measures to current filings, treating each key and series as a separate history.

    Null amounts are treated as 0. A filing is compared with the previous one regardless of any gap, and growth
    is a fraction, so 0.25 means 25%. ``recency`` is 1 for the latest filing in a history. ``recent_only`` drops
    the filings that the lookback window does not need.

    The panel is partitioned by code alone, so per-company windows and aggregations need no further shuffle.
    """
    # Sort descending so that one sort yields both the previous filing (lead) and the recency rank.
    history_window = Window.partitionBy(*keys, "series").orderBy(desc("period_end"))
    source_columns = {
        "eps": "eps",
        "netsales_cumsum": "net_sales",
        "profit": "profit",
        "equity": "equity",
    }
    panel = filings.repartition("code").withColumns(
        {name: coalesce(source, lit(0.0)) for name, source in source_columns.items()}
    )
    panel = panel.withColumns(
        {
            "recency": row_number().over(history_window),
            "roe": config.divide("profit", "equity"),
            "netsales_diff": _diff_from_previous("netsales_cumsum", history_window),
            "netsales": _ytd_to_single_period("netsales_cumsum", history_window),
            "eps": (
                _ytd_to_single_period("eps", history_window)
                if config.single_quarter_eps
                else col("eps")
            ),
        }
    )
    if recent_only:
        panel = panel.filter(col("recency") <= config.depth)
    panel = panel.withColumns(
        _growth_expressions("eps", history_window, config)
        | _growth_expressions("netsales", history_window, config)
    )
    return panel.drop(
        "document_type",
        "disclosed_time",
        "net_sales",
        "operating_profit",
        "total_assets",
    )


def _diff_from_previous(amount_col: str, history_window: WindowSpec) -> Column:
    return col(amount_col) - lead(amount_col).over(history_window)


def _ytd_to_single_period(ytd_col: str, history_window: WindowSpec) -> Column:
    is_single_period = (col("series") == ANNUAL) | col("opens_year")
    return when(is_single_period, col(ytd_col)).otherwise(
        _diff_from_previous(ytd_col, history_window)
    )


def _growth_expressions(
    measure: str, history_window: WindowSpec, config: GrowthConfig
) -> dict[str, Column]:
    base = lead(measure).over(history_window)
    if config.quarter_lag != 1:
        quarter_base = lead(measure, config.quarter_lag).over(history_window)
        base = when(col("series") == QUARTERLY, quarter_base).otherwise(base)
    return {
        f"{measure}_before": base,
        f"{measure}_growth_percent": config.divide(measure, base) - 1,
        f"{measure}_growth_value": col(measure) - base,
    }


def select_metric_history(
    panel: DataFrame, name: str, *leading_columns: str
) -> DataFrame:
    """Select the history ``name`` defined in :data:`METRIC_HISTORIES`, with any ``leading_columns`` first."""
    spec = METRIC_HISTORIES[name]
    return panel.filter(col("series") == spec.series).select(
        *leading_columns, *spec.columns
    )


def stack_metric_histories(panel: DataFrame) -> DataFrame:
    """Unpivot all five histories into one long-format table, with ``metric`` identifying the history."""

    def build_value_columns(spec: MetricHistorySpec) -> list[Column]:
        growth_rate = growth_value = lit(None).cast("double")
        if spec.growth in spec.columns:
            growth_rate = col(spec.growth)
            growth_value = col(f"{spec.measure}_growth_value")
        metric_value = col(spec.measure).alias("metric_value")
        return [
            metric_value,
            growth_rate.alias("growth_percent"),
            growth_value.alias("growth_value"),
        ]

    return _explode_by_history(panel, METRIC_HISTORIES, build_value_columns).select(
        "metric",
        "code",
        "period_end",
        "disclosed_date",
        "metric_value",
        "growth_percent",
        "growth_value",
    )


def compute_trailing_growth(
    panel: DataFrame, config: GrowthConfig = GrowthConfig()
) -> DataFrame:
    """Compute the minimum, mean and maximum growth over the lookback window of each screened history.

    The minimum and maximum skip NaN unless all non-null values are NaN, while a single NaN makes the mean NaN.
    """
    recent_filings = panel.filter(col("recency") <= config.lookback)
    return (
        _explode_by_history(
            recent_filings,
            SCREENED_HISTORIES,
            lambda spec: [col(spec.growth).alias("growth")],
        )
        .groupBy("code", "metric")
        .agg(
            count("*").cast("int").alias("periods"),
            count("growth").cast("int").alias("growth_count"),
            F.min("growth").alias("growth_min"),
            avg("growth").alias("growth_avg"),
            max_skipping_nan("growth").alias("growth_max"),
        )
    )


def _explode_by_history(
    panel: DataFrame,
    specs: Mapping[str, MetricHistorySpec],
    values: Callable[[MetricHistorySpec], list[Column]],
) -> DataFrame:
    """Explode each filing into one row per history of its series, with that history's name and ``values``."""
    metric_structs = [
        struct(
            lit(name).alias("metric"),
            lit(spec.series).alias("metric_series"),
            *values(spec),
        )
        for name, spec in specs.items()
    ]
    return panel.select("*", inline(array(*metric_structs))).filter(
        col("series") == col("metric_series")
    )


def compute_yoy_growth(quarterly_filings: DataFrame) -> DataFrame:
    """Compute year-over-year growth of single-quarter EPS and sales.

    The base is four filings earlier, provided its period ended exactly twelve months before. Growth from a zero
    or negative base is not meaningful and is null. ``eps_step`` is the EPS minus the base EPS.
    """
    panel = build_metric_panel(
        quarterly_filings, GrowthConfig(quarter_lag=4, single_quarter_eps=True)
    )
    history_window = Window.partitionBy("code", "series").orderBy(desc("period_end"))
    month = trunc("period_end", "month")
    has_prior_year_base = add_months(lead(month, 4).over(history_window), 12) == month

    def yoy_growth(measure: str) -> Column:
        return when(
            has_prior_year_base,
            col(measure) / positive_or_null(f"{measure}_before") - 1,
        )

    return panel.select(
        "code",
        "period_end",
        col("eps").alias("quarter_eps"),
        col("netsales").alias("quarter_sales"),
        yoy_growth("eps").alias("eps_yoy"),
        yoy_growth("netsales").alias("sales_yoy"),
        when(has_prior_year_base, col("eps_growth_value")).alias("eps_step"),
        "recency",
    )


def compute_ttm_metrics(quarterly_filings: DataFrame) -> DataFrame:
    """Compute trailing twelve-month (TTM) sales, profit, EPS and return on equity for each filing.

    For an interim filing, TTM is the year-to-date amount plus the last full year minus the prior year-to-date amount,
    so missing quarters in between do not affect it. The result is null if any of the three terms is null.
    """
    source_columns = {
        "ttm_sales": "net_sales",
        "ttm_profit": "profit",
        "ttm_eps": "eps",
    }
    month_index = year("period_end") * 12 + F.month("period_end")
    month_window = Window.partitionBy("code").orderBy("month")
    is_full_year = col("period_type") == "FY"
    filing = struct("period_end", "period_type", *source_columns.values())
    prior_filings = {
        "year_ago": F.max(filing).over(month_window.rangeBetween(-12, -12)),
        "last_year": F.max(when(is_full_year, filing)).over(
            month_window.rangeBetween(-11, -1)
        ),
    }
    is_comparable = col("year_ago.period_type") == col("period_type")
    ttm_columns = {
        name: when(is_full_year, col(source)).when(
            is_comparable,
            col(source) + col("last_year")[source] - col("year_ago")[source],
        )
        for name, source in source_columns.items()
    }
    return (
        quarterly_filings.withColumn("month", month_index)
        .withColumns(prior_filings)
        .withColumns(ttm_columns)
        .select(
            "code",
            "period_end",
            *ttm_columns,
            (col("ttm_profit") / positive_or_null("equity")).alias("ttm_roe"),
        )
    )

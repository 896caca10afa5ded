"""Queries for filings, growth metrics, financial ratios and within-sector comparisons."""

from pyspark.sql import DataFrame, SparkSession

from growthsieve.operators import audits, growth, sectors
from growthsieve.operators.filings import ANNUAL, QUARTERLY, get_current_filings
from growthsieve.operators.ratios import compute_disclosure_ratios
from growthsieve.operators.reports import build_compact_report
from growthsieve.operators.screens import build_profiles_from_statements
from growthsieve.schemas import STATEMENT_FIELDS
from growthsieve.sources.tables import read_table


def latest_annual_filings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest consolidated annual statement per company and period, after restatements."""
    return _load_current_filings(spark, sf_dir, ANNUAL).select(*STATEMENT_FIELDS)


def latest_quarterly_filings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest consolidated statement per company and quarter, treating the full-year filing as Q4."""
    return _load_current_filings(spark, sf_dir, QUARTERLY).select(*STATEMENT_FIELDS)


def annual_eps_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return annual earnings per share (EPS) and its growth over the previous annual filing."""
    return _load_metric_history(spark, sf_dir, "eps_annual")


def quarterly_eps_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return year-to-date EPS, as reported, and its growth over the previous filing."""
    return _load_metric_history(spark, sf_dir, "eps_quarter")


def annual_sales_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return annual sales and their growth over the previous annual filing."""
    return _load_metric_history(spark, sf_dir, "netsales_annual")


def quarterly_sales_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return single-quarter sales, derived from year-to-date figures, and their quarter-on-quarter growth."""
    return _load_metric_history(spark, sf_dir, "netsales_quarter")


def annual_roe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute return on equity (ROE), as a fraction, for every current annual filing."""
    return _load_metric_history(spark, sf_dir, "roe_annual")


def quarterly_year_on_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute year-on-year growth of single-quarter EPS and sales, which removes seasonal effects."""
    return growth.compute_yoy_growth(
        _load_current_filings(spark, sf_dir, QUARTERLY)
    ).drop("eps_step", "recency")


def trailing_twelve_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute trailing-twelve-month (TTM) metrics per quarter, up to nine months fresher than the annual figures."""
    return growth.compute_ttm_metrics(_load_current_filings(spark, sf_dir, QUARTERLY))


def trailing_growth_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute minimum, mean and maximum growth over each company's last three years and last three quarters."""
    return growth.compute_trailing_growth(
        growth.build_metric_panel(
            _load_current_filings(spark, sf_dir), recent_only=True
        )
    )


def financial_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute profitability, solvency and efficiency ratios for every disclosure."""
    return compute_disclosure_ratios(read_table(spark, sf_dir, "fin_statements"))


def latest_company_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest EPS, sales, growth and ROE for every listed company."""
    profiles = build_profiles_from_statements(
        read_table(spark, sf_dir, "fin_statements")
    )
    return build_compact_report(profiles, read_table(spark, sf_dir, "companies"))


def restatement_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every restatement with the filing it superseded, the days between them and whether the figures changed."""
    return audits.find_restatements(read_table(spark, sf_dir, "fin_statements"))


def filing_sequence_breaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find quarters whose single-quarter figures are derived from a filing other than the preceding quarter's."""
    return audits.find_sequence_breaks(_load_current_filings(spark, sf_dir, QUARTERLY))


def sector_roe_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each company's latest ROE within its sector."""
    return sectors.rank_roe_by_sector(
        annual_roe(spark, sf_dir), read_table(spark, sf_dir, "companies")
    )


def approx_ratio_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate ROE deciles and median per sector and year, to help choose screening thresholds."""
    return sectors.compute_yearly_roe_quantiles(
        annual_roe(spark, sf_dir), read_table(spark, sf_dir, "companies")
    )


def clipped_sector_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean annual EPS growth per sector after sigma-clipping the outliers caused by near-zero bases."""
    return sectors.compute_clipped_eps_growth(
        annual_eps_growth(spark, sf_dir), read_table(spark, sf_dir, "companies")
    )


def _load_current_filings(
    spark: SparkSession, sf_dir: str, series: str | None = None
) -> DataFrame:
    return get_current_filings(read_table(spark, sf_dir, "fin_statements"), series)


def _load_metric_history(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    panel = growth.build_metric_panel(
        _load_current_filings(spark, sf_dir, growth.METRIC_HISTORIES[name].series)
    )
    return growth.select_metric_history(panel, name)

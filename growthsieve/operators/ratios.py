"""Profitability, solvency and efficiency ratios of a single filing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_divide

from growthsieve.operators.filings import parse_amounts

# Ratio -> (numerator, denominator, scale).
RATIOS = {
    "roe_pct": ("profit", "equity", 100),
    "roa_pct": ("profit", "total_assets", 100),
    "operating_margin_pct": ("operating_profit", "net_sales", 100),
    "net_margin_pct": ("profit", "net_sales", 100),
    "equity_ratio_pct": ("equity", "total_assets", 100),
    "asset_turnover": ("net_sales", "total_assets", 1),
}


def with_ratios(filings: DataFrame) -> DataFrame:
    """Add :data:`RATIOS` to filings with parsed amounts. A missing amount or a zero denominator yields null."""
    return filings.withColumns(
        {
            name: try_divide(numerator, denominator) * scale
            for name, (numerator, denominator, scale) in RATIOS.items()
        }
    )


def compute_disclosure_ratios(statements: DataFrame) -> DataFrame:
    """Compute the ratios for every distinct disclosure of any type. Interim figures are not annualised."""
    id_cols = ("disclosure_number", "code", "document_type", "period_end")
    return with_ratios(parse_amounts(statements)).select(*id_cols, *RATIOS).distinct()

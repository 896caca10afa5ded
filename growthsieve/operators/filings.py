"""Resolve raw disclosures to the current version of each filing.

A company's consolidated statements form two series. The annual series holds the full-year statements; the
quarterly series holds all statements, with the full year as the fourth quarter. Within a series, a filing
with a higher disclosure number supersedes earlier filings for the same period.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from growthsieve.functions.parsing import readable_number
from growthsieve.operators.keyed import latest_per_key
from growthsieve.schemas import AMOUNTS

ANNUAL, QUARTERLY = "annual", "quarter"
FILING_KEY = ("code", "series", "period_end")

# The provider's document types for consolidated statements under Japanese accounting standards.
CONSOLIDATED_DOCUMENT = "FinancialStatements_Consolidated_JP"
ANNUAL_DOCUMENT = "FYFinancialStatements_Consolidated_JP"
# The provider's period types, in fiscal year order.
PERIOD_TYPES = ("1Q", "2Q", "3Q", "FY")


def in_series(series: str) -> Column:
    """Return a predicate for the disclosures that belong to the given series, annual or quarterly."""
    document_type = col("document_type")
    predicates = {
        ANNUAL: document_type == ANNUAL_DOCUMENT,
        QUARTERLY: document_type.contains(CONSOLIDATED_DOCUMENT),
    }
    return predicates[series] & col("period_end").isNotNull()


def filter_disclosed_as_of(statements: DataFrame, as_of: date | None) -> DataFrame:
    """Return the statements disclosed on or before ``as_of``, or all statements if it is None."""
    return (
        statements
        if as_of is None
        else statements.filter(col("disclosed_date") <= lit(as_of))
    )


def parse_amounts(statements: DataFrame) -> DataFrame:
    """Parse string amounts as doubles, with null for unparseable values. Numeric amounts are cast to double."""
    dtypes = dict(statements.dtypes)
    return statements.withColumns(
        {
            name: (
                readable_number(name)
                if dtypes[name] == "string"
                else col(name).cast("double")
            )
            for name in AMOUNTS
        }
    )


def get_filing_versions(statements: DataFrame, series: str | None = None) -> DataFrame:
    """Return all filing versions in ``series``, or in both series if it is None, with parsed amounts.

    Adds ``series`` and ``opens_year``. A full-year statement appears once in each series, so that both series
    share one scan and one shuffle.
    """
    if series is None:
        filings = statements.filter(in_series(QUARTERLY))
        series_label = explode(
            when(in_series(ANNUAL), lit([QUARTERLY, ANNUAL])).otherwise(
                lit([QUARTERLY])
            )
        )
    else:
        filings = statements.filter(in_series(series))
        series_label = lit(series)
    is_first_quarter = col("period_type").eqNullSafe(PERIOD_TYPES[0])
    return parse_amounts(filings).select(
        "*", is_first_quarter.alias("opens_year"), series_label.alias("series")
    )


def get_current_filings(statements: DataFrame, series: str | None = None) -> DataFrame:
    """Deduplicate :func:`get_filing_versions` to the latest version per code, series and period end."""
    return latest_per_key(
        get_filing_versions(statements, series), FILING_KEY, "disclosure_number"
    )


def get_latest_annual_filings(statements: DataFrame) -> DataFrame:
    """Return the current version of each company's latest annual filing, regardless of its age."""
    return latest_per_key(
        get_filing_versions(statements, ANNUAL),
        ["code"],
        "period_end",
        "disclosure_number",
    )

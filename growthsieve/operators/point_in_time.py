"""Point-in-time screen results, using only the filings that were public on each date.

A company's screen result can change only when it files. So instead of screening the whole market on every
date, each company is screened once per filing date, using only the few filings relevant on that date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    dense_rank,
    desc,
    explode,
    expr,
    lag,
    last_day,
    lead,
    least,
    sequence,
    transform,
    trunc,
    when,
)

from growthsieve.execution import repartition_by_keys
from growthsieve.operators.filings import FILING_KEY, get_filing_versions
from growthsieve.operators.growth import build_metric_panel
from growthsieve.operators.keyed import latest_per_key
from growthsieve.operators.screens import (
    OTHER,
    Criteria,
    build_company_profiles,
    with_screen_results,
)


def build_screen_timeline(
    versions: DataFrame, criteria: Criteria = Criteria()
) -> DataFrame:
    """Return each company's profile and screen results for every ``as_of`` date on which its current filings changed.

    ``versions`` holds filing versions with a ``known_on`` column, the date on which each takes effect.
    """
    keys = ("code", "as_of")
    panel_df = build_metric_panel(
        _expand_versions_as_of(versions, criteria.rules.depth), criteria.rules, keys
    )
    return with_screen_results(
        build_company_profiles(panel_df, criteria.rules, keys), criteria
    )


def _expand_versions_as_of(versions: DataFrame, depth: int) -> DataFrame:
    """Explode each version into the ``as_of`` dates on which it was current and could be in the latest ``depth`` periods."""
    known_on = col("known_on")
    revision_window = Window.partitionBy(*FILING_KEY).orderBy("known_on")
    series_window = Window.partitionBy("code", "series")
    effective_df = (
        repartition_by_keys(
            latest_per_key(versions, [*FILING_KEY, "known_on"], "disclosure_number"),
            "code",
        )
        .withColumn("highest_so_far", F.max("disclosure_number").over(revision_window))
        .filter(col("disclosure_number") == col("highest_so_far"))
        .withColumns(
            {
                "restated_on": lead(known_on).over(revision_window),
                "period_known_on": F.min(known_on).over(revision_window),
                "period_rank": dense_rank().over(
                    series_window.orderBy(desc("period_end"))
                ),
            }
        )
    )
    # Once the next `depth` periods are all known, a period can no longer affect the result. Expiring it
    # at that point keeps the output size linear in the length of the history.
    next_periods_window = series_window.orderBy("period_rank").rangeBetween(-depth, -1)
    outdated_on = when(
        col("period_rank") > depth, F.max("period_known_on").over(next_periods_window)
    )
    retired_on = col("retired_on")
    effective_dates = F.filter(
        "dates",
        lambda day: (day >= known_on) & (retired_on.isNull() | (day < retired_on)),
    )
    return (
        effective_df.withColumn("retired_on", least("restated_on", outdated_on))
        .withColumn("dates", collect_set(known_on).over(Window.partitionBy("code")))
        .select(*versions.columns, explode(effective_dates).alias("as_of"))
    )


def generate_month_ends(statements: DataFrame) -> DataFrame:
    """Return the last day of every month from the first disclosure to the last, as ``as_of_date``."""
    month = trunc("disclosed_date", "month")
    months_df = statements.agg(
        sequence(F.min(month), F.max(month), expr("INTERVAL 1 MONTH")).alias("months")
    )
    return months_df.select(
        explode(transform("months", lambda day: last_day(day))).alias("as_of_date")
    )


def get_month_end_cohorts(
    statements: DataFrame, criteria: Criteria = Criteria()
) -> DataFrame:
    """Return the earnings cohort's members and their categories on each date from :func:`generate_month_ends`."""
    month = trunc("disclosed_date", "month")
    timeline = build_screen_timeline(
        get_filing_versions(statements).withColumn("known_on", month), criteria
    )
    next_change_date = lead("as_of").over(Window.partitionBy("code").orderBy("as_of"))
    last_month = coalesce(
        add_months(next_change_date, -1), statements.agg(F.max(month)).scalar()
    )
    return (
        timeline.withColumn("last_month", last_month)
        .filter("eps_cohort")
        .withColumn(
            "month", explode(sequence("as_of", "last_month", expr("INTERVAL 1 MONTH")))
        )
        .selectExpr(
            "last_day(month) AS as_of_date",
            "code",
            "category",
            "quarter_date AS latest_period_end",
        )
    )


def find_category_transitions(timeline: DataFrame) -> DataFrame:
    """Return the category changes in the output of :func:`build_screen_timeline`. Every company starts as ``OTHER``."""
    previous_category = lag("category", default=OTHER).over(
        Window.partitionBy("code").orderBy("as_of")
    )
    return timeline.select(
        "code",
        "as_of",
        previous_category.alias("old_category"),
        col("category").alias("new_category"),
    ).filter(col("old_category") != col("new_category"))

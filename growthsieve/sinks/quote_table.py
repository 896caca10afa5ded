"""The quote table, partitioned by day for data that still changes and by month for historical data.

Each partition holds one *period*, such as ``2025-05-14`` or ``2025-04``, sorted by date and code. New quotes are
merged into their daily partitions, so a lagging code rewrites only those days. Compaction later merges daily
partitions into monthly ones. Late-arriving data for a compacted month stays in a daily partition until the next
compaction.
"""

import operator
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, last_day, lit, substring_index, when
from pyspark.sql.types import StructType

from growthsieve.execution import in_order
from growthsieve.operators.keyed import latest_per_key
from growthsieve.operators.quotes import has_quote_key
from growthsieve.schemas import (
    FETCH_ORDER,
    QUOTE_KEY,
    QUOTE_PERIOD,
    QUOTE_VALUES,
    STORED_QUOTES_SCHEMA,
)
from growthsieve.sinks.tables import ADDED_COLUMNS, Table

# Labels for the last full overwrite: a bulk load, which may contain duplicates and null dates, or a merge.
AS_FETCHED, MERGED = "fetched", "merged"
# Labels for writes that do not modify existing rows.
_NEW_QUOTES = "new_quotes"
_COMPACTED = "compacted"
# Within each group, Spark can read a narrower type in older files as the wider type.
_WIDENING_TYPES = ({"tinyint", "smallint", "int", "bigint"}, {"float", "double"})

# Takes the existing and incoming quotes, with aligned schemas, and returns the rows to write.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class ChangeSummary:
    """The ``periods`` that may have changed, and whether the changes were insert-only (``only_added``)."""

    periods: list[str]
    only_added: bool


def partition_by_month(quotes: DataFrame) -> DataFrame:
    """Add the monthly partition column to a bulk load and rebalance on it, without sorting."""
    return quotes.withColumn(QUOTE_PERIOD, _month_column()).hint(
        "rebalance", QUOTE_PERIOD
    )


def in_periods(periods: Collection[str]) -> Column:
    """Build a filter for quotes in the given days and months that supports Parquet predicate pushdown."""
    quote_date = col("quote_date")
    days = [period for period in periods if period != _period_to_month(period)]
    month_starts = [
        lit(f"{month}-01").cast("date") for month in sorted(set(periods) - set(days))
    ]
    month_filters = (
        quote_date.between(start, last_day(start)) for start in month_starts
    )
    return reduce(
        operator.or_,
        month_filters,
        quote_date.isin([lit(day).cast("date") for day in days]),
    )


def deduplicate_by_fetch_order(quotes: DataFrame) -> DataFrame:
    """Keep the latest row per code and day. Quote values break ties for rows loaded from files, not responses."""
    return latest_per_key(
        quotes.filter(has_quote_key()), QUOTE_KEY, *FETCH_ORDER, *QUOTE_VALUES
    )


class QuoteTable(Table):
    """Daily quotes with schema evolution: new incoming columns are added to the table and are null in older rows.

    Incoming quotes must be materialized, have a non-null code and date, and be unique on that key.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ) -> None:
        super().__init__(spark, path, STORED_QUOTES_SCHEMA, QUOTE_PERIOD, initial)

    def shape(self) -> str | None:
        """Return the label of the last full overwrite: :data:`AS_FETCHED`, :data:`MERGED`, or None if there is none."""
        base = self.folder.manifest().base
        return base and base.label

    def gained_columns(self) -> list[str]:
        """Return the names of the columns added by schema evolution."""
        added_ddl = self.folder.manifest().properties.get(ADDED_COLUMNS)
        return StructType.fromDDL(added_ddl).names if added_ddl else []

    def read_current(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read one row per code and day for ``periods`` (default: all), deduplicating after a bulk load."""
        df = self.read() if periods is None else self.read_periods(periods)
        return deduplicate_by_fetch_order(df) if self.shape() == AS_FETCHED else df

    def read_periods(self, periods: Collection[str]) -> DataFrame:
        """Read the quotes for the given days and months, pruning partitions that cannot contain them."""
        requested = set(periods)
        months = set(map(_period_to_month, periods))
        df = self.read_partitions(
            lambda p: p in requested or p in months or _period_to_month(p) in requested
        )
        return df.filter(in_periods(periods))

    def read_by_order(
        self, periods: Collection[str] | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Read the quotes for ``periods`` (default: all) as a pair of unsorted and sorted DataFrames.

        After the first merge, only late-arriving days, whose daily partition overlaps a monthly one, are unsorted.
        All other days are in non-overlapping files sorted by date and code.
        """
        if self.shape() != MERGED:
            return self.read() if periods is None else self.read_periods(periods), None
        partitions = set(self.partition_values())
        requested = partitions if periods is None else set(periods)
        late_days = {
            day
            for day in partitions
            if day != _period_to_month(day) and _period_to_month(day) in partitions
        }
        remaining_df = (
            self.read() if periods is None else self.read_periods(requested - late_days)
        )
        unsorted_df = self.read_periods(
            {day for day in late_days if requested & {day, _period_to_month(day)}}
        )
        return unsorted_df, remaining_df.filter(~in_periods(late_days))

    def read_since(self, start_date: date) -> DataFrame:
        """Read the quotes on or after ``start_date``, pruning earlier partitions."""
        df = self.read_partitions(
            lambda period: period >= start_date.isoformat()[: len(period)]
        )
        return df.filter(col("quote_date") >= start_date)

    def changes_since(self, version: int) -> ChangeSummary | None:
        """Summarize the changes after ``version``, or return None if the whole table may have changed."""
        manifest = self.folder.manifest()
        if manifest.base and manifest.base.number > version:
            return None
        labels = {v.label for v in manifest.versions if v.number > version} - {
            _COMPACTED
        }
        return ChangeSummary(
            sorted(self.partition_values(version)) if labels else [],
            labels <= {_NEW_QUOTES},
        )

    def add(self, new_df: DataFrame) -> None:
        """Insert quotes whose keys are not yet in the table, rewriting only their daily partitions."""
        days = set(_collect_distinct_days(new_df))
        existing_df = self.read_partitions(days.__contains__).filter(
            col(QUOTE_PERIOD).isNotNull()
        )
        if days or {*map(str.lower, new_df.columns)} - {
            *map(str.lower, existing_df.columns)
        }:
            self._file(
                DataFrame.unionByName(*_align_schemas(existing_df, new_df)),
                _day_column(),
                days,
                _NEW_QUOTES,
            )

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: MergeFunction,
        last_stored_date: date | None,
    ) -> list[str]:
        """Write ``merge_fn(existing_df, incoming_df)``, which may update existing rows, and return the incoming days.

        The first merge rewrites the whole table with one row per code and day. Later merges rewrite the incoming
        days, or their months if already compacted. Among months with no partition yet, only the latest (based on
        the incoming days and ``last_stored_date``) is partitioned by day.
        """
        days = _collect_distinct_days(incoming_df)
        is_merged = self.shape() == MERGED
        partitions = set(self.partition_values()) if is_merged else set()
        daily_months = (
            set(
                map(
                    _period_to_month,
                    [*partitions, max([*days, str(last_stored_date or "")])],
                )
            )
            - partitions
        )
        period = when(_month_column().isin(daily_months), _day_column()).otherwise(
            _month_column()
        )
        if not is_merged:
            self._file(
                merge_fn(*_align_schemas(self.read_current(), incoming_df)),
                period,
                None,
                MERGED,
            )
        elif days:
            periods = {
                day if _period_to_month(day) in daily_months else _period_to_month(day)
                for day in days
            }
            replaced = periods | {
                day for day in partitions if _period_to_month(day) in periods
            }
            self._file(
                merge_fn(*_align_schemas(self.read_periods(periods), incoming_df)),
                period,
                replaced,
                MERGED,
            )
        return days

    def compact(self, before: date | None = None) -> None:
        """Compact daily partitions by month, optionally only months that ended ``before`` a date. No rows change."""
        days = {
            period
            for period in self.partition_values()
            if period != _period_to_month(period)
        }
        days = {
            day
            for day in days
            if before is None or day < _period_to_month(before.isoformat())
        }
        if days:
            partitions = days | set(map(_period_to_month, days))
            df = self.read_partitions(partitions.__contains__).filter(
                col(QUOTE_PERIOD).isNotNull()
            )
            self._file(df, _month_column(), partitions, _COMPACTED)

    def _file(
        self,
        df: DataFrame,
        period: Column,
        replaced_periods: Collection[str] | None,
        label: str,
    ) -> None:
        """Sort and write ``df``, overwriting ``replaced_periods``, or the whole table if that is None."""
        declared_columns = StructType.fromDDL(self.schema).names
        added_schema = StructType(
            [field for field in df.schema if field.name not in declared_columns]
        )
        properties = {ADDED_COLUMNS: added_schema.toNullable().toDDL()}
        df = df.withColumn(QUOTE_PERIOD, period)
        sorted_df = in_order(
            df, QUOTE_PERIOD, "quote_date", "code", cached_tasks=self._cached_tasks
        )
        if replaced_periods is None:
            self.replace(sorted_df, label, properties=properties)
        else:
            self.write_partitions(sorted_df, replaced_periods, label, properties)


def _align_schemas(existing_df: DataFrame, incoming_df: DataFrame) -> list[DataFrame]:
    """Cast both DataFrames to their merged schema. Type widening is allowed; other type changes raise ValueError."""
    dfs = [
        df.drop(*FETCH_ORDER, "merge_action", QUOTE_PERIOD)
        for df in (existing_df, incoming_df)
    ]
    stored_types = {name.lower(): dtype for name, dtype in existing_df.dtypes}
    for name, dtype in dfs[1].dtypes:
        dtypes = {dtype, stored_types.get(name.lower(), dtype)}
        if len(dtypes) > 1 and not any(
            dtypes <= type_group for type_group in _WIDENING_TYPES
        ):
            raise ValueError(
                f"the column {name} is stored as {stored_types[name.lower()]}, but has come as {dtype}"
            )
    schema = dfs[0].unionByName(dfs[1], allowMissingColumns=True).schema.toNullable()
    return [df.to(schema) for df in dfs]


def _collect_distinct_days(quotes: DataFrame) -> list[str]:
    return sorted(
        day
        for (day,) in quotes.select("quote_date")
        .distinct()
        .select(_day_column())
        .collect()
    )


def _day_column() -> Column:
    return col("quote_date").cast("string")


def _month_column() -> Column:
    return substring_index(_day_column(), "-", 2)


def _period_to_month(period: str) -> str:
    return "-".join(period.split("-")[:2])

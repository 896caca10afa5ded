"""Derived tables that are fully rebuilt from other tables."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from growthsieve.execution import materialize, repartition_by_size
from growthsieve.operators.indicators import with_indicators
from growthsieve.operators.narrowing import profile_integer_widths, downcast_integers
from growthsieve.operators.quotes import get_current_quotes
from growthsieve.store import Store


def build_indicator_table(store: Store, daily_quotes: DataFrame) -> DataFrame:
    """Overwrite the ``indicators`` table with the current quotes and their indicators, and return it."""
    indicators_df = with_indicators(
        repartition_by_size(get_current_quotes(daily_quotes), "code")
    )
    table = store.table("indicators", indicators_df.schema)
    table.replace(indicators_df)
    return table.read()


def write_downcast_table(store: Store, table_name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` to ``table_name`` with integers downcast to the smallest type that fits, and return the bit widths.

    The table is committed only if its row count and a checksum over all values match the source when read back.
    """
    widths = materialize(profile_integer_widths(df))
    downcast_df = downcast_integers(
        df, {width.column_name: width.bits for width in widths.collect()}
    )
    row_hash = xxhash64(*[col(column).cast(sql_type) for column, sql_type in df.dtypes])

    def compute_fingerprint(table_df: DataFrame) -> Row:
        return table_df.agg(count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first()

    if not store.table(table_name).replace(
        downcast_df,
        accept=lambda written_df: compute_fingerprint(written_df)
        == compute_fingerprint(df),
    ):
        raise RuntimeError(
            f"{table_name} did not read back unchanged; the earlier table was kept"
        )
    return widths

"""Downcasting of bigint columns to the narrowest integer type that fits their values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

INTEGER_TYPES = {8: "tinyint", 16: "smallint", 32: "int", 64: "bigint"}
_COLUMN_RANGE_TYPE = "struct<column_name: string, min_value: bigint, max_value: bigint>"


def profile_integer_widths(df: DataFrame) -> DataFrame:
    """Return each bigint column's range and smallest sufficient width in ``bits``, or 64 if it has no values.

    The whole table is profiled in one pass so that all its files get the same schema.
    """
    bigint_cols = [name for name, sql_type in df.dtypes if sql_type == "bigint"]
    ranges = [
        struct(lit(name), F.min(name), F.max(name)).cast(_COLUMN_RANGE_TYPE)
        for name in bigint_cols
    ]
    candidate_widths = [
        when(
            (col("min_value") >= -(2 ** (bits - 1)))
            & (col("max_value") < 2 ** (bits - 1)),
            bits,
        )
        for bits in (8, 16, 32)
    ]
    return (
        df.agg(array(*ranges).cast(f"array<{_COLUMN_RANGE_TYPE}>").alias("ranges"))
        .select(inline("ranges"))
        .withColumn("bits", coalesce(*candidate_widths, lit(64)))
    )


def downcast_integers(df: DataFrame, bits_by_column: Mapping[str, int]) -> DataFrame:
    """Cast the named columns to integers of the given widths."""
    return df.withColumns(
        {
            name: col(name).cast(INTEGER_TYPES[bits])
            for name, bits in bits_by_column.items()
        }
    )

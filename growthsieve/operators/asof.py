"""As-of join, which Spark does not provide natively."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_date_col: str,
    right_date_col: str,
    same_day: bool = True,
) -> DataFrame:
    """Left-join each left row to the latest right row with the same key, on or before its date.

    ``right`` must have one row per key and date, and share no column name with ``left`` except ``key``.
    With ``same_day=False`` only strictly earlier rows match. Both sides are unioned and forward-filled
    per key, so the cost is one sort instead of a comparison of every left row with every right row.
    """
    right_columns = [name for name in right.columns if name != key]
    left_rows = left.select(
        key, col(left_date_col).alias("day"), struct(*left.columns).alias("probe")
    )
    right_rows = right.select(
        key, col(right_date_col).alias("day"), struct(*right_columns).alias("fact")
    )
    is_left_row = col("probe").isNotNull()
    fill_window = (
        Window.partitionBy(key)
        .orderBy("day", is_left_row if same_day else ~is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        left_rows.unionByName(right_rows, allowMissingColumns=True)
        .withColumn("fact", last("fact", ignorenulls=True).over(fill_window))
        .filter(is_left_row)
        .select("probe.*", "fact.*")
    )

"""Rolling statistics over the last ``window_size`` rows of an ordered window.

Results are null until the window is full and whenever it contains a null. Missing values are not imputed.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, row_number, stddev_samp, when

from growthsieve.functions import ColumnOrName


def rolling_mean(value: ColumnOrName, window: WindowSpec, window_size: int) -> Column:
    """Return the simple moving average."""
    return _aggregate_full_window(F.sum, value, window, window_size) / window_size


def rolling_stddev(value: ColumnOrName, window: WindowSpec, window_size: int) -> Column:
    """Return the rolling sample standard deviation, which is exactly 0 when all values are equal."""
    return _aggregate_full_window(stddev_samp, value, window, window_size)


def _aggregate_full_window(
    agg_func: Callable[[Column], Column],
    value: ColumnOrName,
    window: WindowSpec,
    window_size: int,
) -> Column:
    if window_size < 1:
        raise ValueError(f"a span holds at least one row, not {window_size}")
    # Spark rescans a sliding frame for every row. Propagating nulls through the aggregate as NaN avoids
    # a separate count over the frame, which would double that work.
    value_or_nan = coalesce(value, lit(math.nan))
    statistic = agg_func(value_or_nan).over(window.rowsBetween(1 - window_size, 0))
    return when(row_number().over(window) >= window_size, nanvl(statistic, lit(None)))

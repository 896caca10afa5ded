"""Recursive indicators: exponential moving averages (EMA) and Wilder's relative strength index (RSI).

Each value depends on the previous one, which window functions cannot express. Spark partitions and sorts
the prices, then NumPy solves the recurrence for all codes in an Arrow batch at once.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from growthsieve.execution import repartition_by_size
from growthsieve.operators.indicators import MOVING_AVERAGE_SPANS
from growthsieve.operators.quotes import filter_valid_prices
from growthsieve.schemas import QUOTE_KEY, build_columns_ddl


def smooth_prices(
    quotes: DataFrame, spans: Sequence[int] = MOVING_AVERAGE_SPANS, rsi_span: int = 14
) -> DataFrame:
    """Compute ``ema<span>`` and ``wilder_rsi`` for every valid price, over each code's full history.

    Each EMA is seeded with the first price. The RSI is seeded with the simple averages of the first
    ``rsi_span`` price changes, is null before that, and is NaN until the price first changes.
    """

    def append_indicators(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_code(batches):
            price = batch["adj_close"].to_numpy()
            row_index = _row_index_within_code(batch["code"])
            for span in spans:
                alpha = np.where(row_index == 0, 1.0, 2 / (span + 1))
                batch = batch.append_column(
                    f"ema{span}",
                    pa.array(_solve_linear_recurrence(1 - alpha, alpha * price)),
                )
            rsi = pa.array(
                _wilder_rsi(price, row_index, rsi_span), mask=row_index < rsi_span
            )
            yield batch.append_column("wilder_rsi", rsi)

    indicator_ddl = build_columns_ddl(
        [*(f"ema{span}" for span in spans), "wilder_rsi"], "double"
    )
    prices = repartition_by_size(
        filter_valid_prices(quotes).select(*QUOTE_KEY, "adj_close"), "code"
    )
    return prices.sortWithinPartitions(*QUOTE_KEY).mapInArrow(
        append_indicators,
        f"code string, quote_date date, adj_close double, {indicator_ddl}",
    )


def _rebatch_by_code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by code so that no code spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_code_start = pc.index(combined["code"], combined["code"][-1]).as_py()
        pending = [combined[last_code_start:]]
        if last_code_start > 0:
            yield combined[:last_code_start]
    yield from pending


def _row_index_within_code(codes: pa.Array) -> np.ndarray:
    """Return the zero-based index of each row within its code."""
    run_ends = pc.run_end_encode(codes).run_ends.to_numpy()
    run_lengths = np.diff(run_ends, prepend=0)
    return np.arange(len(codes)) - np.repeat(run_ends - run_lengths, run_lengths)


def _solve_linear_recurrence(decay: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Solve ``y[i] = decay[i] * y[i - 1] + inputs[i]``. A ``decay`` of 0, as in the first row, resets the recurrence.

    Uses a prefix scan: each pass doubles the number of preceding rows accumulated into each value.
    """
    decay = decay.copy()
    values = inputs.copy()
    stride = 1
    while decay.any():
        values[stride:] += decay[stride:] * values[:-stride]
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return values


def _wilder_rsi(price: np.ndarray, row_index: np.ndarray, span: int) -> np.ndarray:
    change = np.where(row_index == 0, 0.0, np.diff(price, prepend=0.0))
    decay = np.select(
        [row_index == 0, row_index <= span], [0.0, 1.0], (span - 1) / span
    )
    avg_gain, avg_loss = (
        _solve_linear_recurrence(decay, np.maximum(delta, 0.0) / span)
        for delta in (change, -change)
    )
    with np.errstate(invalid="ignore"):
        return avg_gain / (avg_gain + avg_loss) * 100

"""Helpers for applying vectorized functions to a text column in size-bounded Arrow batches."""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from growthsieve.functions import ColumnOrName

# Vectorized code needs about 20x the text size in memory, and Spark limits batches by row count.
CHUNK_BYTES = 2 << 20


def text_or_empty(column: str = "text") -> Column:
    """Return the column as a string aliased to ``text``, with nulls replaced by empty strings."""
    return coalesce(col(column).cast("string"), lit("")).alias("text")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct so their names cannot collide with an operator's own columns."""
    return struct("*").alias("row")


def row_identity() -> Column:
    """Build an ``identity`` struct of ``doc_id`` and a text hash, a join key that tolerates null or duplicate ids."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    text_hash = xxhash64(text_or_empty()).alias("text_hash")
    return struct(doc_id, text_hash).alias("identity")


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``size`` bytes or list items of ``column``, plus one row. Rows are never split."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        chunk_ids = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // size
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def map_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
    column: str = "text",
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to the :func:`chunks` of each partition. ``func`` must yield columns in ``schema`` order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(chunks(batches, column, size)):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[ColumnOrName] = ("doc_id",),
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Return one row per document: the ``keep`` columns, followed by the columns ``func`` computes from the texts."""
    input_df = docs.select(struct(*keep).alias("kept"), text_or_empty())

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            yield [*batch["kept"].flatten(), *func(batch["text"])]

    return map_chunks(
        input_df,
        process_chunks,
        StructType([*input_df.schema["kept"].dataType, *StructType.fromDDL(schema)]),
        size=size,
    )


def _release_memory() -> None:
    """Return memory freed by a task to the operating system.

    Spark reuses Python workers, and their allocators retain freed pages. One operator's pages would otherwise count
    against the executor's memory limit during all later operators. The system pool also covers the heap NumPy uses.
    """
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()

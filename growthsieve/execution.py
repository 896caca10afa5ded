"""Execution utilities for materialization, broadcast hints, partitioning and concurrent actions."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from growthsieve.session import new_work_folder, get_shared_dir
from growthsieve.sinks.files import FileSystemClient

MAX_BROADCAST_ROWS = 1_000_000
# Parquet bytes on disk, which expand 10-15x in a sort buffer or hash table. About half a million quotes.
FILE_BYTES_PER_TASK = 8 << 20
# Tables with more files have their size estimated from an evenly spaced sample of about this many.
_FILES_TO_WEIGH = 64


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so the result survives executor loss.

    Partitioning and row order are preserved.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Prefer to :func:`materialize` for column pruning or self-join loops.

    A checkpoint inherits its plan's size estimate. Every self-join squares that estimate, and within a dozen
    iterations the planner stalls on the huge numbers. A Parquet table reports its actual size.
    """
    path = new_work_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its row ``count`` (computed if omitted) is small.

    Spark learns the size of a computed table only after it has started shuffling the other side of the join.
    Checking first avoids shuffling the large table. Above the limit, the join shuffles as usual.
    """
    return (
        df.hint("broadcast")
        if fits_broadcast(df.count() if count is None else count)
        else df
    )


def fits_broadcast(count: int) -> bool:
    """Return whether ``count`` narrow rows are within the broadcast limit."""
    return count <= MAX_BROADCAST_ROWS


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` using the full shuffle partition count.

    Adaptive execution coalesces partitions by byte size, which leaves too little parallelism for compute-heavy
    stages on small data, such as sliding windows or matrix products. An explicit count is not coalesced.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate from input file sizes how many partitions ``df`` needs for each to fit in task memory.

    Triggers no Spark job. Returns 1 for streaming or non-file-backed DataFrames. The estimate never affects results.
    """
    paths = [] if df.isStreaming else sorted(map(unquote, df.inputFiles()))
    sizes = [
        FileSystemClient(df.sparkSession, path).size(path)
        for path in paths[:: len(paths) // _FILES_TO_WEIGH + 1]
    ]
    return (
        math.ceil(sum(sizes) / len(sizes) * len(paths) / FILE_BYTES_PER_TASK)
        if any(sizes)
        else 1
    )


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Like :func:`repartition_by_keys`, but use more partitions for large inputs to keep tasks small."""
    return df.repartition(
        max(estimate_num_partitions(df), get_shuffle_partitions(df.sparkSession)), *keys
    )


def repartition_if_large(df: DataFrame, *keys: str) -> DataFrame:
    """Apply :func:`repartition_by_size` before a join or aggregation on ``keys``, unless ``df`` fits in one task."""
    return repartition_by_size(df, *keys) if estimate_num_partitions(df) > 1 else df


def in_order(df: DataFrame, *keys: str, cached_tasks: int = 0) -> DataFrame:
    """Sort globally by ``keys``, using more range partitions for large inputs to keep tasks small.

    Caching hides a DataFrame's input files. For cached inputs, call :func:`estimate_num_partitions` before caching
    and pass the result as ``cached_tasks``.
    """
    num_partitions = estimate_num_partitions(df) + cached_tasks
    if num_partitions <= get_shuffle_partitions(df.sparkSession):
        return df.orderBy(*keys)
    return df.repartitionByRange(num_partitions, *keys).sortWithinPartitions(*keys)


def repartition_for_write(df: DataFrame, partition_col: str, key: str) -> DataFrame:
    """Range-partition ``df`` by ``partition_col`` and ``key`` for a write partitioned by ``partition_col``.

    Large output partitions are split across tasks, and small ones are written as a single file. Range boundaries
    are found by sampling, so ``df`` should be materialized or cheap to compute.
    """
    return df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), partition_col, key
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, so no write is left in flight.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

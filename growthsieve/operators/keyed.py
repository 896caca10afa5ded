"""Operators on keyed rows: deduplication, key filtering and upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from growthsieve.execution import (
    broadcast_if_small,
    fits_broadcast,
    repartition_by_size,
    estimate_num_partitions,
)
from growthsieve.functions import quoted
from growthsieve.operators.bloom import apply_bloom_filter

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"
_AGE, _SALT = "_version_age", "_version_salt"


def latest_per_key(df: DataFrame, keys: Sequence[str], *version_cols: str) -> DataFrame:
    """Return the full row with the highest ``version_cols`` for each key, including its null values.

    Rows with the same key and version must be exact duplicates. This uses an aggregate rather than a ranking
    window, so the versions of a hot key are combined map-side instead of being shuffled to a single task.
    """
    all_cols = [quoted(name) for name in df.columns]
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    if len(version_cols) > 1:
        latest_row = max_by(struct(*value_cols), struct(*version_cols)).alias("winner")
        return (
            df.groupBy(*keys)
            .agg(latest_row)
            .select(*keys, "winner.*")
            .select(*all_cols)
        )
    # One aggregate per column lets Spark prune the unused ones and hash-aggregate numbers and dates.
    latest_values = [
        expr(f"max_by({name}, `{version_cols[0]}`) AS {name}") for name in value_cols
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*all_cols)


def latest_per_key_partitioned(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Like :func:`latest_per_key`, but for mostly unique keys, where an aggregate would retain nearly every row.

    A table too large for one task is instead sorted twice, in partitions of bounded size. The first pass salts the
    keys, so a hot key is deduplicated across many tasks. The second partitions by the first key column (e.g. code),
    so each of its values must have few distinct values of the remaining keys (e.g. dates).
    """
    if (num_partitions := estimate_num_partitions(df)) == 1:
        return latest_per_key(df, keys, version_col)
    salted_df = df.withColumn(_SALT, pmod(xxhash64(version_col), lit(num_partitions)))
    partial_df = _deduplicate_by_sort(
        repartition_by_size(salted_df, *keys, _SALT), [*keys, _SALT], version_col
    )
    latest_df = _deduplicate_by_sort(
        repartition_by_size(partial_df, keys[0]), keys, version_col
    )
    # Match the aggregate's behavior: a row with a null version yields null values.
    values = {
        name: when(col(version_col).isNotNull(), col(quoted(name)))
        for name in df.columns
    }
    return latest_df.select(
        *[name if name in keys else value.alias(name) for name, value in values.items()]
    )


def distinct_partitioned(df: DataFrame) -> DataFrame:
    """Return the distinct rows. A table too large for one task is sorted in bounded partitions instead of hashed."""
    if estimate_num_partitions(df) == 1:
        return df.distinct()
    all_cols = [quoted(name) for name in df.columns]
    return _deduplicate_by_sort(
        repartition_by_size(df, *all_cols), all_cols, all_cols[0]
    )


def _deduplicate_by_sort(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(desc(version_col)))
    return df.withColumn(_AGE, row_num).filter(col(_AGE) == 1).drop(_AGE)


def filter_by_codes(df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Return the rows whose ``code`` is in ``codes_df``, which is counted first and should be materialized."""
    return filter_by_keys(df, codes_df.select("code"))


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys`` on all columns of ``keys``, which is counted first and should be materialized.

    A small key set is broadcast. For a larger one, a Bloom filter prunes rows before the shuffle for the exact join.
    """
    key_count = keys.count()
    candidates_df = (
        df if fits_broadcast(key_count) else apply_bloom_filter(df, keys, key_count)
    )
    return candidates_df.join(
        broadcast_if_small(keys, key_count), keys.columns, "left_semi"
    )


def join_old_and_new(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two tables on ``keys``, nesting the non-key columns in the structs ``old`` and ``new``.

    Both tables must have the columns of ``new_df`` and one row per key. A struct is null when the key is
    missing from that side.
    """
    value_struct = struct(
        *[quoted(name) for name in new_df.columns if name not in keys]
    )
    return old_df.select(*keys, value_struct.alias("old")).join(
        new_df.select(*keys, value_struct.alias("new")), list(keys), "full"
    )


def merge_rows(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, replacing the entire stored row when the keys match.

    ``merge_action`` records whether a key was inserted, updated (any of ``values`` changed) or kept.
    """
    old, new = col("old"), col("new")
    is_unchanged = expr(
        " AND ".join(f"old.`{name}` <=> new.`{name}`" for name in values)
    )
    action = (
        when(old.isNull(), INSERTED)
        .when(new.isNull() | is_unchanged, KEPT)
        .otherwise(UPDATED)
    )
    return (
        join_old_and_new(stored, incoming, keys)
        .select(*keys, coalesce(new, old).alias("row"), action.alias("merge_action"))
        .select(*keys, "row.*", "merge_action")
    )

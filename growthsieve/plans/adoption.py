"""Backfill a live store from an archive of CSV files, preserving all existing rows.

Each record is assigned the first matching outcome:

* ``invalid``: its key is incomplete, or it is a statement without a code or a disclosure date;
* ``already_stored``: its key already exists in the store;
* ``displaced``: a record with the same key appears in a file with a higher id, or later in the same file;
* ``added``: it is inserted into the store.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from growthsieve.execution import (
    materialize,
    run_concurrently,
    repartition_if_large,
    materialize_as_parquet,
)
from growthsieve.functions.parsing import readable_number
from growthsieve.operators.keyed import latest_per_key_partitioned, filter_by_keys
from growthsieve.plans.quote_refresh import merge_quotes
from growthsieve.plans.table_exports import update_export
from growthsieve.schemas import AMOUNTS, EXTRA_FIELDS, QUOTE_KEY
from growthsieve.sources.csv_files import (
    QUOTE_CSV,
    STORED_STATEMENT_CSV,
    CsvLayout,
    get_accepted_rows,
    get_rejected_records,
    split_records,
)
from growthsieve.store import Store


def _validate_amount_text(text: Column) -> Column:
    """Return ``text`` if it parses as a number, else null. Amounts are stored as strings, so no precision is lost."""
    return when(readable_number(text).isNotNull(), text)


def _add_statements(store: Store, rows: DataFrame) -> None:
    table = store.statements
    if table.folder.manifest().base:
        table.append(rows)
    else:
        table.replace(table.read().unionByName(rows, allowMissingColumns=True))


@dataclass(frozen=True)
class _FileKindSpec:
    """Settings for one file kind: its ``key``, required columns (``filled``), and table read and insert functions."""

    layout: CsvLayout
    key: list[str]
    filled: list[str]
    read: Callable[[Store], DataFrame]
    add: Callable[[Store, DataFrame], object]


_STATEMENT_PARSERS = {
    **STORED_STATEMENT_CSV.parsers,
    **dict.fromkeys(AMOUNTS, _validate_amount_text),
}
FILE_KINDS = {
    "quotes": _FileKindSpec(
        QUOTE_CSV,
        [*QUOTE_KEY],
        [*QUOTE_KEY],
        lambda store: store.quotes.read_current(),
        merge_quotes,
    ),
    "statements": _FileKindSpec(
        replace(STORED_STATEMENT_CSV, parsers=_STATEMENT_PARSERS),
        ["disclosure_number"],
        ["disclosure_number", "code", "disclosed_date"],
        lambda store: store.statements.read(),
        _add_statements,
    ),
}


def backfill_from_archive(store: Store, files: DataFrame) -> DataFrame:
    """Insert the quotes and statements missing from the store, and return the outcome counts per file.

    ``files`` has ``file_id``, ``file_name``, ``file_kind`` and ``file_bytes``; other file kinds are ignored. Rejected
    files and records go to the quarantine ``adopted_<kind>``, and invalid records to ``invalid_<kind>``. Raises
    ``RuntimeError`` if a table does not grow by exactly the number of inserted records. The backfill is idempotent.
    """

    def backfill_table(table_name: str) -> DataFrame:
        with getattr(store, table_name).caching_initial():
            return _backfill_file_kind(store, files, table_name)

    outcome_counts = run_concurrently(
        store.spark, *[partial(backfill_table, table_name) for table_name in FILE_KINDS]
    )
    return reduce(DataFrame.union, outcome_counts)


def _backfill_file_kind(store: Store, files: DataFrame, table_name: str) -> DataFrame:
    spec, files = FILE_KINDS[table_name], files.filter(col("file_kind") == table_name)
    existing_df = spec.read(store)
    # The count populates the table's cache, so it must finish before the existing keys are looked up.
    records, count_before = run_concurrently(
        store.spark,
        lambda: materialize_as_parquet(split_records(files, spec.layout)),
        existing_df.count,
    )
    rows = get_accepted_rows(records, spec.layout, "record_number")
    is_valid = reduce(
        operator.and_, (col(column).isNotNull() for column in spec.filled)
    )
    invalid_reason = coalesce(
        *[when(col(column).isNull(), f"no_{column}") for column in spec.filled]
    )
    invalid_df = rows.filter(~is_valid).withColumn("reason", invalid_reason)

    candidates, *_ = run_concurrently(
        store.spark,
        lambda: _aggregate_candidates(rows.filter(is_valid), existing_df, spec),
        lambda: store.quarantine(f"adopted_{table_name}").replace(
            get_rejected_records(records)
        ),
        lambda: store.quarantine(f"invalid_{table_name}").replace(invalid_df),
    )
    # Materialize as Parquet so the size of the new rows counts towards the number of sort tasks for the write.
    added_df = materialize_as_parquet(
        latest_per_key_partitioned(
            candidates.filter(~col("is_stored")), spec.key, "file_id"
        )
    )
    if added_count := added_df.count():
        spec.add(store, added_df.select("last.*"))
    if (count_delta := spec.read(store).count() - count_before) != added_count:
        raise RuntimeError(
            f"{added_count} {table_name} were added, but the table has grown by {count_delta}"
        )
    update_export(store, table_name)
    return _count_file_outcomes(files, invalid_df, candidates, added_df)


def _aggregate_candidates(
    valid_df: DataFrame, existing_df: DataFrame, spec: _FileKindSpec
) -> DataFrame:
    """Return one row per key and file, with the ``records`` count, the ``last`` record and an ``is_stored`` flag.

    A large archive is aggregated and joined in partitions of bounded size, where a hot key has at most one candidate
    per file. The existing keys are filtered before the shuffle.
    """
    last_record = max_by(
        struct(*spec.layout.headers, EXTRA_FIELDS), "record_number"
    ).alias("last")
    by_key_and_file = repartition_if_large(valid_df, *spec.key, "file_id").groupBy(
        *spec.key, "file_id"
    )
    candidates = materialize_as_parquet(
        by_key_and_file.agg(count("*").alias("records"), last_record)
    )
    existing_keys = filter_by_keys(
        existing_df.select(*spec.key), candidates.select(*spec.key)
    ).distinct()
    existing_keys = materialize(existing_keys.withColumn("is_stored", lit(True)))
    flagged_df = repartition_if_large(candidates, *spec.key).join(
        existing_keys, spec.key, "left"
    )
    return materialize_as_parquet(flagged_df.fillna({"is_stored": False}))


def _count_file_outcomes(
    files: DataFrame, invalid_df: DataFrame, candidates: DataFrame, added_df: DataFrame
) -> DataFrame:
    partial_counts = [
        files.select("file_id", "file_kind"),
        invalid_df.selectExpr("file_id", "1 AS invalid"),
        candidates.selectExpr(
            "file_id", "records AS valid", "if(is_stored, records, 0) AS already_stored"
        ),
        added_df.selectExpr("file_id", "1 AS added"),
    ]
    totals = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("invalid", "valid", "already_stored", "added")
    ]
    displaced = (col("valid") - col("already_stored") - col("added")).alias("displaced")
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            partial_counts,
        )
        .groupBy("file_id")
        .agg(F.max("file_kind").alias("file_kind"), *totals)
        .select("file_id", "file_kind", "invalid", "already_stored", displaced, "added")
    )

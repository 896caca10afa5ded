"""Streaming jobs for disclosures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from growthsieve.execution import materialize, run_concurrently
from growthsieve.operators.filings import FILING_KEY, QUARTERLY, get_filing_versions
from growthsieve.operators.keyed import latest_per_key, filter_by_codes, filter_by_keys
from growthsieve.operators.point_in_time import (
    find_category_transitions,
    build_screen_timeline,
)
from growthsieve.operators.screens import Criteria
from growthsieve.schemas import AMOUNTS, build_columns_ddl
from growthsieve.sinks.tables import PartitionedKeyedTable, Table
from growthsieve.store import Store
from growthsieve.streaming.runner import start_stream

_CURRENT_FILING_COLUMNS = (
    "disclosure_number",
    "disclosed_date",
    "period_type",
    *AMOUNTS,
)
_SCREEN_INPUT_COLUMNS = (
    *FILING_KEY,
    "disclosure_number",
    "opens_year",
    "net_sales",
    "profit",
    "eps",
    "equity",
)


def latest_filings_table(
    store: Store, buckets: int | None = None
) -> PartitionedKeyedTable:
    """Return the table of the latest consolidated statement per code and period end, with its ``versions`` count."""
    schema = (
        "code string, period_end date, disclosure_number bigint, disclosed_date date, period_type string, "
        f"{build_columns_ddl(AMOUNTS, 'double')}, versions bigint"
    )
    return store.slotted_table(
        "latest_filings", schema, ["code", "period_end"], "period_end", buckets
    )


def start_latest_filings(
    store: Store,
    statements: DataFrame,
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Maintain :func:`latest_filings_table` from disclosures that may be out of order or duplicated.

    State is a table with one row per version, so it does not grow in executor memory. It is partitioned by year and
    into hash ``buckets`` of codes, initially the session's shuffle partition count. A batch reads only the partitions
    for its keys, adds the unseen versions, and recomputes its periods from those partitions alone, which makes replays
    idempotent. The output is partitioned the same way, so it is never fully rewritten.
    """
    table = latest_filings_table(store, buckets)
    versions = get_filing_versions(statements, QUARTERLY).select(
        *table.keys, *_CURRENT_FILING_COLUMNS
    )
    version_key = [*table.keys, "disclosure_number"]
    state = store.slotted_table(
        "seen_filings", versions.schema, version_key, "period_end", buckets
    )
    latest_aggs = [
        max_by(name, "disclosure_number").alias(name)
        for name in _CURRENT_FILING_COLUMNS
    ]

    def upsert_filings(batch: DataFrame, _label: str) -> None:
        incoming = materialize(batch.distinct())
        if not (partitions := state.slots_of(incoming)):
            return
        existing = materialize(
            filter_by_keys(state.read_slots(partitions), incoming.select(*table.keys))
        )
        new_versions = incoming.join(existing, "disclosure_number", "left_anti")
        updates = (
            existing.unionByName(new_versions)
            .groupBy(*table.keys)
            .agg(*latest_aggs, count("*").alias("versions"))
        )
        run_concurrently(
            store.spark,
            lambda: state.upsert(new_versions, partitions),
            lambda: table.upsert(updates, table.slots_of(incoming)),
        )

    return start_stream(store, "latest_filings", versions, upsert_filings, every)


def screen_alerts_table(store: Store) -> Table:
    """Return the alerts table: one row per code and day on which its category changed from the previous day."""
    schema = (
        "code string, disclosed_date date, old_category string, new_category string"
    )
    return store.table("screen_alerts", schema)


def start_screen_alerts(
    store: Store,
    statements: DataFrame,
    criteria: Criteria = Criteria(),
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Rescreen a company for each day on which it files, appending category changes to :func:`screen_alerts_table`.

    Days must arrive complete and in order; a batch may contain any number of them. State is a table of the
    current filings, partitioned into hash ``buckets`` of codes. A batch reads only the buckets for its companies.
    Its timeline starts from their stored filings, which determine each company's previous category.
    """
    versions = get_filing_versions(statements).select(
        *_SCREEN_INPUT_COLUMNS, col("disclosed_date").alias("known_on")
    )
    state = store.slotted_table(
        "screened_filings",
        versions.drop("known_on").schema,
        FILING_KEY,
        buckets=buckets,
    )
    alerts = screen_alerts_table(store)
    baseline_date = lit("0001-01-01").cast("date")

    def rescreen_companies(batch: DataFrame, label: str) -> None:
        codes = materialize(batch.select("code").distinct())
        if not (partitions := state.slots_of(codes)):
            return
        filings = (
            filter_by_codes(state.read_slots(partitions), codes)
            .withColumn("known_on", baseline_date)
            .unionByName(batch)
        )
        transitions = find_category_transitions(
            build_screen_timeline(filings, criteria)
        ).filter(col("as_of") > baseline_date)
        # Write alerts before state: a replay must find either the old state or its alerts already written.
        alerts.append_once(
            transitions.withColumnRenamed("as_of", "disclosed_date"), label
        )
        state.upsert(
            latest_per_key(filings.drop("known_on"), FILING_KEY, "disclosure_number"),
            partitions,
        )

    return start_stream(store, "screen_alerts", versions, rescreen_companies, every)

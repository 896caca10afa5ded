"""Streaming job for raw API responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from growthsieve.schemas import build_columns_ddl
from growthsieve.sinks.tables import KeyedTable
from growthsieve.sources.responses import OUTCOMES, outcome
from growthsieve.store import Store
from growthsieve.streaming.runner import start_stream


def response_health_table(store: Store) -> KeyedTable:
    """Return the table of call counts, in total and by outcome, per endpoint and time window."""
    counts_ddl = build_columns_ddl(
        ["calls", *(f"{name}_calls" for name in OUTCOMES)], "bigint"
    )
    schema = f"window_start timestamp_ntz, endpoint string, {counts_ddl}"
    return store.keyed_table("response_health", schema, ["window_start", "endpoint"])


def start_response_health(
    store: Store,
    responses: DataFrame,
    span: str = "10 minutes",
    every: str | None = None,
) -> StreamingQuery:
    """Maintain :func:`response_health_table`. Windows never close, so late responses are always counted."""
    table = response_health_table(store)
    outcome_aggs = [
        count_if(col("outcome") == name).alias(f"{name}_calls") for name in OUTCOMES
    ]
    counts = (
        responses.select("fetched_at", "endpoint", outcome().alias("outcome"))
        .groupBy(window("fetched_at", span)["start"].alias("window_start"), "endpoint")
        .agg(count("*").alias("calls"), *outcome_aggs)
    )
    return start_stream(
        store,
        "response_health",
        counts,
        lambda batch, _: table.upsert(batch),
        every,
        "update",
    )

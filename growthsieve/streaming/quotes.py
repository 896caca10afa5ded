"""Streaming jobs for quotes."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline,
    max_by,
    row_number,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from growthsieve.execution import materialize, repartition_by_keys
from growthsieve.operators.indicators import (
    INDICATOR_COLUMNS,
    MAX_WINDOW_SPAN,
    with_indicators,
)
from growthsieve.operators.keyed import latest_per_key, filter_by_codes
from growthsieve.plans.quote_refresh import apply_deliveries
from growthsieve.schemas import QUOTE_KEY, build_columns_ddl
from growthsieve.sinks.tables import PartitionedKeyedTable
from growthsieve.store import Store
from growthsieve.streaming.runner import start_stream


def start_quote_refresh(
    store: Store, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append to the quotes table each quote dated after its code's high-water mark from before that delivery.

    Deliveries must arrive complete and in order; a batch may contain several. New codes are accepted. The table
    and its high-water marks are the state, so the stream and the batch refresh can alternate on it. A batch writes
    only the days with new quotes, including the feed's extra columns, to the table and to its export.
    """
    return start_stream(
        store, "quote_refresh", deliveries, partial(apply_deliveries, store), every
    )


def latest_indicators_table(
    store: Store, buckets: int | None = None
) -> PartitionedKeyedTable:
    """Return the table of the latest indicators per code, with the quotes used to compute them in ``recent``."""
    schema = (
        f"code string, quote_date date, adj_close double, {build_columns_ddl(INDICATOR_COLUMNS, 'double')}, "
        "recent array<struct<quote_date: date, load_seq: bigint, adj_close: double>>"
    )
    return store.slotted_table("latest_indicators", schema, ["code"], buckets=buckets)


def start_latest_indicators(
    store: Store,
    daily_quotes: DataFrame,
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Maintain :func:`latest_indicators_table` from quotes that may be late, corrected or duplicated.

    The state for a code is its latest 75 quotes. Days are never deleted, so older quotes can never affect the
    result again. The table is partitioned into hash ``buckets`` of codes. A batch reads only the buckets for its
    codes, and recomputes only those codes.
    """
    table = latest_indicators_table(store, buckets)
    quote_columns = ("quote_date", "load_seq", "adj_close")

    def upsert_indicators(batch: DataFrame, _label: str) -> None:
        codes = materialize(batch.select("code").distinct())
        if not (partitions := table.slots_of(codes)):
            return
        existing = filter_by_codes(table.read_slots(partitions), codes)
        quotes = existing.select("code", inline("recent")).unionByName(
            batch.select("code", *quote_columns)
        )
        recent_quotes = (
            repartition_by_keys(latest_per_key(quotes, QUOTE_KEY, "load_seq"), "code")
            .withColumn(
                "age",
                row_number().over(
                    Window.partitionBy("code").orderBy(desc("quote_date"))
                ),
            )
            .filter(col("age") <= MAX_WINDOW_SPAN)
        )
        latest_aggs = [
            max_by(name, "quote_date").alias(name)
            for name in ("quote_date", "adj_close", *INDICATOR_COLUMNS)
        ]
        state_agg = collect_list(struct(*quote_columns)).alias("recent")
        table.upsert(
            with_indicators(recent_quotes).groupBy("code").agg(*latest_aggs, state_agg),
            partitions,
        )

    return start_stream(
        store, "latest_indicators", daily_quotes, upsert_indicators, every
    )

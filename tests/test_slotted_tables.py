"""Check that a partitioned keyed table matches a reference dict across upserts, compaction and rebucketing."""

import random
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from growthsieve.sinks.tables import PartitionedKeyedTable

SCHEMA = "code string, day date, amount bigint"
KEYS = ["code", "day"]
OLD, NEW = date(2023, 3, 31), date(2024, 3, 31)


def make_df(spark: SparkSession, amounts: dict) -> DataFrame:
    rows = [
        {"code": code, "day": day, "amount": amount}
        for (code, day), amount in amounts.items()
    ]
    schema = pa.schema({"code": pa.string(), "day": pa.date32(), "amount": pa.int64()})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def content(df: DataFrame) -> dict:
    rows = df.collect()
    amounts = {(code, day): amount for code, day, amount in rows}
    assert len(amounts) == len(rows)
    return amounts


def test_upserts_with_null_keys_and_values_match_reference_dict(
    spark, store, monkeypatch
):
    monkeypatch.setattr(PartitionedKeyedTable, "COMPACT_AFTER", 2)
    table = store.slotted_table("t", SCHEMA, KEYS, "day", buckets=2)
    expected = {}
    rng = random.Random(0)
    keys = [(code, day) for code in (None, "", *"ABCD") for day in (None, OLD, NEW)]
    assert content(table.read()) == {}
    for step, batch_size in enumerate([9, 0, 9, 9, 9]):
        batch = {key: rng.choice([None, step]) for key in rng.sample(keys, batch_size)}
        table.upsert(make_df(spark, batch))
        expected |= batch
        assert content(table.read()) == expected
        assert max(table.partition_values().values()) <= 2


def test_failure_during_compaction_preserves_existing_rows(
    spark, store, monkeypatch, stopped_before
):
    monkeypatch.setattr(PartitionedKeyedTable, "COMPACT_AFTER", 1)
    table = store.slotted_table("t", SCHEMA, KEYS, buckets=1)
    existing = {("A", OLD): 1, ("B", OLD): 1}
    table.upsert(make_df(spark, existing))
    with stopped_before("/t"):
        table.upsert(make_df(spark, {("A", OLD): 2}))
    assert content(table.read()) == existing
    table.upsert(make_df(spark, {("A", OLD): 2}))
    assert content(table.read()) == existing | {
        ("A", OLD): 2
    } and table.partition_values() == {"0": 1}


def test_unpartitioned_table_is_partitioned_on_next_upsert_and_can_be_rebucketed(
    spark, store
):
    existing = {(code, OLD): 1 for code in "ABCDEFGHIJKLMNOP"}
    updates = {("A", OLD): 2}
    store.keyed_table("t", SCHEMA, KEYS).upsert(make_df(spark, existing))
    table = store.slotted_table("t", SCHEMA, KEYS, buckets=2)
    updates_df = make_df(spark, updates)
    before = content(table.read_slots(table.slots_of(updates_df)))
    assert before["A", OLD] == 1 and len(before) < len(existing)
    table.upsert(updates_df)
    assert content(table.read_slots(table.slots_of(updates_df))) == before | updates

    # Rebucket through a second table instance; the first must pick up the new bucket count.
    store.slotted_table("t", SCHEMA, KEYS).rebucket(8)
    after = content(table.read_slots(table.slots_of(updates_df)))
    assert table.buckets() == 8 and after["A", OLD] == 2 and len(after) < len(before)
    assert content(table.read()) == existing | updates


def test_rejects_invalid_partition_settings(store):
    with pytest.raises(ValueError, match="no key"):
        store.slotted_table("t", SCHEMA, ["code"], year_of="day")
    with pytest.raises(ValueError, match="at least one bucket"):
        store.slotted_table("t", SCHEMA, KEYS).rebucket(0)

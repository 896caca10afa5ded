"""Tests that shards contain each row exactly once, are balanced by size, and rebalance with little data movement."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import count_distinct, lit

from growthsieve.llm import sharding
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

SIZES = random.Random(1).choices(range(1000, 9000), k=4096)


def totals(sizes, shards):
    bytes_by_shard = Counter()
    for size, shard in zip(sizes, shards, strict=True):
        bytes_by_shard[shard] += size
    return list(bytes_by_shard.values())


def test_written_shards_are_complete_and_balanced_with_contiguous_positions(
    spark, tmp_path
):
    duplicate_texts = [generate_text(0, 40)] * 700
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *duplicate_texts,
                *(generate_text(seed, seed % 90) for seed in range(1400)),
            ]
        )
    ]
    docs_df = documents(
        spark, [*rows, (5, "twice"), (5, "twice"), (None, None)]
    ).withColumn("Shard", lit("mine"))
    slot_loads = sharding.compute_slot_loads(docs_df, shards=5, slots=1024)
    slot_map = sharding.SlotMapStore(spark, str(tmp_path / "map")).rebalance(
        slot_loads, shards=5
    )
    sharding.write_shards(
        docs_df, slot_map, slot_loads, str(tmp_path / "shards"), file_bytes=30_000
    )

    expected_df = docs_df.drop("Shard")
    written_df = sharding.read_shards(
        spark, str(tmp_path / "shards"), expected_df.schema.toNullable().toDDL()
    )
    assert_rows(written_df.select(expected_df.columns), expected_df)
    assignments = collect_sorted_rows(
        written_df.select("shard", "position", "virtual_slot", sharding.record_size())
    )
    positions_by_shard = defaultdict(list)
    for shard, position, slot, _ in assignments:
        assert slot_map.shards[slot] == shard
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions_by_shard[shard]) == list(range(len(positions_by_shard[shard])))
        for shard in range(5)
    )
    shard_sizes = totals(
        [size for *_, size in assignments], [shard for shard, *_ in assignments]
    )
    assert len(shard_sizes) == 5 and max(shard_sizes) < 1.01 * min(shard_sizes)
    shard_counts_df = written_df.groupBy("text", "spread").agg(
        count_distinct("shard").alias("shards")
    )
    assert collect_sorted_rows(shard_counts_df.filter("spread OR shards > 1")) == [
        (duplicate_texts[0], True, 5)
    ]
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) > 5


@pytest.mark.parametrize("shards", [39, 41])
def test_adding_or_removing_a_shard_moves_about_one_shard_of_data(shards):
    before = sharding.balance_shards(SIZES, 40)
    after = sharding.balance_shards(SIZES, shards, before)
    moved_bytes = sum(
        size
        for size, old_shard, new_shard in zip(SIZES, before, after)
        if old_shard != new_shard
    )
    assert moved_bytes < 1.05 * sum(SIZES) / 40
    assert totals(SIZES, after) == pytest.approx(
        [sum(SIZES) / shards] * shards, rel=0.05
    )


def test_slot_map_is_versioned_only_on_change_and_retains_old_versions(spark, tmp_path):
    map_store = sharding.SlotMapStore(spark, str(tmp_path))
    assert map_store.read() is None
    first_map = map_store.rebalance(sharding.SlotLoads(SIZES, SIZES), 8)
    assert map_store.rebalance(sharding.SlotLoads(SIZES, SIZES), 8) == first_map
    skewed_sizes = [
        size * (3 if shard == 2 else 1) for size, shard in zip(SIZES, first_map.shards)
    ]
    second_map = map_store.rebalance(sharding.SlotLoads(skewed_sizes, skewed_sizes), 8)
    assert (first_map.version, second_map.version, map_store.read(1)) == (
        1,
        2,
        first_map,
    )
    assert {
        old_shard
        for old_shard, new_shard in zip(first_map.shards, second_map.shards)
        if old_shard != new_shard
    } == {2}
    assert totals(skewed_sizes, second_map.shards) == pytest.approx(
        [sum(skewed_sizes) / 8] * 8, rel=0.01
    )
    with pytest.raises(ValueError, match="cannot change"):
        map_store.rebalance(sharding.SlotLoads([1] * 9, [1] * 9), 8)


def test_equal_sized_and_empty_slots_are_assigned_round_robin():
    assert (
        sharding.balance_shards([0] * 6, 3)
        == sharding.balance_shards([5] * 6, 3)
        == [0, 1, 2, 0, 1, 2]
    )

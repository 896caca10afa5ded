"""Tests that the Bloom filter has no false negatives, has few false positives, and runs before the shuffle."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from growthsieve import execution
from growthsieve.operators import bloom
from growthsieve.operators.keyed import filter_by_codes, filter_by_keys
from tests.compare import assert_rows


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def codes(spark, *range_args: int):
    return spark.range(*range_args).select(col("id").cast("string").alias("code"), "id")


def test_large_side_is_filtered_before_shuffle_when_keys_exceed_broadcast_limit(
    spark, no_automatic_broadcast, capsys
):
    n_keys = execution.MAX_BROADCAST_ROWS + 1
    filtered_df = filter_by_codes(
        codes(spark, 900_000, 1_500_000), codes(spark, n_keys)
    )
    filtered_df.explain()
    plan = capsys.readouterr().out
    plan_nodes = re.findall(
        r"SortMergeJoin|Exchange hashpartitioning|BroadcastHashJoin|Range \(\d+", plan
    )
    assert plan_nodes[:4] == [
        "SortMergeJoin",
        "Exchange hashpartitioning",
        "BroadcastHashJoin",
        "Range (900000",
    ]
    assert tuple(filtered_df.agg(count("*"), F.max("id")).first()) == (
        n_keys - 900_000,
        n_keys - 1,
    )


@pytest.mark.parametrize(
    ("max_blocks", "most_passing"), [(bloom.MAX_BLOCKS, 0.003), (200, 0.25)]
)
def test_no_false_negatives_and_bounded_false_positives_even_when_undersized(
    spark, monkeypatch, max_blocks, most_passing
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    filtered_df = bloom.apply_bloom_filter(
        codes(spark, 120_000), codes(spark, 20_000).select("code"), 20_000
    )
    true_positives, false_positives = filtered_df.agg(
        count_if(col("id") < 20_000), count_if(col("id") >= 20_000)
    ).first()
    assert true_positives == 20_000 and false_positives <= most_passing * 100_000


@pytest.mark.parametrize("broadcast_limit", [execution.MAX_BROADCAST_ROWS, -1])
def test_nulls_duplicates_and_mixed_key_types_follow_semi_join_semantics(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", broadcast_limit)
    df = spark.createDataFrame(
        [("A", 1), ("A", 1), ("A", 2), ("", 3), (None, 1), ("A", None)],
        "code string, n long",
    )
    keys_df = spark.createDataFrame(
        [(1, "A"), (1, "A"), (3, ""), (1, None), (None, "A")], "n int, code string"
    )
    assert_rows(
        filter_by_keys(df, keys_df).select("code", "n"), [("A", 1), ("A", 1), ("", 3)]
    )
    assert filter_by_keys(df, keys_df.limit(0)).isEmpty()

"""Tests that operators that split large groups match their brute-force reference implementations."""

import itertools
import random
import statistics
import tracemalloc
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from growthsieve.operators import ordering
from growthsieve.operators.asof import asof_join
from growthsieve.operators.components import connected_components
from growthsieve.operators.correlation import compute_watchlist_correlations
from growthsieve.operators.sectors import sigma_clip
from growthsieve.operators.skew import salted_lookup_join
from tests.builders import table
from tests.compare import assert_rows, collect_sorted_rows


@pytest.fixture
def real_shuffles(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so that queries are planned as for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for setting, value in settings.items():
        spark.conf.set(setting, value)
    yield
    for setting in settings:
        spark.conf.unset(setting)


def test_salted_lookup_join_distributes_hot_key_and_preserves_all_rows(
    spark, real_shuffles
):
    keys = [None] * 3000 + ["warm"] * 10 + ["unmatched"] * 5
    skewed_df = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    lookup_df = spark.createDataFrame(
        [(None, 1), ("warm", 2), ("unused", 3)], "key string, value int"
    )
    joined_df = salted_lookup_join(
        skewed_df, lookup_df, ["key"], salt_by="id", how="left", rows_per_slice=50
    )
    assert_rows(
        joined_df,
        [(index, key, {None: 1, "warm": 2}.get(key)) for index, key in enumerate(keys)],
    )
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < 1000
    )


def test_ranks_and_medians_are_exact(spark):
    rng = random.Random(3)
    groups = {
        "spread": [rng.gauss(0, 1) for _ in range(500)],
        None: [rng.choice([-0.0, 0.0, 1.0, 2.5]) for _ in range(301)],
        "pair": [1.0, 4.0],
        "lone": [7.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    ranks_df = ordering.compute_value_ranks(
        spark.createDataFrame(rows, "name string, x double"), ["name"], "x"
    )
    expected = [
        (
            name,
            value,
            sum(other < value for other in values),
            values.count(value),
            len(values),
        )
        for name, values in groups.items()
        for value in set(values)
    ]
    assert_rows(ranks_df, expected)
    assert_rows(
        ordering.compute_medians(ranks_df, ["name"], "x"),
        [(name, statistics.median(values)) for name, values in groups.items()],
    )


def test_with_previous_row_crosses_block_boundaries(spark):
    values_by_key = {
        "hot": list(range(2**60, 2**60 + 9000, 7)),
        "thin": [5, 2**60 + 4000, 2**62],
    }
    df = spark.createDataFrame(
        [(key, n) for key, values in values_by_key.items() for n in values],
        "key string, n bigint",
    )
    lagged_df = ordering.with_previous_row(df, ["key"], "n", ["n"]).selectExpr(
        "key", "n", "previous.n AS before"
    )
    assert_rows(
        lagged_df,
        [
            (key, n, previous)
            for key, values in values_by_key.items()
            for n, previous in zip(values, [None, *values])
        ],
    )


@pytest.mark.parametrize(
    ("same_day", "matches"), [(True, [None, 2, 2, 5]), (False, [None, None, 2, 5])]
)
def test_asof_join_matches_latest_preceding_row(spark, same_day, matches):
    left_df = spark.createDataFrame(
        [("A", 1), ("A", 2), ("A", 3), ("A", 9), ("B", 9)], "key string, asked int"
    )
    right_df = spark.createDataFrame(
        [("A", 2), ("A", 5), ("C", 0)], "key string, known int"
    )
    joined_df = asof_join(left_df, right_df, "key", "asked", "known", same_day)
    assert [matched_time for *_, matched_time in collect_sorted_rows(joined_df)] == [
        *matches,
        None,
    ]


def test_sigma_clipping_iterates_until_convergence(spark):
    groups = {
        None: [*np.linspace(0, 1, 40).tolist(), 30.0, -1e3, 1e6],
        "equal": [0.1] * 30,
        "lone": [2.0],
    }
    df = spark.createDataFrame(
        [(name, x) for name, values in groups.items() for x in values],
        "name string, x double",
    )
    expected = [
        (None, 43, 40, 3, 0.5, statistics.stdev(groups[None][:40])),
        ("equal", 30, 30, 0, 0.1, 0.0),
        ("lone", 1, 1, 0, 2.0, None),
    ]
    assert_rows(sigma_clip(df, "name", "x"), expected)


def test_sigma_clipping_has_no_iteration_limit(spark):
    values = [1.0, 2.0] * 10 + [100.0**power for power in range(1, 31)]
    df = spark.createDataFrame(
        [("A", value) for value in values], "name string, x double"
    ).coalesce(1)
    assert collect_sorted_rows(
        sigma_clip(df, "name", "x"), "kept_values", "rounds"
    ) == [(20, 30)]


def test_connected_components_on_shuffled_path_star_and_cycle(spark):
    path_nodes = random.Random(5).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    expected = (
        [(node, 0) for node in path_nodes]
        + [(node, 100) for node in range(100, 200)]
        + [(300, 300), (301, 300)]
    )
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_tiled_correlations_cover_each_pair_once(spark):
    rng = np.random.default_rng(2)
    returns_pdf = (
        pd.DataFrame(rng.normal(0, 0.02, (90, 14)))
        .add_prefix("c")
        .mask(rng.random((90, 14)) < 0.17)
    )
    returns_pdf["constant"] = 0.1
    returns_pdf["nearly constant"] = 0.1 + rng.normal(0, 1e-6, 90)
    returns_pdf["moves alone"] = [0.1] * 89 + [0.5]
    returns_pdf.loc[89, returns_pdf.columns[:7]] = np.nan
    rows = [
        (code, date(2024, 1, 1) + timedelta(days=day), x)
        for (day, code), x in returns_pdf.stack().dropna().items()
    ]
    returns_df = spark.createDataFrame(
        rows, "code string, quote_date date, daily_return double"
    )
    watchlists_df = table(
        spark,
        "watchlists",
        [{"list_name": "all", "code": code} for code in [*returns_pdf, "unquoted"]],
    )
    expected = []
    for a, b in itertools.combinations(sorted(returns_pdf), 2):
        overlap = returns_pdf[[a, b]].dropna()
        if len(overlap) >= 60 and overlap.nunique().min() > 1:
            expected.append(
                (
                    a,
                    b,
                    1,
                    len(overlap),
                    float(np.corrcoef(overlap[a], overlap[b])[0, 1]),
                )
            )
    assert_rows(
        compute_watchlist_correlations(watchlists_df, returns_df, block_size=2),
        expected,
    )


def make_vectors_df(spark, matrix: np.ndarray):
    rows = [(f"{index:04}", vector) for index, vector in enumerate(matrix.tolist())]
    return spark.createDataFrame(rows, "code string, vector array<double>")


def make_correlated_block(num_codes: int) -> tuple[np.ndarray, pa.Table]:
    """Return correlated vectors that share a common factor, as both a NumPy matrix and an Arrow table."""
    rng = np.random.default_rng(7)
    matrix = rng.normal(size=120) + rng.normal(0, 0.8, (num_codes, 120))
    vectors = pa.ListArray.from_arrays(np.arange(num_codes + 1) * 120, matrix.ravel())
    return matrix, pa.table(
        {"code": [f"{index:05}" for index in range(num_codes)], "vector": vectors}
    )

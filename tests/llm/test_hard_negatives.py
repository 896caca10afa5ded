"""Tests that hard-negative mining matches a brute-force comparison of every anchor with every row."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from growthsieve.llm import lemp
from growthsieve.llm.hard_negatives import mine_hard_negatives
from tests.compare import assert_rows

SCHEMA = "vec_id long, label string, embedding array<double>"
CONFLICTING_COLUMNS = (
    "id vector score rank row is_anchor block strip beside anchor_id".split()
)


def make_embeddings_df(spark, rows):
    return (
        spark.createDataFrame(rows, SCHEMA)
        .coalesce(2)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def reference_triplets(rows, anchor_modulus):
    valid_rows = {
        (vec_id, label, tuple(math.floor(256 * x) for x in vector))
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and abs(x) < 1e6 for x in vector)
    }
    triplets = []
    for anchor_id, anchor_label, anchor_vector in (
        row for row in valid_rows if row[0] % anchor_modulus == 0
    ):
        scored = sorted(
            (-sum(x * y for x, y in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, label, vector in valid_rows
        )
        scored = [
            (vec_id, -negated_score, label == anchor_label)
            for negated_score, vec_id, label in scored
            if vec_id != anchor_id
        ]
        for positive_id, positive_score, _ in [row for row in scored if row[2]][:5]:
            negatives = [
                row
                for row in scored
                if not row[2]
                and 50 * positive_score <= 100 * row[1] <= 95 * positive_score
            ]
            triplets += [
                (anchor_id, positive_id, rank, row[0], positive_score, row[1])
                for rank, row in enumerate(negatives[:3], 1)
            ]
    return triplets


def random_vectors(seed, count, dimensions, spread):
    rng = np.random.default_rng(seed)
    values = (
        rng.normal(size=(count, dimensions))
        * rng.lognormal(sigma=1.0, size=(count, 1))
        * spread
    )
    return lemp.Vectors.of(
        rng.permutation(count) - 5,
        rng.integers(3, size=count),
        np.round(values).astype(np.int32),
    )


@pytest.mark.parametrize("same_label", [True, False])
@pytest.mark.parametrize(
    ("dimensions", "spread"), [(1, 3), (2, 0.5), (3, 2), (8, 50), (40, 1e5)]
)
def test_tile_search_finds_top_k_per_score_band(dimensions, spread, same_label):
    rows = random_vectors(dimensions, 1500, dimensions, spread)
    anchors = rows[:300]
    rng = np.random.default_rng(0)
    scores = anchors.values.astype(np.int64) @ rows.values.T
    lower_bounds, upper_bounds = (
        np.take_along_axis(scores, rng.integers(1500, size=(300, 2)), axis=1)
        for _ in range(2)
    )
    lower_bounds[::2], upper_bounds[::2] = -lemp.SCORE_LIMIT, lemp.SCORE_LIMIT
    top_k = lemp.TopKTracker(lower_bounds, upper_bounds, 4)
    lemp.search(anchors, rows, top_k, same_label, focus_size=3)
    for anchor, band in np.ndindex(lower_bounds.shape):
        eligible = (scores[anchor] >= lower_bounds[anchor, band]) & (
            scores[anchor] <= upper_bounds[anchor, band]
        )
        eligible &= ((rows.labels == anchors.labels[anchor]) == same_label) & (
            rows.ids != anchors.ids[anchor]
        )
        filled = top_k.scores[anchor, band] > -lemp.SCORE_LIMIT
        actual = zip(
            -top_k.scores[anchor, band][filled], top_k.ids[anchor, band][filled]
        )
        assert (
            list(actual)
            == sorted(zip(-scores[anchor][eligible], rows.ids[eligible]))[:4]
        )


def test_norm_and_coordinate_pruning_each_skip_most_candidates():
    def count_candidates(rows, focus_size):
        limits = np.full((100, 1), lemp.SCORE_LIMIT)
        return lemp.search(
            rows[:100], rows, lemp.TopKTracker(-limits, limits, 3), False, focus_size
        )

    varied_norm = random_vectors(0, 20_000, 6, 100)
    equal_norm = lemp.Vectors.of(
        varied_norm.ids,
        varied_norm.labels,
        np.round(varied_norm.directions * 1000).astype(np.int32),
    )
    assert count_candidates(varied_norm, 0) < 0.1 * count_candidates(equal_norm, 0)
    assert count_candidates(equal_norm, 4) < 0.1 * count_candidates(equal_norm, 0)


@pytest.mark.parametrize("tile_components", [4 << 20, 60])
def test_edge_cases_and_ties_match_reference_for_any_tile_size(spark, tile_components):
    rng = np.random.default_rng(1)
    rows = [
        (i, "abc"[i % 3], (rng.integers(-3, 4, 4) / 2).tolist())
        for i in range(-20, 180)
    ]
    rows += [(i, "ab"[i % 2], [1.0, 0.5, -0.001, 0.3]) for i in range(200, 300)]
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf],
        [1e30, 1.0],
    ]
    rows += [(300 + 5 * i, "a", vector) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (400, None, [1.0] * 4),
        (None, "a", [9.0] * 4),
        (405, "alone", [1.0] * 4),
        (410, "a", [0.0] * 4),
    ]
    rows += [
        (415, "b", []),
        (420, "b", [2.0]),
        (425, "far", [1.0] * 4),
        (426, "far", [-1.0] * 4),
        rows[0],
        rows[1],
    ]
    triplets_df = mine_hard_negatives(
        make_embeddings_df(spark, rows),
        col("vec_id") % 5 == 0,
        tile_components=tile_components,
    )
    expected = reference_triplets(rows, 5)
    assert len(expected) > 500
    assert_rows(triplets_df, expected)


def test_score_band_bounds_are_inclusive(spark):
    rows = [
        (0, "a", [1.0]),
        (1, "a", [200.0]),
        *((score, "b", [float(score)]) for score in (99, 100, 190, 191)),
    ]
    triplets_df = mine_hard_negatives(
        make_embeddings_df(spark, rows), col("vec_id") == 0, scale=1
    )
    assert_rows(triplets_df, [(0, 1, 1, 190, 200, 190), (0, 1, 2, 100, 200, 100)])


def test_empty_input_returns_no_rows(spark):
    triplets_df = mine_hard_negatives(make_embeddings_df(spark, []), lit(True))
    assert (
        triplets_df.columns
        == "anchor_id positive_id rank negative_id positive_score negative_score".split()
    )
    assert triplets_df.collect() == []

"""Peer groups of companies with similar profitability, solvency and efficiency."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    count,
    from_json,
    lit,
    posexplode,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from growthsieve.execution import materialize
from growthsieve.operators.filings import get_latest_annual_filings
from growthsieve.operators.ordering import with_percentiles
from growthsieve.operators.ratios import with_ratios

FEATURES = ("roa_pct", "operating_margin_pct", "equity_ratio_pct", "asset_turnover")
# The fit ends when a pass takes less than this share off every start's squared distance.
_CONVERGENCE_TOLERANCE = 1e-3
# Unlike sums of doubles, sums of decimals do not depend on the order of the rows.
_EXACT_DECIMAL_TYPE = "decimal(18, 12)"


def fundamental_peer_groups(
    statements: DataFrame, groups: int = 6, starts: int = 4, seed: int = 0
) -> DataFrame:
    """The :data:`FEATURES` of each company's newest annual filing, and its ``cluster_id``.

    Ratios have extreme tails, so k-means works on their percentiles. It is fitted on all distinct points, each
    weighted by its companies, from several ``starts`` chosen by hash. So neither row order nor cluster size changes
    the groups. They are numbered by rising return on assets.
    """
    ratios = materialize(
        with_ratios(get_latest_annual_filings(statements))
        .select("code", *FEATURES)
        .dropna()
    )
    point = array(*[f"{name}_percentile" for name in FEATURES]).alias("point")
    companies = materialize(
        with_percentiles(ratios, "code", FEATURES).select("code", *FEATURES, point)
    )
    points = materialize(companies.groupBy("point").agg(count("*").alias("weight")))
    drawn = [
        row.point
        for row in points.orderBy(xxhash64("point", lit(seed)), "point").take(
            groups * starts
        )
    ]
    if not drawn:
        return ratios.withColumn("cluster_id", lit(0))
    centres = _fit_centroids(points, np.resize(drawn, (starts, groups, len(FEATURES))))
    nearest = _nearest_centroid(_array_literal(np.unique(centres, axis=0)))
    return companies.select("code", *FEATURES, nearest["centre"].alias("cluster_id"))


def _fit_centroids(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Lloyd's iteration for all starts in the same passes; gives the centres of the start that ends best."""
    weight = col("weight").cast("decimal(12, 0)")
    terms = [
        col("nearest.distance"),
        *(col("point")[axis] for axis in range(len(FEATURES))),
    ]
    totals = [
        F.sum(term).cast("double")
        for term in (
            weight,
            *(term.cast(_EXACT_DECIMAL_TYPE) * weight for term in terms),
        )
    ]
    before = np.full(len(centres), np.inf)
    while True:
        nearest = posexplode(
            transform(_array_literal(centres), _nearest_centroid)
        ).alias("start", "nearest")
        sums = (
            points.select("*", nearest).groupBy("start", "nearest.centre").agg(*totals)
        )
        distances = np.zeros(len(centres))
        for start, centre, members, distance, *coordinates in sorted(sums.collect()):
            centres[start, centre] = np.divide(coordinates, members)
            distances[start] += distance
        if np.all(distances >= (1 - _CONVERGENCE_TOLERANCE) * before):
            return centres[distances.argmin()]
        before = distances


def _nearest_centroid(centres: Column) -> Column:
    def measured(centre: Column, number: Column) -> Column:
        squares = zip_with("point", centre, lambda own, other: (own - other) ** 2)
        return struct(
            aggregate(squares, lit(0.0), lambda a, b: a + b).alias("distance"),
            number.alias("centre"),
        )

    return array_min(transform(centres, measured))


def _array_literal(values: np.ndarray) -> Column:
    return from_json(
        lit(str(values.tolist())), "array<" * values.ndim + "double" + ">" * values.ndim
    )

"""WGS84 geodesic: known lengths, edge cases, laws, and agreement of both implementations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow.functions.geodesy import geodesic, geodesic_expr, vincenty_arrays

CASES = [
    # lon1, lat1, lon2, lat2, expected metres (None: NULL), converged
    (0.0, 0.0, 0.0, 0.0, 0.0, True),
    (13.404954, 52.520008, 2.352222, 48.856613, 879694.663, True),
    (0.0, 0.0, 1.0, 0.0, 111319.491, True),
    (179.5, 0.0, -179.5, 0.0, 111319.491, True),
    (0.0, 0.0, 0.0, 90.0, 10001965.729, True),
    (None, 1.0, 2.0, 3.0, None, None),
    (float("nan"), 1.0, 2.0, 3.0, None, None),
    (float("inf"), 1.0, 2.0, 3.0, None, None),
    (0.0, 91.0, 1.0, 1.0, None, None),
    (0.0, -90.5, 1.0, 1.0, None, None),
]


@pytest.fixture(scope="module")
def measured(spark):
    df = spark.createDataFrame([c[:4] for c in CASES], "lon1 double, lat1 double, lon2 double, lat2 double")
    args = [F.col(c) for c in ("lon1", "lat1", "lon2", "lat2")]
    return df.select(geodesic(*args).alias("g"), geodesic_expr(*args).alias("h")).collect()


def test_known_lengths_and_nulls(measured):
    for case, row in zip(CASES, measured):
        expected, conv = case[4], case[5]
        if expected is None:
            assert row.g is None and row.h is None
        else:
            assert row.g.distance_m == pytest.approx(expected, abs=1e-3)
            assert row.g.converged is conv


def test_both_implementations_agree(measured):
    for row in measured:
        if row.g is None:
            continue
        assert row.h.distance_m == pytest.approx(row.g.distance_m, rel=1e-12, abs=1e-9)
        assert row.h.converged == row.g.converged


def test_coincident_points_are_exactly_zero():
    d, c, v = vincenty_arrays([5.0, -120.1], [45.0, 33.3], [5.0, -120.1], [45.0, 33.3])
    assert list(d) == [0.0, 0.0] and c.all() and v.all()


def test_antipodal_runs_out_of_rounds_but_returns_a_value(spark):
    row = spark.createDataFrame([(0.0, 0.0, 180.0, 0.0)], "a double, b double, c double, d double") \
        .select(geodesic(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("g")).first()
    assert row.g.converged is False
    assert math.isfinite(row.g.distance_m) and row.g.distance_m > 19_000_000


def test_symmetric_and_non_negative():
    rng = np.random.default_rng(7)
    n = 2000
    lon1, lon2 = rng.uniform(-180, 180, n), rng.uniform(-180, 180, n)
    lat1, lat2 = rng.uniform(-89, 89, n), rng.uniform(-89, 89, n)
    d12, c12, _ = vincenty_arrays(lon1, lat1, lon2, lat2)
    d21, c21, _ = vincenty_arrays(lon2, lat2, lon1, lat1)
    ok = c12 & c21
    assert (d12 >= 0).all()
    assert np.allclose(d12[ok], d21[ok], rtol=1e-9, atol=1e-6)


def test_distance_is_bounded_by_the_radii_of_curvature():
    from dockflow.functions.geodesy import MAX_RADIUS, MIN_RADIUS
    rng = np.random.default_rng(11)
    n = 2000
    lon1, lat1 = rng.uniform(-180, 180, n), rng.uniform(-89, 89, n)
    lon2, lat2 = lon1 + rng.normal(0, 2, n), np.clip(lat1 + rng.normal(0, 2, n), -89, 89)
    d, c, _ = vincenty_arrays(lon1, lat1, lon2, lat2)
    p1, p2, l1, l2 = map(np.radians, (lat1, lat2, lon1, lon2))
    cosang = np.sin(p1) * np.sin(p2) + np.cos(p1) * np.cos(p2) * np.cos(l2 - l1)
    ang = np.arccos(np.clip(cosang, -1, 1))
    assert (d[c] >= MIN_RADIUS * ang[c] * (1 - 1e-9)).all()
    assert (d[c] <= MAX_RADIUS * ang[c] * (1 + 1e-9) + 1e-6).all()

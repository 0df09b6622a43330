"""Ellipsoidal distance on WGS84 as Spark column expressions.

The distance is Vincenty's inverse solution (T. Vincenty, "Direct and inverse solutions
of geodesics on the ellipsoid with application of nested equations", Survey Review 23,
1975): a fixed-point iteration on the auxiliary-sphere longitude lambda, stopped when
lambda moves less than 1e-12 rad or after 200 rounds.

Two implementations give the same numbers:

* :func:`geodesic` (the default) is an Arrow-batched pandas UDF that iterates whole
  column batches with NumPy, shrinking each round to the pairs that still move.  Spark
  has no loop construct that compiles to JVM code, and an iteration written with
  higher-order functions is interpreted expression by expression, several times
  slower than this kernel on the same cores.
* :func:`geodesic_expr` is the same method as a pure Spark expression: a fold with
  ``aggregate`` whose state carries the per-row invariants.  It needs no Python worker
  and serves as an independent check of the kernel.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis (m), flattening, semi-minor axis (m).
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

# Stop when lambda moves less than this (radians), or after this many rounds.
TOLERANCE = 1e-12
MAX_ROUNDS = 200
FIRST_ROUNDS = 8

# Extremes of the WGS84 radii of curvature: the meridian radius at the equator,
# a(1 - e^2), and the polar radius a^2 / b.  Any path on the ellipsoid is at least
# MIN_RADIUS times, and the geodesic at most MAX_RADIUS times, the great-circle angle
# between the same latitudes and longitudes on the unit sphere.
_E2 = WGS84_F * (2 - WGS84_F)
MIN_RADIUS = WGS84_A * (1 - _E2)
MAX_RADIUS = WGS84_A * WGS84_A / WGS84_B


def _d(value: float) -> Column:
    return F.lit(float(value))


def valid_point(lon: Column, lat: Column) -> Column:
    """True when both coordinates are non-null and finite and |lat| <= 90 (never NULL)."""
    return F.coalesce(_finite(lon) & _finite(lat) & (F.abs(lat) <= _d(90.0)), F.lit(False))


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < _d(math.inf))


def _state(lam, ss, cs, f_ss, f_cs, f_sig, f_ca2, f_c2sm, done, zero, inv) -> Column:
    return F.struct(
        lam.alias("lam"), ss.alias("ss"), cs.alias("cs"),
        f_ss.alias("f_ss"), f_cs.alias("f_cs"), f_sig.alias("f_sig"),
        f_ca2.alias("f_ca2"), f_c2sm.alias("f_c2sm"),
        done.alias("done"), zero.alias("zero"),
        inv["L"].alias("L"), inv["cu2"].alias("cu2"), inv["p"].alias("p"),
        inv["q"].alias("q"), inv["r"].alias("r"), inv["s"].alias("s"),
    )


def _sin_sigma(inv, lam: Column) -> Column:
    a = inv["cu2"] * F.sin(lam)
    b = inv["r"] - inv["s"] * F.cos(lam)
    return F.sqrt(a * a + b * b)


def _cos_sigma(inv, lam: Column) -> Column:
    return inv["q"] + inv["p"] * F.cos(lam)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Spark expressions are trees: reusing a sub-expression copies it, and every copy is
    evaluated.  Folding a one-element array binds the value to a variable instead.
    """
    return F.aggregate(F.array(F.lit(0)), value, lambda acc, _i: acc, body)


def _round(acc: Column) -> Column:
    """One Vincenty round: from lambda (with its sigma terms) to the next lambda."""
    f = _d(WGS84_F)
    lam, ss, cs = acc["lam"], acc["ss"], acc["cs"]

    def with_alpha(t: Column) -> Column:
        ca2 = t["ca2"]
        c2sm = F.when(ca2 == _d(0.0), _d(0.0)).otherwise(cs - _d(2.0) * acc["q"] / ca2)
        c = f / _d(16.0) * ca2 * (_d(4.0) + f * (_d(4.0) - _d(3.0) * ca2))
        return _let(F.struct(t["sig"].alias("sig"), t["sa"].alias("sa"), ca2.alias("ca2"),
                             c2sm.alias("c2sm"), c.alias("c")), next_lambda)

    def next_lambda(v: Column) -> Column:
        c, c2sm = v["c"], v["c2sm"]
        lam2 = acc["L"] + (_d(1.0) - c) * f * v["sa"] * (
            v["sig"] + c * ss * (c2sm + c * cs * (_d(-1.0) + _d(2.0) * c2sm * c2sm)))
        return _state(lam2, _sin_sigma(acc, lam2), _cos_sigma(acc, lam2),
                      ss, cs, v["sig"], v["ca2"], c2sm, F.abs(lam2 - lam) < _d(TOLERANCE),
                      F.lit(False), acc)

    sa = acc["p"] * F.sin(lam) / ss
    stepped = _let(F.struct(F.atan2(ss, cs).alias("sig"), sa.alias("sa"),
                            (_d(1.0) - sa * sa).alias("ca2")), with_alpha)
    hit_zero = _state(lam, ss, cs, ss, cs, acc["f_sig"], acc["f_ca2"], acc["f_c2sm"],
                      F.lit(True), F.lit(True), acc)
    return (F.when(acc["done"], acc)
            .when(ss == _d(0.0), hit_zero)
            .otherwise(stepped))


def _series(acc: Column) -> Column:
    """Distance from the sigma terms of the last completed round."""
    u2 = acc["f_ca2"] * _d((WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2)

    def with_u2(u: Column) -> Column:
        big_a = _d(1.0) + u / _d(16384.0) * (
            _d(4096.0) + u * (_d(-768.0) + u * (_d(320.0) - _d(175.0) * u)))
        big_b = u / _d(1024.0) * (_d(256.0) + u * (_d(-128.0) + u * (_d(74.0) - _d(47.0) * u)))
        return _let(F.struct(big_a.alias("a"), big_b.alias("b")), with_ab)

    def with_ab(t: Column) -> Column:
        ss, cs, sig, c2sm = acc["f_ss"], acc["f_cs"], acc["f_sig"], acc["f_c2sm"]
        big_b = t["b"]
        d_sig = big_b * ss * (c2sm + big_b / _d(4.0) * (
            cs * (_d(-1.0) + _d(2.0) * c2sm * c2sm)
            - big_b / _d(6.0) * c2sm * (_d(-3.0) + _d(4.0) * ss * ss)
            * (_d(-3.0) + _d(4.0) * c2sm * c2sm)))
        return _d(WGS84_B) * t["a"] * (sig - d_sig)

    return F.when(acc["zero"], _d(0.0)).otherwise(_let(u2, with_u2))


def geodesic_expr(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """WGS84 geodesic between two points given in degrees, as a struct column.

    Fields: ``distance_m`` (metres) and ``converged`` (False when the round budget ran
    out; the last iterate is still used).  Coincident points give exactly 0.  The struct
    is NULL when a coordinate is NULL or not finite or a latitude lies beyond +-90 degrees;
    longitudes are not range-checked.  Bind the struct to a column once and read both
    fields from it, so the fold is evaluated once per row.
    """
    one_minus_f = _d(1.0 - WGS84_F)
    u1 = F.atan(one_minus_f * F.tan(F.radians(lat1)))
    u2 = F.atan(one_minus_f * F.tan(F.radians(lat2)))
    su1, cu1, su2, cu2 = F.sin(u1), F.cos(u1), F.sin(u2), F.cos(u2)
    big_l = F.radians(lon2) - F.radians(lon1)
    inv = F.struct(big_l.alias("L"), cu2.alias("cu2"), (cu1 * cu2).alias("p"),
                   (su1 * su2).alias("q"), (cu1 * su2).alias("r"), (su1 * cu2).alias("s"))

    def start(inv_s: Column) -> Column:
        lam = inv_s["L"]
        zero = _d(0.0)
        return _state(lam, _sin_sigma(inv_s, lam), _cos_sigma(inv_s, lam),
                      zero, zero, zero, zero, zero, F.lit(False), F.lit(False), inv_s)

    def finish(acc: Column) -> Column:
        return F.struct(_series(acc).alias("distance_m"), acc["done"].alias("converged"))

    def more_rounds(acc: Column) -> Column:
        rest = F.aggregate(F.sequence(F.lit(FIRST_ROUNDS + 1), F.lit(MAX_ROUNDS)), acc,
                           lambda a, _i: _round(a))
        return _let(F.when(acc["done"], acc).otherwise(rest), finish)

    # The invariants enter the fold through its initial state, which is evaluated once
    # per row; rounds read them back as struct fields instead of recomputing trigonometry.
    folded = F.aggregate(
        F.sequence(F.lit(1), F.lit(FIRST_ROUNDS)),
        start(inv),
        lambda a, _i: _round(a),
        more_rounds,
    )
    ok = valid_point(lon1, lat1) & valid_point(lon2, lat2)
    return F.when(ok, folded)


GEODESIC_TYPE = "struct<distance_m: double, converged: boolean>"


def vincenty_arrays(lon1, lat1, lon2, lat2):
    """Vectorised Vincenty inverse over NumPy arrays of degrees.

    Returns ``(distance_m, converged, valid)``; entries that are not ``valid`` (NULL or
    non-finite coordinates, |lat| > 90) hold NaN and False.
    """
    lon1, lat1, lon2, lat2 = (np.asarray(a, dtype="float64") for a in (lon1, lat1, lon2, lat2))
    n = lon1.shape[0]
    dist = np.full(n, np.nan)
    conv = np.zeros(n, dtype=bool)
    with np.errstate(invalid="ignore"):
        valid = (np.isfinite(lon1) & np.isfinite(lat1) & np.isfinite(lon2) & np.isfinite(lat2)
                 & (np.abs(lat1) <= 90.0) & (np.abs(lat2) <= 90.0))
    idx = np.nonzero(valid)[0]
    if idx.size == 0:
        return dist, conv, valid
    f = WGS84_F
    u1 = np.arctan((1.0 - f) * np.tan(np.radians(lat1[idx])))
    u2 = np.arctan((1.0 - f) * np.tan(np.radians(lat2[idx])))
    big_l = np.radians(lon2[idx]) - np.radians(lon1[idx])
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    m = idx.size
    lam = big_l.copy()
    # Terms of the last completed round, used by the closing series.
    ss = np.zeros(m)
    cs = np.zeros(m)
    sig = np.zeros(m)
    ca2 = np.zeros(m)
    c2sm = np.zeros(m)
    zero = np.zeros(m, dtype=bool)
    done = np.zeros(m, dtype=bool)
    live = np.arange(m)
    for _ in range(MAX_ROUNDS):
        if live.size == 0:
            break
        lm = lam[live]
        sl, cl = np.sin(lm), np.cos(lm)
        a = cu2[live] * sl
        b = cu1[live] * su2[live] - su1[live] * cu2[live] * cl
        s_s = np.sqrt(a * a + b * b)
        c_s = su1[live] * su2[live] + cu1[live] * cu2[live] * cl
        hit = s_s == 0.0
        if hit.any():
            zero[live[hit]] = True
            done[live[hit]] = True
        go = ~hit
        live, lm, sl, s_s, c_s = live[go], lm[go], sl[go], s_s[go], c_s[go]
        if live.size == 0:
            break
        sg = np.arctan2(s_s, c_s)
        sa = cu1[live] * cu2[live] * sl / s_s
        c_a2 = 1.0 - sa * sa
        with np.errstate(divide="ignore", invalid="ignore"):
            c_2sm = np.where(c_a2 == 0.0, 0.0, c_s - 2.0 * su1[live] * su2[live] / c_a2)
        c = f / 16.0 * c_a2 * (4.0 + f * (4.0 - 3.0 * c_a2))
        new_lam = big_l[live] + (1.0 - c) * f * sa * (
            sg + c * s_s * (c_2sm + c * c_s * (-1.0 + 2.0 * c_2sm * c_2sm)))
        ss[live], cs[live], sig[live], ca2[live], c2sm[live] = s_s, c_s, sg, c_a2, c_2sm
        lam[live] = new_lam
        moved_little = np.abs(new_lam - lm) < TOLERANCE
        done[live[moved_little]] = True
        live = live[~moved_little]
    u_sq = ca2 * (WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2
    big_a = 1.0 + u_sq / 16384.0 * (4096.0 + u_sq * (-768.0 + u_sq * (320.0 - 175.0 * u_sq)))
    big_b = u_sq / 1024.0 * (256.0 + u_sq * (-128.0 + u_sq * (74.0 - 47.0 * u_sq)))
    d_sig = big_b * ss * (c2sm + big_b / 4.0 * (
        cs * (-1.0 + 2.0 * c2sm * c2sm)
        - big_b / 6.0 * c2sm * (-3.0 + 4.0 * ss * ss) * (-3.0 + 4.0 * c2sm * c2sm)))
    out = np.where(zero, 0.0, WGS84_B * big_a * (sig - d_sig))
    dist[idx] = out
    conv[idx] = done
    return dist, conv, valid


def _geodesic_batch(lon1: pd.Series, lat1: pd.Series, lon2: pd.Series,
                    lat2: pd.Series) -> pd.DataFrame:
    dist, conv, valid = vincenty_arrays(lon1.to_numpy("float64", na_value=np.nan),
                                        lat1.to_numpy("float64", na_value=np.nan),
                                        lon2.to_numpy("float64", na_value=np.nan),
                                        lat2.to_numpy("float64", na_value=np.nan))
    return pd.DataFrame({
        "distance_m": pd.Series(dist).where(valid, None),
        "converged": pd.Series(conv, dtype="boolean").where(valid, pd.NA),
    })


def geodesic(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """WGS84 geodesic between two points given in degrees, as a struct column.

    Fields: ``distance_m`` (metres) and ``converged`` (False when the round budget ran
    out; the last iterate is still used).  Coincident points give exactly 0.  The struct
    is NULL when a coordinate is NULL or not finite or a latitude lies beyond +-90 degrees;
    longitudes are not range-checked.  Bind it to a column once and read both fields.
    """
    ok = valid_point(lon1, lat1) & valid_point(lon2, lat2)
    # Declared non-deterministic only so the optimizer never copies the call into a filter
    # pushed below it: a Python UDF referenced twice would run twice per row.
    udf = F.pandas_udf(_geodesic_batch, GEODESIC_TYPE).asNondeterministic()
    return F.when(ok, udf(lon1.cast("double"), lat1.cast("double"),
                          lon2.cast("double"), lat2.cast("double")))


def geodesic_distance(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Just the distance in metres of :func:`geodesic` (NULL for invalid points)."""
    return geodesic(lon1, lat1, lon2, lat2)["distance_m"]


def unit_vector(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Unit-sphere position of a (lon, lat) pair in degrees, for spatial bucketing."""
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def chord_for_metres(metres: float) -> float:
    """Largest unit-sphere chord of any pair whose geodesic is at most ``metres``."""
    angle = min(metres / MIN_RADIUS, math.pi)
    return 2.0 * math.sin(angle / 2.0)

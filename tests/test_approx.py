"""Approximate summaries stay within their allowed error of the exact answers."""

import math

import numpy as np

from dockflow.operators import trips as tr
from dockflow.sources import tables as tb


def _clean(spark, root):
    return tb.trips(spark, root).toPandas().drop_duplicates("trip_id")


def test_quantiles_within_one_percent_rank_error(spark, sf001):
    got = {r.bike_type: r for r in tr.duration_quantiles(tb.trips(spark, sf001)).collect()}
    t = _clean(spark, sf001)
    t = t[t.bike_type.notna() & t.duration.notna() & (t.duration > 0)]
    for bike, grp in t.groupby("bike_type"):
        d = np.sort(grp.duration.to_numpy())
        n = len(d)
        row = got[bike]
        assert row.trips == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in set(d)
            assert (d <= v).sum() >= (q - 0.01) * n
            assert (d >= v).sum() >= (1 - q - 0.01) * n


def test_distinct_bikes_within_error(spark, sf001):
    from dockflow.functions.timecols import utc_day
    from pyspark.sql import functions as F

    exact = (tb.trips(spark, sf001)
             .where("start_station IS NOT NULL AND start_time IS NOT NULL AND bike_id IS NOT NULL")
             .groupBy("start_station", utc_day(F.col("start_time")).alias("day"))
             .agg(F.count_distinct("bike_id").alias("n")))
    got = tr.distinct_bikes_daily_approx(tb.trips(spark, sf001))
    rows = got.join(exact, ["start_station", "day"], "full").collect()
    for r in rows:
        assert r.bikes is not None and r.n is not None and r.bikes >= 1
        assert abs(r.bikes - r.n) <= (2 if r.n < 20 else math.ceil(0.1 * r.n))


def test_heavy_hitters_thresholds(spark, sf001):
    t = _clean(spark, sf001)
    t = t[t.start_station.notna() & t.end_station.notna()]
    n = len(t)
    counts = t.groupby(["start_station", "end_station"]).size()
    got = {(r.start_station, r.end_station): r.trips
           for r in tr.route_heavy_hitters_approx(tb.trips(spark, sf001)).collect()}
    for pair, c in counts.items():
        if c >= 0.01 * n:
            assert pair in got
        if c < 0.005 * n:
            assert pair not in got
    for pair, est in got.items():
        assert abs(est - counts[pair]) <= 0.001 * n

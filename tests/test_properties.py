"""Properties: partitioning changes nothing, and both distance implementations agree."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockflow.functions.geodesy import geodesic_expr, vincenty_arrays
from dockflow.operators import nearest as nr
from dockflow.sources import tables as tb


def _rows(df):
    return sorted(tuple(r) for r in df.select("request_id", "rank", "station_id").collect())


def test_search_is_independent_of_partitioning(spark, sf001):
    st_, fd, rq = tb.stations(spark, sf001), tb.station_status(spark, sf001), tb.requests(spark, sf001)
    base = _rows(nr.nearest_with_docks(rq, st_, fd, 4))
    shuffled = _rows(nr.nearest_with_docks(rq.repartition(13, "lat"), st_.repartition(3),
                                           fd.repartition(7, "received_at"), 4))
    assert base == shuffled


coord = st.tuples(st.floats(-180, 180), st.floats(-89.9, 89.9))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(coord, coord), min_size=1, max_size=20))
def test_kernel_and_expression_agree(spark, pairs):
    rows = [(a[0], a[1], b[0], b[1]) for a, b in pairs]
    df = spark.createDataFrame(rows, "lon1 double, lat1 double, lon2 double, lat2 double")
    got = df.select(geodesic_expr(F.col("lon1"), F.col("lat1"), F.col("lon2"), F.col("lat2")).alias("g")).collect()
    arr = np.array(rows)
    d, c, _ = vincenty_arrays(arr[:, 0], arr[:, 1], arr[:, 2], arr[:, 3])
    for (dist, conv), row in zip(zip(d, c), got):
        assert row.g.converged == bool(conv)
        assert abs(row.g.distance_m - dist) <= 1e-6 + 1e-9 * dist

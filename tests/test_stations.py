"""Station profile and trip mean on small made-up tables with the awkward cases."""

from dockflow.operators import stations as st
from dockflow.operators import trips as tr

SCHEMA = ("station_id long, name string, region string, status string, lon double, lat double, "
          "capacity int, go_live_date date")


def _stations(spark, rows):
    return spark.createDataFrame([(i, f"s{i}", r, s, 0.0, 0.0, 1, None) for i, (r, s) in enumerate(rows)], SCHEMA)


def test_status_is_matched_exactly(spark):
    df = _stations(spark, [("a", "Active"), ("a", "active"), ("a", "Active "), ("a", None),
                           ("b", "Inactive"), ("b", "INACTIVE"), ("b", "Pending")])
    assert [r.status for r in st.active_stations(df).collect()] == ["Active"]
    assert [r.status for r in st.inactive_stations(df).collect()] == ["Inactive"]


def test_count_is_zero_without_active_rows(spark):
    df = _stations(spark, [("a", "Inactive"), ("b", None)])
    assert [tuple(r) for r in st.active_station_count(df).collect()] == [(0,)]
    assert [tuple(r) for r in st.active_station_count(df.where("false")).collect()] == [(0,)]


def test_regions_drop_nulls_and_empty_groups(spark):
    df = _stations(spark, [("a", "Active"), ("a", "Active"), ("b", "Inactive"), (None, "Active"),
                           ("Downtown ", "Active"), ("Downtown", "Active")])
    assert [tuple(r) for r in st.active_by_region(df).collect()] == [("Downtown", 1), ("Downtown ", 1), ("a", 2)]
    assert [tuple(r) for r in st.inactive_by_region(df).collect()] == [("b", 1)]
    assert [r.region for r in st.distinct_regions(df).collect()] == ["Downtown", "Downtown ", "a", "b"]
    assert [tuple(r) for r in st.status_by_region(df).collect()] == [
        ("Downtown", 1, 0), ("Downtown ", 1, 0), ("a", 2, 0), ("b", 0, 1)]


def test_mean_skips_missing_and_nan(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, None), (4, float("nan")), (4, float("nan"))],
                               "trip_id long, duration double")
    assert tr.mean_trip_duration(df).first().mean_duration == 15.0
    assert tr.mean_trip_duration(df.where("false")).first().mean_duration is None

"""Open-ended planning and model queries: laws and held-out quality."""

import pytest
from pyspark.sql import functions as F

from dockflow.operators import models, planning
from dockflow.operators.feed import reduce_to_latest
from dockflow.sources import tables as tb


def test_duration_model_beats_the_median(spark, sf001):
    out = models.trip_duration_model(tb.trips(spark, sf001))
    row = out.select("holdout_mae", "baseline_mae").first()
    trips = tb.trips(spark, sf001).where("duration > 0 and not isnan(duration) and start_time is not null")
    last = trips.agg(F.max("start_time")).first()[0]
    late = trips.where(F.unix_seconds("start_time") > F.unix_seconds(F.lit(last)) - 14 * 86400)
    assert out.count() == late.select("trip_id").distinct().count()
    assert row.holdout_mae < row.baseline_mae


def test_empty_risk_scores_every_reporting_station(spark, sf001):
    out = models.empty_risk_model(tb.station_status(spark, sf001), tb.stations(spark, sf001))
    rows = out.collect()
    assert len({r.station_id for r in rows}) == len(rows) > 0
    assert all(0.0 <= r.p_empty_30m <= 1.0 for r in rows)


def test_risk_labels_look_ahead_thirty_minutes(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 1, 5, 10, 0)
    # Made-up station: 3 vehicles, then 0 twenty minutes later, then 2, then 0 after 45 minutes.
    feed = spark.createDataFrame([
        (1, 9, t0, t0, 3, 5, 0, True, True),
        (2, 9, t0 + dt.timedelta(minutes=20), t0, 0, 8, 0, True, True),
        (3, 9, t0 + dt.timedelta(minutes=25), t0, 2, 6, 0, True, True),
        (4, 9, t0 + dt.timedelta(minutes=70), t0, 0, 8, 0, True, True),
    ], "event_id long, station_id long, reported_at timestamp, received_at timestamp, "
       "devices_available int, docks_available int, docks_disabled int, is_renting boolean, "
       "is_returning boolean")
    stations = spark.createDataFrame([(9, 8)], "station_id long, capacity int")
    labels = {r.event_id: r.label for r in models.empty_risk_examples(feed, stations).collect()}
    assert labels == {1: 1.0, 3: None}  # no report tells what became of the third


def test_forecast_covers_24_hours_per_station(spark, sf001):
    out = planning.demand_forecast(tb.trips(spark, sf001), tb.stations(spark, sf001))
    per = out.groupBy("station_id").agg(F.count(F.lit(1)).alias("n")).collect()
    assert per and all(r.n == 24 for r in per)
    assert tb.stations(spark, sf001).join(out, "station_id", "left_anti").count() == 0
    assert out.where("forecast_departures < 0").count() == 0


def test_rebalancing_moves_stay_within_surplus(spark, sf001):
    moves = planning.rebalancing_plan(tb.stations(spark, sf001), tb.station_status(spark, sf001),
                                      tb.trips(spark, sf001))
    assert moves.where("vehicles <= 0 OR from_station = to_station").count() == 0
    now = reduce_to_latest(tb.station_status(spark, sf001))
    given = moves.groupBy(F.col("from_station").alias("station_id")).agg(F.sum("vehicles").alias("n"))
    taken = moves.groupBy(F.col("to_station").alias("station_id")).agg(F.sum("vehicles").alias("n"))
    assert given.join(now, "station_id").where("n > devices_available").count() == 0
    assert taken.join(now, "station_id").where("n > docks_available").count() == 0


def test_hotspots_are_ranked(spark, sf001):
    out = planning.demand_hotspots(tb.requests(spark, sf001), tb.stations(spark, sf001)).collect()
    under = [r.underserved for r in out]
    assert under == sorted(under, reverse=True)
    assert len({r.hotspot for r in out}) == len(out)
    assert all(r.underserved >= 3 for r in out)


@pytest.mark.parametrize("metres", [400.0])
def test_hotspot_requests_are_really_underserved(spark, sf001, metres):
    out = planning.demand_hotspots(tb.requests(spark, sf001), tb.stations(spark, sf001), served_metres=metres)
    assert out.where(F.col("mean_nearest_m") <= metres).count() == 0


def test_forecast_beats_a_flat_guess_on_a_held_out_day(spark, sf001):
    import datetime as dt

    from dockflow.functions.timecols import hour_of_day, utc_day

    trips = tb.trips(spark, sf001)
    last = trips.agg(F.max(utc_day(F.col("start_time")))).first()[0]
    target = last - dt.timedelta(days=6)
    fc = planning.demand_forecast(trips, tb.stations(spark, sf001), as_of=target - dt.timedelta(days=1))
    actual = (trips.dropDuplicates(["trip_id"])
              .where(F.col("start_station").isNotNull() & (utc_day(F.col("start_time")) == F.lit(target)))
              .groupBy(F.col("start_station").alias("station_id"), hour_of_day(F.col("start_time")).alias("h"))
              .agg(F.count(F.lit(1)).alias("n")))
    joined = (fc.withColumn("h", hour_of_day(F.col("hour")))
              .join(actual, ["station_id", "h"], "left").fillna(0, ["n"]))
    flat = joined.agg(F.avg("n")).first()[0]
    err = joined.agg(F.avg(F.abs(F.col("forecast_departures") - F.col("n"))).alias("model"),
                     F.avg(F.abs(F.lit(flat) - F.col("n"))).alias("flat")).first()
    assert err.model < err.flat

"""Status feed operators on small made-up feeds, where the answer is known by hand."""

import datetime as dt

import pytest

from dockflow.operators import feed as fd

SCHEMA = ("event_id long, station_id long, reported_at timestamp, received_at timestamp, "
          "devices_available int, docks_available int, docks_disabled int, is_renting boolean, "
          "is_returning boolean")
T0 = dt.datetime(2026, 1, 1, 23, 0)


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _feed(spark, rows):
    return spark.createDataFrame(
        [(e, s, _at(r) if r is not None else None, _at(rc), d, k, 0, True, True) for e, s, r, rc, d, k in rows],
        SCHEMA)


def test_latest_ignores_late_and_redelivered_reports(spark):
    f = _feed(spark, [
        (1, 7, 0, 1, 3, 5),
        (3, 7, 30, 31, 0, 8),
        (2, 7, 10, 200, 9, 9),      # measured earlier, arrives late
        (3, 7, 30, 400, 0, 8),      # re-delivery
        (4, 7, 30, 32, 1, 7),       # same time, higher event id wins
        (5, None, 50, 51, 1, 1),
        (6, 8, None, 51, 1, 1),
    ])
    got = {r.station_id: (r.devices_available, r.docks_available) for r in fd.latest_availability(f).collect()}
    assert got == {7: (1, 7)}


def test_episodes_split_at_midnight(spark):
    f = _feed(spark, [
        (1, 7, 0, 0, 2, 5),
        (2, 7, 30, 30, 0, 5),       # empty from 23:30
        (3, 7, 40, 40, 0, 5),
        (4, 7, 90, 90, 4, 5),       # refilled at 00:30 next day
        (5, 7, 100, 100, -1, 5),    # sensor fault, not in the series
        (6, 7, 120, 120, 0, 5),     # empty again, never refilled
        (7, 7, 150, 150, 0, 5),
    ])
    eps = sorted(fd.empty_episodes(f).collect(), key=lambda r: r.started_at)
    assert [(r.minutes, r.reports) for r in eps] == [(60.0, 2), (None, 2)]
    daily = {(str(r.day), r.empty_minutes, r.episodes) for r in fd.empty_minutes_daily(f).collect()}
    assert daily == {("2026-01-01", 30.0, 1), ("2026-01-02", 30.0 + 30.0, 2)}


def test_changes_and_gaps(spark):
    f = _feed(spark, [
        (1, 7, 0, 0, 2, 5),
        (2, 7, 5, 5, 2, 5),
        (3, 7, 10, 10, None, 5),
        (4, 7, 15, 15, None, 5),
        (5, 7, 15 + 7 * 60, 500, 1, 6),
    ])
    changes = [r.event_id for r in fd.availability_changes(f).orderBy("event_id").collect()]
    assert changes == [1, 3, 5]
    gaps = fd.feed_gaps(f).collect()
    assert len(gaps) == 1 and gaps[0].gap_minutes == pytest.approx(420.0)


def test_refresh_is_idempotent_and_order_free(spark):
    rows = [(1, 7, 0, 1, 3, 5), (2, 7, 10, 11, 4, 4), (3, 8, 5, 6, 0, 9), (4, 7, 8, 300, 9, 9)]
    a = fd.merge_latest(None, _feed(spark, rows[:2]))
    a = fd.merge_latest(a, _feed(spark, rows[2:]))
    a = fd.merge_latest(a, _feed(spark, rows[2:]))
    b = fd.merge_latest(fd.merge_latest(None, _feed(spark, rows[3:])), _feed(spark, rows[:3]))
    assert _keys(a) == _keys(b) == [(7, 2), (8, 3)]


def _keys(df):
    return sorted((r.station_id, r.event_id) for r in df.collect())

"""The live station status feed: current state, feed health and availability history.

A report is identified by ``event_id``; the feed may deliver a report again (same
content, same or later ``received_at``) and may deliver reports late, so a newer report
can arrive before an older one.  A station's state is always its report with the greatest
``(reported_at, event_id)``: a max over a struct, which Spark aggregates partially in
every task, so re-deliveries and arrival order cannot move a station back in time and a
chatty hub station is pre-reduced before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.timecols import minutes_between, utc_day, utc_hour
from dockflow.operators.common import broadcast_if_small
from dockflow.operators.stations import ACTIVE
from dockflow.plans.sequence import time_bucket, with_previous, with_running_max

REPORT_COLUMNS = ["event_id", "station_id", "reported_at", "received_at", "devices_available",
                  "docks_available", "docks_disabled", "is_renting", "is_returning"]
STATE_COLUMNS = ["reported_at", "event_id", "devices_available", "docks_available",
                 "docks_disabled", "is_renting", "is_returning"]


def usable_reports(feed: DataFrame) -> DataFrame:
    """Reports that name a station and a measurement time."""
    return feed.where(F.col("station_id").isNotNull() & F.col("reported_at").isNotNull())


def reduce_to_latest(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per station: its report with the greatest (reported_at, event_id).

    ``columns`` are the state columns to keep (default: every report column but the
    receipt time).  Rows without station or time are ignored.
    """
    cols = columns or STATE_COLUMNS
    rest = [c for c in cols if c not in ("reported_at", "event_id")]
    newest = F.max(F.struct("reported_at", "event_id", *rest)).alias("s")
    return (usable_reports(feed).groupBy("station_id").agg(newest)
            .select("station_id", *[F.col(f"s.{c}").alias(c) for c in cols]))


def latest_availability(feed: DataFrame) -> DataFrame:
    """Each station's newest report: station_id, reported_at, devices and docks available."""
    return reduce_to_latest(feed, ["reported_at", "devices_available", "docks_available",
                                   "event_id"]).select(
        "station_id", "reported_at", "devices_available", "docks_available")


def merge_latest(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of feed reports into a stored current-state table.

    The result keeps, per station, the greatest (reported_at, event_id) of the stored row
    and the batch; re-applying a batch, or splitting the feed differently, gives the same
    table.  Columns: station_id and ``STATE_COLUMNS``.
    """
    incoming = usable_reports(batch).select("station_id", *STATE_COLUMNS)
    both = incoming if stored is None else stored.select("station_id", *STATE_COLUMNS).unionByName(incoming)
    return reduce_to_latest(both).select("station_id", *STATE_COLUMNS)


def dedupe_status_reports(feed: DataFrame) -> DataFrame:
    """One row per event_id with its first receipt time; re-deliveries carry the same content."""
    others = [c for c in REPORT_COLUMNS if c not in ("event_id", "received_at")]
    first = F.min(F.struct("received_at", *others)).alias("r")
    return (feed.groupBy("event_id").agg(first)
            .select("event_id", *[F.col(f"r.{c}").alias(c) for c in REPORT_COLUMNS if c != "event_id"])
            .select(*REPORT_COLUMNS))


def status_quality_by_station(feed: DataFrame, late_minutes: float = 15.0) -> DataFrame:
    """Feed health per station: rows, events, re-deliveries, late, untimed and bad reports.

    Reports are first reduced per (station, event) with their earliest receipt, then
    summed per station; both steps aggregate partially before shuffling.
    """
    dev, docks = F.col("devices_available"), F.col("docks_available")
    events = (feed.where(F.col("station_id").isNotNull())
              .groupBy("station_id", "event_id")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.min("received_at").alias("first_received"),
                   F.max("reported_at").alias("reported_at"),
                   F.max((dev.isNull() | docks.isNull() | (dev < 0) | (docks < 0)).cast("int"))
                   .alias("bad")))
    late = minutes_between(F.col("first_received"), F.col("reported_at")) > F.lit(late_minutes)
    return (events.groupBy("station_id")
            .agg(F.sum("n").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(F.coalesce(late, F.lit(False))).cast("bigint").alias("late"),
                 F.count_if(F.col("reported_at").isNull()).cast("bigint").alias("missing_time"),
                 F.count_if(F.col("bad") == 1).cast("bigint").alias("bad_counts"),
                 F.min("reported_at").alias("first_reported"),
                 F.max("reported_at").alias("last_reported"))
            .select("station_id", "rows", "events", (F.col("rows") - F.col("events")).alias("redelivered"),
                    "late", "missing_time", "bad_counts", "first_reported", "last_reported"))


def classify_reports(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Every feed row with ``valid`` and the first failing rule as ``reason``.

    Rules in order: no_station, no_time, unknown_station, missing_count, negative_count,
    future_time (measured after it was received).
    """
    known = broadcast_if_small(stations.select(F.col("station_id").alias("_known")).distinct())
    tagged = feed.join(known, feed["station_id"] == known["_known"], "left")
    dev, docks = F.col("devices_available"), F.col("docks_available")
    reason = (F.when(F.col("station_id").isNull(), F.lit("no_station"))
              .when(F.col("reported_at").isNull(), F.lit("no_time"))
              .when(F.col("_known").isNull(), F.lit("unknown_station"))
              .when(dev.isNull() | docks.isNull(), F.lit("missing_count"))
              .when((dev < 0) | (docks < 0), F.lit("negative_count"))
              .when(F.col("reported_at") > F.col("received_at"), F.lit("future_time")))
    return (tagged.withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .drop("_known"))


def quarantine_bad_reports(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """``event_id, received_at, valid, reason`` for every feed row (re-deliveries included)."""
    return classify_reports(feed, stations).select("event_id", "received_at", "valid", "reason")


def split_feed(feed: DataFrame, stations: DataFrame, clean_path: str, quarantine_path: str,
               mode: str = "overwrite") -> None:
    """Write valid reports to ``clean_path`` and invalid ones, with reason, to ``quarantine_path``.

    The classification is materialised once (a checkpoint) so both outputs come from one
    pass over the feed.
    """
    classified = classify_reports(feed, stations).checkpoint()
    (classified.where(F.col("valid")).select(*REPORT_COLUMNS)
     .write.mode(mode).parquet(clean_path))
    (classified.where(~F.col("valid")).select(*REPORT_COLUMNS, "reason")
     .write.mode(mode).parquet(quarantine_path))


def unknown_feed_stations(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations that report in the feed but are missing from the station list."""
    per_station = (feed.where(F.col("station_id").isNotNull())
                   .groupBy("station_id")
                   .agg(F.count_distinct("event_id").alias("reports"),
                        F.max("reported_at").alias("last_reported")))
    return per_station.join(stations.select("station_id"), "station_id", "left_anti")


def unreported_stations(stations: DataFrame, feed: DataFrame) -> DataFrame:
    """Active stations that never appear in the feed (untimed rows count as appearances)."""
    seen = feed.where(F.col("station_id").isNotNull()).select("station_id").distinct()
    return (stations.where(F.col("status") == F.lit(ACTIVE))
            .join(seen, "station_id", "left_anti")
            .select("station_id", "name", "region"))


def feed_end_micros(feed: DataFrame) -> int | None:
    """The latest non-null reported_at of the feed, as epoch microseconds (one scalar)."""
    return feed.agg(F.max(F.unix_micros("reported_at"))).first()[0]


def silent_stations(stations: DataFrame, feed: DataFrame, stale_hours: float = 2.0) -> DataFrame:
    """Active stations whose newest report is older than the feed's end minus ``stale_hours``,
    or that never reported; ``silent_minutes`` is NULL for the latter."""
    end = feed_end_micros(feed)
    last = (feed.where(F.col("station_id").isNotNull() & F.col("reported_at").isNotNull())
            .groupBy("station_id").agg(F.max("reported_at").alias("last_reported")))
    active = stations.where(F.col("status") == F.lit(ACTIVE)).select("station_id")
    joined = active.join(last, "station_id", "left")
    if end is None:
        return joined.select("station_id", "last_reported", F.lit(None).cast("double").alias("silent_minutes"))
    t = F.timestamp_micros(F.lit(end))
    minutes = minutes_between(t, F.col("last_reported"))
    return (joined.where(F.col("last_reported").isNull() | (minutes > F.lit(stale_hours * 60.0)))
            .select("station_id", "last_reported", minutes.alias("silent_minutes")))


def feed_gaps(feed: DataFrame, hours: float = 6.0) -> DataFrame:
    """Periods longer than ``hours`` in which a station sent no report (by reported_at)."""
    times = (usable_reports(feed).select("station_id", "reported_at").distinct())
    seq = with_previous(times, "station_id", ["reported_at"], ["reported_at"],
                        time_bucket(F.col("reported_at")))
    gap = minutes_between(F.col("reported_at"), F.col("prev_reported_at"))
    return (seq.where(F.col("has_prev") & (gap > F.lit(hours * 60.0)))
            .select("station_id", F.col("prev_reported_at").alias("gap_start"),
                    F.col("reported_at").alias("gap_end"), gap.alias("gap_minutes")))


def current_reports(feed: DataFrame) -> DataFrame:
    """Alias of :func:`reduce_to_latest` with every state column."""
    return reduce_to_latest(feed)


def capacity_mismatch(stations: DataFrame, feed: DataFrame) -> DataFrame:
    """Stations whose current devices + free docks + disabled docks differ from capacity."""
    cur = current_reports(feed)
    total = F.col("devices_available") + F.col("docks_available") + F.col("docks_disabled")
    return (cur.join(stations.select("station_id", "capacity"), "station_id")
            .where(F.col("capacity").isNotNull() & F.col("devices_available").isNotNull()
                   & F.col("docks_available").isNotNull() & F.col("docks_disabled").isNotNull())
            .select("station_id", "capacity", total.cast("int").alias("reported_total"))
            .where(F.col("reported_total") != F.col("capacity"))
            .withColumn("difference", (F.col("reported_total") - F.col("capacity")).cast("int")))


def distinct_events(feed: DataFrame) -> DataFrame:
    """Each event once (first receipt), among rows with station and time."""
    return dedupe_status_reports(usable_reports(feed))


def availability_hourly(feed: DataFrame) -> DataFrame:
    """Per station and UTC hour: reports, and mean/min/max/empty over valid vehicle counts."""
    dev = F.col("devices_available")
    ok = dev.isNotNull() & (dev >= 0)
    return (distinct_events(feed)
            .groupBy("station_id", utc_hour(F.col("reported_at")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.avg(F.when(ok, dev)).alias("mean_devices"),
                 F.min(F.when(ok, dev)).alias("min_devices"),
                 F.max(F.when(ok, dev)).alias("max_devices"),
                 F.count_if(ok & (dev == 0)).cast("bigint").alias("empty_reports")))


def availability_changes(feed: DataFrame) -> DataFrame:
    """Reports where a station's vehicle or dock count changed (NULL equals NULL)."""
    events = distinct_events(feed).select("station_id", "event_id", "reported_at",
                                          "devices_available", "docks_available")
    seq = with_previous(events, "station_id", ["reported_at", "event_id"],
                        ["devices_available", "docks_available"], time_bucket(F.col("reported_at")))
    changed = (~F.col("has_prev")
               | ~F.col("devices_available").eqNullSafe(F.col("prev_devices_available"))
               | ~F.col("docks_available").eqNullSafe(F.col("prev_docks_available")))
    return seq.where(changed).select(
        "station_id", "event_id", "reported_at", "devices_available", "docks_available",
        F.col("prev_devices_available").alias("prev_devices"),
        F.col("prev_docks_available").alias("prev_docks"))


def zero_runs(feed: DataFrame, value: str) -> DataFrame:
    """Maximal runs of ``value == 0`` in each station's series of valid reports.

    The series holds distinct events with a time and ``value`` non-null and not negative,
    in (reported_at, event_id) order.  A run starts at a zero whose predecessor is not
    zero; every entry is tagged with the latest run start at or before it (a running max),
    so the zeros of a run and the report that ends it share one tag and one group-by
    yields each run.  Columns: station_id, started_at, ended_at (time of the next entry,
    NULL when the run ends the series), last_at (the run's last entry), reports.
    """
    v = F.col(value)
    series = (distinct_events(feed).where(v.isNotNull() & (v >= 0))
              .select("station_id", "event_id", "reported_at", F.col(value).alias("v")))
    order = ["reported_at", "event_id"]
    seq = with_previous(series, "station_id", order, ["v"], time_bucket(F.col("reported_at")))
    is_zero = F.col("v") == 0
    starts_run = is_zero & (~F.col("has_prev") | (F.col("prev_v") != 0))
    ends_run = ~is_zero & F.col("has_prev") & (F.col("prev_v") == 0)
    mark = F.when(starts_run, F.struct(*order))
    tagged = with_running_max(seq.withColumn("ends_run", ends_run), "station_id", order, mark,
                              time_bucket(F.col("reported_at")), "run")
    return (tagged.where(F.col("run").isNotNull() & (is_zero | F.col("ends_run")))
            .groupBy("station_id", "run")
            .agg(F.count_if(is_zero).cast("bigint").alias("reports"),
                 F.min(F.when(F.col("ends_run"), F.col("reported_at"))).alias("ended_at"),
                 F.max(F.when(is_zero, F.col("reported_at"))).alias("last_at"))
            .where(F.col("reports") > 0)
            .select("station_id", F.col("run.reported_at").alias("started_at"), "ended_at",
                    F.when(F.col("ended_at").isNull(), F.col("last_at")).alias("last_at"), "reports"))


def empty_episodes(feed: DataFrame) -> DataFrame:
    """Periods in which a station reported no vehicle to rent, ended by the next report."""
    runs = zero_runs(feed, "devices_available")
    return runs.select("station_id", "started_at", "ended_at",
                       minutes_between(F.col("ended_at"), F.col("started_at")).alias("minutes"),
                       "reports")


def _minutes_per_day(runs: DataFrame, minutes_name: str) -> DataFrame:
    """Split [started_at, end) of each run at UTC midnights and total minutes per day."""
    end = F.coalesce(F.col("ended_at"), F.col("last_at"))
    spans = runs.select("station_id", F.col("started_at").alias("s"), end.alias("e"))
    days = spans.select("station_id", "s", "e",
                        F.explode(F.sequence(utc_day(F.col("s")), utc_day(F.col("e")))).alias("day"))
    day_start = F.lit(86_400_000_000) * F.unix_date(F.col("day")).cast("long")
    lo = F.greatest(F.unix_micros(F.col("s")), day_start)
    hi = F.least(F.unix_micros(F.col("e")), day_start + F.lit(86_400_000_000))
    overlap = (hi - lo).cast("double") / F.lit(60_000_000.0)
    return (days.select("station_id", "day", overlap.alias("m"))
            .where(F.col("m") > 0)
            .groupBy("station_id", "day")
            .agg(F.sum("m").alias(minutes_name), F.count(F.lit(1)).alias("episodes")))


def empty_minutes_daily(feed: DataFrame) -> DataFrame:
    """Minutes per station and UTC day with no vehicle to rent."""
    return _minutes_per_day(zero_runs(feed, "devices_available"), "empty_minutes")


def full_minutes_daily(feed: DataFrame) -> DataFrame:
    """Minutes per station and UTC day with no free dock for returns."""
    return _minutes_per_day(zero_runs(feed, "docks_available"), "full_minutes")


QUARTER_FIRST_HOUR = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
QUARTER_LAST_HOUR = dt.datetime(2026, 3, 31, 23, tzinfo=dt.timezone.utc)


def availability_asof_hourly(feed: DataFrame, first_hour: dt.datetime = QUARTER_FIRST_HOUR,
                             last_hour: dt.datetime = QUARTER_LAST_HOUR) -> DataFrame:
    """Every station's state at each whole hour H: its newest report with reported_at <= H.

    Reports are bucketed to the first hour at or after their time (earlier reports to the
    first hour), reduced per (station, hour), then carried forward across each station's
    hours from its first bucket on.  The carried window holds one row per hour, so its
    size is fixed by the period, not by how many reports a station sends.
    """
    h0, h1 = int(first_hour.timestamp()) // 3600, int(last_hour.timestamp()) // 3600
    secs = F.unix_seconds(F.col("reported_at"))
    at_hour = F.greatest(F.ceil(secs / F.lit(3600)), F.lit(h0))
    per_hour = (usable_reports(feed)
                .withColumn("h", at_hour)
                .where(F.col("h") <= F.lit(h1))
                .groupBy("station_id", "h")
                .agg(F.max(F.struct("reported_at", "event_id", "devices_available",
                                    "docks_available")).alias("r")))
    firsts = per_hour.groupBy("station_id").agg(F.min("h").alias("h_first"))
    grid = firsts.select("station_id", F.explode(F.sequence(F.col("h_first"), F.lit(h1))).alias("h"))
    w = Window.partitionBy("station_id").orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    filled = (grid.join(per_hour, ["station_id", "h"], "left")
              .select("station_id", "h", F.last("r", ignorenulls=True).over(w).alias("r")))
    return filled.select("station_id", F.timestamp_seconds(F.col("h") * F.lit(3600)).alias("at"),
                         F.col("r.reported_at").alias("reported_at"),
                         F.col("r.devices_available").alias("devices_available"),
                         F.col("r.docks_available").alias("docks_available"))


def regional_availability_now(stations: DataFrame, feed: DataFrame) -> DataFrame:
    """Per region over active stations: stations, reporting, vehicles, free docks, empty."""
    cur = current_reports(feed).select("station_id", "devices_available", "docks_available",
                                       F.lit(True).alias("reporting"))
    dev, docks = F.col("devices_available"), F.col("docks_available")
    return (stations.where((F.col("status") == F.lit(ACTIVE)) & F.col("region").isNotNull())
            .select("station_id", "region")
            .join(cur, "station_id", "left")
            .groupBy("region")
            .agg(F.count(F.lit(1)).alias("stations"),
                 F.count_if(F.col("reporting")).cast("bigint").alias("reporting"),
                 F.coalesce(F.sum(F.when(dev >= 0, dev)), F.lit(0)).cast("bigint").alias("devices"),
                 F.coalesce(F.sum(F.when(docks >= 0, docks)), F.lit(0)).cast("bigint").alias("docks"),
                 F.count_if(F.col("reporting") & (dev == 0)).cast("bigint").alias("empty_stations")))
